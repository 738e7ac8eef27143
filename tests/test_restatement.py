"""Late files restate only the companies and school years they change. All people are made up."""

import datetime as dt

import pytest

import builders
from rollbook.plans.attendance import AttendanceRun
from rollbook.plans.restatement import affected_companies, landing_marks, restate_attendance
from rollbook.settings import work_folder

D = dt.date
DAYS = builders.weekdays(D(2023, 8, 14), D(2024, 5, 31))
SCOPES = [(c, "R", "membership", 1, None) for c in ("A", "B: 50% / Ñ", "C")]


def _run(spark, companies, hours):
    roster = [(f"E{i}", c, "North", "2018-08-01", "2018-08-01", None) for i, c in enumerate(companies)]
    return AttendanceRun(builders.inputs(
        spark, company_scopes=spark.createDataFrame(SCOPES, builders.SCOPES_DDL),
        calendar_days=builders.membership_calendar(spark, 1, DAYS), roster_entries=builders.roster(spark, roster),
        leave_entries=builders.leaves(spark, [("E9", "A", "2023-10-02", "2023-10-06")]),
        time_off_entries=builders.time_off(spark, [("E0", "A", [("2023-09-05", hours)])])), D(2024, 5, 31), 2023)


def _parts(df):
    return {(r["company"], r["emp_id"]): (r["time_off_days"], r["restated"]) for r in df.collect()}


def _files(spark, table, company):
    return {f for f in spark.read.parquet(table).inputFiles() if f"company={company}/" in f}


@pytest.fixture
def table(spark):
    return work_folder(spark, "restatement-test")


def test_only_changed_parts_are_restated(spark, table):
    b = SCOPES[1][0]
    first = _parts(restate_attendance(_run(spark, ["A", b, "C"], 8), table))
    assert first == {("A", "E0"): (1.0, True), (b, "E1"): (0.0, True), ("C", "E2"): (0.0, True)}
    files = _files(spark, table, "C")

    again = _parts(restate_attendance(_run(spark, ["A", b, "C"], 8), table))
    assert again == {k: (v, False) for k, (v, _) in first.items()}

    later = _run(spark, ["A", "A", "C"], 16)
    assert _parts(restate_attendance(later, table)) == {("A", "E0"): (2.0, True), ("A", "E1"): (0.0, True), ("C", "E2"): (0.0, False)}
    assert _files(spark, table, "C") == files


def test_only_companies_with_other_rows_are_recomputed(spark, table):
    b = SCOPES[1][0]
    marks = landing_marks(_run(spark, ["A", b, "C"], 8))
    assert affected_companies(marks, None) is None
    assert affected_companies(landing_marks(_run(spark, ["A", b, "C"], 8)), marks) == []
    assert affected_companies(landing_marks(_run(spark, ["A", b, "C"], 16)), marks) == ["A"]
    assert affected_companies(landing_marks(_run(spark, ["A", "C", "C"], 8)), marks) == [b, "C"]
    assert affected_companies(landing_marks(_run(spark, ["A", b, "C", "unknown", None], 8)), marks) == []
    assert affected_companies(marks.where("company != 'C'"), marks) == ["C"]


def test_a_changed_table_is_the_same_as_a_new_one(spark, table):
    restate_attendance(_run(spark, ["A", "C", "C"], 8), table)
    later = _run(spark, ["A", "A", "C"], 16)
    changed, new = (restate_attendance(later, t).drop("restated") for t in (table, f"{table}-new"))
    assert sorted(map(tuple, changed.collect())) == sorted(map(tuple, new.collect()))
