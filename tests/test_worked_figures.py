"""Audits, totals and repairs worked out by hand. All employees and dates are made up.

The calendar is every weekday from Monday 2023-08-14 to Friday 2024-05-31, the run date.
"""

import datetime as dt

import pytest
from pyspark.sql import functions as F

import builders
from rollbook import jobs
from rollbook.operators import absences, employment, metrics
from rollbook.plans import audits
from rollbook.plans.attendance import AttendanceRun

D = dt.date
AS_OF = D(2024, 5, 31)
DAYS = builders.weekdays(D(2023, 8, 14), AS_OF)
KEY_DDL = "company string, fall_year int, emp_id string"

ROSTER = [("E1", "A", "North", "2018-08-01", "2018-08-01", None),
          ("E2", "A", "North", "2018-08-01", "2018-08-01", None),
          ("NO HIRE", "A", "North", None, "2018-08-01", None)]
# Five working days of leave; 20 hours off for E1, and 8 outside the leave for E2.
LEAVES = [("E2", "A", "2023-10-02", "2023-10-06")]
TIME_OFF_1 = [("E1", "A", [("2023-09-05", 8), ("2024-02-06", 16), ("2024-04-09", -4)])]
TIME_OFF_2 = [("E2", "A", [("2023-10-03", 4), ("2023-10-20", 8)])]


def _run(spark, roster, as_of=AS_OF, **reports):
    return AttendanceRun(builders.inputs(
        spark, company_scopes=spark.createDataFrame([("A", "R", "membership", 1, None)], builders.SCOPES_DDL),
        calendar_days=builders.membership_calendar(spark, 1, DAYS), roster_entries=builders.roster(spark, roster), **reports), as_of, 2023)


@pytest.fixture(scope="module")
def run(spark):
    late = builders.time_off(spark, TIME_OFF_1).withColumn("landed_at", F.lit(dt.datetime(2024, 5, 1)))
    return _run(spark, ROSTER, leave_entries=builders.leaves(spark, LEAVES),
                time_off_entries=builders.time_off(spark, TIME_OFF_2).unionByName(late))


def _by_employee(df, *columns):
    return {r["emp_id"]: tuple(r[c] for c in columns) for r in df.collect()}


def test_every_detail_carries_the_hours_of_its_employee(run):
    rows = absences.employee_hours_total(run.time_off_in_year, run.leave_spans).collect()
    assert sorted((r["emp_id"], r["total_units"], r["employee_hours"]) for r in rows) == [
        ("E1", -4.0, 20.0), ("E1", 8.0, 20.0), ("E1", 16.0, 20.0), ("E2", 8.0, 8.0)]


def test_range_of_time_off_outside_leaves(run):
    row = absences.time_off_date_range(run.time_off_outside_leave).collect()
    assert [tuple(r) for r in row] == [("A", 2023, D(2023, 9, 5), D(2024, 4, 9), 4)]


def test_time_off_is_recounted_in_three_periods(run):
    assert _by_employee(audits.audit_time_off(run), "period1_days", "period2_days", "period3_days", "recount", "time_off_days", "gap") == {
        "E1": (1.0, 2.0, -0.5, 2.5, 2.5, 0.0), "E2": (1.0, 0.0, 0.0, 1.0, 1.0, 0.0)}


def test_inclusive_leave_is_one_day_longer(run):
    assert _by_employee(audits.audit_leave(run), "lengths", "inclusive_total", "leave_days", "gap") == {"E2": ([5], 5, 4, 1)}


def test_review_joins_both_gaps_and_presence(spark, run):
    three_years = spark.createDataFrame([("A", "E1")], "company string, emp_id string")
    assert _by_employee(audits.accuracy_review(run, three_years), "time_off_gap", "leave_gap", "in_three_years") == {
        "E1": (0.0, 0, True), "E2": (0.0, 1, False)}


def test_late_time_off_changes_only_its_employee(run):
    rows = audits.late_landing_impact(run, dt.datetime(2024, 1, 1)).collect()
    assert [(r["emp_id"], r["time_off_before"], r["time_off_after"], r["pct_before"]) for r in rows] == [("E1", 0.0, 2.5, 100.0)]
    assert rows[0]["pct_after"] == round(100 * (len(DAYS) - 2.5) / len(DAYS), 2)


def test_employees_without_an_original_hire_are_reported_as_dropped(run):
    assert _by_employee(run.dropped, "start_ordinal", "end_ordinal") == {"NO HIRE": (None, None)}


def test_repaired_spans(spark):
    # BACK left an earlier job before this hire; LATE starts after the run date, which is working day 100.
    rows = [ROSTER[0], ("BACK", "A", "North", "2023-10-10", "2023-10-10", "2023-09-05"), ("LATE", "A", "North", "2024-02-05", "2024-02-05", None)]
    assert _by_employee(employment.repair_spans(_run(spark, rows, D(2023, 12, 29)).spans), "start_ordinal", "end_ordinal", "repaired") == {
        "E1": (1, 100, False), "BACK": (42, 100, True), "LATE": (100, 100, True)}


def test_patches_overwrite_known_values_and_add_no_rows(spark):
    ddl = f"{KEY_DDL}, start_ordinal int, end_ordinal int"
    base = spark.createDataFrame([("A", 2023, "E1", 1, 10), ("A", 2023, "E2", 2, 20)], ddl)
    patches = spark.createDataFrame([("A", 2023, "E1", None, 8), ("A", 2023, "E3", 5, 5)], ddl)
    columns = ("start_ordinal", "end_ordinal")
    assert _by_employee(employment.patch_rows(base, patches, ("company", "fall_year", "emp_id"), columns), *columns) == {
        "E1": (1, 8), "E2": (2, 20)}


def test_headcount_and_years_side_by_side(spark):
    rows = [("A", y, f"{y}-{y + 1}", emp, "Ana", leave, 0.5) for emp, years in (("1", (2022, 2023, 2024)), ("2", (2022, 2024)))
            for leave, y in enumerate(years)]
    backfill = spark.createDataFrame(rows, "company string, fall_year int, school_year string, emp_id string, worker string, leave_days int, time_off_days double")
    assert {r["school_year"]: (r["workers"], r["employees"]) for r in audits.headcount(backfill).collect()} == {
        "2022-2023": (1, 2), "2023-2024": (1, 1), "2024-2025": (1, 2)}
    assert _by_employee(audits.year_over_year(backfill), "leave_days_2022", "leave_days_2023", "leave_days_2024", "time_off_days_2024") == {
        "1": (0, 1, 2, 0.5)}


def test_no_membership_gives_no_percentage(spark):
    rows = spark.createDataFrame([("A", 2023, "E1", 5, 4, 0, 0.0)], f"{KEY_DDL}, start_ordinal int, end_ordinal int, leave_days int, time_off_days double")
    assert _by_employee(metrics.attendance_metrics(rows), "membership_days", "attendance_pct") == {"E1": (0, None)}


def test_landed_copies_of_a_leave_are_counted(spark, tmp_path):
    builders.leaves(spark, LEAVES * 2 + [("E1", "A", "2023-11-01", None)]).write.parquet(f"{tmp_path}/leave_entries.parquet")
    assert _by_employee(jobs.distinct_rows(spark, str(tmp_path)), "copies") == {"E1": (1,), "E2": (2,)}


def test_calendars_without_an_august_day_are_not_ready(spark, tmp_path):
    autumn = builders.weekdays(D(2022, 9, 1), D(2023, 5, 31))
    days = builders.membership_calendar(spark, 1, DAYS).unionByName(builders.membership_calendar(spark, 1, autumn))
    days.write.parquet(f"{tmp_path}/calendar_days.parquet")
    spark.createDataFrame([], builders.INSTRUCTIONAL_DDL).write.parquet(f"{tmp_path}/instructional_days.parquet")
    spark.createDataFrame([("A", "R", "membership", 1, None)], builders.SCOPES_DDL).write.parquet(f"{tmp_path}/company_scopes.parquet")
    found = {r["fall_year"]: (r["ready"], r["reason"], r["days"]) for r in jobs.scope_readiness(spark, str(tmp_path), fall_years=(2021, 2022, 2023)).collect()}
    assert found == {2021: (False, "no calendar days", 0), 2022: (False, "no August day", len(autumn)), 2023: (True, None, len(DAYS))}
