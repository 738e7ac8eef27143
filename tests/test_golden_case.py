"""A hand-worked school year of 17 made-up employees, checked row by row.

Company A, fall year 2023, run date 2023-09-02 (a Saturday). The calendar is every
weekday from 2023-08-14 to 2023-09-06 except 08-23 and 09-04, plus 2024-06-07: 17 days,
so F = 2023-08-14, L = 2023-09-01, N = 14 and Z = 2024-06-07.
"""

import datetime as dt

import pytest

import builders
from rollbook.plans.attendance import AttendanceRun

D = dt.date
AS_OF = D(2023, 9, 2)
SCHOOL = 7001

ROSTER = [
    ("E01", "A", "North Campus", "2018-08-01", "2018-08-01", None),
    ("E02", "A", "North Campus", "2023-08-19", "2023-08-19", None),
    ("E03", "A", "Head Office", "2023-08-23", "2023-08-23", None),
    ("E04", "A", "North Campus", "2018-08-01", "2018-08-01", "2023-06-30"),
    ("E05", "A", "North Campus", "2018-08-01", "2018-08-01", "2023-08-27"),
    ("E06", "A", "North Campus", "2018-08-01", "2023-08-27", "2022-06-10"),
    ("E07", "A", "North Campus", "2018-08-01", "2018-08-01", None),
    ("E08", "A", "North Campus", "2018-08-01", "2018-08-01", None),
    ("E09", "A", "North Campus", "2018-08-01", "2018-08-01", None),
    ("E10", "A", "North Campus", "2018-08-01", "2018-08-01", None),
    ("E11", "A", "North Campus", "2018-08-01", "2018-08-01", None),
    ("E12", "A", "North Campus", "2023-09-06", "2023-09-06", None),
    ("E13", "A", "North Campus", "2024-07-15", "2024-07-15", None),
    ("E14", "B", "North Campus", "2018-08-01", "2018-08-01", None),
    ("E15", "A", "North Campus", "2023-08-31", "2023-08-31", None),
    ("E16", "A", "North Campus", "2018-08-01", "2018-08-01", None),
    ("E17", "A", "North Campus", "2018-08-01", "2018-08-01", None),
]

LEAVES = [
    ("E07", "A", "2023-08-21", "2023-08-25"),
    ("E08", "A", "2023-07-01", "2023-08-16"),
    ("E09", "A", "2023-08-28", None),
    ("E10", "A", "2023-07-01", None),
    ("E11", "A", "2023-08-30", "2023-08-21"),
    ("E16", "A", "2023-08-15", "2023-08-21"),
    ("E16", "A", "2023-08-17", "2023-08-22"),
    ("E17", "A", "2023-08-19", "2023-08-27"),
]

TIME_OFF = [
    ("E01", "A", [("2023-09-05", 8)]),
    ("E02", "A", [("2023-08-28", 4)]),
    ("E05", "A", [("2023-08-30", 8)]),
    ("E07", "A", [("2023-08-22", 8), ("2023-08-29", 8)]),
    ("E11", "A", [("2023-08-15", -8)]),
    ("E15", "A", [("2023-09-01", 24)]),
    # The same entry landed twice: counts once.
    ("E16", "A", [("2023-08-30", 4)]),
    ("E16", "A", [("2023-08-30", 4)]),
    ("E17", "A", [("2023-08-15", 1), ("2023-08-18", 8)]),
]

# emp_id: start, end, leave_days, time_off_days, membership, attendance_days, attendance_pct
EXPECTED = {
    "E01": (1, 14, 0, 0.0, 14, 14.0, 100.0),
    "E02": (5, 14, 0, 0.5, 10, 9.5, 95.0),
    "E03": (8, 14, 0, 0.0, 7, 7.0, 100.0),
    "E05": (1, 10, 0, 1.0, 10, 9.0, 90.0),
    "E06": (10, 14, 0, 0.0, 5, 5.0, 100.0),
    "E07": (1, 14, 3, 1.0, 14, 10.0, 71.43),
    "E08": (1, 14, 3, 0.0, 14, 11.0, 78.57),
    "E09": (1, 14, 4, 0.0, 14, 10.0, 71.43),
    "E10": (1, 14, 0, 0.0, 14, 14.0, 100.0),
    "E11": (1, 14, 0, 0.0, 14, 14.0, 100.0),
    "E15": (13, 14, 0, 3.0, 2, -1.0, 0.0),
    "E16": (1, 14, 7, 0.5, 14, 6.5, 46.43),
    "E17": (1, 14, 5, 0.12, 14, 8.88, 63.39),
}


@pytest.fixture(scope="module")
def run(spark):
    days = builders.weekdays(D(2023, 8, 14), D(2023, 9, 6), skip={D(2023, 8, 23), D(2023, 9, 4)})
    days.append(D(2024, 6, 7))
    scopes = spark.createDataFrame([("A", "XA", "membership", SCHOOL, None)], builders.SCOPES_DDL)
    inputs = builders.inputs(
        spark,
        company_scopes=scopes,
        calendar_days=builders.membership_calendar(spark, SCHOOL, days),
        location_codes=spark.createDataFrame([("North Campus", "North")], builders.LOCATIONS_DDL),
        roster_entries=builders.roster(spark, ROSTER),
        leave_entries=builders.leaves(spark, LEAVES),
        time_off_entries=builders.time_off(spark, TIME_OFF),
    )
    return AttendanceRun(inputs, AS_OF, 2023)


def test_bounds(run):
    b = run.calendars.bounds.collect()
    assert len(b) == 1
    row = b[0]
    assert (row["f_day"], row["l_day"], row["n_days"], row["z_day"], row["school_year"]) == (
        D(2023, 8, 14), D(2023, 9, 1), 14, D(2024, 6, 7), "2023-2024")


def test_attendance_rows(run):
    rows = {r["emp_id"]: r for r in run.attendance.collect()}
    assert set(rows) == set(EXPECTED)
    for emp, want in EXPECTED.items():
        r = rows[emp]
        got = (r["start_ordinal"], r["end_ordinal"], r["leave_days"], r["time_off_days"],
               r["membership_days"], r["attendance_days"], r["attendance_pct"])
        assert got == pytest.approx(want), emp
        assert r["school_year"] == "2023-2024"
        assert r["location"] == (None if emp == "E03" else "North"), emp


def test_snapped_dates_replace_real_ones(run):
    rows = {r["emp_id"]: r for r in run.attendance.collect()}
    assert rows["E02"]["original_hire"] == D(2023, 8, 18)
    assert rows["E03"]["original_hire"] == D(2023, 8, 24)
    assert rows["E05"]["term_date"] == D(2023, 8, 28)
    assert rows["E06"]["hire_date"] == D(2023, 8, 28)
    assert rows["E01"]["original_hire"] == D(2018, 8, 1)


def test_dropped_audit_holds_only_the_late_hire(run):
    assert [r["emp_id"] for r in run.dropped.collect()] == ["E13"]


def test_attendance_has_one_row_per_key(run):
    df = run.attendance
    assert df.count() == df.select("company", "fall_year", "emp_id").distinct().count()


def _variant(run, **options):
    return AttendanceRun(run.inputs, AS_OF, 2023, **options)


def test_inclusive_leave_counts_last_days(run):
    rows = {r["emp_id"]: r["leave_days"] for r in _variant(run, inclusive_leave=True).attendance.collect()}
    assert (rows["E07"], rows["E08"], rows["E09"], rows["E16"], rows["E17"], rows["E11"]) == (4, 3, 5, 9, 6, 0)


def test_spanning_leave_counts_whole_year(run):
    rows = {r["emp_id"]: r for r in _variant(run, count_spanning_leave=True).attendance.collect()}
    assert rows["E10"]["leave_days"] == 14
    assert rows["E10"]["attendance_pct"] == 0.0
    assert rows["E07"]["leave_days"] == 3


def test_merged_leaves_count_overlap_once(run):
    rows = {r["emp_id"]: r["leave_days"] for r in _variant(run, merge_overlaps=True).leave_days.collect()}
    assert rows["E16"] == 5
    assert rows["E07"] == 3


def test_clipped_to_employment_drops_time_off_after_exit(run):
    rows = {r["emp_id"]: r for r in _variant(run, clip_to_employment=True).attendance.collect()}
    assert rows["E05"]["time_off_days"] == 0.0
    assert rows["E05"]["attendance_pct"] == 100.0
    assert rows["E15"]["time_off_days"] == 3.0
    assert rows["E17"]["time_off_days"] == pytest.approx(0.12)
