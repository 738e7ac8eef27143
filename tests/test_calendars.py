"""Working-day numbering, bounds and nearest-day snapping against brute force."""

import datetime as dt
import random

import pytest

import builders
from rollbook.operators import calendars
from rollbook.functions.dates import academic_fall_year, calendar_fall_year

D = dt.date
SCHOOL = 42


def _brute_snap(days, x):
    """Nearest working day of the year; ties go to the later day; outside dates clamp."""
    if x < days[0]:
        return days[0]
    if x > days[-1]:
        return days[-1]
    return min(days, key=lambda d: (abs((d - x).days), -d.toordinal()))


@pytest.fixture(scope="module")
def irregular(spark):
    rnd = random.Random(7)
    # An irregular made-up calendar: weekdays with random gaps of up to a week.
    days = [d for d in builders.weekdays(D(2022, 8, 8), D(2023, 6, 20)) if rnd.random() > 0.2]
    scopes = spark.createDataFrame([("A", "XA", "membership", SCHOOL, None)], builders.SCOPES_DDL)
    inputs = builders.inputs(spark, company_scopes=scopes,
                             calendar_days=builders.membership_calendar(spark, SCHOOL, days))
    cals = calendars.build_calendars(inputs.company_scopes, inputs.calendar_days, inputs.instructional_days,
                                     2022, D(2023, 2, 15), 1)
    return days, cals


def test_ordinals_number_days_in_order(irregular):
    days, cals = irregular
    got = sorted((r["cal_date"], r["ordinal"]) for r in cals.calendar.collect())
    assert got == [(d, i + 1) for i, d in enumerate(days)]


def test_snap_matches_brute_force(spark, irregular):
    days, cals = irregular
    probes = [days[0] - dt.timedelta(days=40) + dt.timedelta(days=i) for i in range(0, 420)]
    df = spark.createDataFrame([("A", p) for p in probes] + [("A", None)], "company string, d date")
    rows = cals.attach(df, on=("company",)).select("d", calendars.snap("d").alias("s")).collect()
    got = {r["d"]: r["s"] for r in rows}
    assert got[None] is None
    for p in probes:
        assert got[p] == _brute_snap(days, p), p


def test_snap_is_idempotent_and_monotone(spark, irregular):
    days, cals = irregular
    probes = [days[0] + dt.timedelta(days=i) for i in range(0, 330, 3)]
    df = spark.createDataFrame([("A", p) for p in probes], "company string, d date")
    rows = cals.attach(df, on=("company",)).select(
        "d", calendars.snap("d").alias("s"), calendars.snap(calendars.snap("d")).alias("ss")).collect()
    rows = sorted(rows, key=lambda r: r["d"])
    assert all(r["s"] == r["ss"] for r in rows)
    assert all(a["s"] <= b["s"] for a, b in zip(rows, rows[1:]))


def test_bounds_and_cutoff(irregular):
    days, cals = irregular
    b = cals.bounds.collect()[0]
    aug = [d for d in days if d.month == 8]
    assert b["f_day"] == aug[0]
    assert b["z_day"] == days[-1]
    assert b["l_day"] == _brute_snap(days, D(2023, 2, 15))
    assert b["n_days"] == days.index(b["l_day"]) + 1
    assert b["school_year"] == "2022-2023"


def test_past_year_cuts_at_its_last_day(spark, irregular):
    days, _ = irregular
    scopes = spark.createDataFrame([("A", "XA", "membership", SCHOOL, None)], builders.SCOPES_DDL)
    inputs = builders.inputs(spark, company_scopes=scopes,
                             calendar_days=builders.membership_calendar(spark, SCHOOL, days))
    cals = calendars.build_calendars(inputs.company_scopes, inputs.calendar_days, inputs.instructional_days,
                                     2022, D(2024, 3, 1), 1)
    b = cals.bounds.collect()[0]
    assert (b["l_day"], b["n_days"]) == (days[-1], len(days))


def test_ties_go_to_the_later_day(spark):
    days = [D(2023, 8, 14), D(2023, 8, 16)]
    scopes = spark.createDataFrame([("A", "XA", "membership", SCHOOL, None)], builders.SCOPES_DDL)
    inputs = builders.inputs(spark, company_scopes=scopes,
                             calendar_days=builders.membership_calendar(spark, SCHOOL, days))
    cals = calendars.build_calendars(inputs.company_scopes, inputs.calendar_days, inputs.instructional_days,
                                     2023, D(2023, 8, 20), 1)
    df = spark.createDataFrame([("A", D(2023, 8, 15))], "company string, d date")
    assert cals.attach(df).select(calendars.snap("d")).first()[0] == D(2023, 8, 16)


def test_instructional_calendar_keeps_instructional_days_once(spark):
    rows = [("KP", dt.datetime(2023, 8, 15), "Instructional", 2024),
            ("KP", dt.datetime(2023, 8, 15), "Instructional", 2024),
            ("KP", dt.datetime(2023, 8, 16), "Holiday", 2024),
            ("KP", dt.datetime(2023, 8, 17), "Early Release", 2024),
            ("ZZ", dt.datetime(2023, 8, 15), "Instructional", 2024)]
    df = spark.createDataFrame(rows, builders.INSTRUCTIONAL_DDL)
    got = calendars.instructional_calendar(df, 2023, "KP").collect()
    assert [(r["district_code"], r["cal_date"]) for r in got] == [("KP", D(2023, 8, 15))]


def test_year_functions(spark):
    df = spark.createDataFrame([(D(2024, 5, 31),), (D(2024, 6, 1),), (D(2024, 7, 1),), (D(2024, 7, 2),),
                                (D(2024, 8, 1),), (D(2024, 8, 2),)], "d date")
    rows = df.select(academic_fall_year("d").alias("a"), calendar_fall_year("d").alias("c")).collect()
    assert [r["a"] for r in rows] == [2023, 2024, 2024, 2024, 2024, 2024]
    assert [r["c"] for r in rows] == [2023, 2023, 2023, None, None, 2024]


def test_nearest_day_reads_each_date_on_its_own(spark, tmp_path):
    from rollbook import jobs
    days = builders.weekdays(D(2023, 8, 14), D(2023, 9, 6))
    scopes = spark.createDataFrame([("A", "XA", "membership", SCHOOL, None)], builders.SCOPES_DDL)
    tables = {
        "company_scopes": scopes,
        "calendar_days": builders.membership_calendar(spark, SCHOOL, days),
        # One row with an unreadable original hire next to a readable hire date.
        "roster_entries": builders.roster(spark, [("E1", "A", "North", "0000-00-00", "2023-08-19", None)]),
        "leave_entries": builders.leaves(spark, []),
        "time_off_entries": builders.time_off(spark, []),
        "instructional_days": spark.createDataFrame([], builders.INSTRUCTIONAL_DDL),
    }
    for name, df in tables.items():
        df.write.parquet(str(tmp_path / f"{name}.parquet"))
    rows = jobs.nearest_working_day(spark, str(tmp_path), as_of=D(2023, 9, 2), fall_year=2023).collect()
    assert [(r["input_date"], r["snapped"], r["distance_days"]) for r in rows] == [
        (D(2023, 8, 19), D(2023, 8, 18), -1)]
