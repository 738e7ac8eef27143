"""What a run over several school years parses and moves. All rows are made up for the tests."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

import builders
from rollbook.plans.absence_reports import absence_causes
from rollbook.plans.attendance import AttendanceRun
from rollbook.sources import reports

DAYS = [dt.date(2022, 9, 1), dt.date(2023, 2, 1)]


@pytest.fixture(scope="module")
def run(spark):
    days = builders.weekdays(dt.date(2022, 8, 1), dt.date(2023, 6, 1)) + builders.weekdays(dt.date(2023, 8, 1), dt.date(2024, 6, 3))
    scopes = spark.createDataFrame([("A", "R", "membership", 1, None)], builders.SCOPES_DDL)
    hired = dt.date(2018, 8, 1)
    return AttendanceRun(builders.inputs(
        spark, company_scopes=scopes, calendar_days=builders.membership_calendar(spark, 1, days),
        roster_entries=builders.roster(spark, [("E1", "A", "North Campus", hired, hired, None)] * 2),
        leave_entries=builders.leaves(spark, [("E1", "A", dt.date(2022, 10, 3), dt.date(2022, 10, 5))]),
        time_off_entries=builders.time_off(spark, [("E1", "A", [(d, 8) for d in DAYS])] * 2)), fall_years=[2022, 2023])


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_a_detail_date_is_parsed_once_however_often_it_is_used(run):
    rows = reports.time_off_rows(run.inputs.time_off_entries)
    used = rows.where(F.month("time_off_date") + F.year("time_off_date") > 2000).select(F.quarter("time_off_date"), "time_off_date")
    assert _plan(used).count("RLIKE") == 1 and used.count() == 4


def test_time_off_types_are_moved_only_for_reports_by_type(run):
    keys = [line.split("functions=")[0] for line in _plan(run.time_off_days).splitlines() if "Aggregate(keys=" in line]
    assert keys and not any("time_off_type" in line for line in keys)
    found = absence_causes(run).where("kind = 'time off'").collect()
    assert [(r["fall_year"], r["time_off_type"], r["days"]) for r in found] == [(2022, "Sick", 2.0)]


def test_the_roster_is_not_moved_once_for_every_school_year(run):
    shuffles = [line for line in _plan(run.members).splitlines() if "Exchange hashpartitioning" in line]
    assert len(shuffles) == 1 and "fall_year" not in shuffles[0]
    assert sorted((r["fall_year"], r["emp_id"]) for r in run.members.collect()) == [(2022, "E1"), (2023, "E1")]
