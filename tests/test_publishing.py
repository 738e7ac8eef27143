"""Spans at the year's edges, and what the weekly refresh publishes. All employees are made up."""

import datetime as dt
import uuid

import pytest

import builders
from rollbook import jobs
from rollbook.plans.attendance import AttendanceRun

AS_OF = dt.date(2023, 9, 25)
# The first working day is a Friday, the run date a Monday.
DAYS = builders.weekdays(dt.date(2023, 8, 11), dt.date(2024, 5, 31))
STAYS = ("E0", "A", "North", "2019-08-01", "2019-08-01", None)


def _inputs(spark, rows):
    companies = ("A", "007")
    return builders.inputs(
        spark, company_scopes=spark.createDataFrame([(c, "R", "membership", 1, None) for c in companies], builders.SCOPES_DDL),
        calendar_days=builders.membership_calendar(spark, 1, DAYS), roster_entries=builders.roster(spark, rows))


def test_dates_that_snap_to_the_edge_still_move_the_span(spark):
    rows = [("FRIDAY", "A", "North", "2023-09-08", "2023-09-08", "2023-09-09"),  # hired on Friday, left on Saturday
            ("FIRST", "A", "North", "2019-08-01", "2019-08-01", "2023-08-12"),  # left the day after the first day
            ("LAST", "A", "North", "2019-08-01", "2023-09-24", "2022-05-01")]  # back the day before the run date
    found = {r["emp_id"]: r["membership_days"] for r in AttendanceRun(_inputs(spark, rows), AS_OF, 2023).attendance.collect()}
    assert found == {"FRIDAY": 1, "FIRST": 1, "LAST": 1}


def test_repeated_roster_rows_count_once(spark):
    assert AttendanceRun(_inputs(spark, [STAYS, STAYS]), AS_OF, 2023).kept.count() == 1


def test_backfill_and_quarantine_are_written(spark, sf001, tmp_path):
    rows = jobs.attendance_multi_year_backfill(spark, sf001, output=f"{tmp_path}/backfill")
    assert rows.count() == spark.read.parquet(f"{tmp_path}/backfill").count() > 0
    problems = jobs.report_date_validation(spark, sf001, output=f"{tmp_path}/quarantine")
    assert problems.count() == spark.read.parquet(f"{tmp_path}/quarantine").count() > 0
