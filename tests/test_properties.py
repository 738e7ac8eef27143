"""Laws that hold on the sf0.01 tables: years are independent, corrections move figures one way."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from rollbook import jobs
from rollbook.operators import absences

KEY = ["company", "fall_year", "emp_id"]


def _rows(df):
    return sorted(map(tuple, df.collect()))


def test_backfill_is_the_union_of_single_years(spark, sf001):
    years = (2022, 2024)
    together = jobs.attendance_multi_year_backfill(spark, sf001, fall_years=years)
    cols = together.columns
    apart = None
    for y in years:
        one = jobs.employee_attendance(spark, sf001, fall_year=y).select(*cols)
        apart = one if apart is None else apart.unionByName(one)
    assert _rows(together) == _rows(apart)


@pytest.fixture(scope="module")
def published(spark, sf001):
    return jobs.employee_attendance(spark, sf001).select(*KEY, "leave_days", "attendance_days")


def _joined(published, other, column):
    return published.join(other.select(*KEY, F.col(column).alias("other")), KEY)


def test_inclusive_leave_never_counts_fewer_days(spark, sf001, published):
    joined = _joined(published, jobs.attendance_inclusive_leave(spark, sf001), "leave_days")
    assert joined.count() == published.count()
    assert joined.where(F.col("other") < F.col("leave_days")).count() == 0


def test_merged_leave_never_counts_more_days(spark, sf001):
    plain = jobs.leave_days(spark, sf001)
    merged = jobs.merged_leave_days(spark, sf001)
    joined = plain.join(merged.select(*KEY, F.col("leave_days").alias("merged")), KEY)
    assert joined.count() == plain.count()
    assert joined.where(F.col("merged") > F.col("leave_days")).count() == 0


def test_clipping_never_adds_leave_and_only_reversals_lower_attendance(spark, sf001, published):
    clipped = jobs.attendance_clipped_to_employment(spark, sf001)
    leave = _joined(published, clipped, "leave_days")
    assert leave.count() == published.count()
    assert leave.where(F.col("other") > F.col("leave_days")).count() == 0
    # Dropping a reversal (negative hours) on a non-working day raises the net time off, so
    # attendance can only fall for employees who have reversals.
    reversed_ = (jobs.time_off_in_year(spark, sf001).where(F.col("total_units") < 0)
                 .select(*KEY).distinct())
    att = _joined(published, clipped, "attendance_days").join(reversed_, KEY, "left_anti")
    assert att.where(F.col("other") < F.col("attendance_days") - 1e-9).count() == 0


def test_time_off_inside_and_outside_leave_partition_the_year(spark, sf001):
    run = jobs._run(spark, sf001)
    daily = absences.daily_time_off(run.time_off_in_year)
    outside = absences.days_outside_leave(daily, run.leave_spans)
    inside = absences.days_inside_leave(daily, run.leave_spans)
    assert outside.count() + inside.count() == daily.count()
    assert outside.join(inside, KEY + ["time_off_date"]).count() == 0


def test_a_cut_after_every_landing_changes_nothing(spark, sf001):
    assert jobs.late_landing_impact(spark, sf001, cut=dt.datetime(2100, 1, 1)).count() == 0


def test_union_distinct_of_a_set_with_itself_is_the_set(spark, sf001):
    twice = jobs.union_distinct(spark, sf001, fall_years=(2024, 2024))
    once = jobs.dropped_employees(spark, sf001, fall_year=2024).select(*twice.columns).distinct()
    assert _rows(twice) == _rows(once)


def test_outside_rows_and_flagged_rows_partition_the_year(spark, sf001):
    in_year = jobs.time_off_in_year(spark, sf001)
    outside = jobs.time_off_outside_leave(spark, sf001)
    flagged = (jobs.leave_time_off_pairs(spark, sf001).where("during")
               .select(*KEY, "time_off_date").distinct())
    inside = in_year.join(flagged, KEY + ["time_off_date"], "left_semi")
    assert outside.count() + inside.count() == in_year.count()
    assert _rows(outside.unionByName(inside)) == _rows(in_year)
