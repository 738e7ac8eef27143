"""Leaves and time off of each employee in a school year.

Leaves become spans of working-day ordinals. Time off is counted only outside leaves:
removing it is an interval anti-join from each time-off day to the same employee's leave
spans. Time off is first combined per employee and day, so an employee with a huge
number of entries (a pooled substitute account, say) reaches the range join as at most
one row per day of the year.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rollbook.functions.dates import calendar_fall_year
from rollbook.functions.fields import close_open_leave, leave_length
from rollbook.operators.calendars import Calendars, ordinal_of, snap
from rollbook.sources.reports import LEAVE_COLUMNS, TIME_OFF_COLUMNS, distinct_details

KEY = ("company", "fall_year", "emp_id")
DAY_KEY = KEY + ("time_off_date",)
# Time off is dealt to tasks by employee and quarter of the calendar year: leaves then meet it where it is,
# and an employee with a huge number of entries does not end up in one task.
QUARTER = "quarter"


def leave_spans(leaves: DataFrame, calendars: Calendars, as_of,
                count_spanning: bool = False) -> DataFrame:
    """Leaves touching each school year, closed, clipped and snapped to ordinals.

    `leaves` is the flattened leave report. An open leave ends on `as_of`. Kept when
    first < L and last > F, except leaves covering the whole year (first < F and last > L)
    unless `count_spanning`. A start before F counts from ordinal 1, an end after L at N;
    other ends are snapped. A start after the end leaves start_ordinal null.
    """
    closed = leaves.withColumn("last_day", close_open_leave("actual_last_day", as_of))
    # Only the year's limits go through the de-duplication; its lookup arrays come after it.
    rows = calendars.attach_limits(closed.where(F.col("first_day").isNotNull()))
    first, last = F.col("first_day"), F.col("last_day")
    spanning = (first < F.col("f_day")) & (last > F.col("l_day"))
    keep = (first < F.col("l_day")) & (last > F.col("f_day"))
    if not count_spanning:
        keep = keep & ~spanning
    rows = rows.where(keep)
    # Duplicates are judged after closing: an open leave equals one that ends on as_of.
    dedup_cols = ["company", "fall_year"] + [c for c in LEAVE_COLUMNS if c not in ("company", "actual_last_day")] + ["last_day"]
    rows = calendars.attach(rows.select(*dedup_cols).distinct(), on=("company", "fall_year"))
    starts_before = first < F.col("f_day")
    ends_after = last > F.col("l_day")
    rows = rows.withColumn("span_first", F.when(starts_before, first).otherwise(snap(first)))
    rows = rows.withColumn("span_last", F.when(ends_after, last).otherwise(snap(last)))
    start = F.when(starts_before, F.lit(1)).otherwise(ordinal_of("span_first"))
    end = F.when(ends_after, F.col("n_days")).otherwise(ordinal_of("span_last"))
    rows = rows.withColumn("start_ordinal", start).withColumn("end_ordinal", end)
    return rows.withColumn(
        "start_ordinal",
        F.when(F.col("start_ordinal") > F.col("end_ordinal"), F.lit(None).cast("int"))
        .otherwise(F.col("start_ordinal")))


def leave_days(spans: DataFrame, inclusive: bool = False) -> DataFrame:
    """Leave days per employee: sum of the span lengths; overlapping leaves each count."""
    length = leave_length(inclusive=inclusive)
    return spans.groupBy(*KEY).agg(
        F.coalesce(F.sum(length), F.lit(0)).cast("int").alias("leave_days"))


def merged_leave_days(spans: DataFrame) -> DataFrame:
    """Leave days with an employee's overlapping or touching ordinal ranges merged first."""
    ranges = spans.where(F.col("start_ordinal").isNotNull() & F.col("end_ordinal").isNotNull())
    order = Window.partitionBy(*KEY).orderBy("start_ordinal", "end_ordinal")
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    ranges = ranges.withColumn("reach", F.max("end_ordinal").over(before))
    ranges = ranges.withColumn(
        "opens", F.when(F.col("reach").isNull() | (F.col("start_ordinal") > F.col("reach")), 1)
        .otherwise(0))
    ranges = ranges.withColumn("piece", F.sum("opens").over(order.rowsBetween(
        Window.unboundedPreceding, Window.currentRow)))
    merged = ranges.groupBy(*KEY, "piece").agg(
        F.min("start_ordinal").alias("start_ordinal"), F.max("end_ordinal").alias("end_ordinal"))
    totals = merged.groupBy(*KEY).agg(
        F.sum(leave_length()).cast("int").alias("leave_days"),
        F.count(F.lit(1)).cast("int").alias("merged_ranges"))
    people = spans.select(*KEY).distinct()
    return (people.join(totals, list(KEY), "left")
            .select(*KEY, F.coalesce("leave_days", F.lit(0)).alias("leave_days"),
                    F.coalesce("merged_ranges", F.lit(0)).alias("merged_ranges")))


def clip_leave_spans(spans: DataFrame, employment: DataFrame) -> DataFrame:
    """Leave ordinal ranges intersected with the employee's final membership span."""
    span = employment.select(*KEY, F.col("start_ordinal").alias("emp_start"),
                             F.col("end_ordinal").alias("emp_end"))
    joined = spans.join(span, list(KEY), "left")
    s = F.greatest("start_ordinal", "emp_start")
    e = F.least("end_ordinal", "emp_end")
    valid = (F.col("start_ordinal").isNotNull() & F.col("end_ordinal").isNotNull()
             & F.col("emp_start").isNotNull() & F.col("emp_end").isNotNull() & (s <= e))
    return (joined.withColumn("start_ordinal", F.when(valid, s))
            .withColumn("end_ordinal", F.when(valid, e)))


def time_off_in_year(time_off: DataFrame, calendars: Calendars, columns=TIME_OFF_COLUMNS) -> DataFrame:
    """`columns` of the distinct time-off details dated in [F, L] of their company's school year.

    `time_off` is the exploded detail rows (not yet de-duplicated). Each date belongs to
    at most one school year, so rows join their own year's bounds instead of meeting
    every year; the filter runs before the de-duplication shuffle.
    """
    dated = time_off.select(*TIME_OFF_COLUMNS).withColumn(
        "fall_year", calendar_fall_year("time_off_date"))
    rows = calendars.attach(dated, on=("company", "fall_year"))
    rows = rows.where((F.col("time_off_date") >= F.col("f_day"))
                      & (F.col("time_off_date") <= F.col("l_day")))
    rows = _with_quarter(rows)
    return distinct_details(rows, ("company", "fall_year", QUARTER, *[c for c in columns if c != "company"]), near=(*KEY, QUARTER))


def _with_quarter(rows: DataFrame) -> DataFrame:
    return rows if QUARTER in rows.columns else rows.withColumn(QUARTER, F.quarter("time_off_date"))


def _leave_ranges(spans: DataFrame) -> DataFrame:
    return spans.where(F.col("span_first") <= F.col("span_last")).select(
        *KEY, "span_first", "span_last")


def daily_time_off(in_year: DataFrame) -> DataFrame:
    """Time off combined per employee and day: net hours and detail count."""
    return _with_quarter(in_year).groupBy(*DAY_KEY, QUARTER).agg(F.sum("total_units").alias("hours"),
                                                                  F.count(F.lit(1)).alias("details"))


def _inside_leave(time_off: DataFrame, spans: DataFrame):
    """Leave ranges, once for each quarter of the calendar year that they touch, and when a day is inside one."""
    first, last = (F.year(c) * 4 + F.quarter(c) - 1 for c in ("span_first", "span_last"))
    touched = F.explode(F.sequence(first, F.least(last, first + 3)))
    leaves = _leave_ranges(spans).withColumn("_n", touched).withColumn(QUARTER, F.pmod("_n", F.lit(4)) + 1)
    inside = ((time_off["time_off_date"] >= leaves["span_first"])
              & (time_off["time_off_date"] <= leaves["span_last"]))
    return leaves, [time_off[k] == leaves[k] for k in (*KEY, QUARTER)] + [inside]


def days_outside_leave(daily: DataFrame, spans: DataFrame) -> DataFrame:
    """Employee days that fall inside none of the employee's leave spans."""
    leaves, cond = _inside_leave(daily, spans)
    return daily.join(leaves, cond, "left_anti")


def days_inside_leave(daily: DataFrame, spans: DataFrame) -> DataFrame:
    """Employee days that fall inside at least one of the employee's leave spans."""
    leaves, cond = _inside_leave(daily, spans)
    return daily.join(leaves, cond, "left_semi")


def _null_safe_join(left: DataFrame, right: DataFrame, keys, how: str) -> DataFrame:
    cond = [left[k].eqNullSafe(right[k]) for k in keys]
    joined = left.join(right, cond, how)
    if how in ("left_anti", "left_semi"):
        return joined
    return joined.drop(*[right[k] for k in keys])


def time_off_outside_leave(in_year: DataFrame, spans: DataFrame) -> DataFrame:
    """Time-off rows of the year that fall inside none of the same employee's leaves.

    Rows without an employee are in no leave.
    """
    rows = _with_quarter(in_year)
    leaves, cond = _inside_leave(rows, spans)
    return rows.join(leaves, cond, "left_anti").select(*in_year.columns)


# Buckets that one employee's time-off rows are spread over when paired with their leaves.
PAIR_SALTS = 32


def leave_time_off_pairs(in_year: DataFrame, spans: DataFrame, salts: int = PAIR_SALTS) -> DataFrame:
    """Each leave span of an employee paired with each of their time-off details of the year.

    `during` flags a detail dated inside the span. The output grows as leaves times
    details per employee; employees without leaves contribute nothing. The join is salted:
    each detail gets a bucket from a hash of its content and each leave span is repeated
    once per bucket, so an employee holding a large share of all details is paired by many
    tasks instead of one.
    """
    leaves = spans.select(*KEY, "span_first", "span_last").withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), F.lit(salts - 1))))
    details = in_year.select(*KEY, "time_off_date", "total_units")
    details = details.withColumn(
        "_salt", F.pmod(F.xxhash64(*details.columns), F.lit(salts)).cast("int"))
    pairs = leaves.join(details, list(KEY) + ["_salt"]).drop("_salt")
    during = F.coalesce((F.col("time_off_date") >= F.col("span_first"))
                        & (F.col("time_off_date") <= F.col("span_last")), F.lit(False))
    return pairs.withColumn("during", during)


def time_off_days(outside_days: DataFrame, hours_per_day: float) -> DataFrame:
    """Net time-off days per employee from the days outside leave; never below 0."""
    net = F.coalesce(F.sum("hours"), F.lit(0.0)) / F.lit(float(hours_per_day))
    return outside_days.groupBy(*KEY).agg(F.greatest(net, F.lit(0.0)).alias("time_off_days"))


def employee_hours_total(in_year: DataFrame, spans: DataFrame) -> DataFrame:
    """Each detail outside leave with the employee's total net hours of the year.

    Totals are taken over the per-day table (at most one row per employee and day) and
    joined back on the day key, so no single task receives all of one employee's rows.
    """
    outside = days_outside_leave(daily_time_off(in_year), spans)
    per_emp = Window.partitionBy(*KEY)
    totals = outside.select(*DAY_KEY, F.sum("hours").over(per_emp).alias("employee_hours"))
    return _null_safe_join(in_year, totals, DAY_KEY, "inner").select(
        *KEY, "time_off_date", "total_units", "employee_hours")


def time_off_date_range(outside_rows: DataFrame) -> DataFrame:
    """Earliest and latest remaining time-off date and row count per company and year."""
    return outside_rows.groupBy("company", "fall_year").agg(
        F.min("time_off_date").alias("first_date"), F.max("time_off_date").alias("last_date"),
        F.count(F.lit(1)).alias("rows"))


def working_day_time_off(outside_days: DataFrame, calendars: Calendars,
                         employment: DataFrame) -> DataFrame:
    """Days outside leave that are working days inside the employee's final span."""
    with_bounds = calendars.attach(outside_days, on=("company", "fall_year"))
    with_ord = with_bounds.withColumn("day_ordinal", ordinal_of("time_off_date")).select(
        *DAY_KEY, "hours", "details", "day_ordinal")
    span = employment.select(*KEY, "start_ordinal", "end_ordinal")
    joined = with_ord.join(span, list(KEY))
    return joined.where(F.col("day_ordinal").between(F.col("start_ordinal"), F.col("end_ordinal"))) \
        .select(*DAY_KEY, "hours", "details")
