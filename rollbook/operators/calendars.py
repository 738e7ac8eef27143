"""Working-day calendars per school year, their bounds, and nearest-day lookups.

A scope is one (company, fall_year). Its calendar is the company's working days in
(1 Aug fall_year, 1 Jul fall_year+1], numbered from 1 in date order. Every later step
asks two questions of it: the ordinal of a date (`ordinal_of`) and the nearest working
day to a date (`snap`). Both are answered without a join per date: each scope's bounds
row carries two arrays indexed by the day offset from its first working day, so a lookup
is one array access after a single broadcast join to the bounds.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rollbook.functions.dates import calendar_fall_year, school_year_label
from rollbook.settings import broadcast_bounded, fall_year_of, materialize

SCOPE = ("company", "fall_year")
# Calendar range of a school year holds at most this many days.
MAX_DAYS_PER_YEAR = 366
# Estimated bytes of one bounds row: two arrays over the year plus a few scalars.
BOUNDS_ROW_BYTES = MAX_DAYS_PER_YEAR * 12 + 256


def _year_range_filter(col: Column, fall_years: list[int]) -> Column:
    """Coarse range on the raw timestamp so the filter reaches the Parquet scan."""
    lo = dt.datetime(min(fall_years), 8, 2)
    hi = dt.datetime(max(fall_years) + 1, 7, 2)
    return (col >= F.lit(lo)) & (col < F.lit(hi))


def _years(fall_years: Iterable[int] | int) -> list[int]:
    if isinstance(fall_years, int):
        return [fall_years]
    return sorted({int(y) for y in fall_years})


def membership_calendar(calendar_days: DataFrame, fall_years, school_id: int | None = None,
                        distinct: bool = True) -> DataFrame:
    """Membership days (membership_value = 1) per school and fall year, each once unless
    `distinct` is off (for callers that de-duplicate later anyway)."""
    years = _years(fall_years)
    days = calendar_days.where((F.col("membership_value") == 1)
                               & _year_range_filter(F.col("date_value"), years))
    if school_id is not None:
        days = days.where(F.col("school_id") == F.lit(school_id).cast("bigint"))
    days = days.select("school_id", F.to_date("date_value").alias("cal_date"))
    days = (days.withColumn("fall_year", calendar_fall_year("cal_date"))
            .where(F.col("fall_year").isin(years))
            .select("school_id", "fall_year", "cal_date"))
    return days.distinct() if distinct else days


def instructional_calendar(instructional_days: DataFrame, fall_years,
                           district_code: str | None = None, distinct: bool = True) -> DataFrame:
    """Days of type exactly 'Instructional' per district and fall year, each once unless
    `distinct` is off."""
    years = _years(fall_years)
    days = instructional_days.where((F.col("student_cal_date_type") == "Instructional")
                                    & _year_range_filter(F.col("student_cal_date"), years))
    if district_code is not None:
        days = days.where(F.col("district_code") == district_code)
    days = days.select("district_code", F.to_date("student_cal_date").alias("cal_date"))
    days = (days.withColumn("fall_year", calendar_fall_year("cal_date"))
            .where(F.col("fall_year").isin(years))
            .select("district_code", "fall_year", "cal_date"))
    return days.distinct() if distinct else days


def scope_calendar(company_scopes: DataFrame, calendar_days: DataFrame,
                   instructional_days: DataFrame, fall_years) -> DataFrame:
    """Working days of every company and fall year from the company's own calendar source.

    Columns: company, fall_year, cal_date, ordinal (1, 2, ... in date order).
    """
    years = _years(fall_years)
    scopes = company_scopes.select("company", "calendar_source", "school_id", "district_code")
    by_school = (scopes.where(F.col("calendar_source") == "membership")
                 .join(membership_calendar(calendar_days, years, distinct=False), "school_id")
                 .select("company", "fall_year", "cal_date"))
    by_district = (scopes.where(F.col("calendar_source") == "instructional")
                   .join(instructional_calendar(instructional_days, years, distinct=False), "district_code")
                   .select("company", "fall_year", "cal_date"))
    # One de-duplication for both sources (the day-type calendar repeats rows). Partitioning
    # by scope first serves both the de-duplication and the numbering window: one shuffle.
    days = by_school.unionByName(by_district).repartition(*SCOPE).distinct()
    order = Window.partitionBy(*SCOPE).orderBy("cal_date")
    return days.withColumn("ordinal", F.row_number().over(order).cast("int"))


def scope_bounds(calendar: DataFrame, as_of) -> DataFrame:
    """One row per scope with its bounds and the day-offset lookup arrays.

    first_work_day: first working day; f_day (F): first August day, null if none; z_day (Z):
    last day; l_day (L): the cutoff, Z for a year that ended before the run's school year,
    else the working day nearest `as_of`; n_days (N): ordinal of L; school_year label.
    snap_to[i] is the working day nearest first_work_day + i (ties to the later day) and
    ordinal_of[i] the ordinal of first_work_day + i when that is a working day.
    """
    as_of = dt.date.fromisoformat(str(as_of)[:10]) if not isinstance(as_of, dt.date) else as_of
    run_spring_year = fall_year_of(as_of) + 1
    order = Window.partitionBy(*SCOPE).orderBy("cal_date")
    segments = calendar.withColumn("next_day", F.lead("cal_date").over(order))
    # Each working day p owns the dates from p up to the day before the next working day q.
    days = segments.select(
        *SCOPE, "cal_date", "ordinal", "next_day",
        F.explode(F.sequence("cal_date", F.coalesce(F.date_sub("next_day", 1), "cal_date"))).alias("x"))
    nearest = F.when(F.col("next_day").isNull()
                     | (F.datediff("x", "cal_date") < F.datediff("next_day", "x")),
                     F.col("cal_date")).otherwise(F.col("next_day"))
    days = days.select(*SCOPE, "x", "cal_date", "ordinal",
                       nearest.alias("snapped"),
                       F.when(F.col("x") == F.col("cal_date"), F.col("ordinal")).alias("x_ordinal"))
    per_scope = days.groupBy(*SCOPE).agg(
        F.min("cal_date").alias("first_work_day"),
        F.max("cal_date").alias("z_day"),
        F.min(F.when(F.month("cal_date") == 8, F.col("cal_date"))).alias("f_day"),
        F.sort_array(F.collect_list(F.struct("x", "snapped", "x_ordinal"))).alias("lookup"),
    )
    per_scope = per_scope.select(
        *SCOPE, "first_work_day", "f_day", "z_day",
        F.transform("lookup", lambda e: e["snapped"]).alias("snap_to"),
        F.transform("lookup", lambda e: e["x_ordinal"]).alias("ordinal_of"),
    )
    cutoff = F.when(F.year("z_day") < run_spring_year, F.col("z_day")).otherwise(
        _snap_expr(F.lit(as_of), "first_work_day", "z_day", "snap_to"))
    bounds = per_scope.withColumn("l_day", cutoff)
    bounds = bounds.withColumn(
        "n_days", _lookup("ordinal_of", F.datediff("l_day", "first_work_day")))
    return bounds.withColumn("school_year", school_year_label(F.year("first_work_day"), F.year("z_day")))


def _lookup(array_col: str, offset: Column) -> Column:
    return F.try_element_at(F.col(array_col), offset + 1)


def _snap_expr(d: Column, first_work_day: str, z_day: str, snap_to: str) -> Column:
    clamped = F.least(F.greatest(d, F.col(first_work_day)), F.col(z_day))
    return F.when(d.isNotNull(), _lookup(snap_to, F.datediff(clamped, F.col(first_work_day))))


def snap(d) -> Column:
    """Nearest working day of the scope's whole year; dates outside go to the first or last day.

    Needs the bounds columns (first_work_day, z_day, snap_to) on the row; null stays null.
    """
    d = F.col(d) if isinstance(d, str) else d
    return _snap_expr(d, "first_work_day", "z_day", "snap_to")


def ordinal_of(d) -> Column:
    """Ordinal of a working day up to the cutoff L; null for other days and for null."""
    d = F.col(d) if isinstance(d, str) else d
    inside = d.isNotNull() & (d >= F.col("first_work_day")) & (d <= F.col("l_day"))
    return F.when(inside, _lookup("ordinal_of", F.datediff(d, F.col("first_work_day"))))


BOUNDS_COLUMNS = ("first_work_day", "f_day", "z_day", "l_day", "n_days", "school_year",
                  "snap_to", "ordinal_of")


class Calendars:
    """A run's calendars: working days, per-scope bounds and the bound on their row count.

    `bounds` holds only scopes that can be computed (they have an August day);
    `all_bounds` also holds the others, for reporting.
    """

    def __init__(self, calendar: DataFrame, all_bounds: DataFrame, max_scopes: int):
        self.calendar = calendar
        self.all_bounds = all_bounds
        self.bounds = all_bounds.where(F.col("f_day").isNotNull())
        self.max_scopes = max_scopes

    def attach(self, df: DataFrame, on=("company",), how: str = "inner") -> DataFrame:
        """Join rows to their scopes' bounds, broadcasting the bounds when their bound fits.

        On company alone a row meets every school year of its company; on company and
        fall_year it keeps its own year.
        """
        small = broadcast_bounded(self.bounds, self.max_scopes, BOUNDS_ROW_BYTES)
        return df.join(small, list(on), how)

    def attach_limits(self, df: DataFrame) -> DataFrame:
        """Join rows to the first day F and cutoff L of every school year of their company."""
        limits = self.bounds.select("company", "fall_year", "f_day", "l_day")
        return df.join(broadcast_bounded(limits, self.max_scopes, BOUNDS_ROW_BYTES), "company")


def build_calendars(company_scopes: DataFrame, calendar_days: DataFrame,
                    instructional_days: DataFrame, fall_years, as_of,
                    company_count: int) -> Calendars:
    """Calendars and bounds of every company for the given fall years."""
    years = _years(fall_years)
    calendar = scope_calendar(company_scopes, calendar_days, instructional_days, years)
    bounds = materialize(scope_bounds(calendar, as_of))
    return Calendars(calendar, bounds, company_count * len(years))


def calendar_bounds_view(bounds: DataFrame) -> DataFrame:
    """The published columns of the bounds."""
    return bounds.select("company", "fall_year", "f_day", "z_day", "l_day", "n_days", "school_year")


def nearest_working_day(calendars: Calendars, dates: DataFrame) -> DataFrame:
    """Snap each distinct (company, date) to the nearest working day of each of its school years.

    `dates` has columns company and input_date; the result has one row per company,
    fall_year and distinct input_date, with the snapped day and its distance in days.
    """
    distinct = dates.where(F.col("input_date").isNotNull()).select("company", "input_date").distinct()
    small = broadcast_bounded(calendars.all_bounds, calendars.max_scopes, BOUNDS_ROW_BYTES)
    joined = distinct.join(small, "company")
    return joined.select(
        "company", "fall_year", "input_date",
        snap("input_date").alias("snapped"),
    ).withColumn("distance_days", F.datediff("snapped", "input_date"))
