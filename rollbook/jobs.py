"""Ready-to-run jobs: each takes a session and the folder of input tables.

Every job reads the whole input tables in `folder` (`<folder>/<table>.parquet`) and
returns a lazy DataFrame with its published columns. Parameters default to the values
in `rollbook.settings`; pass others by keyword.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollbook.functions.dates import academic_fall_year
from rollbook.functions.dates import parse_report_date as date_expr
from rollbook.functions.dates import school_year_label as label_expr
from rollbook.functions.fields import close_open_leave as close_open_leave_expr
from rollbook.functions.fields import leave_key as leave_key_expr
from rollbook.functions.fields import leave_length as length_expr
from rollbook.functions.fields import nested_value as nested_value_expr
from rollbook.operators import absences, calendars, employment, loads, metrics
from rollbook.plans import absence_reports, audits, presence
from rollbook.plans.attendance import ATTENDANCE_COLUMNS, AttendanceRun
from rollbook.plans.refresh import ATTENDANCE_TABLE, accumulate_dropped_audit, weekly_refresh
from rollbook.settings import (BACKFILL_FALL_YEARS, DEFAULT_AS_OF, DEFAULT_CUT, DEFAULT_HOURS_PER_DAY,
                               as_date, fall_year_of, work_folder)
from rollbook.sources import calendar_db, reports, sinks
from rollbook.sources.releases import Releases
from rollbook.sources.tables import Inputs

KEY = ("company", "fall_year", "emp_id")


def _run(spark: SparkSession, folder: str, as_of=DEFAULT_AS_OF, fall_year=None, **options) -> AttendanceRun:
    return AttendanceRun(Inputs(spark, folder), as_of, fall_year, **options)


# calendars

def scope_calendar(spark: SparkSession, folder: str, as_of=DEFAULT_AS_OF, fall_year=None) -> DataFrame:
    """Working days of every company's school year, numbered in date order."""
    return _run(spark, folder, as_of, fall_year).calendars.calendar.select(
        "company", "fall_year", "cal_date", "ordinal")


def calendar_ordinals(spark: SparkSession, folder: str, fall_years=BACKFILL_FALL_YEARS) -> DataFrame:
    """Working days of every company and every backfill school year, numbered from 1."""
    i = Inputs(spark, folder)
    return calendars.scope_calendar(i.company_scopes, i.calendar_days, i.instructional_days,
                                    fall_years).select("company", "fall_year", "cal_date", "ordinal")


def membership_calendar(spark: SparkSession, folder: str, school_id: int | None = None,
                        fall_year: int | None = None) -> DataFrame:
    """One school's membership days in a school year; without a school, those of every school.
    The school year defaults to the run date's."""
    i = Inputs(spark, folder)
    year = fall_year if fall_year is not None else fall_year_of(DEFAULT_AS_OF)
    return calendars.membership_calendar(i.calendar_days, year, school_id).select("school_id", "cal_date")


def instructional_calendar(spark: SparkSession, folder: str, district_code: str | None = None,
                           fall_year: int | None = None) -> DataFrame:
    """One district's instructional days in a school year, each date once; without a district,
    those of every district."""
    i = Inputs(spark, folder)
    year = fall_year if fall_year is not None else fall_year_of(DEFAULT_AS_OF)
    return calendars.instructional_calendar(i.instructional_days, year, district_code).select("district_code", "cal_date")


def calendar_bounds(spark: SparkSession, folder: str, as_of=DEFAULT_AS_OF, fall_year=None) -> DataFrame:
    """Per company and school year: F, Z, the cutoff L, its ordinal N and the year label."""
    return calendars.calendar_bounds_view(_run(spark, folder, as_of, fall_year).calendars.all_bounds)


def school_year_label(spark: SparkSession, folder: str, fall_years=BACKFILL_FALL_YEARS) -> DataFrame:
    """Year label of each company's calendar for each school year."""
    cal = calendar_ordinals(spark, folder, fall_years)
    span = cal.groupBy("company", "fall_year").agg(F.min("cal_date").alias("a"), F.max("cal_date").alias("b"))
    return span.select("company", "fall_year",
                       label_expr(F.year("a"), F.year("b")).alias("school_year"))


def scope_readiness(spark: SparkSession, folder: str, as_of=DEFAULT_AS_OF,
                    fall_years=BACKFILL_FALL_YEARS) -> DataFrame:
    """Whether each company and school year can be computed, with the reason when not."""
    i = Inputs(spark, folder)
    cal = calendars.scope_calendar(i.company_scopes, i.calendar_days, i.instructional_days, fall_years)
    stats = cal.groupBy("company", "fall_year").agg(
        F.count(F.lit(1)).alias("days"),
        F.count(F.when(F.month("cal_date") == 8, 1)).alias("august_days"))
    grid = i.company_scopes.select(
        "company", F.explode(F.array(*[F.lit(int(y)) for y in fall_years])).alias("fall_year"))
    out = grid.join(stats, ["company", "fall_year"], "left")
    days = F.coalesce("days", F.lit(0)).cast("bigint")
    ready = (days > 0) & (F.coalesce("august_days", F.lit(0)) > 0)
    reason = (F.when(ready, F.lit(None).cast("string"))
              .when(days == 0, F.lit("no calendar days")).otherwise(F.lit("no August day")))
    return out.select("company", "fall_year", ready.alias("ready"), reason.alias("reason"), days.alias("days"))


def sql_scan(spark: SparkSession, folder: str, fall_years=BACKFILL_FALL_YEARS) -> DataFrame:
    """Membership and instructional days of the companies' schools and districts, read by query.

    The calendar tables in `folder` stand in for the school database: the same query text
    that a JDBC read sends runs through Spark SQL, and its filters reach the Parquet scan.
    """
    i = Inputs(spark, folder)
    db = calendar_db.CalendarDatabase.tables(spark, i.calendar_days, i.instructional_days)
    return calendar_db.scope_calendar_sources(db, i.company_scopes, fall_years)


# report ingest

def flatten_roster(spark: SparkSession, folder: str) -> DataFrame:
    """One typed row per distinct roster entry."""
    return reports.flatten_roster(Inputs(spark, folder).roster_entries)


def flatten_leaves(spark: SparkSession, folder: str) -> DataFrame:
    """One typed row per distinct leave entry."""
    return reports.flatten_leaves(Inputs(spark, folder).leave_entries)


def explode_time_off(spark: SparkSession, folder: str) -> DataFrame:
    """One typed row per distinct time-off detail."""
    return reports.explode_time_off(Inputs(spark, folder).time_off_entries)


def report_date_validation(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Write report rows whose dates cannot be read or whose employee ID is missing to the
    quarantine table, and return that table. The attendance job leaves these rows out."""
    i = Inputs(spark, folder)
    path = output or work_folder(spark, "quarantine")
    problems = reports.date_problems(i.roster_entries, i.leave_entries, i.time_off_entries)
    problems.write.mode("overwrite").parquet(path)
    return spark.read.schema(problems.schema).parquet(path)


def parse_report_date(spark: SparkSession, folder: str) -> DataFrame:
    """Every distinct raw report date text with its parsed date and validity."""
    i = Inputs(spark, folder)
    return reports.report_date_texts(i.roster_entries, i.leave_entries, i.time_off_entries)


def nested_value(spark: SparkSession, folder: str) -> DataFrame:
    """The roster's nested fields resolved to one text each."""
    r = Inputs(spark, folder).roster_entries
    distinct = r.select("emp_id", "company", "source_file", "worker", "location", "worker_type",
                        "time_type").distinct()
    return distinct.select(
        "emp_id", "company", "source_file", nested_value_expr("worker").alias("worker"),
        nested_value_expr("location").alias("location"),
        nested_value_expr("worker_type").alias("employee_type"),
        nested_value_expr("time_type").alias("time_type"))


def academic_year(spark: SparkSession, folder: str) -> DataFrame:
    """Fall year, spring year and label of every distinct time-off detail date."""
    days = explode_time_off(spark, folder).select(F.col("time_off_date").alias("cal_date")).distinct()
    fall = academic_fall_year("cal_date")
    return days.select("cal_date", fall.cast("int").alias("fall_year"),
                       (fall + 1).cast("int").alias("spring_year"),
                       label_expr(fall, fall + 1).alias("label"))


def company_filter(spark: SparkSession, folder: str, companies=None) -> DataFrame:
    """Rows of the chosen companies in the three flattened reports.

    Names match exactly; an empty list keeps nothing. Without a list, every row is kept.
    """
    i = Inputs(spark, folder)
    parts = [("roster", reports.flatten_roster(i.roster_entries)),
             ("leaves", reports.flatten_leaves(i.leave_entries)),
             ("time_off", reports.explode_time_off(i.time_off_entries, ("company", "emp_id", "time_off_date", "total_units")))]
    out = None
    for name, df in parts:
        kept = df
        if companies is not None:
            names = [str(c) for c in companies]
            kept = df.where(F.col("company").isin(names) if names else F.lit(False))
        rows = kept.select(F.lit(name).alias("report"), "company", "emp_id")
        out = rows if out is None else out.unionByName(rows)
    return out


def distinct_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Each distinct flattened leave once, with the number of copies landed."""
    rows = reports.leave_rows(Inputs(spark, folder).leave_entries).select(*reports.LEAVE_COLUMNS)
    counted = rows.groupBy(*reports.LEAVE_COLUMNS).agg(F.count(F.lit(1)).alias("copies"))
    return counted.select("emp_id", "company", "first_day", "actual_last_day", "estimated_last_day",
                          "total_days", "copies")


def leave_key(spark: SparkSession, folder: str) -> DataFrame:
    """Text key of each leave (employee ID, space, first day) and how many leaves share it."""
    leaves = reports.flatten_leaves(Inputs(spark, folder).leave_entries).where(
        F.col("emp_id").isNotNull() & F.col("first_day").isNotNull())
    return leaves.groupBy("emp_id", "first_day").agg(F.count(F.lit(1)).alias("leaves")).select(
        "emp_id", "first_day", leave_key_expr().alias("leave_key"), "leaves")


def close_open_leave(spark: SparkSession, folder: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Every leave with its last day, the run date while still open."""
    leaves = reports.flatten_leaves(Inputs(spark, folder).leave_entries)
    return leaves.select("emp_id", "first_day", "actual_last_day",
                         close_open_leave_expr("actual_last_day", as_date(as_of)).alias("closed_last_day"),
                         F.col("actual_last_day").isNull().alias("was_open"))


# attendance steps

def nearest_working_day(spark: SparkSession, folder: str, as_of=DEFAULT_AS_OF, fall_year=None) -> DataFrame:
    """Each distinct roster, leave and time-off date snapped to its company's nearest working day.

    Every date value is read on its own: an unreadable value is skipped without dropping
    the other dates of its report row.
    """
    run = _run(spark, folder, as_of, fall_year)
    i = run.inputs
    r, lv = i.roster_entries, i.leave_entries
    leave_company = F.col("worker_group.company.instance")
    details = i.time_off_entries.select(F.col("company.descriptor").alias("company"),
                                        F.explode("details.date").alias("day"))

    def each(*names: str):
        """Every date of a row, so that each report is read once."""
        return F.explode(F.array(*map(date_expr, names))).alias("input_date")

    dates = (r.select("company", each("hire_date", "term_date", "original_hire"))
             .unionByName(lv.select(leave_company.alias("company"), each("first_day", "actual_last_day")))
             .unionByName(details.select("company", date_expr("day").alias("input_date"))))
    return calendars.nearest_working_day(run.calendars, dates)


def ordinal_lookup(spark: SparkSession, folder: str, as_of=DEFAULT_AS_OF, fall_year=None) -> DataFrame:
    """Working-day ordinal of each distinct in-year time-off date; null for other days."""
    run = _run(spark, folder, as_of, fall_year)
    dates = run.time_off_in_year.select("company", "fall_year", "time_off_date").distinct()
    return run.calendars.attach(dates, on=("company", "fall_year")).select(
        "company", "fall_year", "time_off_date", calendars.ordinal_of("time_off_date").alias("ordinal"))


def calendar_cutoff(spark: SparkSession, folder: str, as_of=DEFAULT_AS_OF, fall_years=BACKFILL_FALL_YEARS) -> DataFrame:
    """Per company and school year: the cutoff L, its day count N, and whether the year is past."""
    run = _run(spark, folder, as_of, list(fall_years))
    past = F.year("z_day") < F.lit(fall_year_of(run.as_of) + 1)
    return run.calendars.all_bounds.select("company", "fall_year", "z_day", "l_day", "n_days",
                                           past.alias("past_year"))


def drop_prior_terminations(spark: SparkSession, folder: str, as_of=DEFAULT_AS_OF, fall_year=None) -> DataFrame:
    """Roster rows of each scope without employees who left before the year's first August day."""
    return _run(spark, folder, as_of, fall_year).kept.select(
        "company", "fall_year", "emp_id", "worker", "location", "title", "original_hire", "hire_date",
        "term_date")


def employment_spans(spark: SparkSession, folder: str, as_of=DEFAULT_AS_OF, fall_year=None) -> DataFrame:
    """First and last working-day ordinal of each employee, before the rehire and termination fixes."""
    return _run(spark, folder, as_of, fall_year).spans.select(
        "company", "fall_year", "emp_id", "original_hire", "hire_date", "term_date", "start_ordinal",
        "end_ordinal")


def hired_before_year_end(spark: SparkSession, folder: str, as_of=DEFAULT_AS_OF, fall_year=None) -> DataFrame:
    """Employees whose snapped original hire is before the year's last working day."""
    return _run(spark, folder, as_of, fall_year).hired.select(
        "company", "fall_year", "emp_id", "original_hire", "start_ordinal", "end_ordinal")


DROPPED_COLUMNS = ("school_year", "company", "fall_year", "emp_id", "worker", "location", "title",
                   "original_hire", "hire_date", "term_date", "start_ordinal", "end_ordinal")


def find_rehires(spark: SparkSession, folder: str, as_of=DEFAULT_AS_OF, fall_year=None) -> DataFrame:
    """Employees rehired inside the school year, with their dates before snapping."""
    return _run(spark, folder, as_of, fall_year).hired.where(employment.is_rehire()).select(
        "company", "fall_year", "emp_id", "original_hire", "hire_date", "term_date")


def find_terminations(spark: SparkSession, folder: str, as_of=DEFAULT_AS_OF, fall_year=None) -> DataFrame:
    """Employees who left inside the school year (after the rehire fix), dates before snapping."""
    return _run(spark, folder, as_of, fall_year).rehires.where(employment.is_termination()).select(
        "company", "fall_year", "emp_id", "original_hire", "hire_date", "term_date")


def drop_unresolved_starts(spark: SparkSession, folder: str, as_of=DEFAULT_AS_OF, fall_year=None) -> DataFrame:
    """Final spans of the employees whose start ordinal is known (the others are dropped)."""
    return _run(spark, folder, as_of, fall_year).members.select(
        "company", "fall_year", "emp_id", "start_ordinal", "end_ordinal")


def attach_totals(spark: SparkSession, folder: str, as_of=DEFAULT_AS_OF, fall_year=None) -> DataFrame:
    """Final spans with each employee's leave and time-off totals, 0 where none."""
    run = _run(spark, folder, as_of, fall_year)
    return metrics.attach_totals(run.members, run.leave_days, run.time_off_days).select(
        "company", "fall_year", "emp_id", "start_ordinal", "end_ordinal", "leave_days", "time_off_days")


def dropped_employees(spark: SparkSession, folder: str, as_of=DEFAULT_AS_OF, fall_year=None) -> DataFrame:
    """Audit of employees removed for an original hire on or after the year's last day, or none."""
    return _run(spark, folder, as_of, fall_year).dropped.select(*DROPPED_COLUMNS)


def adjust_rehires(spark: SparkSession, folder: str, as_of=DEFAULT_AS_OF, fall_year=None) -> DataFrame:
    """Spans restarted at the snapped rehire date for employees rehired inside the year."""
    return _run(spark, folder, as_of, fall_year).rehires.select(
        "company", "fall_year", "emp_id", "hire_date", "start_ordinal", "end_ordinal", "rehired")


def adjust_terminations(spark: SparkSession, folder: str, as_of=DEFAULT_AS_OF, fall_year=None) -> DataFrame:
    """Spans ended at the snapped termination day for employees who left inside the year."""
    return _run(spark, folder, as_of, fall_year).final_spans.select(
        "company", "fall_year", "emp_id", "term_date", "start_ordinal", "end_ordinal", "terminated")


def adjust_leaver_hires(spark: SparkSession, folder: str, as_of=DEFAULT_AS_OF, fall_year=None) -> DataFrame:
    """Spans of in-year leavers run from their snapped hire date to the cutoff instead of ending."""
    return employment.restart_leavers(_run(spark, folder, as_of, fall_year).rehires).select(
        "company", "fall_year", "emp_id", "hire_date", "term_date", "start_ordinal", "end_ordinal", "moved")


def repair_spans(spark: SparkSession, folder: str, as_of=DEFAULT_AS_OF, fall_year=None) -> DataFrame:
    """Employment spans with missing ordinals filled by snapping, defaulting to the cutoff."""
    return employment.repair_spans(_run(spark, folder, as_of, fall_year).spans)


def patch_rows(spark: SparkSession, folder: str, as_of=DEFAULT_AS_OF, fall_year=None) -> DataFrame:
    """Employment spans overwritten with the non-null values of the rehire and termination fixes."""
    run = _run(spark, folder, as_of, fall_year)
    cols = ("hire_date", "term_date", "start_ordinal", "end_ordinal")
    base = run.spans.select(*KEY, *cols)
    patches = run.final_spans.select(*KEY, *cols)
    return employment.patch_rows(base, patches, KEY, cols)


def leave_spans(spark: SparkSession, folder: str, as_of=DEFAULT_AS_OF, fall_year=None) -> DataFrame:
    """Leaves touching the school year, closed, clipped and snapped to working-day ordinals."""
    return _run(spark, folder, as_of, fall_year).leave_spans.select(
        "company", "fall_year", "emp_id", "first_day", "last_day", "span_first", "span_last",
        "start_ordinal", "end_ordinal")


def leaves_in_year(spark: SparkSession, folder: str, as_of=DEFAULT_AS_OF, fall_year=None) -> DataFrame:
    """Leaves kept for each school year: closed at the run date, touching the year, not
    covering all of it, each distinct leave once; dates before snapping."""
    return _run(spark, folder, as_of, fall_year).leave_spans.select(
        "company", "fall_year", "emp_id", "first_day", "last_day")


def leave_length(spark: SparkSession, folder: str, as_of=DEFAULT_AS_OF, fall_year=None) -> DataFrame:
    """Day count of each snapped leave span."""
    return _run(spark, folder, as_of, fall_year).leave_spans.select(
        "company", "fall_year", "emp_id", "span_first", "span_last", "start_ordinal", "end_ordinal",
        length_expr().alias("length"))


def leave_days(spark: SparkSession, folder: str, as_of=DEFAULT_AS_OF, fall_year=None) -> DataFrame:
    """Total leave days per employee and school year."""
    return _run(spark, folder, as_of, fall_year).leave_days


def merged_leave_days(spark: SparkSession, folder: str, as_of=DEFAULT_AS_OF, fall_year=None) -> DataFrame:
    """Leave days with overlapping or touching leaves merged before counting."""
    return _run(spark, folder, as_of, fall_year, merge_overlaps=True).leave_days


PUBLISHED_DETAIL = ("emp_id", "time_off_date", "time_off_type", "total_units", "worker", "location")


def time_off_in_year(spark: SparkSession, folder: str, as_of=DEFAULT_AS_OF, fall_year=None) -> DataFrame:
    """Distinct time-off details dated inside the school year up to the cutoff."""
    run = _run(spark, folder, as_of, fall_year)
    return absences.time_off_in_year(run.time_off, run.calendars, PUBLISHED_DETAIL).select(
        "company", "fall_year", "emp_id", "time_off_date", "time_off_type", "total_units", "worker",
        "location")


def leave_time_off_pairs(spark: SparkSession, folder: str, as_of=DEFAULT_AS_OF, fall_year=None) -> DataFrame:
    """Each employee's leave spans paired with their time off of the year, flagged when inside."""
    run = _run(spark, folder, as_of, fall_year)
    return absences.leave_time_off_pairs(run.time_off_in_year, run.leave_spans).select(
        "company", "fall_year", "emp_id", "span_first", "span_last", "time_off_date", "total_units",
        "during")


def time_off_outside_leave(spark: SparkSession, folder: str, as_of=DEFAULT_AS_OF, fall_year=None) -> DataFrame:
    """Time off of the year that falls inside none of the employee's leaves."""
    run = _run(spark, folder, as_of, fall_year)
    in_year = absences.time_off_in_year(run.time_off, run.calendars, PUBLISHED_DETAIL)
    return absences.time_off_outside_leave(in_year, run.leave_spans).select(
        "company", "fall_year", "emp_id", "time_off_date", "time_off_type", "total_units", "worker",
        "location")


def time_off_days(spark: SparkSession, folder: str, as_of=DEFAULT_AS_OF, fall_year=None,
                  hours_per_day: float = DEFAULT_HOURS_PER_DAY) -> DataFrame:
    """Net time-off days per employee outside leaves."""
    return _run(spark, folder, as_of, fall_year, hours_per_day=hours_per_day).time_off_days


def employee_hours_total(spark: SparkSession, folder: str, as_of=DEFAULT_AS_OF, fall_year=None) -> DataFrame:
    """Each time-off detail outside leave with the employee's net hours for the year."""
    run = _run(spark, folder, as_of, fall_year)
    return absences.employee_hours_total(run.time_off_in_year, run.leave_spans)


def time_off_date_range(spark: SparkSession, folder: str, as_of=DEFAULT_AS_OF, fall_year=None) -> DataFrame:
    """Earliest and latest time-off date left after removing time off inside leaves."""
    return absences.time_off_date_range(_run(spark, folder, as_of, fall_year).time_off_outside_leave)


def attendance_metrics(spark: SparkSession, folder: str, as_of=DEFAULT_AS_OF, fall_year=None) -> DataFrame:
    """Membership days, attendance days and percent per employee."""
    return _run(spark, folder, as_of, fall_year).metrics.select(
        "company", "fall_year", "emp_id", "leave_days", "time_off_days", "membership_days",
        "attendance_days", "attendance_pct")


def recode_location(spark: SparkSession, folder: str) -> DataFrame:
    """Short name of each roster location; unmapped names give null."""
    i = Inputs(spark, folder)
    rows = reports.flatten_roster(i.roster_entries).where(F.col("emp_id").isNotNull()).select(
        "company", "emp_id", "location").distinct()
    return metrics.recode_location(rows, i.location_codes).select(
        "company", "emp_id", "location", "short_location")


def employee_attendance(spark: SparkSession, folder: str, as_of=DEFAULT_AS_OF, fall_year=None) -> DataFrame:
    """Attendance of every employee of every company for one school year, as published."""
    return _run(spark, folder, as_of, fall_year).attendance


def attendance_multi_year_backfill(spark: SparkSession, folder: str, as_of=DEFAULT_AS_OF,
                                   fall_years=BACKFILL_FALL_YEARS, output: str | None = None) -> DataFrame:
    """Compute attendance for every company and backfill school year in one plan, write it
    partitioned by company and fall year, and return it as read back."""
    path = output or work_folder(spark, "attendance_backfill")
    rows = _run(spark, folder, as_of, list(fall_years)).attendance
    sinks.replace_partitions(rows, path, ["company", "fall_year"])
    return spark.read.schema(rows.schema).parquet(path).select(
        "school_year", "fall_year", "emp_id", "company", "start_ordinal", "end_ordinal", "leave_days",
        "time_off_days", "membership_days", "attendance_days", "attendance_pct")


def attendance_inclusive_leave(spark: SparkSession, folder: str, as_of=DEFAULT_AS_OF, fall_year=None) -> DataFrame:
    """Attendance with every leave counting its last day too."""
    return _run(spark, folder, as_of, fall_year, inclusive_leave=True).attendance.select(
        "company", "fall_year", "emp_id", "leave_days", "attendance_days", "attendance_pct")


def attendance_count_spanning_leave(spark: SparkSession, folder: str, as_of=DEFAULT_AS_OF,
                                    fall_year=None) -> DataFrame:
    """Attendance that also counts leaves covering the whole year."""
    return _run(spark, folder, as_of, fall_year, count_spanning_leave=True).attendance.select(
        "company", "fall_year", "emp_id", "leave_days", "time_off_days", "attendance_days",
        "attendance_pct")


def attendance_clipped_to_employment(spark: SparkSession, folder: str, as_of=DEFAULT_AS_OF,
                                     fall_year=None) -> DataFrame:
    """Attendance counting only absences inside the employee's own membership span."""
    return _run(spark, folder, as_of, fall_year, clip_to_employment=True).attendance.select(
        "company", "fall_year", "emp_id", "leave_days", "time_off_days", "attendance_days",
        "attendance_pct")


# audits

def _backfill_run(spark: SparkSession, folder: str, as_of=DEFAULT_AS_OF, fall_years=BACKFILL_FALL_YEARS) -> AttendanceRun:
    return _run(spark, folder, as_of, list(fall_years))


def headcount(spark: SparkSession, folder: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Distinct worker names and employees per company and school year of the backfill."""
    return audits.headcount(_backfill_run(spark, folder, as_of).attendance)


def year_over_year(spark: SparkSession, folder: str, as_of=DEFAULT_AS_OF,
                   fall_years=(2022, 2023, 2024)) -> DataFrame:
    """Leave and time-off days of three consecutive school years side by side."""
    backfill = _run(spark, folder, as_of, list(fall_years)).attendance
    return audits.year_over_year(backfill, fall_years)


def audit_time_off(spark: SparkSession, folder: str, as_of=DEFAULT_AS_OF, fall_year=None) -> DataFrame:
    """Published time-off days against a recount by period."""
    return audits.audit_time_off(_run(spark, folder, as_of, fall_year))


def audit_leave(spark: SparkSession, folder: str, as_of=DEFAULT_AS_OF, fall_year=None) -> DataFrame:
    """Each employee's leave lengths counted inclusively and the gap to published leave days."""
    return audits.audit_leave(_run(spark, folder, as_of, fall_year))


def attendance_accuracy_review(spark: SparkSession, folder: str, as_of=DEFAULT_AS_OF,
                               fall_year: int = 2024) -> DataFrame:
    """One reconciliation row per published employee of the school year."""
    run = _run(spark, folder, as_of, fall_year)
    three = year_over_year(spark, folder, as_of, (fall_year - 2, fall_year - 1, fall_year))
    return audits.accuracy_review(run, three)


def average_daily_attendance(spark: SparkSession, folder: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Mean number of staff present per working day, by location and by company, for every school year."""
    return presence.average_daily_attendance(_backfill_run(spark, folder, as_of))


def daily_staff_presence(spark: SparkSession, folder: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Staff of every location on every working day: members, on leave, off and present."""
    return presence.daily_staff_presence(_backfill_run(spark, folder, as_of))


def absence_causes(spark: SparkSession, folder: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Days lost to leave and to each type of time off, by location and school year."""
    return absence_reports.absence_causes(_backfill_run(spark, folder, as_of))


def absence_spells(spark: SparkSession, folder: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Every unbroken spell of absence of each employee, in working days."""
    return absence_reports.absence_spells(_backfill_run(spark, folder, as_of))


def time_off_period_audit(spark: SparkSession, folder: str, as_of=DEFAULT_AS_OF, periods=absence_reports.AUDIT_PERIODS) -> DataFrame:
    """Time-off days of every employee in the given periods, next to the published days."""
    return absence_reports.time_off_period_audit(_backfill_run(spark, folder, as_of), periods)


def time_off_load_history(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Build the time-off table from all monthly landings; one log row per load."""
    return absence_reports.time_off_load_history(Inputs(spark, folder).time_off_entries, output or work_folder(spark, "time_off_loads"))


def employee_outcome_audit(spark: SparkSession, folder: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Whether each employee of the reports was published or at which step they were dropped."""
    return audits.employee_outcomes(_backfill_run(spark, folder, as_of))


def late_landing_impact(spark: SparkSession, folder: str, as_of=DEFAULT_AS_OF, fall_year=None,
                        cut=None) -> DataFrame:
    """Employees whose attendance changes when rows landed from `cut` on (default: the run date) count."""
    when = cut if cut is not None else dt.datetime.combine(as_date(as_of), dt.time())
    return audits.late_landing_impact(_run(spark, folder, as_of, fall_year), when)


def union_distinct(spark: SparkSession, folder: str, as_of=DEFAULT_AS_OF, fall_years=(2023, 2024)) -> DataFrame:
    """Two school years' dropped-employee audits unioned by column name, each row once."""
    cols = ("school_year", "company", "fall_year", "emp_id", "original_hire", "start_ordinal", "end_ordinal")
    first, second = (_run(spark, folder, as_of, y).dropped.select(*cols) for y in fall_years)
    return first.unionByName(second, allowMissingColumns=True).distinct()


# loads and publishing

def _time_off_split(spark: SparkSession, folder: str, cut):
    entries = Inputs(spark, folder).time_off_entries
    landed = F.col("landed_at") < F.lit(cut)
    target = reports.explode_time_off(entries.where(landed), NEW_RECORD_COLUMNS)
    incoming = reports.explode_time_off(entries.where(~landed), NEW_RECORD_COLUMNS)
    return target, incoming


NEW_RECORD_COLUMNS = ("emp_id", "company", "time_off_date", "time_off_type", "total_units")


def new_records(spark: SparkSession, folder: str, cut=DEFAULT_CUT) -> DataFrame:
    """Time-off details landed from `cut` on whose key the earlier landings do not hold."""
    target, incoming = _time_off_split(spark, folder, cut)
    return loads.new_records(incoming, target).select(*NEW_RECORD_COLUMNS)


def merge_counts(spark: SparkSession, folder: str, cut=DEFAULT_CUT) -> DataFrame:
    """Keys only in the loaded table, only in the later batch, or in both, as join row counts."""
    target, incoming = _time_off_split(spark, folder, cut)
    return loads.merge_counts(target, incoming)


def varchar_widths(spark: SparkSession, folder: str, as_of=DEFAULT_AS_OF, fall_year=None) -> DataFrame:
    """Longest value of each declared text column of the attendance result and the width to declare."""
    run = _run(spark, folder, as_of, fall_year)
    columns = loads.target_columns(run.inputs.target_columns, ATTENDANCE_TABLE)
    return loads.varchar_widths(run.attendance, columns)


def conform_to_target(spark: SparkSession, folder: str, as_of=DEFAULT_AS_OF, fall_year=None) -> DataFrame:
    """The attendance result cast and ordered to the target table's declared columns."""
    run = _run(spark, folder, as_of, fall_year)
    columns = loads.target_columns(run.inputs.target_columns, ATTENDANCE_TABLE)
    return loads.conform_to_target(run.attendance, columns, {"last_update": run.as_of.isoformat()})


def typed_result_publish(spark: SparkSession, folder: str, as_of=DEFAULT_AS_OF, fall_year=None,
                         table: str | None = None, location: str | None = None, xml_reports: str | None = None,
                         database: calendar_db.CalendarDatabase | None = None) -> DataFrame:
    """Replace the published attendance table with typed, declared-width columns; read it back.

    With `xml_reports` the reports come from XML files in that folder, with `database` the
    calendars from its queries; the other tables are read from `folder`.
    """
    inputs = Inputs(spark, folder)
    if xml_reports is not None:
        inputs = inputs.with_xml_reports(xml_reports)
    if database is not None:
        years = [fall_year if fall_year is not None else fall_year_of(as_of)]
        inputs = inputs.with_reports(**database.calendar_tables(inputs.company_scopes, years))
    run = AttendanceRun(inputs, as_of, fall_year)
    columns = loads.target_columns(run.inputs.target_columns, ATTENDANCE_TABLE)
    # Staged once: the widths and the published rows both come from it.
    attendance = sinks.stage(run.attendance, work_folder(spark, "staged_attendance"))
    conformed = loads.conform_to_target(attendance, columns, {"last_update": run.as_of.isoformat()})
    widths = {r["column_name"]: r["new_width"]
              for r in loads.varchar_widths(attendance, columns).collect()}
    widths["last_update"] = next((w for n, _, w in columns if n == "last_update"), None)
    location = location or work_folder(spark, "published_attendance")
    table = table or f"published_attendance_{location.rsplit('-', 1)[-1]}"
    return sinks.replace_typed_table(spark, conformed, table, location, widths)


def attendance_weekly_refresh(spark: SparkSession, folder: str, as_of=DEFAULT_AS_OF,
                              output: str | None = None) -> DataFrame:
    """Weekly run: quarantine, attendance of the year, merged audit and run log, made current together."""
    releases = Releases(spark, output or work_folder(spark, "weekly_refresh"))
    return weekly_refresh(Inputs(spark, folder), releases, as_of).select(*ATTENDANCE_COLUMNS)


def dropped_employee_audit_accumulate(spark: SparkSession, folder: str, as_of=DEFAULT_AS_OF, fall_year=None,
                                      audit_folder: str | None = None) -> DataFrame:
    """Merge this run's dropped employees into the year's audit folder; return its content."""
    root = audit_folder or work_folder(spark, "dropped_audit")
    return accumulate_dropped_audit(_run(spark, folder, as_of, fall_year), root, f"{root}/_staging")
