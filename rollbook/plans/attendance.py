"""The attendance job: every employee of every company for one or more school years.

`AttendanceRun` wires the operators into one lazy plan. Each intermediate result is a
property, so audits and variants reuse the same steps; nothing employee-sized reaches
the driver.

Variants (all off by default, each corrects one rule of the published figures):
`inclusive_leave` counts every leave's last day; `count_spanning_leave` counts leaves
covering the whole year; `merge_overlaps` merges overlapping leaves before counting;
`clip_to_employment` counts only absences inside the employee's membership span.
"""

from __future__ import annotations

import datetime as dt
from functools import cached_property

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from rollbook.operators import absences, calendars, employment, metrics
from rollbook.settings import DEFAULT_AS_OF, DEFAULT_HOURS_PER_DAY, as_date, fall_year_of
from rollbook.sources import reports
from rollbook.sources.tables import Inputs

KEY = ("company", "fall_year", "emp_id")

ATTENDANCE_COLUMNS = (
    "school_year", "fall_year", "emp_id", "company", "location", "worker", "title",
    "original_hire", "hire_date", "term_date", "start_ordinal", "end_ordinal", "leave_days",
    "time_off_days", "membership_days", "attendance_days", "attendance_pct",
)


class AttendanceRun:
    """One run over the inputs for the given fall years and run date."""

    # What is known of each time-off detail beside its company and school year.
    detail_columns = ("emp_id", "time_off_date", "total_units")

    def __init__(self, inputs: Inputs, as_of=DEFAULT_AS_OF, fall_years=None,
                 hours_per_day: float = DEFAULT_HOURS_PER_DAY, *, inclusive_leave: bool = False,
                 count_spanning_leave: bool = False, merge_overlaps: bool = False,
                 clip_to_employment: bool = False, shared_calendars: calendars.Calendars | None = None,
                 time_off_range: Observation | None = None):
        self.inputs = inputs
        self._time_off_range = time_off_range
        self._shared_calendars = shared_calendars
        self.as_of = as_date(as_of)
        if fall_years is None:
            fall_years = [fall_year_of(self.as_of)]
        elif isinstance(fall_years, int):
            fall_years = [fall_years]
        self.fall_years = sorted({int(y) for y in fall_years})
        self.hours_per_day = float(hours_per_day)
        self.inclusive_leave = inclusive_leave
        self.count_spanning_leave = count_spanning_leave
        self.merge_overlaps = merge_overlaps
        self.clip_to_employment = clip_to_employment

    @property
    def options(self) -> dict[str, bool]:
        """The rules that this run counts by."""
        return {"inclusive_leave": self.inclusive_leave, "count_spanning_leave": self.count_spanning_leave,
                "merge_overlaps": self.merge_overlaps, "clip_to_employment": self.clip_to_employment}

    def over(self, inputs: Inputs) -> AttendanceRun:
        """The same run over other report rows, sharing this run's calendars."""
        return AttendanceRun(inputs, self.as_of, self.fall_years, self.hours_per_day, **self.options,
                             shared_calendars=self.calendars)

    def with_time_off_types(self) -> AttendanceRun:
        """The same run, in which time-off details keep their type."""
        run = self.over(self.inputs)
        run.detail_columns = (*self.detail_columns, "time_off_type")
        return run

    # calendars
    @cached_property
    def calendars(self) -> calendars.Calendars:
        """Calendars and bounds of the run's years; a run over other report rows may share them."""
        if self._shared_calendars is not None:
            return self._shared_calendars
        i = self.inputs
        return calendars.build_calendars(i.company_scopes, i.calendar_days, i.instructional_days,
                                         self.fall_years, self.as_of, i.company_count)

    # roster and spans
    @cached_property
    def roster(self) -> DataFrame:
        return reports.distinct_roster_rows(self.inputs.roster_entries)

    @cached_property
    def kept(self) -> DataFrame:
        return employment.drop_prior_terminations(self.roster, self.calendars)

    @cached_property
    def spans(self) -> DataFrame:
        return employment.employment_spans(self.kept, self.calendars)

    @cached_property
    def hired(self) -> DataFrame:
        return employment.hired_before_year_end(self.spans)

    @cached_property
    def dropped(self) -> DataFrame:
        return employment.dropped_employees(self.kept, self.spans, self.calendars)

    @cached_property
    def rehires(self) -> DataFrame:
        return employment.adjust_rehires(self.hired)

    @cached_property
    def final_spans(self) -> DataFrame:
        return employment.adjust_terminations(self.rehires)

    @cached_property
    def members(self) -> DataFrame:
        """Final spans of employees whose start is known."""
        return self.final_spans.where(F.col("start_ordinal").isNotNull())

    @cached_property
    def placed_members(self) -> DataFrame:
        """The members with the short location they are published under."""
        return metrics.recode_location(self.members.withColumnRenamed("location", "long_location"),
                                       self.inputs.location_codes, "long_location", "location")

    # leaves
    @cached_property
    def leaves(self) -> DataFrame:
        """Flattened leave rows, not yet de-duplicated: leave_spans removes repeats once,
        after closing open leaves, which also merges rows that are equal before closing."""
        return reports.leave_rows(self.inputs.leave_entries).select(*reports.LEAVE_COLUMNS)

    @cached_property
    def leave_spans(self) -> DataFrame:
        return absences.leave_spans(self.leaves, self.calendars, self.as_of,
                                    count_spanning=self.count_spanning_leave)

    @cached_property
    def leave_days(self) -> DataFrame:
        spans = self.leave_spans
        if self.clip_to_employment:
            spans = absences.clip_leave_spans(spans, self.members)
        if self.merge_overlaps:
            return absences.merged_leave_days(spans)
        return absences.leave_days(spans, inclusive=self.inclusive_leave)

    # time off
    @cached_property
    def time_off(self) -> DataFrame:
        """Time-off details of the run's school years only: every calendar day of a fall year
        lies in (1 Aug, 1 Jul], so details outside that span are dropped before exploding."""
        span = (dt.date(self.fall_years[0], 8, 1), dt.date(self.fall_years[-1] + 1, 7, 1))
        return reports.time_off_rows(self.inputs.time_off_entries, day_range=span)

    @cached_property
    def time_off_in_year(self) -> DataFrame:
        """Employee, date and hours of each distinct detail; the figures need no more."""
        return absences.time_off_in_year(self.time_off, self.calendars, self.detail_columns)

    @cached_property
    def daily_time_off(self) -> DataFrame:
        return absences.daily_time_off(self.time_off_in_year)

    @cached_property
    def days_outside_leave(self) -> DataFrame:
        days = absences.days_outside_leave(self.daily_time_off, self.leave_spans)
        if self.clip_to_employment:
            days = absences.working_day_time_off(days, self.calendars, self.members)
        if self._time_off_range is not None:
            # Taken while the attendance is written, without a job of its own.
            days = days.observe(self._time_off_range, F.min("time_off_date").alias("first_day"), F.max("time_off_date").alias("last_day"))
        return days

    @cached_property
    def time_off_outside_leave(self) -> DataFrame:
        return absences.time_off_outside_leave(self.time_off_in_year, self.leave_spans)

    @cached_property
    def time_off_days(self) -> DataFrame:
        return absences.time_off_days(self.days_outside_leave, self.hours_per_day)

    # result
    @cached_property
    def metrics(self) -> DataFrame:
        totals = metrics.attach_totals(self.members, self.leave_days, self.time_off_days)
        return metrics.attendance_metrics(totals)

    @cached_property
    def attendance(self) -> DataFrame:
        """The published attendance rows, one per company, fall year and employee."""
        rows = self.metrics.withColumnRenamed("location", "long_location")
        rows = metrics.recode_location(rows, self.inputs.location_codes, "long_location", "location")
        return rows.select(*ATTENDANCE_COLUMNS)


def employee_attendance(inputs: Inputs, as_of=DEFAULT_AS_OF, fall_year=None, **options) -> DataFrame:
    """Attendance of every employee of every company for one school year."""
    return AttendanceRun(inputs, as_of, fall_year, **options).attendance
