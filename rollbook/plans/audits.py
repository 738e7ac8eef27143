"""Reconciliation audits over the published attendance.

Each audit recounts a published figure from the raw steps and shows the gap, across
every employee at once (not one employee at a time).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollbook.functions.dates import round_half_even
from rollbook.plans.attendance import AttendanceRun

KEY = ("company", "fall_year", "emp_id")


def audit_time_off(run: AttendanceRun) -> DataFrame:
    """Time-off days recounted in three periods (F to 31 Dec, 1 Jan to 31 Mar, 1 Apr to L)."""
    days = run.calendars.attach(run.days_outside_leave, on=("company", "fall_year"))
    d, fy = F.col("time_off_date"), F.col("fall_year")
    dec31 = F.make_date(fy, F.lit(12), F.lit(31))
    jan1 = F.make_date(fy + 1, F.lit(1), F.lit(1))
    mar31 = F.make_date(fy + 1, F.lit(3), F.lit(31))
    apr1 = F.make_date(fy + 1, F.lit(4), F.lit(1))
    hpd = F.lit(run.hours_per_day)

    def period(cond):
        return F.coalesce(F.sum(F.when(cond, F.col("hours"))), F.lit(0.0)) / hpd

    periods = days.groupBy(*KEY).agg(
        period((d >= F.col("f_day")) & (d <= dec31)).alias("period1_days"),
        period((d >= jan1) & (d <= mar31)).alias("period2_days"),
        period((d >= apr1) & (d <= F.col("l_day"))).alias("period3_days"))
    published = run.attendance.select(*KEY, "time_off_days")
    out = published.join(periods, list(KEY), "left")
    out = out.fillna(0.0, ["period1_days", "period2_days", "period3_days"])
    total = F.col("period1_days") + F.col("period2_days") + F.col("period3_days")
    out = out.withColumn("recount", round_half_even(F.greatest(total, F.lit(0.0))))
    return out.select(*KEY, "period1_days", "period2_days", "period3_days", "recount", "time_off_days",
                      (F.col("recount") - F.col("time_off_days")).alias("gap"))


def audit_leave(run: AttendanceRun) -> DataFrame:
    """Each employee's leave lengths counted inclusively, and the gap to the published leave days."""
    spans = run.leave_spans.where(F.col("start_ordinal").isNotNull() & F.col("end_ordinal").isNotNull())
    lengths = spans.groupBy(*KEY).agg(
        F.sort_array(F.collect_list(F.col("end_ordinal") - F.col("start_ordinal") + 1)).alias("lengths"))
    lengths = lengths.withColumn(
        "inclusive_total", F.aggregate("lengths", F.lit(0), lambda acc, x: acc + x).cast("int"))
    published = run.attendance.select(*KEY, "leave_days")
    out = published.join(lengths, list(KEY))
    return out.select(*KEY, "lengths", "inclusive_total", "leave_days",
                      (F.col("inclusive_total") - F.col("leave_days")).alias("gap"))


def year_over_year(backfill: DataFrame, fall_years=(2022, 2023, 2024)) -> DataFrame:
    """Leave and time-off days of three school years side by side, for those present in all."""
    years = [int(y) for y in fall_years]
    rows = backfill.where(F.col("fall_year").isin(years))
    aggs = [F.countDistinct("fall_year").alias("_years")]
    for y in years:
        aggs.append(F.max(F.when(F.col("fall_year") == y, F.col("leave_days"))).alias(f"leave_days_{y}"))
        aggs.append(F.max(F.when(F.col("fall_year") == y, F.col("time_off_days"))).alias(f"time_off_days_{y}"))
    wide = rows.groupBy("company", "emp_id").agg(*aggs)
    return wide.where(F.col("_years") == len(years)).drop("_years")


def headcount(backfill: DataFrame) -> DataFrame:
    """Distinct worker names and employee IDs per company and school year."""
    return backfill.groupBy("company", "school_year").agg(
        F.countDistinct("worker").alias("workers"), F.countDistinct("emp_id").alias("employees"))


def accuracy_review(run: AttendanceRun, three_years: DataFrame) -> DataFrame:
    """One row per published employee: time-off recount gap, inclusive leave gap, and whether
    the employee is published in all three years of `three_years` (a year_over_year result).
    """
    published = run.attendance.select(*KEY)
    t = audit_time_off(run).select(*KEY, F.col("gap").alias("time_off_gap"))
    lv = audit_leave(run).select(*KEY, F.col("gap").alias("leave_gap"))
    present = three_years.select("company", "emp_id").distinct().withColumn("_present", F.lit(True))
    out = published.join(t, list(KEY), "left").join(lv, list(KEY), "left")
    out = out.join(present, ["company", "emp_id"], "left")
    return out.select(*KEY, F.coalesce("time_off_gap", F.lit(0.0)).alias("time_off_gap"),
                      F.coalesce("leave_gap", F.lit(0)).alias("leave_gap"),
                      F.coalesce("_present", F.lit(False)).alias("in_three_years"))


def landed_before(run: AttendanceRun, cut: dt.datetime) -> AttendanceRun:
    """The same run over only the report rows landed before `cut`."""
    i = run.inputs
    before = F.col("landed_at") < F.lit(cut)
    inputs = i.with_reports(roster_entries=i.roster_entries.where(before),
                            leave_entries=i.leave_entries.where(before),
                            time_off_entries=i.time_off_entries.where(before))
    return run.over(inputs)


def late_landing_impact(run: AttendanceRun, cut: dt.datetime) -> DataFrame:
    """Employees whose figures change when rows landed from `cut` on are included."""
    cols = ("leave_days", "time_off_days", "membership_days", "attendance_pct")
    before = landed_before(run, cut).attendance.select(*KEY, *[F.col(c).alias(f"b_{c}") for c in cols])
    after = run.attendance.select(*KEY, *[F.col(c).alias(f"a_{c}") for c in cols])
    both = before.join(after, list(KEY), "full_outer")
    changed = F.lit(False)
    for c in cols:
        changed = changed | ~F.col(f"b_{c}").eqNullSafe(F.col(f"a_{c}"))
    present_before = F.col("b_membership_days").isNotNull()
    present_after = F.col("a_membership_days").isNotNull()
    changed = changed | (present_before != present_after)
    return both.where(changed).select(
        *KEY, F.col("b_attendance_pct").alias("pct_before"), F.col("a_attendance_pct").alias("pct_after"),
        F.col("b_time_off_days").alias("time_off_before"), F.col("a_time_off_days").alias("time_off_after"))


def employee_outcomes(run: AttendanceRun) -> DataFrame:
    """What became of every employee of the reports in each school year, with all their absences.

    `outcome` names the step at which an employee was dropped, or 'published'. Everyone on the
    roster is judged for every year; people known only from absences, for the years of those.
    One aggregation over the employee keys of all steps, so absences of unpublished people stay.
    """
    def step(rows: DataFrame, name: str) -> DataFrame:
        return rows.select(*KEY, F.lit(name).alias("step"), F.lit(0).alias("leave_days"), F.lit(0.0).alias("time_off_days"))

    scopes = run.calendars.all_bounds.select("company", "fall_year")
    roster = run.roster.select("company", "emp_id").distinct().join(scopes, "company")
    steps = (step(roster, "roster").union(step(run.kept, "kept")).union(step(run.dropped, "dropped"))
             .union(step(run.members, "published"))
             .union(run.leave_days.select(*KEY, F.lit(None).cast("string"), "leave_days", F.lit(0.0)))
             .union(run.time_off_days.select(*KEY, F.lit(None).cast("string"), F.lit(0), "time_off_days")))
    found = steps.where(F.col("emp_id").isNotNull()).groupBy(*KEY).agg(
        *[F.coalesce(F.bool_or(F.col("step") == s), F.lit(False)).alias(s) for s in ("roster", "kept", "dropped", "published")],
        F.sum("leave_days").cast("int").alias("leave_days"), F.sum("time_off_days").alias("time_off_days"))
    outcome = (F.when(F.col("published"), "published").when(~F.col("roster"), "no roster row")
               .when(~F.col("kept"), "left before year").when(F.col("dropped"), "hired late or hire missing")
               .otherwise("no start day"))
    return found.select(*KEY, outcome.alias("outcome"), "leave_days", "time_off_days")
