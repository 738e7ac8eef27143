"""Staff presence: how many people a location had, and how many of them were there.

Both views start from attendance runs over whole school years. The daily view never spreads
employees over the days they worked: equal membership spans are counted first, and only those
counts are spread.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollbook.plans.attendance import KEY, AttendanceRun

PLACE = ("company", "fall_year", "location")
SUMMED = ("membership_days", "leave_days", "time_off_days", "attendance_days")


def _share(part: str, whole: str):
    """`part` in percent of `whole`: 0 when negative, null when `whole` is 0."""
    return F.when(F.col(whole) != 0, F.greatest(F.col(part) / F.col(whole) * 100.0, F.lit(0.0)))


def average_daily_attendance(run: AttendanceRun) -> DataFrame:
    """Published attendance summed per location and per company, and staff present on a mean working day.

    Employees without a published location form one group, apart from the company's own row.
    """
    whole = F.grouping("location") == 1
    sums = run.attendance.groupingSets([["company", "fall_year", "location"], ["company", "fall_year"]],
                                       "company", "fall_year", "location").agg(
        F.when(whole, "company").otherwise("location").alias("level"), F.count(F.lit(1)).alias("employees"),
        *[F.sum(c).alias(c) for c in SUMMED])
    days = run.calendars.bounds.select("company", "fall_year", "n_days")
    return sums.join(days, ["company", "fall_year"]).select(
        "level", "company", "fall_year", "location", "employees", *SUMMED,
        (F.col("attendance_days") / F.col("n_days")).alias("average_attendance"),
        _share("attendance_days", "membership_days").alias("attendance_pct"))


def daily_staff_presence(run: AttendanceRun) -> DataFrame:
    """Members, absences and staff present for every location and working day with a member.

    A member counts from the first to the last day of their membership. Each counts once as on
    leave, however many leaves cover the day. Time off outside leaves counts in days, and a
    negative total for the day as none.
    """
    days = run.calendars.calendar.select("company", "fall_year", "cal_date", "ordinal")
    members = run.placed_members.where("start_ordinal <= end_ordinal").select(*KEY, "location", "start_ordinal", "end_ordinal")
    inside = F.col("ordinal").between(F.col("start_ordinal"), F.col("end_ordinal"))
    none = F.lit(0).cast("long")

    spans = members.groupBy(*PLACE, "start_ordinal", "end_ordinal").agg(F.count(F.lit(1)).alias("members"))
    present = (spans.withColumn("ordinal", F.explode(F.sequence("start_ordinal", "end_ordinal")))
               .select(*PLACE, "ordinal", "members", none.alias("on_leave"), F.lit(0.0).alias("time_off_days")))

    leaves = run.leave_spans.where("span_first <= span_last").select(*KEY, "span_first", "span_last")
    covered = days["cal_date"].between(F.col("span_first"), F.col("span_last"))
    on_leave = (leaves.join(members, list(KEY)).join(days, ["company", "fall_year"]).where(covered & inside)
                .select(*KEY, "location", "ordinal").distinct()
                .select(*PLACE, "ordinal", none, F.lit(1).cast("long"), F.lit(0.0)))

    hours = run.days_outside_leave.select(*KEY, F.col("time_off_date").alias("cal_date"), "hours")
    off = (hours.join(days, ["company", "fall_year", "cal_date"]).join(members, list(KEY)).where(inside)
           .select(*PLACE, "ordinal", none, none,
                   F.greatest(F.coalesce("hours", F.lit(0.0)) / run.hours_per_day, F.lit(0.0))))

    totals = present.union(on_leave).union(off).groupBy(*PLACE, "ordinal").agg(
        *[F.sum(c).alias(c) for c in ("members", "on_leave", "time_off_days")])
    return (totals.join(days, ["company", "fall_year", "ordinal"])
            .withColumn("present", F.col("members") - F.col("on_leave") - F.col("time_off_days"))
            .select("company", "fall_year", "cal_date", "location", "members", "on_leave", "time_off_days",
                    "present", _share("present", "members").alias("present_pct")))
