"""Final attendance figures and the location recode."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollbook.functions.dates import round_half_even

KEY = ("company", "fall_year", "emp_id")


def attach_totals(spans: DataFrame, leave_days: DataFrame, time_off_days: DataFrame) -> DataFrame:
    """Add leave and time-off totals to the spans, 0 where an employee has none."""
    out = spans.join(leave_days.select(*KEY, "leave_days"), list(KEY), "left")
    out = out.join(time_off_days.select(*KEY, "time_off_days"), list(KEY), "left")
    return (out.withColumn("leave_days", F.coalesce("leave_days", F.lit(0)).cast("int"))
            .withColumn("time_off_days", F.coalesce("time_off_days", F.lit(0.0))))


def attendance_metrics(with_totals: DataFrame) -> DataFrame:
    """Membership days, attendance days and attendance percent, rounded only at the end.

    Rows need start_ordinal (non-null), end_ordinal, leave_days and time_off_days.
    The percent is floored at 0 and null when membership is 0; attendance days may be
    negative. Rounding is to two places, ties to even.
    """
    membership = (F.col("end_ordinal") - F.col("start_ordinal") + 1).cast("int")
    out = with_totals.withColumn("membership_days", membership)
    attendance = F.col("membership_days") - F.col("time_off_days") - F.col("leave_days")
    out = out.withColumn("attendance_days", attendance.cast("double"))
    pct = F.try_divide(F.col("attendance_days"), F.col("membership_days").cast("double")) * F.lit(100.0)
    pct = F.when(F.col("membership_days") == 0, F.lit(None).cast("double")).otherwise(
        F.greatest(pct, F.lit(0.0)))
    out = out.withColumn("attendance_pct", pct)
    return (out.withColumn("time_off_days", round_half_even("time_off_days"))
            .withColumn("attendance_days", round_half_even("attendance_days"))
            .withColumn("attendance_pct", round_half_even("attendance_pct")))


def recode_location(df: DataFrame, location_codes: DataFrame, column: str = "location",
                    into: str = "short_location") -> DataFrame:
    """Add the short name of each long location name; unmapped names give null.

    The location map is a small fixed table; Spark broadcasts it on its file size.
    """
    codes = location_codes.select(F.col("location_name").alias("_location_name"),
                                  F.col("short_name").alias(into))
    joined = df.join(codes, df[column] == codes["_location_name"], "left")
    return joined.drop("_location_name")
