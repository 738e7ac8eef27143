"""Reports on absences: their causes, unbroken spells, audit periods, and how the time-off table was built."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rollbook.functions.dates import academic_fall_year
from rollbook.plans.attendance import KEY, AttendanceRun
from rollbook.plans.presence import PLACE
from rollbook.sources import reports

# Audit periods used when the caller names none: name, first and last day.
AUDIT_PERIODS = (("2324", dt.date(2023, 8, 14), dt.date(2023, 10, 20)), ("2223", dt.date(2022, 8, 15), dt.date(2023, 6, 16)),
                 ("2122", dt.date(2021, 8, 11), dt.date(2022, 6, 10)))
# What makes a time-off detail the same record in two landings.
RECORD = ("emp_id", "time_off_date", "time_off_type", "total_units")


def absence_causes(run: AttendanceRun) -> DataFrame:
    """Days lost to leave and to each type of time off, per published location.

    Employees without a location form one group, and a missing type is a type. Hours are summed per
    employee and type before they meet the employee's location.
    """
    run = run.with_time_off_types()
    published = run.attendance.select(*KEY, "location", "leave_days", "membership_days")
    leave = published.where("leave_days > 0").groupBy(*PLACE).agg(F.count("*").alias("employees"), F.sum("leave_days").cast("double").alias("days"))
    hours = run.time_off_outside_leave.groupBy(*KEY, "time_off_type").agg(F.sum("total_units").alias("hours"))
    time_off = (hours.join(published, list(KEY)).groupBy(*PLACE, "time_off_type")
                .agg(F.count("*").alias("employees"), (F.coalesce(F.sum("hours"), F.lit(0.0)) / run.hours_per_day).alias("days")))
    causes = (leave.select(*PLACE, F.lit("leave").alias("kind"), F.lit(None).cast("string").alias("time_off_type"), "employees", "days")
              .union(time_off.select(*PLACE, F.lit("time off"), "time_off_type", "employees", "days")))
    members = published.groupBy(*PLACE).agg(F.sum("membership_days").alias("member_days"))
    same = [causes[c].eqNullSafe(members[c]) for c in PLACE]
    return causes.join(members, same).select(
        *[causes[c] for c in PLACE], "kind", "time_off_type", "employees", "days",
        F.when(F.col("member_days") != 0, F.col("days") / F.col("member_days") * 100.0).alias("lost_pct"))


def absence_spells(run: AttendanceRun) -> DataFrame:
    """Runs of successive working days on which an employee was on leave or had time off.

    Only days inside the employee's membership count. An employee has at most one row per working
    day here, however many details or leaves the day has.
    """
    days = run.calendars.calendar.select("company", "fall_year", "cal_date", "ordinal")
    members = run.members.select(*KEY, "start_ordinal", "end_ordinal")
    inside = F.col("ordinal").between(F.col("start_ordinal"), F.col("end_ordinal"))
    leaves = run.leave_spans.where("span_first <= span_last").select(*KEY, "span_first", "span_last")
    covered = days["cal_date"].between(F.col("span_first"), F.col("span_last"))
    on_leave = (leaves.join(members, list(KEY)).join(days, ["company", "fall_year"]).where(covered & inside)
                .select(*KEY, "ordinal", "cal_date").distinct().select("*", F.lit(1).alias("leave"), F.lit(0.0).alias("hours")))
    off = (run.days_outside_leave.where("hours > 0").select(*KEY, F.col("time_off_date").alias("cal_date"), "hours")
           .join(days, ["company", "fall_year", "cal_date"]).join(members, list(KEY)).where(inside)
           .select(*KEY, "ordinal", "cal_date", F.lit(0), "hours"))
    # Successive ordinals keep their distance to the number of absences so far.
    spell = F.col("ordinal") - F.row_number().over(Window.partitionBy(*KEY).orderBy("ordinal"))
    return (on_leave.union(off).withColumn("spell", spell).groupBy(*KEY, "spell")
            .agg(F.min("cal_date").alias("first_day"), F.max("cal_date").alias("last_day"), F.count("*").cast("int").alias("working_days"),
                 F.sum("leave").cast("int").alias("leave_days"), F.sum("hours").alias("time_off_hours")).drop("spell"))


def time_off_period_audit(run: AttendanceRun, periods=AUDIT_PERIODS) -> DataFrame:
    """Time-off days of every employee in each of `periods`, next to the published days of the period's school year.

    `periods` are (name, first day, last day). They may overlap, and one that ends before it
    starts has no rows. Days are combined per employee before they meet the periods.
    """
    named = run.inputs.spark.createDataFrame(list(periods), "period string, first_day date, last_day date")
    days = run.days_outside_leave.where("emp_id is not null").select("company", "emp_id", "time_off_date", "hours")
    found = (days.join(F.broadcast(named), F.col("time_off_date").between(F.col("first_day"), F.col("last_day")))
             .groupBy("company", "emp_id", "period", academic_fall_year("first_day").alias("fall_year"))
             .agg((F.coalesce(F.sum("hours"), F.lit(0.0)) / run.hours_per_day).alias("period_days")))
    published = run.attendance.select(*KEY, F.col("time_off_days").alias("published_days"))
    return found.join(published, list(KEY), "left").select(
        "company", "emp_id", "period", F.col("period_days").alias("time_off_days"), "published_days")


def landed_records(entries: DataFrame) -> DataFrame:
    """Each month's distinct flattened rows; `is_new` where no earlier month holds the record.

    Rows are dealt once, by part of the record, and need no further shuffle to be made distinct or
    compared. Units stay out of it: Spark rewrites fractions before it groups by them, and would deal
    the rows again.
    """
    # The landing time's month travels in its place, so that repeats within a month count once.
    month = F.date_trunc("month", "landed_at").cast("date")
    return (reports.time_off_rows(entries).select(month.alias("load_month"), *reports.TIME_OFF_COLUMNS)
            .repartition("emp_id", "time_off_date", "time_off_type").distinct()
            .withColumn("is_new", F.col("load_month") == F.min("load_month").over(Window.partitionBy(*RECORD))))


def time_off_load_history(entries: DataFrame, output: str) -> DataFrame:
    """Build the time-off table under `output` from all monthly landings at once; return one log row per load.

    Loading month after month, a record is new in the first month that holds it, and all rows of
    that month which show it are loaded. One pass finds that month for every record, so a
    backfill reads the entries once, however many months they span. The table is partitioned by
    `load_month`; the log lies beside it.
    """
    spark = entries.sparkSession
    month = F.date_trunc("month", "landed_at").cast("date")
    landed_records(entries).write.parquet(f"{output}/landed")
    rows = spark.read.parquet(f"{output}/landed")
    rows.where("is_new").drop("is_new").write.partitionBy("load_month").parquet(f"{output}/time_off")
    new_date = F.when(F.col("is_new"), F.col("time_off_date"))
    loads = rows.groupBy("load_month").agg(F.count("*").alias("incoming_rows"), F.count_if("is_new").alias("new_rows"),
                                           F.min(new_date).alias("first_date"), F.max(new_date).alias("last_date"))
    # Months whose entries hold no readable detail are loads too. The window sees one row per month.
    every = entries.select(month.alias("load_month")).distinct().join(loads, "load_month", "left").fillna(0, ["incoming_rows", "new_rows"])
    total = F.sum("new_rows").over(Window.partitionBy(F.lit(0)).orderBy("load_month"))
    every.select("load_month", "incoming_rows", "new_rows", total.alias("table_rows"), "first_date", "last_date").write.parquet(f"{output}/log")
    return spark.read.parquet(f"{output}/log")
