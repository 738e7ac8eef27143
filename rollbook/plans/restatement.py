"""Bringing a published attendance table up to date after late files.

Each company's landed report rows, calendar and counting rules are summed up in a mark, stored
beside the table. Only companies whose mark has changed are recomputed, and of these only the
school years that differ are written.
"""

from __future__ import annotations

from functools import reduce
from urllib.parse import unquote

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollbook.plans.attendance import AttendanceRun
from rollbook.settings import materialize, work_folder
from rollbook.sources import sinks

PART = ("company", "fall_year")
COLUMNS = ("school_year", "fall_year", "emp_id", "company", "start_ordinal", "end_ordinal", "leave_days",
           "time_off_days", "membership_days", "attendance_days", "attendance_pct")


REPORT_COMPANY = {"roster_entries": "company", "leave_entries": "worker_group.company.instance",
                  "time_off_entries": "company.descriptor"}


def landing_marks(run: AttendanceRun) -> DataFrame:
    """Per company with a calendar: how many rows its attendance is computed from, and a sum of their hashes.

    Rows count whole, so a corrected file changes the mark as a new one does. Reports are
    summed up where they are read; one row per company is shuffled.
    """
    rules = str((run.as_of, run.hours_per_day, run.fall_years, sorted(run.options.items())))
    bounds = run.calendars.all_bounds
    parts = [bounds.select("company", F.lit(True).alias("open"), F.xxhash64(F.lit(rules), *bounds.columns).alias("hash"))]
    for name, company in REPORT_COMPANY.items():
        rows = run.inputs.table(name)
        parts.append(rows.select(F.col(company).alias("company"), F.lit(False).alias("open"), F.xxhash64(F.lit(name), *rows.columns).alias("hash")))
    # Short hashes, so that the sum of very many rows still fits.
    total = F.sum(F.pmod("hash", F.lit(1 << 24)))
    return (reduce(DataFrame.union, parts).groupBy("company")
            .agg(F.max("open").alias("open"), F.count(F.lit(1)).alias("n_rows"), total.alias("mark")).where("open").drop("open"))


def affected_companies(marks: DataFrame, earlier: DataFrame | None) -> list[str] | None:
    """Companies whose mark is new, gone or different; None, for all, without earlier marks.

    At most one name per company that has or had a calendar.
    """
    if earlier is None:
        return None
    both = marks.withColumn("side", F.lit(1)).union(earlier.withColumn("side", F.lit(-1)))
    differing = both.groupBy("company", "n_rows", "mark").agg(F.sum("side").alias("side")).where("side != 0")
    return sorted(row["company"] for row in differing.select("company").distinct().collect())


def restate_attendance(run: AttendanceRun, path: str) -> DataFrame:
    """Replace the parts of the table at `path` that `run` changes; return the table with `restated`.

    A part is one company and school year. It is restated when its rows differ in any value or
    in number (nulls equal nulls). Parts that `run` has no rows for are emptied, unchanged parts
    keep their files. Without a table at `path` every part is new.
    The marks are written last: after a failure the same companies are recomputed.
    """
    spark = run.inputs.spark
    marks = materialize(landing_marks(run))
    marks_path = f"{path}/_landing_marks"
    affected = affected_companies(marks, sinks.read_or_none(spark, marks_path, schema=marks.schema))
    if affected == []:
        return sinks.read_or_none(spark, path, schema=run.attendance.select(*COLUMNS).schema).select(*COLUMNS, F.lit(False).alias("restated"))
    if affected is not None:
        run = run.over(run.inputs.with_reports(**{
            name: run.inputs.table(name).where(F.col(company).isin(affected)) for name, company in REPORT_COMPANY.items()}))
    rows = sinks.stage(run.attendance.select(*COLUMNS), work_folder(spark, "restated_attendance"))
    changed = rows.select(*PART).distinct()
    published = sinks.read_or_none(spark, path, schema=rows.schema)
    if published is not None:
        if affected is not None:
            published = published.where(F.col("company").isin(affected))
        counted = rows.withColumn("n", F.lit(1)).union(published.select(*COLUMNS, F.lit(-1)))
        changed = (counted.groupBy(*COLUMNS).agg(F.sum("n").alias("n")).where("n != 0").select(*PART).distinct())
    # Stored before anything is written, because it is computed from the rows to be replaced.
    changed = materialize(changed)
    if published is not None:
        emptied = changed.join(rows.select(*PART).distinct(), list(PART), "left_anti")
        folders = (published.select(*PART, F.regexp_replace("_metadata.file_path", "/[^/]*$", "").alias("folder"))
                   .join(emptied, list(PART)).select("folder").distinct())
        # At most one folder per company and school year.
        for row in folders.collect():
            nothing = rows.drop(*PART).limit(0)
            nothing.write.mode("overwrite").parquet(unquote(row["folder"]))
    sinks.replace_partitions(rows.join(changed, list(PART), "left_semi"), path, PART)
    marks.write.mode("overwrite").parquet(marks_path)
    flags = changed.withColumn("restated", F.lit(True))
    return (spark.read.schema(rows.schema).parquet(path).join(flags, list(PART), "left")
            .select(*COLUMNS, F.coalesce("restated", F.lit(False)).alias("restated")))
