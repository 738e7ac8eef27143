"""Run parameters shared by the jobs, and session helpers.

Every job takes its run date (`as_of`) and school years as parameters; these are the
defaults used when a caller names none.
"""

from __future__ import annotations

import datetime as dt
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Run date used when none is given: a Monday in the 2024-2025 school year.
DEFAULT_AS_OF = dt.date(2025, 3, 10)
# Hours in one day of time off.
DEFAULT_HOURS_PER_DAY = 8.0
# School years (by fall year) that a backfill recomputes.
BACKFILL_FALL_YEARS = (2021, 2022, 2023, 2024)
# Landing time that splits the loaded time-off table from a later batch.
DEFAULT_CUT = dt.datetime(2024, 7, 1, 0, 0)

# Largest table the jobs broadcast, in estimated bytes.
BROADCAST_LIMIT_BYTES = 64 * 1024 * 1024


def as_date(value) -> dt.date:
    """Accept a date, a datetime or 'yyyy-MM-dd' text."""
    if isinstance(value, dt.datetime):
        return value.date()
    if isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(str(value)[:10])


def fall_year_of(day) -> int:
    """Fall year of the school year a run date belongs to: the year turns on 1 June."""
    day = as_date(day)
    return day.year if day.month >= 6 else day.year - 1


def broadcast_bounded(df: DataFrame, max_rows: int, row_bytes: int,
                      limit_bytes: int = BROADCAST_LIMIT_BYTES) -> DataFrame:
    """Broadcast `df` only when its proven row bound fits the limit.

    `max_rows` must be an upper bound known from how `df` is built (for example one row
    per company and school year). Beyond the limit the caller's join falls back to a
    shuffle join that Spark plans itself.
    """
    if max_rows * row_bytes <= limit_bytes:
        return F.broadcast(df)
    return df


def checkpoint_folder(spark: SparkSession) -> str:
    """The session's checkpoint folder (`spark.checkpoint.dir`), the cluster's shared storage.

    Only a local session without one gets a private temporary folder, registered as its
    checkpoint folder; a cluster session without one is an error.
    """
    base = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not base:
        master = spark.sparkContext.master or ""
        if not master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="rollbook-"))
        base = spark.sparkContext.getCheckpointDir()
    elif not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(base)
    return base.rstrip("/")


def work_folder(spark: SparkSession, name: str) -> str:
    """A fresh folder for one run's written tables, under the session's checkpoint folder."""
    return f"{checkpoint_folder(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def materialize(df: DataFrame) -> DataFrame:
    """Compute `df` once and keep it in the checkpoint folder, cutting its lineage.

    For small per-run tables that many steps read (calendar bounds): each reader then
    scans the stored rows instead of re-running the plan, and a lost executor re-reads
    them from shared storage instead of recomputing.
    """
    checkpoint_folder(df.sparkSession)
    return df.checkpoint(eager=True)
