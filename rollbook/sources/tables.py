"""Input tables of the attendance job, read from one folder of Parquet tables."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from rollbook.sources.xml_reports import read_xml_entries

TABLE_NAMES = (
    "company_scopes", "calendar_days", "instructional_days", "location_codes",
    "target_columns", "run_log", "roster_entries", "leave_entries", "time_off_entries",
)


class Inputs:
    """Lazy readers for the job's tables in `folder` (`<folder>/<name>.parquet`).

    Reports can be replaced with already filtered DataFrames through `with_reports`,
    which is how a job runs over the rows landed before a cut.
    """

    def __init__(self, spark: SparkSession, folder: str, overrides: dict | None = None):
        self.spark = spark
        self.folder = folder.rstrip("/")
        self._overrides = dict(overrides or {})

    def table(self, name: str) -> DataFrame:
        if name in self._overrides:
            return self._overrides[name]
        return self.spark.read.parquet(f"{self.folder}/{name}.parquet")

    def with_reports(self, **frames: DataFrame) -> "Inputs":
        merged = dict(self._overrides)
        merged.update(frames)
        return Inputs(self.spark, self.folder, merged)

    def with_xml_reports(self, root: str) -> "Inputs":
        """The same inputs with the reports read from XML files in `root`: roster/, leaves/, time_off/."""
        reports = {"roster_entries": "roster", "leave_entries": "leaves", "time_off_entries": "time_off"}
        return self.with_reports(**{table: read_xml_entries(self.spark, f"{root}/{report}", report)
                                    for table, report in reports.items()})

    @property
    def company_scopes(self) -> DataFrame:
        return self.table("company_scopes")

    @property
    def calendar_days(self) -> DataFrame:
        return self.table("calendar_days")

    @property
    def instructional_days(self) -> DataFrame:
        return self.table("instructional_days")

    @property
    def location_codes(self) -> DataFrame:
        return self.table("location_codes")

    @property
    def target_columns(self) -> DataFrame:
        return self.table("target_columns")

    @property
    def run_log(self) -> DataFrame:
        return self.table("run_log")

    @property
    def roster_entries(self) -> DataFrame:
        return self.table("roster_entries")

    @property
    def leave_entries(self) -> DataFrame:
        return self.table("leave_entries")

    @property
    def time_off_entries(self) -> DataFrame:
        return self.table("time_off_entries")

    @cached_property
    def company_count(self) -> int:
        """Number of companies; bounds the size of every per-scope table."""
        return self.company_scopes.count()
