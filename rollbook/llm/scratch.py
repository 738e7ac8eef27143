"""Intermediate tables of one job, in shared storage until its result is written."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rollbook.settings import work_folder


class Scratch:
    """A fresh folder for a job's intermediate tables.

    Each table is written once and read back, so a lost executor costs no more than the step it
    worked on. `result` writes the job's result elsewhere and deletes the folder.
    """

    def __init__(self, spark: SparkSession, name: str):
        self.spark, self.name = spark, name
        self.folder = work_folder(spark, f"{name}-steps")
        self.tables = 0

    def kept(self, df: DataFrame, name: str | None = None) -> DataFrame:
        """`df` as written and read back; a table of the same name is replaced."""
        self.tables += 1
        return self._written(df, f"{self.folder}/{name or self.tables}")

    def result(self, df: DataFrame) -> DataFrame:
        found = self._written(df, work_folder(self.spark, self.name))
        folder = self.spark._jvm.org.apache.hadoop.fs.Path(self.folder)
        folder.getFileSystem(self.spark._jsc.hadoopConfiguration()).delete(folder, True)
        return found

    def _written(self, df: DataFrame, path: str) -> DataFrame:
        df.write.mode("overwrite").parquet(path)
        return self.spark.read.schema(df.schema).parquet(path)
