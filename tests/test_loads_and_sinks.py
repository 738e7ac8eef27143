"""Incremental loads, schema conformance and written tables, each read back after writing."""

import datetime as dt
import tempfile
from collections import Counter

import pytest
from pyspark.sql import functions as F

D = dt.date
ROWS_DDL = "emp_id string, company string, time_off_date date, time_off_type string, total_units double"


@pytest.fixture()
def folder():
    return tempfile.mkdtemp(prefix="rollbook-test-run-")


def test_union_distinct_by_name(spark):
    a = spark.createDataFrame([("E1", 1), ("E1", 1)], "emp_id string, n int")
    b = spark.createDataFrame([(1, "E1"), (2, "E2")], "n int, emp_id string")
    out = a.unionByName(b, allowMissingColumns=True).distinct()
    assert sorted(map(tuple, out.select("emp_id", "n").collect())) == [("E1", 1), ("E2", 2)]
    assert out.where(F.col("emp_id") == "E1").count() == 1


def test_published_table_reads_back_as_the_conformed_rows(spark, sf001):
    from rollbook import jobs
    published = jobs.typed_result_publish(spark, sf001)
    conformed = jobs.conform_to_target(spark, sf001)
    assert published.columns == conformed.columns
    assert Counter(map(tuple, published.collect())) == Counter(map(tuple, conformed.collect()))


def _rows_of(df):
    return sorted(map(tuple, df.collect()), key=repr)
