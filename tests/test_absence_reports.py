"""Absence reports on the test tables: loads one by one, and periods of the caller."""

import datetime as dt

import pytest

from rollbook import jobs
from rollbook.plans.absence_reports import landed_records
from rollbook.sources import reports


def test_split_periods_lose_no_days(spark, data_root):
    day, halves = dt.date, ("a", "b")
    periods = [("all", day(2022, 8, 1), day(2023, 6, 30)), ("a", day(2022, 8, 1), day(2023, 1, 9)), ("b", day(2023, 1, 10), day(2023, 6, 30)), ("none", day(2023, 2, 1), day(2023, 1, 1))]
    rows = jobs.time_off_period_audit(spark, f"{data_root}/sf0.001", periods=periods).collect()
    total = {p: sum(r["time_off_days"] for r in rows if r["period"] == p) for p, *_ in periods}
    assert total["all"] == pytest.approx(sum(total[h] for h in halves)) != 0
    assert total["none"] == 0


def test_landed_records_are_shuffled_once(spark, data_root):
    entries = spark.read.parquet(f"{data_root}/sf0.001/time_off_entries.parquet")
    plan = landed_records(entries)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange ") == 1
