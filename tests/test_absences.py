"""Leave spans and time off outside leave, checked against brute force on made-up rows."""

import datetime as dt
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from rollbook.operators import absences
from rollbook.operators.calendars import Calendars
from rollbook.sources.reports import TIME_OFF_COLUMNS

D = dt.date
KEY = ("company", "fall_year", "emp_id")
SPANS_DDL = ("company string, fall_year int, emp_id string, span_first date, span_last date, "
             "start_ordinal int, end_ordinal int")
IN_YEAR_DDL = "company string, fall_year int, emp_id string, time_off_date date, time_off_type string, total_units double"


@pytest.fixture(scope="module")
def sample(spark):
    rnd = random.Random(11)
    base = D(2023, 8, 14)
    spans, rows = [], []
    for e in range(30):
        emp = f"E{e:02d}"
        for _ in range(rnd.randint(0, 3)):
            s = rnd.randint(1, 40)
            t = s + rnd.randint(-3, 12)
            spans.append(("A", 2023, emp, base + dt.timedelta(days=s), base + dt.timedelta(days=t),
                          s, t if t >= s else None))
        for _ in range(rnd.randint(0, 12)):
            rows.append(("A", 2023, emp, base + dt.timedelta(days=rnd.randint(0, 50)), "Sick",
                         float(rnd.choice([-8, 1, 4, 8]))))
    # A hot employee: many rows, on few days.
    rows += [("A", 2023, "HOT", base + dt.timedelta(days=i % 9), "Sick", 1.0) for i in range(500)]
    spans.append(("A", 2023, "HOT", base + dt.timedelta(days=2), base + dt.timedelta(days=4), 3, 5))
    return spans, rows, spark.createDataFrame(spans, SPANS_DDL), spark.createDataFrame(rows, IN_YEAR_DDL)


def _inside(spans, emp, day):
    return any(s[2] == emp and s[3] <= day <= s[4] for s in spans)


def test_outside_and_inside_partition_the_days(sample):
    spans, rows, spans_df, rows_df = sample
    daily = absences.daily_time_off(rows_df)
    outside = {(r["emp_id"], r["time_off_date"]) for r in absences.days_outside_leave(daily, spans_df).collect()}
    inside = {(r["emp_id"], r["time_off_date"]) for r in absences.days_inside_leave(daily, spans_df).collect()}
    every = {(r[2], r[3]) for r in rows}
    assert outside | inside == every
    assert not outside & inside
    assert inside == {k for k in every if _inside(spans, *k)}


def test_time_off_outside_leave_rows(sample):
    spans, rows, spans_df, rows_df = sample
    got = sorted(tuple(r) for r in absences.time_off_outside_leave(rows_df, spans_df)
                 .select("emp_id", "time_off_date", "total_units").collect())
    want = sorted((r[2], r[3], r[5]) for r in rows if not _inside(spans, r[2], r[3]))
    assert got == want


def test_time_off_is_read_once_to_remove_leave_days(spark, sample, tmp_path):
    _, _, spans_df, rows_df = sample
    rows_df.write.parquet(f"{tmp_path}/rows")
    outside = absences.time_off_outside_leave(spark.read.parquet(f"{tmp_path}/rows"), spans_df)
    assert outside._jdf.queryExecution().executedPlan().toString().count("FileScan parquet") == 1


def test_leaves_longer_than_the_year_cover_all_of_it(spark):
    key = "company string, fall_year int, emp_id string"
    spans = spark.createDataFrame([("A", 2023, "E1", D(1999, 1, 1), D(9999, 12, 31)), ("A", 2023, None, D(2023, 9, 1), D(2023, 9, 9))],
                                  f"{key}, span_first date, span_last date")
    rows = spark.createDataFrame([("A", 2023, e, d, 8.0) for e in ("E1", "E2", None) for d in (D(2023, 8, 2), D(2023, 9, 5), D(2024, 7, 1))],
                                 f"{key}, time_off_date date, total_units double")
    assert Counter(r["emp_id"] for r in absences.time_off_outside_leave(rows, spans).collect()) == {"E2": 3, None: 3}


def test_time_off_days_are_net_hours_over_eight_floored(sample):
    spans, rows, spans_df, rows_df = sample
    days = absences.days_outside_leave(absences.daily_time_off(rows_df), spans_df)
    got = {r["emp_id"]: r["time_off_days"] for r in absences.time_off_days(days, 8.0).collect()}
    want = {}
    for r in rows:
        if not _inside(spans, r[2], r[3]):
            want[r[2]] = want.get(r[2], 0.0) + r[5]
    assert got == pytest.approx({k: max(v / 8.0, 0.0) for k, v in want.items()})


def test_pairs_flag_days_inside(sample):
    spans, rows, spans_df, rows_df = sample
    pairs = absences.leave_time_off_pairs(rows_df, spans_df)
    want = sum(1 for s in spans for r in rows if s[2] == r[2])
    assert pairs.count() == want
    flagged = pairs.where("during").count()
    assert flagged == sum(1 for s in spans for r in rows if s[2] == r[2] and s[3] <= r[3] <= s[4])


def test_merged_leave_days_match_brute_force(sample):
    spans, _, spans_df, _ = sample
    got = {r["emp_id"]: r["leave_days"] for r in absences.merged_leave_days(spans_df).collect()}
    for emp in {s[2] for s in spans}:
        ranges = sorted((s[5], s[6]) for s in spans if s[2] == emp and s[5] is not None and s[6] is not None)
        merged = []
        for a, b in ranges:
            if merged and a <= merged[-1][1]:
                merged[-1][1] = max(merged[-1][1], b)
            else:
                merged.append([a, b])
        want = sum(b - a + (1 if a == 1 else 0) for a, b in merged)
        assert got[emp] == want, emp


def test_leave_days_skip_inverted_spans(spark):
    spans = spark.createDataFrame([
        ("A", 2023, "E1", D(2023, 8, 14), D(2023, 8, 20), 1, 5),
        ("A", 2023, "E1", D(2023, 8, 21), D(2023, 8, 25), 6, 9),
        ("A", 2023, "E2", D(2023, 8, 30), D(2023, 8, 21), None, 6),
    ], SPANS_DDL)
    got = {r["emp_id"]: r["leave_days"] for r in absences.leave_days(spans).collect()}
    assert got == {"E1": 5 + 3, "E2": 0}
    inclusive = {r["emp_id"]: r["leave_days"] for r in absences.leave_days(spans, inclusive=True).collect()}
    assert inclusive == {"E1": 5 + 4, "E2": 0}


def test_hot_employee_is_combined_per_day_before_the_range_join(sample):
    _, _, spans_df, rows_df = sample
    daily = absences.daily_time_off(rows_df)
    assert daily.where(F.col("emp_id") == "HOT").count() == 9


def test_time_off_is_shuffled_once_to_remove_leave_days(spark, sample):
    _, _, spans_df, rows_df = sample
    bounds = spark.createDataFrame([("A", 2023, D(2023, 8, 2), D(2024, 7, 1))], "company string, fall_year int, f_day date, l_day date")
    details = rows_df.select("*", *[F.lit(None).cast("string").alias(c) for c in TIME_OFF_COLUMNS if c not in rows_df.columns])
    in_year = absences.time_off_in_year(details, Calendars(None, bounds, 1), ("emp_id", "time_off_date", "time_off_type", "total_units"))
    for rows in (absences.days_outside_leave(absences.daily_time_off(in_year), spans_df), absences.time_off_outside_leave(in_year, spans_df)):
        plan = rows._jdf.queryExecution().executedPlan().toString()
        shuffles = [line for line in plan.splitlines() if "Exchange hashpartitioning" in line]
        assert not [line for line in shuffles if "time_off_date" in line]
        assert len([line for line in shuffles if "REPARTITION_BY_COL" in line and "quarter" in line]) == 1
