"""Flattening the landed reports: nested fields, report dates and odd rows."""

import datetime as dt

from pyspark.sql import functions as F

import builders
from rollbook.functions.dates import parse_report_date, unreadable_date
from rollbook.functions.fields import leave_key, nested_value
from rollbook.sources import reports

D = dt.date


def test_report_dates(spark):
    texts = ["2024-02-03", "2024-02-03-08:00", "2024-02-03T00:00:00.000-07:00", "", "   ", None,
             "0000-00-00", "2024-13-40", "garbage"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    rows = df.select(parse_report_date("t").alias("d"), unreadable_date("t").alias("bad")).collect()
    assert [r["d"] for r in rows] == [D(2024, 2, 3)] * 3 + [None] * 6
    assert [r["bad"] for r in rows] == [False] * 6 + [True] * 3


def test_nested_value_prefers_instance_then_descriptor_then_text(spark):
    rows = [(("i", "d", "t"),), ((None, "d", "t"),), ((None, None, "t"),), ((None, None, None),),
            (("", "d", None),), (None,)]
    df = spark.createDataFrame(rows, "f struct<instance:string,descriptor:string,text:string>")
    assert [r[0] for r in df.select(nested_value("f")).collect()] == ["i", "d", "t", None, "", None]


def test_leave_key_text(spark):
    df = spark.createDataFrame([("0007", D(2024, 1, 5)), ("0008", None)], "emp_id string, first_day date")
    assert [r[0] for r in df.select(leave_key()).collect()] == ["0007 2024-01-05", None]


def test_ids_keep_leading_zeros_and_malformed_dates_are_dropped(spark):
    roster = builders.roster(spark, [
        ("0000000007", "A", "North Campus", "2019-08-01", "2019-08-01", None),
        ("0000000008", "A", "North Campus", "0000-00-00", "2019-08-01", ""),
    ])
    rows = reports.flatten_roster(roster).collect()
    assert [r["emp_id"] for r in rows] == ["0000000007"]
    problems = reports.date_problems(roster, builders.leaves(spark, []), builders.time_off(spark, [])).collect()
    assert [(p["emp_id"], p["field"], p["raw_value"]) for p in problems] == [
        ("0000000008", "original_hire", "0000-00-00")]


def test_time_off_explodes_each_detail_and_drops_repeats(spark):
    entries = builders.time_off(spark, [
        ("E1", "A", [("2023-09-05", 8), ("2023-09-05", 8), ("2023-09-06", None)]),
        ("E1", "A", [("2023-09-05", 8)]),
        ("E2", "A", [("2023-09-07-08:00", -4)]),
        ("E3", "A", []),
    ])
    rows = sorted((r["emp_id"], r["time_off_date"], r["total_units"])
                  for r in reports.explode_time_off(entries).collect())
    assert rows == [("E1", D(2023, 9, 5), 8.0), ("E1", D(2023, 9, 6), None), ("E2", D(2023, 9, 7), -4.0)]


def test_one_item_group_reads_as_one_row(spark):
    entries = builders.time_off(spark, [("E1", "A", [("2023-09-05", 8)])])
    assert reports.explode_time_off(entries).count() == 1


def test_leaves_flatten_nested_paths(spark):
    rows = reports.flatten_leaves(builders.leaves(spark, [("E1", "A", "2023-08-21", None)])).collect()
    assert len(rows) == 1
    r = rows[0]
    assert (r["emp_id"], r["company"], r["first_day"], r["actual_last_day"], r["location"]) == (
        "E1", "A", D(2023, 8, 21), None, "North Campus")


def test_flatten_is_independent_of_row_order_and_partitions(spark):
    entries = builders.time_off(spark, [(f"E{i}", "A", [("2023-09-05", i % 5)]) for i in range(40)])
    a = sorted(map(tuple, reports.explode_time_off(entries).collect()))
    b = sorted(map(tuple, reports.explode_time_off(entries.repartition(7).orderBy(F.rand(3))).collect()))
    assert a == b


def test_company_filter_matches_names_exactly(spark, tmp_path):
    from rollbook import jobs
    tables = {
        "roster_entries": builders.roster(spark, [("E1", "Académie A", "N", "2019-08-01", "2019-08-01", None),
                                                  ("E2", "academie a", "N", "2019-08-01", "2019-08-01", None)]),
        "leave_entries": builders.leaves(spark, [("E1", "Académie A", "2023-08-21", None)]),
        "time_off_entries": builders.time_off(spark, [("E3", "Other", [("2023-09-05", 8)])]),
        "company_scopes": spark.createDataFrame([("Académie A", "XA", "membership", 1, None)], builders.SCOPES_DDL),
    }
    for name, df in tables.items():
        df.write.parquet(str(tmp_path / f"{name}.parquet"))
    folder = str(tmp_path)
    got = sorted(map(tuple, jobs.company_filter(spark, folder, ["Académie A"]).collect()))
    assert got == [("leaves", "Académie A", "E1"), ("roster", "Académie A", "E1")]
    assert jobs.company_filter(spark, folder, []).count() == 0
    assert jobs.company_filter(spark, folder, ["Nobody"]).count() == 0
    # Without a list nothing is left out.
    assert jobs.company_filter(spark, folder).count() == 4


def test_date_reading_equals_the_formatter_definition_on_random_text(spark):
    import random
    rnd = random.Random(5)
    alphabet = "0123456789-T:+ "
    texts = ["".join(rnd.choice(alphabet) for _ in range(rnd.randint(0, 14))) for _ in range(3000)]
    for _ in range(3000):
        y, m, d = rnd.randint(0, 9999), rnd.randint(0, 13), rnd.randint(0, 32)
        texts.append(f"{y:04d}-{m:02d}-{d:02d}" + rnd.choice(["", "-08:00", "T00:00:00.000-07:00", " ", "x"]))
    texts += ["0000-01-01", "0001-01-01", "9999-12-31", "2024-02-29", "2023-02-29", "1900-02-29"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    head = F.substring("t", 1, 10)
    reference = F.when(F.trim("t") == "", F.lit(None).cast("date")).otherwise(F.try_to_date(head, "yyyy-MM-dd"))
    differ = df.where(~parse_report_date("t").eqNullSafe(reference))
    assert differ.count() == 0, differ.limit(10).collect()


def test_day_range_pruning_equals_filtering_after_explode(spark, sf001):
    entries = spark.read.parquet(f"{sf001}/time_off_entries.parquet")
    span = (D(2023, 8, 1), D(2024, 7, 1))
    pruned = reports.time_off_rows(entries, day_range=span).drop("landed_at", "source_file")
    full = reports.time_off_rows(entries).where(F.col("time_off_date").between(*span)).drop("landed_at", "source_file")
    assert sorted(map(tuple, pruned.collect()), key=repr) == sorted(map(tuple, full.collect()), key=repr)


def test_details_that_differ_only_in_unread_columns_stay_apart(spark):
    # Made-up details: the second repeats the first, the others differ in where a null stands.
    fields = ", ".join(f"{c} {'date' if c == 'time_off_date' else 'double' if c == 'total_units' else 'string'}" for c in reports.TIME_OFF_COLUMNS)
    day = dt.date(2024, 9, 3)
    rows = [("w", None, "7", "x", None, "j", "c", "l", day, "t", 8.0, "8")] * 2 + [("w", "x", "7", None, None, "j", "c", "l", day, "t", 8.0, "8"),
                                                                                ("w", None, "7", None, "x", "j", "c", "l", day, "t", 8.0, "8")]
    kept = reports.distinct_details(spark.createDataFrame(rows, fields), ("emp_id", "time_off_date", "total_units"))
    assert [tuple(r) for r in kept.collect()] == [("7", day, 8.0)] * 3


def test_details_are_shuffled_as_lists_and_equal_ones_count_once(spark):
    # Invented entries: one list re-sent in part, under another suffix and order, and a detail without a readable date.
    ddl = ("source_file string, landed_at timestamp, worker struct<descriptor:string>, worker_status string, employee_id string, "
           "hire_date string, termination_date string, job_profile struct<descriptor:string>, company struct<descriptor:string>, "
           "location struct<descriptor:string>, details array<struct<date:string,time_off_type:struct<descriptor:string>,total_units:string>>, "
           "sum_of_hours string")

    def entry(file, *details):
        return (file, None, ("W",), "Active", "007 ", None, None, None, ("A",), None, [(d, (t,), u) for d, t, u in details], "8")

    rows = [entry("a", ("2024-01-31", "Sick", "8"), ("2024-02-01", "Sick", "8"), ("soon", "Sick", "8")),
            entry("b", ("2024-02-01T00:00:00.000-07:00", "Sick", "8.0"), ("2024-02-01", None, None))]
    found = reports.explode_time_off(spark.createDataFrame(rows, ddl), ("emp_id", "time_off_date", "total_units"))
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange") == 1
    assert plan.index("Generate inline") < plan.index("Exchange") < plan.index("Generate explode")
    got = sorted((r["emp_id"], str(r["time_off_date"]), r["total_units"] or 0.0) for r in found.collect())
    assert got == [("007 ", "2024-01-31", 8.0), ("007 ", "2024-02-01", 0.0), ("007 ", "2024-02-01", 8.0)]
