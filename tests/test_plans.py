"""Shape of the flagship plan: built-in operators only, partitioned windows, bounded broadcasts."""

import pytest

from rollbook import jobs


@pytest.fixture(scope="module")
def plan(spark, sf001):
    df = jobs.employee_attendance(spark, sf001)
    df.write.format("noop").mode("overwrite").save()
    return df._jdf.queryExecution().executedPlan().toString()


def test_no_python_udf(plan):
    assert "Python" not in plan
    assert "ArrowEval" not in plan


def test_no_cartesian_product(plan):
    assert "CartesianProduct" not in plan
    assert "BroadcastNestedLoopJoin" not in plan


def test_windows_are_partitioned(plan):
    for line in plan.splitlines():
        if "Window [" in line:
            assert "], [" in line and "[]," not in line


def test_calendar_query_filters_reach_the_scan(spark, sf001):
    spark.conf.set("spark.sql.maxMetadataStringLength", "10000")
    try:
        df = jobs.sql_scan(spark, sf001)
        text = df._sc._jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")
    finally:
        spark.conf.unset("spark.sql.maxMetadataStringLength")
    scans = [line for line in text.splitlines() if line.startswith("PushedFilters")]
    membership = [line for line in scans if "membership_value" in line]
    instructional = [line for line in scans if "student_cal_date_type" in line]
    assert membership and instructional
    assert all("EqualTo(membership_value,1)" in line and "In(school_id" in line for line in membership)
    assert all("EqualTo(student_cal_date_type,Instructional)" in line for line in instructional)
    assert all("GreaterThan" in line and "LessThanOrEqual" in line for line in membership + instructional)


def test_results_do_not_depend_on_partition_count(spark, sf001):
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        a = sorted(map(tuple, jobs.employee_attendance(spark, sf001).collect()))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    b = sorted(map(tuple, jobs.employee_attendance(spark, sf001).collect()))
    assert a == b
