"""Flatten the three landed reports into typed rows, and find rows that cannot be read.

Report fields land as text with their XML nesting kept. Flattening resolves nested
fields, parses dates from their first ten characters and drops rows whose dates cannot
be read; those rows go to the quarantine table instead (`date_problems`).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rollbook.functions.dates import REPORT_DATE_WIDTH, parse_report_date, unreadable_date
from rollbook.functions.fields import nested_value

LANDING_COLUMNS = ("source_file", "landed_at")

ROSTER_COLUMNS = (
    "report_date", "worker_status", "emp_id", "worker", "last_name", "first_name", "company",
    "location", "title", "employee_type", "time_type", "hire_date", "term_date", "original_hire",
)
ROSTER_DATE_FIELDS = ("hire_date", "term_date", "original_hire", "report_date")

LEAVE_COLUMNS = (
    "emp_id", "worker", "company", "last_day_of_work", "first_day", "estimated_last_day",
    "actual_last_day", "total_days", "units_requested", "unit_of_time", "hire_date", "location",
    "manager", "title",
)
LEAVE_DATE_FIELDS = ("first_day", "actual_last_day")

TIME_OFF_COLUMNS = (
    "worker", "worker_status", "emp_id", "hire_date", "termination_date", "job_profile",
    "company", "location", "time_off_date", "time_off_type", "total_units", "sum_of_hours",
)
DETAIL_COLUMNS = ("time_off_date", "time_off_type", "total_units")


def roster_rows(roster_entries: DataFrame) -> DataFrame:
    """Readable roster entries as typed rows, keeping the landing columns."""
    readable = ~F.greatest(*[unreadable_date(c) for c in ROSTER_DATE_FIELDS])
    return roster_entries.where(readable).select(
        "source_file", "landed_at",
        parse_report_date("report_date").alias("report_date"),
        "worker_status", "emp_id",
        nested_value("worker").alias("worker"),
        "last_name", "first_name", "company",
        nested_value("location").alias("location"),
        "title",
        nested_value("worker_type").alias("employee_type"),
        nested_value("time_type").alias("time_type"),
        parse_report_date("hire_date").alias("hire_date"),
        parse_report_date("term_date").alias("term_date"),
        parse_report_date("original_hire").alias("original_hire"),
    )


def distinct_roster_rows(roster_entries: DataFrame) -> DataFrame:
    """One typed row per distinct roster entry, with its latest landing time and file.

    An employee's rows come to the same task, where they can meet every school year without being moved again.
    """
    landed = F.max(F.struct("landed_at", "source_file")).alias("landed")
    rows = roster_rows(roster_entries).repartition("company", "emp_id").groupBy(*ROSTER_COLUMNS).agg(landed)
    return rows.select("landed.source_file", "landed.landed_at", *ROSTER_COLUMNS)


def flatten_roster(roster_entries: DataFrame) -> DataFrame:
    """One typed row per distinct roster entry, landing columns dropped."""
    return roster_rows(roster_entries).select(*ROSTER_COLUMNS).distinct()


def leave_rows(leave_entries: DataFrame) -> DataFrame:
    """Readable leave entries as typed rows, keeping the landing columns."""
    readable = ~(unreadable_date("first_day") | unreadable_date("actual_last_day"))
    return leave_entries.where(readable).select(
        "source_file", "landed_at",
        F.col("worker_group.emp_id").alias("emp_id"),
        F.col("worker.instance").alias("worker"),
        F.col("worker_group.company.instance").alias("company"),
        "last_day_of_work",
        parse_report_date("first_day").alias("first_day"),
        "estimated_last_day",
        parse_report_date("actual_last_day").alias("actual_last_day"),
        "total_days", "units_requested",
        F.col("unit_of_time.instance").alias("unit_of_time"),
        F.col("worker_group.hire_date").alias("hire_date"),
        F.col("worker_group.location.instance").alias("location"),
        F.col("worker_group.manager.instance").alias("manager"),
        F.col("worker_group.business_title").alias("title"),
    )


def flatten_leaves(leave_entries: DataFrame) -> DataFrame:
    """One typed row per distinct leave, landing columns dropped. Open leaves keep a null end."""
    return leave_rows(leave_entries).select(*LEAVE_COLUMNS).distinct()


def _worker_fields() -> list[Column]:
    """What a time-off entry says about its worker, repeated on each of its details."""
    return [F.col("worker.descriptor").alias("worker"), "worker_status", F.col("employee_id").alias("emp_id"),
            "hire_date", "termination_date", F.col("job_profile.descriptor").alias("job_profile"),
            F.col("company.descriptor").alias("company"), F.col("location.descriptor").alias("location"), "sum_of_hours"]


def _detail_fields(detail: Column) -> list[Column]:
    return [parse_report_date(detail["date"]).alias("time_off_date"),
            detail["time_off_type"]["descriptor"].alias("time_off_type"),
            detail["total_units"].try_cast("double").alias("total_units")]


def time_off_rows(time_off_entries: DataFrame, day_range: tuple | None = None) -> DataFrame:
    """One typed row per readable time-off detail, with the worker's fields repeated.

    Entries with an empty or null detail list give no rows. Not de-duplicated, and the
    landing columns are kept. With `day_range` (first, last dates), details dated outside
    it are dropped from each entry's list before it is exploded: a readable date's
    'yyyy-MM-dd' text sorts like the date, and unreadable texts give no row either way, so
    callers that only need those days skip exploding and parsing the rest.
    """
    detail_list = F.col("details")
    if day_range is not None:
        lo, hi = (d.isoformat() for d in day_range)

        def in_range(d: Column) -> Column:
            head = F.substring(d["date"], 1, REPORT_DATE_WIDTH)
            return (head >= F.lit(lo)) & (head <= F.lit(hi))

        detail_list = F.filter("details", in_range)
    # Parsed inside the list: parsed after it, each later use of the date would parse its text again.
    typed = F.transform(detail_list, lambda d: F.struct(*_detail_fields(d)))
    return (time_off_entries.select(*LANDING_COLUMNS, *_worker_fields(), F.inline(typed)).where(F.col("time_off_date").isNotNull())
            .select(*LANDING_COLUMNS, *TIME_OFF_COLUMNS))


def row_hash(columns) -> Column:
    """One 64-bit hash over `columns`. Hashes skip nulls, so where they stand is hashed too."""
    return F.xxhash64(*columns, *[F.col(c).isNull() for c in columns])


def distinct_details(details: DataFrame, columns, near=()) -> DataFrame:
    """`columns` of every distinct time-off detail.

    The report's other columns only tell details apart, so they travel as one 64-bit hash instead of
    their long texts. Two details could be confused only if all of `columns` are equal, which should
    therefore include the employee and the date. With `near`, some of `columns`, rows equal in these
    come to the same task, and later steps by them need no further shuffle.
    """
    others = [c for c in TIME_OFF_COLUMNS if c not in columns]
    rows = details.select(*columns, *([row_hash(others).alias("_rest")] if others else []))
    return (rows.repartition(*near) if near else rows).distinct().select(*columns)


def explode_time_off(time_off_entries: DataFrame, columns=TIME_OFF_COLUMNS) -> DataFrame:
    """`columns` of each distinct time-off detail over all entries (re-sent entries count once).

    Details are shuffled as lists, one for each entry and month, and exploded afterwards, so the
    worker's fields travel once per list. Fields that are not among `columns` only tell details apart and
    travel as one 64-bit hash. Equal details have the same employee and month, which they are dealt by.
    """
    fields = [c for c in TIME_OFF_COLUMNS if c not in DETAIL_COLUMNS]
    others = [c for c in fields if c not in columns and c != "emp_id"]
    typed = F.transform("details", lambda d: F.struct(*_detail_fields(d)))
    entries = time_off_entries.select(*_worker_fields(), F.filter(typed, lambda d: d["time_off_date"].isNotNull()).alias("details"))
    months = F.array_distinct(F.transform("details", lambda d: F.trunc(d["time_off_date"], "month")))
    lists = entries.select("*", F.explode(months).alias("_month")).select(
        *[c for c in fields if c not in others], *([row_hash(others).alias("_rest")] if others else []), "_month",
        F.filter("details", lambda d: F.trunc(d["time_off_date"], "month") == F.col("_month")).alias("details"))
    return lists.repartition("emp_id", "_month").select("*", F.inline("details")).drop("details").distinct().select(*columns)


def _problem(report: str, field: str, raw: Column, bad: Column, emp: Column) -> Column:
    return F.when(bad, F.struct(
        F.lit(report).alias("report"), emp.alias("emp_id"), F.lit(field).alias("field"),
        raw.cast("string").alias("raw_value")))


def _problems(df: DataFrame, report: str, emp: Column, checks: list[tuple[str, Column]]) -> DataFrame:
    found = F.filter(F.array(*[_problem(report, name, raw, bad, emp) for name, raw, bad in
                               [(n, r, b) for n, r, b in checks]]), lambda p: p.isNotNull())
    return (df.select("source_file", F.explode(found).alias("p"))
            .select(F.col("p.report").alias("report"), "source_file",
                    F.col("p.emp_id").alias("emp_id"), F.col("p.field").alias("field"),
                    F.col("p.raw_value").alias("raw_value")))


def date_problems(roster_entries: DataFrame, leave_entries: DataFrame,
                  time_off_entries: DataFrame) -> DataFrame:
    """Quarantine list: one row per distinct unreadable date or missing employee ID."""
    roster_checks = [(f, F.col(f), unreadable_date(f)) for f in ROSTER_DATE_FIELDS]
    roster_checks.append(("emp_id", F.lit(None).cast("string"), F.col("emp_id").isNull()))
    roster = _problems(roster_entries, "roster", F.col("emp_id"), roster_checks)

    leave_emp = F.col("worker_group.emp_id")
    leave_checks = [(f, F.col(f), unreadable_date(f)) for f in LEAVE_DATE_FIELDS]
    leave_checks.append(("emp_id", F.lit(None).cast("string"), leave_emp.isNull()))
    leaves = _problems(leave_entries, "leaves", leave_emp, leave_checks)

    exploded = time_off_entries.select(
        "source_file", "employee_id", F.explode_outer("details").alias("detail"))
    time_off = _problems(exploded, "time_off", F.col("employee_id"), [
        ("date", F.col("detail.date"), unreadable_date("detail.date")),
        ("emp_id", F.lit(None).cast("string"), F.col("employee_id").isNull()),
    ])
    return roster.unionByName(leaves).unionByName(time_off).distinct()


def report_date_texts(roster_entries: DataFrame, leave_entries: DataFrame,
                      time_off_entries: DataFrame) -> DataFrame:
    """Every distinct non-null raw date text of the reports, with its parsed date and validity."""
    texts = [roster_entries.select(F.col(c).alias("raw")) for c in ROSTER_DATE_FIELDS]
    texts += [leave_entries.select(F.col(c).alias("raw")) for c in LEAVE_DATE_FIELDS]
    texts.append(time_off_entries.select(F.explode("details.date").alias("raw")))
    raw = texts[0]
    for t in texts[1:]:
        raw = raw.unionByName(t)
    return (raw.where(F.col("raw").isNotNull()).distinct()
            .select("raw", parse_report_date("raw").alias("parsed"),
                    (~unreadable_date("raw")).alias("valid")))
