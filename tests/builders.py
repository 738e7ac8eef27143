"""Build small landed-report tables for tests, in the raw shapes the jobs read.

All names, IDs and dates built here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from rollbook.sources.tables import Inputs

LANDED = dt.datetime(2023, 9, 4, 6, 0)

ROSTER_DDL = (
    "source_file string, landed_at timestamp, report_date string, worker_status string, emp_id string, "
    "worker struct<instance:string,descriptor:string,text:string>, last_name string, first_name string, "
    "company string, location struct<instance:string,descriptor:string,text:string>, title string, "
    "worker_type struct<instance:string,descriptor:string,text:string>, "
    "time_type struct<instance:string,descriptor:string,text:string>, hire_date string, term_date string, "
    "original_hire string")

LEAVE_DDL = (
    "source_file string, landed_at timestamp, worker_group struct<emp_id:string,company:struct<instance:string>,"
    "hire_date:string,location:struct<instance:string>,manager:struct<instance:string>,business_title:string>, "
    "worker struct<instance:string>, last_day_of_work string, first_day string, estimated_last_day string, "
    "actual_last_day string, total_days string, units_requested string, unit_of_time struct<instance:string>")

TIME_OFF_DDL = (
    "source_file string, landed_at timestamp, worker struct<descriptor:string>, worker_status string, "
    "employee_id string, hire_date string, termination_date string, job_profile struct<descriptor:string>, "
    "company struct<descriptor:string>, location struct<descriptor:string>, "
    "details array<struct<date:string,time_off_type:struct<descriptor:string>,total_units:string>>, "
    "sum_of_hours string")

SCOPES_DDL = "company string, region_code string, calendar_source string, school_id bigint, district_code string"
CALENDAR_DDL = "school_id bigint, date_value timestamp, membership_value int"
INSTRUCTIONAL_DDL = ("district_code string, student_cal_date timestamp, student_cal_date_type string, "
                     "student_cal_fiscal_year int")
LOCATIONS_DDL = "location_name string, short_name string"
TARGET_DDL = ("table_name string, column_name string, data_type string, char_max_length int, "
              "ordinal_position int")
RUN_LOG_DDL = ("run_id bigint, process_name string, job_name string, job_type string, server_ip string, "
               "success_failure string, start_time timestamp, end_time timestamp, duration_sec double")


def _text(d) -> str | None:
    return None if d is None else str(d)


def roster(spark: SparkSession, rows) -> DataFrame:
    """rows: (emp_id, company, location, original_hire, hire_date, term_date[, title])."""
    out = []
    for r in rows:
        emp, company, location, orig, hire, term = r[:6]
        title = r[6] if len(r) > 6 else "Teacher"
        out.append(("roster.xml", LANDED, "2023-09-04", "Active", emp, (f"Worker {emp}", None, None),
                    "Last", "First", company, (location, None, None), title, ("Regular", None, None),
                    ("Full time", None, None), _text(hire), _text(term), _text(orig)))
    return spark.createDataFrame(out, ROSTER_DDL)


def leaves(spark: SparkSession, rows) -> DataFrame:
    """rows: (emp_id, company, first_day, actual_last_day)."""
    out = []
    for emp, company, first, last in rows:
        group = (emp, (company,), "2018-08-01", ("North Campus",), ("Boss",), "Teacher")
        out.append(("leaves.xml", LANDED, group, (f"Worker {emp}",), None, _text(first), None, _text(last),
                    "1", "1", ("Days",)))
    return spark.createDataFrame(out, LEAVE_DDL)


def time_off(spark: SparkSession, rows) -> DataFrame:
    """rows: (emp_id, company, [(date, hours), ...]); one entry per row."""
    out = []
    for emp, company, details in rows:
        ds = [(_text(d), ("Sick",), _text(h)) for d, h in details]
        out.append(("time_off.xml", LANDED, (f"Worker {emp}",), "Active", emp, "2018-08-01", None,
                    ("Teacher",), (company,), ("North Campus",), ds, "0"))
    return spark.createDataFrame(out, TIME_OFF_DDL)


def membership_calendar(spark: SparkSession, school_id: int, days) -> DataFrame:
    """Working days of one school (membership 1); other days of the range get membership 0."""
    days = sorted(set(days))
    lo, hi = days[0], days[-1]
    rows, d = [], lo
    while d <= hi:
        rows.append((school_id, dt.datetime.combine(d, dt.time()), 1 if d in days else 0))
        d += dt.timedelta(days=1)
    return spark.createDataFrame(rows, CALENDAR_DDL)


def inputs(spark: SparkSession, **tables) -> Inputs:
    """Inputs built from DataFrames; tables not given are empty."""
    empty = {
        "company_scopes": SCOPES_DDL, "calendar_days": CALENDAR_DDL, "instructional_days": INSTRUCTIONAL_DDL,
        "location_codes": LOCATIONS_DDL, "target_columns": TARGET_DDL, "run_log": RUN_LOG_DDL,
        "roster_entries": ROSTER_DDL, "leave_entries": LEAVE_DDL, "time_off_entries": TIME_OFF_DDL,
    }
    frames = {name: tables.get(name, spark.createDataFrame([], ddl)) for name, ddl in empty.items()}
    return Inputs(spark, "/nonexistent", frames)


def weekdays(start: dt.date, end: dt.date, skip=()) -> list[dt.date]:
    out, d = [], start
    while d <= end:
        if d.weekday() < 5 and d not in skip:
            out.append(d)
        d += dt.timedelta(days=1)
    return out
