"""Reference SQL (DuckDB) for the calendar jobs, over the raw tables as views."""

from __future__ import annotations

from rollbook.plans.attendance_sql import FALL_YEAR, calendar_ctes, parsed

_START = f"DATE '{FALL_YEAR}-08-01'"
_END = f"DATE '{FALL_YEAR + 1}-07-01'"

MEMBERSHIP_CALENDAR_SQL = f"""
SELECT DISTINCT school_id, CAST(date_value AS DATE) AS cal_date FROM calendar_days
WHERE membership_value = 1
  AND CAST(date_value AS DATE) > {_START} AND CAST(date_value AS DATE) <= {_END}"""

INSTRUCTIONAL_CALENDAR_SQL = f"""
SELECT DISTINCT district_code, CAST(student_cal_date AS DATE) AS cal_date FROM instructional_days
WHERE student_cal_date_type = 'Instructional'
  AND CAST(student_cal_date AS DATE) > {_START} AND CAST(student_cal_date AS DATE) <= {_END}"""

SCHOOL_YEAR_LABEL_SQL = "WITH " + calendar_ctes("2021, 2022, 2023, 2024").strip() + """
SELECT company, fall_year, CAST(year(min(cal_date)) AS VARCHAR) || '-' || CAST(year(max(cal_date)) AS VARCHAR)
       AS school_year
FROM cal GROUP BY company, fall_year"""

NEAREST_WORKING_DAY_SQL = "WITH " + calendar_ctes(str(FALL_YEAR)).strip() + f""",
raw AS (
  SELECT company, {parsed('hire_date')} AS x FROM roster_entries
  UNION SELECT company, {parsed('term_date')} FROM roster_entries
  UNION SELECT company, {parsed('original_hire')} FROM roster_entries
  UNION SELECT worker_group.company.instance, {parsed('first_day')} FROM leave_entries
  UNION SELECT worker_group.company.instance, {parsed('actual_last_day')} FROM leave_entries
  UNION SELECT company.descriptor, {parsed('d.date')} FROM (SELECT company, unnest(details) AS d FROM time_off_entries)
),
q AS (
  SELECT DISTINCT r.company, y.fall_year, r.x FROM raw r
  JOIN (SELECT DISTINCT company, fall_year FROM cal) y ON y.company = r.company
  WHERE r.x IS NOT NULL
)
SELECT q.company, q.fall_year, q.x AS input_date, c.cal_date AS snapped,
       CAST(date_diff('day', q.x, c.cal_date) AS INTEGER) AS distance_days
FROM q JOIN cal c ON c.company = q.company AND c.fall_year = q.fall_year
QUALIFY row_number() OVER (PARTITION BY q.company, q.fall_year, q.x
        ORDER BY abs(date_diff('day', q.x, c.cal_date)), c.cal_date DESC) = 1"""

_FALL = """CASE WHEN month(d) > 8 OR (month(d) = 8 AND day(d) >= 2) THEN year(d)
                WHEN month(d) < 7 OR (month(d) = 7 AND day(d) = 1) THEN year(d) - 1 END"""

SQL_SCAN_SQL = f"""
SELECT calendar_source, calendar_key, CAST(fall_year AS INTEGER) AS fall_year, d AS cal_date FROM (
  SELECT 'membership' AS calendar_source, CAST(school_id AS VARCHAR) AS calendar_key, d, {_FALL} AS fall_year
  FROM (SELECT DISTINCT school_id, CAST(date_value AS DATE) AS d FROM calendar_days
        WHERE membership_value = 1
          AND school_id IN (SELECT school_id FROM company_scopes WHERE calendar_source = 'membership'))
  UNION ALL
  SELECT 'instructional', district_code, d, {_FALL}
  FROM (SELECT DISTINCT district_code, CAST(student_cal_date AS DATE) AS d FROM instructional_days
        WHERE student_cal_date_type = 'Instructional'
          AND district_code IN (SELECT district_code FROM company_scopes WHERE calendar_source = 'instructional'))
) WHERE fall_year BETWEEN 2021 AND 2024"""
