"""Reference SQL (DuckDB) for the report-level jobs, over the raw tables as views.

Written from the rules of each job, on the flattened reports of the attendance reference
SQL; tests compare each job with the constant of the same name.
"""

from __future__ import annotations

from rollbook.plans.attendance_sql import AS_OF, bad, parsed, with_ctes

# Without a list of names, the company filter keeps the companies the job covers.

_ROSTER_FLAT = """(SELECT DISTINCT report_date, worker_status, emp_id, worker, last_name, first_name, company,
        location, title, employee_type, time_type, hire_date, term_date, original_hire FROM roster)"""

COMPANY_FILTER_SQL = with_ctes(f"""
SELECT 'roster' AS report, company, emp_id FROM {_ROSTER_FLAT} r
UNION ALL
SELECT 'leaves', company, emp_id FROM leaves
UNION ALL
SELECT 'time_off', company, emp_id FROM tx""")

LEAVE_KEY_SQL = with_ctes("""
SELECT emp_id, first_day, emp_id || ' ' || strftime(first_day, '%Y-%m-%d') AS leave_key, count(*) AS leaves
FROM leaves WHERE emp_id IS NOT NULL AND first_day IS NOT NULL
GROUP BY emp_id, first_day""")

CLOSE_OPEN_LEAVE_SQL = with_ctes(f"""
SELECT emp_id, first_day, actual_last_day, coalesce(actual_last_day, DATE '{AS_OF}') AS closed_last_day,
       actual_last_day IS NULL AS was_open
FROM leaves""")

DISTINCT_ROWS_SQL = with_ctes("""
SELECT emp_id, company, first_day, actual_last_day, estimated_last_day, total_days, count(*) AS copies
FROM leave_rows
GROUP BY emp_id, worker, company, last_day_of_work, first_day, estimated_last_day, actual_last_day,
         total_days, units_requested, unit_of_time, hire_date, location, manager, title""")

FLATTEN_ROSTER_SQL = with_ctes(f"SELECT * FROM {_ROSTER_FLAT} r")

FLATTEN_LEAVES_SQL = with_ctes("SELECT * FROM leaves")

EXPLODE_TIME_OFF_SQL = with_ctes("SELECT * FROM tx")

NESTED_VALUE_SQL = """
SELECT emp_id, company, source_file,
       coalesce(worker.instance, worker.descriptor, worker."text") AS worker,
       coalesce(location.instance, location.descriptor, location."text") AS location,
       coalesce(worker_type.instance, worker_type.descriptor, worker_type."text") AS employee_type,
       coalesce(time_type.instance, time_type.descriptor, time_type."text") AS time_type
FROM (SELECT DISTINCT emp_id, company, source_file, worker, location, worker_type, time_type FROM roster_entries)"""

_RAW_DATES = """
raw_dates AS (
  SELECT hire_date AS raw FROM roster_entries UNION SELECT term_date FROM roster_entries
  UNION SELECT original_hire FROM roster_entries UNION SELECT report_date FROM roster_entries
  UNION SELECT first_day FROM leave_entries UNION SELECT actual_last_day FROM leave_entries
  UNION SELECT unnest(details).date FROM time_off_entries
)"""

PARSE_REPORT_DATE_SQL = f"""WITH {_RAW_DATES.strip()}
SELECT raw, {parsed('raw')} AS parsed, NOT {bad('raw')} AS valid FROM raw_dates WHERE raw IS NOT NULL"""

ACADEMIC_YEAR_SQL = with_ctes("""
SELECT cal_date, fy AS fall_year, fy + 1 AS spring_year, CAST(fy AS VARCHAR) || '-' || CAST(fy + 1 AS VARCHAR) AS label
FROM (SELECT DISTINCT time_off_date AS cal_date,
             CAST(year(time_off_date) - CASE WHEN month(time_off_date) < 6 THEN 1 ELSE 0 END AS INTEGER) AS fy
      FROM tx)""")

RECODE_LOCATION_SQL = with_ctes(f"""
SELECT DISTINCT r.company, r.emp_id, r.location, lc.short_name AS short_location
FROM {_ROSTER_FLAT} r LEFT JOIN location_codes lc ON lc.location_name = r.location
WHERE r.emp_id IS NOT NULL""")


def _problem(report: str, field: str, emp: str, source: str) -> str:
    """Rows of `source` whose `field` holds text that is not a readable date."""
    return (f"SELECT '{report}' AS report, source_file, {emp} AS emp_id, '{field}' AS field, "
            f"{field} AS raw_value FROM {source} WHERE {bad(field)}")


REPORT_DATE_VALIDATION_SQL = "SELECT DISTINCT * FROM (\n" + "\nUNION ALL\n".join(
    [_problem("roster", f, "emp_id", "roster_entries") for f in ("hire_date", "term_date", "original_hire", "report_date")]
    + ["SELECT 'roster', source_file, emp_id, 'emp_id', NULL FROM roster_entries WHERE emp_id IS NULL"]
    + [_problem("leaves", f, "worker_group.emp_id", "leave_entries") for f in ("first_day", "actual_last_day")]
    + ["SELECT 'leaves', source_file, worker_group.emp_id, 'emp_id', NULL FROM leave_entries "
       "WHERE worker_group.emp_id IS NULL"]
    + ["SELECT 'time_off' AS report, source_file, employee_id AS emp_id, 'date' AS field, d.date AS raw_value "
       f"FROM (SELECT source_file, employee_id, unnest(details) AS d FROM time_off_entries) WHERE {bad('d.date')}"]
    + ["SELECT 'time_off', source_file, employee_id, 'emp_id', NULL FROM time_off_entries WHERE employee_id IS NULL"]
) + "\n)"
