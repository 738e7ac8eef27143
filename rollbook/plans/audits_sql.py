"""Reference SQL (DuckDB) for the audits and readiness report, over the raw tables as views.

Built on the attendance reference SQL; the multi-year audits run it over their school
years, whose rows do not depend on each other.
"""

from __future__ import annotations

from rollbook.plans.attendance_sql import AS_OF, EMPLOYEE_ATTENDANCE_SQL, calendar_ctes, with_ctes

BACKFILL_YEARS = "2021, 2022, 2023, 2024"

HEADCOUNT_SQL = with_ctes("""
SELECT company, school_year, count(DISTINCT worker) AS workers, count(DISTINCT emp_id) AS employees
FROM result GROUP BY company, school_year""", BACKFILL_YEARS)

YEAR_OVER_YEAR_SQL = with_ctes("""
SELECT company, emp_id,
       max(CASE WHEN fall_year = 2022 THEN leave_days END) AS leave_days_2022,
       max(CASE WHEN fall_year = 2022 THEN time_off_days END) AS time_off_days_2022,
       max(CASE WHEN fall_year = 2023 THEN leave_days END) AS leave_days_2023,
       max(CASE WHEN fall_year = 2023 THEN time_off_days END) AS time_off_days_2023,
       max(CASE WHEN fall_year = 2024 THEN leave_days END) AS leave_days_2024,
       max(CASE WHEN fall_year = 2024 THEN time_off_days END) AS time_off_days_2024
FROM result GROUP BY company, emp_id HAVING count(DISTINCT fall_year) = 3""", "2022, 2023, 2024")

UNION_DISTINCT_SQL = with_ctes("""
SELECT DISTINCT school_year, company, fall_year, emp_id, original_hire, start_ordinal, end_ordinal FROM (
  SELECT school_year, company, fall_year, emp_id, original_hire, start_ordinal, end_ordinal
  FROM spans WHERE NOT (original_hire < z_day)
  UNION ALL
  SELECT a.school_year, a.company, a.fall_year, a.emp_id, a.original_hire, NULL, NULL
  FROM latest_all a WHERE NOT EXISTS (
    SELECT 1 FROM spans s WHERE s.company = a.company AND s.fall_year = a.fall_year AND s.emp_id = a.emp_id))""",
                               "2023, 2024")

SCOPE_READINESS_SQL = "WITH " + calendar_ctes(BACKFILL_YEARS).strip() + """,
per AS (SELECT company, fall_year, count(*) AS n, count(CASE WHEN month(cal_date) = 8 THEN 1 END) AS aug
        FROM cal GROUP BY company, fall_year)
SELECT s.company, y.fall_year, coalesce(p.n, 0) > 0 AND coalesce(p.aug, 0) > 0 AS ready,
       CASE WHEN coalesce(p.n, 0) = 0 THEN 'no calendar days'
            WHEN coalesce(p.aug, 0) = 0 THEN 'no August day' END AS reason,
       CAST(coalesce(p.n, 0) AS BIGINT) AS days
FROM company_scopes s CROSS JOIN years y LEFT JOIN per p ON p.company = s.company AND p.fall_year = y.fall_year"""

AUDIT_LEAVE_SQL = with_ctes("""
SELECT r.company, r.fall_year, r.emp_id, list_sort(list(l.end_ordinal - l.start_ordinal + 1)) AS lengths,
       CAST(sum(l.end_ordinal - l.start_ordinal + 1) AS INTEGER) AS inclusive_total, r.leave_days,
       CAST(sum(l.end_ordinal - l.start_ordinal + 1) - r.leave_days AS INTEGER) AS gap
FROM result r JOIN lspans l ON l.company = r.company AND l.fall_year = r.fall_year AND l.emp_id = r.emp_id
WHERE l.start_ordinal IS NOT NULL AND l.end_ordinal IS NOT NULL
GROUP BY r.company, r.fall_year, r.emp_id, r.leave_days""")

AUDIT_TIME_OFF_SQL = with_ctes("""
, p AS (
  SELECT r.company, r.fall_year, r.emp_id, r.time_off_days,
         coalesce(sum(CASE WHEN t.time_off_date >= b.f_day AND t.time_off_date <= make_date(r.fall_year, 12, 31)
                           THEN t.total_units END), 0) / 8.0 AS period1_days,
         coalesce(sum(CASE WHEN t.time_off_date >= make_date(r.fall_year + 1, 1, 1)
                            AND t.time_off_date <= make_date(r.fall_year + 1, 3, 31)
                           THEN t.total_units END), 0) / 8.0 AS period2_days,
         coalesce(sum(CASE WHEN t.time_off_date >= make_date(r.fall_year + 1, 4, 1) AND t.time_off_date <= b.l_day
                           THEN t.total_units END), 0) / 8.0 AS period3_days
  FROM result r JOIN bounds b ON b.company = r.company AND b.fall_year = r.fall_year
  LEFT JOIN tol t ON t.company = r.company AND t.fall_year = r.fall_year AND t.emp_id = r.emp_id
  GROUP BY r.company, r.fall_year, r.emp_id, r.time_off_days
)
SELECT company, fall_year, emp_id, period1_days, period2_days, period3_days,
       round_even(greatest(period1_days + period2_days + period3_days, 0) * 100, 0) / 100 AS recount,
       time_off_days,
       round_even(greatest(period1_days + period2_days + period3_days, 0) * 100, 0) / 100 - time_off_days AS gap
FROM p""")


def landed_before(sql: str, cut: str) -> str:
    """The same statement over the report rows landed before `cut`."""
    for table in ("roster_entries", "leave_entries", "time_off_entries"):
        sql = sql.replace(f"FROM {table}",
                          f"FROM (SELECT * FROM {table} WHERE landed_at < TIMESTAMP '{cut}') AS {table}")
    return sql


# The late-landing cut defaults to midnight of the run date.
LATE_LANDING_CUT = f"{AS_OF} 00:00:00"

LATE_LANDING_IMPACT_SQL = f"""
SELECT coalesce(b.company, a.company) AS company, coalesce(b.fall_year, a.fall_year) AS fall_year,
       coalesce(b.emp_id, a.emp_id) AS emp_id, b.attendance_pct AS pct_before, a.attendance_pct AS pct_after,
       b.time_off_days AS time_off_before, a.time_off_days AS time_off_after
FROM ({landed_before(EMPLOYEE_ATTENDANCE_SQL, LATE_LANDING_CUT)}) b
FULL OUTER JOIN ({EMPLOYEE_ATTENDANCE_SQL}) a
  ON a.company = b.company AND a.fall_year = b.fall_year AND a.emp_id = b.emp_id
WHERE b.emp_id IS NULL OR a.emp_id IS NULL
   OR b.leave_days IS DISTINCT FROM a.leave_days OR b.time_off_days IS DISTINCT FROM a.time_off_days
   OR b.membership_days IS DISTINCT FROM a.membership_days OR b.attendance_pct IS DISTINCT FROM a.attendance_pct"""

ATTENDANCE_ACCURACY_REVIEW_SQL = f"""
SELECT r.company, r.fall_year, r.emp_id, coalesce(t.gap, 0.0) AS time_off_gap,
       CAST(coalesce(l.gap, 0) AS INTEGER) AS leave_gap, y.emp_id IS NOT NULL AS in_three_years
FROM ({EMPLOYEE_ATTENDANCE_SQL}) r
LEFT JOIN ({AUDIT_TIME_OFF_SQL}) t ON t.company = r.company AND t.fall_year = r.fall_year AND t.emp_id = r.emp_id
LEFT JOIN ({AUDIT_LEAVE_SQL}) l ON l.company = r.company AND l.fall_year = r.fall_year AND l.emp_id = r.emp_id
LEFT JOIN ({YEAR_OVER_YEAR_SQL}) y ON y.company = r.company AND y.emp_id = r.emp_id"""

ATTENDANCE_WEEKLY_REFRESH_SQL = EMPLOYEE_ATTENDANCE_SQL

DROPPED_EMPLOYEE_AUDIT_ACCUMULATE_SQL = with_ctes("""
SELECT DISTINCT school_year, company, fall_year, emp_id, worker, original_hire, hire_date, term_date,
       start_ordinal, end_ordinal FROM (
  SELECT school_year, company, fall_year, emp_id, worker, original_hire, hire_date, term_date, start_ordinal,
         end_ordinal
  FROM spans WHERE NOT (original_hire < z_day)
  UNION ALL
  SELECT a.school_year, a.company, a.fall_year, a.emp_id, a.worker, a.original_hire, a.hire_date, a.term_date,
         NULL, NULL
  FROM latest_all a WHERE NOT EXISTS (
    SELECT 1 FROM spans s WHERE s.company = a.company AND s.fall_year = a.fall_year AND s.emp_id = a.emp_id))""")
