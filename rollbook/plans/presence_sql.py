"""Reference SQL for staff presence, employee outcomes and leavers' restarts (DuckDB)."""

from __future__ import annotations

from rollbook.plans.attendance_sql import with_ctes
from rollbook.settings import BACKFILL_FALL_YEARS

YEARS = ", ".join(str(y) for y in BACKFILL_FALL_YEARS)

AVERAGE_DAILY_ATTENDANCE_SQL = with_ctes("""
, grouped AS (
  SELECT 'location' AS level, company, fall_year, location, count(*) AS employees, sum(membership_days) AS m,
         sum(leave_days) AS l, sum(time_off_days) AS t, sum(attendance_days) AS a
  FROM result GROUP BY company, fall_year, location
  UNION ALL
  SELECT 'company', company, fall_year, NULL, count(*), sum(membership_days), sum(leave_days),
         sum(time_off_days), sum(attendance_days)
  FROM result GROUP BY company, fall_year
)
SELECT level, company, fall_year, location, employees, CAST(m AS BIGINT) AS membership_days,
       CAST(l AS BIGINT) AS leave_days, t AS time_off_days, a AS attendance_days,
       a / n_days AS average_attendance,
       CASE WHEN m = 0 THEN NULL ELSE greatest(a / m * 100, 0) END AS attendance_pct
FROM grouped JOIN bounds USING (company, fall_year)""", YEARS)

DAILY_STAFF_PRESENCE_SQL = with_ctes("""
, member_days AS (
  SELECT r.company, r.fall_year, r.emp_id, r.location, c.cal_date
  FROM result r JOIN cal c ON c.company = r.company AND c.fall_year = r.fall_year
   AND c.ordinal BETWEEN r.start_ordinal AND r.end_ordinal
),
hours AS (
  SELECT company, fall_year, emp_id, time_off_date AS cal_date, greatest(coalesce(sum(total_units), 0), 0) / 8 AS days
  FROM tol GROUP BY ALL
),
judged AS (
  SELECT d.*, EXISTS (SELECT 1 FROM lspans l WHERE l.company = d.company AND l.fall_year = d.fall_year
                      AND l.emp_id = d.emp_id AND d.cal_date BETWEEN l.span_first AND l.span_last) AS away,
         coalesce(h.days, 0) AS days
  FROM member_days d LEFT JOIN hours h USING (company, fall_year, emp_id, cal_date)
),
totals AS (
  SELECT company, fall_year, cal_date, location, count(*) AS members, count(*) FILTER (away) AS on_leave,
         sum(days) AS time_off_days
  FROM judged GROUP BY company, fall_year, cal_date, location
)
SELECT *, members - on_leave - time_off_days AS present,
       greatest((members - on_leave - time_off_days) / members * 100, 0) AS present_pct
FROM totals""", YEARS)

EMPLOYEE_OUTCOME_AUDIT_SQL = with_ctes("""
, people AS (
  SELECT DISTINCT b.company, b.fall_year, r.emp_id FROM all_bounds b JOIN roster r ON r.company = b.company
  UNION SELECT company, fall_year, emp_id FROM ldays
  UNION SELECT company, fall_year, emp_id FROM tdays
),
late AS (
  SELECT company, fall_year, emp_id FROM spans WHERE NOT (original_hire < z_day)
  UNION SELECT company, fall_year, emp_id FROM kept
  EXCEPT SELECT company, fall_year, emp_id FROM spans WHERE original_hire < z_day
)
SELECT company, fall_year, emp_id,
       CASE WHEN (company, fall_year, emp_id) IN (SELECT (company, fall_year, emp_id) FROM result) THEN 'published'
            WHEN (company, emp_id) NOT IN (SELECT (company, emp_id) FROM roster WHERE emp_id IS NOT NULL AND company IS NOT NULL) THEN 'no roster row'
            WHEN (company, fall_year, emp_id) NOT IN (SELECT (company, fall_year, emp_id) FROM kept WHERE emp_id IS NOT NULL) THEN 'left before year'
            WHEN (company, fall_year, emp_id) IN (SELECT (company, fall_year, emp_id) FROM late) THEN 'hired late or hire missing'
            ELSE 'no start day' END AS outcome,
       coalesce(leave_days, 0) AS leave_days, coalesce(time_off_days, 0) AS time_off_days
FROM people LEFT JOIN ldays USING (company, fall_year, emp_id) LEFT JOIN tdays USING (company, fall_year, emp_id)
WHERE emp_id IS NOT NULL""", YEARS)

ADJUST_LEAVER_HIRES_SQL = with_ctes("""
, judged AS (
  SELECT r.*, coalesce(r.f_day < r.term_date AND r.term_date < r.l_day AND r.term_date > r.hire_date
                       AND r.term_date > r.original_hire, false) AS moved
  FROM rehires r
),
near AS (
  SELECT j.company, j.fall_year, j.emp_id, c.cal_date, c.ordinal
  FROM judged j JOIN cal c USING (company, fall_year) WHERE j.moved
  QUALIFY row_number() OVER (PARTITION BY j.company, j.fall_year, j.emp_id
                             ORDER BY abs(date_diff('day', j.hire_date, c.cal_date)), c.cal_date DESC) = 1
)
SELECT j.company, j.fall_year, j.emp_id, CASE WHEN moved THEN n.cal_date ELSE hire_date END AS hire_date,
       term_date, CASE WHEN moved THEN n.ordinal ELSE start_ordinal END AS start_ordinal,
       CASE WHEN moved THEN n_days ELSE end_ordinal END AS end_ordinal, moved
FROM judged j LEFT JOIN near n USING (company, fall_year, emp_id)""")
