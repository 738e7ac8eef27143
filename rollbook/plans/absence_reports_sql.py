"""Reference SQL for the absence reports (DuckDB)."""

from __future__ import annotations

from rollbook.plans.attendance_sql import with_ctes
from rollbook.plans.presence_sql import YEARS

ABSENCE_CAUSES_SQL = with_ctes("""
, lost AS (
  SELECT company, fall_year, location, 'leave' AS kind, NULL AS time_off_type, emp_id, CAST(leave_days AS DOUBLE) AS days
  FROM result WHERE leave_days > 0
  UNION ALL
  SELECT r.company, r.fall_year, r.location, 'time off', t.time_off_type, r.emp_id, coalesce(t.total_units, 0) / 8
  FROM tol t JOIN result r ON r.company = t.company AND r.fall_year = t.fall_year AND r.emp_id = t.emp_id
),
places AS (SELECT company, fall_year, location, sum(membership_days) AS m FROM result GROUP BY ALL),
causes AS (SELECT company, fall_year, location, kind, time_off_type, count(DISTINCT emp_id) AS employees, sum(days) AS days
           FROM lost GROUP BY company, fall_year, location, kind, time_off_type)
SELECT c.*, CASE WHEN p.m <> 0 THEN c.days / p.m * 100 END AS lost_pct
FROM causes c JOIN places p ON p.company = c.company AND p.fall_year = c.fall_year AND p.location IS NOT DISTINCT FROM c.location""", YEARS)

ABSENCE_SPELLS_SQL = with_ctes("""
, member_days AS (
  SELECT r.company, r.fall_year, r.emp_id, c.cal_date, c.ordinal
  FROM result r JOIN cal c ON c.company = r.company AND c.fall_year = r.fall_year AND c.ordinal BETWEEN r.start_ordinal AND r.end_ordinal
),
hours AS (SELECT company, fall_year, emp_id, time_off_date AS cal_date, sum(total_units) AS hours FROM tol GROUP BY ALL),
judged AS (
  SELECT d.*, coalesce(h.hours, 0) AS hours,
         EXISTS (SELECT 1 FROM lspans l WHERE l.company = d.company AND l.fall_year = d.fall_year AND l.emp_id = d.emp_id
                 AND d.cal_date BETWEEN l.span_first AND l.span_last) AS away
  FROM member_days d LEFT JOIN hours h USING (company, fall_year, emp_id, cal_date)
),
-- A present day raises the count, so absences between two present days share it.
marked AS (SELECT *, count(*) FILTER (NOT (away OR hours > 0)) OVER (PARTITION BY company, fall_year, emp_id ORDER BY ordinal) AS present_before
           FROM judged)
SELECT company, fall_year, emp_id, min(cal_date) AS first_day, max(cal_date) AS last_day, CAST(count(*) AS INTEGER) AS working_days,
       CAST(count(*) FILTER (away) AS INTEGER) AS leave_days, coalesce(sum(hours) FILTER (NOT away), 0) AS time_off_hours
FROM marked WHERE away OR hours > 0 GROUP BY company, fall_year, emp_id, present_before""", YEARS)

TIME_OFF_PERIOD_AUDIT_SQL = with_ctes("""
, periods(period, a, b, fall_year) AS (VALUES ('2324', DATE '2023-08-14', DATE '2023-10-20', 2023),
  ('2223', DATE '2022-08-15', DATE '2023-06-16', 2022), ('2122', DATE '2021-08-11', DATE '2022-06-10', 2021)),
found AS (SELECT t.company, t.emp_id, p.period, p.fall_year, coalesce(sum(t.total_units), 0) / 8 AS time_off_days
          FROM tol t JOIN periods p ON t.time_off_date BETWEEN p.a AND p.b WHERE t.emp_id IS NOT NULL GROUP BY ALL)
SELECT f.company, f.emp_id, f.period, f.time_off_days, r.time_off_days AS published_days
FROM found f LEFT JOIN result r ON r.company = f.company AND r.emp_id = f.emp_id AND r.fall_year = f.fall_year""", YEARS)
