"""Reference SQL (DuckDB) for the incremental-load jobs, over the raw tables as views.

The loaded table is the flattened time off landed before the cut, the incoming batch the
flattened time off landed from the cut on; keys match with nulls equal to nulls.
"""

from __future__ import annotations

from rollbook.plans.attendance_sql import parsed, with_ctes
from rollbook.settings import DEFAULT_CUT

CUT = DEFAULT_CUT.isoformat(sep=" ")

SIDES_CTES = f"""
e AS (SELECT *, unnest(details) AS d FROM time_off_entries),
flat AS (
  SELECT DISTINCT landed_at < TIMESTAMP '{CUT}' AS early,
         worker.descriptor AS worker, worker_status, employee_id AS emp_id, hire_date, termination_date,
         job_profile.descriptor AS job_profile, company.descriptor AS company, location.descriptor AS location,
         {parsed('d.date')} AS time_off_date, d.time_off_type.descriptor AS time_off_type,
         TRY_CAST(d.total_units AS DOUBLE) AS total_units, sum_of_hours
  FROM e WHERE {parsed('d.date')} IS NOT NULL
),
target AS (SELECT * FROM flat WHERE early),
incoming AS (SELECT * FROM flat WHERE NOT early)"""

SAME_KEY = """t.emp_id IS NOT DISTINCT FROM i.emp_id AND t.time_off_date IS NOT DISTINCT FROM i.time_off_date
      AND t.time_off_type IS NOT DISTINCT FROM i.time_off_type AND t.total_units IS NOT DISTINCT FROM i.total_units"""

NEW_RECORDS_SQL = f"""WITH {SIDES_CTES.strip()}
SELECT i.emp_id, i.company, i.time_off_date, i.time_off_type, i.total_units FROM incoming i
WHERE NOT EXISTS (SELECT 1 FROM target t WHERE {SAME_KEY})"""

MERGE_COUNTS_SQL = f"""WITH {SIDES_CTES.strip()},
joined AS (
  SELECT CASE WHEN i.early IS NULL THEN 'target_only'
              WHEN t.early IS NULL THEN 'incoming_only' ELSE 'both' END AS side
  FROM target t FULL OUTER JOIN incoming i ON {SAME_KEY}
)
SELECT s.side, CAST(count(j.side) AS BIGINT) AS rows
FROM (VALUES ('target_only'), ('incoming_only'), ('both')) s(side) LEFT JOIN joined j ON j.side = s.side
GROUP BY s.side"""

# Text columns of the attendance result, whose longest values the width check measures.
_RESULT_TEXT = ("school_year", "emp_id", "company", "location", "worker", "title")
_LONGEST = "\n  UNION ALL ".join(
    f"SELECT '{c}' AS column_name, CAST(coalesce(max(length({c})), 0) AS INTEGER) AS max_length FROM result"
    for c in _RESULT_TEXT)

VARCHAR_WIDTHS_SQL = with_ctes(f"""
, m AS (
  {_LONGEST}
),
t AS (SELECT DISTINCT column_name, char_max_length FROM target_columns
      WHERE table_name = 'employee_attendance' AND data_type IN ('varchar', 'nvarchar'))
SELECT t.column_name, t.char_max_length AS declared, m.max_length,
       CASE WHEN t.char_max_length IS NULL OR t.char_max_length >= m.max_length THEN t.char_max_length
            WHEN m.max_length = 0 THEN 150
            ELSE CAST(ceil(m.max_length / 10.0) * 10 AS INTEGER) END AS new_width
FROM t JOIN m ON m.column_name = t.column_name""")
