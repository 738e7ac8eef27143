"""Reference SQL (DuckDB) for the attendance steps, written directly from the rules.

Each constant is one query over the raw tables registered as views under their own
names. The snap here is a ranking by distance (ties to the later day) over the whole
calendar, independent of the lookup arrays the Spark plan uses. Tests compare each Spark
query with the constant of the same name, at the default run date and school year.
"""

from __future__ import annotations

from rollbook.settings import DEFAULT_AS_OF, fall_year_of

AS_OF = DEFAULT_AS_OF.isoformat()
FALL_YEAR = fall_year_of(DEFAULT_AS_OF)
RUN_SPRING_YEAR = FALL_YEAR + 1


def parsed(x: str) -> str:
    """SQL for a report date: first ten characters as yyyy-MM-dd, blank gives null."""
    return (f"(CASE WHEN trim({x}) = '' THEN NULL "
            f"ELSE CAST(try_strptime(substr({x}, 1, 10), '%Y-%m-%d') AS DATE) END)")


def bad(x: str) -> str:
    """SQL: the text is present, not blank, and not a readable date."""
    return f"({x} IS NOT NULL AND trim({x}) <> '' AND {parsed(x)} IS NULL)"


def calendar_ctes(fall_years: str) -> str:
    """Working days (cal) and bounds (bounds) of every company for the listed fall years."""
    return f"""
scal AS (
  SELECT s.company, CAST(d.date_value AS DATE) AS cal_date
  FROM company_scopes s JOIN calendar_days d ON d.school_id = s.school_id
  WHERE s.calendar_source = 'membership' AND d.membership_value = 1
  UNION
  SELECT s.company, CAST(i.student_cal_date AS DATE)
  FROM company_scopes s JOIN instructional_days i ON i.district_code = s.district_code
  WHERE s.calendar_source = 'instructional' AND i.student_cal_date_type = 'Instructional'
),
years AS (SELECT unnest([{fall_years}]) AS fall_year),
cal AS (
  SELECT company, fall_year, cal_date,
         CAST(row_number() OVER (PARTITION BY company, fall_year ORDER BY cal_date) AS INTEGER) AS ordinal
  FROM scal JOIN years
    ON cal_date > make_date(fall_year, 8, 1) AND cal_date <= make_date(fall_year + 1, 7, 1)
),
b0 AS (
  SELECT company, fall_year, min(cal_date) AS first_work_day, max(cal_date) AS z_day,
         min(CASE WHEN month(cal_date) = 8 THEN cal_date END) AS f_day
  FROM cal GROUP BY company, fall_year
),
asof_near AS (
  SELECT company, fall_year, cal_date AS near FROM cal
  QUALIFY row_number() OVER (PARTITION BY company, fall_year
          ORDER BY abs(date_diff('day', DATE '{AS_OF}', cal_date)), cal_date DESC) = 1
),
b1 AS (
  SELECT b0.*, CASE WHEN year(z_day) < {RUN_SPRING_YEAR} THEN z_day ELSE a.near END AS l_day
  FROM b0 JOIN asof_near a USING (company, fall_year)
),
all_bounds AS (
  SELECT b1.*, c.ordinal AS n_days,
         CAST(year(first_work_day) AS VARCHAR) || '-' || CAST(year(z_day) AS VARCHAR) AS school_year
  FROM b1 JOIN cal c ON c.company = b1.company AND c.fall_year = b1.fall_year AND c.cal_date = b1.l_day
),
bounds AS (SELECT * FROM all_bounds WHERE f_day IS NOT NULL)"""


def snap_cte(name: str, source: str) -> str:
    """CTE `name`(company, fall_year, x, snapped) over the (company, fall_year, x) rows of `source`."""
    return f"""
{name} AS (
  SELECT q.company, q.fall_year, q.x, c.cal_date AS snapped
  FROM (SELECT DISTINCT company, fall_year, x FROM {source} WHERE x IS NOT NULL) q
  JOIN cal c ON c.company = q.company AND c.fall_year = q.fall_year
  QUALIFY row_number() OVER (PARTITION BY q.company, q.fall_year, q.x
          ORDER BY abs(date_diff('day', q.x, c.cal_date)), c.cal_date DESC) = 1
)"""


def ord_join(alias: str, day: str, row: str) -> str:
    """LEFT JOIN giving `alias`.ordinal for `day` when it is a working day up to L."""
    return (f"LEFT JOIN cal {alias} ON {alias}.company = {row}.company AND {alias}.fall_year = {row}.fall_year "
            f"AND {alias}.cal_date = {day} AND {day} <= {row}.l_day")


def snap_join(alias: str, table: str, day: str, row: str) -> str:
    return (f"LEFT JOIN {table} {alias} ON {alias}.company = {row}.company AND {alias}.fall_year = {row}.fall_year "
            f"AND {alias}.x = {day}")


ROSTER_CTES = f"""
roster_landed AS (
  SELECT source_file, landed_at, {parsed('report_date')} AS report_date, worker_status, emp_id,
         coalesce(worker.instance, worker.descriptor, worker."text") AS worker, last_name, first_name, company,
         coalesce(location.instance, location.descriptor, location."text") AS location, title,
         coalesce(worker_type.instance, worker_type.descriptor, worker_type."text") AS employee_type,
         coalesce(time_type.instance, time_type.descriptor, time_type."text") AS time_type,
         {parsed('hire_date')} AS hire_date, {parsed('term_date')} AS term_date,
         {parsed('original_hire')} AS original_hire
  FROM roster_entries
  WHERE NOT ({bad('hire_date')} OR {bad('term_date')} OR {bad('original_hire')} OR {bad('report_date')})
),
roster AS (
  SELECT * FROM roster_landed
  QUALIFY row_number() OVER (PARTITION BY report_date, worker_status, emp_id, worker, last_name, first_name, company,
          location, title, employee_type, time_type, hire_date, term_date, original_hire
          ORDER BY landed_at DESC, source_file DESC) = 1
),
kept AS (
  SELECT r.*, b.fall_year, b.first_work_day, b.f_day, b.z_day, b.l_day, b.n_days, b.school_year
  FROM roster r JOIN bounds b ON b.company = r.company
  WHERE NOT coalesce(r.term_date > r.hire_date AND r.term_date > r.original_hire AND r.term_date < b.f_day, false)
),
latest_all AS (
  SELECT * FROM kept WHERE emp_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY company, fall_year, emp_id
          ORDER BY landed_at DESC, source_file DESC, report_date DESC NULLS LAST,
                   worker_status DESC NULLS LAST, worker DESC NULLS LAST, last_name DESC NULLS LAST,
                   first_name DESC NULLS LAST, location DESC NULLS LAST, title DESC NULLS LAST,
                   employee_type DESC NULLS LAST, time_type DESC NULLS LAST, hire_date DESC NULLS LAST,
                   term_date DESC NULLS LAST, original_hire DESC NULLS LAST) = 1
),
latest AS (
  SELECT * FROM kept WHERE emp_id IS NOT NULL AND original_hire IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY company, fall_year, emp_id
          ORDER BY landed_at DESC, source_file DESC, report_date DESC NULLS LAST,
                   worker_status DESC NULLS LAST, worker DESC NULLS LAST, last_name DESC NULLS LAST,
                   first_name DESC NULLS LAST, location DESC NULLS LAST, title DESC NULLS LAST,
                   employee_type DESC NULLS LAST, time_type DESC NULLS LAST, hire_date DESC NULLS LAST,
                   term_date DESC NULLS LAST, original_hire DESC NULLS LAST) = 1
),
roster_dates AS (
  SELECT company, fall_year, original_hire AS x FROM latest
  UNION SELECT company, fall_year, hire_date FROM latest
  UNION SELECT company, fall_year, term_date FROM latest
),
{snap_cte('rsnap', 'roster_dates').strip()},
spans AS (
  SELECT l.company, l.fall_year, l.emp_id, l.worker, l.location, l.title, l.hire_date, l.term_date,
         l.first_work_day, l.f_day, l.z_day, l.l_day, l.n_days, l.school_year,
         CASE WHEN l.original_hire < l.f_day THEN l.original_hire ELSE s.snapped END AS original_hire,
         CASE WHEN l.original_hire < l.f_day THEN 1 ELSE o.ordinal END AS start_ordinal,
         coalesce(t.ordinal, l.n_days) AS end_ordinal
  FROM latest l
  {snap_join('s', 'rsnap', 'l.original_hire', 'l')}
  {ord_join('o', 's.snapped', 'l')}
  {ord_join('t', 'l.term_date', 'l')}
),
hired AS (SELECT * FROM spans WHERE original_hire < z_day),
rehires AS (
  SELECT h.* EXCLUDE (hire_date, start_ordinal, end_ordinal),
         CASE WHEN h.rh THEN s.snapped ELSE h.hire_date END AS hire_date,
         CASE WHEN h.rh THEN o.ordinal ELSE h.start_ordinal END AS start_ordinal,
         CASE WHEN h.rh THEN h.n_days ELSE h.end_ordinal END AS end_ordinal,
         h.rh AS rehired
  FROM (SELECT *, coalesce(original_hire < hire_date AND original_hire < term_date
                          AND f_day < hire_date AND hire_date < l_day, false) AS rh FROM hired) h
  {snap_join('s', 'rsnap', 'h.hire_date', 'h')}
  {ord_join('o', 's.snapped', 'h')}
),
terms AS (
  SELECT r.* EXCLUDE (term_date, end_ordinal, rh),
         CASE WHEN r.tm THEN s.snapped ELSE r.term_date END AS term_date,
         CASE WHEN r.tm THEN o.ordinal ELSE r.end_ordinal END AS end_ordinal,
         r.tm AS terminated
  FROM (SELECT *, coalesce(f_day < term_date AND term_date < l_day AND term_date > hire_date
                          AND term_date > original_hire, false) AS tm FROM rehires) r
  {snap_join('s', 'rsnap', 'r.term_date', 'r')}
  {ord_join('o', 's.snapped', 'r')}
),
members AS (SELECT * FROM terms WHERE start_ordinal IS NOT NULL)"""

LEAVE_CTES = f"""
leave_rows AS (
  SELECT worker_group.emp_id AS emp_id, worker.instance AS worker,
         worker_group.company.instance AS company, last_day_of_work,
         {parsed('first_day')} AS first_day, estimated_last_day,
         {parsed('actual_last_day')} AS actual_last_day, total_days, units_requested,
         unit_of_time.instance AS unit_of_time, worker_group.hire_date AS hire_date,
         worker_group.location.instance AS location, worker_group.manager.instance AS manager,
         worker_group.business_title AS title
  FROM leave_entries
  WHERE NOT ({bad('first_day')} OR {bad('actual_last_day')})
),
leaves AS (SELECT DISTINCT * FROM leave_rows),
lv AS (
  SELECT DISTINCT l.* EXCLUDE (actual_last_day), coalesce(l.actual_last_day, DATE '{AS_OF}') AS last_day,
         b.fall_year, b.first_work_day, b.f_day, b.z_day, b.l_day, b.n_days
  FROM leaves l JOIN bounds b ON b.company = l.company
  WHERE l.first_day IS NOT NULL
    AND l.first_day < b.l_day AND coalesce(l.actual_last_day, DATE '{AS_OF}') > b.f_day
    AND NOT (l.first_day < b.f_day AND coalesce(l.actual_last_day, DATE '{AS_OF}') > b.l_day)
),
leave_dates AS (
  SELECT company, fall_year, first_day AS x FROM lv UNION SELECT company, fall_year, last_day FROM lv
),
{snap_cte('lsnap', 'leave_dates').strip()},
lspan0 AS (
  SELECT v.company, v.fall_year, v.emp_id, v.first_day, v.last_day, v.f_day, v.l_day, v.n_days,
         CASE WHEN v.first_day < v.f_day THEN v.first_day ELSE s1.snapped END AS span_first,
         CASE WHEN v.last_day > v.l_day THEN v.last_day ELSE s2.snapped END AS span_last,
         CASE WHEN v.first_day < v.f_day THEN 1 ELSE o1.ordinal END AS s0,
         CASE WHEN v.last_day > v.l_day THEN v.n_days ELSE o2.ordinal END AS end_ordinal
  FROM lv v
  {snap_join('s1', 'lsnap', 'v.first_day', 'v')}
  {snap_join('s2', 'lsnap', 'v.last_day', 'v')}
  {ord_join('o1', 's1.snapped', 'v')}
  {ord_join('o2', 's2.snapped', 'v')}
),
lspans AS (
  SELECT company, fall_year, emp_id, first_day, last_day, span_first, span_last,
         CASE WHEN s0 > end_ordinal THEN NULL ELSE s0 END AS start_ordinal, end_ordinal
  FROM lspan0
),
ldays AS (
  SELECT company, fall_year, emp_id,
         CAST(coalesce(sum(CASE WHEN start_ordinal IS NOT NULL AND end_ordinal IS NOT NULL
                  THEN end_ordinal - start_ordinal + CASE WHEN start_ordinal = 1 THEN 1 ELSE 0 END END), 0) AS INTEGER) AS leave_days
  FROM lspans GROUP BY company, fall_year, emp_id
)"""

TIME_OFF_CTES = f"""
tx0 AS (SELECT *, unnest(details) AS d FROM time_off_entries),
tx AS (
  SELECT DISTINCT worker.descriptor AS worker, worker_status, employee_id AS emp_id, hire_date,
         termination_date, job_profile.descriptor AS job_profile, company.descriptor AS company,
         location.descriptor AS location, {parsed('d.date')} AS time_off_date,
         d.time_off_type.descriptor AS time_off_type, TRY_CAST(d.total_units AS DOUBLE) AS total_units,
         sum_of_hours
  FROM tx0 WHERE {parsed('d.date')} IS NOT NULL
),
tiy AS (
  SELECT t.*, b.fall_year FROM tx t JOIN bounds b ON b.company = t.company
  WHERE t.time_off_date >= b.f_day AND t.time_off_date <= b.l_day
),
tol AS (
  SELECT * FROM tiy t WHERE NOT EXISTS (
    SELECT 1 FROM lspans l WHERE l.company = t.company AND l.fall_year = t.fall_year AND l.emp_id = t.emp_id
      AND t.time_off_date >= l.span_first AND t.time_off_date <= l.span_last)
),
tdays AS (
  SELECT company, fall_year, emp_id, greatest(coalesce(sum(total_units), 0) / 8.0, 0) AS time_off_days
  FROM tol GROUP BY company, fall_year, emp_id
)"""

RESULT_CTES = """
met AS (
  SELECT m.*, coalesce(ld.leave_days, 0) AS leave_days, coalesce(td.time_off_days, 0.0) AS tod,
         CAST(m.end_ordinal - m.start_ordinal + 1 AS INTEGER) AS membership_days
  FROM members m
  LEFT JOIN ldays ld USING (company, fall_year, emp_id)
  LEFT JOIN tdays td USING (company, fall_year, emp_id)
),
met2 AS (
  SELECT *, membership_days - tod - leave_days AS att,
         CASE WHEN membership_days = 0 THEN NULL
              ELSE greatest((membership_days - tod - leave_days) / membership_days * 100.0, 0) END AS pct
  FROM met
),
result AS (
  SELECT school_year, fall_year, emp_id, company, lc.short_name AS location, worker, title,
         original_hire, hire_date, term_date, start_ordinal, end_ordinal, leave_days,
         round_even(tod * 100, 0) / 100 AS time_off_days, membership_days,
         round_even(att * 100, 0) / 100 AS attendance_days,
         round_even(pct * 100, 0) / 100 AS attendance_pct
  FROM met2 LEFT JOIN location_codes lc ON lc.location_name = met2.location
)"""


def with_ctes(select: str, fall_years: str = str(FALL_YEAR)) -> str:
    """A full query: all step CTEs for the fall years, then `select`."""
    return ("WITH " + calendar_ctes(fall_years).strip() + "," + ROSTER_CTES + "," + LEAVE_CTES
            + "," + TIME_OFF_CTES + "," + RESULT_CTES + "\n" + select)


EMPLOYEE_ATTENDANCE_SQL = with_ctes("SELECT * FROM result")

SCOPE_CALENDAR_SQL = with_ctes("SELECT company, fall_year, cal_date, ordinal FROM cal")

CALENDAR_ORDINALS_SQL = with_ctes("SELECT company, fall_year, cal_date, ordinal FROM cal",
                                  "2021, 2022, 2023, 2024")

CALENDAR_BOUNDS_SQL = with_ctes(
    "SELECT company, fall_year, f_day, z_day, l_day, n_days, school_year FROM all_bounds")

DROP_PRIOR_TERMINATIONS_SQL = with_ctes(
    "SELECT company, fall_year, emp_id, worker, location, title, original_hire, hire_date, term_date FROM kept")

EMPLOYMENT_SPANS_SQL = with_ctes(
    "SELECT company, fall_year, emp_id, original_hire, hire_date, term_date, start_ordinal, end_ordinal FROM spans")

HIRED_BEFORE_YEAR_END_SQL = with_ctes(
    "SELECT company, fall_year, emp_id, original_hire, start_ordinal, end_ordinal FROM hired")

DROPPED_EMPLOYEES_SQL = with_ctes("""
SELECT school_year, company, fall_year, emp_id, worker, location, title, original_hire, hire_date,
       term_date, start_ordinal, end_ordinal FROM spans WHERE NOT (original_hire < z_day)
UNION ALL
SELECT a.school_year, a.company, a.fall_year, a.emp_id, a.worker, a.location, a.title, a.original_hire,
       a.hire_date, a.term_date, NULL, NULL
FROM latest_all a WHERE NOT EXISTS (
  SELECT 1 FROM spans s WHERE s.company = a.company AND s.fall_year = a.fall_year AND s.emp_id = a.emp_id)""")

ADJUST_REHIRES_SQL = with_ctes(
    "SELECT company, fall_year, emp_id, hire_date, start_ordinal, end_ordinal, rehired FROM rehires")

ADJUST_TERMINATIONS_SQL = with_ctes(
    "SELECT company, fall_year, emp_id, term_date, start_ordinal, end_ordinal, terminated FROM terms")

LEAVE_SPANS_SQL = with_ctes(
    "SELECT company, fall_year, emp_id, first_day, last_day, span_first, span_last, start_ordinal, end_ordinal FROM lspans")

LEAVE_DAYS_SQL = with_ctes("SELECT company, fall_year, emp_id, leave_days FROM ldays")

LEAVE_LENGTH_SQL = with_ctes("""
SELECT company, fall_year, emp_id, span_first, span_last, start_ordinal, end_ordinal,
       CASE WHEN start_ordinal IS NOT NULL AND end_ordinal IS NOT NULL
            THEN end_ordinal - start_ordinal + CASE WHEN start_ordinal = 1 THEN 1 ELSE 0 END END AS length
FROM lspans""")

TIME_OFF_IN_YEAR_SQL = with_ctes(
    "SELECT company, fall_year, emp_id, time_off_date, time_off_type, total_units, worker, location FROM tiy")

TIME_OFF_OUTSIDE_LEAVE_SQL = with_ctes(
    "SELECT company, fall_year, emp_id, time_off_date, time_off_type, total_units, worker, location FROM tol")

TIME_OFF_DAYS_SQL = with_ctes("SELECT company, fall_year, emp_id, time_off_days FROM tdays")

EMPLOYEE_HOURS_TOTAL_SQL = with_ctes("""
SELECT company, fall_year, emp_id, time_off_date, total_units,
       sum(total_units) OVER (PARTITION BY company, fall_year, emp_id) AS employee_hours
FROM tol""")

TIME_OFF_DATE_RANGE_SQL = with_ctes("""
SELECT company, fall_year, min(time_off_date) AS first_date, max(time_off_date) AS last_date,
       count(*) AS rows FROM tol GROUP BY company, fall_year""")

LEAVE_TIME_OFF_PAIRS_SQL = with_ctes("""
SELECT l.company, l.fall_year, l.emp_id, l.span_first, l.span_last, t.time_off_date, t.total_units,
       coalesce(t.time_off_date >= l.span_first AND t.time_off_date <= l.span_last, false) AS during
FROM lspans l JOIN tiy t ON t.company = l.company AND t.fall_year = l.fall_year AND t.emp_id = l.emp_id""")

ATTENDANCE_METRICS_SQL = with_ctes("""
SELECT company, fall_year, emp_id, leave_days, time_off_days, membership_days, attendance_days,
       attendance_pct FROM result""")

ATTENDANCE_MULTI_YEAR_BACKFILL_SQL = with_ctes("""
SELECT school_year, fall_year, emp_id, company, start_ordinal, end_ordinal, leave_days, time_off_days,
       membership_days, attendance_days, attendance_pct FROM result""", "2021, 2022, 2023, 2024")

LEAVES_IN_YEAR_SQL = with_ctes("SELECT company, fall_year, emp_id, first_day, last_day FROM lv")

FIND_REHIRES_SQL = with_ctes("""
SELECT company, fall_year, emp_id, original_hire, hire_date, term_date FROM hired
WHERE coalesce(original_hire < hire_date AND original_hire < term_date
               AND f_day < hire_date AND hire_date < l_day, false)""")

FIND_TERMINATIONS_SQL = with_ctes("""
SELECT company, fall_year, emp_id, original_hire, hire_date, term_date FROM rehires
WHERE coalesce(f_day < term_date AND term_date < l_day AND term_date > hire_date
               AND term_date > original_hire, false)""")

DROP_UNRESOLVED_STARTS_SQL = with_ctes(
    "SELECT company, fall_year, emp_id, start_ordinal, end_ordinal FROM members")

ATTACH_TOTALS_SQL = with_ctes("""
SELECT company, fall_year, emp_id, start_ordinal, end_ordinal, leave_days, tod AS time_off_days FROM met""")

ORDINAL_LOOKUP_SQL = with_ctes("""
SELECT DISTINCT t.company, t.fall_year, t.time_off_date, c.ordinal
FROM tiy t LEFT JOIN cal c ON c.company = t.company AND c.fall_year = t.fall_year
  AND c.cal_date = t.time_off_date""")

CALENDAR_CUTOFF_SQL = with_ctes(f"""
SELECT company, fall_year, z_day, l_day, n_days, year(z_day) < {RUN_SPRING_YEAR} AS past_year
FROM all_bounds""", "2021, 2022, 2023, 2024")

# Totals counted only inside each employee's final span, for the clipped variant.
CLIPPED_TOTALS_CTES = """
ldays_c AS (
  SELECT l.company, l.fall_year, l.emp_id,
         CAST(coalesce(sum(CASE WHEN l.start_ordinal IS NOT NULL AND l.end_ordinal IS NOT NULL
                   AND greatest(l.start_ordinal, m.start_ordinal) <= least(l.end_ordinal, m.end_ordinal)
              THEN least(l.end_ordinal, m.end_ordinal) - greatest(l.start_ordinal, m.start_ordinal)
                   + CASE WHEN greatest(l.start_ordinal, m.start_ordinal) = 1 THEN 1 ELSE 0 END END), 0)
              AS INTEGER) AS leave_days
  FROM lspans l JOIN members m ON m.company = l.company AND m.fall_year = l.fall_year AND m.emp_id = l.emp_id
  GROUP BY l.company, l.fall_year, l.emp_id
),
tdays_c AS (
  SELECT t.company, t.fall_year, t.emp_id, greatest(coalesce(sum(t.total_units), 0) / 8.0, 0) AS time_off_days
  FROM tol t
  JOIN cal c ON c.company = t.company AND c.fall_year = t.fall_year AND c.cal_date = t.time_off_date
  JOIN members m ON m.company = t.company AND m.fall_year = t.fall_year AND m.emp_id = t.emp_id
  WHERE c.ordinal BETWEEN m.start_ordinal AND m.end_ordinal
  GROUP BY t.company, t.fall_year, t.emp_id
)"""


def variant_sql(select: str, *, inclusive_leave: bool = False, count_spanning_leave: bool = False,
                clip_to_employment: bool = False) -> str:
    """`with_ctes` with one of the opt-in corrections applied to its rules."""
    leave = LEAVE_CTES
    result = RESULT_CTES
    extra = ""
    if inclusive_leave:
        leave = leave.replace("+ CASE WHEN start_ordinal = 1 THEN 1 ELSE 0 END END), 0)", "+ 1 END), 0)")
    if count_spanning_leave:
        leave = leave.replace(
            f"    AND NOT (l.first_day < b.f_day AND coalesce(l.actual_last_day, DATE '{AS_OF}') > b.l_day)\n", "")
    if clip_to_employment:
        extra = "," + CLIPPED_TOTALS_CTES
        result = result.replace("LEFT JOIN ldays ld", "LEFT JOIN ldays_c ld").replace(
            "LEFT JOIN tdays td", "LEFT JOIN tdays_c td")
    return ("WITH " + calendar_ctes(str(FALL_YEAR)).strip() + "," + ROSTER_CTES + "," + leave
            + "," + TIME_OFF_CTES + extra + "," + result + "\n" + select)


ATTENDANCE_INCLUSIVE_LEAVE_SQL = variant_sql(
    "SELECT company, fall_year, emp_id, leave_days, attendance_days, attendance_pct FROM result",
    inclusive_leave=True)

ATTENDANCE_COUNT_SPANNING_LEAVE_SQL = variant_sql(
    "SELECT company, fall_year, emp_id, leave_days, time_off_days, attendance_days, attendance_pct FROM result",
    count_spanning_leave=True)

ATTENDANCE_CLIPPED_TO_EMPLOYMENT_SQL = variant_sql(
    "SELECT company, fall_year, emp_id, leave_days, time_off_days, attendance_days, attendance_pct FROM result",
    clip_to_employment=True)

MERGED_LEAVE_DAYS_SQL = with_ctes("""
, r AS (SELECT DISTINCT company, fall_year, emp_id, start_ordinal AS s, end_ordinal AS e FROM lspans
        WHERE start_ordinal IS NOT NULL AND end_ordinal IS NOT NULL),
o AS (SELECT *, max(e) OVER (PARTITION BY company, fall_year, emp_id ORDER BY s, e
                             ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS reach FROM r),
g AS (SELECT *, sum(CASE WHEN reach IS NULL OR s > reach THEN 1 ELSE 0 END)
                OVER (PARTITION BY company, fall_year, emp_id ORDER BY s, e ROWS UNBOUNDED PRECEDING) AS piece FROM o),
m AS (SELECT company, fall_year, emp_id, piece, min(s) AS s, max(e) AS e FROM g
      GROUP BY company, fall_year, emp_id, piece),
tot AS (SELECT company, fall_year, emp_id, sum(e - s + CASE WHEN s = 1 THEN 1 ELSE 0 END) AS ld, count(*) AS mr
        FROM m GROUP BY company, fall_year, emp_id)
SELECT p.company, p.fall_year, p.emp_id, CAST(coalesce(t.ld, 0) AS INTEGER) AS leave_days,
       CAST(coalesce(t.mr, 0) AS INTEGER) AS merged_ranges
FROM (SELECT DISTINCT company, fall_year, emp_id FROM lspans) p
LEFT JOIN tot t ON t.company = p.company AND t.fall_year = p.fall_year AND t.emp_id = p.emp_id""")

REPAIR_SPANS_SQL = with_ctes("""
, r0 AS (
  SELECT s.company, s.fall_year, s.emp_id, s.start_ordinal, s.end_ordinal, s.n_days,
         CASE WHEN coalesce(s.hire_date >= s.f_day, false) THEN oh.ordinal ELSE 1 END AS hire_ord,
         ot.ordinal AS term_ord
  FROM spans s
  LEFT JOIN rsnap sh ON sh.company = s.company AND sh.fall_year = s.fall_year AND sh.x = s.hire_date
  LEFT JOIN cal oh ON oh.company = s.company AND oh.fall_year = s.fall_year AND oh.cal_date = sh.snapped
                  AND sh.snapped <= s.l_day
  LEFT JOIN rsnap st ON st.company = s.company AND st.fall_year = s.fall_year AND st.x = s.term_date
  LEFT JOIN cal ot ON ot.company = s.company AND ot.fall_year = s.fall_year AND ot.cal_date = st.snapped
                  AND st.snapped <= s.l_day
),
r1 AS (SELECT *, coalesce(start_ordinal, hire_ord, n_days) AS st2, coalesce(end_ordinal, term_ord, n_days) AS en2
       FROM r0),
r2 AS (SELECT *, CASE WHEN st2 > en2 THEN n_days ELSE en2 END AS en3 FROM r1)
SELECT company, fall_year, emp_id, st2 AS start_ordinal, en3 AS end_ordinal,
       NOT (start_ordinal IS NOT DISTINCT FROM st2 AND end_ordinal IS NOT DISTINCT FROM en3) AS repaired
FROM r2""")

PATCH_ROWS_SQL = with_ctes("""
SELECT s.company, s.fall_year, s.emp_id, coalesce(t.hire_date, s.hire_date) AS hire_date,
       coalesce(t.term_date, s.term_date) AS term_date, coalesce(t.start_ordinal, s.start_ordinal) AS start_ordinal,
       coalesce(t.end_ordinal, s.end_ordinal) AS end_ordinal
FROM spans s LEFT JOIN terms t ON t.company = s.company AND t.fall_year = s.fall_year AND t.emp_id = s.emp_id""")
