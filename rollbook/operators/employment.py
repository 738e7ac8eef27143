"""Employment spans: each employee's first and last working-day ordinal in a school year.

The steps run in a fixed order because later steps see dates that earlier ones snapped:
drop employees who left before the year, number the span from the (snapped) original
hire, keep those hired before the year's last day, then restart rehires and end
terminations at their snapped dates.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rollbook.operators.calendars import BOUNDS_COLUMNS, Calendars, ordinal_of, snap

KEY = ("company", "fall_year", "emp_id")
ROSTER_FIELDS = ("worker", "location", "title", "employee_type", "time_type", "worker_status",
                 "last_name", "first_name", "report_date")


def _true(pred: Column) -> Column:
    """A predicate where a comparison with null counts as false."""
    return F.coalesce(pred, F.lit(False))


def drop_prior_terminations(roster: DataFrame, calendars: Calendars) -> DataFrame:
    """Roster rows of every computable scope, without employees who left before F.

    A row goes only when term > hire, term > original hire and term < F all hold.
    `roster` is the typed roster (landing columns may be present and are kept).
    """
    rows = calendars.attach(roster)
    gone = _true((F.col("term_date") > F.col("hire_date"))
                 & (F.col("term_date") > F.col("original_hire"))
                 & (F.col("term_date") < F.col("f_day")))
    return rows.where(~gone)


def latest_row(rows: DataFrame, key=KEY) -> DataFrame:
    """One row per key: the one landed last, ties broken by the row's content.

    An aggregation (with map-side partial aggregation), so a key with many rows is
    combined before the shuffle.
    """
    others = [c for c in rows.columns if c not in key and c not in ("landed_at", "source_file")]
    order = ["landed_at", "source_file"] if "source_file" in rows.columns else ["landed_at"]
    packed = F.struct(*[F.col(c) for c in order + others]).alias("row")
    best = rows.groupBy(*key).agg(F.max(packed).alias("row"))
    return best.select(*key, *[F.col(f"row.{c}").alias(c) for c in order + others])


def _without_bounds(df: DataFrame) -> DataFrame:
    return df.select(*[c for c in df.columns if c not in BOUNDS_COLUMNS])


def employment_spans(kept: DataFrame, calendars: Calendars) -> DataFrame:
    """Start and end ordinals from the original hire and termination, before the fixes.

    `kept` is the output of drop_prior_terminations. Start is 1 for an original hire
    before F; otherwise the original hire is snapped and its ordinal taken (null past
    L). End is the termination's ordinal where defined, else N.
    """
    chosen = latest_row(_without_bounds(
        kept.where(F.col("emp_id").isNotNull() & F.col("original_hire").isNotNull())))
    rows = calendars.attach(chosen, on=("company", "fall_year"))
    before = F.col("original_hire") < F.col("f_day")
    snapped_orig = F.when(before, F.col("original_hire")).otherwise(snap("original_hire"))
    rows = rows.withColumn("original_hire", snapped_orig)
    rows = rows.withColumn(
        "start_ordinal", F.when(before, F.lit(1)).otherwise(ordinal_of("original_hire")))
    return rows.withColumn("end_ordinal", F.coalesce(ordinal_of("term_date"), F.col("n_days")))


def hired_before_year_end(spans: DataFrame) -> DataFrame:
    """Employees whose (snapped) original hire is before the year's last working day Z."""
    return spans.where(F.col("original_hire") < F.col("z_day"))


def dropped_employees(kept: DataFrame, spans: DataFrame, calendars: Calendars) -> DataFrame:
    """Employees of drop_prior_terminations missing from hired_before_year_end.

    Those whose snapped original hire is on or after Z (with their computed ordinals), and
    those with no original hire at all (ordinals null).
    """
    late = spans.where(~_true(F.col("original_hire") < F.col("z_day")))
    with_id = _without_bounds(kept.where(F.col("emp_id").isNotNull()))
    no_hire = latest_row(with_id.join(spans.select(*KEY), list(KEY), "left_anti"))
    no_hire = calendars.attach(no_hire, on=("company", "fall_year"))
    no_hire = (no_hire.withColumn("start_ordinal", F.lit(None).cast("int"))
               .withColumn("end_ordinal", F.lit(None).cast("int")))
    return late.unionByName(no_hire.select(*late.columns))


def is_rehire() -> Column:
    """Rehired inside the year: original hire < hire, original hire < term, F < hire < L."""
    return _true((F.col("original_hire") < F.col("hire_date"))
                 & (F.col("original_hire") < F.col("term_date"))
                 & (F.col("f_day") < F.col("hire_date"))
                 & (F.col("hire_date") < F.col("l_day")))


def is_termination() -> Column:
    """Left inside the year: F < term < L, term after the hire date and the original hire."""
    return _true((F.col("f_day") < F.col("term_date"))
                 & (F.col("term_date") < F.col("l_day"))
                 & (F.col("term_date") > F.col("hire_date"))
                 & (F.col("term_date") > F.col("original_hire")))


def adjust_rehires(hired: DataFrame) -> DataFrame:
    """Restart the span of employees rehired inside the year at the snapped rehire date.

    A rehire has original hire < hire, original hire < term and F < hire < L. Its hire
    date is snapped, start is that day's ordinal and end is N; an earlier stint in the
    same year is lost.
    """
    # The flag is judged on the dates as reported; snapping may move them to the year's edge.
    out = hired.withColumn("rehired", is_rehire())
    rehired = F.col("rehired")
    out = out.withColumn("hire_date", F.when(rehired, snap("hire_date")).otherwise(F.col("hire_date")))
    out = out.withColumn("start_ordinal",
                         F.when(rehired, ordinal_of("hire_date")).otherwise(F.col("start_ordinal")))
    return out.withColumn("end_ordinal",
                          F.when(rehired, F.col("n_days")).otherwise(F.col("end_ordinal")))


def adjust_terminations(rehires: DataFrame) -> DataFrame:
    """End the span of employees who left inside the year at the snapped termination day.

    Qualifies when F < term < L, term > hire (as after the rehire fix) and term > original
    hire.
    """
    # As for rehires, the flag is judged before the date is snapped.
    out = rehires.withColumn("terminated", is_termination())
    terminated = F.col("terminated")
    out = out.withColumn("term_date", F.when(terminated, snap("term_date")).otherwise(F.col("term_date")))
    return out.withColumn("end_ordinal",
                          F.when(terminated, ordinal_of("term_date")).otherwise(F.col("end_ordinal")))


def restart_leavers(rehires: DataFrame) -> DataFrame:
    """Run the membership of employees who left inside the year from their snapped hire date to N.

    The other reading of a termination, for reports whose termination date belongs to an earlier
    stint. `rehires` and the condition are those of adjust_terminations; `term_date` stays.
    """
    out = rehires.withColumn("moved", is_termination())
    moved = F.col("moved")
    out = out.withColumn("hire_date", F.when(moved, snap("hire_date")).otherwise(F.col("hire_date")))
    out = out.withColumn("start_ordinal", F.when(moved, ordinal_of("hire_date")).otherwise(F.col("start_ordinal")))
    return out.withColumn("end_ordinal", F.when(moved, F.col("n_days")).otherwise(F.col("end_ordinal")))


def repair_spans(spans: DataFrame) -> DataFrame:
    """Fill missing ordinals: start from the snapped hire (1 before F), end from the snapped
    termination, anything still missing becomes N; a start after the end moves the end to N.
    """
    start0, end0 = F.col("start_ordinal"), F.col("end_ordinal")
    start1 = F.coalesce(start0, F.when(_true(F.col("hire_date") >= F.col("f_day")),
                                       ordinal_of(snap("hire_date"))).otherwise(F.lit(1)))
    end1 = F.coalesce(end0, ordinal_of(snap("term_date")))
    start2 = F.coalesce(start1, F.col("n_days"))
    end2 = F.coalesce(end1, F.col("n_days"))
    end3 = F.when(start2 > end2, F.col("n_days")).otherwise(end2)
    repaired = ~(start0.eqNullSafe(start2) & end0.eqNullSafe(end3))
    return spans.select(*KEY, start2.alias("start_ordinal"), end3.alias("end_ordinal"),
                        repaired.alias("repaired"))


def patch_rows(base: DataFrame, patches: DataFrame, key, columns) -> DataFrame:
    """Overwrite base columns with the non-null values of matching patch rows; never insert."""
    key = list(key)
    renamed = patches.select(*key, *[F.col(c).alias(f"_patch_{c}") for c in columns])
    joined = base.join(renamed, key, "left")
    out = [F.coalesce(F.col(f"_patch_{c}"), F.col(c)).alias(c) if c in columns else F.col(c)
           for c in base.columns]
    return joined.select(*out)
