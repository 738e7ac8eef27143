"""Column expressions for nested report fields and text keys."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def nested_value(field: str) -> Column:
    """A nested report field as one text: instance, else descriptor, else own text.

    Empty strings count as values; nothing is trimmed.
    """
    return F.coalesce(F.col(f"{field}.instance"), F.col(f"{field}.descriptor"),
                      F.col(f"{field}.text"))


def leave_key(emp_id="emp_id", first_day="first_day") -> Column:
    """Employee ID, one space, and the first day as yyyy-MM-dd."""
    emp = F.col(emp_id) if isinstance(emp_id, str) else emp_id
    day = F.col(first_day) if isinstance(first_day, str) else first_day
    return F.concat(emp, F.lit(" "), F.date_format(day, "yyyy-MM-dd"))


def close_open_leave(actual_last_day, as_of) -> Column:
    """A leave's last day, or the run date while the leave is open."""
    last = F.col(actual_last_day) if isinstance(actual_last_day, str) else actual_last_day
    return F.coalesce(last, F.lit(as_of))


def leave_length(start_ordinal="start_ordinal", end_ordinal="end_ordinal",
                 inclusive: bool = False) -> Column:
    """Working days of a snapped leave span.

    The default rule counts end - start, adding the last day only when the span starts
    on the first working day of the year; `inclusive` always adds it. Null when either
    ordinal is null.
    """
    s, e = F.col(start_ordinal), F.col(end_ordinal)
    extra = F.lit(1) if inclusive else F.when(s == 1, 1).otherwise(0)
    return F.when(s.isNotNull() & e.isNotNull(), e - s + extra)
