"""Column expressions for report dates and school years."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Report dates are 'yyyy-MM-dd' followed by an optional suffix such as '-08:00' or
# 'T00:00:00.000-07:00'; only the first ten characters count.
REPORT_DATE_PATTERN = "yyyy-MM-dd"
REPORT_DATE_WIDTH = 10
# The shape the first ten characters must have; values are then read by Spark's native
# string-to-date cast, which rejects impossible days (2023-02-29) like the pattern does.
REPORT_DATE_SHAPE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_blank(c) -> Column:
    """True for '' and for text made of spaces only; null stays null."""
    return F.trim(_col(c)) == F.lit("")


def parse_report_date(c) -> Column:
    """The first ten characters read as yyyy-MM-dd; blank or unreadable text gives null.

    Same result as `try_to_date(head, 'yyyy-MM-dd')`, without a date formatter per row.
    """
    head = F.substring(_col(c), 1, REPORT_DATE_WIDTH)
    return F.when(head.rlike(REPORT_DATE_SHAPE), head.try_cast("date"))


def unreadable_date(c) -> Column:
    """True when the text is present, not blank, and does not start with a valid date."""
    c = _col(c)
    return F.coalesce(c.isNotNull() & ~is_blank(c) & parse_report_date(c).isNull(), F.lit(False))


def academic_fall_year(d) -> Column:
    """Fall year of a date: its own year from June on, else the year before."""
    d = _col(d)
    return F.year(d) - F.when(F.month(d) < 6, 1).otherwise(0)


def school_year_label(first_year, last_year) -> Column:
    """'YYYY-YYYY' from two year columns."""
    return F.concat_ws("-", _col(first_year).cast("string"), _col(last_year).cast("string"))


def calendar_fall_year(d) -> Column:
    """Fall year whose calendar range (1 Aug, 1 Jul] holds the date; null from 2 Jul to 1 Aug."""
    d = _col(d)
    m, day = F.month(d), F.dayofmonth(d)
    return (F.when((m > 8) | ((m == 8) & (day >= 2)), F.year(d))
            .when((m < 7) | ((m == 7) & (day == 1)), F.year(d) - 1))


def round_half_even(x, places: int = 2) -> Column:
    """Round to `places` decimals, ties to even, as the published figures are rounded."""
    scale = float(10 ** places)
    return F.rint(_col(x) * F.lit(scale)) / F.lit(scale)
