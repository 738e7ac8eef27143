"""Workforce attendance on Spark.

From landed roster, leave and time-off reports and working-day calendars, compute
membership days, absence days and attendance rates for every employee of every
company and school year in one DataFrame plan.
"""

from rollbook.settings import DEFAULT_AS_OF, DEFAULT_HOURS_PER_DAY, BACKFILL_FALL_YEARS

__all__ = ["DEFAULT_AS_OF", "DEFAULT_HOURS_PER_DAY", "BACKFILL_FALL_YEARS"]
