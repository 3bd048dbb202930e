"""Hour arithmetic on ``timestamp_ntz`` values, exact to the microsecond."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def event_time(value: Column, fmt: str | None = None) -> Column:
    """A column as ``timestamp_ntz``: timestamps pass through, text is parsed.

    With ANSI mode (Spark's default) text that is not a timestamp raises an
    error instead of turning into null.
    """
    return F.to_timestamp_ntz(value, F.lit(fmt)) if fmt else F.to_timestamp_ntz(value)


def gap_hours(later: Column, earlier: Column) -> Column:
    """Hours from ``earlier`` to ``later`` as a double: seconds / 3600.

    The difference of two ``timestamp_ntz`` values is a day-time interval; cast
    to ``decimal(20,6)`` it is the exact number of seconds, which is then divided
    in floating point. No session zone is involved.
    """
    seconds = (later - earlier).cast("decimal(20,6)").cast("double")
    return seconds / F.lit(3600.0)


def round_hours(hours: Column) -> Column:
    """Round to two decimals, halves to even: ``rint(x * 100) / 100``."""
    return F.rint(hours * F.lit(100.0)) / F.lit(100.0)


def hours_text(rounded: Column) -> Column:
    """Shortest decimal text of a value already rounded to two decimals: 3, 0.12, 12.5."""
    fixed = F.format_string("%.2f", rounded)
    return F.regexp_replace(F.regexp_replace(fixed, "0+$", ""), "\\.$", "")
