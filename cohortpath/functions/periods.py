"""Report periods: resolving them from parameters and as column expressions.

All times are ``timestamp_ntz``: wall-clock times with no zone. Nothing here
depends on the session time zone; dates are truncated with ``trunc`` on a
``date`` and moved with ``add_months`` / ``date_add`` before being turned back
into ``timestamp_ntz``.

Three period rules say where a month's registration window ends:

``last_midnight``
    At 00:00:00 of the month's last day, inclusive. The monthly report uses it,
    so almost all sign-ups of the last day fall outside every cohort.
``last_second``
    At 23:59:59 of the last day, inclusive; the final fraction of a second is
    left out. The scheduled previous-month report uses it.
``full``
    The whole calendar month, ``[first instant, next month's first instant)``.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

RULES = ("last_midnight", "last_second", "full")

# Full English month names, January to December.
MONTH_NAMES = (
    "January", "February", "March", "April", "May", "June",
    "July", "August", "September", "October", "November", "December",
)


@dataclass(frozen=True)
class Period:
    """A registration window. ``end`` is inclusive unless ``end_exclusive`` is set."""

    start: dt.datetime
    end: dt.datetime
    end_exclusive: bool = False

    def contains(self, ts: Column) -> Column:
        """Column test: is ``ts`` inside the period (null stays null and is dropped by ``where``)."""
        lo = ts >= ntz_literal(self.start)
        end = ntz_literal(self.end)
        return lo & ((ts < end) if self.end_exclusive else (ts <= end))


def ntz_literal(value: dt.datetime) -> Column:
    """A ``timestamp_ntz`` literal built from text, so no zone conversion can touch it."""
    return F.lit(value.isoformat(sep=" ")).cast("timestamp_ntz")


def month_number(month_name: str) -> int:
    """1–12 for a full English month name in any letter case; anything else raises."""
    if not isinstance(month_name, str):
        raise ValueError(f"not a month name: {month_name!r}")
    wanted = month_name.strip().lower()
    for i, name in enumerate(MONTH_NAMES, start=1):
        if name.lower() == wanted:
            return i
    raise ValueError(f"not a full English month name: {month_name!r}")


def _add_months(d: dt.date, n: int) -> dt.date:
    m = d.month - 1 + n
    return dt.date(d.year + m // 12, m % 12 + 1, 1)


def month_period(year: int | str, month: int | str, rule: str = "last_midnight") -> Period:
    """The registration period of one calendar month under ``rule``."""
    if rule not in RULES:
        raise ValueError(f"unknown period rule {rule!r}; expected one of {RULES}")
    y = int(year)
    m = month if isinstance(month, int) else month_number(month)
    if not 1 <= m <= 12:
        raise ValueError(f"month out of range: {month!r}")
    first = dt.date(y, m, 1)
    nxt = _add_months(first, 1)
    start = dt.datetime.combine(first, dt.time())
    next_start = dt.datetime.combine(nxt, dt.time())
    last_day = next_start - dt.timedelta(days=1)
    if rule == "last_midnight":
        return Period(start, last_day)
    if rule == "last_second":
        return Period(start, next_start - dt.timedelta(seconds=1))
    return Period(start, next_start, end_exclusive=True)


def previous_month_period(run_date: dt.date | None = None) -> Period:
    """The calendar month before ``run_date`` (default today), ending at 23:59:59 of its last day."""
    run_date = run_date or dt.date.today()
    first_this = dt.date(run_date.year, run_date.month, 1)
    first_prev = _add_months(first_this, -1)
    start = dt.datetime.combine(first_prev, dt.time())
    end = dt.datetime.combine(first_this, dt.time()) - dt.timedelta(seconds=1)
    return Period(start, end)


def previous_day_period(run_date: dt.date | None = None) -> Period:
    """The day before ``run_date`` (default today), from 00:00:00 to 23:59:59 inclusive."""
    run_date = run_date or dt.date.today()
    start = dt.datetime.combine(run_date - dt.timedelta(days=1), dt.time())
    end = dt.datetime.combine(run_date, dt.time()) - dt.timedelta(seconds=1)
    return Period(start, end)


# ---- column expressions: one period per row -------------------------------------------

def _ntz(d: Column) -> Column:
    return d.cast("timestamp_ntz")


def month_start(ts: Column) -> Column:
    """First instant of ``ts``'s calendar month, as ``timestamp_ntz``."""
    return _ntz(F.trunc(F.to_date(ts), "month"))


def cohort_month(ts: Column) -> Column:
    """First day of ``ts``'s calendar month, as ``date``."""
    return F.trunc(F.to_date(ts), "month")


def month_end_last_midnight(month_first: Column) -> Column:
    """00:00:00 of the month's last day (``month_first`` is a date)."""
    return _ntz(F.last_day(month_first))


def month_end_last_second(month_first: Column) -> Column:
    """23:59:59 of the month's last day."""
    return next_month_start(month_first) - F.expr("INTERVAL 1 SECOND")


def next_month_start(month_first: Column) -> Column:
    """First instant of the following month."""
    return _ntz(F.add_months(month_first, 1))


def previous_month_bounds(day: Column) -> tuple[Column, Column]:
    """First instant and 23:59:59 of the last day of the month before each date's month."""
    first = F.add_months(cohort_month(day), -1)
    return _ntz(first), month_end_last_second(first)


def previous_day_bounds(day: Column) -> tuple[Column, Column]:
    """00:00:00 and 23:59:59 of the day before each date."""
    return _ntz(F.date_sub(day, 1)), _ntz(day) - F.expr("INTERVAL 1 SECOND")


def month_of_text(year: Column, month: Column) -> Column:
    """First day of the month that text names, as ``date``; null for any other text.

    ``year`` has four digits, with spaces around them ignored; ``month`` is exactly a full English
    month name in any letter case.
    """
    number = F.array_position(F.array(*(F.lit(m.lower()) for m in MONTH_NAMES)), F.lower(month))
    digits = F.trim(year)
    return F.when(digits.rlike(r"\A[0-9]{4}\z") & (number > 0),
                  F.make_date(digits.try_cast("int"), number.cast("int"), F.lit(1)))


def time_of_text(text: Column) -> Column:
    """Text written exactly as YYYY-MM-DD HH:MM:SS, as ``timestamp_ntz``; null for any other."""
    exact = text.rlike(r"\A[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z")
    return F.when(exact, text.try_cast("timestamp_ntz"))


def in_period(ts: Column, rule: str) -> Column:
    """Does ``ts`` fall in its own month's period under ``rule``."""
    first = cohort_month(ts)
    if rule == "last_midnight":
        return ts <= month_end_last_midnight(first)
    if rule == "last_second":
        return ts <= month_end_last_second(first)
    if rule == "full":
        return F.lit(True) & ts.isNotNull()
    raise ValueError(f"unknown period rule {rule!r}; expected one of {RULES}")


def month_name(d: Column) -> Column:
    """Full English month name of a date."""
    return F.date_format(d, "MMMM")


def whole_second_text(ts: Column) -> Column:
    """'YYYY-MM-DD HH:MM:SS' with fractions of a second cut off, independent of the session zone."""
    return F.substring(ts.cast("string"), 1, 19)
