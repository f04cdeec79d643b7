"""Load periods and month helpers.

A daily run on day ``d`` reloads the period from the first day of
yesterday's month up to yesterday; so a run on the 1st reloads the whole
previous month. Nothing here reads the clock: the run date is a parameter.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

Period = tuple[dt.date, dt.date]

# Issue dates the history spans by default.
HISTORY_START = dt.date(2023, 1, 1)
HISTORY_END = dt.date(2024, 12, 31)


def as_date(value: dt.date | str) -> dt.date:
    return value if isinstance(value, dt.date) else dt.date.fromisoformat(value)


def reference_period(run_date: dt.date | str) -> Period:
    """(start, end) reloaded by a run on ``run_date``."""
    end = as_date(run_date) - dt.timedelta(days=1)
    return end.replace(day=1), end


def period_end_col(run_date: Column) -> Column:
    return F.date_sub(run_date, 1)


def period_start_col(run_date: Column) -> Column:
    return F.trunc(F.date_sub(run_date, 1), "month")


def month_end(day: dt.date) -> dt.date:
    nxt = (day.replace(day=28) + dt.timedelta(days=4)).replace(day=1)
    return nxt - dt.timedelta(days=1)


def month_periods(start: dt.date | str, end: dt.date | str) -> list[Period]:
    """Whole calendar months from ``start``'s month to ``end``'s month."""
    day, last = as_date(start).replace(day=1), as_date(end)
    out = []
    while day <= last:
        out.append((day, month_end(day)))
        day = month_end(day) + dt.timedelta(days=1)
    return out


def month_key(d: dt.date) -> int:
    """yyyyMM integer of a date, the storage partition of issue months."""
    return d.year * 100 + d.month


def month_key_col(c: Column | str) -> Column:
    col = F.col(c) if isinstance(c, str) else c
    return (F.year(col) * 100 + F.month(col)).cast("int")


def months_of(periods: Iterable[Period]) -> list[int]:
    """Storage months (yyyyMM) touched by any of ``periods``."""
    keys = set()
    for start, end in periods:
        for m_start, _ in month_periods(start, end):
            keys.add(month_key(m_start))
    return sorted(keys)


def in_periods(c: Column | str, periods: Iterable[Period]) -> Column:
    """True when the date column lies in one of the inclusive periods."""
    col = F.col(c) if isinstance(c, str) else c
    cond = None
    for start, end in periods:
        hit = col.between(F.lit(as_date(start)), F.lit(as_date(end)))
        cond = hit if cond is None else (cond | hit)
    return F.lit(False) if cond is None else cond


def month_start(c: Column | str) -> Column:
    """First day of the date's month, as a DATE."""
    col = F.col(c) if isinstance(c, str) else c
    return F.trunc(col, "month")
