"""Time windows used by the jobs.

Run times are zone-less ``yyyy-MM-dd HH:mm:ss`` text.  Bounds are computed
once per run from an explicit ``as_of`` (never from the clock inside a
query), so a rerun with the same ``as_of`` reads the same rows and Catalyst
sees literal bounds it can fold and push into the Parquet scan.

Times stored as text compare correctly as text because the format is fixed
width; times stored as timestamps are compared with timestamp literals so
the filter reaches the scan.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

TIME_FORMAT = "%Y-%m-%d %H:%M:%S"


def parse_time(text: str) -> datetime:
    return datetime.strptime(text, TIME_FORMAT)


def format_time(t: datetime) -> str:
    return t.strftime(TIME_FORMAT)


def shift(text: str, days: float = 0.0) -> str:
    """``text`` moved by a number of days."""
    return format_time(parse_time(text) + timedelta(days=days))


def start_of_day(text: str) -> str:
    t = parse_time(text)
    return format_time(datetime(t.year, t.month, t.day))


def previous_day(as_of: str) -> tuple[str, str]:
    """``[D - 1 day 00:00:00, D 00:00:00)`` where D is the date of ``as_of``."""
    day = start_of_day(as_of)
    return shift(day, -1), day


def production_lookback(as_of: str, days: int = 3,
                        day_start: str = "08:00:00") -> tuple[str, str]:
    """Open interval from ``day_start`` ``days`` dates back until ``as_of``.

    A production day starts at 08:00, so three days back from a run at any
    time of day means 08:00 three calendar dates earlier.  Both ends are
    exclusive.
    """
    first = start_of_day(shift(as_of, -days))[:10]
    return f"{first} {day_start}", as_of


def text_in(c: Column | str, start: str | None, end: str | None) -> Column:
    """``start <= c < end`` on fixed-width text times; NULL never qualifies."""
    c = F.col(c) if isinstance(c, str) else c
    cond = c.isNotNull()
    if start is not None:
        cond = cond & (c >= F.lit(start))
    if end is not None:
        cond = cond & (c < F.lit(end))
    return cond


def text_between_open(c: Column | str, lo: str, hi: str) -> Column:
    """``lo < c < hi`` on fixed-width text times."""
    c = F.col(c) if isinstance(c, str) else c
    return (c > F.lit(lo)) & (c < F.lit(hi))


def ts_literal(text: str) -> Column:
    """A zone-less timestamp literal (folds to a constant, pushes down)."""
    return F.expr(f"TIMESTAMP_NTZ '{parse_time(text).strftime(TIME_FORMAT)}'")


def timestamp_in(c: Column | str, start: str, end: str) -> Column:
    """``start <= c < end`` on a zone-less timestamp column."""
    c = F.col(c) if isinstance(c, str) else c
    return (c >= ts_literal(start)) & (c < ts_literal(end))
