"""The simulated hourly calendar.

Time in the ledger is counted in hourly steps: step 1 is the hour starting at the
calendar anchor, step ``s`` starts ``s - 1`` hours later.  A ``date_key`` is the start
of a step written as ``yyyyMMddHH``; a day is keyed by its hour-0 ``date_key``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Start of step 1 and the last valid step of the calendar (30 days of hours).
CALENDAR_ANCHOR = "2024-01-01 00:00:00"
LAST_STEP = 720


def ntz_literal(moment) -> Column:
    """A zoneless timestamp literal for a naive ``datetime``, independent of the
    session and machine time zones (a plain ``lit`` of a datetime is zoned)."""
    return F.lit(moment.isoformat(sep=" ")).cast("timestamp_ntz")


def anchor(at: str = CALENDAR_ANCHOR) -> Column:
    return F.lit(at).cast("timestamp_ntz")


def step_start(step: Column | str, at: str = CALENDAR_ANCHOR) -> Column:
    """The zoneless timestamp at which a step's hour begins."""
    step = F.col(step) if isinstance(step, str) else step
    return F.timestamp_add("HOUR", step - F.lit(1), anchor(at))


def calendar_date_of_step(step: Column | str, at: str = CALENDAR_ANCHOR) -> Column:
    return F.to_date(step_start(step, at))


def date_key_of_timestamp(ts: Column) -> Column:
    """``yyyyMMddHH`` as an integer, by arithmetic rather than string formatting."""
    return (
        F.year(ts) * F.lit(1_000_000)
        + F.month(ts) * F.lit(10_000)
        + F.dayofmonth(ts) * F.lit(100)
        + F.hour(ts)
    ).cast("int")


def date_key_of_step(step: Column | str, at: str = CALENDAR_ANCHOR) -> Column:
    return date_key_of_timestamp(step_start(step, at))


def day_key_of_date_key(date_key: Column | str) -> Column:
    """The hour-0 key ``yyyyMMdd00`` of the day a ``date_key`` falls in."""
    date_key = F.col(date_key) if isinstance(date_key, str) else date_key
    return (F.call_function("div", date_key, F.lit(100)) * F.lit(100)).cast("int")


def day_key_of_step(step: Column | str, at: str = CALENDAR_ANCHOR) -> Column:
    return day_key_of_date_key(date_key_of_step(step, at))


def date_of_day_key(day_key: Column | str) -> Column:
    """Calendar date of a ``yyyyMMdd00`` (or any ``yyyyMMddHH``) key."""
    day_key = F.col(day_key) if isinstance(day_key, str) else day_key
    return F.to_date(F.call_function("div", day_key, F.lit(100)).cast("string"), "yyyyMMdd")
