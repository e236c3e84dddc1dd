"""Arithmetic on UTC `TIMESTAMP_NTZ` values, independent of the session time zone."""

from __future__ import annotations

from collections.abc import Collection
from datetime import date, datetime, timedelta, timezone

from pyspark.sql import Column
from pyspark.sql.functions import expr, lit, pmod

EVENT_DATE = "date(event_time)"
_EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"


def utc_now() -> datetime:
    """Return the current UTC time. Jobs call this once so task retries write the same timestamp."""
    return datetime.now(timezone.utc).replace(tzinfo=None)


def timestamp_literal(timestamp: datetime) -> Column:
    """Build a UTC `TIMESTAMP_NTZ` literal; a naive `timestamp` is assumed to be UTC."""
    if timestamp.tzinfo is not None:
        timestamp = timestamp.astimezone(timezone.utc).replace(tzinfo=None)
    return expr(f"TIMESTAMP_NTZ '{timestamp.isoformat(sep=' ')}'")


def interval_literal(duration: timedelta) -> Column:
    """Build an interval literal, treating every day as 24 hours."""
    return expr(f"INTERVAL {duration // timedelta(microseconds=1)} MICROSECONDS")


def to_utc_ntz(timestamp: str) -> Column:
    """Convert a time-zone-aware Spark timestamp to `TIMESTAMP_NTZ` in UTC."""
    return expr(f"{_EPOCH} + unix_micros({timestamp}) * INTERVAL 1 MICROSECOND")


def on_dates(timestamp: str, dates: Collection[date | str]) -> Column:
    """Check that `timestamp` falls on one of `dates`, with range bounds for predicate pushdown."""
    if not dates:
        return lit(False)
    date_literals = ", ".join(f"DATE '{day}'" for day in dates)
    return expr(f"""
        date({timestamp}) IN ({date_literals})
        AND {timestamp} >= to_timestamp_ntz(array_min(array({date_literals})))
        AND {timestamp} < to_timestamp_ntz(array_max(array({date_literals})) + 1)
        """)


def micros_between(start: str, end: str) -> Column:
    """Return `end - start` in whole microseconds."""
    return expr(f"(({end}) - ({start})) DIV INTERVAL 1 MICROSECOND")


def period_start(timestamp: str, duration: timedelta) -> Column:
    """Floor `timestamp` to the start of its epoch-aligned tumbling window of size `duration`."""
    micros = duration // timedelta(microseconds=1)
    if micros <= 0:
        raise ValueError(f"a period must have a positive length, not {duration}")
    offset_micros = pmod(micros_between(_EPOCH, timestamp), lit(micros))
    return expr(timestamp) - offset_micros * expr("INTERVAL 1 MICROSECOND")
