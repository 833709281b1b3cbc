"""Conversions between cleaned feed values and the stored table's types."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from spendwatch.schema import MONEY_TYPE


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def money(amount: str | Column) -> Column:
    """Round a DOUBLE amount to cents, halves away from zero, as decimal(12,2).

    NULL when the amount is absent or cannot be stored (infinite, NaN,
    10^10 or more); the loader reports the latter as violations.
    """
    return _col(amount).try_cast(MONEY_TYPE)


def unstorable_amount(amount: str | Column) -> Column:
    """True when a present amount would be refused by the stored table.

    That is: not finite, below zero after rounding to cents, or at least
    10^10 after rounding. -0.004 rounds to 0.00 and passes.
    """
    a = _col(amount)
    cents = money(a)
    return a.isNotNull() & (cents.isNull() | (cents < 0))


EPOCH = "1970-01-01 00:00:00"


def instant(wall_clock: str | Column, zone: str) -> Column:
    """Read a zone-less wall-clock time as a time in ``zone`` and return the instant.

    The result comes from the microseconds since 1970 in UTC, so the session's
    time zone, whose clocks may repeat or skip an hour, has no part in it.
    """
    utc = F.convert_timezone(F.lit(zone), F.lit("UTC"), _col(wall_clock).cast("timestamp_ntz"))
    seconds = (utc - F.lit(EPOCH).cast("timestamp_ntz")).cast("interval second").cast("decimal(20,6)")
    return F.timestamp_micros((seconds * 1_000_000).cast("bigint"))


def utc_text(ts: str | Column) -> Column:
    """Render an instant as ``yyyy-MM-dd HH:mm:ss`` in UTC, whatever the session's time zone."""
    seconds = F.unix_micros(_col(ts).cast("timestamp")).cast("decimal(20,0)") / 1_000_000
    since = F.make_dt_interval(secs=seconds.cast("decimal(18,6)"))
    return F.substring((F.lit(EPOCH).cast("timestamp_ntz") + since).cast("string"), 1, 19)


def flag(value: str | Column) -> Column:
    """Force the unusual-amount flag to BOOLEAN."""
    return _col(value).cast("boolean")
