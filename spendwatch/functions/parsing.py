"""Column expressions that validate and parse the feed's text fields.

Every expression is a built-in Spark expression, so parsing runs inside
whole-stage code generation with no Python in the row path.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from spendwatch.functions.storage import utc_text
from spendwatch.schema import MISSING_AMOUNT_TOKENS

# 'yyyy-MM-dd HH:mm:ss', 'T' allowed for the space, optional fraction.
EVENT_TIME_PATTERN = r"^\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}(\.\d+)?\z"
# Optionally signed decimal number: digits with an optional fraction.
AMOUNT_PATTERN = r"^[+-]?(\d+(\.\d*)?|\.\d+)\z"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def event_time(raw: str | Column) -> Column:
    """Parse feed time text to TIMESTAMP_NTZ; NULL when absent or invalid.

    The shape is checked by pattern first, then the cast rejects impossible
    calendar dates such as 2026-02-30.
    """
    raw = _col(raw)
    shaped = raw.rlike(EVENT_TIME_PATTERN)
    return F.when(shaped, F.regexp_replace(raw, "T", " ").try_cast("timestamp_ntz"))


def standard_time(raw: str | Column, time_format: str) -> Column:
    """Time text written in ``time_format`` (Spark's datetime pattern, without a zone) as the feed's own; other text unchanged."""
    raw = _col(raw)
    # Read and written as UTC, so that the session zone's clock changes leave it as it is.
    parsed = F.try_to_timestamp(F.concat(raw, F.lit(" +0000")), F.lit(f"{time_format} Z"))
    return F.coalesce(utc_text(parsed), raw)


def bad_event_time(raw: str | Column) -> Column:
    """True when time text is present but not a valid feed time."""
    raw = _col(raw)
    return raw.isNotNull() & event_time(raw).isNull()


def amount(raw: str | Column) -> Column:
    """Parse feed amount text to DOUBLE; missing-value tokens become NULL."""
    raw = _col(raw)
    return (
        F.when(raw.isin(*MISSING_AMOUNT_TOKENS), F.lit(None).cast("double"))
        .when(raw == "inf", F.lit(float("inf")))
        .when(raw == "-inf", F.lit(float("-inf")))
        .when(raw.rlike(AMOUNT_PATTERN), raw.try_cast("double"))
    )


def bad_amount(raw: str | Column) -> Column:
    """True when amount text is present but neither a number nor a missing token."""
    raw = _col(raw)
    return (
        raw.isNotNull()
        & ~raw.isin(*MISSING_AMOUNT_TOKENS, "inf", "-inf")
        & ~raw.rlike(AMOUNT_PATTERN)
    )


def header_columns(header: str | Column) -> Column:
    """Split a feed header line into its column names, kept exactly as written."""
    return F.split(_col(header), ",", -1)
