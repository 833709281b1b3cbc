"""Joins against per-file and per-batch tables whose size is checked first.

A side is broadcast only when its row count is proven small; otherwise the
join is left to a shuffle join, which adaptive execution still turns into a
broadcast when the side proves small at run time, and whose skewed
partitions it splits.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendwatch import schema as S

# One delivered file is one row of ~100 bytes in a per-file table, so this
# many files stay well under a typical broadcast budget.
MAX_BROADCAST_FILES = 200_000


def join_per_file(rows: DataFrame, per_file: DataFrame, feed_files: DataFrame, how: str = "inner") -> DataFrame:
    """Join feed rows to a table holding at most one row per delivered file.

    ``per_file`` has one row per ``feed_files`` row at most, so counting the
    files (a footer-only read of a small table) bounds its size.
    """
    if feed_files.limit(MAX_BROADCAST_FILES + 1).count() <= MAX_BROADCAST_FILES:
        per_file = F.broadcast(per_file)
    return rows.join(per_file, S.FEED_FILE, how)


def null_safe_key(df: DataFrame, column: str, prefix: str = "_k") -> DataFrame:
    """Add ``{prefix}_null, {prefix}_text`` so NULLs in ``column`` join as one key."""
    return df.withColumn(f"{prefix}_null", F.col(column).isNull()).withColumn(
        f"{prefix}_text", F.coalesce(F.col(column), F.lit(""))
    )


# A batch's distinct ids are broadcast up to this many rows (~50 bytes each).
MAX_BROADCAST_KEYS = 2_000_000


def stored_matches(batch_keys: DataFrame, stored: DataFrame, key: str) -> DataFrame:
    """Stored rows whose ``key`` is among ``batch_keys`` (a one-column DataFrame of distinct keys).

    A daily batch is small next to the stored history, so when its distinct
    keys are counted within :data:`MAX_BROADCAST_KEYS` they are broadcast and
    the history is only scanned and filtered, never shuffled. Larger batches
    fall back to a shuffle semi-join.
    """
    keys = batch_keys.where(F.col(key).isNotNull())
    if keys.limit(MAX_BROADCAST_KEYS + 1).count() <= MAX_BROADCAST_KEYS:
        keys = F.broadcast(keys)
    return stored.join(keys, key, "left_semi")
