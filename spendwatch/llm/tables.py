"""Joining rows to tables of groups, such as one row per source or site."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendwatch.session import checkpoint_root

# A table is broadcast up to this size; a larger one is joined by a shuffle,
# whose skewed partitions adaptive execution splits.
MAX_BROADCAST_BYTES = 32_000_000
ROW_BYTES = 200


def saved(df: DataFrame) -> DataFrame:
    """The rows, computed once and kept below the shared checkpoint folder."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def join_groups(rows: DataFrame, groups: DataFrame, keys: dict[str, str], how: str = "inner") -> DataFrame:
    """Join ``rows`` to ``groups`` on ``keys`` (column of rows: column of groups), missing keys matching.

    The key columns of ``groups`` are dropped. ``groups`` should be a table
    that is cheap to read twice, since its size decides how it is joined.
    """
    size = sum((F.coalesce(F.octet_length(F.col(g).cast("string")), F.lit(0)) for g in keys.values()), F.lit(ROW_BYTES))
    total = groups.agg(F.sum(size)).first()[0] or 0
    if total <= MAX_BROADCAST_BYTES:
        groups = F.broadcast(groups)
    on = [rows[r].eqNullSafe(groups[g]) for r, g in keys.items()]
    return rows.join(groups, on, how).drop(*(groups[g] for g in keys.values()))


def most_frequent(counts: DataFrame, limit: int) -> DataFrame:
    """The rows with the largest ``n``, at most ``limit``, down to some least ``n``: small enough for the driver.

    ``counts`` is read twice. No rows are sorted: the least ``n`` comes from a
    histogram of logarithms.
    """
    size = F.floor(8 * F.log2("n"))
    left, least = limit, None
    for row in sorted(counts.groupBy(size.alias("size")).count().collect(), reverse=True):
        left -= row["count"]
        if left < 0:
            break
        least = row["size"]
    return counts.where(F.lit(False) if least is None else size >= least)
