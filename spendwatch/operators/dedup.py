"""Rule 1: keep the first row of each transaction id, and explain the others."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spendwatch import schema as S
from spendwatch.operators.joins import null_safe_key

# Fields compared between a dropped copy and the row kept for its id.
COMPARED_FIELDS = [S.CUSTOMER, S.TIME, S.AMOUNT, S.MERCHANT, S.STATUS, S.CHANNEL]


def keep_first(df: DataFrame, key: str | list[str], order: list[str]) -> DataFrame:
    """One row per ``key`` value (or column list): the first by ``order``; NULL keys form one group.

    ``row_number() == 1`` lets Spark insert a partial group limit before the
    shuffle, so each task sends at most one row per key and a key repeated on
    a large share of all rows never reaches one task whole.
    """
    keys = [key] if isinstance(key, str) else list(key)
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn")


def dropped_copies(rows: DataFrame, key: str, order: list[str], fields: list[str] = COMPARED_FIELDS) -> DataFrame:
    """Every row :func:`keep_first` drops, beside the row kept for its key.

    Output: ``feed_file, line_no, <key>, kept_file, kept_line, differs``, where
    ``differs`` lists, in ``fields`` order, the fields whose values differ from
    the kept row's (NULL equals NULL). Only keys found on two or more rows (a
    pre-aggregated count) take part; their rows are joined to the kept ones on
    a NULL-safe key, and adaptive execution splits a key with many copies
    across tasks.
    """
    keyed = null_safe_key(rows, key)
    repeated = keyed.groupBy("_k_null", "_k_text").count().where(F.col("count") > 1).drop("count")
    rows = keyed.join(repeated, ["_k_null", "_k_text"], "left_semi").drop("_k_null", "_k_text")
    kept = keep_first(rows, key, order).select(
        key,
        *[F.col(f).alias(f"_kept_{f}") for f in fields],
        F.col(S.FEED_FILE).alias("kept_file"),
        F.col(S.LINE_NO).alias("kept_line"),
    )
    kept = null_safe_key(kept, key).drop(key)
    pairs = null_safe_key(rows, key).join(kept, ["_k_null", "_k_text"])
    differs = F.filter(
        F.array(*[F.when(~F.col(f).eqNullSafe(F.col(f"_kept_{f}")), F.lit(f)) for f in fields]),
        lambda x: x.isNotNull(),
    )
    return pairs.where(~((F.col(S.FEED_FILE) == F.col("kept_file")) & (F.col(S.LINE_NO) == F.col("kept_line")))).select(
        S.FEED_FILE, S.LINE_NO, key, "kept_file", "kept_line", differs.alias("differs")
    )
