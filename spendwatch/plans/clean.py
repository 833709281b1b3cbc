"""The cleaning job: typed feed → rule 1 → rule 2 → rule 3 → Parquet.

Rule 1 keeps the first row of each transaction id in feed order, across all
accepted files; rule 2 sets missing rejected amounts to 0.0; rule 3 flags
large international amounts. Files with an unparsable value are rejected
whole before rule 1, so their rows never win over a later copy.

The whole job is one lazy plan with a single large shuffle (on the
transaction id, for rule 1); per-file counts come from pre-aggregated
grouped counts.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from spendwatch import schema as S
from spendwatch.operators.cleaning import fill_rejected_amount, flag_unusual_amount
from spendwatch.operators.dedup import keep_first
from spendwatch.operators.ordered import ROWS_PER_CHUNK
from spendwatch.sources import feed


def clean_rows(rows: DataFrame) -> DataFrame:
    """Apply rules 1–3 to accepted typed feed rows (which carry the feed-order columns).

    Output: the clean columns, ``feed_file, line_no`` and ``filled``.
    """
    kept = keep_first(rows, S.KEY, feed.FEED_ORDER)
    cleaned = flag_unusual_amount(fill_rejected_amount(kept))
    return cleaned.select(*S.CLEAN_WITH_SOURCE, "filled")


def cleaned(card_feed: DataFrame, feed_files: DataFrame) -> DataFrame:
    """Rules 1–3 over every accepted feed file, with the internal ``filled`` column."""
    return clean_rows(feed.accepted_rows(card_feed, feed_files))


def clean_transactions(card_feed: DataFrame, feed_files: DataFrame) -> DataFrame:
    """The cleaned feed: one row per kept feed row, with its ``feed_file`` and ``line_no``."""
    return cleaned(card_feed, feed_files).drop("filled")


def summary_by_file(card_feed: DataFrame, feed_files: DataFrame) -> DataFrame:
    """Cleaning counts per delivered file, including files without rows.

    ``duplicates_removed`` counts the file's rows dropped by rule 1, which
    compares across files in feed order, so a re-sent row counts in the later
    file. Rejected files report only ``rows_read``.
    """
    feed.require_columns(feed_files)
    info = feed.file_info(card_feed, feed_files)
    kept = (
        clean_rows(feed.accepted_rows_with(card_feed, info, feed_files))
        .groupBy(S.FEED_FILE)
        .agg(
            F.count(F.lit(1)).alias("rows_kept"),
            F.count_if(F.col("filled")).alias("amounts_filled"),
            F.count_if(F.col(S.FLAG)).alias("rows_flagged"),
        )
    )
    joined = info.join(kept, S.FEED_FILE, "left")
    rejected = F.col(feed.REJECTED)

    def count_of(c: str):
        return F.when(rejected, F.lit(0)).otherwise(F.coalesce(F.col(c), F.lit(0))).cast("bigint")

    return joined.select(
        F.col(S.FEED_FILE).alias("file_name"),
        F.col(feed.FEED_DATE).alias("feed_date"),
        F.col(feed.SENDER).alias("sender"),
        rejected.alias("rejected"),
        F.col("rows_read").cast("bigint").alias("rows_read"),
        (F.when(rejected, F.lit(0)).otherwise(F.col("rows_read") - F.coalesce(F.col("rows_kept"), F.lit(0))))
        .cast("bigint")
        .alias("duplicates_removed"),
        count_of("rows_kept").alias("rows_kept"),
        count_of("amounts_filled").alias("amounts_filled"),
        count_of("rows_flagged").alias("rows_flagged"),
    )


def totals(summary: DataFrame) -> DataFrame:
    """Run totals from :func:`summary_by_file`; one row."""
    return summary.agg(
        F.count(F.lit(1)).alias("files_read"),
        F.count_if(F.col("rejected")).alias("files_rejected"),
        F.coalesce(F.sum("rows_read"), F.lit(0)).cast("bigint").alias("rows_read"),
        F.coalesce(F.sum(F.when(F.col("rejected"), F.col("rows_read"))), F.lit(0)).cast("bigint").alias("rows_rejected"),
        F.coalesce(F.sum("duplicates_removed"), F.lit(0)).cast("bigint").alias("duplicates_removed"),
        F.coalesce(F.sum("rows_kept"), F.lit(0)).cast("bigint").alias("rows_kept"),
        F.coalesce(F.sum("amounts_filled"), F.lit(0)).cast("bigint").alias("amounts_filled"),
        F.coalesce(F.sum("rows_flagged"), F.lit(0)).cast("bigint").alias("rows_flagged"),
    )


def clean_counts(card_feed: DataFrame, feed_files: DataFrame) -> DataFrame:
    """Totals of one cleaning run over the whole feed; one row."""
    return totals(summary_by_file(card_feed, feed_files))


@dataclass
class CleanReport:
    """What one cleaning run did."""

    output: str
    counts: dict
    rejected_files: list = field(default_factory=list)


def write_clean(rows: DataFrame, path: str, with_source: bool = True) -> None:
    """Write cleaned rows as Parquet to ``path``, replacing what was there."""
    cols = S.CLEAN_WITH_SOURCE if with_source else S.CLEAN_COLUMNS
    rows.select(*cols).write.mode("overwrite").parquet(path)


def in_small_tasks(card_feed: DataFrame, rows_per_task: int = ROWS_PER_CHUNK) -> DataFrame:
    """``card_feed`` dealt out by file and line if the tasks that read it hold more rows each: every task sorts its rows."""
    rows = card_feed.count()
    if rows <= rows_per_task * card_feed.rdd.getNumPartitions():
        return card_feed
    return card_feed.repartition(-(-rows // rows_per_task), S.FEED_FILE, S.LINE_NO)


def run_clean(card_feed: DataFrame, feed_files: DataFrame, output: str, with_source: bool = True) -> CleanReport:
    """Clean the feed and write it to ``output``; report counts and rejected files.

    Raises :class:`~spendwatch.sources.feed.MissingColumnsError` before
    writing anything when a header lacks a required column. The per-file
    status (one row per file) is computed once and cached for the run: it
    decides rejection in the write and gives the read and rejected counts.
    Kept, filled and flagged rows are counted by an observation on the write.
    """
    feed.require_columns(feed_files)
    info = feed.file_info(card_feed, feed_files).cache()
    try:
        obs = Observation("clean_counts")
        rows = clean_rows(feed.accepted_rows_with(in_small_tasks(card_feed), info, feed_files)).observe(
            obs,
            F.count(F.lit(1)).alias("rows_kept"),
            F.count_if(F.col("filled")).alias("amounts_filled"),
            F.count_if(F.col(S.FLAG)).alias("rows_flagged"),
        )
        write_clean(rows, output, with_source)
        written = obs.get
        files = info.agg(
            F.count(F.lit(1)).alias("files_read"),
            F.count_if(F.col(feed.REJECTED)).alias("files_rejected"),
            F.coalesce(F.sum("rows_read"), F.lit(0)).alias("rows_read"),
            F.coalesce(F.sum(F.when(F.col(feed.REJECTED), F.col("rows_read"))), F.lit(0)).alias("rows_rejected"),
        ).first()
        rejected = sorted(r[0] for r in info.where(F.col(feed.REJECTED)).select(S.FEED_FILE).collect())
    finally:
        info.unpersist()
    counts = {
        "files_read": files.files_read,
        "files_rejected": files.files_rejected,
        "rows_read": files.rows_read,
        "rows_rejected": files.rows_rejected,
        "duplicates_removed": files.rows_read - files.rows_rejected - written["rows_kept"],
        "rows_kept": written["rows_kept"],
        "amounts_filled": written["amounts_filled"],
        "rows_flagged": written["rows_flagged"],
    }
    return CleanReport(output=output, counts=counts, rejected_files=rejected)
