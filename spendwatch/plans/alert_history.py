"""Every spend alert ever published, with when it was added and withdrawn.

The stored table grows file by file, and a late row can land between an alert
and the amount it was judged against. The alert list after each file is never
computed: each approved row carries the number of the file that brought it, and
one pass finds all the previous amounts it was ever judged against.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spendwatch import schema as S
from spendwatch.functions import rules
from spendwatch.operators import anomalies
from spendwatch.operators.as_of import previous_over_time
from spendwatch.operators.joins import join_per_file
from spendwatch.plans import load
from spendwatch.sources import feed
from spendwatch.sources.store import conform
from spendwatch.streaming import ingest

# Number of the file that brought a stored row; 0 for rows there at the start.
FILE_NUMBER = "file_number"


def numbered_files(feed_files: DataFrame) -> DataFrame:
    """``feed_file``, ``arrived_at`` and ``file_number``, from 1 in arrival order; one task's work at one row a file."""
    number = F.row_number().over(Window.orderBy("arrived_at", "file_name")).cast("bigint")
    return feed_files.select(F.col("file_name").alias(S.FEED_FILE), "arrived_at", number.alias(FILE_NUMBER))


def stored_with_files(
    card_feed: DataFrame, feed_files: DataFrame, stored: DataFrame, folder: str, files_at_once: int = ingest.FILES_PER_TRIGGER
) -> DataFrame:
    """The stored table after every feed file was loaded in turn, each row with its ``file_number``.

    Files are judged ``files_at_once`` at a time, as by the ingest stream; the
    rows they add are written to ``folder``, one sub-folder per such group.
    """
    spark = card_feed.sparkSession
    feed.require_columns(feed_files)
    numbers = numbered_files(feed_files)
    table = conform(stored).withColumn(FILE_NUMBER, F.lit(0).cast("bigint"))
    start = table
    for first in range(0, feed_files.count(), files_at_once):
        mine = numbers.where(F.col(FILE_NUMBER).between(first + 1, first + files_at_once)).select(S.FEED_FILE)
        files = feed_files.join(mine, F.col("file_name") == F.col(S.FEED_FILE), "left_semi")
        _, rows, candidates = ingest.judge_files(join_per_file(card_feed, mine, feed_files, "left_semi"), files, table)
        try:
            number = (F.col(ingest.RANK) + 1 + first).cast("bigint").alias(FILE_NUMBER)
            load.stored_form(rows, extra=(number,)).write.parquet(f"{folder}/first_file={first + 1}")
        finally:
            candidates.unpersist()
        table = start.unionByName(spark.read.parquet(folder).select(*start.columns))
    return table


def alert_history(stored: DataFrame, factor: int = S.JUMP_FACTOR) -> DataFrame:
    """Alerts over stored rows with a ``file_number``, one row per unbroken stretch of files with equal values.

    Adds ``version`` (from 1 for each id), ``added`` (the number of the file that
    brought the alert, 0: there at the start) and ``withdrawn`` (the file after
    which it was gone or had other values, missing while it stands).
    """
    rows = stored.where(F.col(S.STATUS) == S.APPROVED).select(S.KEY, S.CUSTOMER, S.TIME, S.AMOUNT, S.FLAG, FILE_NUMBER)
    judged = previous_over_time(
        rows, S.CUSTOMER, anomalies.HISTORY_ORDER, S.AMOUNT, FILE_NUMBER, wanted=lambda previous: rules.jump_at_least(S.AMOUNT, previous, factor)
    )
    alerts = anomalies.alerts_from_previous(judged.withColumnRenamed("previous", "monto_anterior"), factor, extra=("since", "until"))
    # Another previous row with the same amount changes nothing in an alert.
    steps = Window.partitionBy(S.KEY).orderBy("since")
    goes_on = (F.lag("until").over(steps) == F.col("since")) & (F.lag("monto_anterior").over(steps) == F.col("monto_anterior"))
    changed = F.when(goes_on, 0).otherwise(1)
    return (
        alerts.withColumn("_changed", changed)
        .withColumn("version", F.sum("_changed").over(steps))
        .groupBy(*S.ALERT_COLUMNS, "version")
        .agg(F.min("since").alias("added"), F.max_by("until", "since").alias("withdrawn"))
    )


def with_times(history: DataFrame, feed_files: DataFrame) -> DataFrame:
    """:func:`alert_history` with the arrival times of its files, ``added_at`` and ``withdrawn_at``."""
    files = numbered_files(feed_files)
    for step in ("added", "withdrawn"):
        times = files.select(F.col(FILE_NUMBER).alias(step), F.col("arrived_at").alias(f"{step}_at"))
        history = history.join(times, step, "left")
    return history.select(*S.ALERT_COLUMNS, "version", "added_at", "withdrawn_at")
