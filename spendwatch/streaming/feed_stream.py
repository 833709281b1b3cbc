"""Clean feed files continuously as they land.

Landing files hold feed rows in the ``card_feed`` form (fields as text plus
``feed_file`` and ``line_no``); file metadata (arrival time, header, sender)
comes from the ``feed_files`` table, read again for every micro-batch so new
files are seen. Spark's file source tracks which files were processed in the
checkpoint, and each micro-batch is handled by ``foreachBatch``:

1. files holding an unparsable value are rejected whole and reported;
2. rule 1 keeps the first row of each id in feed order within the batch and
   drops ids already emitted by earlier batches (NULL ids count as one id);
3. rules 2 and 3 fill and flag; rows are appended to the output folder, and
   flagged rows also to the unusual-transactions folder when one is given.

Re-running a micro-batch after a failure is harmless: its rows are then
found among the emitted ids, or among the emitted unusual rows, and nothing
is written twice.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from spendwatch import schema as S
from spendwatch.operators.cleaning import fill_rejected_amount, flag_unusual_amount
from spendwatch.operators.dedup import keep_first
from spendwatch.operators.joins import null_safe_key
from spendwatch.sources import feed

CARD_FEED_SCHEMA = T.StructType(
    [T.StructField(c, T.StringType()) for c in S.REQUIRED_COLUMNS + [S.CHANNEL, S.FEED_FILE]]
    + [T.StructField(S.LINE_NO, T.LongType())]
)

CLEAN_SCHEMA = T.StructType(
    [
        T.StructField(S.KEY, T.StringType()),
        T.StructField(S.CUSTOMER, T.StringType()),
        T.StructField(S.TIME, T.TimestampNTZType()),
        T.StructField(S.AMOUNT, T.DoubleType()),
        T.StructField(S.MERCHANT, T.StringType()),
        T.StructField(S.STATUS, T.StringType()),
        T.StructField(S.CHANNEL, T.StringType()),
        T.StructField(S.FLAG, T.BooleanType()),
        T.StructField(S.FEED_FILE, T.StringType()),
        T.StructField(S.LINE_NO, T.LongType()),
    ]
)

REJECT_SCHEMA = "file_name string, sender string, rows_read bigint, batch_id bigint"


@dataclass
class FeedStreamPaths:
    """Where a feed stream reads, writes and keeps its progress."""

    landing: str
    feed_files: str
    output: str
    checkpoint: str
    rejected: str
    unusual: str | None = None


# A file counts as new whatever its modification time: Spark would skip those of over a week.
MAX_FILE_AGE = "36500d"


def landing_stream(spark: SparkSession, landing: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Feed rows of landing files, oldest file first."""
    reader = spark.readStream.schema(CARD_FEED_SCHEMA).option("maxFileAge", MAX_FILE_AGE)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(landing)


def ensure_folder(spark: SparkSession, path: str, schema) -> None:
    """Create an empty Parquet dataset at ``path`` unless one is there."""
    spark.createDataFrame([], schema).write.mode("ignore").parquet(path)


def _report_rejects(rows: DataFrame, feed_files: DataFrame, info: DataFrame, path: str, batch_id: int) -> None:
    rejects = feed.rejected_files(rows, feed_files, info).withColumn("batch_id", F.lit(batch_id).cast("bigint"))
    known = rows.sparkSession.read.schema(REJECT_SCHEMA).parquet(path).select("file_name")
    rejects.join(known, "file_name", "left_anti").write.mode("append").parquet(path)


def clean_new_rows(batch: DataFrame, feed_files: DataFrame, emitted: DataFrame, info: DataFrame | None = None) -> DataFrame:
    """Rules 1–3 for one micro-batch, given the rows already emitted (``info``: see :func:`feed.typed_rows`)."""
    rows = feed.accepted_rows(batch, feed_files, info=info)
    firsts = keep_first(rows, S.KEY, feed.FEED_ORDER)
    seen = null_safe_key(emitted.select(S.KEY), S.KEY).drop(S.KEY)
    fresh = null_safe_key(firsts, S.KEY).join(seen, ["_k_null", "_k_text"], "left_anti")
    return flag_unusual_amount(fill_rejected_amount(fresh)).select(*CLEAN_SCHEMA.names)


def process_batch(batch: DataFrame, batch_id: int, paths: FeedStreamPaths) -> None:
    """Handle one micro-batch of landed feed rows (see module docs)."""
    kept = [batch.persist()]
    try:
        _process(kept, batch_id, paths, batch.sparkSession)
    finally:
        for rows in kept:
            rows.unpersist()


def _process(kept: list[DataFrame], batch_id: int, paths: FeedStreamPaths, spark: SparkSession) -> None:
    batch = kept[0]
    feed_files = spark.read.parquet(paths.feed_files)
    info = feed.file_info(batch, feed_files).persist()
    kept.append(info)
    # Reads every landed row, so that all are kept: the header check stops reading once no header is at fault.
    info.count()
    feed.require_columns(feed_files.join(batch.select(F.col(S.FEED_FILE).alias("file_name")).distinct(), "file_name", "left_semi"))
    _report_rejects(batch, feed_files, info, paths.rejected, batch_id)
    emitted = spark.read.schema(CLEAN_SCHEMA).parquet(paths.output)
    new_rows = clean_new_rows(batch, feed_files, emitted, info)
    if paths.unusual:
        # Written twice, in whole and in part.
        kept.append(new_rows.persist())
        flagged = new_rows.where(F.col(S.FLAG))
        done = spark.read.schema(CLEAN_SCHEMA).parquet(paths.unusual).select(S.FEED_FILE, S.LINE_NO)
        flagged.join(done, [S.FEED_FILE, S.LINE_NO], "left_anti").write.mode("append").parquet(paths.unusual)
        # Kept rows stay in all their shuffle partitions, each of which would become a file: write no more than landed.
        new_rows = new_rows.coalesce(batch.rdd.getNumPartitions())
    new_rows.write.mode("append").parquet(paths.output)


def run_feed_stream(
    spark: SparkSession,
    paths: FeedStreamPaths,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
    processing_time: str | None = None,
):
    """Start the cleaning stream; with ``available_now`` it processes what has landed and stops.

    Returns the streaming query (already finished when ``available_now``).
    """
    for path, schema in ((paths.output, CLEAN_SCHEMA), (paths.rejected, REJECT_SCHEMA)):
        ensure_folder(spark, path, schema)
    if paths.unusual:
        ensure_folder(spark, paths.unusual, CLEAN_SCHEMA)
    writer = (
        landing_stream(spark, paths.landing, max_files_per_trigger)
        .writeStream.foreachBatch(lambda df, batch_id: process_batch(df, batch_id, paths))
        .option("checkpointLocation", paths.checkpoint)
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    query = writer.start()
    if available_now:
        query.awaitTermination()
    return query
