"""Keep the spend-jump alert list current while stored transactions arrive.

Rows may arrive in any order and late by any amount, so a new row can
create an alert, or withdraw or correct an alert whose previous row it now
sits before. There is no watermark and no state store: each micro-batch

1. drops rows whose id is already in the accumulated table;
2. puts the approved rows of the new rows' customers in order once and finds
   the alerts that differ without and with the new rows;
3. appends them to an append-only change log (``change`` is
   ``added`` or ``removed``, with the batch id), then appends the new rows.

The current alert list is the latest change of every id whose latest change
is ``added``. A re-run batch finds its log entries or its rows already
written and adds nothing, so restarts neither lose nor repeat changes.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from spendwatch import schema as S
from spendwatch.operators import anomalies
from spendwatch.sources.store import conform
from spendwatch.streaming.feed_stream import MAX_FILE_AGE, ensure_folder

CHANGE_SCHEMA = (
    f"{S.CUSTOMER} string, {S.KEY} string, {S.TIME} timestamp, monto_anterior decimal(12,2), "
    f"monto_actual decimal(12,2), ratio_vs_anterior decimal(15,2), {S.FLAG} boolean, "
    "nivel_alerta string, change string, batch_id bigint"
)


@dataclass
class AlertStreamPaths:
    """Arriving stored rows, the accumulated table, the change log and the progress."""

    source: str
    store: str
    changes: str
    checkpoint: str


def process_batch(batch: DataFrame, batch_id: int, paths: AlertStreamPaths) -> None:
    """Handle one micro-batch of arriving stored rows (see module docs)."""
    spark = batch.sparkSession
    store = conform(spark.read.schema(S.STORED_SCHEMA).parquet(paths.store))
    # Kept, so that arriving ids are looked up among the stored ones once.
    new_rows = conform(batch).join(store.select(S.KEY), S.KEY, "left_anti").persist()
    try:
        logged = spark.read.schema(CHANGE_SCHEMA).parquet(paths.changes).where(F.col("batch_id") == batch_id)
        if logged.limit(1).count() == 0:
            changes = anomalies.changed_alerts(store, new_rows).withColumn("batch_id", F.lit(batch_id).cast("bigint"))
            # One file, so that a stop leaves the batch's changes logged whole or not at all.
            changes.repartition(1).write.mode("append").parquet(paths.changes)
        new_rows.write.mode("append").parquet(paths.store)
    finally:
        new_rows.unpersist()


def current_alerts(spark: SparkSession, changes: str) -> DataFrame:
    """The alert list as of the last logged change, in report order."""
    return alerts_after(spark.read.schema(CHANGE_SCHEMA).parquet(changes))


def alerts_after(log: DataFrame) -> DataFrame:
    """The alert list that a log of changes (``CHANGE_SCHEMA``) leads to, in report order."""
    w = Window.partitionBy(S.KEY).orderBy(F.desc("batch_id"), F.desc(F.col("change") == "added"))
    latest = log.withColumn("_rn", F.row_number().over(w)).where((F.col("_rn") == 1) & (F.col("change") == "added"))
    return anomalies.sort_alerts(latest.select(*S.ALERT_COLUMNS))


def run_alert_stream(
    spark: SparkSession,
    paths: AlertStreamPaths,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
    processing_time: str | None = None,
):
    """Start the alert stream; with ``available_now`` it processes what has arrived and stops."""
    ensure_folder(spark, paths.store, S.STORED_SCHEMA)
    ensure_folder(spark, paths.changes, CHANGE_SCHEMA)
    reader = spark.readStream.schema(S.STORED_SCHEMA).option("maxFileAge", MAX_FILE_AGE)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    writer = (
        reader.parquet(paths.source)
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
