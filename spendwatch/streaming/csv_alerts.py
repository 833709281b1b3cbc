"""Take raw CSV files from landing to spend alerts as they arrive.

Landing files are Parquet and hold whole CSV files as lines (``file_name``,
``line_no``, ``line``; see :mod:`spendwatch.sources.csv_lines`). The senders'
list of announced files (``csv_files``) is read again for every micro-batch.
Files are taken in the order of their announced arrival:

1. only files that are whole and not a repeat of an earlier one go on;
2. a file that cannot be read, or has columns the stored table lacks, adds nothing;
3. each file is cleaned alone, rows whose id is stored are dropped, and a file
   with a row that breaks a rule of the stored table is refused whole;
4. the rows of the others are stored, and the alerts they add or withdraw are
   found among their customers' later transactions.

The rows, the changes of the alert list and the outcome of every file of a
micro-batch are published together (:mod:`spendwatch.sources.ledger`). That is the
progress, too: a micro-batch run again after it was published does nothing, and
before that nothing of it can be seen.
"""

from __future__ import annotations

from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spendwatch import schema as S
from spendwatch.operators import anomalies
from spendwatch.plans import load
from spendwatch.sources import csv_lines
from spendwatch.sources.ledger import Ledger
from spendwatch.sources.store import conform
from spendwatch.streaming import ingest
from spendwatch.streaming.alerts import CHANGE_SCHEMA, alerts_after
from spendwatch.streaming.feed_stream import MAX_FILE_AGE

LINE_SCHEMA = "file_name string, line_no bigint, line string"
OUTCOME_SCHEMA = (
    "file_name string, sender string, arrived_at timestamp, outcome string, reason string, "
    "rows_read bigint, rows_stored bigint, content string, batch_id bigint"
)
TABLES = {"transactions": S.STORED_SCHEMA, "alert_changes": CHANGE_SCHEMA, "files": OUTCOME_SCHEMA}
LOADED = "loaded"
# The load that the stored table starts with; micro-batches count from 0.
START = -1


@dataclass
class CsvAlertPaths:
    """Where CSV files land, the list of announced files, and the folder of everything the stream keeps."""

    landing: str
    csv_files: str
    folder: str


def tables(spark: SparkSession, folder: str) -> Ledger:
    """The stream's tables: ``transactions``, ``alert_changes`` and ``files``."""
    return Ledger(spark, f"{folder}/tables", TABLES)


def start_table(spark: SparkSession, folder: str, stored: DataFrame) -> None:
    """Begin with the rows of ``stored`` and their alerts, unless the stream has begun already."""
    ledger = tables(spark, folder)
    if ledger.last() is None:
        alerts = anomalies.spend_alerts(stored).withColumns({"change": F.lit("added"), "batch_id": F.lit(START).cast("bigint")})
        ledger.publish(START, {"transactions": conform(stored), "alert_changes": alerts, "files": spark.createDataFrame([], OUTCOME_SCHEMA)})


def _outcomes(lines: DataFrame, csv_files: DataFrame, earlier: DataFrame) -> list[dict]:
    """What is known of each file of a micro-batch before its rows are judged, in arrival order."""
    names = lines.select("file_name").distinct()
    files = csv_lines.deliveries(csv_files.join(names, "file_name", "left_semi"), lines, earlier)
    problems = csv_lines.file_problems(lines).join(csv_lines.header_widths(lines), S.FEED_FILE)
    known = names.join(files, "file_name", "left").join(problems.withColumnRenamed(S.FEED_FILE, "file_name"), "file_name", "left")
    extra = F.col("width") > len(S.REQUIRED_COLUMNS)
    reason = (
        F.when(F.col("status").isNull(), "not announced")
        .when(F.col("status") == "damaged", "size or checksum differs from what was announced")
        .when(F.col("status") == "repeat", F.concat(F.lit("same content as "), "repeat_of"))
        .when(F.col("width").isNull(), "no header")
        .when(F.col("reason").isNotNull(), F.col("reason"))
        .when(extra, "columns the table lacks")
    )
    outcome = F.when(F.col("status") == "new", F.when(reason.isNull(), LOADED).otherwise("refused")).otherwise(F.coalesce("status", F.lit("not announced")))
    rows = known.select(
        "file_name", "sender", "arrived_at", outcome.alias("outcome"), reason.alias("reason"),
        F.coalesce("rows_read", F.lit(0)).alias("rows_read"), F.lit(0).alias("rows_stored"), "content",
    )
    return [r.asDict() for r in rows.orderBy("arrived_at", "file_name").collect()]


def process_batch(batch: DataFrame, batch_id: int, paths: CsvAlertPaths) -> None:
    """Verify, clean, store and screen the CSV files of one micro-batch (see module docs)."""
    ledger = tables(batch.sparkSession, paths.folder)
    if ledger.last() >= batch_id:
        return
    kept = [batch.persist()]
    try:
        _process(kept, batch_id, paths, ledger)
    finally:
        for rows in kept:
            rows.unpersist()


def _process(kept: list[DataFrame], batch_id: int, paths: CsvAlertPaths, ledger: Ledger) -> None:
    lines, spark = kept[0], ledger.spark
    files = _outcomes(lines, spark.read.parquet(paths.csv_files), ledger.read("files"))
    rank = {f["file_name"]: i for i, f in enumerate(files)}
    ranks = spark.createDataFrame(list(rank.items()), f"{S.FEED_FILE} string, {ingest.RANK} int")
    readable = [f["file_name"] for f in files if f["outcome"] == LOADED]
    stored = ledger.read("transactions")
    # The problems of every file are known by now, and these have none.
    problems = spark.createDataFrame(pa.table({S.FEED_FILE: pa.array(readable, pa.string()), "reason": pa.nulls(len(readable), pa.string())}))
    # Kept, so that lines are split into fields once although the rows and their ids are read several times.
    rows = csv_lines.typed_rows(lines.where(F.col("file_name").isin(readable)), problems).persist()
    kept.append(rows)
    candidates = ingest.candidates(rows, stored, ranks).persist()
    kept.append(candidates)
    accepted = ingest.settle(candidates, rank, {name: False for name in rank if name not in readable})
    new = ingest.rows_to_append(candidates, [rank[name] for name, ok in accepted.items() if ok]).persist()
    kept.append(new)
    added = {r[ingest.RANK]: r["count"] for r in new.groupBy(ingest.RANK).count().collect()}
    for f in files:
        f["rows_stored"], f["batch_id"] = added.get(rank[f["file_name"]], 0), batch_id
        if not accepted.get(f["file_name"], True):
            f["outcome"], f["reason"] = "refused", ingest.BROKEN
    new_rows = load.stored_form(new)
    changes = anomalies.changed_alerts(stored, new_rows).withColumn("batch_id", F.lit(batch_id).cast("bigint"))
    outcomes = spark.createDataFrame(files, OUTCOME_SCHEMA)
    ledger.publish(batch_id, {"transactions": conform(new_rows), "alert_changes": changes, "files": outcomes})


def current_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """The alert list as it stands, in report order."""
    return alerts_after(tables(spark, folder).read("alert_changes"))


def files_not_loaded(spark: SparkSession, paths: CsvAlertPaths) -> DataFrame:
    """Every announced or landed file that added nothing: ``file_name``, ``sender``, ``arrived_at``, ``outcome``, ``reason``."""
    seen, columns = tables(spark, paths.folder).read("files"), ["file_name", "sender", "arrived_at", "outcome", "reason"]
    missing = spark.read.parquet(paths.csv_files).join(seen, "file_name", "left_anti")
    missing = missing.withColumns({"outcome": F.lit("missing"), "reason": F.lit("not landed")})
    return seen.where(F.col("outcome") != LOADED).select(*columns).unionByName(missing.select(*columns))


def run_csv_alerts(
    spark: SparkSession,
    paths: CsvAlertPaths,
    max_files_per_trigger: int = ingest.FILES_PER_TRIGGER,
    processing_time: str | None = None,
):
    """Process every landed file not yet taken, then stop; with ``processing_time`` keep looking that often.

    :func:`start_table` must have begun the tables.
    """
    lines = spark.readStream.schema(LINE_SCHEMA).option("maxFileAge", MAX_FILE_AGE).option("maxFilesPerTrigger", max_files_per_trigger)
    writer = (
        lines.parquet(paths.landing)
        .writeStream.foreachBatch(lambda df, batch_id: process_batch(df, batch_id, paths))
        .option("checkpointLocation", f"{paths.folder}/progress")
    )
    if processing_time:
        return writer.trigger(processingTime=processing_time).start()
    query = writer.trigger(availableNow=True).start()
    query.awaitTermination()
    return query
