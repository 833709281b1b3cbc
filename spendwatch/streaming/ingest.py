"""Append newly arrived feed files to the stored table, one commit per micro-batch.

Each run picks up every landed file not yet committed (Spark's file source
keeps that progress in the checkpoint). Files are judged as if taken one at a
time in arrival order:

* a file with an unparsable value, or with a column the table lacks
  (``canal``), is rejected whole;
* the file is cleaned alone (rules 1–3 within the file);
* rows whose id is already stored, including rows of earlier accepted files,
  are dropped, never overwritten;
* if any remaining row breaks a rule of the stored table the file is
  rejected whole; otherwise its rows are appended in stored form.

Many files are judged in one micro-batch, in parallel. A file whose new rows
break no rule is accepted; a violating row stops mattering only when an
earlier accepted file holds its id. The earliest undecided file therefore
depends on decided files only, so a short loop of small joins settles every
file exactly (one round per chain of such dependencies, usually one).

Decisions are logged per micro-batch before the append. A re-run batch reuses
its logged decisions and finds its appended ids already stored, so a restart
neither loses nor repeats files.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spendwatch import schema as S
from spendwatch.operators import quality
from spendwatch.operators.cleaning import fill_rejected_amount, flag_unusual_amount
from spendwatch.operators.dedup import keep_first
from spendwatch.plans import load
from spendwatch.sources import feed
from spendwatch.sources.store import StoredTable
from spendwatch.streaming.feed_stream import ensure_folder, landing_stream

DECISION_SCHEMA = "file_name string, accepted boolean, reason string, rows_read bigint, batch_id bigint"
RANK = "_file_rank"
BROKEN = "rule violations"
# Files judged per micro-batch unless the caller says otherwise. The per-file decisions of a batch are
# gathered on the driver, so a backlog of landed files is taken in bounded
# batches rather than all at once.
FILES_PER_TRIGGER = 1000


@dataclass
class IngestPaths:
    """Where the ingest reads files, keeps progress and logs its decision on every file."""

    landing: str
    feed_files: str
    checkpoint: str
    decisions: str


def _file_order(batch: DataFrame, feed_files: DataFrame) -> tuple[list, DataFrame, DataFrame]:
    """Per-file status rows in arrival order, also as a table, and a small ``feed_file, _file_rank`` table."""
    spark = batch.sparkSession
    status = feed.file_info(batch, feed_files).toArrow()
    info = sorted(status.to_pylist(), key=lambda r: (r[feed.ARRIVED], r[S.FEED_FILE]))
    ranks = spark.createDataFrame([(r[S.FEED_FILE], i) for i, r in enumerate(info)], f"{S.FEED_FILE} string, {RANK} int")
    return info, spark.createDataFrame(status), ranks


def candidates(rows: DataFrame, stored: DataFrame, ranks: DataFrame) -> DataFrame:
    """Typed ``rows`` of files, each file cleaned alone, whose id is not yet stored, with the file's rank."""
    firsts = keep_first(rows, [S.FEED_FILE, S.KEY], [S.LINE_NO])
    cleaned = flag_unusual_amount(fill_rejected_amount(firsts))
    fresh = quality.new_rows(cleaned.select(*S.STORED_COLUMNS, S.FEED_FILE), stored, source=rows)
    return fresh.join(F.broadcast(ranks), S.FEED_FILE)


def _candidates(
    batch: DataFrame, feed_files: DataFrame, status: DataFrame, files: list[str], stored: DataFrame, ranks: DataFrame
) -> DataFrame:
    mine = feed_files.where(F.col("file_name").isin(files))
    rows = feed.accepted_rows(batch, mine, check_headers=False, info=status.where(F.col(S.FEED_FILE).isin(files)))
    return candidates(rows, stored, ranks)


def rows_to_append(candidates: DataFrame, accepted_ranks: list[int]) -> DataFrame:
    """Rows of the accepted files, each id once: the copy of the earliest accepted file, with that file's rank."""
    kept = candidates.where(F.col(RANK).isin(accepted_ranks))
    return keep_first(kept, S.KEY, [RANK]).select(*S.STORED_COLUMNS, RANK)


def settle(cand: DataFrame, rank: dict[str, int], decided: dict[str, bool]) -> dict[str, bool]:
    """Whether each file of ``rank`` that isn't ``decided`` yet is accepted, given its persisted :func:`candidates`.

    A file is refused if a row breaks a rule of the stored table, unless an
    earlier accepted file holds the row's id.
    """
    spark, state = cand.sparkSession, dict(decided)
    pending = [n for n in rank if n not in state]
    broken = (
        cand.where(F.size(quality.row_rules(cand)) > 0)
        .select(F.col(S.KEY).alias("_id"), F.col(RANK).alias("_f"))
        .withColumn("_row", F.monotonically_increasing_id())
    )
    holders = cand.where(F.col(S.KEY).isNotNull()).select(F.col(S.KEY).alias("_hid"), F.col(RANK).alias("_g")).distinct()
    # Each violating row with the earlier files holding its id; a row no
    # earlier file covers (always so for a NULL id) keeps one row with no file.
    deps = broken.join(
        holders, (F.col("_id") == F.col("_hid")) & (F.col("_g") < F.col("_f")), "left"
    ).persist()
    try:
        while pending:
            known = spark.createDataFrame([(rank[n], ok) for n, ok in state.items()], "_g int, _accepted boolean")
            per_row = (
                deps.where(F.col("_f").isin([rank[n] for n in pending]))
                .join(F.broadcast(known), "_g", "left")
                .groupBy("_f", "_row")
                .agg(
                    F.max(F.coalesce(F.col("_accepted"), F.lit(False))).alias("covered"),
                    F.max(F.col("_g").isNotNull() & F.col("_accepted").isNull()).alias("open"),
                )
            )
            per_file = {
                r["_f"]: (r["blocked"], r["waiting"])
                for r in per_row.groupBy("_f")
                .agg(
                    F.max(~F.col("covered") & ~F.col("open")).alias("blocked"),
                    F.max(~F.col("covered") & F.col("open")).alias("waiting"),
                )
                .collect()
            }
            before = len(pending)
            for name in pending:
                blocked, waiting = per_file.get(rank[name], (False, False))
                if blocked or not waiting:
                    state[name] = not blocked
            pending = [n for n in pending if n not in state]
            if len(pending) == before:
                raise RuntimeError("file decisions made no progress")
    finally:
        deps.unpersist()
    return {name: ok for name, ok in state.items() if name not in decided}


def judge_files(batch: DataFrame, feed_files: DataFrame, stored: DataFrame) -> tuple[list, DataFrame, DataFrame]:
    """Decide every file of ``batch`` as a file-by-file load in arrival order would.

    Returns ``(decisions, rows, candidates)``: decisions as tuples
    ``(file_name, accepted, reason, rows_read)`` in arrival order, the rows to
    append (stored columns, not yet in stored form, and the file's rank), and the persisted
    candidate rows they derive from, which the caller releases after use.
    """
    spark = batch.sparkSession
    info, status, ranks = _file_order(batch, feed_files)
    rank = {r[S.FEED_FILE]: i for i, r in enumerate(info)}
    state, reason = {}, {}
    for r in info:
        if r[feed.REJECTED]:
            state[r[S.FEED_FILE]], reason[r[S.FEED_FILE]] = False, "unparsable value"
        elif r[feed.HAS_CHANNEL]:
            state[r[S.FEED_FILE]], reason[r[S.FEED_FILE]] = False, "column the table lacks: canal"
    pending = [n for n in rank if n not in state]
    cand = _candidates(batch, feed_files, status, pending, stored, ranks).persist()
    for name, ok in settle(cand, rank, state).items():
        state[name], reason[name] = ok, "" if ok else BROKEN
    decisions = [(r[S.FEED_FILE], state[r[S.FEED_FILE]], reason[r[S.FEED_FILE]], r["rows_read"]) for r in info]
    accepted = [rank[n] for n, ok in state.items() if ok]
    return decisions, rows_to_append(cand, accepted), cand


def ingest_batch(batch: DataFrame, batch_id: int, table: StoredTable, paths: IngestPaths, zone: str = "UTC") -> list:
    """Judge and append the files of one micro-batch; returns the decisions."""
    batch = batch.persist()
    try:
        return _ingest(batch, batch_id, table, paths, zone)
    finally:
        batch.unpersist()


def _ingest(batch: DataFrame, batch_id: int, table: StoredTable, paths: IngestPaths, zone: str) -> list:
    spark = batch.sparkSession
    names = [r[0] for r in batch.select(S.FEED_FILE).distinct().collect()]
    if not names:
        return []
    feed_files = spark.read.parquet(paths.feed_files).where(F.col("file_name").isin(names))
    feed.require_columns(feed_files)
    stored = table.read()
    log = spark.read.schema(DECISION_SCHEMA).parquet(paths.decisions).where(F.col("batch_id") == batch_id)
    logged = [tuple(r)[:4] for r in log.collect()]
    if logged:
        # A re-run batch keeps the decisions it logged the first time.
        accepted = [d[0] for d in logged if d[1]]
        _, status, ranks = _file_order(batch, feed_files)
        cand = _candidates(batch, feed_files, status, accepted, stored, ranks).persist()
        rows = rows_to_append(cand, [r[RANK] for r in ranks.where(F.col(S.FEED_FILE).isin(accepted)).collect()])
        decisions = logged
    else:
        decisions, rows, cand = judge_files(batch, feed_files, stored)
        report = spark.createDataFrame([(*d, batch_id) for d in decisions], DECISION_SCHEMA)
        # One file, so that a stop leaves the batch's decisions logged whole or not at all.
        report.coalesce(1).write.mode("append").parquet(paths.decisions)
    try:
        table.append(load.stored_form(rows, zone))
        table.refresh()
    finally:
        cand.unpersist()
    return decisions


def run_ingest(
    spark: SparkSession,
    table: StoredTable,
    paths: IngestPaths,
    zone: str = "UTC",
    max_files_per_trigger: int | None = None,
):
    """Process every landed file not yet committed, ``max_files_per_trigger`` (default: ``FILES_PER_TRIGGER``) per batch, then stop."""
    ensure_folder(spark, paths.decisions, DECISION_SCHEMA)
    per_trigger = max_files_per_trigger or FILES_PER_TRIGGER
    query = (
        landing_stream(spark, paths.landing, max_files_per_trigger=per_trigger)
        .writeStream.foreachBatch(lambda df, batch_id: ingest_batch(df, batch_id, table, paths, zone))
        .option("checkpointLocation", paths.checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return query
