"""One feed day end to end: clean its files, load them, report alerts over all history.

Each step runs only if the previous one succeeded; output already written by
an earlier step stays. The alert report is always computed over the whole
stored table, so a late row loaded today can create or withdraw an alert on
an earlier day.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spendwatch import schema as S
from spendwatch.functions import parsing
from spendwatch.operators import anomalies
from spendwatch.plans import clean, load
from spendwatch.sources.store import StoredTable

log = logging.getLogger(__name__)


@dataclass
class DailyResult:
    """What each step of the daily run did."""

    day: object
    failed_step: str | None
    message: str
    steps: dict = field(default_factory=dict)
    alerts: DataFrame | None = None

    @property
    def ok(self) -> bool:
        return self.failed_step is None


def latest_day(feed_files: DataFrame):
    """The latest business day among the delivered files."""
    return feed_files.agg(F.max("feed_date")).first()[0]


def empty_alerts(spark: SparkSession) -> DataFrame:
    schema = (
        f"{S.CUSTOMER} string, {S.KEY} string, {S.TIME} timestamp, monto_anterior decimal(12,2), "
        f"monto_actual decimal(12,2), ratio_vs_anterior decimal(15,2), {S.FLAG} boolean, nivel_alerta string"
    )
    return spark.createDataFrame([], schema)


def run_day(
    card_feed: DataFrame,
    feed_files: DataFrame,
    table: StoredTable,
    clean_output: str,
    day=None,
    zone: str = "UTC",
) -> DailyResult:
    """Clean, load and screen one feed day; stop at the first failing step.

    ``day`` defaults to the latest ``feed_date``. The cleaned rows are written
    to ``clean_output`` as Parquet, then loaded strictly (an id already stored
    is a violation), then alerts are computed over the stored table.
    """
    spark = card_feed.sparkSession
    day = day or latest_day(feed_files)
    files = feed_files.where(F.col("feed_date") == F.lit(day))
    names = files.select("file_name", "header")
    n_files = files.count()
    result = DailyResult(day=day, failed_step=None, message="ok", alerts=empty_alerts(spark))
    result.steps["files"] = {"files": n_files}
    if n_files == 0:
        result.failed_step, result.message = "files", f"no feed files for {day}"
        log.error(result.message)
        return result

    rows = card_feed.join(names.select(F.col("file_name").alias(S.FEED_FILE)), S.FEED_FILE, "left_semi")
    try:
        report = clean.run_clean(rows, files, clean_output)
    except ValueError as err:
        result.failed_step, result.message = "clean", str(err)
        log.error(result.message)
        return result
    result.steps["clean"] = {**report.counts, "rejected_files": report.rejected_files}

    with_channel = names.where(F.array_contains(parsing.header_columns("header"), S.CHANNEL)).count() > 0
    drop = [S.FEED_FILE, S.LINE_NO] + ([] if with_channel else [S.CHANNEL])
    batch = spark.read.parquet(clean_output).drop(*drop)
    outcome = load.load(batch, table, on_conflict="error", zone=zone)
    result.steps["load"] = {
        "loaded": outcome.loaded,
        "rows_appended": outcome.rows_appended,
        "violations": outcome.violation_count,
        "extra_columns": outcome.extra_columns,
    }
    if not outcome.loaded:
        result.failed_step = "load"
        result.message = f"load refused: {outcome.violation_count} violations, extra columns {outcome.extra_columns}"
        log.error(result.message)
        return result

    result.alerts = anomalies.spend_anomalies(table.read())
    return result
