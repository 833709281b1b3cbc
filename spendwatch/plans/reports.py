"""Reports over the feed and the stored table that help operate the daily job."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendwatch import schema as S
from spendwatch.operators import anomalies, quality
from spendwatch.operators.dedup import dropped_copies
from spendwatch.operators.joins import join_per_file
from spendwatch.plans import load
from spendwatch.sources import feed

# A feed file for day D covers times from 23:30 on the day before D.
DAY_CUTOFF = "30 MINUTES"


def late_rows(card_feed: DataFrame, feed_files: DataFrame) -> DataFrame:
    """Feed rows timed before their file's day window.

    Output: ``feed_file, line_no, id_transaccion, fecha_hora, feed_date,
    days_late``, where ``days_late`` is the file's day minus the row's
    calendar date. Such rows can create or remove alerts on earlier days.
    """
    rows = feed.accepted_rows(card_feed, feed_files)
    window_start = F.col(feed.FEED_DATE).cast("timestamp_ntz") - F.expr(f"INTERVAL {DAY_CUTOFF}")
    return rows.where(F.col(S.TIME) < window_start).select(
        S.FEED_FILE,
        S.LINE_NO,
        S.KEY,
        S.TIME,
        F.col(feed.FEED_DATE).alias("feed_date"),
        F.datediff(F.col(feed.FEED_DATE), F.to_date(S.TIME)).cast("int").alias("days_late"),
    )


def cross_file_duplicates(card_feed: DataFrame, feed_files: DataFrame) -> DataFrame:
    """Ids delivered in two or more files: ``id_transaccion, n_files, n_rows, first_file``.

    ``first_file`` holds the id's first row in feed order. One grouped
    aggregate; tasks pre-aggregate, so an id sent very often stays cheap.
    """
    rows = feed.accepted_rows(card_feed, feed_files).where(F.col(S.KEY).isNotNull())
    first = F.min(F.struct(*feed.FEED_ORDER))
    return (
        rows.groupBy(S.KEY)
        .agg(
            F.count_distinct(S.FEED_FILE).alias("n_files"),
            F.count(F.lit(1)).alias("n_rows"),
            first.alias("_first"),
        )
        .where(F.col("n_files") > 1)
        .select(S.KEY, "n_files", "n_rows", F.col(f"_first.{S.FEED_FILE}").alias("first_file"))
    )


def duplicate_variants(card_feed: DataFrame, feed_files: DataFrame) -> DataFrame:
    """Rows dropped by rule 1 with the fields that differ from the row kept for their id."""
    return dropped_copies(feed.accepted_rows(card_feed, feed_files), S.KEY, feed.FEED_ORDER)


def alert_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """Alerts only in ``after`` (``change='added'``) or only in ``before`` (``'removed'``).

    An alert whose values changed appears twice: removed with the old values
    and added with the new. Compared on all columns, NULL equal to NULL.
    """
    cols = S.ALERT_COLUMNS
    added = after.select(*cols).exceptAll(before.select(*cols)).withColumn("change", F.lit("added"))
    removed = before.select(*cols).exceptAll(after.select(*cols)).withColumn("change", F.lit("removed"))
    return added.unionByName(removed)


def batch_alerts(stored: DataFrame, new_stored_rows: DataFrame) -> DataFrame:
    """Alerts of the new rows only, each judged against its customer's full history.

    Computed over the affected region only (see
    :func:`~spendwatch.operators.anomalies.affected_region`): the new rows'
    customers from their earliest new row on, plus one predecessor each.
    """
    _, rows = anomalies.affected_region(stored, new_stored_rows)
    mine = anomalies.region_alerts(rows).join(new_stored_rows.select(S.KEY), S.KEY, "left_semi").select(*S.ALERT_COLUMNS)
    return anomalies.sort_alerts(mine)


def late_arrival_changes(stored: DataFrame, new_stored_rows: DataFrame) -> DataFrame:
    """How the alert list changes when ``new_stored_rows`` join ``stored``.

    Only alerts just after a new row can change; see
    :func:`~spendwatch.operators.anomalies.changed_alerts`.
    """
    return anomalies.changed_alerts(stored, new_stored_rows)


def feed_violations(cleaned: DataFrame, stored: DataFrame) -> DataFrame:
    """Every stored-table rule the cleaned feed breaks: ``feed_file, line_no, id_transaccion, rule``."""
    return quality.violations(cleaned, stored, quality.FEED_LOCATOR)


def rejected_file_report(card_feed: DataFrame, feed_files: DataFrame) -> DataFrame:
    """Per rejected feed file, what to send back to its acquirer.

    Output: ``file_name, sender, arrived_at, rows_read, bad_values,
    first_line, first_field, first_value``: the file's row count, how many
    unparsable values it holds, and the first one by line (time before
    amount on the same line). One grouped aggregate over the parse errors.
    """
    errors = feed.parse_errors(card_feed, feed_files)
    order = F.struct(F.col(S.LINE_NO), F.when(F.col("field") == S.TIME, 0).otherwise(1), F.col("field"), F.col("value"))
    per_file = errors.groupBy(S.FEED_FILE).agg(F.count(F.lit(1)).alias("bad_values"), F.min(order).alias("_first"))
    info = feed.file_info(card_feed, feed_files).where(F.col(feed.REJECTED))
    return info.join(per_file, S.FEED_FILE).select(
        F.col(S.FEED_FILE).alias("file_name"),
        F.col(feed.SENDER).alias("sender"),
        F.col(feed.ARRIVED).alias("arrived_at"),
        F.col("rows_read").cast("bigint").alias("rows_read"),
        "bad_values",
        F.col(f"_first.{S.LINE_NO}").alias("first_line"),
        F.col("_first.field").alias("first_field"),
        F.col("_first.value").alias("first_value"),
    )


def daily_alert_counts(alerts: DataFrame, zone: str) -> DataFrame:
    """Spend alerts per calendar day (in UTC): ``day, alerts, critical_alerts, customers``.

    ``zone`` is the session's time zone, so days are cut at UTC midnight
    whatever the session setting. A pre-aggregated grouped count.
    """
    day = F.to_date(F.convert_timezone(F.lit(zone), F.lit("UTC"), F.col(S.TIME).cast("timestamp_ntz")))
    return (
        alerts.groupBy(day.alias("day"))
        .agg(
            F.count(F.lit(1)).alias("alerts"),
            F.count_if(F.col(S.FLAG)).alias("critical_alerts"),
            F.count_distinct(S.CUSTOMER).alias("customers"),
        )
        .orderBy("day")
    )


def alerts_by_sender(cleaned: DataFrame, feed_files: DataFrame, stored: DataFrame, zone: str = "UTC") -> DataFrame:
    """Spend alerts the feed's new rows raise, per sender and feed day.

    Output: ``sender, feed_date, files, new_approved_rows, alerts,
    critical_alerts, customers``, one row per sender and day with a delivered
    file, ordered by day then sender (NULLs last). ``new_approved_rows`` and the alert
    counts cover the cleaned rows that are storable (break no row rule) and
    whose id is not yet stored; each such row's alert is judged against its
    customer's full history with all of them added, as if the whole feed were
    loaded. A sender whose alert count jumps against its approved volume is
    worth a look before its files are loaded.

    Alerts are computed over the affected region only (see
    :func:`~spendwatch.operators.anomalies.affected_region`). File and alert
    rows meet in one grouped aggregate, so NULL senders group like any other.
    """
    storable = cleaned.where(F.size(quality.row_rules(cleaned)) == 0)
    fresh = quality.new_rows(storable, stored)
    _, region = anomalies.affected_region(stored, load.stored_form(fresh, zone))
    alerts = anomalies.region_alerts(region).select(S.KEY, S.CUSTOMER, S.FLAG)
    alert_rows = alerts.join(fresh.select(S.KEY, S.FEED_FILE), S.KEY)
    files = feed_files.select(F.col("file_name").alias(S.FEED_FILE), "sender", "feed_date")
    approved_per_file = (
        fresh.where(F.col(S.STATUS) == S.APPROVED)
        .groupBy(S.FEED_FILE)
        .agg(F.count(F.lit(1)).alias("_approved"))
    )
    per_file = join_per_file(files, approved_per_file, feed_files, "left").select(
        "sender",
        "feed_date",
        F.lit(1).alias("_file"),
        F.coalesce(F.col("_approved"), F.lit(0)).alias("_approved"),
        F.lit(False).alias("_alert"),
        F.lit(False).alias("_critical"),
        F.lit(None).cast("string").alias("_customer"),
    )
    per_alert = join_per_file(alert_rows, files, feed_files).select(
        "sender",
        "feed_date",
        F.lit(0).alias("_file"),
        F.lit(0).cast("bigint").alias("_approved"),
        F.lit(True).alias("_alert"),
        F.col(S.FLAG).alias("_critical"),
        F.col(S.CUSTOMER).alias("_customer"),
    )
    return (
        per_file.unionByName(per_alert)
        .groupBy("sender", "feed_date")
        .agg(
            F.sum("_file").cast("bigint").alias("files"),
            F.sum("_approved").cast("bigint").alias("new_approved_rows"),
            F.count_if(F.col("_alert")).alias("alerts"),
            F.count_if(F.col("_critical")).alias("critical_alerts"),
            F.count_distinct("_customer").alias("customers"),
        )
        .orderBy(F.asc_nulls_last("feed_date"), F.asc_nulls_last("sender"))
    )
