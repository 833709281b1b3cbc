"""Ready-to-run jobs over a folder of tables.

Each function takes a session and a folder holding the Parquet tables
``card_feed``, ``feed_files``, ``txn_history`` and ``clean_batch`` (as
``<name>.parquet``) and returns the job's result as a DataFrame. Jobs that
write (cleaned Parquet, stored-table appends, layouts) write below the
session's ``spark.checkpoint.dir``, in a new folder per run, and return what
they read back; the input folder is only read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spendwatch import schema as S
from spendwatch.functions.storage import instant
from spendwatch.operators import anomalies, quality
from spendwatch.operators import cleaning
from spendwatch.operators.dedup import keep_first
from spendwatch.plans import alert_history, backtest, clean, csv_folder, daily, dashboard, features, load, quarantine, reports, settle, spend_limits
from spendwatch.session import run_folder, session_zone
from spendwatch.sources import csv_lines, feed, store
from spendwatch.sources.customer_layout import CustomerLayout
from spendwatch.sources.ledger import Ledger
from spendwatch.sources.tables import read_feed, read_table

# Default reporting period of the date-range alert report.
PERIOD_START = "2026-06-14 00:00:00"
PERIOD_END = "2026-06-22 00:00:00"
# Default customer of the history lookup: the corporate card.
DEFAULT_CUSTOMER = "C-00000000"
# Spending limits are learned from transactions before this instant and applied to later ones.
LEARN_UNTIL = "2026-06-01 00:00:00"


def _history(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "txn_history")


def _batch(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "clean_batch")


def _utc(spark: SparkSession, text: str):
    return instant(F.lit(text), "UTC")


def _seeded_table(spark: SparkSession, data_dir: str, name: str) -> store.StoredTable:
    """A fresh stored table (Parquet folder) holding the delivered history."""
    return store.parquet_table(spark, run_folder(spark, name), seed=_history(spark, data_dir))


def _write_figures(spark: SparkSession, name: str, steps: dict[str, dict]) -> None:
    """Write the figures of a run's steps to a folder of the run: ``step``, ``figure`` and ``value``, as text."""
    rows = [(step, figure, str(value)) for step, figures in steps.items() for figure, value in figures.items()]
    spark.createDataFrame(rows, "step string, figure string, value string").write.parquet(run_folder(spark, name))


# ---- feed ----------------------------------------------------------------


def csv_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed feed rows of every file without unparsable values; the other files are written to a folder of the run."""
    card_feed, feed_files = read_feed(spark, data_dir)
    feed.rejected_files(card_feed, feed_files).write.parquet(run_folder(spark, "rejected-files"))
    return feed.scan(card_feed, feed_files)


def parse_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each unparsable time or amount in the feed, with the file's sender."""
    return feed.parse_errors(*read_feed(spark, data_dir))


def required_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feed files whose header lacks required columns."""
    return feed.missing_required_columns(read_table(spark, data_dir, "feed_files"))


def dedup_keep_first(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rule 1 alone: the first row of each transaction id in feed order."""
    rows = feed.accepted_rows(*read_feed(spark, data_dir))
    return keep_first(rows, S.KEY, feed.FEED_ORDER).select(*S.SCAN_COLUMNS)


def fill_rejected_amount(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rule 2 alone over the typed feed, telling which amounts were filled."""
    rows = cleaning.fill_rejected_amount(feed.scan(*read_feed(spark, data_dir)))
    return rows.select(S.FEED_FILE, S.LINE_NO, S.KEY, S.STATUS, S.AMOUNT, "filled")


def flag_unusual_amount(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rule 3 alone over the typed feed."""
    rows = cleaning.flag_unusual_amount(feed.scan(*read_feed(spark, data_dir)))
    return rows.select(S.FEED_FILE, S.LINE_NO, S.KEY, S.AMOUNT, S.MERCHANT, S.FLAG)


def clean_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the cleaning job to a new Parquet folder, write its counts and rejected files to another, and return the rows."""
    out = run_folder(spark, "clean")
    report = clean.run_clean(*read_feed(spark, data_dir), output=out)
    _write_figures(spark, "clean-figures", {"clean": {**report.counts, "rejected_files": report.rejected_files}})
    return spark.read.parquet(out).select(*S.CLEAN_WITH_SOURCE)


def clean_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Totals of a cleaning run: files and rows read and rejected, duplicates, kept, filled, flagged."""
    return clean.clean_counts(*read_feed(spark, data_dir))


def clean_summary_by_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaning counts per delivered file."""
    return clean.summary_by_file(*read_feed(spark, data_dir))


def clean_parquet_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the cleaned feed (twice, replacing) without its source columns and read it back."""
    out = run_folder(spark, "clean-roundtrip")
    rows = clean.clean_transactions(*read_feed(spark, data_dir))
    clean.write_clean(rows, out, with_source=False)
    clean.write_clean(rows, out, with_source=False)
    return spark.read.parquet(out)


def cross_file_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transaction ids delivered in more than one feed file."""
    return reports.cross_file_duplicates(*read_feed(spark, data_dir))


def duplicate_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows dropped by rule 1 and the fields that differ from the kept row."""
    return reports.duplicate_variants(*read_feed(spark, data_dir))


def late_feed_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feed rows timed before their file's day window."""
    return reports.late_rows(*read_feed(spark, data_dir))


def check_unique_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed feed rows whose id appears on more than one row, before deduplication."""
    return quality.repeated_keys(feed.scan(*read_feed(spark, data_dir)))


def _cleaned(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cleaned feed as the cleaning job writes it; checks read this output once written."""
    out = run_folder(spark, "clean-for-checks")
    clean.run_clean(*read_feed(spark, data_dir), output=out)
    return spark.read.parquet(out).select(*S.CLEAN_WITH_SOURCE)


def check_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned rows lacking an id, customer, time or flag."""
    return quality.missing_values(_cleaned(spark, data_dir))


def check_amount_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned rows whose amount the stored table would refuse."""
    return quality.bad_amounts(_cleaned(spark, data_dir))


def check_merchant_domain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned rows with a merchant type the stored table does not allow."""
    return quality.bad_merchants(_cleaned(spark, data_dir))


def check_status_domain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned rows with a status the stored table does not allow."""
    return quality.bad_statuses(_cleaned(spark, data_dir))


def quality_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every stored-table rule the cleaned feed breaks, including ids already stored."""
    return reports.feed_violations(_cleaned(spark, data_dir), _history(spark, data_dir))


# ---- stored history --------------------------------------------------------


def spend_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spend-jump alerts over the whole stored history."""
    return anomalies.spend_anomalies(_history(spark, data_dir))


def previous_approved_amount(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each approved stored row with its customer's previous approved amount."""
    return anomalies.previous_approved_amount(_history(spark, data_dir))


def last_approved_per_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each customer's latest approved stored row."""
    return anomalies.last_approved_per_customer(_history(spark, data_dir))


def alerts_in_date_range(
    spark: SparkSession, data_dir: str, start: str = PERIOD_START, end: str = PERIOD_END
) -> DataFrame:
    """Alerts of rows timed in ``[start, end)`` (UTC), judged against full history."""
    return anomalies.alerts_in_period(_history(spark, data_dir), _utc(spark, start), _utc(spark, end))


def customer_history(
    spark: SparkSession,
    data_dir: str,
    customer: str = DEFAULT_CUSTOMER,
    start: str | None = None,
    end: str | None = None,
) -> DataFrame:
    """One customer's stored rows in a time range, in time order."""
    lo = _utc(spark, start) if start else None
    hi = _utc(spark, end) if end else None
    return store.customer_history(_history(spark, data_dir), customer, lo, hi)


def transactions_by_status(spark: SparkSession, data_dir: str, status: str = S.APPROVED) -> DataFrame:
    """Stored rows of one status."""
    return store.by_status(_history(spark, data_dir), status)


def json_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored rows as JSON records keyed by column name, NULLs kept."""
    return store.json_records(_history(spark, data_dir))


def layout_customer_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rewrite the history organised by customer then time; return it read back."""
    out = run_folder(spark, "by-customer-time")
    store.write_customer_time_layout(_history(spark, data_dir), out)
    return store.read_layout(spark, out)


def layout_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rewrite the history partitioned by status; return it read back."""
    out = run_folder(spark, "by-status")
    store.write_status_layout(_history(spark, data_dir), out)
    return store.read_layout(spark, out)


def audit_stored_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every break of the table's own rules in the stored history."""
    return quality.audit(_history(spark, data_dir))


def create_transactions_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create the stored table (at a new location) unless it exists, fill it, create again; describe it."""
    location = run_folder(spark, "transactions-table")
    name = "transacciones_" + location.rsplit("-", 1)[-1]
    store.create_transactions_table(spark, name, location)
    store.StoredTable(spark, name=name).append(_history(spark, data_dir))
    return store.create_transactions_table(spark, name, location)


# ---- new batch --------------------------------------------------------------


def stored_form(spark: SparkSession, data_dir: str) -> DataFrame:
    """The waiting batch converted to the stored table's types."""
    return load.stored_form(_batch(spark, data_dir))


def new_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Batch rows whose id is not yet stored."""
    return quality.new_rows(_batch(spark, data_dir), _history(spark, data_dir))


def key_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Batch rows whose id is already stored, and whether the stored row is identical."""
    return quality.key_conflicts(load.stored_form(_batch(spark, data_dir)), _history(spark, data_dir))


def _new_stored_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    history = _history(spark, data_dir)
    return load.stored_form(quality.new_rows(_batch(spark, data_dir), history))


def new_batch_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alerts of the batch's new rows, judged against full stored history."""
    return reports.batch_alerts(_history(spark, data_dir), _new_stored_rows(spark, data_dir))


def late_row_alert_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alerts added or removed when the batch's new rows join the stored history."""
    return reports.late_arrival_changes(_history(spark, data_dir), _new_stored_rows(spark, data_dir))


def load_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Strictly load the batch into a copy of the stored table; return the table after the job.

    The violating rows of a refused batch are written to a folder of the run.
    """
    table = _seeded_table(spark, data_dir, "stored-strict")
    result = load.load(_batch(spark, data_dir), table, on_conflict="error")
    if result.all_violations is not None:
        result.all_violations.write.parquet(run_folder(spark, "load-violations"))
    return table.read()


def retry_load_skip_existing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the batch skipping already-stored ids (run twice); return the table after the job.

    How many rows each run skipped and added is written to a folder of the run.
    """
    table = _seeded_table(spark, data_dir, "stored-retry")
    runs = [load.load(_batch(spark, data_dir), table, on_conflict="skip") for _ in range(2)]
    figures = {f"load {i}": {"rows_skipped": r.rows_skipped, "rows_appended": r.rows_appended} for i, r in enumerate(runs, 1)}
    _write_figures(spark, "retry-figures", figures)
    return table.read()


def add_batch_to_customer_layout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the batch to a copy of the stored table kept by customer and time; return the table after the job.

    Rows added and skipped, and files rewritten and kept, are written to a folder of the run.
    """
    table = CustomerLayout(spark, run_folder(spark, "customer-layout"))
    table.start(_history(spark, data_dir))
    result = load.load(_batch(spark, data_dir), table, on_conflict="skip")
    rows = {"rows_appended": result.rows_appended, "rows_skipped": result.rows_skipped, "violations": result.violation_count}
    _write_figures(spark, "customer-layout-figures", {"add": {**rows, **table.last_change}})
    return table.read()


def daily_fraud_run(spark: SparkSession, data_dir: str, day=None) -> DataFrame:
    """Clean the latest day's files, load them into a copy of the stored table, report alerts; write each step's figures."""
    table = _seeded_table(spark, data_dir, "stored-daily")
    card_feed, feed_files = read_feed(spark, data_dir)
    result = daily.run_day(card_feed, feed_files, table, run_folder(spark, "daily-clean"), day=day)
    _write_figures(spark, "daily-figures", result.steps)
    return result.alerts


def _seeded_ledger(spark: SparkSession, data_dir: str, name: str, schemas: dict) -> Ledger:
    """A fresh table published load by load, whose first load is the delivered history."""
    ledger = Ledger(spark, run_folder(spark, name), schemas)
    empty = {table: spark.createDataFrame([], schema) for table, schema in schemas.items()}
    ledger.publish(0, {**empty, "transactions": store.conform(_history(spark, data_dir))})
    return ledger


def load_feed_with_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load every storable feed row into a copy of the stored table and set the others aside; return each row's outcome."""
    table = _seeded_ledger(spark, data_dir, "stored-quarantine", quarantine.SCHEMAS)
    return quarantine.load_with_quarantine(*read_feed(spark, data_dir), table, run_folder(spark, "quarantine"))


def settle_pending_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Settle pending rows of a copy of the stored table from the feed; return the table, and write how many were settled."""
    table = _seeded_ledger(spark, data_dir, "stored-settled", {settle.TRANSACTIONS: S.STORED_SCHEMA})
    _write_figures(spark, "settle-figures", {"settle": settle.settle(*read_feed(spark, data_dir), table, run_folder(spark, "settle"))})
    return table.read(settle.TRANSACTIONS)


# ---- operations reports ------------------------------------------------------


def rejected_file_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per rejected feed file: sender, arrival, rows, unparsable values and the first one."""
    return reports.rejected_file_report(*read_feed(spark, data_dir))


def daily_alert_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spend alerts over the stored history counted per UTC day."""
    return reports.daily_alert_counts(anomalies.spend_alerts(_history(spark, data_dir)), session_zone(spark))


def alerts_by_sender(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spend alerts the feed's new rows would raise, per acquirer and feed day."""
    return reports.alerts_by_sender(
        _cleaned(spark, data_dir), read_table(spark, data_dir, "feed_files"), _history(spark, data_dir)
    )


def backtest_alert_thresholds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spend alerts that other jump factors and amount limits would have raised over the stored history."""
    return backtest.alert_thresholds(_history(spark, data_dir))


def customer_alert_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every spend alert published while the feed's files were loaded in turn, with when it came and went."""
    card_feed, feed_files = read_feed(spark, data_dir)
    stored = alert_history.stored_with_files(card_feed, feed_files, _history(spark, data_dir), run_folder(spark, "stored-by-file"))
    return alert_history.with_times(alert_history.alert_history(stored), feed_files)


# ---- single steps of the spend-jump report and of the load -------------------


def table_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole stored table in its stored column order and types."""
    return store.conform(_history(spark, data_dir))


def filter_approved(spark: SparkSession, data_dir: str) -> DataFrame:
    """The report's first step: approved stored rows only, with the columns it carries."""
    return _history(spark, data_dir).where(F.col(S.STATUS) == S.APPROVED).select(
        S.KEY, S.CUSTOMER, S.TIME, S.AMOUNT, S.MERCHANT, S.FLAG
    )


def filter_has_previous(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approved rows whose customer's previous approved amount is present."""
    return anomalies.previous_approved_amount(_history(spark, data_dir)).where(F.col("monto_anterior").isNotNull())


def spend_ratios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each approved row's amount over its previous approved amount, rounded to cents; NULL on a zero or missing previous."""
    rows = anomalies.previous_approved_amount(_history(spark, data_dir))
    return rows.withColumn("ratio_vs_anterior", anomalies.rules.rounded_ratio(S.AMOUNT, "monto_anterior"))


def filter_spend_jump(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approved rows at least five times their previous approved amount, before labelling and sorting."""
    alerts = anomalies.spend_alerts(_history(spark, data_dir))
    return alerts.select(S.KEY, S.CUSTOMER, S.TIME, "monto_actual", "monto_anterior", "ratio_vs_anterior", S.FLAG)


def default_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    """The waiting batch loaded without its flag column: the stored form gives every row a false flag."""
    return load.stored_form(_batch(spark, data_dir).drop(S.FLAG))


# ---- CSV deliveries ------------------------------------------------------------


def check_csv_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which announced CSV files are new, missing, damaged, or came before under another name."""
    return csv_lines.check_deliveries(read_table(spark, data_dir, "csv_files"), read_table(spark, data_dir, "csv_lines"))


def read_csv_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed rows of the CSV files; the reasons of rejected files are written to a folder of the run."""
    lines, report = read_table(spark, data_dir, "csv_lines"), run_folder(spark, "csv-files")
    csv_lines.file_problems(lines).write.parquet(report)
    return csv_lines.typed_rows(lines, spark.read.parquet(report)).withColumnRenamed(S.FEED_FILE, "file_name")


def clean_csv_folder(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean all CSV files into one Parquet folder, with the report of files beside it, and return the rows written."""
    out = run_folder(spark, "clean-csv")
    counts = csv_folder.clean_csv_folder(
        read_table(spark, data_dir, "csv_files"), read_table(spark, data_dir, "csv_lines"), f"{out}/rows", f"{out}/files"
    )
    _write_figures(spark, "clean-csv-figures", {"clean": counts})
    return spark.read.parquet(f"{out}/rows").withColumnRenamed(S.FEED_FILE, "file_name")


# ---- dashboards ----------------------------------------------------------------


def build_star_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the stored transactions as facts with customer, date and merchant dimensions; return the facts."""
    return dashboard.build_star_schema(_history(spark, data_dir), run_folder(spark, "star"))


def monthly_fraud_dashboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly figures by merchant type, with totals by month and over all."""
    return dashboard.monthly_figures(_history(spark, data_dir))


# ---- models --------------------------------------------------------------------


def fraud_model_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each approved transaction with its customer's spending up to that moment, and whether it raised an alert."""
    return features.fraud_features(_history(spark, data_dir))


def learn_spend_limits(spark: SparkSession, data_dir: str, until: str = LEARN_UNTIL) -> DataFrame:
    """Write the limits learned from transactions before ``until`` to a folder of the run, and judge the later ones by them."""
    history, split, path = _history(spark, data_dir), _utc(spark, until), run_folder(spark, "spend-limits")
    spend_limits.learn_limits(history.where(F.col(S.TIME) < split)).write.parquet(path)
    return spend_limits.score(history.where(F.col(S.TIME) >= split), spark.read.parquet(path))
