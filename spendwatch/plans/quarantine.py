"""Load every feed row that can be stored, and set the others aside with their reasons.

Where the strict load refuses whole files and batches, here each row is judged
alone, so one bad line does not hold up a file's other transactions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendwatch import schema as S
from spendwatch.functions import parsing
from spendwatch.operators import cleaning, quality
from spendwatch.operators.joins import join_per_file
from spendwatch.plans.load import stored_form
from spendwatch.sources import feed
from spendwatch.sources.ledger import Ledger

FIELDS = [*S.REQUIRED_COLUMNS, S.CHANNEL]
DELIVERED = "delivered"
QUARANTINE_SCHEMA = ", ".join([f"{S.FEED_FILE} string, {S.LINE_NO} bigint", *(f"{c} string" for c in FIELDS), "reasons array<string>"])
# The stored table and the rows set aside; each load adds to both at once.
SCHEMAS = {"transactions": S.STORED_SCHEMA, "quarantine": QUARANTINE_SCHEMA}


def with_reasons(card_feed: DataFrame, feed_files: DataFrame) -> DataFrame:
    """Every feed row, cleaned, with ``reasons`` not to store it and its fields as delivered."""
    arrivals = feed_files.select(F.col("file_name").alias(S.FEED_FILE), F.col("arrived_at").alias(feed.ARRIVED))
    rows = join_per_file(card_feed, arrivals, feed_files, "left")
    # Any time will do in place of an unparsable one: the row is set aside, and the time is not missing.
    time = F.when(parsing.bad_event_time(S.TIME), F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")).otherwise(parsing.event_time(S.TIME))
    typed = rows.select(
        S.FEED_FILE, S.LINE_NO, feed.ARRIVED, S.KEY, S.CUSTOMER, time.alias(S.TIME), parsing.amount(S.AMOUNT).alias(S.AMOUNT),
        S.MERCHANT, S.STATUS, F.struct(*FIELDS).alias(DELIVERED), feed.raw_problems(rows).alias("_unparsable"),
    )
    clean = cleaning.flag_unusual_amount(cleaning.fill_rejected_amount(typed)).drop("filled")
    unparsable = F.when(F.col("_unparsable"), F.array(F.lit("unparsable"))).otherwise(F.array().cast("array<string>"))
    return clean.withColumn("reasons", F.concat(unparsable, quality.row_rules(clean))).drop("_unparsable")


def with_outcome(rows: DataFrame, stored: DataFrame) -> DataFrame:
    """Add ``outcome``: 'quarantined', 'already_stored', 'stored' (the first good row of its id) or 'repeat'."""
    place = F.struct(*feed.FEED_ORDER)
    good = rows.where(F.size("reasons") == 0)
    known = quality.stored_keys_of(good, stored).withColumn("_known", F.lit(True))
    ids = good.groupBy(S.KEY).agg(F.min(place).alias("_first")).join(known, S.KEY, "left")
    outcome = (
        F.when(F.size("reasons") > 0, "quarantined").when(F.col("_known"), "already_stored")
        .when(place == F.col("_first"), "stored").otherwise("repeat")
    )
    return rows.join(ids, S.KEY, "left").withColumn("outcome", outcome).drop("_first", "_known")


def load_with_quarantine(card_feed: DataFrame, feed_files: DataFrame, table: Ledger, folder: str) -> DataFrame:
    """Load the feed into ``table`` and return every row's outcome: ``feed_file, line_no, id_transaccion, outcome, reasons``.

    ``table`` has the tables of :data:`SCHEMAS`. New transactions and rows set
    aside are published together, or neither is. A second run on the same files
    stores no transaction again. Judged rows are written below ``folder``.
    """
    rows = with_reasons(card_feed, feed_files)
    with_outcome(rows, table.read("transactions")).write.parquet(f"{folder}/judged")
    judged = table.spark.read.parquet(f"{folder}/judged")
    bad = judged.where("outcome = 'quarantined'").select(S.FEED_FILE, S.LINE_NO, f"{DELIVERED}.*", "reasons")
    number = table.last()
    table.publish(0 if number is None else number + 1, {"transactions": stored_form(judged.where("outcome = 'stored'")), "quarantine": bad})
    return judged.select(S.FEED_FILE, S.LINE_NO, S.KEY, "outcome", "reasons")
