"""Delivered feed files: header checks, typed scan and file rejection.

A feed arrives as files. Each file has a header that names its columns (in
any order, possibly with the optional ``canal``), and one data line per
transaction. The feed is held in two tables:

* ``card_feed``: one row per data line, every field as text, with the file
  name (``feed_file``) and the line number (``line_no``, header = line 1);
* ``feed_files``: one row per file with its header, business day
  (``feed_date``), arrival time (``arrived_at``) and ``sender``.

:func:`read_feed_csv` builds both tables from CSV files on storage, so the
same cleaning code runs on files as they land and on an archived feed.

A file holding any unparsable time or amount is rejected whole. Feed order,
which decides the "first" copy of a transaction, is files by arrival time then
name, and lines by number within a file.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from spendwatch import schema as S
from spendwatch.functions import parsing
from spendwatch.operators.joins import join_per_file
from spendwatch.session import checkpoint_root

ARRIVED = "_arrived_at"
FEED_DATE = "_feed_date"
SENDER = "_sender"
HAS_CHANNEL = "_has_channel"
REJECTED = "_rejected"
# Feed order of a row: (arrival time, file name, line number).
FEED_ORDER = [ARRIVED, S.FEED_FILE, S.LINE_NO]


class BadFilesError(ValueError):
    """Feed files cannot be read as they are; ``files`` (a DataFrame) lists all of them."""

    def __init__(self, reason: str, files: DataFrame, shown: int = 20):
        first = files.orderBy("file_name").limit(shown + 1).collect()
        named = "; ".join(f"{name}: {detail}" for name, detail in first[:shown])
        super().__init__(f"{reason}: {named}" + ("; and others" if len(first) > shown else ""))
        self.files = files


class MissingColumnsError(BadFilesError):
    """A feed file's header lacks required columns."""


def missing_required_columns(feed_files: DataFrame) -> DataFrame:
    """Files whose header lacks a required column: ``file_name, missing``.

    ``missing`` lists the absent names in declared order. Names match exactly,
    so case and surrounding spaces count; extra names and any order are fine.
    """
    names = parsing.header_columns("header")
    required = F.array(*[F.lit(c) for c in S.REQUIRED_COLUMNS])
    missing = F.filter(required, lambda c: ~F.array_contains(names, c))
    return feed_files.select("file_name", missing.alias("missing")).where(F.size("missing") > 0)


def require_columns(feed_files: DataFrame) -> None:
    """Raise :class:`MissingColumnsError` if a file lacks required columns."""
    bad = missing_required_columns(feed_files)
    if bad.limit(1).count():
        raise MissingColumnsError("Feed files lack required columns", bad)


def raw_problems(card_feed: DataFrame) -> Column:
    """True on a feed row holding an unparsable time or amount."""
    return parsing.bad_event_time(S.TIME) | parsing.bad_amount(S.AMOUNT)


def file_status(card_feed: DataFrame) -> DataFrame:
    """Per file: rows read and whether it holds an unparsable value.

    A plain grouped aggregate, so each task pre-aggregates its rows before the
    shuffle and a very large file never lands whole in one task.
    """
    return card_feed.groupBy(F.col(S.FEED_FILE)).agg(
        F.count(F.lit(1)).alias("rows_read"),
        F.max(raw_problems(card_feed)).alias("rejected"),
    )


def file_info(card_feed: DataFrame, feed_files: DataFrame) -> DataFrame:
    """One row per delivered file with its metadata, row count and rejection."""
    status = file_status(card_feed)
    files = feed_files.select(
        F.col("file_name").alias(S.FEED_FILE),
        F.col("arrived_at").alias(ARRIVED),
        F.col("feed_date").alias(FEED_DATE),
        F.col("sender").alias(SENDER),
        F.array_contains(parsing.header_columns("header"), S.CHANNEL).alias(HAS_CHANNEL),
    )
    return files.join(status, S.FEED_FILE, "left").select(
        *files.columns,
        F.coalesce(F.col("rejected"), F.lit(False)).alias(REJECTED),
        F.coalesce(F.col("rows_read"), F.lit(0)).alias("rows_read"),
    )


def typed_rows(
    card_feed: DataFrame, feed_files: DataFrame, check_headers: bool = True, info: DataFrame | None = None
) -> DataFrame:
    """Every feed row, typed, with its file's metadata and rejection flag.

    Columns: the scan columns plus ``_arrived_at, _feed_date, _sender,
    _rejected``. Unparsable values are NULL here; the file's ``_rejected``
    flag tells whether it holds any. ``info`` may hold the result of
    :func:`file_info` where it is already there.
    """
    if check_headers:
        require_columns(feed_files)
    return typed_rows_with(card_feed, file_info(card_feed, feed_files) if info is None else info, feed_files)


def typed_rows_with(card_feed: DataFrame, info: DataFrame, feed_files: DataFrame) -> DataFrame:
    """:func:`typed_rows` given an already computed :func:`file_info`."""
    rows = join_per_file(card_feed, info.drop("rows_read"), feed_files)
    return rows.select(
        F.col(S.KEY),
        F.col(S.CUSTOMER),
        parsing.event_time(S.TIME).alias(S.TIME),
        parsing.amount(S.AMOUNT).alias(S.AMOUNT),
        F.col(S.MERCHANT),
        F.col(S.STATUS),
        F.when(F.col(HAS_CHANNEL), F.col(S.CHANNEL)).alias(S.CHANNEL),
        F.col(S.FEED_FILE),
        F.col(S.LINE_NO),
        F.col(ARRIVED),
        F.col(FEED_DATE),
        F.col(SENDER),
        F.col(REJECTED),
    )


def accepted_rows(
    card_feed: DataFrame, feed_files: DataFrame, check_headers: bool = True, info: DataFrame | None = None
) -> DataFrame:
    """Typed rows of files holding no unparsable value, with feed-order columns (``info``: see :func:`typed_rows`)."""
    return typed_rows(card_feed, feed_files, check_headers, info).where(~F.col(REJECTED))


def accepted_rows_with(card_feed: DataFrame, info: DataFrame, feed_files: DataFrame) -> DataFrame:
    """:func:`accepted_rows` given an already computed :func:`file_info`."""
    return typed_rows_with(card_feed, info, feed_files).where(~F.col(REJECTED))


def scan(card_feed: DataFrame, feed_files: DataFrame, check_headers: bool = True) -> DataFrame:
    """The typed feed: one row per data line of every accepted file.

    Fields are bound by header name; repeated rows are all kept. Raises
    :class:`MissingColumnsError` when a header lacks a required column.
    """
    return accepted_rows(card_feed, feed_files, check_headers).select(*S.SCAN_COLUMNS)


def rejected_files(card_feed: DataFrame, feed_files: DataFrame, info: DataFrame | None = None) -> DataFrame:
    """Files rejected for holding an unparsable value: ``file_name, sender, rows_read`` (``info``: see :func:`typed_rows`)."""
    return (
        (file_info(card_feed, feed_files) if info is None else info)
        .where(F.col(REJECTED))
        .select(F.col(S.FEED_FILE).alias("file_name"), F.col(SENDER).alias("sender"), "rows_read")
    )


def parse_errors(card_feed: DataFrame, feed_files: DataFrame) -> DataFrame:
    """Every unparsable time or amount: ``feed_file, line_no, field, value, sender``.

    A row bad in both fields gives two rows; the value is the exact text.
    """
    problems = F.filter(
        F.array(
            F.when(parsing.bad_event_time(S.TIME), F.struct(F.lit(S.TIME).alias("field"), F.col(S.TIME).alias("value"))),
            F.when(parsing.bad_amount(S.AMOUNT), F.struct(F.lit(S.AMOUNT).alias("field"), F.col(S.AMOUNT).alias("value"))),
        ),
        lambda p: p.isNotNull(),
    )
    bad = (
        card_feed.where(raw_problems(card_feed))
        .select(S.FEED_FILE, S.LINE_NO, F.explode(problems).alias("p"))
        .select(S.FEED_FILE, S.LINE_NO, "p.field", "p.value")
    )
    senders = feed_files.select(F.col("file_name").alias(S.FEED_FILE), "sender")
    return bad.join(senders, S.FEED_FILE, "left")


@dataclass
class FeedTables:
    """A feed as its two tables."""

    card_feed: DataFrame
    feed_files: DataFrame


# A comma outside double quotes: followed by an even number of quotes.
UNQUOTED_COMMA = r',(?=(?:[^"]*"[^"]*")*[^"]*$)'


class RaggedLinesError(BadFilesError):
    """Feed lines hold more or fewer fields than their file's header."""


def _field_counts(spark: SparkSession, paths: list[str]) -> tuple[DataFrame, DataFrame]:
    """Fields of each line, and of each file's header (``expected``).

    Fields are counted on the raw text, outside quotes. The header of a file
    is its first line, found with a pre-aggregated ``min`` per file.
    """
    text = spark.read.text(paths).select(
        F.col("_metadata.file_name").alias("file_name"),
        F.struct(F.col("_metadata.file_block_start"), F.monotonically_increasing_id()).alias("_pos"),
        F.when(F.length("value") > 0, F.size(F.split("value", UNQUOTED_COMMA, -1))).alias("fields"),
    )
    header = text.groupBy("file_name").agg(F.min(F.struct("_pos", "fields")).alias("_h"))
    return text, header.select("file_name", F.col("_h.fields").alias("expected"))


def ragged_lines(spark: SparkSession, paths: list[str]) -> DataFrame:
    """Lines whose field count differs from their file's header: ``file_name, fields, expected``."""
    text, expected = _field_counts(spark, paths)
    return (
        text.where(F.col("fields").isNotNull())
        .join(expected, "file_name")
        .where(F.col("fields") != F.col("expected"))
        .select("file_name", "fields", "expected")
    )


def read_feed_csv(
    spark: SparkSession,
    paths: list[str] | str,
    senders: DataFrame | None = None,
    check_fields: bool = True,
    time_format: str | None = None,
) -> FeedTables:
    """Read headered CSV feed files into the ``card_feed`` / ``feed_files`` form.

    Fields are bound by the names in each file's own header, so files may
    order columns differently and add ``canal``. Every field is kept as text
    (an empty field is NULL); line numbers count the header as line 1.
    ``arrived_at`` is the file's modification time and ``feed_date`` the date
    in its ``txn_YYYYMMDD_*`` name; ``senders`` (``file_name, sender``) may
    supply the sender. An absent path raises, as Spark does for a missing
    input. With ``check_fields`` a line with more or fewer fields than its
    file's header raises :class:`RaggedLinesError`. With ``time_format``, such as
    ``dd/MM/yyyy HH:mm``, times written that way are accepted too. The lines are
    read once and kept below ``spark.checkpoint.dir``.
    """
    paths = [paths] if isinstance(paths, str) else list(paths)
    if check_fields:
        bad = ragged_lines(spark, paths).groupBy("file_name").agg(F.concat(F.count("fields"), F.lit(" lines")).alias("lines"))
        if bad.limit(1).count():
            raise RaggedLinesError("Feed lines with a field count other than their header's", bad)
    # As many fields as the widest header; those beyond a file's own header are ignored.
    width = _field_counts(spark, paths)[1].agg(F.max("expected")).first()[0] or 1
    cols = [f"c{i}" for i in range(width)]
    raw = (
        spark.read.schema(", ".join(f"{c} string" for c in cols))
        .option("header", "false")
        .csv(paths)
        .select(
            *cols,
            F.col("_metadata.file_name").alias("file_name"),
            F.col("_metadata.file_modification_time").alias("arrived_at"),
            F.col("_metadata.file_block_start").alias("_split"),
            F.monotonically_increasing_id().alias("_pos"),
        )
    )
    # A large file is read in splits by many tasks. Within a split, lines have consecutive
    # numbers; those of the splits before it come first. Only one row per split is shuffled.
    # The lines are kept, since a second read may split the files differently.
    checkpoint_root(spark)
    raw = raw.checkpoint()
    splits = raw.groupBy("file_name", "_split").agg(F.min("_pos").alias("_first"), F.count(F.lit(1)).alias("_n"))
    earlier = Window.partitionBy("file_name").orderBy("_split").rowsBetween(Window.unboundedPreceding, -1)
    splits = splits.withColumn("_before", F.coalesce(F.sum("_n").over(earlier), F.lit(0))).drop("_n")
    lines = raw.join(splits, ["file_name", "_split"]).withColumn("line_no", F.col("_before") + F.col("_pos") - F.col("_first") + 1)
    fields = F.array(*[F.col(c) for c in cols])
    headers = lines.where(F.col("line_no") == 1).select(
        "file_name",
        "arrived_at",
        # A blank name keeps its place, so that the names after it keep theirs.
        F.regexp_replace(F.array_join(fields, ",", ""), ",+$", "").alias("header"),
    )
    names = parsing.header_columns("header")
    data = lines.where(F.col("line_no") > 1).join(headers.select("file_name", "header"), "file_name")
    position = {name: F.array_position(names, name).cast("int") for name in S.REQUIRED_COLUMNS + [S.CHANNEL]}
    card_feed = data.select(
        *[F.when(pos > 0, F.element_at(fields, pos)).alias(name) for name, pos in position.items()],
        F.col("file_name").alias(S.FEED_FILE),
        F.col("line_no").cast("bigint").alias(S.LINE_NO),
    )
    if time_format:
        card_feed = card_feed.withColumn(S.TIME, parsing.standard_time(S.TIME, time_format))
    feed_files = headers.select(
        "file_name",
        F.to_date(F.regexp_extract("file_name", r"txn_(\d{8})", 1), "yyyyMMdd").alias("feed_date"),
        "arrived_at",
        "header",
    )
    if senders is not None:
        feed_files = feed_files.join(senders, "file_name", "left")
    else:
        feed_files = feed_files.withColumn("sender", F.lit(None).cast("string"))
    return FeedTables(card_feed=card_feed, feed_files=feed_files)
