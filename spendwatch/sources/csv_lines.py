"""CSV files held as a table of their lines: delivery checks and typed rows.

``csv_lines`` has one row per line (``file_name``, ``line_no``, ``line``) and
``csv_files`` one per announced file (``arrived_at``, ``sender``, ``n_bytes``,
``md5``). Lines keep their numbers, so no file has to be read in one task to
find out where a record stands. No quoted field spans lines.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spendwatch import schema as S
from spendwatch.functions import parsing
from spendwatch.operators.joins import join_per_file
from spendwatch.sources.feed import ARRIVED

# A comma, then a field: a quoted part, if any, and what follows up to the next comma.
FIELD = r',(?:"[^"]*+(?:""[^"]*+)*+")?+[^,]*+'
BYTE_ORDER_MARK = "\ufeff"


def file_digests(csv_lines: DataFrame) -> DataFrame:
    """``file_name``, ``bytes_landed``, ``md5`` and ``sha256`` of each file, a line feed after every line.

    A checksum needs its file's bytes in order, so a file is one task's work;
    its lines stream through and are never held together.
    """

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def row() -> pa.RecordBatch:
            values = [[name], [size], [md5.hexdigest()], [sha256.hexdigest()]]
            return pa.RecordBatch.from_arrays([pa.array(v) for v in values], names=["file_name", "bytes_landed", "md5", "sha256"])

        name = None
        for batch in batches:
            names = np.array(batch.column(0).to_pylist(), object)
            bounds = [0, *(np.flatnonzero(names[1:] != names[:-1]) + 1), len(names)] if len(names) else []
            for start, end in zip(bounds, bounds[1:]):
                if names[start] != name:
                    if name is not None:
                        yield row()
                    name, size, md5, sha256 = names[start], 0, hashlib.md5(usedforsecurity=False), hashlib.sha256()
                data = "\n".join([*batch.column(1).slice(start, end - start).to_pylist(), ""]).encode()
                size += len(data)
                md5.update(data)
                sha256.update(data)
        if name is not None:
            yield row()

    ordered = csv_lines.repartition("file_name").sortWithinPartitions("file_name", "line_no")
    return ordered.select("file_name", "line").mapInArrow(digest, "file_name string, bytes_landed long, md5 string, sha256 string")


def deliveries(csv_files: DataFrame, csv_lines: DataFrame, earlier: DataFrame | None = None) -> DataFrame:
    """:func:`check_deliveries`, with the digest of every whole file as ``content``.

    ``earlier`` may hold such rows of files that came before these.
    """
    landed = file_digests(csv_lines).withColumnRenamed("md5", "_md5")
    whole = (F.col("bytes_landed") == F.col("n_bytes")) & (F.col("_md5") == F.lower("md5"))
    # Without a content of its own a file is compared with none.
    files = csv_files.join(landed, "file_name", "left").withColumn("content", F.when(whole, F.col("sha256")))
    known = files.select("content", "arrived_at", "file_name")
    if earlier is not None:
        known = known.unionByName(earlier.select(*known.columns))
    first = (
        known.where("content IS NOT NULL").groupBy("content")
        .agg(F.min(F.struct("arrived_at", "file_name")).alias("_first")).select("content", F.col("_first.file_name").alias("_first"))
    )
    repeated = F.col("_first") != F.col("file_name")
    return files.join(first, "content", "left").select(
        "file_name",
        "sender",
        "arrived_at",
        F.when(F.col("bytes_landed").isNull(), "missing").when(F.col("content").isNull(), "damaged").when(repeated, "repeat").otherwise("new").alias("status"),
        F.when(repeated, F.col("_first")).alias("repeat_of"),
        F.coalesce("bytes_landed", F.lit(0)).alias("bytes_landed"),
        "content",
    )


def check_deliveries(csv_files: DataFrame, csv_lines: DataFrame) -> DataFrame:
    """Whether each announced file is ``new``, ``missing``, ``damaged`` or a ``repeat`` of an earlier one.

    Output: ``file_name, sender, arrived_at, status, repeat_of, bytes_landed``.
    Only complete files can be repeated: what comes after a damaged try is new.
    """
    return deliveries(csv_files, csv_lines).drop("content")


def fields(line: Column) -> Column:
    """The fields of a CSV line, without their quotes."""
    found = F.regexp_extract_all(F.concat(F.lit(","), line), F.lit(FIELD), F.lit(0))
    quoted = lambda f: f.rlike(r'(?s)^,".*"\z') & (F.length(f) > 2)
    inner = lambda f: F.replace(F.substring(f, F.lit(3), F.length(f) - 3), F.lit('""'), F.lit('"'))
    return F.transform(found, lambda f: F.when(quoted(f), inner(f)).otherwise(F.substring(f, 2, 2**31 - 1)))


def _records(csv_lines: DataFrame) -> DataFrame:
    """``feed_file``, ``line_no`` and ``record`` of every line that isn't blank."""
    marked = (F.col("line_no") == 1) & F.col("line").startswith(BYTE_ORDER_MARK)
    text = F.regexp_replace(F.when(marked, F.substring("line", 2, 2**31 - 1)).otherwise(F.col("line")), r"\r\z", "")
    return csv_lines.select(F.col("file_name").alias(S.FEED_FILE), S.LINE_NO, text.alias("record")).where(F.col("record").rlike(r"[^\s\p{Z}]"))


def _headers(records: DataFrame) -> DataFrame:
    """``feed_file``, the header's line and its names."""
    first = records.groupBy(S.FEED_FILE).agg(F.min(F.struct(S.LINE_NO, "record")).alias("_first"))
    return first.select(S.FEED_FILE, F.col(f"_first.{S.LINE_NO}").alias("_header_line"), fields(F.col("_first.record")).alias("_names"))


def _bound(csv_lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """All data lines with their fields under the header's names, as text; and the headers."""
    records = _records(csv_lines)
    headers = _headers(records)
    split = join_per_file(records, headers, headers).where(F.col(S.LINE_NO) > F.col("_header_line")).withColumn("_fields", fields(F.col("record")))

    def named(name: str) -> Column:
        place = F.array_position("_names", F.lit(name)).cast("int")
        return F.when(place > 0, F.nullif(F.get("_fields", place - 1), F.lit(""))).alias(name)

    columns = [named(c) for c in [*S.REQUIRED_COLUMNS, S.CHANNEL]]
    return split.select(S.FEED_FILE, S.LINE_NO, (F.size("_fields") > F.size("_names")).alias("_too_long"), *columns), headers


def _file_problems(rows: DataFrame, headers: DataFrame) -> DataFrame:
    """``feed_file``, ``rows_read`` and ``reason`` (missing: none) of every file with a header."""
    place = F.concat(F.lit("line "), F.col(S.LINE_NO).cast("string"), F.lit(": "))
    problem = (
        F.when(F.col("_too_long"), F.concat(place, F.lit("more fields than the header")))
        .when(parsing.bad_event_time(S.TIME), F.concat(place, F.lit(f"unparsable {S.TIME}")))
        .when(parsing.bad_amount(S.AMOUNT), F.concat(place, F.lit(f"unparsable {S.AMOUNT}")))
    )
    found = rows.withColumn("_problem", problem).groupBy(S.FEED_FILE).agg(
        F.count(F.lit(1)).alias("rows_read"),
        F.min(F.when(F.col("_problem").isNotNull(), F.struct(S.LINE_NO, "_problem"))).alias("_first"),
    )
    missing = F.filter(F.array(*map(F.lit, S.REQUIRED_COLUMNS)), lambda c: ~F.array_contains("_names", c))
    reason = F.when(F.size(missing) > 0, F.concat(F.lit("missing columns: "), F.array_join(missing, ", "))).otherwise(F.col("_first._problem"))
    return headers.join(found, S.FEED_FILE, "left").select(S.FEED_FILE, F.coalesce("rows_read", F.lit(0)).alias("rows_read"), reason.alias("reason"))


def file_problems(csv_lines: DataFrame) -> DataFrame:
    """Per file with a header: ``feed_file``, ``rows_read`` and the ``reason`` it is rejected for, if any.

    A file is rejected whole if its header lacks a required column, a line has
    more fields than the header, or a time or amount is unparsable.
    """
    return _file_problems(*_bound(csv_lines))


def header_widths(csv_lines: DataFrame) -> DataFrame:
    """``feed_file`` and ``width``, the number of columns, named or blank, in each file's header."""
    return _headers(_records(csv_lines)).select(S.FEED_FILE, F.size("_names").alias("width"))


def typed_rows(csv_lines: DataFrame, problems: DataFrame | None = None) -> DataFrame:
    """Typed rows (``schema.SCAN_COLUMNS``) of every file that isn't rejected.

    Fields take the names of their file's own header by position; empty and
    absent ones are missing. ``problems`` may hold the result of
    :func:`file_problems` where it is already there.
    """
    rows, headers = _bound(csv_lines)
    problems = _file_problems(rows, headers) if problems is None else problems
    accepted = join_per_file(rows, problems.where("reason IS NULL").select(S.FEED_FILE), headers)
    return accepted.withColumns({S.TIME: parsing.event_time(S.TIME), S.AMOUNT: parsing.amount(S.AMOUNT)}).select(*S.SCAN_COLUMNS)


def in_file_order(rows: DataFrame, csv_files: DataFrame) -> DataFrame:
    """Add the arrival time that the feed order of rows starts with."""
    arrived = csv_files.select(F.col("file_name").alias(S.FEED_FILE), F.col("arrived_at").alias(ARRIVED))
    return join_per_file(rows, arrived, csv_files, "left")
