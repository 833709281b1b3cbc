"""Stored transactions in files by customer and time, to which batches are added without rewriting them all.

Every file holds one stretch of the order by customer, time and id. A new row
belongs to the file whose stretch it falls into; only such files are written
anew, together with their new rows. Neighbouring ones are written as one run, so
files neither overlap nor get ever smaller. A record, a single small file, names the files of
each version of the table: a stopped job leaves the last version as it was, and
no file is changed or removed in place. One job at a time may add rows.
"""

from __future__ import annotations

import uuid
from bisect import bisect_right

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spendwatch import schema as S
from spendwatch.sources.store import conform

VERSION = "number bigint, file_rows bigint, files array<struct<path: string, rows: bigint, who: string, at: bigint, id: string>>"
ORDER = [S.CUSTOMER, S.TIME, S.KEY]


def _place() -> list[Column]:
    """A row's place in the order; missing values come first."""
    at = F.coalesce(F.unix_micros(S.TIME), F.lit(-(2**63)))
    return [F.coalesce(F.col(S.CUSTOMER), F.lit("")).alias("who"), at.alias("at"), F.coalesce(F.col(S.KEY), F.lit("")).alias("id")]


def _path() -> Column:
    """The file that a row is read from, within the table's folder."""
    return F.regexp_extract("_metadata.file_path", r"part-[^/]+/run=\d+/[^/]+$", 0)


def _file_index(firsts: list[tuple]):
    """A function of a row's place: the last file that starts at or before it, or else the first file."""

    def find(who: pa.Array, at: pa.Array, key: pa.Array) -> pa.Array:
        places = zip(who.to_pylist(), at.to_pylist(), key.to_pylist())
        return pa.array([max(0, bisect_right(firsts, place) - 1) for place in places], pa.int32())

    return F.arrow_udf(find, "int")


class CustomerLayout:
    """The table below ``folder``; :func:`spendwatch.plans.load.load` can load into it.

    ``last_change`` tells how many files the last batch rewrote, wrote and left as they were.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.folder = spark, folder.rstrip("/")
        self.last_change = {"files_rewritten": 0, "files_written": 0, "files_kept": 0}

    def _version(self):
        log = self.spark.read.schema(VERSION).parquet(f"{self.folder}/versions")
        return log.where(F.col("number") == log.agg(F.max("number")).first()[0]).first()

    def _read(self, files: list) -> DataFrame:
        if not files:
            return self.spark.createDataFrame([], S.STORED_SCHEMA)
        return self.spark.read.schema(S.STORED_SCHEMA).parquet(*(f"{self.folder}/{f.path}" for f in files))

    def _write(self, rows: DataFrame, n_files: int) -> list:
        """Write rows, whose ``run`` is a stretch without other files, and describe the new files."""
        part = f"part-{uuid.uuid4().hex}"
        order = [F.col("run"), *_place()]
        rows.repartitionByRange(n_files, *order).sortWithinPartitions(*order).write.partitionBy("run").parquet(f"{self.folder}/{part}")
        written = self.spark.read.schema(S.STORED_SCHEMA).parquet(f"{self.folder}/{part}").select(_path().alias("path"), F.struct(*_place()).alias("place"))
        return written.groupBy("path").agg(F.count("place").alias("rows"), F.min("place").alias("first")).select("path", "rows", "first.*").collect()

    def _publish(self, number: int, file_rows: int, files: list) -> None:
        files = sorted(files, key=lambda f: (f.who, f.at, f.id))
        self.spark.createDataFrame([(number, file_rows, files)], VERSION).coalesce(1).write.mode("append").parquet(f"{self.folder}/versions")

    def start(self, stored: DataFrame, files: int | None = None) -> None:
        """Write the first version, in as many ``files`` as the session has shuffle partitions unless given."""
        files = files or int(self.spark.conf.get("spark.sql.shuffle.partitions"))
        written = self._write(conform(stored).withColumn("run", F.lit(0)), files)
        self._publish(0, max(1, -(-sum(f.rows for f in written) // files)), written)

    def read(self) -> DataFrame:
        """All rows of the last version."""
        return conform(self._read(self._version().files))

    def append(self, rows: DataFrame) -> None:
        """Add rows in stored form; without rows, the table stays as it is."""
        last = self._version()
        files = last.files
        staged = f"{self.folder}/staged-{uuid.uuid4().hex}"
        index = _file_index([(f.who, f.at, f.id) for f in files])
        conform(rows).withColumn("_file", index(*_place())).write.parquet(staged)
        new = self.spark.read.parquet(staged)
        added = {r["_file"]: r["count"] for r in new.groupBy("_file").count().collect()}
        touched = [f for i, f in enumerate(files) if i in added]
        self.last_change = {"files_rewritten": len(touched), "files_written": 0, "files_kept": len(files) - len(touched)}
        if not added:
            return
        # Files next to each other share a run: the number of untouched files before them.
        runs = [(i, files[i].path if files else "", i - n) for n, i in enumerate(sorted(added))]
        runs = self.spark.createDataFrame(runs, "_file int, _path string, run int")
        old = self._read(touched)
        if touched:
            old = old.withColumn("_path", _path()).join(runs.drop("_file"), "_path")
        else:
            old = old.withColumn("run", F.lit(0))
        both = _with_run(old).unionByName(_with_run(new.join(runs.drop("_path"), "_file")))
        total = sum(f.rows for f in touched) + sum(added.values())
        written = self._write(both, -(-total // last.file_rows))
        self.last_change["files_written"] = len(written)
        self._publish(last.number + 1, last.file_rows, [f for i, f in enumerate(files) if i not in added] + written)

    def refresh(self) -> None:
        """Every read finds the last version by itself."""


def _with_run(rows: DataFrame) -> DataFrame:
    return rows.select(*S.STORED_COLUMNS, "run")
