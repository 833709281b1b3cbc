"""Tables that grow together, one numbered load at a time.

A load writes its part of every table to new folders and is then published by
one record, a single small file. Readers see published loads only, so a load is
there with all its tables or not at all, and what a stopped job left half
written is never read. Nothing is changed or removed in place.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

RECORD = "number bigint, part string, whole boolean"


class Ledger:
    """Tables below ``folder``, given by name and schema."""

    def __init__(self, spark: SparkSession, folder: str, schemas: dict):
        self.spark, self.folder, self.schemas = spark, folder.rstrip("/"), schemas
        spark.createDataFrame([], RECORD).write.mode("ignore").parquet(f"{self.folder}/loads")

    def _loads(self) -> list:
        """Records of the loads to read, in order: the last one that holds whole tables, and those after it."""
        log = self.spark.read.schema(RECORD).parquet(f"{self.folder}/loads")
        start = log.where("whole").agg(F.max("number")).first()[0]
        later = log if start is None else log.where((F.col("number") > start) | (F.col("whole") & (F.col("number") == start)))
        return later.orderBy("number").collect()

    def last(self) -> int | None:
        """Number of the last published load."""
        loads = self._loads()
        return loads[-1].number if loads else None

    def read(self, table: str) -> DataFrame:
        """All published rows of ``table``."""
        paths = [f"{self.folder}/{r.part}/{table}" for r in self._loads()]
        if not paths:
            return self.spark.createDataFrame([], self.schemas[table])
        return self.spark.read.schema(self.schemas[table]).parquet(*paths)

    def publish(self, number: int, tables: dict[str, DataFrame], whole: bool = False) -> None:
        """Write the rows that load ``number`` adds to every table, then show them all at once.

        With ``whole`` they replace everything up to that load.
        """
        part = f"part-{uuid.uuid4().hex}"
        for name in self.schemas:
            tables[name].write.parquet(f"{self.folder}/{part}/{name}")
        record = self.spark.createDataFrame([(number, part, whole)], RECORD)
        record.coalesce(1).write.mode("append").parquet(f"{self.folder}/loads")

    def compact(self) -> None:
        """Write all published rows as one load, so that readers open few folders; run it while no load is under way."""
        last = self.last()
        if last is not None:
            self.publish(last, {name: self.read(name) for name in self.schemas}, whole=True)
