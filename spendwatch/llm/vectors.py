"""Columns of vectors: which rows hold usable ones, and sums over blocks of them."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ROW_WIDTH = 64


def all_finite(vector: Column) -> Column:
    """True for a vector whose entries are all numbers; otherwise false or missing."""
    return (F.size(vector) > 0) & F.forall(vector, lambda entry: F.abs(entry) < float("inf"))


def usual_length(vectors: DataFrame) -> int:
    """The most frequent length of the vectors in the first column, 0 if there are none."""
    lengths = vectors.groupBy(F.size(vectors.columns[0]).alias("length")).count()
    most = lengths.orderBy(F.desc("count"), "length").first()
    return most["length"] if most else 0


def block(column: pa.Array) -> np.ndarray:
    """Arrow lists of equal length as the rows of a matrix."""
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def block_sums(vectors: DataFrame, of_block: Callable[[np.ndarray], np.ndarray], kind: str = "double") -> list:
    """The sum, over all rows, of an array that ``of_block`` makes of each block of them, flattened.

    ``vectors`` has one column, whose vectors have equal lengths. ``kind`` is
    ``double``, or ``long`` for exact sums of whole numbers. Each task sends its
    array once, ``ROW_WIDTH`` entries to a row; only the sums reach the driver.
    An empty table gives an empty list.
    """

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            if batch.num_rows:
                part = np.ravel(of_block(block(batch.column(0))))
                total = part if total is None else total + part
        if total is not None:
            rows = [total[at : at + ROW_WIDTH] for at in range(0, len(total), ROW_WIDTH)]
            yield pa.RecordBatch.from_arrays([pa.array(range(len(rows)), pa.int32()), pa.array(rows)], names=["at", "entries"])

    def entry(place: int) -> Column:
        return F.sum(F.get("entries", F.lit(place)).cast("decimal(38,0)" if kind == "long" else kind))

    made = vectors.mapInArrow(sums, f"at int, entries array<{kind}>")
    rows = made.groupBy("at").agg(F.array(*map(entry, range(ROW_WIDTH))).alias("entries")).collect()
    entries = [value for row in sorted(rows, key=lambda r: r["at"]) for value in row["entries"] if value is not None]
    return list(map(int, entries)) if kind == "long" else entries
