"""The previous row within a group, as it was at every moment since a row arrived.

Rows arrive in numbered steps, in any order. Sorted by group and order, the row
just before a row changes whenever a later step puts a row between the two. Seen
from a row backwards, its previous rows over time are those that arrived before
every row nearer to it, down to the first one that was there when the row came.

A stack holds the rows that can still be seen from behind. A row takes off all
those that arrived after it, so the work is linear however late rows come.
As in :mod:`spendwatch.operators.ordered`, rows are split by ranges of the
order, so a large group spans many tasks. What a row sees beyond its own range is
found afterwards from what each range leaves visible at its end: at most one
row per step and range, and only for groups on a border between ranges.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from spendwatch.session import checkpoint_root

CHUNK = "_chunk"
BEFORE = "_before"
# A row that may see rows before its chunk has ``_open``: those that arrived before step ``_open_until`` (missing: all).
OPEN = "_open"
OPEN_UNTIL = "_open_until"
# What a chunk leaves visible at its end, beside its rows.
LEFT = "_left"


def take(stack: list[tuple], arrival: int, until: int | None = None) -> tuple[list[tuple], int | None, bool]:
    """Rows of ``stack`` that stood before a row that came at ``arrival``, nearest first.

    ``stack`` holds ``(arrival, value)``, nearest last; rows hidden by the new
    one are taken off. ``until`` is when a row nearer than the stack arrived.
    Returns ``(value, since, until)`` of each, the step at which the last one
    came, and whether rows further back may have stood there too.
    """
    while stack and until is not None and stack[-1][0] >= until:
        stack.pop()
    seen = []
    while stack:
        came, value = stack[-1]
        seen.append((value, max(came, arrival), until))
        until = came
        if came >= arrival:
            stack.pop()
        if came <= arrival:
            return seen, until, False
    return seen, until, True


def _rows_before(batches: Iterator[pa.RecordBatch], group: str, arrival: str, value: str, schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    """Add to each row of one sorted chunk the rows before it, then give the rows visible at its end."""
    stack, name, groups, chunk = [], None, 0, None
    for batch in batches:
        before, opened, limits = [], [], []
        chunk = batch.column(CHUNK)[0].as_py() if batch.num_rows else chunk
        for g, came, v in zip(*(batch.column(c).to_pylist() for c in (group, arrival, value))):
            if g != name or not groups:
                stack, name, groups = [], g, groups + 1
            seen, until, more = take(stack, came)
            stack.append((came, v))
            before.append(seen)
            opened.append(more and groups == 1)
            limits.append(until)
        added = {BEFORE: before, OPEN: opened, OPEN_UNTIL: limits, LEFT: [False] * batch.num_rows}
        columns = [pa.array(added[f.name], f.type) if f.name in added else batch.column(f.name) for f in schema]
        yield pa.RecordBatch.from_arrays(columns, schema=schema)
    if stack:
        rows = [{group: name, arrival: came, value: v, CHUNK: chunk, BEFORE: [], OPEN: False, LEFT: True} for came, v in stack]
        yield pa.RecordBatch.from_pylist(rows, schema)


def _rows_before_chunk(batches: Iterator[pa.RecordBatch], group: str, arrival: str, value: str, schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    """Give each open row the rows it sees in earlier chunks, from what those left visible."""
    stack, name = [], None
    for batch in batches:
        before = []
        for g, came, v, left, until in zip(*(batch.column(c).to_pylist() for c in (group, arrival, value, LEFT, OPEN_UNTIL))):
            if g != name:
                stack, name = [], g
            before.append([] if left else take(stack, came, until)[0])
            if left:
                while stack and stack[-1][0] >= came:
                    stack.pop()
                stack.append((came, v))
        columns = [pa.array(before, f.type) if f.name == BEFORE else batch.column(f.name) for f in schema]
        yield pa.RecordBatch.from_arrays(columns, schema=schema)


def previous_over_time(
    df: DataFrame,
    group: str,
    order: list[str],
    value: str,
    arrival: str,
    wanted: Callable[[Column], Column] | None = None,
    chunks: int | None = None,
) -> DataFrame:
    """Each row with every previous row it ever had: ``previous``, ``since`` and ``until``.

    ``arrival`` is the step (a bigint, never missing) at which a row came.
    ``previous`` is ``value`` of the row that stood just before within ``group``
    by ``order``, from step ``since`` to step ``until`` (missing: to the last).
    While a row had none before it, it has no output row. ``wanted`` may keep
    only some previous values; it is applied before anything is written.
    """
    spark = df.sparkSession
    n = chunks or int(spark.conf.get("spark.sql.shuffle.partitions"))
    sort = [F.col(group).asc_nulls_first(), *(F.col(c).asc_nulls_last() for c in order)]
    ranged = df.repartitionByRange(n, *sort).withColumn(CHUNK, F.spark_partition_id()).sortWithinPartitions(*sort)
    span = T.StructType([T.StructField("previous", df.schema[value].dataType), T.StructField("since", T.LongType()), T.StructField("until", T.LongType())])
    fields = [T.StructField(f.name, f.dataType) for f in ranged.schema] + [
        T.StructField(BEFORE, T.ArrayType(span)),
        T.StructField(OPEN, T.BooleanType()),
        T.StructField(OPEN_UNTIL, T.LongType()),
        T.StructField(LEFT, T.BooleanType()),
    ]
    schema = T.StructType(fields)
    arrow = spark.createDataFrame([], schema).toArrow().schema

    def kept(rows: DataFrame) -> DataFrame:
        return rows.withColumn(BEFORE, F.filter(BEFORE, lambda s: wanted(s["previous"]))) if wanted else rows

    checkpoint_root(spark)
    local = kept(ranged.mapInArrow(lambda it: _rows_before(it, group, arrival, value, arrow), schema))
    # Range bounds are sampled, so the chunks are made once and written.
    local = local.where((F.size(BEFORE) > 0) | F.col(OPEN) | F.col(LEFT)).checkpoint(eager=True)
    # Open rows of a chunk arrived ever earlier, and those left visible ever later.
    place = F.when(F.col(LEFT), F.col(arrival)).otherwise(-F.col(arrival))
    border = local.where(F.col(OPEN) | F.col(LEFT)).repartition(n, group).sortWithinPartitions(F.col(group).asc_nulls_first(), CHUNK, LEFT, place)
    carried = kept(border.mapInArrow(lambda it: _rows_before_chunk(it, group, arrival, value, arrow), schema))
    return local.unionByName(carried).select(*df.columns, F.inline(BEFORE))
