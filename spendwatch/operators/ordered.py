"""Previous row within a group, computed without putting a whole group in one task.

``lag(x) OVER (PARTITION BY g ORDER BY o)`` sends every row of a group to
one task. A customer can own a large share of all transactions, so instead:

1. range-partition the rows on ``(g, o...)``: Spark samples the keys, so each
   partition holds a contiguous, similar-sized slice of the global order and a
   large group spans many partitions (its *chunks*);
2. sort each partition and take the previous row in one streaming pass over
   its Arrow batches (``mapInArrow``): a narrow step, so the range shuffle is
   the only shuffle of the full rows;
3. only the first row of a partition can have its previous row in another
   partition: the last row of the nearest non-empty partition before it, when
   that row is of the same group. One row per partition on each side, so
   this carry table has at most as many rows as there are partitions and is
   broadcast.

A window over ``(g, chunk)`` would compute step 2 too, but Spark cannot see
that range-partitioned rows are already clustered by chunk and would shuffle
every row a second time; the Arrow pass only compares neighbouring rows, with
vectorised pyarrow kernels, and keeps one row between batches.

The order columns must make the order total (e.g. end with a unique id); they
sort ascending with NULLs last, as SQL's ``ORDER BY`` does in most databases.

Range bounds come from a seeded sample, and a plan that computed the range
shuffle twice could draw two different sets of bounds. The chunked rows are
therefore written once with a reliable ``checkpoint()`` (to the shared
``spark.checkpoint.dir``) and every later step reads that one copy.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, StructField, StructType

from spendwatch.session import checkpoint_root

CHUNK = "_chunk"
LOCAL_PREV = "_local_prev"
CHUNK_START = "_chunk_start"
CHUNK_END = "_chunk_end"
# A chunk of this many rows is sorted within some 200 MB, so larger tables get more chunks, not larger ones.
ROWS_PER_CHUNK = 1_000_000


def chunks_for(table: DataFrame) -> int:
    """Chunks to order the rows of ``table`` in: the session's shuffle partitions, or more when it is large."""
    least = int(table.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return max(least, -(-table.count() // ROWS_PER_CHUNK))


def _same(a: pa.Array, b: pa.Array) -> pa.Array:
    """Element-wise null-safe equality (two NULLs are the same group)."""
    both_null = pc.and_(pc.is_null(a), pc.is_null(b))
    return pc.or_(both_null, pc.fill_null(pc.equal(a, b), False))


def neighbours(batches: Iterator[pa.RecordBatch], group: str, value: str) -> Iterator[pa.RecordBatch]:
    """Mark each row of a sorted stream against the row before it.

    Adds ``_local_prev`` (``value`` of the row before, NULL when that row is
    of another group or there is none), ``_chunk_start`` and ``_chunk_end``
    (first / last row of the stream). One row is held back between batches,
    since whether it is last depends on the next batch.
    """
    held = None
    for batch in batches:
        n = batch.num_rows
        if n == 0:
            continue
        g, v = batch.column(group), batch.column(value)
        if held is None:
            before_g, before_v = pa.nulls(1, g.type), pa.nulls(1, v.type)
            has_before = pa.array([False] + [True] * (n - 1))
        else:
            before_g, before_v = held.column(group), held.column(value)
            has_before = pa.array([True] * n)
        prev_g = pa.concat_arrays([before_g, g.slice(0, n - 1)])
        prev_v = pa.concat_arrays([before_v, v.slice(0, n - 1)])
        same_prev = pc.and_(has_before, _same(g, prev_g))
        marked = (
            batch.append_column(LOCAL_PREV, pc.if_else(same_prev, prev_v, pa.nulls(n, v.type)))
            .append_column(CHUNK_START, pc.invert(has_before))
        )
        if held is not None:
            yield held.append_column(CHUNK_END, pa.array([False]))
        if n > 1:
            yield marked.slice(0, n - 1).append_column(CHUNK_END, pa.array([False] * (n - 1)))
        held = marked.slice(n - 1)
    if held is not None:
        yield held.append_column(CHUNK_END, pa.array([True]))


def with_previous(
    df: DataFrame,
    group: str,
    order: list[str],
    value: str,
    out: str,
    chunks: int | None = None,
) -> DataFrame:
    """Add ``out``: ``value`` of the row just before, within ``group``, by ``order``.

    NULL on a group's first row; a NULL previous value is not skipped.
    ``chunks`` is the number of range partitions (default: the session's
    shuffle partitions).
    """
    n = chunks or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    sort = [F.col(c).asc_nulls_last() for c in order]
    ranged = (
        df.repartitionByRange(n, F.col(group).asc_nulls_first(), *sort)
        .withColumn(CHUNK, F.spark_partition_id())
        .sortWithinPartitions(F.col(group).asc_nulls_first(), *sort)
    )
    value_type = df.schema[value].dataType
    marked_schema = StructType(
        ranged.schema.fields
        + [
            StructField(LOCAL_PREV, value_type, True),
            StructField(CHUNK_START, BooleanType(), False),
            StructField(CHUNK_END, BooleanType(), False),
        ]
    )
    checkpoint_root(df.sparkSession)
    local = ranged.mapInArrow(lambda it: neighbours(it, group, value), marked_schema).checkpoint(eager=True)
    # One row per non-empty chunk: its first row's group and its last row's
    # group and value. The previous non-empty chunk's last row is the first
    # row's predecessor in the global order; it carries over only within the
    # same group (null-safe: NULL is one group, as in a window's PARTITION BY).
    starts = local.where(F.col(CHUNK_START)).select(CHUNK, F.col(group).alias("_start_group"))
    ends = local.where(F.col(CHUNK_END)).select(
        CHUNK, F.col(group).alias("_end_group"), F.col(value).alias("_end_value")
    )
    by_chunk = Window.orderBy(CHUNK)
    carry = starts.join(ends, CHUNK).select(
        F.col(CHUNK).alias("_carry_chunk"),
        F.when(
            F.col("_start_group").eqNullSafe(F.lag("_end_group").over(by_chunk)),
            F.lag("_end_value").over(by_chunk),
        ).alias("_carry"),
    )
    # At most n rows: broadcast, and the full rows are never shuffled again.
    on = F.col(CHUNK_START) & (F.col(CHUNK) == F.col("_carry_chunk"))
    return (
        local.join(F.broadcast(carry), on, "left")
        .withColumn(out, F.when(F.col(CHUNK_START), F.col("_carry")).otherwise(F.col(LOCAL_PREV)))
        .drop("_carry_chunk", "_carry", LOCAL_PREV, CHUNK_START, CHUNK_END, CHUNK)
    )


def _marked_before(batches: Iterator[pa.RecordBatch], group: str, value: str, marks: dict[str, str], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    """Add to each row of a sorted chunk the ``value`` of the nearest marked row before it, for every entry of ``marks``.

    ``_open_<out>`` tells that the row may have to look into earlier chunks. The
    chunk's last row has ``_chunk_end``, and in ``_last_<out>`` what a next row would see.
    """
    held, before_g, first = None, None, True
    # What the next row sees, if it is of the same group: an array of one value, or None.
    seen = dict.fromkeys(marks)
    for batch in batches:
        n = batch.num_rows
        if n == 0:
            continue
        if held is not None:
            yield held
        g, v, row = batch.column(group), batch.column(value), np.arange(n)
        same = _same(g, pa.concat_arrays([g.slice(0, 1) if before_g is None else before_g, g.slice(0, n - 1)]))
        # Row at which the group began; -1: before this batch.
        began = np.maximum.accumulate(np.where(same.to_numpy(zero_copy_only=False), -1, row))
        added = {CHUNK_END: pa.array(row == n - 1)}
        for out, mark in marks.items():
            marked = np.maximum.accumulate(np.where(pc.fill_null(batch.column(mark), False).to_numpy(zero_copy_only=False), row, -1))
            place = np.concatenate([[-1], marked[:-1]])
            inside = (place >= 0) & (place >= began)
            earlier = ~inside & (began == -1)
            values = pa.concat_arrays([v, pa.nulls(1, v.type) if seen[out] is None else seen[out]])
            added[out] = values.take(pa.array(np.where(inside, place, n), mask=~(inside | earlier)))
            added[f"_open_{out}"] = pa.array(earlier & (first and seen[out] is None))
            if marked[-1] >= max(began[-1], 0):
                seen[out] = v.slice(marked[-1], 1)
            elif began[-1] != -1:
                seen[out] = None
            last = pa.nulls(1, v.type) if seen[out] is None else seen[out]
            some = pa.array([seen[out] is None])
            last = pa.StructArray.from_arrays([last], fields=[pa.field("value", v.type)], mask=some)
            added[f"_last_{out}"] = pa.concat_arrays([pa.nulls(n - 1, last.type), last])
        first = first and began[-1] == -1
        before_g = g.slice(n - 1)
        whole = pa.RecordBatch.from_arrays([added[f.name] if f.name in added else batch.column(f.name) for f in schema], schema=schema)
        # The last row is held back: only the last batch's is the chunk's.
        held = whole
        if n > 1:
            yield whole.slice(0, n - 1)
            held = whole.slice(n - 1)
        end = held.schema.get_field_index(CHUNK_END)
        ending, held = held, held.set_column(end, schema.field(end), pa.array([False]))
    if held is not None:
        yield ending


def previous_marked(df: DataFrame, group: str, order: list[str], value: str, marks: dict[str, str], keep: Column, chunks: int) -> DataFrame:
    """Rows of ``df`` that satisfy ``keep``, with the ``value`` of marked rows before them.

    ``marks`` names the columns to add and for each the boolean column that marks
    rows: the added column is the ``value`` of the nearest marked row before, within
    ``group`` by ``order`` (NULL if there is none). ``keep`` may use the added columns. All are found in one
    pass over the ordered rows, and only rows that are kept are written.
    """
    sort = [F.col(group).asc_nulls_first(), *(F.col(c).asc_nulls_last() for c in order)]
    ranged = df.repartitionByRange(chunks, *sort).withColumn(CHUNK, F.spark_partition_id()).sortWithinPartitions(*sort)
    kind = df.schema[value].dataType
    fields = [StructField(f.name, f.dataType) for f in ranged.schema] + [StructField(CHUNK_END, BooleanType())]
    for out in marks:
        last = StructType([StructField("value", kind)])
        fields += [StructField(out, kind), StructField(f"_open_{out}", BooleanType()), StructField(f"_last_{out}", last)]
    schema = StructType(fields)
    arrow = df.sparkSession.createDataFrame([], schema).toArrow().schema
    checkpoint_root(df.sparkSession)
    is_open = reduce(lambda a, b: a | b, [F.col(f"_open_{out}") for out in marks])
    local = ranged.mapInArrow(lambda it: _marked_before(it, group, value, marks, arrow), schema)
    local = local.where(keep | is_open | F.col(CHUNK_END)).checkpoint(eager=True)
    # One row per chunk: what the first rows of the next one see, if they are of the same group.
    by_chunk = Window.orderBy(CHUNK)
    so_far = Window.partitionBy(group).orderBy(CHUNK)
    ends = local.where(CHUNK_END).select(
        F.lead(CHUNK).over(by_chunk).alias("_next_chunk"),
        F.col(group).alias("_end_group"),
        *(F.last(f"_last_{out}", ignorenulls=True).over(so_far).alias(f"_carry_{out}") for out in marks),
    )
    on = is_open & (F.col(CHUNK) == F.col("_next_chunk")) & F.col(group).eqNullSafe(F.col("_end_group"))
    found = {out: F.when(F.col(f"_open_{out}"), F.col(f"_carry_{out}.value")).otherwise(F.col(out)) for out in marks}
    return local.join(F.broadcast(ends), on, "left").withColumns(found).where(keep).select(*df.columns, *marks)
