"""Near duplicates among embeddings, by comparing tiles of vectors in the order of their principal axes.

Vectors are turned to their principal axes, so that their first few entries
hold most of their length. Two tiles are compared on the leading entries first.
What the remaining entries can add to a product is at most the product of the
lengths that remain, so a comparison stops as soon as no pair of the tiles can
reach the threshold, and goes on with only those rows that still can.

Vectors are sorted by label and first axis before they are cut into tiles, and
tiles too far apart on that axis are never brought together. A tile pair gives
each vector a number of links and one connected vector, not its pairs, and
equal vectors are compared as one: large groups of copies stay small results.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendwatch.llm.components import components
from spendwatch.llm.tables import MAX_BROADCAST_BYTES, ROW_BYTES, saved
from spendwatch.llm.vectors import all_finite, block, block_sums, usual_length

COSINE = 0.93
TILE = 4096
# Rows of a tile compared with another at a time, to bound a task's memory.
STRIP = 512
# Entries added before each look at what is still possible.
STAGES = (8, 16, 32)
# Rounding errors of a product stay far below this; closer calls are made on the vectors as given.
SLACK = 1e-9


def unit(vectors: np.ndarray) -> np.ndarray:
    """The vectors (none of them zero) at length 1, in double precision."""
    vectors = vectors.astype(float)
    vectors /= np.abs(vectors).max(axis=1, keepdims=True)
    return vectors / np.sqrt((vectors * vectors).sum(axis=1, keepdims=True))


def principal_axes(vectors: DataFrame) -> np.ndarray:
    """Orthonormal columns, those along which the unit vectors are longest first."""

    def products(block: np.ndarray) -> np.ndarray:
        x = unit(block)
        return x.T @ x

    sums = np.array(block_sums(vectors, products))
    size = int(len(sums) ** 0.5)
    return np.linalg.eigh(sums.reshape(size, size))[1][:, ::-1]


def united(root: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Connect places ``a`` with places ``b``: connected places have the same, smallest root."""
    while True:
        a, b = root[a], root[b]
        apart = a != b
        if not apart.any():
            return root
        a, b = a[apart], b[apart]
        np.minimum.at(root, np.maximum(a, b), np.minimum(a, b))
        while (root[root] != root).any():
            root = root[root]


def close_pairs(a: np.ndarray, b: np.ndarray, axes: np.ndarray, cosine: float) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Places in ``a`` and ``b`` of pairs with at least this cosine, for a strip of ``a`` at a time."""
    a, b = unit(a), unit(b)
    turned_a, turned_b = a @ axes, b @ axes
    stages = [0, *(s for s in STAGES if s < len(axes)), len(axes)]
    # Length of what follows each place.
    left_a, left_b = (np.sqrt(np.maximum(1 - np.cumsum(t * t, axis=1), 0)) for t in (turned_a, turned_b))
    for start in range(0, len(a), STRIP):
        rows, columns = np.arange(start, min(start + STRIP, len(a))), np.arange(len(b))
        products = np.zeros((len(rows), len(columns)))
        for first, end in zip(stages, stages[1:]):
            products += turned_a[rows, first:end] @ turned_b[columns, first:end].T
            possible = products + np.outer(left_a[rows, end - 1], left_b[columns, end - 1]) >= cosine - SLACK
            row_left, column_left = possible.any(axis=1), possible.any(axis=0)
            rows, columns = rows[row_left], columns[column_left]
            if not len(rows):
                break
            products = products[np.ix_(row_left, column_left)]
        else:
            i, j = np.nonzero(products >= cosine - SLACK)
            found = products[i, j]
            i, j = rows[i], columns[j]
            unclear = np.flatnonzero(found < cosine + SLACK)
            found[unclear] = (a[i[unclear]] * b[j[unclear]]).sum(axis=1)
            yield i[found >= cosine], j[found >= cosine]


def tiles(vectors: DataFrame, axes: np.ndarray, size: int = TILE) -> DataFrame:
    """Pack vectors of one label that lie near each other on the first axis, at most ``size`` to a row.

    ``vectors`` has ``label``, ``node``, ``copies`` and ``vector``. Columns:
    ``tile``, ``label``, ``low`` and ``high`` (on the first axis), and ``rows``.
    """
    first = axes[:, 0]

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(unit(block(batch.column(3))) @ first)], names=[*batch.schema.names, "place"])

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            labels = batch.column(0).dictionary_encode().indices.to_numpy()
            bounds = [0, *(np.flatnonzero(np.diff(labels)) + 1), len(labels)]
            for start, end in zip(bounds, bounds[1:]):
                for at in range(start, end, size):
                    part = batch.slice(at, min(size, end - at))
                    rows = pa.StructArray.from_arrays(part.columns[1:4], ["node", "copies", "vector"])
                    places = part.column(4)
                    yield pa.RecordBatch.from_arrays(
                        [part.column(0).slice(0, 1), places.slice(0, 1), places.slice(len(places) - 1), pa.ListArray.from_arrays(pa.array([0, len(rows)], pa.int32()), rows)],
                        names=["label", "low", "high", "rows"],
                    )

    kinds = {f.name: f.dataType.simpleString() for f in vectors.schema}
    placed = vectors.select("label", "node", "copies", "vector").mapInArrow(
        place, f"label {kinds['label']}, node long, copies long, vector {kinds['vector']}, place double"
    )
    parts = vectors.count() // size + 1
    ordered = placed.repartitionByRange(parts, "label", "place", "node").sortWithinPartitions("label", "place")
    packed = ordered.mapInArrow(pack, f"label {kinds['label']}, low double, high double, rows array<struct<node: long, copies: long, vector: {kinds['vector']}>>")
    return saved(packed.withColumn("tile", F.monotonically_increasing_id()))


def tile_pairs(tiled: DataFrame, cosine: float) -> DataFrame:
    """``a``, ``b`` and ``tile`` (each of the two) for all tiles that may hold a link between them."""
    # Unit vectors with this cosine are at most so far apart, on any axis.
    reach = (2 - 2 * cosine) ** 0.5 + SLACK
    bounds = tiled.select("tile", "label", "low", "high")
    others = bounds.toDF("_tile", "_label", "_low", "_high")
    if bounds.count() * ROW_BYTES <= MAX_BROADCAST_BYTES:
        others = F.broadcast(others)
    near = (F.col("low") <= F.col("_high") + reach) & (F.col("_low") <= F.col("high") + reach)
    pairs = bounds.join(others, (F.col("label") == F.col("_label")) & (F.col("tile") <= F.col("_tile")) & near)
    return pairs.select(F.col("tile").alias("a"), F.col("_tile").alias("b"), F.explode(F.array_distinct(F.array("tile", "_tile"))).alias("tile"))


def linked_nodes(tiled: DataFrame, axes: np.ndarray, cosine: float) -> DataFrame:
    """Compare all tiles: ``node``, ``links`` and ``root``, a node it is connected with, once per tile pair with links."""

    def compare(table: pa.Table) -> pa.Table:
        sides = [row for column in table.sort_by("tile")["rows"].chunks for row in column]
        nodes, copies, vectors = zip(*((s.values.field("node").to_numpy(), s.values.field("copies").to_numpy(), block(s.values.field("vector"))) for s in sides))
        shift = len(nodes[0]) if len(sides) == 2 else 0
        nodes, copies = np.concatenate(nodes), np.concatenate(copies)
        links, root = np.zeros(len(nodes), np.int64), np.arange(len(nodes))
        for i, j in close_pairs(vectors[0], vectors[-1], axes, cosine):
            if not shift:
                i, j = i[i < j], j[i < j]
            j = j + shift
            np.add.at(links, i, copies[j])
            np.add.at(links, j, copies[i])
            root = united(root, i, j)
        smallest = nodes.copy()
        np.minimum.at(smallest, root, nodes)
        linked = links > 0
        return pa.table({"node": nodes[linked], "links": links[linked], "root": smallest[root[linked]]})

    paired = tile_pairs(tiled, cosine).join(tiled.select("tile", "rows"), "tile")
    return paired.groupBy("a", "b").applyInArrow(compare, "node long, links long, root long")


def with_links(rows: DataFrame, cosine: float = COSINE, id_col: str = "vec_id", vector_col: str = "embedding", label_col: str = "label") -> DataFrame:
    """Per row: its id, ``n_links``, ``component_id`` and ``kept``.

    ``n_links`` counts the other vectors of the same label with at least this
    cosine, ``component_id`` is the smallest id that links lead to, and
    ``kept`` is true for that row of each component. A row without an id or a
    label, and a vector that is missing, zero, of another length than most, or
    has missing, infinite or not-a-number entries, links with nothing. Rows that
    repeat an id are vectors of their own, but their components are joined.
    Ids are whole numbers; other columns are not read.
    """
    label = F.when(F.col(id_col).isNotNull(), F.col(label_col)).alias("label")
    rows = rows.select(F.col(id_col).cast("long").alias("id"), label, F.col(vector_col).alias("vector"))
    usable = rows.where(F.col("label").isNotNull() & all_finite(F.col("vector")) & F.exists("vector", lambda entry: entry != 0))
    length = usual_length(usable.select("vector"))
    classes = usable.where(F.size("vector") == length).groupBy("label", "vector").agg(F.min("id").alias("node"), F.count("id").alias("copies"))
    classes = saved(classes)
    if classes.isEmpty():
        found = rows.select("id", F.lit(0).cast("long").alias("n_links"), F.col("id").alias("component"))
    else:
        axes = principal_axes(classes.select("vector"))
        links = saved(linked_nodes(tiles(classes, axes), axes, cosine))
        joined = (
            classes.join(links.groupBy("node").agg(F.sum("links").alias("links")), "node", "left")
            .join(components(links.select(F.col("node").alias("a"), F.col("root").alias("b"))), "node", "left")
            .select("label", "vector", (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"), F.coalesce("component", "node").alias("component"))
        )
        found = rows.join(joined, ["label", "vector"], "left").select(
            "id", F.coalesce("n_links", F.lit(0)).alias("n_links"), F.coalesce("component", "id").alias("component")
        )
    return found.select(F.col("id").alias(id_col), "n_links", F.col("component").alias("component_id"), F.col("id").eqNullSafe(F.col("component")).alias("kept"))
