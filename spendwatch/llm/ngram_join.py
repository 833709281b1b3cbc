"""Groups of documents whose word n-grams largely agree, by a grouped prefix join.

Two documents link when the Jaccard similarity of their sets of n-grams reaches
a threshold. If all n-grams are put in one order, linked sets must share one of
their first few (their prefix), so only documents with a common prefix n-gram
are compared. N-grams come in the order of how many documents have
them, so passages that many documents share lead to no comparisons.

Documents with the same prefix and size form a group, and groups are joined
first. Members are compared with the leading member of their groups, which
settles most large groups in as many comparisons as they have members. Where
many stay apart, they are compared with a few of them in some turns; then
every pair that shares a prefix n-gram and is not yet connected is compared.
Before that, short sketches of the sets rule out most pairs that cannot link.
No link between different components is lost, and copies are never paired up.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, LongType, StructField, StructType

from spendwatch.llm.components import components
from spendwatch.llm.tables import saved
from spendwatch.llm.words import shingles

WORDS = 4
PERCENT = 85
# N-grams are counted by so many first bits of their hash. Counts only put n-grams
# in order: any counts give the same links.
TABLE_BITS = 24
MOST = 255
SLICE = 1 << 16
# Ids up to this number are broadcast to pick out documents.
MAX_BROADCAST_IDS = 2_000_000
# Up to so many pairs for each document and n-gram left, all are compared at once;
# before that, documents are compared with 1, 4, 16 ... of them, at most so many turns.
FEW, TURNS = 4, 4
OTHER = ["node", "size", "at", "component", "sketch"]
# A sketch has so many numbers of 64 bits.
SKETCH = 8


def _per_text(docs: DataFrame, id_col: str, text_col: str, fields: list[StructField], row: Callable) -> DataFrame:
    """One row per document with an id: the id and what ``row`` makes of the text."""
    schema = StructType([StructField("id", LongType()), *fields])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 1000):
                part = batch.slice(start, 1000)
                made = list(zip(*(row(t.as_py()) for t in part.column(1))))
                arrays = [pa.array(values, type=kind) for values, kind in zip(made, kinds)]
                yield pa.RecordBatch.from_arrays([part.column(0).cast(pa.int64()), *arrays], names=schema.names)

    kinds = [{LongType(): pa.int64(), BinaryType(): pa.binary()}.get(f.dataType, pa.list_(pa.int64())) for f in fields]
    return docs.where(F.col(id_col).isNotNull()).select(F.col(id_col).cast("long").alias("id"), text_col).mapInArrow(run, schema)


def _overlap(size: int, percent: int) -> int:
    """The least number of n-grams that a set of this size shares with any set it links with."""
    return -(-percent * size // 100)


def commonness(docs: DataFrame, text_col: str, words: int) -> np.ndarray:
    """How many documents have n-grams whose hash starts with given bits, on a logarithmic scale.

    Every n-gram of every document is counted, up to MOST in a task, in a
    table of fixed size. Only these tables are shuffled and added up.
    """

    def tally(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = np.zeros(1 << TABLE_BITS, np.uint8)
        for batch in batches:
            for text in batch.column(0):
                at = shingles(text.as_py(), words) >> np.uint64(64 - TABLE_BITS)
                counts = table[at]
                table[at] = counts + (counts < MOST)
        slices = table.reshape(-1, SLICE)
        for at in np.flatnonzero(slices.any(axis=1)).tolist():
            yield pa.RecordBatch.from_arrays([pa.array([at], pa.int32()), pa.array([slices[at].tobytes()])], names=["slice", "counts"])

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for at, counts in zip(batch.column(0).to_pylist(), batch.column(1)):
                sums[at] = sums.get(at, 0) + np.frombuffer(counts.as_buffer(), np.uint8).astype(np.int64)
        for at, total in sums.items():
            yield pa.RecordBatch.from_arrays([pa.array([at], pa.int32()), pa.array([(4 * np.log2(total + 1)).astype(np.uint8).tobytes()])], names=["slice", "scale"])

    added = docs.select(text_col).mapInArrow(tally, "slice int, counts binary").repartition("slice").mapInArrow(add, "slice int, scale binary")
    table = np.zeros((1 << TABLE_BITS) // SLICE * SLICE, np.uint8).reshape(-1, SLICE)
    for row in added.toLocalIterator():
        table[row["slice"]] = np.frombuffer(row["scale"], np.uint8)
    return table.ravel()


def sketch(own: np.ndarray) -> np.ndarray:
    """Whether the number of n-grams is odd, for each value of some of their bits.

    Two sets have at least as many different n-grams as their sketches have different bits.
    """
    odd = np.bincount((own & np.uint64(64 * SKETCH - 1)).astype(np.int64), minlength=64 * SKETCH) & 1
    return np.packbits(odd.astype(np.uint8)).view(np.int64)


def prefixes(docs: DataFrame, id_col: str, text_col: str, words: int, percent: int) -> DataFrame:
    """``id``, ``size``, ``content`` (digest of the set), ``prefix`` and ``sketch`` of every document."""
    common = docs.sparkSession.sparkContext.broadcast(commonness(docs, text_col, words))

    def row(text: str | None) -> tuple:
        own = shingles(text, words)
        if not len(own):
            return 0, b"", [], []
        length = len(own) - _overlap(len(own), percent) + 1
        order = np.argsort(common.value[own >> np.uint64(64 - TABLE_BITS)], kind="stable")
        return len(own), hashlib.md5(own.tobytes()).digest(), own[order[:length]].view(np.int64), sketch(own)

    fields = [StructField("size", LongType()), StructField("content", BinaryType()), *(StructField(c, ArrayType(LongType())) for c in ("prefix", "sketch"))]
    return _per_text(docs, id_col, text_col, fields, row)


def _fits(a: Column, b: Column, percent: int) -> Column:
    """Sizes that a linked pair can have."""
    return 100 * F.least(a, b) >= percent * F.greatest(a, b)


def _can_link(size_a: Column, at_a: Column, sketch_a: Column, size_b: Column, at_b: Column, sketch_b: Column, percent: int) -> Column:
    """Whether sets with these sketches, whose first common n-gram stands at these places of their prefixes, can share enough."""
    needed = F.ceil(percent * (size_a + size_b) / (100 + percent))
    different = sum((F.bit_count(sketch_a[i].bitwiseXOR(sketch_b[i])) for i in range(SKETCH)), F.lit(0))
    return (F.least(size_a - at_a, size_b - at_b) >= needed) & (different <= size_a + size_b - 2 * needed)


class _Comparer:
    """Compares documents by their whole sets of n-grams."""

    def __init__(self, docs: DataFrame, id_col: str, text_col: str, words: int, percent: int):
        self.docs, self.columns, self.words, self.percent = docs, (id_col, text_col), words, percent

    def links(self, pairs: DataFrame) -> DataFrame:
        """Those of the pairs ``a``, ``b`` that link."""
        id_col, text_col = self.columns
        pairs = saved(pairs.distinct())
        ids = pairs.select(F.explode(F.array("a", "b")).alias(id_col)).distinct()
        if ids.limit(MAX_BROADCAST_IDS + 1).count() <= MAX_BROADCAST_IDS:
            ids = F.broadcast(ids)
        words = self.words
        sets = saved(_per_text(
            self.docs.select(id_col, text_col).join(ids, id_col, "left_semi"), id_col, text_col,
            [StructField("shingles", ArrayType(LongType()))], lambda text: (shingles(text, words).view(np.int64),),
        ))
        both = pairs.join(sets.toDF("a", "_a"), "a").join(sets.toDF("b", "_b"), "b")
        common = F.size(F.array_intersect("_a", "_b"))
        return saved(both.where(100 * common >= self.percent * (F.size("_a") + F.size("_b") - common)).select("a", "b"))


def _unsettled(spread: DataFrame, so_far: DataFrame) -> DataFrame:
    """Rows of the n-grams whose documents are in several components, with their own and the first group's."""
    known = so_far.select("node", F.col("component").alias("_found"))
    rows = spread.select("shingle", "at", "first", "node", "size").join(known, "node", "left").withColumn("component", F.coalesce("_found", "node")).drop("_found")
    firsts = known.select(F.col("node").alias("first"), F.col("_found").alias("_of_first"))
    rows = rows.join(firsts, "first", "left").withColumn("first_component", F.coalesce("_of_first", "first")).drop("_of_first")
    return rows.join(rows.where("component <> first_component").select("shingle").distinct(), "shingle", "left_semi")


def with_components(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", words: int = WORDS, percent: int = PERCENT
) -> DataFrame:
    """Per document: its id, ``n_shingles`` and ``component_id``, the smallest id that links lead to.

    A text of fewer than ``words`` words is one n-gram; an empty or missing
    text has none and links with nothing. Ids are whole numbers; rows without
    one are left out, and rows with the same id but different texts are compared
    as one document. N-grams are compared by 64-bit hashes.
    """
    compare = _Comparer(docs, id_col, text_col, words, percent)
    found = saved(prefixes(docs, id_col, text_col, words, percent))
    # One document stands for all with equal sets, one of those for all with equal prefix and size.
    sets = saved(
        found.where("size > 0").groupBy("content")
        .agg(F.min("id").alias("node"), F.first("size").alias("size"), F.first(F.xxhash64("size", "prefix")).alias("prefix_key"), F.first("sketch").alias("sketch"))
    )
    members = sets.join(sets.groupBy("prefix_key").agg(F.min("node").alias("group")), "prefix_key").drop("prefix_key", "content")
    members = saved(members)
    leaders = members.where("node = group").select(F.col("node").alias("id"), "group").distinct()
    entries = found.join(leaders, "id").select("group", "size", F.posexplode("prefix").alias("at", "shingle"))
    # Prefix n-grams that several groups have, with the first of these groups.
    shared = entries.groupBy("shingle").agg(F.min("group").alias("first"), F.count("group").alias("n")).where("n > 1").drop("n")
    entries = saved(entries.join(shared, "shingle"))

    near_leader = members.where("node <> group").select(F.col("node").alias("a"), F.col("group").alias("b"))
    first_sizes = members.where("node = group").select(F.col("group").alias("first"), F.col("size").alias("first_size"))
    near_first = (
        entries.where("group <> first").select("group", "size", "first").distinct()
        .join(first_sizes, "first").where(_fits(F.col("size"), F.col("first_size"), percent))
        .select(F.col("group").alias("a"), F.col("first").alias("b"))
    )
    links = compare.links(near_leader.union(near_first))
    whole = components(links)

    # Groups are lists of their own too: their members share the whole prefix.
    inside = members.select("group", F.col("group").alias("shingle"), F.lit(0).alias("at"), F.col("group").alias("first"), "node", "size")
    spread = entries.select("shingle", "at", "group", "first").join(members, "group").select(*inside.columns).unionByName(inside).drop("group")
    for turn in range(TURNS + 1):
        spread = saved(_unsettled(spread, whole))
        # Of any pair in different components, one is not in the first group's.
        sizes = spread.where("component <> first_component").groupBy("shingle").agg(F.count(F.lit(1)).alias("n"))
        ahead = spread.join(sizes, "shingle").agg(F.sum("n"), F.count(F.lit(1))).first()
        if not ahead[1]:
            break
        last = turn == TURNS or ahead[0] <= FEW * ahead[1]
        sketched = spread.join(members.select("node", "size", "sketch"), ["node", "size"])
        others = sketched.where("component <> first_component")
        if not last:
            # While many pairs are left, compare each document with a few of the unconnected ones only.
            any_order = Window.partitionBy("shingle").orderBy(F.xxhash64("node", F.lit(turn)))
            others = others.withColumn("_rank", F.row_number().over(any_order)).where(F.col("_rank") <= 4**turn)
        rest = sketched.join(others.select("shingle", *OTHER).toDF("shingle", *(f"_{c}" for c in OTHER)), "shingle").where(
            (F.col("component") != F.col("_component")) & _can_link(*map(F.col, ("size", "at", "sketch", "_size", "_at", "_sketch")), percent)
        )
        links = compare.links(rest.select(F.greatest("node", "_node").alias("a"), F.least("node", "_node").alias("b")))
        # Nodes linked with their component's smallest stand for all links found before.
        whole = components(whole.toDF("a", "b").union(links))
        if last:
            break

    component = sets.select("content", "node").join(whole, "node", "left").select("content", F.coalesce("component", "node").alias("component"))
    return found.drop("prefix", "sketch").join(component, "content", "left").select(
        F.col("id").alias(id_col), F.col("size").alias("n_shingles"), F.coalesce("component", "id").alias("component_id")
    )
