"""Pack token sequences of many lengths into training windows with little padding.

Documents are cut into full windows and one shorter rest. Very short ones are
first joined to longer runs. Rests are counted by
length in a histogram of fixed size, combinations of at most three different
lengths that fill a window are listed, and non-negative least squares finds how
often each should occur to use up the histogram. The rounded counts are taken
as they are; what they leave is packed greedily, longest first. All of this
works on counts. Each piece then finds its window from its rank among the
pieces of its length, so no step holds the pieces together.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, LongType, StructField, StructType

from spendwatch.llm.tables import saved

WINDOW = 4096
# Lengths are rounded up to one of so many steps for the histogram.
STEPS = 256
# Pieces of at most a 64th of a window are joined to runs of about an eighth, so that rounding costs little.
SHORTEST, RUNS = 64, 8
MEMO_ENTRIES = 1_500_000
GROUP_BYTES = 4_000_000


class WordEncoder:
    """Token ids of texts, for tokenizers that drop white space and never join words across it.

    Words are remembered, as little-endian bytes. Beyond ``remembered`` words, only those
    in use stay. New words are encoded many at a time, with a NUL character between them.
    """

    def __init__(self, tokenizer_json: str, remembered: int = MEMO_ENTRIES):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.known: dict[bytes, bytes] = {}
        self.remembered = remembered
        self.between = self.ids("\0")

    def ids(self, text: str) -> np.ndarray:
        return np.array(self.tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids, "<u4")

    def learn(self, words: list[bytes]) -> None:
        """Encode and remember words without a NUL character."""
        ids = self.ids(b" \0 ".join(words).decode())
        ends = 4 * np.flatnonzero(ids == self.between)
        data = ids.tobytes()
        bounds = zip([0, *(ends + 4).tolist()], [*ends.tolist(), len(data)])
        self.known.update((word, data[start:end]) for word, (start, end) in zip(words, bounds, strict=True))

    def encode(self, texts: list[str]) -> Iterator[bytes]:
        """The ids of each text, four bytes each."""
        words = [text.encode().split() for text in texts]
        distinct = set().union(*words)
        if len(self.known) + len(distinct) > self.remembered:
            # What is in use stays.
            self.known = {w: self.known[w] for w in distinct if w in self.known}
        new = distinct.difference(self.known)
        apart = {w for w in new if b"\0" in w}
        self.known.update((w, self.ids(w.decode()).tobytes()) for w in apart)
        new = list(new - apart)
        for i in range(0, len(new), 1000):
            self.learn(new[i : i + 1000])
        for w in words:
            yield b"".join(map(self.known.__getitem__, w))


def token_pieces(
    docs: DataFrame,
    tokenizer_path: str,
    end_id: int,
    window: int = WINDOW,
    id_col: str = "doc_id",
    text_col: str = "text",
    with_ids: bool = True,
    remembered: int = MEMO_ENTRIES,
) -> DataFrame:
    """Cut every document's tokens, with ``end_id`` after them, into pieces of at most ``window``.

    ``tokenizer_path`` names a ``tokenizer.json`` that drops white space, which
    the driver can read. Columns: the id, ``start``, ``length``, ``ids_crc32``
    (of the ids as little-endian 32-bit numbers), ``doc_tokens``, and ``ids``
    in that form if asked for. Each Python worker remembers the ids of about
    ``remembered`` words, which take some 0.4 KB each. A missing text is empty: one piece with the end
    token alone. Repeated rows and missing ids make pieces like any other.
    """
    with open(tokenizer_path, encoding="utf-8") as f:
        shared = docs.sparkSession.sparkContext.broadcast({"tokenizer": f.read()})
    end = np.array([end_id], "<u4").tobytes()
    fields = [docs.schema[id_col], *(StructField(c, LongType()) for c in ("start", "length", "ids_crc32", "doc_tokens"))]
    schema = StructType(fields + [StructField("ids", BinaryType())] * with_ids)

    def groups(column: pa.Array) -> Iterator[tuple[int, list[str]]]:
        first, texts, size = 0, [], 0
        for i, value in enumerate(column):
            texts.append(value.as_py() or "")
            size += len(texts[-1])
            if size >= GROUP_BYTES or i == len(column) - 1:
                yield first, texts
                first, texts, size = i + 1, [], 0

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        # Kept in the worker's copy of the broadcast value, so later tasks start with its words.
        if "encoder" not in shared.value:
            shared.value["encoder"] = WordEncoder(shared.value["tokenizer"], remembered)
        for batch in batches:
            for first, texts in groups(batch.column(1)):
                rows, numbers, ids = [], [], []
                for row, encoded in enumerate(shared.value["encoder"].encode(texts), first):
                    encoded += end
                    for at in range(0, len(encoded), 4 * window):
                        piece = encoded[at : at + 4 * window]
                        rows.append(row)
                        numbers.append((at // 4, len(piece) // 4, zlib.crc32(piece), len(encoded) // 4))
                        if with_ids:
                            ids.append(piece)
                columns = [batch.column(0).take(pa.array(rows, pa.int64())), *(pa.array(c, pa.int64()) for c in zip(*numbers))]
                yield pa.RecordBatch.from_arrays(columns + [pa.array(ids, pa.binary())] * with_ids, names=schema.names)
        # The worker lives on; Arrow would keep what the task's texts took.
        pa.default_memory_pool().release_unused()

    return docs.select(id_col, text_col).mapInArrow(cut, schema)


def combinations(steps: int) -> np.ndarray:
    """All ways to fill ``steps`` with one or two different lengths, repeated, or with three once each.

    One row per combination: how often it holds each length from 1 to ``steps``.
    """
    found = []
    for a in range(1, steps + 1):
        if steps % a == 0:
            found.append({a: steps // a})
        for b in range(1, a):
            found += [{a: m, b: (steps - m * a) // b} for m in range(1, (steps - 1) // a + 1) if (steps - m * a) % b == 0]
            if a + b < steps < a + 2 * b:
                found.append({a: 1, b: 1, steps - a - b: 1})
    out = np.zeros((len(found), steps), np.float32)
    for row, counts in enumerate(found):
        for length, n in counts.items():
            out[row, length - 1] = n
    return out


def non_negative_least_squares(columns: np.ndarray, target: np.ndarray) -> np.ndarray:
    """x >= 0 with the least ``|columns.T @ x - target|``, by the active-set method of Lawson and Hanson."""
    x, active = np.zeros(len(columns)), np.zeros(len(columns), bool)
    for _ in range(3 * columns.shape[1]):
        slope = columns @ (target - columns.T @ x)
        slope[active] = -np.inf
        best = int(slope.argmax())
        if slope[best] <= 1e-6 * max(1.0, np.abs(target).max()):
            break
        active[best] = True
        while True:
            at = np.flatnonzero(active)
            solved = np.linalg.lstsq(columns[at].T, target, rcond=None)[0]
            if solved.min() > 0:
                x[:] = 0
                x[at] = solved
                break
            below = solved <= 0
            old = x[at]
            step = (old[below] / np.maximum(old[below] - solved[below], 1e-300)).min()
            x[at] = old + step * (solved - old)
            active[at[x[at] <= 1e-12]] = False
            x[~active] = 0
            if not active.any():
                break
    return x


def plan_windows(histogram: np.ndarray) -> list[tuple[int, list[int]]]:
    """How to use up a histogram of lengths (counts of 1, 2, ...): (repeats, lengths in one window) pairs."""
    steps, left = len(histogram), histogram.astype(np.int64).copy()
    listed = combinations(steps)
    wanted = non_negative_least_squares(listed.astype(float), left / max(1, left.sum())) * left.sum()
    plan = []

    def take(counts: np.ndarray, repeats: int) -> None:
        used = np.flatnonzero(counts)
        repeats = min(repeats, int((left[used] // counts[used]).min()))
        if repeats > 0:
            left[used] -= repeats * counts[used]
            plan.append((repeats, [int(i) + 1 for i in used[::-1] for _ in range(counts[i])]))

    for row in np.argsort(-wanted, kind="stable"):
        if wanted[row] < 0.5:
            break
        take(listed[row].astype(np.int64), round(wanted[row]))
    while left.any():
        counts, room = np.zeros(steps, np.int64), steps
        while room and (fitting := np.flatnonzero((left > counts)[:room])).size:
            length = int(fitting[-1]) + 1
            more = min(room // length, int(left[length - 1] - counts[length - 1]))
            counts[length - 1] += more
            room -= more * length
        take(counts, int(left.max()))
    return plan


def packed(pieces: DataFrame, window: int = WINDOW, order: tuple[str, ...] = ("doc_id", "start")) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces of ``length`` 1 to ``window``; other columns pass through.

    ``order`` should tell the pieces apart; pieces that are equal in it may
    change places. An empty table gives an empty result.
    """
    pieces = pieces.drop("sequence_id", "offset")
    salts = int(pieces.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    short = F.col("length") <= window // SHORTEST
    # Within a hash of the pieces, short ones follow each other in runs, cut wherever an eighth of a window is full.
    inside = Window.partitionBy("_salt").orderBy(*order)
    before = F.coalesce(F.sum(F.when(short, F.col("length"))).over(inside.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    grouped = saved(
        pieces.withColumn("_salt", F.pmod(F.xxhash64(*order), F.lit(salts)).cast("int"))
        .withColumns({"_before": before, "_own": F.row_number().over(inside)})
        .withColumn("_run", F.when(short, F.floor(F.col("_before") / (window // RUNS))).otherwise(-F.col("_own")))
    )
    runs = grouped.groupBy("_salt", "_run").agg(F.sum("length").alias("length"), F.min("_before").alias("_first"))
    placed = _placed(saved(runs), window)
    return grouped.join(placed, ["_salt", "_run"]).withColumn("offset", F.col("_offset") + F.when(short, F.col("_before") - F.col("_first")).otherwise(0)).select(
        *pieces.columns, "sequence_id", "offset"
    )


def _placed(runs: DataFrame, window: int) -> DataFrame:
    """Add ``sequence_id`` and ``_offset`` to runs, told apart by ``_salt`` and ``_run``, of ``length`` 1 to ``window``."""
    step = -(-window // STEPS)
    # Ranks run within a length and a salt, so that a frequent length is no single group.
    ranked = runs.withColumn("_bin", F.ceil(F.col("length") / step).cast("int"))
    counts = saved(ranked.groupBy("_bin", "_salt").agg(F.count(F.lit(1)).alias("_n")))
    histogram = np.zeros(-(-window // step), np.int64)
    for length, n in counts.groupBy("_bin").agg(F.sum("_n")).collect():
        histogram[length - 1] = n
    slots: dict[int, list[tuple[int, int, int]]] = {}
    taken, sequences = np.zeros(len(histogram), np.int64), 0
    for repeats, lengths in plan_windows(histogram):
        for place, length in enumerate(lengths):
            slots.setdefault(length, []).append((int(taken[length - 1]), sequences, place))
            taken[length - 1] += repeats
        sequences += repeats
    places = runs.sparkSession.createDataFrame(
        list(slots.items()), "_of int, _slots array<struct<first: bigint, sequence: bigint, place: int>>"
    )
    # At most STEPS rows per salt: how many pieces of the length come before the salt's own.
    before = Window.partitionBy("_of_bin").orderBy("_of_salt").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(F.col("_bin").alias("_of_bin"), F.col("_salt").alias("_of_salt"), "_n")
    offsets = offsets.withColumn("_before", F.coalesce(F.sum("_n").over(before), F.lit(0))).drop("_n")
    rank = F.row_number().over(Window.partitionBy("_bin", "_salt").orderBy("_run")) - 1
    slot = F.element_at(F.filter("_slots", lambda s: s["first"] <= F.col("_rank")), -1)
    placed = (
        ranked.withColumn("_rank", rank)
        .join(F.broadcast(offsets), (F.col("_bin") == F.col("_of_bin")) & (F.col("_salt") == F.col("_of_salt")))
        .withColumn("_rank", F.col("_rank") + F.col("_before"))
        .join(F.broadcast(places), F.col("_bin") == F.col("_of"))
        .withColumn("_slot", slot)
        .withColumn("sequence_id", F.col("_slot.sequence") + F.col("_rank") - F.col("_slot.first"))
    )
    earlier = Window.partitionBy("sequence_id").orderBy("_slot.place").rowsBetween(Window.unboundedPreceding, -1)
    return placed.select("_salt", "_run", "_first", "sequence_id", F.coalesce(F.sum("length").over(earlier), F.lit(0)).alias("_offset"))
