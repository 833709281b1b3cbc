"""Phrases whose words occur together far more often than by chance.

Phrases are counted the way large n-gram models are estimated outside memory.
Every place in the corpus gives one window, the words that start there. Sorted
windows put all occurrences of a phrase next to each other, whatever follows
it, so one pass over the sorted stream counts phrases of every length. The
frequent phrases are then kept in two orders, by what they start with and by
what they end with, and merged with the stream of all phrases: that gives each
one the counts of its left and right part and of the phrases around it.

A range of windows is cut off by its first three words. Where a range ends
within a phrase, both sides send their part of its count, which are added up.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spendwatch.llm.tables import join_groups, most_frequent, saved

LONGEST = 5
LEAST = 100
PERCENT = 100
TOP = 2000
UNKNOWN_LANG = "und"
# A window is five word numbers of so many bits. Words beyond them, and very long ones, are counted as text.
WORD_BITS = 20
LISTED = (1 << WORD_BITS) - 2
LISTED_BYTES = 64
MASK = (1 << WORD_BITS) - 1
# Words whose windows are sorted at a time; distinct strings counted before they are passed on.
GROUP_WORDS = 500_000
GROUP_STRINGS = 200_000
PART_WORDS = 1_000_000
# Words of the texts that range bounds are taken from. They only spread the work.
SAMPLE_WORDS = 1_000_000

# A byte that UTF-8 never uses stands for the end of a piece.
BREAK = b"\xff"
TO_WORDS = bytes(0xFF if b in b".,;:!?\n\x0b\x0c\r" else b + 32 if 65 <= b <= 90 else b for b in range(256))


def words_of(text: str | None) -> list[bytes]:
    """A text's words, A to Z in lower case, with a break wherever punctuation or a line's end stands."""
    return (text or "").encode().translate(TO_WORDS).replace(BREAK, b" \xff ").split()


def _texts(batch: pa.RecordBatch) -> Iterator[tuple[str, list[bytes]]]:
    for lang, text in zip(batch.column(0), batch.column(1)):
        yield lang.as_py(), words_of(text.as_py())


def _counted(counts: dict[str, Counter]) -> Iterator[pa.RecordBatch]:
    for lang, own in counts.items():
        strings = pa.array(own.keys(), pa.binary()).cast(pa.string())
        yield pa.RecordBatch.from_arrays([pa.array([lang] * len(own), pa.string()), strings, pa.array(own.values(), pa.int64())], names=["lang", "phrase", "n"])


def count_words(texts: DataFrame) -> DataFrame:
    """``lang``, ``phrase`` (one word) and ``n``."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: dict[str, Counter] = {}
        for batch in batches:
            for lang, words in _texts(batch):
                counts.setdefault(lang, Counter()).update(words)
            if sum(map(len, counts.values())) > GROUP_STRINGS:
                yield from _counted(_without_breaks(counts))
                counts = {}
        yield from _counted(_without_breaks(counts))

    return texts.mapInArrow(count, "lang string, phrase string, n long").groupBy("lang", "phrase").agg(F.sum("n").alias("n"))


def _without_breaks(counts: dict[str, Counter]) -> dict[str, Counter]:
    for own in counts.values():
        own.pop(BREAK, None)
    return counts


class Dictionary:
    """Numbers, from 1 on, of the words of each language."""

    def __init__(self, langs: list[str], words: list[str]):
        self.langs, self.words = langs, [w.encode() for w in words]
        self.numbers: dict[str, dict[bytes, int]] = {}
        for number, (lang, word) in enumerate(zip(self.langs, self.words), 1):
            self.numbers.setdefault(lang, {})[word] = number

    def encode(self, lang: str, words: list[bytes]) -> np.ndarray:
        """The words' numbers and a 0 after them; breaks and words not listed are 0."""
        own = self.numbers.get(lang, {})
        return np.fromiter(map(own.get, [*words, BREAK], repeat(0)), np.int64, len(words) + 1)

    def phrase(self, numbers: tuple[int, ...]) -> tuple[str, bytes]:
        return self.langs[numbers[0] - 1], b" ".join(self.words[n - 1] for n in numbers if n)


def _dictionary(shared: Broadcast) -> Dictionary:
    """Built once in each worker, from what the driver sent."""
    if "made" not in shared.value:
        shared.value["made"] = Dictionary(shared.value["langs"], shared.value["words"])
    return shared.value["made"]


def sorted_windows(numbers: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The different windows of at least two words, in order: first three words, last two, and how many."""
    after = np.concatenate([numbers, np.zeros(LONGEST - 1, np.int64)])
    at = np.flatnonzero((numbers > 0) & (after[1 : len(numbers) + 1] > 0))
    third = after[at + 2]
    fourth = after[at + 3] * (third > 0)
    high = (after[at] << 2 * WORD_BITS) | (after[at + 1] << WORD_BITS) | third
    low = (fourth << WORD_BITS) | (after[at + 4] * (fourth > 0))
    return merged(high, low, np.ones(len(at), np.int64))


def merged(high: np.ndarray, low: np.ndarray, n: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    order = np.lexsort((low, high))
    high, low = high[order], low[order]
    starts = run_starts(high, low)
    return high[starts], low[starts], np.add.reduceat(n[order], starts) if len(starts) else n


def run_starts(*keys: np.ndarray) -> np.ndarray:
    """Where a value begins that differs from the one before it."""
    new = np.zeros(len(keys[0]), bool)
    new[:1] = True
    for key in keys:
        new[1:] |= key[1:] != key[:-1]
    return np.flatnonzero(new)


def _planes(values: np.ndarray) -> bytes:
    """Numbers with all their first bytes together, then all second ones: the many zeros compress well."""
    return values.astype("<i8").view(np.uint8).reshape(-1, 8).T.tobytes()


def _values(data: bytes) -> np.ndarray:
    return np.ascontiguousarray(np.frombuffer(data, np.uint8).reshape(8, -1).T).view("<i8").ravel()


def _window_groups(batches: Iterator[pa.RecordBatch], shared: Broadcast) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    dictionary, numbers, size = _dictionary(shared), [], 0
    for batch in batches:
        for lang, words in _texts(batch):
            numbers.append(dictionary.encode(lang, words))
            size += len(numbers[-1])
            if size > GROUP_WORDS:
                yield sorted_windows(np.concatenate(numbers))
                numbers, size = [], 0
    if numbers:
        yield sorted_windows(np.concatenate(numbers))


def range_bounds(texts: DataFrame, shared: Broadcast, parts: int, n_words: int) -> np.ndarray:
    """Bounds that deal out the windows evenly, by their first three words, from a sample of the texts."""

    def windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for high, _, _ in _window_groups(batches, shared):
            yield pa.RecordBatch.from_arrays([pa.array(high)], names=["high"])

    some = texts.sample(min(1.0, SAMPLE_WORDS / max(1, n_words)), seed=1).mapInArrow(windows, "high long")
    shares = [i / parts for i in range(1, parts)]
    found = some.agg(F.percentile_approx("high", shares, 20 * parts)).first()[0] if shares else None
    return np.unique(np.array(found or [], np.int64))


def frequent_windows(texts: DataFrame, shared: Broadcast, n_words: int, least: int) -> DataFrame:
    """``high``, ``low`` (word numbers) and ``n`` of all phrases of listed words that occur ``least`` times."""
    parts = max(int(texts.sparkSession.conf.get("spark.sql.shuffle.partitions")), n_words // PART_WORDS + 1)
    bounds = range_bounds(texts, shared, parts, n_words)

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for high, low, n in _window_groups(batches, shared):
            ends = [*np.searchsorted(high, bounds, side="right"), len(high)]
            dealt = [(part, slice(start, end)) for part, (start, end) in enumerate(zip([0, *ends], ends)) if end > start]
            if dealt:
                # Differences of the first words are small numbers.
                columns = [[_planes(np.diff(high[s], prepend=0)) for _, s in dealt], *([_planes(c[s]) for _, s in dealt] for c in (low, n))]
                yield pa.RecordBatch.from_arrays([pa.array([p for p, _ in dealt], pa.int32()), *(pa.array(c, pa.binary()) for c in columns)], names=["part", "high", "low", "n"])

    def count(table: pa.Table) -> pa.Table:
        high = np.concatenate([np.cumsum(_values(v)) for v in table["high"].to_pylist()])
        low, n = (np.concatenate([_values(v) for v in table[c].to_pylist()]) for c in ("low", "n"))
        high, low, n = merged(high, low, n)
        found = []
        for size in range(2, LONGEST + 1):
            # The window's first ``size`` words.
            cut_high = high & ~MASK if size == 2 else high
            cut_low = np.zeros_like(low) if size <= 3 else low & ~MASK if size == 4 else low
            last = (high >> WORD_BITS, high, low >> WORD_BITS, low)[size - 2] & MASK
            starts = run_starts(cut_high, cut_low)
            sums = np.add.reduceat(n, starts)
            kept = sums >= least
            kept[[0, -1]] = True
            kept &= last[starts] > 0
            found.append((cut_high[starts[kept]], cut_low[starts[kept]], sums[kept]))
        return pa.table([pa.array(np.concatenate(c)) for c in zip(*found)], names=["high", "low", "n"])

    dealt = texts.mapInArrow(deal, "part int, high binary, low binary, n binary")
    counted = dealt.groupBy("part").applyInArrow(count, "high long, low long, n long")
    return counted.groupBy("high", "low").agg(F.sum("n").alias("n")).where(F.col("n") >= least)


def listed_phrases(windows: DataFrame, shared: Broadcast) -> DataFrame:
    """The phrases that the word numbers of ``windows`` stand for: ``lang``, ``phrase``, ``n``."""

    def spell(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        dictionary = _dictionary(shared)
        for batch in batches:
            high, low = (batch.column(i).to_numpy() for i in (0, 1))
            numbers = zip(*(v.tolist() for v in (high >> 2 * WORD_BITS, high >> WORD_BITS & MASK, high & MASK, low >> WORD_BITS, low & MASK)))
            spelled = [dictionary.phrase(n) for n in numbers]
            yield pa.RecordBatch.from_arrays(
                [pa.array([lang for lang, _ in spelled], pa.string()), pa.array([p for _, p in spelled], pa.binary()).cast(pa.string()), batch.column(2)],
                names=["lang", "phrase", "n"],
            )

    return windows.mapInArrow(spell, "lang string, phrase string, n long")


def spelled_phrases(texts: DataFrame, shared: Broadcast, least: int) -> DataFrame:
    """Like :func:`listed_phrases`, for all phrases with a word that is not listed."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        dictionary, counts = _dictionary(shared), {}
        for batch in batches:
            for lang, words in _texts(batch):
                own, begin = counts.setdefault(lang, Counter()), 0
                words.append(BREAK)
                for at in np.flatnonzero(dictionary.encode(lang, words)[:-1] == 0).tolist():
                    if words[at] != BREAK:
                        # Each phrase is counted at the first word in it that is not listed.
                        stop = next(i for i in range(at, at + LONGEST + 1) if i == at + LONGEST or words[i] == BREAK)
                        for start in range(max(begin, at - LONGEST + 1), at + 1):
                            own.update(b" ".join(words[start:end]) for end in range(max(at + 1, start + 2), min(stop, start + LONGEST) + 1))
                    begin = at + 1
            if sum(map(len, counts.values())) > GROUP_STRINGS:
                yield from _counted(counts)
                counts = {}
        yield from _counted(counts)

    made = texts.mapInArrow(count, "lang string, phrase string, n long")
    return made.groupBy("lang", "phrase").agg(F.sum("n").alias("n")).where(F.col("n") >= least)


def frequent_phrases(docs: DataFrame, least: int = LEAST, text_col: str = "text", lang_col: str = "lang") -> tuple[DataFrame, DataFrame]:
    """All phrases of 1 to 5 words that occur ``least`` times in a language, and each language's number of words.

    The first table has ``lang``, ``phrase`` (words joined by spaces), ``size``
    and ``n``, the second ``lang`` and ``n_words``.
    """
    texts = docs.select(F.coalesce(F.col(lang_col).cast("string"), F.lit(UNKNOWN_LANG)).alias("lang"), F.col(text_col).alias("text"))
    counted = saved(count_words(texts))
    totals = saved(counted.groupBy("lang").agg(F.sum("n").alias("n_words")))
    words = counted.where(F.col("n") >= least)
    listed = most_frequent(words.where(F.octet_length("phrase") <= LISTED_BYTES), LISTED).select("lang", "phrase").toArrow()
    shared = docs.sparkSession.sparkContext.broadcast({"langs": listed["lang"].to_pylist(), "words": listed["phrase"].to_pylist()})
    n_words = totals.agg(F.sum("n_words")).first()[0] or 0
    phrases = listed_phrases(frequent_windows(texts, shared, n_words, least), shared)
    if words.count() > len(listed):
        phrases = phrases.union(spelled_phrases(texts, shared, least))
    phrases = words.withColumn("size", F.lit(1)).unionByName(phrases.withColumn("size", F.size(F.split("phrase", " "))))
    return saved(phrases), totals


def score() -> Column:
    """``floor(1000 * a * n / (l * r))`` of these columns, exact up to 38 digits."""
    return F.expr("(1000 * cast(a as decimal(38,0)) * n) div (cast(l as decimal(38,0)) * r)")


def collocations(docs: DataFrame, least: int = LEAST, percent: int = PERCENT, top: int = TOP, text_col: str = "text", lang_col: str = "lang") -> DataFrame:
    """Each language's ``top`` phrases of 2 to 5 words by score: ``lang``, ``rank``, ``phrase``, ``a``, ``l``, ``r``, ``n``, ``score``.

    ``a`` is how often the phrase occurs within pieces of text without
    punctuation or line ends, ``l`` and ``r`` how often the two parts do into
    which it can be cut, ``n`` the number of words of the language, and the score
    ``floor(1000 * a * n / (l * r))``, for the cut where it is lowest (the first
    on ties). Phrases that occur less than ``least`` times are left out, and so
    are those inside a longer one that occurs at least ``percent`` percent as
    often. Missing texts are empty, a missing language is ``und``, and repeated
    rows count again. An empty table gives an empty result.
    """
    phrases, totals = frequent_phrases(docs, least, text_col, lang_col)
    first_words = F.expr("substring_index(phrase, ' ', size - 1)")
    last_words = F.expr("substring(phrase, instr(phrase, ' ') + 1)")
    # A phrase around another occurs no more often than the one with just one word more.
    around = (
        phrases.where("size > 2").select("lang", F.explode(F.array(first_words, last_words)).alias("phrase"), "n")
        .groupBy("lang", "phrase").agg(F.max("n").alias("around"))
    )
    alone = (
        phrases.where("size > 1").join(around.hint("merge"), ["lang", "phrase"], "left")
        .where(100 * F.coalesce("around", F.lit(0)) < percent * F.col("n"))
    )
    cuts = alone.select("lang", "phrase", F.col("n").alias("a"), F.explode(F.sequence(F.lit(1), F.col("size") - 1)).alias("cut"))
    cuts = cuts.withColumn("left", F.expr("substring_index(phrase, ' ', cut)"))
    cuts = cuts.withColumn("right", F.expr("substring(phrase, length(left) + 2)"))
    counted = (
        cuts.join(phrases.select("lang", F.col("phrase").alias("left"), F.col("n").alias("l")).hint("merge"), ["lang", "left"])
        .join(phrases.select("lang", F.col("phrase").alias("right"), F.col("n").alias("r")).hint("merge"), ["lang", "right"])
    )
    scored = join_groups(counted, totals.select(F.col("lang").alias("_of"), F.col("n_words").alias("n")), {"lang": "_of"}).withColumn("score", score())
    lowest = scored.groupBy("lang", "phrase", "a", "n").agg(F.min(F.struct("score", "cut", "l", "r")).alias("lowest")).select("lang", "phrase", "a", "n", "lowest.*")
    # The best of each share of a language first, so that no language is ranked in one task.
    shares = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    order = [F.desc("score"), F.desc("a"), F.asc("phrase")]
    best = lowest.withColumn("_share", F.pmod(F.xxhash64("phrase"), F.lit(shares)))
    best = best.withColumn("rank", F.row_number().over(Window.partitionBy("lang", "_share").orderBy(*order))).where(F.col("rank") <= top)
    best = best.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order)).cast("long")).where(F.col("rank") <= top)
    return best.select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
