"""Score texts with a gated recurrent language model trained on the corpus.

The model's output is factored by word class: a recurrent network gives the
probability of the next word's class, and counts over the whole training part
give the word's share of its class. Frequent words are classes of their own,
others are classed by their endings. The network first learns from a few
documents in one task; from there every task goes on with its part of the
corpus by truncated backpropagation, and the results are averaged. Its state
runs through whole documents, both in training and in scoring.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spendwatch.llm import recurrent
from spendwatch.llm.tables import most_frequent, saved
from spendwatch.llm.words import words_and_endings

# The end of a text is a word of its own.
END = np.uint64(1)
OWN_CLASSES = 32
ENDINGS = 32
CLASSES = OWN_CLASSES + ENDINGS
SMOOTHING = 0.1
# Counts of the most frequent words travel with the tasks; those of all others are joined.
LISTED = 500_000
# Documents from which the network gets its first weights, and how often it sees them.
FIRST_DOCUMENTS = 1_000
FIRST_ROUNDS = 4
FIRST_LANES = 32
FIRST_RATE, NEXT_RATE = 0.01, 0.002
GROUP_WORDS = 1_000_000
# The network gets so many words at once, else its lanes run empty while the longest text goes on.
NETWORK_WORDS = 4_000_000


def text_words(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    """Hashes and ending classes of a text's words and its end."""
    words, endings = words_and_endings(text)
    return np.append(words, END), np.append((endings * 40503 >> 8) % ENDINGS, 0)


def grouped(batches: Iterator[pa.RecordBatch], column: int) -> Iterator[tuple[pa.RecordBatch, list]]:
    """Rows with the words of their texts, some GROUP_WORDS words at a time."""
    for batch in batches:
        first, words, size = 0, [], 0
        for i in range(batch.num_rows):
            words.append(text_words(batch.column(column)[i].as_py()))
            size += len(words[-1][0])
            if size >= GROUP_WORDS or i == batch.num_rows - 1:
                yield batch.slice(first, i + 1 - first), words
                first, words, size = i + 1, [], 0


def count_words(texts: DataFrame) -> DataFrame:
    """``word``, ``ending`` and ``n`` over all texts."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, words in grouped(batches, 0):
            values, at, n = np.unique(np.concatenate([w for w, _ in words]), return_index=True, return_counts=True)
            endings = np.concatenate([e for _, e in words])[at]
            yield pa.RecordBatch.from_arrays([pa.array(values.view(np.int64)), pa.array(endings.astype(np.int32)), pa.array(n)], names=["word", "ending", "n"])

    return texts.mapInArrow(count, "word long, ending int, n long").groupBy("word").agg(F.min("ending").alias("ending"), F.sum("n").alias("n"))


def gathered(groups: Iterator[tuple[list[np.ndarray], object]]) -> Iterator[tuple[list[np.ndarray], list]]:
    """Groups of sequences joined to some NETWORK_WORDS words, with a list of what came with each group."""
    sequences, others, size = [], [], 0
    for some, other in groups:
        sequences += some
        others.append(other)
        size += sum(map(len, some))
        if size >= NETWORK_WORDS:
            yield sequences, others
            sequences, others, size = [], [], 0
    if others:
        yield sequences, others


class Classes:
    """The class of each word."""

    def __init__(self, frequent: np.ndarray):
        self.order = np.argsort(frequent)
        self.words = frequent[self.order]

    def of(self, words: np.ndarray, endings: np.ndarray) -> np.ndarray:
        if not len(self.words):
            return (OWN_CLASSES + endings).astype(np.uint8)
        at = np.minimum(np.searchsorted(self.words, words), len(self.words) - 1)
        return np.where(self.words[at] == words, self.order[at], OWN_CLASSES + endings).astype(np.uint8)


def first_texts(texts: DataFrame) -> DataFrame:
    """``FIRST_DOCUMENTS`` different texts, by hash, in one partition: copies of a text count once."""
    column = texts.columns[0]
    hashed = texts.select(column, F.xxhash64(column).alias("_hash"))
    chosen = hashed.select("_hash").distinct().orderBy("_hash").limit(FIRST_DOCUMENTS)
    return hashed.join(F.broadcast(chosen), "_hash", "left_semi").distinct().repartition(1).sortWithinPartitions("_hash", column).select(column)


def train_network(texts: DataFrame, classes: Classes) -> dict[str, np.ndarray]:
    """Learn from all texts; only one sum for each weight reaches the driver."""
    weights = recurrent.new_weights(CLASSES)

    def sums(batches: Iterator[pa.RecordBatch], rate: float, rounds: int, lanes: int) -> Iterator[pa.RecordBatch]:
        trainer, learnt = recurrent.Trainer(weights, rate), 0
        for sequences, _ in gathered(([classes.of(*w) for w in words], None) for _, words in grouped(batches, 0)):
            for _ in range(rounds):
                trainer.learn(sequences, lanes)
            learnt += sum(map(len, sequences))
        if learnt:
            values = recurrent.flat(trainer.w).astype(float) * learnt
            yield pa.RecordBatch.from_arrays(
                [pa.array(range(len(values)), pa.int32()), pa.array(values), pa.array(np.full(len(values), float(learnt)))], names=["at", "sum", "learnt"]
            )

    def averaged(some: DataFrame, rate: float, rounds: int, lanes: int) -> dict[str, np.ndarray]:
        made = some.mapInArrow(lambda batches: sums(batches, rate, rounds, lanes), "at int, sum double, learnt double")
        rows = made.groupBy("at").agg((F.sum("sum") / F.sum("learnt")).alias("value")).toArrow().to_pandas().sort_values("at")
        return recurrent.shaped(rows["value"].to_numpy(), CLASSES) if len(rows) else weights

    weights = averaged(first_texts(texts), FIRST_RATE, FIRST_ROUNDS, FIRST_LANES)
    return averaged(texts, NEXT_RATE, 1, recurrent.LANES)


def with_scores(docs: DataFrame, held_out: Column, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per document: its id, ``held_out``, ``n_tokens``, ``n_known``, ``train_tokens``, ``base_score`` and ``score``.

    The model learns from the documents that are not held out. Tokens are the
    words and the end of the text; known ones occur in training. Scores are log10
    probabilities of the whole text, the base's by smoothed word frequencies
    alone. A missing text is empty: its end is its only token. If ``held_out``
    is missing, the document is not held out. Repeated rows stay. Without any
    training text all words are equally likely.
    """
    marked = docs.select(F.col(id_col), F.col(text_col), F.coalesce(held_out, F.lit(False)).alias("held_out"))
    texts = marked.where("NOT held_out").select(text_col)
    counts = saved(count_words(texts))
    total, distinct = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("n")).first()
    listed = most_frequent(counts.select("word", "n"), LISTED).toArrow().to_pandas().sort_values(["n", "word"], ascending=False)
    frequent = listed["word"].to_numpy(np.int64).view(np.uint64)[:OWN_CLASSES]
    # How much count each class has, smoothed like the words in it.
    mass = np.zeros(CLASSES)
    mass[: len(frequent)] = listed["n"].to_numpy()[: len(frequent)] + SMOOTHING
    own = [int(w) for w in frequent.view(np.int64)]
    for ending, n, words in counts.where(~F.col("word").isin(own)).groupBy("ending").agg(F.sum("n"), F.count("n")).collect():
        mass[OWN_CLASSES + ending] = n + SMOOTHING * words
    mass += SMOOTHING
    log_mass, classes = np.log10(mass), Classes(frequent)
    weights = train_network(texts, classes)
    listed = listed.sort_values("word")
    shared = docs.sparkSession.sparkContext.broadcast((listed["word"].to_numpy(np.int64), np.log10(listed["n"].to_numpy(np.int64) + SMOOTHING)))

    def by_words(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[list[np.ndarray], tuple]]:
        """Groups of class sequences, each with its rows' columns but for the classes' probabilities."""
        known, log_counts = shared.value
        for rows, words in grouped(batches, 1):
            sequences = [classes.of(*w) for w in words]
            sizes = np.array([len(s) for s in sequences])
            tokens, owner = np.concatenate([w for w, _ in words]).view(np.int64), np.repeat(np.arange(len(words)), sizes)
            at = np.minimum(np.searchsorted(known, tokens), max(0, len(known) - 1))
            found = known[at] == tokens if len(known) else np.zeros(len(tokens), bool)
            by_word = np.bincount(owner[found], log_counts[at[found]], len(words))
            others = np.split(tokens[~found], np.cumsum(np.bincount(owner[~found], minlength=len(words)))[:-1])
            yield sequences, (
                rows.column(0), rows.column(2), pa.array(sizes), pa.array(np.bincount(owner[found], minlength=len(words))),
                pa.array(by_word), pa.array(others, pa.list_(pa.int64())),
            )

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for sequences, groups in gathered(by_words(batches)):
            by_class = recurrent.log_likelihood(weights, sequences) / np.log(10)
            by_class -= [log_mass[s].sum() for s in sequences]
            first = 0
            for columns in groups:
                end = first + len(columns[0])
                yield pa.RecordBatch.from_arrays(
                    [*columns, pa.array(by_class[first:end])], names=[id_col, "held_out", "n_tokens", "n_known", "by_word", "others", "by_class"]
                )
                first = end

    kind = docs.schema[id_col].dataType.simpleString()
    columns = f"`{id_col}` {kind}, held_out boolean, n_tokens long, n_known long, by_word double, others array<long>, by_class double"
    # Rows keep their places in the saved table, so a row's number names it.
    scored = saved(marked.mapInArrow(score, columns)).withColumn("_row", F.monotonically_increasing_id())
    rare = scored.select("_row", F.explode("others").alias("word")).join(counts.select("word", "n"), "word", "left")
    rare = rare.groupBy("_row").agg(F.sum(F.log10(F.coalesce("n", F.lit(0)) + SMOOTHING)).alias("_rare"), F.count("n").alias("_known"))
    by_word = F.col("by_word") + F.coalesce("_rare", F.lit(0.0))
    return scored.join(rare, "_row", "left").select(
        id_col,
        "held_out",
        "n_tokens",
        (F.col("n_known") + F.coalesce("_known", F.lit(0))).alias("n_known"),
        F.lit(total).cast("long").alias("train_tokens"),
        (by_word - F.col("n_tokens") * float(np.log10(total + SMOOTHING * (distinct + 1)))).alias("base_score"),
        (by_word + F.col("by_class")).alias("score"),
    )
