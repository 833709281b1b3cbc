"""Classify documents by their text and by what is known of the site they come from.

A logistic model over character pairs and repetition gives each document's own
evidence. Sites then speak for their documents: the expected share of good
documents of a host is shrunk towards the corpus's, that of a path towards its
host's, the more so the fewer documents it has. How much is estimated from how
far the groups differ beyond chance (empirical Bayes). All groups are plain
aggregations over the whole corpus; only the text model learns from a sample.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spendwatch.llm.tables import join_groups, saved

# The text model learns from at most so many labelled documents, drawn by a hash of their ids.
TRAINING_DOCUMENTS = 5_000
PAIRS = 1021
EDGE = 1e-6


def features(text: str | None) -> np.ndarray:
    """Relative frequencies of hashed byte pairs (as square roots), then size and repetition of words and lines."""
    data = (text or "").encode()
    codes = np.frombuffer(data, np.uint8).astype(np.int32)
    out = np.zeros(PAIRS + 4, np.float32)
    if len(codes) > 1:
        out[:PAIRS] = np.sqrt(np.bincount((codes[:-1] * 257 + codes[1:]) % PAIRS, minlength=PAIRS) / (len(codes) - 1))
    words, lines = data.split(), data.split(b"\n")
    out[PAIRS:] = (
        np.log1p(len(words)) / 10,
        1 - len(set(words)) / max(1, len(words)),
        1 - len(set(lines)) / len(lines),
        1,
    )
    return out


def fit(inputs: np.ndarray, good: np.ndarray, rounds: int = 400, ridge: float = 1e-4) -> np.ndarray:
    """Weights of a logistic model, by accelerated gradient descent."""
    weights, ahead = np.zeros(inputs.shape[1]), np.zeros(inputs.shape[1])
    rate = 4 / max(1e-9, np.linalg.norm(inputs, 2) ** 2 / len(inputs))
    for i in range(rounds):
        error = 1 / (1 + np.exp(-np.clip(inputs @ ahead, -30, 30))) - good
        last, weights = weights, ahead - rate * (inputs.T @ error / len(inputs) + ridge * ahead)
        ahead = weights + i / (i + 3) * (weights - last)
    return weights


def train(docs: DataFrame, labels: DataFrame, id_col: str, text_col: str, label_col: str, limit: int) -> np.ndarray:
    """Fit the text model on labelled documents; without labels of both kinds it has no opinion."""
    known = labels.where(F.col(id_col).isNotNull()).groupBy(id_col).agg(F.max(label_col).alias("_good")).where("_good IS NOT NULL")
    chosen = known.orderBy(F.xxhash64(id_col), id_col).limit(limit)

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = pa.array([features(text.as_py()).tobytes() for text in batch.column("text")], pa.binary())
            yield pa.RecordBatch.from_arrays([batch.column("good"), rows], names=["good", "features"])

    # Inner join on at most `limit` ids.
    texts = docs.select(id_col, F.col(text_col).alias("text")).join(F.broadcast(chosen), id_col)
    rows = texts.select(F.col("_good").cast("double").alias("good"), "text").mapInArrow(describe, "good double, features binary").limit(2 * limit).collect()
    good = np.array([r[0] for r in rows])
    if len(set(good)) < 2:
        return np.zeros(PAIRS + 4)
    return fit(np.stack([np.frombuffer(r[1], np.float32) for r in rows]), good)


def _log_odds(p: Column) -> Column:
    p = F.least(F.greatest(p, F.lit(EDGE)), F.lit(1 - EDGE))
    return F.log(p / (1 - p))


def _weight_of_prior(groups: DataFrame, overall: float) -> float:
    """How many documents the prior counts for, from the variance of groups' means beyond that of chance."""
    n, mean = F.col("_n"), F.col("_sum") / F.col("_n")
    row = groups.agg(F.sum(n * (mean - overall) ** 2), F.sum(n), F.sum(n * n), F.count(n)).first()
    if not row[1] or row[3] < 2:
        return 10.0
    chance = overall * (1 - overall)
    spread = (row[0] - (row[3] - 1) * chance) / max(1e-9, row[1] - row[2] / row[1])
    return float(min(1e4, max(1.0, chance / max(spread, 1e-9) - 1)))


def with_quality(
    docs: DataFrame,
    labels: DataFrame,
    host: Column,
    path: Column,
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "quality",
    limit: int = TRAINING_DOCUMENTS,
) -> DataFrame:
    """Add ``text_score`` (log-odds from the text), ``site_share``, ``quality_score`` (probability) and ``kept``.

    ``labels`` gives ``label_col`` 1 or 0 for some ids. ``site_share`` is the
    expected share of good documents on the document's path without itself.
    Missing hosts and paths are groups of their own and missing texts are
    empty. Input columns named like the new ones are replaced.
    """
    weights = train(docs, labels, id_col, text_col, label_col, limit)

    def evidence(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        # One text at a time leaves Arrow's memory, so long texts never stand side by side as strings.
        for texts in batches:
            yield pa.array([float(features(text.as_py()) @ weights) for text in texts], pa.float64())

    # Every text has a score. Unless Spark knows, filters on the result score all texts once more to drop missing scores.
    score = F.coalesce(F.arrow_udf(evidence, "double")(F.col(text_col)), F.lit(0.0))
    docs = docs.drop("text_score", "site_share", "quality_score", "kept")
    scored = docs.withColumns({"text_score": score, "_host": host, "_path": path})
    likely = 1 / (1 + F.exp(-F.col("text_score")))
    paths = saved(scored.groupBy("_host", "_path").agg(F.count(F.lit(1)).alias("_n"), F.sum(likely).alias("_sum")))
    hosts = saved(paths.groupBy("_host").agg(F.sum("_n").alias("_n"), F.sum("_sum").alias("_sum")))
    n, total = hosts.agg(F.sum("_n"), F.sum("_sum")).first()
    overall = total / n if n else 0.5
    for_host, for_path = _weight_of_prior(hosts, overall), _weight_of_prior(paths, overall)
    sites = saved(
        join_groups(
            paths.withColumnRenamed("_path", "_of_path"),
            hosts.select(F.col("_host").alias("_of_host"), F.col("_n").alias("_host_n"), F.col("_sum").alias("_host_sum")),
            {"_host": "_of_host"},
        ).withColumnRenamed("_host", "_of_host")
    )
    host_share = (F.col("_host_sum") - likely + for_host * overall) / (F.col("_host_n") - 1 + for_host)
    path_share = (F.col("_sum") - likely + for_path * host_share) / (F.col("_n") - 1 + for_path)
    final = F.col("text_score") + _log_odds(F.col("site_share")) - _log_odds(F.lit(overall))
    return (
        join_groups(scored, sites, {"_host": "_of_host", "_path": "_of_path"})
        .withColumn("site_share", path_share)
        .withColumn("quality_score", 1 / (1 + F.exp(-final)))
        .withColumn("kept", F.col("quality_score") >= 0.5)
        .drop("_host", "_path", "_n", "_sum", "_host_n", "_host_sum")
    )
