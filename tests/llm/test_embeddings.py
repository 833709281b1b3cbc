"""Embedding operators against numpy on small made-up vectors, odd ones included."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from spendwatch.llm import embedding_join, vectors, whitening

SCHEMA = "vec_id long, embedding array<float>, label string, links long, deviation string"


@pytest.fixture(scope="module")
def rows():
    """Vectors in bunches, with copies, multiples, and missing, zero, short and not finite ones."""
    random = np.random.default_rng(4)
    centres = random.normal(size=(12, 10))
    made = [(centres[i % 12] + random.normal(size=10) * 0.13).tolist() for i in range(300)]
    made += [made[0]] * 40 + [[2 * v for v in made[1]], [1e-30 * v for v in made[2]], [-v for v in made[3]]]
    made += [None, [], [0.0] * 10, [None, *[1.0] * 9], [float("nan")] * 10, [float("inf"), *[1.0] * 9], [1.0, 2.0], made[5][:9]]
    labels = [None if i % 17 == 0 else "ab"[i % 3 == 0] for i in range(len(made))]
    return [(1000 - i, v, label, 1, "x") for i, (v, label) in enumerate(zip(made, labels))]


def usable(vector) -> bool:
    return vector is not None and len(vector) == 10 and None not in vector and bool(np.isfinite(vector).all())


@pytest.mark.parametrize("tile", [7, 4096])
def test_links_match_brute_force(spark, rows, monkeypatch, tile):
    monkeypatch.setattr(embedding_join, "TILE", tile)
    monkeypatch.setattr(embedding_join.tiles, "__defaults__", (tile,))
    links, smallest = {r[0]: 0 for r in rows}, {r[0]: r[0] for r in rows}
    able = [(i, np.float32(v).astype(float), label) for i, v, label, *_ in rows if usable(v) and any(v) and label is not None]
    pairs = []
    for at, (i, v, label) in enumerate(able):
        for j, w, other in able[:at]:
            if label == other and v @ w / np.sqrt(v @ v) / np.sqrt(w @ w) >= 0.93:
                pairs.append((i, j))
                links[i] += 1
                links[j] += 1
    for _ in range(20):
        for i, j in pairs:
            smallest[i] = smallest[j] = min(smallest[i], smallest[j])
    found = embedding_join.with_links(spark.createDataFrame(rows, SCHEMA).repartition(3)).collect()
    assert {r.vec_id: (r.n_links, r.component_id, r.kept) for r in found} == {i: (links[i], smallest[i], smallest[i] == i) for i in links}
    assert len(found) == len(rows) and max(links.values()) > 20


def test_rows_without_an_id_and_repeated_rows(spark):
    rows = [(None, [1.0, 0.0], "a"), (None, [1.0, 0.0], "a"), (5, [1.0, 0.1], "a"), (5, [1.0, 0.1], "a"), (7, [1.0, 0.0], "a")]
    found = embedding_join.with_links(spark.createDataFrame(rows, "vec_id long, embedding array<double>, label string")).collect()
    assert sorted((r.vec_id or 0, r.n_links, r.component_id or 0, r.kept) for r in found) == [(0, 0, 0, True)] * 2 + [(5, 2, 5, True)] * 2 + [(7, 2, 5, False)]


def test_whitened_vectors_match_numpy(spark, rows):
    found, model = whitening.with_whitened(spark.createDataFrame(rows, SCHEMA).repartition(3), components=6)
    assert found.columns == ["vec_id", "label", "links", "whitened", "deviation"]
    given = {i: np.floor(64 * np.float32(v).astype(float)).astype(int) + 1_000_000 for i, v, *_ in rows if usable(v)}
    different = np.unique(list(given.values()), axis=0)
    sums, n = different.sum(axis=0), len(different)
    centred = different - sums / n
    values, axes = np.linalg.eigh(centred.T @ centred / n)
    values, axes = values[::-1][:6], axes[:, ::-1][:, :6]
    got = found.collect()
    assert sorted(r.vec_id for r in got) == sorted(given)
    for row in got:
        x = given[row.vec_id]
        assert row.deviation == ((n * x - sums) ** 2).sum()
        assert np.abs(row.whitened) == pytest.approx(np.abs((x - sums / n) @ axes / np.sqrt(values)), abs=1e-9)
    assert model.n == n and model.identity_error < 1e-9
    assert model.explained == pytest.approx(values / np.trace(centred.T @ centred / n))


@pytest.mark.parametrize("values", [np.arange(1, 31.0), np.r_[1 + 1e-9 * np.arange(10), np.arange(2, 22.0)], np.ones(30), np.r_[np.zeros(20), np.ones(10)], np.zeros(30)])
def test_eigenvectors_of_clustered_matrices(values):
    axes = np.linalg.qr(np.random.default_rng(1).normal(size=(30, 30)))[0]
    matrix = (axes * values) @ axes.T
    matrix = (matrix + matrix.T) / 2
    found, vectors_ = whitening.symmetric_eigen(matrix)
    assert np.abs(matrix @ vectors_ - vectors_ * found).max() < 1e-13
    assert np.abs(vectors_.T @ vectors_ - np.eye(30)).max() < 1e-14
    assert found == pytest.approx(np.sort(values)[::-1], abs=1e-13)


def test_equal_vectors_have_no_components(spark):
    found, model = whitening.with_whitened(spark.createDataFrame([(i, [1.0, 2.0]) for i in range(3)], "vec_id long, embedding array<double>"))
    assert [(r.whitened, r.deviation) for r in found.collect()] == [([None, None], 0)] * 3
    assert model.explained == [0, 0]


def test_empty_tables(spark, rows):
    for none in (spark.createDataFrame(rows, SCHEMA).where("false"), spark.createDataFrame([(1, None, "a", 1, "x")], SCHEMA)):
        assert embedding_join.with_links(none).count() == none.count()
        found, model = whitening.with_whitened(none)
        assert found.count() == 0 and model is None


def test_sums_of_whole_numbers_are_exact(spark):
    table = spark.range(5).select(F.array(F.lit(2**53 + 1), F.col("id")).alias("v")).repartition(3)
    assert vectors.block_sums(table, lambda x: x.sum(axis=0), "long") == [5 * (2**53 + 1), 10]
