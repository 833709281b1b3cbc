"""The chunked previous-row operator against a plain Python walk, including a very hot group."""

from __future__ import annotations

import random

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from spendwatch.operators.ordered import neighbours, with_previous


def group_order(r):
    """Sort key of a row: group with NULL first, then time, then key."""
    return (r[0] is not None, r[0] or "", r[1], r[2])


def brute_previous(rows):
    out = {}
    last = {}
    for g, t, k, v in sorted(rows, key=group_order):
        out[k] = last.get(g, (None,))[0] if g in last else None
        last[g] = (v,)
    return out


def run(spark, rows, chunks):
    df = spark.createDataFrame(rows, "g string, t int, k string, v int")
    got = with_previous(df, "g", ["t", "k"], "v", "prev", chunks=chunks).collect()
    assert len(got) == len(rows)
    return {r.k: r.prev for r in got}


def test_hot_group_spanning_many_chunks(spark):
    rng = random.Random(7)
    rows = []
    for i in range(3000):
        g = "hot" if i % 3 else f"c{rng.randint(0, 40)}"
        v = None if i % 97 == 0 else rng.randint(0, 1000)
        rows.append((g, rng.randint(0, 50), f"k{i:05d}", v))
    assert run(spark, rows, chunks=16) == brute_previous(rows)


@settings(max_examples=15, deadline=None)
@given(
    st.lists(
        st.tuples(st.sampled_from(["a", "b", "c"]), st.integers(0, 5), st.integers(0, 10_000), st.one_of(st.none(), st.integers(0, 9))),
        min_size=1,
        max_size=60,
        unique_by=lambda r: r[2],
    ),
    st.integers(1, 7),
)
def test_matches_brute_force_for_any_split(spark, raw, chunks):
    rows = [(g, t, f"k{k:06d}", v) for g, t, k, v in raw]
    assert run(spark, rows, chunks) == brute_previous(rows)


def test_neighbours_across_batch_boundaries():
    rng = random.Random(11)
    groups = [None, "a", "b", "c"]
    rows = sorted(
        ((rng.choice(groups), rng.randint(0, 9), f"k{i:04d}", rng.choice([None, 1, 2, 3])) for i in range(400)),
        key=group_order,
    )
    table = pa.table({n: [r[i] for r in rows] for i, n in enumerate("gtkv")})
    for sizes in ([1] * 400, [400], [rng.randint(1, 9) for _ in range(400)]):
        batches, start = [], 0
        for size in sizes:
            if start >= len(rows):
                break
            batches.append(table.slice(start, size).to_batches()[0])
            start += size
        got = pa.Table.from_batches(list(neighbours(iter(batches), "g", "v"))).to_pylist()
        assert [r["k"] for r in got] == [r[2] for r in rows]
        for i, r in enumerate(got):
            same_before = i > 0 and rows[i - 1][0] == rows[i][0]
            assert r["_chunk_start"] == (i == 0)
            assert r["_chunk_end"] == (i == len(rows) - 1)
            assert r["_local_prev"] == (rows[i - 1][3] if same_before else None)


def test_null_group_and_small_arrow_batches(spark):
    rng = random.Random(3)
    rows = [
        (rng.choice([None, "hot", "hot", "x"]), rng.randint(0, 30), f"k{i:05d}", rng.choice([None, 5, 7, 9]))
        for i in range(600)
    ]
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "2")
    try:
        assert run(spark, rows, chunks=9) == brute_previous(rows)
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
