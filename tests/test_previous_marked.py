"""The nearest marked row before each row, against a plain Python walk, for any split into chunks and batches."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from spendwatch.operators.ordered import previous_marked


def walk(rows):
    found, last = {}, {}
    for g, t, k, v, a, b in sorted(rows, key=lambda r: (r[0] is not None, r[0] or "", r[1], r[2])):
        found[k] = (last.get((g, "a")), last.get((g, "b")))
        for name, marked in (("a", a), ("b", b)):
            if marked:
                last[g, name] = v
    return found


@pytest.mark.parametrize("batch_rows, chunks", [(2, 9), (7, 30), (10_000, 5)])
def test_matches_a_plain_walk(spark, batch_rows, chunks):
    rng = random.Random(batch_rows)
    rows = [
        # Marks of the second kind are rare, so that rows look back over whole chunks.
        (rng.choice([None, "hot", "hot", "hot", "x", "y"]), rng.randint(0, 30), f"k{i:05d}", rng.choice([None, 5, 7, 9]), rng.random() < 0.7, rng.random() < 0.02)
        for i in range(700)
    ]
    df = spark.createDataFrame(rows, "g string, t int, k string, v int, a boolean, b boolean")
    expected = walk(rows)
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", batch_rows)
    try:
        found = previous_marked(df, "g", ["t", "k"], "v", {"pa": "a", "pb": "b"}, F.lit(True), chunks).collect()
        some = previous_marked(df, "g", ["t", "k"], "v", {"pa": "a", "pb": "b"}, F.col("pb") == 7, chunks).collect()
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    assert len(found) == len(rows) and {r.k: (r.pa, r.pb) for r in found} == expected
    assert {r.k: (r.pa, r.pb) for r in some} == {k: p for k, p in expected.items() if p[1] == 7}
