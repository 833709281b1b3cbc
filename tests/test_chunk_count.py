"""The ordered history is cut into more chunks as it grows."""

from __future__ import annotations

from spendwatch.operators import ordered


def test_chunks_grow_with_the_table(spark, monkeypatch):
    least = int(spark.conf.get("spark.sql.shuffle.partitions"))
    monkeypatch.setattr(ordered, "ROWS_PER_CHUNK", 100)
    assert ordered.chunks_for(spark.range(50)) == least
    assert ordered.chunks_for(spark.range(100 * least + 1)) == least + 1
