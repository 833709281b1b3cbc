"""Large tables are worked on by more tasks, not by larger ones."""

from __future__ import annotations

from pyspark.sql import functions as F

from spendwatch.plans import clean


def test_large_feed_is_dealt_to_more_tasks(spark):
    feed = spark.range(1000, numPartitions=2).select(F.lit("f1").alias("feed_file"), F.col("id").alias("line_no"))
    assert clean.in_small_tasks(feed, 500) is feed
    dealt = clean.in_small_tasks(feed, 100)
    sizes = [n for _, n in dealt.groupBy(F.spark_partition_id()).count().collect()]
    assert sum(sizes) == 1000 and max(sizes) < 200 and dealt.exceptAll(feed).isEmpty()
