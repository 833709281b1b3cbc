"""Connected components of a graph given by its links."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spendwatch.llm.tables import saved

# The smallest neighbours of so many linked nodes are broadcast; those of more are joined by a shuffle.
MAX_BROADCAST_LINKS = 500_000
# Few links go to few tasks: each task leaves files and takes time, however few its rows are.
LEAST_TASKS, TASK_LINKS = 8, 50_000


def _with_least(links: DataFrame, tasks: int, few: bool) -> DataFrame:
    """Every link with the smallest node that its ``a`` links to, or ``a`` itself if that is smaller."""
    least = links.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
    return links.join(F.broadcast(least.coalesce(tasks)) if few else least, "a")


def _both_ways(a: str, b: str, c: str, d: str) -> Column:
    """Two links for each row, made in one pass over the rows."""
    return F.inline(F.array(F.struct(F.col(a).alias("a"), F.col(b).alias("b")), F.struct(F.col(c).alias("a"), F.col(d).alias("b"))))


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``component`` (the smallest node it is connected with) for every linked node but the smallest.

    ``links`` has numbers ``a`` and ``b``. Links are turned over to smaller
    nodes in two alternating steps until each node links to its component's
    smallest (Kiveris et al. 2014, "Connected Components in MapReduce and
    Beyond"). Every step is an aggregation and a join, so a node with very many
    links is no single group; the number of rounds grows with the logarithm.
    Each step is saved, so that none is computed again by the next.
    """
    links = saved(links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    state = [F.count("a"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))]
    before, now = None, links.agg(*state).first()
    while now[0] and now != before:
        few, tasks = now[0] <= MAX_BROADCAST_LINKS, max(LEAST_TASKS, now[0] // TASK_LINKS)
        links = links.coalesce(tasks)
        # Nodes above a node go to the smallest one near it; then so do the node and those below it.
        near = _with_least(links.select(_both_ways("a", "b", "b", "a")), tasks, few).where("b > a OR b = least")
        links = saved(near.select(F.greatest("a", "b").alias("a"), F.col("least").alias("b")).distinct().coalesce(tasks))
        links = saved(_with_least(links, tasks, few).select(_both_ways("a", "least", "b", "least")).where("a <> b").distinct().coalesce(tasks))
        before, now = now, links.agg(*state).first()
    return links.toDF("node", "component")
