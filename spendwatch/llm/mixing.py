"""Mix sources towards target weights by repeating or thinning their documents.

Each source gets a target number of words from the weights; the ratio of the
target to what the source holds is its repetition rate. A document is emitted
floor(rate) times, plus once more with the probability of the rate's fraction,
decided by a hash of its id: the same documents are drawn in every run.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spendwatch.llm.tables import join_groups, saved

WEIGHTS = (5, 2, 1)
MAX_REPEATS = 3
# Hash seeds tried per source; the draw whose words come nearest to the target is used.
SEEDS = 32
SIZE, KEY = "_mix_size", "_mix_source"


def word_count(text: Column) -> Column:
    """Number of words (runs of anything but ASCII white space); 0 for a missing text."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: tuple[float, ...] = WEIGHTS, max_repeats: float = MAX_REPEATS) -> DataFrame:
    """Target of each source: ``_mix_source``, ``source_size``, ``target``.

    ``sizes`` holds ``_mix_source`` and ``_mix_size`` per document. Sources
    take the weights in turn, in code point order with the missing source last.
    Together they keep the corpus's total size, but none exceeds
    ``max_repeats`` times its own: the excess goes to the others by weight.
    That is one common level, words per unit of weight, below each source's
    cap: the largest of the levels that result from capping the first k
    sources, in the order in which they reach their caps. There is one row per
    source, so the ordered windows here run over a small table.
    """
    ranked = sizes.groupBy(KEY).agg(F.sum(SIZE).alias("source_size")).withColumn(
        "_rank", F.row_number().over(Window.orderBy(F.col(KEY).asc_nulls_last())) - 1
    )
    weight = F.element_at(F.array(*map(F.lit, map(float, weights))), (F.col("_rank") % len(weights) + 1).cast("int"))
    cap = F.col("source_size") * float(max_repeats)
    order = Window.orderBy(F.col("_cap") / F.col("_weight"), "_rank")
    before, on = order.rowsBetween(Window.unboundedPreceding, -1), order.rowsBetween(0, Window.unboundedFollowing)
    everything = Window.orderBy(F.lit(0)).rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    return (
        ranked.withColumns({"_weight": weight, "_cap": cap})
        .withColumn("_total", F.sum("source_size").over(everything))
        .withColumn("_level", (F.col("_total") - F.coalesce(F.sum("_cap").over(before), F.lit(0.0))) / F.sum("_weight").over(on))
        .withColumn("_level", F.max("_level").over(everything))
        .select(KEY, "source_size", F.least("_cap", F.col("_level") * F.col("_weight")).alias("target"))
    )


def _draw(doc_id: Column, seed: Column | int) -> Column:
    """A number in [0, 1) that depends on the document's id, its size and the seed."""
    seed = F.lit(seed) if isinstance(seed, int) else seed
    return F.shiftrightunsigned(F.xxhash64(doc_id, F.col(SIZE), seed.cast("int")), 11) / float(1 << 53)


def with_copies(
    docs: DataFrame,
    weights: tuple[float, ...] = WEIGHTS,
    max_repeats: float = MAX_REPEATS,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
) -> DataFrame:
    """Every document with ``size``, ``source_size``, ``target`` and ``copies``, how often the mix takes it.

    A missing text is a document of size 0, a missing source is a source of its
    own, and rows with equal ids and sizes are drawn alike. Input columns named
    like the new ones are replaced.
    """
    made = ("size", "source_size", "target", "copies")
    sized = docs.drop(*made).withColumns({SIZE: word_count(F.col(text_col)), KEY: F.col(source_col)})
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    targets = saved(source_targets(sized.select(KEY, SIZE), weights, max_repeats)).withColumns(
        {"_whole": F.floor(rate), "_part": rate - F.floor(rate)}
    )
    # How far each seed's draw would miss each source's target.
    drawn = join_groups(sized.select(id_col, KEY, SIZE), targets.withColumnRenamed(KEY, "_of"), {KEY: "_of"})
    taken = [
        F.sum(F.when(_draw(F.col(id_col), k) < F.col("_part"), F.col(SIZE)).otherwise(0)).alias(f"_{k}") for k in range(SEEDS)
    ]
    missing = F.first("target") - F.first("_whole") * F.first("source_size")
    misses = drawn.groupBy(KEY).agg(missing.alias("_missing"), *taken).select(
        F.col(KEY).alias("_of"),
        F.array_min(
            F.array(*(F.struct(F.abs(F.col(f"_{k}") - F.col("_missing")).alias("miss"), F.lit(k).alias("seed")) for k in range(SEEDS)))
        )["seed"].alias("_seed"),
    )
    chosen = saved(join_groups(targets, misses, {KEY: "_of"})).withColumnRenamed(KEY, "_of")
    extra = (_draw(F.col(id_col), F.col("_seed")) < F.col("_part")).cast("long")
    return (
        join_groups(sized, chosen, {KEY: "_of"})
        .withColumns({"size": F.col(SIZE), "copies": F.col("_whole") + extra})
        .drop(SIZE, KEY, "_whole", "_part", "_seed")
    )


def mixed(docs: DataFrame, **options) -> DataFrame:
    """The documents as the mix takes them: each repeated as often as :func:`with_copies` says."""
    counted = with_copies(docs, **options).where("copies > 0")
    return counted.withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("copies")))).select(*docs.columns)
