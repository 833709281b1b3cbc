"""Winnowed fingerprints of whole texts, made by Spark's own functions.

A text's words (longer ones in pieces, so that text without spaces counts too)
are hashed in runs of ``GRAM``, and of every ``WINDOW`` successive hashes the
smallest is kept, the rightmost of equal ones. Two texts that share a run of
``GRAM + WINDOW - 1`` pieces therefore share a kept hash, and its positions
tell where. Texts share few hashes otherwise.

A fingerprint is an array of numbers, each a hash and its position in one;
:func:`hashes` and :func:`positions` take them apart.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

GRAM = 4
WINDOW = 8
PIECE = r"[^\x20\x09-\x0D]{1,8}"
POSITION_BITS = 31
LAST = (1 << POSITION_BITS) - 1


def _least_with(values: str, distance: int) -> Callable[[Column, Column], Column]:
    return lambda x, i: F.least(x, F.get(F.col(values), i + distance))


def with_fingerprint(docs: DataFrame, text_col: str = "text", out: str = "fingerprint") -> DataFrame:
    """Add ``out``, the text's fingerprint (replacing a column of that name).

    Equal texts have equal fingerprints. A text of fewer than ``GRAM`` pieces
    has one hash for all of it; an empty or missing one has none.
    """
    pieces = F.regexp_extract_all(F.coalesce(F.col(text_col), F.lit("")), F.lit(PIECE), F.lit(0))
    hashed, low = "_piece_hashes", "_low"
    n = F.size(hashed)
    starts = F.slice(hashed, F.lit(1), F.greatest(n - GRAM + 1, F.least(n, F.lit(1))))

    def gram(h: Column, i: Column) -> Column:
        """A hash of 32 bits, then the position counted down, so that the least of equal hashes is the rightmost."""
        run = F.xxhash64(h, *(F.get(F.col(hashed), i + k) for k in range(1, GRAM)))
        return F.shiftleft(F.shiftrightunsigned(run, 32), POSITION_BITS) + (F.lit(LAST) - i)

    df = docs.withColumn(hashed, F.transform(pieces, lambda p: F.xxhash64(p))).withColumn(low, F.transform(starts, gram))
    # The least of 2, 4, 8, ... successive values from the least of half as many.
    span = 1
    while span < WINDOW:
        df = df.withColumn(low, F.transform(low, _least_with(low, span)))
        span *= 2
    windows = F.slice(low, F.lit(1), F.greatest(F.size(low) - WINDOW + 1, F.least(F.size(low), F.lit(1))))
    return df.withColumn(out, F.array_distinct(windows)).drop(hashed, low)


def hashes(fingerprint: Column) -> Column:
    """The distinct hashes of a fingerprint."""
    return F.array_distinct(F.transform(fingerprint, lambda x: F.shiftrightunsigned(x, POSITION_BITS)))


def positions(fingerprint: Column) -> Column:
    """For each entry of a fingerprint, the number of pieces before its run."""
    return F.transform(fingerprint, lambda x: F.lit(LAST) - x.bitwiseAND(F.lit(LAST)))


def likeness(a: Column, b: Column) -> Column:
    """Share of the hashes of either fingerprint that both have: 1 for two empty ones, 0 if only one is empty."""
    common = F.size(F.array_intersect(hashes(a), hashes(b)))
    total = F.size(hashes(a)) + F.size(hashes(b)) - common
    return F.when(total == 0, 1.0).otherwise(common / F.greatest(total, F.lit(1)))


def digest(fingerprint: Column) -> Column:
    """A short text that is equal for equal fingerprints."""
    return F.md5(F.array_join(fingerprint.cast("array<string>"), " "))
