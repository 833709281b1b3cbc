"""Rules of thumb for text quality, compiled into one projection.

``RULES`` is a table of measures with the least and the greatest value a good
text has. :func:`with_quality` turns it into a single boolean expression over
counts that Spark's own functions make, so no rule costs a pass of its own.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SPACE = r"\x20\x09-\x0D"
# Frequent function words of English, German, French and Spanish.
STOP_WORDS = (
    "a and are as at be by for from in is it of on or that the this to was with "
    "auf das dem den der des die ein eine für ist im mit nicht und von zu "
    "au dans de du elle en est et il la le les ne par pas pour qui que sur un une "
    "al con del el es los las no para por se su una y"
)
# Measure, then the least and the greatest value of a good text (None: no bound).
RULES = (
    ("chars_per_word", 2.0, 15.0),
    ("symbols_per_word", None, 0.25),
    ("stop_word_ratio", 0.05, None),
    ("words_per_line", 1.5, None),
    ("duplicate_line_ratio", None, 0.5),
)
MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def _measures() -> dict[str, Column]:
    n_words, n_lines = (F.greatest(F.col(c), F.lit(1)) for c in ("n_words", "_lines"))
    return {
        "chars_per_word": F.col("word_chars") / n_words,
        "symbols_per_word": F.col("n_symbols") / n_words,
        "stop_word_ratio": F.col("_stop_words") / n_words,
        "words_per_line": F.col("n_words") / n_lines,
        "duplicate_line_ratio": F.col("n_dup_lines") / n_lines,
    }


def compiled(rules: tuple[tuple[str, float | None, float | None], ...]) -> Column:
    """One boolean expression that holds where every rule of the table does."""
    measures, tests = _measures(), [F.lit(True)]
    for name, least, greatest in rules:
        if least is not None:
            tests.append(measures[name] >= least)
        if greatest is not None:
            tests.append(measures[name] <= greatest)
    return reduce(Column.__and__, tests)


def _repeated_words(keys: Column, bits: Column) -> Column:
    """Words in three-word windows that occur more than once.

    ``keys`` are the sorted windows: a hash, then the position in the last
    ``bits`` bits. Neighbours with equal hashes are repeats, and each repeat
    covers three words less those that the one before it covers.
    """
    text_of = lambda key: F.call_function("shiftrightunsigned", key, bits)
    repeated = F.filter(
        keys, lambda k, i: (text_of(k) == text_of(F.get(keys, i - 1))) | (text_of(k) == text_of(F.get(keys, i + 1)))
    )
    place = lambda key: key - F.call_function("shiftleft", text_of(key), bits)
    return F.aggregate(
        F.sort_array(F.transform(repeated, place)),
        F.struct(F.lit(0).cast("long").alias("n"), F.lit(-3).cast("long").alias("last")),
        lambda a, p: F.struct((a["n"] + F.least(F.lit(3).cast("long"), p - a["last"])).alias("n"), p.alias("last")),
        lambda a: a["n"],
    )


def with_counts(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """Add the counts of :data:`COUNTS` and those that only the rules use."""
    text = F.coalesce(F.col(text_col), F.lit(""))
    lines = F.filter(F.split(text, "\n", -1), lambda line: line.rlike(f"[^{SPACE}]"))
    hashed = F.transform(F.regexp_extract_all(text, F.lit(f"[^{SPACE}]+"), F.lit(0)), lambda w: F.xxhash64(w))
    stop_hashes = [F.xxhash64(F.lit(w)) for word in STOP_WORDS.split() for w in {word, word.capitalize(), word.upper()}]
    window = lambda h, i: F.xxhash64(h, F.get(F.col("_hashes"), i + 1), F.get(F.col("_hashes"), i + 2))
    starts = F.slice("_hashes", F.lit(1), F.greatest(F.size("_hashes") - 2, F.lit(0)))
    return (
        docs.withColumns({"_hashes": hashed, "_line_texts": lines})
        .withColumn("_bits", F.length(F.bin(F.size("_hashes").cast("long"))))
        .withColumn(
            "_keys",
            F.sort_array(F.transform(starts, lambda h, i: F.call_function("shiftleft", window(h, i), F.col("_bits")) + i)),
        )
        .withColumns({
            "n_words": F.size("_hashes").cast("long"),
            "word_chars": F.length(F.regexp_replace(text, f"[{SPACE}]+", "")).cast("long"),
            "n_symbols": F.regexp_count(text, F.lit("[#*$%&|<>]")).cast("long"),
            "n_dup_lines": (F.size("_line_texts") - F.size(F.array_distinct("_line_texts"))).cast("long"),
            "n_repeat_words": _repeated_words(F.col("_keys"), F.col("_bits")),
            "_lines": F.size("_line_texts").cast("long"),
            "_stop_words": F.size(F.filter("_hashes", lambda h: h.isin(stop_hashes))),
        })
        .drop("_hashes", "_line_texts", "_bits", "_keys")
    )


def with_quality(docs: DataFrame, text_col: str = "text", rules: tuple = RULES) -> DataFrame:
    """Add the counts of :data:`COUNTS`, ``base_failed`` and ``kept``.

    ``base_failed`` marks texts of fewer than ``MIN_WORDS`` words or with more
    than ``MAX_REPEAT_PERCENT`` percent repeated ones; ``kept`` is false for
    them and where a rule fails. A missing text counts as empty and fails.
    Words are compared by 64-bit hashes, of which a text of n words gives
    log2(n) bits to positions. Input columns named like the new ones are replaced.
    """
    base_failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words"))
    counted = with_counts(docs.drop(*COUNTS, "base_failed", "kept"), text_col)
    return counted.withColumns({"base_failed": base_failed, "kept": ~base_failed & compiled(rules)}).drop("_lines", "_stop_words")


def good_documents(docs: DataFrame, text_col: str = "text", rules: tuple = RULES) -> DataFrame:
    """The documents that :func:`with_quality` keeps, with their own columns."""
    # A row number in the condition keeps Spark from moving the filter below the
    # steps that compute the counts, which would write them all out in it again and again.
    judged = with_quality(docs.select("*", F.struct(*docs.columns).alias("_whole")), text_col, rules)
    numbered = judged.withColumn("_row", F.monotonically_increasing_id())
    return numbered.where("kept AND _row >= 0").select("_whole.*")
