"""Collocations against plain Python on small made-up texts."""

from __future__ import annotations

import re
from collections import Counter

import numpy as np
import pytest

from spendwatch.llm import collocations


def expected(rows, least, percent, top):
    """The result by its definition, with Python's whole numbers."""
    counts, totals = {}, Counter()
    for text, lang in rows:
        lang = lang or "und"
        text = re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\n-\r]", text):
            words = re.findall(r"[^ \t]+", piece)
            totals[lang] += len(words)
            counts.setdefault(lang, Counter()).update(tuple(words[i : i + k]) for k in range(1, 6) for i in range(len(words) - k + 1))
    result = []
    for lang, own in counts.items():
        candidates = {p: a for p, a in own.items() if len(p) > 1 and a >= least}
        around = Counter()
        for q, a in candidates.items():
            for k in range(2, len(q)):
                for i in range(len(q) - k + 1):
                    around[q[i : i + k]] = max(around[q[i : i + k]], a)
        found = []
        for p, a in candidates.items():
            if 100 * around[p] < percent * a:
                score, _, l, r = min((1000 * a * totals[lang] // (own[p[:k]] * own[p[k:]]), k, own[p[:k]], own[p[k:]]) for k in range(1, len(p)))
                found.append((" ".join(p), a, l, r, totals[lang], score))
        found.sort(key=lambda f: (-f[5], -f[1], f[0].encode()))
        result += [(lang, rank, *f) for rank, f in enumerate(found[:top], 1)]
    return sorted(result)


@pytest.fixture(scope="module")
def rows():
    random = np.random.default_rng(8)
    words = ["New", "york", "ÉTÉ", "été", "of", "the", "\x00", "a\x1cb", "日本", " ", "z" * 70, "𝒳", "ﬁ", *"cdefgh"]
    share = 1 / np.arange(1, len(words) + 1)
    texts = []
    for _ in range(60):
        picked = random.choice(words, random.integers(1, 80), p=share / share.sum())
        texts.append("".join(w + random.choice([" ", "\t ", " ", " ", ", ", ".", "\r\n"]) for w in picked))
    texts += [None, "", " \t", "?!", "the the the the the the the"] + ["One passage that many texts share, word by word"] * 9
    return [(t, (None, "en", "de", "und")[i % 4]) for i, t in enumerate(texts)]


@pytest.mark.parametrize(("listed", "part_words", "percent", "top"), [(1000, 10**6, 100, 2000), (5, 50, 100, 20), (0, 50, 60, 2000)])
def test_matches_plain_counting(spark, rows, monkeypatch, listed, part_words, percent, top):
    # Few listed words leave many phrases to be counted as text; small parts cut phrases at range bounds.
    monkeypatch.setattr(collocations, "LISTED", listed)
    monkeypatch.setattr(collocations, "PART_WORDS", part_words)
    docs = spark.createDataFrame([(*r, 5, 6) for r in rows], "text string, lang string, n long, phrase long").repartition(3)
    found = collocations.collocations(docs, least=4, percent=percent, top=top).collect()
    wanted = expected(rows, 4, percent, top)
    assert sorted(map(tuple, found)) == wanted and len(wanted) > 50


def test_scores_beyond_64_bits_are_exact(spark):
    # a, l, r, n for which 1000 * a * n has more than 64 bits and the quotient lies just below a whole number.
    rows = [(10**13 - 1, 10**12 + 1, 10**12 - 1, 9 * 10**12 + 7), (3 * 10**12, 3 * 10**12, 10**13 + 1, 10**13)]
    table = spark.createDataFrame(rows, "a long, l long, r long, n long")
    found = table.select("a", "l", "r", "n", collocations.score().alias("score")).collect()
    assert [r.score for r in found] == [1000 * r.a * r.n // (r.l * r.r) for r in found]


def test_empty_table(spark, rows):
    docs = spark.createDataFrame(rows, "text string, lang string")
    assert collocations.collocations(docs.where("false")).count() == 0
    assert collocations.collocations(docs.where("text is null")).count() == 0
