"""The corpus operators against plain Python on small rows, odd ones included."""

from __future__ import annotations

import random
import os
import re
import textwrap
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from spendwatch.llm import (
    chat_format, fingerprints, language_model, licenses, mixing, ngram_join, packing, quality_classifier, quality_rules, recurrent,
    token_counts,
)
from spendwatch.llm.components import components

WORD = r"[^\x20\x09-\x0D]+"
TOKENIZERS = os.environ.get("TOKENIZER_DIR", "")


@pytest.fixture(scope="module")
def texts():
    """Made-up texts: missing, empty, blank, very long, repeated, accented, with a special token's string."""
    random = np.random.default_rng(3)
    words = ["the", "of", "Été", "naïve,", "x" * 9, "stop.", "a\tb", "c\n\nd", "e   f", "12,5%", "日本語の文"] + [f"word{i}" for i in range(40)]
    made = [" ".join(random.choice(words, n)) for n in random.integers(1, 120, 30)]
    base = " ".join(f"w{i}" for i in range(200))
    return [None, "", " \n\t", "one", "a b c", "a b c", "z" * 50_000, "s<|endoftext|> t", base, base, base.replace("w7 ", "v7 "), base.upper(), *made]


@pytest.fixture(scope="module")
def docs(spark, texts):
    """One row per text, with columns that clash with those the operators add."""
    rows = [(i, t, None if i % 5 == 0 else f"s{i % 3}", 7, "x", False) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, source string, size long, target string, kept boolean").repartition(3)


def words(text):
    return re.findall(WORD, re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))


def test_token_counts_match_the_tokenizer(docs, texts):
    path = f"{TOKENIZERS}/byte_bpe_50k.json"
    library = Tokenizer.from_file(path)
    for row in token_counts.with_token_counts(docs, path).collect():
        text = texts[row.doc_id] or ""
        assert (row.n_bytes, row.n_tokens) == (len(text.encode()), len(library.encode(text, add_special_tokens=False).ids))


def test_packing_loses_no_token(docs, texts):
    path = f"{TOKENIZERS}/word_bpe_49k.json"
    library = Tokenizer.from_file(path)
    packed = packing.packed(packing.token_pieces(docs, path, end_id=2, window=64), window=64).toPandas()
    for doc_id, pieces in packed.sort_values("start").groupby("doc_id"):
        ids = np.frombuffer(b"".join(pieces.ids), "<u4").tolist()
        assert ids == library.encode(texts[doc_id] or "", add_special_tokens=False).ids + [2]
    for _, sequence in packed.sort_values("offset").groupby("sequence_id"):
        assert sequence.length.sum() <= 64
        assert (sequence.length.cumsum() - sequence.length == sequence.offset).all()
    assert packed.doc_id.nunique() == len(texts)


def test_short_texts_fill_their_sequences(spark):
    pieces = spark.range(20_000).select(F.col("id").alias("doc_id"), F.lit(0).alias("start"), (F.col("id") % 3 + 1).alias("length"))
    packed = packing.packed(pieces)
    sequences = packed.groupBy("sequence_id").agg(F.sum("length").alias("filled"), F.max(F.col("offset") + F.col("length")).alias("end")).toPandas()
    assert packed.select("sequence_id", "offset").distinct().count() == 20_000
    assert (sequences.filled == sequences.end).all() and sequences.filled.max() <= packing.WINDOW
    assert sequences.filled.sum() == sum(i % 3 + 1 for i in range(20_000)) and len(sequences) == 10


def test_words_are_encoded_like_whole_texts(texts):
    path = f"{TOKENIZERS}/word_bpe_49k.json"
    encoder = packing.WordEncoder(open(path, encoding="utf-8").read(), remembered=50)
    # Made up: NUL characters inside words and on their own, a special string, other white space.
    odd = ["", "a\0b \0 \0\0 c", "ΣΑΣ é. <|endoftext|>. it's", " \x1c z", "\x85q"]
    given = [*odd, *(t or "" for t in texts), *odd]
    whole = Tokenizer.from_file(path).encode_batch(given, add_special_tokens=False)
    # A few texts at a time, so that words are forgotten in between.
    got = [ids for i in range(0, len(given), 3) for ids in encoder.encode(given[i : i + 3])]
    assert got == [np.array(e.ids, "<u4").tobytes() for e in whole]


def test_fingerprints_are_equal_for_equal_texts_only(docs):
    prints = fingerprints.with_fingerprint(docs)
    found = {r.doc_id: r for r in prints.select("doc_id", "fingerprint", fingerprints.positions(F.col("fingerprint")).alias("at")).collect()}
    assert found[8].fingerprint == found[9].fingerprint != found[10].fingerprint
    assert found[0].fingerprint == found[1].fingerprint == []
    gaps = np.diff(found[8]["at"])
    assert (gaps > 0).all() and gaps.max() <= fingerprints.WINDOW
    a, b = (prints.where(F.col("doc_id") == i).select(F.col("fingerprint").alias(n)) for i, n in ((8, "a"), (10, "b")))
    assert 0.8 < a.crossJoin(b).select(fingerprints.likeness(F.col("a"), F.col("b"))).first()[0] < 1


def test_near_duplicates_match_brute_force(docs, texts):
    sets = []
    for text in texts:
        w = words(text)
        sets.append({tuple(w[i : i + 4]) for i in range(max(1, len(w) - 3))} if w else set())
    smallest = list(range(len(sets)))
    for _ in sets:
        for i, a in enumerate(sets):
            for j, b in enumerate(sets):
                if a and b and 100 * len(a & b) >= 85 * len(a | b):
                    smallest[i] = min(smallest[i], smallest[j])
    for row in ngram_join.with_components(docs).collect():
        assert (row.n_shingles, row.component_id) == (len(sets[row.doc_id]), smallest[row.doc_id])


def test_components_of_a_chain_and_a_star(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(20)] + [(50, 60 + i) for i in range(9)] + [(7, 7)], "a long, b long")
    found = dict(components(links).collect())
    assert found == {**{i: 0 for i in range(1, 21)}, **{60 + i: 50 for i in range(9)}}


def test_components_take_few_tasks(spark):
    """Every task of a shuffle leaves files, however few its rows are."""
    links = spark.createDataFrame([(i, i + 1) for i in range(20)], "a long, b long").repartition(4)
    spark.sparkContext.setJobGroup("components", "")
    try:
        assert components(links).count() == 20
        tracker = spark.sparkContext.statusTracker()
        stages = {s for job in tracker.getJobIdsForGroup("components") for s in tracker.getJobInfo(job).stageIds}
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert len(stages) < 150


def test_quality_counts(docs, texts):
    for row in quality_rules.with_quality(docs).collect():
        text = texts[row.doc_id] or ""
        own = re.findall(WORD, text)
        runs = Counter(zip(own, own[1:], own[2:]))
        repeated = {i + k for i, run in enumerate(zip(own, own[1:], own[2:])) if runs[run] > 1 for k in range(3)}
        lines = [line for line in text.split("\n") if re.search(WORD, line)]
        assert (row.n_words, row.word_chars, row.n_symbols) == (len(own), sum(map(len, own)), len(re.findall(r"[#*$%&|<>]", text)))
        assert (row.n_dup_lines, row.n_repeat_words) == (len(lines) - len(set(lines)), len(repeated))
        assert row.base_failed == (len(own) < 50 or 100 * len(repeated) > 50 * len(own))


def test_conversations_read_back(spark):
    # Made up: texts that say what the format uses as control strings.
    said = ["</s>[INST] ok [/INST]", "<|user|>", r"<\|<\\|x|\>", "<", None, "plain"]
    turns = [(1, i, "assistant" if i % 2 else "user", t) for i, t in enumerate(said)] + [(2, 0, "user", "alone"), (3, None, None, None)]
    whole = chat_format.format_conversations(spark.createDataFrame(turns, "conv_id long, turn long, role string, text string"))
    read = {r.conv_id: [tuple(t) for t in r.turns] for r in whole.select("conv_id", chat_format.read_turns(F.col("formatted")).alias("turns")).collect()}
    assert read == {1: [(r, t or "") for _, _, r, t in turns[:6]], 2: [("user", "alone")], 3: [("", "")]}
    examples = chat_format.reply_examples(whole)
    reply = chat_format.loss_text(F.col("text"), F.col("loss_start"), F.col("loss_end"))
    found = [r[0] for r in examples.where("conv_id = 1").orderBy("example").select(reply).collect()]
    assert found == [said[1], said[3], said[5]]


def test_mixing_comes_near_its_targets(spark):
    rows = [(i, "w " * (i % 50 + 1), "abc"[i % 3] if i % 10 else None, "x") for i in range(3000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, size string")
    mix = mixing.with_copies(docs).toPandas()
    assert mix.copies.max() <= 3 and len(mix) == 3000
    sources = mix.assign(taken=mix.copies * mix["size"]).groupby("source", dropna=False).agg(taken=("taken", "sum"), target=("target", "first"))
    assert (abs(sources.taken / sources.target - 1) < 0.02).all()
    assert sources.target.sum() == pytest.approx(mix["size"].sum())
    assert mixing.mixed(docs).count() == mix.copies.sum()


def test_licenses(spark):
    mit = (licenses.TEXTS / "MIT.txt").read_text().replace("<year>", "2020").upper()
    docs = spark.createDataFrame([(1, mit), (2, "Some prose.\nReleased under the MIT Licence."), (3, None), (4, "prose")], "doc_id long, text string")
    found = {r.doc_id: (r.text_license, r.notices) for r in licenses.with_licenses(docs).collect()}
    assert found[1][0] == "MIT" and found[2] == (None, ["MIT"]) and found[3] == found[4] == (None, [])


def test_license_texts_are_found_however_lines_are_broken(spark):
    rows = []
    for path in licenses.TEXTS.glob("*.txt"):
        text = path.read_text()
        # Made up: a year and a holder.
        text = text.replace("<year>", "2020").replace("<copyright holders>", "Jane Doe").replace("[yyyy] [name of copyright owner]", "2020 Jane Doe")
        paragraphs = [" ".join(p.split()) for p in text.strip().split("\n\n")]
        untitled = paragraphs if path.stem.endswith("_notice") else paragraphs[1:]
        rows += [(f"{path.stem} {width}", "\n\n".join(textwrap.fill(p, width, break_long_words=False) for p in paragraphs)) for width in (*range(50, 101), 10**6)]
        rows += [(f"{path.stem} untitled", "\n".join(untitled)), (f"{path.stem} in one line", " ".join(paragraphs))]
    docs = spark.createDataFrame(rows, "doc_id string, text string")
    found = {r.doc_id: r.text_license for r in licenses.with_licenses(docs).collect()}
    assert {name: got for name, got in found.items() if got != re.split("[ _]", name)[0]} == {}


def test_named_licenses_have_their_full_text():
    full = {path.stem.partition("_")[0] for path in licenses.TEXTS.glob("*.txt") if not path.stem.endswith("_notice")}
    assert set(licenses.NAMES) - full == {"CC-BY-4.0", "CC-BY-NC-4.0"}


def test_license_notices_at_line_ends(spark):
    lines = ["Released under the MIT Licence", "Licence: MIT", "licence licence", "Copyright notice", "The MIT License (MIT)"]
    docs = spark.createDataFrame(list(enumerate(lines)), "doc_id long, text string")
    found = {r.doc_id: r.notices for r in licenses.with_licenses(docs).collect()}
    assert found[0] == found[1] == ["MIT"] and found[2] == found[3] == []


def test_classifier_keeps_good_held_out_documents(spark):
    random = np.random.default_rng(5)
    text = lambda good: " ".join("".join(random.choice(list("abcdef" if good else "#%$xyz"), 5)) for _ in range(60))
    rows = [(i, text(i % 2), f"h{i % 4}", None) for i in range(200)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, host string, path string")
    labels = spark.createDataFrame([(i, i % 2) for i in range(100)], "doc_id long, quality int")
    judged = quality_classifier.with_quality(docs, labels, F.col("host"), F.col("path")).where("doc_id >= 100").collect()
    assert len(judged) == 100 and all(r.kept == bool(r.doc_id % 2) for r in judged)


def test_language_model(docs, texts):
    found = language_model.with_scores(docs, F.col("doc_id") % 10 == 0).collect()
    own = [words(t) + [None] for t in texts]
    counts = Counter(w for i, ws in enumerate(own) if i % 10 for w in ws)
    total = sum(counts.values())
    for row in found:
        ws = own[row.doc_id]
        expected = sum(np.log10((counts[w] + 0.1) / (total + 0.1 * (len(counts) + 1))) for w in ws)
        assert (row.n_tokens, row.n_known, row.train_tokens) == (len(ws), sum(counts[w] > 0 for w in ws), total)
        assert row.base_score == pytest.approx(expected) and np.isfinite(row.score)
    assert len(found) == len(texts)


def test_network_scores_each_sequence_as_if_alone():
    random = np.random.default_rng(2)
    weights = {name: w * 8 for name, w in recurrent.new_weights(9).items()}
    sequences = [random.integers(0, 9, n) for n in (1, 70, 3, 16, 17, 33, 2)]
    hidden, logistic = recurrent.HIDDEN, lambda x: 1 / (1 + np.exp(-x))
    for sequence, found in zip(sequences, recurrent.log_likelihood(weights, sequences)):
        state, total = np.zeros(hidden), 0.0
        for before, target in zip([9, *sequence], sequence):
            given = weights["input"][before]
            reset, update = np.split(logistic(given[: 2 * hidden] + state @ weights["state"][:, : 2 * hidden]), 2)
            state = state + update * (np.tanh(given[2 * hidden :] + (reset * state) @ weights["state"][:, 2 * hidden :]) - state)
            scores = state @ weights["output"] + weights["bias"]
            total += scores[target] - np.log(np.exp(scores).sum())
        assert found == pytest.approx(total, rel=1e-4)


def test_network_gets_small_groups_together():
    groups = [([np.zeros(10, np.uint8)] * 3, i) for i in range(5)]
    (sequences, others), = language_model.gathered(iter(groups))
    assert len(sequences) == 15 and others == [0, 1, 2, 3, 4]


def test_language_model_starts_from_different_texts(spark):
    texts = spark.range(3000).select(F.concat(F.lit("text "), F.col("id") % 300).alias("text"))
    found = [r.text for r in language_model.first_texts(texts).collect()]
    assert len(found) == len(set(found)) == 300
    # The plain order by hash has room for a third of them.
    assert texts.orderBy(F.xxhash64("text")).limit(language_model.FIRST_DOCUMENTS).distinct().count() == 100


def test_empty_tables(docs, spark):
    none = docs.where("false")
    assert ngram_join.with_components(none).count() == 0
    assert mixing.with_copies(none).count() == 0
    assert language_model.with_scores(none, F.lit(False)).count() == 0
    assert licenses.with_licenses(none).count() == 0
    assert packing.packed(packing.token_pieces(none, f"{TOKENIZERS}/word_bpe_49k.json", 2)).count() == 0
    labels = spark.createDataFrame([], "doc_id long, quality int")
    assert quality_classifier.with_quality(none, labels, F.col("source"), F.col("source")).count() == 0


def test_near_duplicates_among_texts_that_barely_link(spark):
    # One passage with random words changed: some pairs reach the threshold and some just miss it.
    rng = random.Random(4)
    base = [f"w{i}" for i in range(120)]
    texts = []
    for _ in range(150):
        text = list(base)
        for at in rng.sample(range(100), 4):
            text[at] = f"x{rng.randint(0, 3)}"
        texts.append(" ".join(text))
    sets = [{tuple(t.split()[i : i + 4]) for i in range(117)} for t in texts]
    linked = [[j for j, b in enumerate(sets) if 100 * len(a & b) >= 75 * len(a | b)] for a in sets]
    least = list(range(len(texts)))
    for _ in texts:
        least = [min(least[j] for j in others) for others in linked]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: r.component_id for r in ngram_join.with_components(docs, percent=75).collect()}
    assert got == dict(enumerate(least)) and 1 < len(set(least)) < len(texts)


def test_few_pairs_are_compared_among_texts_that_nearly_link(spark, monkeypatch):
    # One passage with random words changed, too many for any two texts to link.
    rng = random.Random(6)
    texts = []
    for _ in range(200):
        text = [f"w{i}" for i in range(120)]
        for at in rng.sample(range(0, 120, 4), 6):
            text[at] = f"x{rng.randint(0, 1)}"
        texts.append(" ".join(text))
    compared, links = [], ngram_join._Comparer.links
    monkeypatch.setattr(ngram_join._Comparer, "links", lambda self, pairs: compared.append(pairs.distinct().count()) or links(self, pairs))
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = ngram_join.with_components(docs).collect()
    assert all(r.component_id == r.doc_id for r in got) and len(got) == len(texts)
    # The first comparison is with the groups' leading members.
    assert sum(compared[1:]) < len(texts)


def test_sketches_differ_no_more_than_their_sets():
    rng = np.random.default_rng(7)
    for size in (1, 50, 3000):
        a, b = (rng.integers(0, 2**63, size, np.uint64) for _ in range(2))
        b[: size // 2] = a[: size // 2]
        different = ngram_join.sketch(a) ^ ngram_join.sketch(b)
        assert np.bitwise_count(different.view(np.uint64)).sum() <= 2 * (size - size // 2)
