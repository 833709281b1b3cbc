"""Find known licence texts by canonical digest.

A text is reduced to what tells licences apart: lower case, no punctuation, no
copyright statements, one spelling for words that are written in several ways.
Its digest is then looked up among those of known licences with a hash join.
Whole texts are looked up, however their lines are broken, and so is each line,
which finds one-line licence notices.
"""

from __future__ import annotations

from collections.abc import Iterator
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# One file for each wording, named by the licence's identifier; after "_", which wording it is.
TEXTS = Path(__file__).parent / "license_texts"
# What may follow these words is often left out: how to apply the licence.
END_OF_TERMS = "END OF TERMS AND CONDITIONS"
# Identifier: names by which notices call the licence.
NAMES = {
    "Apache-2.0": ("Apache License, Version 2.0", "Apache License 2.0", "Apache 2.0 License"),
    "BSD-2-Clause": ("BSD 2-Clause License", "Simplified BSD License"),
    "BSD-3-Clause": ("BSD 3-Clause License", "New BSD License", "Modified BSD License"),
    "CC-BY-4.0": ("CC BY 4.0", "Creative Commons Attribution 4.0 International License"),
    "CC-BY-NC-4.0": ("CC BY-NC 4.0", "Creative Commons Attribution-NonCommercial 4.0 International License"),
    "CC-BY-SA-4.0": ("CC BY-SA 4.0", "Creative Commons Attribution-ShareAlike 4.0 International License"),
    "CC0-1.0": ("CC0 1.0", "CC0 1.0 Universal"),
    "GPL-2.0": ("GNU General Public License, version 2", "GPLv2", "GPL 2.0"),
    "GPL-3.0": ("GNU General Public License, version 3", "GPLv3", "GPL 3.0"),
    "ISC": ("ISC License",),
    "LGPL-3.0": ("GNU Lesser General Public License, version 3", "LGPLv3"),
    "MIT": ("MIT License", "Expat License"),
    "MPL-2.0": ("Mozilla Public License, Version 2.0", "Mozilla Public License 2.0"),
}
NOTICES = ("Licensed under {}", "Released under {}", "Distributed under {}", "This work is licensed under {}", "{}", "License: {}", "SPDX-License-Identifier: {}")
# Beginnings of words whose spellings mean the same, and the one to use.
SPELLINGS = {
    "licence": "license", "organisation": "organization", "noncommercial": "non commercial",
    "sharealike": "share alike", "merchantibility": "merchantability", "whilst": "while", "per cent": "percent", "sub license": "sublicense",
    "https": "http",
}
# Words after "copyright" where licences speak of it; anything else after it is a year or a holder.
SPOKEN_OF = (
    "also|and|are|disclaimer|doctrines|holders?|if|including|interest|laws?|licenses?|like|line|more|notices?|on|or|owners?|ownership|"
    "patent|permission|resulting|statement|the software|then|those|treaty"
)
STATEMENT = rf"(?:copyright[ \n](?!(?:{SPOKEN_OF})[ \n])|c[ \n]\d)".replace("the software", r"the[ \n]software")
# What copyright statements stand before, whether or not a new line starts there.
AFTER_STATEMENT = (
    "permission is hereby granted free of charge", "permission to use copy modify", "redistribution and use in source and binary forms",
    "everyone is permitted to copy and distribute", "licensed under the apache license version 2 0 the license",
    "this program is free software", "this program comes with absolutely no warranty", "gnomovision comes with absolutely no warranty",
)
HEAD = rf"(?s)[ \n]{STATEMENT}.{{0,300}}?[ \n](?=(?:{'|'.join(AFTER_STATEMENT).replace(' ', '[ \\n]')})[ \n])"


def canonical(text: Column) -> Column:
    """The text in canonical form, its lines kept apart by single line feeds."""
    text = F.concat(F.lit("\n"), F.lower(F.coalesce(text, F.lit(""))), F.lit("\n"))
    text = F.replace(text, F.lit("©"), F.lit(" c "))
    text = F.regexp_replace(text, r"[^\p{L}\p{N}\n]+", " ")
    # Each word has a space before it, the first of a line too.
    text = F.replace(text, F.lit("\n"), F.lit("\n "))
    for spelling, usual in SPELLINGS.items():
        text = F.replace(text, F.lit(f" {spelling}"), F.lit(f" {usual}"))
    text = F.regexp_replace(text, r" *\n[ \n]*", "\n")
    text = F.regexp_replace(text, HEAD, "\n")
    return F.regexp_replace(text, rf"\n{STATEMENT}[^\n]*(?=\n)", "")


def digest(canonical_text: Column) -> Column:
    text = F.regexp_replace(canonical_text, r"\s+", " ")
    for spelling, usual in SPELLINGS.items():
        if " " in spelling:  # A line may have ended between its words.
            text = F.replace(text, F.lit(f" {spelling}"), F.lit(f" {usual}"))
    return F.sha2(F.trim(text), 256)


def _wordings(name: str, text: str) -> Iterator[str]:
    """A licence text as it is found: with its title, another usual one or none, and with or without what follows the terms."""
    yield text
    if name.endswith("_notice"):
        return
    title, _, terms = text.strip().partition("\n\n")
    names = NAMES.get(name, ())
    titles = [f"{article}{n}{end}" for n in names for article in ("", "The ") for end in ("", f" ({name})")] if title in names else [title]
    for body in {terms, terms.partition(END_OF_TERMS)[0] + END_OF_TERMS if END_OF_TERMS in terms else terms}:
        yield body
        yield from (f"{t}\n\n{body}" for t in titles)


def known_licenses(spark: SparkSession) -> DataFrame:
    """``license`` and ``digest`` of the licence texts kept here and of the usual one-line notices."""
    texts = [
        (path.stem.partition("_")[0], wording)
        for path in sorted(TEXTS.glob("*.txt")) for wording in _wordings(path.stem, path.read_text(encoding="utf-8"))
    ]
    for license_id, names in NAMES.items():
        for name in (license_id, *names):
            texts += [(license_id, notice.format(article + name)) for notice in NOTICES for article in ("", "the ")]
    table = spark.createDataFrame(texts, "license string, text string")
    return table.select("license", digest(canonical(F.col("text"))).alias("digest")).distinct()


def with_licenses(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", known: DataFrame | None = None) -> DataFrame:
    """One row per id: ``text_license``, the known licence the whole text is, and ``notices``, those its lines name.

    ``known`` holds ``license`` and ``digest`` of known texts (default:
    :func:`known_licenses`); it is a reference table of a few thousand rows at
    most and is broadcast. Documents without a licence, empty and missing texts
    have a missing ``text_license`` and no notices. CC-BY-4.0 and CC-BY-NC-4.0
    are known by their notices only. Rows with the same id count
    as one document, as do those without one.
    """
    known = F.broadcast(known_licenses(docs.sparkSession) if known is None else known)
    lines = F.filter(F.split("_canonical", "\n"), lambda line: F.trim(line) != "")
    found = (
        docs.select(F.col(id_col), canonical(F.col(text_col)).alias("_canonical"))
        .select(id_col, F.array_union(
            F.array(F.struct(F.lit(True).alias("whole"), digest(F.col("_canonical")).alias("digest"))),
            F.transform(lines, lambda line: F.struct(F.lit(False).alias("whole"), F.sha2(F.trim(line), 256).alias("digest"))),
        ).alias("_parts"))
        .select(id_col, F.explode("_parts").alias("_part"))
        .select(id_col, "_part.*")
        .join(known, "digest", "left")
        # Only the whole text keeps its row without a licence: it stands for the document.
        .where("whole OR license IS NOT NULL")
    )
    return found.groupBy(id_col).agg(
        F.min(F.when(F.col("whole"), F.col("license"))).alias("text_license"),
        F.array_sort(F.collect_set(F.when(~F.col("whole"), F.col("license")))).alias("notices"),
    )
