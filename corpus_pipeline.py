"""Prepare a corpus for training: filter, remove near duplicates, mix and pack.

Each stage takes ``(spark, docs, data_dir)`` and returns a DataFrame, which is
written as Parquet before the next stage reads it. All stages but the last
return the columns of ``documents``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spendwatch.llm import mixing, ngram_join, packing, quality_classifier, quality_rules
from spendwatch.llm.queries import END_TOKEN
from spendwatch.session import run_folder

# Near duplicates share at least this part of their runs of so many words.
NEAR_WORDS = 5
NEAR_PERCENT = 80
ROW = "_row"
# The Python workers also serve the other stages and keep what they remember, so packing remembers fewer words here.
REMEMBERED_WORDS = 250_000


def classify_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the documents that text and site together call good."""
    labels = spark.read.parquet(f"{data_dir}/labels.parquet")
    judged = quality_classifier.with_quality(docs, labels, host=F.col("source"), path=F.col("lang"))
    return judged.where("kept").select(*docs.columns)


def apply_quality_rules(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the documents that pass the quality rules."""
    return quality_rules.good_documents(docs)


def remove_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates.

    Documents are told apart by their place in the written input, so repeated
    rows count as copies and a missing id changes nothing. Documents without
    words equal no other and stay.
    """
    numbered = docs.withColumn(ROW, F.monotonically_increasing_id())
    groups = ngram_join.with_components(numbered, id_col=ROW, words=NEAR_WORDS, percent=NEAR_PERCENT)
    copies = groups.where(F.col(ROW) != F.col("component_id")).select(ROW)
    return numbered.join(copies, ROW, "left_anti").select(*docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Repeat and thin documents so that sources come near their target weights."""
    return mixing.mixed(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Pack the documents' tokens into training sequences; each piece has its token ids and its place."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return packing.packed(packing.token_pieces(docs, tokenizer, END_TOKEN, remembered=REMEMBERED_WORDS))


STAGES = [
    ("quality classifier", classify_quality),
    ("quality rules", apply_quality_rules),
    ("near duplicates", remove_near_duplicates),
    ("source mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to ``documents``, each written below the shared checkpoint folder and read again."""
    folder = run_folder(spark, "corpus")
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
