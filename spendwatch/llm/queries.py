"""Ready-made jobs over a folder of Parquet tables, each a function of ``(spark, data_dir)``."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spendwatch.llm import (
    collocations, embedding_join, language_model, licenses, mixing, ngram_join, packing, quality_classifier, quality_rules, token_counts, whitening,
)

TOKEN_LIMIT = 512
END_TOKEN = 2


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def _tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds a context of 512 tokens."""
    counted = token_counts.with_token_counts(_table(spark, data_dir, "documents"), _tokenizer("byte_bpe_50k.json"))
    return counted.withColumn("over_limit", F.col("n_tokens") > TOKEN_LIMIT)


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document, the known licence it is and those its lines name."""
    return licenses.with_licenses(_table(spark, data_dir, "documents"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document, the counts the quality rules use and their verdict."""
    return quality_rules.with_quality(_table(spark, data_dir, "documents").select("doc_id", "text")).drop("text")


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The corpus as training sequences of 4096 tokens: where each piece of each document goes."""
    pieces = packing.token_pieces(_table(spark, data_dir, "documents"), _tokenizer("word_bpe_49k.json"), END_TOKEN, with_ids=False)
    return packing.packed(pieces)


def mixed_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words the training mix takes from each document, next to its source's target."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "text", "source")
    counted = mixing.with_copies(docs).withColumn("taken", F.col("copies") * F.col("size"))
    return counted.select("doc_id", "size", "source_size", "target", "taken", "source", "copies")


def classified_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document, its quality by text and site (source, then language within it), and whether to keep it."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "text", "source", "lang")
    labels = _table(spark, data_dir, "labels")
    return quality_classifier.with_quality(docs, labels, host=F.col("source"), path=F.col("lang")).drop("text")


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document, the number of its 4-word n-grams and the smallest id among its near duplicates."""
    return ngram_join.with_components(_table(spark, data_dir, "documents"))


def scored_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document, its probability under a language model that a tenth of the documents is held out from."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 10 == 0
    return language_model.with_scores(_table(spark, data_dir, "documents"), held_out)


def near_duplicate_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per embedding, how many others of its label it nearly equals, and whether it stands for its group."""
    return embedding_join.with_links(_table(spark, data_dir, "embeddings"))


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each embedding's strongest components at unit variance, one row per component, with the fit's figures."""
    rows, model = whitening.with_whitened(_table(spark, data_dir, "embeddings").select("vec_id", "embedding"))
    explained = F.array(*map(F.lit, model.explained if model else []))
    return rows.select("vec_id", "deviation", F.posexplode("whitened").alias("at", "whitened")).select(
        "vec_id",
        (F.col("at") + 1).alias("component"),
        F.lit(model.n if model else 0).cast("long").alias("n"),
        "deviation",
        "whitened",
        F.get(explained, F.col("at")).cast("double").alias("explained"),
        F.lit(model.identity_error if model else 0.0).alias("identity_error"),
    )


def corpus_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each language's 2,000 phrases whose words belong together most, with the counts that say so."""
    return collocations.collocations(_table(spark, data_dir, "documents"))
