"""Reading the named Parquet tables of a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

FEED_TABLES = ("card_feed", "feed_files")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def read_feed(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """The feed's ``card_feed`` and ``feed_files`` tables."""
    return read_table(spark, data_dir, "card_feed"), read_table(spark, data_dir, "feed_files")
