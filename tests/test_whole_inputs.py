"""Nothing is left out for being wide, late, old or one of many."""

from __future__ import annotations

import os
import time
from datetime import datetime

from pyspark.sql import functions as F

from spendwatch import schema as S
from spendwatch.functions import parsing, storage
from spendwatch.sources import feed, store
from spendwatch.streaming.feed_stream import CARD_FEED_SCHEMA, landing_stream


def test_csv_with_a_blank_first_name_and_twenty_columns(spark, tmp_path):
    names = ["", *(f"extra{i}" for i in range(12)), *S.REQUIRED_COLUMNS, "canal"]
    line = ["0", *("x" for _ in range(12)), *(f"v{i}" for i in range(len(S.REQUIRED_COLUMNS))), "web"]
    path = tmp_path / "txn_20260620_s00_00.csv"
    path.write_text(",".join(names) + "\n" + ",".join(line) + "\n")
    row = feed.read_feed_csv(spark, str(path)).card_feed.first()
    assert [row[c] for c in S.REQUIRED_COLUMNS] == [f"v{i}" for i in range(len(S.REQUIRED_COLUMNS))] and row.canal == "web"


def test_trailing_line_break_is_unparsable(spark):
    df = spark.createDataFrame([("2026-06-20 10:00:00\n", "12.50\n")], "t string, a string")
    assert tuple(df.select(parsing.bad_event_time("t"), parsing.bad_amount("a")).first()) == (True, True)


def test_times_where_the_session_zone_repeats_an_hour(spark):
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        said = ["2026-11-01 05:30:00", "2026-11-01 06:30:00", "2026-03-08 02:30:00", "1969-12-31 23:59:59"]
        df = spark.createDataFrame([(t,) for t in said], "t string")
        assert [r[0] for r in df.select(storage.utc_text(storage.instant("t", "UTC"))).collect()] == said
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)


def test_status_layout_replaces_statuses_that_have_gone(spark, scratch):
    row = lambda i, status: (f"T{i}", "C", datetime(2026, 1, 1), None, None, status, False)
    both = spark.createDataFrame([row(1, "aprobada"), row(2, "rechazada")], S.STORED_SCHEMA)
    mode = spark.conf.get("spark.sql.sources.partitionOverwriteMode")
    spark.conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic")
    try:
        store.write_status_layout(both, f"{scratch}/layout")
        store.write_status_layout(both.where(F.col(S.STATUS) == "aprobada"), f"{scratch}/layout")
    finally:
        spark.conf.set("spark.sql.sources.partitionOverwriteMode", mode)
    assert store.read_layout(spark, f"{scratch}/layout").count() == 1


def test_stream_takes_files_with_old_times(spark, tmp_path):
    landing = tmp_path / "landing"
    for name in ("new", "old"):
        spark.createDataFrame([(name,) + (None,) * 8], CARD_FEED_SCHEMA).coalesce(1).write.mode("append").parquet(str(landing))
        if name == "new":
            first = set(landing.glob("part-*"))
    for path in set(landing.glob("part-*")) - first:
        os.utime(path, (time.time() - 10 * 86400,) * 2)
    query = (
        landing_stream(spark, str(landing)).writeStream.trigger(availableNow=True)
        .option("checkpointLocation", str(tmp_path / "checkpoint")).format("parquet").start(str(tmp_path / "out"))
    )
    query.awaitTermination()
    assert spark.read.parquet(str(tmp_path / "out")).count() == 2
