"""The daily run stops at the first failing step and reports each step."""

from __future__ import annotations

import datetime

from spendwatch.plans import daily
from spendwatch.sources import store
from spendwatch.sources.tables import read_feed, read_table


def test_latest_day_runs_end_to_end(spark, small_dir, tmp_path):
    card_feed, feed_files = read_feed(spark, small_dir)
    table = store.parquet_table(spark, str(tmp_path / "stored"), seed=read_table(spark, small_dir, "txn_history"))
    before = table.read().count()
    result = daily.run_day(card_feed, feed_files, table, str(tmp_path / "clean"))
    assert result.ok, result.message
    kept = result.steps["clean"]["rows_kept"]
    assert result.steps["load"]["rows_appended"] == kept
    assert table.read().count() == before + kept
    assert result.alerts.count() > 0


def test_day_without_files_stops_first(spark, small_dir, tmp_path):
    card_feed, feed_files = read_feed(spark, small_dir)
    table = store.parquet_table(spark, str(tmp_path / "stored"))
    result = daily.run_day(card_feed, feed_files, table, str(tmp_path / "clean"), day=datetime.date(2000, 1, 1))
    assert result.failed_step == "files" and result.alerts.count() == 0


def test_refused_load_keeps_clean_output_and_reports_nothing(spark, data_root, tmp_path):
    odd = str(data_root / "odd")
    card_feed, feed_files = read_feed(spark, odd)
    table = store.parquet_table(spark, str(tmp_path / "stored"), seed=read_table(spark, odd, "txn_history"))
    before = table.read().count()
    result = daily.run_day(card_feed, feed_files, table, str(tmp_path / "clean"))
    assert result.failed_step == "load"
    assert result.steps["load"]["violations"] > 0
    assert table.read().count() == before
    assert spark.read.parquet(str(tmp_path / "clean")).count() == result.steps["clean"]["rows_kept"]
    assert result.alerts.count() == 0
