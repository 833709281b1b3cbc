"""Physical plans: built-in expressions only, filters reach the scan, layouts prune."""

from __future__ import annotations

import contextlib
import io

import pytest
from pyspark.sql import functions as F

from spendwatch import jobs
from spendwatch.sources import store
from spendwatch.sources.tables import read_table


def plan_text(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


@pytest.mark.parametrize(
    "name", ["csv_scan", "dedup_keep_first", "clean_counts", "quality_violations", "spend_anomalies",
             "alerts_in_date_range", "json_records", "duplicate_variants", "new_batch_alerts"]
)
def test_no_python_in_plans(spark, small_dir, name):
    text = plan_text(getattr(jobs, name)(spark, small_dir))
    for marker in ("PythonUDF", "BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas"):
        assert marker not in text


def test_status_filter_is_pushed_to_the_scan(spark, small_dir):
    text = plan_text(jobs.transactions_by_status(spark, small_dir))
    assert "PushedFilters: [IsNotNull(estado_transaccion), EqualTo(estado_transaccion,aprobada)]" in text


def test_status_layout_prunes_partitions(spark, small_dir, tmp_path):
    path = str(tmp_path / "by_status")
    store.write_status_layout(read_table(spark, small_dir, "txn_history"), path)
    text = plan_text(store.by_status(store.read_layout(spark, path), "pendiente"))
    assert "PartitionFilters: [isnotnull(estado_transaccion" in text
    assert "Filter (" not in text


def test_customer_layout_is_sorted_and_filter_pushed(spark, small_dir, tmp_path):
    path = str(tmp_path / "by_customer")
    store.write_customer_time_layout(read_table(spark, small_dir, "txn_history"), path, files=4)
    layout = store.read_layout(spark, path)
    text = plan_text(layout.where(F.col("id_cliente") == "C-00000000"))
    assert "EqualTo(id_cliente,C-00000000)" in text
    per_file = layout.withColumn("f", F.input_file_name()).groupBy("f").agg(
        F.min("id_cliente").alias("lo"), F.max("id_cliente").alias("hi")
    ).orderBy("lo").collect()
    for a, b in zip(per_file, per_file[1:]):
        assert a.hi <= b.lo


def test_dedup_limits_each_key_before_the_shuffle(spark, small_dir):
    text = plan_text(jobs.dedup_keep_first(spark, small_dir))
    assert "WindowGroupLimit" in text and "Partial" in text
