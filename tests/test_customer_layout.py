"""Batches added to the table kept by customer and time."""

from __future__ import annotations

from collections import Counter
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from spendwatch import jobs, schema as S
from spendwatch.plans import load
from spendwatch.sources.customer_layout import ORDER, CustomerLayout
from tests.helpers import duck, rows


def transactions(spark, customers: list[int], prefix: str, per_customer: int = 50):
    """Made-up stored transactions; customer 5 has ten times as many as the others."""
    many = F.when(F.col("c") == 5, 10 * per_customer).otherwise(per_customer)
    found = spark.createDataFrame([(c,) for c in customers], "c int").select("c", F.explode(F.sequence(F.lit(1), many)).alias("i"))
    return found.select(
        F.format_string(f"{prefix}-%d-%d", "c", "i").alias(S.KEY), F.format_string("C%02d", "c").alias(S.CUSTOMER),
        F.timestamp_seconds(F.lit(1_780_000_000) + F.col("i") * 977 % 5000).alias(S.TIME), F.col("i").cast("decimal(12,2)").alias(S.AMOUNT),
        F.lit("nacional").alias(S.MERCHANT), F.lit("aprobada").alias(S.STATUS), F.lit(False).alias(S.FLAG),
    )


def data_files(folder: Path) -> dict[str, int]:
    return {str(p): p.stat().st_mtime_ns for p in folder.glob("part-*/run=*/*.parquet")}


def check_order(table: CustomerLayout) -> None:
    """Every file is sorted, and files follow each other without overlap."""
    last = None
    for f in table._version().files:
        found = [tuple(r) for r in table.spark.read.parquet(f"{table.folder}/{f.path}").select(*ORDER).collect()]
        assert found == sorted(found) and len(found) == f.rows and (last is None or last < found[0])
        last = found[-1]


def test_only_files_with_new_rows_are_rewritten(spark, tmp_path):
    table = CustomerLayout(spark, str(tmp_path))
    old = transactions(spark, list(range(20)), "old")
    table.start(old, files=8)
    before, expected = data_files(tmp_path), Counter(rows(old.collect()))
    check_order(table)
    for prefix, customers in (("a", [3]), ("b", [0, 19]), ("c", [5]), ("d", list(range(25)))):
        names = {f.path for f in table._version().files}
        new = transactions(spark, customers, prefix, per_customer=5)
        table.append(new)
        expected += Counter(rows(new.collect()))
        assert Counter(rows(table.read().collect())) == expected
        check_order(table)
        kept = len(names & {f.path for f in table._version().files})
        assert kept == table.last_change["files_kept"] == len(names) - table.last_change["files_rewritten"]
        assert kept == 0 if prefix == "d" else kept >= len(names) // 4
    assert len(table._version().files) <= 12
    assert before.items() <= data_files(tmp_path).items()


def test_refused_empty_and_stored_batches_change_nothing(spark, tmp_path):
    table = CustomerLayout(spark, str(tmp_path))
    old = transactions(spark, [1, 2], "old")
    table.start(old, files=2)
    before = data_files(tmp_path)
    bad = transactions(spark, [1], "new").withColumn(S.STATUS, F.lit("unknown"))
    assert load.load(bad, table, on_conflict="skip").refused
    for batch in (old, old.limit(0)):
        assert load.load(batch, table, on_conflict="skip").rows_appended == 0
    assert data_files(tmp_path) == before and table._version().number == 0


def test_a_stop_before_the_record_leaves_the_old_table(spark, tmp_path, monkeypatch):
    table = CustomerLayout(spark, str(tmp_path))
    old = transactions(spark, [1, 2], "old")
    table.start(old, files=2)

    def stop(*_):
        raise KeyboardInterrupt

    with monkeypatch.context() as patched:
        patched.setattr(table, "_publish", stop)
        with pytest.raises(KeyboardInterrupt):
            table.append(transactions(spark, [1], "new"))
    assert Counter(rows(table.read().collect())) == Counter(rows(old.collect()))
    table.append(transactions(spark, [1], "new"))
    assert table.read().count() == 150


def test_rows_can_be_added_to_an_empty_table(spark, tmp_path):
    table = CustomerLayout(spark, str(tmp_path))
    table.start(spark.createDataFrame([], S.STORED_SCHEMA))
    assert table.read().count() == 0
    table.append(transactions(spark, [1], "new", per_customer=3))
    assert table.read().count() == 3


def test_job_gives_the_rows_of_the_retried_load(spark, small_dir):
    sql = (Path(jobs.__file__).parent / "plans" / "retry_load_skip_existing.sql").read_text()
    got = jobs.add_batch_to_customer_layout(spark, small_dir).collect()
    assert Counter(rows(got)) == Counter(rows(duck(small_dir).sql(sql).fetchall()))
