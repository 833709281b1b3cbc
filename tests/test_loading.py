"""Loads: rule checks on whole batches, all-or-nothing appends and safe retries."""

from __future__ import annotations

import datetime

import pytest

from spendwatch.operators import quality
from spendwatch.plans import load
from spendwatch.sources import store

BATCH_SCHEMA = (
    "id_transaccion string, id_cliente string, fecha_hora timestamp_ntz, monto_usd double, "
    "tipo_comercio string, estado_transaccion string, es_monto_inusual boolean"
)
T0 = datetime.datetime(2026, 6, 21, 9, 0)


def batch(spark, rows, schema=BATCH_SCHEMA):
    return spark.createDataFrame(rows, schema)


def good(i, amount=10.0):
    return (f"N{i}", "C1", T0 + datetime.timedelta(minutes=i), amount, "nacional", "aprobada", False)


@pytest.fixture
def table(spark, tmp_path):
    seed = load.stored_form(batch(spark, [good(0), good(1)]))
    return store.parquet_table(spark, str(tmp_path / "stored"), seed=seed)


@pytest.mark.parametrize(
    "row, rule",
    [
        ((None, "C1", T0, 1.0, "nacional", "aprobada", False), "not_null"),
        (("X1", None, T0, 1.0, "nacional", "aprobada", False), "not_null"),
        (("X1", "C1", None, 1.0, "nacional", "aprobada", False), "not_null"),
        (("X1", "C1", T0, 1.0, "nacional", "aprobada", None), "not_null"),
        (("X1", "C1", T0, -0.01, "nacional", "aprobada", False), "amount_range"),
        (("X1", "C1", T0, 1e10, "nacional", "aprobada", False), "amount_range"),
        (("X1", "C1", T0, float("inf"), "nacional", "aprobada", False), "amount_range"),
        (("X1", "C1", T0, 2000.0, "Internacional", "aprobada", False), "merchant_domain"),
        (("X1", "C1", T0, 1.0, "nacional", "cancelada", False), "status_domain"),
        (("N0", "C1", T0, 1.0, "nacional", "aprobada", False), "already_stored"),
    ],
)
def test_each_rule_refuses_the_whole_batch(spark, table, row, rule):
    before = table.read().count()
    result = load.load(batch(spark, [good(5), row]), table)
    assert not result.loaded
    assert rule in {v[-1] for v in result.violations}
    assert table.read().count() == before


def test_repeated_id_in_batch(spark, table):
    result = load.load(batch(spark, [good(5), good(5)]), table)
    assert not result.loaded and {v[-1] for v in result.violations} == {"unique_key"}


def test_small_negative_amount_is_stored_as_zero(spark, table):
    result = load.load(batch(spark, [good(7, -0.004)]), table)
    assert result.loaded and result.rows_appended == 1
    assert str(table.read().where("id_transaccion = 'N7'").first().monto_usd) == "0.00"


def test_missing_flag_column_defaults_to_false(spark, table):
    rows = batch(spark, [good(8)]).drop("es_monto_inusual")
    assert load.load(rows, table).loaded
    assert table.read().where("id_transaccion = 'N8'").first().es_monto_inusual is False


def test_extra_column_is_refused(spark, table):
    rows = batch(spark, [good(9)]).selectExpr("*", "'web' AS canal")
    result = load.load(rows, table)
    assert not result.loaded and result.extra_columns == ["canal"]


def test_retry_skips_stored_ids_and_is_idempotent(spark, table):
    rows = batch(spark, [good(1), good(2), good(3)])
    assert not load.load(rows, table).loaded
    first = load.load(rows, table, on_conflict="skip")
    assert first.loaded and first.rows_skipped == 1 and first.rows_appended == 2
    second = load.load(rows, table, on_conflict="skip")
    assert second.rows_appended == 0 and second.rows_skipped == 3
    assert sorted(r.id_transaccion for r in table.read().collect()) == ["N0", "N1", "N2", "N3"]


def test_key_conflicts_and_new_rows_split_the_batch(spark, table):
    rows = batch(spark, [good(0), good(1, 99.0), good(4), (None, "C1", T0, 1.0, "nacional", "aprobada", False)])
    conflicts = {r.id_transaccion: r.identical for r in quality.key_conflicts(load.stored_form(rows), table.read()).collect()}
    fresh = [r.id_transaccion for r in quality.new_rows(rows, table.read()).collect()]
    assert conflicts == {"N0": True, "N1": False}
    assert sorted(fresh, key=str) == sorted(["N4", None], key=str)


def test_catalog_table_keeps_rules_and_rows(spark, tmp_path):
    name = "stored_rules_test"
    cols = store.create_transactions_table(spark, name, str(tmp_path / "t")).collect()
    assert [(c.column_name, c.nullable) for c in cols] == [
        ("id_transaccion", False), ("id_cliente", False), ("fecha_hora", False), ("monto_usd", True),
        ("tipo_comercio", True), ("estado_transaccion", True), ("es_monto_inusual", False),
    ]
    table = store.StoredTable(spark, name=name)
    assert load.load(batch(spark, [good(1)]), table).loaded
    store.create_transactions_table(spark, name, str(tmp_path / "t"))
    assert table.read().count() == 1
