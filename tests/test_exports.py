"""JSON export: every stored column as a key, NULLs kept, times as UTC text."""

from __future__ import annotations

import datetime
import json
from decimal import Decimal

from spendwatch.sources import store

SCHEMA = (
    "id_transaccion string, id_cliente string, fecha_hora timestamp, monto_usd decimal(12,2), "
    "tipo_comercio string, estado_transaccion string, es_monto_inusual boolean"
)


def test_records_keep_nulls_and_exact_values(spark):
    # Made-up stored rows; one has a very long id to check nothing is shortened.
    long_id = "T-" + "9" * 5000
    rows = [
        ("T-1", "C-1", datetime.datetime(2026, 6, 21, 8, 5, 9), Decimal("12.50"), None, "aprobada", False),
        (long_id, "C-2 ", datetime.datetime(2026, 1, 1, 0, 0, 0), None, "internacional", None, True),
    ]
    df = spark.createDataFrame(rows, SCHEMA)
    previous = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/Bogota")
    try:
        # Instants built in UTC, then rendered from a session in another zone.
        utc_rows = spark.createDataFrame(rows, SCHEMA.replace("timestamp", "string")).selectExpr(
            "id_transaccion", "id_cliente", "CAST(concat(fecha_hora, 'Z') AS TIMESTAMP) AS fecha_hora",
            "monto_usd", "tipo_comercio", "estado_transaccion", "es_monto_inusual",
        )
        got = {r.id_transaccion: json.loads(r.record, parse_float=Decimal) for r in store.json_records(utc_rows).collect()}
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)
    assert df.count() == 2
    first, second = got["T-1"], got[long_id]
    assert list(first) == store.S.STORED_COLUMNS
    assert first["fecha_hora"] == "2026-06-21 08:05:09"
    assert first["monto_usd"] == Decimal("12.50") and first["tipo_comercio"] is None
    assert first["es_monto_inusual"] is False
    assert second["monto_usd"] is None and second["estado_transaccion"] is None
    assert second["id_transaccion"] == long_id and second["id_cliente"] == "C-2 "
    assert second["fecha_hora"] == "2026-01-01 00:00:00"


def test_every_stored_row_is_exported(spark, small_dir):
    from spendwatch import jobs

    records = jobs.json_records(spark, small_dir)
    stored = spark.read.parquet(f"{small_dir}/txn_history.parquet")
    assert records.count() == stored.count()
    parsed = {r.id_transaccion: json.loads(r.record) for r in records.collect()}
    assert all(len(v) == 7 for v in parsed.values())
