"""Alerts across days and late rows, and the region-limited recomputation."""

from __future__ import annotations

import datetime
import random
from decimal import Decimal

from spendwatch.operators import anomalies
from spendwatch.plans import reports

SCHEMA = (
    "id_transaccion string, id_cliente string, fecha_hora timestamp, monto_usd decimal(12,2), "
    "tipo_comercio string, estado_transaccion string, es_monto_inusual boolean"
)


def stored(spark, rows):
    return spark.createDataFrame(
        [(k, c, t, Decimal(a) if a is not None else None, "nacional", s, False) for k, c, t, a, s in rows], SCHEMA
    )


def test_jump_across_midnight(spark):
    rows = [("A1", "C", datetime.datetime(2026, 6, 20, 23, 50), "10.00", "aprobada"),
            ("A2", "C", datetime.datetime(2026, 6, 21, 0, 10), "70.00", "aprobada")]
    got = anomalies.spend_anomalies(stored(spark, rows)).collect()
    assert [(a.id_transaccion, str(a.ratio_vs_anterior)) for a in got] == [("A2", "7.00")]


def test_late_row_withdraws_an_alert(spark):
    base = stored(spark, [("A1", "C", datetime.datetime(2026, 6, 20, 23, 50), "10.00", "aprobada"),
                          ("A2", "C", datetime.datetime(2026, 6, 21, 0, 10), "70.00", "aprobada")])
    late = stored(spark, [("A3", "C", datetime.datetime(2026, 6, 21, 0, 0), "20.00", "aprobada")])
    changes = {(r.id_transaccion, r.change) for r in reports.late_arrival_changes(base, late).collect()}
    assert changes == {("A2", "removed")}


def test_region_recompute_equals_full_recompute(spark):
    rng = random.Random(3)
    start = datetime.datetime(2026, 1, 1)
    rows = []
    for i in range(600):
        rows.append((f"T{i:04d}", f"C{rng.randint(0, 6)}", start + datetime.timedelta(hours=rng.randint(0, 300)),
                     None if i % 41 == 0 else f"{rng.choice([1, 2, 5, 10, 60, 400])}.00",
                     rng.choice(["aprobada", "aprobada", "rechazada", "pendiente"])))
    old, new = stored(spark, rows[:450]), stored(spark, rows[450:])
    region = reports.late_arrival_changes(old, new).collect()
    full_before = anomalies.spend_alerts(old)
    full_after = anomalies.spend_alerts(old.unionByName(new))
    full = reports.alert_changes(full_before, full_after).collect()
    assert sorted(map(tuple, region)) == sorted(map(tuple, full))
    only_new = reports.batch_alerts(old, new).collect()
    new_ids = {r[0] for r in rows[450:]}
    assert {a.id_transaccion for a in only_new} == {a.id_transaccion for a in full_after.collect() if a.id_transaccion in new_ids}


CLEAN_SCHEMA = (
    "id_transaccion string, id_cliente string, fecha_hora timestamp_ntz, monto_usd double, tipo_comercio string, "
    "estado_transaccion string, canal string, es_monto_inusual boolean, feed_file string, line_no bigint"
)
FILES_SCHEMA = "file_name string, feed_date date, arrived_at timestamp, header string, sender string"


def test_alerts_by_sender_counts_new_storable_rows_only(spark):
    history = stored(spark, [("H1", "C", datetime.datetime(2026, 6, 13, 10), "10.00", "aprobada")])
    day = datetime.datetime(2026, 6, 14)
    cleaned = spark.createDataFrame(
        [
            ("N1", "C", day.replace(hour=9), 60.0, "internacional", "aprobada", None, True, "f1", 2),
            ("N2", "D", day.replace(hour=10), 5.0, "nacional", "aprobada", None, False, "f1", 3),
            ("N3", "C", day.replace(hour=12), 400.0, "nacional", "aprobada", None, False, "f2", 2),
            # A negative amount breaks a stored-table rule, so the row cannot be stored.
            ("N4", "E", day.replace(hour=13), -12.5, "nacional", "aprobada", None, False, "f2", 3),
            # Already stored: not a new row.
            ("H1", "C", day.replace(hour=14), 90.0, "nacional", "aprobada", None, False, "f2", 4),
        ],
        CLEAN_SCHEMA,
    )
    header = "id_transaccion,id_cliente,fecha_hora,monto_usd,tipo_comercio,estado_transaccion"
    arrived = datetime.datetime(2026, 6, 15, 0, 30)
    files = spark.createDataFrame(
        [
            ("f1", datetime.date(2026, 6, 14), arrived, header, "s1"),
            ("f2", datetime.date(2026, 6, 14), arrived, header, None),
            ("f3", datetime.date(2026, 6, 15), arrived, header, "s1"),
        ],
        FILES_SCHEMA,
    )
    got = [tuple(r) for r in reports.alerts_by_sender(cleaned, files, history).collect()]
    assert got == [
        ("s1", datetime.date(2026, 6, 14), 1, 2, 1, 1, 1),
        (None, datetime.date(2026, 6, 14), 1, 1, 1, 0, 1),
        ("s1", datetime.date(2026, 6, 15), 1, 0, 0, 0, 0),
    ]
