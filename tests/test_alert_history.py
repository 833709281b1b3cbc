"""Alerts over time against the alert list computed anew after every file."""

from __future__ import annotations

import datetime
import random
from collections import defaultdict
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from spendwatch import jobs
from spendwatch.operators import anomalies
from spendwatch.operators.as_of import previous_over_time
from spendwatch.plans import alert_history

SCHEMA = (
    "id_transaccion string, id_cliente string, fecha_hora timestamp, monto_usd decimal(12,2), "
    "tipo_comercio string, estado_transaccion string, es_monto_inusual boolean, file_number bigint"
)


def alerts_at(rows, number):
    """Plain Python: ``{id: previous amount}`` of the alerts once file ``number`` is loaded."""
    found, last = {}, {}
    for key, customer, time, amount, _, status, _, came in sorted(rows, key=lambda r: (r[2], r[0])):
        if status != "aprobada" or came > number:
            continue
        before = last.get(customer)
        if before and amount is not None and amount >= 5 * before:
            found[key] = before
        last[customer] = amount
    return found


def replay(rows, files):
    """Plain Python: ``(id, version, previous amount, added, withdrawn)`` by looking at the list after every file."""
    history, standing = defaultdict(list), {}
    for number in range(files + 1):
        now = alerts_at(rows, number)
        for key in list(standing):
            if now.get(key) != standing[key]:
                history[key][-1][2] = number
                del standing[key]
        for key, before in now.items():
            if key not in standing:
                history[key].append([before, number, None])
                standing[key] = before
    return {(key, i + 1, *h) for key, found in history.items() for i, h in enumerate(found)}


@pytest.mark.parametrize("seed, order", [(1, "any"), (2, "newest first"), (3, "in time")])
def test_history_equals_the_list_after_every_file(spark, seed, order):
    rng, files, start = random.Random(seed), 12, datetime.datetime(2026, 1, 1)
    rows = []
    for i in range(700):
        hour = rng.randint(0, 300)
        came = {"any": rng.choice([0, rng.randint(0, files)]), "newest first": files - hour * files // 300, "in time": hour * files // 300}[order]
        # Customer C0 has most of the rows, so it spans several ranges.
        customer = rng.choice(["C0", "C0", "C0", "C1", "C2", None])
        amount = None if i % 41 == 0 else Decimal(rng.choice([0, 1, 2, 5, 10, 60, 400]))
        rows.append((f"T{i:04d}", customer, start + datetime.timedelta(hours=hour), amount, "nacional",
                     rng.choice(["aprobada", "aprobada", "aprobada", "pendiente"]), False, came))
    stored = spark.createDataFrame(rows, SCHEMA)
    got = alert_history.alert_history(stored).select("id_transaccion", "version", "monto_anterior", "added", "withdrawn").collect()
    assert len(got) == len(set(got))
    assert set(map(tuple, got)) == replay(rows, files)


def test_chunks_change_nothing(spark):
    rng = random.Random(5)
    rows = spark.createDataFrame([("g", i, i, rng.randint(0, 30)) for i in range(400)], "g string, o int, v int, a bigint")
    one, many = ({tuple(r) for r in previous_over_time(rows, "g", ["o"], "v", "a", chunks=n).collect()} for n in (1, 9))
    assert one == many and len(one) > 399


def test_empty_table_has_no_history(spark):
    assert alert_history.alert_history(spark.createDataFrame([], SCHEMA)).count() == 0


def test_standing_alerts_are_the_final_list(spark, small_dir, scratch):
    card_feed, feed_files = jobs.read_feed(spark, small_dir)
    history = spark.read.parquet(f"{small_dir}/txn_history.parquet")
    # Two files at a time: rows of earlier groups count as stored for later ones.
    stored = alert_history.stored_with_files(card_feed, feed_files, history, f"{scratch}/stored", files_at_once=2)
    final = {tuple(r) for r in anomalies.spend_alerts(stored).collect()}
    found = jobs.customer_alert_history(spark, small_dir)
    standing = found.where(F.col("withdrawn_at").isNull()).drop("version", "added_at", "withdrawn_at").collect()
    assert len(standing) == len(final) and set(map(tuple, standing)) == final
    assert found.where(F.col("added_at").isNotNull()).count() > 0
