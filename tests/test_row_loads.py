"""Loads that judge or settle single rows, run again on the same files."""

from __future__ import annotations

from collections import Counter

from spendwatch import jobs, schema as S
from spendwatch.operators import quality
from spendwatch.plans import backtest, quarantine, settle
from spendwatch.sources.tables import read_feed
from tests.helpers import rows


def test_second_load_with_quarantine_stores_nothing_again(spark, small_dir, tmp_path):
    table = jobs._seeded_ledger(spark, small_dir, "quarantine-test", quarantine.SCHEMAS)
    before = table.read("transactions").count()
    first = Counter(r.outcome for r in quarantine.load_with_quarantine(*read_feed(spark, small_dir), table, str(tmp_path / "1")).collect())
    assert set(first) == {"quarantined", "already_stored", "stored", "repeat"}
    stored = table.read("transactions")
    assert stored.count() == before + first["stored"]
    assert quality.audit(stored).count() == 0
    assert table.read("quarantine").count() == first["quarantined"]
    second = Counter(r.outcome for r in quarantine.load_with_quarantine(*read_feed(spark, small_dir), table, str(tmp_path / "2")).collect())
    assert second["stored"] == 0 and second["quarantined"] == first["quarantined"]
    assert table.read("transactions").count() == before + first["stored"]


# Made-up transactions: two pending ones and one already rejected.
STORED = """
    SELECT id AS id_transaccion, 'c' AS id_cliente, timestamp '2026-06-01 00:00:00' AS fecha_hora, cast(9 AS decimal(12,2)) AS monto_usd,
           'nacional' AS tipo_comercio, status AS estado_transaccion, false AS es_monto_inusual
    FROM VALUES ('a', 'pendiente'), ('b', 'pendiente'), ('r', 'rechazada'), ('n', NULL) AS t(id, status)
"""
# Made-up feed lines: for 'a' one of another customer, one with a bad amount, then two that could settle it.
FEED = """
    SELECT id AS id_transaccion, customer AS id_cliente, '2026-06-02 10:00:00' AS fecha_hora, amount AS monto_usd, 'internacional' AS tipo_comercio,
           status AS estado_transaccion, cast(NULL AS string) AS canal, 'f' AS feed_file, cast(line AS bigint) AS line_no
    FROM VALUES ('a', 'x', '1', 'aprobada', 2), ('a', 'c', '-5', 'aprobada', 3), ('a', 'c', '1500.004', 'aprobada', 4),
                ('a', 'c', '7', 'rechazada', 5), ('b', 'c', '7', 'pendiente', 6), ('r', 'c', '7', 'aprobada', 7), ('n', 'c', '7', 'aprobada', 8)
         AS t(id, customer, amount, status, line)
"""
FILES = f"SELECT 'f' AS file_name, date '2026-06-02' AS feed_date, timestamp '2026-06-02 23:00:00' AS arrived_at, '{','.join(S.REQUIRED_COLUMNS)}' AS header, 's' AS sender"


def test_only_pending_rows_are_settled_and_only_once(spark, tmp_path):
    table = settle.Ledger(spark, str(tmp_path / "table"), {settle.TRANSACTIONS: S.STORED_SCHEMA})
    stored = spark.sql(STORED)
    table.publish(0, {settle.TRANSACTIONS: stored})
    assert settle.settle(spark.sql(FEED), spark.sql(FILES), table, str(tmp_path / "1")) == {"approved": 1, "rejected": 0}
    after = {r[S.KEY]: r for r in table.read(settle.TRANSACTIONS).collect()}
    assert (after["a"][S.STATUS], str(after["a"][S.AMOUNT]), after["a"][S.FLAG]) == ("aprobada", "1500.00", True)
    old = {r[S.KEY]: r for r in stored.collect()}
    assert len(after) == 4 and all(rows([after[k]]) == rows([old[k]]) for k in "brn")
    assert settle.settle(spark.sql(FEED), spark.sql(FILES), table, str(tmp_path / "2")) == {"approved": 0, "rejected": 0}
    assert table.last() == 1


def test_default_threshold_counts_the_reported_alerts(spark, small_dir):
    found = {(r.min_ratio, r.limit_usd): r for r in jobs.backtest_alert_thresholds(spark, small_dir).collect()}
    assert len(found) == len(backtest.FACTORS) * len(backtest.LIMITS)
    assert found[S.JUMP_FACTOR, 1500].alerts == jobs.spend_anomalies(spark, small_dir).count() > 0


def test_thresholds_of_an_empty_history_are_zero(spark):
    none = backtest.alert_thresholds(spark.createDataFrame([], S.STORED_SCHEMA)).collect()
    assert len(none) == 35 and all((r.alerts, r.critical_alerts, r.customers) == (0, 0, 0) for r in none)
