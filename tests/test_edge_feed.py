"""A hand-written feed with one edge case per customer, from CSV to alerts."""

from __future__ import annotations

import datetime
from decimal import Decimal

import pytest

from spendwatch import schema as S
from spendwatch.operators import anomalies
from spendwatch.plans import clean, load
from spendwatch.sources import feed

# Made-up transactions for this test; each customer name says what it checks.
EDGE_FEED = """id_transaccion,id_cliente,fecha_hora,monto_usd,tipo_comercio,estado_transaccion
E01,file_order,2025-03-01 09:00:00,20.00,nacional,aprobada
E01,file_order,2025-03-01 08:00:00,90.00,nacional,aprobada
E02,file_order,2025-03-01 10:00:00,100.00,nacional,aprobada
E03,exact_decimal,2025-03-01 09:00:00,0.07,nacional,aprobada
E04,exact_decimal,2025-03-01 10:01:00,0.35,nacional,aprobada
E05,just_below,2025-03-01 09:00:00,1000.00,nacional,aprobada
E06,just_below,2025-03-01 10:02:00,4996.00,nacional,aprobada
E07,half_up,2025-03-01 09:00:00,8.00,nacional,aprobada
E08,half_up,2025-03-01 10:03:00,61.00,nacional,aprobada
E09,over_1500,2025-03-01 09:00:00,300.00,nacional,aprobada
E10,over_1500,2025-03-01 10:04:00,1500.01,internacional,aprobada
E11,at_1500,2025-03-01 09:00:00,300.00,nacional,aprobada
E12,at_1500,2025-03-01 10:05:00,1500.00,internacional,aprobada
E13,zero_previous,2025-03-01 09:00:00,0.00,nacional,aprobada
E14,zero_previous,2025-03-01 10:06:00,500.00,nacional,aprobada
E15,null_between,2025-03-01 09:00:00,10.00,nacional,aprobada
E16,null_between,2025-03-01 09:30:00,,internacional,aprobada
E17,null_between,2025-03-01 10:07:00,500.00,nacional,aprobada
E18,skip_unapproved,2025-03-01 09:00:00,10.00,nacional,aprobada
E19,skip_unapproved,2025-03-01 09:20:00,,nacional,rechazada
E20,skip_unapproved,2025-03-01 09:40:00,2000.00,internacional,pendiente
E21,skip_unapproved,2025-03-01 10:08:00,60.00,nacional,aprobada
E23,same_time,2025-03-01 10:09:00,90.00,nacional,aprobada
E22,same_time,2025-03-01 10:09:00,10.00,nacional,aprobada
E24,sub_cent,2025-03-01 09:00:00,100.00,nacional,aprobada
E25,sub_cent,2025-03-01 10:10:00,1500.004,internacional,aprobada
E26,dedup_first,2025-03-01 09:00:00,1.00,nacional,rechazada
E26,dedup_first,2025-03-01 09:01:00,1.00,nacional,aprobada
E27,dedup_first,2025-03-01 10:11:00,50.00,nacional,aprobada
E28,null_categories,2025-03-01 10:12:00,2000.00,,
E29,nan_token,2025-03-01 10:13:00,NaN,internacional,pendiente
"""


@pytest.fixture
def edge_feed(spark, tmp_path):
    path = tmp_path / "txn_20250301_s00_00.csv"
    path.write_text(EDGE_FEED)
    return feed.read_feed_csv(spark, str(path))


def test_cleaning_rules(edge_feed):
    cleaned = clean.cleaned(edge_feed.card_feed, edge_feed.feed_files).collect()
    by_id = {r.id_transaccion: r for r in cleaned}
    assert len(cleaned) == 29
    assert by_id["E01"].monto_usd == 20.0 and by_id["E01"].line_no == 2
    assert by_id["E26"].estado_transaccion == "rechazada"
    assert by_id["E19"].monto_usd == 0.0 and by_id["E19"].filled
    assert by_id["E16"].monto_usd is None and by_id["E29"].monto_usd is None
    assert sorted(k for k, r in by_id.items() if r.es_monto_inusual) == ["E10", "E20", "E25"]
    assert all(r.es_monto_inusual is not None for r in cleaned)


def test_alerts_in_order(edge_feed):
    rows = clean.clean_transactions(edge_feed.card_feed, edge_feed.feed_files).drop("feed_file", "line_no", "canal")
    alerts = anomalies.spend_anomalies(load.stored_form(rows)).collect()
    got = [(a.id_transaccion, a.monto_anterior, a.monto_actual, a.ratio_vs_anterior, a.es_monto_inusual) for a in alerts]
    assert got == [
        ("E25", Decimal("100.00"), Decimal("1500.00"), Decimal("15.00"), True),
        ("E23", Decimal("10.00"), Decimal("90.00"), Decimal("9.00"), False),
        ("E08", Decimal("8.00"), Decimal("61.00"), Decimal("7.63"), False),
        ("E21", Decimal("10.00"), Decimal("60.00"), Decimal("6.00"), False),
        ("E02", Decimal("20.00"), Decimal("100.00"), Decimal("5.00"), False),
        ("E04", Decimal("0.07"), Decimal("0.35"), Decimal("5.00"), False),
        ("E10", Decimal("300.00"), Decimal("1500.01"), Decimal("5.00"), True),
        ("E12", Decimal("300.00"), Decimal("1500.00"), Decimal("5.00"), False),
    ]
    labels = {a.id_transaccion: a.nivel_alerta for a in alerts}
    assert labels["E25"] == S.CRITICAL_ALERT and labels["E12"] == S.ORDINARY_ALERT


def test_stored_form_of_edge_rows(edge_feed):
    rows = clean.clean_transactions(edge_feed.card_feed, edge_feed.feed_files).drop("feed_file", "line_no", "canal")
    stored = {r.id_transaccion: r for r in load.stored_form(rows).collect()}
    assert stored["E25"].monto_usd == Decimal("1500.00") and stored["E25"].es_monto_inusual
    assert stored["E01"].fecha_hora == datetime.datetime(2025, 3, 1, 9, 0)
    assert load.batch_violations(rows, load.stored_form(rows).limit(0)).count() == 0


def test_header_order_and_channel_column(spark, tmp_path):
    a = tmp_path / "txn_20250301_s00_00.csv"
    b = tmp_path / "txn_20250302_s00_00.csv"
    a.write_text("id_transaccion,id_cliente,fecha_hora,monto_usd,tipo_comercio,estado_transaccion\nA1,C1,2025-03-01 09:00:00,5,nacional,aprobada\n")
    b.write_text(
        "fecha_hora,canal,monto_usd,estado_transaccion,tipo_comercio,id_cliente,id_transaccion\n"
        "2025-03-02 09:00:00,web,7.50,aprobada,internacional,C2,B1\n"
    )
    tables = feed.read_feed_csv(spark, [str(a), str(b)])
    rows = {r.id_transaccion: r for r in feed.scan(tables.card_feed, tables.feed_files).collect()}
    assert rows["B1"].id_cliente == "C2" and rows["B1"].monto_usd == 7.5 and rows["B1"].canal == "web"
    assert rows["A1"].canal is None and rows["A1"].line_no == 2


def test_missing_columns_are_named_in_order(spark, tmp_path):
    path = tmp_path / "txn_20250301_s00_00.csv"
    path.write_text("id_transaccion,fecha_hora,tipo_comercio,estado_transaccion\nX,2025-03-01 09:00:00,nacional,aprobada\n")
    tables = feed.read_feed_csv(spark, str(path))
    with pytest.raises(feed.MissingColumnsError, match=r"\['id_cliente', 'monto_usd'\]"):
        feed.scan(tables.card_feed, tables.feed_files)


def test_absent_feed_path_fails(spark, tmp_path):
    with pytest.raises(Exception, match="PATH_NOT_FOUND"):
        feed.read_feed_csv(spark, str(tmp_path / "nowhere.csv"))


def test_header_only_file_gives_nothing(spark, tmp_path):
    path = tmp_path / "txn_20250301_s00_00.csv"
    path.write_text("id_transaccion,id_cliente,fecha_hora,monto_usd,tipo_comercio,estado_transaccion\n")
    tables = feed.read_feed_csv(spark, str(path))
    counts = clean.clean_counts(tables.card_feed, tables.feed_files).first()
    assert counts.rows_read == 0 and counts.rows_kept == 0 and counts.files_read == 1
    assert clean.clean_transactions(tables.card_feed, tables.feed_files).count() == 0


@pytest.mark.parametrize(
    "line", ["E1,C1,2025-03-01 09:00:00,5.00,nacional", "E1,C1,2025-03-01 09:00:00,5.00,nacional,aprobada,x"]
)
def test_ragged_lines_fail(spark, tmp_path, line):
    path = tmp_path / "txn_20250301_s00_00.csv"
    path.write_text("id_transaccion,id_cliente,fecha_hora,monto_usd,tipo_comercio,estado_transaccion\n" + line + "\n")
    with pytest.raises(feed.RaggedLinesError, match="txn_20250301_s00_00.csv: 1 lines"):
        feed.read_feed_csv(spark, str(path))


def test_quoted_commas_are_one_field(spark, tmp_path):
    # Made-up broken export: the amount uses a decimal comma inside quotes.
    path = tmp_path / "txn_20250301_s00_00.csv"
    path.write_text(
        "id_transaccion,id_cliente,fecha_hora,monto_usd,tipo_comercio,estado_transaccion\n"
        'E1,C1,2025-03-01 09:00:00,"12,50",nacional,aprobada\n'
        "E2,C1,2025-03-01 09:05:00,3.00,nacional,aprobada\n"
    )
    tables = feed.read_feed_csv(spark, str(path))
    rows = {r.id_transaccion: r for r in tables.card_feed.collect()}
    assert rows["E1"].monto_usd == "12,50"
    assert feed.scan(tables.card_feed, tables.feed_files).count() == 0
    assert [r.value for r in feed.parse_errors(tables.card_feed, tables.feed_files).collect()] == ["12,50"]
