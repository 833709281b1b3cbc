"""CSV files held as lines: compared with Python's own CSV reader, line by line."""

from __future__ import annotations

import csv
import datetime
from collections import Counter, defaultdict

from spendwatch import jobs
from spendwatch import schema as S
from spendwatch.sources import csv_lines
from tests.helpers import duck, rows

NAMES = ",".join(S.REQUIRED_COLUMNS)


def text_rows(data_dir: str) -> dict[str, list[tuple]]:
    """Per file, the text of the known columns of each data line; none for files with a faulty header or line."""
    files = defaultdict(list)
    for name, line_no, line in duck(data_dir).sql("SELECT * FROM csv_lines ORDER BY file_name, line_no").fetchall():
        line = line.removeprefix("\ufeff").removesuffix("\r") if line_no == 1 else line.removesuffix("\r")
        if line.strip():
            files[name].append((line_no, next(csv.reader([line]))))
    found = {}
    for name, ((_, header), *data) in files.items():
        if set(S.REQUIRED_COLUMNS) <= set(header) and all(len(f) <= len(header) for _, f in data):
            place = {c: header.index(c) for c in [*S.REQUIRED_COLUMNS, S.CHANNEL] if c in header}
            found[name] = [
                (*((f[place[c]] or None) if c in place and place[c] < len(f) else None for c in (S.KEY, S.CUSTOMER, S.MERCHANT, S.STATUS, S.CHANNEL)), name, n)
                for n, f in data
            ]
    return found


def test_csv_rows_match_pythons_reader(spark, small_dir):
    got = jobs.read_csv_files(spark, small_dir).collect()
    expected = text_rows(small_dir)
    accepted = {r.file_name for r in got}
    assert accepted and accepted <= set(expected)
    mine = [(r.id_transaccion, r.id_cliente, r.tipo_comercio, r.estado_transaccion, r.canal, r.file_name, r.line_no) for r in got]
    assert Counter(mine) == Counter(row for name in accepted for row in expected[name])
    reasons = csv_lines.file_problems(spark.read.parquet(f"{small_dir}/csv_lines.parquet")).where("reason IS NOT NULL AND rows_read > 0").collect()
    assert not accepted & {r.feed_file for r in reasons}


def test_quotes_headers_and_rejections(spark):
    """Made-up files: each shows one way in which a file can differ."""
    files = {
        "quoted": ["\ufeff \r", f'"nota",,{NAMES}\r', '"a, ""b""",7,T1,C1,2026-06-15T10:00:00,"12.5",nacional,aprobada\r', "", ",,T2"],
        "short header": ["id_transaccion,id_cliente", "T3,C3"],
        "too long": [NAMES, "T4,C4,,,,,,"],
        "bad amount": [NAMES, "T5,C5,,1.00,,", "T6,C6,,abc,,"],
        "only a header": [NAMES],
    }
    lines = [(name, i, line) for name, content in files.items() for i, line in enumerate(content, 1)]
    table = spark.createDataFrame(lines, "file_name string, line_no long, line string")
    assert rows(csv_lines.typed_rows(table).orderBy("line_no").collect()) == [
        ("T1", "C1", datetime.datetime(2026, 6, 15, 10), 12.5, "nacional", "aprobada", None, "quoted", 3),
        ("T2", None, None, None, None, None, None, "quoted", 5),
    ]
    assert {r.feed_file: r.reason for r in csv_lines.file_problems(table).collect()} == {
        "quoted": None,
        "only a header": None,
        "short header": "missing columns: fecha_hora, monto_usd, tipo_comercio, estado_transaccion",
        "too long": "line 2: more fields than the header",
        "bad amount": "line 3: unparsable monto_usd",
    }


def test_cleaning_keeps_the_first_row_of_each_id(spark, small_dir):
    order = dict(duck(small_dir).sql("SELECT file_name, arrived_at FROM csv_files").fetchall())
    read = jobs.read_csv_files(spark, small_dir).collect()
    first = {}
    for r in sorted(read, key=lambda r: (order[r.file_name], r.file_name, r.line_no)):
        first.setdefault(r.id_transaccion, r)
    got = {(r.file_name, r.line_no): r for r in jobs.clean_csv_folder(spark, small_dir).collect()}
    assert got.keys() == {(r.file_name, r.line_no) for r in first.values()}
    for r in first.values():
        amount = 0.0 if r.monto_usd is None and r.estado_transaccion == "rechazada" else r.monto_usd
        clean = got[r.file_name, r.line_no]
        assert clean.monto_usd == amount
        assert clean.es_monto_inusual == (amount is not None and amount > 1500 and r.tipo_comercio == "internacional")


def test_star_schema_joins_back_to_the_history(spark, small_dir, scratch):
    from spendwatch.plans.dashboard import build_star_schema

    stored = spark.read.parquet(f"{small_dir}/txn_history.parquet")
    facts = build_star_schema(stored, scratch)
    for name, key in (("Dim_Cliente", "cliente_key"), ("Dim_Comercio", "comercio_key"), ("Dim_Fecha", "fecha_key")):
        facts = facts.join(spark.read.parquet(f"{scratch}/{name}"), key)
    assert Counter(rows(facts.select(*stored.columns).collect())) == Counter(rows(stored.collect()))
    assert facts.where("fecha <> to_date(fecha_hora)").count() == 0
