"""Feed order survives files split across many input partitions."""

from __future__ import annotations

import datetime
import random

from spendwatch import schema as S
from spendwatch.plans import clean
from spendwatch.sources import feed


def write_feed(path, n, seed):
    rng = random.Random(seed)
    lines = ["estado_transaccion,monto_usd,id_transaccion,fecha_hora,tipo_comercio,id_cliente"]
    for i in range(n):
        # Made-up rows; ids repeat so that the first copy in the file must win.
        key = f"T{rng.randint(0, n // 3):06d}"
        amount = f"{rng.randint(1, 3000)}.{rng.randint(0, 99):02d}"
        lines.append(f"aprobada,{amount},{key},2026-06-20 {i % 24:02d}:{i % 60:02d}:00,internacional,C{i % 7}")
    path.write_text("\n".join(lines) + "\n")
    return lines


def test_line_numbers_and_first_copy_with_tiny_splits(spark, tmp_path):
    a, b = tmp_path / "txn_20260620_s00_00.csv", tmp_path / "txn_20260620_s01_00.csv"
    lines_a, lines_b = write_feed(a, 4000, 1), write_feed(b, 3000, 2)
    previous = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "8192")
    try:
        tables = feed.read_feed_csv(spark, [str(a), str(b)])
        assert spark.read.csv([str(a), str(b)]).rdd.getNumPartitions() > 10
        rows = feed.scan(tables.card_feed, tables.feed_files).collect()
        kept = clean.clean_transactions(tables.card_feed, tables.feed_files).collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", previous)
    by_pos = {(r.feed_file, r.line_no): r for r in rows}
    assert len(by_pos) == len(rows) == 7000
    for name, lines in (("txn_20260620_s00_00.csv", lines_a), ("txn_20260620_s01_00.csv", lines_b)):
        for line_no in (2, 3, 500, len(lines)):
            fields = lines[line_no - 1].split(",")
            assert by_pos[(name, line_no)].id_transaccion == fields[2]
    arrival = {r.file_name: r for r in tables.feed_files.collect()}
    order = sorted(arrival, key=lambda f: (arrival[f].arrived_at, f))
    expected = {}
    for name in order:
        lines = lines_a if name.endswith("s00_00.csv") else lines_b
        for i, line in enumerate(lines[1:], start=2):
            expected.setdefault(line.split(",")[2], (name, i))
    assert {r.id_transaccion: (r.feed_file, r.line_no) for r in kept} == expected


def test_times_in_a_given_format_are_read_and_refused_without_it(spark, tmp_path):
    path = tmp_path / "txn_20260329_s00_00.csv"
    # Made-up rows; 02:30 does not exist in Madrid on that day.
    times = ["29/03/2026 02:30", "2026-03-29 05:00:00", ""]
    path.write_text("\n".join([",".join(S.REQUIRED_COLUMNS), *(f"{i},c,{t},5,nacional,aprobada" for i, t in enumerate(times))]) + "\n")
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "Europe/Madrid")
    try:
        tables = feed.read_feed_csv(spark, str(path), time_format="dd/MM/yyyy HH:mm")
        found = {r[S.KEY]: r[S.TIME] for r in feed.scan(tables.card_feed, tables.feed_files).collect()}
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert found == {"0": datetime.datetime(2026, 3, 29, 2, 30), "1": datetime.datetime(2026, 3, 29, 5), "2": None}
    tables = feed.read_feed_csv(spark, str(path))
    assert [r.value for r in feed.parse_errors(tables.card_feed, tables.feed_files).collect()] == times[:1]
