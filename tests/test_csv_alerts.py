"""The CSV stream's handling of one micro-batch."""

from __future__ import annotations

import datetime
import hashlib

from spendwatch import schema as S
from spendwatch.sources import csv_lines
from spendwatch.streaming import csv_alerts

NAMES = ",".join(S.REQUIRED_COLUMNS)


def test_a_micro_batch_looks_for_the_problems_of_its_files_once(spark, scratch, monkeypatch):
    # Made-up files; "damaged" is announced with another size than it has.
    row = "2026-06-15 10:00:0{},{},nacional,aprobada"
    files = {
        "a": [NAMES, "T1,C1," + row.format(0, 10), "T1,C1," + row.format(0, 90), "T2,C1," + row.format(1, 60), ""],
        "no id": [NAMES, "T5,C1," + row.format(2, 1), ",C1," + row.format(2, 1)],
        "unparsable": [NAMES, "T6,C1," + row.format(3, "x")],
        "damaged": [NAMES, "T7,C1," + row.format(4, 1)],
        "b": [NAMES, "T2,C1," + row.format(5, 1), "T3,C1," + row.format(6, 400)],
    }
    day = datetime.datetime(2026, 6, 15)
    announced = []
    for i, (name, lines) in enumerate(files.items()):
        content = "".join(f"{line}\n" for line in lines).encode()
        size = len(content) + (name == "damaged")
        announced.append((name, day + datetime.timedelta(hours=i), "bank", size, hashlib.md5(content).hexdigest()))
    paths = csv_alerts.CsvAlertPaths(f"{scratch}/landing", f"{scratch}/csv_files", f"{scratch}/kept")
    spark.createDataFrame(announced, "file_name string, arrived_at timestamp, sender string, n_bytes long, md5 string").write.parquet(paths.csv_files)
    csv_alerts.start_table(spark, paths.folder, spark.createDataFrame([], S.STORED_SCHEMA))
    landed = spark.createDataFrame([(n, i, line) for n, lines in files.items() for i, line in enumerate(lines, 1)], csv_alerts.LINE_SCHEMA)

    searches, search = [], csv_lines._file_problems
    monkeypatch.setattr(csv_lines, "_file_problems", lambda *tables: searches.append(tables) or search(*tables))
    csv_alerts.process_batch(landed, 0, paths)
    assert len(searches) == 1

    ledger = csv_alerts.tables(spark, paths.folder)
    assert {r.file_name: (r.outcome, r.rows_read, r.rows_stored) for r in ledger.read("files").collect()} == {
        "a": ("loaded", 3, 2), "no id": ("refused", 2, 0), "unparsable": ("refused", 1, 0), "damaged": ("damaged", 1, 0), "b": ("loaded", 2, 1),
    }
    assert [(r.id_transaccion, float(r.monto_anterior)) for r in csv_alerts.current_alerts(spark, paths.folder).collect()] == [("T3", 60), ("T2", 10)]
