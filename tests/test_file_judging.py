"""Feed files judged together: the outcome of each, and how often their rows are worked through for it."""

from __future__ import annotations

import datetime
from decimal import Decimal

from spendwatch import schema as S
from spendwatch.plans import load
from spendwatch.streaming import ingest
from spendwatch.streaming.feed_stream import CARD_FEED_SCHEMA

DAY = datetime.datetime(2026, 6, 15)
HEADER = ",".join(S.REQUIRED_COLUMNS)


def feed_of(spark, files: dict[str, list[tuple]]):
    """Feed tables of made-up files, given as ``(id, amount text)`` rows; files arrive in the order given."""
    rows = [
        (key, "C1", "2026-06-15 10:00:00", amount, "nacional", "aprobada", None, name, line)
        for name, content in files.items()
        for line, (key, amount) in enumerate(content, 2)
    ]
    info = [(name, DAY.date(), DAY + datetime.timedelta(hours=i), HEADER, "bank") for i, name in enumerate(files)]
    schema = "file_name string, feed_date date, arrived_at timestamp, header string, sender string"
    return spark.createDataFrame(rows, CARD_FEED_SCHEMA), spark.createDataFrame(info, schema)


def test_rows_are_read_once_for_status_and_once_for_cleaning(spark):
    card_feed, feed_files = feed_of(spark, {
        "a": [("T1", "1"), ("T2", "2"), ("T2", "3"), ("T2", "2")],
        "no id": [("T3", "1"), (None, "1"), (None, "2")],
        "unparsable": [("T4", "x")],
        "no rows": [],
        "b": [("T2", "-5"), ("T3", "4"), ("T3", "4")],
    })
    stored = spark.createDataFrame([("T1", "C1", DAY, Decimal(9), "nacional", "aprobada", False)], S.STORED_SCHEMA)
    decisions, rows, candidates = ingest.judge_files(card_feed, feed_files, stored)
    try:
        assert [(name, accepted, read) for name, accepted, _, read in decisions] == [
            ("a", True, 4), ("no id", False, 3), ("unparsable", False, 1), ("no rows", True, 0), ("b", True, 3),
        ]
        added = load.stored_form(rows).select(S.KEY, S.AMOUNT).collect()
        assert sorted(map(tuple, added)) == [("T2", Decimal(2)), ("T3", Decimal(4))]
        plan = candidates._jdf.queryExecution().analyzed().toString()
        assert plan.count("Window [") == 1 and "count(1)" not in plan
    finally:
        candidates.unpersist()


def test_files_missing_from_the_list_of_files_add_nothing(spark):
    card_feed, feed_files = feed_of(spark, {"a": [("T1", "1")]})
    decisions, rows, candidates = ingest.judge_files(card_feed, feed_files.where("file_name = 'b'"), spark.createDataFrame([], S.STORED_SCHEMA))
    assert decisions == [] and rows.count() == 0
    candidates.unpersist()
