"""Loads are seen whole or not at all."""

from __future__ import annotations

import pytest

from spendwatch.sources.ledger import Ledger

SCHEMAS = {"a": "x int", "b": "y string"}


def test_loads_are_published_whole(spark, scratch):
    ledger = Ledger(spark, scratch, SCHEMAS)
    assert ledger.last() is None and ledger.read("a").count() == 0
    rows = lambda *xs: {"a": spark.createDataFrame([(x,) for x in xs], "x int"), "b": spark.createDataFrame([(str(x),) for x in xs], "y string")}
    ledger.publish(0, rows(1, 2))
    # The second table fails while it is written, after the first one was.
    broken = rows(3) | {"b": spark.range(1).selectExpr("raise_error('stopped') AS y")}
    with pytest.raises(Exception, match="stopped"):
        ledger.publish(1, broken)
    assert ledger.last() == 0 and sorted(r.x for r in ledger.read("a").collect()) == [1, 2]
    ledger.publish(1, rows(3))
    ledger.compact()
    ledger.publish(2, rows(4))
    again = Ledger(spark, scratch, SCHEMAS)
    assert again.last() == 2 and len(again._loads()) == 2
    assert sorted(r.x for r in again.read("a").collect()) == [1, 2, 3, 4]
    assert sorted(r.y for r in again.read("b").collect()) == ["1", "2", "3", "4"]
