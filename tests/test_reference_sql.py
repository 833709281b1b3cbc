"""Every query with reference SQL returns exactly what DuckDB computes from the same tables."""

from __future__ import annotations

from collections import Counter
from pathlib import Path

import pytest

from spendwatch import jobs
from tests.helpers import duck, rows

SQL_FILES = sorted((Path(jobs.__file__).parent).rglob("*.sql"))
ORDERED = {
    "spend_anomalies", "alerts_in_date_range", "new_batch_alerts", "daily_fraud_run", "customer_history",
    "alerts_by_sender",
}


@pytest.mark.parametrize("sql_file", SQL_FILES, ids=lambda p: p.stem)
def test_query_matches_reference_sql(spark, small_dir, sql_file):
    name = sql_file.stem
    got = getattr(jobs, name)(spark, small_dir)
    expected = duck(small_dir).sql(sql_file.read_text()).fetchall()
    actual = got.collect()
    assert Counter(rows(actual)) == Counter(rows(expected))
    assert got.columns == [d[0] for d in duck(small_dir).sql(sql_file.read_text()).description]
    if name in ORDERED:
        assert rows(actual) == rows(expected)
