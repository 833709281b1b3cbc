"""The load job: cleaned rows → stored form → whole-batch validation → append.

The batch is checked in full before anything is written, and refused whole
on any violation, so a bad row can never leave a partial load behind. With
``on_conflict="skip"`` rows whose id is already stored are dropped first,
which makes retrying a load that stopped part-way safe and idempotent.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from spendwatch import schema as S
from spendwatch.functions import storage
from spendwatch.operators import quality
from spendwatch.sources.store import StoredTable

BATCH_LOCATOR = [S.KEY]


def with_flag(batch: DataFrame) -> DataFrame:
    """Give a batch without the flag column a false flag, as the table's default does."""
    if S.FLAG in batch.columns:
        return batch
    return batch.withColumn(S.FLAG, F.lit(False))


def stored_form(batch: DataFrame, zone: str = "UTC", extra: tuple[str, ...] = ()) -> DataFrame:
    """Cleaned rows in the stored table's types, with the ``extra`` columns as they are.

    ``fecha_hora``: the wall-clock time read in ``zone`` (UTC by default) as
    an instant. ``monto_usd``: rounded to cents, halves away from zero, as
    decimal(12,2); values that cannot be stored become NULL here and are
    violations for the loader. A missing flag column becomes false.
    """
    batch = with_flag(batch)
    return batch.select(
        F.col(S.KEY),
        F.col(S.CUSTOMER),
        storage.instant(S.TIME, zone).alias(S.TIME),
        storage.money(S.AMOUNT).alias(S.AMOUNT),
        F.col(S.MERCHANT),
        F.col(S.STATUS),
        storage.flag(S.FLAG).alias(S.FLAG),
        *extra,
    )


def extra_columns(batch: DataFrame, ignore: tuple[str, ...] = ()) -> list[str]:
    """Columns of the batch the stored table lacks."""
    return [c for c in batch.columns if c not in S.STORED_COLUMNS and c not in ignore]


def batch_violations(batch: DataFrame, stored: DataFrame) -> DataFrame:
    """Every rule a batch breaks against the stored table: ``id_transaccion, rule``.

    Rules: ``unique_key`` (id repeated within the batch), ``not_null`` (id,
    customer, time or flag missing), ``amount_range``, ``merchant_domain``,
    ``status_domain`` and ``already_stored``.
    """
    return quality.violations(with_flag(batch), stored, BATCH_LOCATOR)


@dataclass
class LoadResult:
    """Outcome of one load: whether it was written, and why not."""

    loaded: bool
    rows_appended: int
    rows_skipped: int
    violation_count: int
    violations: list
    extra_columns: list
    # Every violating row with its rule, as a DataFrame; ``violations`` holds the first ones.
    all_violations: DataFrame | None = None

    @property
    def refused(self) -> bool:
        return not self.loaded


def load(
    batch: DataFrame,
    table: StoredTable,
    on_conflict: str = "error",
    zone: str = "UTC",
    reported: int = 100,
) -> LoadResult:
    """Validate a cleaned batch and append it to ``table``: all rows or none.

    ``on_conflict="error"`` treats an already-stored id as a violation;
    ``"skip"`` drops such rows first and loads the rest. Up to ``reported``
    violating rows are in ``violations`` for messages; all of them, each with its
    rule, are in the DataFrame ``all_violations``. An empty
    batch changes nothing.
    """
    if on_conflict not in ("error", "skip"):
        raise ValueError("on_conflict must be 'error' or 'skip'")
    stored = table.read()
    extra = extra_columns(batch)
    skipped = 0
    if on_conflict == "skip":
        remaining = quality.new_rows(batch, stored)
        skipped = batch.join(quality.stored_keys_of(batch, stored), S.KEY, "left_semi").count()
        batch = remaining
    found = batch_violations(batch, stored)
    counted = found.groupBy("rule").count().collect()
    n_violations = sum(r["count"] for r in counted)
    sample = [tuple(r) for r in found.limit(reported).collect()] if n_violations else []
    if n_violations or extra:
        return LoadResult(False, 0, skipped, n_violations, sample, extra, found)
    rows = stored_form(batch, zone)
    obs = Observation("load")
    table.append(rows.observe(obs, F.count(F.lit(1)).alias("n")))
    appended = obs.get["n"] if obs.get else 0
    table.refresh()
    return LoadResult(True, appended, skipped, 0, [], [])
