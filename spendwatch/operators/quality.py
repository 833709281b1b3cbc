"""The stored table's rules, checked as data.

Plain Parquet storage enforces none of the stored table's rules (unique,
present id; present customer, time and flag; amount range; merchant and status
domains). Each check here returns the rows breaking one rule, so a load can
refuse a batch before writing anything and the stored table can be audited.

``locator`` columns identify a row in the output, e.g. ``feed_file, line_no``
for the cleaned feed or ``id_transaccion`` for a batch.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spendwatch import schema as S
from spendwatch.functions.storage import unstorable_amount
from spendwatch.operators.joins import stored_matches

REQUIRED_PRESENT = [S.KEY, S.CUSTOMER, S.TIME, S.FLAG]
FEED_LOCATOR = [S.FEED_FILE, S.LINE_NO]


def _keep(locator: list[str], *extra: str) -> list[str]:
    out = list(locator)
    for c in extra:
        if c not in out:
            out.append(c)
    return out


def repeated_keys(rows: DataFrame, locator: list[str] = FEED_LOCATOR) -> DataFrame:
    """Rows whose non-NULL id appears, as exact text, on two or more rows.

    Adds ``occurrences``. Ids are counted by a pre-aggregated grouped count and
    joined back; adaptive execution splits an id repeated on very many rows.
    """
    counts = (
        rows.where(F.col(S.KEY).isNotNull())
        .groupBy(S.KEY)
        .agg(F.count(F.lit(1)).alias("occurrences"))
        .where(F.col("occurrences") > 1)
    )
    return rows.join(counts, S.KEY).select(*_keep(locator, S.KEY), "occurrences")


def missing_values(rows: DataFrame, locator: list[str] = FEED_LOCATOR, columns: list[str] = REQUIRED_PRESENT) -> DataFrame:
    """Rows lacking a required value; ``missing`` lists the NULL columns in ``columns`` order."""
    missing = F.filter(F.array(*[F.when(F.col(c).isNull(), F.lit(c)) for c in columns]), lambda x: x.isNotNull())
    return (
        rows.where(reduce(lambda a, b: a | b, [F.col(c).isNull() for c in columns]))
        .select(*_keep(locator, S.KEY), missing.alias("missing"))
    )


def bad_amounts(rows: DataFrame, locator: list[str] = FEED_LOCATOR) -> DataFrame:
    """Rows whose present amount is not finite, negative after rounding to cents, or 10^10 or more."""
    return rows.where(unstorable_amount(S.AMOUNT)).select(*_keep(locator, S.KEY, S.AMOUNT))


def bad_merchants(rows: DataFrame, locator: list[str] = FEED_LOCATOR) -> DataFrame:
    """Rows whose merchant type is neither NULL nor exactly one of the two stored values."""
    bad = F.col(S.MERCHANT).isNotNull() & ~F.col(S.MERCHANT).isin(*S.MERCHANT_TYPES)
    return rows.where(bad).select(*_keep(locator, S.KEY, S.MERCHANT))


def bad_statuses(rows: DataFrame, locator: list[str] = FEED_LOCATOR) -> DataFrame:
    """Rows whose status is neither NULL nor exactly one of the three stored values."""
    bad = F.col(S.STATUS).isNotNull() & ~F.col(S.STATUS).isin(*S.STATUSES)
    return rows.where(bad).select(*_keep(locator, S.KEY, S.STATUS))


def stored_keys_of(rows: DataFrame, stored: DataFrame) -> DataFrame:
    """The distinct ids of ``rows`` that are already stored (see :func:`stored_matches`)."""
    return stored_matches(rows.select(S.KEY).distinct(), stored.select(S.KEY), S.KEY).distinct()


def already_stored(rows: DataFrame, stored: DataFrame, locator: list[str] = FEED_LOCATOR) -> DataFrame:
    """Rows whose id equals, as exact text, a stored id."""
    return rows.join(stored_keys_of(rows, stored), S.KEY, "left_semi").select(*_keep(locator, S.KEY))


def row_rules(rows: DataFrame) -> Column:
    """Names of the per-row rules a row breaks, as an array (empty when none)."""
    present = reduce(lambda a, b: a | b, [F.col(c).isNull() for c in REQUIRED_PRESENT])
    merchant = F.col(S.MERCHANT).isNotNull() & ~F.col(S.MERCHANT).isin(*S.MERCHANT_TYPES)
    status = F.col(S.STATUS).isNotNull() & ~F.col(S.STATUS).isin(*S.STATUSES)
    return F.filter(
        F.array(
            F.when(present, F.lit("not_null")),
            F.when(unstorable_amount(S.AMOUNT), F.lit("amount_range")),
            F.when(merchant, F.lit("merchant_domain")),
            F.when(status, F.lit("status_domain")),
        ),
        lambda x: x.isNotNull(),
    )


def violations(
    rows: DataFrame,
    stored: DataFrame | None = None,
    locator: list[str] = FEED_LOCATOR,
) -> DataFrame:
    """One row per row and broken rule: ``<locator>, id_transaccion, rule``.

    Rules: ``unique_key``, ``not_null``, ``amount_range``,
    ``merchant_domain``, ``status_domain`` and, when ``stored`` is given,
    ``already_stored``. The per-row rules are found in a single pass. For the
    other two, ids of ``rows`` and of ``stored`` are counted together, and only
    those that break a rule are joined back.
    """
    keep = _keep(locator, S.KEY)
    per_row = rows.select(*keep, F.explode(row_rules(rows)).alias("rule"))
    ids = rows.select(S.KEY, F.lit(1).alias("_mine"), F.lit(0).alias("_stored"))
    if stored is not None:
        ids = ids.unionByName(stored.select(S.KEY, F.lit(0).alias("_mine"), F.lit(1).alias("_stored")))
    counted = ids.where(F.col(S.KEY).isNotNull()).groupBy(S.KEY).agg(F.sum("_mine").alias("_mine"), F.max("_stored").alias("_stored"))
    broken = F.array_compact(
        F.array(
            F.when(F.col("_mine") > 1, F.lit("unique_key")),
            F.when((F.col("_mine") > 0) & (F.col("_stored") > 0), F.lit("already_stored")),
        )
    )
    found = counted.select(S.KEY, broken.alias("_rules")).where(F.size("_rules") > 0)
    return rows.select(*keep).join(found, S.KEY).select(*keep, F.explode("_rules").alias("rule")).unionByName(per_row)


def audit(stored: DataFrame) -> DataFrame:
    """Every break of the table's rules in stored rows: ``id_transaccion, rule``.

    ``unique_key`` gives one row per id found on several rows; the other
    rules one row per breaking row. The flag is not recomputed.
    """
    dup_ids = stored.groupBy(S.KEY).agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > 1).select(S.KEY)
    present = reduce(lambda a, b: a | b, [F.col(c).isNull() for c in REQUIRED_PRESENT])
    negative = F.col(S.AMOUNT) < 0
    merchant = F.col(S.MERCHANT).isNotNull() & ~F.col(S.MERCHANT).isin(*S.MERCHANT_TYPES)
    status = F.col(S.STATUS).isNotNull() & ~F.col(S.STATUS).isin(*S.STATUSES)
    per_row = stored.select(
        S.KEY,
        F.explode(
            F.filter(
                F.array(
                    F.when(present, F.lit("not_null")),
                    F.when(negative, F.lit("amount_range")),
                    F.when(merchant, F.lit("merchant_domain")),
                    F.when(status, F.lit("status_domain")),
                ),
                lambda x: x.isNotNull(),
            )
        ).alias("rule"),
    )
    return dup_ids.withColumn("rule", F.lit("unique_key")).unionByName(per_row)


def key_conflicts(batch_stored_form: DataFrame, stored: DataFrame) -> DataFrame:
    """Batch rows whose id is already stored: ``id_transaccion, identical``.

    ``identical`` is true when the stored row equals the batch row in all
    stored columns, NULL equal to NULL.
    """
    mine = stored_matches(batch_stored_form.select(S.KEY).distinct(), stored, S.KEY)
    theirs = mine.select(*[F.col(c).alias(f"_s_{c}") for c in S.STORED_COLUMNS])
    pairs = batch_stored_form.join(theirs, F.col(S.KEY) == F.col(f"_s_{S.KEY}"))
    same = reduce(lambda a, b: a & b, [F.col(c).eqNullSafe(F.col(f"_s_{c}")) for c in S.STORED_COLUMNS])
    return pairs.select(S.KEY, same.alias("identical"))


def new_rows(batch: DataFrame, stored: DataFrame, source: DataFrame | None = None) -> DataFrame:
    """Batch rows whose id is not stored; a NULL id counts as not stored.

    ``source`` may be the rows that ``batch`` was made from: they hold the same
    ids, which are read more than once, and take less work to read.
    """
    known = stored_keys_of(batch if source is None else source, stored)
    return batch.join(known, S.KEY, "left_anti").select(*batch.columns)
