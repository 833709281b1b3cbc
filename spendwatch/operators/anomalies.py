"""Spend-jump report over stored transactions.

Only approved transactions count, so rejected and pending rows are never a
"previous" amount. Per customer, rows are ordered by time, then id (ties in
time are frequent, and the id makes the order total). An approved row is an
alert when its amount is at least five times its predecessor's amount, the
predecessor being the approved row just before it, however old.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendwatch import schema as S
from spendwatch.functions import rules
from spendwatch.operators.ordered import chunks_for, previous_marked, with_previous

# Per-customer order: time, then id; NULLs (only in unchecked input) last.
HISTORY_ORDER = [S.TIME, S.KEY]


def order_key():
    """A struct that sorts like ``fecha_hora, id_transaccion`` ascending with NULLs last."""
    return F.struct(
        F.col(S.TIME).isNull().alias("_t_null"), F.col(S.TIME), F.col(S.KEY).isNull().alias("_k_null"), F.col(S.KEY)
    )


def approved(stored: DataFrame) -> DataFrame:
    """Approved rows only, with the columns the report needs."""
    return stored.where(F.col(S.STATUS) == S.APPROVED).select(S.KEY, S.CUSTOMER, S.TIME, S.AMOUNT, S.FLAG)


def previous_approved_amount(stored: DataFrame) -> DataFrame:
    """Every approved row with ``monto_anterior``, its customer's previous approved amount."""
    rows = with_previous(approved(stored), S.CUSTOMER, HISTORY_ORDER, S.AMOUNT, "monto_anterior")
    return rows.select(S.CUSTOMER, S.KEY, S.TIME, S.AMOUNT, "monto_anterior")


def alerts_from_previous(rows: DataFrame, factor: int = S.JUMP_FACTOR, extra: tuple[str, ...] = ()) -> DataFrame:
    """Alert rows from approved rows carrying ``monto_anterior`` (unsorted), with the ``extra`` columns."""
    return rows.where(rules.jump_at_least(S.AMOUNT, "monto_anterior", factor)).select(
        S.CUSTOMER,
        S.KEY,
        S.TIME,
        F.col("monto_anterior").cast(S.MONEY_TYPE).alias("monto_anterior"),
        F.col(S.AMOUNT).cast(S.MONEY_TYPE).alias("monto_actual"),
        rules.rounded_ratio(S.AMOUNT, "monto_anterior").alias("ratio_vs_anterior"),
        F.col(S.FLAG),
        rules.alert_level(S.FLAG).alias("nivel_alerta"),
        *extra,
    )


def sort_alerts(alerts: DataFrame) -> DataFrame:
    """Largest rounded ratio first, then time, then id."""
    return alerts.orderBy(F.desc("ratio_vs_anterior"), F.asc_nulls_last(S.TIME), F.asc_nulls_last(S.KEY))


def spend_alerts(stored: DataFrame, factor: int = S.JUMP_FACTOR) -> DataFrame:
    """Unsorted alerts over all of ``stored``."""
    jump = rules.jump_at_least(S.AMOUNT, "monto_anterior", factor)
    rows = approved(stored).withColumn("_any", F.lit(True))
    return alerts_from_previous(previous_marked(rows, S.CUSTOMER, HISTORY_ORDER, S.AMOUNT, {"monto_anterior": "_any"}, jump, chunks_for(stored)), factor)


def spend_anomalies(stored: DataFrame, factor: int = S.JUMP_FACTOR) -> DataFrame:
    """Approved transactions at least ``factor`` times the previous approved amount.

    The ratio test is exact on decimals (``current >= factor * previous`` with
    a positive previous amount); the reported ratio is rounded to cents, half
    away from zero; flagged rows get the critical label.
    """
    return sort_alerts(spend_alerts(stored, factor))


def last_approved_per_customer(stored: DataFrame) -> DataFrame:
    """Each customer's latest approved row: ``id_cliente, id_transaccion, fecha_hora, monto_usd``.

    A grouped ``max`` over ``(time, id, amount)``: tasks pre-aggregate before
    the shuffle, so a very active customer costs one row per task.
    """
    latest = F.max(F.struct(order_key().alias("_o"), S.KEY, S.TIME, S.AMOUNT)).alias("_last")
    return (
        stored.where(F.col(S.STATUS) == S.APPROVED)
        .groupBy(S.CUSTOMER)
        .agg(latest)
        .select(S.CUSTOMER, f"_last.{S.KEY}", f"_last.{S.TIME}", f"_last.{S.AMOUNT}")
    )


def alerts_in_period(stored: DataFrame, start, end, factor: int = S.JUMP_FACTOR) -> DataFrame:
    """Alerts of rows timed in ``[start, end)``, judged against full history.

    Only two kinds of rows can matter: approved rows in the period, and each
    customer's last approved row before it (the first in-period row's
    predecessor). The rest of history is reduced to that one row per customer
    by a pre-aggregated ``max``, and rows after the period are never read.
    """
    ok = stored.where(F.col(S.STATUS) == S.APPROVED)
    inside = ok.where((F.col(S.TIME) >= F.lit(start)) & (F.col(S.TIME) < F.lit(end)))
    before = (
        ok.where(F.col(S.TIME) < F.lit(start))
        .groupBy(S.CUSTOMER)
        .agg(F.max(F.struct(S.TIME, S.KEY, S.AMOUNT, S.FLAG)).alias("_r"))
        .select(S.CUSTOMER, "_r.*")
        .withColumn("_in_period", F.lit(False))
    )
    rows = inside.select(S.KEY, S.CUSTOMER, S.TIME, S.AMOUNT, S.FLAG).withColumn("_in_period", F.lit(True))
    both = rows.unionByName(before.select(*rows.columns))
    prev = with_previous(both, S.CUSTOMER, HISTORY_ORDER, S.AMOUNT, "monto_anterior")
    return sort_alerts(alerts_from_previous(prev.where(F.col("_in_period")), factor))


def affected_region(stored: DataFrame, new_rows: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The rows new rows can affect: ``(without_new, with_new)``, each marked ``_in_region``.

    Only approved new rows change alerts. For each customer with such rows,
    alerts can change only from its earliest new row onward: the new rows
    themselves and stored rows after them. Those rows, plus the single stored
    approved row just before the earliest new one (as predecessor, outside
    the region), are enough to compute every changed alert; the rest of
    history is never ordered.
    """
    fresh = approved(new_rows)
    starts = fresh.groupBy(S.CUSTOMER).agg(F.min(order_key()).alias("_start"))
    mine = approved(stored).join(starts, S.CUSTOMER)
    region = mine.where(order_key() >= F.col("_start")).drop("_start").withColumn("_in_region", F.lit(True))
    before_start = (
        mine.where(order_key() < F.col("_start"))
        .groupBy(S.CUSTOMER)
        .agg(F.max(F.struct(order_key().alias("_o"), S.KEY, S.TIME, S.AMOUNT, S.FLAG)).alias("_r"))
        .select(S.CUSTOMER, f"_r.{S.KEY}", f"_r.{S.TIME}", f"_r.{S.AMOUNT}", f"_r.{S.FLAG}")
        .withColumn("_in_region", F.lit(False))
        .select(*region.columns)
    )
    old_rows = region.unionByName(before_start)
    new_all = old_rows.unionByName(fresh.withColumn("_in_region", F.lit(True)).select(*region.columns))
    return old_rows, new_all


def region_alerts(rows: DataFrame, factor: int = S.JUMP_FACTOR) -> DataFrame:
    """Unsorted alerts of the ``_in_region`` rows of :func:`affected_region`."""
    prev = with_previous(rows, S.CUSTOMER, HISTORY_ORDER, S.AMOUNT, "monto_anterior")
    return alerts_from_previous(prev.where(F.col("_in_region")), factor)


# Up to this many customers (~50 bytes each) are broadcast to leave out the history of all others.
MAX_BROADCAST_CUSTOMERS = 500_000


def changed_alerts(stored: DataFrame, new_rows: DataFrame, factor: int = S.JUMP_FACTOR) -> DataFrame:
    """Alerts that ``new_rows`` add to those of ``stored`` (``change='added'``) or withdraw (``'removed'``).

    An alert whose values change is removed with the old ones and added with the
    new. A row's alert can only change if the row just before it is new, so history
    and new rows are put in order once, and each row is judged against the row
    before it and against the stored row before it.
    """
    fresh = approved(new_rows).withColumns({"_new": F.lit(True), "_stored": F.lit(False)})
    history = approved(stored).where(F.col(S.CUSTOMER).isNotNull()).withColumns({"_new": F.lit(False), "_stored": F.lit(True)})
    customers = fresh.select(S.CUSTOMER).distinct()
    if customers.limit(MAX_BROADCAST_CUSTOMERS + 1).count() <= MAX_BROADCAST_CUSTOMERS:
        history = history.join(F.broadcast(customers), S.CUSTOMER, "left_semi").select(*fresh.columns)
    rows = history.unionByName(fresh).withColumn("_any", F.lit(True))
    before = F.col("_stored") & rules.jump_at_least(S.AMOUNT, "_stored_before", factor)
    after = rules.jump_at_least(S.AMOUNT, "_before", factor)
    differs = F.col("_new") | ~F.col("_before").eqNullSafe(F.col("_stored_before"))
    marks = {"_before": "_any", "_stored_before": "_stored"}
    changed = previous_marked(rows, S.CUSTOMER, HISTORY_ORDER, S.AMOUNT, marks, differs & (before | after), chunks_for(stored))
    judged = F.array(
        F.when(before, F.struct(F.col("_stored_before").alias("monto_anterior"), F.lit(-1).alias("_n"))),
        F.when(after, F.struct(F.col("_before").alias("monto_anterior"), F.lit(1).alias("_n"))),
    )
    alerts = alerts_from_previous(changed.select("*", F.inline(F.array_compact(judged))), factor, ("_n",))
    # Equal alerts that were there before and after, on other copies of a row, are no change.
    counted = alerts.groupBy(*S.ALERT_COLUMNS).agg(F.sum("_n").alias("_n")).where(F.col("_n") != 0)
    change = F.when(F.col("_n") > 0, "added").otherwise("removed")
    return counted.select(*S.ALERT_COLUMNS, F.explode(F.array_repeat(change, F.abs("_n").cast("int"))).alias("change"))
