"""Features for fraud models: each approved transaction with its customer's spending up to that moment.

What happened in the last 24 hours or 30 days is the difference of two running
totals: up to the transaction, and up to the moment that long before it. So each
transaction gives three points in its customer's time line, and one running total
over them answers all. Running totals are taken within a customer's day and the
totals of the days before are added, so a customer with a large share of all
transactions is no single group and a busy month costs no more than a quiet one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spendwatch import schema as S
from spendwatch.functions import rules

DAY = 86_400_000_000  # microseconds
# Stands for a missing time, which comes last.
NEVER = 2**62
TOTAL_TYPE = "decimal(22,2)"
NOW, DAY_AGO, MONTH_AGO = 0, 1, 2
INPUT = [S.KEY, S.CUSTOMER, S.TIME, S.AMOUNT, S.MERCHANT, S.FLAG]


def _totals() -> dict[str, Column]:
    """Aggregates over the transactions among some points."""
    amount = F.col(f"_tx.{S.AMOUNT}")
    return {
        "n": F.count("_tx"),
        "paid": F.count(amount),
        "usd": F.sum(amount),
        "most": F.max(amount),
        "abroad": F.count(F.when(F.col(f"_tx.{S.MERCHANT}") == S.INTERNATIONAL, 1)),
        "latest": F.max(F.when(F.col("_tx").isNotNull(), F.struct("_at", f"_tx.{S.KEY}", "_row", amount.alias("amount")))),
    }


def _added(days_before: Column, today: Column, name: str) -> Column:
    """A total up to a point, from that of the days before and that of its own day."""
    if name in ("most", "latest"):
        return F.greatest(days_before, today)
    return F.coalesce(days_before, F.lit(0)) + F.coalesce(today, F.lit(0))


def fraud_features(stored: DataFrame) -> DataFrame:
    """One row per approved transaction; "before" is by time, then id, within the customer.

    Adds ``approved_before``, ``seconds_since_last``, ``monto_anterior``,
    ``mean_before``, ``max_before``, number and sum of the transactions less than
    24 hours (``count_24h``, ``usd_24h``) and 30 days (``count_30d``, ``usd_30d``)
    older, ``first_international`` and ``alert``, which tells whether the spend-jump
    report has the row. Missing amounts count in numbers only. Rows without a
    time come last and have nothing within 24 hours or 30 days. Later
    transactions change none of a row's values.
    """
    rows = stored.where(F.col(S.STATUS) == S.APPROVED).select(*INPUT, F.monotonically_increasing_id().alias("_row"))
    at = F.coalesce(F.unix_micros(S.TIME), F.lit(NEVER))
    points = F.array(*(F.struct(F.lit(k).alias("kind"), (at - ago).alias("at")) for k, ago in ((NOW, 0), (DAY_AGO, DAY), (MONTH_AGO, 30 * DAY))))
    points = (
        # As a struct, a missing customer equals itself in joins.
        rows.select("_row", F.struct(S.CUSTOMER).alias("_who"), F.struct(*INPUT).alias("_tx"), F.explode(points).alias("_point"))
        .select("_row", "_who", F.col("_point.kind").alias("_kind"), F.col("_point.at").alias("_at"), F.when(F.col("_point.kind") == NOW, F.col("_tx")).alias("_tx"))
        .withColumn("_day", F.floor(F.col("_at") / DAY))
    )
    days = points.groupBy("_who", "_day").agg(*(total.alias(name) for name, total in _totals().items()))
    earlier = Window.partitionBy("_who").orderBy("_day").rowsBetween(Window.unboundedPreceding, -1)
    days = days.select("_who", "_day", *((F.max if name in ("most", "latest") else F.sum)(name).over(earlier).alias(f"_days_{name}") for name in _totals()))
    # At the same moment transactions come first: one exactly 24 hours old is no longer within 24 hours.
    today = Window.partitionBy("_who", "_day").orderBy("_at", F.col("_kind") != NOW, f"_tx.{S.KEY}", "_row").rowsBetween(Window.unboundedPreceding, -1)
    upto = (
        points.withColumns({f"_today_{name}": total.over(today) for name, total in _totals().items()})
        .join(days, ["_who", "_day"])
        .select("_row", "_kind", "_tx", F.struct(*(_added(F.col(f"_days_{name}"), F.col(f"_today_{name}"), name).alias(name) for name in _totals())).alias("_upto"))
    )
    found = upto.groupBy("_row").agg(
        F.max("_tx").alias("_tx"),
        *(F.max(F.when(F.col("_kind") == kind, F.col("_upto"))).alias(name) for kind, name in ((NOW, "_now"), (DAY_AGO, "_24h"), (MONTH_AGO, "_30d"))),
    )

    def since(moment: str, total: str) -> Column:
        return F.when(F.col(S.TIME).isNull(), 0).otherwise(F.col(f"_now.{total}") - F.col(f"{moment}.{total}"))

    return found.select("_tx.*", "_now", "_24h", "_30d").select(
        *INPUT,
        F.col("_now.n").alias("approved_before"),
        F.floor((F.unix_micros(S.TIME) - F.col("_now.latest._at")) / 1_000_000).alias("seconds_since_last"),
        F.col("_now.latest.amount").alias("monto_anterior"),
        F.try_divide(F.col("_now.usd").cast("double"), F.col("_now.paid")).alias("mean_before"),
        F.col("_now.most").alias("max_before"),
        since("_24h", "n").alias("count_24h"),
        since("_24h", "usd").cast(TOTAL_TYPE).alias("usd_24h"),
        since("_30d", "n").alias("count_30d"),
        since("_30d", "usd").cast(TOTAL_TYPE).alias("usd_30d"),
        (F.coalesce(F.col(S.MERCHANT) == S.INTERNATIONAL, F.lit(False)) & (F.col("_now.abroad") == 0)).alias("first_international"),
        rules.jump_at_least(S.AMOUNT, "_now.latest.amount").alias("alert"),
    )
