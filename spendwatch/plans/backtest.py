"""How many spend alerts other thresholds would have raised over the stored history."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendwatch import schema as S
from spendwatch.functions import rules
from spendwatch.operators.anomalies import HISTORY_ORDER
from spendwatch.operators.ordered import with_previous

# Thresholds tried by default: jump factors, and amount limits in USD.
FACTORS = (2, 3, 4, 5, 6, 8, 10)
LIMITS = (500, 1000, 1500, 2000, 3000)


def alert_thresholds(stored: DataFrame, factors: tuple[int, ...] = FACTORS, limits: tuple[int, ...] = LIMITS) -> DataFrame:
    """One row per jump factor and amount limit: ``alerts``, ``critical_alerts`` and ``customers``.

    An alert is critical here when its amount is above the limit at an
    'internacional' merchant; the stored flag, made with a fixed limit, is not
    read. History is put in order once, whatever the number of thresholds, and
    alerts are added up per customer before they are shuffled.
    """
    rows = stored.where(F.col(S.STATUS) == S.APPROVED).select(S.KEY, S.CUSTOMER, S.TIME, S.AMOUNT, S.MERCHANT)
    rows = with_previous(rows, S.CUSTOMER, HISTORY_ORDER, S.AMOUNT, "monto_anterior")
    reached = F.filter(F.array(*map(F.lit, factors)), lambda f: rules.jump_at_least(S.AMOUNT, "monto_anterior", f))
    abroad = F.col(S.MERCHANT) == S.INTERNATIONAL
    per_customer = (
        rows.where(rules.jump_at_least(S.AMOUNT, "monto_anterior", min(factors)))
        .select(S.CUSTOMER, S.AMOUNT, S.MERCHANT, F.explode(reached).alias("min_ratio"))
        .groupBy("min_ratio", S.CUSTOMER)
        .agg(F.count(F.lit(1)).alias("alerts"), *(F.count_if((F.col(S.AMOUNT) > limit) & abroad).alias(f"above_{limit}") for limit in limits))
    )
    found = per_customer.groupBy("min_ratio").agg(
        F.sum("alerts").alias("alerts"), F.count(S.CUSTOMER).alias("customers"), *(F.sum(f"above_{limit}").alias(f"above_{limit}") for limit in limits)
    )
    # Factors that no row reaches are reported too.
    asked = stored.sparkSession.createDataFrame([(f,) for f in factors], "min_ratio int")
    by_limit = F.explode(F.array(*(F.struct(F.lit(limit).alias("limit_usd"), F.col(f"above_{limit}").alias("critical")) for limit in limits)))
    return (
        asked.join(found, "min_ratio", "left").na.fill(0)
        .select("min_ratio", "alerts", "customers", by_limit.alias("_at"))
        .select("min_ratio", "_at.limit_usd", "alerts", F.col("_at.critical").alias("critical_alerts"), "customers")
    )
