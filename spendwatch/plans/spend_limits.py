"""Learn what each customer usually spends, and flag later transactions that are large for that customer.

A customer's typical amount is the mean of the logarithms, drawn towards that of
all customers the more, the fewer transactions there are (empirical Bayes). How
far above it one in so many transactions lies is learned from all
transactions, each compared with its customer's typical amount without itself.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spendwatch import schema as S

# The share of a customer's transactions that exceed the limit.
EXCEEDING = 0.05
ACCURACY = 100_000
LIMITS_SCHEMA = f"{S.CUSTOMER} string, known boolean, learned_from bigint, limit_usd double"


def usable(stored: DataFrame) -> DataFrame:
    """Approved transactions with an amount above 0."""
    return stored.where((F.col(S.STATUS) == S.APPROVED) & (F.col(S.AMOUNT) > 0))


def learn_limits(past: DataFrame, exceeding: float = EXCEEDING) -> DataFrame:
    """Each customer's limit, and one row with ``known`` false for customers without transactions.

    Columns: customer, ``known``, ``learned_from`` (number of transactions) and
    ``limit_usd``. Without usable transactions the table is empty. It has one row
    per customer; write it to score later transactions without learning again.
    """
    amount = F.ln(F.col(S.AMOUNT).cast("double"))
    rows = usable(past).select(S.CUSTOMER, amount.alias("_ln"))
    customers = rows.groupBy(S.CUSTOMER).agg(F.count("_ln").alias("n"), F.sum("_ln").alias("total"), F.sum(F.col("_ln") ** 2).alias("squares"))
    n, total = F.col("n"), F.col("total")
    sums = customers.agg(
        F.sum("n").alias("n"), F.sum("total").alias("total"), F.sum("squares").alias("squares"),
        F.count(n).alias("customers"), F.sum(total**2 / n).alias("between"), F.sum(n * n).alias("n2"),
    ).first()
    if not sums.n:
        return past.sparkSession.createDataFrame([], LIMITS_SCHEMA)
    mean = sums.total / sums.n
    # Variance within customers, and between them beyond what chance gives.
    within = max(1e-9, (sums.squares - sums.between) / max(1, sums.n - sums.customers))
    spread = (sums.between - sums.n * mean**2 - (sums.customers - 1) * within) / max(1e-9, sums.n - sums.n2 / sums.n)
    prior = min(1e6, within / max(spread, 1e-9))

    def typical(total: Column, n: Column) -> Column:
        return (total + prior * mean) / (n + prior)

    others = customers.select(F.col(S.CUSTOMER).alias("_of"), "n", "total")
    above = rows.join(others, F.col(S.CUSTOMER).eqNullSafe(F.col("_of"))).select(
        (F.col("_ln") - typical(total - F.col("_ln"), n - 1)).alias("above"), F.col("_ln")
    )
    margin, overall = above.agg(*(F.percentile_approx(c, 1 - exceeding, ACCURACY) for c in ("above", "_ln"))).first()
    known = customers.select(S.CUSTOMER, F.lit(True), "n", F.exp(typical(total, n) + margin))
    unknown = past.sparkSession.range(1).select(F.lit(None).cast("string"), F.lit(False), F.lit(0).cast("long"), F.exp(F.lit(float(overall))))
    return known.union(unknown).toDF(S.CUSTOMER, "known", "learned_from", "limit_usd")


def score(rows: DataFrame, limits: DataFrame) -> DataFrame:
    """Usable transactions with their customer's ``limit_usd`` and whether they are ``unusual``; none if nothing was learned."""
    general = limits.where(~F.col("known")).select("limit_usd").first()
    if general is None:
        general, rows = [None], rows.limit(0)
    own = limits.where("known").select(F.col(S.CUSTOMER).alias("_of"), "limit_usd")
    limit = F.coalesce("limit_usd", F.lit(general[0]).cast("double"))
    return (
        usable(rows).select(S.KEY, S.CUSTOMER, S.TIME, S.AMOUNT)
        .join(own, F.col(S.CUSTOMER).eqNullSafe(F.col("_of")), "left").drop("_of")
        .withColumn("limit_usd", limit)
        .withColumn("unusual", F.col(S.AMOUNT).cast("double") > F.col("limit_usd"))
    )
