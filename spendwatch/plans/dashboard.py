"""The stored transactions prepared for dashboards: a star schema and monthly figures."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spendwatch import schema as S
from spendwatch.functions import rules
from spendwatch.operators.anomalies import HISTORY_ORDER
from spendwatch.operators.ordered import chunks_for, previous_marked

DAY_MICROS = 86_400_000_000


def utc_date(instant: str) -> Column:
    """The calendar date in UTC, whatever the session's time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(F.col(instant)) / DAY_MICROS).cast("int"))


def _dimension(stored: DataFrame, column: str, key: str, path: str) -> DataFrame:
    """Write one row per value of ``column`` (a missing one included) with a number of its own, and read it back."""
    stored.select(column).distinct().withColumn(key, F.monotonically_increasing_id()).write.mode("overwrite").parquet(path)
    return stored.sparkSession.read.parquet(path)


def build_star_schema(stored: DataFrame, folder: str) -> DataFrame:
    """Write ``Fact_Transacciones``, ``Dim_Cliente``, ``Dim_Comercio`` and ``Dim_Fecha`` below ``folder``; return the facts.

    Keys of customers and merchant types are numbered when the dimension is
    written, so that facts read them from there: a later run may number anew.
    """
    customers = _dimension(stored, S.CUSTOMER, "cliente_key", f"{folder}/Dim_Cliente").withColumnRenamed(S.CUSTOMER, "_customer")
    merchants = _dimension(stored, S.MERCHANT, "comercio_key", f"{folder}/Dim_Comercio").withColumnRenamed(S.MERCHANT, "_merchant")
    day = F.col("fecha")
    date_key = F.year(day) * 10000 + F.month(day) * 100 + F.dayofmonth(day)
    dated = stored.withColumn("fecha", utc_date(S.TIME)).withColumn("fecha_key", date_key)
    dates = dated.select("fecha_key", "fecha").distinct().withColumns(
        {"anio": F.year(day), "mes": F.month(day), "dia": F.dayofmonth(day), "dia_semana": F.weekday(day) + 1}
    )
    dates.write.mode("overwrite").parquet(f"{folder}/Dim_Fecha")
    facts = (
        dated.join(customers, F.col(S.CUSTOMER).eqNullSafe(F.col("_customer")))
        .join(F.broadcast(merchants) if merchants.limit(1001).count() <= 1000 else merchants, F.col(S.MERCHANT).eqNullSafe(F.col("_merchant")))
        .select(S.KEY, "cliente_key", "fecha_key", "comercio_key", S.TIME, S.AMOUNT, S.STATUS, S.FLAG)
    )
    facts.write.mode("overwrite").parquet(f"{folder}/Fact_Transacciones")
    return stored.sparkSession.read.parquet(f"{folder}/Fact_Transacciones")


def monthly_figures(stored: DataFrame) -> DataFrame:
    """Transactions, approved spend, spend alerts and customers by UTC month and merchant type, by month and in total.

    Rows are put in order by customer, which finds the alerts, and are then summed
    per month, merchant type and customer. Months and the total are summed from
    those sums, still by customer, so customers are counted without being repeated.
    """
    columns = [S.KEY, S.CUSTOMER, S.TIME, S.AMOUNT, S.MERCHANT, S.FLAG, S.STATUS]
    status = F.col(S.STATUS)
    marked = stored.select(*columns, F.coalesce(status == S.APPROVED, F.lit(False)).alias("_approved"))
    rows = previous_marked(marked, S.CUSTOMER, HISTORY_ORDER, S.AMOUNT, {"_previous": "_approved"}, F.lit(True), chunks_for(stored))
    alert = F.col("_approved") & rules.jump_at_least(S.AMOUNT, "_previous", S.JUMP_FACTOR)
    counts = {
        "transactions": F.lit(True),
        "approved": F.col("_approved"),
        "rejected": status == S.REJECTED,
        "pending": status == S.PENDING,
        "unusual": F.col(S.FLAG),
        "alerts": alert,
        "critical_alerts": alert & F.col(S.FLAG),
    }
    spent = F.sum(F.when(F.col("_approved"), F.col(S.AMOUNT)))
    by_merchant = rows.groupBy(F.trunc(utc_date(S.TIME), "month").alias("month"), S.MERCHANT, S.CUSTOMER).agg(
        *(F.count_if(test).alias(name) for name, test in counts.items()), spent.alias("approved_usd")
    )
    sums = [F.sum(name).alias(name) for name in (*counts, "approved_usd")]
    by_month = by_merchant.groupBy("month", S.CUSTOMER).agg(*sums)
    in_total = by_month.groupBy(S.CUSTOMER).agg(*sums)
    levels = [("merchant", by_merchant, ["month", S.MERCHANT]), ("month", by_month, ["month"]), ("total", in_total, [])]
    return reduce(DataFrame.unionByName, (_figures(level, sums, per_customer, group) for level, per_customer, group in levels))


def _figures(level: str, sums: list[Column], per_customer: DataFrame, group: list[str]) -> DataFrame:
    """One row per ``group``, from sums per group and customer."""
    found = per_customer.groupBy(*group).agg(
        *sums,
        F.count(S.CUSTOMER).alias("customers"),
        F.count(F.when(F.col("alerts") > 0, F.col(S.CUSTOMER))).alias("alerted_customers"),
    )
    unused = {name: F.lit(None).cast(kind) for name, kind in (("month", "date"), (S.MERCHANT, "string")) if name not in group}
    # Without any transaction there is no total either.
    return found.where(F.col("transactions") > 0).withColumns(unused).select(
        F.lit(level).alias("level"), "month", S.MERCHANT, "transactions", "approved", "rejected", "pending",
        F.coalesce("approved_usd", F.lit(0)).cast("decimal(22,2)").alias("approved_usd"),
        "unusual", "alerts", "critical_alerts", "customers", "alerted_customers",
    )
