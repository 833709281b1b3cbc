"""Features and learned limits: what later transactions may not change, and accuracy on transactions not learned from."""

from __future__ import annotations

from pyspark.sql import functions as F

from spendwatch import jobs, schema as S
from spendwatch.plans import features, spend_limits
from spendwatch.sources.tables import read_table
from tests.helpers import rows


def test_later_transactions_change_no_features(spark, small_dir):
    history = read_table(spark, small_dir, "txn_history")
    moment = F.lit("2026-06-10 12:00:00").cast("timestamp")
    whole = features.fraud_features(history).where(F.col(S.TIME) < moment)
    cut = features.fraud_features(history.where(F.col(S.TIME) < moment))
    assert sorted(rows(whole.collect()), key=str) == sorted(rows(cut.collect()), key=str) != []


def test_windows_end_just_before_their_length_and_missing_values_count(spark):
    # Made-up transactions of one customer without a name.
    found = spark.sql("""
        SELECT id AS id_transaccion, cast(NULL AS string) AS id_cliente, cast(at AS timestamp) AS fecha_hora, cast(usd AS decimal(12,2)) AS monto_usd,
               kind AS tipo_comercio, 'aprobada' AS estado_transaccion, false AS es_monto_inusual
        FROM VALUES ('a', '2026-01-01 10:00:00', 10, NULL), ('b', '2026-01-01 10:00:00.5', NULL, 'internacional'),
                    ('c', '2026-01-02 10:00:00', 60, 'internacional'), ('d', NULL, 1, 'nacional'), ('e', NULL, 5, 'nacional') AS t(id, at, usd, kind)
    """)
    got = {r[S.KEY]: r for r in features.fraud_features(found).collect()}
    assert [got[k].approved_before for k in "abcde"] == [0, 1, 2, 3, 4]
    assert [got[k].seconds_since_last for k in "abcde"] == [None, 0, 86399, None, None]
    assert [(got[k].count_24h, float(got[k].usd_24h), got[k].count_30d, float(got[k].usd_30d)) for k in "abcde"] == [
        (0, 0, 0, 0), (1, 10, 1, 10), (1, 0, 2, 10), (0, 0, 0, 0), (0, 0, 0, 0)
    ]
    assert [got[k].first_international for k in "abcde"] == [False, True, False, False, False]
    # The row before 'c' has no amount, so 'c' is no jump; 'e' is five times 'd'.
    assert [got[k].alert for k in "abcde"] == [False, False, False, False, True]
    assert (got["a"].mean_before, got["c"].mean_before) == (None, 10.0)


def test_limits_fit_transactions_not_learned_from(spark, data_root):
    folder = str(data_root / "sf0.01")
    scored = jobs.learn_spend_limits(spark, folder)
    past = spend_limits.usable(read_table(spark, folder, "txn_history").where(f"{S.TIME} < timestamp '{jobs.LEARN_UNTIL}'"))
    same_for_all = past.agg(F.expr(f"percentile({S.AMOUNT}, 0.95)")).first()[0]

    def loss(limit):
        d = F.ln(F.col(S.AMOUNT).cast("double") / limit)
        return F.avg(F.when(d > 0, 0.95 * d).otherwise(-0.05 * d))

    result = scored.agg(F.count("*"), F.avg(F.col("unusual").cast("int")), loss(F.col("limit_usd")), loss(F.lit(float(same_for_all)))).first()
    assert result[0] > 1000 and 0.03 < result[1] < 0.07 and result[2] < 0.95 * result[3]


def test_limits_of_unseen_customers_and_empty_pasts(spark):
    # Made-up transactions: customer 'a' spends about 100, one without a name about 10.
    past = spark.range(200).select(
        F.when(F.col("id") % 2 == 0, "a").alias(S.CUSTOMER), (F.when(F.col("id") % 2 == 0, 100).otherwise(10) + F.col("id") % 7).cast("decimal(12,2)").alias(S.AMOUNT),
        F.col("id").cast("string").alias(S.KEY), F.lit("aprobada").alias(S.STATUS), F.current_timestamp().alias(S.TIME),
    )
    later = past.where(F.col(S.KEY).isin("0", "1", "2")).withColumn(S.CUSTOMER, F.element_at(F.array(F.lit("a"), F.lit(None), F.lit("new")), F.col(S.KEY).cast("int") + 1))
    limits = spend_limits.learn_limits(past)
    got = {r[S.CUSTOMER]: r.limit_usd for r in spend_limits.score(later, limits).collect()}
    assert 100 < got["a"] < 130 and 10 < got[None] < 25 and 100 <= got["new"] < 110
    none = spend_limits.learn_limits(past.limit(0))
    assert none.count() == 0 and spend_limits.score(later, none).count() == 0
