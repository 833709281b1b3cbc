"""Give stored pending transactions the final status that a later delivery brings."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendwatch import schema as S
from spendwatch.operators import cleaning, quality
from spendwatch.operators.dedup import keep_first
from spendwatch.plans.load import stored_form
from spendwatch.sources import feed
from spendwatch.sources.ledger import Ledger
from spendwatch.sources.store import conform

TRANSACTIONS = "transactions"


def final_rows(stored: DataFrame, card_feed: DataFrame, feed_files: DataFrame) -> DataFrame:
    """For each pending stored row that the feed settles, its new row in stored form.

    That is the first row in feed order with the same id and customer, a final
    status, and values the stored table accepts.
    """
    rows = feed.accepted_rows(card_feed, feed_files).where(F.col(S.STATUS).isin(S.APPROVED, S.REJECTED))
    pending = stored.where(F.col(S.STATUS) == S.PENDING).select(S.KEY, S.CUSTOMER)
    rows = cleaning.flag_unusual_amount(cleaning.fill_rejected_amount(rows.join(pending, [S.KEY, S.CUSTOMER], "left_semi")))
    return stored_form(keep_first(rows.where(F.size(quality.row_rules(rows)) == 0), [S.KEY, S.CUSTOMER], feed.FEED_ORDER))


def with_final_rows(stored: DataFrame, final: DataFrame) -> DataFrame:
    """``stored`` with its pending rows replaced where ``final`` has their id and customer; only pending rows are joined."""
    is_pending = F.coalesce(F.col(S.STATUS) == S.PENDING, F.lit(False))
    keys = [S.KEY, S.CUSTOMER]
    new = final.select(*keys, F.struct(*S.STORED_COLUMNS).alias("_new"))
    pending = stored.where(is_pending).join(new, keys, "left")
    settled = pending.select(*(F.when(F.col("_new").isNotNull(), F.col(f"_new.{c}")).otherwise(F.col(c)).alias(c) for c in S.STORED_COLUMNS))
    return conform(stored.where(~is_pending)).unionByName(conform(settled))


def settle(card_feed: DataFrame, feed_files: DataFrame, table: Ledger, folder: str) -> dict[str, int]:
    """Settle the pending rows of ``table`` and publish it anew, whole; return how many became approved and rejected.

    The new rows are written below ``folder``, as a record of the run. If
    nothing is settled, the table stays as it is.
    """
    stored = table.read(TRANSACTIONS)
    final_rows(stored, card_feed, feed_files).write.parquet(f"{folder}/final")
    final = table.spark.read.schema(S.STORED_SCHEMA).parquet(f"{folder}/final")
    counts = {r[S.STATUS]: r["count"] for r in final.groupBy(S.STATUS).count().collect()}
    if counts:
        table.publish(table.last() + 1, {TRANSACTIONS: with_final_rows(stored, final)}, whole=True)
    return {"approved": counts.get(S.APPROVED, 0), "rejected": counts.get(S.REJECTED, 0)}
