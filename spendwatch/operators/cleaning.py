"""Rules 2 and 3 of the cleaning step as DataFrame transforms."""

from __future__ import annotations

from pyspark.sql import DataFrame

from spendwatch import schema as S
from spendwatch.functions import rules


def fill_rejected_amount(df: DataFrame, fill_value: float = S.REJECTED_FILL_AMOUNT) -> DataFrame:
    """Rule 2: missing amounts of rows whose status is exactly 'rechazada' become ``fill_value``.

    Adds ``filled``, telling whether this row's amount was set. Other missing
    amounts stay missing; 'Rechazada' or 'rechazado' do not count.
    """
    return df.withColumn("filled", rules.fills_rejected_amount()).withColumn(
        S.AMOUNT, rules.filled_amount(fill_value=fill_value)
    )


def flag_unusual_amount(df: DataFrame, threshold: float = S.UNUSUAL_AMOUNT_USD) -> DataFrame:
    """Rule 3: ``es_monto_inusual`` is true for amounts above ``threshold`` at 'internacional' merchants."""
    return df.withColumn(S.FLAG, rules.unusual_amount(threshold=threshold))
