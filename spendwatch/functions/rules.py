"""Business-rule expressions of the cleaning step and of the spend-jump report."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from spendwatch import schema as S


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def fills_rejected_amount(amount: str | Column = S.AMOUNT, status: str | Column = S.STATUS) -> Column:
    """Rule 2 condition: the amount is missing and the status is exactly 'rechazada'."""
    return _col(amount).isNull() & (_col(status) == S.REJECTED)


def filled_amount(
    amount: str | Column = S.AMOUNT,
    status: str | Column = S.STATUS,
    fill_value: float = S.REJECTED_FILL_AMOUNT,
) -> Column:
    """Rule 2: a missing rejected amount becomes ``fill_value``; others stay as they are."""
    return F.when(fills_rejected_amount(amount, status), F.lit(float(fill_value))).otherwise(_col(amount))


def unusual_amount(
    amount: str | Column = S.AMOUNT,
    merchant: str | Column = S.MERCHANT,
    threshold: float = S.UNUSUAL_AMOUNT_USD,
) -> Column:
    """Rule 3: amount strictly above ``threshold`` at an 'internacional' merchant.

    Compared on the unrounded amount; a missing amount or merchant gives
    false, never NULL.
    """
    cond = (_col(amount) > F.lit(threshold)) & (_col(merchant) == S.INTERNATIONAL)
    return F.coalesce(cond, F.lit(False))


def jump_at_least(current: str | Column, previous: str | Column, factor: int = S.JUMP_FACTOR) -> Column:
    """Exact decimal test ``current / previous >= factor`` with a positive previous amount.

    Written as a multiplication so it never divides and never rounds.
    """
    cur, prev = _col(current), _col(previous)
    return prev.isNotNull() & (prev > 0) & cur.isNotNull() & (cur >= prev * F.lit(factor))


def rounded_ratio(current: str | Column, previous: str | Column, decimals: int = S.RATIO_DECIMALS) -> Column:
    """``current / previous`` on decimals, rounded half away from zero; NULL on a zero divisor."""
    ratio = F.try_divide(_col(current), _col(previous))
    return F.round(ratio, decimals).cast(S.RATIO_TYPE)


def alert_level(flag: str | Column = S.FLAG) -> Column:
    """Critical label for flagged rows, ordinary label otherwise."""
    return F.when(_col(flag), F.lit(S.CRITICAL_ALERT)).otherwise(F.lit(S.ORDINARY_ALERT))
