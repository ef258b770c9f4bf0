"""Exact decimal arithmetic for monetary amounts, and the commission rules."""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY = "decimal(18,2)"
PRECISE_MONEY = "decimal(20,4)"
RATE = "decimal(5,2)"
ONE_PERCENT = Decimal("0.01")

# A partner receives a rebate of BONUS_AMOUNT for every full BONUS_STEP of commission.
BONUS_STEP = 10_000
BONUS_AMOUNT = 100


def money_sum(amount: Column | str) -> Column:
    """Return the exact sum of the amounts, cast to ``MONEY``."""
    return F.sum(amount).cast(MONEY)


def zero_if_null(value: Column | str) -> Column:
    """Replace null with zero."""
    return F.coalesce(value, F.lit(0))


def safe_divide(numerator: Column | str, denominator: Column | str) -> Column:
    """Return ``numerator / denominator`` as an unrounded double, or null if the denominator is zero."""
    numerator, denominator = (
        F.col(col) if isinstance(col, str) else col for col in (numerator, denominator)
    )
    return F.try_divide(numerator.cast("double"), denominator.cast("double"))


def line_total(quantity: Column, unit_price: Column) -> Column:
    """Compute an order line's total as quantity times unit price."""
    return (quantity * unit_price).cast(MONEY)


def line_commission(total: Column, rate: Column) -> Column:
    """Compute an order line's commission as ``round(total * rate, 2) / 100``, where ``rate`` is a percentage."""
    return (F.round(total * rate, 2) * F.lit(ONE_PERCENT)).cast(PRECISE_MONEY)


def signed_bonus(commission: Column) -> Column:
    """Compute the bonus for a commission total. A negative total gives a negative bonus."""
    return (F.floor(commission / BONUS_STEP) * BONUS_AMOUNT).cast("bigint")


def bonus(commission: Column) -> Column:
    """Compute the bonus for a commission total, floored at zero so refunds never turn it into a charge."""
    return F.greatest(signed_bonus(commission), F.lit(0))


def net_of_bonus(commission: Column) -> Column:
    """Return the monthly commission payable after deducting the bonus."""
    return (commission - bonus(commission)).cast(MONEY)
