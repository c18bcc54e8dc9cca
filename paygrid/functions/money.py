"""Money expressions: diamonds to dollars and settled-status tests."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# In-app currency: 10,000 diamonds make one dollar. Spends are stored as
# negative amounts, so revenue is the negated amount.
DIAMONDS_PER_DOLLAR = 10000

# Statuses that count as paid.
SETTLED_STATUSES = ("COMPLETED", "AUTHORIZED")

MONEY = T.DecimalType(18, 2)
# Exact cents for sums of many amounts.
CENTS = T.DecimalType(38, 2)


def diamond_dollars(diamonds: str, per_dollar: int = DIAMONDS_PER_DOLLAR) -> Column:
    """Negated diamonds in whole dollars, truncated toward zero (25,000 is $2).

    The amounts are integers, so the conversion is integer division; NULL
    stays NULL.
    """
    return F.expr(f"(-`{diamonds}`) div {int(per_dollar)}").cast(MONEY)


def cents_sum(col: Column | str) -> Column:
    """Exact sum of cent amounts (held as decimal or double), returned as a double.

    Summing doubles gives results that depend on the order rows arrive in,
    which changes with partitioning; summing exact cents and converting once
    gives the same double on every run and every cluster size.
    """
    c = F.col(col) if isinstance(col, str) else col
    return F.sum(c.cast(CENTS)).cast("double")


def is_settled(status: str = "status") -> Column:
    """Status is exactly one of the paid statuses (case and spaces matter)."""
    return F.col(status).isin(*SETTLED_STATUSES)
