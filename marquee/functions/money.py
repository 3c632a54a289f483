"""Money expressions: amounts are stored in cents."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def cents_to_units(c) -> Column:
    """Exact two-decimal currency amount from integer cents (NULL stays NULL)."""
    return (_col(c).cast("decimal(20,0)") / F.lit(100)).cast("decimal(21,2)")


def whole_units(c, keep_cents: bool = False) -> Column:
    """Missing becomes 0, then the amount is truncated toward zero to an int.

    With ``keep_cents`` the amount keeps its two decimals and only the missing value is filled.
    """
    amount = F.coalesce(_col(c), F.lit(0))
    return amount.cast("decimal(21,2)") if keep_cents else amount.cast("int")
