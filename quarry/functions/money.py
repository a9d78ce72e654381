"""Money arithmetic without float drift.

Amounts arrive as FLOAT. Summing floats drifts (the same total can print two
ways depending on summation order), so every amount is first read as its
cents value, an exact DECIMAL, summed exactly, rounded, and only turned into
DOUBLE at the very end.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

CENTS = "decimal(18,2)"


def cents(col: str | Column) -> Column:
    """The float amount rounded to cents as an exact decimal (NULL stays NULL)."""
    c = F.col(col) if isinstance(col, str) else col
    return c.cast(CENTS)


def money_sum(col: str | Column) -> Column:
    """Exact sum of amounts read as cents; NULL when every amount is NULL."""
    return F.sum(cents(col))


def to_money(decimal_col: Column) -> Column:
    """Round an exact decimal to 2 places and hand it out as DOUBLE."""
    return F.round(decimal_col, 2).cast("double")
