"""Money measures."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY_TYPE = "decimal(14,4)"


def as_money(col: str | Column) -> Column:
    """Amount at 4 decimals (floating enquiry amounts are stored this way)."""
    c = F.col(col) if isinstance(col, str) else col
    return c.cast(MONEY_TYPE)


def whole_thousands(total: Column) -> Column:
    """Decimal ``total`` in thousands, truncated toward zero, exactly.

    Removing the remainder first makes the division exact; dividing a wide
    decimal directly would round the quotient to the result type's scale
    (999.9999 / 1000 would become 1)."""
    return ((total - total % F.lit(1000)) / F.lit(1000)).cast("bigint")


def thousands(amount: str | Column) -> Column:
    """Aggregate: sum in thousands, truncated toward zero; 0 when every
    amount is NULL."""
    c = F.col(amount) if isinstance(amount, str) else amount
    return F.coalesce(whole_thousands(F.sum(c)), F.lit(0).cast("bigint"))


def row_count() -> Column:
    return F.count(F.lit(1))
