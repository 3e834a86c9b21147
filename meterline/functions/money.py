"""Expressions for dollar amounts stored as doubles, rounded by their printed decimal value.

Each amount is passed as a column name or SQL expression.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, floor

# Below this limit, each half-cent value has at most 15 digits and so maps to a distinct double.
_EXACT_AMOUNT_LIMIT = 10**12


def is_finite(amount: str) -> Column:
    """Check that an amount is neither NaN nor infinite. Null input returns null."""
    return F.abs(expr(amount)) < float("inf")


def to_cents(amount: str) -> Column:
    """Convert to cents, rounding half away from zero (2.675 -> 268). Only valid below a trillion."""
    return floor(expr(_cents_sql(amount)))


def round_to_cents(amount: str) -> Column:
    """Round to the nearest cent. Matches `round(amount, 2)` for any double, several times faster."""
    return expr(
        f"IF(abs({amount}) < {_EXACT_AMOUNT_LIMIT}, floor({_cents_sql(amount)}) / 100, round({amount}, 2))"
    )


def _cents_sql(amount: str) -> str:
    """Build SQL that converts to whole cents by comparing with the double nearest the half cent.
    This matches `round` without its cost of formatting each double and parsing it as a decimal.
    """
    midpoint = f"(floor(abs({amount}) * 100) + 0.5D)"
    return f"signum({amount}) * ({midpoint} + IF(abs({amount}) >= {midpoint} / 100, 0.5D, -0.5D))"
