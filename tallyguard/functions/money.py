"""Parse monetary amounts and sum them without floating-point drift.

Amounts are stored as doubles. For aggregation, each is split into integer fixed-point *units*
(ten-thousandths, the smallest subdivision of any currency) and a floating-point *residual*. The
residual is zero for amounts below 100 billion with at most four decimal places, so their sums are
exact and independent of partitioning. Other amounts are summed with floating-point precision.
Standard deviations need more precision; see `tallyguard.operators.moments`.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

UNIT_SCALE_FACTOR = 1e4
EXACT_AMOUNT_LIMIT = 1e11

_DECIMAL_PATTERN = r"\A\s*+[+-]?(\d++\.?\d*+|\.\d++)([eE][+-]?\d++)?\s*+\z"


def parse_amount(column: str) -> Column:
    """Parse a finite decimal number, ignoring commas and surrounding whitespace; null if invalid."""
    text = F.replace(F.col(column), F.lit(","))
    number = text.try_cast("double")
    return F.when(text.rlike(_DECIMAL_PATTERN) & (F.abs(number) < float("inf")), number)


def to_units(amount: Column) -> Column:
    """Convert an amount to integer units, or zero if it is null or too large to be exact."""
    rounded_units = F.rint(amount * UNIT_SCALE_FACTOR)
    return (
        F.when(F.abs(amount) < EXACT_AMOUNT_LIMIT, rounded_units)
        .otherwise(0)
        .cast("long")
    )


def rest(amount: Column) -> Column:
    """Return the residual not captured by `to_units`, or zero if the amount is null."""
    return F.coalesce(amount - to_units(amount) / UNIT_SCALE_FACTOR, F.lit(0.0))


def from_units(unit_sum: Column, residual_sum: Column) -> Column:
    """Combine summed units and residuals into a single amount."""
    return unit_sum.cast("double") / UNIT_SCALE_FACTOR + residual_sum


def total_amount(column: str) -> Column:
    """Return an aggregate that sums the non-null amounts, or 0 if there are none."""
    amount = F.col(column)
    total = from_units(
        F.sum(to_units(amount).cast("decimal(18,0)")), F.sum(rest(amount))
    )
    return F.coalesce(total, F.lit(0.0))
