"""Prevent Spark from evaluating an expression more than once."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def with_pushdown_barrier(value: Column | str) -> Column:
    """Wrap an expensive expression so that downstream filters do not re-evaluate it.

    Predicate pushdown through a projection inlines the expression once per column reference.
    Spark does not do this through a generator, and the value itself is unchanged.
    """
    return F.explode(F.array(value))
