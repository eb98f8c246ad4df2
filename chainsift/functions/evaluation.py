"""Helpers for controlling where Spark evaluates an expression in the query plan."""

from pyspark.sql import Column
from pyspark.sql.functions import array, explode


def optimization_barrier(value: Column) -> Column:
    """Return ``value`` unchanged, forcing a single evaluation at this point in the plan.

    Projection collapsing and predicate pushdown inline expressions, which can evaluate them twice.
    Wrapping the expression in a generator blocks both optimizations.
    """
    return explode(array(value))
