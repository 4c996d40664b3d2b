"""Helpers for building projections."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def alias_columns(**columns: Column) -> list[Column]:
    """Alias each expression with its keyword name, for use in ``select`` or ``agg``."""
    return [column.alias(name) for name, column in columns.items()]


def optimization_barrier(expression: Column) -> Column:
    """Prevent the optimizer from inlining ``expression`` into downstream filters and projections.

    Predicate pushdown through a projection duplicates the projected expression at every
    reference, which multiplies the cost of parsing. Wrapping it in a generator blocks this.
    """
    return F.explode(F.array(expression))
