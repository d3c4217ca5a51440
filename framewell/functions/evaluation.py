"""Helpers to avoid repeated evaluation of expensive expressions."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def with_pushdown_barrier(expr: Column) -> Column:
    """Block predicate pushdown so that downstream filters do not re-evaluate an expression.

    Spark pushes a filter through a projection by inlining the projected expression, but never
    pushes a filter on a generator's output below that generator.
    """
    return F.explode(F.array(expr))
