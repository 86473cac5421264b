"""Optimizer barrier that prevents repeated evaluation of expensive expressions."""

from pyspark.sql import Column
from pyspark.sql.functions import array, explode


def evaluate_once(expr: Column) -> Column:
    """Prevent `expr` from being inlined. Use as a top-level column in `select` or `withColumn`.

    The optimizer inlines a column's expression into every downstream filter and join key that uses
    it. It does not inline through a generator, and this one emits exactly one row per input row.
    """
    return explode(array(expr))
