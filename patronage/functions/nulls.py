"""Predicates and sort keys with explicit null handling."""

from functools import reduce
from operator import and_

from pyspark.sql import Column
from pyspark.sql.functions import col


def all_not_null(*columns: str) -> Column:
    """Check that no column is null. Unlike `dropna`, this is pushed down to the Parquet scan."""
    return reduce(and_, (col(name).isNotNull() for name in columns))


def nulls_last(*columns: str) -> list[Column]:
    """Return struct fields that sort by the given columns in ascending order, nulls last."""
    return [
        field
        for name in columns
        for field in (col(name).isNull().alias(f"{name}_is_null"), col(name))
    ]
