"""Conversions between calendar months and consecutive integer indices."""

from pyspark.sql import Column
from pyspark.sql.functions import floor, lit, make_date, month, pmod, year


def month_index(date: Column | str) -> Column:
    """Return the date's month index, counted from January of year 0."""
    return year(date) * 12 + month(date) - 1


def month_start(index: Column) -> Column:
    """Return the first day of the month with the given index."""
    return make_date(floor(index / 12).cast("int"), pmod(index, lit(12)) + 1, lit(1))
