"""Decimal arithmetic without double-rounding errors.

Spark's `avg` and `/` round to a few extra decimal places, so rounding the result again can be off
by a cent: 100.00 over 20,001 rows would give 0.01. These expressions detect and correct that error.
"""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, lit, try_divide, when
from pyspark.sql.types import DecimalType

COUNT_SHARE_TYPE = DecimalType(5, 2)
# Amounts can be negative, so their percentages can fall outside the range 0 to 100.
AMOUNT_SHARE_TYPE = DecimalType(18, 2)

_INTERMEDIATE_TYPE = DecimalType(38, 4)
_MAX_SCALE = 6


def rounded_ratio(
    numerator: Column, denominator: Column, result_type: DecimalType
) -> Column:
    """Return the quotient rounded half away from zero, or null if the denominator is zero.

    The operands may have up to four decimal places and the result up to six.
    """
    if result_type.scale > _MAX_SCALE:
        raise ValueError(
            f"at most {_MAX_SCALE} places are exact, got {result_type.scale}"
        )
    dividend = F.abs(numerator).cast(_INTERMEDIATE_TYPE) * 10**result_type.scale
    divisor = F.abs(denominator).cast(_INTERMEDIATE_TYPE)
    quotient = F.round(try_divide(dividend, divisor))
    # Division may round a fraction just below .5 up to .5. Detect this with exact multiplication.
    needs_correction = (quotient * 2 - 1) * divisor > dividend * 2
    scale_factor = Decimal(1).scaleb(-result_type.scale)
    signed_factor = when((numerator < 0) != (denominator < 0), -scale_factor).otherwise(
        scale_factor
    )
    return ((quotient - needs_correction.cast("int")) * signed_factor).cast(result_type)


def percent(
    numerator: Column, denominator: Column, result_type: DecimalType = COUNT_SHARE_TYPE
) -> Column:
    """Return the ratio as a percentage, or null if the denominator is zero."""
    return rounded_ratio(numerator * 100, denominator, result_type)


def rounded_mean(column: Column | str, result_type: DecimalType) -> Column:
    """Return the mean of the non-null values in a group, or null if there are none."""
    return rounded_ratio(F.sum(column), count(column), result_type)


def total(column: Column | str, result_type: DecimalType) -> Column:
    """Return the sum of the non-null values in a group, or zero if there are none."""
    return coalesce(F.sum(column), lit(0)).cast(result_type)
