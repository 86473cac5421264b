"""Test decimal division and rounding against Python's exact fractions."""

import math
import random
from decimal import Decimal
from fractions import Fraction

import pytest
from pyspark.sql.functions import col, lit, when
from pyspark.sql.types import DecimalType

from patronage.functions.exact import rounded_mean, rounded_ratio
from patronage.schema import money_type


def round_half_away_from_zero(quotient, places):
    unscaled = math.floor(abs(quotient) * 10**places + Fraction(1, 2))
    return Fraction(unscaled if quotient > 0 else -unscaled, 10**places)


@pytest.mark.parametrize("places", [1, 2, 6])
def test_ratio_avoids_double_rounding(spark, places):
    rng = random.Random(places)
    pairs = [
        (Decimal(rng.randint(-(10**digits), 10**digits)) / 100, Decimal(denominator))
        for digits in (2, 6, 25)
        for denominator in ("2", "-8", "3", "0.16", "20001", "400000000001")
        for _ in range(15)
    ]
    boundary_numerators = [
        Decimal(10**9) + Decimal(cents) / 100 for cents in (-1, 0, 1)
    ]
    divisor = Decimal(2 * 10 ** (9 + places))
    pairs += [(sign * a, divisor) for a in boundary_numerators for sign in (1, -1)]
    ratio = rounded_ratio(col("a"), col("b"), DecimalType(32, places))
    df = spark.createDataFrame(pairs, "a decimal(30,2), b decimal(20,2)").select(
        "*", ratio
    )
    for a, b, actual in df.collect():
        assert actual == round_half_away_from_zero(Fraction(a) / Fraction(b), places)


@pytest.mark.parametrize(("a", "b"), [(1, 0), (0, 0), (None, 2), (2, None)])
def test_undefined_ratio_is_null(spark, a, b):
    ratio = rounded_ratio(lit(a).cast("int"), lit(b).cast("int"), money_type(10))
    assert spark.range(1).select(ratio).first()[0] is None


def test_mean_just_below_half_a_cent_rounds_down(spark):
    amount = when(col("id") == 0, 100).otherwise(0).cast(money_type(10))
    assert spark.range(20_001).agg(rounded_mean(amount, money_type(10))).first()[0] == 0


def test_ratio_rejects_unsupported_scale(spark):
    with pytest.raises(ValueError, match="places"):
        rounded_ratio(lit(1), lit(3), DecimalType(20, 7))
