"""Strict parsers for raw strings in landing tables. Malformed input yields null, never an error."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, regexp_replace, when
from pyspark.sql.types import DataType, DateType, DecimalType, IntegerType, LongType

# Accepted formats, with optional surrounding ASCII whitespace. Year 0000 is rejected.
_DATE_PATTERN = r"\A\s*+(\d{1,2})[-/.](\d{1,2})[-/.](?!0000)(\d{4})\s*+\z"
_INTEGER_PATTERN = r"\A\s*+[+-]?\d++\s*+\z"
_NUMBER_PATTERN = r"\A\s*+[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?\s*+\z"
_PATTERNS_BY_TYPE = {
    DateType: _DATE_PATTERN,
    IntegerType: _INTEGER_PATTERN,
    LongType: _INTEGER_PATTERN,
    DecimalType: _NUMBER_PATTERN,
}


def parse_as(text: Column, data_type: DataType, month_first: bool = False) -> Column:
    """Parse text as a year-last date, an integer or a decimal, returning null if malformed.

    The format is validated first because Spark's casts are too permissive.
    """
    return when(
        text.rlike(_PATTERNS_BY_TYPE[type(data_type)]),
        convert_to(text, data_type, month_first),
    )


def convert_to(text: Column, data_type: DataType, month_first: bool = False) -> Column:
    """Cast well-formed text to `data_type`, returning null for invalid dates or on overflow.

    Decimals are rounded half away from zero.
    """
    if isinstance(data_type, DateType):
        iso_replacement = "$3-$1-$2" if month_first else "$3-$2-$1"
        return regexp_replace(text, _DATE_PATTERN, iso_replacement).try_cast(data_type)
    if isinstance(data_type, DecimalType):
        has_exponent = text.contains("e") | text.contains("E")
        return when(has_exponent, _parse_scientific(text, data_type)).otherwise(
            text.try_cast(data_type)
        )
    return text.try_cast(data_type)


def _parse_scientific(text: Column, data_type: DecimalType) -> Column:
    # Casting a value like 1e-999999999 to decimal would expand it to a billion digits, so check
    # the magnitude as a double and skip the cast for values far outside the type's range.
    magnitude = F.abs(text.try_cast("double"))
    underflows = magnitude < 10.0 ** -(data_type.scale + 1)
    may_fit = magnitude < 10.0**data_type.precision
    return when(underflows, lit(0).cast(data_type)).when(
        may_fit, text.try_cast(data_type)
    )
