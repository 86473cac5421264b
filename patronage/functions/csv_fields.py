"""Strict parsing of CSV records into fields.

Spark's CSV reader silently repairs stray quotes and needs a sentinel to distinguish an empty field
from a quoted empty string. Landing tables must preserve raw values, so this module uses regexes.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    length,
    lit,
    regexp_count,
    regexp_extract_all,
    regexp_replace,
    replace,
    split,
    transform,
    when,
)

# Possessive quantifiers avoid backtracking and deep recursion in the regex engine.
_OPEN_QUOTED_FIELD_PATTERN = r'"[^"]*+(?:""[^"]*+)*+'


def has_field_count(record: Column, count: int, separator: str = ",") -> Column:
    """Check whether the record consists of exactly `count` well-formed fields."""
    field_pattern, sep_pattern = _build_patterns(separator)
    return record.rlike(
        rf"\A(?:{field_pattern}{sep_pattern}){{{count - 1}}}+{field_pattern}\z"
    )


def is_complete_line(text: Column, separator: str = ",") -> Column:
    """Check whether the text consists of well-formed fields with an optional trailing CR."""
    field_pattern, sep_pattern = _build_patterns(separator)
    return text.rlike(rf"\A(?:{field_pattern}{sep_pattern})*+{field_pattern}\r?\z")


def ends_inside_quotes(text: Column, separator: str = ",") -> Column:
    """Check whether the text is a valid record prefix ending in an unclosed quoted field."""
    field_pattern, sep_pattern = _build_patterns(separator)
    return text.rlike(
        rf"\A(?:{field_pattern}{sep_pattern})*+{_OPEN_QUOTED_FIELD_PATTERN}\z"
    )


def count_separators(text: Column, separator: str = ",") -> Column:
    """Count the separators outside quotes."""
    unquoted = regexp_replace(text, r'"[^"]*+"?', "")
    return regexp_count(unquoted, lit(_build_patterns(separator)[1]))


def split_fields(record: Column, separator: str = ",") -> Column:
    """Split a well-formed record into values. Empty fields become null unless quoted."""
    field_pattern, sep_pattern = _build_patterns(separator)
    fields = when(
        record.contains('"'),
        regexp_extract_all(
            concat(record, lit(separator)), lit(f"({field_pattern}){sep_pattern}")
        ),
    ).otherwise(split(record, "," if separator == "," else sep_pattern))
    return transform(fields, _unquote)


def _build_patterns(separator: str) -> tuple[str, str]:
    """Return the regex patterns for a field and for the separator.

    A field is fully quoted with inner quotes doubled, or has no quote, separator or line break.
    """
    sep_pattern = rf"\x{{{ord(separator):X}}}"
    return rf'(?:{_OPEN_QUOTED_FIELD_PATTERN}"|[^"{sep_pattern}\r\n]*+)', sep_pattern


def _unquote(field: Column) -> Column:
    inner = field.substr(lit(2), length(field) - 2)
    return when(field.startswith('"'), replace(inner, lit('""'), lit('"'))).when(
        field != "", field
    )
