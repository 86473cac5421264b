"""Tests for type casting and CSV field parsing. The malformed inputs are synthetic."""

from datetime import date
from decimal import Decimal

import pytest
from pyspark.sql.functions import col

from patronage.functions.csv_fields import has_field_count, split_fields
from patronage.operators import staging
from tests.support.tables import create_source_df

# Test cases by column: valid inputs with their parsed values, followed by malformed inputs.
WELL_FORMED = {
    "order_date": {
        **dict.fromkeys(["8-1-2020", "08/01/2020", "08.1-2020"], date(2020, 1, 8)),
        "\v8.1.2020\r\n": date(2020, 1, 8),
        "29-02-2020": date(2020, 2, 29),
        "10-10-1582": date(1582, 10, 10),
        "1-1-0001": date(1, 1, 1),
        "31-12-9999": date(9999, 12, 31),
    },
    "row_id": {
        "+7": 7,
        "\f-007\t": -7,
        "9223372036854775807": 2**63 - 1,
        "0" * 40 + "1": 1,
    },
    "quantity": {"-2147483648": -(2**31), " 3 ": 3},
    "sales": {
        "1.005": Decimal("1.01"),
        "-1.005": Decimal("-1.01"),
        "1.004" + "9" * 60: Decimal("1.00"),
        ".5": Decimal("0.50"),
        "\v5.\n": Decimal("5.00"),
        "1e2": Decimal("100.00"),
        " 1.5E+02 ": Decimal("150.00"),
        "5e-3": Decimal("0.01"),
        "99999999.994": Decimal("99999999.99"),
        "0e999": Decimal("0.00"),
        "1e-999999999": Decimal("0.00"),
    },
    "discount": {"99.994": Decimal("99.99")},
}
MALFORMED = {
    "order_date": [
        "31-02-2020",
        "29-02-2100",
        "1-13-2020",
        "0-1-2020",
        "1-1-0000",
        "2020-01-08",
    ],
    "ship_date": [
        "08-01-20",
        "8-1-2020 00:00",
        "008-1-2020",
        "8 1 2020",
        "٨-١-٢٠٢٠",
        "",
    ],
    "row_id": ["9223372036854775808", "1e3", "12 345", "\u00a01", "\x001"],
    "quantity": ["2.0", "2147483648", "３", "+", ""],
    "sales": [
        "NaN",
        "Infinity",
        "1,200.00",
        "$8",
        "99999999.995",
        ".",
        "1e",
        "1d",
        "1e999999999",
    ],
    "discount": ["100", "99.995", "20%"],
    "profit": ["−3.10", "12.40-", " "],
}


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_casts_valid_values_and_flags_malformed_values(spark, settings, ansi):
    settings({"spark.sql.ansi.enabled": ansi})
    cases = [
        (column, *case, None)
        for column, valid_inputs in WELL_FORMED.items()
        for case in valid_inputs.items()
    ]
    cases += [
        (column, raw_value, None, column)
        for column, invalid_inputs in MALFORMED.items()
        for raw_value in invalid_inputs
    ]
    cases += [(column, None, None, None) for column in MALFORMED]
    rows = [
        {"load_id": i, column: raw_value}
        for i, (column, raw_value, _, _) in enumerate(cases)
    ]
    for row in staging.stage_tolerant(
        create_source_df(spark, rows, "landed_lines")
    ).collect():
        column, raw_value, expected_value, expected_reason = cases[row.load_id]
        assert (row[column], row.reject_reason) == (
            expected_value,
            expected_reason,
        ), repr(raw_value)


def test_rejected_load_is_reported_with_sample_invalid_value(spark):
    rows = [
        {"load_id": 1, "sales": "1.50"},
        {"load_id": 2, "sales": "1.50"},
        {"load_id": 2, "quantity": "two"},
    ]
    landed_df = create_source_df(spark, rows, "landed_lines")
    rejected_df = staging.find_rejected_loads(landed_df)
    assert rejected_df.collect() == [(2, 1, "quantity", "two")]
    assert [
        row.load_id for row in staging.stage_strict(landed_df, rejected_df).collect()
    ] == [1]


def test_split_fields_preserves_field_content(spark):
    expected_fields = {
        "a,b,c": ["a", "b", "c"],
        ",,": [None, None, None],
        '"",," "': ["", None, " "],
        '"a,b","""","x""y"""': ["a,b", '"', 'x"y"'],
        '"1\r\n2\n",\\,"\\"': ["1\r\n2\n", "\\", "\\"],
        '#\x00, \U0001f33f ,"\ufeff"': ["#\x00", " \U0001f33f ", "\ufeff"],
        ',,"' + '"",' * 100_000 + '"': [None, None, '",' * 100_000],
    }
    record_col = col("value")
    parsed_df = spark.createDataFrame(list(expected_fields), "string").select(
        record_col, has_field_count(record_col, 3), split_fields(record_col)
    )
    for record, is_well_formed, fields in parsed_df.collect():
        assert is_well_formed
        assert fields == expected_fields[record]


def test_detects_malformed_records(spark):
    malformed_records = ["", "a,b", "a,b,c,", "a,b,c\n", "a\r,b,c"]
    malformed_records += ['a,b"c,d', 'a,"b"c,d', 'a, "b",c', 'a,b,"c']
    records_df = spark.createDataFrame(malformed_records, "string")
    assert records_df.filter(has_field_count(col("value"), 3)).collect() == []
