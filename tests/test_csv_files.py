"""Test parsing CSV files into records. All content, including malformed quotes, is synthetic."""

import random
from datetime import date

import pytest

from patronage import cli
from patronage.plans import catalog
from patronage.plans.warehouse import open_warehouse

CSV_FIELDS = [
    "",
    "plain",
    '""',
    '"a,b"',
    '"two\nlines"',
    '"\n\n\n"',
    '"q""\r\n""q"',
    '"\n,"',
    '",\n"',
]


def make_csv_export(customer_name, separator=",", order_date="1-2-2023"):
    """Return CSV text with a header and one order line for the named customer."""
    fields = [
        "1",
        "O1",
        order_date,
        "",
        '""',
        "C1",
        customer_name,
        *[""] * 6,
        "P1",
        *[""] * 7,
    ]
    return f"head\n{separator.join(fields)}\n"


def test_cli_builds_warehouse_from_custom_csv_dialect(spark, tmp_path, target):
    (tmp_path / "export.csv").write_text(make_csv_export("a,b", "|", "12/31/2023"))
    cli.main(
        ["build", f"{tmp_path}/export.csv", target, "--separator", "|", "--month-first"]
    )
    (customer,) = open_warehouse(spark, target).read(catalog.DIMENSION).collect()
    assert (customer.customer_name, customer.last_order_date) == (
        "a,b",
        date(2023, 12, 31),
    )
