"""Edge-case and empty corpus fixtures that every operator must handle as documented."""

import pytest
from pyspark.sql.functions import lit

from tests.llm.support import COLLIDING_COLUMN_NAMES, make_documents, prose


@pytest.fixture(scope="session")
def odd_rows():
    """Null, empty, blank, very long and duplicate texts, a duplicate row, and edge-case IDs."""
    return [
        (0, None),
        (1, ""),
        (2, " \n\t "),
        (3, prose("long", 150_000)),
        (4, prose("twin")),
        (5, prose("twin")),
        (6, prose("repeated")),
        (6, prose("repeated")),
        (7, "a " + prose("lesser")),
        (7, "z " + prose("greater")),
        (None, prose("nameless")),
        (-(2**63), "﻿\x00 😀 İß"),
    ]


@pytest.fixture(scope="session")
def odd(spark, odd_rows):
    """The edge-case rows, with extra columns that collide with the operators' column names."""
    return make_documents(spark, odd_rows).select(
        "*", *[lit("x").alias(name) for name in COLLIDING_COLUMN_NAMES]
    )


@pytest.fixture(scope="session")
def nothing(spark):
    """An empty documents DataFrame."""
    return make_documents(spark, [])
