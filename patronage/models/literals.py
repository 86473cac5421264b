"""Pass model parameters to Spark as literals."""

import json

import numpy as np
from pyspark.sql import Column
from pyspark.sql.functions import from_json, lit


def matrix_literal(matrix: np.ndarray) -> Column:
    """Convert a small matrix to a single constant array of rows.

    Spark inlines scalar literals in generated code but passes arrays by reference, so an
    iteration that changes only this matrix reuses the compiled code.
    """
    return from_json(lit(json.dumps(matrix.tolist())), "array<array<double>>")
