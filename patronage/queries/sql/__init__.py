"""Reference implementations of the queries in DuckDB SQL, used by tests to verify results.

The statements follow the definitions literally, regardless of performance, and share no logic
with the Spark code. In a SQL file, `{{name}}` expands to another file's statement, and
`{{a over b to n places}}` to an exact quotient, which DuckDB would otherwise compute as a double.
"""

import re
from importlib import resources

_STATEMENT_REF_PATTERN = re.compile(r"\{\{(\w+)\}\}")
_QUOTIENT_PATTERN = re.compile(r"\{\{([^{}]+?)\s+over\s+([^{}]+?) to (\d) places?\}\}")


def list_statement_names() -> list[str]:
    """Return the sorted names of all SQL statements."""
    filenames = [file.name for file in resources.files(__name__).iterdir()]
    return sorted(
        name.removesuffix(".sql") for name in filenames if name.endswith(".sql")
    )


def statement(name: str) -> str:
    """Render a self-contained SQL statement that queries views named after the source tables."""
    sql = resources.files(__name__).joinpath(f"{name}.sql").read_text(encoding="utf-8")
    sql = _QUOTIENT_PATTERN.sub(
        lambda match: _exact_quotient_sql(match[1], match[2], int(match[3])), sql
    )
    return _STATEMENT_REF_PATTERN.sub(lambda match: f"(\n{statement(match[1])})", sql)


def _exact_quotient_sql(numerator: str, denominator: str, scale: int) -> str:
    a, b = (
        f"(({operand})::DECIMAL(33, 4) * 10000)::HUGEINT"
        for operand in (numerator, denominator)
    )
    unscaled = f"(2 * abs({a}) * {10**scale} + abs({b})) // nullif(2 * abs({b}), 0)"
    return f"((sign({a}) * sign({b}) * ({unscaled}))::DECIMAL(31, 0) * {10**-scale:.{scale}f})"
