"""Registry of built-in queries, keyed by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from patronage.queries import (
    checks,
    loading,
    modelling,
    predictions,
    retention,
    streams,
    value,
)

_QUERY_MODULES = (loading, modelling, checks, value, retention, predictions, streams)

QUERIES: dict[str, Callable[..., DataFrame]] = {
    name: member
    for module in _QUERY_MODULES
    for name, member in vars(module).items()
    if inspect.isfunction(member)
    and member.__module__ == module.__name__
    and name[0] != "_"
}
