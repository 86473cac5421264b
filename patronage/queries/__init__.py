"""Built-in queries. Each takes a Spark session and a data source, and returns a DataFrame.

The data source is a directory of source tables or a `Shop`, which can also specify a built
warehouse to query and custom thresholds.

Queries that write tables also take a `target` directory. Pass the same directory again to rerun or
resume the query. If omitted, a new directory is created under `spark.checkpoint.dir`.
"""

from patronage.queries.context import Shop

__all__ = ["Shop"]
