"""A star schema linking each order line to its product, location and customer version."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import bool_and, col, count_if, lit, when

from patronage.functions.nulls import all_not_null
from patronage.operators import dimensions
from patronage.operators.reshape import union_all
from patronage.operators.sequence import with_row_position
from patronage.operators.skew import null_safe_join
from patronage.plans import catalog
from patronage.plans.concurrent import run_concurrently
from patronage.sources.scratch import materialize
from patronage.sources.store import TableStore

LOCATION_COLUMNS = ["country", "region", "state", "city", "postal_code"]
FACT_COLUMNS = [
    "row_id",
    "order_id",
    "order_date",
    "sales",
    "quantity",
    "discount",
    "profit",
]
# Maps each foreign key in the fact table to its dimension table and natural key columns.
DIMENSIONS = {
    "customer_key": (catalog.STAR_CUSTOMERS, ["customer_id", "version_no"]),
    "product_key": (catalog.STAR_PRODUCTS, ["product_id"]),
    "place_key": (catalog.STAR_LOCATIONS, LOCATION_COLUMNS),
}
UNKNOWN_KEY = 0
_KEYS_WITH_UNKNOWN_MEMBER = ["customer_key", "product_key"]


def build_star(store: TableStore, lines: DataFrame) -> None:
    """Atomically overwrite the three dimensions and the fact table, aborting on an unresolved key.

    Surrogate keys start at 1; 0 is reserved for the unknown customer and the unknown product.
    Customer versions are looked up with an equi-join on customer and order date, which avoids
    comparing each line against multiple versions.
    """
    daily_versions = materialize(dimensions.build_daily_customer_versions(lines))
    members = {
        "customer_key": dimensions.build_customer_versions(daily_versions),
        "product_key": dimensions.dim_products(lines),
        "place_key": lines.select(LOCATION_COLUMNS).distinct(),
    }
    with store.transaction():
        run_concurrently(
            store.spark,
            *[partial(_write_dimension, store, *item) for item in members.items()],
        )
        store.replace(catalog.STAR_FACTS, _build_facts(store, lines, daily_versions))
        if violation := find_unresolved_keys(store).first():
            raise ValueError(
                f"{violation.key} {violation.value} names {violation.members} dimension rows"
            )


def find_unresolved_keys(store: TableStore) -> DataFrame:
    """Return the fact table's foreign keys that do not match exactly one dimension row."""
    fact_keys = store.read(catalog.STAR_FACTS).unpivot(
        [], list(DIMENSIONS), "key", "value"
    )
    dimension_keys = union_all(
        store.read(table).select(lit(key).alias("key"), col(key).alias("value"))
        for key, (table, _) in DIMENSIONS.items()
    )
    return (
        fact_keys.withColumn("is_member", lit(False))
        .union(dimension_keys.withColumn("is_member", lit(True)))
        .groupBy("key", "value")
        .agg(
            count_if("is_member").alias("members"),
            bool_and("is_member").alias("is_unused"),
        )
        .filter((col("members") != 1) & ~col("is_unused"))
        .drop("is_unused")
    )


def read_star(store: TableStore) -> DataFrame:
    """Return the fact table joined with the main attributes of its three dimensions."""
    facts = store.read(catalog.STAR_FACTS)
    joined = facts
    # Join the narrowest dimension first, since each join's columns are shuffled by later joins.
    for key in ("product_key", "customer_key", "place_key"):
        table, _ = DIMENSIONS[key]
        joined = null_safe_join(joined, store.read(table), [key])
    customer_columns = ["customer_id", "version_no", "customer_name", "segment"]
    return joined.select(
        *facts.columns, *customer_columns, "product_id", "category", *LOCATION_COLUMNS
    )


def _write_dimension(store: TableStore, key: str, members: DataFrame) -> None:
    table, natural_key = DIMENSIONS[key]
    dimension = with_row_position(materialize(members), natural_key).withColumnRenamed(
        "position", key
    )
    if key in _KEYS_WITH_UNKNOWN_MEMBER:
        unknown_member = store.spark.range(
            UNKNOWN_KEY, UNKNOWN_KEY + 1, numPartitions=1
        ).toDF(key)
        dimension = dimension.unionByName(unknown_member, allowMissingColumns=True)
    store.replace(table, dimension)


def _build_facts(
    store: TableStore, lines: DataFrame, daily_versions: DataFrame
) -> DataFrame:
    """Build the fact table by looking up each line's surrogate keys, with one join per dimension.

    Each join replaces string columns with a key, so location, the widest, is joined first.
    """
    join_keys = ["customer_id", "order_date"]
    keys_by_day = _with_surrogate_key(store, daily_versions, "customer_key").select(
        *join_keys, "customer_key"
    )
    facts = null_safe_join(
        _with_surrogate_key(store, lines, "place_key"), keys_by_day, join_keys, "left"
    ).withColumn(
        "customer_key",
        when(all_not_null(*join_keys), col("customer_key")).otherwise(UNKNOWN_KEY),
    )
    return _with_surrogate_key(store, facts, "product_key").select(
        *FACT_COLUMNS, *DIMENSIONS
    )


def _with_surrogate_key(store: TableStore, df: DataFrame, key: str) -> DataFrame:
    table, natural_key = DIMENSIONS[key]
    return null_safe_join(
        df, store.read(table).select(key, *natural_key), natural_key, "left"
    )
