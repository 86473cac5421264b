"""Aggregate order lines into orders and sequence them per customer."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count_if, datediff, lit, when
from pyspark.sql.types import DecimalType, LongType

from patronage.functions.nulls import all_not_null, nulls_last
from patronage.operators.entities import ORDER_ITEMS, ORDERS
from patronage.operators.sequence import with_row_position
from patronage.operators.skew import (
    hot_keys,
    null_safe_join,
    salted_join,
    get_shuffle_partitions,
)
from patronage.schema import money_type

ORDER_KEY = ["customer_id", "order_id", "order_date"]
# The line columns required to build the order-level table.
BASE_INPUT_COLUMNS = [
    "customer_id",
    *ORDERS.columns,
    "product_id",
    *ORDER_ITEMS.attributes,
]

_ITEM_KEY = list(ORDER_ITEMS.grain)
_MAX_SALTS = 1024
_MEASURE_TYPES = {
    "order_revenue": money_type(20),
    "total_quantity": LongType(),
    "discount_amount": DecimalType(25, 4),
    "profit": money_type(20),
}


def order_aggregates() -> list[Column]:
    """Return aggregates for revenue, quantity, discount and profit, counting each line once."""
    return [
        F.sum(value).cast(_MEASURE_TYPES[name]).alias(name)
        for name, value in _line_measures().items()
    ]


def order_level_base(lines: DataFrame, earlier: Column | None = None) -> DataFrame:
    """Aggregate lines to one row per customer, order and order date.

    Totals intentionally over-count to match the warehouse's reported figures: each line
    contributes the sum of all lines with its order and product, once per distinct order header.
    Both fan-outs are applied as multipliers, so k duplicate lines never become k * k rows. Lines
    without an order or a product are excluded. Use `reconcile_orders` for the true totals.

    `earlier` flags the lines that existed before a load. If given, the same pass also computes
    the pre-load state: `is_earlier` (whether the row existed) and its `earlier_revenue`.
    """
    # Tracking both pre- and post-load state takes more memory per order, so double the partitions.
    tasks = None if earlier is None else 2 * get_shuffle_partitions(lines)
    is_earlier = lit(False) if earlier is None else earlier
    lines = lines.filter(all_not_null("order_id")).withColumn("is_earlier", is_earlier)
    if skewed_order_ids := hot_keys(lines, "order_id"):
        is_skewed = col("order_id").isin(skewed_order_ids)
        base = _aggregate_orders(lines.filter(~is_skewed), tasks).union(
            _aggregate_skewed_orders(lines.filter(is_skewed))
        )
    else:
        base = _aggregate_orders(lines, tasks)
    return base.drop("is_earlier", "earlier_revenue") if earlier is None else base


def build_order_facts(base: DataFrame, count: int | None = None) -> DataFrame:
    """Build the fact table by adding order number, days since last order and a first-order flag.

    `base` must be a materialized order-level table. Each customer's orders are sorted by date
    (nulls last), then by id. Guest orders share a single sequence. Passing a known row `count`
    saves a scan.
    """
    numbered = with_row_position(
        base, order_sort_key(), per="customer_id", previous=["order_date"], count=count
    )
    return numbered.select(
        *base.columns,
        col("position").alias("order_number"),
        datediff("order_date", "previous_order_date").alias("days_since_last_order"),
        (col("position") == 1).alias("is_first_order"),
    )


def build_incremental_order_facts(base: DataFrame, earlier: DataFrame) -> DataFrame:
    """Build facts for materialized orders that continue each customer's existing sequence.

    `earlier` holds the prior order count (`orders_before`) and latest prior order date
    (`date_before`) for each `customer_id`.
    """
    facts = build_order_facts(base)
    order_number = col("order_number") + col("orders_before")
    gap_days = when(col("is_first_order"), datediff("order_date", "date_before"))
    return null_safe_join(facts, earlier, ["customer_id"]).select(
        *base.columns,
        order_number.alias("order_number"),
        gap_days.otherwise(col("days_since_last_order")).alias("days_since_last_order"),
        (order_number == 1).alias("is_first_order"),
    )


def order_sort_key() -> list[Column]:
    """Return the sort key for a customer's orders: date (nulls last), then order id."""
    return [*nulls_last("order_date"), col("order_id")]


def dataset_last_date(lines: DataFrame) -> DataFrame:
    """Return the fact table's latest order date without building the table.

    All of an order's dates appear in the fact table if at least one of its lines has a product.
    """
    return (
        lines.filter(all_not_null("order_id"))
        .groupBy("order_id")
        .agg(
            F.max("order_date").alias("order_date"),
            F.count("product_id").alias("items"),
        )
        .filter(col("items") > 0)
        .agg(F.max("order_date").alias("dataset_last_date"))
    )


def reconcile_orders(lines: DataFrame, base: DataFrame) -> DataFrame:
    """Compare true order totals with the revenue reported in the order-level table."""
    true_totals = lines.groupBy(ORDER_KEY).agg(*order_aggregates())
    reported = base.select(
        *ORDER_KEY,
        col("order_revenue").alias("reported"),
        lit(True).alias("is_reported"),
    )
    reported_revenue = when(col("is_reported"), col("reported")).otherwise(0)
    return null_safe_join(true_totals, reported, ORDER_KEY, "left").select(
        *true_totals.columns,
        reported_revenue.cast(money_type(20)).alias("reported_revenue"),
        (reported_revenue - col("order_revenue"))
        .cast(money_type(21))
        .alias("overstated_by"),
    )


def _line_measures() -> dict[str, Column]:
    return {
        "order_revenue": col("sales"),
        "total_quantity": col("quantity"),
        "discount_amount": col("sales") * col("discount"),
        "profit": col("profit"),
    }


def _when_existing(value: Column) -> Column:
    return when(col("is_earlier"), value)


def _any_existing() -> Column:
    return bool_or("is_earlier").alias("is_earlier")


def _sum_existing_sales() -> Column:
    return F.sum(_when_existing(col("sales")))


def _aggregate_orders(lines: DataFrame, tasks: int | None) -> DataFrame:
    """Aggregate orders that fit in one task, reading and shuffling item and header columns once."""
    lines = (
        lines.repartition(tasks, "order_id") if tasks else lines.repartition("order_id")
    )
    item_window = Window.partitionBy(_ITEM_KEY)
    item_measures = lines.filter(all_not_null("product_id")).select(
        "order_id",
        "customer_id",
        *[
            F.sum(value).over(item_window).alias(name)
            for name, value in _line_measures().items()
        ],
        "is_earlier",
        _when_existing(_sum_existing_sales().over(item_window)).alias(
            "earlier_revenue"
        ),
    )
    return _multiply_by_header_count(
        _sum_order_measures(item_measures).join(
            _count_order_headers(lines).hint("merge"), "order_id"
        )
    )


def _aggregate_skewed_orders(lines: DataFrame) -> DataFrame:
    """Aggregate orders of any size, producing the same totals as `_aggregate_orders`.

    Lines are partially aggregated before each shuffle and never partitioned by order id alone.
    """
    items = lines.filter(all_not_null("product_id"))
    per_customer = items.groupBy(*_ITEM_KEY, "customer_id").agg(
        F.count("*").alias("lines"),
        count_if("is_earlier").alias("earlier_lines"),
        _any_existing(),
    )
    per_item = items.groupBy(_ITEM_KEY).agg(
        *order_aggregates(), _sum_existing_sales().alias("earlier_sales")
    )
    item_measures = null_safe_join(per_customer, per_item, _ITEM_KEY).select(
        "order_id",
        "customer_id",
        *[(col(name) * col("lines")).alias(name) for name in _MEASURE_TYPES],
        "is_earlier",
        _when_existing(col("earlier_sales") * col("earlier_lines")).alias(
            "earlier_revenue"
        ),
    )
    num_salts = min(4 * get_shuffle_partitions(lines), _MAX_SALTS)
    joined = salted_join(
        _sum_order_measures(item_measures),
        _count_order_headers(lines),
        "order_id",
        col("customer_id"),
        num_salts,
    )
    return _multiply_by_header_count(joined)


def _sum_order_measures(item_measures: DataFrame) -> DataFrame:
    sums = [F.sum(name).alias(name) for name in (*_MEASURE_TYPES, "earlier_revenue")]
    return item_measures.groupBy("order_id", "customer_id").agg(*sums, _any_existing())


def _count_order_headers(lines: DataFrame) -> DataFrame:
    return (
        ORDERS.of(lines, _any_existing())
        .groupBy("order_id", "order_date")
        .agg(
            F.count("*").alias("headers"),
            count_if("is_earlier").alias("earlier_headers"),
        )
    )


def _multiply_by_header_count(orders: DataFrame) -> DataFrame:
    earlier_revenue = (col("earlier_revenue") * col("earlier_headers")).cast(
        money_type(20)
    )
    is_earlier = col("is_earlier") & (col("earlier_headers") > 0)
    return orders.select(
        *ORDER_KEY,
        *[
            (col(name) * col("headers")).cast(data_type).alias(name)
            for name, data_type in _MEASURE_TYPES.items()
        ],
        is_earlier.alias("is_earlier"),
        when(is_earlier, earlier_revenue).alias("earlier_revenue"),
    )
