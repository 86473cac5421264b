"""Data quality checks and audits for the warehouse layers."""

from collections.abc import Mapping
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    inline,
    lag,
    lit,
    row_number,
    struct,
    to_json,
    when,
    zeroifnull,
)

from patronage.functions.exact import total
from patronage.functions.nulls import all_not_null
from patronage.operators.entities import ORDER_ITEMS, ORDERS, Entity
from patronage.operators.reshape import union_all
from patronage.schema import money_type


def count_table_rows(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return one row per table with its `table_name` and `row_count`."""
    return union_all(
        df.agg(lit(name).alias("table_name"), count("*").alias("row_count"))
        for name, df in tables.items()
    )


def count_table_rows_wide(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return the row counts as a single row, with one column named after each table."""
    return count_table_rows(tables).agg(
        *[
            F.max(when(col("table_name") == name, col("row_count"))).alias(name)
            for name in tables
        ]
    )


def preview_table(name: str, df: DataFrame, num_rows: int) -> DataFrame:
    """Return up to `num_rows` arbitrary rows as numbered JSON objects, so previews can be unioned."""
    preview = df.limit(num_rows).select(to_json(struct("*")).alias("row_json"))
    row_no = row_number().over(Window.orderBy("row_json"))
    return preview.select(
        lit(name).alias("table_name"), row_no.alias("row_no"), "row_json"
    )


def audit_nulls(lines: DataFrame) -> DataFrame:
    """Count the null order dates and null sales amounts in the order lines."""
    return lines.agg(
        count_if(~all_not_null("order_date")).alias("null_order_dates"),
        count_if(~all_not_null("sales")).alias("null_sales"),
    )


def build_audit(tables: Mapping[str, DataFrame], lines_table: str) -> DataFrame:
    """Return one row with each table's row count and the `audit_nulls` counts for `lines_table`.

    All metrics are plain single-table counts, which Spark can read from Parquet footers.
    """
    null_checks = {"null_order_dates": "order_date", "null_sales": "sales"}
    null_counts = [
        (count("*") - count(column)).alias(metric)
        for metric, column in null_checks.items()
    ]
    counts = [
        df.agg(count("*").alias(name), *(null_counts if name == lines_table else []))
        for name, df in tables.items()
    ]
    metrics = reduce(partial(DataFrame.unionByName, allowMissingColumns=True), counts)
    # A count read from the Parquet footers of an empty table is null, not zero.
    return metrics.agg(
        *[zeroifnull(F.max(name)).alias(name) for name in (*tables, *null_checks)]
    )


def find_duplicate_orders(orders: DataFrame) -> DataFrame:
    """Return duplicate customer-order pairs, which occur when an order has multiple dates."""
    return orders.groupBy("customer_id", "order_id").count().filter(col("count") > 1)


def find_first_orders_with_gap(facts: DataFrame) -> DataFrame:
    """Return first orders with a non-null `days_since_last_order`. There should be none."""
    return facts.filter(_is_first_order_with_gap())


def check_first_order_gaps(facts: DataFrame) -> DataFrame:
    """Count fact rows, first orders, and first orders with a non-null `days_since_last_order`."""
    return facts.agg(
        count("*").alias("fact_rows"),
        count_if("is_first_order").alias("first_orders"),
        count_if(_is_first_order_with_gap()).alias("first_orders_with_gap"),
    )


def count_by_status(dim_customers: DataFrame) -> DataFrame:
    """Count customer dimension rows by status."""
    return dim_customers.groupBy("customer_status").count()


def audit_grain(entity: Entity, df: DataFrame) -> DataFrame:
    """Count an entity table's rows, distinct keys and duplicated keys."""
    return (
        df.groupBy(*entity.grain)
        .count()
        .agg(
            lit(entity.name).alias("entity"),
            coalesce(F.sum("count"), lit(0)).alias("row_count"),
            count("*").alias("key_count"),
            count_if(col("count") > 1).alias("violating_keys"),
        )
    )


def reconcile_revenue_by_layer(
    lines: DataFrame, totals: DataFrame, summary: DataFrame
) -> DataFrame:
    """Return the row count, revenue and revenue change at each layer from staging to summary.

    The customer totals aggregate the fact table's rows and revenue, so they are used in its place.
    """

    def build_metrics(
        step_no: int, layer: str, row_count: Column, amount_col: str, condition: Column
    ) -> Column:
        return struct(
            lit(step_no).alias("step_no"),
            lit(layer).alias("layer"),
            coalesce(F.sum(when(condition, row_count)), lit(0)).alias("row_count"),
            total(when(condition, col(amount_col)), money_type(38)).alias("revenue"),
        )

    def aggregate_metrics(df: DataFrame, *metrics: Column) -> DataFrame:
        return df.agg(array(*metrics).alias("steps")).select(inline("steps"))

    one = lit(1)
    order_count = col("total_orders")
    all_rows = lit(True)
    layers = [
        aggregate_metrics(
            lines,
            build_metrics(1, "staging", one, "sales", all_rows),
            build_metrics(
                2, "keyed_lines", one, "sales", all_not_null("order_id", "product_id")
            ),
        ),
        aggregate_metrics(
            totals,
            build_metrics(3, "fact", order_count, "total_revenue", all_rows),
            build_metrics(
                4,
                "customer_facts",
                order_count,
                "total_revenue",
                all_not_null("customer_id"),
            ),
        ),
        aggregate_metrics(
            summary, build_metrics(5, "summary", one, "total_revenue", all_rows)
        ),
    ]
    change = col("revenue") - lag("revenue").over(Window.orderBy("step_no"))
    return union_all(layers).withColumn("revenue_change", change.cast(money_type(38)))


def overcount_by_cause(lines: DataFrame, order_base: DataFrame) -> DataFrame:
    """Return order counts and true and reported revenue for each combination of error causes.

    Inconsistent order headers and duplicate products both inflate an order's revenue, while a line
    with no product ID is dropped. Orders with none of these three issues are reported exactly.
    """
    lines = lines.filter(all_not_null("order_id"))
    item_stats = (
        lines.groupBy(*ORDER_ITEMS.grain)
        .agg(count("product_id").alias("listings"), F.sum("sales").alias("sales"))
        .groupBy("order_id")
        .agg(
            (F.max("listings") > 1).alias("repeats_product"),
            (F.min("listings") == 0).alias("lacks_product"),
            F.sum("sales").alias("sales"),
        )
    )
    headers = (
        ORDERS.of(lines)
        .groupBy("order_id")
        .agg((count("*") > 1).alias("varies_header"))
    )
    reported = order_base.groupBy("order_id").agg(
        F.sum("order_revenue").alias("reported")
    )
    return (
        item_stats.join(headers, "order_id")
        .join(reported, "order_id", "left")
        .groupBy("varies_header", "repeats_product", "lacks_product")
        .agg(
            count("*").alias("orders"),
            total("sales", money_type(30)).alias("true_revenue"),
            total("reported", money_type(30)).alias("reported_revenue"),
        )
        .withColumn("overstated_by", col("reported_revenue") - col("true_revenue"))
    )


def _is_first_order_with_gap() -> Column:
    return col("is_first_order") & all_not_null("days_since_last_order")
