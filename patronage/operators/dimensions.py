"""Customer history (SCD Type 2) and product dimensions of the star schema."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lag, lead, struct

from patronage.functions.exact import total
from patronage.functions.nulls import all_not_null, nulls_last
from patronage.operators.activity import filter_valid_purchases
from patronage.operators.entities import CUSTOMERS, PRODUCTS
from patronage.schema import money_type


def customer_attribute_history(lines: DataFrame) -> DataFrame:
    """Build a Type 2 slowly changing dimension of each customer's name and segment.

    `valid_to` is exclusive, and null for the current version.
    """
    return build_customer_versions(build_daily_customer_versions(lines))


def build_daily_customer_versions(lines: DataFrame) -> DataFrame:
    """Return the name, segment and `version_no` for each customer and order date.

    Attributes come from the day's line with the highest row id, so a customer's window holds at
    most one row per day.
    """
    customer_window = Window.partitionBy("customer_id").orderBy("order_date")
    return (
        filter_valid_purchases(lines)
        .groupBy("customer_id", "order_date")
        .agg(
            F.max(struct("row_id", *CUSTOMERS.attributes))
            .dropFields("row_id")
            .alias("state")
        )
        .withColumn(
            "is_new", ~col("state").eqNullSafe(lag("state").over(customer_window))
        )
        .withColumn("version_no", count_if("is_new").over(customer_window).cast("int"))
        .select("customer_id", "version_no", "state.*", "order_date", "is_new")
    )


def build_customer_versions(daily_versions: DataFrame) -> DataFrame:
    """Collapse `build_daily_customer_versions` to one row per version with its validity range."""
    next_valid_from = lead("valid_from").over(
        Window.partitionBy("customer_id").orderBy("valid_from")
    )
    versions = (
        daily_versions.filter("is_new")
        .drop("is_new")
        .withColumnRenamed("order_date", "valid_from")
    )
    return versions.withColumns(
        {"valid_to": next_valid_from, "is_current": next_valid_from.isNull()}
    )


def dim_products(lines: DataFrame) -> DataFrame:
    """Build one row per product with its most frequent variant, revenue and buyer counts."""
    lines = lines.filter(all_not_null("product_id"))
    variants = lines.groupBy(PRODUCTS.columns).agg(
        count("*").alias("lines"),
        F.min("order_date").alias("first_order_date"),
        F.max("order_date").alias("last_order_date"),
        F.sum("sales").alias("revenue"),
    )
    products = variants.groupBy("product_id").agg(
        F.min(struct(-col("lines"), *nulls_last(*PRODUCTS.attributes))).alias(
            "listing"
        ),
        count("*").alias("variants"),
        F.min("first_order_date").alias("first_order_date"),
        F.max("last_order_date").alias("last_order_date"),
        total("revenue", money_type(20)).alias("revenue"),
    )
    buyer_counts = (
        lines.groupBy("product_id", "customer_id")
        .agg((F.min("order_id") < F.max("order_id")).alias("came_back"))
        .groupBy("product_id")
        .agg(
            count("customer_id").alias("buyers"),
            count_if(all_not_null("customer_id") & col("came_back")).alias(
                "repeat_buyers"
            ),
        )
    )
    return products.join(buyer_counts, "product_id").select(
        "product_id",
        *[f"listing.{name}" for name in PRODUCTS.attributes],
        "variants",
        "first_order_date",
        "last_order_date",
        "revenue",
        "buyers",
        "repeat_buyers",
    )
