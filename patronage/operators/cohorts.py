"""Monthly cohort analysis based on each customer's first purchase.

Orders are pre-aggregated per customer and month, so no window grows with order volume.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, inline, lit, struct, when
from pyspark.sql.types import DecimalType

from patronage.functions.exact import AMOUNT_SHARE_TYPE, percent, rounded_ratio, total
from patronage.functions.months import month_index, month_start
from patronage.functions.nulls import all_not_null
from patronage.operators.activity import filter_valid_purchases
from patronage.operators.reshape import fill_missing_periods
from patronage.schema import money_type

_AMOUNT_TYPES = {
    "revenue": money_type(30),
    "discount_amount": DecimalType(35, 4),
    "profit": money_type(30),
}


def cohort_retention(orders: DataFrame) -> DataFrame:
    """Compute each cohort's monthly retention rate, omitting months with no orders."""
    return _with_cohort_size(_aggregate_cohort_months(orders)).select(
        *_cohort_label_columns(),
        "cohort_size",
        "active_customers",
        percent(col("active_customers"), col("cohort_size")).alias("retention_pct"),
    )


def cohort_ltv_curve(orders: DataFrame) -> DataFrame:
    """Compute each cohort's monthly revenue, cumulative revenue and cumulative LTV per customer."""
    cohort_months = _with_cohort_size(
        fill_missing_periods(_aggregate_cohort_months(orders), "month", per=["cohort"])
    )
    cumulative_revenue = F.sum("revenue").over(
        Window.partitionBy("cohort").orderBy("month")
    )
    cumulative_ltv = rounded_ratio(
        col("cumulative_revenue"), col("cohort_size"), money_type(30)
    )
    return cohort_months.select(
        *_cohort_label_columns(),
        "cohort_size",
        "revenue",
        cumulative_revenue.cast(money_type(30)).alias("cumulative_revenue"),
    ).withColumn("cumulative_ltv", cumulative_ltv)


def new_vs_repeat_revenue(orders: DataFrame) -> DataFrame:
    """Aggregate monthly orders, customers and amounts by order type: first, repeat or guest."""
    by_order_type = (
        _aggregate_monthly_by_order_type(orders)
        .groupBy(month_start(col("month")).alias("month_start"), "order_kind")
        .agg(
            F.sum("order_count").alias("order_count"),
            count("customer_id").alias("customers"),
            *[
                total(name, data_type).alias(name)
                for name, data_type in _AMOUNT_TYPES.items()
            ],
        )
    )
    monthly_revenue = F.sum("revenue").over(Window.partitionBy("month_start"))
    revenue_pct = percent(col("revenue"), col("of_month"), AMOUNT_SHARE_TYPE)
    return by_order_type.withColumn("of_month", monthly_revenue).select(
        *by_order_type.columns, revenue_pct.alias("revenue_pct")
    )


def _aggregate_cohort_months(orders: DataFrame) -> DataFrame:
    return (
        filter_valid_purchases(orders)
        .groupBy("customer_id", month_index("order_date").alias("month"))
        .agg(F.sum("order_revenue").alias("revenue"))
        .withColumn("cohort", _cohort_month_index())
        .groupBy("cohort", "month")
        .agg(
            count("*").alias("active_customers"),
            total("revenue", money_type(30)).alias("revenue"),
        )
    )


def _cohort_month_index() -> Column:
    return F.min("month").over(Window.partitionBy("customer_id"))


def _with_cohort_size(cohort_months: DataFrame) -> DataFrame:
    # Every customer is active in their cohort's first month, so the maximum is the cohort size.
    cohort_size = F.max("active_customers").over(Window.partitionBy("cohort"))
    return cohort_months.withColumn("cohort_size", cohort_size)


def _cohort_label_columns() -> list[Column]:
    return [
        month_start(col("cohort")).alias("cohort_month"),
        (col("month") - col("cohort")).alias("month_offset"),
    ]


def _aggregate_monthly_by_order_type(orders: DataFrame) -> DataFrame:
    """Aggregate to one row per customer, month and order type.

    The first order is subtracted from its month's totals, which avoids ranking the orders.
    """
    monthly = (
        orders.filter(all_not_null("order_date"))
        .withColumnRenamed("order_revenue", "revenue")
        .fillna(0, list(_AMOUNT_TYPES))
        .withColumn("order_count", lit(1))
    )
    measures = ["order_count", *_AMOUNT_TYPES]
    monthly = monthly.groupBy(
        "customer_id", month_index("order_date").alias("month")
    ).agg(
        F.min(struct("order_date", "order_id", *measures)).alias("earliest"),
        *[F.sum(name).alias(name) for name in measures],
    )
    is_cohort_month = all_not_null("customer_id") & (
        col("month") == _cohort_month_index()
    )
    earliest_order = col("earliest")
    first_order = {
        name: when(col("opens"), earliest_order[name]).otherwise(0) for name in measures
    }
    by_order_type = array(
        struct(
            lit("first").alias("order_kind"),
            *[first_order[name].alias(name) for name in measures],
        ),
        struct(
            when(all_not_null("customer_id"), "repeat")
            .otherwise("guest")
            .alias("order_kind"),
            *[(col(name) - first_order[name]).alias(name) for name in measures],
        ),
    )
    return (
        monthly.withColumn("opens", is_cohort_month)
        .select("customer_id", "month", inline(by_order_type))
        .filter(col("order_count") > 0)
    )
