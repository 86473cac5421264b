"""Approximate aggregates from fixed-size sketches, for dashboards that must avoid large shuffles."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    col,
    count,
    date_format,
    explode,
    inline,
    lit,
    percentile_approx,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union_agg,
    trunc,
    when,
    xxhash64,
)

from patronage.functions.nulls import all_not_null
from patronage.operators.skew import get_shuffle_partitions

LTV_PERCENTILES = (20, 40, 60, 80, 95, 99)
KEY_COLUMNS = ("customer_id", "product_id", "postal_code")

# Sketches with 2**14 entries are exact up to that many IDs, with about 0.8% error beyond that.
_HLL_LG_CONFIG_K = 14


def estimate_distinct_buyers(lines: DataFrame) -> DataFrame:
    """Count lines and estimate distinct buyers and orders per month, per year and overall.

    Only monthly sketches are built from the lines; longer periods merge those sketches. A merged
    theta sketch depends only on the set of IDs, so duplicate rows do not affect the estimates.
    """

    def build_sketch(column: str) -> Column:
        # Hash the ID first because the sketch ignores empty strings.
        return theta_sketch_agg(
            when(all_not_null(column), xxhash64(column)), _HLL_LG_CONFIG_K
        )

    def estimate_distinct(sketch_col: str) -> Column:
        return theta_sketch_estimate(theta_union_agg(sketch_col, _HLL_LG_CONFIG_K))

    monthly_sketches = (
        _limit_partitions(lines.filter(all_not_null("order_date")))
        .groupBy(trunc("order_date", "month").alias("month"))
        .agg(
            count("*").alias("lines"),
            build_sketch("customer_id").alias("buyers"),
            build_sketch("order_id").alias("orders"),
        )
    )
    periods = [
        date_format("month", "yyyy-MM"),
        date_format("month", "yyyy"),
        lit("all"),
    ]
    return (
        monthly_sketches.withColumn("period", explode(array(*periods)))
        .groupBy("period")
        .agg(
            F.sum("lines").alias("line_count"),
            estimate_distinct("buyers").alias("approx_buyers"),
            estimate_distinct("orders").alias("approx_orders"),
        )
    )


def estimate_ltv_percentiles(
    totals: DataFrame,
    percentiles: Sequence[int] = LTV_PERCENTILES,
    accuracy: int = 10_000,
) -> DataFrame:
    """Estimate lifetime value percentiles with a relative rank error of at most 1 / `accuracy`.

    The sketch uses doubles, which lose cent precision on very large amounts, so a second pass
    recovers the exact decimal value for each estimate. Pass a materialized table.
    """
    customers = totals.filter(all_not_null("customer_id", "total_revenue"))
    ltv = col("total_revenue")
    quantiles = [percentile / 100 for percentile in percentiles]
    (estimates,) = customers.agg(
        percentile_approx(ltv.cast("double"), quantiles, accuracy)
    ).first()
    cutoffs = [
        F.min(when(ltv.cast("double") >= estimate, ltv))
        for estimate in estimates or [0]
    ]
    return (
        customers.agg(
            count("*").alias("customers"),
            lit(list(percentiles)).alias("percentile"),
            array(cutoffs).alias("ltv_cutoff"),
        )
        .filter(col("customers") > 0)
        .select("customers", inline(arrays_zip("percentile", "ltv_cutoff")))
        .select("percentile", "customers", "ltv_cutoff")
    )


def find_heavy_hitters(
    lines: DataFrame, columns: Sequence[str] = KEY_COLUMNS, inverse_support: int = 200
) -> DataFrame:
    """Return each string column's values that occur in at least 1 / `inverse_support` of the lines.

    A frequent-items sketch yields at most 2 * `inverse_support` candidates per column, with no false
    negatives. A second scan counts only those, so the long tail of keys is never shuffled.
    """
    total_lines = lines.count()
    frequent_items = (
        _limit_partitions(lines)
        .stat.freqItems(list(columns), 1 / (2 * inverse_support))
        .first()
    )
    candidates = [
        when(col(column).isin(values), col(column)).alias(column)
        for column, values in zip(columns, frequent_items)
    ]
    return (
        lines.select(candidates)
        .unpivot([], list(columns), "column_name", "key_value")
        .filter(all_not_null("key_value"))
        .groupBy("column_name", "key_value")
        .agg(count("*").alias("approx_lines"))
        .filter(col("approx_lines") * inverse_support >= total_lines)
        .withColumn("total_lines", lit(total_lines).cast("long"))
    )


def _limit_partitions(lines: DataFrame) -> DataFrame:
    """Coalesce the input so the number of per-task sketches does not grow with the file count."""
    return lines.coalesce(get_shuffle_partitions(lines))
