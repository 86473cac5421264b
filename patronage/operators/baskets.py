"""Frequent itemset mining for products that are ordered together.

Itemsets grow by one product per iteration using *projections*: rows that count the `baskets`
containing a frequent itemset (`prefix`) and the later products that may extend it (`rest`).
Identical projections are merged, and every step is an aggregation or a join that can spill to
disk. Spark's FP-growth would hold all baskets of a product in one task's memory, and overflows
the stack on a very long basket.
"""

import math
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_intersect,
    col,
    collect_list,
    explode,
    floor,
    lit,
    posexplode,
    size,
    sort_array,
)

from patronage.functions.nulls import all_not_null
from patronage.operators.reshape import union_all
from patronage.operators.sequence import with_row_position
from patronage.operators.skew import null_safe_join, get_shuffle_partitions
from patronage.sources.scratch import materialize

_DEFAULT_MIN_SUPPORT = Fraction(5, 10_000)
# Baskets up to this size are projected in full. Longer ones are only searched for candidate
# pairs that can still reach minimum support. The result is exact either way.
_MAX_SHORT_BASKET_SIZE = 32
_PAIR_BLOCK_SIZE = 256


def mine_frequent_itemsets(
    lines: DataFrame, min_baskets: int = 5, min_support: Fraction = _DEFAULT_MIN_SUPPORT
) -> DataFrame:
    """Return every frequent itemset of two or more products with its exact basket count.

    An itemset must appear in at least `min_baskets` orders and a `min_support` fraction of all
    orders. Infrequent products cannot be part of a frequent itemset, so they are pruned first.
    At most (mean basket size / `min_support`) products remain, which bounds the size of every
    array regardless of order size.
    """
    items = materialize(
        lines.filter(all_not_null("order_id", "product_id"))
        .select("order_id", "product_id")
        .distinct()
    )
    min_count = max(
        min_baskets,
        math.ceil(min_support * items.select("order_id").distinct().count()),
    )
    projections = _build_initial_projections(
        materialize(_build_baskets(items, min_count)), min_count
    )
    levels = []
    while True:
        frequent = materialize(
            _count_extensions(projections).filter(col("baskets") >= min_count)
        )
        levels.append(frequent)
        # Apriori property: a frequent itemset of size n needs n frequent subsets of size n - 1.
        if frequent.count() < len(levels) + 2:
            break
        projections = materialize(
            _extend_prefixes(_prune_infrequent_extensions(projections, frequent))
        )
    itemset = array_append("prefix", col("product_id"))
    return union_all(levels).select(
        itemset.alias("product_ids"),
        size(itemset).alias("set_size"),
        col("baskets").alias("basket_count"),
    )


def _build_baskets(items: DataFrame, min_count: int) -> DataFrame:
    """Collect each order's frequent products into a projection with an empty prefix."""
    frequent = items.groupBy("product_id").count().filter(col("count") >= min_count)
    return (
        items.join(materialize(frequent), "product_id", "left_semi")
        .groupBy("order_id")
        .agg(sort_array(collect_list("product_id")).alias("rest"))
        .filter(size("rest") > 1)
        .withColumns({"prefix": array().cast("array<string>"), "baskets": lit(1)})
    )


def _extend_prefixes(projections: DataFrame) -> DataFrame:
    """Extend the prefix with each product in `rest`, keeping the products that follow it."""
    suffix = F.slice("rest", col("at") + 2, size("rest"))
    return (
        projections.select("*", posexplode("rest").alias("at", "product_id"))
        .filter(col("at") + 1 < size("rest"))
        .withColumns(
            {"prefix": array_append("prefix", col("product_id")), "rest": suffix}
        )
        .groupBy("prefix", "rest")
        .agg(F.sum("baskets").alias("baskets"))
    )


def _count_extensions(projections: DataFrame) -> DataFrame:
    """Count the baskets for each prefix and each `product_id` that extends it."""
    extended = projections.withColumn("product_id", explode("rest"))
    return extended.groupBy("prefix", "product_id").agg(
        F.sum("baskets").alias("baskets")
    )


def _prune_infrequent_extensions(
    projections: DataFrame, frequent: DataFrame
) -> DataFrame:
    """Filter `rest` to the products that form a frequent itemset with the prefix."""
    extensions = frequent.groupBy("prefix").agg(
        collect_list("product_id").alias("allowed")
    )
    pruned_suffix = sort_array(array_intersect("rest", "allowed"))
    extendable = null_safe_join(
        projections.filter(size("rest") > 1), extensions, ["prefix"]
    )
    return extendable.withColumn("rest", pruned_suffix)


def _build_initial_projections(baskets: DataFrame, min_count: int) -> DataFrame:
    is_short = size("rest") <= _MAX_SHORT_BASKET_SIZE
    short_projections = materialize(_extend_prefixes(baskets.filter(is_short)))
    long_basket_items = baskets.filter(~is_short).select(
        "order_id", explode("rest").alias("product_id")
    )
    if long_basket_items.isEmpty():
        return short_projections
    long_projections = (
        long_basket_items.select("order_id", array("product_id").alias("prefix"))
        .join(
            materialize(
                _generate_candidate_pairs(
                    short_projections, long_basket_items, min_count
                )
            ),
            "prefix",
        )
        .join(long_basket_items, ["order_id", "product_id"], "left_semi")
        .groupBy("order_id", "prefix")
        .agg(collect_list("product_id").alias("rest"))
        .select("prefix", "rest", lit(1).alias("baskets"))
    )
    return short_projections.unionByName(materialize(long_projections))


def _generate_candidate_pairs(
    short_projections: DataFrame, long_basket_items: DataFrame, min_count: int
) -> DataFrame:
    """Return the candidate pairs to search for in long baskets.

    A pair from a short basket is a candidate if adding all long baskets that contain its first
    product would reach `min_count`. Any other pair must be frequent in the long baskets alone.
    """
    long_basket_counts = long_basket_items.groupBy(
        array("product_id").alias("prefix")
    ).count()
    short_pairs = null_safe_join(
        _count_extensions(short_projections), long_basket_counts, ["prefix"]
    )
    candidates = short_pairs.filter(col("baskets") + col("count") >= min_count).select(
        "prefix", "product_id"
    )
    return candidates.union(
        _find_frequent_pairs(long_basket_items, min_count)
    ).distinct()


def _find_frequent_pairs(items: DataFrame, min_count: int) -> DataFrame:
    """Find frequent pairs in long baskets, spreading integer-encoded blocks across all tasks."""
    frequent = materialize(
        items.groupBy("product_id").count().filter(col("count") >= min_count)
    )
    product_index = materialize(
        with_row_position(frequent, ["product_id"]).select("product_id", "position")
    )
    blocks = (
        null_safe_join(items, product_index, ["product_id"])
        .groupBy("order_id", floor(col("position") / _PAIR_BLOCK_SIZE).alias("block"))
        .agg(collect_list("position").alias("firsts"))
    )
    pairs = (
        blocks.join(blocks.toDF("order_id", "later_block", "seconds"), "order_id")
        .filter(col("block") <= col("later_block"))
        .repartition(get_shuffle_partitions(items), "order_id", "block", "later_block")
        .select(explode("firsts").alias("first"), "seconds")
        .select("first", explode("seconds").alias("position"))
        .filter(col("first") < col("position"))
    )
    frequent_pairs = (
        pairs.groupBy("first", "position").count().filter(col("count") >= min_count)
    )
    decoded = frequent_pairs.join(
        product_index.toDF("first_id", "first"), "first"
    ).join(product_index, "position")
    return decoded.select(array("first_id").alias("prefix"), "product_id")
