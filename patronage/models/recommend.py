"""Recommend products each customer has not bought, and evaluate them on the latest orders.

The model is a set of association rules: "customers who buy A also buy B around the same time".
Rules are mined from a sliding window over each customer's first purchases, so the cost scales
with the number of purchases rather than all product pairs. Candidates are ranked by the summed
confidence of matching rules, followed by the rest of the catalogue in order of popularity.
"""

from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    collect_list,
    concat,
    date_from_unix_date,
    desc,
    explode,
    floor,
    get,
    greatest,
    inline,
    least,
    lit,
    posexplode,
    row_number,
    sequence,
    struct,
    unix_date,
    when,
    xxhash64,
)

from patronage.functions.nulls import all_not_null
from patronage.operators.reshape import union_all
from patronage.operators.sequence import with_row_position
from patronage.operators.skew import hot_keys, null_safe_join, get_shuffle_partitions
from patronage.sources.scratch import materialize

# Pseudo-count that shrinks rule confidence for rarely bought products.
_PRIOR_OBSERVATIONS = 20
# Confidences are summed as fixed-point integers to keep the ranking deterministic.
_SCORE_SCALE = 1_000_000
# Each purchase explodes into many pairs and candidates post-shuffle, which Spark cannot estimate.
_PURCHASES_PER_TASK = 60_000
# Products per history chunk. Chunking distributes a long history across tasks.
_STRETCH = 256


class RuleSettings(NamedTuple):
    """Thresholds for association rule mining.

    Attributes:
        reach: the maximum distance between two co-occurring products in a customer's history.
        least_support: the minimum co-occurrence count.
        least_confidence: the minimum confidence. Confidences sum to at most 1, so no product
            is the antecedent of more than 1 / `least_confidence` rules.
    """

    reach: int = 5
    least_support: int = 2
    least_confidence: float = 0.008


class OfferQuality(NamedTuple):
    """Hit counts for the recommended offers and for a best-seller baseline."""

    hits: int
    hits_of_best_sellers: int


class Recommendations(NamedTuple):
    """Offers labelled with `bought_later`, and their quality over the holdout period."""

    offers: DataFrame
    quality: OfferQuality


def recommend_products(
    lines: DataFrame,
    offers: int = 10,
    held_out_days: int = 90,
    rules: RuleSettings = RuleSettings(),
) -> Recommendations:
    """Recommend products, training on lines more than `held_out_days` before the latest date."""
    lines = lines.filter(all_not_null("customer_id", "product_id", "order_date"))
    (last_day,) = lines.agg(F.max(unix_date("order_date"))).first()
    is_training = col("order_date") < date_from_unix_date(
        lit((last_day or 0) - held_out_days)
    )
    catalogue, owned = _build_catalogue_and_histories(lines.filter(is_training))
    holdout = materialize(
        lines.filter(~is_training)
        .join(catalogue, "product_id")
        .select("customer_id", "item", lit(True).alias("bought_later"))
        .distinct()
    )

    tasks = max(get_shuffle_partitions(owned), owned.count() // _PURCHASES_PER_TASK)
    select_offers = partial(
        _select_offers,
        later=holdout,
        products=catalogue.count(),
        offers=offers,
        tasks=tasks,
        large_customers=hot_keys(owned, "customer_id"),
    )
    recommendations = materialize(
        select_offers(owned.join(_mine_rules(owned, rules, tasks), "item", "left"))
        .join(catalogue, "item")
        .select("customer_id", "offer_rank", "product_id", "bought_later")
    )
    # Only customers with holdout purchases can score a hit, so limit the baseline to them.
    null_rule_cols = dict.fromkeys(
        ["next_items", "next_points"], lit(None).cast("array<int>")
    )
    baseline = select_offers(
        owned.join(holdout, "customer_id", "left_semi").withColumns(null_rule_cols)
    )
    hits = [df.filter("bought_later").count() for df in (recommendations, baseline)]
    return Recommendations(recommendations, OfferQuality(*hits))


def _build_catalogue_and_histories(
    training_lines: DataFrame,
) -> tuple[DataFrame, DataFrame]:
    """Index products as `item` by descending popularity and order each customer's items."""
    first_purchases = materialize(
        training_lines.groupBy("customer_id", "product_id").agg(
            F.min("order_date").alias("order_date")
        )
    )
    buyer_counts = materialize(first_purchases.groupBy("product_id").count())
    ranked = with_row_position(buyer_counts, by=[-col("count"), "product_id"])
    item = col("position").cast("int").alias("item")
    catalogue = materialize(ranked.select("product_id", item))
    # Break same-day ties by hash so that products with similar ids do not appear related.
    sort_keys = ["order_date", xxhash64("customer_id", "product_id"), "product_id"]
    histories = with_row_position(first_purchases, sort_keys, per="customer_id").join(
        catalogue, "product_id"
    )
    return catalogue, materialize(histories.select("customer_id", "position", "item"))


def _build_item_pairs(owned: DataFrame, max_lag: int, tasks: int) -> DataFrame:
    """Pair each `item` with every `earlier` item up to `max_lag` positions before it."""
    chunk_size = max(_STRETCH, max_lag)
    position = col("position")
    primary_chunk = floor(position / chunk_size)
    # Copy each chunk's last products into the next chunk to keep pairs that cross the boundary.
    chunks = explode(sequence(primary_chunk, floor((position + max_lag) / chunk_size)))
    chunk_window = Window.partitionBy("customer_id", "stretch").orderBy("position")
    previous_items = array(
        *[F.lag("item", lag).over(chunk_window) for lag in range(1, max_lag + 1)]
    )
    return (
        owned.withColumn("stretch", chunks)
        .repartition(tasks, "customer_id", "stretch")
        .withColumn("before", previous_items)
        .filter(col("stretch") == primary_chunk)
        .select("item", explode("before").alias("earlier"))
        .filter(all_not_null("earlier"))
    )


def _mine_rules(owned: DataFrame, settings: RuleSettings, tasks: int) -> DataFrame:
    """Return one row per antecedent, with consequents (`next_items`) and scores (`next_points`)."""
    pair_counts = materialize(
        _build_item_pairs(owned, settings.reach, tasks)
        .groupBy(
            least("item", "earlier").alias("a"), greatest("item", "earlier").alias("b")
        )
        .count()
    )
    both_directions = array(
        struct(col("a").alias("item"), col("b").alias("next_item")),
        struct(col("b").alias("item"), col("a").alias("next_item")),
    )
    directed_pairs = pair_counts.select(inline(both_directions), "count")
    item_totals = directed_pairs.groupBy("item").agg(
        F.sum("count").alias("observations")
    )
    confidence = col("count") / (col("observations") + _PRIOR_OBSERVATIONS)
    rule = struct(
        "next_item", floor(confidence * _SCORE_SCALE).cast("int").alias("points")
    )
    return materialize(
        null_safe_join(
            directed_pairs.filter(col("count") >= settings.least_support),
            item_totals,
            ["item"],
        )
        .filter(confidence >= settings.least_confidence)
        .groupBy("item")
        .agg(collect_list(rule).alias("rules"))
        .selectExpr(
            "item", "rules.next_item AS next_items", "rules.points AS next_points"
        )
    )


def _best_sellers(offers: int) -> Column:
    """Generate the n + `offers` most popular items for a customer who owns n products.

    This leaves enough candidates after excluding owned products. Each owned product contributes
    part of the list, so a large customer's list is built in parallel.
    """
    position = col("position").cast("int")
    return sequence(
        when(position == 1, 1).otherwise(position + offers), position + offers
    )


def _select_offers(
    owned: DataFrame,
    later: DataFrame,
    products: int,
    offers: int,
    tasks: int,
    large_customers: list[str],
) -> DataFrame:
    """Select each customer's top candidates from their purchased items and matching rules.

    Purchases are partitioned by customer before exploding, which avoids shuffling candidates.
    Only candidates of large customers are shuffled, to mitigate skew. `later` only labels hits.
    """
    purchases = owned.unionByName(later, allowMissingColumns=True)
    is_hot_key = col("customer_id").isin(large_customers)
    subsets = [purchases.filter(~is_hot_key).repartition(tasks, "customer_id")]
    if large_customers:
        subsets.append(
            purchases.filter(is_hot_key).repartition(tasks, "customer_id", "item")
        )
    return union_all(
        _select_top_candidates(_generate_candidates(df, products, offers), offers)
        for df in subsets
    )


def _generate_candidates(purchases: DataFrame, products: int, offers: int) -> DataFrame:
    """Explode each purchase into its own row, with null `points`, and a row per suggested item."""
    suggested = [
        coalesce(items, array()) for items in ("next_items", _best_sellers(offers))
    ]
    items = concat(array("item"), *suggested)
    is_suggested = col("place") > 0
    score = coalesce(get("next_points", col("place") - 1), lit(0))
    return (
        purchases.select("*", posexplode(items).alias("place", "candidate"))
        .filter(col("candidate") <= products)
        .select(
            "customer_id",
            col("candidate").alias("item"),
            when(is_suggested, score).alias("points"),
            (~is_suggested & all_not_null("position")).alias("is_owned"),
            all_not_null("bought_later").alias("bought_later"),
        )
    )


def _select_top_candidates(candidates: DataFrame, offers: int) -> DataFrame:
    """Return each customer's top-scoring candidates, excluding products they already own."""
    rank_window = Window.partitionBy("customer_id").orderBy(desc("points"), "item")
    return (
        candidates.groupBy("customer_id", "item")
        .agg(
            F.sum("points").alias("points"),
            bool_or("is_owned").alias("is_owned"),
            bool_or("bought_later").alias("bought_later"),
        )
        .filter(all_not_null("points") & ~col("is_owned"))
        .withColumn("offer_rank", row_number().over(rank_window))
        .filter(col("offer_rank") <= offers)
    )
