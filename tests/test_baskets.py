"""Test frequent itemset mining on large baskets against brute-force intersection of order sets."""

import random
from collections import defaultdict
from itertools import combinations

import pytest

from patronage.operators import baskets
from tests.support.compare import to_multiset
from tests.support.tables import create_source_df, make_order_line


def mine_itemsets_brute_force(orders, min_support):
    orders_by_product = defaultdict(set)
    for order_id, products in enumerate(orders):
        for product in products:
            orders_by_product[f"P{product}"].add(order_id)

    def extend_itemset(itemset, common_ids):
        if len(itemset) > 1:
            yield itemset, len(itemset), len(common_ids)
        for product, order_ids in orders_by_product.items():
            if (
                all(product > item for item in itemset)
                and len(common_ids & order_ids) >= min_support
            ):
                yield from extend_itemset([*itemset, product], common_ids & order_ids)

    return to_multiset(extend_itemset([], set(range(len(orders)))))


def mine_itemsets_with_spark(spark, orders):
    rows = [
        make_order_line("A", f"O{i}", 0, product=f"P{p}")
        for i, basket in enumerate(orders)
        for p in basket
    ]
    return to_multiset(
        baskets.mine_frequent_itemsets(create_source_df(spark, rows + rows[:9]))
    )


def test_handles_order_containing_every_product(spark):
    orders = [range(1500), *[[product] for product in range(1500)] * 4, *[range(7)] * 4]
    actual = mine_itemsets_with_spark(spark, orders)
    assert actual == mine_itemsets_brute_force(orders, 5)
    assert len(actual) == 2**7 - 8


@pytest.mark.parametrize("short_orders", [0, 300])
def test_large_baskets_count_toward_support(spark, short_orders):
    rng = random.Random(0)
    orders = [rng.sample(range(160), 50) for _ in range(14)]
    orders += [rng.sample(range(25), rng.randint(1, 4)) for _ in range(short_orders)]
    assert (
        mine_itemsets_with_spark(spark, orders)
        == mine_itemsets_brute_force(orders, 5)
        != {}
    )


def test_min_support_scales_with_basket_count(spark):
    pairs = [[1, 2]] * 6 + [[3, 4]] * 5
    assert len(mine_itemsets_with_spark(spark, pairs + [[0]] * 9_989)) == 2
    assert mine_itemsets_with_spark(spark, pairs + [[0]] * 9_990) == {
        (("P1", "P2"), 2, 6): 1
    }


def test_handles_large_overlapping_baskets(spark):
    rng = random.Random(1)
    orders = [[] for _ in range(40)]
    orders_by_product = [tuple(sorted(rng.sample(range(40), 5))) for _ in range(6000)]
    products_by_order_set = defaultdict(list)
    for product, order_ids in enumerate(orders_by_product):
        products_by_order_set[order_ids].append(f"P{product}")
        for order_id in order_ids:
            orders[order_id].append(product)
    expected = [
        (itemset, size, 5)
        for products in products_by_order_set.values()
        for size in range(2, len(products) + 1)
        for itemset in combinations(sorted(products), size)
    ]
    assert mine_itemsets_with_spark(spark, orders) == to_multiset(expected) != {}
