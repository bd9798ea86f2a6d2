"""Test frequent itemset mining against brute-force enumeration of each basket's subsets."""

import random
from collections import Counter
from itertools import combinations

import pytest

from orderlake.operators import baskets as basket_operators
from orderlake.operators.baskets import frequent_sets, pair_occurrences
from tests.rows import make_df

_rng = random.Random(0)
ITEMS = [f"item {i}" for i in range(12)]
BASKETS = [
    sorted(_rng.sample(ITEMS, size)) for size in [1, 2, 3] * 6 + [5, 6, 7, 9, 12]
]


def make_basket_items_df(spark, baskets):
    rows = [
        (str(basket_id), item)
        for basket_id, basket in enumerate(baskets)
        for item in basket
    ]
    return make_df(spark, "basket string, item string", rows)


def expected_frequent_itemsets(min_baskets: int, sizes) -> dict:
    counts = Counter(
        itemset
        for basket in BASKETS
        for n in sizes
        for itemset in combinations(basket, n)
    )
    return {itemset: count for itemset, count in counts.items() if count >= min_baskets}


@pytest.mark.parametrize(
    ("min_baskets", "block_size"), [(3, 64), (3, 4), (1, 4), (4, 2)]
)
def test_frequent_pairs_are_counted_exactly(spark, min_baskets, block_size):
    pairs_df = pair_occurrences(
        make_basket_items_df(spark, BASKETS), min_baskets, block_size
    )
    counts = Counter((row.item_a, row.item_b) for row in pairs_df.collect())
    frequent_pairs = {
        pair: count for pair, count in counts.items() if count >= min_baskets
    }
    assert frequent_pairs == expected_frequent_itemsets(min_baskets, [2])


def test_prunes_infrequent_pairs_from_large_basket(spark):
    baskets = [[f"item {i}" for i in range(20_000)], ITEMS[:2], ITEMS[:2]]
    assert (
        pair_occurrences(make_basket_items_df(spark, baskets), min_baskets=3).count()
        == 3
    )


@pytest.mark.parametrize("block_size", [64, 4])
def test_finds_frequent_itemsets_of_all_sizes(spark, block_size):
    actual = frequent_sets(
        make_basket_items_df(spark, BASKETS), 3, block_size
    ).collect()
    expected = expected_frequent_itemsets(3, range(2, len(ITEMS) + 1))
    assert max(map(len, expected)) > 3
    assert sorted((tuple(row["items"]), row.baskets) for row in actual) == sorted(
        expected.items()
    )


def test_large_basket_does_not_cause_candidate_explosion(spark, monkeypatch):
    candidate_counts = []

    def spy_pair_occurrences(*args):
        pairs_df = pair_occurrences(*args)
        candidate_counts.append(pairs_df.count())
        return pairs_df

    monkeypatch.setattr(basket_operators, "pair_occurrences", spy_pair_occurrences)
    other_items = [f"item {i}" for i in range(200)]
    # Single-item baskets make "stem" the rarest item, so it is the prefix of all 200 frequent pairs.
    baskets = [
        ["stem", *other_items],
        *[["stem", item] for item in other_items] * 2,
        *zip(other_items * 400),
    ]
    assert (
        frequent_sets(make_basket_items_df(spark, baskets), min_baskets=3).count()
        == 200
    )
    assert candidate_counts == [600, 0]
