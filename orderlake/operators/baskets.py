"""Exact frequent itemset mining that scales to very large baskets.

``items`` must be a materialized DataFrame of distinct (basket, item) rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlake.operators.grouping import top_n_per_group, union_all
from orderlake.operators.joins import lookup_join
from orderlake.sources.scratch import materialize

# Baskets with more items than this are considered large and are processed in blocks of this size.
BLOCK_SIZE = 64

_COUNT_DIGITS = 13


def pair_occurrences(
    items: DataFrame, min_baskets: int, block_size: int = BLOCK_SIZE
) -> DataFrame:
    """Return (basket, item_a, item_b) co-occurrences, with item_a < item_b.

    The result is complete for pairs that share at least ``min_baskets`` baskets. Rarer pairs may
    be partly or fully pruned, which keeps very large baskets tractable. A pair with n shared
    baskets has one that is among neither item's n - 1 largest. Each item is therefore deferred in
    up to n - 1 large baskets, candidate pairs are generated from the remaining rows, and only
    those candidates are looked up in the baskets where one of their items was deferred.
    """
    sizes = (
        items.groupBy("basket")
        .agg(F.count("*").alias("size"))
        .filter(f"size > {block_size}")
    )
    if sizes.isEmpty():
        return _generate_pairs(items.withColumn("blocks", F.lit(1)))

    sizes = materialize(sizes, "large-baskets")
    small = lookup_join(items, sizes, "basket", how="anti", salt_by="item")
    large = lookup_join(items, sizes, "basket", how="inner", salt_by="item")
    large = materialize(large, "large-basket-items")
    deferred = top_n_per_group(
        large, ["item"], [F.desc("size"), "basket"], min_baskets - 1
    )
    deferred = deferred.select("basket", "item")
    remaining = large.join(deferred, ["basket", "item"], "anti").select(
        "basket", "item", F.ceil(F.col("size") / block_size).alias("blocks")
    )
    pairs = _generate_pairs(small.withColumn("blocks", F.lit(1)).unionByName(remaining))

    both_directions = F.stack(F.lit(2), "item_a", "item_b", "item_b", "item_a").alias(
        "item", "partner"
    )
    candidates = (
        pairs.select("item_a", "item_b").distinct().select("*", both_directions)
    )
    deferred_pairs = (
        lookup_join(
            candidates,
            deferred,
            "item",
            how="inner",
            salt_by="partner",
            keys_from=items,
        )
        .join(
            large.select("basket", F.col("item").alias("partner")),
            ["basket", "partner"],
            "semi",
        )
        .select(pairs.columns)
        .distinct()
    )
    return pairs.unionByName(deferred_pairs)


def _generate_pairs(items: DataFrame) -> DataFrame:
    """Generate each basket's item_a < item_b pairs with a self-join split into ``blocks``."""
    left = items.withColumn("block", F.pmod(F.xxhash64("item"), "blocks"))
    right = items.withColumn(
        "block", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    )
    return (
        left.select("basket", "block", F.col("item").alias("item_a"))
        .join(
            right.select("basket", "block", F.col("item").alias("item_b")),
            ["basket", "block"],
        )
        .filter("item_a < item_b")
        .drop("block")
    )


def frequent_sets(
    items: DataFrame, min_baskets: int, block_size: int = BLOCK_SIZE
) -> DataFrame:
    """Return itemsets of two or more items in at least ``min_baskets`` baskets, with their support.

    Itemsets grow by one item per pass (Agrawal and Srikant, AprioriTid, 1994): two frequent
    itemsets in a basket that differ only in their last item are joined into a larger one. Items
    are sorted by ascending support, so a popular item comes last instead of prefixing many itemsets.
    """
    supports = items.groupBy("item").count().filter(F.col("count") >= min_baskets)
    sort_key = F.concat(
        F.lpad(F.col("count").cast("string"), _COUNT_DIGITS, "0"), "item"
    )
    frequent_items = lookup_join(items, supports, "item", how="inner", salt_by="basket")
    frequent_items = materialize(
        frequent_items.select("basket", sort_key.alias("item")), "frequent-items"
    )
    occurrences = pair_occurrences(frequent_items, min_baskets, block_size).select(
        "basket", F.array("item_a", "item_b").alias("items")
    )

    itemsets_by_size = []
    while True:
        counts = occurrences.groupBy("items").agg(F.count("*").alias("baskets"))
        frequent_itemsets = materialize(
            counts.filter(F.col("baskets") >= min_baskets), "frequent-sets"
        )
        itemsets_by_size.append(frequent_itemsets)
        if frequent_itemsets.isEmpty():
            break
        occurrences = _extend_itemsets(
            occurrences, frequent_itemsets, min_baskets, block_size
        )

    original_items = F.transform(
        "items", lambda item: F.substr(item, F.lit(_COUNT_DIGITS + 1))
    )
    return union_all(itemsets_by_size).withColumn("items", F.sort_array(original_items))


def _extend_itemsets(
    occurrences: DataFrame,
    frequent_itemsets: DataFrame,
    min_baskets: int,
    block_size: int,
) -> DataFrame:
    """Return the occurrences of candidate itemsets that are one item larger.

    This reduces to another frequent-pair search, with the same blocking and pruning: each
    (basket, prefix) group acts as a basket, and each itemset in that group as an item.
    """
    itemset_key = F.to_json("items").alias("item")
    keyed = occurrences.select("*", itemset_key)
    pruned = lookup_join(
        keyed,
        frequent_itemsets.select(itemset_key),
        "item",
        how="semi",
        salt_by="basket",
    )
    prefix = F.slice("items", 1, F.size("items") - 1)
    prefix_groups = pruned.select(
        F.to_json(F.struct("basket", prefix)).alias("basket"), "item"
    )
    pairs = pair_occurrences(
        materialize(prefix_groups, "occurrences"), min_baskets, block_size
    )
    itemset_a, itemset_b = (
        F.from_json(col_name, "array<string>") for col_name in ("item_a", "item_b")
    )
    return pairs.select(
        F.get_json_object("basket", "$.basket").alias("basket"),
        F.sort_array(F.array_union(itemset_a, itemset_b)).alias("items"),
    )
