"""Product recommendations based on co-purchases with each customer's signature product.

A customer's signature is their most distinctive product: one they order often and few others buy.
Each purchased product is paired with the customer's signature, so every purchase contributes
while the cost stays linear in the number of purchases, even for accounts that buy many distinct
products. A product's score is its co-purchase count with the signature plus a popularity term.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlake.models.holdout import HOLDOUT_DAYS, cutoff_day
from orderlake.operators.grouping import top_n_per_group
from orderlake.operators.joins import lookup_join
from orderlake.operators.ranking import with_running_totals
from orderlake.session import get_shuffle_partitions
from orderlake.sources.scratch import materialize

# Popularity weight: a product bought by every customer gains the equivalent of this many
# co-purchases.
POPULARITY_LINKS = 20

# Each customer's candidate slots are distributed across tasks in blocks of this size.
_SLOT_BLOCK = 4096


def recommend_products(
    facts: DataFrame, offers: int = 10, holdout_days: int = HOLDOUT_DAYS
) -> DataFrame:
    """Return up to ``offers`` top-scoring products that each customer has not yet purchased."""
    training = facts.filter(F.col("date_key") <= cutoff_day(facts, holdout_days))
    purchases = training.groupBy("customer_key", "product_key").agg(
        F.count("*").alias("times")
    )
    purchases = materialize(purchases.dropna(), "bought")
    buyer_counts = materialize(
        purchases.groupBy("product_key").agg(F.count("*").alias("buyers")), "buyers"
    )
    customers = materialize(_build_signatures(purchases, buyer_counts), "signatures")
    rankings = materialize(
        _rank_products(purchases, buyer_counts, customers), "rankings"
    )

    candidates = lookup_join(
        _candidate_slots(customers, rankings, offers),
        rankings.select("slot", "product_key", "score"),
        "slot",
        salt_by="customer_key",
    )
    unpurchased = (
        candidates.unionByName(purchases, allowMissingColumns=True)
        .groupBy("customer_key", "product_key")
        .agg(F.max("score").alias("score"), F.max("times").alias("times"))
        .filter(F.isnull("times"))
    )
    top_products = top_n_per_group(
        unpurchased, ["customer_key"], [F.desc("score"), "product_key"], offers
    )
    return top_products.select("customer_key", "position", "product_key")


def _build_signatures(purchases: DataFrame, buyer_counts: DataFrame) -> DataFrame:
    """Return each customer's signature product and distinct product count (``breadth``)."""
    sort_key = F.struct(F.expr("-times / sqrt(buyers)"), "product_key")
    return (
        lookup_join(purchases, buyer_counts, "product_key", salt_by="customer_key")
        .groupBy("customer_key")
        .agg(
            F.min(sort_key)["product_key"].alias("signature"),
            F.count("*").alias("breadth"),
        )
    )


def _rank_products(
    purchases: DataFrame, buyer_counts: DataFrame, customers: DataFrame
) -> DataFrame:
    """Rank products by descending score per signature and assign a global row index (``slot``).

    The popularity ranking of all products comes first, under a null signature, followed by the
    ranking of co-purchased products for each signature.
    """
    symmetric_pairs = F.stack(
        F.lit(2), "signature", "product_key", "product_key", "signature"
    )
    pair_counts = (
        lookup_join(purchases, customers, "customer_key", salt_by="product_key")
        .filter("product_key != signature")
        .select(symmetric_pairs.alias("signature", "product_key"))
        .groupBy("signature", "product_key")
        .agg(F.count("*").alias("links"))
    )
    pair_stats = lookup_join(
        pair_counts,
        buyer_counts,
        "product_key",
        salt_by="signature",
        keys_from=purchases,
    )
    weight_per_buyer = POPULARITY_LINKS / max(customers.count(), 1)
    scored = pair_stats.unionByName(buyer_counts, allowMissingColumns=True).select(
        "signature",
        "product_key",
        (F.ifnull("links", F.lit(0)) + F.col("buyers") * weight_per_buyer).alias(
            "score"
        ),
        F.lit(1).alias("slots"),
    )
    ranked = with_running_totals(
        scored, ["signature", F.desc("score"), "product_key"], ["slots"]
    )
    return ranked.select(
        "signature", "product_key", "score", F.col("slots_before").alias("slot")
    )


def _candidate_slots(
    customers: DataFrame, rankings: DataFrame, offers: int
) -> DataFrame:
    """Return the ranking slots guaranteed to contain each customer's top unpurchased products.

    The first ``breadth + offers`` slots of a ranking contain at least ``offers`` unpurchased
    products, which outrank all later ones. This applies to both the signature ranking and the
    popularity ranking.
    """
    slot_ranges = rankings.groupBy(
        F.ifnull("signature", F.lit("")).alias("ranking")
    ).agg(F.min("slot").alias("first"), F.max("slot").alias("last"))
    customer_rankings = customers.withColumn(
        "ranking", F.explode(F.array("signature", F.lit("")))
    )
    block_end = F.least("last", F.col("block") + (_SLOT_BLOCK - 1))
    return (
        lookup_join(
            customer_rankings,
            slot_ranges,
            "ranking",
            how="inner",
            salt_by="customer_key",
        )
        .withColumn(
            "last", F.least("last", F.col("first") + F.col("breadth") + (offers - 1))
        )
        .withColumn("block", F.explode(F.sequence("first", "last", F.lit(_SLOT_BLOCK))))
        .repartition(
            get_shuffle_partitions(customers.sparkSession), "customer_key", "block"
        )
        .select("customer_key", F.explode(F.sequence("block", block_end)).alias("slot"))
    )
