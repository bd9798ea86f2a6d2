"""Naive Bayes classifier that predicts product categories from product names."""

from __future__ import annotations

import math
import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlake.functions.text import UNKNOWN
from orderlake.operators.grouping import min_row_per_group
from orderlake.operators.joins import lookup_join
from orderlake.operators.scd2 import is_open
from orderlake.sources.scratch import materialize

# Sentinel token added to every name so that each has at least one in-vocabulary token.
_ANY_NAME = "*"
_SMOOTHING = 0.5


def _tokenize_product_name() -> Column:
    """Explode product_name into distinct words, skipping uninformative model numbers ('vz-3441')."""
    lowered = F.translate(
        "product_name", string.ascii_uppercase, string.ascii_lowercase
    )
    words = F.regexp_extract_all(
        lowered, F.lit(r"(?<![\p{L}\p{M}\d])[\p{L}\p{M}]++(?!-?\d)"), 0
    )
    return F.explode(F.array_append(F.array_distinct(words), _ANY_NAME)).alias("word")


def predict_categories(names: DataFrame, products: DataFrame) -> DataFrame:
    """Add predicted_category based on product_name, training on open SCD2 product versions.

    Word counts stay in a DataFrame, so the vocabulary is not limited by driver memory.
    """
    training = products.filter(is_open() & (F.col("product_category") != UNKNOWN))
    counts = training.select("product_category", _tokenize_product_name()).groupBy(
        "product_category", "word"
    )
    counts = materialize(counts.count(), "word-counts")
    name_count = F.sum(F.when(F.col("word") == _ANY_NAME, F.col("count")))
    category_stats = (
        counts.groupBy("product_category").agg(name_count, F.sum("count")).collect()
    )
    if not category_stats:
        return names.withColumn("predicted_category", F.lit(None).cast("string"))
    vocabulary = counts.groupBy("word").agg(
        F.map_from_entries(F.collect_list(F.struct("product_category", "count"))).alias(
            "counts"
        )
    )
    total_smoothing = _SMOOTHING * vocabulary.count()

    def neg_log_posterior(category: str, n_products: int, n_words: int) -> Column:
        prob = (F.zeroifnull(F.col("counts")[category]) + _SMOOTHING) / (
            n_words + total_smoothing
        )
        neg_log_prob = F.round(-math.log(n_products) - F.sum(F.log(prob)), 9)
        return F.struct(
            neg_log_prob.alias("surprise"), F.lit(category).alias("category")
        )

    names = materialize(names, "product-names")
    words = (
        names.select("product_name")
        .distinct()
        .select("product_name", _tokenize_product_name())
    )
    most_likely = F.array_min(
        F.array(*(neg_log_posterior(*row) for row in category_stats))
    )
    predictions = (
        lookup_join(words, vocabulary, "word", how="inner", salt_by="product_name")
        .groupBy("product_name")
        .agg(most_likely["category"].alias("predicted_category"))
    )
    joined = names.join(predictions, "product_name", "left")
    return joined.select(*names.columns, "predicted_category")


def propose_categories(lines: DataFrame, products: DataFrame) -> DataFrame:
    """Return each ordered product's is_new flag, most frequent stated category and prediction."""
    stated = F.nullif(F.col("product_category"), F.lit(UNKNOWN)).alias(
        "stated_category"
    )
    counts = (
        lines.filter(F.col("product_name") != UNKNOWN)
        .groupBy("product_name", stated)
        .count()
    )
    most_frequent = min_row_per_group(
        counts,
        ["product_name"],
        [F.isnull("stated_category"), -F.col("count"), "stated_category"],
    )
    known_names = (
        products.select("product_name").distinct().withColumn("is_known", F.lit(True))
    )
    names = most_frequent.join(known_names, "product_name", "left").select(
        "product_name", F.isnull("is_known").alias("is_new"), "stated_category"
    )
    return predict_categories(names, products)
