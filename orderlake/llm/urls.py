"""Allow or block URLs using explicit rules, falling back to gradient-boosted trees.

Parsing, rules, features and trees are Spark SQL expressions, so no Python runs on the executors.
Suffix statistics cover all labelled URLs; only the trees are fitted on a bounded sample.
"""

from __future__ import annotations

import string
from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlake.llm.boosting import BoostedTrees, fit_boosted_trees
from orderlake.llm.columns import (
    unique_column_name,
    divide_or_zero,
    deterministic_sample,
)
from orderlake.operators.joins import lookup_join
from orderlake.sources.scratch import materialize

ALLOW, BLOCK = "allow", "block"

_URL_PARTS_PATTERN = r"://([^/?#]*)([^?#]*)\??([^#]*)"
# Host suffix levels to compute statistics for, mapped to their number of DNS labels.
_SUFFIX_LEVELS = {"top_level": 1, "domain": 2}
# The block rate of a rarer suffix would leak the training labels to the trees (target leakage).
_MIN_SUFFIX_URLS = 20


class UrlRule(NamedTuple):
    """A verdict for a host and all its subdomains, where the path starts with ``path``."""

    verdict: str
    host: str
    path: str = "/"


@dataclass(frozen=True)
class UrlModel:
    """Fitted trees and a lookup table of URL count (``urls``) and ``block_rate`` per ``suffix``."""

    trees: BoostedTrees
    suffixes: DataFrame


def with_rule_verdicts(pages: DataFrame, rules: Sequence[UrlRule]) -> DataFrame:
    """Add the ``host`` and ``path`` of ``url``, the matching ``rule`` and its ``verdict``.

    The host follows the first ``://`` and is ASCII-lowercased. Host and path are empty for a null
    URL or one without ``://``. The longest matching rule applies, with ties broken by rule order.
    If no rule matches, rule and verdict are null.
    """
    host, path = F.col("host"), F.col("path")
    name = verdict = F.when(F.lit(False), F.lit(None).cast("string"))
    for rule in sorted(rules, key=lambda rule: -len(rule.host + rule.path)):
        matches = (
            (host == rule.host) | host.endswith(f".{rule.host}")
        ) & path.startswith(rule.path)
        name = name.when(matches, rule.host + rule.path)
        verdict = verdict.when(matches, rule.verdict)
    parsed = pages.withColumns({"host": _host(), "path": _extract_url_part(2)})
    return parsed.withColumns({"rule": name, "verdict": verdict})


def fit_url_model(labelled_urls: DataFrame, max_examples: int = 50_000) -> UrlModel:
    """Train a model on rows of ``url`` and ``verdict``, ignoring null verdicts.

    Rows are deduplicated, and the trees are fitted on at most ``max_examples`` of them.
    """
    examples = labelled_urls.select("url", (F.col("verdict") == BLOCK).alias("blocked"))
    examples = materialize(
        examples.dropna(subset="blocked").distinct(), "labelled-urls"
    )
    suffix_stats = (
        examples.select(
            F.explode(F.array(*map(_suffix, _SUFFIX_LEVELS))).alias("suffix"), "blocked"
        )
        .groupBy("suffix")
        .agg(
            F.count("*").alias("urls"),
            F.avg(F.col("blocked").cast("int")).alias("block_rate"),
        )
        .filter(F.col("urls") >= _MIN_SUFFIX_URLS)
    )
    suffix_stats = materialize(suffix_stats, "suffixes")
    sample = _with_features(
        deterministic_sample(examples, max_examples), suffix_stats, "features"
    )
    sample = sample.select("features.*", "blocked")
    *values, blocked = (
        np.array(sorted(sample.collect()), float).reshape(-1, len(sample.columns)).T
    )
    features = dict(zip(sample.columns[:-1], values, strict=True))
    return UrlModel(fit_boosted_trees(features, blocked == 1), suffix_stats)


def with_url_verdicts(
    pages: DataFrame, rules: Sequence[UrlRule], model: UrlModel
) -> DataFrame:
    """Add the columns of ``with_rule_verdicts``, and the model's ``block_score`` from 0 to 1.

    If no rule matches, a URL is blocked when its score is above 0.5. Null and malformed URLs are
    scored like any other, and a model trained on no examples allows everything.
    """
    features_col = unique_column_name(pages, "features")
    features_df = _with_features(pages, model.suffixes, features_col)
    features = {
        name: F.col(features_col)[name]
        for name in features_df.schema[features_col].dataType.names
    }
    scored = with_rule_verdicts(features_df, rules)
    scored = scored.withColumn("block_score", model.trees.probability(features)).drop(
        features_col
    )
    model_verdict = F.when(F.col("block_score") > 0.5, BLOCK).otherwise(ALLOW)
    return scored.withColumn("verdict", F.coalesce("verdict", model_verdict))


def lexical_features() -> dict[str, Column]:
    """Return features derived from the ``url`` string alone. All are 0 for a null URL."""
    url = _url()
    host = _host()
    path = _extract_url_part(2)
    query = _extract_url_part(3)

    def count_matches(text: Column, pattern: str) -> Column:
        return F.regexp_count(text, F.lit(pattern))

    return {
        "length": F.length(url),
        "host_length": F.length(host),
        "host_labels": count_matches(host, r"[^.]+"),
        "host_hyphens": count_matches(host, "-"),
        "depth": count_matches(path, "[^/]+"),
        "digit_ratio": divide_or_zero(count_matches(url, "[0-9]"), F.length(url)),
        "host_digit_ratio": divide_or_zero(
            count_matches(host, "[0-9]"), F.length(host)
        ),
        "entropy": _entropy(url),
        "parameters": count_matches(query, "[^&]+"),
        "query_length": F.length(query),
    }


def _with_features(
    pages: DataFrame, suffix_stats: DataFrame, features_col: str
) -> DataFrame:
    """Add a struct of all features. Unmatched suffixes default to 0 URLs and a 0.5 block rate."""
    features = lexical_features()
    joined = pages
    temp_cols = []
    for level in _SUFFIX_LEVELS:
        join_key = unique_column_name(pages, f"{level}_key")
        stats_col = unique_column_name(pages, f"{level}_statistics")
        lookup = suffix_stats.select("suffix", F.struct("urls", "block_rate")).toDF(
            join_key, stats_col
        )
        keys_df = pages.select(_suffix(level).alias(join_key))
        joined = joined.withColumn(join_key, _suffix(level))
        joined = lookup_join(joined, lookup, join_key, salt_by="url", keys_from=keys_df)
        features[f"{level}_urls"] = F.coalesce(F.col(stats_col)["urls"], F.lit(0))
        features[f"{level}_block_rate"] = F.coalesce(
            F.col(stats_col)["block_rate"], F.lit(0.5)
        )
        temp_cols += [join_key, stats_col]
    feature_struct = F.struct(
        *(value.cast("double").alias(name) for name, value in features.items())
    )
    # A generator, unlike a projection, is never inlined into each tree that uses its result.
    return joined.withColumn(features_col, F.explode(F.array(feature_struct))).drop(
        *temp_cols
    )


def _url() -> Column:
    return F.coalesce("url", F.lit(""))


def _extract_url_part(group: int) -> Column:
    return F.regexp_extract(_url(), _URL_PARTS_PATTERN, group)


def _host() -> Column:
    return F.translate(
        _extract_url_part(1), string.ascii_uppercase, string.ascii_lowercase
    )


def _suffix(level: str) -> Column:
    return F.concat(
        F.lit(f"{level}:"), F.substring_index(_host(), ".", -_SUFFIX_LEVELS[level])
    )


def _entropy(text: Column) -> Column:
    """Return the Shannon entropy of the characters, in bits."""

    def char_probability(character: Column) -> Column:
        return divide_or_zero(
            F.length(text) - F.length(F.replace(text, character)), F.length(text)
        )

    probabilities = F.transform(
        F.array_remove(F.array_distinct(F.split(text, "")), ""), char_probability
    )
    return F.aggregate(probabilities, F.lit(0.0), lambda acc, p: acc - p * F.log2(p))
