"""Filter low-quality text with interpretable rules: two fixed rules, then a learned decision list.

Statistics and verdicts are Spark SQL expressions, so no Python runs on the executors and no text is
shuffled. Only a bounded sample of labeled statistics is collected to the driver for training.
"""

from __future__ import annotations

import logging

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlake.llm.columns import divide_or_zero, deterministic_sample
from orderlake.llm.decision_lists import Rule, first_matching_rule, learn_rules

log = logging.getLogger(__name__)

MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30


def fit_quality_rules(
    statistics: DataFrame, labels: DataFrame, max_examples: int = 50_000
) -> list[Rule]:
    """Learn rules that reject the documents whose ``quality`` label is 0.

    ``statistics`` comes from ``with_statistics``. Training uses at most ``max_examples`` of the
    labeled rows that pass the fixed rules. Null ids and labels are ignored, and duplicate ids take
    the minimum label. Returns no rules unless both classes are present.
    """
    features = _quality_features()
    doc_labels = (
        labels.groupBy("doc_id").agg((F.min("quality") == 0).alias("bad")).dropna()
    )
    doc_features = statistics.filter(~_fails_fixed_rules()).select(
        "doc_id", *(column.alias(name) for name, column in features.items())
    )
    sample = (
        deterministic_sample(doc_features.join(doc_labels, "doc_id"), max_examples)
        .drop("doc_id")
        .collect()
    )
    *feature_values, is_bad = np.array(sample, float).reshape(-1, len(features) + 1).T
    rules = learn_rules(dict(zip(features, feature_values, strict=True)), is_bad == 1)
    log.info(
        "Learned from %d documents to reject: %s",
        len(sample),
        "; ".join(map(str, rules)),
    )
    return rules


def with_quality_verdicts(statistics: DataFrame, rules: list[Rule]) -> DataFrame:
    """Add ``base_failed``, ``kept`` and ``rejected_by`` (the first matching learned rule).

    ``base_failed`` flags texts with fewer than 20 words, including null and empty texts, or with
    more than 30% of their words in repeated windows. Other texts are kept if no rule matches.
    """
    rejected_by = F.when(
        ~_fails_fixed_rules(), first_matching_rule(rules, _quality_features())
    )
    return statistics.withColumns(
        {
            "base_failed": _fails_fixed_rules(),
            "kept": ~_fails_fixed_rules() & rejected_by.isNull(),
            "rejected_by": rejected_by,
        }
    )


def _fails_fixed_rules() -> Column:
    words = F.col("n_words")
    return (words < MIN_WORDS) | (
        100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * words
    )


def _quality_features() -> dict[str, Column]:
    words = F.col("n_words")
    lines = F.col("n_lines")
    chars = F.col("word_chars")
    return {
        "symbols_per_word": divide_or_zero(F.col("n_symbols"), words),
        "stutter_share": divide_or_zero(F.col("n_stutters"), words),
        "repeat_share": divide_or_zero(F.col("n_repeat_words"), words),
        "duplicate_line_share": divide_or_zero(F.col("n_dup_lines"), lines),
        "distinct_word_share": divide_or_zero(F.col("n_distinct_words"), words),
        "mean_word_length": divide_or_zero(chars, words),
        "words_per_line": divide_or_zero(words, lines),
        "words": words,
    }
