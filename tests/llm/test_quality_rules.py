import random
import re
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from orderlake.llm.decision_lists import first_matching_rule, learn_rules
from orderlake.llm.quality_rules import fit_quality_rules, with_quality_verdicts
from orderlake.llm.text_statistics import STATISTICS, with_statistics
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    make_documents_df,
    long_text,
    generate_text,
    make_df,
    split_words,
)

LABELS_SCHEMA = "doc_id long, quality int"


def statistics(text: str | None) -> tuple:
    words, text = split_words(text), text or ""
    lines = [line for line in text.split("\n") if split_words(line)]
    ngrams = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        start + n
        for start, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for n in range(8)
    }
    return (
        len(words),
        sum(map(len, words)),
        len(re.findall(r"[#*$%&|<>]", text)),
        len(lines) - len(set(lines)),
        len(repeated_positions),
        len(lines),
        len(set(words)),
        sum(a == b for a, b in zip(words, words[1:])),
    )


def test_statistics_match_brute_force(spark):
    rng = random.Random(0)
    fragments = ["a ", "a ", "a ", "é\n", "é\n", "#\t", " \n", "\r"]
    texts = ["".join(rng.choices(fragments, k=length)) for length in range(150)]
    texts += [
        *EDGE_CASE_TEXTS,
        "a " * 8,
        "a " * 9,
        f"{generate_text(1, 11)} {long_text()} {generate_text(1, 11)}",
    ]
    actual = collect_by_doc_id(
        with_statistics(make_documents_df(spark, texts)).select("doc_id", *STATISTICS)
    )
    assert [actual[n][1:] for n in range(len(texts))] == list(map(statistics, texts))


def test_rules_generalize_from_noisy_labels_and_spark_applies_them_in_order(spark):
    rng = np.random.default_rng(0)
    train_features, test_features = (
        {name: rng.random(3000) for name in "xyz"} for _ in range(2)
    )

    def compute_true_labels(features):
        return (features["x"] > 0.8) | ((features["y"] <= 0.3) & (features["z"] > 0.6))

    rules = learn_rules(
        train_features, compute_true_labels(train_features) ^ (rng.random(3000) < 0.03)
    )
    rule_matches = np.array([rule.holds(test_features) for rule in rules])
    assert (
        rule_matches.any(axis=0) == compute_true_labels(test_features)
    ).mean() > 0.97 and len(rules) <= 5

    rows = zip(range(3000), *(column.tolist() for column in test_features.values()))
    features_df = make_df(spark, rows, "doc_id long, x double, y double, z double")
    matched_df = features_df.withColumn(
        "rule", first_matching_rule(rules, {name: F.col(name) for name in "xyz"})
    )
    expected = [
        str(rules[matches.argmax()]) if matches.any() else None
        for matches in rule_matches.T
    ]
    assert collect_by_doc_id(matched_df, "rule") == dict(enumerate(expected))


def test_learns_no_rules_from_single_class_or_constant_features():
    constant_features = {"x": np.ones(30)}
    labels = np.arange(30) < 15
    assert (
        learn_rules(constant_features, labels)
        == learn_rules({"x": np.arange(30.0)}, labels | True)
        == []
    )


def test_learned_rules_reject_unlabelled_low_quality_text_and_keep_prose(spark):
    transforms = [lambda t: t, lambda t: t, lambda t: t.replace(" ", " | ")]
    transforms.append(lambda t: " ".join(f"{word} {word} {word}" for word in t.split()))
    texts = [transforms[n % 4](generate_text(n, 40 + n)) for n in range(160)]
    labels = [(n, int(n % 4 < 2)) for n in range(100)] + [
        (None, 0),
        (120, None),
        (2, 1),
    ]
    stats_df = with_statistics(make_documents_df(spark, texts))
    rules = fit_quality_rules(stats_df, make_df(spark, labels, LABELS_SCHEMA))
    verdicts_df = with_quality_verdicts(stats_df, rules)
    assert collect_by_doc_id(verdicts_df, "kept") == {n: n % 4 < 2 for n in range(160)}


def test_base_rules_enforce_exact_thresholds_without_labels(spark):
    passage = generate_text(1, 15)
    repetitive_texts = [
        f"{passage} {generate_text(2, num_words)} {passage}" for num_words in (69, 70)
    ]
    texts = [generate_text(0, 19), generate_text(0, 20), *repetitive_texts, None]
    stats_df = with_statistics(make_documents_df(spark, texts))
    rules = fit_quality_rules(stats_df, make_df(spark, [], LABELS_SCHEMA))
    verdicts_df = with_quality_verdicts(stats_df, rules)
    actual = [
        (row.base_failed, row.kept)
        for _, row in sorted(collect_by_doc_id(verdicts_df).items())
    ]
    assert actual == [
        (True, False),
        (False, True),
        (True, False),
        (False, True),
        (True, False),
    ]
