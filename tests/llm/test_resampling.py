import math
from collections import Counter

import pytest
from pyspark.sql import functions as F

from orderlake.llm.columns import deterministic_sample
from orderlake.llm.resampling import (
    fit_log_ratios,
    gumbel_top_k,
    resample,
    with_log_weights,
)
from tests.comparing import values
from tests.llm.corpus import (
    collect_by_doc_id,
    make_documents_df,
    generate_text,
    make_df,
)


def test_weights_are_unigram_and_bigram_probability_ratios(spark):
    target_texts = ["a b a", "A b"]
    raw_texts = ["a b a", "c, c", "b a c", "", None]
    num_buckets = 100_003

    def extract_ngrams(text: str | None) -> list:
        words = (text or "").lower().replace(",", " ,").split()
        return [*words, *zip(words, words[1:])]

    target_counts, raw_counts = (
        Counter(sum(map(extract_ngrams, texts), []))
        for texts in (target_texts, raw_texts)
    )

    def log_ratio(ngram) -> float:
        p_raw = (raw_counts[ngram] + 1) / (raw_counts.total() + num_buckets)
        return math.log(
            (target_counts[ngram] + num_buckets * p_raw)
            / (target_counts.total() + num_buckets)
            / p_raw
        )

    log_ratios = fit_log_ratios(
        make_documents_df(spark, target_texts),
        make_documents_df(spark, raw_texts),
        num_buckets,
    )
    actual = collect_by_doc_id(
        with_log_weights(make_documents_df(spark, raw_texts), log_ratios), "log_weight"
    )
    assert actual == pytest.approx(
        {n: sum(map(log_ratio, extract_ngrams(t))) for n, t in enumerate(raw_texts)}
    )


def test_samples_rows_in_proportion_to_weight(spark):
    is_high_weight = F.col("doc_id") % 2 == 0
    ids_df = spark.range(40_000).toDF("doc_id")
    ranked_df = gumbel_top_k(
        ids_df.withColumn("log_weight", is_high_weight.cast("int") * math.log(3)), 0.04
    )
    low_weight_count, high_weight_count = (
        n for _, n in values(ranked_df.filter("kept").groupBy(is_high_weight).count())
    )
    assert (
        low_weight_count + high_weight_count == 1600
        and 2.5 < high_weight_count / low_weight_count < 3.5
    )
    assert values(ranked_df, "rank") == list(range(1, 40_001))


def test_keeps_exactly_k_rows_with_ties_and_null_weights(spark):
    weighted_df = make_df(
        spark, [(1, 0.0)] * 3 + [(2, None)], "doc_id long, log_weight double"
    )
    actual = values(gumbel_top_k(weighted_df, 0.5), "rank", "doc_id", "kept")
    assert actual == [(1, 1, True), (2, 1, True), (3, 1, False), (4, 2, False)]


def test_resampling_prefers_unseen_prose_to_low_quality_text(spark):
    clean_texts = [generate_text(seed, 150) for seed in range(160)]
    noisy_texts = [
        generate_text(seed, 150).replace(" ", "### ") for seed in range(200, 220)
    ]
    resampled_df = resample(
        make_documents_df(spark, clean_texts[:80] + noisy_texts),
        make_documents_df(spark, clean_texts[80:]),
        share=0.8,
    )
    assert values(resampled_df.filter("kept"), "doc_id") == list(range(80))


def test_empty_target_gives_uniform_weights(spark):
    log_ratios = fit_log_ratios(
        make_documents_df(spark, []), make_documents_df(spark, [generate_text(0, 50)])
    )
    assert log_ratios == pytest.approx(0)


@pytest.mark.parametrize("size", [1, 300, 9000])
def test_deterministic_sample_returns_rows_with_lowest_hashes(spark, size):
    df = spark.range(5000)
    expected = values(df.orderBy(F.xxhash64("id")).limit(size))
    assert values(deterministic_sample(df.repartition(7), size)) == expected
