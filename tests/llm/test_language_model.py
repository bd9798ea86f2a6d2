import math
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from orderlake.llm import context_mixing
from orderlake.llm.context_mixing import Coder, ContextMixer, initial_parameters
from orderlake.llm.language_model import fit_language_model, with_model_scores
from orderlake.llm.unigrams import unigram_scores
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    make_documents_df,
    long_text,
    generate_text,
    split_words,
)

NUM_HASH_SLOTS = 200_003


@pytest.fixture(scope="module")
def model(spark):
    return fit_language_model(
        make_documents_df(spark, [generate_text(n, n) for n in range(300)]),
        NUM_HASH_SLOTS,
    )


@pytest.mark.parametrize("common_words", [0, 20, 100_000])
def test_unigram_scores_match_brute_force_for_any_broadcast_size(spark, common_words):
    texts = [
        long_text(),
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        *(generate_text(n, 40).title() for n in range(20)),
        "new",
    ]
    tokenized_docs = [[*split_words(text, lower=True), None] for text in texts]
    counts = Counter(
        token
        for n, tokens in enumerate(tokenized_docs)
        if n % 4 != 3
        for token in tokens
    )
    denominator = counts.total() + len(counts) + 1
    actual = collect_by_doc_id(
        unigram_scores(
            make_documents_df(spark, texts), F.col("doc_id") % 4 != 3, common_words
        )
    )
    for n, tokens in enumerate(tokenized_docs):
        score = math.fsum(
            math.log10((counts[token] + 1) / denominator) for token in tokens
        )
        num_known = sum(token in counts for token in tokens)
        assert tuple(actual[n]) == (
            n,
            len(tokens),
            num_known,
            counts.total(),
            pytest.approx(score, 1e-11),
        )


def test_bit_counts_match_brute_force(spark):
    texts = ["Abé ab", "", None, "abé ab", "xabé"]
    expected = np.zeros((NUM_HASH_SLOTS, 2))
    for text in texts:
        data = b"\xff" * 4 + (text or "").encode().lower() + b"\xff"
        for pos in range(4, len(data)):
            for order in range(5):
                context = int.from_bytes(b"\1" + data[pos - order : pos])
                for bit in map(int, f"{data[pos]:08b}"):
                    expected[context % NUM_HASH_SLOTS, bit] += 1
                    context = 2 * context + bit
    assert np.array_equal(
        fit_language_model(make_documents_df(spark, texts), NUM_HASH_SLOTS).counts,
        expected,
    )


def test_text_probabilities_sum_to_at_most_one(spark):
    texts = ["", "a", "b", "aa", "ab", "ba", "bb"]
    model = fit_language_model(make_documents_df(spark, texts * 200), NUM_HASH_SLOTS)
    assert 0.9 < (2 ** -Coder(model).bits(pa.array(texts))).sum() <= 1


def test_unseen_prose_has_fewer_bits_per_byte_than_shuffled_text(spark, model):
    text = generate_text(1000, 300)
    shuffled = "".join(np.random.default_rng(0).permutation(list(text)))
    scores = collect_by_doc_id(
        with_model_scores(make_documents_df(spark, [text, shuffled]), model)
    )
    assert scores[0].bits_per_byte < 2.2 and scores[1].bits_per_byte > 5
    bits = scores[0].bits_per_byte * (len(text.encode()) + 1)
    assert scores[0].log10_probability == pytest.approx(-bits * math.log10(2))


def test_learned_weights_get_closer_to_source_entropy_than_uniform_weights(model):
    held_out_texts = pa.array([generate_text(n, 150) for n in range(1000, 1020)])
    untrained_model = ContextMixer(model.counts, initial_parameters())
    # Each word has one of 3 lengths and averages 2 syllables, drawn from a set of 15.
    entropy = 20 * 150 * math.log2(3 * 15**2)
    learned_bits, uniform_bits = (
        Coder(mixer).bits(held_out_texts).sum() for mixer in (model, untrained_model)
    )
    assert entropy < learned_bits < 1.05 * entropy < uniform_bits


def test_weights_adapt_within_a_text(model):
    out_of_domain_text = "the quick brown fox jumps over the lazy dog " * 30
    single_bits, doubled_bits = Coder(model).bits(
        pa.array([out_of_domain_text, out_of_domain_text * 2])
    )
    assert doubled_bits - single_bits < 0.9 * single_bits


def test_batch_scores_match_individual_scores(spark, model):
    texts = [
        *EDGE_CASE_TEXTS,
        long_text(),
        *(generate_text(n, 5 * n) for n in range(70)),
    ]
    batch_scores = collect_by_doc_id(
        with_model_scores(make_documents_df(spark, texts), model), "log10_probability"
    )
    individual_scores = [
        -Coder(model).bits(pa.array([text or ""]))[0] * math.log10(2) for text in texts
    ]
    assert [batch_scores[n] for n in range(len(texts))] == pytest.approx(
        individual_scores, 1e-5
    )
    assert all(-math.inf < score < 0 for score in individual_scores)


def test_ngram_cache_overflow_does_not_change_code_lengths(model, monkeypatch):
    texts = [
        generate_text(n, num_words)
        for n, num_words in enumerate([5, 5, 30, 5, 400, 30, 30])
    ]
    expected = Coder(model).bits(pa.array(texts))
    monkeypatch.setattr(context_mixing, "_GRAMS_REMEMBERED", 200)
    coder = Coder(model)
    assert [coder.bits(pa.array([text]))[0] for text in texts] == pytest.approx(
        expected, 1e-5
    )


def test_empty_training_set_gives_eight_bits_per_byte(spark):
    model = fit_language_model(make_documents_df(spark, []), NUM_HASH_SLOTS)
    assert Coder(model).bits(pa.array(["", "abc"])) == pytest.approx([8, 32])
