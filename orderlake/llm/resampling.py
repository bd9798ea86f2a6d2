"""Select documents similar to a target corpus using importance resampling.

Implements Xie et al., "Data Selection for Language Models via Importance Resampling" (2023). The
target and raw corpora are each modelled as a distribution over hashed unigrams and bigrams. A
document's importance weight is the ratio of its probabilities under the two models. Adding Gumbel
noise to the log weights and taking the top k gives a weighted sample without replacement.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlake.llm.arrays import row_sums
from orderlake.llm.columns import deterministic_sample
from orderlake.llm.tasks import Columns, map_batches, with_text_metrics
from orderlake.llm.texts import iter_text_blocks, ngram_hashes, plain_words
from orderlake.operators.ranking import with_running_totals
from orderlake.sources.scratch import materialize

_NGRAM_SIZES = (1, 2)
_UNIFORM_BITS = 52


def fit_log_ratios(
    target: DataFrame, raw: DataFrame, num_buckets: int = 10_000
) -> np.ndarray:
    """Return the log ratio of ``target`` to ``raw`` probability for each hash bucket.

    Both models count all n-grams, including punctuation. The target model is smoothed towards
    the raw model, so all ratios are 1 when there is no target text.
    """
    target_counts, raw_counts = (
        _bucket_counts(texts, num_buckets) for texts in (target, raw)
    )
    raw_probs = (raw_counts + 1) / (raw_counts.sum() + num_buckets)
    target_probs = (target_counts + num_buckets * raw_probs) / (
        target_counts.sum() + num_buckets
    )
    return np.log(target_probs / raw_probs)


def with_log_weights(docs: DataFrame, log_ratios: np.ndarray) -> DataFrame:
    """Add ``log_weight``, the sum of the log ratios of the text's n-grams; 0 if it has none."""
    return with_text_metrics(
        docs, partial(_log_weights, log_ratios=log_ratios), "log_weight double"
    )


def gumbel_top_k(weighted_docs: DataFrame, share: float, seed: int = 0) -> DataFrame:
    """Return ``doc_id``, ``log_weight``, a 1-based ``rank`` and ``kept`` for each input row.

    ``share`` is the exact fraction of rows marked ``kept``, up to rounding. The noise is a hash of
    the id and seed, so task retries are deterministic. Duplicate rows get consecutive ranks, and
    null weights sort last. The ranking is distributed, so k may be as large as the corpus.
    """
    scores = weighted_docs.select("doc_id", "log_weight", F.lit(1).alias("rows"))
    scores = materialize(
        scores.withColumn("draw", F.col("log_weight") + _gumbel_noise(seed)), "draws"
    )
    ranked = with_running_totals(scores, [F.desc("draw"), "doc_id"], ["rows"])
    rank = F.col("rows_before") + 1
    is_selected = rank <= F.round(F.col("rows_overall") * share)
    return ranked.select(
        "doc_id", "log_weight", rank.alias("rank"), is_selected.alias("kept")
    )


def resample(
    raw: DataFrame, target: DataFrame, share: float, seed: int = 0
) -> DataFrame:
    """Fit both models, weight the ``raw`` documents and sample them with ``gumbel_top_k``."""
    weighted_docs = with_log_weights(
        raw.select("doc_id", "text"), fit_log_ratios(target, raw)
    )
    return gumbel_top_k(weighted_docs, share, seed)


def resample_by_labels(
    docs: DataFrame, labels: DataFrame, max_examples: int = 100_000
) -> DataFrame:
    """Resample towards documents with ``quality`` label 1, sampling at the positive label rate.

    The target model is fitted on at most ``max_examples`` positives, and the raw model on all
    ``docs``. Null labels are ignored. If there are no labels, all documents are kept.
    """
    positive_ids = deterministic_sample(
        labels.filter("quality = 1").select("doc_id"), max_examples
    )
    positive_rate = labels.agg(F.coalesce(F.avg("quality"), F.lit(1.0))).first()[0]
    return resample(
        docs, docs.join(F.broadcast(positive_ids), "doc_id", "semi"), positive_rate
    )


def _gumbel_noise(seed: int) -> Column:
    bits = F.shiftrightunsigned(F.xxhash64(F.lit(seed), "doc_id"), 64 - _UNIFORM_BITS)
    return -F.log(-F.log((bits + 0.5) / 2.0**_UNIFORM_BITS))


def _hashed_ngram_features(
    texts: pa.Array, num_buckets: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the n-gram bucket ids and per-text offsets for each n-gram size."""
    words = plain_words(texts, punctuation=True)
    hashes = words.hashes()
    for size in _NGRAM_SIZES:
        ngrams, offsets = ngram_hashes(hashes, words.offsets, size)
        yield (((ngrams >> 32) * num_buckets) >> 32).view(np.int64), offsets


def _bucket_counts(docs: DataFrame, num_buckets: int) -> np.ndarray:
    def count_ngrams(batch: pa.RecordBatch) -> Iterator[Columns]:
        counts = np.zeros(num_buckets, np.int64)
        for texts in iter_text_blocks(batch["text"]):
            for bucket_ids, _ in _hashed_ngram_features(texts, num_buckets):
                counts += np.bincount(bucket_ids, minlength=num_buckets)
        yield np.arange(num_buckets), counts

    partial_counts = map_batches(
        docs.select("text"), count_ngrams, "bucket int, n long"
    )
    totals = np.zeros(num_buckets, np.int64)
    for bucket, total in partial_counts.groupBy("bucket").sum("n").collect():
        totals[bucket] = total
    return totals


def _log_weights(texts: pa.Array, log_ratios: np.ndarray) -> Columns:
    features = _hashed_ngram_features(texts, len(log_ratios))
    return [
        sum(
            row_sums(log_ratios[bucket_ids], offsets)
            for bucket_ids, offsets in features
        )
    ]
