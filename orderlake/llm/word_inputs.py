"""Word and character n-gram embeddings used as inputs to text classifiers."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa

from orderlake.llm.arrays import (
    counts_to_offsets,
    counts_to_row_indices,
    concat_ranges,
    row_sums,
)
from orderlake.llm.texts import (
    as_bytes,
    iter_text_blocks,
    plain_words,
    read_uint64_le,
    spaced_words,
)

# In UTF-8 bytes, counting a space on either side of the word.
_CHAR_NGRAM_SIZES = (4, 5, 6, 8)
_NUM_COMMON_WORDS = 500
_MAX_SELECTED_FEATURES = 50_000
# G-test threshold for feature selection; reached by chance about once in 30,000.
_MIN_G_STATISTIC = 16.0


class RaggedArray(NamedTuple):
    """Variable-length numeric rows, stored as flat values and row offsets."""

    values: np.ndarray
    offsets: np.ndarray

    def take(self, rows: np.ndarray) -> RaggedArray:
        counts = self.offsets[rows + 1] - self.offsets[rows]
        return RaggedArray(
            self.values[concat_ranges(self.offsets[rows], counts)],
            counts_to_offsets(counts),
        )


def dictionary_encode_words(texts: pa.Array) -> tuple[RaggedArray, pa.Array]:
    """Return each text's words as vocabulary indices, along with the vocabulary."""
    blocks = [
        (words.strings(), words.counts)
        for words in map(plain_words, iter_text_blocks(texts))
    ]
    strings, counts = zip(*blocks, strict=True)
    encoded = pa.concat_arrays(strings).dictionary_encode()
    return (
        RaggedArray(
            encoded.indices.to_numpy(), counts_to_offsets(np.concatenate(counts))
        ),
        encoded.dictionary,
    )


class Embeddings:
    """An embedding table for selected words and character n-grams.

    A word's input concatenates its own vector with the sum of its n-gram vectors, so unseen
    spellings of a known stem are still represented. Only the most frequent words and the words and
    n-grams that are discriminative in training are kept, so the network can't memorize the rest.
    """

    def __init__(self, texts: pa.Array, labels: np.ndarray, size: int):
        self.keys, vectors = [], []
        for half, (feature_fn, num_common) in enumerate(
            ((_whole_word_features, _NUM_COMMON_WORDS), (_runs, 0))
        ):
            keys, pos_counts, neg_counts = _document_frequencies(
                texts, labels, feature_fn
            )
            g_statistic, log_odds_ratio = _association_scores(pos_counts, neg_counts)
            significant = np.argsort(-g_statistic, kind="stable")[
                :_MAX_SELECTED_FEATURES
            ]
            significant = significant[g_statistic[significant] >= _MIN_G_STATISTIC]
            frequent = np.argsort(-(pos_counts + neg_counts), kind="stable")[
                :num_common
            ]
            selected = np.union1d(significant, frequent)
            self.keys.append(pd.Index(keys[selected]))
            # Initialize from naive Bayes weights so training needn't find the few predictive words.
            vectors.append(np.zeros((len(selected), 2 * size), np.float32))
            vectors[-1][:, half * size] = np.where(
                np.isin(selected, significant), log_odds_ratio[selected] / 8, 0
            )
        self.vectors = np.concatenate(vectors)
        is_ngram = np.arange(len(self.vectors)) >= len(vectors[0])
        self._own_half = is_ngram[:, None] == (np.arange(2 * size) >= size)

    def features(self, words: pa.Array) -> RaggedArray:
        """Return the embedding table indices of each word's known features."""
        word_indices = []
        feature_indices = []
        table_offset = 0
        for keys, feature_fn in zip(
            self.keys, (_whole_word_features, _runs), strict=True
        ):
            for word_index, key in feature_fn(words):
                feature_index = keys.get_indexer(key)
                word_indices.append(word_index[feature_index >= 0])
                feature_indices.append(feature_index[feature_index >= 0] + table_offset)
            table_offset += len(keys)
        word_indices = np.concatenate(word_indices)
        feature_indices = np.concatenate(feature_indices)
        offsets = counts_to_offsets(np.bincount(word_indices, minlength=len(words)))
        return RaggedArray(
            feature_indices[np.argsort(word_indices, kind="stable")], offsets
        )

    def inputs(self, features: RaggedArray) -> np.ndarray:
        """Return one input vector for each row of features."""
        return np.tanh(row_sums(self.vectors[features.values], features.offsets))

    def descend(
        self,
        features: RaggedArray,
        inputs: np.ndarray,
        d_inputs: np.ndarray,
        learning_rate: float,
    ) -> None:
        """Apply one gradient descent step, given the ``inputs`` computed from these features."""
        d_sums = (d_inputs * (1 - inputs**2))[
            counts_to_row_indices(np.diff(features.offsets))
        ]
        updates = learning_rate * d_sums * self._own_half[features.values]
        np.subtract.at(self.vectors, features.values, updates)


def _whole_word_features(words: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    yield np.arange(len(words)), spaced_words(words).hashes()


def _runs(words: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the word indices and packed bytes of all character n-grams, one size at a time."""
    data, offsets = as_bytes(words, b" ")
    data = np.append(np.uint8(ord(" ")), data)
    for size in _CHAR_NGRAM_SIZES:
        counts = np.maximum(np.diff(offsets) + 2 - size, 0)
        yield counts_to_row_indices(counts), read_uint64_le(
            data, concat_ranges(offsets[:-1], counts), size
        )


def _document_frequencies(
    texts: pa.Array, labels: np.ndarray, feature_fn
) -> tuple[np.ndarray, ...]:
    """Return the features found in positive texts and their document frequency in each class."""

    def count_documents(block: pa.Array) -> pd.Series:
        words, vocabulary = dictionary_encode_words(block)
        doc_counts = []
        for word_index, key in feature_fn(vocabulary):
            codes, keys = pd.factorize(key)
            word_features = RaggedArray(
                codes,
                counts_to_offsets(np.bincount(word_index, minlength=len(vocabulary))),
            )
            word_features = word_features.take(words.values)
            text_indices = counts_to_row_indices(
                np.diff(word_features.offsets[words.offsets])
            )
            pairs = np.sort(word_features.values * len(block) + text_indices)
            pairs = pairs[np.diff(pairs, prepend=-1) > 0]
            doc_counts.append(pd.Series(np.bincount(pairs // len(block)), keys))
        return pd.concat(doc_counts)

    pos_counts = (
        pd.concat(map(count_documents, iter_text_blocks(texts.filter(labels))))
        .groupby(level=0)
        .sum()
    )
    neg_counts = np.zeros(len(pos_counts), np.int64)
    for counts in map(count_documents, iter_text_blocks(texts.filter(~labels))):
        indices = pos_counts.index.get_indexer(counts.index)
        neg_counts[indices[indices >= 0]] += counts.to_numpy()[indices >= 0]
    return pos_counts.index.to_numpy(), pos_counts.to_numpy(), neg_counts


def _association_scores(
    pos_counts: np.ndarray, neg_counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each feature's one-sided G statistic for the positive class and its log odds ratio."""
    # Weight the positive base rate towards frequent features so it accounts for text length.
    total = pos_counts + neg_counts
    base_rate = ((pos_counts * total).sum() + 1) / ((total * total).sum() + 2)
    log_odds_ratio = np.log(
        (pos_counts + base_rate)
        / (neg_counts + 1 - base_rate)
        * (1 - base_rate)
        / base_rate
    )
    log_likelihood_ratio = pos_counts * np.log(pos_counts / (total * base_rate))
    log_likelihood_ratio += neg_counts * np.log(
        np.maximum(neg_counts, 1) / (total * (1 - base_rate))
    )
    return np.where(log_odds_ratio > 0, 2 * log_likelihood_ratio, 0), log_odds_ratio
