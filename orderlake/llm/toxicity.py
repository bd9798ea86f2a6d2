"""Score documents for toxicity with a recurrent network over their words and characters.

Each text is split into overlapping word windows and gets the maximum window score, so toxic content
is not diluted in long documents. Labels are per document, so training represents each text by its
current top-scoring window. The network is fitted on a bounded sample on one executor, then
broadcast for distributed inference.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlake.llm.arrays import (
    counts_to_offsets,
    counts_to_row_indices,
    concat_ranges,
    row_sums,
    sigmoid,
)
from orderlake.llm.columns import deterministic_sample
from orderlake.llm.gru import Adam, ForwardPass, Parameters, initial_parameters
from orderlake.llm.tasks import fit_in_task, with_text_metrics
from orderlake.llm.texts import iter_text_blocks, ngram_hashes, plain_words
from orderlake.llm.word_inputs import Embeddings, RaggedArray, dictionary_encode_words
from orderlake.sources.scratch import staging

log = logging.getLogger(__name__)

WINDOW, STRIDE = 32, 24

_EMBEDDING_SIZE = 8
_HIDDEN_SIZE = 8
_BATCH_TEXTS = 48
# A higher embedding learning rate overfits to common insults and leaves rare ones untrained.
_NETWORK_RATE, _EMBEDDING_RATE = 0.03, 0.04
_WINDOW_BATCH_SIZE = 1024
_PADDING = -1


@dataclass(frozen=True)
class ToxicityModel:
    """A trained network. ``shift`` corrects its log odds for the class balance used in training."""

    embeddings: Embeddings | None
    parameters: Parameters
    shift: float

    def scores(self, texts: pa.Array) -> np.ndarray:
        """Return the probability that each text is toxic."""
        if self.embeddings is None:
            return sigmoid(np.full(len(texts), self.shift))
        words, vocabulary = dictionary_encode_words(texts)
        inputs = self.embeddings.inputs(self.embeddings.features(vocabulary))
        windows = _build_windows(words)
        log_odds = _predict_log_odds(self.parameters, inputs, windows.values)
        max_log_odds = np.maximum.reduceat(log_odds, windows.offsets[:-1])
        return sigmoid(max_log_odds.astype(float) + self.shift)


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 8_000,
    max_bytes: int = 8 << 20,
    steps: int = 200,
) -> ToxicityModel:
    """Train a model on the documents whose ``toxic`` label is 0 or 1.

    Up to ``max_examples`` ids are sampled per class, and their full texts are selected, shortest
    first, up to ``max_bytes``, because short texts localize toxic content best. Null ids and labels
    are ignored, and an id with multiple labels uses the maximum. Without examples of both classes,
    every text scores 0, or 1 if all examples are toxic.
    """
    doc_labels = (
        labels.groupBy("doc_id").agg((F.max("toxic") == 1).alias("toxic")).dropna()
    )
    class_samples = [
        deterministic_sample(doc_labels.where(F.col("toxic") == x), max_examples)
        for x in (False, True)
    ]
    with staging(docs.sparkSession, "toxicity") as stage:
        sampled_ids = F.broadcast(class_samples[0].union(class_samples[1]))
        examples = stage(
            docs.select("doc_id", "text").fillna("", "text").join(sampled_ids, "doc_id")
        )
        sizes = examples.groupBy("toxic", "doc_id").agg(
            F.max(F.octet_length("text")).alias("size")
        )
        sizes = sizes.toArrow().to_pandas().sort_values(["size", "doc_id"])
        selected = sizes[sizes.groupby("toxic")["size"].cumsum() <= max_bytes]
        if selected["toxic"].nunique() < 2:
            log.warning(
                "Toxicity can't be learned without both toxic and clean examples"
            )
            return ToxicityModel(
                None, {}, np.inf if selected["toxic"].any() else -np.inf
            )
        selected = pa.Table.from_pandas(selected[["doc_id"]], preserve_index=False)
        selected = docs.sparkSession.createDataFrame(
            selected, examples.select("doc_id").schema
        )
        sample = examples.join(F.broadcast(selected), "doc_id", "semi")
        sample = sample.groupBy("doc_id", "toxic").agg(F.max("text").alias("text"))
        toxic_share = doc_labels.agg(F.avg(F.col("toxic").cast("int"))).first()[0]
        return fit_in_task(
            sample, partial(_train_on_sample, toxic_share=toxic_share, steps=steps)
        )


def with_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add a ``toxicity`` score from 0 to 1. A text without words is scored as one empty window."""
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)
    return with_text_metrics(
        docs, lambda texts: [broadcast_model.value.scores(texts)], "toxicity double"
    )


def drop_toxic(docs: DataFrame, model: ToxicityModel, threshold: float) -> DataFrame:
    """Return the rows that score below ``threshold``, with their columns unchanged."""
    scored = with_toxicity(docs.select(F.struct("*").alias("row"), "text"), model)
    return scored.where(F.col("toxicity") < threshold).select("row.*")


def train_network(
    texts: pa.Array, labels: np.ndarray, toxic_share: float, steps: int, seed: int = 0
) -> ToxicityModel:
    """Train on texts of both classes and calibrate to the corpus class prior ``toxic_share``."""
    # Deduplicate first: many near-duplicates of one toxic text would make all its words look toxic.
    is_first = ~pd.MultiIndex.from_arrays([_min_hashes(texts), labels]).duplicated()
    texts, labels = texts.filter(is_first), labels[is_first]
    rng = np.random.default_rng(seed)
    embeddings = Embeddings(texts, labels, _EMBEDDING_SIZE)
    parameters = initial_parameters(2 * _EMBEDDING_SIZE, _HIDDEN_SIZE, rng)
    optimizer = Adam(parameters)
    words, vocabulary = dictionary_encode_words(texts)
    features = embeddings.features(vocabulary)

    targets = np.arange(_BATCH_TEXTS) < _BATCH_TEXTS // 4
    strata = [
        (np.flatnonzero(labels == x), (targets == x).sum()) for x in (True, False)
    ]
    for step in range(steps):
        batch = np.concatenate([rng.choice(rows, count) for rows, count in strata])
        batch_words = words.take(batch)
        batch_vocabulary, codes = np.unique(batch_words.values, return_inverse=True)
        batch_features = features.take(batch_vocabulary)
        inputs = embeddings.inputs(batch_features)
        top_windows = _top_scoring_windows(
            parameters, inputs, _build_windows(RaggedArray(codes, batch_words.offsets))
        )

        forward = _forward(parameters, inputs, top_windows)
        errors = ((sigmoid(forward.log_odds) - targets) / len(targets)).astype(
            np.float32
        )
        gradients, d_windows = forward.gradients(errors)
        d_inputs = np.zeros((len(inputs) + 1, inputs.shape[1]), np.float32)
        np.add.at(d_inputs, top_windows.T, d_windows)
        decay = min(1, 2 * (1 - step / steps))
        optimizer.step(gradients, decay * _NETWORK_RATE)
        embeddings.descend(
            batch_features, inputs, d_inputs[:-1], decay * _EMBEDDING_RATE
        )

    shift = np.log(toxic_share / (1 - toxic_share)) - np.log(
        targets.sum() / (~targets).sum()
    )
    return ToxicityModel(embeddings, parameters, float(shift))


def _train_on_sample(sample: pa.Table, toxic_share: float, steps: int) -> ToxicityModel:
    sample = sample.sort_by("doc_id")
    texts = sample["text"].combine_chunks()
    labels = sample["toxic"].to_numpy()
    return train_network(texts, labels, toxic_share, steps)


def _min_hashes(texts: pa.Array) -> list[int]:
    """Return each text's MinHash over 5-word shingles, which near-duplicates likely share."""
    min_hashes = []
    for words in map(plain_words, iter_text_blocks(texts)):
        hashes = words.hashes()
        shingles, offsets = ngram_hashes(hashes, words.offsets, 5)
        text_hashes = row_sums(hashes, words.offsets)
        for text_shingles, text_hash in zip(
            np.split(shingles, offsets[1:-1]), text_hashes, strict=True
        ):
            min_hashes.append(
                int(text_shingles.min() if len(text_shingles) else text_hash)
            )
    return min_hashes


def _build_windows(words: RaggedArray) -> RaggedArray:
    """Split each text into one or more sliding windows.

    The last window is aligned to the end of the text, and short texts are padded.
    """
    lengths = np.diff(words.offsets)
    last_starts = np.maximum(lengths - WINDOW, 0)
    counts = -(-last_starts // STRIDE) + 1
    text_indices = counts_to_row_indices(counts)
    positions = np.minimum(
        concat_ranges(0, counts) * STRIDE, last_starts[text_indices]
    )[:, None] + np.arange(WINDOW)
    positions = np.where(
        positions < lengths[text_indices, None],
        positions + words.offsets[text_indices, None],
        -1,
    )
    return RaggedArray(
        np.append(words.values, _PADDING)[positions], counts_to_offsets(counts)
    )


def _forward(
    parameters: Parameters, inputs: np.ndarray, windows: np.ndarray
) -> ForwardPass:
    mask = windows.T != _PADDING
    sequences = np.zeros((*mask.shape, inputs.shape[1]), inputs.dtype)
    sequences[mask] = inputs.take(windows.T[mask], axis=0)
    return ForwardPass(parameters, sequences, mask)


def _predict_log_odds(
    parameters: Parameters, inputs: np.ndarray, windows: np.ndarray
) -> np.ndarray:
    batches = np.split(
        windows, range(_WINDOW_BATCH_SIZE, len(windows), _WINDOW_BATCH_SIZE)
    )
    return np.concatenate(
        [_forward(parameters, inputs, batch).log_odds for batch in batches]
    )


def _top_scoring_windows(
    parameters: Parameters, inputs: np.ndarray, windows: RaggedArray
) -> np.ndarray:
    log_odds = _predict_log_odds(parameters, inputs, windows.values)
    by_text_and_score = np.lexsort(
        [log_odds, counts_to_row_indices(np.diff(windows.offsets))]
    )
    return windows.values[by_text_and_score[windows.offsets[1:] - 1]]
