"""A bitwise context-mixing text model, based on Mahoney's "Adaptive Weighing of Context Models".

Each bit is predicted from the counts of several hashed contexts: the preceding bits of the current
byte plus zero to four previous bytes. A logistic mixer combines the predictions, with weights gated
by bit position and by the count of the highest-order context. An adaptive probability map (APM)
refines the output. The weights and the APM are learned online. During scoring, a second mixer
adapts to each text independently, weighting that output against the order-1 prediction.

An n-gram here is a byte and the four before it, packed into an integer with the latest byte least
significant. It fully determines the predictor inputs, so results are cached per distinct n-gram.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from orderlake.llm.arrays import sigmoid
from orderlake.llm.texts import as_bytes

ORDERS = (0, 1, 2, 3, 4)
GRAM_BYTES = max(ORDERS) + 1

# This byte never occurs in UTF-8. Each text is terminated by one and left-padded with four.
_BOUNDARY = b"\xff"
_BITS = np.arange(8)
_CONFIDENCE_LEVELS = 8
_MAP_STEPS, _MAP_RANGE = 24, 12
_COUNT_PRIOR = np.float32(0.1)
_TRAINING_RATE, _TRAINING_BATCH = 0.05, 512
_ADAPTATION_RATE = 1e-3
_ADAPTATION_BYTES = 512
_LARGEST_STEP = 0.1
_GRAMS_AT_ONCE = 1024
_TEXTS_AT_ONCE = 32
_GRAMS_REMEMBERED = 500_000

_NUM_GATES = len(_BITS) * _CONFIDENCE_LEVELS
_NUM_WEIGHTS = _NUM_GATES * len(ORDERS)
NUM_PARAMETERS = _NUM_WEIGHTS + 256 * _MAP_STEPS


def extract_byte_ngrams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return one n-gram per byte and terminator of the ASCII-lowercased texts, plus offsets."""
    data, offsets = as_bytes(pc.ascii_lower(texts), _BOUNDARY)
    padded = np.append(np.frombuffer(_BOUNDARY * 7, np.uint8), data)
    ngrams = np.ndarray(len(data), ">i8", padded, strides=(1,)) & (256**GRAM_BYTES - 1)
    for position in range(GRAM_BYTES - 1):
        indices = offsets[:-1] + position
        ngrams[indices[indices < offsets[1:]]] |= 256**GRAM_BYTES - 256 ** (
            position + 1
        )
    return ngrams, offsets


def context_with_sentinel(ngram, order):
    """Return the last ``order + 1`` bytes, prefixed with a sentinel 1 to distinguish orders.

    Shifting out the bits not yet seen gives a bit's context key, and its slot is that key modulo
    the table size. Accepts both NumPy arrays and Spark columns.
    """
    return ngram % 256 ** (order + 1) + 256 ** (order + 1)


def initial_parameters() -> np.ndarray:
    """Return uniform mixer weights followed by an identity APM."""
    return np.where(
        np.arange(NUM_PARAMETERS) < _NUM_WEIGHTS, 1 / len(ORDERS), 0
    ).astype(np.float32)


class Mix(NamedTuple):
    """Mixer results per n-gram and bit. ``inputs`` and ``margins`` are the true bit's log odds."""

    inputs: np.ndarray
    gates: np.ndarray
    cells: np.ndarray
    signs: np.ndarray
    margins: np.ndarray


@dataclass(frozen=True)
class ContextMixer:
    """Model with per-context zero and one counts in ``counts[slot]`` and learned ``parameters``."""

    counts: np.ndarray
    parameters: np.ndarray

    def learn(self, ngrams: np.ndarray, occurrences: np.ndarray) -> None:
        """Train in place with one mini-batch AdaGrad epoch over n-grams already in ``counts``."""
        grad_sq_sum = np.full(NUM_PARAMETERS, 1.0)
        for start in range(0, len(ngrams), _TRAINING_BATCH):
            batch = slice(start, start + _TRAINING_BATCH)
            mix = self.mix(ngrams[batch], counted=True)
            errors = sigmoid(-mix.margins) * occurrences[batch, None]
            weight_idx = mix.gates[..., None] * len(ORDERS) + np.arange(len(ORDERS))
            weight_grads = errors[..., None] * mix.inputs
            grad = np.bincount(weight_idx.ravel(), weight_grads.ravel(), NUM_PARAMETERS)
            grad += np.bincount(
                mix.cells.ravel(), (errors * mix.signs).ravel(), NUM_PARAMETERS
            )
            grad_sq_sum += grad**2
            self.parameters[:] += _TRAINING_RATE * grad / np.sqrt(grad_sq_sum)

    def mix(self, ngrams: np.ndarray, counted: bool) -> Mix:
        """Run the forward pass. If ``counted``, use leave-one-out counts to mimic unseen text."""
        ngrams = ngrams[:, None]
        bits = ((ngrams >> (7 - _BITS)) & 1).astype(np.float32)
        keys = [context_with_sentinel(ngrams, order) >> (8 - _BITS) for order in ORDERS]
        bit_counts = self.counts.take(
            np.stack(keys, axis=-1) % len(self.counts), axis=0
        )
        zeros = bit_counts[..., 0]
        ones = bit_counts[..., 1]
        if counted:
            zeros = zeros - (1 - bits[..., None])
            ones = ones - bits[..., None]
        inputs = np.log((ones + _COUNT_PRIOR) / (zeros + _COUNT_PRIOR))

        confidence = np.frexp(zeros[..., -1] + ones[..., -1])[1]
        gates = _BITS * _CONFIDENCE_LEVELS + np.minimum(
            confidence, _CONFIDENCE_LEVELS - 1
        )
        weights = (
            self.parameters[:_NUM_WEIGHTS].reshape(_NUM_GATES, -1).take(gates, axis=0)
        )
        logits = np.einsum("gbo,gbo->gb", inputs, weights)
        bins = np.clip(
            (logits / _MAP_RANGE + 1) * (_MAP_STEPS / 2), 0, _MAP_STEPS - 1
        ).astype(int)
        cells = _NUM_WEIGHTS + keys[0] * _MAP_STEPS + bins
        signs = 2 * bits - 1
        margins = (logits + self.parameters[cells]) * signs
        return Mix(inputs * signs[..., None], gates, cells, signs, margins)


class Coder:
    """Computes code lengths under a model, caching n-gram results across batches of texts."""

    def __init__(self, model: ContextMixer):
        self._model = model
        self._known = np.empty(0, np.int64)
        self._table = _allocate_mixer_inputs(_GRAMS_REMEMBERED)

    def bits(self, texts: pa.Array) -> np.ndarray:
        """Return each text's code length, including its terminator. Adaptation resets per text."""
        ngrams, offsets = extract_byte_ngrams(texts)
        encoded = pa.array(ngrams).dictionary_encode()
        rows = self._rows_of(encoded.dictionary.to_numpy()).take(
            encoded.indices.to_numpy()
        )
        nats = np.zeros(len(texts))
        by_length = np.argsort(-np.diff(offsets))
        for batch in np.split(
            by_length, range(_TEXTS_AT_ONCE, len(texts), _TEXTS_AT_ONCE)
        ):
            nats[batch] = self._adaptive_loss(rows, offsets[batch], offsets[batch + 1])
        return nats / np.log(2)

    def _rows_of(self, ngrams: np.ndarray) -> np.ndarray:
        """Return cache row indices for distinct n-grams, filling misses. A full cache is reset."""
        rows = pd.Index(self._known).get_indexer(ngrams)
        misses = ngrams[rows < 0]
        if len(self._known) + len(misses) >= len(self._table):
            self._table = _allocate_mixer_inputs(max(len(ngrams), _GRAMS_REMEMBERED))
            self._known, misses, rows[:] = self._known[:0], ngrams, -1
        rows[rows < 0] = len(self._known) + np.arange(len(misses))
        for start in range(0, len(misses), _GRAMS_AT_ONCE):
            mix = self._model.mix(misses[start : start + _GRAMS_AT_ONCE], counted=False)
            entries = self._table[len(self._known) + start :][: len(mix.margins)]
            entries[:, 0], entries[:, 1] = mix.margins, mix.inputs[..., ORDERS.index(1)]
        self._known = np.append(self._known, misses)
        return rows

    def _adaptive_loss(
        self, rows: np.ndarray, starts: np.ndarray, ends: np.ndarray
    ) -> np.ndarray:
        """Return the loss in nats for texts sorted longest first, updating weights per chunk.

        Each text has two weights per bit position. They are stored on the diagonals of a matrix so
        that a single fast matrix multiplication mixes all eight bits.
        """
        identity = np.eye(len(_BITS), dtype=np.float32)
        learning_rates = _ADAPTATION_RATE * np.vstack([identity, identity])
        neg_weights = np.tile(np.vstack([-identity, 0 * identity]), (len(starts), 1, 1))
        nats = np.zeros(len(starts))
        lengths = ends - starts
        for offset in range(0, lengths[0], _ADAPTATION_BYTES):
            active = slice(np.count_nonzero(lengths > offset))
            positions = starts[active, None] + np.arange(
                offset, offset + _ADAPTATION_BYTES
            )
            chunk = np.where(
                positions < ends[active, None], rows.take(positions, mode="clip"), -1
            )
            inputs = self._table.take(chunk, axis=0).reshape(*chunk.shape, -1)
            inv_probs = inputs @ neg_weights[active]
            np.exp(inv_probs.clip(-60, 60, out=inv_probs), out=inv_probs)
            inv_probs += 1
            nats[active] += np.log(inv_probs).sum(axis=(1, 2))
            step = learning_rates * (inputs.swapaxes(1, 2) @ (1 - 1 / inv_probs))
            # Clip the update so that an outlier chunk cannot destabilize the weights.
            neg_weights[active] -= np.minimum(
                np.maximum(step, -_LARGEST_STEP), _LARGEST_STEP
            )
        return nats


def _allocate_mixer_inputs(num_ngrams: int) -> np.ndarray:
    """Allocate a table for the second mixer's two inputs per n-gram and bit.

    An extra row pads shorter texts. Its bits have probability 1, so they add no loss.
    """
    table = np.zeros((num_ngrams + 1, 2, len(_BITS)), np.float32)
    table[-1, 0] = 1e4
    return table
