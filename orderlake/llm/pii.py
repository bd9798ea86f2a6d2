"""Detect and mask PII with a weakly supervised span classifier.

Pattern, boundary, gazetteer and context labelers vote on every candidate span in the corpus. Spark
counts the distinct combinations of votes and span features, which have bounded cardinality.
Expectation-maximization estimates each labeler's reliability from these counts, and the resulting
soft labels train a logistic regression that makes the final prediction. Spans that pass strict
validation, such as a card number with a valid Luhn checksum, are always reported.
"""

from __future__ import annotations

import logging
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from orderlake.llm.pii_kinds import LABELERS, Candidate, find_candidates
from orderlake.llm.tasks import Columns, map_batches, with_text_metrics
from orderlake.llm.texts import iter_text_blocks
from orderlake.llm.weak_supervision import estimate_reliabilities, fit_logistic

log = logging.getLogger(__name__)

_SPANS_SCHEMA = (
    "spans array<struct<kind: string, start: int, end: int, certain: boolean>>"
)
_PATTERN_COUNTS_SCHEMA = (
    "certain boolean, votes array<int>, features array<string>, spans long"
)


@dataclass(frozen=True)
class SpanClassifier:
    """PII span classifier holding the estimated labeler reliabilities and feature weights."""

    reliabilities: dict[str, float]
    weights: dict[str, float]

    def spans(self, text: str) -> list[Candidate]:
        """Return all ``certain`` spans, plus predicted spans that overlap none already accepted."""
        candidates = find_candidates(text)
        covered = bytearray(len(text) if candidates else 0)
        accepted = set()
        for span in sorted(candidates, key=lambda span: not span.certain):
            log_odds = sum(
                self.weights.get(feature, 0)
                for feature in _extract_span_features(span, text)
            )
            if span.certain or (
                log_odds > 0 and 1 not in covered[span.start : span.end]
            ):
                covered[span.start : span.end] = b"\1" * (span.end - span.start)
                accepted.add(span)
        return [span for span in candidates if span in accepted]


def fit_span_classifier(docs: DataFrame) -> SpanClassifier:
    """Fit on all candidates in ``docs``. With none, the model detects only ``certain`` spans."""
    partial_counts = map_batches(
        docs.select("text"), _count_patterns, _PATTERN_COUNTS_SCHEMA
    )
    patterns = sorted(
        partial_counts.groupBy("certain", "votes", "features").sum("spans").collect()
    )
    if not patterns:
        return SpanClassifier({}, {})
    is_certain, votes, features, counts = zip(*patterns, strict=True)
    reliabilities, soft_labels = estimate_reliabilities(
        *map(np.array, (votes, counts, is_certain))
    )

    names = sorted(set().union(*features))
    feature_matrix = np.array(
        [np.isin(names, row_features) for row_features in features], float
    )
    weights = fit_logistic(feature_matrix, soft_labels, np.array(counts))
    reliability_by_labeler = dict(zip(LABELERS, reliabilities.tolist(), strict=True))
    log.info(
        "Reliabilities on %d candidate spans: %s", sum(counts), reliability_by_labeler
    )
    return SpanClassifier(
        reliability_by_labeler, dict(zip(names, weights.tolist(), strict=True))
    )


def with_personal_data(docs: DataFrame, classifier: SpanClassifier) -> DataFrame:
    """Add ``spans`` with the ``kind``, ``start``, ``end`` and ``certain`` of each detected span.

    Offsets are in code points and ``end`` is exclusive. Spans are sorted by start, then in
    ``KINDS`` order; ``certain`` spans of different kinds may overlap. Null or empty texts have no
    spans.
    """
    return with_text_metrics(
        docs, partial(_detect_spans, classifier=classifier), _SPANS_SCHEMA
    )


def mask_personal_data(docs: DataFrame, classifier: SpanClassifier) -> DataFrame:
    """Replace each PII span in ``text`` with a placeholder for its kind, such as ``[EMAIL]``.

    Overlapping spans share one placeholder. All rows and all other text are preserved. A null text
    becomes an empty string.
    """
    return with_text_metrics(
        docs, partial(_mask_texts, classifier=classifier), "text string"
    )


def _extract_span_features(span: Candidate, text: str) -> tuple[str, ...]:
    """Return a span's features: bias, votes, and its kind crossed with its votes and shape."""
    votes = [
        f"{name}{vote:+}"
        for name, vote in zip(LABELERS, span.votes, strict=True)
        if vote
    ]
    length_bucket = min((span.end - span.start).bit_length(), 7)
    is_assignment = (
        text[max(span.start - 3, 0) : span.start].strip(" \"'").endswith(("=", ":"))
    )
    kind_features = [
        *votes,
        f"length {length_bucket}",
        "assigned" if is_assignment else "free",
    ]
    return "bias", *votes, *(f"{span.kind} {feature}" for feature in kind_features)


def _count_patterns(batch: pa.RecordBatch) -> Iterator[Columns]:
    counts = Counter(
        (span.certain, span.votes, _extract_span_features(span, text))
        for texts in iter_text_blocks(batch["text"])
        for text in texts.to_pylist()
        for span in find_candidates(text)
    )
    if counts:
        yield *zip(*counts, strict=True), list(counts.values())


def _detect_spans(texts: pa.Array, classifier: SpanClassifier) -> Columns:
    spans_per_text = map(classifier.spans, texts.to_pylist())
    return [
        [
            [(s.kind, s.start, s.end, s.certain) for s in spans]
            for spans in spans_per_text
        ]
    ]


def _mask_texts(texts: pa.Array, classifier: SpanClassifier) -> Columns:
    def mask_text(text: str) -> str:
        parts, cursor = [], 0
        for span in classifier.spans(text):
            if span.start >= cursor:
                parts += [text[cursor : span.start], f"[{span.kind.upper()}]"]
            cursor = max(cursor, span.end)
        return "".join(parts) + text[cursor:]

    return [list(map(mask_text, texts.to_pylist()))]
