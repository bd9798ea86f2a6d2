"""Deduplicate passages across a corpus using content-defined chunking.

A rolling gear hash is computed over each text's bytes, and a chunk boundary is placed wherever the
hash is the minimum of some ``max_chunk``-byte window. Boundaries depend only on nearby bytes, so an
insertion changes only the surrounding chunks. Unlike a bitmask test on the hash, this rule also
bounds the bytes missed at the ends of a duplicate passage. Chunks are compared by digest, and every
occurrence after the first is a duplicate. Short chunks can match by chance, so only long runs of
duplicates are removed.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from orderlake.llm.arrays import concat_ranges, splitmix64_mix
from orderlake.llm.columns import bind, document_key, unique_column_name
from orderlake.llm.tasks import Columns, map_batches
from orderlake.llm.texts import as_bytes, iter_text_blocks

MAX_CHUNK = 72
MIN_PASSAGE = 100

# The hash shifts one bit per byte, so its bit width is also the rolling window size in bytes.
_HASH_BITS = 16
_GEAR = splitmix64_mix(np.arange(1, 257, dtype=np.uint64)).astype(np.uint16)
_SHORT_PATTERN_BYTES = 8


def chunk_texts(texts: pa.Array, max_chunk: int = MAX_CHUNK) -> tuple[np.ndarray, ...]:
    """Return each chunk's text index, start and end byte offsets within that text, and digest.

    Chunks cover the whole text. They average about half of ``max_chunk`` bytes, and exceed
    ``max_chunk`` only to avoid splitting a UTF-8 character.
    """
    data, offsets = as_bytes(texts, bytes(_HASH_BITS))
    text_starts = offsets[:-1]
    text_ends = offsets[1:] - _HASH_BITS
    hashes = _gear_hashes(data)
    # Reserve hash 0 for the padding between texts, so windows extending past a text add no boundary.
    np.maximum(hashes, 1, out=hashes)
    hashes[text_ends[:, None] + np.arange(_HASH_BITS)] = 0
    minima = _sliding_extreme(np.minimum, np.pad(hashes, max_chunk - 1), max_chunk)
    boundaries = np.flatnonzero(
        (hashes == _sliding_extreme(np.maximum, minima, max_chunk)) & (hashes > 0)
    )
    boundaries = _thin_periodic_boundaries(boundaries, hashes[boundaries], max_chunk)
    for _ in range(3):
        boundaries += (data[boundaries] & 0xC0) == 0x80

    edges = pd.unique(np.sort(np.concatenate([boundaries, text_starts, text_ends])))
    rows = np.searchsorted(offsets, edges[:-1], "right") - 1
    in_text = edges[:-1] < text_ends[rows]
    rows = rows[in_text]
    starts = edges[:-1][in_text]
    ends = edges[1:][in_text]
    content = data.tobytes()
    spans = zip(starts.tolist(), ends.tolist(), strict=True)
    digests = np.array([xxh3_64_intdigest(content[a:b]) for a, b in spans], np.uint64)
    return rows, starts - offsets[rows], ends - offsets[rows], digests.view(np.int64)


def find_duplicate_passages(
    docs: DataFrame, max_chunk: int = MAX_CHUNK, min_passage: int = MIN_PASSAGE
) -> DataFrame:
    """Return each duplicate passage's document ``key`` and ``start`` and ``end`` byte offsets.

    A duplicate passage is a run of chunks, at least ``min_passage`` bytes long, that all occur in a
    document with a smaller id or earlier in the same text. At most ``2 * max_chunk + 20`` bytes are
    missed at the ends of duplicated text. Rows with the same id and text count as one document.
    Different texts with the same id are ordered by text hash.
    """
    keyed_docs = docs.select(document_key().alias("key"), "text").select(
        "key.*", "text"
    )
    schema = (
        f"doc_id {dict(keyed_docs.dtypes)['doc_id']}, text_hash long, "
        "start int, end int, digest long, seen boolean"
    )
    chunks = map_batches(keyed_docs, partial(_chunk_rows, max_chunk=max_chunk), schema)

    # Chunks already seen in their batch are known duplicates, so salt them to avoid skew. Even the
    # most frequent digest then has only one unsalted row per batch.
    salt = F.when(F.col("seen"), F.hash("doc_id", "start"))
    digest_window = Window.partitionBy("digest", salt).orderBy(
        "doc_id", "text_hash", "start"
    )
    duplicates = chunks.withColumn("rank", F.rank().over(digest_window)).where(
        "seen OR rank > 1"
    )

    doc_window = Window.partitionBy("doc_id", "text_hash").orderBy("start")
    is_run_start = F.col("start") > F.lag("end", default=-1).over(doc_window)
    return (
        duplicates.withColumn("opens_run", is_run_start)
        .withColumn("run", F.count_if("opens_run").over(doc_window))
        .groupBy("doc_id", "text_hash", "run")
        .agg(F.min("start").alias("start"), F.max("end").alias("end"))
        .where(F.col("end") - F.col("start") >= min_passage)
        .select(F.struct("doc_id", "text_hash").alias("key"), "start", "end")
    )


def with_repeats_removed(
    docs: DataFrame, max_chunk: int = MAX_CHUNK, min_passage: int = MIN_PASSAGE
) -> DataFrame:
    """Remove duplicate passages from ``text`` and add ``removed_spans`` and ``removed_bytes``.

    Passages come from ``find_duplicate_passages``. No rows are dropped: null text stays null, and
    a later copy of a long text becomes empty.
    """
    key_col = unique_column_name(docs, "key")
    spans_col = unique_column_name(docs, "spans")
    passages = find_duplicate_passages(docs, max_chunk, min_passage)
    spans_by_doc = passages.groupBy(F.col("key").alias(key_col)).agg(
        F.sort_array(F.collect_list(F.struct("start", "end"))).alias(spans_col)
    )
    spans = F.coalesce(spans_col, F.array())
    removed_bytes = F.aggregate(
        spans, F.lit(0), lambda acc, span: acc + span["end"] - span["start"]
    )
    text = F.when(F.col(spans_col).isNull(), F.col("text")).otherwise(
        _remove_spans(F.col(spans_col))
    )
    return (
        docs.join(spans_by_doc, document_key() == F.col(key_col), "left")
        .withColumns(
            {
                "text": text,
                "removed_spans": spans,
                "removed_bytes": removed_bytes.cast("long"),
            }
        )
        .drop(key_col, spans_col)
    )


def _remove_spans(spans: Column) -> Column:
    """Return ``text`` with the given sorted byte spans removed."""
    content = F.col("text").cast("binary")
    starts = F.array_prepend(spans["end"], 0)
    ends = F.array_append(spans["start"], F.octet_length("text"))

    def concat_remaining(text_bytes: Column) -> Column:
        parts = F.zip_with(
            starts, ends, lambda a, b: F.substring(text_bytes, a + 1, b - a)
        )
        return F.array_join(parts.cast("array<string>"), "")

    return bind(content, concat_remaining)


def _gear_hashes(data: np.ndarray) -> np.ndarray:
    """Compute ``hash = (hash << 1) + gear[byte]`` at every byte using recursive doubling."""
    hashes = _GEAR.take(np.pad(data, (_HASH_BITS, 0)))
    span = 1
    while span < _HASH_BITS:
        hashes[span:] += hashes[:-span] << span
        span *= 2
    return hashes[_HASH_BITS:]


def _sliding_extreme(reducer: np.ufunc, values: np.ndarray, width: int) -> np.ndarray:
    """Return the minimum or maximum of each sliding window of ``width`` values."""
    span = 1
    while span < width:
        step = min(span, width - span)
        values = reducer(values[:-step], values[step:])
        span += step
    return values


def _thin_periodic_boundaries(
    boundaries: np.ndarray, hashes: np.ndarray, max_chunk: int
) -> np.ndarray:
    """Drop excess boundaries where a short pattern, such as a line of dashes, has one per period.

    The run is split into chunks of 1, 1, 2, 4, ... periods, capped at ``max_chunk`` bytes, and the
    remainder into decreasing powers of two. This yields few chunks, all of which also occur in any
    longer run of the pattern.
    """
    gaps = np.diff(boundaries, prepend=0)
    is_run_start = (gaps > _SHORT_PATTERN_BYTES) | (
        np.diff(hashes.astype(np.int32), prepend=-1) != 0
    )
    run_lengths = np.diff(np.flatnonzero(is_run_start), append=len(boundaries))
    position = concat_ranges(0, run_lengths)
    remaining = np.repeat(run_lengths - 1, run_lengths) - position
    stride = position & -position
    return boundaries[
        (stride == position) | (2 * stride * gaps > max_chunk) | (remaining < stride)
    ]


def _chunk_rows(batch: pa.RecordBatch, max_chunk: int) -> Iterator[Columns]:
    """Yield a batch's chunks, setting ``seen`` if the digest occurs earlier in the batch."""
    keys = pa.table(
        {"id": batch["doc_id"], "hash": batch["text_hash"], "row": range(len(batch))}
    )
    unique_keys = keys.group_by(["id", "hash"], use_threads=False).aggregate(
        [("row", "min")]
    )
    unique_keys = unique_keys.append_column("has_id", pc.is_valid(unique_keys["id"]))
    sorted_keys = unique_keys.sort_by(
        [(name, "ascending") for name in ("has_id", "id", "hash")]
    )
    batch = batch.take(sorted_keys["row_min"].combine_chunks())

    parts, row_offset = [], 0
    for texts in iter_text_blocks(batch["text"]):
        rows, *rest = chunk_texts(texts, max_chunk)
        parts.append((rows + row_offset, *rest))
        row_offset += len(texts)
    rows, starts, ends, digests = map(np.concatenate, zip(*parts, strict=True))
    seen = pd.Index(digests).duplicated()
    yield batch["doc_id"].take(rows), batch["text_hash"].take(
        rows
    ), starts, ends, digests, seen
