"""Detect documents that contain benchmark items, even if their passages are reordered.

Documents are joined to items on seeds: shared n-grams of ``min_match`` words. This is a map-side
join against a broadcast index of the items, so the corpus is not shuffled and common phrases cause
no key skew. A benchmark too large for one index is processed in shards. Candidate pairs are then
verified by greedy string tiling, and reported as leaks if the tiles cover enough of the item.

Prefix filtering omits an item's most frequent seeds from the index, provided their combined
coverage is below the leak threshold. This causes no false negatives, and keeps a prompt shared by
thousands of items from generating candidate pairs.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial, reduce

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlake.llm.arrays import (
    counts_to_offsets,
    counts_to_row_indices,
    concat_ranges,
    row_sums,
)
from orderlake.llm.columns import document_key, unique_column_name
from orderlake.llm.tasks import Columns, map_batches
from orderlake.llm.texts import iter_text_blocks, ngram_hashes, plain_words
from orderlake.llm.tiling import Tile, greedy_tiles
from orderlake.sources.scratch import materialize

MIN_MATCH = 4
MIN_COVERAGE = 0.5
SHARD_BYTES = 8 << 20

_TILES_SCHEMA = "array<struct<item_start: int, text_start: int, length: int>>"


def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    min_match: int = MIN_MATCH,
    min_coverage: float = MIN_COVERAGE,
    shard_bytes: int = SHARD_BYTES,
) -> DataFrame:
    """Return ``key``, ``item_id``, ``coverage`` and ``tiles`` per document and leaked item.

    ``benchmark`` is deduplicated on its ``item_id`` and ``text`` columns. Words are lowercased
    alphanumeric runs, and tiles are measured in words. ``coverage`` is the fraction of the item's
    words in tiles of at least ``min_match`` words, so null, empty and shorter items or texts never
    match. ``key`` contains the ``doc_id``. Each index covers about ``shard_bytes`` of item text.
    """
    items = benchmark.select("item_id", "text").where("text != ''").distinct()
    total_bytes = items.agg(F.sum(F.octet_length("text"))).first()[0] or 1
    num_shards = math.ceil(total_bytes / shard_bytes)
    keyed_docs = docs.select(document_key().alias("key"), "text")
    schema = (
        f"key {dict(keyed_docs.dtypes)['key']}, item_id {dict(items.dtypes)['item_id']}, "
        f"coverage double, tiles {_TILES_SCHEMA}"
    )
    shard_leaks = []
    for shard_id in range(num_shards):
        shard = items.where(
            F.pmod(F.xxhash64("item_id", "text"), num_shards) == shard_id
        ).toArrow()
        index = docs.sparkSession.sparkContext.broadcast(
            _SeedIndex(shard, min_match, min_coverage)
        )
        leaks = map_batches(keyed_docs, partial(_find_batch_leaks, index=index), schema)
        shard_leaks.append(materialize(leaks, "leaks"))
        index.destroy()
    return reduce(DataFrame.unionByName, shard_leaks)


def contamination_report(docs: DataFrame, leaks: DataFrame) -> DataFrame:
    """Summarize ``find_leaks`` per document: ``contaminated``, ``n_items`` and the worst leak.

    The worst leak has the highest ``coverage``, with ties broken by the smallest ``item_id``.
    Clean documents have a coverage of 0 and a null ``item_id``.
    """
    worst = F.min(
        F.struct(
            (-F.col("coverage")).alias("uncovered"), "item_id", "coverage", "tiles"
        )
    )
    summaries = leaks.groupBy("key").agg(
        F.count_distinct(F.struct("item_id")).alias("n_items"), worst.alias("worst")
    )
    return (
        docs.select(document_key().alias("key"))
        .join(summaries, "key", "left")
        .select(
            "key.doc_id",
            F.col("worst").isNotNull().alias("contaminated"),
            F.coalesce("n_items", F.lit(0)).alias("n_items"),
            F.coalesce("worst.coverage", F.lit(0.0)).alias("coverage"),
            "worst.item_id",
            "worst.tiles",
        )
    )


def drop_contaminated(docs: DataFrame, leaks: DataFrame) -> DataFrame:
    """Return the rows of ``docs`` for which ``find_leaks`` reported no leaks."""
    key = unique_column_name(docs, "key")
    return docs.join(
        leaks.select(F.col("key").alias(key)), document_key() == F.col(key), "anti"
    )


class _SeedIndex:
    """Inverted index from seeds to benchmark items, along with each item's word hashes."""

    def __init__(self, items: pa.Table, min_match: int, min_coverage: float):
        words = plain_words(items["text"].combine_chunks())
        self.min_match = min_match
        self.min_coverage = min_coverage
        self.item_ids = items["item_id"].to_pylist()
        self.words = words.hashes()
        self.offsets = words.offsets
        self.lengths = words.counts
        seeds, self.seed_offsets = ngram_hashes(self.words, self.offsets, min_match)
        self.seed_counts = np.diff(self.seed_offsets)
        self.seed_starts = concat_ranges(self.offsets[:-1], self.seed_counts)
        self.item_seeds, unique_seeds = pd.factorize(seeds)
        self.seeds = pd.Index(unique_seeds)
        is_rare = self._rare_seeds()
        rare_seeds = self.item_seeds[is_rare]
        self.holders = counts_to_row_indices(self.seed_counts)[is_rare][
            np.argsort(rare_seeds)
        ]
        self.holder_counts = np.bincount(rare_seeds, minlength=len(unique_seeds))
        self.first_holders = counts_to_offsets(self.holder_counts)[:-1]

    def _rare_seeds(self) -> np.ndarray:
        """Return a mask of each item's rarest seeds, such that every leak contains at least one."""
        frequencies = np.bincount(self.item_seeds)[self.item_seeds]
        # Assign each word the highest frequency among the seeds that cover it.
        word_freqs = np.zeros(len(self.words), np.int64)
        for shift in range(self.min_match):
            np.maximum.at(word_freqs, self.seed_starts + shift, frequencies)
        ranked = word_freqs[
            np.lexsort([-word_freqs, counts_to_row_indices(self.lengths)])
        ]
        min_words = np.clip(
            (self.min_coverage * self.lengths).astype(np.int64), 1, self.lengths
        )
        return (
            frequencies
            <= ranked[np.repeat(self.offsets[:-1] + min_words - 1, self.seed_counts)]
        )

    def candidates(self, seeds: np.ndarray) -> np.ndarray:
        """Return items whose seed coverage, an upper bound on tile coverage, meets the minimum."""
        shared_seeds = np.unique(seeds[seeds >= 0])
        postings = concat_ranges(
            self.first_holders[shared_seeds], self.holder_counts[shared_seeds]
        )
        items = np.unique(self.holders[postings])
        positions = concat_ranges(self.seed_offsets[items], self.seed_counts[items])
        is_match = np.isin(self.item_seeds[positions], shared_seeds)
        gaps = np.diff(self.seed_starts[positions[is_match]], prepend=-self.min_match)
        item_indices = counts_to_row_indices(self.seed_counts[items])[is_match]
        covered_words = np.bincount(
            item_indices, np.minimum(gaps, self.min_match), len(items)
        )
        return items[covered_words / self.lengths[items] >= self.min_coverage]

    def tiles(self, item: int, words: np.ndarray, seeds: np.ndarray) -> list[Tile]:
        """Tile an item against a text, skipping spans that contain none of the item's seeds."""
        item_seeds = self.item_seeds[
            self.seed_offsets[item] : self.seed_offsets[item + 1]
        ]
        starts = np.flatnonzero(np.isin(seeds, item_seeds))
        covered = np.unique(starts[:, None] + np.arange(self.min_match))
        # Add a non-matching sentinel after each span so that tiles cannot cross the gaps.
        positions = np.union1d(covered, covered + 1)
        word_by_position = dict(
            zip(covered.tolist(), words[covered].tolist(), strict=True)
        )
        text_words = [
            word_by_position.get(position, -1) for position in positions.tolist()
        ]
        item_words = self.words[self.offsets[item] : self.offsets[item + 1]].tolist()
        tiles = greedy_tiles(item_words, text_words, self.min_match)
        return sorted(
            tile._replace(text_start=int(positions[tile.text_start])) for tile in tiles
        )


def _find_batch_leaks(batch: pa.RecordBatch, index: Broadcast) -> Iterator[Columns]:
    row_offset = 0
    for texts in iter_text_blocks(batch["text"]):
        leaks = list(_find_block_leaks(texts, index.value))
        if leaks:
            rows, *leak_columns = zip(*leaks, strict=True)
            yield batch["key"].take(row_offset + np.array(rows)), *leak_columns
        row_offset += len(texts)


def _find_block_leaks(texts: pa.Array, index: _SeedIndex) -> Iterator[tuple]:
    words = plain_words(texts)
    hashes = words.hashes()
    ngrams, offsets = ngram_hashes(hashes, words.offsets, index.min_match)
    seeds = index.seeds.get_indexer(ngrams)
    for row in np.flatnonzero(row_sums(seeds >= 0, offsets, np.int64)):
        doc_words = hashes[words.offsets[row] : words.offsets[row + 1]]
        doc_seeds = seeds[offsets[row] : offsets[row + 1]]
        for item in index.candidates(doc_seeds):
            tiles = index.tiles(item, doc_words, doc_seeds)
            coverage = sum(tile.length for tile in tiles) / index.lengths[item]
            if coverage >= index.min_coverage:
                yield row, index.item_ids[item], coverage, tiles
