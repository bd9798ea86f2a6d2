"""Detect near-duplicate documents using SimHash fingerprints and BK-trees.

Fingerprints are deduplicated first, so exact copies add no search cost. Two fingerprints within
Hamming distance r match on at least one of any r + 1 disjoint bit masks, so they are bucketed by
their masked bits, and oversized buckets are split recursively. Each bucket is partitioned into a
few bounded shards. Each shard's BK-tree is built once and replicated to the shards of its bucket,
which probe it. No matches are missed, and trees are shuffled between executors without being
collected to the driver.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from orderlake.llm.arrays import counts_to_offsets, concat_ranges, row_slices, row_sums
from orderlake.llm.bk_trees import build_trees, search_trees
from orderlake.llm.columns import document_key, unique_column_name
from orderlake.llm.tasks import Columns, map_batches, with_text_metrics
from orderlake.llm.texts import as_bytes, spaced_words
from orderlake.operators.components import connected_components
from orderlake.operators.joins import lookup_join
from orderlake.sources.scratch import materialize

_HASH_SEED = 42
_SHARDS_PER_BUCKET = 4
_NODES_AT_ONCE = 1 << 16


def with_fingerprints(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """Add ``fingerprint``, the 64-bit SimHash of the text's word shingles, as a long.

    Text is ASCII-lowercased and split on ASCII whitespace. A bit is set if it is set in more than
    half of the shingles' XXH64 hashes, so a tie gives 0. A text with fewer than ``shingle_words``
    words forms a single shingle, and a text with no words has fingerprint 0.
    """
    return with_text_metrics(
        docs, partial(_compute_fingerprints, width=shingle_words), "fingerprint long"
    )


def near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 3,
    shard_size: int = 1024,
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` and ``component_id`` for each input row.

    Documents are linked if their fingerprints differ in at most ``max_distance`` bits. Each
    connected component is identified by its smallest id (null if all its ids are null). Texts with
    no words form one component. ``shard_size`` sets the approximate BK-tree size and does not
    affect the result.
    """
    components = _assign_components(docs, shingle_words, max_distance, shard_size)
    return components.select("key.doc_id", "fingerprint", "component_id")


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 3,
    shard_size: int = 1024,
) -> DataFrame:
    """Keep exactly one row per group: the one with the smallest id, even if it is duplicated."""
    components = _assign_components(docs, shingle_words, max_distance, shard_size)
    key_col = unique_column_name(docs, "key")
    canonical_keys = components.filter("key = first_key").select(
        F.col("key").alias(key_col)
    )
    unique_docs = docs.withColumn(key_col, document_key()).dropDuplicates([key_col])
    return unique_docs.join(canonical_keys, key_col, "semi").drop(key_col)


def link_fingerprints(
    fingerprints: DataFrame, max_distance: int = 3, shard_size: int = 1024
) -> DataFrame:
    """Return edges with the same connected components as all pairs within ``max_distance``.

    Expects distinct ``fingerprint`` values. Each task reduces its matches to a spanning forest, so
    a dense cluster produces a few rows per member rather than all pairs.
    """
    shards = _assign_shards(fingerprints, max_distance, shard_size)
    shard_nodes = shards.groupBy("bucket", "shard", "shards").agg(
        F.sort_array(F.collect_list("fingerprint")).alias("nodes")
    )
    tree_schema = (
        "bucket long, shard long, shards long, nodes array<long>, parents array<int>"
    )
    trees = map_batches(shard_nodes, _build_shard_trees, tree_schema)
    tree_replicas = trees.withColumn(
        "shard", F.explode(F.sequence("shard", F.col("shards") - 1))
    )
    probes = shard_nodes.select("bucket", "shard", F.col("nodes").alias("probes"))
    searches = tree_replicas.join(probes, ["bucket", "shard"]).select(
        "nodes", "parents", "probes"
    )
    return map_batches(
        searches,
        partial(_search_shard_trees, radius=max_distance),
        "one long, other long",
    )


def _compute_fingerprints(texts: pa.Array, width: int) -> Columns:
    words = spaced_words(pc.ascii_lower(texts))
    word_bytes, word_starts = as_bytes(words.strings(), b" ")
    shingle_counts = np.maximum(words.counts - width + 1, np.minimum(words.counts, 1))
    shingle_starts = concat_ranges(words.offsets[:-1], shingle_counts)
    shingle_ends = shingle_starts + np.repeat(
        np.minimum(words.counts, width), shingle_counts
    )
    content = word_bytes.tobytes()
    spans = zip(
        word_starts[shingle_starts].tolist(),
        (word_starts[shingle_ends] - 1).tolist(),
        strict=True,
    )
    hashes = np.array(
        [xxh64_intdigest(content[a:b], _HASH_SEED) for a, b in spans], np.uint64
    )

    offsets = counts_to_offsets(shingle_counts)
    fingerprints = np.zeros(len(texts), np.uint64)
    for bit in range(64):
        bit_counts = row_sums((hashes >> bit) & 1, offsets)
        fingerprints |= (2 * bit_counts > shingle_counts).astype(np.uint64) << bit
    return [fingerprints.view(np.int64)]


def _assign_components(
    docs: DataFrame, shingle_words: int, max_distance: int, shard_size: int
) -> DataFrame:
    """Return ``key``, ``fingerprint``, ``component_id`` and ``first_key`` for each input row."""
    hashed_docs = with_fingerprints(
        docs.select(document_key().alias("key"), "text"), shingle_words
    )
    hashed_docs = materialize(hashed_docs.drop("text"), "fingerprints")
    distinct_fingerprints = hashed_docs.groupBy("fingerprint").agg(
        F.min("key.doc_id").alias("component_id"), F.min("key").alias("first_key")
    )
    distinct_fingerprints = materialize(distinct_fingerprints, "distinct-fingerprints")

    edges = link_fingerprints(
        distinct_fingerprints.select("fingerprint"), max_distance, shard_size
    )
    roots = connected_components(edges).withColumnRenamed("node", "fingerprint")
    nodes = distinct_fingerprints.join(roots, "fingerprint", "left")
    nodes = nodes.withColumn("root", F.coalesce("root", "fingerprint"))
    canonical_ids = nodes.groupBy("root").agg(
        F.min("component_id").alias("component_id"),
        F.min("first_key").alias("first_key"),
    )
    components = lookup_join(
        nodes.select("fingerprint", "root"),
        canonical_ids,
        "root",
        salt_by="fingerprint",
    )
    return lookup_join(
        hashed_docs, components.drop("root"), "fingerprint", salt_by="key"
    )


def _assign_shards(fingerprints: DataFrame, radius: int, shard_size: int) -> DataFrame:
    """Assign fingerprints a ``shard`` (out of ``shards``) in each non-singleton ``bucket``."""
    # More than 2 ** radius fingerprints vary in more than radius bits, so splitting makes progress.
    max_size = max(shard_size * _SHARDS_PER_BUCKET, 2**radius)
    fingerprint = F.col("fingerprint")
    pending = fingerprints.withColumns(
        {"bucket": F.lit(0), "masks": _initial_masks(radius + 1)}
    )
    assignments = []
    while True:
        bucketed = pending.withColumn("mask", F.explode("masks"))
        bucket = F.xxhash64("bucket", "mask", fingerprint.bitwiseAND(F.col("mask")))
        bucketed = materialize(
            bucketed.select(fingerprint, bucket.alias("bucket")), "buckets"
        )
        sizes = bucketed.groupBy("bucket").agg(
            F.count("*").alias("size"),
            F.bit_or(fingerprint).bitwiseXOR(F.bit_and(fingerprint)).alias("varying"),
        )
        sizes = materialize(sizes.filter("size > 1"), "bucket-sizes")
        join_members = partial(
            lookup_join, bucketed, key="bucket", how="inner", salt_by="fingerprint"
        )
        small_buckets = sizes.filter(F.col("size") <= max_size)
        large_buckets = sizes.filter(F.col("size") > max_size)
        num_shards = F.ceil(F.col("size") / shard_size).alias("shards")
        assignments.append(join_members(small_buckets.select("bucket", num_shards)))
        if large_buckets.isEmpty():
            break
        masks = _split_into_masks(F.col("varying"), radius + 1).alias("masks")
        pending = join_members(large_buckets.select("bucket", masks))
    shard = F.pmod(F.xxhash64(fingerprint), F.col("shards"))
    return reduce(DataFrame.unionByName, assignments).withColumn("shard", shard)


def _initial_masks(num_masks: int) -> Column:
    """Distribute all 64 bits round-robin across ``num_masks`` masks."""
    masks = [
        sum(1 << bit for bit in range(start, 64, num_masks))
        for start in range(num_masks)
    ]
    return F.lit(np.array(masks, np.uint64).view(np.int64))


def _split_into_masks(bits: Column, num_masks: int) -> Column:
    """Distribute the set bits of a long round-robin across ``num_masks`` masks."""
    set_bits = F.filter(_initial_masks(64), lambda bit: bits.bitwiseAND(bit) != 0)

    def build_mask(mask_index: int) -> Column:
        mask_bits = F.filter(set_bits, lambda _, index: index % num_masks == mask_index)
        return F.aggregate(
            mask_bits, F.lit(0).cast("long"), lambda acc, bit: acc.bitwiseOR(bit)
        )

    return F.array(*map(build_mask, range(num_masks)))


def _flatten_fingerprints(lists: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened fingerprints as uint64 and the length of each list."""
    return lists.flatten().to_numpy().view(np.uint64), lists.value_lengths().to_numpy()


def _split_batch(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    for row_slice in row_slices(
        batch["nodes"].value_lengths().to_numpy(), _NODES_AT_ONCE
    ):
        yield batch[row_slice]


def _build_shard_trees(batch: pa.RecordBatch) -> Iterator[Columns]:
    for shards in _split_batch(batch):
        nodes, sizes = _flatten_fingerprints(shards["nodes"])
        parents = pa.ListArray.from_arrays(
            counts_to_offsets(sizes), build_trees(nodes, sizes)
        )
        yield *shards.columns, parents


def _search_shard_trees(batch: pa.RecordBatch, radius: int) -> Iterator[Columns]:
    for searches in _split_batch(batch):
        (nodes, sizes), (probes, counts) = _flatten_fingerprints(
            searches["nodes"]
        ), _flatten_fingerprints(searches["probes"])
        parents = searches["parents"].flatten().to_numpy()
        fingerprints, inverse = np.unique(
            np.append(nodes, probes).view(np.int64), return_inverse=True
        )
        roots = np.arange(len(fingerprints))
        for probe_indices, node_indices in search_trees(
            nodes, parents, sizes, probes, counts, radius
        ):
            roots = _union_sets(
                roots, inverse[len(nodes) + probe_indices], inverse[node_indices]
            )
        is_child = roots != np.arange(len(fingerprints))
        yield fingerprints[is_child], fingerprints[roots[is_child]]


def _union_sets(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Union each pair's sets, compressing paths so every element points to its set's minimum."""
    while (is_disjoint := roots[left] != roots[right]).any():
        left = roots[left[is_disjoint]]
        right = roots[right[is_disjoint]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while (roots != (grandparents := roots[roots])).any():
            roots = grandparents
    return roots
