import random

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from orderlake.llm.bk_trees import build_trees, search_trees
from orderlake.llm.simhash import (
    drop_near_duplicates,
    link_fingerprints,
    near_duplicate_groups,
    with_fingerprints,
)
from tests.comparing import values
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    make_documents_df,
    long_text,
    generate_text,
    make_df,
    split_words,
)


def fingerprint(text: str | None) -> int:
    words = split_words(text, lower=True)
    shingles = [words[start : start + 3] for start in range(len(words) - 2)] or [
        words
    ] * bool(words)
    hashes = np.array(
        [xxh64_intdigest(" ".join(s).encode(), 42) for s in shingles], np.uint64
    )
    return sum(
        1 << bit for bit in range(64) if 2 * ((hashes >> bit) & 1).sum() > len(hashes)
    )


def find_components_brute_force(nodes, edges) -> dict:
    """Map each node to the smallest node in its connected component."""
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            components |= dict.fromkeys(
                merged := components[src] | components[dst], merged
            )
    return {node: min(component) for node, component in components.items()}


def hamming_distance(a: int, b: int) -> int:
    return ((a ^ b) % 2**64).bit_count()


def make_clustered_fingerprints(count: int) -> list[int]:
    """Generate signed 64-bit fingerprints: a dense cluster, a chain of near neighbours, and outliers."""
    rng = random.Random(1)
    centre = chain_value = rng.getrandbits(64)
    fingerprints = {centre ^ (rng.getrandbits(16) << 48) for _ in range(count)}
    for _ in range(count // 10):
        chain_value ^= sum(
            1 << bit for bit in rng.sample(range(64), rng.choice([1, 3, 3, 4]))
        )
        fingerprints |= {chain_value, rng.getrandbits(64)}
    return [value - 2**64 * (value >= 2**63) for value in sorted(fingerprints)]


def test_fingerprints_match_reference_implementation(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        long_text(),
        *(generate_text(seed, seed) for seed in range(12)),
    ]
    actual = collect_by_doc_id(
        with_fingerprints(make_documents_df(spark, texts)), "fingerprint"
    )
    assert [actual[n] % 2**64 for n in range(len(texts))] == list(
        map(fingerprint, texts)
    )


@pytest.mark.parametrize("radius", [0, 3, 20])
def test_bk_tree_search_returns_exactly_the_nodes_within_radius(radius):
    nodes = np.array(make_clustered_fingerprints(200)).view(np.uint64)
    sizes = np.array([1, 99, len(nodes) - 100])
    get_tree_id = lambda index: (index > 0) + (index > 99)
    match_batches = search_trees(
        nodes, build_trees(nodes, sizes), sizes, nodes, sizes, radius
    )
    assert sorted(
        pair for probes, neighbours in match_batches for pair in zip(probes, neighbours)
    ) == [
        (a, b)
        for a in range(len(nodes))
        for b in range(len(nodes))
        if get_tree_id(a) == get_tree_id(b)
        and hamming_distance(int(nodes[a]), int(nodes[b])) <= radius
    ]


def test_bk_tree_siblings_have_distinct_distances_to_parent():
    nodes = np.array(make_clustered_fingerprints(200)).view(np.uint64)
    parents = build_trees(nodes, np.array([len(nodes)]))
    assert len(set(zip(parents, np.bitwise_count(nodes ^ nodes[parents])))) == len(
        nodes
    )


@pytest.mark.parametrize("shard_size", [8, 1024])
def test_splitting_skewed_buckets_preserves_connected_components(spark, shard_size):
    nodes = make_clustered_fingerprints(300)
    edges_df = link_fingerprints(
        make_df(spark, zip(nodes), "fingerprint long"), 3, shard_size
    )
    expected_edges = [
        (a, b) for a in nodes for b in nodes if hamming_distance(a, b) <= 3
    ]
    assert find_components_brute_force(
        nodes, edges_df.collect()
    ) == find_components_brute_force(nodes, expected_edges)


def test_near_duplicate_groups_match_brute_force(spark, no_broadcast):
    near_duplicates = [
        f"{generate_text(seed % 3, 300)} {generate_text(seed, seed % 5)}"
        for seed in range(60)
    ]
    texts = [*near_duplicates, *EDGE_CASE_TEXTS, *["the same text"] * 40]
    fingerprints = list(map(fingerprint, texts))
    ids = range(len(texts))
    edges = [
        (a, b)
        for a in ids
        for b in ids
        if hamming_distance(fingerprints[a], fingerprints[b]) <= 3
    ]
    expected = find_components_brute_force(ids, edges)
    assert (
        collect_by_doc_id(
            near_duplicate_groups(make_documents_df(spark, texts)), "component_id"
        )
        == expected
    )
    assert len(set(expected.values())) < len(set(fingerprints))


def test_deduplication_keeps_one_row_per_group(spark):
    rows = [
        (3, "a b c d"),
        (1, "A b\nc d"),
        (1, "A b\nc d"),
        (5, None),
        (4, ""),
        (None, "other"),
    ]
    deduplicated_df = drop_near_duplicates(
        make_df(spark, [*rows, (1, "same id, other text")])
    )
    assert values(deduplicated_df) == [
        (None, "other"),
        (1, "A b\nc d"),
        (1, "same id, other text"),
        (4, ""),
    ]
