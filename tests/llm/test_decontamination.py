import random

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from orderlake.llm.decontamination import (
    _find_block_leaks,
    _SeedIndex,
    contamination_report,
    drop_contaminated,
    find_leaks,
)
from orderlake.llm.tiling import greedy_tiles
from tests.comparing import values
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    make_documents_df,
    long_text,
    generate_text,
    make_df,
)

ITEMS_SCHEMA = "item_id long, text string"
tokens_strategy = st.lists(st.integers(0, 2), max_size=45)


def find_tiles_brute_force(item: list, text: list, min_match: int) -> list[tuple]:
    item, text, tiles = list(item), list(text), []
    while True:
        matches = [(0, 0, 0)]
        for i in range(len(item)):
            for j in range(len(text)):
                pairs = zip([*item[i:], "item's end"], [*text[j:], "text's end"])
                matches.append(
                    (-next(n for n, (a, b) in enumerate(pairs) if a != b), i, j)
                )
        neg_length, i, j = min(matches)
        if -neg_length < min_match:
            return tiles
        item[i : i - neg_length], text[j : j - neg_length] = ["used"] * -neg_length, [
            "taken"
        ] * -neg_length
        tiles.append((i, j, -neg_length))


@settings(deadline=None, max_examples=150)
@given(tokens_strategy, tokens_strategy, st.integers(1, 5))
def test_tiling_matches_brute_force(item, text, min_match):
    assert greedy_tiles(item, text, min_match) == find_tiles_brute_force(
        item, text, min_match
    )


def build_seed_index(
    items: list[str], min_match: int, min_coverage: float
) -> _SeedIndex:
    table = pa.table(
        {"item_id": range(len(items)), "text": pa.array(items, pa.string())}
    )
    return _SeedIndex(table, min_match, min_coverage)


@settings(deadline=None, max_examples=300)
@given(
    st.lists(tokens_strategy, max_size=6),
    tokens_strategy,
    st.integers(1, 5),
    st.floats(0.05, 1),
)
def test_seed_and_candidate_pruning_misses_no_leaks(
    items, text, min_match, min_coverage
):
    *item_texts, doc_text = (" ".join(map(str, words)) for words in [*items, text])
    leaks = _find_block_leaks(
        pa.array([doc_text]), build_seed_index(item_texts, min_match, min_coverage)
    )
    covered_counts = [
        sum(tile[2] for tile in find_tiles_brute_force(item, text, min_match))
        for item in items
    ]
    expected = [
        n
        for n, item in enumerate(items)
        if item and covered_counts[n] / len(item) >= min_coverage
    ]
    assert [item_id for _, item_id, _, _ in leaks] == expected


def test_prompt_shared_by_all_items_does_not_cause_matches():
    prompt = "read the question and choose which of the following is right"
    index = build_seed_index(
        [f"{prompt} {generate_text(n, 30)}" for n in range(3000)], 4, 0.5
    )
    assert index.holder_counts.max() < 10
    texts = pa.array(
        [f"{prompt} {generate_text(5000, 30)}", f"{generate_text(7, 10)} so {prompt}"]
    )
    assert [leak[:2] for leak in _find_block_leaks(texts, index)] == [(1, 7)]


@pytest.mark.parametrize("shard_bytes", [200, 1 << 20])
def test_leaks_match_brute_force_for_any_shard_size(spark, shard_bytes):
    rng = random.Random(0)
    items, texts = (
        [rng.choices("abc", k=length) for _ in range(12)] for length in (20, 35)
    )
    benchmark_df = make_df(spark, enumerate(map(" ".join, items)), ITEMS_SCHEMA)
    leaks_df = find_leaks(
        make_documents_df(spark, map(" ".join, texts)),
        benchmark_df,
        shard_bytes=shard_bytes,
    )
    tiles_by_pair = {
        (doc_id, item_id): sorted(find_tiles_brute_force(item, text, 4))
        for doc_id, text in enumerate(texts)
        for item_id, item in enumerate(items)
    }
    expected = {
        pair: tiles
        for pair, tiles in tiles_by_pair.items()
        if sum(t[2] for t in tiles) >= 10
    }
    assert {
        (row.key.doc_id, row.item_id): row.tiles for row in leaks_df.collect()
    } == expected
    assert 0 < len(expected) < len(tiles_by_pair)


def test_detects_reordered_reformatted_and_embedded_items(spark):
    item = generate_text(1, 40)
    words = item.split()
    segments = [" ".join(words[start : start + 8]) for start in range(0, 40, 8)]
    contaminated_texts = [
        f"{long_text()} {item}",
        " and then ".join(reversed(segments)),
        "“" + ",\n".join(words).upper() + "”",
        " ".join(words[:20]),
    ]
    clean_texts = [
        " ".join(words[:19]),
        " ".join(reversed(words)),
        " ".join([segments[0]] * 9),
        *EDGE_CASE_TEXTS,
    ]
    docs = make_documents_df(spark, contaminated_texts + clean_texts)
    edge_case_items = [
        (8, item),
        (7, item),
        (7, item),
        (1, None),
        (2, ""),
        (3, "one"),
        (None, "... !"),
    ]
    leaks_df = find_leaks(docs, make_df(spark, edge_case_items, ITEMS_SCHEMA))

    report = collect_by_doc_id(contamination_report(docs, leaks_df))
    actual = [
        (report[n].coverage, len(report[n].tiles), report[n].item_id) for n in range(4)
    ]
    assert actual == [(1, 1, 7), (1, 5, 7), (1, 1, 7), (0.5, 1, 7)]
    assert report[0].n_items == 2 and report[0].tiles[0].text_start == 220_000
    assert tuple(report[4]) == (4, False, 0, 0.0, None, None)
    assert values(drop_contaminated(docs, leaks_df), "doc_id") == list(
        range(4, len(report))
    )


@pytest.mark.parametrize("items", [[], [(1, None), (2, "too short")]])
def test_finds_no_leaks_without_usable_items(spark, items):
    assert find_leaks(
        make_documents_df(spark, ["too short a b c"]),
        make_df(spark, items, ITEMS_SCHEMA),
    ).isEmpty()
