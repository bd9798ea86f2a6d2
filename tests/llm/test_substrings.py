import itertools
import random

import pyarrow as pa
import pytest

from orderlake.llm.substrings import (
    MAX_CHUNK,
    MIN_PASSAGE,
    chunk_texts,
    with_repeats_removed,
)
from tests.comparing import values
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    make_documents_df,
    long_text,
    generate_text,
    make_df,
)


def split_into_chunks(*texts: str) -> list[list[bytes]]:
    chunks_per_text = [[] for _ in texts]
    encoded = [text.encode() for text in texts]
    for row, start, end, _ in zip(*chunk_texts(pa.array(texts))):
        chunks_per_text[row].append(encoded[row][start:end])
    return chunks_per_text


def test_chunks_cover_text_on_character_boundaries_regardless_of_batching():
    texts = [text or "" for text in EDGE_CASE_TEXTS] + [
        generate_text(0, 500),
        "😀é日" * 300 + generate_text(1, 9),
    ]
    chunks_per_text = split_into_chunks(*texts)
    assert [
        "".join(chunk.decode() for chunk in chunks) for chunks in chunks_per_text
    ] == texts
    assert chunks_per_text == [split_into_chunks(text)[0] for text in texts]
    assert (
        max(len(chunk) for chunks in chunks_per_text for chunk in chunks)
        <= MAX_CHUNK + 3
    )


def test_insertion_changes_only_nearby_chunks():
    text = generate_text(0, 2000)
    before, after = split_into_chunks(text, f"{text[:500]} inserted {text[500:]}")
    assert sum(map(len, set(after) - set(before))) < 4 * MAX_CHUNK


@pytest.mark.parametrize("pattern", ["-", "=-", "la ", "é", "😀 ", "stutter "])
def test_periodic_text_yields_large_chunks_shared_with_longer_runs(pattern):
    longest_run, *shorter_runs = split_into_chunks(
        *(pattern * repeats for repeats in (50_000, 100, 101, 127, 333))
    )
    assert len(longest_run) < len(b"".join(longest_run)) / (MAX_CHUNK / 2) + 20
    assert all(set(chunks) <= set(longest_run) for chunks in shorter_runs)


def test_shared_passage_with_repeated_words_matches_except_at_boundaries():
    for seed in range(300):
        rng = random.Random(seed)
        words = [
            word
            for word in generate_text(seed, 200).split()
            for _ in range(rng.choice([1, 1, 40]))
        ]
        start = rng.randrange(100)
        passage = " ".join(words[start : start + 100])
        source_chunks, copy_chunks = split_into_chunks(
            " ".join(words),
            f"{generate_text(1000, 20)} {passage} {generate_text(1001, 20)}",
        )
        runs = itertools.groupby(copy_chunks, set(source_chunks).__contains__)
        max_match_bytes = max(
            (len(b"".join(run)) for is_duplicate, run in runs if is_duplicate),
            default=0,
        )
        assert max_match_bytes >= len(passage.encode()) - (2 * MAX_CHUNK + 20)


def test_deduplication_matches_sequential_scan_of_ordered_corpus(spark):
    passages = [generate_text(100 + n, 20 + 15 * n) for n in range(5)]
    texts = [
        f"{generate_text(n, n)} {passages[n % 5]} {generate_text(50 + n, 30)} {passages[n % 3]}"
        for n in range(30)
    ]
    texts += [text or "" for text in EDGE_CASE_TEXTS]
    seen, expected = set(), {}

    def check_and_mark_seen(chunk: bytes) -> bool:
        return chunk in seen or bool(seen.add(chunk))

    for doc_id, chunks in enumerate(split_into_chunks(*texts)):
        runs = [
            (is_duplicate, b"".join(run))
            for is_duplicate, run in itertools.groupby(chunks, check_and_mark_seen)
        ]
        retained_runs = [
            run
            for is_duplicate, run in runs
            if not is_duplicate or len(run) < MIN_PASSAGE
        ]
        expected[doc_id] = b"".join(retained_runs).decode()
    reordered_df = make_df(
        spark, sorted(enumerate(texts), key=lambda row: row[0] * 7 % 11)
    )
    assert collect_by_doc_id(with_repeats_removed(reordered_df), "text") == expected


def test_keeps_only_first_occurrence_of_passage(spark):
    passage = generate_text(999, 51)
    texts_with_passage = [
        f"{generate_text(n, 40)} {passage} {generate_text(500 + n, 40)}"
        for n in range(200)
    ]
    texts = [*texts_with_passage, f"{long_text()} {passage}", generate_text(777, 3000)]
    result = collect_by_doc_id(with_repeats_removed(make_documents_df(spark, texts)))
    assert [
        doc_id for doc_id, row in sorted(result.items()) if not row.removed_bytes
    ] == [0, 201]
    for doc_id, row in result.items():
        assert len(row.text.encode()) + row.removed_bytes == len(texts[doc_id].encode())
        assert (passage in row.text) == (doc_id == 0)


def test_duplicate_rows_count_as_one_document_and_null_ids_sort_first(spark):
    text_a = generate_text(1, 100)
    text_b = generate_text(2, 100)
    rows = [
        (1, text_a),
        (2, text_b),
        (3, None),
        (1, text_a),
        (None, text_b),
        (4, text_a),
    ]
    result = values(with_repeats_removed(make_df(spark, rows)), "doc_id", "text")
    assert result == [
        (None, text_b),
        (1, text_a),
        (1, text_a),
        (2, ""),
        (3, None),
        (4, ""),
    ]
