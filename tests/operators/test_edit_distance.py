import random
from itertools import combinations

import pytest

from orderlake.operators import edit_distance as similarity
from orderlake.operators.edit_distance import close_texts, pairs_within_two_edits
from tests.brute_force import edit_distance
from tests.comparing import values
from tests.rows import make_df

ALPHABET = "abé😀"


def add_typos(rng: random.Random, text: str) -> str:
    for _ in range(rng.randrange(3)):
        pos = rng.randrange(len(text) + 1)
        text = text[:pos] + rng.choice(["", *ALPHABET]) + text[pos + rng.randrange(2) :]
    return text


@pytest.mark.parametrize("sizes", [(0, 1, 2, 3, 8), (47, 48, 49, 50, 51), (70, 101)])
def test_pairs_within_two_edits_matches_brute_force(spark, sizes):
    rng, rows, expected = random.Random(0), [], set()
    for size in sizes:
        original = "".join(rng.choices(ALPHABET, k=size))
        texts = {f"{size}/{i:02}": add_typos(rng, original) for i in range(25)}
        rows += [
            (label, text, block)
            for label, text in texts.items()
            for block in (size, ~size)
        ]
        expected |= {
            (a, b, edit_distance(texts[a], texts[b])) for a, b in combinations(texts, 2)
        }

    texts = make_df(spark, "label string, text string, block int", rows)
    pairs_df = pairs_within_two_edits(texts, "label", "text", "block")
    assert values(pairs_df) == sorted(pair for pair in expected if pair[2] <= 2)


def test_matches_two_edits_at_any_position(spark):
    def generate_single_edits(text: str) -> set[str]:
        positions = range(len(text) + 1)
        edits = [("", 1), ("\n", 0), ("😀", 1)]
        return {
            text[:pos] + inserted + text[pos + num_deleted :]
            for pos in positions
            for inserted, num_deleted in edits
        }

    original = "abcdefghijklmno"
    variants = {
        variant
        for single_edit in generate_single_edits(original)
        for variant in generate_single_edits(single_edit)
    }
    rows = [
        row for text in variants for row in (("", original, text), (text, text, text))
    ]
    texts_df = make_df(spark, "label string, text string, block string", rows)
    pairs_df = pairs_within_two_edits(texts_df, "label", "text", "block")
    assert values(pairs_df, "label_b") == sorted(variants)


def test_deduplicates_texts_before_similarity_search(spark, monkeypatch, either_join):
    input_counts = []

    def spy_close_texts(df):
        input_counts.append(df.count())
        return close_texts(df)

    monkeypatch.setattr(similarity, "close_texts", spy_close_texts)
    rows = [(f"{i:03}", "annabel", "x") for i in range(400)] + [("z", "anabel", "x")]
    texts_df = make_df(spark, "label string, text string, block string", rows)
    pairs_df = pairs_within_two_edits(texts_df, "label", "text", "block")
    assert values(pairs_df.groupBy("distance").count()) == [
        (0, 79_800),
        (1, 400),
    ] and input_counts == [2]


def test_finds_all_pairs_when_all_texts_share_a_signature(spark):
    texts_df = make_df(
        spark, "text string, block int", [(chr(0x4E00 + n), 0) for n in range(600)]
    )
    assert close_texts(texts_df).count() == 600 * 599 // 2
