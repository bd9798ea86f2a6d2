import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from hypothesis import given, settings
from hypothesis import strategies as st

from orderlake.llm.arrays import concat_ranges, row_slices, row_sums
from orderlake.llm.texts import (
    iter_text_blocks,
    ngram_hashes,
    plain_words,
    spaced_words,
)
from tests.llm.corpus import split_words

texts_strategy = st.lists(
    st.none() | st.text(" \t\naAbéÉ😀.", max_size=30), max_size=12
)


def to_word_lists(words) -> list[list[str]]:
    flat_words = words.strings().to_pylist()
    return [
        flat_words[start:end] for start, end in zip(words.offsets, words.offsets[1:])
    ]


@settings(deadline=None)
@given(texts_strategy, st.integers(1, 60))
def test_tokenization_is_independent_of_block_boundaries(texts, block_size):
    blocks = iter_text_blocks(pa.array(texts, pa.string()), block_size)
    actual = [
        words
        for block in blocks
        for words in to_word_lists(spaced_words(pc.ascii_lower(block)))
    ]
    assert actual == [split_words(text, lower=True) for text in texts]


def test_plain_words_lowercases_and_drops_punctuation_unless_requested():
    text = pa.array(["“Größe”—ÉTÉ, ¿x2?!"])
    assert to_word_lists(plain_words(text)) == [["größe", "été", "x2"]]
    with_punctuation = ["“", "größe", "”—", "été", ",", "¿", "x2", "?!"]
    assert to_word_lists(plain_words(text, punctuation=True)) == [with_punctuation]


def test_word_hash_depends_on_every_byte():
    words = ["a" * 40] + ["a" * pos + "b" + "a" * (39 - pos) for pos in range(40)]
    words += ["a" * length for length in range(1, 40)]
    hashes = spaced_words(pa.array([" ".join(words), words[0]])).hashes()
    assert len(set(hashes)) == len(words) and hashes[0] == hashes[-1]


def test_ngram_hashes_respect_text_boundaries_and_word_order():
    words = spaced_words(pa.array(["a b c", "", "a", "b a b"]))
    hashes, offsets = ngram_hashes(words.hashes(), words.offsets, 2)
    assert offsets.tolist() == [0, 2, 2, 2, 4]
    assert hashes[0] == hashes[3] and len(set(hashes)) == 3


def test_ragged_array_helpers_handle_empty_and_oversized_rows():
    assert concat_ranges(np.array([5, 9, 1]), np.array([2, 0, 1])).tolist() == [5, 6, 1]
    assert row_sums(np.array([1, 2, 4]), np.array([0, 0, 2, 3, 3])).tolist() == [
        0,
        3,
        4,
        0,
    ]
    assert list(row_slices(np.array([1, 2, 9, 0, 3]), 3)) == [
        slice(0, 2),
        slice(2, 3),
        slice(3, 5),
    ]
