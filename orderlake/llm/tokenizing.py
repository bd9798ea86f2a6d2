"""Tokenize documents and split them into pieces that each fit in one training sequence."""

from __future__ import annotations

import os
import string
import zlib
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from orderlake.llm.arrays import counts_to_offsets, counts_to_row_indices, concat_ranges
from orderlake.llm.tasks import Columns, map_batches
from orderlake.llm.texts import iter_text_blocks, spaced_words

# Token ids for a batch of texts: the flattened ids and the token count per text.
TokenIds = tuple[np.ndarray, np.ndarray]

_LETTERS = string.ascii_letters + "".join(
    filter(str.isalpha, map(chr, range(0xC0, 0x100)))
)
_TRAILING_PUNCTUATION = string.punctuation.replace("'", "")
_PROBE_TEXTS = (
    "Größe, MATTERS!? it's 42... à  l'été\tÑandú%\n(x) <|a|> words",
    _LETTERS,
    " a \n",
)
_ENCODE_BATCH_SIZE = 4096


def resolve_tokenizer_path(name: str) -> str:
    """Return the path of a tokenizer file under TOKENIZER_DIR."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def tokenize_pieces(
    docs: DataFrame, tokenizer_path: str, capacity: int, end_id: int
) -> DataFrame:
    """Tokenize documents and return one row per piece.

    The output columns are ``doc_id``, ``piece``, ``start``, ``length``, ``ids_crc32`` and ``ids``.
    ``end_id`` is appended to every document, so a null or empty text yields only that id. Documents
    longer than ``capacity`` ids are split into full pieces and a remainder. ``start`` is the
    piece's token offset in the document, and the checksum covers the ids as little-endian 32-bit
    integers. The tokenizer file is read on the driver and broadcast to the executors.
    """
    encoder = docs.sparkSession.sparkContext.broadcast(Encoder(tokenizer_path))
    texts_df = docs.select("doc_id", "text")
    schema = (
        f"doc_id {dict(texts_df.dtypes)['doc_id']}, "
        "piece int, start long, length long, ids_crc32 long, ids array<int>"
    )
    tokenize_fn = partial(
        _tokenize_batch, encoder=encoder, capacity=capacity, end_id=end_id
    )
    return map_batches(texts_df, tokenize_fn, schema)


class Encoder:
    """Encodes texts to exactly the ids a ``tokenizers`` file defines, adding no special tokens.

    Many tokenizers drop whitespace, fold case and split letters from punctuation. For those, each
    distinct word in a batch is encoded once and plain words go directly to the vocabulary model,
    which is several times faster. Falls back to encoding whole texts if the two methods disagree
    on the probe texts.
    """

    def __init__(self, path: str):
        self._tokenizer = Tokenizer.from_str(Path(path).read_text(encoding="utf-8"))
        self._spellings = {
            ord(letter): self._as_model_reads(letter) for letter in _LETTERS
        }
        probes = pa.array(_PROBE_TEXTS)
        (fast_path_ids,) = self._encode_by_words(probes)
        self.by_words = all(
            map(np.array_equal, fast_path_ids, self._encode_whole(probes))
        )

    def encode(self, texts: pa.Array) -> Iterator[TokenIds]:
        """Return an iterator over the token ids of each block of texts."""
        if self.by_words:
            return self._encode_by_words(texts)
        return map(self._encode_whole, iter_text_blocks(texts))

    def _as_model_reads(self, letter: str) -> str:
        normalizer = self._tokenizer.normalizer
        pre_tokenizer = self._tokenizer.pre_tokenizer
        if normalizer is not None:
            letter = normalizer.normalize_str(letter)
        if pre_tokenizer is not None:
            letter = "".join(
                piece for piece, _ in pre_tokenizer.pre_tokenize_str(letter)
            )
        return letter

    def _encode_by_words(self, texts: pa.Array) -> Iterator[TokenIds]:
        blocks = [
            (words.strings().dictionary_encode(), words.offsets)
            for words in map(spaced_words, iter_text_blocks(texts))
        ]
        vocabularies = [encoded.dictionary for encoded, _ in blocks]
        merged = pa.concat_arrays(vocabularies).dictionary_encode()
        word_tokens = self._encode_words(merged.dictionary)
        starts = counts_to_offsets(word_tokens[1])
        index_maps = np.split(
            merged.indices.to_numpy(), np.cumsum(list(map(len, vocabularies)))[:-1]
        )
        for (encoded, offsets), index_map in zip(blocks, index_maps, strict=True):
            words = index_map[encoded.indices.to_numpy()]
            counts = word_tokens[1][words]
            yield word_tokens[0][concat_ranges(starts[words], counts)], np.diff(
                counts_to_offsets(counts)[offsets]
            )

    def _encode_words(self, words: pa.Array) -> TokenIds:
        """Encode each word as a stem of Latin letters plus a remainder.

        The stem is empty unless the word is only letters and optional trailing punctuation
        (excluding apostrophes).
        """
        is_plain = pc.match_substring_regex(words, rf"^[{_LETTERS}]+[[:punct:]]*$")
        is_plain = pc.and_not(is_plain, pc.match_substring(words, "'"))
        stems = pc.if_else(
            is_plain, pc.ascii_lower(pc.ascii_rtrim(words, _TRAILING_PUNCTUATION)), ""
        )
        remainders = pc.if_else(is_plain, pc.utf8_ltrim(words, _LETTERS), words)
        stems = stems.dictionary_encode()
        remainders = remainders.dictionary_encode()

        parts = self._encode_stems(stems.dictionary), self._encode_whole(
            remainders.dictionary
        )
        ids, counts = map(np.concatenate, zip(*parts, strict=True))
        part_indices = np.column_stack(
            [stems.indices, remainders.indices.to_numpy() + len(stems.dictionary)]
        )
        positions = concat_ranges(
            counts_to_offsets(counts)[part_indices.ravel()],
            counts[part_indices.ravel()],
        )
        return ids[positions], counts[part_indices].sum(axis=1)

    def _encode_stems(self, stems: pa.Array) -> TokenIds:
        tokenize = self._tokenizer.model.tokenize
        translation_table = self._spellings
        return _flatten_token_ids(
            [
                [token.id for token in tokenize(stem.translate(translation_table))]
                for stem in batch
            ]
            for batch in _iter_string_batches(stems)
        )

    def _encode_whole(self, texts: pa.Array) -> TokenIds:
        encode = partial(self._tokenizer.encode_batch_fast, add_special_tokens=False)
        return _flatten_token_ids(
            [encoding.ids for encoding in encode(batch)]
            for batch in _iter_string_batches(texts)
        )


def _iter_string_batches(strings: pa.Array) -> Iterator[list[str]]:
    for start in range(0, len(strings), _ENCODE_BATCH_SIZE):
        yield strings[start : start + _ENCODE_BATCH_SIZE].to_pylist()


def _flatten_token_ids(batches: Iterable[list[list[int]]]) -> TokenIds:
    ids = [np.empty(0, np.int32)]
    counts = [np.empty(0, np.int64)]
    for batch in batches:
        ids.append(np.fromiter(chain.from_iterable(batch), np.int32))
        counts.append(np.fromiter(map(len, batch), np.int64))
    return np.concatenate(ids), np.concatenate(counts)


def _tokenize_batch(
    batch: pa.RecordBatch, encoder: Broadcast, capacity: int, end_id: int
) -> Iterator[Columns]:
    # Each task has one core, so disable the tokenizer's own multithreading.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    row_offset = 0
    for ids, counts in encoder.value.encode(batch["text"]):
        ids, counts = (
            np.insert(ids, np.cumsum(counts), end_id).astype("<i4"),
            counts + 1,
        )
        piece_counts = -(-counts // capacity)
        row_indices = counts_to_row_indices(piece_counts)
        piece_indices = concat_ranges(0, piece_counts)
        starts = piece_indices * capacity
        lengths = np.minimum(counts[row_indices] - starts, capacity)
        offsets = counts_to_offsets(lengths)
        checksums = [zlib.crc32(piece) for piece in np.split(ids, offsets[1:-1])]
        pieces = pa.ListArray.from_arrays(offsets, ids)
        yield batch["doc_id"].take(
            row_offset + row_indices
        ), piece_indices, starts, lengths, checksums, pieces
        row_offset += len(counts)
