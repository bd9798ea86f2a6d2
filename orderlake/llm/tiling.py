"""Greedy string tiling by running Karp-Rabin matching (Wise, 1993)."""

from __future__ import annotations

import heapq
from collections import defaultdict
from collections.abc import Iterator, Sequence
from typing import NamedTuple

_BASE = 1_000_003
_MODULUS = (1 << 61) - 1
_FIRST_SEARCH_LENGTH = 16


class Tile(NamedTuple):
    """A match of ``length`` tokens, with its start offsets in the item and the text."""

    item_start: int
    text_start: int
    length: int


def greedy_tiles(
    item: Sequence[int], text: Sequence[int], min_match: int
) -> list[Tile]:
    """Find tiles by repeatedly marking the longest match of at least ``min_match`` unmarked tokens.

    Tiles never overlap and may appear in any order. Ties on length are broken by the earliest
    start in the item, then by the earliest start in the text.
    """
    item_marks = bytearray(len(item))
    text_marks = bytearray(len(text))
    tiles = []
    search_length = max(_FIRST_SEARCH_LENGTH, min_match)
    while True:
        queue = list(
            _maximal_matches(item, text, item_marks, text_marks, search_length)
        )
        heapq.heapify(queue)
        while queue:
            neg_length, i, t = heapq.heappop(queue)
            length = -neg_length
            unmarked = list(
                _unmarked_runs(item_marks[i : i + length], text_marks[t : t + length])
            )
            if unmarked == [(0, length)]:
                item_marks[i : i + length] = text_marks[t : t + length] = b"\1" * length
                tiles.append(Tile(i, t, length))
                continue
            for offset, run_length in unmarked:
                if run_length >= search_length:
                    heapq.heappush(queue, (-run_length, i + offset, t + offset))
        if search_length == min_match or bytes(min_match) not in item_marks:
            return tiles
        search_length = max(search_length // 2, min_match)


def _maximal_matches(
    item: Sequence[int],
    text: Sequence[int],
    item_marks: bytes,
    text_marks: bytes,
    search_length: int,
) -> Iterator[tuple[int, int, int]]:
    """Yield (-length, item start, text start) for maximal unmarked matches >= ``search_length``."""

    def is_unmarked_match(i: int, t: int) -> bool:
        in_bounds = 0 <= i < len(item) and 0 <= t < len(text)
        return in_bounds and item[i] == text[t] and not (item_marks[i] or text_marks[t])

    starts_by_hash = defaultdict(list)
    for i, digest in _rolling_hashes(item, item_marks, search_length):
        starts_by_hash[digest].append(i)
    for t, digest in _rolling_hashes(text, text_marks, search_length):
        for i in starts_by_hash.get(digest, ()):
            if is_unmarked_match(i - 1, t - 1):
                continue
            length = 0
            while is_unmarked_match(i + length, t + length):
                length += 1
            if length >= search_length:
                yield -length, i, t


def _rolling_hashes(
    tokens: Sequence[int], marks: bytes, width: int
) -> Iterator[tuple[int, int]]:
    """Yield the start offset and Karp-Rabin hash of every window of unmarked tokens."""
    outgoing_factor = pow(_BASE, width, _MODULUS)
    digest = run_length = 0
    for position, token in enumerate(tokens):
        if marks[position]:
            digest = run_length = 0
            continue
        run_length += 1
        outgoing_term = (
            tokens[position - width] * outgoing_factor if run_length > width else 0
        )
        digest = (digest * _BASE + token - outgoing_term) % _MODULUS
        if run_length >= width:
            yield position - width + 1, digest


def _unmarked_runs(item_marks: bytes, text_marks: bytes) -> Iterator[tuple[int, int]]:
    """Yield the start and length of each run that is unmarked in both the item and the text."""
    start = 0
    for run in bytes(map(max, item_marks, text_marks)).split(b"\1"):
        if run:
            yield start, len(run)
        start += len(run) + 1
