"""Fault injection for simulating a crash at a specific step of a job."""

from __future__ import annotations

import itertools
from collections.abc import Iterator
from contextlib import contextmanager

import pytest

from orderlake.sources.files import FileStore


@contextmanager
def stopped_before(target: str, moves_before: int = 0) -> Iterator[None]:
    """Fail a file move whose destination contains ``target``, and expect the block to raise.

    The first ``moves_before`` matching moves succeed. Committing new rows to a table and
    archiving an export both use file moves.
    """
    original_move = FileStore.move
    match_counter = itertools.count()

    def move_or_fail(store: FileStore, source: str, destination: str) -> None:
        if target in destination and next(match_counter) >= moves_before:
            raise OSError("stopped on purpose")
        original_move(store, source, destination)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match="on purpose"
    ):
        patch.setattr(FileStore, "move", move_or_fail)
        yield
