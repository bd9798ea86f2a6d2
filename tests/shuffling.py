"""Test helpers for counting shuffles of full order lines or fact rows in a job's writes."""

from __future__ import annotations

import io
import re
import threading
from collections.abc import Iterator
from contextlib import contextmanager, redirect_stdout

import pytest
from pyspark.sql import DataFrameWriter

_SHUFFLE_PATTERN = re.compile(r"\(\d+\) Exchange\nInput \[\d+\]: (.*)\nArguments: (.*)")
_stdout_lock = threading.Lock()


def get_shuffle_partitionings(df, column: str = "shipping_cost") -> list[str]:
    """Return the partitioning of each planned shuffle whose input includes ``column``."""
    with _stdout_lock, redirect_stdout(io.StringIO()) as plan:
        df.explain("formatted")
    return [
        partitioning
        for inputs, partitioning in _SHUFFLE_PATTERN.findall(plan.getvalue())
        if f"{column}#" in inputs
    ]


@contextmanager
def shuffles_of(column: str = "shipping_cost") -> Iterator[list[str]]:
    """Yield a list that collects ``get_shuffle_partitionings`` for each Parquet write in the block."""
    partitionings = []
    original_parquet = DataFrameWriter.parquet

    def record_and_write(writer: DataFrameWriter, *args, **kwargs) -> None:
        partitionings.extend(get_shuffle_partitionings(writer._df, column))
        original_parquet(writer, *args, **kwargs)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(DataFrameWriter, "parquet", record_and_write)
        yield partitionings
