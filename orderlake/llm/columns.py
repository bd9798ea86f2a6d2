"""Column expressions and sampling helpers shared by several operators."""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def unique_column_name(df: DataFrame, name: str) -> str:
    """Append underscores to ``name`` until it no longer collides with a column of ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def document_key() -> Column:
    """Return a key identifying a document across scans and joins, even for null or duplicate ids."""
    return F.struct("doc_id", F.xxhash64("text").alias("text_hash"))


def bind(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once even if a lambda uses it per element."""
    return F.transform(F.array(value), lambda x: func(x))[0]


def divide_or_zero(numerator: Column, denominator: Column) -> Column:
    """Divide two counts, returning 0 when both are 0."""
    return numerator / F.greatest(denominator, F.lit(1))


def in_fold(folds: int, fold: int) -> Column:
    """Check whether ``crc32(string(doc_id)) % folds == fold``. A null id belongs to no fold."""
    return (F.crc32(F.col("doc_id").cast("string")) % folds).eqNullSafe(fold)


def deterministic_sample(df: DataFrame, size: int) -> DataFrame:
    """Sample at most ``size`` rows by row hash, so the result is reproducible across runs.

    Rows are prefiltered by a hash threshold; otherwise every task would send ``size`` rows.
    """
    row_hash = F.xxhash64(*df.columns)
    fraction = (size + 6 * math.sqrt(size) + 20) / max(df.count(), 1)
    return (
        df.filter(row_hash / 2.0**64 + 0.5 <= fraction)
        .orderBy(row_hash, *df.columns)
        .limit(size)
    )
