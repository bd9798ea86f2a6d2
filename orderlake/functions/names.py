"""Normalize export column names to the warehouse naming convention."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Maps special characters in export column names to their warehouse replacements.
NAME_REPLACEMENTS = {" ": "_", "%": "Percent", "$": "Amount"}


def normalize_column_name(name: str) -> str:
    """Replace special characters and lowercase, e.g. 'Discount %' becomes 'discount_percent'."""
    return name.translate(str.maketrans(NAME_REPLACEMENTS)).lower()


def clean_name(column: str) -> Column:
    """Apply ``NAME_REPLACEMENTS`` to a column's values, preserving case."""
    name = F.col(quoted(column))
    for character, replacement in NAME_REPLACEMENTS.items():
        name = F.replace(name, F.lit(character), F.lit(replacement))
    return name


def quoted(name: str) -> str:
    """Backtick-quote a column name so that Spark treats any special characters literally."""
    escaped = name.replace("`", "``")
    return f"`{escaped}`"
