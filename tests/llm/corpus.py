"""Small synthetic text corpora for tests."""

from __future__ import annotations

import random
import re
import string
from collections.abc import Iterable
from functools import cache

from pyspark.sql import DataFrame, SparkSession

_SYLLABLES = "ba de fi go hu ka lé mi no pü ra se ti vo zu".split()
_ASCII_LOWERCASE_TABLE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\v\f\r",
    "one",
    "Two WORDS",
    "END end \x00 nul\x1f\x85\xa0space",
    "İstanbul ẞ ΣΊΣΥΦΟΣ 😀😀 e\u0301 日本語のテキスト “quoted” — it's",
    "x" * 300 + " " + "x" * 301,
    "la " * 400,
]


def generate_text(seed: int, num_words: int) -> str:
    """Generate words of one to three syllables, deterministically for a given seed."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 3))) for _ in range(num_words)
    )


@cache
def long_text() -> str:
    """Return a text that exceeds the operators' block size."""
    return generate_text(10**9, 220_000)


def split_words(text: str | None, lower: bool = False) -> list[str]:
    """Split text on ASCII whitespace, optionally lowercasing ASCII letters."""
    return re.findall(
        r"[^\x20\x09-\x0d]+",
        (text or "").translate(_ASCII_LOWERCASE_TABLE if lower else {}),
    )


def make_documents_df(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Create a DataFrame of documents with sequential IDs starting at 0."""
    return make_df(spark, enumerate(texts))


def make_df(
    spark: SparkSession, rows: Iterable[tuple], schema="doc_id long, text string"
):
    """Create a two-partition DataFrame, to cover rows in both the same and different batches."""
    return spark.createDataFrame(list(rows), schema).coalesce(2)


def collect_by_doc_id(df: DataFrame, column: str | None = None) -> dict:
    """Map each doc_id to its value in ``column``, or to the whole row if no column is given."""
    return {row.doc_id: row[column] if column else row for row in df.collect()}
