"""Text statistics for quality filtering, computed per row with Spark SQL expressions."""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlake.llm.columns import bind, unique_column_name

REPEAT_WINDOW = 8
STATISTICS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_lines",
    "n_distinct_words",
    "n_stutters",
)

_OTHER_WHITE_SPACE = "\t\n\v\f\r"
_WORD_CHARACTER = r"[^\x20\x09-\x0D]"
_SYMBOL = r"[#*$%&|<>]"


def with_statistics(docs: DataFrame) -> DataFrame:
    """Add the following counts as longs; all are 0 for null or empty text.

    - ``n_words``, ``n_distinct_words``: words delimited by ASCII whitespace
    - ``word_chars``: code points in words
    - ``n_symbols``: occurrences of the characters ``#*$%&|<>``
    - ``n_lines``, ``n_dup_lines``: non-blank lines, and those that duplicate an earlier line
    - ``n_repeat_words``: words covered by an 8-word window that occurs more than once in the text
    - ``n_stutters``: words identical to the previous word
    """
    text = normalized = F.coalesce("text", F.lit(""))
    for character in _OTHER_WHITE_SPACE:
        normalized = F.replace(normalized, F.lit(character), F.lit(" "))

    def build_counts(pieces: Column, lines: Column) -> Column:
        return bind(
            F.array_remove(pieces, ""), partial(_compute_counts, text, pieces, lines)
        )

    non_blank_lines = F.filter(
        F.split(text, "\n"), lambda line: line.rlike(_WORD_CHARACTER)
    )
    counts = bind(
        F.split(normalized, " "),
        lambda pieces: bind(non_blank_lines, partial(build_counts, pieces)),
    )
    # Use explode to evaluate once: unlike a projection, a generator is never inlined downstream.
    temp_col = unique_column_name(docs, "statistics")
    columns = {name: F.col(temp_col)[name].cast("long") for name in STATISTICS}
    return (
        docs.withColumn(temp_col, F.explode(F.array(counts)))
        .withColumns(columns)
        .drop(temp_col)
    )


def _compute_counts(
    text: Column, pieces: Column, lines: Column, words: Column
) -> Column:
    """Build the struct of counts.

    ``pieces`` is the text split on every whitespace character, so it may contain empty strings.
    """
    consecutive_repeats = F.filter(
        words, lambda word, index: word == F.get(words, index - 1)
    )
    return F.struct(
        F.size(words).alias("n_words"),
        (F.length(text) - F.size(pieces) + 1).alias("word_chars"),
        F.regexp_count(text, F.lit(_SYMBOL)).alias("n_symbols"),
        (F.size(lines) - F.size(F.array_distinct(lines))).alias("n_dup_lines"),
        F.when(_may_repeat(words), _count_repeated_words(words))
        .otherwise(0)
        .alias("n_repeat_words"),
        F.size(lines).alias("n_lines"),
        F.size(F.array_distinct(words)).alias("n_distinct_words"),
        F.size(consecutive_repeats).alias("n_stutters"),
    )


def _may_repeat(words: Column) -> Column:
    """Check for duplicate window hashes. Most texts have none and can skip the exact count."""

    def combine_hashes(span: int, hashes: Column) -> Column:
        halves = (
            F.slice(hashes, start, F.size(hashes) - span) for start in (1, 1 + span)
        )
        return F.zip_with(
            *halves, lambda left, right: F.shiftleft(left, span).bitwiseXOR(right)
        )

    hashes = F.transform(words, lambda word: F.xxhash64(word))
    for power in range(REPEAT_WINDOW.bit_length() - 1):
        hashes = bind(hashes, partial(combine_hashes, 2**power))
    num_windows = F.size(words) - REPEAT_WINDOW + 1
    return F.when(num_windows > 1, F.size(F.array_distinct(hashes)) < num_windows)


def _count_repeated_words(words: Column) -> Column:
    """Count the words in repeated windows, sorting the windows so duplicates are adjacent."""

    def build_window(start: Column) -> Column:
        content = F.array_join(F.slice(words, start, REPEAT_WINDOW), " ")
        return F.struct(content.alias("words"), start.alias("start"))

    windows = F.transform(
        F.sequence(F.lit(1), F.size(words) - REPEAT_WINDOW + 1), build_window
    )
    return bind(
        bind(F.sort_array(windows), _repeated_window_starts), _count_covered_words
    )


def _repeated_window_starts(ordered: Column) -> Column:
    def has_duplicate(window: Column, index: Column) -> Column:
        prev_words, next_words = (
            F.get(ordered, index + step)["words"] for step in (-1, 1)
        )
        return (window["words"] == prev_words) | (window["words"] == next_words)

    return F.sort_array(F.filter(ordered, has_duplicate)["start"])


def _count_covered_words(starts: Column) -> Column:
    """Count the words covered by the windows at ascending ``starts``, counting overlaps once."""

    def count_words(start: Column, index: Column) -> Column:
        return F.least(F.get(starts, index + 1) - start, F.lit(REPEAT_WINDOW))

    return F.aggregate(
        F.transform(starts, count_words), F.lit(0), lambda acc, x: acc + x
    )
