"""Unigram baseline for language models: exact word frequencies with add-one smoothing.

The vocabulary grows with the corpus, so only the most frequent words are broadcast. They make up
most of any text and are looked up map-side. The remaining words are joined to their counts; they
are rare by definition, so none of them is a hot key.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial
from hashlib import sha256

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlake.llm.arrays import counts_to_offsets, row_sums, sum_counts_by_key
from orderlake.llm.tasks import Columns, map_batches, with_text_metrics
from orderlake.llm.texts import BLOCK_BYTES, iter_text_blocks, spaced_words
from orderlake.sources.scratch import materialize

# Longer words are compared by their SHA-256 digest, which bounds the size of the broadcast.
_MAX_WORD_LENGTH = 64
# Words are lowercased, so they cannot collide with this token.
_END_TOKEN = "END"
_BANDS_PER_DOUBLING = 4


def unigram_scores(
    docs: DataFrame, is_training: Column, max_broadcast_words: int = 200_000
) -> DataFrame:
    """Score every row using word counts from the rows where ``is_training`` is true.

    Texts are split on ASCII whitespace, ASCII-lowercased and terminated with an end token; a null
    or empty text has only that token. The result has all columns of ``docs`` except ``text``, plus
    ``n_tokens``, ``n_known`` (seen in training), ``train_tokens`` and ``unigram_score``: the sum of
    log10((count + 1) / (train_tokens + distinct training tokens + 1)). ``max_broadcast_words``
    limits the size of the broadcast and does not affect the results.
    """
    flagged = docs.select("text", is_training.eqNullSafe(True).alias("training"))
    partial_counts = map_batches(
        flagged, _count_words, "word string, n long, n_anywhere long"
    )
    vocabulary = partial_counts.groupBy("word").agg(
        *(F.sum(n).alias(n) for n in ("n", "n_anywhere"))
    )
    vocabulary = materialize(vocabulary, "vocabulary")
    train_tokens, vocab_size = vocabulary.agg(
        F.zeroifnull(F.sum("n")), F.count_if(F.col("n") > 0)
    ).first()
    common = docs.sparkSession.sparkContext.broadcast(
        _most_frequent_words(vocabulary, max_broadcast_words)
    )

    df = docs.select(F.struct("*").alias("row"), "text")
    df = df.withColumn("row", F.col("row").dropFields("text"))
    schema = "n_tokens long, n_known long, logs double, rare array<string>"
    df = with_text_metrics(
        df, partial(_lookup_word_counts, common=common), schema, 2 * BLOCK_BYTES
    )
    # Materialize so that both sides of the join see the same generated row ids.
    df = df.drop("text").withColumn("number", F.monotonically_increasing_id())
    df = materialize(df, "words")
    rare_stats = (
        df.select("number", F.explode("rare").alias("word"))
        .join(vocabulary.filter("n > 0"), "word")
        .groupBy("number")
        .agg(
            F.count("*").alias("rare_known"),
            F.sum(F.log10(F.col("n") + 1)).alias("rare_logs"),
        )
    )
    log_count_sum = F.col("logs") + F.zeroifnull("rare_logs")
    scored_row = (
        F.col("row")
        .withField("n_tokens", F.col("n_tokens"))
        .withField("n_known", F.col("n_known") + F.zeroifnull("rare_known"))
        .withField("train_tokens", F.lit(train_tokens).cast("long"))
        .withField(
            "unigram_score",
            log_count_sum - F.col("n_tokens") * np.log10(train_tokens + vocab_size + 1),
        )
    )
    return (
        df.join(rare_stats, "number", "left")
        .select(scored_row.alias("row"))
        .select("row.*")
    )


def _most_frequent_words(vocabulary: DataFrame, limit: int) -> pa.Table:
    """Return up to ``limit`` words from the highest frequency bands.

    Banding avoids a sort, which would collect the top words from every task.
    """
    band = F.floor(F.log2("n_anywhere") * _BANDS_PER_DOUBLING)
    min_band = math.inf
    for band_index, word_count in sorted(
        vocabulary.groupBy(band).count().collect(), reverse=True
    ):
        if word_count > limit:
            break
        min_band, limit = band_index, limit - word_count
    return (
        vocabulary.filter(band >= min_band)
        .select("word", "n")
        .toArrow()
        .combine_chunks()
    )


def _tokenize(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return the flattened tokens and the offsets of each text."""
    end_token, space = (pa.scalar(text, texts.type) for text in (_END_TOKEN, " "))
    words = spaced_words(
        pc.binary_join_element_wise(pc.ascii_lower(texts), end_token, space)
    )
    tokens, is_long = words.strings(), words.sizes > _MAX_WORD_LENGTH
    if is_long.any():
        digests = [
            f" {sha256(word.as_buffer()).hexdigest()}"
            for word in tokens.filter(is_long)
        ]
        tokens = pc.replace_with_mask(
            tokens, pa.array(is_long), pa.array(digests, tokens.type)
        )
    return tokens, words.offsets


def _count_words(batch: pa.RecordBatch) -> Iterator[Columns]:
    def iter_occurrences(training_mask: np.ndarray) -> Iterator[tuple]:
        for texts in iter_text_blocks(batch["text"]):
            tokens, offsets = _tokenize(texts)
            block_mask, training_mask = np.split(training_mask, [len(texts)])
            yield tokens, np.repeat(block_mask, np.diff(offsets)), np.ones(
                len(tokens), bool
            )

    yield sum_counts_by_key(
        iter_occurrences(batch["training"].to_numpy(zero_copy_only=False))
    )


def _lookup_word_counts(texts: pa.Array, common: Broadcast) -> Columns:
    tokens, offsets = _tokenize(texts)
    counts = common.value["n"].take(pc.index_in(tokens, common.value["word"]))
    is_rare = counts.is_null().to_numpy()
    counts = counts.fill_null(0).to_numpy()
    rare_words = pa.ListArray.from_arrays(
        counts_to_offsets(is_rare)[offsets], tokens.filter(is_rare)
    )
    n_known = row_sums(counts > 0, offsets, np.int64)
    return (
        np.diff(offsets),
        n_known,
        row_sums(np.log10(counts + 1), offsets),
        rare_words,
    )
