"""Train a context-mixing model on a whole corpus, and score texts by how well it predicts them.

Spark counts byte 5-grams, and all training uses that table. It is aggregated into the predictors'
hashed bit counts, then one mixer is trained online per shard and their weights are averaged. The
broadcast size is fixed and independent of the corpus size.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlake.llm.arrays import splitmix64_mix, sum_counts_by_key
from orderlake.llm.context_mixing import (
    ORDERS,
    NUM_PARAMETERS,
    Coder,
    ContextMixer,
    extract_byte_ngrams,
    initial_parameters,
    context_with_sentinel,
)
from orderlake.llm.tasks import Columns, map_batches, with_text_metrics
from orderlake.llm.texts import BLOCK_BYTES, iter_text_blocks
from orderlake.sources.scratch import staging

# Prime, so that every byte of a context affects its hash slot. Each slot takes eight bytes.
NUM_SLOTS = 4_000_037

_NGRAMS_PER_SHARD = 200_000


def fit_language_model(docs: DataFrame, slots: int = NUM_SLOTS) -> ContextMixer:
    """Fit the model on every byte of every row. With no rows, each bit has probability 0.5."""
    partial_counts = map_batches(
        docs.select("text"), _count_ngrams, "gram long, n long"
    )
    with staging(docs.sparkSession, "grams") as stage:
        ngrams = stage(partial_counts.groupBy("gram").agg(F.sum("n").alias("n")))
        bit_counts = _count_bits(ngrams, slots)
        return ContextMixer(bit_counts, _train_averaged_mixer(ngrams, bit_counts))


def with_model_scores(docs: DataFrame, model: ContextMixer) -> DataFrame:
    """Add ``log10_probability`` and ``bits_per_byte``, scoring each text independently.

    ASCII letters are lowercased. The end of a text is encoded as one extra byte, so a null or empty
    text is scored on that byte alone.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)
    # Each task gets a copy of this cache and lazily creates its own coder.
    coder_cache = []

    def score_texts(texts: pa.Array) -> Columns:
        if not coder_cache:
            coder_cache.append(Coder(broadcast_model.value))
        bits = coder_cache[0].bits(texts)
        return -bits * math.log10(2), bits / (pc.binary_length(texts).to_numpy() + 1)

    schema = "log10_probability double, bits_per_byte double"
    return with_text_metrics(docs, score_texts, schema, block_bytes=2 * BLOCK_BYTES)


def _count_ngrams(batch: pa.RecordBatch) -> Iterator[Columns]:
    block_counts = (
        np.unique(extract_byte_ngrams(texts)[0], return_counts=True)
        for texts in iter_text_blocks(batch["text"])
    )
    yield sum_counts_by_key(
        (pa.array(ngrams), counts) for ngrams, counts in block_counts
    )


def _count_bits(ngrams: DataFrame, slots: int) -> np.ndarray:
    """Count, for each slot, the zeros and ones that follow the contexts hashed to it."""
    contexts = F.explode(
        F.array(*(context_with_sentinel(F.col("gram"), order) for order in ORDERS))
    )
    # Index into the flattened counts: 2 * context slot + bit.
    flat_index = F.expr("shiftright(context, later_bits)") % (2 * slots)
    totals = (
        ngrams.select(contexts.alias("context"), "n")
        .groupBy("context")
        .agg(F.sum("n").alias("n"))
        .withColumn("later_bits", F.explode(F.sequence(F.lit(0), F.lit(7))))
        .groupBy(flat_index.cast("int").alias("cell"))
        .agg(F.sum("n").cast("float").alias("n"))
        .toArrow()
    )
    counts = np.zeros(2 * slots, np.float32)
    counts[totals["cell"].to_numpy()] = totals["n"].to_numpy()
    return counts.reshape(slots, 2)


def _train_averaged_mixer(ngrams: DataFrame, bit_counts: np.ndarray) -> np.ndarray:
    """Train one mixer per n-gram shard and average the parameters, weighted by n-gram count."""
    broadcast_counts = ngrams.sparkSession.sparkContext.broadcast(bit_counts)

    def train_shard(shard: pa.Table) -> pa.Table:
        shard_ngrams = shard["gram"].to_numpy()
        occurrences = shard["n"].to_numpy()
        permutation = np.argsort(splitmix64_mix(shard_ngrams.astype(np.uint64)))
        mixer = ContextMixer(broadcast_counts.value, initial_parameters())
        mixer.learn(shard_ngrams[permutation], occurrences[permutation])
        weight = np.full(NUM_PARAMETERS, occurrences.sum())
        return pa.table(
            {"place": np.arange(NUM_PARAMETERS), "value": mixer.parameters, "n": weight}
        )

    num_shards = ngrams.count() // _NGRAMS_PER_SHARD + 1
    shard_params = ngrams.groupBy(F.pmod(F.xxhash64("gram"), num_shards)).applyInArrow(
        train_shard, "place long, value float, n long"
    )
    means = (
        shard_params.groupBy("place")
        .agg(F.expr("sum(value * n) / sum(n) AS value"))
        .toArrow()
    )
    broadcast_counts.destroy()
    parameters = initial_parameters()
    parameters[means["place"].to_numpy()] = means["value"].to_numpy()
    return parameters
