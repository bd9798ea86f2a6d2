"""Pack pieces of tokenized documents into as few training sequences as possible.

Packing is planned on a histogram of piece lengths, which has one entry per possible length
regardless of corpus size. The pieces are then ranked by length using range partitioning, and each
piece's position is looked up in the plan. This packs the corpus globally while spreading a heavily
skewed length across many tasks.
"""

from __future__ import annotations

import logging

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlake.llm.columns import unique_column_name
from orderlake.llm.linear_grouping import plan_packing
from orderlake.llm.tasks import ship_library
from orderlake.operators.ranking import with_running_totals
from orderlake.sources.scratch import materialize

log = logging.getLogger(__name__)

LARGE_SHARE = 1 / 3
GROUPS = 128


def with_sequence_positions(
    pieces: DataFrame,
    capacity: int,
    large_share: float = LARGE_SHARE,
    num_groups: int = GROUPS,
) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to rows with a ``doc_id``, ``piece`` and ``length``.

    Pieces in a sequence are contiguous from offset 0. Equal-length pieces are assigned in id order,
    and duplicate rows each get their own position. Raises ``ValueError`` if a length is null or not
    between 1 and ``capacity``. See ``plan_packing`` for the other parameters.
    """
    row_id = unique_column_name(pieces, "number")
    position = unique_column_name(pieces, "place")
    # Materialize so that every downstream read sees the same row ids.
    pieces = materialize(
        pieces.withColumn(row_id, F.monotonically_increasing_id()), "pieces"
    )
    histogram = np.zeros(capacity + 1, np.int64)
    valid_length = F.when(F.col("length").between(1, capacity), F.col("length"))
    for length, count in pieces.groupBy(valid_length).count().collect():
        if length is None:
            raise ValueError(f"{count} pieces have no length from 1 to {capacity}")
        histogram[length] = count
    plan = plan_packing(histogram, large_share, num_groups)
    min_sequences = -(-int(histogram @ np.arange(capacity + 1)) // capacity)
    log.info(
        "Packed into %d sequences; the tokens alone would fill %d",
        plan.bins,
        min_sequences,
    )

    ship_library(pieces.sparkSession)
    broadcast_plan = pieces.sparkSession.sparkContext.broadcast(plan)

    @F.arrow_udf("sequence_id long, offset long")
    def lookup_positions(ranks: pa.Array, lengths: pa.Array) -> pa.Array:
        positions = broadcast_plan.value.places(ranks.to_numpy(), lengths.to_numpy())
        return pa.StructArray.from_arrays(positions, ["sequence_id", "offset"])

    order = ["length", "doc_id", "piece", row_id]
    ranked = with_running_totals(
        pieces.select(*order, F.lit(1).alias("pieces")), order, ["pieces"]
    )
    positions = ranked.select(
        row_id, lookup_positions("pieces_before", "length").alias(position)
    )
    columns = {name: F.col(position)[name] for name in ("sequence_id", "offset")}
    return pieces.join(positions, row_id).withColumns(columns).drop(row_id, position)


def assemble_sequences(packed_pieces: DataFrame) -> DataFrame:
    """Return one row per ``sequence_id`` with its token ``ids`` and piece start ``offsets``."""
    pieces = F.sort_array(F.collect_list(F.struct("offset", "ids")))
    return packed_pieces.groupBy("sequence_id").agg(
        F.flatten(pieces["ids"]).alias("ids"), pieces["offset"].alias("offsets")
    )
