"""A lookup join for large DataFrames whose join keys may be skewed."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlake.operators.placement import LinePartitioner
from orderlake.session import get_shuffle_partitions

_SAMPLE_FRACTION = 0.01
# Split each skewed key into salt buckets about half the size of an average partition.
_SPLITS_PER_TASK = 2


def fits_broadcast(rows: DataFrame) -> bool:
    """Whether Spark's size for these rows is within spark.sql.autoBroadcastJoinThreshold."""
    threshold = (
        rows.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return (
        int(str(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))
        <= threshold
    )


def find_skewed_keys(rows: DataFrame, key: str) -> tuple[list, int]:
    """Return the skewed keys and the number of salt buckets the most frequent one needs.

    Both are estimated from a sample. A wrong estimate affects load balancing, never correctness.
    """
    num_splits = get_shuffle_partitions(rows.sparkSession) * _SPLITS_PER_TASK
    top_counts = (
        rows.select(key)
        .sample(_SAMPLE_FRACTION, seed=0)
        .rollup(key)
        .agg(F.count("*").alias("sampled"))
        .orderBy(F.desc("sampled"))
        .take(num_splits + 1)
    )
    total = top_counts[0].sampled if top_counts else 0
    skewed_counts = {
        value: n
        for value, n in top_counts
        if value is not None and n * num_splits > total
    }
    return list(skewed_counts), (
        math.ceil(max(skewed_counts.values()) * num_splits / total)
        if skewed_counts
        else 1
    )


def lookup_join(
    rows: DataFrame,
    lookup: DataFrame,
    key: str,
    condition: Column | None = None,
    how: str = "left",
    *,
    salt_by: str | None = None,
    keys_from: DataFrame | None = None,
    placement: LinePartitioner | None = None,
    days: tuple[Column, Column] | None = None,
) -> DataFrame:
    """Join ``rows`` to a ``lookup`` with few rows per ``key``, mitigating data skew.

    A lookup that is small enough is broadcast. Otherwise both sides are shuffled: skewed keys are
    salted across several partitions, and their lookup rows are replicated for each salt value.
    Rows with a null key are salted too.

    Apart from ``key`` the sides must not share column names. ``how`` is left, inner, semi or anti.
    ``salt_by`` names a column that varies within a key and so helps distribute it. ``keys_from``
    is a cheaper plan to sample the keys of ``rows`` from, such as its input before earlier lookups.

    Order lines partitioned by ``placement`` keep their partitioning; only the lookup is shuffled.
    ``days`` may then give the first and last day number on which a lookup row can match, so that
    it isn't replicated to the partitions of other months.
    """
    if placement and not fits_broadcast(lookup):
        return placement.join(rows, lookup, key, condition, how, days)
    lookup = lookup.withColumnRenamed(key, "_lookup_key")
    join_condition = F.col(key) == F.col("_lookup_key")
    if condition is not None:
        join_condition &= condition
    if fits_broadcast(lookup):
        return rows.join(F.broadcast(lookup), join_condition, how).drop("_lookup_key")

    skewed_keys, num_salts = find_skewed_keys(
        rows if keys_from is None else keys_from, key
    )
    # The input partition ID distributes even exact duplicates and, unlike a random number, gives a
    # row the same salt when a task is retried.
    base_salt = F.spark_partition_id() + (
        F.hash(salt_by).cast("long") if salt_by else 0
    )
    salt = (
        F.when(F.col(key).isNull(), base_salt)
        .when(F.col(key).isin(skewed_keys), F.pmod(base_salt, num_salts))
        .otherwise(0)
    )
    max_salt = F.when(F.col("_lookup_key").isin(skewed_keys), num_salts - 1).otherwise(
        0
    )
    salted_lookup = lookup.withColumn(
        "_lookup_salt", F.explode(F.sequence(F.lit(0), max_salt))
    )
    return (
        rows.withColumn("_salt", salt)
        .join(
            salted_lookup,
            join_condition & (F.col("_salt") == F.col("_lookup_salt")),
            how,
        )
        .drop("_lookup_key", "_lookup_salt", "_salt")
    )
