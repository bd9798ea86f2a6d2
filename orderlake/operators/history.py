"""Build SCD Type 2 histories from dated observations.

Each operator first reduces its input to one row per member and day. Window partitions are
therefore bounded by the number of days, however many order lines a member has.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderlake.functions.text import UNKNOWN, hash_key
from orderlake.operators.grouping import min_row_per_group
from orderlake.schema import Dimension


def has_positive_duration() -> Column:
    """Return whether a version is open-ended or ends after it starts."""
    return F.col("valid_until").isNull() | (F.col("valid_until") > F.col("valid_from"))


def build_versions_from_snapshots(
    days: DataFrame, key: str, tracked_cols: Sequence[str]
) -> DataFrame:
    """Collapse daily snapshots, dated by valid_from, into one version per tracked change."""
    date_window = Window.partitionBy(key).orderBy("valid_from")
    tracked_values = F.struct(*tracked_cols)
    return (
        days.withColumn(
            "changes",
            ~tracked_values.eqNullSafe(F.lag(tracked_values).over(date_window)),
        )
        .filter("changes")
        .drop("changes")
        .withColumn("valid_until", F.lead("valid_from").over(date_window))
    )


def build_full_history(lines: DataFrame, dimension: Dimension) -> DataFrame:
    """Build the history from order lines, including intra-batch changes that a merge misses."""
    observations = lines.withColumnRenamed("order_date", "valid_from")
    snapshots = min_row_per_group(
        observations, [dimension.name, "valid_from"], dimension.attributes
    )
    return (
        build_versions_from_snapshots(snapshots, dimension.name, dimension.attributes)
        .withColumn(dimension.key, hash_key(dimension.name))
        .select(*dimension.columns)
    )


def backfill_history(
    stored: DataFrame, lines: DataFrame, dimension: Dimension
) -> DataFrame:
    """Merge stored versions and order lines of any date into a contiguous history per member.

    A stored version counts as an observation on its start date; a line on that date overrides it.
    """
    value_cols = [*dimension.attributes, dimension.name]
    incoming = lines.select(
        hash_key(dimension.name).alias(dimension.key),
        F.col("order_date").alias("valid_from"),
        F.lit(False).alias("is_stored"),
        *value_cols,
    )
    existing = stored.filter(has_positive_duration()).withColumn(
        "is_stored", F.lit(True)
    )
    observations = incoming.unionByName(existing.select(incoming.columns))
    snapshots = min_row_per_group(
        observations, [dimension.key, "valid_from"], ["is_stored", *value_cols]
    )
    return build_versions_from_snapshots(
        snapshots, dimension.key, dimension.attributes
    ).select(*dimension.columns)


def repair_history(stored: DataFrame, dimension: Dimension) -> DataFrame:
    """Remove overlaps, gaps and redundant versions from a dimension's history.

    Versions with zero or negative duration are dropped, and the longest is kept among those with
    the same start date. A member whose last version was closed stays closed.
    """
    # Nulls sort first, so an open-ended version counts as the longest.
    longest_first = -F.unix_date("valid_until")
    snapshots = min_row_per_group(
        stored.filter(has_positive_duration()),
        [dimension.key, "valid_from"],
        [longest_first, dimension.name, *dimension.attributes, "valid_until"],
    )
    unbounded_window = (
        Window.partitionBy(dimension.key)
        .orderBy("valid_from")
        .rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )
    snapshots = snapshots.withColumn(
        "history_end", F.last("valid_until").over(unbounded_window)
    )
    return (
        build_versions_from_snapshots(snapshots, dimension.key, dimension.attributes)
        .withColumn("valid_until", F.coalesce("valid_until", "history_end"))
        .select(*dimension.columns)
    )


def build_price_history(lines: DataFrame) -> DataFrame:
    """Build the retail price history of each known product, using each day's highest price."""
    daily_prices = (
        lines.filter(F.col("product_name") != UNKNOWN)
        .groupBy("product_name", F.col("order_date").alias("valid_from"))
        .agg(F.max("retail_price").alias("retail_price"))
        .filter(F.isnotnull("retail_price"))
    )
    date_window = Window.partitionBy("product_name").orderBy("valid_from")
    unbounded_window = date_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    days_left = (
        F.count("*").over(unbounded_window) - F.row_number().over(date_window) + 1
    )
    periods = build_versions_from_snapshots(
        daily_prices.withColumn("days_left", days_left),
        "product_name",
        ["retail_price"],
    )
    return periods.select(
        "product_name",
        "valid_from",
        "valid_until",
        "retail_price",
        F.lag("retail_price").over(date_window).alias("previous_price"),
        (F.col("days_left") - F.lead("days_left", default=0).over(date_window)).alias(
            "order_days"
        ),
    )
