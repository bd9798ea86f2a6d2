"""Build facts by joining clean order lines to the customer and product dimensions."""

from __future__ import annotations

from collections.abc import Mapping
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlake.concurrency import run_concurrently
from orderlake.functions.text import hash_key
from orderlake.operators.joins import fits_broadcast
from orderlake.operators.placement import LinePartitioner
from orderlake.operators.point_in_time import (
    join_all_versions,
    join_periods,
    winning_periods,
)
from orderlake.schema import CUSTOMERS, FACT_COLUMNS, PRODUCTS, Dimension

# A fact's identifying columns, its two dimension versions and its main measures.
BINDING_COLUMNS = (
    "order_no",
    "date_key",
    "customer_key",
    "customer_valid_from",
    "product_key",
    "product_valid_from",
    "order_quantity",
    "total",
)


def _select_fact_columns(lines: DataFrame, *extra_cols: str) -> DataFrame:
    """Select the fact columns, adding the order month as the processing_date partition column."""
    month = F.trunc("date_key", "month").alias("processing_date")
    return lines.withColumnRenamed("order_date", "date_key").select(
        *FACT_COLUMNS, *extra_cols, month
    )


def bind_all_versions(
    lines: DataFrame,
    customers: DataFrame,
    products: DataFrame,
    placement: LinePartitioner | None = None,
) -> DataFrame:
    """Build one fact per line and combination of dimension versions valid on its order date.

    End dates are inclusive, so a line on a change date produces two facts. A key is null where no
    version is valid. If ``placement`` is given, the lines keep their partitioning.
    """
    versions = {
        dimension.name: _strip_hashed_keys(dimension_df, dimension)
        for dimension, dimension_df in ((CUSTOMERS, customers), (PRODUCTS, products))
    }
    _share_lookup_scan(placement, versions)
    joined = join_all_versions(lines, "order_date", placement, **versions)
    keys = {
        dimension.key: _restore_key(dimension) for dimension in (CUSTOMERS, PRODUCTS)
    }
    return _select_fact_columns(joined.withColumns(keys))


def _share_lookup_scan(
    placement: LinePartitioner | None, lookups: Mapping[str, DataFrame]
) -> None:
    """Share one scan of the partitioned lines across all lookups too large to broadcast."""
    if placement:
        placement.ask_for(
            name for name, lookup in lookups.items() if not fits_broadcast(lookup)
        )


def _strip_hashed_keys(versions: DataFrame, dimension: Dimension) -> DataFrame:
    """Select the columns the join needs, replacing keys hashed from the name with a flag.

    Each version is shuffled to every partition that needs it, and hashes don't compress.
    Other keys, such as those imported from another system, are kept unchanged.
    """
    is_hashed = F.col(dimension.key) == hash_key(dimension.name)
    return versions.select(
        dimension.name,
        F.when(~is_hashed, F.col(dimension.key)).alias(dimension.key),
        is_hashed.alias(f"_hashed_{dimension.key}"),
        "valid_from",
        "valid_until",
    )


def _restore_key(dimension: Dimension) -> Column:
    is_hashed = F.col(f"_hashed_{dimension.key}")
    return F.when(is_hashed, hash_key(dimension.name)).otherwise(F.col(dimension.key))


def binding_periods(customers: DataFrame, products: DataFrame) -> dict[str, DataFrame]:
    """Return each dimension's effective periods for point-in-time joins, keyed by name column."""

    def build_periods(
        dimension: Dimension, dimension_df: DataFrame
    ) -> tuple[str, DataFrame]:
        valid_from = F.col("valid_from").alias(f"{dimension.label}_valid_from")
        return dimension.name, winning_periods(
            dimension_df, dimension.name, [dimension.key, valid_from]
        )

    jobs = partial(build_periods, CUSTOMERS, customers), partial(
        build_periods, PRODUCTS, products
    )
    return dict(run_concurrently(customers.sparkSession, *jobs))


def bind_to_periods(
    lines: DataFrame,
    periods: Mapping[str, DataFrame],
    placement: LinePartitioner | None = None,
) -> DataFrame:
    """Build facts like ``bind_single_version``, reusing ``binding_periods`` across batches."""
    _share_lookup_scan(placement, periods)
    joined = join_periods(lines, "order_date", placement, **periods)
    return _select_fact_columns(joined, "customer_valid_from", "product_valid_from")


def bind_single_version(
    lines: DataFrame,
    customers: DataFrame,
    products: DataFrame,
    placement: LinePartitioner | None = None,
) -> DataFrame:
    """Build exactly one fact per line. On a change date, the version starting that day applies.

    All versions of a member share one key, so the fact also records each version's valid_from.
    """
    return bind_to_periods(lines, binding_periods(customers, products), placement)


def bind_by_name(lines: DataFrame) -> DataFrame:
    """Build one fact per line with keys hashed from its names, even if no version is valid."""
    keys = {
        dimension.key: hash_key(dimension.name) for dimension in (CUSTOMERS, PRODUCTS)
    }
    return _select_fact_columns(lines.withColumns(keys))
