"""Checks on SCD2 dimension history and the referential integrity of facts.

When matching facts, valid_from and valid_until are both inclusive, as they are when the silver
stage joins to all matching versions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderlake.functions.money import sum_amount
from orderlake.operators.history import has_positive_duration
from orderlake.operators.joins import lookup_join
from orderlake.operators.point_in_time import build_coverage_periods, join_periods
from orderlake.operators.scd2 import is_open
from orderlake.schema import OPEN_END_DATE, Dimension


def _sum_copies_if(condition: Column) -> Column:
    return F.sum(F.when(condition, F.col("copies")).otherwise(0))


def validity_faults(versions: DataFrame, dimension: Dimension) -> DataFrame:
    """Find dimension members with invalid SCD2 history.

    Flags inverted, zero-length or overlapping intervals, gaps, and members that do not have
    exactly one open version.
    """
    # Aggregate identical intervals first, so distinct date pairs bound each window partition.
    intervals = versions.groupBy(
        F.col(dimension.key).alias("member_key"), "valid_from", "valid_until"
    ).agg(F.count("*").alias("copies"))
    start = F.col("valid_from")
    end = F.col("valid_until")
    member_window = Window.partitionBy("member_key").orderBy(
        start, end.asc_nulls_last()
    )
    previous = F.last(
        F.when(has_positive_duration(), F.struct(end)), ignorenulls=True
    ).over(member_window.rowsBetween(Window.unboundedPreceding, -1))
    previous_end = F.col("previous.valid_until")
    overlaps = F.isnotnull("previous") & F.ifnull(start < previous_end, F.lit(True))
    # Each duplicate of an interval counts as one more overlap.
    overlap_count = F.when(
        has_positive_duration(), F.col("copies") - 1 + overlaps.cast("int")
    ).otherwise(0)
    return (
        intervals.withColumn("previous", previous)
        .groupBy("member_key")
        .agg(
            F.sum("copies").alias("versions"),
            _sum_copies_if(is_open()).alias("open_versions"),
            _sum_copies_if(end < start).alias("inverted"),
            _sum_copies_if(end == start).alias("zero_length"),
            F.sum(overlap_count).alias("overlap_count"),
            F.count_if(has_positive_duration() & (start > previous_end)).alias(
                "gap_count"
            ),
        )
        .filter(
            "open_versions != 1 OR inverted + zero_length + overlap_count + gap_count > 0"
        )
        .select(F.lit(dimension.label).alias("dimension"), "*")
    )


def audit_facts(
    facts: DataFrame, customers: DataFrame, products: DataFrame
) -> DataFrame:
    """Count duplicate rows, null keys and orphan keys per fact partition.

    An orphan key has no dimension version that is valid on the order date.
    """
    joined = join_periods(
        facts,
        "date_key",
        customer_key=build_coverage_periods(
            customers, "customer_key", "customer_versions"
        ),
        product_key=build_coverage_periods(products, "product_key", "product_versions"),
    )
    key_checks = []
    for label in ("customer", "product"):
        is_null_key = F.isnull(f"{label}_key")
        is_unmatched = F.isnull(f"{label}_versions")
        key_checks += [
            _sum_copies_if(is_null_key).alias(f"null_{label}_keys"),
            _sum_copies_if(~is_null_key & is_unmatched).alias(f"unbound_{label}_keys"),
        ]
    return (
        joined.groupBy(joined.columns)
        .agg(F.count("*").alias("copies"))
        .groupBy("processing_date")
        .agg(
            F.sum("copies").alias("row_count"),
            F.sum(F.col("copies") - 1).alias("repeated_rows"),
            *key_checks,
        )
    )


def _with_version_counts(
    lines: DataFrame, customers: DataFrame, products: DataFrame
) -> DataFrame:
    """Count each line's matching versions per dimension (null if none) without join fan-out."""
    return join_periods(
        lines,
        "order_date",
        customer_name=build_coverage_periods(
            customers, "customer_name", "customer_versions"
        ),
        product_name=build_coverage_periods(
            products, "product_name", "product_versions"
        ),
    )


def find_orphan_lines(
    lines: DataFrame, versions: DataFrame, dimension: Dimension
) -> DataFrame:
    """Summarize clean lines that have no valid dimension version, by member and reason."""
    name_column = dimension.name
    order_date = F.col("order_date")
    joined = join_periods(
        lines,
        "order_date",
        **{name_column: build_coverage_periods(versions, name_column, "found")},
    )
    orphans = joined.filter(F.isnull("found"))
    first_starts = versions.groupBy(name_column).agg(
        F.min("valid_from").alias("first_start")
    )
    reason = (
        F.when(order_date > OPEN_END_DATE, "far_future")
        .when(order_date >= F.col("first_start"), "in_gap")
        .otherwise("before_first_version")
    )
    return (
        lookup_join(
            orphans, first_starts, name_column, salt_by="order_date", keys_from=lines
        )
        .groupBy(F.col(name_column).alias("member_name"), reason.alias("reason"))
        .agg(
            F.count("*").alias("row_count"),
            F.min(order_date).alias("first_date"),
            F.max(order_date).alias("last_date"),
            sum_amount("total").alias("revenue"),
        )
        .select(F.lit(dimension.label).alias("dimension"), "*")
    )


def measure_version_fanout(
    lines: DataFrame, customers: DataFrame, products: DataFrame
) -> DataFrame:
    """Measure extra fact rows and revenue per order date from lines matching multiple versions."""
    one = F.lit(1)
    extra_rows = (
        F.ifnull("customer_versions", one) * F.ifnull("product_versions", one) - 1
    )
    return (
        _with_version_counts(lines, customers, products)
        .groupBy(F.col("order_date").alias("date_key"))
        .agg(
            F.count("*").alias("clean_rows"),
            F.count_if(extra_rows > 0).alias("multiplied_rows"),
            F.sum(extra_rows).alias("extra_rows"),
            sum_amount(extra_rows * F.col("total")).alias("extra_revenue"),
        )
        .filter("multiplied_rows > 0")
    )
