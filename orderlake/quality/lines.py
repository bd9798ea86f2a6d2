"""Data quality reports on order lines across all loads."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderlake.functions.text import is_placeholder, order_of
from orderlake.operators.cleansing import (
    distinct_passing,
    fill_descriptions,
    parse_columns,
    passes_checks,
    typed_lines,
)
from orderlake.operators.joins import lookup_join
from orderlake.schema import LINE_COLUMNS
from orderlake.sources.scratch import materialize

# Columns used as merge, join or grouping keys.
KEY_LIKE_COLUMNS = ("customer_name", "product_name", "account_manager", "city")

# SQL expression for the expected value of each derived amount column.
AMOUNT_RULES = {
    "profit_margin": "retail_price - cost_price",
    "sub_total": "retail_price * order_quantity",
    "discount_amount": "sub_total * discount_percent",
    "order_total": "sub_total - discount_amount",
    "total": "order_total + shipping_cost",
}


def profile_columns(
    bronze: DataFrame, columns: Sequence[str] = LINE_COLUMNS
) -> DataFrame:
    """Profile string columns.

    Reports row, null, placeholder and exact distinct counts, min and max values, and max length.
    """
    unpivoted = bronze.unpivot([], list(columns), "column_name", "value")
    value_counts = unpivoted.groupBy("column_name", "value").count()
    # Add a null with a zero count per column so that an empty table still profiles every column.
    zero_counts = bronze.sparkSession.range(1, numPartitions=1).select(
        F.explode(F.lit(list(columns))), F.lit(None), F.lit(0)
    )
    value, count = F.col("value"), F.col("count")
    return (
        value_counts.union(zero_counts)
        .groupBy("column_name")
        .agg(
            F.sum(count).alias("row_count"),
            F.sum(F.when(value.isNull(), count).otherwise(0)).alias("null_count"),
            F.sum(F.when(is_placeholder("value"), count).otherwise(0)).alias(
                "placeholder_count"
            ),
            F.count(value).alias("distinct_count"),
            F.min(value).alias("min_value"),
            F.max(value).alias("max_value"),
            F.max(F.length(value)).alias("max_length"),
        )
    )


def find_dominant_values(
    bronze: DataFrame,
    columns: Sequence[str] = KEY_LIKE_COLUMNS,
    min_share: float = 0.01,
) -> DataFrame:
    """Return the values that occur in at least ``min_share`` of the rows, with their row counts.

    Missing descriptions are filled first. A bounded-size frequent-items sketch selects the
    candidates, and only those are counted, so the long tail of rare values is never shuffled.
    """
    filled = fill_descriptions(bronze)
    frequent_items = filled.freqItems(list(columns), support=min_share / 2).first()
    candidates = filled.select(
        [
            F.when(F.col(name).isin(values), F.col(name)).alias(name)
            for name, values in zip(columns, frequent_items)
        ]
    )
    total_rows = F.sum("estimated_rows").over(Window.partitionBy("column_name"))
    return (
        candidates.unpivot([], list(columns), "column_name", "value")
        .groupBy("column_name", "value")
        .agg(F.count("*").alias("estimated_rows"))
        .withColumn("share", F.col("estimated_rows") / total_rows)
        .filter(F.isnotnull("value") & (F.col("share") >= min_share))
        .drop("share")
    )


def _filter_duplicate_candidates(bronze: DataFrame) -> DataFrame:
    """Return rows with a duplicate order_no, plus rare false positives from hash collisions.

    This pre-filter needs only one column and avoids parsing and comparing most rows.
    """
    hashed = bronze.withColumn("number", F.xxhash64("order_no"))
    duplicate_keys = (
        hashed.groupBy("number").count().filter("count > 1").select("number")
    )
    duplicate_keys = materialize(duplicate_keys, "repeated-numbers")
    return lookup_join(
        hashed, duplicate_keys, "number", how="semi", salt_by="total"
    ).drop("number")


def duplicate_rows(bronze: DataFrame) -> DataFrame:
    """Report duplicate lines with their row count, raw variant count, and first and last load."""
    candidates = _filter_duplicate_candidates(bronze)
    raw_variants = candidates.groupBy(*LINE_COLUMNS).agg(
        F.count("*").alias("copies"),
        F.min("load_id").alias("first_load"),
        F.max("load_id").alias("last_load"),
    )
    grouped_lines = parse_columns(raw_variants).groupBy(*LINE_COLUMNS)
    duplicates = grouped_lines.agg(
        F.sum("copies").alias("copies"),
        F.count("*").alias("spellings"),
        F.min("first_load").alias("first_load"),
        F.max("last_load").alias("last_load"),
    ).filter("copies > 1")
    report_columns = (
        "order_no",
        "order_date",
        "customer_name",
        "product_name",
        "total",
    )
    return duplicates.select(
        *report_columns, "copies", "spellings", "first_load", "last_load"
    )


def conflicting_order_numbers(bronze: DataFrame) -> DataFrame:
    """Find order numbers shared by multiple distinct clean lines, which causes double counting."""
    candidates = fill_descriptions(typed_lines(_filter_duplicate_candidates(bronze)))
    return (
        distinct_passing(candidates)
        .groupBy("order_no")
        .agg(
            F.count("*").alias("variants"),
            F.count_distinct("customer_name").alias("customers"),
            F.count_distinct("product_name").alias("products"),
            F.min("total").alias("min_total"),
            F.max("total").alias("max_total"),
        )
        .filter("variants > 1")
    )


def incomplete_orders(bronze: DataFrame) -> DataFrame:
    """Find orders with lines that do not reach the star schema. Line numbers start at 1.

    A line is rejected if all its source rows fail the quality checks, and missing if it was never
    received although a higher-numbered line of the same order was.
    """
    line_number = F.regexp_extract("order_no", r"^[^-]*+-(\d{1,9})\z", 1).try_cast(
        "int"
    )
    return (
        parse_columns(bronze)
        .groupBy(order_of("order_no").alias("order_id"), line_number.alias("line"))
        .agg(F.some(passes_checks()).alias("passes"))
        .filter("line > 0")
        .groupBy("order_id")
        .agg(
            F.max("line").alias("last_line"),
            F.count_if(~F.col("passes")).alias("rejected_lines"),
            (F.max("line") - F.count("*")).alias("missing_lines"),
        )
        .filter("rejected_lines + missing_lines > 0")
    )


def inconsistent_amounts(bronze: DataFrame, tolerance: float = 0.01) -> DataFrame:
    """Return one row per clean line and amount rule it violates by more than ``tolerance``.

    The rules are evaluated before deduplication, so only the violating lines are shuffled.
    """
    rule_structs = ", ".join(
        f"struct('{name}' AS rule, {name} AS stated, {expected_expr} AS due)"
        for name, expected_expr in AMOUNT_RULES.items()
    )
    evaluated = typed_lines(bronze).selectExpr("*", f"inline(array({rule_structs}))")
    abs_diff = F.abs(F.col("stated") - F.col("due"))
    # Rounding removes floating-point error but is slow, so the unrounded comparison goes first.
    violations = evaluated.filter(
        (abs_diff > tolerance) & (F.round(abs_diff, 6) > tolerance)
    )
    return distinct_passing(violations).select(
        "order_no", "order_date", "rule", "stated", F.round("due", 6).alias("expected")
    )
