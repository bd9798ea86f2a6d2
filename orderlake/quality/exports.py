"""Data quality checks on source files before ingestion.

``files`` has file_id, file_name and header_line (null for an empty file); ``lines`` has line_id,
file_id and line_text for every line after a header.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderlake.functions.names import clean_name
from orderlake.functions.text import csv_field_count, is_blank
from orderlake.operators.joins import lookup_join
from orderlake.schema import EXPORT_HEADER


def _header_names() -> Column:
    return F.ifnull(F.split("header_line", ","), F.array())


def _is_csv() -> Column:
    return F.col("file_name").endswith(".csv")


def _drop_blank_lines(lines: DataFrame) -> DataFrame:
    return lines.filter(~is_blank("line_text"))


def audit_headers(files: DataFrame, lines: DataFrame) -> DataFrame:
    """Validate each file's header against the expected one and count its non-blank data lines."""
    actual = _header_names()
    expected = F.lit(list(EXPORT_HEADER))
    missing = F.array_except(expected, actual)
    extra = F.filter(actual, lambda name: ~name.isin(*EXPORT_HEADER))
    status = (
        F.when(~_is_csv(), "ignored")
        .when(F.isnull("header_line"), "empty")
        .when(actual == expected, "standard")
        .when(F.sort_array(actual) == F.sort_array(expected), "reordered")
        .otherwise("different")
    )
    line_counts = _drop_blank_lines(lines).groupBy("file_id").count()
    return files.join(line_counts, "file_id", "left").select(
        "file_id",
        "file_name",
        status.alias("verdict"),
        F.size(actual).alias("column_count"),
        F.array_join(missing, ",").alias("missing_columns"),
        F.array_join(extra, ",").alias("extra_columns"),
        F.ifnull("count", F.lit(0)).alias("data_lines"),
    )


def find_malformed_lines(files: DataFrame, lines: DataFrame) -> DataFrame:
    """Return repeated headers and lines with too few or too many fields.

    A permissive read would load the headers as data and pad or truncate the other lines.
    """
    headers = files.filter(_is_csv() & F.isnotnull("header_line")).select(
        "file_id",
        "file_name",
        "header_line",
        csv_field_count("header_line").alias("expected_count"),
    )
    reason = (
        F.when(F.col("line_text") == F.col("header_line"), "repeated_header")
        .when(F.col("field_count") < F.col("expected_count"), "too_few_fields")
        .otherwise("too_many_fields")
    )
    return (
        lookup_join(
            _drop_blank_lines(lines), headers, "file_id", how="inner", salt_by="line_id"
        )
        .withColumn("field_count", csv_field_count("line_text"))
        .filter("line_text = header_line OR field_count != expected_count")
        .withColumn("reason", reason)
        .select(
            "line_id",
            "file_name",
            "reason",
            "field_count",
            "expected_count",
            "line_text",
        )
    )


def build_column_name_map(files: DataFrame) -> DataFrame:
    """Map raw header names to cleaned names, flagging case-insensitive collisions within a file."""
    names = files.select(
        "file_id", F.posexplode(_header_names()).alias("index", "raw_name")
    )
    name_window = Window.partitionBy("file_id", F.lower("clean_name"))
    return names.withColumn("clean_name", clean_name("raw_name")).select(
        "file_id",
        (F.col("index") + 1).alias("position"),
        "raw_name",
        "clean_name",
        (F.count("*").over(name_window) > 1).alias("collides"),
    )


def count_resent_lines(files: DataFrame, lines: DataFrame) -> DataFrame:
    """Count each file's resent lines, grouped by the earlier file that first delivered them.

    ``share`` is their fraction of the file's lines. A value of 1 means the file is a duplicate
    delivery under a new name.
    """
    arrivals = files.filter(_is_csv()).select(
        "file_id", F.struct("arrived_at", "file_name").alias("arrival")
    )
    line_counts = (
        lookup_join(
            _drop_blank_lines(lines),
            arrivals,
            "file_id",
            how="inner",
            salt_by="line_id",
        )
        .groupBy("line_text", "arrival")
        .count()
    )
    # In both windows, each partition holds at most one row per file.
    first_arrival = F.min("arrival").over(Window.partitionBy("line_text"))
    return (
        line_counts.select(
            "arrival.file_name",
            first_arrival["file_name"].alias("first_delivered_in"),
            "count",
        )
        .groupBy("file_name", "first_delivered_in")
        .agg(F.sum("count").alias("lines"))
        .withColumn(
            "share",
            F.col("lines") / F.sum("lines").over(Window.partitionBy("file_name")),
        )
        .filter("file_name != first_delivered_in")
    )
