"""Row counts for output tables, and diffs between their snapshots before and after a run."""

from __future__ import annotations

import datetime
from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlake.functions.money import sum_money
from orderlake.functions.names import quoted
from orderlake.operators.grouping import labelled_union
from orderlake.sources.scratch import materialize
from orderlake.sources.table import Table, lookup_by_partition


def _count_row_copies(before: DataFrame, after: DataFrame) -> DataFrame:
    """Count how often each distinct row occurs in each of the two snapshots."""
    snapshots = labelled_union("_state", {"before": before, "after": after})
    return snapshots.groupBy([quoted(name) for name in snapshots.columns[1:]]).agg(
        F.count_if(F.col("_state") == "before").alias("_before"),
        F.count_if(F.col("_state") == "after").alias("_after"),
    )


def build_change_feed(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return the rows added and removed between two snapshots of a table.

    The feed keeps a downstream replica in sync without sending unchanged rows.
    """
    count_diff = F.col("_after") - F.col("_before")
    return (
        _count_row_copies(before, after)
        .filter(count_diff != 0)
        .withColumn("change", F.when(count_diff > 0, "added").otherwise("removed"))
        .withColumn("copies", F.abs(count_diff))
        .drop("_before", "_after")
    )


def count_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return a single row with rows_before, rows_after and rows_changed (added plus removed).

    Rows are compared on all columns, and duplicates are counted.
    """
    counts = _count_row_copies(before, after).agg(
        F.sum("_before").alias("rows_before"),
        F.sum("_after").alias("rows_after"),
        F.sum(F.abs(F.col("_before") - F.col("_after"))).alias("rows_changed"),
    )
    return counts.fillna(0)


def count_table_changes(
    run: Callable[[], object], tables: Mapping[str, Table]
) -> DataFrame:
    """Call ``run`` and count its changes to each table. A missing table counts as empty."""

    def read_tables() -> list[DataFrame]:
        return [
            table.read() if table.exists() else table.spark.range(0)
            for table in tables.values()
        ]

    before = [materialize(df, "before") for df in read_tables()]
    run()
    return labelled_union(
        "table_name", dict(zip(tables, map(count_changes, before, read_tables())))
    )


def count_rows_by_year(tables: Mapping[str, Table]) -> DataFrame:
    """Count rows and open versions per star schema table and year of valid_from or date_key."""

    def select_year_and_is_open(df: DataFrame) -> DataFrame:
        if "valid_from" in df.columns:
            return df.selectExpr(
                "year(valid_from) AS year", "valid_until IS NULL AS is_open"
            )
        return df.selectExpr("year(date_key) AS year", "FALSE AS is_open")

    projections = {
        name: select_year_and_is_open(table.read())
        for name, table in tables.items()
        if table.exists()
    }
    return (
        labelled_union("table_name", projections)
        .groupBy("table_name", "year")
        .agg(F.count("*").alias("row_count"), F.count_if("is_open").alias("open_rows"))
    )


def count_rows_by_date(
    tables: Mapping[str, DataFrame], by_month: bool = False
) -> DataFrame:
    """Count rows per table and row_date, and sum revenue for fact tables.

    row_date comes from the first column present of valid_from, date_key and processing_date.
    """

    def select_date_and_total(df: DataFrame) -> DataFrame:
        date_column = next(
            c for c in ("valid_from", "date_key", "processing_date") if c in df.columns
        )
        has_revenue = date_column == "date_key" and "total" in df.columns
        return df.select(
            (F.trunc(date_column, "month") if by_month else F.col(date_column)).alias(
                "row_date"
            ),
            (F.col("total") if has_revenue else F.lit(None).cast("double")).alias(
                "total"
            ),
        )

    return (
        labelled_union(
            "table_name",
            {name: select_date_and_total(df) for name, df in tables.items()},
        )
        .groupBy("table_name", "row_date")
        .agg(F.count("*").alias("row_count"), sum_money("total").alias("revenue"))
    )


def count_rows_by_partition(
    table: Table, **metrics: Mapping[datetime.date | None, int]
) -> DataFrame:
    """Count rows per partition and attach the given ``metrics``, such as file counts.

    processing_date holds the partition value and is null for an unpartitioned table.
    """
    column = table.partition_column()
    partition = F.col(column) if column else F.lit(None).cast("date")
    return (
        table.read()
        .groupBy(partition.alias("processing_date"))
        .agg(F.count("*").alias("row_count"))
        .withColumns(
            {
                name: lookup_by_partition("processing_date", values)
                for name, values in metrics.items()
            }
        )
    )


def count_files_by_order_month(bronze: DataFrame) -> DataFrame:
    """Count bronze rows and distinct source files per order_month."""
    return bronze.groupBy("order_month").agg(
        F.count("*").alias("row_count"),
        F.count_distinct("file_name").alias("file_count"),
    )
