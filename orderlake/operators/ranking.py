"""Compute running totals over a global ordering without moving all rows to a single partition."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderlake.sources.scratch import materialize


def with_running_totals(
    df: DataFrame, order_by: Sequence[Column | str], amount_columns: Sequence[str]
) -> DataFrame:
    """Add each amount column's sum over preceding rows (``_before``) and all rows (``_overall``).

    ``order_by`` must order the rows without ties. Rows are range-partitioned by it, and each
    partition's running total is offset by the total of the preceding partitions.
    """
    # Materialize, because range bounds are sampled and both consumers must see the same ones.
    partitioned = df.repartitionByRange(*order_by).withColumn(
        "_range", F.spark_partition_id()
    )
    partitioned = materialize(partitioned, "ranges")

    def sum_preceding(name: str, window) -> Column:
        return F.sum(name).over(
            window.rowsBetween(Window.unboundedPreceding, 0)
        ) - F.col(name)

    # There is one range per shuffle partition, which keeps this window and the broadcast small.
    offset_window = Window.orderBy("_range")
    full_window = offset_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    range_totals = partitioned.groupBy("_range").agg(
        *(F.sum(name).alias(name) for name in amount_columns)
    )
    offsets = range_totals.select(
        "_range",
        *(
            sum_preceding(name, offset_window).alias(f"{name}_before")
            for name in amount_columns
        ),
        *(
            F.sum(name).over(full_window).alias(f"{name}_overall")
            for name in amount_columns
        ),
    )
    local_window = Window.partitionBy("_range").orderBy(*order_by)
    running_totals = {
        f"{name}_before": F.col(f"{name}_before") + sum_preceding(name, local_window)
        for name in amount_columns
    }
    return (
        partitioned.join(F.broadcast(offsets), "_range")
        .withColumns(running_totals)
        .drop("_range")
    )
