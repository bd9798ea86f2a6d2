"""Aggregate the inputs for all dimensions in a single pass over a batch's order lines."""

from __future__ import annotations

from collections.abc import Callable, Collection, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlake.schema import Dimension


def days_and_states(
    lines: DataFrame,
    dimensions: Collection[Dimension],
    stage: Callable[..., DataFrame],
    per: Sequence[str] = (),
) -> tuple[DataFrame, dict[Dimension, DataFrame]]:
    """Return the distinct order dates, and each dimension's distinct states with their first date.

    The results replace the lines as input to ``date_dimension`` and ``build_incoming_versions``,
    so the lines are read, parsed and validated only once. ``stage`` comes from ``staging``.
    ``per`` lists extra grouping columns for the states, such as a load ID.
    """
    grouping_sets = {"days": ["order_date"]}
    for dimension in dimensions:
        passthrough_columns = [
            name for name in dimension.carried if name in lines.columns
        ]
        grouping_sets[dimension.label] = [
            dimension.name,
            *dimension.attributes,
            *passthrough_columns,
            *per,
        ]
    columns = dict.fromkeys(name for names in grouping_sets.values() for name in names)
    labels = [
        F.when(F.grouping(names[0]) == 0, label)
        for label, names in grouping_sets.items()
    ]
    aggregated = lines.groupingSets(list(grouping_sets.values()), *columns).agg(
        F.min("order_date").alias("first_date"), F.coalesce(*labels).alias("part")
    )
    summary = stage(aggregated, "part", rebalance=False)

    def filter_summary(label: str) -> DataFrame:
        return summary.filter(F.col("part") == label)

    first_date = F.col("first_date").alias("order_date")
    states = {
        dim: filter_summary(dim.label).select(*grouping_sets[dim.label], first_date)
        for dim in dimensions
    }
    # Distinct dates are few, and in a single partition they can be grouped without a shuffle.
    return filter_summary("days").select("order_date").coalesce(1), states
