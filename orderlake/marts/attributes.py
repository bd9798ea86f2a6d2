"""Dimension attributes and derived measures used to enrich facts in the marts."""

from __future__ import annotations

from collections.abc import Mapping
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlake.concurrency import run_concurrently
from orderlake.functions.money import to_cents, to_dollars
from orderlake.functions.text import UNKNOWN
from orderlake.operators.point_in_time import join_periods, winning_periods
from orderlake.schema import Dimension


def with_attributes(
    facts: DataFrame, dimensions: Mapping[Dimension, DataFrame]
) -> DataFrame:
    """Add each dimension's name and attributes as of the order date, using a point-in-time join.

    Returns exactly one row per fact. A value is 'Unknown' if the key, version or value is missing.
    """
    tasks, added_cols = {}, []
    for dimension, versions in dimensions.items():
        attribute_cols = [dimension.name, *dimension.attributes]
        tasks[dimension.key] = partial(
            winning_periods, versions, dimension.key, attribute_cols
        )
        added_cols += attribute_cols
    periods = dict(
        zip(tasks, run_concurrently(facts.sparkSession, *tasks.values()), strict=True)
    )
    return join_periods(facts, "date_key", **periods).fillna(UNKNOWN, added_cols)


def line_profit() -> Column:
    """Return discounted sales minus cost of goods sold, to the cent, or null if cost is missing."""
    return to_dollars(to_cents(F.expr("order_total - cost_price * order_quantity")))
