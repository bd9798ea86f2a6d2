"""Fulfilment marts: shipping lead times, order backlog and returns.

These marts pre-aggregate the facts by day. The row count per group is then bounded by the date
range, so skew towards one ship mode does not affect the later stages.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderlake.functions.money import safe_divide, sum_money, to_cents, to_dollars


def shipping_lead_times(facts: DataFrame) -> DataFrame:
    """Compute the mean and exact median and p90 of days to ship, by ship mode and priority.

    Lines with no ship date, or a ship date before the order date, are counted separately.
    """
    group_cols = ("ship_mode", "order_priority")
    days = F.col("days")
    lines = F.col("count")

    def count_lines_where(condition: Column) -> Column:
        return F.sum(F.when(condition, lines).otherwise(0))

    def percentile(percent: int) -> Column:
        reaches_percentile = F.col("timed_so_far") * 100 >= F.col("timed") * percent
        return F.min(F.when((days >= 0) & reaches_percentile, days))

    n_valid = count_lines_where(days >= 0)
    window = Window.partitionBy(*group_cols)
    return (
        facts.groupBy(*group_cols, F.datediff("ship_date", "date_key").alias("days"))
        .count()
        .withColumns(
            {
                "timed": n_valid.over(window),
                "timed_so_far": n_valid.over(window.orderBy(days)),
            }
        )
        .groupBy(*group_cols)
        .agg(
            F.sum(lines).alias("lines"),
            count_lines_where(days.isNull()).alias("undated"),
            count_lines_where(days < 0).alias("backdated"),
            safe_divide(F.sum(F.when(days >= 0, days * lines)), n_valid).alias(
                "mean_days"
            ),
            percentile(50).alias("median_days"),
            percentile(90).alias("p90_days"),
        )
    )


def open_order_backlog(facts: DataFrame) -> DataFrame:
    """Build a daily snapshot of unshipped lines per ship mode: count, value and maximum age.

    A line enters the backlog on its order date and leaves it on its ship date. A running sum of
    these deltas gives the daily state without exploding each line into one row per open day.
    """
    open_intervals = (
        facts.filter("ship_date > date_key")
        .groupBy("ship_mode", "date_key", "ship_date")
        .agg(F.count("*").alias("lines"), F.sum(to_cents("total")).alias("cents"))
    )
    lines = F.col("lines")
    cents = F.col("cents")
    day = F.col("day")
    order_event = ("date_key", lines, cents, "ship_date")
    ship_event = ("ship_date", -lines, -cents, F.lit(None))
    daily_deltas = (
        open_intervals.select("ship_mode", F.stack(F.lit(2), *order_event, *ship_event))
        .toDF("ship_mode", "day", "lines", "cents", "cleared_on")
        .groupBy("ship_mode", "day")
        .agg(
            F.sum(lines).alias("lines"),
            F.sum(cents).alias("cents"),
            F.max("cleared_on").alias("cleared_on"),
        )
    )

    # A day's orders are the oldest open ones from when all earlier orders ship until they ship too.
    by_day = Window.partitionBy("ship_mode").orderBy(day)
    prior_cleared_on = F.max("cleared_on").over(
        by_day.rowsBetween(Window.unboundedPreceding, -1)
    )
    start = F.col("oldest_from")
    end = F.date_sub("cleared_on", 1)
    snapshot_dates = F.when(start <= end, F.sequence(start, end)).otherwise(F.array())
    # Follow each delta row with one snapshot row per day in that range. Only deltas are summed.
    entries = daily_deltas.withColumn(
        "oldest_from", F.greatest(day, prior_cleared_on)
    ).select(
        "*",
        F.posexplode(F.concat(F.array(day), snapshot_dates)).alias(
            "entry", "snapshot_date"
        ),
    )
    is_delta = F.col("entry") == 0
    running_window = Window.partitionBy("ship_mode").orderBy("snapshot_date")
    return (
        entries.select(
            "snapshot_date",
            "ship_mode",
            F.sum(F.when(is_delta, lines)).over(running_window).alias("open_lines"),
            to_dollars(F.sum(F.when(is_delta, cents)).over(running_window)).alias(
                "open_value"
            ),
            F.when(~is_delta, F.datediff("snapshot_date", day)).alias("oldest_days"),
        )
    ).filter(F.isnotnull("oldest_days"))


def returns_with_purchases(facts: DataFrame) -> DataFrame:
    """Aggregate returns by customer, product and day, with the latest purchase date as of that day.

    exceeds_purchases flags rows where cumulative returned units exceed cumulative purchased units.
    """
    units = F.col("order_quantity").cast("long")
    key_cols = ("customer_key", "product_key")
    daily_totals = (
        facts.dropna(subset=key_cols)
        .groupBy(*key_cols, "date_key")
        .agg(
            F.some(units > 0).alias("has_purchase"),
            F.sum(units).alias("net_units"),
            F.sum(F.when(units < 0, -units)).alias("returned_units"),
            sum_money(F.when(units < 0, -F.col("total"))).alias("refund"),
        )
    )
    window = Window.partitionBy(*key_cols).orderBy("date_key")
    return daily_totals.select(
        *key_cols,
        F.col("date_key").alias("returned_on"),
        "returned_units",
        "refund",
        F.max(F.when(F.col("has_purchase"), F.col("date_key")))
        .over(window)
        .alias("bought_on"),
        (F.sum("net_units").over(window) < 0).alias("exceeds_purchases"),
    ).filter(F.isnotnull("returned_units"))
