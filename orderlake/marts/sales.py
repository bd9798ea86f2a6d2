"""Sales marts by line, order, region, day and account manager."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderlake.functions.money import sum_money, to_cents, to_dollars
from orderlake.functions.text import order_of
from orderlake.marts.attributes import line_profit, with_attributes
from orderlake.operators.joins import lookup_join
from orderlake.schema import CUSTOMERS, PRODUCTS

AVERAGE_DAYS = 28


def sales_wide(
    facts: DataFrame, customers: DataFrame, products: DataFrame
) -> DataFrame:
    """Denormalize the facts with customer and product attributes as of the order date."""
    return with_attributes(facts, {CUSTOMERS: customers, PRODUCTS: products}).select(
        "order_no",
        "date_key",
        "customer_key",
        "customer_name",
        "city",
        "state",
        "customer_type",
        "product_key",
        "product_name",
        "product_category",
        "order_quantity",
        "total",
        line_profit().alias("profit"),
    )


def join_star_by_keys(
    facts: DataFrame, dates: DataFrame, customers: DataFrame, products: DataFrame
) -> DataFrame:
    """Join the facts to each dimension by key, assuming one version per key.

    This holds after a full refresh. Use ``sales_wide`` for dimensions with SCD2 history.
    """
    joined = facts
    for key, dim in (
        ("date_key", dates),
        (CUSTOMERS.key, customers),
        (PRODUCTS.key, products),
    ):
        members = dim.drop("valid_from", "valid_until")
        joined = lookup_join(joined, members, key, salt_by="order_no", keys_from=facts)
    return joined


def daily_sales(facts: DataFrame) -> DataFrame:
    """Aggregate lines, units, revenue and profit by fact partition, day, ship mode and priority."""
    return facts.groupBy(
        "processing_date", "date_key", "ship_mode", "order_priority"
    ).agg(
        F.count("*").alias("lines"),
        F.sum("order_quantity").alias("units"),
        sum_money("total").alias("revenue"),
        sum_money(line_profit()).alias("profit"),
    )


def order_headers(facts: DataFrame) -> DataFrame:
    """Aggregate lines to one row per order. shipped_on is null until every line has a ship date."""
    return facts.groupBy(order_of("order_no").alias("order_id")).agg(
        F.min("date_key").alias("order_date"),
        F.count("*").alias("lines"),
        F.count_distinct("product_key").alias("products"),
        F.sum("order_quantity").alias("units"),
        sum_money("total").alias("revenue"),
        F.when(F.every(F.isnotnull("ship_date")), F.max("ship_date")).alias(
            "shipped_on"
        ),
    )


def region_rollup(facts: DataFrame, customers: DataFrame) -> DataFrame:
    """Roll up lines, distinct customers and revenue by year, state and city, with all subtotals."""
    # Rollup duplicates each row once per grouping level, so pre-aggregate by customer.
    by_customer = (
        with_attributes(facts, {CUSTOMERS: customers})
        .groupBy(F.year("date_key").alias("year"), "state", "city", "customer_key")
        .agg(F.count("*").alias("lines"), F.sum(to_cents("total")).alias("cents"))
    )
    level = (
        F.when(F.grouping("city") == 0, "city")
        .when(F.grouping("state") == 0, "state")
        .when(F.grouping("year") == 0, "year")
        .otherwise("all")
    )
    return (
        by_customer.rollup("year", "state", "city")
        .agg(
            level.alias("level"),
            F.sum("lines").alias("lines"),
            F.count_distinct("customer_key").alias("customers"),
            to_dollars(F.sum("cents")).alias("revenue"),
        )
        .select("level", "year", "state", "city", "lines", "customers", "revenue")
    )


def daily_revenue_trend(facts: DataFrame) -> DataFrame:
    """Compute gap-filled daily revenue with a 28-day moving average and a year-to-date total."""
    daily = facts.groupBy("date_key").agg(
        F.round(F.sum(to_cents("total"))).alias("cents")
    )
    # The unpartitioned window runs in a single task, but there is only one row per day.
    by_day = Window.orderBy("date_key")
    day = F.col("date_key")
    gap_end = F.ifnull(F.date_sub(F.lead(day).over(by_day), 1), day)
    gap_filled = (
        daily.withColumn("until", gap_end)
        .select(
            "cents", F.posexplode(F.sequence(day, "until")).alias("gap", "date_key")
        )
        .withColumn("cents", F.when(F.col("gap") == 0, F.col("cents")).otherwise(0))
    )
    rolling_window = by_day.rowsBetween(1 - AVERAGE_DAYS, 0)
    ytd_window = Window.partitionBy(F.year(day)).orderBy(day)
    return gap_filled.select(
        day,
        to_dollars("cents").alias("revenue"),
        (F.avg("cents").over(rolling_window) / 100).alias("average_28_days"),
        to_dollars(F.sum("cents").over(ytd_window)).alias("year_to_date"),
    )


def manager_scorecard(facts: DataFrame) -> DataFrame:
    """Compute quarterly metrics per account manager, ranked by revenue. Ties share a rank."""
    quarterly = facts.groupBy(
        F.year("date_key").alias("year"),
        F.quarter("date_key").alias("quarter"),
        "account_manager",
    ).agg(
        F.count_distinct(order_of("order_no")).alias("order_count"),
        F.count_distinct("customer_key").alias("customers"),
        sum_money("total").alias("revenue"),
        F.ifnull(sum_money("discount_amount"), F.lit(0.0)).alias("discount_given"),
    )
    by_revenue = Window.partitionBy("year", "quarter").orderBy(F.desc("revenue"))
    return quarterly.withColumn("revenue_rank", F.rank().over(by_revenue))
