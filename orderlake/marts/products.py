"""Product marts: category sales, discount margins, ABC classes and market basket analysis."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderlake.functions.money import safe_divide, sum_money, to_cents, to_dollars
from orderlake.functions.text import order_of
from orderlake.marts.attributes import line_profit, with_attributes
from orderlake.operators.baskets import frequent_sets, pair_occurrences
from orderlake.operators.joins import lookup_join
from orderlake.operators.ranking import with_running_totals
from orderlake.schema import PRODUCTS
from orderlake.sources.scratch import materialize


def monthly_category_revenue(facts: DataFrame, products: DataFrame) -> DataFrame:
    """Aggregate units, revenue and profit by month and category, with year-over-year growth."""
    monthly = (
        with_attributes(facts, {PRODUCTS: products})
        .groupBy(F.trunc("date_key", "month").alias("order_month"), "product_category")
        .agg(
            F.count("*").alias("lines"),
            F.sum("order_quantity").alias("units"),
            sum_money("total").alias("revenue"),
            sum_money(line_profit()).alias("profit"),
        )
    )
    month_window = Window.partitionBy("product_category", F.month("order_month"))
    prior_year_window = month_window.orderBy(F.year("order_month")).rangeBetween(-1, -1)
    prior_revenue = F.col("revenue_year_before")
    yoy = monthly.withColumn(
        "revenue_year_before", F.max("revenue").over(prior_year_window)
    )
    return yoy.withColumn(
        "growth", safe_divide(F.col("revenue") - prior_revenue, prior_revenue)
    )


def discount_margin(facts: DataFrame, products: DataFrame) -> DataFrame:
    """Aggregate profit and loss-making lines by category and discount rate in basis points."""
    valid_facts = facts.filter(
        F.isnotnull("discount_percent") & F.isnotnull("cost_price")
    )
    discount_bps = F.round(F.col("discount_percent") * 10_000).cast("long")
    return (
        with_attributes(valid_facts, {PRODUCTS: products})
        .withColumn("profit", line_profit())
        .groupBy("product_category", discount_bps.alias("discount_points"))
        .agg(
            F.count("*").alias("lines"),
            F.count_if(F.col("profit") < 0).alias("loss_lines"),
            sum_money("order_total").alias("net_sales"),
            sum_money("profit").alias("profit"),
        )
        .withColumn("margin", safe_divide(F.col("profit"), F.col("net_sales")))
    )


def sales_bridge(facts: DataFrame, products: DataFrame) -> DataFrame:
    """Build a price-volume bridge of net sales per category for each year after the first.

    For a product sold in both years, the volume effect is the change in units at the prior-year
    average price and the price effect is the remainder. Products sold in only one of the years are
    new or dropped. The four effects reconcile sales_before to sales, to the cent.
    """
    yearly = (
        with_attributes(facts, {PRODUCTS: products})
        .groupBy(F.year("date_key").alias("sold_in"), "product_category", "product_key")
        .agg(
            F.sum("order_quantity").alias("units"),
            F.sum(to_cents("order_total")).alias("cents"),
        )
    )
    # Each year is used twice: in its own bridge and as the baseline for the next year's.
    yoy = (
        yearly.withColumn("is_before", F.explode(F.lit([False, True])))
        .withColumn("year", F.col("sold_in") + F.col("is_before").cast("int"))
        .groupBy("year", "product_category", "product_key")
        .agg(
            *(
                F.expr(
                    f"round(max({measure}) FILTER (WHERE {condition})) AS {measure}{suffix}"
                )
                for measure in ("units", "cents")
                for condition, suffix in (
                    ("is_before", "_before"),
                    ("NOT is_before", ""),
                )
            )
        )
    )
    volume = """if(units_before > 0, round((units - units_before) * cents_before / units_before),
                   cents - cents_before)"""
    effects = {
        "sales_before": "cents_before",
        "volume_effect": volume,
        "price_effect": f"cents - cents_before - {volume}",
        "new_products": "if(cents_before IS NULL, cents, 0)",
        "dropped_products": "if(cents IS NULL, -cents_before, 0)",
        "sales": "cents",
    }
    min_year, max_year = (
        facts.select(F.year(agg("date_key"))).scalar() for agg in (F.min, F.max)
    )
    return (
        yoy.filter((F.col("year") > min_year) & (F.col("year") <= max_year))
        .groupBy("year", "product_category")
        .agg(
            *(
                to_dollars(F.sum(F.expr(sql))).alias(name)
                for name, sql in effects.items()
            )
        )
        .fillna(0.0, list(effects))
    )


def product_abc(
    facts: DataFrame, a_percent: int = 80, b_percent: int = 95
) -> DataFrame:
    """Classify products with positive revenue as A, B or C by the share ranked above them."""
    products = (
        facts.filter(F.isnotnull("product_key"))
        .groupBy("product_key")
        .agg(
            F.round(F.sum(to_cents("total"))).alias("cents"), F.lit(1).alias("products")
        )
        .filter("cents > 0")
    )
    preceding_cents = F.col("cents_before")
    total_cents = F.col("cents_overall")
    abc_class = (
        F.when(preceding_cents * 100 < total_cents * a_percent, "A")
        .when(preceding_cents * 100 < total_cents * b_percent, "B")
        .otherwise("C")
    )
    return with_running_totals(
        products, [F.desc("cents"), "product_key"], ["cents", "products"]
    ).select(
        "product_key",
        to_dollars("cents").alias("revenue"),
        (F.col("products_before") + 1).alias("position"),
        ((preceding_cents + F.col("cents")) / total_cents).alias("cumulative_share"),
        abc_class.alias("abc_class"),
    )


def _build_baskets(facts: DataFrame) -> tuple[DataFrame, int]:
    """Return the distinct (basket, item) rows and the number of non-empty baskets (orders)."""
    lines = facts.select(order_of("order_no"), "product_key").toDF("basket", "item")
    items = materialize(lines.dropna().distinct(), "baskets")
    return items, items.select("basket").distinct().count()


def basket_pairs(facts: DataFrame, min_baskets: int = 3) -> DataFrame:
    """Compute confidence and lift for product pairs found in at least ``min_baskets`` orders."""
    items, basket_count = _build_baskets(facts)
    support_counts = items.groupBy("item").count()
    pairs = (
        pair_occurrences(items, min_baskets)
        .groupBy(F.col("item_a").alias("product_a"), F.col("item_b").alias("product_b"))
        .agg(F.count("*").alias("together"))
        .filter(F.col("together") >= min_baskets)
    )
    for side, other_side in ("ab", "ba"):
        join_key = f"product_{side}"
        pairs = lookup_join(
            pairs,
            support_counts.toDF(join_key, f"baskets_{side}"),
            join_key,
            salt_by=f"product_{other_side}",
            keys_from=items.withColumnRenamed("item", join_key),
        )
    confidence_a_to_b = F.col("together") / F.col("baskets_a")
    return pairs.select(
        "product_a",
        "product_b",
        "together",
        confidence_a_to_b.alias("confidence_a_to_b"),
        (F.col("together") / F.col("baskets_b")).alias("confidence_b_to_a"),
        (confidence_a_to_b * basket_count / F.col("baskets_b")).alias("lift"),
    )


def frequent_product_sets(
    facts: DataFrame, min_baskets: int = 5, one_in: int = 10_000
) -> DataFrame:
    """Find frequent itemsets of two or more products.

    An itemset needs at least ``min_baskets`` orders and a support of at least ``1 / one_in``.
    """
    items, basket_count = _build_baskets(facts)
    return frequent_sets(
        items, max(min_baskets, math.ceil(basket_count / one_in))
    ).select(
        F.array_join("items", ",").alias("product_keys"),
        F.size("items").alias("set_size"),
        "baskets",
    )
