"""Gold-layer reporting queries over the stored star schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from orderlake.marts import customers, estimates, fulfilment, products, sales
from orderlake.plans.corrections import upsert_facts
from orderlake.plans.gold import refresh_changed_partitions
from orderlake.queries import shared_sql as sql
from orderlake.queries.dimensions import CURRENT_CUSTOMERS_SQL
from orderlake.queries.facts import UPSERTED_FACTS_SQL, stored_fact_table
from orderlake.schema import CUSTOMERS, PRODUCTS
from orderlake.sources.inputs import read_input, read_inputs
from orderlake.sources.scratch import create_scratch_table

_DIMENSION_COLUMNS = (
    "customer_name",
    "city",
    "state",
    "customer_type",
    "product_name",
    "product_category",
)
_ORDER_ID_EXPR = "split_part(order_no, '-', 1)"
_REVENUE_EXPR = "round(sum(total), 2)"
_WITH_WIDE = f"""WITH wide AS (
    SELECT f.*, {sql.expand_template("coalesce(@, 'Unknown') AS @", _DIMENSION_COLUMNS)}, year(date_key)::INT AS year,
           round(order_total - cost_price * order_quantity, 2) AS profit
    FROM (SELECT *, row_number() OVER () AS fact FROM stored_facts) f
    LEFT JOIN stored_customers c
        ON c.customer_key = f.customer_key AND {sql.valid_on_end_exclusive("c", "date_key")}
    LEFT JOIN stored_products p
        ON p.product_key = f.product_key AND {sql.valid_on_end_exclusive("p", "date_key")}
    QUALIFY row_number() OVER (PARTITION BY fact ORDER BY
        c.valid_from DESC, c.customer_name, {sql.expand_template("c.@ NULLS FIRST", CUSTOMERS.attributes)},
        p.valid_from DESC, p.product_name, {sql.expand_template("p.@ NULLS FIRST", PRODUCTS.attributes)}
    ) = 1)"""


def gold_sales_wide(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a denormalized sales table with dimension attributes as of each order date."""
    tables = read_inputs(
        spark, data_dir, "stored_facts", "stored_customers", "stored_products"
    )
    return (
        create_scratch_table(spark, "sales_wide")
        .overwrite(sales.sales_wide(*tables))
        .read()
    )


SALES_WIDE_SQL = f"""{_WITH_WIDE}
SELECT order_no, date_key, customer_key, customer_name, city, state, customer_type, product_key,
       product_name, product_category, order_quantity, total, profit
FROM wide
"""


def gold_order_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the facts to one row per order."""
    return sales.order_headers(read_input(spark, data_dir, "stored_facts"))


ORDER_HEADERS_SQL = f"""
SELECT {_ORDER_ID_EXPR} AS order_id, min(date_key) AS order_date, count(*) AS lines,
       count(DISTINCT product_key) AS products, sum(order_quantity)::BIGINT AS units,
       {_REVENUE_EXPR} AS revenue,
       CASE WHEN count(ship_date) = count(*) THEN max(ship_date) END AS shipped_on
FROM stored_facts GROUP BY ALL
"""


def gold_region_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up revenue and distinct customers at city, state, year and grand total levels."""
    return sales.region_rollup(
        *read_inputs(spark, data_dir, "stored_facts", "stored_customers")
    )


REGION_ROLLUP_SQL = f"""{_WITH_WIDE}
SELECT CASE grouping(year, state, city)
           WHEN 0 THEN 'city' WHEN 1 THEN 'state' WHEN 3 THEN 'year' ELSE 'all' END AS level,
       year, state, city, count(*) AS lines, count(DISTINCT customer_key) AS customers,
       {_REVENUE_EXPR} AS revenue
FROM wide GROUP BY ROLLUP (year, state, city) HAVING count(*) > 0
"""


def gold_daily_revenue_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return revenue per calendar day with a 28-day moving average and a year-to-date total."""
    return sales.daily_revenue_trend(read_input(spark, data_dir, "stored_facts"))


DAILY_REVENUE_TREND_SQL = f"""
WITH calendar AS (
    SELECT unnest(generate_series(min(date_key), max(date_key), INTERVAL 1 DAY))::DATE AS date_key
    FROM stored_facts),
days AS (
    SELECT date_key, coalesce({_REVENUE_EXPR}, 0) AS revenue
    FROM calendar LEFT JOIN stored_facts USING (date_key) GROUP BY ALL)
SELECT *, avg(revenue) OVER (ORDER BY date_key ROWS 27 PRECEDING) AS average_28_days,
       round(sum(revenue) OVER (PARTITION BY year(date_key) ORDER BY date_key), 2) AS year_to_date
FROM days
"""


def gold_manager_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank account managers by quarterly revenue, with order, customer and discount totals."""
    return sales.manager_scorecard(read_input(spark, data_dir, "stored_facts"))


MANAGER_SCORECARD_SQL = f"""
SELECT *, (rank() OVER (PARTITION BY year, quarter ORDER BY revenue DESC))::INT AS revenue_rank
FROM (SELECT year(date_key)::INT AS year, quarter(date_key)::INT AS quarter, account_manager,
             count(DISTINCT {_ORDER_ID_EXPR}) AS order_count, count(DISTINCT customer_key) AS customers,
             {_REVENUE_EXPR} AS revenue, round(sum(coalesce(discount_amount, 0)), 2) AS discount_given
      FROM stored_facts GROUP BY ALL)
"""


def gold_shipping_lead_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize days from order to shipment by ship mode and priority."""
    return fulfilment.shipping_lead_times(read_input(spark, data_dir, "stored_facts"))


SHIPPING_LEAD_TIMES_SQL = """
SELECT * EXCLUDE (days), list_avg(days) AS mean_days,
       days[(len(days) + 1) // 2]::INT AS median_days,
       days[(9 * len(days) + 9) // 10]::INT AS p90_days
FROM (SELECT ship_mode, order_priority, count(*) AS lines, count(*) - count(ship_date) AS undated,
             count(*) FILTER (ship_date < date_key) AS backdated,
             list_sort(list(ship_date - date_key) FILTER (ship_date >= date_key)) AS days
      FROM stored_facts GROUP BY ALL)
"""


def gold_open_order_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a daily snapshot of unshipped order lines by ship mode."""
    return fulfilment.open_order_backlog(read_input(spark, data_dir, "stored_facts"))


OPEN_ORDER_BACKLOG_SQL = f"""
SELECT date_key + age::INT AS snapshot_date, ship_mode, count(*) AS open_lines,
       {_REVENUE_EXPR} AS open_value, max(age)::INT AS oldest_days
FROM (SELECT *, unnest(range(ship_date - date_key)) AS age FROM stored_facts) GROUP BY ALL
"""


def gold_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match returns to the preceding purchase and flag those exceeding the quantity purchased."""
    return fulfilment.returns_with_purchases(
        read_input(spark, data_dir, "stored_facts")
    )


RETURNS_SQL = f"""
WITH returned AS (
    SELECT customer_key, product_key, date_key AS returned_on,
           -sum(order_quantity)::BIGINT AS returned_units, -{_REVENUE_EXPR} AS refund
    FROM stored_facts WHERE order_quantity < 0 GROUP BY ALL)
SELECT returned.*, max(date_key) FILTER (order_quantity > 0) AS bought_on,
       sum(order_quantity) < 0 AS exceeds_purchases
FROM returned JOIN stored_facts USING (customer_key, product_key)
WHERE date_key <= returned_on GROUP BY ALL
"""


def gold_top_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten customers by revenue for each year and state."""
    tables = read_inputs(spark, data_dir, "stored_facts", "stored_customers")
    return customers.top_customers(*tables)


TOP_CUSTOMERS_SQL = f"""{_WITH_WIDE}
SELECT year, state,
       (row_number() OVER (PARTITION BY year, state ORDER BY revenue DESC, customer_key))::INT
           AS position,
       customer_key, revenue, lines
FROM (SELECT year, state, customer_key, {_REVENUE_EXPR} AS revenue, count(*) AS lines
      FROM wide WHERE customer_key IS NOT NULL GROUP BY ALL)
QUALIFY position <= 10
"""


def gold_revenue_as_was_and_as_is(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate yearly revenue by customer type at order time (as-was) and current type (as-is)."""
    tables = read_inputs(spark, data_dir, "stored_facts", "stored_customers")
    return customers.revenue_as_was_and_as_is(*tables)


RESTATED_REVENUE_SQL = f"""{_WITH_WIDE}
SELECT year, wide.customer_type AS type_then, coalesce(today.customer_type, 'Unknown') AS type_now,
       count(*) AS lines, count(DISTINCT customer_key) AS customers, {_REVENUE_EXPR} AS revenue
FROM wide LEFT JOIN ({CURRENT_CUSTOMERS_SQL}) today USING (customer_key) GROUP BY ALL
"""


def gold_customer_rfm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each customer from 1 to 5 on recency, frequency and monetary value (RFM)."""
    return customers.customer_rfm(read_input(spark, data_dir, "stored_facts"))


_QUINTILE_SCORE_TEMPLATE = (
    "(1 + 5 * (rank() OVER (ORDER BY @) - 1) // count(*) OVER ())::INT"
)

CUSTOMER_RFM_SQL = f"""
SELECT *, {sql.expand_template(_QUINTILE_SCORE_TEMPLATE, ["recency_days DESC"])} AS recency_score,
       {sql.expand_template(_QUINTILE_SCORE_TEMPLATE, ["order_count"])} AS frequency_score,
       {sql.expand_template(_QUINTILE_SCORE_TEMPLATE, ["revenue"])} AS revenue_score
FROM (SELECT customer_key,
             ((SELECT max(date_key) FROM stored_facts) - max(date_key))::INT AS recency_days,
             count(DISTINCT {_ORDER_ID_EXPR}) AS order_count, {_REVENUE_EXPR} AS revenue
      FROM stored_facts WHERE customer_key IS NOT NULL GROUP BY customer_key)
"""


def gold_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly retention and revenue for customer cohorts defined by first order month."""
    return customers.cohort_retention(read_input(spark, data_dir, "stored_facts"))


COHORT_RETENTION_SQL = f"""
WITH cohorts AS (
    SELECT *, count(*) OVER (PARTITION BY cohort_month) AS cohort_size
    FROM (SELECT customer_key, date_trunc('month', min(date_key))::DATE AS cohort_month
          FROM stored_facts WHERE customer_key IS NOT NULL GROUP BY ALL))
SELECT cohort_month, date_diff('month', cohort_month, date_key)::INT AS months_since, cohort_size,
       count(DISTINCT customer_key) AS active_customers,
       count(DISTINCT customer_key) / cohort_size AS retention, {_REVENUE_EXPR} AS revenue
FROM stored_facts JOIN cohorts USING (customer_key) GROUP BY cohort_month, months_since, cohort_size
"""


def gold_monthly_category_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly units, revenue, profit and year-over-year growth by product category."""
    tables = read_inputs(spark, data_dir, "stored_facts", "stored_products")
    return products.monthly_category_revenue(*tables)


MONTHLY_CATEGORY_REVENUE_SQL = f"""{_WITH_WIDE}, months AS (
    SELECT date_trunc('month', date_key)::DATE AS order_month, product_category, count(*) AS lines,
           sum(order_quantity)::BIGINT AS units, {_REVENUE_EXPR} AS revenue,
           round(sum(profit), 2) AS profit
    FROM wide GROUP BY ALL)
SELECT m.*, b.revenue AS revenue_year_before,
       CASE WHEN b.revenue > 0 THEN (m.revenue - b.revenue) / b.revenue END AS growth
FROM months m LEFT JOIN months b
ON b.product_category = m.product_category AND b.order_month = m.order_month - INTERVAL 1 YEAR
"""


def gold_discount_margin(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize profit margin and loss-making lines by product category and discount rate."""
    tables = read_inputs(spark, data_dir, "stored_facts", "stored_products")
    return products.discount_margin(*tables)


DISCOUNT_MARGIN_SQL = f"""{_WITH_WIDE}
SELECT *, CASE WHEN net_sales > 0 THEN profit / net_sales END AS margin
FROM (SELECT product_category, round(discount_percent * 10000)::BIGINT AS discount_points,
             count(*) AS lines, count(*) FILTER (profit < 0) AS loss_lines,
             round(sum(order_total), 2) AS net_sales, round(sum(profit), 2) AS profit
      FROM wide WHERE discount_percent IS NOT NULL AND cost_price IS NOT NULL GROUP BY ALL)
"""


def gold_sales_bridge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each category's yearly net sales change into volume, price and assortment effects."""
    return products.sales_bridge(
        *read_inputs(spark, data_dir, "stored_facts", "stored_products")
    )


SALES_BRIDGE_SQL = f"""{_WITH_WIDE}, years AS (
    SELECT year, product_category, [product_key] AS product, sum(order_quantity) AS units,
           round(sum(order_total) * 100) AS cents
    FROM wide GROUP BY ALL),
compared AS (
    SELECT year, product_category, y.cents, b.cents AS cents_before,
           CASE WHEN b.units > 0 THEN round((y.units - b.units) * b.cents / b.units)
                ELSE y.cents - b.cents END AS volume
    FROM years y FULL JOIN (SELECT * REPLACE (year + 1 AS year) FROM years) b
    USING (year, product_category, product))
SELECT year, product_category, coalesce(sum(cents_before), 0) / 100 AS sales_before,
       coalesce(sum(volume), 0) / 100 AS volume_effect,
       coalesce(sum(cents - cents_before - volume), 0) / 100 AS price_effect,
       coalesce(sum(cents) FILTER (cents_before IS NULL), 0) / 100 AS new_products,
       coalesce(-sum(cents_before) FILTER (cents IS NULL), 0) / 100 AS dropped_products,
       coalesce(sum(cents), 0) / 100 AS sales
FROM compared
WHERE year > (SELECT min(year) FROM years) AND year <= (SELECT max(year) FROM years) GROUP BY ALL
"""


def gold_daily_sales_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build daily sales, upsert raw_orders into the facts, and refresh only changed partitions."""
    fact_table = stored_fact_table(spark, data_dir)
    mart_table = create_scratch_table(spark, "daily_sales")
    refresh_changed_partitions(mart_table, fact_table, sales.daily_sales)
    upsert_facts(fact_table, read_input(spark, data_dir, "raw_orders"))
    refresh_changed_partitions(mart_table, fact_table, sales.daily_sales)
    daily_sales = mart_table.read()
    return daily_sales.select(
        "processing_date", *daily_sales.drop("processing_date").columns
    )


REFRESHED_DAILY_SALES_SQL = f"""
SELECT processing_date, date_key, ship_mode, order_priority, count(*) AS lines,
       sum(order_quantity)::BIGINT AS units, {_REVENUE_EXPR} AS revenue,
       round(sum(round(order_total - cost_price * order_quantity, 2)), 2) AS profit
FROM ({UPSERTED_FACTS_SQL}) GROUP BY ALL
"""


def gold_product_abc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify products as A, B or C by their cumulative share of revenue."""
    return products.product_abc(read_input(spark, data_dir, "stored_facts"))


PRODUCT_ABC_SQL = f"""
WITH ranked AS (
    SELECT *, row_number() OVER best_first AS position,
           sum(revenue::DECIMAL(30, 2)) OVER best_first AS so_far,
           sum(revenue::DECIMAL(30, 2)) OVER () AS overall
    FROM (SELECT product_key, {_REVENUE_EXPR} AS revenue FROM stored_facts
          WHERE product_key IS NOT NULL GROUP BY ALL HAVING revenue > 0)
    WINDOW best_first AS (ORDER BY revenue DESC, product_key))
SELECT product_key, revenue, position, so_far::DOUBLE / overall::DOUBLE AS cumulative_share,
       CASE WHEN so_far - revenue::DECIMAL(30, 2) < 0.8 * overall THEN 'A'
            WHEN so_far - revenue::DECIMAL(30, 2) < 0.95 * overall THEN 'B'
            ELSE 'C' END AS abc_class
FROM ranked
"""


def gold_basket_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of products that are ordered together, with confidence and lift."""
    return products.basket_pairs(read_input(spark, data_dir, "stored_facts"))


_BASKET_ITEMS_CTE = f"""items AS (
    SELECT *, count(*) OVER (PARTITION BY product_key) AS baskets
    FROM (SELECT DISTINCT {_ORDER_ID_EXPR} AS basket, product_key FROM stored_facts
          WHERE product_key IS NOT NULL))"""

BASKET_PAIRS_SQL = f"""WITH {_BASKET_ITEMS_CTE}
SELECT a.product_key AS product_a, b.product_key AS product_b, count(*) AS together,
       count(*) / a.baskets AS confidence_a_to_b, count(*) / b.baskets AS confidence_b_to_a,
       count(*) * (SELECT count(DISTINCT basket) FROM items) / (a.baskets * b.baskets) AS lift
FROM items a JOIN items b ON a.basket = b.basket AND a.product_key < b.product_key
GROUP BY a.product_key, b.product_key, a.baskets, b.baskets HAVING count(*) >= 3
"""


def frequent_product_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find all frequent itemsets of two or more products ordered together."""
    return products.frequent_product_sets(read_input(spark, data_dir, "stored_facts"))


FREQUENT_PRODUCT_SETS_SQL = f"""WITH RECURSIVE {_BASKET_ITEMS_CTE},
found AS (
    SELECT basket, [product_key] AS members FROM items
    UNION ALL
    SELECT basket, list_append(members, product_key) FROM found JOIN items USING (basket)
    WHERE product_key > members[-1]
    QUALIFY count(*) OVER (PARTITION BY members, product_key)
        >= (SELECT greatest(5, count(DISTINCT basket) / 10000) FROM items))
SELECT array_to_string(members, ',') AS product_keys, len(members)::INT AS set_size,
       count(*) AS baskets
FROM found WHERE len(members) > 1 GROUP BY members
"""


def approx_distinct_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write monthly sketches, then estimate distinct customers per month, per year and overall."""
    sketches = estimates.monthly_customer_sketches(
        read_input(spark, data_dir, "stored_facts")
    )
    return estimates.distinct_customers(
        create_scratch_table(spark, "sketches").overwrite(sketches).read()
    )


def approx_line_total_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and upper percentiles of line totals by year and ship mode."""
    return estimates.line_total_quantiles(read_input(spark, data_dir, "stored_facts"))
