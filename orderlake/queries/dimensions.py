"""Queries that build, merge and repair the dimension tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.functions.text import hash_key
from orderlake.operators import history, scd2
from orderlake.operators.cleansing import clean_lines, passing_lines
from orderlake.operators.dates import date_dimension
from orderlake.plans.dimensions import merge_with_late_quarantine, merge_into
from orderlake.quality.tables import build_change_feed
from orderlake.queries import shared_sql as sql
from orderlake.schema import CUSTOMERS, PRODUCTS, Dimension
from orderlake.sources.inputs import read_input, read_versions
from orderlake.sources.scratch import create_scratch_table
from orderlake.sources.table import Table


def _lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return passing_lines(read_input(spark, data_dir, "raw_orders"))


def _read_incoming_versions(
    spark: SparkSession, data_dir: str, dimension: Dimension
) -> DataFrame:
    return scd2.build_incoming_versions(_lines(spark, data_dir), dimension)


def _copy_dimension_to_scratch(
    spark: SparkSession, data_dir: str, dimension: Dimension
) -> Table:
    stored = read_versions(spark, data_dir, dimension)
    return create_scratch_table(spark, f"dim_{dimension.label}s").overwrite(stored)


def member_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the hash key of every customer and product name in the clean lines."""
    name_columns = [F.col(dim.name).alias(dim.label) for dim in (CUSTOMERS, PRODUCTS)]
    members = (
        _lines(spark, data_dir)
        .unpivot([], name_columns, "dimension", "member_name")
        .distinct()
    )
    return members.withColumn("member_key", hash_key("member_name"))


MEMBER_KEYS_SQL = f"""{sql.WITH_CLEAN}
SELECT 'customer' AS dimension, customer_name AS member_name, md5(customer_name) AS member_key
FROM clean UNION SELECT 'product', product_name, md5(product_name) FROM clean
"""


def dim_customers_first_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create dim_customers: one open version per name, as of its earliest order."""
    incoming = _read_incoming_versions(spark, data_dir, CUSTOMERS)
    return merge_into(
        create_scratch_table(spark, "dim_customers"), incoming, CUSTOMERS
    ).read()


FIRST_CUSTOMER_VERSIONS_SQL = f"{sql.WITH_CLEAN} {sql.first_versions(CUSTOMERS)}"


def dim_products_first_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create dim_products: one open version per name, as of its earliest order."""
    incoming = _read_incoming_versions(spark, data_dir, PRODUCTS)
    return merge_into(
        create_scratch_table(spark, "dim_products"), incoming, PRODUCTS
    ).read()


FIRST_PRODUCT_VERSIONS_SQL = f"{sql.WITH_CLEAN} {sql.first_versions(PRODUCTS)}"


def dim_date_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write dim_date from the order dates that occur in clean lines."""
    dim_date = date_dimension(_lines(spark, data_dir))
    return create_scratch_table(spark, "dim_date").overwrite(dim_date).read()


DATE_DIMENSION_SQL = f"""{sql.WITH_CLEAN}
SELECT date_key, year(date_key)::INT AS year, month(date_key)::INT AS month,
       day(date_key)::INT AS day, quarter(date_key)::INT AS quarter,
       strftime(date_key, '%a') AS day_of_week, strftime(date_key, '%B') AS month_name
FROM (SELECT DISTINCT order_date AS date_key FROM clean)
"""


def dim_customers_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge raw_orders into the customer dimension as a single batch."""
    table = _copy_dimension_to_scratch(spark, data_dir, CUSTOMERS)
    return merge_into(
        table, _read_incoming_versions(spark, data_dir, CUSTOMERS), CUSTOMERS
    ).read()


MERGED_CUSTOMERS_SQL = f"{sql.WITH_MERGED} SELECT * FROM customers"


def dim_products_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge raw_orders into the product dimension as a single batch."""
    table = _copy_dimension_to_scratch(spark, data_dir, PRODUCTS)
    return merge_into(
        table, _read_incoming_versions(spark, data_dir, PRODUCTS), PRODUCTS
    ).read()


MERGED_PRODUCTS_SQL = f"{sql.WITH_MERGED} SELECT * FROM products"


def dim_customers_change_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rows added and removed by the customer merge, for syncing downstream replicas."""
    before = read_versions(spark, data_dir, CUSTOMERS)
    return build_change_feed(before, dim_customers_merge(spark, data_dir))


CUSTOMER_CHANGE_FEED_SQL = f"""{sql.WITH_MERGED}
SELECT *, count(*) AS copies FROM (
    SELECT *, 'added' AS change FROM (FROM customers EXCEPT ALL FROM stored_customers)
    UNION ALL
    SELECT *, 'removed' FROM (FROM stored_customers EXCEPT ALL FROM customers))
GROUP BY ALL
"""


def _changes_sql(dimension: Dimension) -> str:
    diff_template = (
        "CASE WHEN bool_or(s.valid_until IS NULL AND s.@ <> i.@) THEN '@' END"
    )
    return f"""{sql.WITH_CLEAN}, compared AS (
        SELECT {dimension.key}, i.{dimension.name}, i.valid_from AS change_date,
               bool_or(s.valid_until IS NULL) FILTER (s.valid_from IS NOT NULL) AS is_open,
               concat_ws(',', {sql.expand_template(diff_template, dimension.attributes)}) AS changed_columns
        FROM ({sql.first_versions(dimension)}) i
        LEFT JOIN stored_{dimension.label}s s USING ({dimension.key}) GROUP BY ALL)
    SELECT {dimension.key}, {dimension.name}, change_date,
           CASE WHEN is_open IS NULL THEN 'new' WHEN NOT is_open THEN 'reopened'
                WHEN changed_columns <> '' THEN 'changed' ELSE 'unchanged' END AS action,
           changed_columns
    FROM compared"""


def dim_customers_change_detection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview each customer's merge action (new/reopened/changed/unchanged) and changed columns."""
    stored = read_versions(spark, data_dir, CUSTOMERS)
    return scd2.classify_changes(
        stored, _read_incoming_versions(spark, data_dir, CUSTOMERS), CUSTOMERS
    )


CUSTOMER_CHANGES_SQL = _changes_sql(CUSTOMERS)


def dim_products_change_detection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview each product's merge action (new/reopened/changed/unchanged) and changed columns."""
    stored = read_versions(spark, data_dir, PRODUCTS)
    return scd2.classify_changes(
        stored, _read_incoming_versions(spark, data_dir, PRODUCTS), PRODUCTS
    )


PRODUCT_CHANGES_SQL = _changes_sql(PRODUCTS)


def dim_products_merge_staging(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage the source rows for a single MERGE INTO that both closes and opens product versions."""
    stored = read_versions(spark, data_dir, PRODUCTS)
    return scd2.stage_changes(
        stored, _read_incoming_versions(spark, data_dir, PRODUCTS), PRODUCTS
    )


STAGED_PRODUCT_CHANGES_SQL = f"""{sql.WITH_CLEAN}, incoming AS ({sql.first_versions(PRODUCTS)})
SELECT * EXCLUDE (valid_from, valid_until), valid_from AS change_date FROM (
    SELECT product_key AS merge_key, * FROM incoming
    UNION ALL
    SELECT NULL, i.* FROM incoming i JOIN stored_products s ON {sql.closes_version(PRODUCTS)})
"""


def dim_customers_merge_hold_late(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge raw_orders into the customer dimension, quarantining late-arriving lines."""
    lines = clean_lines(read_input(spark, data_dir, "raw_orders"))
    table = _copy_dimension_to_scratch(spark, data_dir, CUSTOMERS)
    quarantine = create_scratch_table(spark, "late_lines")
    return merge_with_late_quarantine(
        table, quarantine, lines, CUSTOMERS, batch_id=1
    ).read()


CUSTOMERS_MERGED_WITHOUT_LATE_SQL = f"""{sql.WITH_CLEAN}, on_time AS (
    FROM clean l ANTI JOIN stored_customers s
    ON s.customer_key = md5(l.customer_name) AND l.order_date <= s.valid_from)
SELECT * FROM ({sql.merged_versions(CUSTOMERS, sql.first_versions(CUSTOMERS, "on_time"))})
"""


def dim_customers_load_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write dim_customers as if each load were merged in order, tagging versions with load IDs."""
    incoming = scd2.build_incoming_versions(
        _lines(spark, data_dir), CUSTOMERS, per=["load_id"]
    )
    replayed = scd2.replay_loads(
        read_versions(spark, data_dir, CUSTOMERS), incoming, CUSTOMERS
    )
    return create_scratch_table(spark, "dim_customers").overwrite(replayed).read()


REPLAYED_CUSTOMERS_SQL = f"""{sql.WITH_CLEAN_BY_LOAD}
SELECT * EXCLUDE (step) FROM ({sql.snapshots_by_load(CUSTOMERS)}) QUALIFY step = max(step) OVER ()
"""


def dim_customers_current(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one open version per current customer, with its first valid_from and version count."""
    return scd2.get_current_members(
        read_versions(spark, data_dir, CUSTOMERS), CUSTOMERS
    )


CURRENT_CUSTOMERS_SQL = f"""
SELECT * EXCLUDE (valid_until) FROM (
    SELECT *, min(valid_from) OVER (PARTITION BY customer_key) AS first_valid_from,
           count(*) OVER (PARTITION BY customer_key) AS version_count
    FROM stored_customers)
WHERE valid_until IS NULL
QUALIFY row_number() OVER (PARTITION BY customer_key
    ORDER BY valid_from DESC, customer_name, {sql.expand_template("@ NULLS FIRST", CUSTOMERS.attributes)}) = 1
"""


def open_product_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all open product versions, which a merge would compare incoming rows against."""
    return read_versions(spark, data_dir, PRODUCTS).filter(scd2.is_open())


OPEN_PRODUCT_VERSIONS_SQL = "SELECT * FROM stored_products WHERE valid_until IS NULL"


def dim_customers_full_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild customer history from all orders, capturing every change between order dates."""
    return history.build_full_history(_lines(spark, data_dir), CUSTOMERS)


def _versions_sql(dimension: Dimension, last_end: str = "NULL") -> str:
    """Build SQL for SCD2 versions from a ``days`` relation with one row per key and valid_from."""
    change_condition = sql.expand_template(
        "@ IS DISTINCT FROM lag(@) OVER by_day", dimension.attributes, " OR "
    )
    window_spec = f"(PARTITION BY {dimension.key} ORDER BY valid_from)"
    return f"""
    SELECT {", ".join(dimension.columns[:-1])},
           coalesce(lead(valid_from) OVER {window_spec}, {last_end}) AS valid_until
    FROM (SELECT * FROM days WINDOW by_day AS {window_spec}
          QUALIFY row_number() OVER by_day = 1 OR {change_condition})"""


FULL_CUSTOMER_HISTORY_SQL = f"""{sql.WITH_CLEAN},
days AS ({sql.first_versions(CUSTOMERS, per="order_date")}) {_versions_sql(CUSTOMERS)}
"""


def dim_products_late_change_splice(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill product history with all new and late-arriving changes at their effective dates."""
    table = _copy_dimension_to_scratch(spark, data_dir, PRODUCTS)
    backfilled = history.backfill_history(
        table.read(), _lines(spark, data_dir), PRODUCTS
    )
    return table.overwrite(backfilled).read()


SPLICED_PRODUCT_HISTORY_SQL = f"""{sql.WITH_CLEAN}, observations AS (
    SELECT md5(product_name) AS product_key, product_name, product_category, product_container,
           order_date AS valid_from, 1 AS precedence FROM clean
    UNION ALL
    SELECT * EXCLUDE (valid_until), 2 FROM stored_products
    WHERE valid_until IS NULL OR valid_until > valid_from),
days AS (
    FROM observations QUALIFY row_number() OVER (PARTITION BY product_key, valid_from ORDER BY
        precedence, product_category NULLS FIRST, product_container NULLS FIRST, product_name) = 1)
{_versions_sql(PRODUCTS)}
"""


def dim_customers_history_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rewrite customer history to remove overlaps, gaps and redundant versions."""
    table = _copy_dimension_to_scratch(spark, data_dir, CUSTOMERS)
    return table.overwrite(history.repair_history(table.read(), CUSTOMERS)).read()


REPAIRED_CUSTOMER_HISTORY_SQL = f"""
WITH kept AS (
    FROM stored_customers WHERE valid_until IS NULL OR valid_until > valid_from
    QUALIFY row_number() OVER (PARTITION BY customer_key, valid_from
        ORDER BY valid_until DESC NULLS FIRST, customer_name,
                 {sql.expand_template("@ NULLS FIRST", CUSTOMERS.attributes)}) = 1),
days AS (
    SELECT *, first_value(valid_until) OVER (
        PARTITION BY customer_key ORDER BY valid_from DESC) AS history_end FROM kept)
{_versions_sql(CUSTOMERS, last_end="history_end")}
"""


def product_price_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each product's retail price history, which the dimension doesn't track."""
    return history.build_price_history(_lines(spark, data_dir))


PRICE_HISTORY_SQL = f"""{sql.WITH_CLEAN}, days AS (
    SELECT product_name, order_date, max(retail_price) AS price FROM clean
    WHERE product_name <> 'Unknown' AND retail_price IS NOT NULL GROUP BY ALL),
runs AS (
    SELECT *, row_number() OVER (PARTITION BY product_name ORDER BY order_date)
            - row_number() OVER (PARTITION BY product_name, price ORDER BY order_date) AS run
    FROM days),
periods AS (
    SELECT product_name, price, run, min(order_date) AS valid_from, count(*) AS order_days
    FROM runs GROUP BY ALL)
SELECT product_name, valid_from, lead(valid_from) OVER by_day AS valid_until,
       price AS retail_price, lag(price) OVER by_day AS previous_price, order_days
FROM periods WINDOW by_day AS (PARTITION BY product_name ORDER BY valid_from)
"""
