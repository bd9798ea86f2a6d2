"""Queries that build and update the fact table and validate its joins to the dimensions."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.concurrency import run_concurrently
from orderlake.functions.money import sum_amount
from orderlake.operators.cleansing import clean_lines, passing_lines, placement_of
from orderlake.operators.facts import (
    BINDING_COLUMNS,
    bind_all_versions,
    bind_single_version,
    binding_periods,
)
from orderlake.operators.history import repair_history, backfill_history
from orderlake.operators.point_in_time import (
    join_all_versions,
    join_periods,
    winning_periods,
)
from orderlake.operators.scd2 import build_incoming_versions, merge_versions
from orderlake.plans.corrections import upsert_facts
from orderlake.plans.loads import apply_loads
from orderlake.plans.repairs import backfill_fact_keys, repair_facts
from orderlake.plans.silver import FactBuilder, run_silver
from orderlake.plans.warehouse import Warehouse
from orderlake.quality.loads import reconcile_revenue
from orderlake.quality.star import find_orphan_lines, measure_version_fanout
from orderlake.queries import dimensions
from orderlake.queries import shared_sql as sql
from orderlake.schema import CUSTOMERS, FACT_COLUMNS, LINE_COLUMNS, PRODUCTS, Dimension
from orderlake.sources.drop_folder import build_string_schema
from orderlake.sources.inputs import read_input, read_input_or_none, read_versions
from orderlake.sources.scratch import (
    materialize,
    create_scratch_folder,
    create_scratch_table,
)
from orderlake.sources.table import Table, partition_filter, create_empty_df


def create_scratch_warehouse(spark: SparkSession, data_dir: str) -> Warehouse:
    """Create a scratch warehouse seeded with the stored dimensions and no facts."""
    return Warehouse(spark, create_scratch_folder(spark, "warehouse")).adopt_dimensions(
        read_versions(spark, data_dir, CUSTOMERS),
        read_versions(spark, data_dir, PRODUCTS),
    )


def _build_first_load_facts(lines: DataFrame, bind: FactBuilder) -> DataFrame:
    return bind(
        lines,
        build_incoming_versions(lines, CUSTOMERS),
        build_incoming_versions(lines, PRODUCTS),
    )


def read_facts_or_empty(warehouse: Warehouse, bind: FactBuilder) -> DataFrame:
    """Read the fact table, or return an empty DataFrame with its schema if silver was skipped."""
    if warehouse.fact_sales.exists():
        return warehouse.fact_sales.read()
    return _build_first_load_facts(
        clean_lines(
            create_empty_df(warehouse.spark, build_string_schema(LINE_COLUMNS))
        ),
        bind,
    )


def _prepare_fact_inputs(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    """Return the column-pruned clean lines and the merged customer and product dimensions."""
    dimension_columns = [
        name for dim in (CUSTOMERS, PRODUCTS) for name in (dim.name, *dim.attributes)
    ]
    lines = clean_lines(read_input(spark, data_dir, "raw_orders"))
    lines = lines.select(
        "order_no", "order_date", "order_quantity", "total", *dimension_columns
    )
    lines = materialize(lines, "clean-lines")

    def merge_dimension(dimension: Dimension) -> DataFrame:
        stored_versions = read_versions(spark, data_dir, dimension)
        versions = merge_versions(
            stored_versions, build_incoming_versions(lines, dimension), dimension
        )
        return materialize(versions, "merged-versions")

    return [
        lines,
        *run_concurrently(
            spark,
            partial(merge_dimension, CUSTOMERS),
            partial(merge_dimension, PRODUCTS),
        ),
    ]


def silver_star_first_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run silver on raw_orders in an empty warehouse, and return the written facts."""
    warehouse = Warehouse(spark, create_scratch_folder(spark, "warehouse"))
    run_silver(read_input_or_none(spark, data_dir, "raw_orders"), warehouse)
    return read_facts_or_empty(warehouse, bind_all_versions).select(*FACT_COLUMNS)


FIRST_LOAD_FACTS_SQL = (
    f"{sql.WITH_CLEAN}, {sql.FIRST_LOAD_DIMENSION_CTES} {sql.all_version_facts()}"
)


def silver_star_incremental_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run silver on raw_orders against the stored dimensions, and return the written facts."""
    warehouse = create_scratch_warehouse(spark, data_dir)
    run_silver(read_input_or_none(spark, data_dir, "raw_orders"), warehouse)
    return read_facts_or_empty(warehouse, bind_all_versions).select(*FACT_COLUMNS)


INCREMENTAL_LOAD_FACTS_SQL = f"{sql.WITH_MERGED} {sql.all_version_facts()}"


def silver_revenue_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run an incremental silver load and reconcile monthly source revenue with the facts."""
    facts = silver_star_incremental_load(spark, data_dir)
    return reconcile_revenue(read_input(spark, data_dir, "raw_orders"), facts)


RECONCILED_REVENUE_SQL = f"""
WITH amounts AS (
    SELECT order_date, total,
           CASE WHEN row_number() OVER (PARTITION BY {sql.LINE_SELECT_LIST}) > 1 THEN 'duplicate'
                WHEN {sql.IS_VALID} THEN 'clean' ELSE 'rejected' END AS step
    FROM ({sql.typed_rows()})
    UNION ALL SELECT date_key, total, 'fact' FROM ({INCREMENTAL_LOAD_FACTS_SQL})),
months AS (
    SELECT date_trunc('month', order_date)::DATE AS order_month,
           {sql.expand_template("coalesce(sum(total) FILTER (step = '@'), 0) AS @",
                     ["duplicate", "rejected", "clean", "fact"])}
    FROM amounts GROUP BY ALL)
SELECT order_month, round(duplicate + rejected + clean, 2) AS delivered,
       {sql.expand_template("round(@, 2) AS @", ["duplicate", "rejected", "clean"])},
       round(fact - clean, 2) AS overstated
FROM months
"""


def silver_star_load_by_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the raw_orders loads sequentially and return the final fact-to-dimension bindings."""
    warehouse = create_scratch_warehouse(spark, data_dir)
    apply_loads(read_input(spark, data_dir, "raw_orders"), warehouse)
    return read_facts_or_empty(warehouse, bind_single_version).select(*BINDING_COLUMNS)


def load_by_load_sql(stored_customers: str, stored_products: str) -> str:
    """Build the sequential-load SQL to append to a WITH clause defining clean and clean_by_load."""
    return f"""
    last_rebuilt AS (
        SELECT month, max(step) AS step
        FROM (SELECT date_trunc('month', order_date) AS month,
                     dense_rank() OVER (ORDER BY load_id) AS step FROM clean_by_load)
        GROUP BY month),
    lines AS (FROM clean JOIN last_rebuilt ON month = date_trunc('month', order_date)),
    customers AS ({sql.snapshots_by_load(CUSTOMERS, stored=stored_customers)}),
    products AS ({sql.snapshots_by_load(PRODUCTS, stored=stored_products)})
    {sql.single_version_matches("lines", "customers", "products", also="@.step = l.step")}"""


LOAD_BY_LOAD_BINDINGS_SQL = f"""{sql.WITH_CLEAN_BY_LOAD}, clean AS ({sql.clean()}),
{load_by_load_sql("stored_customers", "stored_products")}
"""


def fact_single_version_binding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each clean line to a single version of each merged dimension."""
    lines, customers, products = _prepare_fact_inputs(spark, data_dir)
    joined = join_periods(lines, "order_date", **binding_periods(customers, products))
    return joined.withColumnRenamed("order_date", "date_key").select(*BINDING_COLUMNS)


SINGLE_VERSION_BINDINGS_SQL = f"""{sql.WITH_MERGED}
{sql.single_version_matches("clean", "customers", "products")}
"""


def _join_lines_to_versions(
    spark: SparkSession, data_dir: str, dimension: Dimension
) -> DataFrame:
    lines = clean_lines(read_input(spark, data_dir, "raw_orders"))
    versions = read_versions(spark, data_dir, dimension)
    return join_all_versions(
        materialize(
            lines.select("order_no", "order_date", "total", dimension.name),
            "clean-lines",
        ),
        "order_date",
        **{dimension.name: versions.withColumn("version_start", F.col("valid_from"))},
    )


def _lines_with_versions_sql(dimension: Dimension) -> str:
    return f"""{sql.WITH_CLEAN}
    SELECT order_no, order_date, total, l.{dimension.name}, {dimension.key},
           {sql.expand_template("v.@", dimension.attributes)}, valid_from AS version_start
    FROM clean l LEFT JOIN stored_{dimension.label}s v
    ON v.{dimension.name} = l.{dimension.name} AND {sql.valid_on_inclusive("v", "order_date")}"""


def lines_with_customer_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join clean lines to all stored customer versions valid on the order date (end inclusive)."""
    return _join_lines_to_versions(spark, data_dir, CUSTOMERS)


LINES_WITH_CUSTOMER_VERSIONS_SQL = _lines_with_versions_sql(CUSTOMERS)


def lines_with_product_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join clean lines to all stored product versions valid on the order date (end inclusive)."""
    return _join_lines_to_versions(spark, data_dir, PRODUCTS)


LINES_WITH_PRODUCT_VERSIONS_SQL = _lines_with_versions_sql(PRODUCTS)


def fact_orphans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize lines that would get a null dimension key in silver, by member and reason."""
    lines, customers, products = _prepare_fact_inputs(spark, data_dir)
    return find_orphan_lines(lines, customers, CUSTOMERS).union(
        find_orphan_lines(lines, products, PRODUCTS)
    )


_ORPHANS_TEMPLATE = f"""
    SELECT '@' AS dimension, @_name AS member_name, order_date, total,
           (SELECT min(valid_from) FROM @s v WHERE v.@_name = l.@_name) AS first_start
    FROM clean l ANTI JOIN @s v ON v.@_name = l.@_name AND {sql.valid_on_inclusive("v", "order_date")}"""

ORPHAN_LINES_SQL = f"""{sql.WITH_MERGED}
SELECT dimension, member_name,
       CASE WHEN order_date > '2099-12-31' THEN 'far_future'
            WHEN order_date >= first_start THEN 'in_gap' ELSE 'before_first_version' END AS reason,
       count(*) AS row_count, min(order_date) AS first_date, max(order_date) AS last_date,
       sum(total) AS revenue
FROM ({sql.expand_template(_ORPHANS_TEMPLATE, ["customer", "product"], " UNION ALL ")}) GROUP BY ALL
"""


def fact_version_fanout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the extra silver facts and revenue per day from lines matching multiple versions."""
    return measure_version_fanout(*_prepare_fact_inputs(spark, data_dir))


_MATCH_COUNT_TEMPLATE = f"""greatest(1, (
    SELECT count(*) FROM @s v WHERE v.@_name = l.@_name AND {sql.valid_on_inclusive("v", "order_date")}))"""

VERSION_FANOUT_SQL = f"""{sql.WITH_MERGED}
SELECT order_date AS date_key, count(*) AS clean_rows, count(*) FILTER (n > 1) AS multiplied_rows,
       sum(n - 1)::BIGINT AS extra_rows, sum((n - 1) * total) AS extra_revenue
FROM (SELECT *, {sql.expand_template(_MATCH_COUNT_TEMPLATE, ["customer", "product"], " * ")} AS n FROM clean l)
GROUP BY order_date HAVING max(n) > 1
"""


def stored_fact_table(spark: SparkSession, data_dir: str) -> Table:
    """Create a scratch fact table seeded with the stored facts."""
    stored_facts = read_input(spark, data_dir, "stored_facts")
    return create_scratch_table(spark, "fact_sales").overwrite(
        stored_facts, "processing_date"
    )


def fact_partition_overwrite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite the monthly fact partitions covered by raw_orders, then summarize every month."""
    bronze = read_input(spark, data_dir, "raw_orders")
    initial_versions = [
        build_incoming_versions(passing_lines(bronze), dim)
        for dim in (CUSTOMERS, PRODUCTS)
    ]
    table, placement, customers, products = run_concurrently(
        spark,
        partial(stored_fact_table, spark, data_dir),
        partial(placement_of, bronze),
        *(
            partial(materialize, versions, "first-versions")
            for versions in initial_versions
        ),
    )
    lines = clean_lines(bronze, placement=placement)
    files_before = table.files()
    facts = bind_all_versions(lines, customers, products, placement)
    table.as_arranged().replace_partitions(facts, "processing_date")
    written_months = {
        month
        for month, files in table.files().items()
        if files != files_before.get(month)
    }
    is_replaced = F.ifnull(
        partition_filter("processing_date", written_months), F.lit(False)
    )
    return (
        table.read()
        .groupBy("processing_date", is_replaced.alias("replaced"))
        .agg(F.count("*").alias("row_count"), sum_amount("total").alias("revenue"))
    )


OVERWRITTEN_PARTITIONS_SQL = f"""
WITH batch AS (
    SELECT date_trunc('month', date_key)::DATE AS processing_date, total
    FROM ({FIRST_LOAD_FACTS_SQL}))
SELECT processing_date, TRUE AS replaced, count(*) AS row_count, sum(total) AS revenue
FROM batch GROUP BY ALL
UNION ALL
SELECT processing_date, FALSE, count(*), sum(total)
FROM stored_facts ANTI JOIN batch USING (processing_date) GROUP BY ALL
"""


def fact_upsert_by_order_no(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert raw_orders into the stored facts, keeping the latest delivery of each order line."""
    table = stored_fact_table(spark, data_dir)
    upsert_facts(table, read_input(spark, data_dir, "raw_orders"))
    return table.read()


UPSERTED_FACTS_SQL = f"""
WITH latest AS (
    SELECT DISTINCT {sql.LINE_SELECT_LIST} FROM ({sql.typed_rows()}) WHERE {sql.IS_VALID}
    QUALIFY received_at = max(received_at) OVER (PARTITION BY order_no)),
batch AS (
    SELECT *, md5(customer_name) AS customer_key, md5(product_name) AS product_key,
           order_date AS date_key, date_trunc('month', order_date)::DATE AS processing_date
    FROM ({sql.filled("latest")}))
SELECT {", ".join(FACT_COLUMNS)}, processing_date FROM batch
UNION ALL
SELECT * FROM stored_facts ANTI JOIN batch USING (order_no)
"""


def stored_fact_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the stored facts and move each row to the partition for its order month."""
    table = stored_fact_table(spark, data_dir)
    repair_facts(table)
    return table.read()


REPAIRED_FACTS_SQL = """
SELECT DISTINCT * REPLACE (date_trunc('month', date_key)::DATE AS processing_date) FROM stored_facts
"""


def fact_rebind_after_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repair dimension history, backfill null fact keys, and return facts with their versions."""
    warehouse = Warehouse(spark, create_scratch_folder(spark, "warehouse"))
    lines = passing_lines(read_input(spark, data_dir, "raw_orders"))
    warehouse.adopt_dimensions(
        repair_history(read_versions(spark, data_dir, CUSTOMERS), CUSTOMERS),
        backfill_history(read_versions(spark, data_dir, PRODUCTS), lines, PRODUCTS),
    )
    warehouse.fact_sales.overwrite(
        read_input(spark, data_dir, "stored_facts"), "processing_date"
    )
    backfill_result = backfill_fact_keys(
        warehouse, read_input(spark, data_dir, "stored_fact_names")
    )

    columns = [
        name
        for name in (*BINDING_COLUMNS, "processing_date")
        if "valid_from" not in name
    ]
    backfilled = backfill_result.facts.select(columns)
    unchanged = warehouse.fact_sales.read().select(columns).exceptAll(backfilled)
    facts = unchanged.withColumn("rebound", F.lit(False)).union(
        backfilled.select("*", F.lit(True))
    )
    periods = {
        dim.key: winning_periods(
            table.read(),
            dim.key,
            [F.col("valid_from").alias(f"{dim.label}_valid_from")],
        )
        for dim, table in warehouse.versioned_dimensions.items()
    }
    facts_with_versions = join_periods(
        materialize(facts, "facts"), "date_key", **periods
    )
    return facts_with_versions.select(*BINDING_COLUMNS, "processing_date", "rebound")


_PROPOSED_KEY_TEMPLATE = """CASE WHEN @_key IS NULL THEN (
    SELECT CASE WHEN count(DISTINCT @_name) = 1 THEN md5(min(@_name)) END
    FROM stored_fact_names n WHERE n.order_no = f.order_no) END AS proposed_@"""
_BACKDATED_CTE_TEMPLATE = """@s AS (
    SELECT @_key, valid_until,
           CASE WHEN valid_from > min(valid_from) OVER (PARTITION BY @_key) THEN valid_from
                ELSE least(valid_from, first_order) END AS valid_from
    FROM mended_@s LEFT JOIN (
        SELECT proposed_@ AS @_key, min(date_key) AS first_order FROM proposals GROUP BY ALL)
    USING (@_key))"""
_VERSION_JOIN_TEMPLATE = f"""LEFT JOIN @s
    ON @s.@_key = coalesce(f.@_key, proposed_@) AND {sql.valid_on_end_exclusive("@s", "date_key")}"""
_DIMENSION_LABELS = ("customer", "product")

REBOUND_FACTS_SQL = f"""
WITH mended_customers AS ({dimensions.REPAIRED_CUSTOMER_HISTORY_SQL}),
mended_products AS ({dimensions.SPLICED_PRODUCT_HISTORY_SQL}),
proposals AS (SELECT *, {sql.expand_template(_PROPOSED_KEY_TEMPLATE, _DIMENSION_LABELS)} FROM stored_facts f),
{sql.expand_template(_BACKDATED_CTE_TEMPLATE, _DIMENSION_LABELS)}
SELECT order_no, date_key,
       {sql.expand_template("coalesce(f.@_key, @s.@_key) AS @_key, @s.valid_from AS @_valid_from", _DIMENSION_LABELS)},
       order_quantity, total, processing_date,
       {sql.expand_template("(f.@_key IS NULL AND @s.@_key IS NOT NULL)", _DIMENSION_LABELS, " OR ")} AS rebound
FROM proposals f {sql.expand_template(_VERSION_JOIN_TEMPLATE, _DIMENSION_LABELS, " ")}
"""
