"""Data quality reports for the source files, raw_orders and the stored star schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from orderlake.operators.cleansing import passing_lines
from orderlake.quality import customer_names, exports, lines, loads, star
from orderlake.queries import shared_sql as sql
from orderlake.schema import CUSTOMERS, EXPORT_HEADER, LINE_COLUMNS, PRODUCTS
from orderlake.sources.inputs import read_input, read_inputs, read_versions


def csv_header_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit headers, classifying each file as ignored, empty, standard, reordered or different."""
    return exports.audit_headers(
        *read_inputs(spark, data_dir, "drop_files", "drop_lines")
    )


HEADER_AUDIT_SQL = f"""
SELECT file_id, file_name,
       CASE WHEN file_name NOT LIKE '%.csv' THEN 'ignored' WHEN header_line IS NULL THEN 'empty'
            WHEN found = standard THEN 'standard'
            WHEN list_sort(found) = list_sort(standard) THEN 'reordered'
            ELSE 'different' END AS verdict,
       len(found)::INT AS column_count,
       coalesce(array_to_string([n FOR n IN standard IF n NOT IN found], ','), '')
           AS missing_columns,
       coalesce(array_to_string([n FOR n IN found IF n NOT IN standard], ','), '') AS extra_columns,
       (SELECT count(*) FROM drop_lines l
        WHERE l.file_id = f.file_id AND trim(line_text, ' ') <> '') AS data_lines
FROM (SELECT *, coalesce(string_split(header_line, ','), []) AS found,
             {list(EXPORT_HEADER)} AS standard FROM drop_files) f
"""


def csv_malformed_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return CSV lines that repeat the header or have too few or too many fields."""
    return exports.find_malformed_lines(
        *read_inputs(spark, data_dir, "drop_files", "drop_lines")
    )


_FIELD_COUNT_TEMPLATE = """(1 + list_sum([len(part) - len(replace(part, ',', ''))
    FOR part, i IN string_split(@, '"') IF i % 2 = 1]))::INT"""

MALFORMED_LINES_SQL = f"""
SELECT line_id, file_name,
       CASE WHEN line_text = header_line THEN 'repeated_header'
            WHEN field_count < expected_count THEN 'too_few_fields'
            WHEN field_count > expected_count THEN 'too_many_fields' END AS reason,
       field_count, expected_count, line_text
FROM (SELECT *, {sql.expand_template(_FIELD_COUNT_TEMPLATE, ["line_text"])} AS field_count,
             {sql.expand_template(_FIELD_COUNT_TEMPLATE, ["header_line"])} AS expected_count
      FROM drop_lines JOIN drop_files USING (file_id)
      WHERE file_name LIKE '%.csv' AND header_line IS NOT NULL AND trim(line_text, ' ') <> '')
WHERE reason IS NOT NULL
"""


def csv_resent_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report files that fully or partially duplicate the lines of earlier files."""
    return exports.count_resent_lines(
        *read_inputs(spark, data_dir, "drop_files", "drop_lines")
    )


RESENT_LINES_SQL = """
SELECT file_name, first_delivered_in, count(*) AS lines, count(*) / file_lines AS share
FROM (SELECT file_name, count(*) OVER (PARTITION BY file_name) AS file_lines,
             first_value(file_name) OVER (PARTITION BY line_text ORDER BY arrived_at, file_name)
                 AS first_delivered_in
      FROM drop_lines JOIN drop_files USING (file_id)
      WHERE file_name LIKE '%.csv' AND trim(line_text, ' ') <> '')
WHERE file_name <> first_delivered_in GROUP BY file_name, first_delivered_in, file_lines
"""


def standardize_column_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map raw column names to normalized names and flag collisions within each file."""
    return exports.build_column_name_map(read_input(spark, data_dir, "drop_files"))


COLUMN_NAMES_SQL = """
SELECT *, count(*) OVER (PARTITION BY file_id, lower(clean_name)) > 1 AS collides FROM (
    SELECT *, replace(replace(replace(raw_name, ' ', '_'), '%', 'Percent'), '$', 'Amount')
               AS clean_name
    FROM (SELECT file_id, generate_subscripts(string_split(header_line, ','), 1)::INT AS position,
                 unnest(string_split(header_line, ',')) AS raw_name FROM drop_files))
"""


def parse_failure_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing and unparseable values per load and typed column."""
    return loads.parse_failures(read_input(spark, data_dir, "raw_orders"))


_PARSE_RESULT_TEMPLATE = (
    "SELECT load_id, '@' AS column_name, raw.@ AS text, @ IS NULL AS failed FROM typed"
)

PARSE_FAILURES_SQL = f"""
WITH typed AS ({sql.typed_rows("(SELECT *, r AS raw FROM raw_orders r)")})
SELECT load_id, column_name, count(*) AS row_count,
       count(*) FILTER (coalesce(trim(text, ' '), '') = '') AS missing,
       count(*) FILTER (failed AND trim(text, ' ') <> '') AS unreadable,
       min(text) FILTER (failed AND trim(text, ' ') <> '') AS example
FROM ({sql.expand_template(_PARSE_RESULT_TEMPLATE, sql.TYPED_COLUMNS, " UNION ALL ")}) GROUP BY ALL
"""


def load_row_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each load's row count against its duplicate, rejected and kept rows."""
    return loads.reconcile_rows(read_input(spark, data_dir, "raw_orders"))


_HAS_MISSING_VALUES = sql.expand_template(
    f"@ IS NULL OR {sql.IS_PLACEHOLDER}", sql.FILLED_COLUMNS, " OR "
)

ROW_RECONCILIATION_SQL = f"""
SELECT load_id, count(*) AS rows_read, count(*) FILTER (copy > 1) AS duplicate_rows,
       count(*) FILTER (copy = 1 AND NOT {sql.IS_VALID}) AS rejected_rows,
       count(*) FILTER (copy = 1 AND {sql.IS_VALID}) AS kept_rows,
       count(*) FILTER (copy = 1 AND {sql.IS_VALID} AND ({_HAS_MISSING_VALUES})) AS filled_rows
FROM (SELECT *, row_number() OVER (PARTITION BY {sql.LINE_SELECT_LIST} ORDER BY load_id) AS copy
      FROM ({sql.typed_rows()}))
GROUP BY load_id
"""


def duplicate_rows_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report order lines that were delivered more than once."""
    return lines.duplicate_rows(read_input(spark, data_dir, "raw_orders"))


DUPLICATE_ROWS_SQL = f"""
SELECT order_no, order_date, customer_name, product_name, total, count(*) AS copies,
       count(DISTINCT spelling) AS spellings, min(load_id) AS first_load, max(load_id) AS last_load
FROM ({sql.typed_rows(f"(SELECT *, [{sql.LINE_SELECT_LIST}] AS spelling FROM raw_orders)")})
GROUP BY {sql.LINE_SELECT_LIST} HAVING count(*) > 1
"""


def bronze_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact profile statistics for each bronze string column."""
    return lines.profile_columns(read_input(spark, data_dir, "raw_orders"))


COLUMN_PROFILE_SQL = sql.expand_template(
    f"""SELECT '@' AS column_name, count(*) AS row_count, count(*) - count(@) AS null_count,
        count(*) FILTER ({sql.IS_PLACEHOLDER}) AS placeholder_count,
        count(DISTINCT @) AS distinct_count, min(@) AS min_value, max(@) AS max_value,
        max(length(@))::INT AS max_length FROM raw_orders""",
    LINE_COLUMNS,
    " UNION ALL ",
)


def approx_hot_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find names and locations that occur in at least 1% of bronze rows and would skew a join."""
    return lines.find_dominant_values(read_input(spark, data_dir, "raw_orders"))


DOMINANT_VALUES_SQL = f"WITH filled AS ({sql.filled('raw_orders')}) " + sql.expand_template(
    """SELECT '@' AS column_name, @ AS value, count(*) AS estimated_rows FROM filled
       GROUP BY @ HAVING count(*) * 100 >= (SELECT count(*) FROM raw_orders)""",
    lines.KEY_LIKE_COLUMNS,
    " UNION ALL ",
)


def order_number_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report order numbers whose cleaned lines have conflicting values."""
    return lines.conflicting_order_numbers(read_input(spark, data_dir, "raw_orders"))


ORDER_NUMBER_CONFLICTS_SQL = f"""{sql.WITH_CLEAN}
SELECT order_no, count(*) AS variants, count(DISTINCT customer_name) AS customers,
       count(DISTINCT product_name) AS products, min(total) AS min_total, max(total) AS max_total
FROM (SELECT DISTINCT * FROM clean) GROUP BY order_no HAVING count(*) > 1
"""


def order_line_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report orders with rejected or missing lines."""
    return lines.incomplete_orders(read_input(spark, data_dir, "raw_orders"))


INCOMPLETE_ORDERS_SQL = f"""
SELECT order_id, max(line) AS last_line,
       count(DISTINCT line) - count(DISTINCT line) FILTER (passes) AS rejected_lines,
       max(line) - count(DISTINCT line) AS missing_lines
FROM (SELECT split_part(order_no, '-', 1) AS order_id, {sql.IS_VALID} AS passes,
             TRY_CAST(split_part(order_no, '-', 2) AS INT) AS line
      FROM ({sql.typed_rows()}) WHERE order_no SIMILAR TO '[^-]*-[0-9]{{1,9}}')
WHERE line > 0 GROUP BY order_id HAVING rejected_lines + missing_lines > 0
"""


def amount_consistency_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find cleaned lines with amounts inconsistent with prices, quantity, discount or shipping."""
    return lines.inconsistent_amounts(read_input(spark, data_dir, "raw_orders"))


INCONSISTENT_AMOUNTS_SQL = f"""{sql.WITH_CLEAN}
SELECT order_no, order_date, rule, stated, round(due, 6) AS expected
FROM (SELECT order_no, order_date,
        unnest(['profit_margin', 'sub_total', 'discount_amount', 'order_total', 'total']) AS rule,
        unnest([profit_margin, sub_total, discount_amount, order_total, total]) AS stated,
        unnest([retail_price - cost_price, retail_price * order_quantity,
                sub_total * discount_percent, sub_total - discount_amount,
                order_total + shipping_cost]) AS due
      FROM clean)
WHERE round(abs(stated - due), 6) > 0.01
"""


def late_arrival_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report counts and delays of rows ordered before their load began, by load and order month."""
    return loads.find_late_arrivals(read_input(spark, data_dir, "raw_orders"))


LATE_ARRIVALS_SQL = f"""
SELECT load_id, date_trunc('month', order_date)::DATE AS order_month, count(*) AS late_rows,
       avg(delay) AS mean_delay_days, max(delay)::INT AS max_delay_days
FROM (SELECT *, received_at::DATE - order_date AS delay FROM ({sql.typed_rows()})
      QUALIFY order_date < min(received_at::DATE) OVER (PARTITION BY load_id))
GROUP BY ALL
"""


def load_value_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure distribution drift in categorical columns between consecutive loads."""
    return loads.value_drift(read_input(spark, data_dir, "raw_orders"))


VALUE_DRIFT_SQL = f"""
WITH shares AS (
    SELECT load_id, column_name, value,
           count(*) / sum(count(*)) OVER (PARTITION BY load_id, column_name) AS share
    FROM (UNPIVOT ({sql.filled("raw_orders")}) ON {", ".join(loads.DRIFT_COLUMNS)}
          INTO NAME column_name VALUE value)
    GROUP BY load_id, column_name, value),
steps AS (
    SELECT load_id, lag(load_id) OVER (ORDER BY load_id) AS previous
    FROM (SELECT DISTINCT load_id FROM raw_orders) QUALIFY previous IS NOT NULL),
earlier AS (
    SELECT steps.load_id, column_name, value, share
    FROM steps JOIN shares ON shares.load_id = previous),
later AS (FROM shares SEMI JOIN steps USING (load_id))
SELECT load_id, column_name,
       sum(abs(coalesce(later.share, 0) - coalesce(earlier.share, 0))) / 2 AS distance,
       count(*) - count(earlier.share) AS new_values, count(*) - count(later.share) AS lost_values
FROM later FULL JOIN earlier USING (load_id, column_name, value) GROUP BY ALL
"""


def audit_sample_by_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all bronze rows for a deterministic sample of 50 order numbers per load."""
    return loads.audit_sample(read_input(spark, data_dir, "raw_orders"))


AUDIT_SAMPLE_SQL = f"""
SELECT load_id, {sql.LINE_SELECT_LIST} FROM raw_orders WHERE order_no IS NOT NULL
QUALIFY dense_rank() OVER (PARTITION BY load_id ORDER BY md5(order_no)) <= 50
"""


def stored_fact_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count duplicates, null keys and orphan keys (no valid version) per stored fact partition."""
    return star.audit_facts(
        *read_inputs(
            spark, data_dir, "stored_facts", "stored_customers", "stored_products"
        )
    )


_ORPHAN_KEY_TEMPLATE = f"""@_key IS NOT NULL AND NOT EXISTS (
    FROM stored_@s v WHERE v.@_key = f.@_key AND {sql.valid_on_inclusive("v", "date_key")}) AS @_unbound"""

FACT_AUDIT_SQL = f"""
SELECT processing_date, count(*) AS row_count, count(*) - count(DISTINCT fact) AS repeated_rows,
       count(*) - count(customer_key) AS null_customer_keys,
       count(*) FILTER (customer_unbound) AS unbound_customer_keys,
       count(*) - count(product_key) AS null_product_keys,
       count(*) FILTER (product_unbound) AS unbound_product_keys
FROM (SELECT *, f AS fact, {sql.expand_template(_ORPHAN_KEY_TEMPLATE, ["customer", "product"])} FROM stored_facts f)
GROUP BY processing_date
"""


def dimension_validity_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report stored customers and products with inconsistent SCD Type 2 validity intervals."""
    customer_violations_df, product_violations_df = (
        star.validity_faults(read_versions(spark, data_dir, dimension), dimension)
        for dimension in (CUSTOMERS, PRODUCTS)
    )
    return customer_violations_df.union(product_violations_df)


VALIDITY_FAULTS_SQL = """
WITH versions AS (
    SELECT 'customer' AS dimension, customer_key AS member_key, valid_from,
           coalesce(valid_until, 'infinity') AS ends FROM stored_customers
    UNION ALL
    SELECT 'product', product_key, valid_from, coalesce(valid_until, 'infinity')
    FROM stored_products),
ordered AS (
    SELECT *, CASE WHEN ends > valid_from THEN lag(ends) OVER (
        PARTITION BY dimension, member_key, ends > valid_from ORDER BY valid_from, ends
    ) END AS previous
    FROM versions)
SELECT dimension, member_key, count(*) AS versions, count(*) FILTER (isinf(ends)) AS open_versions,
       count(*) FILTER (ends < valid_from) AS inverted,
       count(*) FILTER (ends = valid_from) AS zero_length,
       count(*) FILTER (valid_from < previous) AS overlap_count,
       count(*) FILTER (valid_from > previous) AS gap_count
FROM ordered GROUP BY ALL
HAVING open_versions <> 1 OR inverted + zero_length + overlap_count + gap_count > 0
"""


def customer_name_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of customer names in the same city with an edit distance of at most two."""
    valid_df = passing_lines(read_input(spark, data_dir, "raw_orders"))
    return customer_names.find_near_duplicate_names(valid_df)


def customer_account_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group customer names into accounts by name similarity and shared addresses."""
    return customer_names.build_account_groups(
        passing_lines(read_input(spark, data_dir, "raw_orders"))
    )
