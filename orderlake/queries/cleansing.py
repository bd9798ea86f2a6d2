"""Queries for cleansing raw_orders, both end to end and as individual steps."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.functions import parsing
from orderlake.operators.cleansing import (
    ORDER_RULES,
    InstrumentedCleansing,
    clean_lines,
    fill_descriptions,
    passes_checks,
    rejected_lines,
    typed_lines,
)
from orderlake.operators.recovery import recover_rejected_lines
from orderlake.plans.silver import has_input
from orderlake.queries import shared_sql as sql
from orderlake.schema import LINE_COLUMNS
from orderlake.sources.drop_folder import build_string_schema
from orderlake.sources.inputs import read_input, read_input_or_none
from orderlake.sources.scratch import materialize, create_scratch_table
from orderlake.sources.table import create_empty_df


def silver_cleanse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse, deduplicate and validate order lines, fill descriptions and log dropped row counts."""
    bronze = read_input_or_none(spark, data_dir, "raw_orders")
    if not has_input(bronze):
        return clean_lines(create_empty_df(spark, build_string_schema(LINE_COLUMNS)))
    cleansing = InstrumentedCleansing(bronze)
    lines = materialize(cleansing.clean, "clean-lines")
    cleansing.report("Silver")
    return lines


CLEAN_LINES_SQL = sql.clean()


def typed_projection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the money, percent, quantity and date columns of every bronze row."""
    return typed_lines(read_input(spark, data_dir, "raw_orders"))


TYPED_LINES_SQL = f"SELECT {sql.LINE_SELECT_LIST} FROM ({sql.typed_rows()})"


def distinct_typed_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the deduplicated typed rows, including those that fail the quality checks."""
    return typed_lines(read_input(spark, data_dir, "raw_orders")).distinct()


DISTINCT_TYPED_LINES_SQL = (
    f"SELECT DISTINCT {sql.LINE_SELECT_LIST} FROM ({sql.typed_rows()})"
)


def checked_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return typed rows that pass the quality checks, without deduplicating or filling nulls."""
    return typed_projection(spark, data_dir).filter(passes_checks())


CHECKED_LINES_SQL = f"{TYPED_LINES_SQL} WHERE {sql.IS_VALID}"


def quality_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the distinct rows that fail a check to a quarantine table, each with its reason."""
    rejects = rejected_lines(read_input(spark, data_dir, "raw_orders"))
    return create_scratch_table(spark, "quarantine").overwrite(rejects).read()


REJECTED_LINES_SQL = f"""
SELECT *, {sql.REJECT_REASON} AS reason FROM ({DISTINCT_TYPED_LINES_SQL}) WHERE NOT {sql.IS_VALID}
"""


def quality_rejects_recovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recover rejected rows with repairable dates or amounts, listing the repaired columns."""
    return recover_rejected_lines(read_input(spark, data_dir, "raw_orders"))


_LOOSE_DATE_TEMPLATE = r"""CASE
    WHEN trim(raw.@, ' ') SIMILAR TO '\d\d?[-/.]\d\d?[-/.]\d{4}'
    THEN try_strptime(translate(raw.@, '/.', '--'), '%d-%m-%Y')
    WHEN trim(raw.@, ' ') SIMILAR TO '\d{4}[-/.]\d\d?[-/.]\d\d?'
    THEN try_strptime(translate(raw.@, '/.', '--'), '%Y-%m-%d') END::DATE AS @"""
_UNPARSED_COLUMNS_EXPR = sql.expand_template(
    "CASE WHEN typed.@ IS NULL THEN '@' END", ORDER_RULES.required
)

RECOVERED_LINES_SQL = f"""
WITH typed AS (
    SELECT *, round(sub_total / nullif(retail_price, 0)) AS units,
           coalesce(order_total, round(sub_total - discount_amount, 2)) AS net
    FROM ({sql.typed_rows("(SELECT *, r AS raw FROM raw_orders r)")})),
mended AS (
    SELECT * REPLACE (
               {sql.expand_template(_LOOSE_DATE_TEMPLATE, ["order_date", "ship_date"])}, net AS order_total,
               coalesce(total, round(net + shipping_cost, 2)) AS total,
               coalesce(order_quantity, CASE WHEN abs(units * retail_price - sub_total) < 0.005
                                             THEN TRY_CAST(units AS INT) END) AS order_quantity),
           concat_ws(',', {_UNPARSED_COLUMNS_EXPR}) AS repaired_columns
    FROM typed),
recovered AS (
    SELECT DISTINCT {sql.LINE_SELECT_LIST}, repaired_columns FROM mended
    WHERE repaired_columns <> '' AND {sql.IS_VALID})
{sql.filled("recovered")}
"""


def filled_descriptions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each bronze row's descriptive columns, with 'Unknown' for nulls and placeholders."""
    filled = fill_descriptions(read_input(spark, data_dir, "raw_orders"))
    return filled.select("order_no", *ORDER_RULES.descriptive)


FILLED_DESCRIPTIONS_SQL = f"""
SELECT order_no, {", ".join(sql.FILLED_COLUMNS)} FROM ({sql.filled("raw_orders")})
"""


def _profile_parsed_values(
    spark: SparkSession, data_dir: str, parse: Callable[[str], Column]
) -> DataFrame:
    """Return the parsed value and row count per distinct string in the columns using ``parse``."""
    columns = [name for name, parser in ORDER_RULES.parsers.items() if parser is parse]
    return (
        read_input(spark, data_dir, "raw_orders")
        .unpivot([], columns, "column_name", "text")
        .groupBy("column_name", "text")
        .agg(parse("text").alias("value"), F.count("*").alias("row_count"))
    )


def _parsed_values_sql(parse: str, columns: tuple[str, ...]) -> str:
    unpivot_sql = sql.expand_template(
        "SELECT '@' AS column_name, @ AS text FROM raw_orders", columns, " UNION ALL "
    )
    return f"""SELECT column_name, text, {sql.expand_template(parse, ["text"])} AS value, count(*) AS row_count
        FROM ({unpivot_sql}) GROUP BY column_name, text"""


def money_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show how each distinct money string in bronze is parsed."""
    return _profile_parsed_values(spark, data_dir, parsing.parse_money)


MONEY_READINGS_SQL = _parsed_values_sql(sql.PARSE_MONEY, sql.MONEY_COLUMNS)


def percent_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show how each distinct discount percentage in bronze is parsed."""
    return _profile_parsed_values(spark, data_dir, parsing.parse_percent)


PERCENT_READINGS_SQL = _parsed_values_sql(sql.PARSE_PERCENT, ("discount_percent",))


def quantity_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show how each distinct order quantity in bronze is parsed."""
    return _profile_parsed_values(spark, data_dir, parsing.parse_quantity)


QUANTITY_READINGS_SQL = _parsed_values_sql(sql.PARSE_QUANTITY, ("order_quantity",))


def date_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show how each distinct order and ship date in bronze is parsed."""
    return _profile_parsed_values(spark, data_dir, parsing.parse_day_first_date)


DATE_READINGS_SQL = _parsed_values_sql(
    sql.PARSE_DAY_FIRST_DATE, ("order_date", "ship_date")
)
