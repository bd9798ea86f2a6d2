"""Factories for small test inputs. All names, addresses and orders are synthetic."""

from __future__ import annotations

import csv
import datetime
import hashlib
import io
from collections.abc import Iterable, Sequence
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from orderlake.functions.names import normalize_column_name
from orderlake.operators.cleansing import clean_lines
from orderlake.schema import (
    CUSTOMERS,
    EXPORT_HEADER,
    FACT_COLUMNS,
    LINE_COLUMNS,
    PRODUCTS,
    Dimension,
)

_DEFAULT_LINE = {
    "order_no": "100-1",
    "order_date": "10-01-2024",
    "customer_name": "Ann",
    "address": "1 Elm Road,Norby",
    "city": "Norby",
    "state": "NB",
    "customer_type": "Household",
    "account_manager": "Max",
    "order_priority": "Normal",
    "product_name": "Pen",
    "product_category": "Stationery",
    "product_container": "Box",
    "ship_mode": "Post",
    "ship_date": "12-01-2024",
    "cost_price": "$3.00",
    "retail_price": "$5.00",
    "profit_margin": "$2.00",
    "order_quantity": "2",
    "sub_total": "$10.00",
    "discount_percent": "10%",
    "discount_amount": "$1.00",
    "order_total": "$9.00",
    "shipping_cost": "$1.00",
    "total": "$10.00",
    "load_id": 1,
    "received_at": datetime.datetime(2024, 1, 10, 12),
}

_DEFAULT_FACT = {
    "order_no": "100-1",
    "customer_key": "ann",
    "product_key": "pen",
    "account_manager": "Max",
    "date_key": datetime.date(2022, 1, 10),
    "ship_date": datetime.date(2022, 1, 12),
    "order_priority": "Normal",
    "ship_mode": "Post",
    "cost_price": 3.0,
    "retail_price": 5.0,
    "profit_margin": 2.0,
    "order_quantity": 2,
    "sub_total": 10.0,
    "discount_percent": 0.1,
    "discount_amount": 1.0,
    "order_total": 9.0,
    "shipping_cost": 1.0,
    "total": 10.0,
}

# File names that Spark treats as hidden, can't open, or interprets as globs or escape sequences.
EDGE_CASE_FILE_NAMES = [
    "_a.csv",
    ".b.csv",
    "c 10:30.csv",
    "d (2).csv",
    "e+f%20é.csv",
    "[g]*{h}.csv",
]

_ARROW_TYPES = {
    str: pa.string(),
    float: pa.float64(),
    int: pa.int32(),
    datetime.date: pa.date32(),
}

BRONZE_SCHEMA = pa.schema(
    {name: pa.string() for name in LINE_COLUMNS}
    | {"load_id": pa.int64(), "received_at": pa.timestamp("us")}
)
FACT_SCHEMA = pa.schema(
    {name: _ARROW_TYPES[type(_DEFAULT_FACT[name])] for name in FACT_COLUMNS}
    | {"processing_date": pa.date32()}
)


def build_dimension_schema(dimension: Dimension) -> pa.Schema:
    date_types = {"valid_from": pa.date32(), "valid_until": pa.date32()}
    return pa.schema(
        {name: date_types.get(name, pa.string()) for name in dimension.columns}
    )


def parse_date(text: str | None) -> datetime.date | None:
    return text and datetime.date.fromisoformat(text)


def key_of(name: str) -> str:
    return hashlib.md5(name.encode()).hexdigest()


def make_line(**overrides) -> dict:
    """Build a valid bronze row with consistent amounts, then apply ``overrides``."""
    return _DEFAULT_LINE | overrides


def make_fact(**overrides) -> dict:
    """Build a fact row in its month's partition, unless ``overrides`` specifies another."""
    row = _DEFAULT_FACT | overrides
    return {"processing_date": row["date_key"].replace(day=1)} | row


def _make_dimension_version(
    dimension: Dimension, name: str, start: str, end: str | None, overrides: dict
) -> dict:
    attributes = {column: _DEFAULT_LINE[column] for column in dimension.attributes}
    keys = {dimension.key: key_of(name), dimension.name: name}
    return (
        keys
        | attributes
        | {"valid_from": parse_date(start), "valid_until": parse_date(end)}
        | overrides
    )


def make_customer(name: str, start: str, end: str | None = None, **overrides) -> dict:
    """Build a customer version from the default line's attributes, then apply ``overrides``."""
    return _make_dimension_version(CUSTOMERS, name, start, end, overrides)


def make_product(name: str, start: str, end: str | None = None, **overrides) -> dict:
    """Build a product version from the default line's attributes, then apply ``overrides``."""
    return _make_dimension_version(PRODUCTS, name, start, end, overrides)


def make_bronze_df(spark: SparkSession, *rows: dict) -> DataFrame:
    return spark.createDataFrame(pa.Table.from_pylist(rows, BRONZE_SCHEMA))


def make_clean_lines_df(spark: SparkSession, *rows: dict) -> DataFrame:
    return clean_lines(make_bronze_df(spark, *rows))


def make_facts_df(spark: SparkSession, *rows: dict) -> DataFrame:
    return spark.createDataFrame(pa.Table.from_pylist(rows, FACT_SCHEMA))


def make_customers_df(spark: SparkSession, *rows: dict) -> DataFrame:
    return spark.createDataFrame(
        pa.Table.from_pylist(rows, build_dimension_schema(CUSTOMERS))
    )


def make_products_df(spark: SparkSession, *rows: dict) -> DataFrame:
    return spark.createDataFrame(
        pa.Table.from_pylist(rows, build_dimension_schema(PRODUCTS))
    )


def make_df(spark: SparkSession, ddl: str, rows: Iterable[Sequence]) -> DataFrame:
    """Build a DataFrame from a DDL schema. Unlike a plain list, Arrow gives Spark a size estimate."""
    schema = to_arrow_schema(StructType.fromDDL(ddl))
    records = [dict(zip(schema.names, row)) for row in rows]
    return spark.createDataFrame(pa.Table.from_pylist(records, schema))


def format_csv_line(row: dict, header: Sequence[str] = EXPORT_HEADER) -> str:
    buffer = io.StringIO()
    csv.writer(buffer, lineterminator="").writerow(
        row.get(normalize_column_name(name)) for name in header
    )
    return buffer.getvalue()


def write_export(
    path: Path, *rows: dict | str, header: Sequence[str] = EXPORT_HEADER
) -> None:
    """Write a CSV export. Rows passed as strings are written verbatim."""
    lines = [
        row if isinstance(row, str) else format_csv_line(row, header) for row in rows
    ]
    path.write_text(
        "".join(f"{line}\n" for line in [",".join(header), *lines]), encoding="utf-8"
    )


def list_file_names(folder: Path) -> list[str]:
    files = filter(Path.is_file, folder.glob("*"))
    return sorted(path.name for path in files if path.suffix != ".crc")
