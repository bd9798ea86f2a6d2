"""Readers for the built-in queries' inputs, each stored as ``<name>.parquet`` in a data folder.

- raw_orders: bronze string columns with normalized names, plus load_id and received_at
- drop_files, drop_lines: a catalog of delivered CSV files, and their lines
- stored_customers, stored_products, stored_facts: the star schema tables written by earlier loads
- stored_fact_names: the customer and product names on the order lines of stored_facts
"""

from __future__ import annotations

from py4j.protocol import Py4JJavaError
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from orderlake.schema import Dimension
from orderlake.sources.files import FileStore

_MISSING_TABLE_ERRORS = ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA")


def read_input(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a Parquet input from a single file or a folder of files."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def read_inputs(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    """Read several inputs in the order given."""
    return [read_input(spark, data_dir, name) for name in names]


def read_input_or_none(
    spark: SparkSession, data_dir: str, name: str
) -> DataFrame | None:
    """Read an input, or return None if it is missing or contains no Parquet files.

    A corrupt table still raises an error.
    """
    try:
        return read_input(spark, data_dir, name)
    except AnalysisException as error:
        if error.getCondition() not in _MISSING_TABLE_ERRORS:
            raise
    except Py4JJavaError:
        entries = FileStore(spark, data_dir).entries(f"{data_dir}/{name}.parquet")
        if any(entry.is_folder or entry.name.endswith(".parquet") for entry in entries):
            raise
    return None


def read_versions(
    spark: SparkSession, data_dir: str, dimension: Dimension
) -> DataFrame:
    """Read the stored versions of a dimension."""
    return read_input(spark, data_dir, f"stored_{dimension.label}s")
