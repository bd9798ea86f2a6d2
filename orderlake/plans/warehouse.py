"""Table layout of a warehouse folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from orderlake.concurrency import run_concurrently
from orderlake.schema import CUSTOMERS, PRODUCTS, Dimension
from orderlake.sources.table import Table


class Warehouse:
    """``bronze`` holds raw exports, ``silver/`` the star schema, and ``gold/`` published marts."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder.rstrip("/")
        # New orders span only a few months, so they are appended without a shuffle.
        self.bronze = Table(spark, f"{self.folder}/bronze", rebalance=False)
        self.file_log = Table(spark, f"{self.folder}/file_log")
        self.dim_customers = Table(spark, f"{self.folder}/silver/dim_customers")
        self.dim_products = Table(spark, f"{self.folder}/silver/dim_products")
        self.dim_date = Table(spark, f"{self.folder}/silver/dim_date")
        self.fact_sales = Table(spark, f"{self.folder}/silver/fact_sales")

    @property
    def star(self) -> dict[str, Table]:
        return {
            "dim_customers": self.dim_customers,
            "dim_products": self.dim_products,
            "dim_date": self.dim_date,
            "fact_sales": self.fact_sales,
        }

    @property
    def versioned_dimensions(self) -> dict[Dimension, Table]:
        return {CUSTOMERS: self.dim_customers, PRODUCTS: self.dim_products}

    @property
    def growing_tables(self) -> list[Table]:
        """The star schema tables that need compaction."""
        return [self.fact_sales, self.dim_customers, self.dim_products]

    def mart(self, name: str) -> Table:
        return Table(self.spark, f"{self.folder}/gold/{name}")

    def marts(self) -> dict[str, Table]:
        """Return the published marts, keyed by name."""
        entries = self.bronze.store.entries(f"{self.folder}/gold")
        return {
            entry.name: self.mart(entry.name)
            for entry in entries
            if entry.name[0] != "_"
        }

    def adopt_dimensions(self, customers: DataFrame, products: DataFrame) -> Warehouse:
        """Overwrite the dimensions with another system's history, for later runs to merge into."""
        run_concurrently(
            self.spark,
            lambda: self.dim_customers.overwrite(customers),
            lambda: self.dim_products.overwrite(products),
        )
        return self
