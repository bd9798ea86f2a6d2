"""Column and dimension definitions for the order export and the star schema built from it."""

from __future__ import annotations

import datetime
from dataclasses import dataclass

from orderlake.functions.names import normalize_column_name

# The header of a standard order export, in file order.
EXPORT_HEADER = (
    "Order No",
    "Order Date",
    "Customer Name",
    "Address",
    "City",
    "State",
    "Customer Type",
    "Account Manager",
    "Order Priority",
    "Product Name",
    "Product Category",
    "Product Container",
    "Ship Mode",
    "Ship Date",
    "Cost Price",
    "Retail Price",
    "Profit Margin",
    "Order Quantity",
    "Sub Total",
    "Discount %",
    "Discount $",
    "Order Total",
    "Shipping Cost",
    "Total",
)

# Normalized warehouse names of the export columns: order_no, ..., discount_percent, ..., total.
LINE_COLUMNS = tuple(normalize_column_name(name) for name in EXPORT_HEADER)

# Ingestion and storage metadata columns. They are ignored when deduplicating order lines.
INGESTION_COLUMNS = (
    "file_name",
    "load_id",
    "received_at",
    "processing_date",
    "order_month",
)

# Fact table columns, excluding the partition column.
FACT_COLUMNS = (
    "order_no",
    "customer_key",
    "product_key",
    "account_manager",
    "date_key",
    "ship_date",
    "order_priority",
    "ship_mode",
    "cost_price",
    "retail_price",
    "profit_margin",
    "order_quantity",
    "sub_total",
    "discount_percent",
    "discount_amount",
    "order_total",
    "shipping_cost",
    "total",
)

# Sentinel end date for open versions in end-inclusive validity checks.
OPEN_END_DATE = datetime.date(2099, 12, 31)


@dataclass(frozen=True)
class Dimension:
    """An SCD Type 2 dimension: one row per member version, bounded by valid_from and valid_until.

    ``key`` is a hash of the natural key ``name``, so all versions of a member share it. A change in
    any of ``attributes`` creates a new version. A null valid_until marks a version as open.
    ``carried`` lists untracked columns that only some exports have; they are stored with a new
    version but never trigger one.
    """

    label: str
    key: str
    name: str
    attributes: tuple[str, ...]
    carried: tuple[str, ...] = ()

    @property
    def columns(self) -> tuple[str, ...]:
        return (self.key, self.name, *self.attributes, "valid_from", "valid_until")


CUSTOMERS = Dimension(
    "customer",
    "customer_key",
    "customer_name",
    ("address", "city", "state", "customer_type"),
    carried=("loyalty_tier",),
)
PRODUCTS = Dimension(
    "product", "product_key", "product_name", ("product_category", "product_container")
)
