"""The gold stage: publish reporting tables from the star schema."""

from __future__ import annotations

import datetime
import hashlib
import logging
from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame

from orderlake.marts import customers, fulfilment, products, sales
from orderlake.models.demand import forecast_demand
from orderlake.models.lapse import score_lapse
from orderlake.models.recommendations import recommend_products
from orderlake.models.segments import segment_customers
from orderlake.plans.warehouse import Warehouse
from orderlake.sources.table import Table

log = logging.getLogger(__name__)

# Maps each mart to its builder and the dimension tables passed to it after the facts.
MARTS: dict[str, tuple[Callable[..., DataFrame], tuple[str, ...]]] = {
    "sales_wide": (sales.sales_wide, ("dim_customers", "dim_products")),
    "order_headers": (sales.order_headers, ()),
    "region_rollup": (sales.region_rollup, ("dim_customers",)),
    "daily_revenue_trend": (sales.daily_revenue_trend, ()),
    "manager_scorecard": (sales.manager_scorecard, ()),
    "shipping_lead_times": (fulfilment.shipping_lead_times, ()),
    "open_order_backlog": (fulfilment.open_order_backlog, ()),
    "returns": (fulfilment.returns_with_purchases, ()),
    "top_customers": (customers.top_customers, ("dim_customers",)),
    "revenue_as_was_and_as_is": (
        customers.revenue_as_was_and_as_is,
        ("dim_customers",),
    ),
    "customer_rfm": (customers.customer_rfm, ()),
    "cohort_retention": (customers.cohort_retention, ()),
    "monthly_category_revenue": (products.monthly_category_revenue, ("dim_products",)),
    "discount_margin": (products.discount_margin, ("dim_products",)),
    "sales_bridge": (products.sales_bridge, ("dim_products",)),
    "product_abc": (products.product_abc, ()),
    "basket_pairs": (products.basket_pairs, ()),
    "frequent_product_sets": (products.frequent_product_sets, ()),
    # Published models use no holdout set: they train on all facts and predict future periods.
    "customer_segments": (segment_customers, ()),
    "lapse_scores": (
        lambda facts: score_lapse(facts, holdout_days=0).drop("lapsed"),
        (),
    ),
    "recommendations": (partial(recommend_products, holdout_days=0), ()),
    "demand_forecast": (partial(forecast_demand, holdout_months=0), ("dim_products",)),
}

# Incremental marts: each row derives from a single fact partition and keeps its processing_date.
PARTITIONED_MARTS: dict[str, Callable[[DataFrame], DataFrame]] = {
    "daily_sales": sales.daily_sales
}

MART_NAMES = (*MARTS, *PARTITIONED_MARTS)


def refresh_changed_partitions(
    mart: Table, facts: Table, build_mart: Callable[[DataFrame], DataFrame]
) -> set[datetime.date | None]:
    """Rebuild the mart's partitions whose facts changed since its last refresh, and return them.

    The mart records a digest of the file names in each fact partition. Every write generates new
    file names, so comparing digests detects changed partitions without scanning the fact table.
    """
    current_digests = {
        str(partition or ""): hashlib.md5(
            " ".join(f.name for f in files).encode()
        ).hexdigest()
        for partition, files in facts.files().items()
    }
    digest_diff = (
        current_digests.items() ^ mart.progress().get("built_from", {}).items()
    )
    changed = {
        datetime.date.fromisoformat(name) if name else None for name, _ in digest_diff
    }
    if changed:
        df = build_mart(facts.read_partitions(changed))
        progress = {"built_from": current_digests}
        mart.replace_partitions(
            df, "processing_date", including=changed, progress=progress
        )
    return changed


def run_gold(warehouse: Warehouse, mart_names: Sequence[str] = ()) -> None:
    """Refresh the named marts under ``gold/``. By default nothing is published."""
    facts = warehouse.fact_sales
    if mart_names and not facts.exists():
        log.warning("There is no fact table; gold is skipped")
        return
    for name in mart_names:
        if name in PARTITIONED_MARTS:
            refresh_changed_partitions(
                warehouse.mart(name), facts, PARTITIONED_MARTS[name]
            )
        else:
            build_mart, dimension_names = MARTS[name]
            dimension_dfs = [
                warehouse.star[table_name].read() for table_name in dimension_names
            ]
            warehouse.mart(name).recreate(build_mart(facts.read(), *dimension_dfs))
        log.info("Gold: published %s", name)
