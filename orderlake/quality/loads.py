"""Data quality reports on loads. ``bronze`` has the raw strings, load_id and received_at."""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, Observation, Window
from pyspark.sql import functions as F

from orderlake.functions.money import to_cents, to_dollars
from orderlake.functions.parsing import parse_day_first_date
from orderlake.functions.text import is_blank
from orderlake.operators.cleansing import (
    ORDER_RULES,
    CleansingRules,
    fill_descriptions,
    needs_filling,
    parse_columns,
    passes_checks,
    placement_of,
)
from orderlake.operators.grouping import top_n_per_group, union_all
from orderlake.operators.joins import lookup_join
from orderlake.operators.metrics import get_observed_metric
from orderlake.operators.placement import TASK_ID_COLUMN
from orderlake.schema import LINE_COLUMNS
from orderlake.sources.scratch import materialize

log = logging.getLogger(__name__)

# Low-cardinality columns whose distribution should be stable across loads.
DRIFT_COLUMNS = (
    "state",
    "customer_type",
    "order_priority",
    "product_category",
    "product_container",
    "ship_mode",
)


def parse_failures(bronze: DataFrame, rules: CleansingRules = ORDER_RULES) -> DataFrame:
    """Count missing and unparseable values per load and typed column, with an example."""
    # A failure is '' for a missing value or the raw string for an unparseable one. Most rows have
    # no failures and aggregate into one group, leaving only a few rows to unpivot.
    failure_columns = [
        F.when(is_blank(name), "").when(parse(name).isNull(), F.col(name)).alias(name)
        for name, parse in rules.parsers.items()
    ]
    failure, count = F.col("failure"), F.col("count")
    return (
        bronze.groupBy("load_id", *failure_columns)
        .count()
        .unpivot(["load_id", "count"], list(rules.parsers), "column_name", "failure")
        .groupBy("load_id", "column_name")
        .agg(
            F.sum(count).alias("row_count"),
            F.sum(F.when(failure == "", count).otherwise(0)).alias("missing"),
            F.sum(F.when(failure != "", count).otherwise(0)).alias("unreadable"),
            F.min(F.nullif(failure, F.lit(""))).alias("example"),
        )
    )


def reconcile_rows(bronze: DataFrame) -> DataFrame:
    """Count the duplicate, rejected and kept rows per load. Log a warning if any are rejected.

    A duplicated line is attributed to its earliest load; all other occurrences are duplicates.
    """
    is_valid = passes_checks()
    distinct_counts = (
        parse_columns(bronze)
        .groupBy(*LINE_COLUMNS)
        .agg(F.min("load_id").alias("load_id"))
        .groupBy("load_id")
        .agg(
            F.count_if(~is_valid).alias("rejected_rows"),
            F.count_if(is_valid).alias("kept_rows"),
            F.count_if(is_valid & needs_filling()).alias("filled_rows"),
        )
    )
    input_counts = bronze.groupBy("load_id").agg(F.count("*").alias("rows_read"))
    duplicates = F.col("rows_read") - F.col("rejected_rows") - F.col("kept_rows")
    observation = Observation()
    report = materialize(
        input_counts.join(distinct_counts, "load_id", "left")
        .fillna(0)
        .select(
            "load_id",
            "rows_read",
            duplicates.alias("duplicate_rows"),
            *distinct_counts.columns[1:],
        )
        .observe(observation, F.sum("rejected_rows").alias("rejected")),
        "reconciliation",
    )
    if rejected_count := get_observed_metric(observation, "rejected"):
        log.warning("%d rows rejected by the quality checks", rejected_count)
    return report


def reconcile_revenue(bronze: DataFrame, facts: DataFrame) -> DataFrame:
    """Reconcile revenue per order month across bronze, the clean lines and the fact table.

    delivered = duplicate + rejected + clean. Fact revenue should equal clean revenue, and
    overstated is fact revenue minus clean revenue. Rows without a parseable date have a null month.
    """
    cents = to_cents("total")
    count = F.col("count")
    is_valid = passes_checks()
    revenue_metrics = {
        "delivered": cents * count,
        "duplicate": cents * (count - 1),
        "rejected": F.when(~is_valid, cents),
        "clean": F.when(is_valid, cents),
        "overstated": F.when(is_valid, -cents),
    }
    line_counts = placement_of(bronze).place(
        parse_columns(bronze),
        lambda typed: typed.groupBy(TASK_ID_COLUMN, *LINE_COLUMNS).count(),
    )
    line_revenue = line_counts.withColumns(revenue_metrics)
    fact_revenue = facts.select(
        F.col("date_key").alias("order_date"), cents.alias("overstated")
    )
    return (
        union_all([line_revenue, fact_revenue])
        .groupBy(F.trunc("order_date", "month").alias("order_month"))
        .agg(*(to_dollars(F.sum(name)).alias(name) for name in revenue_metrics))
        .fillna(0.0)
    )


def find_late_arrivals(bronze: DataFrame) -> DataFrame:
    """Report late-arriving rows and their delay per load and order month.

    A row is late if its order date is before the earliest received date of its load.
    """
    # Pre-aggregate so the window sees at most one row per load, order date and received date.
    daily_counts = bronze.groupBy(
        "load_id",
        parse_day_first_date("order_date").alias("ordered_on"),
        F.to_date("received_at").alias("received_on"),
    ).count()
    delay = F.datediff("received_on", "ordered_on")
    return (
        daily_counts.withColumn(
            "load_start", F.min("received_on").over(Window.partitionBy("load_id"))
        )
        .filter("ordered_on < load_start")
        .groupBy("load_id", F.trunc("ordered_on", "month").alias("order_month"))
        .agg(
            F.sum("count").alias("late_rows"),
            (F.sum(delay * F.col("count")) / F.sum("count")).alias("mean_delay_days"),
            F.max(delay).alias("max_delay_days"),
        )
    )


def value_drift(bronze: DataFrame, columns: Sequence[str] = DRIFT_COLUMNS) -> DataFrame:
    """Measure each column's drift between consecutive loads as total variation distance.

    The distance is 0 for identical distributions and 1 for loads that have no value in common.
    """
    # The unpartitioned window sorts in a single task, but there is only one row per load.
    load_window = Window.orderBy("load_id")
    loads = (
        bronze.groupBy("load_id")
        .agg(F.count("*").alias("load_rows"))
        .withColumn("has_previous", F.lag("load_id").over(load_window).isNotNull())
        .withColumn("next_load_id", F.lead("load_id").over(load_window))
    )
    value_counts = (
        fill_descriptions(bronze)
        .unpivot("load_id", list(columns), "column_name", "value")
        .groupBy("load_id", "column_name", "value")
        .count()
    )
    # Emit each share twice: as the current value for its load and as the baseline for the next.
    share = F.col("count") / F.col("load_rows")
    zero = F.lit(0.0)
    current_row = (F.when(F.col("has_previous"), F.col("load_id")), share, zero)
    baseline_row = (F.col("next_load_id"), zero, share)
    return (
        lookup_join(value_counts, loads, "load_id", how="inner", salt_by="value")
        .select(F.stack(F.lit(2), *current_row, *baseline_row), "column_name", "value")
        .toDF("load_id", "now", "before", "column_name", "value")
        .filter(F.isnotnull("load_id"))
        .groupBy("load_id", "column_name", "value")
        .agg(F.sum("now").alias("now"), F.sum("before").alias("before"))
        .groupBy("load_id", "column_name")
        .agg(
            F.least(F.sum(F.abs(F.col("now") - F.col("before"))) / 2, F.lit(1.0)).alias(
                "distance"
            ),
            F.count_if(F.col("before") == 0).alias("new_values"),
            F.count_if(F.col("now") == 0).alias("lost_values"),
        )
    )


def audit_sample(bronze: DataFrame, per_load: int = 50) -> DataFrame:
    """Sample ``per_load`` order numbers from each load and return their rows for manual review.

    Order numbers with the smallest hashes are chosen, so the sample is unbiased and deterministic.
    """
    order_keys = bronze.select("load_id", "order_no").dropna().distinct()
    sampled = top_n_per_group(
        order_keys, ["load_id"], [F.md5("order_no"), "order_no"], per_load
    )
    sampled = materialize(
        sampled.select("order_no", F.col("load_id").alias("drawn_for")), "sample"
    )
    same_load = F.col("load_id") == F.col("drawn_for")
    sample_rows = lookup_join(
        bronze, sampled, "order_no", same_load, "semi", salt_by="total"
    )
    return sample_rows.select("load_id", *LINE_COLUMNS)
