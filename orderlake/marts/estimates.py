"""Approximate aggregates using bounded-size sketches, trading a small error for less shuffle."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# 2**14 registers: about 8 kB per sketch and a standard error below 1%.
_HLL_PRECISION = 14
# The relative rank error of a quantile is at most 1 / accuracy.
_QUANTILE_ACCURACY = 1000


def monthly_customer_sketches(facts: DataFrame) -> DataFrame:
    """Compute the line count and a HyperLogLog sketch of customer keys for each month."""
    return facts.groupBy(F.trunc("date_key", "month").alias("order_month")).agg(
        F.count("*").alias("lines"),
        F.hll_sketch_agg("customer_key", _HLL_PRECISION).alias("sketch"),
    )


def distinct_customers(sketches: DataFrame) -> DataFrame:
    """Merge monthly sketches to estimate distinct customers per month, per year and overall."""
    month = F.date_format("order_month", "yyyy-MM")
    year = F.date_format("order_month", "yyyy")
    return (
        sketches.withColumn("period", F.explode(F.array(month, year, F.lit("all"))))
        .groupBy("period")
        .agg(
            F.sum("lines").alias("lines"),
            F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("customers"),
        )
    )


def line_total_quantiles(facts: DataFrame) -> DataFrame:
    """Estimate the p50, p90 and p99 of line totals per year and ship mode."""
    percents = (50, 90, 99)
    quantiles = F.percentile_approx(
        "total", [p / 100 for p in percents], _QUANTILE_ACCURACY
    )
    return (
        facts.groupBy(F.year("date_key").alias("year"), "ship_mode")
        .agg(F.count("*").alias("lines"), quantiles.alias("quantiles"))
        .withColumns(
            {f"p{p}": F.col("quantiles")[index] for index, p in enumerate(percents)}
        )
        .drop("quantiles")
    )
