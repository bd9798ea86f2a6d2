"""Anomaly detection for order lines that pass the data quality checks.

Each measure of a line is compared with its peer group: the stored lines for the same product or,
for shipping cost, the same ship mode. The model estimates a baseline per group, a linear drift
shared by all lines (such as price inflation), and the residual standard deviation. A line's score
is its largest absolute z-score. Lines without peers fall back to the global baseline.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from orderlake.functions.text import hash_key
from orderlake.operators.joins import lookup_join
from orderlake.sources.scratch import materialize


@dataclass(frozen=True)
class Measure:
    """A column to score for anomalies.

    ``scale`` is a variance-stabilizing SQL transform, ``least_spread`` is the minimum standard
    deviation on that scale, and ``peers_share`` is the column that defines the peer group.
    """

    name: str
    scale: str
    least_spread: float
    peers_share: str = "product_key"

    @property
    def value(self) -> Column:
        return F.expr(f"if({self.name} IS NULL, NULL, {self.scale})")


MEASURES = (
    Measure("retail_price", "ln(greatest(retail_price, 0.01))", 0.03),
    Measure("cost_price", "ln(greatest(cost_price, 0.01))", 0.03),
    Measure("order_quantity", "ln(abs(double(order_quantity)) + 0.1)", 0.2),
    Measure("discount_percent", "discount_percent", 0.01),
    # Group by ship mode: a product's shipping cost legitimately jumps when its container changes.
    Measure(
        "shipping_cost",
        "ln(greatest(shipping_cost, 0.01))",
        0.1,
        peers_share="ship_mode",
    ),
)

# Prior weight, in lines, for shrinking each peer group's variance towards the pooled variance.
_PRIOR_LINES = 20


def score_anomalies(
    lines: DataFrame, facts: DataFrame, threshold: float = 5.0
) -> DataFrame:
    """Score each clean line, name its most anomalous measure and flag it if above ``threshold``."""
    moments = materialize(_peer_moments(facts), "peer-moments")
    pooled = {row.measure: row for row in _pooled_moments(moments).collect()}
    fitted = {
        measure: pooled[measure.name] for measure in MEASURES if measure.name in pooled
    }

    keyed = joined = lines.withColumn("product_key", hash_key("product_name"))
    for key in dict.fromkeys(measure.peers_share for measure in fitted):
        baselines = _peer_baselines(
            moments, {m: row for m, row in fitted.items() if m.peers_share == key}
        )
        baselines = baselines.withColumnRenamed("peers", key)
        joined = lookup_join(
            joined, baselines, key, salt_by="order_no", keys_from=keyed
        )

    z_scores = [_deviation_score(measure, row) for measure, row in fitted.items()]
    default_score = F.expr("struct(0D AS score, string(NULL) AS name)")
    score = F.col("worst.score")
    return joined.withColumn(
        "worst", F.array_max(F.array(default_score, *z_scores))
    ).select(
        "order_no",
        "order_date",
        "product_name",
        *(measure.name for measure in MEASURES),
        score.alias("anomaly_score"),
        F.when(score > 0, F.col("worst.name")).alias("most_unusual"),
        (score > threshold).alias("is_anomaly"),
    )


def _peer_moments(facts: DataFrame) -> DataFrame:
    """Compute regression moments of value (y) against day (x) per measure and peer group."""
    observations = [F.struct(F.lit(m.name), m.peers_share, m.value) for m in MEASURES]
    observation_schema = "struct<measure: string, peers: string, y: double>"
    return (
        facts.select(
            F.unix_date("date_key").alias("x"),
            F.inline(F.array([obs.cast(observation_schema) for obs in observations])),
        )
        .dropna()
        .groupBy("measure", "peers")
        .agg(
            F.count("*").alias("n"),
            F.avg("x").alias("x"),
            F.avg("y").alias("y"),
            F.regr_sxx("y", "x").alias("sxx"),
            F.regr_sxy("y", "x").alias("sxy"),
            F.regr_syy("y", "x").alias("syy"),
        )
    )


def _pooled_moments(moments: DataFrame) -> DataFrame:
    """Estimate each measure's drift, intercept, and within-group and between-group variance."""
    drift = "ifnull(try_divide(sum(sxy), sum(sxx)), 0)"
    agg_exprs = {
        "drift": drift,
        "level": f"(sum(n * y) - {drift} * sum(n * x)) / sum(n)",
        "within": f"ifnull(try_divide(sum(syy) - {drift} * sum(sxy), sum(n - 1)), 0)",
        "between": "sum(n * y * y) / sum(n) - pow(sum(n * y) / sum(n), 2)",
    }
    return moments.groupBy("measure").agg(
        *(F.expr(sql).alias(n) for n, sql in agg_exprs.items())
    )


def _peer_baselines(moments: DataFrame, pooled_stats: dict[Measure, Row]) -> DataFrame:
    """Return one row per peer group with each measure's intercept and standard deviation."""
    n, agg_exprs = F.col("n"), []
    for measure, pooled in pooled_stats.items():
        intercept = F.col("y") - F.col("x") * pooled.drift
        rss = (
            F.col("syy")
            - F.col("sxy") * 2 * pooled.drift
            + F.col("sxx") * pooled.drift**2
        )
        variance = (
            (rss + _PRIOR_LINES * pooled.within) / (n - 1 + _PRIOR_LINES) * (1 + 1 / n)
        )
        stddev = F.sqrt(F.greatest(variance, F.lit(measure.least_spread**2)))
        matches_measure = F.col("measure") == measure.name
        agg_exprs += [
            F.max(F.when(matches_measure, intercept)).alias(f"{measure.name}_level"),
            F.max(F.when(matches_measure, stddev)).alias(f"{measure.name}_spread"),
        ]
    filtered = moments.filter(
        F.col("measure").isin([measure.name for measure in pooled_stats])
    )
    return filtered.groupBy("peers").agg(*agg_exprs)


def _deviation_score(measure: Measure, pooled: Row) -> Column:
    global_stddev = math.sqrt(
        max(pooled.within + pooled.between, measure.least_spread**2)
    )
    intercept = F.ifnull(f"{measure.name}_level", F.lit(pooled.level))
    stddev = F.ifnull(f"{measure.name}_spread", F.lit(global_stddev))
    z_score = (
        F.abs(measure.value - intercept - F.unix_date("order_date") * pooled.drift)
        / stddev
    )
    return F.struct(z_score.alias("score"), F.lit(measure.name).alias("name"))
