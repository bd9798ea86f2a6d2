"""Customer marts: top customers, revenue by type, RFM scores and cohort retention."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderlake.functions.money import sum_money, to_cents, to_dollars
from orderlake.functions.text import UNKNOWN, order_of
from orderlake.marts.attributes import with_attributes
from orderlake.operators.grouping import top_n_per_group
from orderlake.operators.ranking import with_running_totals
from orderlake.operators.scd2 import get_current_members
from orderlake.schema import CUSTOMERS
from orderlake.sources.scratch import materialize

SCORE_LEVELS = 5


def top_customers(facts: DataFrame, customers: DataFrame, count: int = 10) -> DataFrame:
    """Return the top ``count`` customers by revenue per year and state at order time."""
    revenue = (
        with_attributes(
            facts.filter(F.isnotnull("customer_key")), {CUSTOMERS: customers}
        )
        .groupBy(F.year("date_key").alias("year"), "state", "customer_key")
        .agg(sum_money("total").alias("revenue"), F.count("*").alias("lines"))
    )
    top_n = top_n_per_group(
        revenue, ["year", "state"], [F.desc("revenue"), "customer_key"], count
    )
    return top_n.select("year", "state", "position", "customer_key", "revenue", "lines")


def revenue_as_was_and_as_is(facts: DataFrame, customers: DataFrame) -> DataFrame:
    """Aggregate yearly revenue by customer type at order time (as-was) and today (as-is)."""
    as_was = (
        with_attributes(facts, {CUSTOMERS: customers})
        .withColumnRenamed("customer_type", "type_then")
        .groupBy(F.year("date_key").alias("year"), "type_then", "customer_key")
        .agg(F.count("*").alias("lines"), F.sum(to_cents("total")).alias("cents"))
    )
    as_is = get_current_members(customers, CUSTOMERS).select(
        "customer_key", "customer_type"
    )
    return (
        as_was.join(as_is, "customer_key", "left")
        .groupBy(
            "year",
            "type_then",
            F.ifnull("customer_type", F.lit(UNKNOWN)).alias("type_now"),
        )
        .agg(
            F.sum("lines").alias("lines"),
            F.count("customer_key").alias("customers"),
            to_dollars(F.sum("cents")).alias("revenue"),
        )
    )


def customer_activity(facts: DataFrame) -> DataFrame:
    """Compute each customer's recency (as of the latest fact date), order count and revenue."""
    latest_date = facts.select(F.max("date_key")).scalar()
    return (
        facts.filter(F.isnotnull("customer_key"))
        .groupBy("customer_key")
        .agg(
            F.max("date_key").alias("recency_days"),
            F.count_distinct(order_of("order_no")).alias("order_count"),
            sum_money("total").alias("revenue"),
        )
        .withColumn("recency_days", F.datediff(latest_date, "recency_days"))
    )


def customer_rfm(facts: DataFrame) -> DataFrame:
    """Score each customer's recency, frequency and revenue from 1 (worst) to 5 by percentile rank.

    Ties get the same score. Exact score thresholds are computed from a histogram of distinct
    values and customers are compared against them, which avoids a global sort of customers.
    """
    activity = materialize(customer_activity(facts), "customer-activity")
    metrics = {
        "recency_score": -F.col("recency_days"),
        "frequency_score": F.col("order_count"),
        "revenue_score": F.col("revenue"),
    }
    values = activity.select(
        F.posexplode(F.array(*metrics.values())).alias("measure", "merit")
    )
    histogram = values.groupBy("measure", "merit").agg(F.count("*").alias("n"))
    # Every metric covers the same customers, so each spans an equal share of the running total.
    bucket = (
        F.expr(f"(n_before * {len(metrics) * SCORE_LEVELS}) DIV n_overall")
        % SCORE_LEVELS
    )
    thresholds = (
        with_running_totals(histogram, ["measure", "merit"], ["n"])
        .groupBy("measure", (bucket + 1).alias("score"))
        .agg(F.min("merit").alias("merit"))
        .collect()
    )

    def score_metric(metric_index: int, metric: Column) -> Column:
        metric_thresholds = [row for row in thresholds if row.measure == metric_index]
        eligible_scores = [
            F.when(metric >= row.merit, row.score) for row in metric_thresholds
        ]
        return F.array_max(F.array(F.lit(1), *eligible_scores))

    return activity.withColumns(
        {
            name: score_metric(index, metric)
            for index, (name, metric) in enumerate(metrics.items())
        }
    )


def cohort_retention(facts: DataFrame) -> DataFrame:
    """Compute monthly retention and revenue for cohorts defined by first order month."""
    customer_months = (
        facts.filter(F.isnotnull("customer_key"))
        .groupBy("customer_key", F.trunc("date_key", "month").alias("month"))
        .agg(F.sum(to_cents("total")).alias("cents"))
        .withColumn(
            "cohort_month", F.min("month").over(Window.partitionBy("customer_key"))
        )
    )
    months_since = F.months_between("month", "cohort_month").cast("int")
    activity = customer_months.groupBy(
        "cohort_month", months_since.alias("months_since")
    ).agg(
        F.count("*").alias("active_customers"),
        to_dollars(F.sum("cents")).alias("revenue"),
    )
    # The whole cohort is active in its first month, so the maximum is the cohort size.
    cohort_size = F.max("active_customers").over(Window.partitionBy("cohort_month"))
    return activity.select(
        "cohort_month",
        "months_since",
        cohort_size.alias("cohort_size"),
        "active_customers",
        (F.col("active_customers") / cohort_size).alias("retention"),
        "revenue",
    )
