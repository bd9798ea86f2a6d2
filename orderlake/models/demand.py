"""Top-down monthly demand forecast, allocated by each category's trailing 12-month share.

Seasonality and trend are fitted on total demand because per-category series are too noisy.
Months are indexed consecutively as ``year * 12 + month - 1``.
"""

from __future__ import annotations

import math
import statistics
from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlake.marts.attributes import with_attributes
from orderlake.schema import PRODUCTS
from orderlake.sources.scratch import materialize

_MONTHS_PER_YEAR = 12
# Outlier months are more than this many median absolute deviations, and over 50%, from the level.
_OUTLIER_DEVIATIONS = 4
_LEVEL_WEIGHT = 0.1


def _fit_robust_demand_curve(
    units: Mapping[int, float],
) -> tuple[Callable[[int], float], dict[int, float]]:
    """Fit consecutive monthly totals and return a prediction function and per-month weights.

    Outliers are down-weighted rather than dropped, so they distort neither trend nor seasonality.
    If every observation of a calendar month is an outlier, it is shrunk towards the median level.
    """
    if not units:
        return lambda month: 0.0, {}
    ratios = [
        units[m] / units[m - _MONTHS_PER_YEAR]
        for m in units
        if units[m] and units.get(m - _MONTHS_PER_YEAR)
    ]
    growth = statistics.median(ratios or [1.0])
    last = max(units)

    def trend(month: int) -> float:
        # Clamp the exponent to avoid float overflow or underflow for distant months.
        return math.exp(
            min(max(math.log(growth) * (month - last) / _MONTHS_PER_YEAR, -100), 100)
        )

    detrended = {m: units[m] / trend(m) for m in units}
    level = statistics.median([value for value in detrended.values() if value] or [0])
    deviations = {m: abs(value - level) for m, value in detrended.items()}
    limit = max(_OUTLIER_DEVIATIONS * statistics.median(deviations.values()), level / 2)
    month_weights = {
        m: (limit / dev) ** 4 if dev > limit else 1.0 for m, dev in deviations.items()
    }

    def predict(month: int) -> float:
        same_season = [m for m in units if (month - m) % _MONTHS_PER_YEAR == 0] or list(
            units
        )
        shrinkage = _LEVEL_WEIGHT * (1 - max(month_weights[m] for m in same_season))
        weights = [shrinkage, *(month_weights[m] * trend(m) for m in same_season)]
        return trend(month) * statistics.fmean(
            [level, *(detrended[m] for m in same_season)], weights
        )

    return predict, month_weights


def forecast_demand(
    facts: DataFrame,
    products: DataFrame,
    months_ahead: int = 3,
    holdout_months: int = 3,
) -> DataFrame:
    """Forecast units per category for ``months_ahead`` months after the training period.

    Training excludes the last ``holdout_months``. actual_units is null for future months.
    """
    month, units = F.col("month"), F.col("units")
    month_index = F.year("date_key") * _MONTHS_PER_YEAR + F.month("date_key") - 1
    monthly = materialize(
        with_attributes(facts, {PRODUCTS: products})
        .groupBy("product_category", month_index.alias("month"))
        .agg(F.sum("order_quantity").alias("units")),
        "monthly-units",
    )
    # Safe to collect: there is only one row per month.
    totals = dict(
        monthly.groupBy("month").agg(F.greatest(F.sum(units), F.lit(0))).collect()
    )
    latest_month = max(totals, default=0)
    test_start = latest_month - holdout_months + 1
    training_months = range(min(totals, default=0), test_start)
    predict, month_weights = _fit_robust_demand_curve(
        {m: totals.get(m, 0) for m in training_months}
    )
    recent_months = training_months[-_MONTHS_PER_YEAR:]
    recent_total = (
        sum(month_weights[m] * totals.get(m, 0) for m in recent_months) or math.inf
    )

    def sum_units(target_month: int) -> Column:
        return F.sum(F.when(month == target_month, units).otherwise(0))

    recent_units = sum(
        (month_weights[m] * sum_units(m) for m in recent_months), F.lit(0)
    )
    share = F.greatest(recent_units, F.lit(0)) / recent_total
    forecasts = [
        F.struct(
            F.make_date(
                F.lit(m // _MONTHS_PER_YEAR), F.lit(m % _MONTHS_PER_YEAR + 1), F.lit(1)
            ).alias("order_month"),
            F.when(F.lit(m <= latest_month), sum_units(m)).alias("actual_units"),
            (share * predict(m)).alias("forecast_units"),
        )
        for m in range(test_start, test_start + months_ahead)
    ]
    return (
        monthly.groupBy("product_category")
        .agg(F.min(month).alias("first_month"), F.array(forecasts).alias("forecasts"))
        .filter(F.col("first_month") < test_start)
        .select("product_category", F.inline("forecasts"))
    )
