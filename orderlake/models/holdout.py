"""Time-based train/test split."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlake.functions.dates import date_sql

HOLDOUT_DAYS = 180


def cutoff_day(facts: DataFrame, holdout_days: int) -> Column:
    """Return the last training date as a constant: ``holdout_days`` before the latest fact date."""
    latest_date = facts.agg(F.max("date_key")).first()[0]
    return F.date_sub(F.expr(date_sql(latest_date)), holdout_days)
