"""Build the date dimension."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def date_dimension(lines: DataFrame, date_col: str = "order_date") -> DataFrame:
    """Return one row per distinct date, with date parts and English names ('Fri', 'January')."""
    date_parts = {
        "year": F.year,
        "month": F.month,
        "day": F.day,
        "quarter": F.quarter,
        "day_of_week": F.dayname,
        "month_name": lambda date: F.date_format(date, "MMMM"),
    }
    dates = lines.select(F.col(date_col).alias("date_key")).distinct()
    return dates.withColumns(
        {name: extract("date_key") for name, extract in date_parts.items()}
    )
