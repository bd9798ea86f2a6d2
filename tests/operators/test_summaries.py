import pytest
from pyspark.sql import functions as F

from orderlake.operators.cleansing import passing_lines
from orderlake.operators.dates import date_dimension
from orderlake.operators.scd2 import build_incoming_versions
from orderlake.operators.summaries import days_and_states
from orderlake.schema import CUSTOMERS, PRODUCTS
from orderlake.sources.scratch import staging
from tests.comparing import values
from tests.rows import make_bronze_df, make_line

# Synthetic data covering duplicates, ties, missing values and invalid rows.
EDGE_CASE_LINES = [
    make_line(),
    make_line(),
    make_line(load_id=2),
    make_line(city="Aby", order_date="11-01-2024"),
    make_line(customer_name="Bo", city="Sudby"),
    make_line(customer_name="Bo", city=None),
    make_line(customer_name=None, product_name=None, order_date="05-05-0024"),
    make_line(customer_name="", product_name="n/a", product_category=None),
    make_line(customer_name="Rejected", order_date="01-01-2020", total=None),
    make_line(order_date=None),
]


@pytest.mark.parametrize("rows", [EDGE_CASE_LINES, [make_line(total=None)], []])
def test_dimensions_from_summary_match_dimensions_from_lines(spark, rows):
    tier = F.when(F.col("load_id") == 2, "Gold")
    lines = passing_lines(make_bronze_df(spark, *rows).withColumn("loyalty_tier", tier))
    with staging(spark, "test") as stage:
        order_dates, attributes_by_dimension = days_and_states(
            lines, [CUSTOMERS, PRODUCTS], stage
        )
        assert values(date_dimension(order_dates)) == values(date_dimension(lines))
        for dimension in (CUSTOMERS, PRODUCTS):
            incoming = build_incoming_versions(
                attributes_by_dimension[dimension], dimension, are_distinct=True
            )
            assert values(incoming) == values(build_incoming_versions(lines, dimension))
