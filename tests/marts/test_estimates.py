"""Test that sketch-based estimates stay within their documented error bounds."""

from bisect import bisect_left, bisect_right

import pytest

from orderlake.queries import marts
from tests.comparing import connect_duckdb, values


@pytest.fixture(params=["sample", "odd"])
def data_dir(request, data_root, odd_dir) -> str:
    return odd_dir if request.param == "odd" else str(data_root / "sf0.1")


def test_approx_distinct_customers_are_within_five_percent(spark, data_dir):
    exact = connect_duckdb(data_dir).sql(
        """SELECT period, count(*), count(DISTINCT customer_key) FROM (
               SELECT unnest([strftime(date_key, '%Y-%m'), strftime(date_key, '%Y'), 'all'])
                          AS period, customer_key FROM stored_facts)
           GROUP BY period ORDER BY period"""
    )
    estimates = values(marts.approx_distinct_customers(spark, data_dir))
    for estimate, (period, line_count, customer_count) in zip(
        estimates, exact.fetchall(), strict=True
    ):
        assert estimate == (period, line_count, pytest.approx(customer_count, rel=0.05))


def test_approx_quantiles_are_observed_totals_within_rank_tolerance(spark, data_dir):
    exact = connect_duckdb(data_dir).sql(
        """SELECT year(date_key), ship_mode, list(total ORDER BY total) FROM stored_facts
           GROUP BY ALL ORDER BY ALL"""
    )
    estimates = values(marts.approx_line_total_quantiles(spark, data_dir))
    for estimate, (year, ship_mode, totals) in zip(
        estimates, exact.fetchall(), strict=True
    ):
        assert estimate[:3] == (year, ship_mode, len(totals))
        tolerance = 0.005 * len(totals) + 1
        for probability, quantile in zip((0.5, 0.9, 0.99), estimate[3:]):
            min_rank = bisect_left(totals, quantile) + 1
            max_rank = bisect_right(totals, quantile)
            assert (
                min_rank <= max_rank
                and min_rank - tolerance
                <= probability * len(totals)
                <= max_rank + tolerance
            )
