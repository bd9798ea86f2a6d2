"""Compare every built-in query that has a SQL equivalent against that SQL run in DuckDB.

Each query runs on sample data, and on edge-case data with broadcast joins disabled to simulate
large dimensions.
"""

from concurrent.futures import ThreadPoolExecutor

import pytest

from orderlake.queries import cleansing, dimensions, facts, marts, quality
from tests.comparing import assert_matches_sql

SQL_BY_QUERY = {
    cleansing.silver_cleanse: cleansing.CLEAN_LINES_SQL,
    cleansing.typed_projection: cleansing.TYPED_LINES_SQL,
    cleansing.money_readings: cleansing.MONEY_READINGS_SQL,
    cleansing.percent_readings: cleansing.PERCENT_READINGS_SQL,
    cleansing.quantity_readings: cleansing.QUANTITY_READINGS_SQL,
    cleansing.date_readings: cleansing.DATE_READINGS_SQL,
    cleansing.distinct_typed_lines: cleansing.DISTINCT_TYPED_LINES_SQL,
    cleansing.checked_lines: cleansing.CHECKED_LINES_SQL,
    cleansing.quality_rejects: cleansing.REJECTED_LINES_SQL,
    cleansing.quality_rejects_recovery: cleansing.RECOVERED_LINES_SQL,
    cleansing.filled_descriptions: cleansing.FILLED_DESCRIPTIONS_SQL,
    dimensions.member_keys: dimensions.MEMBER_KEYS_SQL,
    dimensions.dim_customers_first_load: dimensions.FIRST_CUSTOMER_VERSIONS_SQL,
    dimensions.dim_products_first_load: dimensions.FIRST_PRODUCT_VERSIONS_SQL,
    dimensions.dim_date_build: dimensions.DATE_DIMENSION_SQL,
    dimensions.dim_customers_merge: dimensions.MERGED_CUSTOMERS_SQL,
    dimensions.dim_products_merge: dimensions.MERGED_PRODUCTS_SQL,
    dimensions.dim_customers_change_feed: dimensions.CUSTOMER_CHANGE_FEED_SQL,
    dimensions.dim_customers_change_detection: dimensions.CUSTOMER_CHANGES_SQL,
    dimensions.dim_products_change_detection: dimensions.PRODUCT_CHANGES_SQL,
    dimensions.dim_products_merge_staging: dimensions.STAGED_PRODUCT_CHANGES_SQL,
    dimensions.dim_customers_merge_hold_late: dimensions.CUSTOMERS_MERGED_WITHOUT_LATE_SQL,
    dimensions.dim_customers_load_replay: dimensions.REPLAYED_CUSTOMERS_SQL,
    dimensions.dim_customers_current: dimensions.CURRENT_CUSTOMERS_SQL,
    dimensions.open_product_versions: dimensions.OPEN_PRODUCT_VERSIONS_SQL,
    dimensions.dim_customers_full_history: dimensions.FULL_CUSTOMER_HISTORY_SQL,
    dimensions.dim_products_late_change_splice: dimensions.SPLICED_PRODUCT_HISTORY_SQL,
    dimensions.dim_customers_history_repair: dimensions.REPAIRED_CUSTOMER_HISTORY_SQL,
    dimensions.product_price_history: dimensions.PRICE_HISTORY_SQL,
    facts.silver_star_first_load: facts.FIRST_LOAD_FACTS_SQL,
    facts.silver_star_incremental_load: facts.INCREMENTAL_LOAD_FACTS_SQL,
    facts.silver_revenue_reconciliation: facts.RECONCILED_REVENUE_SQL,
    facts.silver_star_load_by_load: facts.LOAD_BY_LOAD_BINDINGS_SQL,
    facts.lines_with_customer_versions: facts.LINES_WITH_CUSTOMER_VERSIONS_SQL,
    facts.lines_with_product_versions: facts.LINES_WITH_PRODUCT_VERSIONS_SQL,
    facts.fact_single_version_binding: facts.SINGLE_VERSION_BINDINGS_SQL,
    facts.fact_orphans: facts.ORPHAN_LINES_SQL,
    facts.fact_version_fanout: facts.VERSION_FANOUT_SQL,
    facts.fact_partition_overwrite: facts.OVERWRITTEN_PARTITIONS_SQL,
    facts.stored_fact_repair: facts.REPAIRED_FACTS_SQL,
    facts.fact_rebind_after_repair: facts.REBOUND_FACTS_SQL,
    facts.fact_upsert_by_order_no: facts.UPSERTED_FACTS_SQL,
    quality.csv_header_audit: quality.HEADER_AUDIT_SQL,
    quality.csv_malformed_lines: quality.MALFORMED_LINES_SQL,
    quality.csv_resent_files: quality.RESENT_LINES_SQL,
    quality.standardize_column_names: quality.COLUMN_NAMES_SQL,
    quality.parse_failure_report: quality.PARSE_FAILURES_SQL,
    quality.load_row_reconciliation: quality.ROW_RECONCILIATION_SQL,
    quality.duplicate_rows_report: quality.DUPLICATE_ROWS_SQL,
    quality.bronze_column_profile: quality.COLUMN_PROFILE_SQL,
    quality.approx_hot_keys: quality.DOMINANT_VALUES_SQL,
    quality.order_number_conflicts: quality.ORDER_NUMBER_CONFLICTS_SQL,
    quality.order_line_gaps: quality.INCOMPLETE_ORDERS_SQL,
    quality.amount_consistency_audit: quality.INCONSISTENT_AMOUNTS_SQL,
    quality.late_arrival_report: quality.LATE_ARRIVALS_SQL,
    quality.load_value_drift: quality.VALUE_DRIFT_SQL,
    quality.audit_sample_by_load: quality.AUDIT_SAMPLE_SQL,
    quality.stored_fact_audit: quality.FACT_AUDIT_SQL,
    quality.dimension_validity_audit: quality.VALIDITY_FAULTS_SQL,
    marts.gold_sales_wide: marts.SALES_WIDE_SQL,
    marts.gold_order_headers: marts.ORDER_HEADERS_SQL,
    marts.gold_region_rollup: marts.REGION_ROLLUP_SQL,
    marts.gold_daily_revenue_trend: marts.DAILY_REVENUE_TREND_SQL,
    marts.gold_manager_scorecard: marts.MANAGER_SCORECARD_SQL,
    marts.gold_shipping_lead_times: marts.SHIPPING_LEAD_TIMES_SQL,
    marts.gold_open_order_backlog: marts.OPEN_ORDER_BACKLOG_SQL,
    marts.gold_returns: marts.RETURNS_SQL,
    marts.gold_top_customers: marts.TOP_CUSTOMERS_SQL,
    marts.gold_revenue_as_was_and_as_is: marts.RESTATED_REVENUE_SQL,
    marts.gold_customer_rfm: marts.CUSTOMER_RFM_SQL,
    marts.gold_cohort_retention: marts.COHORT_RETENTION_SQL,
    marts.gold_monthly_category_revenue: marts.MONTHLY_CATEGORY_REVENUE_SQL,
    marts.gold_discount_margin: marts.DISCOUNT_MARGIN_SQL,
    marts.gold_sales_bridge: marts.SALES_BRIDGE_SQL,
    marts.gold_daily_sales_refresh: marts.REFRESHED_DAILY_SALES_SQL,
    marts.gold_product_abc: marts.PRODUCT_ABC_SQL,
    marts.gold_basket_pairs: marts.BASKET_PAIRS_SQL,
    marts.frequent_product_sets: marts.FREQUENT_PRODUCT_SETS_SQL,
}


@pytest.fixture(scope="module")
def comparisons(request, spark, data_root, odd_dir):
    """Run the selected comparisons concurrently, since a single one leaves most cores idle."""
    no_broadcast_session = spark.newSession()
    no_broadcast_session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    setups = {
        "sample": (spark, str(data_root / "sf0.001")),
        "odd": (no_broadcast_session, odd_dir),
    }

    def compare(query, data: str) -> None:
        session, data_dir = setups[data]
        assert_matches_sql(query(session, data_dir), SQL_BY_QUERY[query], data_dir)

    selected_tests = [
        test for test in request.session.items if "comparisons" in test.fixturenames
    ]
    pool = ThreadPoolExecutor(4)
    yield {
        test: pool.submit(compare, **test.callspec.params) for test in selected_tests
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("query", SQL_BY_QUERY, ids=lambda query: query.__name__)
@pytest.mark.parametrize("data", ["sample", "odd"])
def test_query_matches_reference_sql(request, comparisons, query, data):
    comparisons[request.node].result()


def test_all_reference_sql_is_covered():
    untested_sql_names = {
        name
        for module in (cleansing, dimensions, facts, marts, quality)
        for name, sql in vars(module).items()
        if name.endswith("_SQL") and sql not in SQL_BY_QUERY.values()
    }
    assert not untested_sql_names
