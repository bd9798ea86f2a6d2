"""Streaming jobs over bronze rows, including checkpoint restarts and micro-batch replays."""

import datetime
from functools import partial
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrameWriter

from orderlake.schema import PRODUCTS
from orderlake.streaming.batches import BATCHES_PER_MAINTENANCE, Batch
from orderlake.streaming.cleansing import (
    start_cleansing,
    start_daily_revenue,
    start_quality_alerts,
)
from orderlake.streaming.star import start_dimension_merge, start_fact_binding
from tests.comparing import assert_df_rows_equal, values
from tests.rows import (
    BRONZE_SCHEMA,
    make_customer,
    make_customers_df,
    parse_date,
    make_line,
    make_clean_lines_df,
    make_product,
    make_products_df,
)
from tests.stopping import stopped_before

LATE_LOAD_METADATA = {
    "load_id": 2,
    "received_at": datetime.datetime(2030, 1, 1, 23, 59),
}
FIRST_BATCH = [
    make_line(),
    make_line(),
    make_line(state="NA"),
    make_line(order_date="10-02-2024"),
    make_line(total=None),
]
SECOND_BATCH = [
    make_line(total="10", **LATE_LOAD_METADATA),
    make_line(state=None, **LATE_LOAD_METADATA),
    make_line(order_no=None),
]


class BronzeStreamSource:
    """A streaming file source backed by a directory of bronze Parquet files."""

    def __init__(self, spark, base_dir: Path):
        self.inbox = base_dir / "inbox"
        self.checkpoint = base_dir / "checkpoint"
        self.inbox.mkdir()
        pq.write_table(BRONZE_SCHEMA.empty_table(), self.inbox / "0.parquet")
        schema = spark.read.parquet(str(self.inbox)).schema
        self.stream = spark.readStream.schema(schema).parquet(str(self.inbox))

    def run(self, start_query, *rows: dict) -> None:
        if rows:
            path = self.inbox / f"{len(list(self.inbox.iterdir()))}.parquet"
            pq.write_table(pa.Table.from_pylist(rows, BRONZE_SCHEMA), path)
        start_query(self.stream, checkpoint=str(self.checkpoint)).awaitTermination()

    def replay(self, start_query) -> None:
        """Replay the last batch, simulating a crash between its writes and checkpoint commit."""
        last_commit = max((self.checkpoint / "commits").glob("[0-9]"))
        last_commit.unlink()
        last_commit.with_name(f".{last_commit.name}.crc").unlink(missing_ok=True)
        self.run(start_query)
        assert last_commit.exists()


@pytest.fixture
def feed(spark, tmp_path):
    return BronzeStreamSource(spark, tmp_path)


def test_cleansing_drops_late_arriving_duplicates(spark, feed, table, caplog):
    start_query = partial(start_cleansing, lines=table)
    feed.run(start_query)
    feed.run(start_query, *FIRST_BATCH)
    feed.run(start_query, *SECOND_BATCH)
    feed.replay(start_query)
    expected_df = make_clean_lines_df(spark, *FIRST_BATCH, *SECOND_BATCH)
    assert values(table.read(), *expected_df.columns) == values(expected_df)
    assert "Batch 2: 1 rows rejected" in caplog.text


def test_cleansing_writes_full_rows_only_to_target_table(feed, table, monkeypatch):
    written_paths = []
    original_write = DataFrameWriter.parquet

    def record_and_write(writer, path, **options):
        if "shipping_cost" in writer._df.columns:
            written_paths.append(path)
        original_write(writer, path, **options)

    monkeypatch.setattr(DataFrameWriter, "parquet", record_and_write)
    for rows in (FIRST_BATCH, SECOND_BATCH):
        feed.run(partial(start_cleansing, lines=table), *rows)
    assert len(written_paths) == 2


def test_edge_case_batches_keep_distinct_lines_and_log_rejects(
    spark, feed, table, caplog
):
    # Synthetic batches: rejects only, then new lines, their duplicates, and near-duplicates.
    rejects = [make_line(order_no=None), make_line(order_date=None)]
    lines = [
        make_line(total="0"),
        make_line(city=None),
        make_line(order_date="05-05-0024"),
    ]
    near_duplicates = [
        make_line(city="NA"),
        make_line(),
        make_line(order_date="10-03-2024"),
    ]
    start_query = partial(start_cleansing, lines=table)
    feed.run(start_query)
    for batch_id, rows in enumerate(
        [[], lines, [*lines[1:], make_line(total="-0")], near_duplicates], 1
    ):
        feed.run(start_query, *rows, *rows, *rejects)
        assert caplog.text.count(f"Batch {batch_id}: 2 rows rejected") == 1
    feed.replay(start_query)
    expected_df = make_clean_lines_df(spark, *lines, *near_duplicates)
    assert values(table.read(), *expected_df.columns) == values(expected_df)


@pytest.mark.parametrize("stop_at", ["totals", "counted"])
def test_late_rows_update_daily_revenue_exactly_once_after_failure(
    feed, warehouse, stop_at
):
    totals = warehouse.mart("totals")
    start_query = partial(
        start_daily_revenue, counted=warehouse.mart("counted"), totals=totals
    )
    feed.run(start_query, *FIRST_BATCH)
    assert values(totals.read(), "lines") == [1, 1, 1]
    with stopped_before(warehouse.mart(stop_at).next_path):
        feed.run(start_query, *SECOND_BATCH)
    feed.run(start_query)
    feed.replay(start_query)
    assert values(
        totals.read(), "order_date", "state", "lines", "units", "revenue"
    ) == [
        (parse_date("2024-01-10"), "NB", 1, 2, 10.0),
        (parse_date("2024-01-10"), "Unknown", 2, 4, 20.0),
        (parse_date("2024-02-10"), "NB", 1, 2, 10.0),
    ]


def test_days_with_rejects_are_flagged_and_each_batch_warns_once(feed, table, caplog):
    start_query = partial(start_quality_alerts, days=table)
    feed.run(start_query, *FIRST_BATCH)
    feed.run(start_query, *SECOND_BATCH)
    feed.replay(start_query)
    assert values(table.read()) == [
        (parse_date("2024-01-10"), 6, 2, 2 / 6, True),
        (parse_date("2030-01-01"), 2, 0, 0.0, False),
    ]
    assert caplog.text.count("1 rows rejected") == 2


def test_loads_within_batch_are_merged_in_order_exactly_once(feed, table):
    start_query = partial(start_dimension_merge, table=table, dimension=PRODUCTS)
    feed.run(
        start_query,
        make_line(),
        make_line(load_id=2, order_date="10-02-2024", product_container="Crate"),
    )
    feed.replay(start_query)
    feed.run(start_query, make_line(load_id=3, total=None))
    assert_df_rows_equal(
        table.read(),
        make_product("Pen", "2024-01-10", "2024-02-10"),
        make_product("Pen", "2024-02-10", product_container="Crate"),
    )


def test_valid_rows_are_joined_to_dimensions_exactly_once(
    spark, feed, table, either_join
):
    customers_df = make_customers_df(
        spark, make_customer("Ann", "2020-01-01"), make_customer("Ann", "2024-02-01")
    )
    products_df = make_products_df(spark)
    start_query = partial(
        start_fact_binding, customers=customers_df, products=products_df, facts=table
    )
    feed.run(start_query, *FIRST_BATCH)
    feed.replay(start_query)
    expected = [(parse_date("2020-01-01"), None)] * 3 + [
        (parse_date("2024-02-01"), None)
    ]
    assert values(table.read(), "customer_valid_from", "product_key") == expected


def test_checkpoint_reset_raises_instead_of_dropping_rows(spark, table):
    table.append(
        spark.range(1), progress=Batch(spark.range(1), 5, "checkpoint").progress
    )
    with pytest.raises(RuntimeError, match="ahead"):
        Batch(spark.range(1), 0, "checkpoint").is_new_to(table)


def test_long_running_stream_compacts_small_files(spark, table):
    df = spark.sql("SELECT DATE '2024-01-01' AS month, 1 AS amount")
    file_counts = []
    for batch_id in range(BATCHES_PER_MAINTENANCE - 3, BATCHES_PER_MAINTENANCE):
        batch = Batch(df, batch_id, "checkpoint")
        batch.append_to(table, df, "month")
        file_counts.append(len(table.read().inputFiles()))
    assert file_counts == [1, 2, 1]
    assert table.read().count() == 3 and not batch.is_new_to(table)
