from itertools import groupby

import duckdb
import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from orderlake.sources.table import SchemaMismatchError, Table, partition_filter
from tests.comparing import values
from tests.rows import parse_date, make_df
from tests.stopping import stopped_before

JANUARY = parse_date("2024-01-01")
FEBRUARY = parse_date("2024-02-01")


def make_monthly_amounts_df(spark, *rows):
    return make_df(spark, "month date, amount int", rows)


@pytest.fixture
def months(spark, table):
    return table.overwrite(
        make_monthly_amounts_df(spark, (None, 0), (JANUARY, 1), (FEBRUARY, 2)), "month"
    )


def test_round_trip_preserves_rows_and_special_characters_in_names(spark, tmp_path):
    rows = [(None, None), (JANUARY, 1), (JANUARY, 1)]
    input_df = make_monthly_amounts_df(spark, *rows).toDF("month", "Discount % `v1.2`")
    Table(spark, str(tmp_path / "a [b] {c}")).overwrite(input_df, "month")
    result_df = Table(spark, str(tmp_path / "a [b] {c}")).read().to(input_df.schema)
    assert (result_df.dtypes, values(result_df)) == (input_df.dtypes, rows)


def test_supports_extreme_partition_dates(spark, table):
    dates = [
        parse_date("0024-03-01"),
        parse_date("1582-10-10"),
        parse_date("9999-12-01"),
    ]
    table.overwrite(
        make_monthly_amounts_df(spark, (JANUARY, 0), *((date, 1) for date in dates)),
        "month",
    )
    assert (
        values(table.read().filter(partition_filter("month", dates)), "month") == dates
    )
    assert values(table.read_partitions(dates), "month") == dates


def test_overwrite_can_read_from_target_table(months):
    existing_df = months.read()
    months.overwrite(existing_df.withColumn("amount", F.col("amount") + 10), "month")
    assert values(months.read(), "amount") == [10, 11, 12]


def test_replaces_only_partitions_present_in_batch(spark, months):
    february_files = {path for path in months.read().inputFiles() if "2024-02" in path}
    months.replace_partitions(
        make_monthly_amounts_df(spark, (None, 7), (JANUARY, 8)), "month"
    )
    assert values(months.read(), "month", "amount") == [
        (None, 7),
        (JANUARY, 8),
        (FEBRUARY, 2),
    ]
    assert february_files and february_files < set(months.read().inputFiles())


def test_empty_batch_clears_only_explicitly_included_partitions(spark, months):
    months.replace_partitions(make_monthly_amounts_df(spark), "month")
    months.replace_partitions(
        make_monthly_amounts_df(spark), "month", including=[JANUARY]
    )
    assert values(months.read(), "amount") == [0, 2]


@pytest.mark.parametrize(
    "columns", [["month"], ["*", "1 AS extra"], ["month", "string(amount) AS amount"]]
)
def test_rejects_schema_mismatch(months, columns):
    with pytest.raises(SchemaMismatchError):
        months.replace_partitions(months.read().selectExpr(*columns), "month")
    assert values(months.read(), "amount") == [0, 1, 2]


def test_rejects_partitioning_mismatch(months):
    with pytest.raises(SchemaMismatchError):
        months.append(months.read())


def test_schema_evolution_keeps_existing_rows_readable(spark, months):
    months.append(
        make_df(spark, "month date, tier string", [(JANUARY, "Gold")]),
        "month",
        widen=True,
    )
    january_df = months.read().filter(partition_filter("month", [JANUARY]))
    assert values(january_df, "amount", "tier") == [(None, "Gold"), (1, None)]


def test_failed_write_leaves_table_unchanged(months):
    failing_df = months.read().filter("assert_true(amount < 2) IS NULL")
    with pytest.raises(PySparkException):
        months.overwrite(failing_df, "month")
    assert values(months.read(), "amount") == [0, 1, 2]


def test_uncommitted_rows_are_not_visible(spark, months):
    with stopped_before(months.next_path):
        months.append(
            make_monthly_amounts_df(spark, (JANUARY, 5)),
            "month",
            progress={"load_id": 2},
        )
    assert values(months.read(), "amount") == [0, 1, 2]
    assert months.progress() == {}


@pytest.mark.parametrize(
    "write, moves, amounts",
    [
        ("append", 6, [0, 1, 2, 7, 8]),
        ("replace_partitions", 8, [2, 7, 8]),
        ("overwrite", 4, [7, 8]),
    ],
)
def test_write_is_atomic_when_interrupted_between_renames(
    spark, tmp_path, write, moves, amounts
):
    states = []
    batch_df = make_monthly_amounts_df(spark, (None, 7), (JANUARY, 8))
    for completed_moves in range(moves):
        table = Table(spark, str(tmp_path / str(completed_moves)))
        table.overwrite(
            make_monthly_amounts_df(spark, (None, 0), (JANUARY, 1), (FEBRUARY, 2)),
            "month",
        )
        with stopped_before(str(tmp_path), moves_before=completed_moves):
            getattr(table, write)(batch_df, "month", progress={"load_id": 2})
        reopened_table = Table(spark, table.path)
        states.append(
            (values(reopened_table.read(), "amount"), reopened_table.progress())
        )
    assert [state for state, _ in groupby(states)] == [
        ([0, 1, 2], {}),
        (amounts, {"load_id": 2}),
    ]


def test_interoperates_with_external_parquet_readers_and_writers(spark, table):
    seed_sql = "SELECT * FROM (VALUES (DATE '2024-01-01', 1), (DATE '2024-02-01', 2)) t(month, amount)"
    duckdb.sql(
        f"COPY ({seed_sql}) TO '{table.path}' (FORMAT parquet, PARTITION_BY month)"
    )
    table.replace_partitions(
        make_monthly_amounts_df(spark, (JANUARY, 7)), "month", progress={"load_id": 1}
    )
    table.append(make_monthly_amounts_df(spark, (JANUARY, 8)), "month")
    duckdb_result = duckdb.sql(
        f"SELECT month, amount FROM '{table.path}/**/*.parquet' ORDER BY ALL"
    )
    assert duckdb_result.fetchall() == [(JANUARY, 7), (JANUARY, 8), (FEBRUARY, 2)]
    assert values(spark.read.parquet(table.path), "amount") == [2, 7, 8]


def test_preserves_schema_when_table_is_empty_or_has_only_null_partition(spark, months):
    months.replace_partitions(
        make_monthly_amounts_df(spark), "month", including=[None, JANUARY, FEBRUARY]
    )
    assert months.read().isEmpty()
    months.append(make_monthly_amounts_df(spark, (None, 1)), "month")
    assert months.read().dtypes == [("amount", "int"), ("month", "date")]


def test_retired_table_can_be_recreated(spark, months):
    months.retire()
    assert not months.exists()
    with pytest.raises(FileNotFoundError):
        months.read()
    assert values(months.append(spark.range(1)).read()) == [(0,)]


def test_partition_filter_enables_partition_pruning(months, capsys):
    filtered_df = months.read().filter(partition_filter("month", [None, FEBRUARY]))
    assert values(filtered_df, "amount") == [0, 2]
    filtered_df.explain()
    plan = capsys.readouterr().out
    assert "DataFilters: []" in plan and "PartitionFilters: []" not in plan


def test_compression_defaults_to_zstd_unless_session_sets_codec(spark, table):
    assert all(
        ".zstd." in path for path in table.overwrite(spark.range(3)).read().inputFiles()
    )
    snappy_session = spark.newSession()
    snappy_session.conf.set("spark.sql.parquet.compression.codec", "snappy")
    snappy_table = Table(snappy_session, table.path).overwrite(snappy_session.range(3))
    assert all(".snappy." in path for path in snappy_table.read().inputFiles())
