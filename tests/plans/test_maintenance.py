import pytest

from orderlake.plans.maintenance import compact, count_files_by_partition
from tests.comparing import values
from tests.rows import parse_date, make_df
from tests.stopping import stopped_before

JANUARY = parse_date("2024-01-01")
ROWS = [(None, 1), (JANUARY, None), (JANUARY, 2), (JANUARY, 2)]
ALL_ROWS = [row for row in ROWS for _ in range(3)]


@pytest.fixture
def fragmented(spark, table):
    for _ in range(3):
        table.append(
            make_df(spark, "month date, amount int", ROWS),
            "month",
            progress={"load_id": 3},
        )
    return table


def test_compaction_merges_small_files_idempotently_and_preserves_rows(fragmented):
    assert count_files_by_partition(fragmented) == {None: 3, JANUARY: 3}
    compact(fragmented)
    compacted_files = fragmented.files()
    compact(fragmented)

    assert fragmented.files() == compacted_files and fragmented.progress() == {
        "load_id": 3
    }
    assert count_files_by_partition(fragmented) == {None: 1, JANUARY: 1}
    assert len(fragmented.read().inputFiles()) == 2
    assert values(fragmented.read(), "month", "amount") == ALL_ROWS


def test_compaction_skips_large_files(fragmented):
    files_before = fragmented.files()
    compact(fragmented, small_bytes=10)
    assert fragmented.files() == files_before


def test_compaction_splits_large_partition_of_identical_rows_across_tasks(spark, table):
    table.overwrite(spark.range(0, 4000, numPartitions=32).selectExpr("1 AS amount"))
    compact(table, target_bytes=sum(file.size for file in table.files()[None]) // 3)
    assert 1 < count_files_by_partition(table)[None] <= 4
    assert table.read().count() == 4000


@pytest.mark.parametrize("moves_before", [0, 2, 4])
def test_failed_compaction_leaves_table_intact(fragmented, tmp_path, moves_before):
    with stopped_before(str(tmp_path), moves_before):
        compact(fragmented)
    assert values(fragmented.read(), "month", "amount") == ALL_ROWS
