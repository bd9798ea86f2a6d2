"""Check that full order lines are shuffled only once when dimensions are too large to broadcast."""

from orderlake.queries import facts
from tests.comparing import assert_matches_sql
from tests.shuffling import shuffles_of


def test_partition_overwrite_shuffles_existing_and_new_facts_once_each(
    spark, odd_dir, no_broadcast
):
    with shuffles_of() as shuffles:
        result_df = facts.fact_partition_overwrite(spark, odd_dir)
    assert len(shuffles) == 2
    assert_matches_sql(result_df, facts.OVERWRITTEN_PARTITIONS_SQL, odd_dir)


def test_incremental_load_shuffles_once_and_writes_one_file_per_month(
    spark, odd_dir, no_broadcast
):
    with shuffles_of() as shuffles:
        result_df = facts.silver_star_incremental_load(spark, odd_dir)
    assert len(shuffles) == 1
    partition_dirs = [path.rpartition("/")[0] for path in result_df.inputFiles()]
    assert len(partition_dirs) == len(set(partition_dirs)) > 1
    assert_matches_sql(result_df, facts.INCREMENTAL_LOAD_FACTS_SQL, odd_dir)
