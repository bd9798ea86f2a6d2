import pytest
from pyspark.sql import functions as F

from orderlake.operators.joins import find_skewed_keys, fits_broadcast, lookup_join
from tests.comparing import values
from tests.rows import make_df

ROW_COUNT = 120_000


@pytest.fixture
def rows(spark):
    """Skewed input: the join key is 'hot' for a third of the rows and null for another third."""
    key_expr = "CASE id % 3 WHEN 0 THEN 'hot' WHEN 1 THEN string(id % 1000) END AS key"
    return spark.range(0, ROW_COUNT, numPartitions=16).selectExpr(
        key_expr, "id % 50 AS size"
    )


@pytest.fixture
def lookup(spark):
    pairs = [
        ("hot", 10),
        ("hot", 30),
        (None, 0),
        *((str(n), n % 50) for n in range(500)),
    ]
    return make_df(spark, "key string, least long", pairs)


@pytest.mark.parametrize("how", ["left", "inner", "semi", "anti"])
def test_salted_join_matches_unsalted_join(rows, lookup, no_broadcast, how):
    condition = F.col("size") >= F.col("least")
    right_df = lookup.withColumnRenamed("key", "other")
    unsalted_df = rows.join(
        right_df, (F.col("key") == F.col("other")) & condition, how
    ).drop("other")
    salted_df = lookup_join(rows, lookup, "key", condition, how, salt_by="size")
    assert salted_df.columns == unsalted_df.columns
    assert values(salted_df.groupBy(salted_df.columns).count()) == values(
        unsalted_df.groupBy(unsalted_df.columns).count()
    )


@pytest.mark.parametrize("salt_by", ["size", None])
def test_salting_spreads_skewed_key_across_partitions(
    rows, lookup, no_broadcast, configure, salt_by
):
    configure(
        {"spark.sql.adaptive.enabled": "false", "spark.sql.shuffle.partitions": "32"}
    )
    joined_df = lookup_join(rows, lookup.filter("least != 30"), "key", salt_by=salt_by)
    rows_per_partition = values(
        joined_df.groupBy(F.spark_partition_id()).count(), "count"
    )
    assert sum(rows_per_partition) == ROW_COUNT
    assert max(rows_per_partition) < ROW_COUNT / 7


def test_only_keys_exceeding_partition_size_are_skewed(rows):
    skewed_keys, num_salts = find_skewed_keys(rows, "key")
    assert skewed_keys == ["hot"] and num_salts > 1
    assert find_skewed_keys(rows.limit(0), "key") == ([], 1)


def test_fits_broadcast_respects_session_threshold(spark, lookup, configure):
    assert fits_broadcast(lookup)
    assert not fits_broadcast(spark.range(10**9))
    configure({"spark.sql.autoBroadcastJoinThreshold": "1kb"})
    assert not fits_broadcast(lookup)
