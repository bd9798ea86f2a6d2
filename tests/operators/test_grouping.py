import random
from itertools import accumulate

from pyspark.sql import functions as F

from orderlake.operators.grouping import (
    labelled_union,
    min_row_per_group,
    top_n_per_group,
)
from orderlake.operators.ranking import with_running_totals
from tests.comparing import values
from tests.rows import make_df

ROWS = [("a", 2, "x"), ("a", 1, "z"), ("a", 1, None), ("a", 3, "w"), (None, 5, "y")]
SCHEMA = "key string, rank int, note string"


def test_min_row_per_group_returns_full_row_with_nulls_first(spark):
    min_rows_df = min_row_per_group(
        make_df(spark, SCHEMA, ROWS), ["key"], ["rank", "note"]
    )
    assert values(min_rows_df) == [(None, 5, "y"), ("a", 1, None)]


def test_top_n_per_group_applies_limit_before_shuffle(spark, capsys):
    top_df = top_n_per_group(make_df(spark, SCHEMA, ROWS), ["key"], [F.desc("rank")], 2)
    assert values(top_df, "key", "position", "rank") == [
        (None, 1, 5),
        ("a", 1, 3),
        ("a", 2, 2),
    ]
    top_df.explain()
    assert "row_number(), 2, Partial" in capsys.readouterr().out


def test_labelled_union_includes_columns_from_all_inputs(spark):
    dfs_by_label = {
        "left": spark.sql("SELECT 1 AS a"),
        "right": spark.sql("SELECT 2 AS b, 3 AS a"),
    }
    assert values(labelled_union("part", dfs_by_label)) == [
        ("left", 1, None),
        ("right", 3, 2),
    ]


def test_running_totals_accumulate_across_range_partitions(spark, configure):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    amounts = random.Random(0).choices(range(-50, 100), k=2000)
    df = make_df(spark, "place int, amount long", enumerate(amounts)).repartition(5)
    totals_df = with_running_totals(df, ["place"], ["amount"])
    expected = zip(range(2000), accumulate(amounts, initial=0), [sum(amounts)] * 2000)
    assert values(totals_df, "place", "amount_before", "amount_overall") == list(
        expected
    )
