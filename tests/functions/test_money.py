import random

import pytest
from pyspark.sql import functions as F

from orderlake.functions.money import safe_divide, sum_amount, sum_money
from tests.rows import make_df


@pytest.mark.parametrize("tasks", [1, 7])
def test_sum_money_is_exact_regardless_of_partitioning(spark, tasks):
    cents = random.Random(0).choices(range(-(10**9), 10**10), k=5000)
    df = make_df(
        spark, "amount double", [[value / 100] for value in cents]
    ).repartition(tasks)
    assert df.select(sum_money("amount")).first()[0] == sum(cents) / 100


def test_fractional_cents_are_rounded_after_summing(spark):
    df = make_df(spark, "amount double", [[0.004]] * 3 + [[None]])
    assert df.select(
        sum_money("amount"), sum_amount("amount")
    ).first() == pytest.approx((0.01, 0.012))


def test_safe_divide_returns_null_unless_denominator_is_positive(spark):
    df = make_df(spark, "whole double", [[4.0], [0.0], [-1.0], [None]])
    ratios = dict(df.select("whole", safe_divide(F.lit(1), F.col("whole"))).collect())
    assert ratios == {4.0: 0.25, 0.0: None, -1.0: None, None: None}
