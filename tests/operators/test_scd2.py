import random

import pytest
from pyspark.sql import functions as F

from orderlake.operators import scd2
from orderlake.operators.cleansing import passing_lines
from orderlake.schema import CUSTOMERS
from tests.comparing import assert_df_rows_equal, values
from tests.rows import (
    make_bronze_df,
    make_customer,
    make_customers_df,
    parse_date,
    key_of,
    make_line,
    make_clean_lines_df,
)

OLD, NEW = "2020-01-01", "2024-01-10"

STORED = [
    make_customer("same", OLD),
    make_customer("moved", OLD, city="Sudby", state="SB"),
    make_customer("absent", OLD),
    make_customer("returning", OLD, "2021-01-01"),
    make_customer("no city", OLD, city=None),
    make_customer("twice open", OLD, city="Sudby"),
    make_customer("twice open", OLD),
    make_customer("late", "2025-01-01", city="Sudby"),
]
INCOMING = [
    make_customer(name, NEW)
    for name in ("same", "moved", "returning", "no city", "twice open", "late", "new")
]


def reference_scd2_merge(
    stored: list[dict], incoming: dict, load_id: int
) -> list[dict]:
    """Merge one incoming SCD2 version row by row, as a pure-Python reference implementation."""
    new_version = incoming | {"opened_by": load_id, "closed_by": None}
    result, has_open = [], False
    for row in stored:
        is_open = (
            row["customer_key"] == incoming["customer_key"]
            and row["valid_until"] is None
        )
        has_open |= is_open
        if is_open and row["city"] not in (None, incoming["city"]):
            result += [
                row | {"valid_until": incoming["valid_from"], "closed_by": load_id},
                new_version,
            ]
        else:
            result.append(row)
    return result if has_open else [*result, new_version]


def test_incoming_version_uses_earliest_line_and_breaks_ties_by_smallest_attributes(
    spark,
):
    lines = make_clean_lines_df(
        spark,
        make_line(order_date="11-01-2024", address="a", city="a"),
        make_line(address="c", city="a"),
        make_line(address="b", city="z"),
        make_line(address="b", city="y", state="z"),
    )
    expected = make_customer("Ann", NEW, address="b", city="y", state="z")
    assert_df_rows_equal(scd2.build_incoming_versions(lines, CUSTOMERS), expected)


def test_merge_closes_changed_versions_and_inserts_new_ones(spark, either_join):
    stored = make_customers_df(spark, *STORED)
    incoming = make_customers_df(spark, *INCOMING)
    expected = [
        make_customer("same", OLD),
        make_customer("moved", OLD, NEW, city="Sudby", state="SB"),
        make_customer("moved", NEW),
        make_customer("absent", OLD),
        make_customer("returning", OLD, "2021-01-01"),
        make_customer("returning", NEW),
        make_customer("no city", OLD, city=None),
        make_customer("twice open", OLD, NEW, city="Sudby"),
        make_customer("twice open", OLD),
        make_customer("twice open", NEW),
        make_customer("late", "2025-01-01", NEW, city="Sudby"),
        make_customer("late", NEW),
        make_customer("new", NEW),
    ]
    assert_df_rows_equal(scd2.merge_versions(stored, incoming, CUSTOMERS), *expected)
    remerged = scd2.merge_versions(
        make_customers_df(spark, *expected), incoming, CUSTOMERS
    )
    assert_df_rows_equal(remerged, *expected)


def test_null_attribute_counts_as_change_when_nulls_differ_is_set(spark):
    stored = make_customers_df(spark, make_customer("Ann", OLD, city=None))
    incoming = make_customers_df(spark, make_customer("Ann", NEW))
    merged = scd2.merge_versions(stored, incoming, CUSTOMERS, nulls_differ=True)
    assert_df_rows_equal(
        merged, make_customer("Ann", OLD, NEW, city=None), make_customer("Ann", NEW)
    )


def test_untracked_column_evolves_schema_without_creating_version(spark):
    lines = make_clean_lines_df(
        spark,
        make_line(),
        make_line(customer_name="Bo"),
        make_line(customer_name="Bo", total="1"),
    )
    lines = lines.withColumn("loyalty_tier", F.when(F.col("total") == 10, "Gold"))
    stored = make_customers_df(spark, make_customer("Ann", OLD))
    assert_df_rows_equal(
        scd2.merge_versions(
            stored, scd2.build_incoming_versions(lines, CUSTOMERS), CUSTOMERS
        ),
        make_customer("Ann", OLD, loyalty_tier=None),
        make_customer("Bo", NEW, loyalty_tier="Gold"),
    )


def test_classify_changes_reports_action_and_changed_columns(spark):
    stored = make_customers_df(spark, *STORED)
    incoming = make_customers_df(spark, *INCOMING)
    changes = scd2.classify_changes(stored, incoming, CUSTOMERS)
    assert values(changes, "customer_name", "action", "changed_columns") == [
        ("late", "changed", "city"),
        ("moved", "changed", "city,state"),
        ("new", "new", ""),
        ("no city", "unchanged", ""),
        ("returning", "reopened", ""),
        ("same", "unchanged", ""),
        ("twice open", "changed", "city"),
    ]


def test_stage_changes_emits_one_insert_per_closed_version(spark):
    stored = make_customers_df(spark, *STORED, STORED[1])
    incoming = make_customers_df(spark, *INCOMING)
    staged = scd2.stage_changes(stored, incoming, CUSTOMERS)
    inserts = [(None, name) for name in ("late", "moved", "moved", "twice open")]
    matches = sorted((row["customer_key"], row["customer_name"]) for row in INCOMING)
    assert values(staged, "merge_key", "customer_name") == inserts + matches


@pytest.mark.parametrize("seed", range(2))
def test_replay_matches_sequential_merges(spark, seed):
    rng = random.Random(seed)
    names = [f"customer {number}" for number in range(60)]
    stored = [
        make_customer(
            name, OLD, rng.choice([None, None, NEW]), city=rng.choice([None, "a", "b"])
        )
        for name in rng.choices(names, k=70)
    ]
    expected = [row | {"opened_by": None, "closed_by": None} for row in stored]
    bronze_rows = []
    for load_id in (2, 3, 5, 10, 11):
        for name in rng.sample(names, 40):
            day = rng.randrange(10, 29)
            city = rng.choice("abc")
            overrides = {"customer_name": name, "city": city, "load_id": load_id}
            bronze_rows.append(make_line(order_date=f"{day}-01-2024", **overrides))
            version = make_customer(name, f"2024-01-{day}", city=city)
            expected = reference_scd2_merge(expected, version, load_id)

    lines = passing_lines(make_bronze_df(spark, *bronze_rows))
    incoming = scd2.build_incoming_versions(lines, CUSTOMERS, per=["load_id"])
    assert_df_rows_equal(
        scd2.replay_loads(make_customers_df(spark, *stored), incoming, CUSTOMERS),
        *expected,
    )


def test_flags_lines_on_or_before_latest_valid_from_as_late(spark):
    stored = make_customers_df(
        spark, make_customer("Ann", OLD), make_customer("Ann", NEW, "2024-02-01")
    )
    lines = make_clean_lines_df(
        spark,
        make_line(order_no="before", order_date="09-01-2024"),
        make_line(order_no="on"),
        make_line(order_no="after", order_date="11-01-2024"),
        make_line(order_no="not stored", order_date="01-01-1999", customer_name="Bo"),
    )
    late_lines = scd2.flag_late_lines(lines, stored, CUSTOMERS).filter("is_late")
    assert values(late_lines, "order_no") == ["before", "on"]


def test_get_current_members_returns_latest_open_version(spark):
    stored = make_customers_df(
        spark,
        make_customer("Ann", OLD, city="a"),
        make_customer("Ann", NEW, city="b"),
        make_customer("Ann", NEW, city=None),
        make_customer("Ann", "2025-01-01", "2025-02-01"),
        make_customer("gone", OLD, NEW),
    )
    columns = (
        "customer_key",
        "city",
        "valid_from",
        "first_valid_from",
        "version_count",
    )
    assert values(scd2.get_current_members(stored, CUSTOMERS), *columns) == [
        (key_of("Ann"), None, parse_date(NEW), parse_date(OLD), 4)
    ]
