"""Test name matching against a brute-force pairwise comparison. All names are synthetic."""

import re
from itertools import combinations

import pytest

from orderlake.quality.customer_names import build_account_groups
from orderlake.queries import quality
from orderlake.queries.cleansing import CLEAN_LINES_SQL
from tests.brute_force import edit_distance, groups_of
from tests.comparing import connect_duckdb, values
from tests.rows import make_line, make_clean_lines_df


@pytest.fixture(params=["sample", "odd"])
def data_dir(request, data_root, odd_dir) -> str:
    return odd_dir if request.param == "odd" else str(data_root / "sf0.001")


@pytest.fixture
def sightings(data_dir) -> list[tuple[str, str, str]]:
    sql = f"""SELECT DISTINCT customer_name, address, city FROM ({CLEAN_LINES_SQL})
              WHERE customer_name <> 'Unknown'"""
    return sorted(connect_duckdb(data_dir).sql(sql).fetchall())


def normalize_name(name: str) -> str:
    return re.sub("[A-Z]", lambda match: match[0].lower(), name).replace(" ", "")


def test_near_duplicates_match_brute_force(spark, data_dir, sightings):
    candidate_pairs = {
        (a, b)
        for (a, _, city_a), (b, _, city_b) in combinations(sightings, 2)
        if a != b and city_a == city_b != "Unknown"
    }
    scored_pairs = [
        (a, b, edit_distance(normalize_name(a), normalize_name(b)))
        for a, b in sorted(candidate_pairs)
    ]
    expected = [pair for pair in scored_pairs if pair[2] <= 2]
    assert (
        expected
        and values(quality.customer_name_near_duplicates(spark, data_dir)) == expected
    )


def test_account_groups_match_brute_force(spark, data_dir, sightings):
    edges = [
        (a, b)
        for (a, *location_a), (b, *location_b) in combinations(sightings, 2)
        if normalize_name(a) == normalize_name(b)
        or (location_a == location_b and re.search("[0-9]", location_a[0]))
    ]
    groups = groups_of([name for name, _, _ in sightings], edges)
    expected = [(name, min(group), len(group)) for name, group in groups.items()]
    assert values(quality.customer_account_groups(spark, data_dir)) == expected


def test_account_groups_are_transitive_and_ignore_placeholders(spark, no_broadcast):
    customer_addresses = [
        ("A b", "1 Elm"),
        ("ab", "2 Oak"),
        ("C", "2 Oak"),
        ("C", "3 Ash"),
        ("D", "3 Ash"),
    ]
    customer_addresses += [("E", "-"), ("F", "-"), ("NA", "1 Elm")]
    rows = [
        make_line(customer_name=name, address=address)
        for name, address in customer_addresses
    ]
    other_city_row = make_line(customer_name="G", address="1 Elm", city="Sudby")
    assert values(
        build_account_groups(make_clean_lines_df(spark, *rows, other_city_row))
    ) == sorted(
        [(name, "A b", 4) for name in ("A b", "ab", "C", "D")]
        + [(name, name, 1) for name in "EFG"]
    )
