"""Tests for parsing export fields. The malformed values are synthetic."""

import datetime
import math
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from orderlake.functions import parsing
from tests.rows import parse_date, make_df

PARSE_CASES = {
    parsing.parse_money: {
        "$1,062.59": 1062.59,
        "-$5.00": -5.0,
        "$-5": -5.0,
        " $3.10\t": 3.1,
        "1.20E+03": 1200.0,
        ".5": 0.5,
        "5.": 5.0,
        **dict.fromkeys(
            ["($5.00)", "3.03 €", "#VALUE!", "n/a", "$", ".", "1 2", "5%", "", None]
        ),
        **dict.fromkeys(["NaN", "Infinity", "-inf", "5d", "5f", "0x1p3", "1e999", "٣"]),
    },
    parsing.parse_percent: {
        "7%": 0.07,
        "7": 0.07,
        "%12.5%": 0.125,
        "-1e1 %": -0.1,
        **dict.fromkeys(["%", "seven", "1,5%", "$5", "", None]),
    },
    parsing.parse_quantity: {
        "5": 5,
        "5.7": 5,
        "5.": 5,
        ".5": 0,
        "-.5": 0,
        " 7 ": 7,
        "+007": 7,
        "-3.9": -3,
        "2147483647.9": 2**31 - 1,
        "-2147483648": -(2**31),
        "0.99999999999999999999": 0,
        **dict.fromkeys(
            ["1,000", "1e3", "2147483648", "99999999999", ".", "-", "x", "", None]
        ),
    },
    parsing.parse_day_first_date: {
        "31-12-2015": parse_date("2015-12-31"),
        "29-02-2024": parse_date("2024-02-29"),
        "01-01-2100": parse_date("2100-01-01"),
        "10-10-1582": parse_date("1582-10-10"),
        **dict.fromkeys(
            ["1-2-2024", "2024-02-01", "01/02/2024", "01-02-24", "29-02-2023"]
        ),
        **dict.fromkeys(
            [" 01-02-2024", "01-02-2024\n", "01-13-2024", "01-01-0000", "", None]
        ),
    },
    parsing.parse_year_first_date: {
        "2024-02-29": parse_date("2024-02-29"),
        **dict.fromkeys(
            ["29-02-2024", "2024-2-1", "2024", "2023-02-29", "2024-02-01 9:00", None]
        ),
    },
    parsing.parse_loose_date: {
        **dict.fromkeys(
            ["1/2/2024", "2024.02.01", " 01-02-2024 ", "2024-2-1"],
            parse_date("2024-02-01"),
        ),
        **dict.fromkeys(["01-02-24", "31/2/2024", "2024", "soon", None]),
    },
}

SESSION_CONFIGS = {
    "strict": {"spark.sql.ansi.enabled": "true"},
    "lenient": {
        "spark.sql.ansi.enabled": "false",
        "spark.sql.legacy.timeParserPolicy": "LEGACY",
        "spark.sql.session.timeZone": "Pacific/Apia",
    },
}


def read(spark, parse, texts) -> dict:
    df = make_df(spark, "text string", [[text] for text in texts]).toDF("odd `name`.1")
    return dict(df.select("*", parse("odd `name`.1")).collect())


@pytest.mark.parametrize("session", SESSION_CONFIGS)
@pytest.mark.parametrize("parse", PARSE_CASES, ids=lambda parse: parse.__name__)
def test_parsing_is_independent_of_session_config(spark, configure, parse, session):
    configure(SESSION_CONFIGS[session])
    assert read(spark, parse, PARSE_CASES[parse]) == PARSE_CASES[parse]


@settings(max_examples=10, deadline=None)
@given(st.lists(st.text("0123456789$,.eE+- x", max_size=6), min_size=100, max_size=100))
def test_parse_money_returns_amount_or_null_for_any_text(spark, texts):
    def expected(text):
        stripped = text.replace("$", "").replace(",", "")
        is_number = re.fullmatch(r" *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *", stripped)
        return float(stripped) if is_number and math.isfinite(float(stripped)) else None

    assert read(spark, parsing.parse_money, texts) == {
        text: expected(text) for text in texts
    }


@settings(max_examples=5, deadline=None)
@given(st.lists(st.dates(datetime.date(1000, 1, 1)), min_size=50, max_size=50))
def test_day_first_dates_round_trip(spark, dates):
    dates_by_text = {f"{date:%d-%m-%Y}": date for date in dates}
    assert read(spark, parsing.parse_day_first_date, dates_by_text) == dates_by_text
