from orderlake.functions import text
from orderlake.functions.names import clean_name, normalize_column_name
from tests.rows import make_df, key_of


def assert_maps_values(spark, function, expected: dict) -> None:
    df = make_df(spark, "value string", [[value] for value in expected])
    assert dict(df.select("value", function("value")).collect()) == expected


def test_fill_unknown_replaces_placeholders_ignoring_case_and_padding(spark):
    placeholders = [None, "", "     ", "NA", " n/a ", "Null", "   nAn   "]
    assert_maps_values(spark, text.fill_unknown, dict.fromkeys(placeholders, "Unknown"))


def test_fill_unknown_leaves_other_text_unchanged(spark):
    values = [" Bob ", "\tNA", "NA\n", "-", "n a", "nana", "none", " "]
    assert_maps_values(spark, text.fill_unknown, {value: value for value in values})


def test_hash_key_is_md5_of_exact_name(spark):
    names = ["Ann", "ann", "Zoë", "Zoë", None]
    assert_maps_values(
        spark, text.hash_key, {name: key_of(name or "") for name in names}
    )


def test_order_of_returns_prefix_before_first_dash(spark):
    assert_maps_values(
        spark, text.order_of, {"600940-2": "600940", "7": "7", "1-2-3": "1", "-1": ""}
    )


def test_plain_form_lowercases_only_ascii_letters(spark):
    assert_maps_values(
        spark, text.plain_form, {" Ann  LEE ": "annlee", "ÉVA\tO'Neil": "Éva\to'neil"}
    )


def test_csv_field_count_ignores_quoted_commas(spark):
    counts = {
        "": 1,
        ",,": 3,
        'a,"b,c",d': 3,
        '"a"",""b",c': 2,
        'a,"b,c': 2,
        'a\\",b': 1,
    }
    assert_maps_values(spark, text.csv_field_count, counts)


def test_column_name_normalization_matches_in_python_and_spark(spark):
    names = {
        "Discount %": "Discount_Percent",
        "Discount $": "Discount_Amount",
        " `a`.b": "_`a`.b",
    }
    assert_maps_values(spark, clean_name, names)
    assert [normalize_column_name(raw) for raw in names] == [
        name.lower() for name in names.values()
    ]
