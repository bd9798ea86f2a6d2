import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from orderlake.llm.boosting import fit_boosted_trees
from orderlake.llm.queries import URL_RULES
from orderlake.llm.urls import (
    fit_url_model,
    lexical_features,
    with_rule_verdicts,
    with_url_verdicts,
)
from tests.comparing import values
from tests.llm.corpus import make_df

LABELLED_URLS_SCHEMA = "url string, verdict string"


def test_longest_matching_rule_takes_precedence(spark):
    expected = {
        "https://M.Example.NET/en/A?x=/#": (
            "m.example.net",
            "/en/A",
            "example.net/en/",
            "allow",
        ),
        "http://example.net/EN/": ("example.net", "/EN/", "net/", "block"),
        "http://myexample.net/en/": ("myexample.net", "/en/", "net/", "block"),
        "http://net/": ("net", "/", "net/", "block"),
        "http://a.net?/": ("a.net", "", None, None),
        "http://a.net:80/": ("a.net:80", "/", None, None),
        "http://planet/": ("planet", "/", None, None),
        "x://É.org/fr/\n://b.net/": ("É.org", "/fr/\n://b.net/", "org/fr/", "allow"),
        "a.net/": ("", "", None, None),
        None: ("", "", None, None),
    }
    verdicts_df = with_rule_verdicts(
        make_df(spark, zip(expected), "url string"), URL_RULES
    )
    assert {row.url: row[1:] for row in verdicts_df.collect()} == expected


def test_lexical_features(spark):
    feature_columns = [
        column.alias(name) for name, column in lexical_features().items()
    ]
    urls_df = make_df(spark, zip(["a://b-1.c/d/e?f&g#h1", "abab", None]), "url string")
    full_row, simple_row, null_row = urls_df.select(feature_columns).collect()
    assert full_row[:7] + full_row[8:] == (20, 5, 2, 1, 2, 0.1, 0.2, 2, 3)
    assert simple_row.entropy == 1 and set(null_row) == {0}


def test_boosting_learns_feature_interaction(spark):
    x, y = np.random.default_rng(0).random((2, 3000))
    labels = (x > 0.3) ^ (y > 0.6)
    trees = fit_boosted_trees({"x": x[:2000], "y": y[:2000]}, labels[:2000])
    held_out_df = make_df(
        spark, zip(x[2000:].tolist(), y[2000:].tolist()), "x double, y double"
    )
    scores = held_out_df.select(
        trees.probability({"x": F.col("x"), "y": F.col("y")})
    ).collect()
    assert ((np.ravel(scores) > 0.5) == labels[2000:]).mean() > 0.97


def test_classifies_unseen_urls_by_lexical_features_and_suffix(spark, either_join):
    rng = random.Random(0)

    # Synthetic URLs: ordinary pages, machine-generated pages, and one blocked top-level domain.
    def make_example(n: int) -> tuple[str, str]:
        site = "".join(rng.choices("abcdefgh", k=rng.randint(5, 12)))
        if n % 3 == 0:
            return f"http://{site}-{rng.getrandbits(20)}.test/c?id={n}&r=1&s=2", "block"
        suffix, verdict = ("test", "allow") if n % 3 == 1 else ("fail", "block")
        return f"https://{site}.{suffix}/news", verdict

    examples = list(map(make_example, range(600)))
    model = fit_url_model(
        make_df(
            spark, [*examples[:400], (None, "allow"), ("x", None)], LABELLED_URLS_SCHEMA
        )
    )
    verdicts_df = with_url_verdicts(
        make_df(spark, examples[400:], LABELLED_URLS_SCHEMA), [], model
    )
    assert values(verdicts_df, "url", "verdict") == sorted(examples[400:])


@pytest.mark.parametrize(
    "labelled, learned", [([], "allow"), ([("a://b.c/", "block")], "block")]
)
def test_rules_override_model_even_with_insufficient_training_data(
    spark, labelled, learned
):
    model = fit_url_model(make_df(spark, labelled, LABELLED_URLS_SCHEMA))
    urls_df = make_df(
        spark, zip([None, None, "a://b.net/", "a://b.org/fr/"]), "url string"
    )
    actual = values(with_url_verdicts(urls_df, URL_RULES, model), "url", "verdict")
    assert [verdict for _, verdict in actual] == [learned, learned, "block", "allow"]
