"""Test every operator and pipeline stage on nulls, duplicates, empty input and column name conflicts."""

import pytest
from pyspark.sql import functions as F

from corpus_pipeline import STAGES, run
from orderlake.llm import pii, quality_rules, resampling, simhash, toxicity, urls
from orderlake.llm.language_model import fit_language_model, with_model_scores
from orderlake.llm.packing import with_sequence_positions
from orderlake.llm.substrings import with_repeats_removed
from orderlake.llm.text_statistics import with_statistics
from orderlake.llm.unigrams import unigram_scores
from tests.comparing import values
from tests.llm.corpus import EDGE_CASE_TEXTS, generate_text, make_df

EDGE_CASE_ROWS = [
    *enumerate(EDGE_CASE_TEXTS),
    (None, "no id"),
    (None, None),
    *[(50, generate_text(0, 60))] * 2,
]
# Column names the operators use internally (ignoring case), plus one that needs quoting.
CONFLICTING_COLUMNS = "KEY measures row number place statistics features toxic bad size word n a.b".split()


def make_labels(docs):
    return docs.select("doc_id", F.lit(0).alias("toxic"), F.lit(1).alias("quality"))


def judge_quality(docs):
    stats_df = with_statistics(docs)
    rules = quality_rules.fit_quality_rules(stats_df, make_labels(docs))
    return quality_rules.with_quality_verdicts(stats_df, rules)


def judge_urls(docs):
    pages_df = docs.withColumn("url", F.col("text"))
    return urls.with_url_verdicts(pages_df, [], urls.fit_url_model(pages_df))


def pack(docs):
    return with_sequence_positions(
        docs.withColumns({"piece": F.lit(0), "length": F.lit(3)}), 8
    )


# Operators, each keyed by one of the columns it adds.
OPERATORS = {
    "toxicity": lambda df: toxicity.with_toxicity(
        df, toxicity.fit_toxicity(df, make_labels(df))
    ),
    "log_weight": lambda df: resampling.with_log_weights(
        df, resampling.fit_log_ratios(df, df)
    ),
    "spans": lambda df: pii.with_personal_data(df, pii.fit_span_classifier(df)),
    "verdict": judge_urls,
    "bits_per_byte": lambda df: with_model_scores(
        df, fit_language_model(df, slots=10_007)
    ),
    "unigram_score": lambda df: unigram_scores(df, F.col("doc_id") > 2),
    "removed_bytes": with_repeats_removed,
    "kept": judge_quality,
    "fingerprint": simhash.with_fingerprints,
    "sequence_id": pack,
}


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory) -> str:
    path = tmp_path_factory.mktemp("corpus")
    tables = {
        "documents": make_df(spark, [], "doc_id long, text string, n_chars long"),
        "labels": make_df(
            spark, [(3, 0), (3, 0), (None, 1), (4, None)], "doc_id long, toxic int"
        ),
        "benchmark": make_df(
            spark, [(1, None), (None, "la la la la")], "item_id int, text string"
        ),
    }
    for name, df in tables.items():
        df.write.parquet(f"{path}/{name}.parquet")
    return str(path)


def with_conflicting_columns(docs, *extra_columns: str):
    return docs.withColumns(
        {name: F.lit("mine") for name in [*CONFLICTING_COLUMNS, *extra_columns]}
    )


@pytest.mark.parametrize("rows", [EDGE_CASE_ROWS, []], ids=["odd", "empty"])
@pytest.mark.parametrize("added", OPERATORS)
def test_operator_populates_every_row_and_preserves_other_columns(spark, added, rows):
    docs = with_conflicting_columns(make_df(spark, rows), added)
    result_df = OPERATORS[added](docs)
    result_rows = result_df.collect()
    assert sorted(str(row.doc_id) for row in result_rows) == sorted(
        str(row[0]) for row in rows
    )
    assert result_df.columns.count(added) == 1
    assert all(row[added] not in (None, "mine") for row in result_rows)
    assert all(
        row[name] == "mine" for row in result_rows for name in CONFLICTING_COLUMNS
    )


@pytest.mark.parametrize(
    "stage, dropped",
    list(zip(dict(STAGES), [[], [0, 1, 2, 50], [8], [], []], strict=True)),
)
def test_stage_drops_only_expected_rows(spark, folder, stage, dropped):
    docs = with_conflicting_columns(
        make_df(spark, EDGE_CASE_ROWS), "toxicity", "fingerprint", "spans", "length"
    )
    docs = docs.withColumn("n_chars", F.lit(None).cast("long"))
    result_df = dict(STAGES)[stage](spark, docs, folder)
    expected_ids = values(docs, "doc_id")
    for doc_id in dropped:
        expected_ids.remove(doc_id)
    assert values(result_df, "doc_id") == expected_ids
    assert stage == STAGES[-1][0] or result_df.dtypes == docs.dtypes


def test_pipeline_handles_empty_input(spark, folder):
    assert run(spark, folder).select("sequence_id", "offset", "ids").isEmpty()
