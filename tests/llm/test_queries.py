"""Test the built-in queries and the pipeline against the sample tables."""

import hashlib
import zlib

import pytest
from pyspark.sql import functions as F

from corpus_pipeline import STAGES
from orderlake.llm import queries
from orderlake.sources.inputs import read_input
from orderlake.sources.scratch import materialize
from tests.llm.corpus import collect_by_doc_id

EXPECTED_SCHEMAS = {
    queries.quality_resampling: "doc_id bigint, log_weight double, rank bigint, kept boolean",
    queries.url_verdicts: "page_id bigint, host string, path string, rule string, verdict string",
    queries.language_model_scores: "doc_id bigint, held_out boolean, n_tokens bigint, "
    "n_known bigint, train_tokens bigint, base_score double, score double",
    queries.substring_dedup: "doc_id bigint, has_repeats boolean, removed_bytes bigint",
    queries.quality_verdicts: "doc_id bigint, n_words bigint, word_chars bigint, n_symbols bigint, "
    "n_dup_lines bigint, n_repeat_words bigint, base_failed boolean, kept boolean",
    queries.benchmark_contamination: "doc_id bigint, contaminated boolean",
    queries.simhash_groups: "doc_id bigint, fingerprint string, component_id bigint",
    queries.sequence_packing: "doc_id bigint, piece int, start bigint, length bigint, "
    "ids_crc32 bigint, sequence_id bigint, offset bigint",
}


@pytest.fixture(scope="module")
def data_dir(data_root) -> str:
    return str(data_root / "sf0.01")


@pytest.mark.parametrize("query", EXPECTED_SCHEMAS)
def test_query_matches_schema_and_covers_every_input_row(spark, data_dir, query):
    result_df = query(spark, data_dir)
    assert ", ".join(map(" ".join, result_df.dtypes)).startswith(
        EXPECTED_SCHEMAS[query]
    )
    input_df = read_input(
        spark, data_dir, "pages" if "page_id" in result_df.columns else "documents"
    )
    assert {row[0] for row in result_df.collect()} == {
        row[0] for row in input_df.collect()
    }


@pytest.mark.parametrize("query", [queries.url_verdicts, queries.quality_verdicts])
def test_rule_based_filter_plans_have_no_python_operators(
    spark, data_dir, query, capsys
):
    query(spark, data_dir).explain()
    plan = capsys.readouterr().out
    assert not any(keyword in plan for keyword in ("Python", "Arrow", "Pandas", "RDD"))


def test_toxicity_precision_and_recall_on_held_out_documents(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    scores = collect_by_doc_id(queries.toxicity_scores(spark, data_dir))
    assert all(
        row.held_out == (zlib.crc32(b"%d" % doc_id) % 4 == 2)
        for doc_id, row in scores.items()
    )
    assert all(row.predicted == (0.3 <= row.score <= 1) for row in scores.values())
    labels = collect_by_doc_id(read_input(spark, data_dir, "labels"), "toxic")
    toxic_ids = {
        doc_id for doc_id, label in labels.items() if scores[doc_id].held_out and label
    }
    flagged_ids = {
        doc_id
        for doc_id in labels
        if scores[doc_id].held_out and scores[doc_id].predicted
    }
    assert len(toxic_ids & flagged_ids) > 0.85 * max(len(toxic_ids), len(flagged_ids))


def test_each_pipeline_stage_takes_effect(spark, data_dir):
    stage_dfs = [read_input(spark, data_dir, "documents")]
    for name, stage in STAGES:
        stage_dfs.append(materialize(stage(spark, stage_dfs[-1], data_dir), name))
    raw, non_toxic, deduplicated, decontaminated, masked = (
        collect_by_doc_id(df, "text") for df in stage_dfs[:-1]
    )

    labels = collect_by_doc_id(read_input(spark, data_dir, "labels"), "toxic")
    assert sum(
        (doc_id in non_toxic) == bool(is_toxic) for doc_id, is_toxic in labels.items()
    ) < 0.05 * len(labels)
    assert (
        len(set(deduplicated.values()))
        == len(deduplicated)
        > 0.9 * len(set(non_toxic.values()))
    )
    items = [
        row.text.split() for row in read_input(spark, data_dir, "benchmark").collect()
    ]
    normalized = {
        doc_id: " ".join(text.split()) for doc_id, text in deduplicated.items()
    }
    contaminated_ids = {
        doc_id
        for doc_id, text in normalized.items()
        if any(" ".join(item) in text for item in items)
    }
    assert (
        contaminated_ids
        and contaminated_ids <= deduplicated.keys() - decontaminated.keys()
    )
    assert len(deduplicated) - len(decontaminated) < 1.2 * len(contaminated_ids)
    assert (
        masked.keys()
        == decontaminated.keys()
        == collect_by_doc_id(stage_dfs[-1], "piece").keys()
    )
    assert any("@" in text for text in decontaminated.values())
    assert (
        stage_dfs[-2]
        .where(F.expr("text LIKE '%@%' OR n_chars != length(text)"))
        .isEmpty()
    )
