"""Queries that run each operator with its production settings on a directory of Parquet inputs.

- documents: doc_id and text
- labels: binary quality and toxic labels for a subset of doc_id values
- benchmark: item_id and text
- pages: page_id and url
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.llm.columns import document_key, in_fold
from orderlake.llm.decontamination import contamination_report, find_leaks
from orderlake.llm.language_model import fit_language_model, with_model_scores
from orderlake.llm.packing import with_sequence_positions
from orderlake.llm.pii import fit_span_classifier, with_personal_data
from orderlake.llm.pii_kinds import STRICT_KINDS
from orderlake.llm.quality_rules import fit_quality_rules, with_quality_verdicts
from orderlake.llm.resampling import resample_by_labels
from orderlake.llm.simhash import near_duplicate_groups
from orderlake.llm.substrings import with_repeats_removed
from orderlake.llm.text_statistics import with_statistics
from orderlake.llm.tokenizing import tokenize_pieces, resolve_tokenizer_path
from orderlake.llm.toxicity import fit_toxicity, with_toxicity
from orderlake.llm.unigrams import unigram_scores
from orderlake.llm.urls import (
    ALLOW,
    BLOCK,
    UrlRule,
    fit_url_model,
    with_rule_verdicts,
    with_url_verdicts,
)
from orderlake.sources.inputs import read_input
from orderlake.sources.scratch import materialize

TOXICITY_THRESHOLD = 0.3
TOKENIZER = "word_bpe_49k.json"
SEQUENCE_TOKENS = 4096
END_ID = 1

URL_RULES = (
    UrlRule(BLOCK, "net", "/"),
    UrlRule(ALLOW, "example.net", "/en/"),
    UrlRule(BLOCK, "example.com", "/de/"),
    UrlRule(ALLOW, "org", "/fr/"),
)


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_input(spark, data_dir, "documents").select("doc_id", "text")


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for toxicity, holding out one of four folds from training."""
    docs = _read_documents(spark, data_dir)
    held_out = in_fold(folds=4, fold=2)
    model = fit_toxicity(docs, read_input(spark, data_dir, "labels").filter(~held_out))
    return with_toxicity(docs, model).select(
        "doc_id",
        held_out.alias("held_out"),
        F.col("toxicity").alias("score"),
        (F.col("toxicity") >= TOXICITY_THRESHOLD).cast("int").alias("predicted"),
    )


def quality_resampling(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample documents towards those labelled high quality, at the positive label rate."""
    return resample_by_labels(
        _read_documents(spark, data_dir), read_input(spark, data_dir, "labels")
    )


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII spans, with counts and a digest of those marked ``certain``."""

    def format_spans(spans: Column) -> Column:
        formatted = F.transform(
            spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return F.array_join(formatted, ",")

    def count_spans(kind: str) -> Column:
        return F.size(F.filter(certain_spans, lambda span: span["kind"] == kind)).cast(
            "long"
        )

    docs = _read_documents(spark, data_dir)
    certain_spans = F.filter("spans", lambda span: span["certain"])
    return with_personal_data(docs, fit_span_classifier(docs)).select(
        "doc_id",
        *(count_spans(kind).alias(f"n_{kind}") for kind in STRICT_KINDS),
        F.sha2(format_spans(certain_spans), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page by rule, falling back to a model trained on rule-matched URLs."""
    pages = read_input(spark, data_dir, "pages").select("page_id", "url")
    model = fit_url_model(with_rule_verdicts(pages, URL_RULES))
    return with_url_verdicts(pages, URL_RULES, model).drop("url")


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each text's unigram and context-mixing log10 probability, holding out 1 of 7 folds."""
    docs = _read_documents(spark, data_dir).withColumn(
        "held_out", in_fold(folds=7, fold=2)
    )
    keyed_docs = docs.withColumn("key", document_key())
    model = fit_language_model(docs.filter("NOT held_out"))
    model_scores = with_model_scores(keyed_docs, model).select(
        "key", "log10_probability", "bits_per_byte"
    )
    return (
        unigram_scores(keyed_docs, ~F.col("held_out"))
        .join(model_scores.dropDuplicates(["key"]), "key")
        .select(
            *("doc_id", "held_out", "n_tokens", "n_known", "train_tokens"),
            F.col("unigram_score").alias("base_score"),
            F.col("log10_probability").alias("score"),
            "bits_per_byte",
        )
    )


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove passages that occur earlier in the corpus and report each text's removed spans."""
    spans = F.transform(
        "removed_spans", lambda span: F.concat_ws(":", span["start"], span["end"])
    )
    return with_repeats_removed(_read_documents(spark, data_dir)).select(
        "doc_id",
        (F.col("removed_bytes") > 0).alias("has_repeats"),
        "removed_bytes",
        F.array_join(spans, ",").alias("removed_spans"),
        "text",
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's statistics and whether it passes the fixed and learned rules."""
    statistics = with_statistics(_read_documents(spark, data_dir))
    statistics = materialize(statistics.drop("text"), "statistics")
    rules = fit_quality_rules(statistics, read_input(spark, data_dir, "labels"))
    return with_quality_verdicts(statistics, rules).select(
        *(
            "doc_id",
            "n_words",
            "word_chars",
            "n_symbols",
            "n_dup_lines",
            "n_repeat_words",
        ),
        *("base_failed", "kept", "rejected_by"),
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain benchmark items and report the coverage of the best match."""
    docs = _read_documents(spark, data_dir)
    report = contamination_report(
        docs, find_leaks(docs, read_input(spark, data_dir, "benchmark"))
    )
    return report.withColumn(
        "n_tiles", F.coalesce(F.array_size("tiles"), F.lit(0))
    ).drop("tiles")


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hexadecimal SimHash fingerprint and near-duplicate group."""
    groups = near_duplicate_groups(_read_documents(spark, data_dir))
    return groups.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def sequence_packing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each tokenized document piece to a training sequence and an offset within it."""
    docs = _read_documents(spark, data_dir)
    pieces = tokenize_pieces(
        docs, resolve_tokenizer_path(TOKENIZER), SEQUENCE_TOKENS, END_ID
    )
    return with_sequence_positions(pieces.drop("ids"), SEQUENCE_TOKENS)
