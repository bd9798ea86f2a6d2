"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage consumes the full output of the previous stage and fits any model it needs on that input.
Its result is materialized in the shared scratch directory, so losing an executor only reruns tasks
from one stage. ``sf_dir`` contains the ``documents``, ``labels`` and ``benchmark`` tables.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.llm.decontamination import drop_contaminated, find_leaks
from orderlake.llm.packing import assemble_sequences, with_sequence_positions
from orderlake.llm.pii import fit_span_classifier, mask_personal_data
from orderlake.llm.queries import END_ID, SEQUENCE_TOKENS, TOKENIZER, TOXICITY_THRESHOLD
from orderlake.llm.simhash import drop_near_duplicates
from orderlake.llm.tokenizing import tokenize_pieces, resolve_tokenizer_path
from orderlake.llm.toxicity import drop_toxic, fit_toxicity
from orderlake.session import build_session
from orderlake.sources.inputs import read_input
from orderlake.sources.scratch import materialize


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a toxicity classifier on the labelled documents and drop the documents it flags."""
    model = fit_toxicity(docs, read_input(spark, sf_dir, "labels"))
    return drop_toxic(docs, model, TOXICITY_THRESHOLD)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document in each SimHash cluster. Texts without words form one cluster."""
    return drop_near_duplicates(docs, shingle_words=3, max_distance=3)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain at least half of any benchmark item."""
    return drop_contaminated(
        docs, find_leaks(docs, read_input(spark, sf_dir, "benchmark"))
    )


def mask_personal_details(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Mask PII and recompute ``n_chars``. Null text becomes an empty string."""
    masked_df = mask_personal_data(docs, fit_span_classifier(docs))
    return masked_df.withColumn("n_chars", F.length("text").cast("long"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document chunk, with its token ids and training sequence position."""
    chunks_df = tokenize_pieces(
        docs, resolve_tokenizer_path(TOKENIZER), SEQUENCE_TOKENS, END_ID
    )
    return with_sequence_positions(chunks_df, SEQUENCE_TOKENS)


STAGES = [
    ("toxicity", remove_toxic),
    ("simhash_near_dedup", remove_near_duplicates),
    ("benchmark_decontamination", remove_benchmark_leaks),
    ("pii", mask_personal_details),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir`` and return the final stage's output."""
    docs = read_input(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs


def main() -> None:
    """Run the pipeline, and write one row of token ids per training sequence."""
    parser = argparse.ArgumentParser(description=main.__doc__)
    parser.add_argument(
        "tables", help="the folder that holds documents, labels and benchmark"
    )
    parser.add_argument("output", help="a new folder for the sequences")
    args = parser.parse_args()
    assemble_sequences(run(build_session(), args.tables)).write.parquet(args.output)


if __name__ == "__main__":
    main()
