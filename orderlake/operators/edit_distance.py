"""An exact similarity join that finds all text pairs within two edits, without a cross join.

Each distinct text gets a set of signatures, at least one of which it shares with any text within
two edits. Texts are joined on signature, and the distance is computed only for those candidates.
Labels are joined back afterwards, so many labels for one text add no search cost.

- Deletion signatures: variants of a short text with up to two characters deleted (Bocek et al.,
  FastSS, 2007). Texts that share one are at most three edits apart, so there are few candidates
  even when millions of texts share a prefix.
- Mask signatures: only two substitutions would need two deletions from both texts. They are found
  instead by masking two positions in every seven, so the index side needs only single deletions.
- Segment signatures, for long texts with too many deletion variants: two edits leave one of three
  segments intact, and shift it by at most two positions (Li et al., PassJoin, 2011).
"""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlake.operators.joins import find_skewed_keys, lookup_join
from orderlake.session import get_shuffle_partitions
from orderlake.sources.scratch import materialize

_MAX_EDITS = 2
_SHORT_TEXT_LENGTH = 48
_MASK_PERIOD = 7
_SIGNATURES_PER_TASK = 4_000_000


def pairs_within_two_edits(
    rows: DataFrame, label: str, text: str, within: str
) -> DataFrame:
    """Return distinct label_a < label_b pairs and their edit distance, blocking on ``within``."""
    labels = rows.select(label, text, within).toDF("label", "text", "block")
    labels = labels.withColumn("entry", _block_text_key("text"))
    exact_matches = labels.groupBy("entry").count().filter("count > 1")
    pairs = close_texts(labels.select("text", "block").distinct()).select(
        _block_text_key("text_a").alias("a"),
        _block_text_key("text_b").alias("b"),
        "distance",
    )
    pairs = materialize(
        pairs.union(exact_matches.select("entry", "entry", F.lit(0))), "close-texts"
    )

    def select_labels(side: str) -> DataFrame:
        return labels.select(
            F.col("entry").alias(side), F.col("label").alias(f"label_{side}")
        )

    with_label_a = lookup_join(
        select_labels("a"), pairs, "a", how="inner", salt_by="label_a"
    )
    label_pairs = lookup_join(
        with_label_a, select_labels("b"), "b", how="inner", salt_by="label_a"
    )
    return (
        label_pairs.filter("if(a = b, label_a < label_b, label_a != label_b)")
        .select(
            F.least("label_a", "label_b"), F.greatest("label_a", "label_b"), "distance"
        )
        .toDF("label_a", "label_b", "distance")
        .distinct()
    )


def close_texts(texts: DataFrame) -> DataFrame:
    """Return each block's text_a < text_b matches and distances, given distinct (text, block) rows."""
    texts = materialize(texts.withColumn("size", F.length("text")), "texts")
    # Signatures are far larger than the input, so size partitions by the estimated signature count.
    signature_count = texts.selectExpr(
        f"ifnull(sum(pow(least(size, {_SHORT_TEXT_LENGTH}), 2) / 2), 0)"
    ).first()[0]
    num_partitions = max(
        get_shuffle_partitions(texts.sparkSession),
        int(signature_count / _SIGNATURES_PER_TASK),
    )
    texts = texts.repartition(num_partitions, "text", "block")
    short = texts.filter(f"size <= {_SHORT_TEXT_LENGTH + _MAX_EDITS}")
    long = texts.filter(f"size > {_SHORT_TEXT_LENGTH}")

    def build_signatures(deletions: int) -> DataFrame:
        return (
            _deletion_signatures(short, deletions)
            .union(_mask_signatures(short))
            .union(_segment_signatures(long))
        )

    # Salt skewed signatures on the index side and replicate their probes to every salt bucket.
    skewed_keys, num_salts = find_skewed_keys(
        build_signatures(deletions=1), "signature"
    )
    salts_per_key = F.when(F.col("signature").isin(skewed_keys), num_salts).otherwise(1)
    index = build_signatures(deletions=1).withColumn(
        "part", F.pmod(F.hash("text"), salts_per_key)
    )
    probes = build_signatures(deletions=2).withColumn(
        "part", F.explode(F.sequence(F.lit(0), salts_per_key - 1))
    )
    join_keys = ["signature", "part"]
    text_cols = ("probe.text", "index.text")
    return (
        probes.repartition(num_partitions, *join_keys)
        .alias("probe")
        .join(
            index.repartition(num_partitions, *join_keys)
            .alias("index")
            .hint("shuffle_hash"),
            join_keys,
        )
        .filter("probe.text != index.text AND probe.block = index.block")
        .select(
            "probe.block",
            F.least(*text_cols),
            F.greatest(*text_cols),
            F.levenshtein(*text_cols, _MAX_EDITS),
        )
        .toDF("block", "text_a", "text_b", "distance")
        .filter("distance >= 0")
        .distinct()
    )


def _block_text_key(text: str) -> Column:
    """Build a composite key from the block and text columns."""
    return F.to_json(F.array(F.col("block").cast("string"), text))


def _signature(texts: DataFrame, *cols: Column | str) -> DataFrame:
    return texts.select("block", "text", F.xxhash64("block", *cols).alias("signature"))


def _deletion_signatures(texts: DataFrame, deletions: int) -> DataFrame:
    # The position just past the end of the text means no deletion.
    text = F.col("text")
    first = F.col("first")
    second = F.col("second")
    end = F.col("size") + 1
    min_second = F.least(first + 1, end) if deletions == 2 else end
    positions = texts.withColumn("first", F.explode(F.sequence(F.lit(1), end)))
    positions = positions.withColumn("second", F.explode(F.sequence(min_second, end)))
    middle = F.substr(text, first + 1, second - first - 1)
    variant = F.concat(F.left(text, first - 1), middle, F.substr(text, second + 1))
    return _signature(positions, variant)


def _mask_signatures(texts: DataFrame) -> DataFrame:
    group_refs = [f"${position + 1}" for position in range(_MASK_PERIOD)]
    masks = [
        "".join(refs) for refs in combinations(group_refs, _MASK_PERIOD - _MAX_EDITS)
    ]
    padded = F.concat("text", F.lit(" " * (_MASK_PERIOD - 1)))
    masked = F.regexp_replace(padded, "(?s)" + "(.)" * _MASK_PERIOD, F.col("mask"))
    return _signature(
        texts.withColumn("mask", F.explode(F.lit(masks))), "size", "mask", masked
    )


def _segment_signatures(texts: DataFrame) -> DataFrame:
    # Use the segment boundaries of a candidate match of equal or slightly shorter length.
    length = F.col("partner_size")
    segment = F.col("piece")
    num_segments = _MAX_EDITS + 1
    start = (length * segment / num_segments).cast("int")
    stop = (length * (segment + 1) / num_segments).cast("int")
    segment_text = F.substr("text", start + F.col("shift") + 1, stop - start)
    segments = (
        texts.withColumn(
            "partner_size", F.explode(F.sequence(F.col("size") - _MAX_EDITS, "size"))
        )
        .withColumn("piece", F.explode(F.sequence(F.lit(0), F.lit(_MAX_EDITS))))
        .withColumn("shift", F.explode(F.sequence(-segment, segment)))
    )
    return _signature(segments, length, segment, segment_text)
