"""Point-in-time joins between dated rows and the dimension versions valid on their date.

Stored versions may overlap or be duplicated. Resolving that after the join would fan out the facts
and require another shuffle, so it is resolved on the dimension side instead: versions are split
into non-overlapping periods, and each row matches at most one period.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderlake.concurrency import run_concurrently
from orderlake.operators.joins import lookup_join
from orderlake.operators.placement import LinePartitioner
from orderlake.schema import OPEN_END_DATE
from orderlake.sources.scratch import materialize

# Period bounds are epoch days, which allows an end sentinel that is later than any date.
_MAX_DAY = 2**31 - 1

# The period count above which a key is also joined on a time bucket, and the limit on such keys.
_LONG_HISTORY, _LONG_HISTORIES = 64, 1000
_TIME_BUCKETS = 4096


def last_valid_day() -> Column:
    """Return a version's last valid date, treating valid_until as inclusive."""
    return F.ifnull("valid_until", F.lit(OPEN_END_DATE))


def winning_periods(
    versions: DataFrame, key: str, values: Sequence[Column | str]
) -> DataFrame:
    """Return non-overlapping periods per key, each with the effective version's ``values``.

    A version is valid over [valid_from, valid_until). Where versions overlap, the latest takes
    precedence, with ties broken by the smallest values. An older version applies again if it ends
    after the newer one. The periods are materialized so that a join has size statistics and can
    read them more than once.
    """
    intervals = (
        versions.select(
            key,
            F.expr("unix_date(valid_from) AS starts"),
            F.expr(f"ifnull(unix_date(valid_until), {_MAX_DAY}) AS ends"),
            F.struct(*values).alias("version"),
        )
        .filter("starts < ends")
        .groupBy(key, "starts", "ends")
        .agg(F.min("version").alias("version"))
    )
    best_candidate = F.min("claim").over(Window.partitionBy(key, "size", "block"))
    next_boundary = F.lead("day", default=_MAX_DAY).over(
        Window.partitionBy(key).orderBy("day")
    )
    periods = (
        _build_time_blocks(intervals, key)
        .withColumn("claim", best_candidate)
        .filter("day IS NOT NULL")
        .groupBy(key, "day")
        .agg(F.min("claim")["version"].alias("version"))
        .select(
            key,
            F.col("day").alias("period_start"),
            next_boundary.alias("period_end"),
            "version",
        )
        .filter("version IS NOT NULL")
    )
    return materialize(
        periods.select(key, "period_start", "period_end", "version.*"), "periods"
    )


def _build_time_blocks(intervals: DataFrame, key: str) -> DataFrame:
    """Return time block rows, each with a candidate version (``claim``) or a boundary ``day``.

    The timeline is split into aligned blocks of 2 ** size days. An interval that overlaps others
    is a candidate for its first and last full block of each size, which together cover it. Each
    start or end day can then take the best candidate from the blocks that contain it. An interval
    therefore emits a few rows per size, regardless of how many others it overlaps. An interval
    without overlaps needs only the block of its first day.
    """
    # Intervals are unique per start and end, so the date range bounds a key's window size,
    # regardless of data volume.
    key_window = Window.partitionBy(key).orderBy("starts", "ends")
    full_window = key_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    max_prior_end = F.max("ends").over(
        key_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    end_day = F.nullif("ends", F.lit(_MAX_DAY))
    interval_columns = {
        "end_day": end_day,
        "overlaps": (max_prior_end > F.col("starts"))
        | (F.lead("starts").over(key_window) < F.col("ends")),
        "first_edge": F.min("starts").over(full_window),
        "last_edge": F.max(F.coalesce(end_day, "starts")).over(full_window),
    }
    sizes_expr = "sequence(0, if(overlaps, int(log2(last_edge - first_edge + 1.5)), 0))"
    block_rows_expr = """inline(array(
        (if(low <= high, low, NULL) AS block, claim, NULL AS day),
        (if(low < high AND overlaps, high, NULL) AS block, claim, NULL AS day),
        (shiftright(starts - first_edge, size) AS block, NULL AS claim, starts AS day),
        (shiftright(end_day - first_edge, size) AS block, NULL AS claim, end_day AS day)))"""
    return (
        intervals.withColumns(interval_columns)
        .selectExpr("*", f"explode({sizes_expr}) AS size")
        .selectExpr(
            "*",
            "shiftright(starts - first_edge - 1, size) + 1 AS low",
            "shiftright(least(ends, last_edge + 1) - first_edge, size) - 1 AS high",
            "struct(-starts AS age, version) AS claim",
        )
        .selectExpr(key, "size", block_rows_expr)
        .filter("block IS NOT NULL")
    )


def build_coverage_periods(
    versions: DataFrame, key: str, count_column: str
) -> DataFrame:
    """Return each key's covered periods and their version counts, with valid_until inclusive."""
    start = F.unix_date("valid_from")
    exclusive_end = F.unix_date(last_valid_day()) + 1
    count_deltas = (
        versions.filter(start < exclusive_end)
        .select(key, F.stack(F.lit(2), start, F.lit(1), exclusive_end, F.lit(-1)))
        .toDF(key, "period_start", "step")
        .groupBy(key, "period_start")
        .agg(F.sum("step").alias("step"))
    )
    key_window = Window.partitionBy(key).orderBy("period_start")
    return count_deltas.select(
        key,
        "period_start",
        F.lead("period_start").over(key_window).alias("period_end"),
        F.sum("step").over(key_window).alias(count_column),
    ).filter(F.col(count_column) > 0)


def join_periods(
    rows: DataFrame,
    day: str,
    placement: LinePartitioner | None = None,
    **periods_by_key: DataFrame,
) -> DataFrame:
    """For each given key column, add the values of the period that contains each row's date.

    Every row is returned exactly once, with nulls where no period matches. When joining order
    lines on their order date, pass their partitioner as ``placement`` to avoid shuffling them.
    """
    epoch_day = F.unix_date(day)
    in_period = (F.col("period_start") <= epoch_day) & (epoch_day < F.col("period_end"))
    bucket_jobs = [
        partial(_with_time_buckets, p, key, epoch_day)
        for key, p in periods_by_key.items()
    ]
    day_range = F.col("period_start"), F.col("period_end") - 1
    join = partial(
        lookup_join, salt_by=day, keys_from=rows, placement=placement, days=day_range
    )
    joined = rows
    for key, (periods, same_bucket) in zip(
        periods_by_key, run_concurrently(rows.sparkSession, *bucket_jobs)
    ):
        joined = join(joined, periods, key, in_period & same_bucket)
        joined = joined.drop("period_start", "period_end", "period_bucket")
    return joined


def _with_time_buckets(
    periods: DataFrame, key: str, day: Column
) -> tuple[DataFrame, Column]:
    """Return the periods, with period_bucket added if worthwhile, and the bucket join condition.

    Joining on the key alone compares each row with every period of that key. For the keys with the
    longest histories, each period is therefore exploded into the time buckets that it overlaps.
    """
    history_stats = periods.groupBy(key).agg(
        F.count("*").alias("periods"), F.min("period_start"), F.max("period_start")
    )
    long_histories = history_stats.filter(F.col("periods") > _LONG_HISTORY).orderBy(
        F.desc("periods")
    )
    longest_histories = long_histories.take(_LONG_HISTORIES)
    if not longest_histories:
        return periods, F.lit(True)
    keys, _, min_starts, max_starts = map(list, zip(*longest_histories, strict=True))
    min_day = min(min_starts)
    max_day = max(max_starts)

    def to_bucket(epoch_day: Column) -> Column:
        clamped_day = F.greatest(F.least(epoch_day, F.lit(max_day)), F.lit(min_day))
        bucket_id = F.floor(clamped_day / ((max_day - min_day) // _TIME_BUCKETS + 1))
        return F.when(F.col(key).isin(keys), bucket_id).otherwise(0)

    bucket_ids = F.sequence(
        to_bucket(F.col("period_start")), to_bucket(F.col("period_end") - 1)
    )
    bucketed = materialize(
        periods.withColumn("period_bucket", F.explode(bucket_ids)), "periods"
    )
    return bucketed, F.col("period_bucket") == to_bucket(day)


def join_all_versions(
    rows: DataFrame,
    day: str,
    placement: LinePartitioner | None = None,
    **versions_by_key: DataFrame,
) -> DataFrame:
    """Join each row to every version valid on its date, treating both bounds as inclusive.

    A row that falls on a change date matches both the old and the new version, so it appears twice.
    Unmatched rows are kept with nulls. See ``join_periods`` for ``placement``.
    """
    is_valid = F.col(day).between(F.col("valid_from"), last_valid_day())
    day_range = F.unix_date("valid_from"), F.unix_date(last_valid_day())
    join = partial(
        lookup_join, salt_by=day, keys_from=rows, placement=placement, days=day_range
    )
    joined = rows
    for key, versions in versions_by_key.items():
        joined = join(joined, versions, key, is_valid).drop("valid_from", "valid_until")
    return joined
