"""SCD Type 2 dimensions: build a batch's incoming versions and merge them into the stored ones."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderlake.functions.text import hash_key
from orderlake.operators.grouping import min_row_per_group, union_all
from orderlake.operators.joins import lookup_join
from orderlake.schema import Dimension


def is_open() -> Column:
    """Return whether a version has no end date."""
    return F.col("valid_until").isNull()


def build_incoming_versions(
    lines: DataFrame,
    dimension: Dimension,
    *,
    per: Sequence[str] = (),
    day: str = "order_date",
    are_distinct: bool = False,
) -> DataFrame:
    """Build one open version per name from its earliest line, breaking ties by smallest attributes.

    Using the earliest line ensures that every fact in an initial load has a version. Any
    ``dimension.carried`` columns present are passed through and break remaining ties, nulls last.
    ``per`` lists extra grouping columns, such as a load ID, to build versions for separately.
    ``are_distinct`` skips a shuffle when there is only one line per state; the result is the same.
    """
    passthrough_columns = [name for name in dimension.carried if name in lines.columns]
    state_columns = [*per, dimension.name, *dimension.attributes, *passthrough_columns]
    if are_distinct:
        states = lines.select(*state_columns, F.col(day).alias("valid_from"))
    else:
        # Deduplicate with a hash aggregate first, so that only distinct states are sorted.
        states = lines.groupBy(*state_columns).agg(F.min(day).alias("valid_from"))
    nulls_last = [
        sort_key for name in passthrough_columns for sort_key in (F.isnull(name), name)
    ]
    earliest = min_row_per_group(
        states,
        [*per, dimension.name],
        ["valid_from", *dimension.attributes, *nulls_last],
    )
    return earliest.withColumns(
        {
            dimension.key: hash_key(dimension.name),
            "valid_until": F.lit(None).cast("date"),
        }
    ).select(*dimension.columns, *passthrough_columns, *per)


def _has_tracked_changes(
    dimension: Dimension, incoming: Column, nulls_differ: bool = False
) -> Column:
    """Return whether a stored row differs from the ``incoming`` struct in any tracked attribute."""
    has_changes = F.lit(False)
    for name in dimension.attributes:
        stored = F.col(name)
        has_changes |= (
            ~stored.eqNullSafe(incoming[name])
            if nulls_differ
            else stored != incoming[name]
        )
    return F.ifnull(has_changes, F.lit(False))


def _with_successors(
    stored: DataFrame,
    incoming: DataFrame,
    dimension: Dimension,
    how: str,
    nulls_differ: bool,
) -> DataFrame:
    """Join stored rows to the incoming version that closes them, as a ``successor`` struct."""
    successors = incoming.select(dimension.key, F.struct("*").alias("successor"))
    is_superseded = is_open() & _has_tracked_changes(
        dimension, F.col("successor"), nulls_differ
    )
    return lookup_join(
        stored, successors, dimension.key, is_superseded, how, salt_by="valid_from"
    )


def _without_open_version(
    df: DataFrame, stored: DataFrame, dimension: Dimension
) -> DataFrame:
    open_keys = stored.filter(is_open()).select(dimension.key).distinct()
    return df.join(open_keys, dimension.key, "anti")


def filter_new_or_changed(
    stored: DataFrame, incoming: DataFrame, dimension: Dimension
) -> DataFrame:
    """Return the incoming rows that a merge would insert; the rest would be no-ops."""
    changes = _with_change_actions(stored.filter(is_open()), incoming, dimension)
    return changes.filter("action != 'unchanged'").select(incoming.columns)


def merge_versions(
    stored: DataFrame,
    incoming: DataFrame,
    dimension: Dimension,
    *,
    nulls_differ: bool = False,
) -> DataFrame:
    """Return the dimension after merging ``incoming``, which must have one row per key.

    Each open version that differs is closed at the incoming valid_from and superseded by the
    incoming version. Keys without an open version get the incoming one. All other rows are
    unchanged, so the merge is idempotent. A null attribute on either side does not count as a
    change unless ``nulls_differ`` is set. The result has the columns of both inputs.
    """
    stored = stored.unionByName(incoming.limit(0), allowMissingColumns=True)
    incoming = stored.limit(0).unionByName(incoming, allowMissingColumns=True)
    version = F.struct(*stored.columns)
    successor = F.col("successor")
    closed = version.withField("valid_until", successor["valid_from"])
    output_versions = F.when(successor.isNull(), F.array(version)).otherwise(
        F.array(closed, successor)
    )
    joined = _with_successors(
        stored.filter(is_open()), incoming, dimension, "left", nulls_differ
    )
    inserts = _without_open_version(incoming, stored, dimension)
    return union_all(
        [stored.filter(~is_open()), joined.select(F.inline(output_versions)), inserts]
    )


def replay_loads(
    stored: DataFrame, incoming: DataFrame, dimension: Dimension
) -> DataFrame:
    """Merge any number of loads at once, with the same result as merging them sequentially.

    ``incoming`` must have one row per key and load_id, with no null attributes. Each key's loads
    form a version chain, with one version per load that differs from the previous load. An open
    stored version is closed by the first version that differs from it, and the chain is appended
    from there. opened_by and closed_by identify the loads that inserted and closed each version.
    """
    key = dimension.key
    load_window = Window.partitionBy(key).orderBy("load_id")
    attributes = F.struct(*dimension.attributes)
    columns = [*dimension.columns, "opened_by", "closed_by"]
    version_chains = (
        incoming.withColumn(
            "changes", ~attributes.eqNullSafe(F.lag(attributes).over(load_window))
        )
        .filter("changes")
        .withColumns(
            {
                "valid_until": F.lead("valid_from").over(load_window),
                "opened_by": F.col("load_id"),
                "closed_by": F.lead("load_id").over(load_window),
            }
        )
        .select(
            key, F.struct("load_id", F.struct(*columns).alias("version")).alias("link")
        )
        .groupBy(key)
        # The collected list is bounded, with at most one version per load.
        .agg(F.sort_array(F.collect_list("link"))["version"].alias("chain"))
    )

    null_load_id = F.lit(None).cast("long")
    stored = stored.withColumns({"opened_by": null_load_id, "closed_by": null_load_id})
    change_flags = F.transform(
        "chain", lambda candidate: _has_tracked_changes(dimension, candidate)
    )
    first_change = F.col("first_change")
    successors = F.slice("chain", first_change, F.size("chain"))
    version = F.struct(*columns)
    closed = version.withField("valid_until", successors[0]["valid_from"]).withField(
        "closed_by", successors[0]["opened_by"]
    )
    output_versions = F.when(
        first_change > 0, F.concat(F.array(closed), successors)
    ).otherwise(F.array(version))
    merged = (
        lookup_join(stored, version_chains, key, is_open(), salt_by="valid_from")
        .withColumn("first_change", F.array_position(change_flags, True).cast("int"))
        .select(F.inline(output_versions))
    )
    inserts = _without_open_version(version_chains, stored, dimension).select(
        F.inline_outer("chain")
    )
    return merged.unionByName(inserts)


def classify_changes(
    stored: DataFrame, incoming: DataFrame, dimension: Dimension
) -> DataFrame:
    """Classify each incoming row by its merge action: new, reopened, changed or unchanged."""
    changes = _with_change_actions(stored, incoming, dimension)
    change_date = F.col("valid_from").alias("change_date")
    return changes.select(
        dimension.key, dimension.name, change_date, "action", "changed_columns"
    )


def _with_change_actions(
    stored: DataFrame, incoming: DataFrame, dimension: Dimension
) -> DataFrame:
    """Add action and changed_columns to the incoming rows.

    An incoming value differs from some open version if and only if it differs from their minimum
    or maximum value, so stored rows are aggregated to one row per key before the join.
    """
    min_max_aggs = [
        agg_func(F.when(is_open(), F.col(name))).alias(f"{prefix}_{name}")
        for name in dimension.attributes
        for prefix, agg_func in (("least", F.min), ("greatest", F.max))
    ]
    members = stored.groupBy(dimension.key).agg(
        F.bool_or(is_open()).alias("is_open"), *min_max_aggs
    )

    def get_name_if_changed(name: str) -> Column:
        value = F.col(name)
        min_value = F.col(f"least_{name}")
        max_value = F.col(f"greatest_{name}")
        return F.when((value != min_value) | (value != max_value), name)

    changed_columns = F.concat_ws(",", *map(get_name_if_changed, dimension.attributes))
    action = (
        F.when(F.isnull("is_open"), "new")
        .when(~F.col("is_open"), "reopened")
        .when(changed_columns != "", "changed")
        .otherwise("unchanged")
    )
    joined = incoming.join(members, dimension.key, "left")
    return joined.withColumns({"action": action, "changed_columns": changed_columns})


def stage_changes(
    stored: DataFrame, incoming: DataFrame, dimension: Dimension
) -> DataFrame:
    """Build the source rows for a single MERGE INTO, for table formats that support it.

    Every incoming row appears with its key as merge_key, which matches and closes open versions
    or inserts a new member. For each version that it closes, it appears again with a null
    merge_key, which never matches and so inserts the successor.
    """
    successors = _with_successors(
        stored, incoming, dimension, "inner", nulls_differ=False
    )
    return (
        incoming.withColumn("merge_key", F.col(dimension.key))
        .unionByName(successors.select("successor.*"), allowMissingColumns=True)
        .withColumnRenamed("valid_from", "change_date")
        .select(
            "merge_key",
            dimension.key,
            dimension.name,
            *dimension.attributes,
            "change_date",
        )
    )


def flag_late_lines(
    lines: DataFrame, stored: DataFrame, dimension: Dimension
) -> DataFrame:
    """Add is_late: whether a line is dated on or before its member's latest stored valid_from."""
    latest_starts = stored.groupBy(dimension.key).agg(
        F.max("valid_from").alias("newest_start")
    )
    keyed_lines = lines.withColumn(dimension.key, hash_key(dimension.name))
    is_late = F.ifnull(F.col("order_date") <= F.col("newest_start"), F.lit(False))
    joined = lookup_join(
        keyed_lines, latest_starts, dimension.key, salt_by="order_date"
    )
    return joined.withColumn("is_late", is_late).drop(dimension.key, "newest_start")


def get_current_members(stored: DataFrame, dimension: Dimension) -> DataFrame:
    """Return each member's open version, with the member's first valid_from and version count.

    If several versions are open, use the latest, breaking ties by smallest name and attributes.
    """
    value_columns = [dimension.name, *dimension.attributes, "valid_from"]
    candidate = F.when(is_open(), F.struct(-F.unix_date("valid_from"), *value_columns))
    members = stored.groupBy(dimension.key).agg(
        F.min(candidate).alias("newest"),
        F.min("valid_from").alias("first_valid_from"),
        F.count("*").alias("version_count"),
    )
    return members.filter(F.isnotnull("newest")).select(
        dimension.key,
        *(f"newest.{name}" for name in value_columns),
        "first_valid_from",
        "version_count",
    )
