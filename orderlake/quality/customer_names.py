"""Entity resolution for customer names, since each spelling gets its own dimension key."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlake.functions.text import UNKNOWN, plain_form
from orderlake.operators.components import connected_components
from orderlake.operators.edit_distance import pairs_within_two_edits
from orderlake.operators.joins import lookup_join
from orderlake.sources.scratch import materialize


def find_near_duplicate_names(lines: DataFrame) -> DataFrame:
    """Return all pairs of names in the same city with an edit distance of at most two.

    The comparison ignores ASCII case and spaces.
    """
    names = lines.select("customer_name", "city").distinct()
    names = names.filter(
        (F.col("customer_name") != UNKNOWN) & (F.col("city") != UNKNOWN)
    )
    names = materialize(names.withColumn("plain", plain_form("customer_name")), "names")
    pairs = pairs_within_two_edits(
        names, label="customer_name", text="plain", within="city"
    )
    return pairs.toDF("name_a", "name_b", "distance")


def build_account_groups(lines: DataFrame) -> DataFrame:
    """Group names that are transitively linked by a shared normalized name or street address.

    Only addresses containing a digit create links, which excludes placeholders. Each group is
    labelled with its lexicographically smallest name.
    """
    name_addresses = lines.select("customer_name", "address", "city").distinct()
    address_key = F.when(
        F.col("address").rlike("[0-9]"), F.to_json(F.struct("address", "city"))
    )
    name_addresses = materialize(
        name_addresses.filter(F.col("customer_name") != UNKNOWN).select(
            "customer_name",
            plain_form("customer_name").alias("node"),
            address_key.alias("site"),
        ),
        "sightings",
    )

    # Each normalized name is one node. Link nodes at an address to the smallest one, not pairwise.
    with_address = name_addresses.filter(F.isnotnull("site"))
    hubs = with_address.groupBy("site").agg(
        F.min("node").alias("hub"), F.max("node").alias("last")
    )
    hubs = hubs.filter("hub < last").drop("last")
    edges = lookup_join(with_address, hubs, "site", how="inner", salt_by="node").select(
        "node", "hub"
    )

    names = name_addresses.select("customer_name", "node").distinct()
    members = lookup_join(
        names, connected_components(edges), "node", salt_by="customer_name"
    )
    members = members.select(
        "customer_name", F.coalesce("root", "node").alias("account")
    )
    members = materialize(members, "accounts")
    accounts = members.groupBy("account").agg(
        F.min("customer_name").alias("group_name"), F.count("*").alias("group_size")
    )
    return lookup_join(members, accounts, "account", salt_by="customer_name").drop(
        "account"
    )
