"""Link analysis of people and policies that share contact details."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    collect_set,
    count,
    expr,
    sort_array,
)

from rolebook.functions.text import is_filled, lower_trimmed, trim_to_null
from rolebook.operators import graph
from rolebook.operators.people import unpivot_contact_details
from rolebook.operators.skew import anti_join, filter_small_groups, semi_join, skew_join
from rolebook.schemas import HOLDER
from rolebook.workspace import materialize

# A detail shared by more people or policies than this is treated as a placeholder or an office and creates no links.
MAX_SHARERS = 50

_DETAIL_KEY = ("kind", "value")


def screen_holders(
    holders: DataFrame, addresses: DataFrame, stored: DataFrame
) -> DataFrame:
    """Return the contact details of new holders that other people in the contact table already use."""
    identified = holders.filter("certi_code IS NOT NULL AND list_id IS NOT NULL")
    new_holders = anti_join(
        identified, stored.filter(col("role_type") == HOLDER), ["list_id"]
    )
    address_texts = addresses.select(
        "address_id", trim_to_null("address_1").alias("address_1")
    ).distinct()
    cleaned = skew_join(new_holders, address_texts, ["address_id"], "left").withColumn(
        "email", lower_trimmed("email")
    )
    new_details = materialize(
        unpivot_contact_details(
            cleaned, "row_id", "list_id", "policy_id", "certi_code"
        ).distinct(),
        "details",
    )

    # Subtract the holder's own usage from the total to avoid joining holders to individual contact rows.
    stored_details = unpivot_contact_details(
        stored.filter("certi_code IS NOT NULL"), "certi_code"
    )
    own_usage = (
        semi_join(stored_details, new_details, _DETAIL_KEY)
        .groupBy(*_DETAIL_KEY, "certi_code")
        .agg(count("*").alias("own_rows"))
    )
    total_usage = own_usage.groupBy(*_DETAIL_KEY).agg(
        count("*").alias("persons"), F.sum("own_rows").alias("all_rows")
    )
    joined = skew_join(
        skew_join(new_details, total_usage, _DETAIL_KEY),
        own_usage,
        [*_DETAIL_KEY, "certi_code"],
        "left",
    )
    return joined.selectExpr(
        "row_id",
        *_DETAIL_KEY,
        "list_id",
        "policy_id",
        "persons - int(own_rows IS NOT NULL) AS other_persons",
        "all_rows - coalesce(own_rows, 0) AS other_rows",
    ).filter("other_rows > 0")


def find_linked_policies(
    stored: DataFrame, max_policies: int = MAX_SHARERS
) -> DataFrame:
    """Return pairs of policies that have no holder in common but whose holders share a contact detail.

    Details used by more than ``max_policies`` policies are ignored, which also bounds the number of pairs per detail.
    """
    holders = stored.filter(f"role_type = {HOLDER} AND policy_id IS NOT NULL").filter(
        is_filled("certi_code")
    )
    holder_codes = holders.select("policy_id", "certi_code").distinct()
    linking_details = filter_small_groups(
        unpivot_contact_details(holders, "policy_id").distinct(),
        _DETAIL_KEY,
        max_policies,
    )

    # Order each pair by holder count, so only the smaller policy's holders are expanded and looked up in the other.
    with_holder_counts = skew_join(
        linking_details, holder_codes.groupBy("policy_id").count(), ["policy_id"]
    )
    policies_by_detail = with_holder_counts.groupBy(*_DETAIL_KEY).agg(
        expr("sort_array(collect_list(struct(count, policy_id))).policy_id AS ids")
    )
    pairs = (
        policies_by_detail.selectExpr(
            "kind", "ids", "posexplode(ids) AS (place, fewer)"
        )
        .selectExpr(
            "kind", "fewer", "explode(slice(ids, place + 2, size(ids))) AS more"
        )
        .groupBy("fewer", "more")
        .agg(
            count("*").alias("shared_details"),
            sort_array(collect_set("kind")).alias("kinds"),
        )
    )
    pairs_with_holders = skew_join(
        pairs, holder_codes.toDF("fewer", "certi_code"), ["fewer"]
    )
    other_holders = holder_codes.selectExpr(
        "policy_id AS more", "certi_code", "true AS in_both"
    )
    return (
        skew_join(pairs_with_holders, other_holders, ["more", "certi_code"], "left")
        .groupBy(*pairs.columns)
        .agg(count("in_both").alias("common_holders"))
        .filter("common_holders = 0")
        .selectExpr(
            "least(fewer, more) AS policy_a",
            "greatest(fewer, more) AS policy_b",
            "shared_details",
            "kinds",
        )
    )


def _group_by_shared_detail(persons: DataFrame, max_persons: int) -> DataFrame:
    """Collect the identity codes that share each linking detail into a sorted ``members`` array."""
    linking_details = filter_small_groups(
        unpivot_contact_details(persons, "certi_code").distinct(),
        _DETAIL_KEY,
        max_persons,
    )
    return (
        linking_details.groupBy(*_DETAIL_KEY)
        .agg(sort_array(collect_list("certi_code")).alias("members"))
        .select("members")
    )


def cluster_persons(stored: DataFrame, max_persons: int = MAX_SHARERS) -> DataFrame:
    """Cluster people into connected components by shared details, labeling each with its smallest identity code."""
    persons = stored.filter(is_filled("certi_code"))
    components = graph.connected_components(
        graph.star_edges(_group_by_shared_detail(persons, max_persons))
    )
    clusters = components.groupBy("component").agg(
        F.min("node").alias("cluster_code"), count("*").alias("cluster_size")
    )
    assignments = skew_join(components, clusters, ["component"]).withColumnRenamed(
        "node", "certi_code"
    )
    return (
        persons.select("certi_code")
        .distinct()
        .join(assignments, "certi_code", "left")
        .selectExpr(
            "certi_code",
            "coalesce(cluster_code, certi_code) AS cluster_code",
            "nvl(cluster_size, 1) AS cluster_size",
        )
    )


def compute_link_distances(
    stored: DataFrame, origins: DataFrame, max_persons: int = MAX_SHARERS
) -> DataFrame:
    """Compute the number of shared-detail hops from each person to the nearest of ``origins`` (identity codes)."""
    persons = stored.filter(is_filled("certi_code"))
    groups = materialize(_group_by_shared_detail(persons, max_persons), "sharers")
    origin_nodes = semi_join(persons, origins, ["certi_code"]).selectExpr(
        "certi_code AS node"
    )
    return graph.shortest_distances(groups, origin_nodes).toDF(
        "certi_code", "hops", "nearest_origin"
    )
