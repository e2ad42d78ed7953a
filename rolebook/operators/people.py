"""Reports on people, policies and contact data completeness. A person is identified by their identity code."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    collect_set,
    count,
    count_distinct,
    count_if,
    expr,
    sort_array,
    struct,
    when,
    year,
    zeroifnull,
)

from rolebook.functions.text import is_filled
from rolebook.operators import contacts
from rolebook.operators.skew import skew_join
from rolebook.schemas import BENEFICIARY, CHANNEL_COLUMNS, HOLDER, INSURED, RECORD_KEY


def unpivot_contact_details(stored: DataFrame, *id_columns: str) -> DataFrame:
    """Unpivot each non-blank mobile number, email and address into its own row of ``kind`` and ``value``."""
    details = stored.unpivot(id_columns, CHANNEL_COLUMNS, "kind", "value")
    # Filter nulls explicitly: a later join would infer these checks on only some branches, preventing shuffle reuse.
    return details.filter("kind IS NOT NULL AND value IS NOT NULL").filter(
        is_filled("value")
    )


def _collect_roles() -> Column:
    return sort_array(collect_set("role_type")).alias("roles")


def shared_details(stored: DataFrame, min_persons: int) -> DataFrame:
    """Return the contact details shared by at least ``min_persons`` distinct people."""
    person = when(is_filled("certi_code"), col("certi_code"))
    details = unpivot_contact_details(
        stored.withColumn("person", person), "person", "policy_id", "role_type"
    )
    # Few details are shared, so filter to those before computing the remaining aggregates.
    person_counts = details.groupBy("kind", "value").agg(
        count_distinct("person").alias("persons")
    )
    return (
        skew_join(
            details,
            person_counts.filter(col("persons") >= min_persons),
            ["kind", "value"],
        )
        .groupBy("kind", "value", "persons")
        .agg(
            count_distinct("policy_id").alias("policies"),
            count("*").alias("contact_rows"),
            _collect_roles(),
        )
    )


def build_profiles(stored: DataFrame) -> DataFrame:
    """Build one profile per person, taking the latest non-blank value of each field across all of their rows."""
    latest_values = (
        F.max(when(is_filled(name), struct("scn", name)))[name].alias(name)
        for name in ("name", *CHANNEL_COLUMNS)
    )
    return (
        stored.filter(is_filled("certi_code"))
        .groupBy("certi_code")
        .agg(
            *latest_values,
            _collect_roles(),
            count_distinct("policy_id").alias("policies"),
            F.max("update_time").alias("last_update_time"),
        )
    )


def summarize_policies(
    parties: DataFrame, policies: DataFrame, addresses: DataFrame
) -> DataFrame:
    """Return each in-force policy with its party count per role and the contact channels available for its holder."""
    records = parties.filter("list_id IS NOT NULL")
    roles = {"holders": HOLDER, "insured": INSURED, "beneficiaries": BENEFICIARY}
    role_counts = (
        records.select("policy_id", *RECORD_KEY)
        .distinct()
        .groupBy("policy_id")
        .agg(
            *(
                count_if(col("role_type") == role).alias(name)
                for name, role in roles.items()
            )
        )
    )
    address_flags = addresses.groupBy("address_id").agg(
        bool_or(is_filled("address_1")).alias("has_address")
    )
    holders = records.filter(col("role_type") == HOLDER).select(
        "policy_id",
        "address_id",
        is_filled("mobile_tel").alias("has_mobile"),
        is_filled("email").alias("has_email"),
    )
    channel_flags = (
        skew_join(holders, address_flags, ["address_id"], "left")
        .groupBy("policy_id")
        .agg(
            *(
                bool_or(name).alias(name)
                for name in ("has_mobile", "has_email", "has_address")
            )
        )
    )
    in_force = contacts.in_force(policies).dropna().distinct()
    return (
        in_force.join(role_counts, "policy_id", "left")
        .join(channel_flags, "policy_id", "left")
        .fillna(0)
        .fillna(False)
    )


def compute_completeness(stored: DataFrame) -> DataFrame:
    """Count the rows with each field populated, by role and year of last update, with subtotals and a grand total."""
    metrics = {
        "with_certi_code": "certi_code",
        "with_mobile": "mobile_tel",
        "with_email": "email",
        "with_address": "address_1",
    }
    flags = stored.select(
        "role_type",
        zeroifnull(year("update_time")).alias("update_year"),
        *(is_filled(column).alias(name) for name, column in metrics.items()),
    )
    # The cube expands each input row into four, so pre-aggregate to the finest grain first.
    role_year_counts = flags.groupBy("role_type", "update_year").agg(
        count("*").alias("contact_rows"),
        *(count_if(name).alias(name) for name in metrics),
        expr("count_if(with_mobile OR with_email OR with_address) AS reachable"),
    )
    totals = role_year_counts.cube("role_type", "update_year").agg(
        expr(
            "elt(int(grouping_id()) + 1, 'role_year', 'role', 'year', 'total') AS level"
        ),
        *(F.sum(name).alias(name) for name in ("contact_rows", *metrics, "reachable")),
    )
    return totals.selectExpr(
        "level",
        "role_type",
        "update_year",
        "contact_rows",
        *metrics,
        "reachable / contact_rows AS reachable_share",
    )
