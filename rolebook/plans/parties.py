"""Party-level pipelines: identity resolution, contact data quality and link analysis."""

from pyspark.sql import DataFrame, SparkSession

from rolebook.operators import addresses, identity, links, lookups, people
from rolebook.operators.links import MAX_SHARERS
from rolebook.schemas import CURRENT_TABLES
from rolebook.sources.files import Extracts, open_source


def _read_stored_contacts(spark: SparkSession, extracts: Extracts) -> DataFrame:
    return open_source(spark, extracts).table("stored_contacts")


def person_profiles(spark: SparkSession, extracts: Extracts) -> DataFrame:
    """Return one profile per identity code, with the latest non-blank value of each field."""
    return people.build_profiles(_read_stored_contacts(spark, extracts))


def shared_contact_values(
    spark: SparkSession, extracts: Extracts, min_persons: int = 3
) -> DataFrame:
    """Return the mobile numbers, emails and addresses shared by at least ``min_persons`` people.

    These indicate households, agents, offices or placeholders. Values are matched exactly, and blanks are ignored.
    """
    return people.shared_details(_read_stored_contacts(spark, extracts), min_persons)


def contact_completeness(spark: SparkSession, extracts: Extracts) -> DataFrame:
    """Compute completeness metrics for the contact fields, by role and year of last update."""
    return people.compute_completeness(_read_stored_contacts(spark, extracts))


def policy_contact_summary(spark: SparkSession, extracts: Extracts) -> DataFrame:
    """Return the party counts and the holder's available contact channels for each in-force policy."""
    source = open_source(spark, extracts)
    return people.summarize_policies(
        source.parties(CURRENT_TABLES), *source.tables("t_contract_master", "t_address")
    )


def identity_conflicts(spark: SparkSession, extracts: Extracts) -> DataFrame:
    """Find identity codes that appear under more than one name in the party tables.

    Name comparison ignores case, commas and whitespace. ``main_name`` is the most frequent name, and so the most
    likely to be correct.
    """
    return identity.find_conflicting_names(
        open_source(spark, extracts).parties(CURRENT_TABLES)
    )


def mistyped_certi_codes(spark: SparkSession, extracts: Extracts) -> DataFrame:
    """Find pairs of identity codes with the same name and an edit distance of at most 1.

    Such a pair is probably a duplicate entry for one person. ``edits`` is 0 for codes that differ only in case.
    """
    return identity.find_codes_one_edit_apart(
        open_source(spark, extracts).parties(CURRENT_TABLES)
    )


def duplicate_addresses(spark: SparkSession, extracts: Extracts) -> DataFrame:
    """Find duplicate address records and the canonical ID for each group.

    Addresses are compared on letters and digits only, ignoring case and character width. The lowest ID is canonical.
    """
    return addresses.find_duplicate_addresses(
        open_source(spark, extracts).table("t_address")
    )


def screen_new_holders(spark: SparkSession, extracts: Extracts) -> DataFrame:
    """Find contact details of new policy holders that are already used by other people.

    A holder is new if their record is not in the contact table. Only stored rows with a different identity code count
    as matches.
    """
    source = open_source(spark, extracts)
    return links.screen_holders(
        *source.tables("t_policy_holder", "t_address", "stored_contacts")
    )


def linked_policy_pairs(
    spark: SparkSession, extracts: Extracts, max_policies: int = MAX_SHARERS
) -> DataFrame:
    """Find pairs of policies with different holders who share a mobile number, email or address.

    Values that appear on more than ``max_policies`` policies are treated as offices or placeholders and ignored.
    """
    return links.find_linked_policies(
        _read_stored_contacts(spark, extracts), max_policies
    )


def contact_clusters(
    spark: SparkSession, extracts: Extracts, max_persons: int = MAX_SHARERS
) -> DataFrame:
    """Group people into connected components by shared contact details, to identify households and fraud rings.

    Every person belongs to exactly one cluster, possibly a singleton. Values shared by more than ``max_persons``
    people create no links.
    """
    return links.cluster_persons(_read_stored_contacts(spark, extracts), max_persons)


def link_distance(
    spark: SparkSession, extracts: Extracts, max_persons: int = MAX_SHARERS
) -> DataFrame:
    """Compute the number of hops from each person to the nearest person targeted by a lookup request.

    Links are defined as in :func:`contact_clusters`. Unreachable people are excluded.
    """
    contacts_df, requests_df = open_source(spark, extracts).tables(
        "stored_contacts", "lookup_requests"
    )
    return links.compute_link_distances(
        contacts_df, lookups.searched_values(requests_df, "certi_code"), max_persons
    )
