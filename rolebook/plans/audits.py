"""Plans that audit the source tables and report how a load would handle them."""

from pyspark.sql import DataFrame, SparkSession

from rolebook.operators import chunks, contacts, feed, keys, quality
from rolebook.operators.chunks import CHUNK_SIZE
from rolebook.plans.scratch import LOAD_TIME
from rolebook.schemas import CURRENT_TABLES, LOG_TABLES, LOOKUP_TABLES, PARTY_TABLES
from rolebook.sources.files import Extracts, open_source
from rolebook.workspace import save, new_scratch_path


def key_bounds(spark: SparkSession, extracts: Extracts) -> DataFrame:
    """Return the minimum and maximum range key of each party table.

    The bounds cover all raw rows, whether or not a load selects them. Both are 0 for a table with no keys.
    """
    return chunks.key_bounds(open_source(spark, extracts).parties(), PARTY_TABLES)


def chunk_plan(
    spark: SparkSession, extracts: Extracts, chunk_size: int = CHUNK_SIZE
) -> DataFrame:
    """Return the key ranges used to load each party table, with the raw row count of each.

    Ranges are half-open and start at the table's minimum key. Empty ranges are included to show how sparse the
    keys are.
    """
    source = open_source(spark, extracts)
    return chunks.count_rows_per_chunk(
        source.parties(), source.plan_chunks(size=chunk_size)
    )


def chunk_load_report(
    spark: SparkSession,
    extracts: Extracts,
    report_dir: str | None = None,
    chunk_size: int = CHUNK_SIZE,
) -> DataFrame:
    """Save and return the number of rows that each chunk of the six loads would write and quarantine.

    This is a dry run that does not modify any contact table. A chunk with any row to quarantine gets status FAILED,
    return code -999 and a reason listing the invalid columns.
    """
    source = open_source(spark, extracts)
    plans = source.plan_chunks(size=chunk_size)
    outcomes = chunks.compute_chunk_outcomes(
        contacts.clean_and_validate(source.loadable(), LOAD_TIME),
        plans,
        include_empty=True,
    )
    return save(outcomes, report_dir or new_scratch_path(spark, "chunk_report"))


def length_violations(spark: SparkSession, extracts: Extracts) -> DataFrame:
    """Return the source values that are too long for the contact table.

    Values are measured in UTF-8 bytes after cleaning. Rows that a load would not currently select are included, so
    they can be fixed ahead of time.
    """
    source = open_source(spark, extracts)
    return quality.find_length_violations(source.parties(), source.table("t_address"))


def null_key_rows(spark: SparkSession, extracts: Extracts) -> DataFrame:
    """Return the source rows that a load skips or zero-fills because of a null key or SCN.

    The result has one row per source row and null column; ``copies`` counts duplicate deliveries of the row.
    """
    return quality.null_keys(open_source(spark, extracts).parties())


def load_key_conflicts(spark: SparkSession, extracts: Extracts) -> DataFrame:
    """Return the primary keys that a full load would duplicate, with the cause.

    ``source_rows`` of 1 means a single row was duplicated by redelivery or by join fan-out on a duplicate lookup ID.
    ``contacts_differ`` indicates whether the duplicates have conflicting contact details.
    """
    return keys.explain_duplicate_keys(
        contacts.clean_and_validate(open_source(spark, extracts).loadable(), LOAD_TIME)
    )


def load_funnel(spark: SparkSession, extracts: Extracts) -> DataFrame:
    """Count the source rows of the six loads by outcome.

    A row's outcome is the first check it fails, or "selected". ``output_rows`` counts the selected rows after join
    fan-out on duplicate lookup IDs and before length validation.
    """
    source = open_source(spark, extracts)
    return quality.compute_load_funnel(
        source.parties(),
        *source.tables("t_contract_master", "t_policy_change", "t_address")
    )


def broken_references(spark: SparkSession, extracts: Extracts) -> DataFrame:
    """Return the policy, policy change and address IDs that are missing or duplicated in their lookup table.

    A missing ID drops the row or leaves its address null, and a duplicate ID causes join fan-out.
    """
    source = open_source(spark, extracts)
    return quality.find_unresolved_ids(
        source.parties(),
        dict(zip(LOOKUP_TABLES, source.tables(*LOOKUP_TABLES.values()))),
    )


def cleansing_impact(spark: SparkSession, extracts: Extracts) -> DataFrame:
    """Count the emails and addresses that each cleaning rule changes.

    Per table, each value is classified as absent, suppressed (a beneficiary's email), blanked, trimmed, lowercased,
    trimmed and lowercased, or unchanged.
    """
    source = open_source(spark, extracts)
    return quality.count_cleaning_effects(source.parties(), source.table("t_address"))


def source_column_profile(spark: SparkSession, extracts: Extracts) -> DataFrame:
    """Profile the completeness, cardinality and maximum length of each raw text column.

    Use the maximum lengths, in bytes and characters, to size the contact table's columns.
    """
    source = open_source(spark, extracts)
    return quality.profile_text_columns(source.parties(), source.table("t_address"))


def commit_flag_audit(spark: SparkSession, extracts: Extracts) -> DataFrame:
    """Return the policy changes whose last-commit flag would cause an incorrect log load.

    The load misses the record if no row is flagged, duplicates it if several are, and loads an intermediate version if
    the flagged row is not the latest.
    """
    return quality.find_commit_flag_violations(
        open_source(spark, extracts).parties(LOG_TABLES)
    )


def missed_feed_events(spark: SparkSession, extracts: Extracts) -> DataFrame:
    """Return the records whose latest change or delete is missing from the change feed, so CDC alone leaves them stale.

    This includes records that were created or updated within the feed's time range but have no events.
    """
    source = open_source(spark, extracts)
    return feed.find_missed_events(
        source.table("change_feed"), source.parties(CURRENT_TABLES)
    )
