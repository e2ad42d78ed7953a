"""Pre-load data quality checks that report which source rows a load would drop, modify or duplicate."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    char_length,
    col,
    count,
    count_distinct,
    count_if,
    expr,
    isnull,
    lower,
    octet_length,
    when,
)

from rolebook.functions.frames import literal_rows, union_all
from rolebook.functions.text import has_non_ascii, strip, trim_to_null
from rolebook.operators import contacts
from rolebook.operators.skew import skew_join
from rolebook.schemas import (
    BENEFICIARY,
    BYTE_LIMITS,
    EFFECTIVE,
    IN_FORCE,
    LAST_COMMIT,
    PARTY_TABLES,
)

_PARTY_TEXT_COLUMNS = ("name", "certi_code", "mobile_tel", "email")


def _address_values(addresses: DataFrame) -> DataFrame:
    return addresses.selectExpr(
        "'t_address' AS table_name",
        "address_id AS range_key",
        "'address_1' AS column_name",
        "address_1 AS value",
    )


def find_length_violations(
    parties: DataFrame,
    addresses: DataFrame,
    byte_limits: Mapping[str, int] = BYTE_LIMITS,
) -> DataFrame:
    """Return one row per source value that exceeds its contact table column's byte limit after cleaning."""
    party_limits = {
        name: limit for name, limit in byte_limits.items() if name != "address_1"
    }
    invalid_party_values = (
        parties.withColumns(
            {"email": contacts.contact_email(), "source_row_id": col("row_id")}
        )
        .filter(contacts.length_violation_reason(party_limits).isNotNull())
        .unpivot(
            ["table_name", "range_key", "source_row_id"],
            list(party_limits),
            "column_name",
            "value",
        )
    )
    values = union_all(
        [
            invalid_party_values,
            _address_values(addresses).withColumn("value", trim_to_null("value")),
        ]
    )
    limit_cases = " ".join(
        f"WHEN '{name}' THEN {limit}" for name, limit in byte_limits.items()
    )
    return values.selectExpr(
        "table_name",
        "range_key AS source_key",
        "source_row_id AS row_id",
        "column_name",
        "octet_length(value) AS byte_length",
        "char_length(value) AS char_length",
        f"CASE column_name {limit_cases} END AS byte_limit",
    ).filter("byte_length > byte_limit")


def null_keys(parties: DataFrame) -> DataFrame:
    """Return source rows with a null key or SCN, and whether a load skips the row or fills the null with 0."""
    null_columns = """array_compact(array(if(is_log AND log_id IS NULL, 'log_id', NULL),
                                          if(list_id IS NULL, 'list_id', NULL),
                                          if(scn IS NULL, 'scn', NULL)))"""
    violations = parties.filter(
        "range_key IS NULL OR list_id IS NULL OR scn IS NULL"
    ).selectExpr(
        "table_name",
        "row_id",
        f"explode({null_columns}) AS column_name",
        "policy_id",
        "if(range_key IS NULL, 'skipped', 'zero_filled') AS effect",
    )
    return violations.groupBy(*violations.columns).agg(count("*").alias("copies"))


def compute_load_funnel(
    parties: DataFrame, policies: DataFrame, changes: DataFrame, addresses: DataFrame
) -> DataFrame:
    """Count source rows and the contact rows they produce, per table and load outcome.

    Lookup tables are pre-aggregated to counts, so join fan-out is calculated without materializing the extra rows.
    """
    parent_counts = (
        policies.selectExpr(
            "false AS is_log",
            "policy_id AS parent_id",
            f"liability_state = {IN_FORCE} AS is_good",
        )
        .union(
            changes.selectExpr(
                "true", "policy_chg_id", f"policy_chg_status = {EFFECTIVE}"
            )
        )
        .groupBy("is_log", "parent_id")
        .agg(count_if("is_good").alias("good_parents"))
    )
    address_counts = addresses.groupBy("address_id").agg(
        count("*").alias("address_rows")
    )

    df = parties.withColumn("parent_id", expr("if(is_log, policy_chg_id, policy_id)"))
    df = skew_join(df, parent_counts, ["is_log", "parent_id"], "left")
    df = skew_join(df, address_counts, ["address_id"], "left")
    outcome = f"""CASE WHEN range_key IS NULL THEN 'null_key'
                       WHEN is_log AND last_cmt_flg IS DISTINCT FROM '{LAST_COMMIT}' THEN 'not_last_commit'
                       WHEN good_parents IS NULL THEN 'no_parent'
                       WHEN good_parents = 0 THEN 'no_good_parent'
                       ELSE 'selected' END"""
    return (
        df.withColumn("outcome", expr(outcome))
        .groupBy("table_name", "outcome")
        .agg(
            count("*").alias("source_rows"),
            expr(
                "sum(if(outcome = 'selected', good_parents * coalesce(address_rows, 1), 0)) AS output_rows"
            ),
        )
    )


def find_unresolved_ids(
    parties: DataFrame, lookups: Mapping[str, DataFrame]
) -> DataFrame:
    """Return party foreign keys that are missing or duplicated in ``lookups``, a mapping of ID column to table."""
    reference_counts = (
        parties.unpivot("table_name", list(lookups), "column_name", "referenced_id")
        .filter("referenced_id IS NOT NULL")
        .groupBy("table_name", "column_name", "referenced_id")
        .agg(count("*").alias("party_rows"))
    )
    lookup_counts = (
        union_all(
            lookup_df.selectExpr(
                f"'{column}' AS column_name", f"{column} AS referenced_id"
            )
            for column, lookup_df in lookups.items()
        )
        .groupBy("column_name", "referenced_id")
        .agg(count("*").alias("lookup_rows"))
    )
    return (
        reference_counts.join(lookup_counts, ["column_name", "referenced_id"], "left")
        .filter("lookup_rows IS DISTINCT FROM 1")
        .selectExpr(
            "table_name",
            "column_name",
            "referenced_id",
            "if(lookup_rows IS NULL, 'missing', 'repeated') AS problem",
            "coalesce(lookup_rows, 0) AS lookup_rows",
            "party_rows",
        )
    )


def count_cleaning_effects(parties: DataFrame, addresses: DataFrame) -> DataFrame:
    """Count the emails or addresses affected by each cleaning rule, per table."""
    emails = parties.selectExpr(
        "table_name", "role_type", "'email' AS column_name", "email AS value"
    )
    value, stripped = col("value"), strip("value")
    is_trimmed = stripped != value
    is_lowercased = (col("column_name") == "email") & (lower(value) != value)
    effect = (
        when(value.isNull(), "absent")
        .when(col("role_type") == BENEFICIARY, "suppressed")
        .when(stripped == "", "blanked")
        .when(is_trimmed & is_lowercased, "trimmed_and_lowered")
        .when(is_trimmed, "trimmed")
        .when(is_lowercased, "lowered")
        .otherwise("unchanged")
    )
    return (
        union_all([emails, _address_values(addresses)])
        .groupBy("table_name", effect.alias("effect"))
        .agg(
            count("*").alias("row_count"),
            count_distinct("value").alias("distinct_values"),
        )
    )


def profile_text_columns(parties: DataFrame, addresses: DataFrame) -> DataFrame:
    """Compute counts and maximum lengths for every raw text column, evaluating each distinct value only once."""
    columns = [
        (table.name, name, 0) for table in PARTY_TABLES for name in _PARTY_TEXT_COLUMNS
    ]
    columns.append(("t_address", "address_1", 0))
    zero_counts = literal_rows(
        parties.sparkSession,
        columns,
        "table_name string, column_name string, count bigint",
    )

    party_values = parties.unpivot(
        "table_name", _PARTY_TEXT_COLUMNS, "column_name", "value"
    )
    values = union_all([party_values, _address_values(addresses)])
    value_counts = values.groupBy("table_name", "column_name", "value").count()
    conditions = {
        "null_rows": isnull("value"),
        "blank_rows": strip("value") == "",
        "non_ascii_rows": has_non_ascii("value"),
    }
    return (
        union_all([value_counts, zero_counts])
        .groupBy("table_name", "column_name")
        .agg(
            F.sum("count").alias("row_count"),
            *(
                F.sum(when(cond, col("count")).otherwise(0)).alias(name)
                for name, cond in conditions.items()
            ),
            count("value").alias("distinct_values"),
            F.max(octet_length("value")).alias("max_bytes"),
            F.max(char_length("value")).alias("max_chars"),
        )
    )


def find_commit_flag_violations(logs: DataFrame) -> DataFrame:
    """Return policy change records whose last-commit flag is missing, duplicated or not on the latest log row."""
    group_keys = ("role_type", "policy_chg_id", "list_id")
    distinct_logs = (
        logs.dropna(subset=["policy_chg_id", "list_id", "log_id"])
        .selectExpr(
            *group_keys,
            "row_id",
            "log_id",
            f"if(last_cmt_flg = '{LAST_COMMIT}', log_id, NULL) AS flagged_id",
        )
        .distinct()
    )
    problem = """CASE WHEN count(flagged_id) = 0 THEN 'none_flagged'
                      WHEN count(flagged_id) > 1 THEN 'several_flagged'
                      WHEN max(flagged_id) < max(log_id) THEN 'not_last' END"""
    return (
        distinct_logs.groupBy(*group_keys)
        .agg(
            expr(problem).alias("problem"),
            count("*").alias("log_rows"),
            count("flagged_id").alias("flagged_rows"),
            F.max("log_id").alias("last_log_id"),
        )
        .filter("problem IS NOT NULL")
    )
