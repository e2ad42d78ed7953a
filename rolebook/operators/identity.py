"""Data quality checks for identity codes: one code with several names, or one person with several codes."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, min_by, struct, upper

from rolebook.functions.frames import file_row_position
from rolebook.functions.text import name_form, upper_trimmed
from rolebook.operators.skew import skew_join
from rolebook.workspace import materialize


def find_conflicting_names(parties: DataFrame) -> DataFrame:
    """Return the identity codes that have more than one normalized name, with the most frequent name of each."""
    code = upper_trimmed("certi_code").alias("certi_code")
    normalized_name = name_form("name").alias("form")
    records = (
        parties.select("role_type", "row_id", code, normalized_name)
        .filter("certi_code IS NOT NULL")
        .distinct()
    )
    name_counts = (
        records.groupBy("certi_code", "form")
        .agg(count("form").alias("count"))
        .filter("count > 0")
    )
    code_stats = name_counts.groupBy("certi_code").agg(
        F.sum("count").alias("records"),
        count("*").alias("name_forms"),
        min_by("form", struct(-col("count"), "form")).alias("main_name"),
        F.max("count").alias("main_name_records"),
    )
    return code_stats.filter("name_forms > 1")


def find_codes_one_edit_apart(parties: DataFrame) -> DataFrame:
    """Return pairs of distinct codes that share a name and have a case-insensitive edit distance of at most 1.

    A common name can have millions of codes, so an all-pairs comparison is avoided. Each code is indexed by its
    single-character deletion variants, which serve as blocking keys: only codes that share one are compared.
    """
    name_code_pairs = parties.select(
        name_form("name").alias("form"), col("certi_code").alias("code")
    )
    codes = name_code_pairs.filter("form IS NOT NULL AND code != ''").distinct()
    entries = materialize(_filter_codes_sharing_half(codes), "similar_codes").select(
        file_row_position().alias("entry"), "form", "code", upper("code").alias("text")
    )

    # `gap` is the 1-based position of the deleted character; 0 means no deletion.
    deletion_index = entries.selectExpr(
        "*", "explode(sequence(0, length(text))) AS gap"
    ).selectExpr(
        "entry",
        "gap",
        "xxhash64(form, left(text, gap - 1) || substring(text, gap + 1)) AS remainder",
    )
    # A substitution matches the other code's variant at the same position; an insertion matches its full text.
    probes = deletion_index.selectExpr(
        "entry AS other", "explode(array_distinct(array(gap, 0))) AS gap", "remainder"
    )
    candidates = (
        deletion_index.join(probes, ["remainder", "gap"])
        .filter("entry != other")
        .select("entry", "other")
        .distinct()
    )

    other_entries = entries.selectExpr(
        "entry AS other", "form", "code AS other_code", "text AS other_text"
    )
    pairs = candidates.join(entries, "entry").join(other_entries, ["other", "form"])
    return (
        pairs.selectExpr(
            "least(code, other_code) AS code_a",
            "greatest(code, other_code) AS code_b",
            "levenshtein(text, other_text, 1) AS edits",
            "form",
        )
        .filter("edits >= 0")
        .groupBy("code_a", "code_b", "edits")
        .agg(F.min("form").alias("name_form"))
    )


def _filter_codes_sharing_half(codes: DataFrame) -> DataFrame:
    """Keep the codes that share their first or last half with another code of the same name.

    A single edit affects only one half, so this prefilter drops no matching pair and leaves few codes to expand into
    deletion variants. The half length is based on the shorter code of a pair, which may be the other code.
    """
    half_hash_exprs = (
        f"xxhash64(form, '{side}', {side}(text, width))" for side in ("left", "right")
    )
    halves = (
        codes.withColumn("text", upper("code"))
        .selectExpr(
            "*",
            "explode(sequence((length(text) - 1) DIV 2, length(text) DIV 2)) AS width",
        )
        .selectExpr(
            "form", "code", f"explode(array({', '.join(half_hash_exprs)})) AS half"
        )
    )
    shared_halves = halves.groupBy("half").count().filter("count > 1")
    return (
        skew_join(halves, shared_halves, ["half"], "left_semi").drop("half").distinct()
    )
