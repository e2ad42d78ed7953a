"""Exact and fuzzy duplicate detection for addresses."""

import math
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    col,
    count,
    explode,
    expr,
    lit,
    regexp_extract_all,
    xxhash64,
)

from rolebook.functions import kernels
from rolebook.functions.text import letters_and_digits
from rolebook.operators.skew import skew_join
from rolebook.session import max_group_rows
from rolebook.workspace import materialize

# For a pair exactly at the threshold: the probability of colliding in a given band, and of colliding in no band.
# More similar pairs are far less likely to be missed.
_BAND_MATCH_PROBABILITY = 0.11
_MISS_PROBABILITY = 0.01
_SAMPLES_PER_SKEWED_BUCKET = 16


def find_duplicate_addresses(addresses: DataFrame) -> DataFrame:
    """Return address ids that share their normalized text with another id, with each group's minimum id."""
    normalized = addresses.dropna().select(
        letters_and_digits("address_1").alias("form"), "address_id"
    )
    normalized = materialize(
        normalized.filter("form != ''").distinct(), "address_forms"
    )
    groups = normalized.groupBy("form").agg(
        F.min("address_id").alias("canonical_id"), count("*").alias("group_size")
    )
    return skew_join(normalized, groups.filter("group_size > 1"), ["form"])


def find_similar_addresses(addresses: DataFrame, threshold: float) -> DataFrame:
    """Return pairs of normalized addresses whose trigram Jaccard similarity is at least ``threshold``.

    MinHash LSH generates candidate pairs, which are then verified exactly. There are no false positives, and the
    false negative rate is at most about 1%.
    """
    if not 0.2 <= threshold <= 0.99:
        raise ValueError("the threshold must lie between 0.2 and 0.99")
    hashes_per_band = math.ceil(math.log(_BAND_MATCH_PROBABILITY, threshold))
    bands = math.ceil(math.log(_MISS_PROBABILITY, 1 - threshold**hashes_per_band))
    compute_signatures = partial(
        kernels.trigram_signatures, bands=bands, hashes_per_band=hashes_per_band
    )

    normalized = (
        addresses.select(letters_and_digits("address_1").alias("form"))
        .filter("length(form) >= 3")
        .distinct()
    )
    signatures = normalized.mapInArrow(
        compute_signatures,
        "form string, buckets array<bigint>, size int, parity bigint",
    )
    signatures = materialize(
        signatures.withColumn("id", xxhash64("form")), "address_signatures"
    )

    members = _split_skewed_buckets(signatures, threshold)
    # Prefilter: similar sets differ in few trigrams, which bounds the Hamming distance between their parity words.
    max_diff_ratio = (1 - threshold) / (1 + threshold)
    parity_filter = f"bit_count(a.parity ^ b.parity) <= (a.size + b.size) * {max_diff_ratio}D + 1E-9"
    collisions = (
        members.alias("a")
        .join(members.alias("b"), "bucket")
        .filter(f"a.id < b.id AND {parity_filter}")
    )
    candidates = collisions.selectExpr("a.id", "b.id AS other_id").distinct()

    texts = signatures.select("id", "form")
    pairs = candidates.join(texts, "id").join(
        texts.toDF("other_id", "other_form"), "other_id"
    )
    trigram_sets = pairs.select(
        "form",
        "other_form",
        _trigrams("form").alias("own"),
        _trigrams("other_form").alias("other"),
    )
    return trigram_sets.selectExpr(
        "least(form, other_form) AS form_a",
        "greatest(form, other_form) AS form_b",
        "size(array_intersect(own, other)) / size(array_union(own, other)) AS similarity",
    ).filter(col("similarity") >= threshold)


def _trigrams(column: str) -> Column:
    return array_distinct(regexp_extract_all(column, lit(r"(?=([\p{L}\p{Nd}]{3}))")))


def _split_skewed_buckets(signatures: DataFrame, threshold: float) -> DataFrame:
    """Return one row per normalized address and bucket, splitting skewed buckets by prefix filtering.
    No pair is lost, because two similar sets always share one of their rarest few trigrams.
    """
    members = signatures.selectExpr(
        "explode(buckets) AS bucket", "id", "size", "parity"
    )
    max_members = math.isqrt(max_group_rows(signatures.sparkSession))
    rows_per_sample = max(1, max_members // _SAMPLES_PER_SKEWED_BUCKET)
    sampled = members.filter(col("id") >= 2**63 - 2**64 // rows_per_sample)
    skewed_counts = (
        sampled.groupBy("bucket")
        .count()
        .filter(col("count") * rows_per_sample > max_members)
    )
    skewed_buckets = materialize(skewed_counts.select("bucket"), "crowded_buckets")
    if skewed_buckets.isEmpty():
        return members

    skewed_members = members.join(skewed_buckets, "bucket", "left_semi")
    tokens = signatures.join(skewed_members, "id", "left_semi").select(
        "id", "size", explode(_trigrams("form")).alias("trigram")
    )
    prefixes = (
        skew_join(tokens, tokens.groupBy("trigram").count(), ["trigram"])
        .groupBy("id", "size")
        .agg(
            expr(
                "sort_array(collect_list(struct(count, trigram))).trigram AS by_rarity"
            )
        )
        .selectExpr(
            "id",
            f"slice(by_rarity, 1, int(size * (1 - {threshold}D) + 1E-9) + 1) AS rarest",
        )
    )
    rebucketed = skewed_members.join(prefixes, "id").selectExpr(
        "explode(transform(rarest, trigram -> xxhash64(bucket, trigram))) AS bucket",
        "id",
        "size",
        "parity",
    )
    return members.join(skewed_buckets, "bucket", "left_anti").unionByName(
        materialize(rebucketed, "divided_buckets")
    )
