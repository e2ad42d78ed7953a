"""Unsupervised estimation of per-field match weights for record linkage.

Fits the Fellegi-Sunter model by expectation-maximisation (EM) to the holder-insured pairs within each policy.
Each pair reduces to an agreement pattern: which fields are comparable and which of those agree. Spark counts these
patterns, of which there are at most 243, and EM runs on the counts.
"""

from collections import Counter

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from rolebook.functions.frames import literal_rows
from rolebook.functions.text import lower_trimmed
from rolebook.operators.skew import skew_join
from rolebook.schemas import HOLDER, INSURED
from rolebook.workspace import materialize

FIELDS = ("name", "certi_code", "mobile_tel", "email", "address_id")

# Field sets are encoded as bitmasks. An agreement pattern is a (compared fields, agreeing fields) pair of masks.
_FIELD_BITS = {name: 1 << i for i, name in enumerate(FIELDS)}
_NUM_SUBSETS = 1 << len(FIELDS)
PatternCounts = Counter[tuple[int, int]]

_START_SHARE, _START_M, _START_U = 0.5, 0.9, 0.1
_LEAST, _MOST = 0.000001, 0.999999


def estimate_match_weights(parties: DataFrame, iterations: int) -> DataFrame:
    """Estimate each field's agreement probability for matches (``m``) and non-matches (``u``), and the match share."""
    patterns = count_agreement_patterns(parties)
    match_share, m, u = _run_expectation_maximisation(patterns, iterations)
    rows = [
        (
            name,
            sum(
                pair_count
                for (compared, _), pair_count in patterns.items()
                if compared & bit
            ),
            sum(
                pair_count
                for (_, agreeing), pair_count in patterns.items()
                if agreeing & bit
            ),
            m[i],
            u[i],
            match_share,
        )
        for i, (name, bit) in enumerate(_FIELD_BITS.items())
    ]
    schema = "field string, compared_pairs bigint, agreeing_pairs bigint, m double, u double, match_share double"
    return literal_rows(parties.sparkSession, rows, schema)


def count_agreement_patterns(parties: DataFrame) -> PatternCounts:
    """Count the holder-insured pairs for each agreement pattern.

    Pairs are enumerated with a join only for policies whose smaller side has at most ``_NUM_SUBSETS`` records. For
    larger policies, inclusion-exclusion gives the same counts more cheaply, without enumerating the pairs.
    """
    records = parties.filter(
        f"role_type IN ({HOLDER}, {INSURED}) AND policy_id IS NOT NULL"
    ).select(
        "role_type",
        "row_id",
        "policy_id",
        "address_id",
        *(lower_trimmed(name).alias(name) for name in FIELDS[:-1]),
    )
    records = materialize(records.distinct().drop("row_id"), "compared_records")
    large_policies = (
        records.groupBy("policy_id")
        .agg(
            expr(
                f"least(count_if(role_type = {HOLDER}), count_if(role_type = {INSURED})) AS smaller_side"
            )
        )
        .filter(col("smaller_side") > _NUM_SUBSETS)
    )
    if large_policies.isEmpty():
        return _count_pairs_by_join(records)
    small_policy_rows, large_policy_rows = (
        skew_join(records, large_policies, ["policy_id"], how)
        for how in ("left_anti", "left_semi")
    )
    return _count_pairs_by_join(
        small_policy_rows
    ) + _count_pairs_by_inclusion_exclusion(large_policy_rows)


def _bitmask_expr(condition_template: str) -> str:
    return " + ".join(
        f"if({condition_template.format(name)}, {bit}, 0)"
        for name, bit in _FIELD_BITS.items()
    )


def _split_by_role(df: DataFrame) -> tuple[DataFrame, DataFrame]:
    return df.filter(f"role_type = {HOLDER}").alias("h"), df.filter(
        f"role_type = {INSURED}"
    ).alias("i")


def _count_pairs_by_join(records: DataFrame) -> PatternCounts:
    holders, insured = _split_by_role(records)
    mask_exprs = _bitmask_expr(
        "h.{0} IS NOT NULL AND i.{0} IS NOT NULL"
    ), _bitmask_expr("h.{0} = i.{0}")
    counts = holders.join(insured, "policy_id").groupBy(*map(expr, mask_exprs)).count()
    return Counter(
        {
            (compared, agreeing): pair_count
            for compared, agreeing, pair_count in counts.collect()
        }
    )


def _count_pairs_by_inclusion_exclusion(records: DataFrame) -> PatternCounts:
    """Count pairs agreeing on *at least* each field subset by multiplying counts, then apply inclusion-exclusion."""
    subset_fields_sql = ", ".join(
        f"if(subset & {bit} > 0, {name}, NULL)" for name, bit in _FIELD_BITS.items()
    )
    projections = (
        records.groupBy(*records.columns)
        .count()
        .selectExpr(
            "*",
            f"{_bitmask_expr('{} IS NOT NULL')} AS filled",
            f"explode(sequence(0, {_NUM_SUBSETS - 1})) subset",
        )
        .filter("subset & filled = subset")
        .groupBy(
            "role_type",
            "policy_id",
            "subset",
            expr(f"struct({subset_fields_sql}) AS chosen"),
            "filled",
        )
        .agg(F.sum("count").alias("count"))
    )
    holders, insured = _split_by_role(projections)
    subset_counts = (
        holders.join(insured, ["policy_id", "subset", "chosen"])
        .groupBy(expr("h.filled & i.filled"), "subset")
        .agg(expr("sum(h.count * i.count)"))
    )
    patterns = Counter()
    for compared, subset, pair_count in subset_counts.collect():
        for agreeing in range(_NUM_SUBSETS):
            if agreeing & subset == agreeing:
                patterns[compared, agreeing] += (
                    pair_count * (-1) ** (subset ^ agreeing).bit_count()
                )
    return patterns


def _run_expectation_maximisation(
    patterns: PatternCounts, iterations: int
) -> tuple[float, list[float], list[float]]:
    match_share = _START_SHARE
    m = np.full(len(FIELDS), _START_M)
    u = np.full(len(FIELDS), _START_U)
    masks = np.array(sorted(patterns), int).reshape(-1, 2)
    pair_counts = np.array(
        [patterns[compared, agreeing] for compared, agreeing in masks], float
    )
    compared, agreeing = (
        masks[:, [i]] & list(_FIELD_BITS.values()) > 0 for i in (0, 1)
    )

    def likelihood(probs: np.ndarray) -> np.ndarray:
        return np.where(compared, np.where(agreeing, probs, 1 - probs), 1).prod(axis=1)

    def update_probs(probs: np.ndarray, weights: np.ndarray) -> np.ndarray:
        compared_weight = weights @ compared
        return np.divide(
            weights @ agreeing,
            compared_weight,
            out=probs.copy(),
            where=compared_weight > 0,
        ).clip(_LEAST, _MOST)

    for _ in range(iterations if patterns else 0):
        p_match = match_share * likelihood(m)
        p_non_match = (1 - match_share) * likelihood(u)
        matches = pair_counts * p_match / (p_match + p_non_match)
        non_matches = pair_counts * p_non_match / (p_match + p_non_match)
        match_share = np.clip(matches.sum() / pair_counts.sum(), _LEAST, _MOST)
        m = update_probs(m, matches)
        u = update_probs(u, non_matches)
    return float(match_share), m.tolist(), u.tolist()
