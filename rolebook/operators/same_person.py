"""Record linkage model that predicts whether a policyholder and an insured on the same policy are the same person.

Labels come from pairs in which both records have an identity code. The only features are the agreement levels of name,
mobile, email and address, so the model can score pairs with a missing code. Spark builds the pairs and counts their
agreement patterns; training needs only those counts, a few hundred rows regardless of table size.
"""

from collections import Counter
from dataclasses import asdict, dataclass
from typing import Self

import numpy as np
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql.functions import expr

from rolebook import storage
from rolebook.functions import matching
from rolebook.functions.text import upper_trimmed

FEATURES = {
    "name": matching.NAME_AGREEMENTS,
    "mobile_tel": matching.MOBILE_AGREEMENTS,
    "email": matching.VALUE_AGREEMENTS,
    "address_id": matching.VALUE_AGREEMENTS,
}

_HOLDOUT_MODULUS = 5
_L2_PENALTY = 1.0
_MAX_NEWTON_ITERATIONS = 50


def build_pair_features(holders: DataFrame, insured: DataFrame) -> DataFrame:
    """Pair holders and insured by policy, and compute agreement features, ``label`` (if known) and ``split``.

    The test set holds out whole policies to prevent household leakage between training and test data.
    """

    def normalize(records: DataFrame) -> DataFrame:
        with_policy = records.filter("policy_id IS NOT NULL").select(
            "policy_id", "row_id", "certi_code", *FEATURES
        )
        return with_policy.distinct().withColumns(
            {
                "certi_code": upper_trimmed("certi_code"),
                "name": matching.name_words("name"),
                "mobile_tel": matching.phone_digits("mobile_tel"),
                "email": matching.mailbox("email"),
            }
        )

    split = f"""CASE WHEN h.certi_code IS NULL OR i.certi_code IS NULL THEN 'unlabelled'
                     WHEN policy_id % {_HOLDOUT_MODULUS} = 0 THEN 'test' ELSE 'train' END"""
    pairs = (
        normalize(holders).alias("h").join(normalize(insured).alias("i"), "policy_id")
    )
    return pairs.select(
        expr("h.row_id AS holder_row_id"),
        expr("i.row_id AS insured_row_id"),
        "policy_id",
        expr(f"{split} AS split"),
        expr("h.certi_code = i.certi_code AS label"),
        matching.name_agreement("h.name", "i.name").alias("name"),
        matching.mobile_agreement("h.mobile_tel", "i.mobile_tel").alias("mobile_tel"),
        *(
            matching.value_agreement(f"h.{name}", f"i.{name}").alias(name)
            for name in ("email", "address_id")
        ),
    )


@dataclass(frozen=True)
class SamePersonModel:
    """A logistic regression model with one weight per feature and agreement level, plus its test set metrics."""

    intercept: float
    weights: dict[str, dict[str, float]]
    quality: dict[str, float | None]

    @classmethod
    def fit(cls, pairs: DataFrame) -> Self:
        """Fit on the training split from :func:`build_pair_features` and evaluate on the test split."""
        patterns = sorted(
            pairs.filter("label IS NOT NULL")
            .groupBy("split", "label", *FEATURES)
            .count()
            .collect()
        )
        train, test = (
            [row for row in patterns if row.split == split]
            for split in ("train", "test")
        )
        coefficients = _fit_logistic_regression(train)
        coef_iter = iter(coefficients.tolist())
        intercept = next(coef_iter)
        weights = {
            feature: {level: next(coef_iter) for level in levels}
            for feature, levels in FEATURES.items()
        }
        return cls(
            intercept,
            weights,
            _compute_metrics(test, _build_design_matrix(test) @ coefficients),
        )

    def probability(self) -> Column:
        """Return a column with the match probability for each row from :func:`build_pair_features`."""
        terms = (
            f"CASE {feature} {' '.join(f'WHEN {level!r} THEN {weight}D' for level, weight in weights.items())} END"
            for feature, weights in self.weights.items()
        )
        return expr(f"1 / (1 + exp(-({self.intercept}D + {' + '.join(terms)})))")

    def save(self, spark: SparkSession, path: str) -> None:
        storage.write_json(spark, path, asdict(self))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Self:
        return cls(**storage.read_json(spark, path))


def _build_design_matrix(patterns: list[Row]) -> np.ndarray:
    terms = [
        (feature, level) for feature, levels in FEATURES.items() for level in levels
    ]
    rows = [
        [True, *(pattern[feature] == level for feature, level in terms)]
        for pattern in patterns
    ]
    return np.array(rows, float).reshape(len(patterns), len(terms) + 1)


def _fit_logistic_regression(patterns: list[Row]) -> np.ndarray:
    """Fit on pattern counts with Newton's method. The L2 penalty keeps weights finite if a pattern has one label."""
    design = _build_design_matrix(patterns)
    labels, counts = (
        np.array([pattern[name] for pattern in patterns], float)
        for name in ("label", "count")
    )
    coefficients = np.zeros(design.shape[1])
    for _ in range(_MAX_NEWTON_ITERATIONS):
        predicted = 1 / (1 + np.exp(-design @ coefficients))
        gradient = (
            design.T @ (counts * (labels - predicted)) - _L2_PENALTY * coefficients
        )
        hessian = (
            design.T * counts * predicted * (1 - predicted)
        ) @ design + _L2_PENALTY * np.eye(len(coefficients))
        step = np.linalg.solve(hessian, gradient)
        coefficients += step / max(1.0, np.abs(step).max())
    return coefficients


def _compute_metrics(
    patterns: list[Row], log_odds: np.ndarray
) -> dict[str, float | None]:
    """Compute exact accuracy and ROC AUC from pattern counts. Undefined metrics are ``None``."""
    positives, negatives = Counter(), Counter()
    for pattern, score in zip(patterns, log_odds.tolist()):
        (positives if pattern.label else negatives)[score] += pattern["count"]
    concordant = sum(
        n * m * ((a > b) + (a == b) / 2)
        for a, n in positives.items()
        for b, m in negatives.items()
    )
    correct = sum(n for a, n in positives.items() if a > 0) + sum(
        m for b, m in negatives.items() if b <= 0
    )
    return {
        "same_pairs": positives.total(),
        "different_pairs": negatives.total(),
        "accuracy": (
            correct / (positives.total() + negatives.total()) if patterns else None
        ),
        "area_under_roc": (
            concordant / (positives.total() * negatives.total())
            if positives and negatives
            else None
        ),
    }
