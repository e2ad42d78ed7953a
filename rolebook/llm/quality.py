"""Document quality scoring with a Bradley-Terry model trained on pairwise preferences, plus a quantile cutoff."""

import math
import operator
import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    avg,
    col,
    concat,
    exp,
    lit,
    sqrt,
    transform,
    zip_with,
)

from rolebook.llm.columns import apply_per_row, uniform_draw
from rolebook.operators.skew import semi_join
from rolebook.workspace import materialize

_BYTE_CLASSES = {
    "lower case": string.ascii_lowercase.encode() + bytes(range(128, 256)),
    "upper case": string.ascii_uppercase.encode(),
    "digits": string.digits.encode(),
    "blanks": b" \t\r",
    "line breaks": b"\n",
    "punctuation": b".,;:?'\"()-",
}
# Each signal is a ratio in [0, 1]. The model also uses their square roots to separate small values from zero.
SIGNALS = (
    *_BYTE_CLASSES,
    "symbols",
    "short words",
    "long words",
    "doubled words",
    "distinct words",
    "repeated lines",
    "finished lines",
    "brevity",
)
_BYTE_CLASS_LOOKUP = bytes(
    next(
        (
            index
            for index, members in enumerate(_BYTE_CLASSES.values())
            if byte in members
        ),
        len(_BYTE_CLASSES),
    )
    for byte in range(256)
)
_STRENGTH_DIGITS = 3


def extract_signals(docs: DataFrame) -> DataFrame:
    """Return doc_id and the ``signals`` computed from ``text`` for each row of ``docs``, materialized for reuse.

    Null text is treated as empty. Signals depend only on the text, so null and duplicate ids pass through and other
    columns are ignored. Texts are never truncated, and empty input produces empty output.
    """
    signals = apply_per_row(
        _compute_signals, "array<float>", col("text").cast("binary")
    )
    return materialize(
        docs.select("doc_id", signals.alias("signals")), "quality_signals"
    )


def preferences_from_labels(
    labels: DataFrame, max_labels: int = 4_000, pairs_per_doc: int = 4, seed: int = 0
) -> DataFrame:
    """Build (winner, loser) id pairs from ``labels`` (doc_id, label), preferring label 1 over label 0.

    Draws a seeded sample of at most ``max_labels`` ids per label and pairs each id at least ``pairs_per_doc`` times.
    Other labels, nulls and duplicates are ignored.
    """
    ids = labels.select("doc_id", "label").dropna().distinct()
    samples = (
        ids.filter(col("label") == label)
        .orderBy(uniform_draw(seed, "doc_id"))
        .limit(max_labels)
        for label in (1, 0)
    )
    winners, losers = (sample.toArrow()["doc_id"] for sample in samples)
    num_pairs = (
        pairs_per_doc * max(len(winners), len(losers))
        if len(winners) and len(losers)
        else 0
    )
    rng = np.random.default_rng(seed)
    columns = [
        doc_ids.take(rng.permutation(num_pairs) % max(len(doc_ids), 1))
        for doc_ids in (winners, losers)
    ]
    return labels.sparkSession.createDataFrame(
        pa.table(columns, names=["winner", "loser"])
    )


@dataclass(frozen=True)
class Ranker:
    """Bradley-Terry model: the odds that document A is preferred to B are exp(strength(A) - strength(B))."""

    weights: tuple[float, ...]

    @classmethod
    def fit(
        cls,
        signals_df: DataFrame,
        preferences: DataFrame,
        max_pairs: int = 20_000,
        seed: int = 0,
    ) -> "Ranker":
        """Fit the weights by minimising logistic loss on the feature differences of ``preferences`` (winner, loser).

        Trains on a seeded sample of at most ``max_pairs`` distinct pairs. Pairs with an unknown id are ignored, and
        only one text is used for an id that has several. With no pairs, all documents get the same strength.
        """
        pairs = preferences.select("winner", "loser").distinct()
        pairs = materialize(
            pairs.orderBy(uniform_draw(seed, "winner", "loser")).limit(max_pairs),
            "preferences",
        )
        features = semi_join(
            signals_df,
            pairs.selectExpr("explode(array(winner, loser)) AS doc_id"),
            ["doc_id"],
        )
        features = (
            features.groupBy("doc_id")
            .agg(F.min("signals").alias("signals"))
            .select("doc_id", _feature_vector())
        )
        joined = pairs.join(features.toDF("winner", "better"), "winner").join(
            features.toDF("loser", "worse"), "loser"
        )
        diffs = joined.select(
            "winner",
            "loser",
            zip_with("better", "worse", lambda left, right: left - right),
        ).toArrow()
        diffs = (
            diffs.sort_by([("winner", "ascending"), ("loser", "ascending")])[2]
            .combine_chunks()
            .flatten()
            .to_numpy()
        )
        return cls(
            tuple(
                _fit_logistic_regression(diffs.reshape(-1, 2 * len(SIGNALS))).tolist()
            )
        )

    def rank(self, signals_df: DataFrame) -> DataFrame:
        """Return doc_id and ``strength``, which has low cardinality because it is bounded and rounded."""
        products = zip_with(
            _feature_vector(),
            lit(list(self.weights)),
            lambda feature, weight: feature * weight,
        )
        strength = aggregate(products, lit(0.0), lambda total, product: total + product)
        return signals_df.select(
            "doc_id", F.round(strength, _STRENGTH_DIGITS).alias("strength")
        )


def estimate_low_quality_share(ranked: DataFrame, labels: DataFrame) -> float:
    """Estimate the share of ``ranked`` that would be labelled 0 by regressing ``labels`` (doc_id, label) on strength.

    Unlike the raw share among the labels, this does not depend on how many low-quality documents were sampled for
    labelling. Returns 0 if there are no labels.
    """
    valid_labels = labels.select("doc_id", "label").filter("label IN (0, 1)").distinct()
    counts = (
        ranked.join(valid_labels, "doc_id")
        .groupBy("strength", "label")
        .count()
        .toArrow()
    )
    if not len(counts):
        return 0.0
    strengths, targets, sample_weights = (
        column.to_numpy().astype(float) for column in counts.columns
    )
    signed_features = (2 * targets - 1)[:, None] * np.c_[
        strengths, np.ones(len(targets))
    ]
    slope, intercept = _fit_logistic_regression(signed_features, sample_weights)
    return ranked.agg(
        avg((col("strength") * slope + intercept < 0).cast("int"))
    ).first()[0]


def apply_quantile_cutoff(
    ranked: DataFrame, drop_share: float, score_threshold: float = 0.5
) -> DataFrame:
    """Return doc_id, a ``score`` in [0, 1] that increases with strength, and a ``kept`` flag.

    The cutoff is the exact ``drop_share`` quantile of all strengths, and ties at the cutoff are kept. The score is the
    probability of being preferred to a document at the cutoff, with the odds scaled so that the cutoff maps to
    ``score_threshold``.
    """
    counts = ranked.groupBy("strength").count().toArrow().sort_by("strength")
    cum_counts = np.cumsum(counts["count"].to_numpy())
    strengths = np.r_[
        counts["strength"].to_numpy(),
        max(counts["strength"].to_pylist(), default=0) + 1,
    ]
    min_kept = strengths[
        np.searchsorted(
            cum_counts, round(drop_share * cum_counts.max(initial=0)), side="right"
        )
    ]
    cutoff = min_kept - 0.5 * 10**-_STRENGTH_DIGITS
    score = 1 / (
        1 + exp(lit(cutoff) - col("strength")) * (1 - score_threshold) / score_threshold
    )
    return ranked.select(
        "doc_id", score.alias("score"), (score >= score_threshold).alias("kept")
    )


def _compute_signals(text: bytes | None) -> list[float]:
    text = text or b""
    words = text.split()
    lines = [line for line in map(bytes.strip, text.splitlines()) if line]
    byte_counts = np.bincount(
        np.frombuffer(text.translate(_BYTE_CLASS_LOOKUP), np.uint8),
        minlength=len(_BYTE_CLASSES) + 1,
    )
    lengths = np.fromiter(map(len, words), np.int32, len(words))
    word_counts = (
        np.sum(lengths <= 3),
        np.sum(lengths >= 16),
        sum(map(operator.eq, words, words[1:])),
        len(set(words)),
    )
    line_counts = (
        len(lines) - len(set(lines)),
        sum(line[-1] in b".?" for line in lines),
    )
    return [
        *(byte_counts / max(len(text), 1)).tolist(),
        *(count / max(len(words), 1) for count in word_counts),
        *(count / max(len(lines), 1) for count in line_counts),
        1 / math.log2(2 + len(words)),
    ]


def _feature_vector() -> Column:
    return concat(
        col("signals").cast("array<double>"),
        transform("signals", lambda signal: sqrt(signal)),
    )


def _fit_logistic_regression(
    features: np.ndarray, sample_weights: np.ndarray | float = 1.0, ridge: float = 0.1
) -> np.ndarray:
    """Fit L2-regularised logistic regression by Newton's method with step halving. Every row is a positive example."""

    def loss(weights: np.ndarray) -> float:
        return (
            np.sum(sample_weights * np.logaddexp(0, -features @ weights))
            + ridge * weights @ weights / 2
        )

    weights = np.zeros(features.shape[1])
    for _ in range(100):
        residuals = np.exp(-np.logaddexp(0, features @ weights))
        hessian = features.T * (
            sample_weights * residuals * (1 - residuals)
        ) @ features + ridge * np.eye(len(weights))
        step = np.linalg.solve(
            hessian, features.T @ (sample_weights * residuals) - ridge * weights
        )
        while loss(weights + step) > loss(weights):
            step /= 2
        weights += step
        if np.abs(step).max() < 1e-8:
            break
    return weights.round(6)
