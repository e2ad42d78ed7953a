"""Anomaly detection for placeholders, pasted notes and junk values in contact fields.

Each distinct value is described by a few categorical *features*. The model is the relative frequency of each feature
category among a field's distinct values, and a value's score is its surprisal under that model, in bits. There are no
hard-coded format rules for names or numbers, so the same job works for any script or country. Each distinct value
counts once, so a frequent placeholder is still detected.
"""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    count,
    count_distinct,
    lit,
    lower,
    regexp_replace,
)

from rolebook.functions.frames import union_all
from rolebook.functions.kernels import count_byte_pairs, mean_byte_bigram_scores
from rolebook.functions.text import trim_to_null
from rolebook.operators.ordered import OrderedGroups, sum_before
from rolebook.operators.skew import skew_join
from rolebook.workspace import materialize

FIELDS = ("name", "mobile_tel", "email", "address_1")

# Features with one category per value. `outline` is the lowercased value, with all digits mapped to one symbol and
# all caseless letters to another.
_FEATURE_EXPRESSIONS = {
    "shape": r"regexp_replace(regexp_replace(outline, r'\p{Ll}+', 'a'), r'(.)\1+', '$1')",
    "length": "floor(3 * log2(length(value)))",
    "variety": "floor(2 * log2(size(array_distinct(split(lower(value), '')))))",
    "sharing": "floor(log2(greatest(policies, 1)))",
}
# The `spelling` feature is scored as the mean surprisal of the byte bigrams in `outline`.
FEATURE_NAMES = (*_FEATURE_EXPRESSIONS, "spelling")

# A feature is reported as a signal if its category occurs in fewer than about 1 in 250 values.
_SIGNAL_BITS = 8


def field_values(parties: DataFrame, addresses: DataFrame) -> DataFrame:
    """Return the distinct trimmed values of each field, with their ``records`` and ``policies`` counts."""
    address_values = addresses.select(
        "address_id", trim_to_null("address_1").alias("value")
    ).distinct()
    party_addresses = skew_join(
        parties.selectExpr("address_id", "policy_id", "1 AS records"),
        address_values,
        ["address_id"],
    )
    party_values = parties.unpivot("policy_id", FIELDS[:-1], "field", "value")
    occurrences = union_all(
        [
            party_values.withColumns(
                {"value": trim_to_null("value"), "records": lit(1)}
            ),
            union_all([party_addresses, address_values]).withColumn(
                "field", lit("address_1")
            ),
        ]
    )
    return (
        occurrences.filter("value IS NOT NULL")
        .groupBy("field", "value")
        .agg(
            count("records").alias("records"),
            count_distinct("policy_id").alias("policies"),
        )
    )


def rank_anomalies(values: DataFrame) -> DataFrame:
    """Score the output of :func:`field_values` and rank it within each field, most anomalous first."""
    values = materialize(_extract_features(values), "field_values")
    with_spelling = values.withColumn("spelling", _spelling_surprisal(values)).drop(
        "spelled"
    )
    surprisals = with_spelling.join(
        materialize(_format_surprisals(values), "trait_model"), ["field", "forms"]
    )
    signals = ", ".join(
        f"if({name} >= {_SIGNAL_BITS}, '{name}', NULL)" for name in FEATURE_NAMES
    )
    # Features are correlated: a less common format is unusual in both shape and length. The L2 norm keeps several mild
    # surprisals from adding up to a large one. Rounding makes the ranks independent of floating-point summation order.
    score = f"double(CAST(sqrt({' + '.join(f'{name} * {name}' for name in FEATURE_NAMES)}) AS decimal(10, 6)))"
    scored = surprisals.selectExpr(
        "field",
        "value",
        "records",
        "policies",
        f"-{score} AS usualness",
        f"array_compact(array({signals})) AS signals",
    )
    field_groups = OrderedGroups(
        values, ["field"], ["usualness", "value"], identity=["value"]
    )
    return field_groups.scan(scored, ahead=sum_before(lit(1))).selectExpr(
        "field",
        "ahead + 1 AS rank",
        "value",
        "-usualness AS score",
        "signals",
        "records",
        "policies",
    )


def _extract_features(values: DataFrame) -> DataFrame:
    outline = regexp_replace(
        regexp_replace(lower("value"), r"\p{Nd}", "0"), r"\p{Lo}", "L"
    )
    return values.withColumn("outline", outline).selectExpr(
        *values.columns,
        f"int(array_position(array{FIELDS}, field)) - 1 AS field_no",
        f"struct({', '.join(f'{expr} AS {name}' for name, expr in _FEATURE_EXPRESSIONS.items())}) AS forms",
        "binary('^' || outline || '$') AS spelled",
    )


def _format_surprisals(values: DataFrame) -> DataFrame:
    """Compute per-feature surprisals from exact counts, for each feature combination (``forms``) in a field."""
    combinations = materialize(values.groupBy("field", "forms").count(), "form_counts")
    stack_args = ", ".join(
        f"'{name}', string(forms.{name})" for name in _FEATURE_EXPRESSIONS
    )
    # The constant feature "any" matches every value, so its count is the field's total.
    unpivoted = combinations.selectExpr(
        "*",
        f"stack({len(_FEATURE_EXPRESSIONS) + 1}, 'any', '', {stack_args}) AS (trait, form)",
    )
    totals = unpivoted.groupBy("field", "trait", "form").agg(
        F.sum("count").alias("total")
    )
    surprisal_exprs = (
        f"log2(max(total) / max(if(trait = '{name}', total, NULL))) AS {name}"
        for name in _FEATURE_EXPRESSIONS
    )
    return (
        skew_join(unpivoted, totals, ["field", "trait", "form"])
        .groupBy("field", "forms")
        .agg(*map(F.expr, surprisal_exprs))
    )


def _spelling_surprisal(values: DataFrame) -> Column:
    """Return each row's mean byte bigram surprisal. With only 65,536 bigrams, every task gets the full lookup table."""
    count_bigrams = partial(count_byte_pairs, groups=len(FIELDS))
    partial_counts = values.select("field_no", "spelled").mapInArrow(
        count_bigrams, "pair bigint, count bigint"
    )
    bigrams, totals = partial_counts.groupBy("pair").sum("count").toArrow().columns
    counts = np.zeros((len(FIELDS), 1 << 16))
    counts.flat[bigrams.to_numpy()] = totals.to_numpy()
    surprisals = np.log2(
        np.maximum(counts.sum(axis=1, keepdims=True), 1) / np.maximum(counts, 1)
    ).ravel()

    @arrow_udf("double")
    def mean_surprisal(field_index: pa.Array, outline_bytes: pa.Array) -> pa.Array:
        return mean_byte_bigram_scores(surprisals, field_index, outline_bytes)

    return mean_surprisal("field_no", "spelled")
