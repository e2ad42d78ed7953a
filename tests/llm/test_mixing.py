import random
import re

import pytest
from rolebook.llm.mixing import Mix
from tests.llm.support import documents, table, with_conflicting_columns
from tests.support import values


def reference_targets(sizes, weights, budget, max_epochs):
    targets, uncapped_sources = {}, set(sizes)
    while uncapped_sources:
        remaining_budget, total_weight = budget - sum(targets.values()), sum(
            weights[source] for source in uncapped_sources
        )
        allocations = {
            source: remaining_budget * weights[source] / total_weight
            for source in uncapped_sources
        }
        capped_sources = {
            source
            for source in uncapped_sources
            if allocations[source] > max_epochs * sizes[source]
        }
        if not capped_sources:
            return targets | allocations
        targets |= {source: max_epochs * sizes[source] for source in capped_sources}
        uncapped_sources -= capped_sources
    return targets


def make_weights_df(spark, **weights):
    return table(spark, "source string, weight double", weights.items())


def test_fractional_epoch_sample_depends_on_seed_and_excludes_unweighted_source(spark):
    docs_df = documents(
        spark,
        [(doc_id, "w", None, "a" if doc_id < 100 else "b") for doc_id in range(200)],
    )
    first_sample, second_sample = (
        Mix.plan(docs_df, make_weights_df(spark, a=1), 0.25, 2, seed)
        .apply(docs_df)
        .collect()
        for seed in (1, 2)
    )
    assert len(first_sample) == len(second_sample) == 50 and set(first_sample) != set(
        second_sample
    )
    assert {row.source for row in first_sample + second_sample} == {"a"}


def test_oversized_budget_is_capped_at_max_epochs(spark):
    docs_df = documents(
        spark,
        [(1, "x y", None, "a"), (2, "x\u00a0y\x0bz", None, "b"), (3, "", None, "c")],
    )
    report_df = Mix.plan(
        docs_df, make_weights_df(spark, a=1, b=9, c=1), budget_share=10, max_epochs=3
    ).report()
    assert values(report_df, "size", "target", "taken") == [
        (0, 0, 0),
        (2, 6, 6),
        (2, 6, 6),
    ]
