import random

import pytest
from pyspark.sql.functions import col, lit

from rolebook.llm import periodic
from tests.llm.support import (
    documents,
    make_edge_case_documents,
    generate_text,
    with_conflicting_columns,
)
from tests.support import to_multiset


def brute_force_runs(words, min_repeats=4, min_words=6):
    """Find periodic runs by trying every period in ascending order, so each span keeps its smallest period."""
    period_by_span = {}
    for period in range(1, len(words) // min_repeats + 1):
        start = 0
        for i in range(len(words) - period + 1):
            if i + period == len(words) or words[i] != words[i + period]:
                if (length := i + period - start) >= max(
                    min_words, min_repeats * period
                ):
                    period_by_span.setdefault((start, length), period)
                start = i + 1
    return sorted(
        ((*span, period) for span, period in period_by_span.items()),
        key=lambda run: run[::2],
    )


def remove_repeats(words, runs):
    dropped_indices = {
        i
        for start, length, period in runs
        for i in range(start + period, start + length)
    }
    return [word for i, word in enumerate(words) if i not in dropped_indices]


def generate_nested_repeats(rng, depth):
    if depth == 0:
        return rng.choices("abc", k=rng.randint(0, 3))
    return [
        word
        for _ in range(rng.randint(1, 2))
        for word in generate_nested_repeats(rng, depth - 1) * rng.randint(1, 5)
    ]


@pytest.mark.parametrize("limits", [(4, 6), (3, 1)])
def test_runs_and_collapsed_text_match_brute_force(spark, limits):
    rng, fibonacci = random.Random(1), ["a", "ab"]
    while len(fibonacci[-1]) < 600:
        fibonacci.append(fibonacci[-1] + fibonacci[-2])
    texts = [
        *(generate_nested_repeats(rng, 3) for _ in range(300)),
        *(rng.choices("ab", k=200) for _ in range(50)),
        *fibonacci,
    ]
    texts += [
        (list(map(str, range(period))) * 5)[: 4 * period + delta]
        for period in range(1, 35)
        for delta in (-1, 0)
    ]
    docs_df = documents(
        spark, [(doc_id, " ".join(words)) for doc_id, words in enumerate(texts)]
    )
    for words, row in zip(
        texts, sorted(periodic.collapse_runs(docs_df, *limits).collect()), strict=True
    ):
        assert row.runs == (expected := brute_force_runs(words, *limits))
        assert row.text.split() == remove_repeats(words, expected)


def test_preserves_formatting_and_splits_only_on_ascii_whitespace(spark):
    texts = [
        " Hi:\n\tno no\vno\fno\r\nno no  end. \n",
        "x\xa0x\xa0x\xa0x\xa0x\xa0x",
        "no No no No no no",
    ]
    collapsed_rows = sorted(
        periodic.collapse_runs(documents(spark, enumerate(texts))).collect()
    )
    assert collapsed_rows == [
        (0, [(1, 6, 1)], " Hi:\n\tno  end. \n"),
        (1, [], texts[1]),
        (2, [], texts[2]),
    ]


def test_runs_do_not_cross_document_boundaries(spark):
    docs_df = documents(spark, [(1, "a a a")] * 9).coalesce(1)
    assert periodic.collapse_runs(docs_df).collect() == [(1, [], "a a a")] * 9


def test_most_repeated_run_counts_partial_repeats_and_breaks_ties_by_position(spark):
    texts = ["a b " * 4 + "c d e " * 4, "a b " * 4 + "c d e " * 4 + "c", "none"]
    collapsed_df = periodic.collapse_runs(documents(spark, enumerate(texts))).sort(
        "doc_id"
    )
    top_runs = collapsed_df.select(periodic.most_repeated_run(col("runs"))).collect()
    assert [row[0] for row in top_runs] == [(0, 8, 2), (8, 13, 3), None]


def test_handles_edge_case_rows_and_very_long_runs(spark):
    passage = generate_text(9, 30_000)
    rows = [
        *make_edge_case_documents(),
        (7, "x " * 300_000),
        (8, " ".join([passage] * 4)),
    ]
    collapsed_df = periodic.collapse_runs(
        with_conflicting_columns(documents(spark, rows)).withColumn("runs", lit(0))
    )
    expected = [
        *((row[0], [], row[1]) for row in rows[:-2]),
        (7, [(0, 300_000, 1)], "x "),
    ]
    assert to_multiset(collapsed_df.collect()) == to_multiset(
        [*expected, (8, [(0, 120_000, 30_000)], passage)]
    )
    assert periodic.collapse_runs(documents(spark, [])).isEmpty()
    with pytest.raises(ValueError, match="three times"):
        periodic.collapse_runs(documents(spark, []), min_repeats=2)
