"""Detect consecutive repetitions of a word or passage in texts and collapse each to a single occurrence.

A *run* is a maximal periodic span of words: it cannot be extended while keeping its smallest period. Runs are found
with a dictionary of basic factors, which assigns equal ids to equal spans of 1, 2, 4, 8, ... words. The occurrences of
a factor within twice its length form an arithmetic progression, whose step is both the distance to the next occurrence
and the smallest period of the span they cover. A step becomes a candidate period at the first factor length that is
at least as long. Adjacent positions with the same candidate period are merged into one run.
"""

import re
from collections.abc import Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import aggregate, coalesce, get, when

from rolebook.llm.columns import make_arrow_udf, whole_text

_RUN_FIELDS = ("start", "length", "period")
_RESULT_SCHEMA = (
    "runs array<struct<start: long, length: long, period: long>>, collapsed string"
)
# Matches a word with its leading whitespace, or the trailing whitespace of a text.
_WORD_WITH_SPACE_PATTERN = re.compile(r"\s*+\S+|\s+", re.ASCII)


def collapse_runs(
    docs: DataFrame, min_repeats: int = 4, min_words: int = 6
) -> DataFrame:
    """Return each row's doc_id, ``runs`` sorted by start and period, and ``text`` with runs collapsed to one period.

    Words are split on ASCII whitespace, compared exactly and indexed from 0. A run (start, length, period) is reported
    if it has at least ``min_words`` words and ``min_repeats`` full periods. Words after the first period of any run are
    removed with their leading whitespace; the rest of the text is unchanged. Null and empty texts have no runs. Texts
    are searched in full, for periods of any length, using memory linear in the text length. Rows are processed
    independently, so duplicates are preserved and empty input gives empty output. Other columns are ignored.
    """
    if min_repeats < 3:
        raise ValueError("a run must hold its period at least three times")

    def collapse_batch(texts: pa.Array) -> pa.Array:
        word_ids, text_offsets = _encode_words(texts)
        starts, lengths, periods = _runs(word_ids, min_repeats, min_words)
        offsets = np.searchsorted(starts, text_offsets)
        starts = starts - np.repeat(text_offsets[:-1], np.diff(offsets))
        runs = pa.ListArray.from_arrays(
            offsets, pa.StructArray.from_arrays([starts, lengths, periods], _RUN_FIELDS)
        )
        collapsed = [
            _collapse_text(text.as_py(), text_runs.as_py()) if len(text_runs) else None
            for text, text_runs in zip(texts, runs)
        ]
        return pa.StructArray.from_arrays(
            [runs, pa.array(collapsed, pa.string())], ["runs", "collapsed"]
        )

    result = docs.select(
        "doc_id",
        "text",
        make_arrow_udf(collapse_batch, _RESULT_SCHEMA)(whole_text()).alias("found"),
    )
    return result.select(
        "doc_id", "found.runs", coalesce("found.collapsed", "text").alias("text")
    )


def most_repeated_run(runs: Column) -> Column:
    """Return the run with the most repetitions (the first on ties), or null if there are no runs."""

    def max_by_repeats(best: Column, run: Column) -> Column:
        return when(
            run["length"] * best["period"] > best["length"] * run["period"], run
        ).otherwise(best)

    return aggregate(runs, get(runs, 0), max_by_repeats)


def _encode_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a flat array of word ids, equal only for equal words in the same text, and the text boundary offsets."""
    word_lists = pc.ascii_split_whitespace(texts)
    words = word_lists.flatten()
    text_ids = np.repeat(np.arange(len(texts)), pc.list_value_length(word_lists))
    is_word = pc.binary_length(words).to_numpy() > 0
    word_ids = text_ids * len(words) + words.dictionary_encode().indices.to_numpy()
    return word_ids[is_word], np.searchsorted(
        text_ids[is_word], np.arange(len(texts) + 1)
    )


def _runs(word_ids: np.ndarray, min_repeats: int, min_words: int) -> np.ndarray:
    """Return a (3, n) array of run starts, lengths and periods, sorted by start and period."""
    candidates = [np.zeros((3, 0), np.int64)]
    for size, positions, distances in _next_occurrence_offsets(word_ids):
        is_candidate = (size < 2 * distances) & (distances <= size)
        positions = positions[is_candidate]
        periods = distances[is_candidate]
        same_run = (np.diff(positions) == 1) & (np.diff(periods) == 0)
        if len(positions):
            is_first = np.r_[True, ~same_run]
            is_last = np.r_[~same_run, True]
            starts = positions[is_first]
            periods = periods[is_first]
            candidates.append(
                np.array(
                    [starts, positions[is_last] + periods + size - starts, periods]
                )
            )
    runs = np.hstack(candidates)
    runs = runs[:, runs[1] >= np.maximum(min_words, min_repeats * runs[2])]
    return runs[:, np.lexsort((runs[2], runs[0]))]


def _next_occurrence_offsets(
    word_ids: np.ndarray,
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield each factor size with the factors' positions and distances to their next occurrence (0 if none).

    Uses prefix doubling: a factor's id is built from the ranks of its two halves. A unique factor cannot be half of a
    repeated one, so it is pruned from later rounds, and ordinary prose is exhausted after a few rounds.
    """
    size = 1
    positions = np.arange(len(word_ids))
    factors = word_ids
    while len(positions):
        order = np.argsort(factors, kind="stable")
        has_next = np.diff(factors[order]) == 0
        distances = np.zeros(len(positions), np.int64)
        distances[order[:-1][has_next]] = np.diff(positions[order])[has_next]
        yield size, positions, distances

        ranks = np.zeros(len(word_ids) + size, np.int64)
        ranks[positions[order]] = np.cumsum(np.r_[True, ~has_next]) * (
            np.r_[has_next, False] | np.r_[False, has_next]
        )
        positions = positions[(ranks[positions] > 0) & (ranks[positions + size] > 0)]
        factors = ranks[positions] * (len(order) + 1) + ranks[positions + size]
        size *= 2


def _collapse_text(text: str, runs: list[dict[str, int]]) -> str:
    words = _WORD_WITH_SPACE_PATTERN.findall(text)
    keep_mask = np.ones(len(words), bool)
    for run in runs:
        keep_mask[run["start"] + run["period"] : run["start"] + run["length"]] = False
    return "".join(compress(words, keep_mask))
