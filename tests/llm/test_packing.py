import random
import zlib
from collections import Counter, defaultdict
from functools import cache
from itertools import accumulate, combinations

import numpy as np
import pyarrow as pa
import pytest

from rolebook.llm import packing
from rolebook.llm.bin_completion import (
    best_fit_decreasing,
    waste_lower_bound,
    pack_lengths,
)
from tests.llm.support import documents, generate_text, table, with_conflicting_columns


def decode_token_ids(data):
    return np.frombuffer(data, "<u4").tolist()


def length_histogram(lengths, capacity):
    return np.bincount(lengths, minlength=capacity + 1).tolist()


@cache
def fewest_bins(lengths, capacity):
    """Return the minimum bin count by trying every subset of items that could share a bin with the first item."""
    if not lengths:
        return 0
    indices = range(1, len(lengths))
    return 1 + min(
        fewest_bins(tuple(lengths[i] for i in indices if i not in subset), capacity)
        for size in range(len(lengths))
        for subset in combinations(indices, size)
        if lengths[0] + sum(lengths[i] for i in subset) <= capacity
    )


def assert_contiguous(pieces, capacity):
    sequences = defaultdict(list)
    for piece in pieces:
        sequences[piece.sequence_id].append((piece.offset, piece.length))
    for offsets, lengths in (zip(*sorted(spans)) for spans in sequences.values()):
        assert offsets == (0, *accumulate(lengths[:-1])) and sum(lengths) <= capacity
    return len(sequences)


SNIPPETS = [
    *"ab1 \n\t\r.,'-é中😀\x00\x1c\x85\xa0 　—",
    "  ",
    "\n\n",
    "'s",
    "'ll",
    " the",
    "<|endoftext|>",
]


def test_bin_completion_is_optimal_and_often_beats_best_fit():
    rng, num_improved = random.Random(0), 0
    for _ in range(2500):
        capacity = rng.choice([7, 20, 50, 101])
        low, high = rng.choice(
            [
                (1, capacity),
                (capacity // 6, capacity // 2),
                (capacity // 5, 2 * capacity // 3),
            ]
        )
        lengths = tuple(
            sorted(
                (rng.randint(low, high) for _ in range(rng.randint(1, 11))),
                reverse=True,
            )
        )
        counts = length_histogram(lengths, capacity)
        min_bins = fewest_bins(lengths, capacity)
        bins, is_optimal = pack_lengths(counts, spare_steps=100_000)
        assert is_optimal and len(bins) == min_bins and max(map(sum, bins)) <= capacity
        assert Counter(
            length for bin_lengths in bins for length in bin_lengths
        ) == Counter(lengths)
        assert waste_lower_bound(np.array(counts)) <= min_bins * capacity - sum(lengths)
        num_improved += len(best_fit_decreasing(counts)) > min_bins
    assert num_improved > 20


def test_falls_back_to_best_fit_when_step_budget_is_exhausted():
    rng = random.Random(3)
    counts = length_histogram([rng.randint(250, 500) for _ in range(90)], 1000)
    bins, is_optimal = pack_lengths(counts, spare_steps=0)
    assert (
        not is_optimal
        and len(bins) <= len(best_fit_decreasing(counts))
        and sum(map(len, bins)) == 90
    )
    assert pack_lengths([0] * 11, spare_steps=0) == ([], True)


def test_equal_length_pieces_are_distributed_across_shards(spark):
    pieces_df = table(
        spark,
        "row_no long, piece int, length long",
        [(row_no, 0, 5) for row_no in range(4000)],
    )
    packed_pieces = packing.pack_pieces(
        pieces_df, capacity=10, shard_pieces=1001
    ).collect()
    assert 2000 <= assert_contiguous(packed_pieces, 10) <= 2002
    assert (
        max(Counter(piece.sequence_id % 4 for piece in packed_pieces).values()) < 1100
    )
