"""Detect near-duplicate documents with SimHash and an inverted index over fingerprint bytes.

Fingerprints within Hamming distance d share at least 8 - d of their eight bytes. The index is keyed by byte position
and value. Within a posting list, pairs that share enough bytes become candidates, and their exact Hamming distance is
then verified. Candidate pairs are never shuffled: each task emits one edge per fingerprint that it connected.

A posting list keyed on a single byte would hold 1/256 of the corpus, so each is intersected with the lists of later
positions until the key has ``key_bytes`` bytes. This affects performance but never the result. Lists that are still
long mostly hold near duplicates of one text, so they skip comparisons between entries already known to be connected.
"""

import math
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import combinations, islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    explode,
    expr,
    lit,
    lower,
    lpad,
    struct,
)

from rolebook.functions.kernels import min_component_labels
from rolebook.llm.columns import document_key, apply_per_row, uniform_draw
from rolebook.operators.graph import connected_components
from rolebook.operators.skew import skew_join
from rolebook.workspace import materialize

_HASH_SEED = 42
_SHINGLES_AT_ONCE = 65_535
_MARKS_PER_FULL_LIST = 64
_SHORT_LIST = 64
_PAIRS_AT_ONCE = 16_384


def fingerprint(text: Column, shingle_words: int = 4) -> Column:
    """Compute the 64-bit SimHash: a bitwise majority vote over the XXH64 hashes of all word shingles, including repeats.

    Words are split on ASCII whitespace, and only ASCII letters are lowercased. A text shorter than one shingle is
    treated as a single shingle. Returns 0 if the text is null or has no words.
    """
    return apply_per_row(
        partial(_simhash, shingle_words=shingle_words), "long", text.cast("binary")
    )


def find_near_duplicate_groups(
    docs: DataFrame, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Return doc_id, the hex ``fingerprint`` and the group's ``component_id`` for each row of ``docs`` (doc_id, text).

    A group is a connected component of fingerprints within Hamming distance ``max_distance``, labeled by its minimum
    id. Texts with no words all have fingerprint 0 and so share a group. Duplicate rows are preserved. Rows with a null
    id are linked like any other; a group of only such rows has a null ``component_id``. Long texts are not truncated.
    Other columns are ignored, and empty input produces empty output.
    """
    return _assign_groups(docs, shingle_words, max_distance).select(
        "document.doc_id",
        _to_hex("fingerprint").alias("fingerprint"),
        col("first.doc_id").alias("component_id"),
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Keep exactly one row per :func:`find_near_duplicate_groups` group: the one with the lowest id, with all columns."""
    doc_counts = (
        _assign_groups(docs, shingle_words, max_distance)
        .groupBy("document", expr("document = first AS stays"))
        .count()
    )
    duplicates = materialize(
        doc_counts.filter("NOT stays OR count > 1"), "surplus_documents"
    )
    keyed_docs = docs.select(document_key().alias("document"), struct("*").alias("row"))
    deduplicated = keyed_docs.join(duplicates, "document", "left_anti")
    repeated_representatives = duplicates.filter("stays")
    if not repeated_representatives.isEmpty():
        deduplicated = deduplicated.union(
            keyed_docs.join(
                repeated_representatives, "document", "left_semi"
            ).dropDuplicates(["document"])
        )
    return deduplicated.select("row.*")


def linked_fingerprints(
    fingerprints: DataFrame,
    max_distance: int = 4,
    key_bytes: int | None = None,
    max_list: int = 4096,
) -> DataFrame:
    """Return edges (a, b) between distinct ``fingerprint`` values that are enough to find near-duplicate groups.

    The edges form the same connected components as all pairs within ``max_distance`` would. ``key_bytes`` defaults to
    :func:`choose_key_bytes`. A posting list with more than about ``max_list`` entries is split into blocks, and each
    pair of blocks is compared separately.
    """
    if not 0 <= max_distance < 8:
        raise ValueError(
            "max_distance must be from 0 to 7, or near fingerprints need not share a byte"
        )
    key_bytes = min(
        key_bytes or choose_key_bytes(fingerprints.count()), 8 - max_distance
    )

    # Estimate posting list lengths from a fixed-rate sample. The estimates only affect load balancing.
    sample_rate = min(1.0, _MARKS_PER_FULL_LIST / max_list)
    sampled_postings = _build_postings(
        fingerprints.filter(uniform_draw(0, "fingerprint") < sample_rate),
        max_distance,
        key_bytes,
    )
    block_counts = sampled_postings.groupBy("mask", "bytes").agg(
        ceil(count("*") / sample_rate / max_list).alias("parts")
    )
    long_lists = materialize(block_counts.filter("parts > 1"), "long_lists")

    postings = (
        _build_postings(fingerprints, max_distance, key_bytes)
        .join(long_lists, ["mask", "bytes"], "left")
        .withColumn("parts", coalesce("parts", lit(1)))
        .selectExpr(
            "*",
            "pmod(xxhash64(fingerprint), parts) AS own",
            "explode(sequence(0, parts - 1)) AS other",
        )
        .selectExpr(
            "fingerprint",
            "mask",
            "least(own, other) * parts + greatest(own, other) AS meeting",
        )
    )
    list_id = expr("xxhash64(mask, fingerprint & mask, meeting)")
    posting_lists = (
        postings.repartition(list_id)
        .sortWithinPartitions(list_id)
        .select(list_id.alias("list"), "fingerprint")
    )
    return posting_lists.mapInArrow(
        partial(_link_posting_lists, max_distance=max_distance), "a long, b long"
    ).distinct()


def choose_key_bytes(num_fingerprints: int) -> int:
    """Return the key size in bytes, at least 3, that keeps posting lists short for this many unrelated fingerprints."""
    return max(3, math.ceil((2 * num_fingerprints // _SHORT_LIST).bit_length() / 8))


def _assign_groups(docs: DataFrame, shingle_words: int, max_distance: int) -> DataFrame:
    """Return each row's ``document`` key and ``fingerprint``, with its group's minimum document key as ``first``."""
    doc_fingerprints = docs.select(
        document_key().alias("document"),
        fingerprint(col("text"), shingle_words).alias("fingerprint"),
    )
    doc_fingerprints = materialize(doc_fingerprints, "fingerprints")
    distinct_fingerprints = materialize(
        doc_fingerprints.groupBy("fingerprint").agg(
            F.min("document").alias("document")
        ),
        "distinct_fingerprints",
    )

    edges = linked_fingerprints(
        distinct_fingerprints.select("fingerprint"), max_distance
    )
    components = connected_components(
        edges.select(_to_hex("a").alias("a"), _to_hex("b").alias("b"))
    )
    linked_nodes = materialize(
        distinct_fingerprints.withColumn("node", _to_hex("fingerprint")).join(
            components, "node"
        ),
        "linked_fingerprints",
    )
    representatives = skew_join(
        linked_nodes,
        linked_nodes.groupBy("component").agg(F.min("document").alias("first")),
        ["component"],
    )
    groups = distinct_fingerprints.join(
        representatives.select("fingerprint", "first"), "fingerprint", "left"
    )
    groups = materialize(
        groups.selectExpr("fingerprint", "coalesce(first, document) AS first"),
        "fingerprint_groups",
    )
    return doc_fingerprints.join(groups, "fingerprint")


def _to_hex(name: str) -> Column:
    return lpad(lower(F.hex(name)), 16, "0")


def _build_postings(
    fingerprints: DataFrame, max_distance: int, key_bytes: int
) -> DataFrame:
    """Emit one posting per fingerprint and ``mask`` of byte positions that could be the first a near duplicate shares."""
    position_sets = combinations(range(max_distance + key_bytes), key_bytes)
    masks = np.array(
        [
            sum(0xFF << 8 * position for position in positions)
            for positions in position_sets
        ],
        np.uint64,
    ).view(np.int64)
    postings = fingerprints.select("fingerprint", explode(lit(masks)).alias("mask"))
    return postings.withColumn("bytes", expr("fingerprint & mask"))


def _simhash(text: bytes | None, shingle_words: int) -> int:
    words = (text or b"").lower().split()
    shingles = zip(
        *(islice(words, start, None) for start in range(min(shingle_words, len(words))))
    )
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, map(b" ".join, shingles), repeat(_HASH_SEED)), ">u8"
    )
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), _SHINGLES_AT_ONCE):
        bits = np.unpackbits(hashes[start : start + _SHINGLES_AT_ONCE].view(np.uint8))
        bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
    return int.from_bytes(
        np.packbits(2 * bit_counts > len(hashes)).tobytes(), signed=True
    )


def _iter_complete_posting_lists(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[np.ndarray]:
    """Rebatch sorted postings into two-row arrays (list, fingerprint) so that no posting list is split across arrays."""
    pending = np.empty((2, 0), np.int64)
    for batch in batches:
        postings = np.hstack(
            [pending, [batch["list"].to_numpy(), batch["fingerprint"].to_numpy()]]
        )
        complete, pending = np.hsplit(
            postings, [np.searchsorted(postings[0], postings[0, -1])]
        )
        yield complete
    yield pending


def _link_posting_lists(
    batches: Iterable[pa.RecordBatch], max_distance: int
) -> Iterator[pa.RecordBatch]:
    """Yield an edge from each non-root entry to its *root*, the first entry of its component in the posting list."""
    for list_ids, fingerprints in _iter_complete_posting_lists(batches):
        _, starts, lengths = np.unique(list_ids, return_index=True, return_counts=True)
        ends = starts + lengths
        is_long = lengths > _SHORT_LIST
        roots = _find_roots_in_short_lists(
            fingerprints, np.repeat(np.where(is_long, 0, ends), lengths), max_distance
        )
        for start, end in zip(starts[is_long], ends[is_long]):
            roots[start:end] = start + _find_roots_in_long_list(
                fingerprints[start:end], max_distance
            )
        is_linked = roots != np.arange(len(roots))
        yield pa.record_batch(
            {"a": fingerprints[is_linked], "b": fingerprints[roots[is_linked]]}
        )


def _find_roots_in_short_lists(
    fingerprints: np.ndarray, ends: np.ndarray, max_distance: int
) -> np.ndarray:
    """Find roots in all short lists at once by comparing entries at offset 1, 2 and so on, up to the lists' ``ends``."""
    roots = np.arange(len(fingerprints))
    left, offset = roots, 1
    while len(left := left[left + offset < ends[left]]):
        matches = left[
            _are_near(fingerprints[left], fingerprints[left + offset], max_distance)
        ]
        if (roots[matches] != roots[matches + offset]).any():
            roots = min_component_labels(
                roots[matches], roots[matches + offset], len(roots)
            )[roots]
        offset += 1
    return roots


def _find_roots_in_long_list(fingerprints: np.ndarray, max_distance: int) -> np.ndarray:
    """Find roots by traversing each component from its root, comparing the frontier only with unvisited entries.

    The most recently visited entries are expanded first, since they are farthest from the root.
    """
    roots = np.arange(len(fingerprints))
    unvisited = np.arange(len(fingerprints))
    while len(unvisited) > 1:
        root = unvisited[0]
        frontier = unvisited[:1]
        unvisited = unvisited[1:]
        while len(frontier) and len(unvisited):
            batch_size = _PAIRS_AT_ONCE // len(unvisited) + 1
            is_neighbor = _are_near(
                fingerprints[frontier[:batch_size], None],
                fingerprints[unvisited],
                max_distance,
            ).any(axis=0)
            roots[unvisited[is_neighbor]] = root
            frontier = np.concatenate([unvisited[is_neighbor], frontier[batch_size:]])
            unvisited = unvisited[~is_neighbor]
    return roots


def _are_near(left: np.ndarray, right: np.ndarray, max_distance: int) -> np.ndarray:
    """Return a mask of the pairs within Hamming distance ``max_distance``, prefiltering by shared byte count."""
    diff_bits = (left ^ right).view(np.uint64)
    shared_bytes = np.bitwise_count((diff_bits.view(np.uint8) == 0).view(np.uint64))
    is_near = shared_bytes >= 8 - max_distance
    is_near[is_near] = np.bitwise_count(diff_bits[is_near]) <= max_distance
    return is_near
