import random
import re

import numpy as np
import pytest
import xxhash

from rolebook.llm import simhash
from tests.llm.support import (
    documents,
    brute_force_components,
    make_edge_case_documents,
    generate_text,
    table,
    with_conflicting_columns,
)
from tests.support import values


def reference_simhash(text):
    words = re.findall(
        r"[^ \t-\r]+", re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    )
    shingles = [
        " ".join(words[i : i + 4]) for i in range(max(len(words) - 3, bool(words)))
    ]
    hashes = [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def hamming_distance(left, right):
    return ((left ^ right) % 2**64).bit_count()


def test_near_duplicate_groups_match_brute_force(spark):
    rng = random.Random(3)
    texts = [None, "", "One", "oNE\x0c", "É é", "a b c d a b c d a", "x\u00a0y\x1cz"]
    for seed in range(12):
        words = generate_text(seed, 300).split()
        for _ in range(8):
            words[rng.randrange(len(words))] = "changed"
            texts.append(" ".join(words))
    rng.shuffle(texts)
    fingerprints = [reference_simhash(text) for text in texts]
    groups = brute_force_components(
        range(len(texts)),
        lambda a, b: hamming_distance(fingerprints[a], fingerprints[b]) <= 4,
    )
    assert any(
        hamming_distance(fingerprints[a], fingerprints[b]) > 4
        for group in groups
        for a in group
        for b in group
    )

    expected = sorted(
        (doc_id, f"{fingerprints[doc_id]:016x}", min(group))
        for group in groups
        for doc_id in group
    )
    assert (
        sorted(
            simhash.find_near_duplicate_groups(
                documents(spark, enumerate(texts))
            ).collect()
        )
        == expected
    )


@pytest.mark.parametrize(
    "max_distance, key_bytes, max_list",
    [(4, 3, 4096), (4, 1, 4096), (4, 4, 8), (7, 3, 64), (1, 2, 5)],
)
def test_index_preserves_components_however_posting_lists_are_split(
    spark, configure, max_distance, key_bytes, max_list
):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": 50})
    rng, fingerprints = random.Random(4), set()
    for num_flips in [*range(1, 9)] * 15:
        base = rng.getrandbits(64)
        # One bit flip per byte is the worst case for a byte-keyed index.
        fingerprints |= {
            base,
            base
            ^ sum(
                1 << 8 * byte + rng.randrange(8)
                for byte in rng.sample(range(8), num_flips)
            ),
        }
    fingerprints = [
        value - 2**63
        for value in fingerprints | {rng.getrandbits(20) for _ in range(60)}
    ]

    fingerprints_df = table(
        spark, "fingerprint long", [(value,) for value in fingerprints]
    )
    edges = {
        frozenset(row)
        for row in simhash.linked_fingerprints(
            fingerprints_df, max_distance, key_bytes, max_list
        ).collect()
    }
    expected = brute_force_components(
        fingerprints, lambda a, b: hamming_distance(a, b) <= max_distance
    )
    assert (
        brute_force_components(fingerprints, lambda a, b: {a, b} in edges) == expected
    )


def test_edge_count_is_linear_for_dense_cluster(spark):
    edges_df = simhash.linked_fingerprints(spark.range(1024).toDF("fingerprint"))
    assert edges_df.count() <= 4 * 1024


def test_long_posting_lists_keep_chains_and_singletons_separate(spark):
    rng, fingerprints = random.Random(5), set()
    for chain_length in (0, 1, 5, 40) * 8:
        fingerprints.add(value := rng.getrandbits(40))
        for _ in range(chain_length):
            value ^= sum(
                1 << bit for bit in rng.sample(range(40), rng.choice([3, 4, 4, 4, 5]))
            )
            fingerprints.add(value)

    fingerprints_df = table(
        spark, "fingerprint long", [(value,) for value in fingerprints]
    )
    edges = {
        frozenset(row) for row in simhash.linked_fingerprints(fingerprints_df).collect()
    }
    expected = brute_force_components(
        fingerprints, lambda a, b: hamming_distance(a, b) <= 4
    )
    assert (
        brute_force_components(fingerprints, lambda a, b: {a, b} in edges) == expected
    )

    posting_list = np.array(list(fingerprints))
    roots = simhash._find_roots_in_long_list(posting_list, 4)
    assert {
        frozenset(posting_list[roots == root].tolist()) for root in roots
    } == expected


def test_comparison_count_is_linear_for_dense_posting_list(monkeypatch):
    comparison_counts = []
    original_are_near = simhash._are_near

    def spy_are_near(left, right, max_distance):
        comparison_counts.append(np.broadcast(left, right).size)
        return original_are_near(left, right, max_distance)

    monkeypatch.setattr(simhash, "_are_near", spy_are_near)
    assert not simhash._find_roots_in_long_list(
        np.random.default_rng(0).permutation(8192), 4
    ).any()
    assert sum(comparison_counts) < 100 * 8192


@pytest.mark.parametrize("fingerprints", [0, 10**6, 10**9, 10**11])
def test_expected_posting_list_length_stays_bounded_as_corpus_grows(fingerprints):
    key_bytes = simhash.choose_key_bytes(fingerprints)
    assert key_bytes in (3, 4) and fingerprints / 256**key_bytes <= 32


def test_handles_edge_case_rows(spark):
    rows = [
        *make_edge_case_documents(),
        (None, generate_text(6, 80)),
        (9, generate_text(7, 80).upper()),
    ]
    docs_df = with_conflicting_columns(documents(spark, rows))
    assert values(
        simhash.find_near_duplicate_groups(docs_df), "doc_id", "component_id"
    ) == [
        *[(None, None), (None, 1), (None, 6)],
        *[(1, 1), (2, 1), (3, 1), (4, 4), (5, 5), (5, 5), (6, 6), (6, 6), (9, 6)],
    ]
    deduplicated_df = simhash.drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert values(deduplicated_df, "doc_id", "fingerprint") == [
        (doc_id, "extra") for doc_id in (None, 1, 4, 5, 6, 6)
    ]


def test_handles_empty_input_and_rejects_invalid_max_distance(spark):
    assert simhash.find_near_duplicate_groups(documents(spark, [])).collect() == []
    with pytest.raises(ValueError, match="from 0 to 7"):
        simhash.linked_fingerprints(spark.range(1).toDF("fingerprint"), max_distance=8)
