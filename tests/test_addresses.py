import itertools
import math
import random
from collections import defaultdict

import pytest

from rolebook.plans import parties
from tests.awkward import ADDRESSES
from tests.support import address_form, read_extract


def brute_force_similar_pairs(addresses):
    normalized = sorted({address_form(address) for address in addresses if address})
    trigrams = {
        text: {text[i : i + 3] for i in range(len(text) - 2)}
        for text in normalized
        if len(text) >= 3
    }
    pairs = (
        ((a, b), len(trigrams[a] & trigrams[b]) / len(trigrams[a] | trigrams[b]))
        for a, b in itertools.combinations(trigrams, 2)
    )
    return {pair: similarity for pair, similarity in pairs if similarity >= 0.8}


def assert_high_recall(actual_rows, expected):
    actual = {
        (address_a, address_b): similarity
        for address_a, address_b, similarity in actual_rows
    }
    assert len(actual) == len(actual_rows) and actual.items() <= expected.items()
    assert len(expected) - len(actual) <= math.ceil(0.05 * len(expected))


def make_similar_addresses():
    """Generate near-duplicate synthetic addresses in one building, plus typos, long strings and edge cases."""
    rng = random.Random(3)
    addresses = [
        f"{rng.randrange(10**5)} Harbour View Tower, Quayside" for _ in range(300)
    ]
    long_text = "".join(rng.choices("abcdefghij路𠀀 ", k=3000))
    return [
        *addresses,
        *(address[:9] + address[10:] for address in addresses[:60]),
        long_text,
        long_text + "x",
        "aaa",
        "aaaa",
        "ab",
        None,
        *ADDRESSES,
    ]


def test_duplicate_addresses_match_python_grouping(spark, extracts, data_dir):
    rows = read_extract(data_dir / "sf0.001", "t_address")
    rows += [
        {"address_id": key, "address_1": text}
        for key in (1, 2, 2, None)
        for text in (*ADDRESSES, None, "-")
    ]
    ids_by_address = defaultdict(set)
    for row in rows:
        if None not in row.values() and address_form(row["address_1"]):
            ids_by_address[address_form(row["address_1"])].add(row["address_id"])
    expected = [
        (address, key, min(keys), len(keys))
        for address, keys in ids_by_address.items()
        for key in keys
        if len(keys) > 1
    ]
    assert sorted(
        parties.duplicate_addresses(spark, extracts(t_address=rows)).collect()
    ) == sorted(expected)


@pytest.mark.parametrize("plan", [parties.duplicate_addresses])
def test_empty_input_returns_no_rows(spark, extracts, plan):
    assert plan(spark, extracts()).collect() == []
