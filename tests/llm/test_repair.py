"""Tests for conversation repair. All conversations are synthetic."""

import random
import re
from collections import defaultdict
from itertools import pairwise, product
from operator import add

import pytest

from rolebook.llm import audits, repair
from rolebook.llm.audits import EditCosts, Prefix
from rolebook.session import MAX_GROUP_ROWS
from tests.llm.support import generate_text, table, with_conflicting_columns
from tests.support import get_executed_plan

TURN_DDL = "conv_id long, turn long, role string, text string"
LEGAL = re.compile("(s?(ua)+)?")
ON_THE_WAY = re.compile("s?(ua)*u?")


def nulls_first(values):
    return [(value is not None, value) for value in values]


def find_violations(turns):
    for i, (_, role, text) in enumerate(turns):
        if not (stripped := (text or "").strip(" \t\n\v\f\r")):
            yield "blank"
        elif (role, text) in [turn[1:] for turn in turns[:i]]:
            yield "duplicate"
        else:
            yield None if stripped[-1] in ".!?" else "truncated"


def enumerate_repairs(turns, costs):
    """Return the lowest (cost, audit, turns) for each full sequence of role initials reachable through edits."""

    def extend_repairs(repairs, edit, edit_cost, role, text):
        return [
            (
                initials + (role or "?")[0],
                (cost + edit_cost, audit + edit, [*result, (role, text)]),
            )
            for initials, (cost, audit, result) in repairs.items()
        ]

    def select_cheapest(candidates):
        valid_candidates = (
            candidate for candidate in candidates if ON_THE_WAY.fullmatch(candidate[0])
        )
        return dict(
            sorted(
                valid_candidates, key=lambda candidate: candidate[1][:2], reverse=True
            )
        )

    def add_insertions(repairs):
        for role in ("user", "assistant", "user"):
            repairs = select_cheapest(
                [
                    *repairs.items(),
                    *extend_repairs(repairs, "I", costs.insert, role, ""),
                ]
            )
        return repairs

    repairs = {"": (0, "", [])}
    for (_, role, text), violation in zip(turns, find_violations(turns)):
        repairs, truncation_cost = add_insertions(repairs), costs.truncated * (
            violation == "truncated"
        )
        candidates = [
            (key, (cost + costs.delete, audit + "D", result))
            for key, (cost, audit, result) in repairs.items()
        ]
        if violation in (None, "truncated"):
            candidates += extend_repairs(repairs, "K", truncation_cost, role, text)
            for new_role in ("user", "assistant"):
                candidates += extend_repairs(
                    repairs, "R", costs.rerole + truncation_cost, new_role, text
                )
        repairs = select_cheapest(candidates)
    return add_insertions(repairs)


def brute_force_repair(rows, costs=EditCosts()):
    conversations, expected = defaultdict(list), {}
    for conv_id, *turn in sorted(rows, key=nulls_first):
        conversations[conv_id].append(tuple(turn))
    for conv_id, turns in conversations.items():
        turn_numbers = {turn[0] for turn in turns} - {None}
        violations = list(find_violations(turns))
        transitions = [
            "".join(pair) for pair in pairwise((turn[1] or "?")[0] for turn in turns)
        ]
        expected[conv_id] = (
            (
                max(turn_numbers) - min(turn_numbers) + 1 - len(turn_numbers)
                if turn_numbers
                else 0
            ),
            *map(violations.count, ("blank", "duplicate", "truncated")),
            sum(transition not in ("su", "ua", "au") for transition in transitions),
            *min(
                candidate
                for initials, candidate in enumerate_repairs(turns, costs).items()
                if LEGAL.fullmatch(initials)
            ),
        )
    return expected


def merge_conversation_parts(repaired_df):
    """Merge each conversation's parts in order and return the results keyed by conversation ID."""
    merged = {}
    for conv_id, part, _, *values in sorted(
        repaired_df.collect(), key=lambda row: row.part
    ):
        merged[conv_id] = tuple(map(add, merged[conv_id], values) if part else values)
    return merged


def random_turns(seed, conversations):
    rng = random.Random(seed)
    roles = (
        ["user"] * 4
        + ["assistant"] * 4
        + ["system", "system", "tool", "admin", "User", "", None]
    )
    texts = [
        *(f"Line {i}." for i in range(25)),
        "Why?\n",
        "So!",
        "and then",
        "é\xa0",
        "",
        " \t",
        None,
    ]
    return [
        (
            conv_id,
            rng.choice([None, *range(-1, 14)]),
            rng.choice(roles),
            rng.choice(texts),
        )
        for conv_id in [None, *range(conversations)]
        for _ in range(rng.randint(1, 12))
    ]


@pytest.mark.parametrize(
    "costs", [EditCosts(), EditCosts(1, 1, 1, 0), EditCosts(3, 7, 1, 2)]
)
@pytest.mark.parametrize(("part_turns", "fan_in"), [(1024, 1024), (3, 1024), (1, 3)])
def test_repairs_match_brute_force_with_and_without_splitting(
    spark, costs, part_turns, fan_in
):
    rows = random_turns(seed=part_turns, conversations=300)
    rows += rows[::9]
    turns_df = with_conflicting_columns(table(spark, TURN_DDL, rows)).selectExpr(
        "*", "0 AS part", "0 AS before", "0 AS turns"
    )
    repaired_df = repair.repair_conversations(turns_df, costs, part_turns, fan_in)
    assert merge_conversation_parts(repaired_df) == brute_force_repair(rows, costs)


def test_repair_matches_hand_computed_example(spark):
    long_answer = generate_text(1, 150_000)
    rows = [
        (1, 0, "system", "Be brief."),
        *[(1, 1, "user", "Hi?")] * 2,
        (1, 4, "user", long_answer),
    ]
    rows += [(1, 5, "user", "And"), (2, 0, "assistant", "Alone.")]
    repaired_df = repair.repair_conversations(table(spark, TURN_DDL, rows))
    assert merge_conversation_parts(repaired_df) == {
        1: (
            2,
            0,
            1,
            1,
            3,
            5,
            "KKDRD",
            [("system", "Be brief."), ("user", "Hi?"), ("assistant", long_answer)],
        ),
        2: (0, 0, 0, 0, 0, 2, "D", []),
    }
    assert get_executed_plan(repaired_df).count("Exchange") == 1
    assert repair.repair_conversations(table(spark, TURN_DDL, [])).isEmpty()


def test_skewed_conversation_is_not_collected_into_one_group(spark, configure):
    configure({MAX_GROUP_ROWS: 200})
    rng = random.Random(2)
    rows = [
        (0, turn, rng.choice(["user", "assistant"]), f"Line {rng.randrange(5000)}.")
        for turn in range(2000)
    ]
    turns_df = table(
        spark,
        TURN_DDL,
        [*rows, *[(0, 700, "user", "Again?")] * 1000, *random_turns(3, 20)],
    )
    parts_df = repair.repair_conversations(turns_df, part_turns=100, fan_in=4)
    assert merge_conversation_parts(parts_df) == merge_conversation_parts(
        repair.repair_conversations(turns_df, part_turns=10_000)
    )
    assert parts_df.filter("conv_id = 0").count() == 31


@pytest.mark.parametrize("modulus", [2**61 - 1, 3, 1])
def test_prefixes_compare_lexicographically_despite_hash_collisions(
    monkeypatch, modulus
):
    monkeypatch.setattr(audits, "_MODULUS", modulus)
    rng, nodes = random.Random(4), {(): Prefix()}
    while len(nodes) < 250:
        parent = rng.choice(list(nodes)[-4:])
        symbol = rng.randrange(3)
        nodes.setdefault((*parent, symbol), Prefix(nodes[parent], symbol))
    assert all(node.symbols() == list(symbols) for symbols, node in nodes.items())
    assert all(
        (nodes[left] < nodes[right]) == (left < right)
        for left, right in product(nodes, repeat=2)
    )


def test_rejects_zero_insert_cost():
    with pytest.raises(ValueError, match="must cost something"):
        EditCosts(insert=0)


def test_rejects_fan_in_below_two(spark):
    with pytest.raises(ValueError, match="at least two parts"):
        repair.repair_conversations(table(spark, TURN_DDL, []), fan_in=1)
