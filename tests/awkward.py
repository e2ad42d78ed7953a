"""Synthetic extracts sampled from small pools of edge-case values, so that ties, duplicates and nulls are frequent."""

import random
from datetime import datetime, timedelta

from rolebook.schemas import CURRENT_TABLES, INDEXED_COLUMNS, LOG_TABLES

NAMES = [
    "Ana Vel",
    "ANA VEL",
    "Vel, Ana",
    " ana\u3000vel\t",
    "Bo Kim",
    "林小明",
    "",
    " ,",
    "x" * 300,
    "林" * 101,
    "y" * 700,
]
CODES = [
    "AB12",
    "ab12",
    "AB13",
    "AB1",
    "AB123",
    "BA12",
    "AB12 ",
    "A林12",
    "𝔸B12",
    "￥B12",
    "",
    " ",
    "Z" * 51,
]
MOBILES = [
    "0911",
    "0911 ",
    "09-11",
    "0922",
    "0933",
    "",
    "\t",
    "\u3000",
    "9" * 40,
    "9" * 41,
]
EMAILS = [
    "a@x.example",
    " A@X.example\r\n",
    "É@x.example\x00",
    "\u00a0b@x.example",
    "b@x.example\u0085",
    " ",
    "e" * 101,
]
ADDRESSES = [
    "1 Elm Rd",
    " 1 Elm Rd\t",
    "１ ELM RD.",
    "2 Oak St\u3000",
    "𠀀路3號",
    "￥路",
    " ",
    "路" * 200,
    "路" * 201,
]

# Timestamps around New York's spring-forward DST transition, around a year boundary, and before the Unix epoch.
_ANCHORS = [
    datetime(2024, 3, 10, 1, 30),
    datetime(2024, 2, 9, 2, 30),
    datetime(2022, 12, 31, 23),
    datetime(1969, 12, 31, 23),
]
_OFFSETS = [timedelta(minutes=30 * step) for step in range(5)] + [
    timedelta(minutes=60, microseconds=1)
]
TIMESTAMPS = [anchor + offset for anchor in _ANCHORS for offset in _OFFSETS]
LAGS = [
    timedelta(minutes=10),
    timedelta(minutes=10, microseconds=1),
    timedelta(microseconds=-1500),
    timedelta(days=3),
]


def generate_edge_case_tables(seed, first_key=-100_000):
    """Generate rows for every table. The only invariants are: rows with the same row ID or event ID are identical,
    request IDs are unique, and the lineage IDs, timestamps and types of a row or event are never null.
    """
    rng = random.Random(seed)
    keys = [
        first_key + offset
        for offset in (
            0,
            1,
            99_999,
            100_000,
            100_001,
            200_000,
            *range(450_000, 450_012),
        )
    ]
    ids = [0, -3, *range(2**53, 2**53 + 10)]

    def sample_nullable(choices, null_rate=0.15):
        return None if rng.random() < null_rate else rng.choice(choices)

    def sample_text(choices):
        """Sample a nullable string, biased toward values within the contact table's length limits."""
        return sample_nullable(
            choices
            if rng.random() < 0.3
            else [value for value in choices if len(value) < 40]
        )

    def with_duplicates(rows):
        rows = rows + rng.choices(rows, k=len(rows) // 4)
        return rng.sample(rows, len(rows))

    def make_record(index):
        return {
            "list_id": sample_nullable(keys, 0.08),
            "policy_id": sample_nullable(ids),
            "name": sample_text(NAMES),
            "certi_code": (
                sample_text(CODES) if rng.random() < 0.6 else f"P{rng.randrange(40)}"
            ),
            "mobile_tel": (
                sample_text(MOBILES) if rng.random() < 0.5 else f"08{rng.randrange(60)}"
            ),
            "email": sample_text(EMAILS),
            "update_time": sample_nullable(TIMESTAMPS),
            "address_id": sample_nullable(ids),
            "row_id": rng.choice("aAé")
            + f"{index}".zfill(rng.choice([3] * 12 + [17, 18])),
            "scn": sample_nullable(range(-1, 9)),
        }

    def make_log_row(index):
        commit_flag = sample_nullable(["Y"] * 9 + ["N", "y", "Y "], 0.05)
        return {
            **make_record(index),
            "log_id": sample_nullable(keys, 0.05),
            "policy_chg_id": sample_nullable(ids, 0.05),
            "last_cmt_flg": commit_flag,
        }

    def make_stored_contact(index):
        row = make_record(index % 20)
        return row | {
            "role_type": rng.choice([1, 1, 1, 2, 2, 3, 3, 7]),
            "list_id": rng.choice([0, *keys[:-5]]),
            "update_time": row["update_time"] and row["update_time"].date(),
            "email": sample_text(EMAILS) if rng.random() < 0.3 else None,
            "address_1": sample_text(ADDRESSES) if rng.random() < 0.3 else None,
            "insert_timestamp": sample_nullable(TIMESTAMPS),
            "update_timestamp": sample_nullable(TIMESTAMPS[:3]),
            "scn": sample_nullable(range(-1, 5)),
            "commit_scn": sample_nullable(range(3)),
        }

    def make_change_event(index):
        commit_time = rng.choice(TIMESTAMPS)
        return make_record(index) | {
            "event_id": index,
            "list_id": sample_nullable(keys[::2], 0.08),
            "table_name": rng.choice(
                [*(table.name for table in CURRENT_TABLES), "t_address"] * 5
                + ["T_ADDRESS", "a/b=", ""]
            ),
            "op_type": rng.choice(
                ["UPDATE"] * 7 + ["INSERT", "DELETE", "DELETE", "update"]
            ),
            "scn": rng.randrange(9),
            "commit_scn": rng.randrange(4),
            "commit_time": commit_time,
            "captured_at": commit_time + rng.choice(LAGS),
            "address_1": sample_text(ADDRESSES),
        }

    def make_lookup_request(index):
        column = sample_nullable([*INDEXED_COLUMNS, "name", " email"], 0.05)
        search_texts = {
            "email": EMAILS,
            "mobile_tel": MOBILES,
            "certi_code": [*CODES[:2], " ", "P7"],
        }.get(column, ADDRESSES)
        return {
            "request_id": index,
            "requested_at": rng.choice(TIMESTAMPS),
            "column_name": column
            and rng.choice([str.lower, str.upper, str.title])(column),
            "search_text": sample_nullable(search_texts),
            "policy_id": sample_nullable(ids),
            "range_start": sample_nullable(TIMESTAMPS),
            "range_end": sample_nullable(TIMESTAMPS[:12]),
        }

    return {
        **{
            table.name: with_duplicates([make_record(index) for index in range(60)])
            for table in CURRENT_TABLES
        },
        **{
            table.name: with_duplicates([make_log_row(index) for index in range(120)])
            for table in LOG_TABLES
        },
        "t_contract_master": with_duplicates(
            [
                {
                    "policy_id": sample_nullable(ids),
                    "liability_state": sample_nullable([0, 0, 0, 1]),
                }
                for _ in ids
            ]
        ),
        "t_policy_change": with_duplicates(
            [
                {
                    "policy_chg_id": sample_nullable(ids),
                    "policy_chg_status": sample_nullable([2, 2, 2, 3]),
                }
                for _ in ids * 2
            ]
        ),
        "t_address": with_duplicates(
            [
                {
                    "address_id": sample_nullable(ids),
                    "address_1": sample_nullable(ADDRESSES),
                }
                for _ in range(18)
            ]
        ),
        "stored_contacts": with_duplicates(
            [make_stored_contact(index) for index in range(120)]
        ),
        "change_feed": with_duplicates(
            [make_change_event(index) for index in range(400)]
        ),
        "lookup_requests": [make_lookup_request(index) for index in range(150)],
    }
