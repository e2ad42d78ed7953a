from datetime import datetime, timedelta

import pytest

from rolebook.jobs import upkeep
from rolebook.plans.scratch import copy_stored_target
from tests.awkward import generate_edge_case_tables
from tests.support import (
    EFFECTIVE_CHANGE,
    IN_FORCE_POLICY,
    NOON,
    to_multiset,
    contact,
    event,
    logged,
    make_party,
    count_rows_on_disk,
    values,
)

EARLIER_TIMESTAMP = datetime(2023, 1, 1)

JOBS = {
    "top up": lambda source, target, now: upkeep.load_increment(source, target, now),
    "reload a role": lambda source, target, now: upkeep.reload_role(
        source, target, 2, NOON
    ),
    "deduplicate": lambda source, target, now: upkeep.deduplicate(target),
    "merge logs": lambda source, target, now: upkeep.merge_logs(source, target, now),
    "apply feed": lambda source, target, now: upkeep.apply_feed(
        *source.tables("change_feed", "t_address"), target, now
    ),
    "refresh": lambda source, target, now: upkeep.refresh_addresses(
        source.table("t_address"), target, now
    ),
    "purge": lambda source, target, now: upkeep.purge_lapsed_policies(
        source.table("t_contract_master"), target
    ),
}


@pytest.mark.parametrize("job", JOBS.values(), ids=JOBS)
def test_job_is_idempotent_for_table_and_quarantine(source, job):
    tables = source(**generate_edge_case_tables(seed=5))
    target = copy_stored_target(tables)

    def collect_rows():
        return to_multiset(
            target.traced(with_quarantine=True).drop("segment", "position").collect()
        )

    initial_rows = collect_rows()
    job(tables, target, NOON)
    rows_after_first_run = collect_rows()
    job(tables, target, NOON + timedelta(days=1))
    assert initial_rows != rows_after_first_run == collect_rows()


def test_small_update_writes_only_changed_rows(source):
    tables = source(
        stored_contacts=[
            contact(key, address_id=key, address_1="old", email="a@x")
            for key in range(1, 3001)
        ],
        t_address=[
            {"address_id": key, "address_1": "old" if key % 1000 else "new"}
            for key in range(1, 3001)
        ],
        change_feed=[
            event(11, list_id=5, email="b@x"),
            event(12, list_id=2500, op_type="DELETE"),
        ],
    )
    target = copy_stored_target(tables)
    target.create_index("email")
    initial_count = count_rows_on_disk(target)

    # Each added or removed row version writes one table row and one index row. Each write also adds one bounds row.
    assert (
        upkeep.refresh_addresses(tables.table("t_address"), target, NOON).count() == 3
    )
    assert count_rows_on_disk(target) == initial_count + 6 * 2 + 1
    upkeep.apply_feed(*tables.tables("change_feed", "t_address"), target, NOON)
    assert count_rows_on_disk(target) == initial_count + 9 * 2 + 2
    assert target.find("email", "a@x").count() == 2998


@pytest.mark.parametrize(
    ("job", "gone", "new"), [("merge logs", 2, 2), ("purge", 1, 0)]
)
def test_merge_and_purge_write_only_affected_rows_and_nothing_on_rerun(
    source, job, gone, new
):
    stored_rows = [
        contact(key, email="a@x", policy_id=2 if key == 9 else 1)
        for key in (7, *range(1, 3001))
    ]
    log_rows = [
        logged(1, list_id=key, scn=scn, email="b@x")
        for key, scn in [(5, 11), (6, 9), (4000, 1)]
    ]
    tables = source(
        stored_contacts=stored_rows,
        t_policy_holder_log=log_rows,
        **IN_FORCE_POLICY,
        **EFFECTIVE_CHANGE,
    )
    target = copy_stored_target(tables)
    target.create_index("email")
    initial_count = count_rows_on_disk(target)

    JOBS[job](tables, target, NOON)
    count_after_first_run = count_rows_on_disk(target)
    JOBS[job](tables, target, NOON)
    assert (
        initial_count
        < count_after_first_run
        == count_rows_on_disk(target)
        < initial_count + 10
    )
    assert (
        values(target.index("email").rows(), "email")
        == ["a@x"] * (len(stored_rows) - gone) + ["b@x"] * new
    )


def test_merge_upserts_records_with_primary_key_enforced(source):
    log_rows = [logged(1, list_id=key, scn=11, name="logged") for key in (2, 3, 3)]
    tables = source(
        stored_contacts=[contact(1), contact(2)],
        t_policy_holder_log=log_rows,
        **EFFECTIVE_CHANGE,
    )
    target = copy_stored_target(tables)
    assert target.add_primary_key().added
    merged_rows = values(
        upkeep.merge_logs(tables, target, NOON), "list_id", "action", "name"
    )
    assert merged_rows == [
        (1, "unchanged", None),
        (2, "updated", "logged"),
        (3, "inserted", "logged"),
    ]
    assert target.quarantine().isEmpty() and values(
        target.taken_keys(target.read()), "list_id"
    ) == [1, 2, 3]


def test_high_water_marks_advance_per_role_with_loaded_rows(source):
    tables = source(
        stored_contacts=[contact(1, scn=5)],
        t_policy_holder=[
            make_party(2, scn=5),
            make_party(3, scn=6),
            make_party(4, scn=9, name="n" * 301),
        ],
        t_insured_list=[make_party(5, scn=1), make_party(6, scn=None)],
        **IN_FORCE_POLICY,
    )
    target = copy_stored_target(tables)
    assert upkeep.get_high_water_marks(target) == {1: 5, 2: 0, 3: 0}
    assert values(upkeep.load_increment(tables, target, NOON), "list_id") == [3, 5]
    assert upkeep.get_high_water_marks(target) == {1: 6, 2: 1, 3: 0}
    assert values(target.quarantine(), "list_id") == [4]


def test_deduplication_keeps_latest_row_and_quarantines_dropped_rows(source):
    latest_row = contact(1, scn=9, name="new")
    target = copy_stored_target(
        source(
            stored_contacts=[
                latest_row,
                latest_row,
                contact(1, scn=None, name="old"),
                contact(0),
                contact(2),
            ]
        )
    )
    assert values(upkeep.deduplicate(target), "list_id", "name", "rows_dropped") == [
        (1, "new", 2),
        (2, None, 0),
    ]
    assert values(target.quarantine(), "name", "reason") == [
        (None, "lost_record_id"),
        ("new", "superseded"),
        ("old", "superseded"),
    ]
    count_after_first_run = count_rows_on_disk(target)
    assert values(upkeep.deduplicate(target), "list_id", "rows_dropped") == [
        (1, 0),
        (2, 0),
    ]
    assert count_rows_on_disk(target) == count_after_first_run
    assert target.add_primary_key().added


def test_merge_keeps_stored_row_on_scn_tie_and_preserves_insert_timestamp(source):
    tables = source(
        stored_contacts=[
            contact(key, scn=5, name="stored", insert_timestamp=EARLIER_TIMESTAMP)
            for key in (0, 1, 2)
        ],
        t_policy_holder_log=[
            logged(1, list_id=key, scn=scn, name="logged")
            for key, scn in [(1, 5), (2, 6), (3, 1), (None, 9)]
        ],
        **EFFECTIVE_CHANGE,
    )
    target = copy_stored_target(tables)
    assert values(
        upkeep.merge_logs(tables, target, NOON),
        "list_id",
        "action",
        "name",
        "insert_timestamp",
    ) == [
        (1, "unchanged", "stored", EARLIER_TIMESTAMP),
        (2, "updated", "logged", EARLIER_TIMESTAMP),
        (3, "inserted", "logged", NOON),
    ]
    assert values(target.quarantine(), "name", "reason") == [
        ("logged", "lost_record_id"),
        ("stored", "lost_record_id"),
    ]


def test_apply_feed_skips_invalid_and_stale_events(source):
    tables = source(
        stored_contacts=[
            contact(key, scn=10, name="stored") for key in (1, 1, 2, 2, 3)
        ],
        change_feed=[
            event(10, list_id=1, name="stale"),
            event(11, list_id=2, name="fits"),
            event(12, list_id=2, name="n" * 301),
            event(13, list_id=3, op_type="DELETE"),
            event(14, list_id=None),
            event(15, list_id=1, op_type="MERGE"),
        ],
    )
    target = copy_stored_target(tables)
    upkeep.apply_feed(*tables.tables("change_feed", "t_address"), target, NOON)
    assert values(target.read(), "list_id", "name") == [
        (1, "stored"),
        (1, "stored"),
        (2, "fits"),
    ]
    assert values(target.quarantine(), "range_key", "reason") == [
        (12, "too_long: name"),
        (14, "no_key"),
        (15, "unknown_op"),
    ]


def test_refresh_updates_only_changed_addresses_and_reports_overlong_values(
    spark, source
):
    addresses_by_id = {1: " old ", 2: "new", 3: "路" * 201}
    tables = source(
        stored_contacts=[
            contact(
                key or 9,
                address_id=key,
                address_1="old",
                update_timestamp=EARLIER_TIMESTAMP,
            )
            for key in (1, 2, 3, 4, None)
        ],
        t_address=[
            {"address_id": key, "address_1": address}
            for key, address in addresses_by_id.items()
        ],
    )
    target = copy_stored_target(tables)
    upkeep.refresh_addresses(tables.table("t_address"), target, NOON)
    assert values(target.read(), "list_id", "address_1", "update_timestamp") == [
        (1, "old", EARLIER_TIMESTAMP),
        (2, "new", NOON),
        (3, "old", EARLIER_TIMESTAMP),
        (4, None, NOON),
        (9, "old", EARLIER_TIMESTAMP),
    ]
    assert values(
        spark.read.parquet(f"{target.records}/refused_addresses/*"), "address_id"
    ) == [3]


def test_purge_keeps_rows_of_in_force_policies_without_duplicating_them(source):
    policies = [
        {"policy_id": policy_id, "liability_state": state}
        for policy_id, state in [(1, 0), (1, 0), (1, 3), (2, None)]
    ]
    tables = source(
        stored_contacts=[
            contact(policy_id or 9, policy_id=policy_id)
            for policy_id in (1, 2, 3, None)
        ],
        t_contract_master=policies,
    )
    target = copy_stored_target(tables)
    upkeep.purge_lapsed_policies(tables.table("t_contract_master"), target)
    assert values(target.read(), "list_id") == [1]
    assert values(target.quarantine(), "list_id", "reason") == [
        (2, "not_in_force"),
        (3, "policy_missing"),
        (9, "no_policy_id"),
    ]


def test_reload_clears_role_without_source_rows(source):
    tables = source(stored_contacts=[contact(1), contact(2, role_type=3)])
    target = copy_stored_target(tables)
    upkeep.reload_role(tables, target, 3, NOON)
    assert values(target.read(), "role_type") == [1]
    with pytest.raises(ValueError, match="not a role"):
        upkeep.reload_role(tables, target, 4, NOON)
