"""Tests for the source data audits, using hand-computed expected results."""

from datetime import timedelta

from rolebook.operators import keys
from rolebook.plans import audits, maintenance
from rolebook.session import overridden
from tests.support import (
    EFFECTIVE_CHANGE,
    IN_FORCE_POLICY,
    NOON,
    contact,
    event,
    logged,
    measured_reading,
    make_party,
)


def policies(*id_state_pairs):
    return [
        {"policy_id": key, "liability_state": state} for key, state in id_state_pairs
    ]


def addresses(*id_text_pairs):
    return [{"address_id": key, "address_1": text} for key, text in id_text_pairs]


def test_row_is_skipped_only_when_range_key_is_null(spark, extracts):
    duplicate_row = make_party(None, row_id="a", scn=None, policy_id=None)
    source_dir = extracts(
        t_insured_list=[
            duplicate_row,
            duplicate_row,
            make_party(row_id="b", scn=None),
            make_party(0, scn=0),
        ],
        t_insured_list_log=[
            logged(row_id="c", list_id=None, last_cmt_flg="N"),
            logged(None, row_id="d"),
        ],
    )
    assert sorted(audits.null_key_rows(spark, source_dir).collect()) == [
        ("t_insured_list", "a", "list_id", None, "skipped", 2),
        ("t_insured_list", "a", "scn", None, "skipped", 2),
        ("t_insured_list", "b", "scn", 1, "zero_filled", 1),
        ("t_insured_list_log", "c", "list_id", 1, "zero_filled", 1),
        ("t_insured_list_log", "d", "log_id", 1, "skipped", 1),
    ]


def test_key_conflicts_count_loaded_rows_and_compare_cleansed_values(spark, extracts):
    source_dir = extracts(
        t_policy_holder=[
            make_party(1, row_id="a", email="A@x "),
            make_party(2, address_id=7),
            make_party(3),
            make_party(3, name="n" * 301),
        ],
        t_policy_holder_log=[
            logged(row_id="a", email="a@x"),
            logged(list_id=None),
            logged(list_id=None, name=""),
        ],
        t_insured_list=[make_party(3)],
        t_address=addresses((7, "Elm"), (7, " Elm")),
        **IN_FORCE_POLICY,
        **EFFECTIVE_CHANGE,
    )
    assert sorted(audits.load_key_conflicts(spark, source_dir).collect()) == [
        (1, 0, 0, 2, 2, True),
        (1, 1, 1, 1, 2, False),
        (1, 2, 2, 0, 1, False),
    ]


def test_explain_duplicate_keys_keeps_task_memory_below_input_size(spark):
    row_count, address_length = 200_000, 1000
    validated_df = spark.range(row_count, numPartitions=1).selectExpr(
        "1 AS role_type",
        "if(id < 4, id DIV 2, id) AS list_id",
        "if(id = 0, 't_policy_holder_log', 't_policy_holder') AS table_name",
        "string(id) AS row_id",
        "if(id = 2, 'x', NULL) AS name",
        "if(id = 3, 'x', NULL) AS certi_code",
        f"repeat('a', {address_length}) AS address_1",
        *(f"string(NULL) AS {name}" for name in ("mobile_tel", "email", "reason")),
    )
    with overridden(
        spark, {"spark.sql.shuffle.partitions": 32, "spark.sql.adaptive.enabled": False}
    ):
        with measured_reading(spark) as metrics:
            conflicts = sorted(keys.explain_duplicate_keys(validated_df).collect())
    assert conflicts == [(1, 0, 1, 1, 2, False), (1, 1, 2, 0, 2, True)]
    assert metrics.task_memory < row_count * address_length / 2


def test_load_funnel_assigns_first_matching_outcome_and_counts_join_fanout(
    spark, extracts
):
    excluded_rows = [
        make_party(None, policy_id=9),
        make_party(policy_id=None),
        make_party(policy_id=9),
        make_party(policy_id=2),
    ]
    source_dir = extracts(
        t_policy_holder=[
            *excluded_rows,
            make_party(address_id=7),
            make_party(address_id=8, name="n" * 301),
        ],
        t_policy_holder_log=[
            logged(None, last_cmt_flg="N"),
            logged(last_cmt_flg=None, policy_chg_id=9),
            logged(list_id=None),
        ],
        t_contract_master=policies((1, 0), (1, 0), (1, 3), (2, None), (None, 0)),
        t_address=addresses((7, "a"), (7, "a"), (7, None)),
        **EFFECTIVE_CHANGE,
    )
    assert sorted(audits.load_funnel(spark, source_dir).collect()) == [
        ("t_policy_holder", "no_good_parent", 1, 0),
        ("t_policy_holder", "no_parent", 2, 0),
        ("t_policy_holder", "null_key", 1, 0),
        ("t_policy_holder", "selected", 2, 2 * 3 + 2),
        ("t_policy_holder_log", "not_last_commit", 1, 0),
        ("t_policy_holder_log", "null_key", 1, 0),
        ("t_policy_holder_log", "selected", 1, 1),
    ]


def test_non_null_foreign_key_must_match_exactly_one_row(spark, extracts):
    duplicate_row = make_party(policy_id=2, address_id=7)
    source_dir = extracts(
        t_contract_bene=[duplicate_row, duplicate_row, make_party(policy_id=None)],
        t_contract_bene_log=[logged(policy_chg_id=5, last_cmt_flg="N")],
        t_contract_master=policies((1, 3), (2, 0), (2, 0), (None, 0), (None, 0)),
    )
    assert sorted(audits.broken_references(spark, source_dir).collect()) == [
        ("t_contract_bene", "address_id", 7, "missing", 0, 2),
        ("t_contract_bene", "policy_id", 2, "repeated", 2, 2),
        ("t_contract_bene_log", "policy_chg_id", 5, "missing", 0, 1),
    ]


def test_cleansing_impact_classifies_values_by_first_matching_effect(spark, extracts):
    source_dir = extracts(
        t_policy_holder=[
            make_party(email=text)
            for text in (None, "", "\x00 ", " A", "a\t", "a\t", "É", "\u00a0a")
        ],
        t_contract_bene_log=[logged(email=None), logged(email="")],
        t_address=addresses((1, "ELM"), (1, " ELM"), (None, "\u3000")),
    )
    assert sorted(audits.cleansing_impact(spark, source_dir).collect()) == [
        ("t_address", "trimmed", 1, 1),
        ("t_address", "unchanged", 2, 2),
        ("t_contract_bene_log", "absent", 1, 0),
        ("t_contract_bene_log", "suppressed", 1, 1),
        ("t_policy_holder", "absent", 1, 0),
        ("t_policy_holder", "blanked", 2, 2),
        ("t_policy_holder", "lowered", 1, 1),
        ("t_policy_holder", "trimmed", 2, 1),
        ("t_policy_holder", "trimmed_and_lowered", 1, 1),
        ("t_policy_holder", "unchanged", 1, 1),
    ]


def test_column_profile_measures_bytes_and_code_points_and_includes_empty_tables(
    spark, extracts
):
    source_dir = extracts(
        t_insured_list=[
            make_party(name=text)
            for text in (None, "", "\t", "\u3000", "𠀀𠀀", "abc\x7f", "abc\x7f")
        ]
    )
    profile = {
        row[:2]: row[2:]
        for row in audits.source_column_profile(spark, source_dir).collect()
    }
    assert len(profile) == 25
    assert profile["t_insured_list", "name"] == (7, 1, 2, 2, 5, 8, 4)
    assert profile["t_insured_list", "email"] == (7, 7, 0, 0, 0, None, None)
    assert profile["t_address", "address_1"] == (0, 0, 0, 0, 0, None, None)


def test_commit_flag_audit_requires_exactly_one_flag_on_last_log_row(spark, extracts):
    flags_by_list_id = {
        1: [(1, "N"), (2, "Y"), (2, "N"), (None, "Y")],
        2: [(3, "y"), (4, "Y "), (5, None)],
        3: [(6, "Y"), (7, "Y")],
        4: [(8, "Y"), (9, "N")],
        None: [(10, "N")],
    }
    rows = [
        logged(log_id, list_id=key, last_cmt_flg=flag)
        for key, entries in flags_by_list_id.items()
        for log_id, flag in entries
    ]
    source_dir = extracts(
        t_insured_list_log=[*rows, *rows, logged(policy_chg_id=None, last_cmt_flg="N")]
    )
    assert sorted(audits.commit_flag_audit(spark, source_dir).collect()) == [
        (2, 1, 2, "none_flagged", 3, 0, 5),
        (2, 1, 3, "several_flagged", 2, 2, 7),
        (2, 1, 4, "not_last", 2, 1, 9),
    ]


def test_missed_feed_events_reports_inserts_updates_and_deletes_but_not_scn_only_changes(
    spark, extracts
):
    before_feed, last_commit, after_feed = (
        NOON + timedelta(minutes=minutes) for minutes in (-1, 60, 61)
    )
    source_dir = extracts(
        change_feed=[
            event(11, list_id=1, name="renumbered"),
            event(12, list_id=2, name="old"),
            event(13, list_id=3, name="its delete was lost"),
            event(14, list_id=4, op_type="DELETE"),
            event(15, list_id=5, op_type="DELETE", minutes=60),
        ],
        t_policy_holder=[
            make_party(1, name="renumbered", scn=99, update_time=NOON),
            make_party(2, name="its last update was lost", scn=20),
            make_party(5, name="its second insert was lost", scn=21),
            make_party(6, name="its insert was lost", scn=22, update_time=NOON),
            make_party(
                7, name="its only update was lost", scn=None, update_time=last_commit
            ),
            make_party(
                8, name="renumbered without an event", scn=99, update_time=before_feed
            ),
            make_party(9, name="not captured yet", scn=99, update_time=after_feed),
            make_party(None, update_time=NOON),
        ],
    )
    assert sorted(audits.missed_feed_events(spark, source_dir).collect()) == [
        (1, 2, "missed_change", 12, 12, 20),
        (1, 3, "missed_delete", 13, 13, None),
        (1, 5, "missed_change", 15, 15, 21),
        (1, 6, "no_event", None, None, 22),
        (1, 7, "no_event", None, None, None),
    ]


def test_reconciliation_compares_distinct_payloads_and_ignores_scn(spark, extracts):
    source_dir = extracts(
        t_policy_holder=[
            make_party(0),
            make_party(1, email=" A@x"),
            make_party(2, name="Ana"),
            make_party(3, name="n" * 301),
            make_party(4, policy_id=2),
        ],
        stored_contacts=[
            *[contact(1, email="a@x", scn=1)] * 2,
            contact(2, name="Ana"),
            contact(2),
            contact(3),
        ],
        **IN_FORCE_POLICY,
    )
    assert sorted(
        maintenance.reconcile_stored_contacts(spark, source_dir).collect()
    ) == [
        (1, 0, "missing", 1, 0),
        (1, 1, "same", 1, 2),
        (1, 2, "different", 1, 2),
        (1, 3, "surplus", 0, 1),
    ]
