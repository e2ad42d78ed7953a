"""Tests for the record history plans, checked against hand-computed results."""

from datetime import date, datetime, timedelta

from rolebook.plans import timelines
from tests.support import NOON, logged, make_party, values

POLICY_CHANGES = [
    {"policy_chg_id": key, "policy_chg_status": status}
    for key, status in [(1, 2), (1, 2), (1, 4), (2, 2), (3, 1)]
]
NON_VERSION_LOG_ROWS = [
    logged(90, name="draft", last_cmt_flg="N"),
    logged(91, name="misflagged", last_cmt_flg="Y "),
    logged(92, name="not effective", policy_chg_id=3),
    logged(None, name="unnumbered"),
]


def hours_after_noon(hours):
    return NOON + timedelta(hours=hours)


def test_history_merges_consecutive_equal_versions_in_update_time_order(
    spark, extracts
):
    first_version = logged(5, name="Ana", email=" A@x")
    folder = extracts(
        t_policy_holder_log=[
            *[
                first_version,
                first_version,
                logged(4, name="Ana", email="a@X", update_time=hours_after_noon(1)),
            ],
            *[
                logged(2, name="Bea", update_time=hours_after_noon(2)),
                logged(3, name="Ana", email="a@x", update_time=hours_after_noon(2)),
            ],
            *[
                logged(6, name="undated", update_time=None),
                logged(7, list_id=None),
                *NON_VERSION_LOG_ROWS,
            ],
        ],
        t_contract_bene_log=[
            logged(1, email="b@x"),
            logged(2, email="c@x", update_time=hours_after_noon(1)),
        ],
        t_policy_change=POLICY_CHANGES,
    )
    history_df = timelines.contact_history(spark, folder)
    assert values(
        history_df, "role_type", "period_no", "name", "email", "valid_from", "valid_to"
    ) == [
        (1, 1, "Ana", "a@x", NOON, hours_after_noon(2)),
        (1, 2, "Bea", None, hours_after_noon(2), hours_after_noon(2)),
        (1, 3, "Ana", "a@x", hours_after_noon(2), None),
        (3, 1, None, None, NOON, None),
    ]


def test_as_of_returns_latest_version_at_end_of_day_and_preserves_nulls(
    spark, extracts
):
    last_second = datetime(2022, 12, 31, 23, 59, 59)
    midnight = datetime(2023, 1, 1)
    folder = extracts(
        t_policy_holder_log=[
            logged(9, name="Ana", email=" A@x", update_time=last_second),
            logged(1, name="lower number", row_id="z", update_time=midnight),
            logged(2, name="lower row", email="b@x", row_id="B", update_time=midnight),
            logged(2, name="Bea", row_id="a", update_time=midnight),
            *NON_VERSION_LOG_ROWS,
        ],
        t_policy_change=POLICY_CHANGES,
    )
    assert values(
        timelines.contacts_as_of(spark, folder), "as_of", "log_id", "name", "email"
    ) == [
        (date(2022, 12, 31), 9, "Ana", "a@x"),
        (date(2023, 12, 31), 2, "Bea", None),
        (date(2024, 12, 31), 2, "Bea", None),
    ]


def test_field_changes_are_ordered_by_log_id_not_update_time(spark, extracts):
    second_version = logged(
        2,
        row_id="second",
        policy_chg_id=2,
        name="Ana ",
        email="a@x",
        address_id=-7,
        update_time=None,
    )
    third_version = second_version | {
        "log_id": 3,
        "row_id": "third",
        "name": None,
        "update_time": hours_after_noon(-9),
    }
    folder = extracts(
        t_policy_holder_log=[
            logged(1, name="Ana", email="A@X "),
            second_version,
            second_version,
            third_version,
            *NON_VERSION_LOG_ROWS,
        ],
        t_contract_bene_log=[logged(1, email="b@x"), logged(2, email="c@x")],
        t_policy_change=POLICY_CHANGES,
    )
    assert sorted(timelines.contact_field_changes(spark, folder).collect()) == [
        (1, "second", "address_id", 1, 2, 2, None, "-7"),
        (1, "second", "name", 1, 2, 2, "Ana", "Ana "),
        (1, "third", "name", 1, 3, 2, "Ana ", None),
    ]


def test_drift_compares_raw_values_of_latest_log_version_and_latest_current_row(
    spark, extracts
):
    folder = extracts(
        t_policy_holder_log=[
            *[logged(1, name="old"), logged(2, name="Ana"), *NON_VERSION_LOG_ROWS],
            *[logged(3, list_id=2, email="b@x", name="Bea"), logged(4, list_id=3)],
        ],
        t_policy_holder=[
            *[
                make_party(1, name="Ana", scn=0),
                make_party(1, name="unnumbered", scn=None),
            ],
            *[make_party(2, email="B@x", name="Bea", address_id=5), make_party(4)],
        ],
        t_insured_list=[make_party(3)],
        t_policy_change=POLICY_CHANGES,
    )
    assert sorted(timelines.log_current_drift(spark, folder).collect()) == [
        (1, 2, 3, "differs", ["address_id", "email"]),
        (1, 3, 4, "deleted", []),
    ]


def test_holder_edit_matches_bene_changes_within_inclusive_720_hour_window(
    spark, extracts
):
    # The 720-hour window crosses a daylight saving transition in the session time zone.
    edit_time = datetime(2024, 3, 1)
    one_second = timedelta(seconds=1)
    window_end = edit_time + timedelta(hours=720)
    change_times = {
        "at once": edit_time,
        "before": edit_time - one_second,
        "just in": window_end,
        "just out": window_end + one_second,
    }
    same_time_row, *other_rows = (
        logged(row_id=row_id, update_time=change_time)
        for row_id, change_time in change_times.items()
    )
    folder = extracts(
        t_policy_holder_log=[
            logged(1, row_id="z", update_time=edit_time),
            logged(
                2,
                row_id="later",
                mobile_tel=" 09",
                update_time=edit_time,
                policy_chg_id=2,
                list_id=None,
            ),
            *(row | {"update_time": edit_time} for row in NON_VERSION_LOG_ROWS),
        ],
        t_contract_bene_log=[
            *[same_time_row | {"policy_chg_id": 2}] * 2,
            *other_rows,
            same_time_row | {"row_id": "other", "policy_id": 2},
        ],
        t_policy_change=POLICY_CHANGES,
    )
    assert sorted(
        timelines.holder_edit_before_bene_change(spark, folder).collect()
    ) == [
        ("at once", 1, edit_time, "later", edit_time, " 09", True),
        ("before", 1, edit_time - one_second, None, None, None, None),
        ("just in", 1, window_end, "later", edit_time, " 09", False),
        ("just out", 1, window_end + one_second, None, None, None, None),
        ("other", 2, edit_time, None, None, None, None),
    ]
