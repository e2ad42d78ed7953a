"""Tests for the person and policy reports, checked against hand-computed results."""

from datetime import date

from rolebook.plans import parties
from tests.support import to_multiset, contact, make_party

DAY = date(2023, 12, 31)


def test_person_profile_uses_latest_non_blank_value_per_field(spark, extracts):
    rows = [
        contact(scn=9, role_type=3, name=" ", mobile_tel="09 ", policy_id=None),
        contact(scn=5, name="Zoe", mobile_tel="08", update_time=DAY),
        contact(scn=5, name="Éva", policy_id=2),
        contact(scn=None, name="Ωmega", email="a@x"),
    ]
    other_rows = [contact(certi_code=code) for code in ("a1", "\t", None)]
    folder = extracts(
        stored_contacts=[*(row | {"certi_code": "A1"} for row in rows * 2), *other_rows]
    )
    assert sorted(parties.person_profiles(spark, folder).collect()) == [
        ("A1", "Éva", "09 ", "a@x", None, [1, 3], 2, DAY),
        ("a1", None, None, None, None, [1], 1, None),
    ]


def test_shared_value_requires_three_persons_and_counts_all_rows(spark, extracts):
    shared_mobile_rows = [
        contact(certi_code=code, mobile_tel="09", address_1=" ") for code in "AAaB"
    ]
    two_person_rows = [
        contact(certi_code=code, email="a@x") for code in ("A", "B", " ", None)
    ]
    folder = extracts(
        stored_contacts=[
            *shared_mobile_rows,
            contact(mobile_tel="09", role_type=3, policy_id=2),
            *two_person_rows,
        ]
    )
    assert parties.shared_contact_values(spark, folder).collect() == [
        ("mobile_tel", "09", 3, 2, 5, [1, 3])
    ]


def test_completeness_is_aggregated_at_four_grouping_levels(spark, extracts):
    duplicate_row = contact(update_time=DAY, mobile_tel="09", email="a@x")
    undated_rows = [
        contact(certi_code="A", email="\x00"),
        contact(role_type=2, address_1="\u3000"),
    ]
    summary_df = parties.contact_completeness(
        spark, extracts(stored_contacts=[duplicate_row, duplicate_row, *undated_rows])
    )
    assert to_multiset(summary_df.collect()) == to_multiset(
        [
            ("role_year", 1, 2023, 2, 0, 2, 2, 0, 1),
            ("role_year", 1, 0, 1, 1, 0, 0, 0, 0),
            ("role_year", 2, 0, 1, 0, 0, 0, 1, 1),
            ("role", 1, None, 3, 1, 2, 2, 0, 2 / 3),
            ("role", 2, None, 1, 0, 0, 0, 1, 1),
            ("year", None, 2023, 2, 0, 2, 2, 0, 1),
            ("year", None, 0, 2, 1, 0, 0, 1, 0.5),
            ("total", None, None, 4, 1, 2, 2, 1, 0.75),
        ]
    )


def test_policy_reachability_uses_only_holder_contact_details(spark, extracts):
    policy_states = [(1, 0), (1, 0), (1, 2), (2, 0), (3, 0), (4, None), (None, 0)]
    folder = extracts(
        t_contract_master=[
            {"policy_id": key, "liability_state": state} for key, state in policy_states
        ],
        t_policy_holder=[
            *[
                make_party(1, mobile_tel="09"),
                make_party(1, email=" ", address_id=7),
                make_party(None, email="a@x"),
            ],
            *[
                make_party(2, policy_id=2, address_id=8),
                make_party(3, policy_id=2, email="b@x"),
                make_party(4, policy_id=4),
            ],
        ],
        t_insured_list=[make_party(1, email="c@x", address_id=8), make_party(2)],
        t_contract_bene=[make_party(1, policy_id=2)],
        t_address=[
            {"address_id": key, "address_1": address}
            for key, address in [(7, "\n"), (8, None), (8, "Elm")]
        ],
    )
    assert sorted(parties.policy_contact_summary(spark, folder).collect()) == [
        (1, 1, 2, 0, True, False, False),
        (2, 2, 0, 1, False, True, True),
        (3, 0, 0, 0, False, False, False),
    ]


def test_identity_conflicts_compare_normalized_names_and_break_ties_by_sort_order(
    spark, extracts
):
    duplicate_row = make_party(certi_code=" a1", name="Éva Lund")
    folder = extracts(
        t_policy_holder=[
            duplicate_row,
            duplicate_row,
            make_party(certi_code="B2", name="Vel, Ana"),
            make_party(certi_code="C3", name="Al"),
        ],
        t_insured_list=[
            make_party(certi_code="A1", name=name) for name in ("Zoe Lund", " , ", None)
        ],
        t_contract_bene=[
            make_party(certi_code=code, name=name)
            for code, name in [
                ("B2", "VEL\u3000ana"),
                ("C3", "Bo"),
                ("C3", "B O"),
                (" ", "Cy"),
                (" ", "Di"),
            ]
        ],
    )
    assert sorted(parties.identity_conflicts(spark, folder).collect()) == [
        ("A1", 2, 2, "zoelund", 1),
        ("C3", 3, 2, "bo", 2),
    ]


def test_mistyped_codes_match_within_edit_distance_one_excluding_transpositions(
    spark, extracts
):
    codes_by_name = {
        "Ana": ["AB12", "ab12"],
        "Bo": ["XY34", "XY43", "XY3𠀀"],
        "Cy": ["Q", "Q7", ""],
    }
    codes_by_name |= {"B, o!": ["Q", "Q7"], "Di": ["AB13"]}
    folder = extracts(
        t_insured_list=[
            make_party(name=name, certi_code=code)
            for name in codes_by_name
            for code in codes_by_name[name] * 2
        ]
    )
    assert sorted(parties.mistyped_certi_codes(spark, folder).collect()) == [
        ("AB12", "ab12", 0, "ana"),
        ("Q", "Q7", 1, "bo!"),
        ("XY34", "XY3𠀀", 1, "bo"),
    ]


def test_new_holder_details_are_screened_against_other_persons(spark, extracts):
    details = {"mobile_tel": " ", "email": " A@x", "address_id": 7}
    new_holder = make_party(5, row_id="new", certi_code="N", **details)
    existing_details = {"mobile_tel": " ", "email": "a@x"}
    folder = extracts(
        t_policy_holder=[
            new_holder,
            new_holder,
            make_party(1, certi_code="stored", **details),
            make_party(6, **details),
        ],
        t_address=[
            {"address_id": 7, "address_1": address}
            for address in ("Elm", " Elm", "Oak")
        ],
        stored_contacts=[
            *(
                contact(certi_code=code, **existing_details)
                for code in ("N", "n", "B", "B", None)
            ),
            contact(5, role_type=2, certi_code="B", address_1="Elm"),
        ],
    )
    assert sorted(parties.screen_new_holders(spark, folder).collect()) == [
        ("new", "address_1", "Elm", 5, 1, 1, 1),
        ("new", "email", "a@x", 5, 1, 2, 3),
    ]
