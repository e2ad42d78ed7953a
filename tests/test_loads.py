import hashlib
import logging
from datetime import date

import pytest
from hypothesis import given
from hypothesis import settings as hypothesis_settings
from hypothesis import strategies as st

from rolebook.jobs.load import LoadJob, load_table, rebuild
from rolebook.operators.chunks import ChunkPlan
from rolebook.schemas import INDEXED_COLUMNS, POLICY_HOLDER
from tests.support import (
    EFFECTIVE_CHANGE,
    IN_FORCE_POLICY,
    NOON,
    to_multiset,
    contact,
    list_table_files,
    get_executed_plan,
    make_df,
    logged,
    make_party,
    values,
)


def test_failed_chunk_loads_valid_rows_and_does_not_block_other_chunks(source, target):
    holders = [
        make_party(5, name="林" * 100),
        make_party(14, name="林" * 101, mobile_tel="1" * 41),
        make_party(15),
        make_party(40),
    ]
    job = LoadJob.plan(
        source(t_policy_holder=holders, **IN_FORCE_POLICY),
        target,
        [POLICY_HOLDER],
        chunk_size=10,
    )
    job.run(NOON)

    assert values(target.read(), "list_id") == [5, 15, 40]
    assert values(target.quarantine(), "table_name", "range_key", "reason") == [
        ("t_policy_holder", 14, "too_long: name, mobile_tel")
    ]
    assert values(
        job.chunk_report(),
        "start_seq",
        "end_seq",
        "rows_ok",
        "rows_rejected",
        "status",
        "return_code",
    ) == [
        (5, 15, 1, 1, "FAILED", -999),
        (15, 25, 1, 0, "OK", None),
        (35, 45, 1, 0, "OK", None),
    ]
    assert job.table_report().collect() == [("t_policy_holder", 1, 4, 1, 3, 1, 2)]
    with pytest.raises(RuntimeError, match="started before"):
        job.run(NOON)


def test_supports_full_int64_key_range(source, target):
    min_key, max_key = -(2**63), 2**63 - 1
    job = LoadJob.plan(
        source(
            t_policy_holder=[make_party(min_key), make_party(max_key)],
            **IN_FORCE_POLICY,
        ),
        target,
        [POLICY_HOLDER],
    )
    job.run(NOON)
    last_start = min_key + (max_key - min_key) // 100_000 * 100_000
    assert values(job.chunk_report(), "start_seq", "end_seq") == [
        (min_key, min_key + 100_000),
        (last_start, None),
    ]
    assert values(target.read(), "list_id") == [min_key, max_key]


@hypothesis_settings(database=None)
@given(st.integers(-(2**63), 2**62), st.integers(0, 500), st.integers(1, 60))
def test_chunks_cover_key_range_without_gaps_or_overlaps(min_key, key_span, chunk_size):
    plan = ChunkPlan(POLICY_HOLDER, min_key, min_key + key_span, chunk_size)
    ranges = list(plan.ranges())
    assert len(ranges) == plan.chunks
    assert ranges[0][0] == min_key and ranges[-1][0] <= plan.max_key < ranges[-1][1]
    assert all(end == start for (_, end), (start, _) in zip(ranges, ranges[1:]))
    midpoint = plan.chunks // 2
    assert [
        *plan.limited_to(range(midpoint)).ranges(),
        *plan.limited_to(range(midpoint, plan.chunks)).ranges(),
    ] == ranges


def test_key_bounds_and_filters_are_pushed_down(source, configure):
    configure({"spark.sql.maxMetadataStringLength": 1000})
    tables = source(
        t_policy_holder=[make_party(5), make_party(70)],
        t_policy_holder_log=[logged(8)],
        **IN_FORCE_POLICY,
        **EFFECTIVE_CHANGE,
    )
    plan = get_executed_plan(tables.extract(tables.plan_chunks()))
    for pushed_filter in (
        "LessThanOrEqual(list_id,70)",
        "GreaterThanOrEqual(log_id,8)",
        "EqualTo(last_cmt_flg,Y)",
    ):
        assert pushed_filter in plan
    assert (
        plan.count("EqualTo(liability_state,0)")
        == plan.count("EqualTo(policy_chg_status,2)")
        == 1
    )


def test_load_table_ignores_case_and_rejects_non_party_tables(source, target, caplog):
    tables = source(t_insured_list=[make_party(1)], **IN_FORCE_POLICY)
    with pytest.raises(ValueError, match="not a party table"):
        load_table(tables, target, "t_address", NOON)
    assert target.read().isEmpty()

    with caplog.at_level(logging.INFO, "rolebook"):
        assert (
            load_table(tables, target, "T_Insured_LIST", NOON).first().rows_written == 1
        )
    assert f"loaded t_insured_list into {target.name} in" in caplog.text


def test_rebuild_is_idempotent_and_creates_primary_key_and_indexes(
    spark, source, target
):
    tables = source(
        t_policy_holder=[
            make_party(1, email="a@x.example"),
            make_party(2, name="n" * 301),
        ],
        **IN_FORCE_POLICY,
    )
    target.append(
        make_df(spark, "stored_contacts", [contact(8, email="a@x.example"), contact(8)])
    )
    assert (1, 2, 1, 1, 0, True) in rebuild(tables, target, NOON).collect()
    first_run_rows = to_multiset(target.read().collect())

    assert (1, 1, 1, 1, 0, True) in rebuild(tables, target, NOON).collect()
    assert to_multiset(target.read().collect()) == first_run_rows
    assert values(target.quarantine(), "list_id") == [2]
    assert target.has_primary_key() and target.indexed_columns() == list(
        INDEXED_COLUMNS
    )
    assert values(target.find("email", "a@x.example"), "list_id") == [1]


def test_rebuild_compresses_data_and_index_files(source, target):
    names = [hashlib.sha512(b"%d" % key).hexdigest() for key in range(5000)]
    holders = [make_party(key, name=name) for key, name in enumerate(names)]
    rebuild(source(t_policy_holder=holders, **IN_FORCE_POLICY), target, NOON)
    assert (
        values(target.read(), "name")
        == values(target.index("policy_id").rows(), "name")
        == sorted(names)
    )
    assert max(file.stat().st_size for file in list_table_files(target)) < 0.75 * sum(
        map(len, names)
    )
