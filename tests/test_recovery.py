from datetime import timedelta

from rolebook.functions.frames import literal_rows
from rolebook.schemas import POLICY_HOLDER, POLICY_HOLDER_LOG
from tests.support import IN_FORCE_POLICY, NOON, get_executed_plan, make_party, values

NEXT_DAY = NOON + timedelta(days=1)
POLICY_HOLDER_TABLES = [POLICY_HOLDER, POLICY_HOLDER_LOG]


def test_retry_scan_prunes_keys_between_chunks(spark, source, configure):
    configure({"spark.sql.maxMetadataStringLength": 2000})
    large_key = 2**63 - 8
    tables = source(
        t_policy_holder=[
            make_party(key)
            for key in (0, 9, 10, 5_000, large_key - 1, large_key, large_key + 7)
        ],
        **IN_FORCE_POLICY,
    )
    retry_chunks_df = literal_rows(
        spark,
        [(POLICY_HOLDER.name, key) for key in (0, large_key)],
        "table_name string, start_seq bigint",
    )
    result_df, _ = tables.read_chunks(
        tables.plan_chunks([POLICY_HOLDER], size=10), only=retry_chunks_df
    )
    assert values(result_df, "list_id") == [0, 9, large_key, large_key + 7]
    executed_plan = get_executed_plan(result_df)
    assert (
        "LessThanOrEqual(list_id,9)" in executed_plan
        and f"GreaterThanOrEqual(list_id,{large_key})" in executed_plan
    )
