"""DuckDB SQL reference queries for :mod:`rolebook.plans.loads`."""

from rolebook.plans.shared_sql import (
    CHUNK_COUNT_CTES,
    CHUNKS_CTE,
    CONTACT_SELECT_LIST,
    IN_CHUNK,
    LOADED_CTES,
    REJECT_REASON,
    ROLES,
    fits,
    select_loaded_rows,
)

BUILD_CONTACT_MASTER = select_loaded_rows("true")
LOAD_POLICY_HOLDER = select_loaded_rows("table_name = 't_policy_holder'")
LOAD_INSURED_LIST = select_loaded_rows("table_name = 't_insured_list'")
LOAD_CONTRACT_BENE = select_loaded_rows("table_name = 't_contract_bene'")
LOAD_POLICY_HOLDER_LOG = select_loaded_rows("table_name = 't_policy_holder_log'")
LOAD_INSURED_LIST_LOG = select_loaded_rows("table_name = 't_insured_list_log'")
LOAD_CONTRACT_BENE_LOG = select_loaded_rows("table_name = 't_contract_bene_log'")
LOAD_BETWEEN_DATABASES = LOAD_POLICY_HOLDER

QUARANTINED_CONTACTS = f"""
WITH {LOADED_CTES}
SELECT table_name, row_id, list_id, policy_id, address_id, {REJECT_REASON} AS reason, count(*) AS contact_rows
FROM cleaned
WHERE NOT ({fits()})
GROUP BY ALL"""

LOAD_TABLE_BY_NAME = f"""
WITH {CHUNK_COUNT_CTES}
SELECT table_name, role_type, count(*) AS chunks, count(*) FILTER (rows_rejected > 0) AS failed_chunks,
       sum(rows_ok)::BIGINT AS rows_written, sum(rows_rejected)::BIGINT AS rows_quarantined,
       coalesce(sum(rows_ok) FILTER (rows_rejected = 0), 0)::BIGINT AS rows_counted
FROM chunk_counts
GROUP BY ALL"""

RESUME_STOPPED_LOAD = f"""
WITH {LOADED_CTES}, {CHUNKS_CTE},
timed AS (
    SELECT *, CASE WHEN row_number() OVER (ORDER BY start_seq) <= count(*) OVER () // 2
                   THEN TIMESTAMP '2025-01-01' ELSE TIMESTAMP '2025-01-02' END AS load_time
    FROM chunks WHERE table_name = 't_insured_list')
SELECT {CONTACT_SELECT_LIST}
FROM (SELECT r.* REPLACE (load_time AS insert_timestamp, load_time AS update_timestamp)
      FROM loaded r JOIN timed c ON {IN_CHUNK})"""

RETRY_FAILED_CHUNKS = f"""
WITH {CHUNK_COUNT_CTES}
SELECT start_seq, end_seq, rows_ok AS rows_before, count(*) FILTER ({fits(2)}) AS rows_after,
       count(*) FILTER (NOT ({fits(2)})) AS rows_still_rejected
FROM chunk_counts c JOIN cleaned r ON {IN_CHUNK}
WHERE c.table_name = 't_insured_list' AND rows_rejected > 0
GROUP BY ALL"""

STAGE_SOURCE_TABLES = " UNION ALL ".join(
    f"SELECT '{name}' AS table_name, count(*) AS row_count, count(*) - count({key}) AS null_keys, "
    f"count(DISTINCT {key}) AS distinct_keys, max({scn})::BIGINT AS max_scn FROM {name}"
    for name, key, scn in (
        *((name, "list_id", "scn") for name in ROLES),
        *((f"{name}_log", "log_id", "scn") for name in ROLES),
        ("t_contract_master", "policy_id", "NULL"),
        ("t_policy_change", "policy_chg_id", "NULL"),
        ("t_address", "address_id", "NULL"),
    )
)
