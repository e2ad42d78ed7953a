"""Shared SQL fragments for the DuckDB reference queries that accompany each plan.

The queries define the expected results, favor simplicity over scalability, and share no code with the Spark jobs.
Each extract must be registered as a view under its table name.
"""

ROLES = {"t_policy_holder": 1, "t_insured_list": 2, "t_contract_bene": 3}
COLUMN_BYTE_LIMITS = {
    "name": 300,
    "certi_code": 50,
    "mobile_tel": 40,
    "email": 100,
    "address_1": 600,
    "row_id": 18,
}
LOAD_TIME = "TIMESTAMP '2025-01-01 00:00:00'"
CONTACT_SELECT_LIST = (
    "role_type, list_id, policy_id, name, certi_code, mobile_tel, email, update_time, address_id, address_1, "
    "insert_timestamp, update_timestamp, scn, commit_scn, row_id"
)


def trimmed(expr: str) -> str:
    return (
        rf"nullif(regexp_replace({expr}, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '')"
    )


def filled(expr: str) -> str:
    return f"({trimmed(expr)} IS NOT NULL)"


def fits(factor: int = 1) -> str:
    return " AND ".join(
        f"coalesce(strlen({name}), 0) <= {factor * limit}"
        for name, limit in COLUMN_BYTE_LIMITS.items()
    )


def desc_nulls_last(columns: str) -> str:
    return ", ".join(f"{name} DESC NULLS LAST" for name in columns.split(", "))


_OVERSIZED_COLUMNS = ", ".join(
    f"if(strlen({name}) > {limit}, '{name}', NULL)"
    for name, limit in COLUMN_BYTE_LIMITS.items()
)
REJECT_REASON = f"'too_long: ' || nullif(concat_ws(', ', {_OVERSIZED_COLUMNS}), '')"
EMAIL = f"CASE WHEN role_type <> 3 THEN {trimmed('lower(email)')} END"

CURRENT_ROWS = " UNION ALL ".join(
    f"SELECT '{name}' AS table_name, {role} AS role_type, false AS is_log, list_id AS range_key, * FROM {name}"
    for name, role in ROLES.items()
)
LOG_ROWS = " UNION ALL ".join(
    f"SELECT '{name}_log' AS table_name, {role} AS role_type, true AS is_log, log_id AS range_key, * FROM {name}_log"
    for name, role in ROLES.items()
)

# Defines the current_rows, log_rows and parties CTEs.
PARTY_CTES = f"""
current_rows AS ({CURRENT_ROWS}),
log_rows AS ({LOG_ROWS}),
parties AS (SELECT * FROM current_rows UNION ALL BY NAME SELECT * FROM log_rows)"""

# Defines the cleaned (all rows selected by a load) and loaded (rows within the target's byte limits) CTEs.
LOADED_CTES = f"""{PARTY_CTES},
selected AS (
    SELECT p.* FROM current_rows p JOIN t_contract_master m USING (policy_id)
    WHERE m.liability_state = 0 AND p.list_id IS NOT NULL
    UNION ALL BY NAME
    SELECT p.* FROM log_rows p JOIN t_policy_change c USING (policy_chg_id)
    WHERE c.policy_chg_status = 2 AND p.log_id IS NOT NULL AND p.last_cmt_flg = 'Y'),
cleaned AS (
    SELECT table_name, is_log, range_key, role_type, coalesce(list_id, 0) AS list_id, policy_id, name, certi_code,
           mobile_tel, {EMAIL} AS email, update_time::DATE AS update_time, address_id,
           {trimmed("address_1")} AS address_1, {LOAD_TIME} AS insert_timestamp, {LOAD_TIME} AS update_timestamp,
           coalesce(scn, 0) AS scn, coalesce(scn, 0) AS commit_scn, row_id
    FROM selected LEFT JOIN t_address USING (address_id)),
loaded AS (SELECT * FROM cleaned WHERE {fits()})"""

KEY_BOUNDS = " UNION ALL ".join(
    f"SELECT '{name}{suffix}' AS table_name, {role} AS role_type, '{key}' AS key_column, "
    f"coalesce(min({key}), 0) AS min_key, coalesce(max({key}), 0) AS max_key FROM {name}{suffix}"
    for name, role in ROLES.items()
    for suffix, key in (("", "list_id"), ("_log", "log_id"))
)

# Defines the chunks CTE.
CHUNKS_CTE = f"""
chunks AS (
    SELECT *, start_seq + 100000 AS end_seq
    FROM (SELECT table_name, role_type, unnest(generate_series(min_key, max_key, 100000)) AS start_seq
          FROM ({KEY_BOUNDS})))"""
IN_CHUNK = "r.table_name = c.table_name AND r.range_key >= c.start_seq AND r.range_key < c.end_seq"

# Defines the chunk_counts CTE.
CHUNK_COUNT_CTES = f"""{LOADED_CTES}, {CHUNKS_CTE},
chunk_counts AS (
    SELECT c.*, count(range_key) FILTER ({fits()}) AS rows_ok, count(range_key) FILTER (NOT ({fits()})) AS rows_rejected
    FROM chunks c LEFT JOIN cleaned r ON {IN_CHUNK}
    GROUP BY ALL)"""

# Defines the party_events CTE.
PARTY_EVENTS_CTE = f"""
party_events AS (
    SELECT * FROM (SELECT DISTINCT * FROM change_feed)
    JOIN (VALUES {", ".join(map(str, ROLES.items()))}) roles(table_name, role_type) USING (table_name)
    WHERE list_id IS NOT NULL AND op_type IN ('INSERT', 'UPDATE', 'DELETE'))"""
COMMIT_ORDER_DESC = desc_nulls_last("commit_scn, scn, event_id")


def select_loaded_rows(condition: str) -> str:
    return (
        f"WITH {LOADED_CTES} SELECT {CONTACT_SELECT_LIST} FROM loaded WHERE {condition}"
    )


def select_requests(column: str) -> str:
    return f"(SELECT * FROM lookup_requests WHERE lower(column_name) = '{column}')"
