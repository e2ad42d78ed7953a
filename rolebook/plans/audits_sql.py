"""DuckDB SQL reference queries for :mod:`rolebook.plans.audits`."""

from rolebook.plans import shared_sql
from rolebook.plans.shared_sql import (
    CHUNK_COUNT_CTES,
    CHUNKS_CTE,
    EMAIL,
    IN_CHUNK,
    LOADED_CTES,
    PARTY_CTES,
    REJECT_REASON,
    filled,
    trimmed,
)

KEY_BOUNDS = shared_sql.KEY_BOUNDS

CHUNK_PLAN = f"""
WITH {PARTY_CTES}, {CHUNKS_CTE}
SELECT c.*, count(range_key) AS source_rows FROM chunks c LEFT JOIN parties r ON {IN_CHUNK} GROUP BY ALL"""

CHUNK_LOAD_REPORT = f"""
WITH {CHUNK_COUNT_CTES}
SELECT c.*, if(rows_rejected > 0, 'FAILED', 'OK') AS status, if(rows_rejected > 0, -999, NULL) AS return_code,
       min({REJECT_REASON}) AS reason
FROM chunk_counts c LEFT JOIN cleaned r ON {IN_CHUNK}
GROUP BY ALL"""

LENGTH_VIOLATIONS = f"""
WITH {PARTY_CTES},
measured(table_name, source_key, row_id, column_name, text, byte_limit) AS (
    SELECT table_name, range_key, row_id, 'name', name, 300 FROM parties
    UNION ALL SELECT table_name, range_key, row_id, 'certi_code', certi_code, 50 FROM parties
    UNION ALL SELECT table_name, range_key, row_id, 'mobile_tel', mobile_tel, 40 FROM parties
    UNION ALL SELECT table_name, range_key, row_id, 'email', {EMAIL}, 100 FROM parties
    UNION ALL SELECT table_name, range_key, row_id, 'row_id', row_id, 18 FROM parties
    UNION ALL SELECT 't_address', address_id, NULL, 'address_1', {trimmed("address_1")}, 600 FROM t_address)
SELECT table_name, source_key, row_id, column_name, strlen(text)::INT AS byte_length, length(text)::INT AS char_length,
       byte_limit
FROM measured
WHERE strlen(text) > byte_limit"""

NULL_KEY_ROWS = f"""
WITH {PARTY_CTES}
SELECT table_name, row_id, column_name, policy_id, if(range_key IS NULL, 'skipped', 'zero_filled') AS effect,
       count(*) AS copies
FROM (SELECT *, 'list_id' AS column_name FROM parties WHERE list_id IS NULL
      UNION ALL SELECT *, 'scn' FROM parties WHERE scn IS NULL
      UNION ALL SELECT *, 'log_id' FROM parties WHERE is_log AND log_id IS NULL)
GROUP BY ALL"""

LOAD_KEY_CONFLICTS = f"""
WITH {LOADED_CTES}
SELECT role_type, list_id, count(*) FILTER (NOT is_log) AS current_rows, count(*) FILTER (is_log) AS log_rows,
       count(DISTINCT (table_name, row_id)) AS source_rows,
       count(DISTINCT (name, certi_code, mobile_tel, email, address_1)) > 1 AS contacts_differ
FROM loaded
GROUP BY ALL
HAVING count(*) > 1"""

LOAD_FUNNEL = f"""
WITH {PARTY_CTES},
parents(is_log, id, is_good) AS (
    SELECT false, policy_id, liability_state = 0 FROM t_contract_master
    UNION ALL SELECT true, policy_chg_id, policy_chg_status = 2 FROM t_policy_change),
children AS (SELECT *, if(is_log, policy_chg_id, policy_id) AS parent_id FROM parties),
counted AS (
    SELECT *, (SELECT count(*) FROM parents p WHERE p.is_log = c.is_log AND id = parent_id) AS all_parents,
           (SELECT count(*) FROM parents p WHERE p.is_log = c.is_log AND id = parent_id AND is_good) AS good_parents,
           (SELECT count(*) FROM t_address a WHERE a.address_id = c.address_id) AS addresses,
    FROM children c),
judged AS (
    SELECT *, CASE WHEN range_key IS NULL THEN 'null_key'
                   WHEN is_log AND last_cmt_flg IS DISTINCT FROM 'Y' THEN 'not_last_commit'
                   WHEN all_parents = 0 THEN 'no_parent'
                   WHEN good_parents = 0 THEN 'no_good_parent'
                   ELSE 'selected' END AS outcome
    FROM counted)
SELECT table_name, outcome, count(*) AS source_rows,
       sum(if(outcome = 'selected', good_parents * greatest(addresses, 1), 0))::BIGINT AS output_rows
FROM judged
GROUP BY ALL"""

BROKEN_REFERENCES = f"WITH {PARTY_CTES} " + " UNION ALL ".join(
    f"""SELECT table_name, '{column}' AS column_name, {column} AS referenced_id,
               if(lookup_rows = 0, 'missing', 'repeated') AS problem, lookup_rows, count(*) AS party_rows
        FROM (SELECT *, (SELECT count(*) FROM {table} t WHERE t.{column} = p.{column}) AS lookup_rows FROM parties p)
        WHERE {column} IS NOT NULL AND lookup_rows <> 1
        GROUP BY ALL"""
    for column, table in (
        ("policy_id", "t_contract_master"),
        ("policy_chg_id", "t_policy_change"),
        ("address_id", "t_address"),
    )
)

CLEANSING_IMPACT = f"""
WITH {PARTY_CTES},
raw(table_name, value, is_suppressed, is_lowered) AS (
    SELECT table_name, email, role_type = 3, lower(email) <> email FROM parties
    UNION ALL SELECT 't_address', address_1, false, false FROM t_address)
SELECT table_name,
       CASE WHEN value IS NULL THEN 'absent'
            WHEN is_suppressed THEN 'suppressed'
            WHEN NOT {filled("value")} THEN 'blanked'
            WHEN {trimmed("value")} <> value THEN if(is_lowered, 'trimmed_and_lowered', 'trimmed')
            ELSE if(is_lowered, 'lowered', 'unchanged') END AS effect,
       count(*) AS row_count, count(DISTINCT value) AS distinct_values
FROM raw
GROUP BY ALL"""

_TEXT_COLUMNS = [
    (f"{table}{suffix}", column)
    for table in shared_sql.ROLES
    for suffix in ("", "_log")
    for column in ("name", "certi_code", "mobile_tel", "email")
]
SOURCE_COLUMN_PROFILE = " UNION ALL ".join(
    rf"""SELECT '{table}' AS table_name, '{name}' AS column_name, count(*) AS row_count,
                count(*) - count({name}) AS null_rows, count({name}) FILTER (NOT {filled(name)}) AS blank_rows,
                count(*) FILTER (regexp_matches({name}, '[^\x00-\x7f]')) AS non_ascii_rows,
                count(DISTINCT {name}) AS distinct_values,
                max(strlen({name}))::INT AS max_bytes, max(length({name}))::INT AS max_chars
         FROM {table}""" for table, name in [*_TEXT_COLUMNS, ("t_address", "address_1")]
)

COMMIT_FLAG_AUDIT = f"""
WITH {PARTY_CTES},
counted AS (
    SELECT role_type, policy_chg_id, list_id, count(*) AS log_rows, max(log_id) AS last_log_id,
           count(*) FILTER (last_cmt_flg = 'Y') AS flagged_rows, max(log_id) FILTER (last_cmt_flg = 'Y') AS flagged_id
    FROM (SELECT DISTINCT * FROM log_rows)
    WHERE policy_chg_id IS NOT NULL AND list_id IS NOT NULL AND log_id IS NOT NULL
    GROUP BY ALL)
SELECT role_type, policy_chg_id, list_id,
       CASE flagged_rows WHEN 0 THEN 'none_flagged' WHEN 1 THEN 'not_last' ELSE 'several_flagged' END AS problem,
       log_rows, flagged_rows, last_log_id
FROM counted
WHERE flagged_rows <> 1 OR flagged_id < last_log_id"""

_CONTENT_STRUCT = (
    "(policy_id, name, certi_code, mobile_tel, email, address_id) AS contents"
)
MISSED_FEED_EVENTS = f"""
WITH {PARTY_CTES}, {shared_sql.PARTY_EVENTS_CTE},
last_events AS (
    SELECT *, {_CONTENT_STRUCT} FROM party_events
    QUALIFY row_number() OVER (PARTITION BY role_type, list_id ORDER BY {shared_sql.COMMIT_ORDER_DESC}) = 1),
present AS (
    SELECT *, {_CONTENT_STRUCT} FROM current_rows WHERE list_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY role_type, list_id ORDER BY {shared_sql.desc_nulls_last("scn, row_id")}) = 1)
SELECT role_type, list_id,
       if(event_id IS NULL, 'no_event', if(c.row_id IS NULL, 'missed_delete', 'missed_change')) AS problem,
       event_id AS last_event_id, e.scn AS feed_scn, c.scn AS source_scn
FROM last_events e FULL JOIN present c USING (role_type, list_id)
WHERE c.row_id IS NULL AND op_type <> 'DELETE'
   OR event_id IS NULL AND c.update_time >= (SELECT min(commit_time) FROM change_feed)
                       AND c.update_time <= (SELECT max(commit_time) FROM change_feed)
   OR c.scn > e.scn AND (op_type = 'DELETE' OR c.contents IS DISTINCT FROM e.contents)"""
