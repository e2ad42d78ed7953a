"""DuckDB reference queries for :mod:`rolebook.plans.streams`."""

from rolebook.plans.shared_sql import (
    EMAIL,
    COMMIT_ORDER_DESC,
    LOADED_CTES,
    PARTY_EVENTS_CTE,
    filled,
    select_loaded_rows,
    select_requests,
    trimmed,
)

_DISTINCT_EVENTS = "(SELECT DISTINCT * FROM change_feed)"

STREAM_LOG_LOAD = select_loaded_rows("is_log")

STREAM_KEYED_LOG_LOAD = f"""
WITH {LOADED_CTES},
offers AS (SELECT role_type, list_id, count(*) AS rows_offered FROM loaded WHERE is_log GROUP BY ALL)
SELECT role_type, list_id, rows_offered, (is_stored IS NULL)::BIGINT AS rows_inserted,
       rows_offered - rows_inserted AS rows_refused
FROM offers
LEFT JOIN (SELECT DISTINCT role_type, list_id, true AS is_stored FROM stored_contacts) USING (role_type, list_id)"""

STREAM_LOG_WITH_CHANGES = """
SELECT log_id, policy_chg_id, coalesce(list_id, 0) AS list_id, policy_id, coalesce(scn, 0) AS scn, row_id
FROM t_policy_holder_log JOIN t_policy_change USING (policy_chg_id)
WHERE log_id IS NOT NULL AND last_cmt_flg = 'Y' AND policy_chg_status = 2"""

STREAM_LAND_FEED = f"""
SELECT event_id, table_name, op_type, if(table_name = 't_address', address_id, list_id) AS record_id,
       commit_time::DATE AS commit_date,
       CASE WHEN table_name NOT IN ('t_policy_holder', 't_insured_list', 't_contract_bene', 't_address')
            THEN 'unknown_table'
            WHEN op_type NOT IN ('INSERT', 'UPDATE', 'DELETE') THEN 'unknown_op'
            WHEN record_id IS NULL THEN 'no_key'
            ELSE 'accepted' END AS status
FROM {_DISTINCT_EVENTS}"""

STREAM_LATEST_RECORDS = f"""
WITH {PARTY_EVENTS_CTE}
SELECT role_type, list_id, policy_id, name, certi_code, mobile_tel, {EMAIL} AS email, address_id, scn, commit_scn,
       row_id
FROM party_events
QUALIFY row_number() OVER (PARTITION BY role_type, list_id ORDER BY {COMMIT_ORDER_DESC}) = 1
    AND op_type <> 'DELETE'"""

STREAM_ADDRESS_UPDATES = f"""
WITH texts AS (
    SELECT *, if(op_type = 'DELETE', NULL, {trimmed("address_1")}) AS text FROM change_feed
    WHERE table_name = 't_address' AND op_type IN ('INSERT', 'UPDATE', 'DELETE')),
deciding AS (
    SELECT address_id, text, event_id FROM texts WHERE coalesce(strlen(text), 0) <= 600
    QUALIFY row_number() OVER (PARTITION BY address_id ORDER BY {COMMIT_ORDER_DESC}) = 1)
SELECT role_type, list_id, address_id, text AS address_1, event_id
FROM stored_contacts JOIN deciding USING (address_id)"""

STREAM_CHANGE_COUNTS = f"""
SELECT commit_time::DATE AS commit_date, table_name, op_type, count(*) AS events,
       count(*) FILTER (captured_at > commit_time + INTERVAL 10 MINUTES) AS late_events,
       max(commit_scn) AS max_commit_scn
FROM {_DISTINCT_EVENTS}
GROUP BY ALL"""

STREAM_EDIT_BURSTS = f"""
WITH edits AS (
    SELECT *, commit_time - lag(commit_time) OVER (PARTITION BY table_name, list_id ORDER BY commit_time) AS gap
    FROM {_DISTINCT_EVENTS} WHERE op_type = 'UPDATE' AND list_id IS NOT NULL),
numbered AS (
    SELECT *, count(*) FILTER (gap > INTERVAL 30 MINUTES)
                  OVER (PARTITION BY table_name, list_id ORDER BY commit_time) AS burst
    FROM edits)
SELECT table_name, list_id, min(commit_time) AS first_commit, max(commit_time) AS last_commit, count(*) AS edits
FROM numbered
GROUP BY table_name, list_id, burst
HAVING count(*) >= 3"""

STREAM_SHARED_MOBILE_ALERTS = f"""
SELECT time_bucket(INTERVAL 7 DAYS, commit_time, TIMESTAMP '1970-01-01') - to_days(days_back) AS window_start,
       mobile_tel, count(DISTINCT certi_code) AS persons, count(*) AS events
FROM (SELECT *, unnest([0, 7, 14, 21]) AS days_back FROM {_DISTINCT_EVENTS})
WHERE op_type IN ('INSERT', 'UPDATE') AND {filled("mobile_tel")} AND {filled("certi_code")}
GROUP BY ALL
HAVING persons >= 3"""

_MATCH_CONDITIONS = {
    "mobile_tel": "mobile_tel = search_text",
    "certi_code": "certi_code = search_text",
    "address_1": f"address_1 = {trimmed('search_text')}",
    "email": f"email = {trimmed('lower(search_text)')}",
    "policy_id": "s.policy_id = r.policy_id",
    "update_time": "update_time BETWEEN range_start::DATE AND range_end::DATE",
    "update_timestamp": "update_timestamp >= range_start AND update_timestamp < range_end",
}
_MATCH_COUNTS = " UNION ALL ".join(
    f"SELECT request_id, count(list_id) AS contact_rows FROM {select_requests(column)} r "
    f"LEFT JOIN stored_contacts s ON {condition} GROUP BY ALL"
    for column, condition in _MATCH_CONDITIONS.items()
)
STREAM_LOOKUP_REQUESTS = f"""
SELECT request_id,
       CASE WHEN contact_rows IS NULL THEN 'invalid_column' WHEN contact_rows = 0 THEN 'not_found'
            ELSE 'found' END AS status,
       contact_rows
FROM lookup_requests LEFT JOIN ({_MATCH_COUNTS}) USING (request_id)"""
