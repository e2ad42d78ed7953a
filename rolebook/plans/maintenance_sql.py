"""DuckDB SQL reference queries for :mod:`rolebook.plans.maintenance`."""

from rolebook.plans.shared_sql import (
    CONTACT_SELECT_LIST,
    EMAIL,
    COMMIT_ORDER_DESC,
    LOAD_TIME,
    LOADED_CTES,
    PARTY_EVENTS_CTE,
    desc_nulls_last,
    fits,
    select_loaded_rows,
    trimmed,
)

_CURRENT_ADDRESS = f"(SELECT max({trimmed('a.address_1')}) FROM t_address a WHERE a.address_id = r.address_id)"

INCREMENTAL_LOAD = select_loaded_rows(
    "scn > (SELECT coalesce(max(scn), 0) FROM stored_contacts s WHERE s.role_type = loaded.role_type)"
)

DEDUPE_STORED_CONTACTS = f"""
SELECT {CONTACT_SELECT_LIST}, count(*) OVER (PARTITION BY role_type, list_id) - 1 AS rows_dropped
FROM stored_contacts
WHERE list_id <> 0
QUALIFY row_number() OVER (
    PARTITION BY role_type, list_id ORDER BY {desc_nulls_last(f"scn, update_timestamp, {CONTACT_SELECT_LIST}")}) = 1"""

UPSERT_LOG_CHANGES = f"""
WITH {LOADED_CTES},
candidates AS (
    SELECT {CONTACT_SELECT_LIST}, true AS is_stored FROM stored_contacts
    UNION ALL SELECT {CONTACT_SELECT_LIST}, false FROM loaded WHERE is_log),
winners AS (
    SELECT *, min(insert_timestamp) FILTER (is_stored) OVER record AS first_inserted,
           CASE WHEN is_stored THEN 'unchanged'
                WHEN bool_or(is_stored) OVER record THEN 'updated'
                ELSE 'inserted' END AS action
    FROM candidates
    WHERE list_id <> 0
    WINDOW record AS (PARTITION BY role_type, list_id)
    QUALIFY row_number() OVER (record ORDER BY {desc_nulls_last(f"scn, is_stored, {CONTACT_SELECT_LIST}")}) = 1)
SELECT * EXCLUDE (is_stored, first_inserted)
         REPLACE (if(action = 'updated', first_inserted, insert_timestamp) AS insert_timestamp)
FROM winners"""

APPLY_CHANGE_FEED = f"""
WITH {PARTY_EVENTS_CTE},
changes AS (
    SELECT event_id, op_type, role_type, list_id, policy_id, name, certi_code, mobile_tel, {EMAIL} AS email,
           update_time::DATE AS update_time, address_id, {_CURRENT_ADDRESS} AS address_1,
           {LOAD_TIME} AS insert_timestamp, {LOAD_TIME} AS update_timestamp, scn, commit_scn, row_id
    FROM party_events r),
last_changes AS (
    SELECT * FROM changes WHERE op_type = 'DELETE' OR {fits()}
    QUALIFY row_number() OVER (PARTITION BY role_type, list_id ORDER BY {COMMIT_ORDER_DESC}) = 1),
applied AS (
    SELECT * FROM last_changes c
    ANTI JOIN stored_contacts s ON s.role_type = c.role_type AND s.list_id = c.list_id AND s.scn >= c.scn)
SELECT {CONTACT_SELECT_LIST} FROM stored_contacts ANTI JOIN applied USING (role_type, list_id)
UNION ALL SELECT {CONTACT_SELECT_LIST} FROM applied WHERE op_type <> 'DELETE'"""

REFRESH_ADDRESSES = f"""
SELECT * FROM (
    SELECT role_type, list_id, address_id, address_1 AS old_address_1, {_CURRENT_ADDRESS} AS new_address_1,
           {LOAD_TIME} AS update_timestamp
    FROM stored_contacts r)
WHERE address_id IS NOT NULL AND coalesce(strlen(new_address_1), 0) <= 600
  AND new_address_1 IS DISTINCT FROM old_address_1"""

PURGE_LAPSED_CONTACTS = """
SELECT role_type, outcome, count(*) AS contact_rows, count(DISTINCT policy_id) AS policies
FROM (SELECT *, CASE WHEN policy_id IS NULL THEN 'no_policy_id'
                     WHEN policy_id IN (SELECT policy_id FROM t_contract_master WHERE liability_state = 0) THEN 'kept'
                     WHEN policy_id IN (SELECT policy_id FROM t_contract_master) THEN 'not_in_force'
                     ELSE 'policy_missing' END AS outcome
      FROM stored_contacts)
GROUP BY ALL"""

RELOAD_ONE_ROLE = f"{select_loaded_rows('role_type = 3')} UNION ALL SELECT {CONTACT_SELECT_LIST} FROM stored_contacts WHERE role_type <> 3"

_CONTENT_COLUMNS = "role_type, list_id, policy_id, name, certi_code, mobile_tel, email, address_id, address_1"
RECONCILE_STORED_CONTACTS = f"""
WITH {LOADED_CTES},
fresh AS (SELECT {_CONTENT_COLUMNS} FROM loaded WHERE NOT is_log),
standing AS (SELECT {_CONTENT_COLUMNS} FROM stored_contacts),
unshared AS ((FROM fresh EXCEPT FROM standing) UNION (FROM standing EXCEPT FROM fresh))
SELECT role_type, list_id,
       CASE WHEN s.n IS NULL THEN 'missing' WHEN f.n IS NULL THEN 'surplus'
            WHEN u.n IS NULL THEN 'same' ELSE 'different' END AS status,
       coalesce(f.n, 0) AS fresh_rows, coalesce(s.n, 0) AS stored_rows
FROM (SELECT role_type, list_id, count(*) AS n FROM fresh GROUP BY ALL) f
FULL JOIN (SELECT role_type, list_id, count(*) AS n FROM standing GROUP BY ALL) s USING (role_type, list_id)
LEFT JOIN (SELECT role_type, list_id, count(*) AS n FROM unshared GROUP BY ALL) u USING (role_type, list_id)"""
