"""DuckDB reference queries for :mod:`rolebook.plans.timelines`."""

from rolebook.plans.shared_sql import EMAIL, PARTY_CTES, desc_nulls_last

_TRACKED_FIELDS = ("address_id", "certi_code", "email", "mobile_tel", "name")
_DETAIL_COLUMNS = "name, certi_code, mobile_tel, email, address_id"

_VERSION_CTES = f"""{PARTY_CTES},
raw_versions AS (
    SELECT DISTINCT * FROM log_rows
    WHERE log_id IS NOT NULL AND last_cmt_flg = 'Y'
      AND policy_chg_id IN (SELECT policy_chg_id FROM t_policy_change WHERE policy_chg_status = 2)),
versions AS (SELECT * REPLACE ({EMAIL} AS email) FROM raw_versions WHERE list_id IS NOT NULL)"""

CONTACT_HISTORY = f"""
WITH {_VERSION_CTES},
starts AS (
    SELECT * FROM versions WHERE update_time IS NOT NULL
    QUALIFY ({_DETAIL_COLUMNS}) IS DISTINCT FROM
            lag(({_DETAIL_COLUMNS})) OVER (PARTITION BY role_type, list_id ORDER BY update_time, log_id, row_id))
SELECT role_type, list_id, (row_number() OVER record)::INT AS period_no, {_DETAIL_COLUMNS}, update_time AS valid_from,
       lead(update_time) OVER record AS valid_to
FROM starts
WINDOW record AS (PARTITION BY role_type, list_id ORDER BY update_time, log_id, row_id)"""

CONTACTS_AS_OF = f"""
WITH {_VERSION_CTES}
SELECT as_of, role_type, list_id, log_id, policy_id, {_DETAIL_COLUMNS}, update_time
FROM versions JOIN (SELECT make_date(range, 12, 31) AS as_of FROM range(2021, 2025)) ON update_time::DATE <= as_of
QUALIFY row_number() OVER (
    PARTITION BY as_of, role_type, list_id ORDER BY {desc_nulls_last("update_time, log_id, row_id")}) = 1"""

CONTACT_FIELD_CHANGES = f"WITH {_VERSION_CTES} " + " UNION ALL ".join(
    f"""SELECT role_type, row_id, '{field}' AS field, list_id, log_id, policy_chg_id,
               lag({field}::VARCHAR) OVER record AS old_value, {field}::VARCHAR AS new_value
        FROM versions
        WINDOW record AS (PARTITION BY role_type, list_id ORDER BY log_id, row_id)
        QUALIFY row_number() OVER record > 1 AND old_value IS DISTINCT FROM new_value"""
    for field in _TRACKED_FIELDS
)

_CHANGED_FIELDS = " || ".join(
    f"if(v.{field} IS DISTINCT FROM c.{field}, ['{field}'], [])"
    for field in _TRACKED_FIELDS
)
LOG_CURRENT_DRIFT = f"""
WITH {_VERSION_CTES},
last_versions AS (
    SELECT * FROM raw_versions WHERE list_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY role_type, list_id ORDER BY {desc_nulls_last("log_id, row_id")}) = 1),
present AS (
    SELECT * FROM current_rows
    QUALIFY row_number() OVER (PARTITION BY role_type, list_id ORDER BY {desc_nulls_last("scn, row_id")}) = 1)
SELECT role_type, list_id, log_id, if(c.row_id IS NULL, 'deleted', 'differs') AS status,
       if(c.row_id IS NULL, [], {_CHANGED_FIELDS}) AS differing_fields
FROM last_versions v LEFT JOIN present c USING (role_type, list_id)
WHERE status = 'deleted' OR len(differing_fields) > 0"""

HOLDER_EDIT_BEFORE_BENE_CHANGE = f"""
WITH {_VERSION_CTES}
SELECT b.row_id AS bene_row_id, b.policy_id, b.update_time AS bene_time, h.row_id AS holder_row_id,
       h.update_time AS holder_time, h.mobile_tel AS holder_mobile_tel, h.policy_chg_id = b.policy_chg_id AS same_change
FROM raw_versions b
LEFT JOIN raw_versions h ON h.role_type = 1 AND h.policy_id = b.policy_id
                        AND h.update_time BETWEEN b.update_time - INTERVAL 720 HOURS AND b.update_time
WHERE b.role_type = 3 AND b.policy_id IS NOT NULL AND b.update_time IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY b.row_id ORDER BY {desc_nulls_last("h.update_time, h.log_id, h.row_id")}) = 1"""
