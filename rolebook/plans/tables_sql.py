"""DuckDB reference queries for :mod:`rolebook.plans.tables`."""

from rolebook.plans.maintenance_sql import APPLY_CHANGE_FEED
from rolebook.plans.shared_sql import LOADED_CTES


def _index_stats_sql(table: str) -> str:
    return " UNION ALL ".join(
        f"SELECT '{name}' AS column_name, coalesce(sum(n), 0)::BIGINT AS indexed_rows, count(*) AS distinct_values, "
        f"coalesce(max(n), 0) AS max_rows_per_value "
        f"FROM (SELECT count(*) AS n FROM {table} WHERE {name} IS NOT NULL GROUP BY {name})"
        for name in (
            "address_1",
            "email",
            "mobile_tel",
            "certi_code",
            "policy_id",
            "update_time",
            "update_timestamp",
        )
    )


REBUILD_TARGET = f"""
WITH {LOADED_CTES},
keys AS (SELECT role_type, list_id, count(*) AS n FROM loaded GROUP BY ALL)
SELECT role_type, (SELECT count(*) FROM stored_contacts s WHERE s.role_type = roles.role_type) AS rows_before,
       coalesce(sum(n), 0)::BIGINT AS rows_after, count(n) AS distinct_keys, count(*) FILTER (n > 1) AS repeated_keys,
       NOT EXISTS (FROM keys WHERE n > 1) AS key_added
FROM (VALUES (1), (2), (3)) roles(role_type) LEFT JOIN keys USING (role_type)
GROUP BY roles.role_type"""

TARGET_LIFECYCLE = """
SELECT step, action, succeeded, copies * (SELECT count(*) FROM stored_contacts) AS row_count,
       CASE WHEN copies IS NOT NULL THEN 15 END AS column_count
FROM (VALUES (1, 'create', true, 0), (2, 'append', true, 1), (3, 'create', false, 1), (4, 'append', true, 2),
             (5, 'truncate', true, 0), (6, 'append', true, 1), (7, 'drop', true, NULL), (8, 'drop', false, NULL))
     steps(step, action, succeeded, copies)"""

ADD_PRIMARY_KEY = """
SELECT role_type, list_id, count(*) AS row_count,
       count(DISTINCT (policy_id, name, certi_code, mobile_tel, email, address_1)) AS distinct_contents,
       min(scn) AS min_scn, max(scn) AS max_scn
FROM stored_contacts
GROUP BY ALL
HAVING count(*) > 1"""

CREATE_INDEXES = _index_stats_sql("stored_contacts")

APPLY_FEED_TO_INDEXED_TARGET = (
    f"WITH updated AS ({APPLY_CHANGE_FEED}) {_index_stats_sql('updated')}"
)

LOAD_INTO_INDEXED_TARGET = f"""
WITH {LOADED_CTES}
SELECT email, (SELECT count(*) FROM stored_contacts s WHERE s.email = loaded.email) AS rows_before,
       (SELECT count(*) FROM stored_contacts s WHERE s.email = loaded.email) + count(*) AS rows_after
FROM loaded
WHERE table_name = 't_insured_list_log' AND email IS NOT NULL
GROUP BY email"""

LOAD_INTO_KEYED_TARGET = f"""
WITH {LOADED_CTES},
offers AS (
    SELECT list_id, list_id IN (SELECT list_id FROM stored_contacts WHERE role_type = 1) AS already_stored,
           count(*) AS rows_offered
    FROM loaded WHERE table_name = 't_policy_holder_log' GROUP BY list_id)
SELECT *, (NOT already_stored)::BIGINT AS rows_inserted, rows_offered - rows_inserted AS rows_refused FROM offers"""
