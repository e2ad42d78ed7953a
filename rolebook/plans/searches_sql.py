"""DuckDB reference queries for :mod:`rolebook.plans.searches`."""

from rolebook.plans.shared_sql import select_requests, trimmed
from rolebook.plans.streams_sql import STREAM_LOOKUP_REQUESTS

LOOKUP_EMAIL = f"""
SELECT request_id, email, role_type, list_id, s.policy_id, name, certi_code
FROM {select_requests("email")} JOIN stored_contacts s ON email = {trimmed("lower(search_text)")}"""

LOOKUP_EMAIL_BY_INDEX = LOOKUP_EMAIL

LOOKUP_MOBILE_TEL = f"""
SELECT request_id, search_text AS mobile_tel, count(list_id) AS contact_rows, count(DISTINCT certi_code) AS persons,
       count(DISTINCT s.policy_id) AS policies
FROM {select_requests("mobile_tel")} LEFT JOIN stored_contacts s ON s.mobile_tel = search_text
GROUP BY request_id, search_text"""

LOOKUP_ADDRESS_1 = f"""
SELECT request_id, role_type, list_id, count(*) AS contact_rows, max(update_time) AS last_update_time
FROM {select_requests("address_1")} JOIN stored_contacts ON address_1 = {trimmed("search_text")}
GROUP BY ALL"""

LOOKUP_CERTI_CODE = f"""
SELECT request_id, s.policy_id, list_sort(list(DISTINCT role_type)) AS roles, count(*) AS contact_rows
FROM {select_requests("certi_code")} JOIN stored_contacts s ON certi_code = search_text
WHERE s.policy_id IS NOT NULL
GROUP BY ALL"""

LOOKUP_POLICY_ID = f"""
SELECT policy_id, role_type, list_id, name, certi_code, mobile_tel, email, address_1, requests
FROM stored_contacts
JOIN (SELECT policy_id, count(*) AS requests FROM {select_requests("policy_id")} GROUP BY ALL) USING (policy_id)"""

LOOKUP_UPDATE_TIME = f"""
SELECT request_id, count(*) FILTER (role_type = 1) AS holder_rows, count(*) FILTER (role_type = 2) AS insured_rows,
       count(*) FILTER (role_type = 3) AS beneficiary_rows
FROM {select_requests("update_time")}
LEFT JOIN stored_contacts ON update_time BETWEEN range_start::DATE AND range_end::DATE
GROUP BY ALL"""

LOOKUP_UPDATE_TIMESTAMP = f"""
SELECT * FROM (
    SELECT role_type, list_id, policy_id, update_timestamp, scn,
           (SELECT count(*) FROM {select_requests("update_timestamp")}
            WHERE range_start <= update_timestamp AND update_timestamp < range_end) AS requests
    FROM stored_contacts)
WHERE requests > 0"""

ANSWER_REQUESTS_BY_INDEX = STREAM_LOOKUP_REQUESTS

_NORMALIZED_SEARCH_TEXTS = {
    "address_1": trimmed("search_text"),
    "email": trimmed("lower(search_text)"),
    "mobile_tel": "nullif(search_text, '')",
    "certi_code": "nullif(search_text, '')",
}

LOOKUP_BY_PREFIX = " UNION ALL ".join(
    f"SELECT request_id, '{column}' AS column_name, count({column}) AS contact_rows, "
    f"count(DISTINCT {column}) AS distinct_values "
    f"FROM (SELECT request_id, {prefix_expr} AS typed FROM {select_requests(column)}) "
    f"LEFT JOIN stored_contacts ON starts_with({column}, typed) GROUP BY request_id"
    for column, prefix_expr in _NORMALIZED_SEARCH_TEXTS.items()
)

SUGGEST_POLICIES = f"""
SELECT request_id, was_found, s.policy_id, list_sort(list(DISTINCT role_type)) AS roles, count(*) AS contact_rows
FROM (SELECT *, EXISTS (FROM stored_contacts WHERE policy_id = q.policy_id) AS was_found
      FROM {select_requests("policy_id")} q) r
JOIN stored_contacts s ON s.policy_id - (s.policy_id % 10 + 10) % 10 = r.policy_id - (r.policy_id % 10 + 10) % 10
WHERE s.policy_id <> r.policy_id
GROUP BY ALL"""
