"""DuckDB reference queries for :mod:`rolebook.plans.parties`, except address deduplication, as DuckDB lacks NFKC."""

from rolebook.plans.shared_sql import PARTY_CTES, filled, select_requests, trimmed

_NORMALIZED_NAME = (
    r"nullif(regexp_replace(lower(name), '[,\x{3000}\x00-\x20]', '', 'g'), '')"
)

_DETAILS_CTE = "details AS ({})".format(
    " UNION ALL ".join(
        f"SELECT '{column}' AS kind, {column} AS value, * FROM stored_contacts WHERE {filled(column)}"
        for column in ("mobile_tel", "email", "address_1")
    )
)

_LINK_CTES = f"""{_DETAILS_CTE},
persons AS (SELECT DISTINCT certi_code FROM stored_contacts WHERE {filled("certi_code")}),
sharers AS (
    SELECT * FROM (SELECT DISTINCT kind, value, certi_code FROM details WHERE {filled("certi_code")})
    QUALIFY count(*) OVER (PARTITION BY kind, value) <= 50),
links AS MATERIALIZED (
    SELECT DISTINCT a.certi_code, b.certi_code AS other FROM sharers a JOIN sharers b USING (kind, value))"""

_LATEST_VALUES = ", ".join(
    f"first({column} ORDER BY scn DESC NULLS LAST, {column} DESC) FILTER ({filled(column)}) AS {column}"
    for column in ("name", "mobile_tel", "email", "address_1")
)
PERSON_PROFILES = f"""
SELECT certi_code, {_LATEST_VALUES}, list_sort(list(DISTINCT role_type)) AS roles, count(DISTINCT policy_id) AS policies,
       max(update_time) AS last_update_time
FROM stored_contacts
WHERE {filled("certi_code")}
GROUP BY certi_code"""

SHARED_CONTACT_VALUES = f"""
WITH {_DETAILS_CTE}
SELECT kind, value, count(DISTINCT certi_code) FILTER ({filled("certi_code")}) AS persons,
       count(DISTINCT policy_id) AS policies, count(*) AS contact_rows, list_sort(list(DISTINCT role_type)) AS roles
FROM details
GROUP BY kind, value
HAVING persons >= 3"""

CONTACT_COMPLETENESS = f"""
SELECT ['role_year', 'role', 'year', 'total'][grouping(role_type, update_year) + 1] AS level, role_type, update_year,
       count(*) AS contact_rows, count(*) FILTER ({filled("certi_code")}) AS with_certi_code,
       count(*) FILTER ({filled("mobile_tel")}) AS with_mobile, count(*) FILTER ({filled("email")}) AS with_email,
       count(*) FILTER ({filled("address_1")}) AS with_address,
       count(*) FILTER ({filled("concat(mobile_tel, email, address_1)")}) / count(*) AS reachable_share
FROM (SELECT *, coalesce(year(update_time), 0)::INT AS update_year FROM stored_contacts)
GROUP BY CUBE (role_type, update_year)
HAVING count(*) > 0"""

POLICY_CONTACT_SUMMARY = f"""
WITH {PARTY_CTES}
SELECT m.policy_id, count(DISTINCT list_id) FILTER (role_type = 1) AS holders,
       count(DISTINCT list_id) FILTER (role_type = 2) AS insured,
       count(DISTINCT list_id) FILTER (role_type = 3) AS beneficiaries,
       count(*) FILTER (role_type = 1 AND {filled("mobile_tel")}) > 0 AS has_mobile,
       count(*) FILTER (role_type = 1 AND {filled("email")}) > 0 AS has_email,
       count(*) FILTER (role_type = 1 AND {filled("address_1")}) > 0 AS has_address
FROM t_contract_master m
LEFT JOIN current_rows p ON p.policy_id = m.policy_id AND list_id IS NOT NULL
LEFT JOIN t_address USING (address_id)
WHERE liability_state = 0 AND m.policy_id IS NOT NULL
GROUP BY m.policy_id"""

IDENTITY_CONFLICTS = f"""
WITH {PARTY_CTES},
named AS (
    SELECT {trimmed("upper(certi_code)")} AS code, {_NORMALIZED_NAME} AS form, count(*) AS n
    FROM (SELECT DISTINCT * FROM current_rows) GROUP BY ALL)
SELECT code AS certi_code, sum(n)::BIGINT AS records, count(*) AS name_forms,
       first(form ORDER BY n DESC, form) AS main_name, max(n) AS main_name_records
FROM named
WHERE code IS NOT NULL AND form IS NOT NULL
GROUP BY code
HAVING count(*) > 1"""

# DuckDB's built-in edit distance counts bytes, so the single-character edit check is implemented explicitly.
MISTYPED_CERTI_CODES = f"""
WITH {PARTY_CTES},
named AS (SELECT DISTINCT certi_code AS code, {_NORMALIZED_NAME} AS form FROM current_rows WHERE certi_code <> ''),
pairs AS (
    SELECT a.code AS code_a, b.code AS code_b, upper(a.code) AS x, upper(b.code) AS y, form
    FROM named a JOIN named b USING (form)
    WHERE a.code < b.code AND abs(length(upper(a.code)) - length(upper(b.code))) <= 1),
places AS (SELECT *, unnest(range(1, length(x) + 2)) AS i FROM pairs)
SELECT code_a, code_b, (x <> y)::INT AS edits, min(form) AS name_form
FROM places
WHERE left(x, i - 1) = left(y, i - 1)
  AND (substr(x, i + 1) IN (substr(y, i + 1), substr(y, i)) OR substr(x, i) = substr(y, i + 1))
GROUP BY ALL"""

SCREEN_NEW_HOLDERS = f"""
WITH {_DETAILS_CTE},
new AS (
    SELECT * FROM t_policy_holder
    WHERE certi_code IS NOT NULL AND list_id IS NOT NULL
      AND list_id NOT IN (SELECT list_id FROM stored_contacts WHERE role_type = 1)),
given AS (
    SELECT new.*, 'mobile_tel' AS kind, mobile_tel AS value FROM new
    UNION SELECT new.*, 'email', {trimmed("lower(email)")} FROM new
    UNION SELECT new.*, 'address_1', {trimmed("address_1")} FROM new JOIN t_address USING (address_id))
SELECT g.row_id, kind, value, g.list_id, g.policy_id, count(DISTINCT d.certi_code) AS other_persons,
       count(*) AS other_rows
FROM given g JOIN details d USING (kind, value)
WHERE d.certi_code <> g.certi_code
GROUP BY ALL"""

LINKED_POLICY_PAIRS = f"""
WITH {_DETAILS_CTE},
holders AS (SELECT DISTINCT policy_id, certi_code FROM stored_contacts WHERE role_type = 1 AND {filled("certi_code")}),
private AS (
    SELECT * FROM (SELECT DISTINCT kind, value, policy_id FROM details
                   WHERE role_type = 1 AND policy_id IS NOT NULL AND {filled("certi_code")})
    QUALIFY count(*) OVER (PARTITION BY kind, value) <= 50),
pairs AS (
    SELECT a.policy_id AS policy_a, b.policy_id AS policy_b, count(*) AS shared_details,
           list_sort(list(DISTINCT kind)) AS kinds
    FROM private a JOIN private b USING (kind, value)
    WHERE a.policy_id < b.policy_id
    GROUP BY ALL)
SELECT * FROM pairs
ANTI JOIN (SELECT a.policy_id AS policy_a, b.policy_id AS policy_b FROM holders a JOIN holders b USING (certi_code))
USING (policy_a, policy_b)"""

CONTACT_CLUSTERS = f"""
WITH RECURSIVE {_LINK_CTES},
reach(start, certi_code) AS (
    SELECT certi_code, certi_code FROM persons
    UNION SELECT start, other FROM reach JOIN links USING (certi_code))
SELECT start AS certi_code, min(reach.certi_code) AS cluster_code, count(*) AS cluster_size FROM reach GROUP BY start"""

LINK_DISTANCE = f"""
WITH RECURSIVE {_LINK_CTES},
reach(certi_code, hops, nearest_origin) USING KEY (certi_code) AS (
    SELECT certi_code, 0, certi_code FROM persons
    WHERE certi_code IN (SELECT search_text FROM {select_requests("certi_code")})
    UNION ALL
    SELECT other, min(hops) + 1, min(nearest_origin) FROM reach JOIN links USING (certi_code)
    WHERE other NOT IN (SELECT certi_code FROM recurring.reach)
    GROUP BY other)
SELECT * FROM reach"""
