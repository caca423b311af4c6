"""DuckDB reference SQL for the archive queries."""

from sievehouse.queries.shared_sql import (
    CURRENT_MASTER,
    FIELDS,
    IS_COMPLETE,
    KEY_AND_LOAD_TIMESTAMP,
    PROTOCOL,
    TYPED_LINES,
    derived_facts,
    sanitized,
)
from sievehouse.schemas import INSURANCE_RECORD

_TYPES = {column.name: column.dataType.simpleString() for column in INSURANCE_RECORD}
_HAS_KEY_AND_DATE = " AND ".join(
    f"{name} IS NOT NULL"
    for name in ("issuerid", "statecode", "custnum", "businessdate")
)

MIGRATED_RECORDS = f"""
SELECT businessdate, statecode AS stcd, sourcename AS srcnm, networkname, networkurl, custnum, marketcoverage,
    {KEY_AND_LOAD_TIMESTAMP}
FROM insurance_archive"""

COLUMN_PROFILE = " UNION ALL ".join(
    f"""
SELECT {column_no} AS column_no, '{name}' AS column_name, '{dtype}' AS type_name, count(*) AS n_rows,
    count(*) - count({name}) AS n_null, count(*) FILTER ({name}::VARCHAR = '') AS n_empty,
    count(DISTINCT {name}) AS n_distinct, min({name})::VARCHAR AS min_value, max({name})::VARCHAR AS max_value,
    max(length({name}::VARCHAR))::INT AS max_length
FROM insurance_archive"""
    for column_no, (name, dtype) in enumerate(_TYPES.items(), start=1)
)

INCOMPLETE_RECORDS = f"""
SELECT *, concat_ws(',', {", ".join(f"if({name} IS NULL, '{name}', NULL)" for name in list(_TYPES)[:9])})
    AS missing_columns
FROM insurance_archive WHERE NOT ({IS_COMPLETE})"""

SANITIZED_TEXT_COLUMNS = f"""
SELECT {", ".join(f"{sanitized(name)} AS {name}" for name, dtype in _TYPES.items() if dtype == "string")}
FROM insurance_archive"""

DERIVED_FACTS = derived_facts("insurance_archive")

EXPORT_PROFILES = " UNION ALL ".join(f"""
SELECT unnest(['json', 'csv', 'parquet', 'external', 'managed']) AS target, '{name}' AS column_name,
    count(*) AS n_rows, count(*) - count({name}) AS n_null, count(DISTINCT {name}) AS n_distinct,
    coalesce(sum(length({name}::VARCHAR)), 0)::BIGINT AS total_length
FROM insurance_archive""" for name in _TYPES)

MOST_FREQUENT_KEYS = """
WITH cells AS (
    SELECT unnest(['issuerid', 'businessdate', 'statecode', 'custnum']) AS column_name,
        unnest([issuerid::VARCHAR, businessdate::VARCHAR, statecode, custnum::VARCHAR]) AS key_value
    FROM insurance_archive),
counts AS (SELECT column_name, key_value, count(*) AS n_rows FROM cells GROUP BY ALL)
SELECT column_name,
    (row_number() OVER (PARTITION BY column_name ORDER BY n_rows DESC, key_value NULLS FIRST))::INT AS rank_no,
    key_value, n_rows, n_rows / (SELECT count(*) FROM insurance_archive) AS row_share
FROM counts QUALIFY rank_no <= 20"""

MERGED_COVERAGE = f"""
WITH {TYPED_LINES},
candidates AS (
    SELECT false AS delivered, NULL AS file_path, NULL AS line_no, {FIELDS} FROM insurance_archive
    UNION ALL
    SELECT true, * FROM typed)
SELECT {FIELDS}, CASE WHEN bool_and(delivered) OVER same_key THEN 'inserted' WHEN delivered THEN 'updated'
    WHEN bool_or(delivered) OVER same_key THEN 'stale' ELSE 'kept' END AS outcome
FROM candidates WHERE {_HAS_KEY_AND_DATE}
WINDOW same_key AS (PARTITION BY issuerid, statecode, custnum)
QUALIFY row_number() OVER (same_key ORDER BY businessdate DESC, delivered DESC, file_path DESC, line_no DESC,
    issuerid2 DESC NULLS LAST, sourcename DESC NULLS LAST, networkname DESC NULLS LAST, networkurl DESC NULLS LAST,
    marketcoverage DESC NULLS LAST, dentalonlyplan DESC NULLS LAST) = 1"""

EXACT_CUSTOMERS_PER_STATE = """
SELECT statecode, year(businessdate) AS yr, count(*) AS n_records, count(DISTINCT custnum) AS n_customers
FROM insurance_archive WHERE statecode IS NOT NULL AND businessdate IS NOT NULL AND custnum IS NOT NULL
GROUP BY ROLLUP (statecode, yr) HAVING count(*) > 0"""

COMPOSITE_KEY_COLLISIONS = """
WITH pairs AS (
    SELECT issuerid::VARCHAR || issuerid2::VARCHAR AS issueridcomposite, issuerid, issuerid2, count(*) AS n_records
    FROM insurance_archive WHERE issuerid IS NOT NULL AND issuerid2 IS NOT NULL GROUP BY ALL)
SELECT *, count(*) OVER (PARTITION BY issueridcomposite) AS n_pairs FROM pairs QUALIFY n_pairs > 1"""

ISSUER_FAMILIES = """
WITH RECURSIVE links AS (
    SELECT issuerid AS a, issuerid2 AS b FROM insurance_archive
    UNION
    SELECT issuerid2, issuerid FROM insurance_archive),
reachable AS (
    SELECT a AS issuerid, a AS relative FROM links WHERE a IS NOT NULL
    UNION
    SELECT issuerid, b FROM reachable JOIN links ON a = relative WHERE b IS NOT NULL)
SELECT issuerid, min(relative) AS family_id, count(*) AS family_size FROM reachable GROUP BY issuerid"""

MONTHLY_PROTOCOL_SHARES = f"""
WITH months AS (
    SELECT statecode, date_trunc('month', businessdate)::DATE AS month_start,
        count(*) FILTER (protocol = 'secured') AS n_secured,
        count(*) FILTER (protocol = 'non secured') AS n_non_secured,
        count(*) FILTER (protocol = 'no protocol') AS n_no_protocol,
        count(*) FILTER (protocol = 'secured') / count(*) AS secured_share
    FROM (SELECT *, {PROTOCOL} AS protocol FROM insurance_archive) WHERE businessdate IS NOT NULL GROUP BY ALL)
SELECT months.*, earlier.secured_share AS previous_share
FROM months LEFT JOIN months earlier ON earlier.statecode IS NOT DISTINCT FROM months.statecode
    AND earlier.month_start + INTERVAL 1 MONTH = months.month_start"""

LARGEST_NETWORKS = f"""
WITH sizes AS (
    SELECT statecode, {sanitized("networkname")} AS cleannetworkname, count(DISTINCT custnum) AS n_customers,
        count(*) AS n_records
    FROM insurance_archive WHERE statecode IS NOT NULL AND custnum IS NOT NULL GROUP BY ALL)
SELECT statecode,
    (row_number() OVER (PARTITION BY statecode ORDER BY n_customers DESC, n_records DESC, cleannetworkname))::INT
        AS rank_no,
    cleannetworkname, n_customers, n_records
FROM sizes WHERE cleannetworkname <> '' QUALIFY rank_no <= 5"""

SPELLING_VARIANTS = f"""
WITH spellings AS (
    SELECT issuerid, networkname, lower({sanitized("networkname")}) AS match_key, count(*) AS n_records
    FROM insurance_archive WHERE issuerid IS NOT NULL GROUP BY ALL)
SELECT issuerid, networkname, match_key,
    first_value(networkname) OVER (alike ORDER BY n_records DESC, networkname) AS canonical_name,
    n_records, count(*) OVER alike AS n_spellings
FROM spellings WHERE match_key <> '' WINDOW alike AS (PARTITION BY issuerid, match_key) QUALIFY n_spellings > 1"""

URL_HISTORY = """
WITH votes AS (
    SELECT issuerid, statecode, networkname, businessdate, networkurl, count(*) AS n FROM insurance_archive
    WHERE issuerid IS NOT NULL AND statecode IS NOT NULL AND networkname IS NOT NULL AND networkurl IS NOT NULL
        AND businessdate IS NOT NULL
    GROUP BY ALL),
daily AS (
    SELECT * FROM votes
    QUALIFY row_number() OVER (PARTITION BY issuerid, statecode, networkname, businessdate ORDER BY n DESC, networkurl)
        = 1),
moves AS (
    SELECT * FROM daily QUALIFY networkurl IS DISTINCT FROM
        lag(networkurl) OVER (PARTITION BY issuerid, statecode, networkname ORDER BY businessdate))
SELECT issuerid, statecode, networkname, (row_number() OVER by_day)::INT AS version_no, networkurl,
    businessdate AS valid_from, lead(businessdate) OVER by_day AS valid_to
FROM moves WINDOW by_day AS (PARTITION BY issuerid, statecode, networkname ORDER BY businessdate)"""

NETWORK_CLUSTERS = f"""
WITH RECURSIVE sightings AS (
    SELECT * FROM (SELECT issuerid, {sanitized("networkname")} AS name, networkurl FROM insurance_archive)
    WHERE issuerid IS NOT NULL AND name <> ''),
sizes AS (SELECT issuerid, name, count(*) AS n FROM sightings GROUP BY ALL),
addresses AS (SELECT DISTINCT * FROM sightings WHERE starts_with(networkurl, 'http')),
links AS (
    SELECT DISTINCT issuerid, x.name AS a, y.name AS b FROM addresses x JOIN addresses y USING (issuerid, networkurl)),
reachable AS (
    SELECT issuerid, name, name AS relative FROM sizes
    UNION
    SELECT r.issuerid, name, b FROM reachable r JOIN links ON links.issuerid = r.issuerid AND a = relative)
SELECT r.issuerid, r.name AS cleannetworkname, first(relative ORDER BY n DESC, relative) AS cluster_name,
    count(*) AS cluster_size
FROM reachable r JOIN sizes ON sizes.issuerid = r.issuerid AND sizes.name = relative GROUP BY r.issuerid, r.name"""

COLUMN_DRIFT = f"""
WITH {TYPED_LINES},
sides AS (SELECT false AS in_feed, {FIELDS} FROM insurance_archive UNION ALL SELECT true, {FIELDS} FROM typed),
texts AS (SELECT in_feed, coalesce(COLUMNS(* EXCLUDE (in_feed, businessdate))::VARCHAR, '') FROM sides),
cells AS (UNPIVOT texts ON COLUMNS(* EXCLUDE in_feed) INTO NAME column_name VALUE cell),
shares AS (
    SELECT column_name, cell, count(*) FILTER (NOT in_feed) / (SELECT count(*) FROM insurance_archive) AS archived,
        count(*) FILTER (in_feed) / (SELECT count(*) FROM typed) AS fed
    FROM cells WHERE EXISTS (FROM typed) AND EXISTS (FROM insurance_archive) GROUP BY column_name, cell)
SELECT column_name, sum(if(cell = '', archived, 0)) AS archive_null_share,
    sum(if(cell = '', fed, 0)) AS feed_null_share,
    count(*) FILTER (cell <> '' AND archived = 0) AS n_new_values,
    count(*) FILTER (cell <> '' AND fed = 0) AS n_gone_values,
    sum(if(cell <> '' AND archived = 0, fed, 0)) AS new_share, sum(abs(archived - fed)) / 2 AS distance
FROM shares GROUP BY column_name"""

# Warehouse records without the surrogate keys, whose values are unspecified.
WAREHOUSE_RECORDS = f"""
WITH {TYPED_LINES}, {CURRENT_MASTER},
distinct_facts AS (
    SELECT {FIELDS}, min(origin) AS origin
    FROM (SELECT {FIELDS}, 'archive' AS origin FROM insurance_archive UNION ALL SELECT {FIELDS}, 'delivery' FROM typed)
    GROUP BY ALL),
current_states AS (
    FROM states QUALIFY row_number() OVER (PARTITION BY stated ORDER BY file_path DESC, line_no DESC) = 1)
SELECT distinct_facts.*, age, profession, statedesc
FROM distinct_facts LEFT JOIN current_customers USING (custnum) LEFT JOIN current_states ON statecode = stated"""
