"""Expected results of the master data queries, in DuckDB SQL."""

from sievehouse.queries.shared_sql import CURRENT_MASTER, SPLIT_MASTER

LINES_BY_FILLED_FIELDS = f"""
WITH {SPLIT_MASTER}
SELECT file_path, line_no, kind, custid, fname, lname, age, profession, stated, statedesc
FROM master_kinds LEFT JOIN customers USING (file_path, line_no) LEFT JOIN states USING (file_path, line_no)"""

LINES_BY_FIELD_COUNT = f"""
WITH {SPLIT_MASTER},
counted AS (
    SELECT *, coalesce(list_max([place FOR place IN generate_series(1, len(f)) IF f[place] <> '']), 0)::INT AS n
    FROM master_kinds),
routed AS (SELECT *, CASE n WHEN 5 THEN 'customer' WHEN 2 THEN 'state' ELSE 'neither' END AS route FROM counted)
SELECT file_path, line_no, n AS n_fields, route AS kind,
    if(n = 5, f[1], NULL) AS custid, if(n = 5, f[2], NULL) AS fname, if(n = 5, f[3], NULL) AS lname,
    if(n = 5, f[4], NULL) AS age, if(n = 5, f[5], NULL) AS profession,
    if(n = 2, f[1], NULL) AS stated, if(n = 2, f[2], NULL) AS statedesc, route = routed.kind AS rules_agree
FROM routed"""

CURRENT_CUSTOMERS = f"WITH {CURRENT_MASTER} SELECT * FROM current_customers"

# DuckDB's levenshtein counts bytes, so check for an edit distance of at most 1 explicitly on code points.
LIKELY_DUPLICATE_CUSTOMERS = f"""
WITH {CURRENT_MASTER},
people AS (SELECT custnum, age, profession, lower(fname || ' ' || lname) AS name FROM current_customers),
alike AS (
    SELECT a.custnum AS custnum_a, b.custnum AS custnum_b, a.name AS x, b.name AS y
    FROM people a JOIN people b USING (age, profession) WHERE a.custnum < b.custnum)
SELECT custnum_a, custnum_b, (x <> y)::INT AS name_distance FROM alike
WHERE abs(length(x) - length(y)) <= 1 AND list_bool_or([
    left(x, n) = left(y, n) AND (substr(x, n + 2) IN (substr(y, n + 1), substr(y, n + 2))
        OR substr(x, n + 1) = substr(y, n + 2))
    FOR n IN generate_series(0, length(x))])"""

COVERAGE_SUMMARIES = f"""
WITH {CURRENT_MASTER}
SELECT c.custnum, profession, count(a.custnum) AS n_records, count(DISTINCT issuerid) AS n_issuers,
    count(DISTINCT statecode) AS n_states, min(businessdate) AS first_date, max(businessdate) AS last_date,
    min(networkname) FILTER (businessdate = latest) AS last_network
FROM current_customers c
LEFT JOIN (SELECT *, max(businessdate) OVER (PARTITION BY custnum) AS latest FROM insurance_archive) a
    ON a.custnum = c.custnum
GROUP BY c.custnum, profession"""

FIELD_CORRECTIONS = f"""
WITH {SPLIT_MASTER},
versions AS (
    SELECT * FROM customers WHERE custnum IS NOT NULL
    QUALIFY line_no = max(line_no) OVER (PARTITION BY custnum, file_path)),
fields AS (UNPIVOT versions ON fname, lname, age, profession INTO NAME field_name VALUE new_value)
SELECT custnum, file_path, line_no, field_name, lag(new_value) OVER by_file AS old_value, new_value,
    lag(file_path) OVER by_file AS previous_file_path
FROM fields WINDOW by_file AS (PARTITION BY custnum, field_name ORDER BY file_path)
QUALIFY old_value <> new_value"""

SURVIVING_CUSTOMERS = f"""
WITH RECURSIVE {CURRENT_MASTER},
pairs AS MATERIALIZED ({LIKELY_DUPLICATE_CUSTOMERS}),
links AS (SELECT custnum_a AS member, custnum_b AS partner FROM pairs UNION SELECT custnum_b, custnum_a FROM pairs),
reachable AS (
    SELECT custnum, custnum AS member FROM current_customers
    UNION
    SELECT custnum, partner FROM reachable JOIN links USING (member)),
survivors AS (
    SELECT r.custnum, member AS survivor_custnum, fname, lname, age, profession,
        count(*) OVER (PARTITION BY r.custnum) AS n_ids
    FROM reachable r JOIN current_customers c ON c.custnum = member
    QUALIFY row_number() OVER (PARTITION BY r.custnum ORDER BY file_path DESC, line_no DESC) = 1)
SELECT survivors.*, coalesce(n, 0) AS n_before,
    if(custnum = survivor_custnum, sum(coalesce(n, 0)) OVER (PARTITION BY survivor_custnum), 0)::BIGINT AS n_after
FROM survivors LEFT JOIN (SELECT custnum, count(*) AS n FROM insurance_archive GROUP BY ALL) USING (custnum)"""
