"""Expected results of the curation, enrichment and KPI queries, in DuckDB SQL."""

from sievehouse.queries.shared_sql import ENRICHED_FACTS

_KPIS = f"""{ENRICHED_FACTS},
kpis AS (
    SELECT fsum(years) / count(years) AS avg_age, count(*) AS count_age, statedesc, protocol, profession
    FROM enriched GROUP BY ALL)"""

_SEQNO = "(row_number() OVER (PARTITION BY protocol ORDER BY count_age DESC, statedesc NULLS FIRST, profession))::INT"

CURATED_RECORDS = f"""
WITH {ENRICHED_FACTS}
SELECT businessdate, stcd, srcnm, cleannetworkname AS networkname, networkurl, custnum, marketcoverage,
    issueridcomposite, sysdt, systs
FROM facts"""

TRANSFORMED_FACTS = f"""
WITH {ENRICHED_FACTS}
SELECT custid, businessdate, yr, mth, networkurl, protocol, statedesc, stated, age, profession FROM enriched"""

WIDE_FACTS = (
    f"WITH {ENRICHED_FACTS} SELECT * EXCLUDE (custid, stated, years) FROM enriched"
)

ORPHAN_KEYS = f"""
WITH {ENRICHED_FACTS},
lost AS (
    SELECT 'state' AS key_kind, stcd AS key_value, businessdate FROM facts ANTI JOIN states ON stcd = stated
    UNION ALL
    SELECT 'customer', custnum::VARCHAR, businessdate FROM facts ANTI JOIN customers USING (custnum))
SELECT key_kind, key_value, count(*) AS n_facts, min(businessdate) AS first_date, max(businessdate) AS last_date
FROM lost GROUP BY ALL"""

DUPLICATE_MASTER_KEYS = f"""
WITH {ENRICHED_FACTS},
master_keys AS (
    SELECT 'state' AS key_kind, stated AS key_value, count(*) AS n_lines,
        count(DISTINCT coalesce(statedesc, '')) AS n_versions,
        (SELECT count(*) FROM facts WHERE stcd = stated) AS n_facts
    FROM states WHERE stated IS NOT NULL GROUP BY stated
    UNION ALL
    SELECT 'customer', custnum::VARCHAR, count(*), count(DISTINCT (fname, lname, age, profession)),
        (SELECT count(*) FROM facts WHERE facts.custnum = customers.custnum)
    FROM customers WHERE custnum IS NOT NULL GROUP BY custnum)
SELECT *, n_facts * (n_lines - 1) AS surplus_rows FROM master_keys WHERE n_lines > 1"""

ENRICHMENT_RECONCILIATION = f"""
WITH {ENRICHED_FACTS},
entering AS (
    SELECT businessdate, EXISTS (FROM states WHERE stated = stcd) AS has_state,
        EXISTS (FROM customers WHERE customers.custnum = facts.custnum) AS has_customer
    FROM facts),
leaving AS (SELECT businessdate, count(*) AS n FROM enriched GROUP BY ALL)
SELECT businessdate, count(*) AS n_facts, count(*) FILTER (NOT has_state) AS n_no_state,
    count(*) FILTER (has_state AND NOT has_customer) AS n_no_customer,
    coalesce(n, 0) - count(*) FILTER (has_state AND has_customer) AS n_surplus, coalesce(n, 0) AS n_enriched
FROM entering LEFT JOIN leaving USING (businessdate) GROUP BY businessdate, n"""

AGE_KPIS = f"WITH {_KPIS} SELECT * FROM kpis"

NUMBERED_KPIS = f"WITH {_KPIS} SELECT {_SEQNO} AS seqno, * FROM kpis"

SECOND_OLDEST_PROFESSIONS = f"""
WITH {_KPIS},
runners_up AS (
    SELECT * FROM kpis WHERE avg_age IS NOT NULL
    QUALIFY dense_rank() OVER (PARTITION BY statedesc, protocol ORDER BY round(avg_age, 11) DESC) = 2)
SELECT {_SEQNO} AS seqno, * FROM runners_up"""

AGE_SUBTOTALS = f"""
WITH {ENRICHED_FACTS}
SELECT (3 - grouping(statedesc) - grouping(protocol) - grouping(profession))::INT AS level_no,
    statedesc, protocol, profession, count(*) AS count_age, count(DISTINCT custnum) AS n_customers,
    avg(years) AS avg_age
FROM enriched GROUP BY ROLLUP (statedesc, protocol, profession) HAVING count(*) > 0"""

SORTED_AGES = f"""
WITH {ENRICHED_FACTS}
SELECT statedesc, protocol, list(years ORDER BY years) AS ages FROM enriched WHERE years IS NOT NULL GROUP BY ALL"""

RELEASED_ROWS = f"""
WITH {ENRICHED_FACTS},
banded AS (SELECT *, CASE WHEN years >= 0 THEN (floor(least(years, 90) / 10) * 10)::INT END AS age_band FROM enriched),
third AS (SELECT *, count(DISTINCT custnum) OVER (PARTITION BY age_band, stated, profession) >= 5 AS at_3 FROM banded),
second AS (
    SELECT *, count(DISTINCT custnum) OVER (PARTITION BY age_band, stated) >= 5 AS at_2 FROM third WHERE NOT at_3)
SELECT 3 AS level_no, age_band, stated, profession, yr, protocol FROM third WHERE at_3
UNION ALL
SELECT 2, age_band, stated, NULL, yr, protocol FROM second WHERE at_2
UNION ALL
SELECT 1, age_band, NULL, NULL, yr, protocol FROM second WHERE NOT at_2
QUALIFY count(DISTINCT custnum) OVER (PARTITION BY age_band) >= 5"""
