"""SQL expressions and CTEs shared by the DuckDB reference queries."""

FIELDS = (
    "issuerid, issuerid2, businessdate, statecode, sourcename, networkname, networkurl, custnum, marketcoverage, "
    "dentalonlyplan"
)

TEXT_FIELDS = ", ".join(
    f"f[{index}] AS {name}" for index, name in enumerate(FIELDS.split(", "), start=1)
)

IS_BLANK = r"NOT regexp_matches(line_text, '[^\x00-\x20]')"

IS_COMPLETE = " AND ".join(f"{name} IS NOT NULL" for name in FIELDS.split(", ")[:9])

PROTOCOL = """CASE WHEN starts_with(networkurl, 'https') THEN 'secured'
    WHEN starts_with(networkurl, 'http') THEN 'non secured' ELSE 'no protocol' END"""

KEY_AND_LOAD_TIMESTAMP = """issuerid::VARCHAR || issuerid2::VARCHAR AS issueridcomposite,
    DATE '2019-11-05' AS sysdt, TIMESTAMP '2019-11-05 06:00:00' AS systs"""


def sanitized(expr: str) -> str:
    return rf"regexp_replace({expr}, '[\x20-\x3F_\[\]]', '', 'g')"


def try_cast_bigint(expr: str) -> str:
    return f"CASE WHEN regexp_full_match({expr}, '[+-]?[0-9]+') THEN TRY_CAST({expr} AS BIGINT) END"


def day(expr: str) -> str:
    return (
        f"CASE WHEN regexp_full_match({expr}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') AND {expr} >= '0001' "
        f"THEN TRY_CAST({expr} AS DATE) END"
    )


def typed_fields(source: str) -> str:
    """Build a query that parses the raw field list ``f`` in ``source`` into typed columns and adds ``bad_columns``."""
    return f"""SELECT *, concat_ws(',',
        CASE WHEN f[1] <> '' AND issuerid IS NULL THEN 'issuerid' END,
        CASE WHEN f[2] <> '' AND issuerid2 IS NULL THEN 'issuerid2' END,
        CASE WHEN f[3] <> '' AND businessdate IS NULL THEN 'businessdate' END,
        CASE WHEN f[8] <> '' AND custnum IS NULL THEN 'custnum' END) AS bad_columns
    FROM (
        SELECT *, {try_cast_bigint("f[1]")} AS issuerid, {try_cast_bigint("f[2]")} AS issuerid2, {day("f[3]")} AS businessdate,
            nullif(f[4], '') AS statecode, nullif(f[5], '') AS sourcename, nullif(f[6], '') AS networkname,
            nullif(f[7], '') AS networkurl, {try_cast_bigint("f[8]")} AS custnum, nullif(f[9], '') AS marketcoverage,
            nullif(f[10], '') AS dentalonlyplan
        FROM {source})"""


def derived_facts(source: str) -> str:
    return f"""SELECT businessdate, year(businessdate)::INT AS yr, dayofmonth(businessdate)::INT AS mth,
        statecode AS stcd, sourcename AS srcnm, networkname, {sanitized("networkname")} AS cleannetworkname,
        networkurl, {PROTOCOL} AS protocol, custnum, marketcoverage, {KEY_AND_LOAD_TIMESTAMP}
    FROM {source} WHERE {IS_COMPLETE}"""


CLASSIFIED_LINES = f"""
with_first AS (
    SELECT *, string_split(line_text, ',') AS f,
        first_value(line_text) OVER (PARTITION BY file_path ORDER BY line_no) AS first_text
    FROM insurance_lines),
classified AS (
    SELECT *, CASE
        WHEN line_text = first_text THEN 'header'
        WHEN line_no = max(line_no) FILTER (line_text <> first_text) OVER (PARTITION BY file_path) THEN 'footer'
        WHEN {IS_BLANK} THEN 'blank'
        WHEN len(f) <> 10 THEN 'ragged'
        WHEN f[1] = '' OR f[2] = '' THEN 'empty_key'
        ELSE 'accepted' END AS line_class
    FROM with_first),
accepted AS (SELECT * FROM classified WHERE line_class = 'accepted')"""

TYPED_LINES = f"""
parsed AS ({typed_fields("(SELECT *, string_split(line_text, ',') AS f FROM insurance_lines)")}),
typed AS (SELECT file_path, line_no, {FIELDS} FROM parsed WHERE len(f) = 10 AND bad_columns = '')"""

SPLIT_MASTER = f"""
master_kinds AS (
    SELECT *, CASE
        WHEN f[1] <> '' AND f[2] <> '' AND f[3] <> '' AND f[4] <> '' AND f[5] <> '' THEN 'customer'
        WHEN concat(f[3], f[4], f[5]) = '' THEN 'state'
        ELSE 'neither' END AS kind
    FROM (SELECT *, string_split(line_text, ',') AS f FROM cust_state_lines WHERE NOT ({IS_BLANK}))),
customers AS (
    SELECT file_path, line_no, {try_cast_bigint("f[1]")} AS custnum,
        f[1] AS custid, f[2] AS fname, f[3] AS lname, f[4] AS age, f[5] AS profession
    FROM master_kinds WHERE kind = 'customer'),
states AS (
    SELECT file_path, line_no, nullif(f[1], '') AS stated, nullif(f[2], '') AS statedesc
    FROM master_kinds WHERE kind = 'state')"""

CURRENT_MASTER = f"""{SPLIT_MASTER},
current_customers AS (
    SELECT custnum, fname, lname, age, profession, file_path, line_no, count(*) OVER (PARTITION BY custnum) AS n_lines
    FROM customers WHERE custnum IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY custnum ORDER BY file_path DESC, line_no DESC) = 1)"""

ENRICHED_FACTS = rf"""{TYPED_LINES}, {SPLIT_MASTER},
facts AS ({derived_facts("typed")}),
enriched AS (
    SELECT facts.*, statedesc, age, profession, custid, stated,
        CASE WHEN regexp_full_match(age, '[+-]?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(age AS DOUBLE) END AS years
    FROM facts JOIN states ON stcd = stated JOIN customers USING (custnum))"""

# DuckDB's JSON parser accepts trailing commas and NaN, so check for them outside string literals.
CHAT_MESSAGES = r"""
documents AS (
    SELECT *, CASE WHEN json_valid(payload) AND NOT regexp_matches(
        regexp_replace(payload, '"(?:[^"\\]|\\.)*"', '""', 'g'), '(?i),\s*[}\]]|nan|inf') THEN payload END AS document
    FROM chat_records),
checked AS (
    SELECT *,
        coalesce(json_type(document, '$.id'), 'NULL') = 'NULL'
            OR json_type(document, '$.id') IN ('BIGINT', 'UBIGINT')
                AND TRY_CAST(json_extract_string(document, '$.id') AS BIGINT) IS NOT NULL AS id_ok,
        coalesce(json_type(document, '$.chattext'), 'NULL') IN ('NULL', 'VARCHAR') AS text_ok,
        coalesce(json_type(document, '$.agentcustind'), 'NULL') IN ('NULL', 'VARCHAR') AS marker_ok,
        coalesce(json_type(document) = 'OBJECT' AND id_ok AND text_ok AND marker_ok, false) AS well_formed
    FROM documents),
messages AS MATERIALIZED (
    SELECT partition_no, offset_no, sent_at, payload, well_formed,
        CASE WHEN well_formed THEN TRY_CAST(json_extract_string(document, '$.id') AS BIGINT) END AS id,
        CASE WHEN well_formed THEN json_extract_string(document, '$.chattext') END AS chattext,
        CASE WHEN well_formed THEN json_extract_string(document, '$.agentcustind') END AS agentcustind
    FROM checked),
customer_messages AS (SELECT *, sent_at::DATE AS sent_date FROM messages WHERE agentcustind = 'c')"""

CHAT_WORDS = f"""{CHAT_MESSAGES},
listed AS (SELECT DISTINCT stopword FROM stopwords WHERE stopword IS NOT NULL),
pieces AS (
    SELECT partition_no, offset_no, id, sent_date, unnest(parts) AS word, generate_subscripts(parts, 1) AS word_no
    FROM (SELECT *, string_split(chattext, ' ') AS parts FROM customer_messages)),
kept_pieces AS (SELECT * FROM pieces WHERE word NOT IN (SELECT stopword FROM listed)),
words AS (SELECT * FROM kept_pieces WHERE word <> '')"""
