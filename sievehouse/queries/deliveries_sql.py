"""Expected results of the file delivery queries, in DuckDB SQL."""

from sievehouse.queries.shared_sql import (
    CLASSIFIED_LINES,
    FIELDS,
    IS_BLANK,
    IS_COMPLETE,
    TEXT_FIELDS,
    TYPED_LINES,
    day,
    typed_fields,
)

_ASCII_LOWER = "'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'"
_IS_HEADER = f"list_contains(string_split(translate(line_text, {_ASCII_LOWER}), ','), 'issuerid')"
_IS_FOOTER = "regexp_full_match(line_text, 'footer count is [0-9]{1,12}')"
_QUOTED_OR_PLAIN = '"(?:[^"]|"")*"|[^",][^,]*|'

CLEANSED_OUTPUTS = f"""
WITH {CLASSIFIED_LINES}
SELECT 'merged' AS output_name, {TEXT_FIELDS} FROM accepted
UNION ALL
SELECT DISTINCT replace(f[3], '-', ''), {TEXT_FIELDS} FROM accepted WHERE f[3] IN ('2019-10-01', '2019-10-02')"""

RAGGED_REJECTS = f"""
WITH {CLASSIFIED_LINES}
SELECT file_path, line_no, string_split(string_split(file_path, '/')[-1], '.csv')[1] AS source_name,
    len(f)::INT AS n_fields, f[1] AS first_field
FROM classified WHERE line_class = 'ragged'"""

LINE_LEDGER = f"""
WITH {CLASSIFIED_LINES}
SELECT file_path, count(line_no) AS n_raw,
    count(*) FILTER (line_class = 'header') AS n_header,
    count(*) FILTER (line_class = 'footer') AS n_footer,
    count(*) FILTER (line_class = 'blank') AS n_blank,
    count(*) FILTER (line_class = 'ragged') AS n_ragged,
    count(*) FILTER (line_class = 'empty_key') AS n_empty_key,
    count(*) FILTER (line_class = 'accepted') AS n_accepted,
    count(*) FILTER (line_class IN ('header', 'footer', 'blank', 'ragged')) AS n_removed
FROM classified FULL JOIN insurance_files USING (file_path) GROUP BY ALL"""

CONTROL_TOTALS = f"""
WITH {CLASSIFIED_LINES},
totals AS (
    SELECT file_path, count(*) FILTER ({_IS_FOOTER}) AS n_footers,
        (sum(TRY_CAST(substr(line_text, 17) AS BIGINT)) FILTER ({_IS_FOOTER}))::BIGINT AS declared_lines,
        count(*) FILTER (NOT {_IS_FOOTER} AND line_class <> 'header') AS data_lines
    FROM classified GROUP BY file_path)
SELECT *, CASE WHEN n_footers = 0 THEN 'no_footer' WHEN data_lines = declared_lines THEN 'match'
    WHEN data_lines < declared_lines THEN 'short' ELSE 'over' END AS verdict
FROM totals"""

ENVELOPE_CHECKS = f"""
WITH {CLASSIFIED_LINES}
SELECT file_path, bool_or(line_class = 'header' AND {_IS_HEADER}) AS header_ok,
    max(line_text) FILTER (line_class = 'footer') AS dropped_last,
    bool_or(line_class = 'footer' AND {_IS_FOOTER}) AS footer_ok,
    count(*) FILTER (line_class NOT IN ('header', 'footer') AND {_IS_HEADER}) AS n_headers_left,
    count(*) FILTER (line_class NOT IN ('header', 'footer') AND {_IS_FOOTER}) AS n_footers_left
FROM classified GROUP BY file_path"""

RECORDS_BY_CONTENT = f"""
WITH {CLASSIFIED_LINES}
SELECT file_path, line_no, {TEXT_FIELDS}, line_class IN ('header', 'footer') AS rescued
FROM classified WHERE NOT {_IS_HEADER} AND NOT {_IS_FOOTER} AND len(f) = 10 AND f[1] <> '' AND f[2] <> ''"""

DUPLICATE_RECORDS = f"""
WITH {CLASSIFIED_LINES}
SELECT line_text, count(*) AS n_copies, count(DISTINCT file_path) AS n_files, min(file_path) AS first_file,
    first(line_no ORDER BY file_path, line_no) AS first_line_no
FROM accepted GROUP BY line_text HAVING count(*) > 1"""

DATE_FOLDERS = f"""
WITH {CLASSIFIED_LINES}
SELECT CASE WHEN {day("f[3]")} IS NULL THEN 'undated' ELSE f[3] END AS date_folder,
    count(DISTINCT line_text) AS n_records, count(*) - count(DISTINCT line_text) AS n_duplicates
FROM accepted GROUP BY ALL"""

DISTINCT_ACCEPTED_LINES = (
    f"WITH {CLASSIFIED_LINES} SELECT DISTINCT line_text FROM accepted"
)

DUPLICATE_FILES = """
WITH contents AS (
    SELECT file_path, count(*) AS n_lines, list(line_text ORDER BY line_text) AS content,
        list(line_text ORDER BY line_no) AS in_order
    FROM insurance_lines GROUP BY file_path)
SELECT file_path, first_value(file_path) OVER landing AS original_path, n_lines,
    in_order = first_value(in_order) OVER landing AS same_order
FROM contents LEFT JOIN insurance_files USING (file_path)
WINDOW landing AS (PARTITION BY content ORDER BY landed_at NULLS LAST, file_path)
QUALIFY row_number() OVER landing > 1"""

REPAIRED_REJECTS = f"""
WITH {CLASSIFIED_LINES},
ragged AS (SELECT * FROM classified WHERE line_class = 'ragged'),
readings AS (
    SELECT file_path, line_no, 1 AS attempt, 'quoted' AS repair,
        [CASE WHEN starts_with(piece, '"') THEN replace(piece[2:-2], '""', '"') ELSE piece END
            FOR piece IN regexp_extract_all(line_text || ',', '({_QUOTED_OR_PLAIN}),', 1)] AS f
    FROM ragged WHERE regexp_full_match(line_text || ',', '(?:(?:{_QUOTED_OR_PLAIN}),)+')
    UNION ALL
    SELECT file_path, line_no, 2, 'trailing', f[1:10] FROM ragged WHERE list_distinct(f[11:]) = ['']
    UNION ALL
    SELECT file_path, line_no, 3, 'tilde', string_split(line_text, '~') FROM ragged)
SELECT file_path, line_no, repair, {TEXT_FIELDS} FROM readings WHERE len(f) = 10
QUALIFY row_number() OVER (PARTITION BY file_path, line_no ORDER BY attempt) = 1"""

CHANGES_BETWEEN_DAYS = f"""
WITH {CLASSIFIED_LINES},
daily AS (
    SELECT f[1] AS issuerid, f[8] AS custnum, f[3] AS businessdate,
        list_sort(list(DISTINCT array_to_string(f[1:2] || f[4:10], ','))) AS records
    FROM accepted GROUP BY ALL)
SELECT issuerid, custnum,
    CASE WHEN earlier.records IS NULL THEN 'added' WHEN later.records IS NULL THEN 'removed' ELSE 'changed' END
        AS change_kind,
    coalesce(len(earlier.records), 0) AS n_before, coalesce(len(later.records), 0) AS n_after
FROM (SELECT * FROM daily WHERE businessdate = '2019-10-01') earlier
FULL JOIN (SELECT * FROM daily WHERE businessdate = '2019-10-02') later USING (issuerid, custnum)
WHERE earlier.records IS DISTINCT FROM later.records"""

TYPED_RECORDS = f"WITH {TYPED_LINES} SELECT * FROM typed"

REJECTED_LINES = f"""
WITH {TYPED_LINES}
SELECT file_path, line_no, len(f)::INT AS n_fields,
    CASE WHEN len(f) = 10 THEN 'bad_value' ELSE 'field_count' END AS reason,
    CASE WHEN len(f) = 10 THEN bad_columns END AS bad_columns, line_text
FROM parsed WHERE NOT ({IS_BLANK}) AND (len(f) <> 10 OR bad_columns <> '')"""

RECORDS_BY_HEADER = f"""
WITH {CLASSIFIED_LINES},
named AS (
    SELECT *, string_split('{FIELDS}', ', ') AS standard,
        [CASE trim(name, ' ') WHEN 'stcd' THEN 'statecode' WHEN 'srcnm' THEN 'sourcename' ELSE trim(name, ' ') END
            FOR name IN string_split(translate(first_text, {_ASCII_LOWER}), ',')] AS header_names
    FROM classified WHERE NOT ({IS_BLANK})),
mapped AS (
    SELECT file_path, line_no, [f[list_position(header_names, name)] FOR name IN standard] AS f
    FROM named WHERE list_has_any(header_names, standard) AND line_text <> first_text AND len(f) = len(header_names)
    UNION ALL
    SELECT file_path, line_no, f FROM named WHERE NOT list_has_any(header_names, standard) AND len(f) = 10)
SELECT file_path, line_no, {FIELDS} FROM ({typed_fields("mapped")}) WHERE bad_columns = ''"""

OUTCOME_PAIRS = f"""
WITH {CLASSIFIED_LINES}, {TYPED_LINES}
SELECT line_class AS cleanse_outcome,
    CASE WHEN {IS_BLANK} THEN 'blank' WHEN len(f) <> 10 OR bad_columns <> '' THEN 'malformed'
        WHEN {IS_COMPLETE} THEN 'kept' ELSE 'incomplete' END AS curate_outcome,
    count(*) AS n_lines, count(DISTINCT file_path) AS n_files
FROM parsed JOIN (SELECT file_path, line_no, line_class FROM classified) USING (file_path, line_no) GROUP BY ALL"""

DELIVERY_DELAYS = f"""
WITH {TYPED_LINES},
delays AS (
    SELECT sender, landed_at::DATE AS landed_date, landed_at::DATE - businessdate AS delay
    FROM typed JOIN insurance_files USING (file_path) WHERE businessdate IS NOT NULL)
SELECT sender, landed_date, count(*) AS n_records, count(*) FILTER (delay < 0) AS n_early,
    count(*) FILTER (delay > 1) AS n_late, max(delay)::INT AS max_delay, avg(delay) AS avg_delay
FROM delays GROUP BY ALL"""

SENDER_SCORES = f"""
WITH {CLASSIFIED_LINES}
SELECT sender, count(DISTINCT file_path) AS n_files,
    n_files - count(DISTINCT file_path) FILTER (line_class = 'accepted') AS n_files_without_records,
    count(line_no) AS n_raw,
    count(*) FILTER (line_class = 'ragged') AS n_ragged,
    count(*) FILTER (line_class = 'empty_key') AS n_empty_key,
    count(*) FILTER (line_class = 'accepted') AS n_accepted,
    (n_ragged + n_empty_key) / nullif(n_ragged + n_empty_key + n_accepted, 0) AS reject_share
FROM insurance_files LEFT JOIN classified USING (file_path) GROUP BY sender"""

QUALITY_GATE_OUTCOMES = f"""
WITH {CLASSIFIED_LINES}, {TYPED_LINES},
figures AS (
    SELECT file_path, min(first_text) AS first_text,
        count(*) FILTER (line_class NOT IN ('header', 'footer', 'blank')) AS n_lines,
        count(*) FILTER (line_class = 'accepted' AND issuerid IS NOT NULL AND issuerid2 IS NOT NULL) AS n_good
    FROM classified LEFT JOIN typed USING (file_path, line_no) FULL JOIN insurance_files USING (file_path)
    GROUP BY ALL)
SELECT file_path, CASE
        WHEN n_lines = 0 THEN 'empty'
        WHEN original_path IS NOT NULL THEN 'resent'
        WHEN translate(first_text, {_ASCII_LOWER}) <> replace('{FIELDS}', ' ', '') THEN 'bad_header'
        WHEN verdict <> 'match' THEN 'bad_total'
        WHEN 10 * n_good < 9 * n_lines THEN 'too_dirty'
        ELSE 'published' END AS outcome,
    n_lines, n_good, if(outcome = 'published', n_good, 0) AS n_published
FROM figures LEFT JOIN ({CONTROL_TOTALS}) USING (file_path)
LEFT JOIN (SELECT file_path, original_path FROM ({DUPLICATE_FILES})) USING (file_path)"""
