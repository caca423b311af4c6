"""DuckDB reference SQL for the batch chat queries."""

from sievehouse.queries.shared_sql import CHAT_MESSAGES, CHAT_WORDS, sanitized

PARSED_MESSAGES = f"WITH {CHAT_MESSAGES} SELECT * EXCLUDE (payload) FROM messages"

PAYLOAD_ERRORS = rf"""
WITH {CHAT_MESSAGES}
SELECT sent_at::DATE AS sent_date,
    CASE WHEN regexp_full_match(coalesce(payload, ''), '[ \t\r\n]*') THEN 'empty'
        WHEN document IS NULL THEN 'invalid_json'
        WHEN json_type(document) <> 'OBJECT' THEN 'not_an_object'
        WHEN NOT id_ok THEN 'bad_id' WHEN NOT text_ok THEN 'bad_chattext' ELSE 'bad_agentcustind' END AS fault,
    count(*) AS n_records, min(partition_no) AS first_partition_no,
    first(offset_no ORDER BY partition_no, offset_no) AS first_offset_no
FROM checked WHERE NOT well_formed GROUP BY 1, 2"""

OFFSET_AUDIT = """
WITH steps AS (
    SELECT partition_no, offset_no, offset_no - lag(offset_no) OVER arrival AS step,
        greatest(epoch_us(max(sent_at) OVER (arrival ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING))
            - epoch_us(sent_at), 0) / 1e6 AS lateness
    FROM chat_records WINDOW arrival AS (PARTITION BY partition_no ORDER BY offset_no))
SELECT partition_no, count(*) AS n_records, count(*) FILTER (step > 1) AS n_gaps,
    max(offset_no) - min(offset_no) + 1 - count(*) AS n_missing, count(*) FILTER (lateness > 600) AS n_late,
    max(lateness) AS max_lateness_seconds
FROM steps GROUP BY partition_no"""

REPLY_TIMES = f"""
WITH {CHAT_MESSAGES},
timed AS (SELECT * FROM messages WHERE id IS NOT NULL AND sent_at IS NOT NULL),
waits AS (
    SELECT asked.sent_at::DATE AS sent_date, (epoch_us(answer.sent_at) - epoch_us(asked.sent_at)) / 1e6 AS wait
    FROM (SELECT * FROM timed WHERE agentcustind = 'c') asked
    ASOF LEFT JOIN (SELECT * FROM timed WHERE agentcustind = 'a') answer
        ON asked.id = answer.id AND asked.sent_at < answer.sent_at)
SELECT sent_date, count(*) AS n_messages, count(*) FILTER (wait <= 3600) AS n_answered,
    avg(wait) FILTER (wait <= 3600) AS avg_wait_seconds, median(wait) FILTER (wait <= 3600) AS median_wait_seconds
FROM waits GROUP BY sent_date"""

_WORDS_AND_MESSAGES = f"""{CHAT_WORDS},
spoken AS (
    SELECT m.sent_date, m.id, partition_no, offset_no, word
    FROM customer_messages m LEFT JOIN words USING (partition_no, offset_no))"""

DAILY_METRICS = f"""
WITH {_WORDS_AND_MESSAGES}
SELECT sent_date, count(DISTINCT (partition_no, offset_no)) AS n_messages, count(DISTINCT id) AS n_users,
    count(word) AS n_words, count(DISTINCT word) AS n_distinct_words
FROM spoken GROUP BY sent_date"""

DAILY_USER_WORDS = f"""
WITH {_WORDS_AND_MESSAGES}
SELECT sent_date, id, count(DISTINCT (partition_no, offset_no)) AS n_messages, count(word) AS n_words,
    count(DISTINCT word) AS n_distinct_words
FROM spoken GROUP BY sent_date, id"""

DAILY_WORD_SHARES = f"""
WITH {CHAT_WORDS},
ranked AS (
    SELECT sent_date, word, count(*) AS n, sum(count(*)) OVER (PARTITION BY sent_date) AS total,
        row_number() OVER (PARTITION BY sent_date ORDER BY count(*) DESC, word) AS place
    FROM words GROUP BY sent_date, word)
SELECT sent_date, least(place, 11)::INT AS slice_no, if(place <= 10, word, NULL) AS word, sum(n)::BIGINT AS cnt,
    sum(n) / max(total) AS word_share
FROM ranked GROUP BY 1, 2, 3"""

EXACT_WEEKLY_METRICS = f"""
WITH {_WORDS_AND_MESSAGES}
SELECT days.sent_date, count(DISTINCT (partition_no, offset_no)) AS n_messages, count(DISTINCT id) AS n_users,
    count(DISTINCT word) AS n_words
FROM (SELECT DISTINCT sent_date FROM spoken) days
JOIN spoken ON spoken.sent_date BETWEEN days.sent_date - 6 AND days.sent_date GROUP BY days.sent_date"""

REBUILT_COUNTS = """
SELECT id, chat_splits, count(*) AS cnt FROM chat_word_history ANTI JOIN stopwords ON chat_splits = stopword
WHERE chat_splits IS NOT NULL GROUP BY ALL"""

TOP_WORDS_PER_USER = """
WITH counts AS (
    SELECT id, chat_splits, count(*) AS cnt FROM chat_word_history
    WHERE id IS NOT NULL AND chat_splits <> '' GROUP BY ALL)
SELECT id, (row_number() OVER (PARTITION BY id ORDER BY cnt DESC, chat_splits))::INT AS rank_no, chat_splits, cnt,
    cnt / sum(cnt) OVER (PARTITION BY id) AS word_share
FROM counts QUALIFY rank_no <= 5"""

NORMALIZED_VOCABULARY = rf"""
WITH {CHAT_WORDS},
forms AS (SELECT id, unnest(regexp_extract_all(chattext, '[^\x00-\x20]+')) AS form FROM customer_messages),
terms AS (SELECT *, lower({sanitized("form")}) AS term FROM forms)
SELECT term, count(*) AS cnt, count(DISTINCT form) AS n_forms, count(DISTINCT id) AS n_users FROM terms
WHERE term <> '' AND term NOT IN (SELECT lower({sanitized("stopword")}) FROM listed) GROUP BY term"""

STOPWORD_USAGE = f"""
WITH {CHAT_WORDS},
counts AS (
    SELECT word, count(*) AS cnt, count(DISTINCT (partition_no, offset_no)) AS n_messages
    FROM pieces WHERE word <> '' GROUP BY word)
SELECT coalesce(word, stopword) AS word, stopword IS NOT NULL AS listed, coalesce(cnt, 0) AS cnt,
    coalesce(n_messages, 0) AS n_messages
FROM counts FULL JOIN listed ON word = stopword
WHERE stopword IS NOT NULL OR n_messages * 100 >= (SELECT count(chattext) FROM customer_messages)"""

TOP_TFIDF_WORDS = f"""
WITH {CHAT_WORDS},
counts AS (
    SELECT id, word, count(*) AS cnt, count(*) OVER (PARTITION BY word) AS n_users
    FROM words WHERE id IS NOT NULL GROUP BY id, word),
scored AS (SELECT *, cnt * ln((SELECT count(DISTINCT id) FROM counts) / n_users) AS score FROM counts)
SELECT id, (row_number() OVER (PARTITION BY id ORDER BY round(score, 9) DESC, word))::INT AS rank_no, word, cnt,
    n_users, score
FROM scored QUALIFY rank_no <= 3"""

FREQUENT_BIGRAMS = f"""
WITH {CHAT_WORDS},
pairs AS (
    SELECT word AS first_word, lead(word) OVER (PARTITION BY partition_no, offset_no ORDER BY word_no) AS second_word
    FROM pieces WHERE word <> ''),
counts AS (
    SELECT *, count(*) AS cnt FROM pairs
    WHERE second_word IS NOT NULL AND first_word NOT IN (FROM listed) AND second_word NOT IN (FROM listed)
    GROUP BY ALL)
SELECT *, cnt * sum(cnt) OVER () / (sum(cnt) OVER (PARTITION BY first_word) * sum(cnt) OVER (PARTITION BY second_word))
    AS lift
FROM counts QUALIFY cnt >= 5"""

TRENDING_WORDS = f"""
WITH {CHAT_WORDS},
counts AS (SELECT sent_date, word, count(*) AS cnt FROM words GROUP BY ALL),
totals AS (SELECT sent_date, count(*) AS total FROM words GROUP BY ALL),
compared AS (
    SELECT today.*, coalesce(earlier.cnt, 0) AS previous_cnt,
        today.cnt * p.total / ((coalesce(earlier.cnt, 0) + 1) * t.total) AS growth
    FROM counts today
    JOIN totals t ON t.sent_date = today.sent_date
    JOIN totals p ON p.sent_date = today.sent_date - 1
    LEFT JOIN counts earlier ON earlier.word = today.word AND earlier.sent_date = today.sent_date - 1)
SELECT * FROM compared WHERE cnt >= 5 AND growth >= 3"""

TEXTRANK_SCORES = f"""
WITH RECURSIVE {CHAT_WORDS},
pairs AS (SELECT word AS a, lead(word) OVER (PARTITION BY partition_no, offset_no ORDER BY word_no) AS b FROM words),
links AS MATERIALIZED (
    SELECT a, b, count(*) AS weight FROM (SELECT a, b FROM pairs UNION ALL SELECT b, a FROM pairs)
    WHERE a <> b GROUP BY ALL),
steps AS (
    SELECT 0 AS step, a AS word, sum(weight)::BIGINT AS strength, count(*) OVER () AS n, 1 / count(*) OVER () AS score
    FROM links GROUP BY a
    UNION ALL
    SELECT step + 1, b, sum(weight)::BIGINT, n, 0.15::DOUBLE / n + 0.85::DOUBLE * sum(score * weight / strength)
    FROM steps JOIN links ON a = word WHERE step < 20 GROUP BY step, b, n)
SELECT word, strength, score FROM steps WHERE step = 20"""
