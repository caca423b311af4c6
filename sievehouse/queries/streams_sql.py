"""Expected results of the streaming queries after all input is processed, in DuckDB SQL."""

from sievehouse.queries.shared_sql import (
    CHAT_MESSAGES,
    CHAT_WORDS,
    CLASSIFIED_LINES,
    ENRICHED_FACTS,
)

CUMULATIVE_WORD_COUNTS = f"""
WITH {CHAT_WORDS}
SELECT id, chat_splits, count(chat_splits) AS cnt
FROM (SELECT id, chat_splits FROM chat_word_history UNION ALL SELECT id, word FROM kept_pieces) GROUP BY ALL"""

STREAMED_WORD_COUNTS = f"""
WITH {CHAT_WORDS}
SELECT id, word AS chat_splits, count(*) AS cnt FROM kept_pieces GROUP BY ALL"""

PROGRESS_BY_PARTITION = f"""
WITH {CHAT_WORDS}
SELECT partition_no, count(*) AS n_records, min(offset_no) AS first_offset, max(offset_no) AS last_offset,
    (SELECT count(*) FROM kept_pieces WHERE kept_pieces.partition_no = chat_records.partition_no) AS n_words
FROM chat_records GROUP BY partition_no"""

WORDS_BY_DAY = f"""
WITH {CHAT_WORDS}
SELECT partition_no, offset_no, word_no::INT AS word_no, id, word AS chat_splits, sent_date FROM kept_pieces"""

TOP_WORD_PER_USER = f"""
WITH {CHAT_WORDS}
SELECT id, word AS chat_splits, count(*) AS cnt, (sum(count(*)) OVER (PARTITION BY id))::BIGINT AS n_words
FROM words WHERE id IS NOT NULL GROUP BY id, word
QUALIFY row_number() OVER (PARTITION BY id ORDER BY count(*) DESC, word) = 1"""

EXACT_WORD_COUNTS = (
    f"WITH {CHAT_WORDS} SELECT word, count(*) AS cnt FROM words GROUP BY word"
)

HOURLY_FEED_HEALTH = f"""
WITH {CHAT_MESSAGES}
SELECT date_trunc('hour', sent_at) AS hour_start, count(*) FILTER (agentcustind = 'c') AS n_customer,
    count(*) FILTER (agentcustind = 'a') AS n_agent,
    count(*) FILTER (well_formed AND coalesce(agentcustind, '') NOT IN ('c', 'a')) AS n_other,
    count(*) FILTER (NOT well_formed) AS n_malformed, count(DISTINCT id) AS n_users
FROM messages GROUP BY 1"""

DEDUPLICATED_MESSAGES = f"""
WITH {CHAT_MESSAGES}
SELECT sent_at, id, chattext, agentcustind FROM messages WHERE well_formed
GROUP BY sent_at, payload, id, chattext, agentcustind"""

CHAT_SESSIONS = f"""
WITH {CHAT_MESSAGES},
spaced AS (
    SELECT *, epoch_us(sent_at) - lag(epoch_us(sent_at)) OVER (PARTITION BY id ORDER BY sent_at) AS silence
    FROM messages WHERE id IS NOT NULL AND sent_at IS NOT NULL),
numbered AS (
    SELECT *, count(*) FILTER (silence > 1800000000) OVER (PARTITION BY id ORDER BY sent_at) AS session_no FROM spaced)
SELECT id, min(sent_at) AS started_at, max(sent_at) AS ended_at, count(*) AS n_messages,
    count(*) FILTER (agentcustind = 'c') AS n_customer, count(*) FILTER (agentcustind = 'a') AS n_agent
FROM numbered GROUP BY id, session_no"""

LOAD_LOG = f"""
WITH {CLASSIFIED_LINES},
arrivals AS (
    SELECT file_path, row_number() OVER (PARTITION BY line_text ORDER BY landed_at, file_path) AS copy_no
    FROM accepted JOIN insurance_files USING (file_path))
SELECT file_path, landed_at, count(copy_no) AS n_accepted, count(*) FILTER (copy_no = 1) AS n_new
FROM insurance_files LEFT JOIN arrivals USING (file_path) GROUP BY ALL"""

DAILY_AGES = f"""
WITH {ENRICHED_FACTS}
SELECT businessdate, statedesc, protocol, count(*) AS count_age, avg(years) AS avg_age FROM enriched GROUP BY ALL"""

PROGRESS_BY_BATCH = f"""
WITH {CHAT_WORDS},
arrivals AS (
    SELECT partition_no, offset_no, (row_number() OVER (PARTITION BY partition_no ORDER BY offset_no) - 1) * 5
        // count(*) OVER (PARTITION BY partition_no) AS batch_no
    FROM chat_records),
stored AS MATERIALIZED (
    SELECT -1 AS stored_in, id, chat_splits FROM chat_word_history
    UNION ALL
    SELECT batch_no, id, word FROM kept_pieces JOIN arrivals USING (partition_no, offset_no)),
batches AS (
    SELECT batch_no, count(*) AS n_records, (SELECT count(*) FROM stored WHERE stored_in = batch_no) AS n_words
    FROM arrivals GROUP BY batch_no),
leaders AS (
    SELECT batch_no, id, chat_splits, count(chat_splits) AS cnt,
        row_number() OVER (PARTITION BY batch_no ORDER BY cnt DESC, id NULLS FIRST, chat_splits NULLS FIRST) AS rank_no
    FROM batches JOIN stored ON stored_in <= batch_no GROUP BY batch_no, id, chat_splits QUALIFY rank_no <= 5)
SELECT batch_no, coalesce(rank_no, 0)::INT AS rank_no, n_records, n_words, id, chat_splits, cnt
FROM batches LEFT JOIN leaders USING (batch_no)"""
