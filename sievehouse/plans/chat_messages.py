"""Parse raw chat records and tokenize customer messages. All transformations also support streaming DataFrames."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sievehouse.operators.columns import evaluate_once
from sievehouse.operators.json_objects import may_contain_string, parse_objects
from sievehouse.operators.words import split_on_spaces, remove_stopwords
from sievehouse.schemas import CHAT_MESSAGE

# Speaker codes used in the agentcustind column.
CUSTOMER, AGENT = "c", "a"

RECORD_KEY = ("partition_no", "offset_no")


def parse_messages(records: DataFrame) -> DataFrame:
    """Parse the payload, adding ``well_formed`` and either ``id``, ``chattext`` and ``agentcustind`` or ``fault``."""
    return parse_objects(records, "payload", CHAT_MESSAGE)


def is_from_speaker(speaker: str) -> Column:
    """Return whether ``agentcustind`` equals ``speaker`` exactly. Null-safe: a missing code yields false."""
    return F.col("agentcustind").eqNullSafe(speaker)


def get_customer_messages(records: DataFrame) -> DataFrame:
    """Return customer messages with ``sent_date`` added. Most other records are filtered out before parsing."""
    candidates = parse_messages(
        records.filter(may_contain_string(F.col("payload"), CUSTOMER))
    )
    return candidates.filter(is_from_speaker(CUSTOMER)).withColumn(
        "sent_date", F.col("sent_at").cast("date")
    )


def build_word_table_rows(messages: DataFrame, stopwords: DataFrame) -> DataFrame:
    """Build one word-table row per non-stopword token, including empty tokens, with its source record key."""
    tokens = messages.select(
        "*", F.posexplode(split_on_spaces(F.col("chattext"))).alias("place", "piece")
    )
    return remove_stopwords(tokens, "piece", stopwords).select(
        *RECORD_KEY,
        (F.col("place") + 1).alias("word_no"),
        "id",
        F.col("piece").alias("chat_splits"),
        "sent_date"
    )


def tokenize_records(records: DataFrame) -> DataFrame:
    """Return every record's key, plus ``id`` and ``words`` (including empty tokens) for customer messages."""
    candidate_payload = F.when(
        may_contain_string(F.col("payload"), CUSTOMER), F.col("payload")
    )
    parsed = parse_messages(
        evaluate_once(records, candidate=candidate_payload).withColumn(
            "payload", F.col("candidate")
        )
    )
    return parsed.select(
        *RECORD_KEY,
        "id",
        F.when(is_from_speaker(CUSTOMER), split_on_spaces(F.col("chattext"))).alias(
            "words"
        )
    )


def explode_non_stopwords(tokenized: DataFrame, stopwords: DataFrame) -> DataFrame:
    """Explode the output of :func:`tokenize_records` into one ``chat_splits`` row per non-stopword token."""
    words = tokenized.select(*RECORD_KEY, "id", F.explode("words").alias("chat_splits"))
    return remove_stopwords(words, "chat_splits", stopwords)


def extract_message_words(messages: DataFrame, stopwords: DataFrame) -> DataFrame:
    """Return ``sent_date``, ``id`` and ``word`` for each non-empty word that is not a stopword."""
    return _explode_words(messages, split_on_spaces(F.col("chattext")), stopwords)


def extract_words_with_message_markers(
    messages: DataFrame, stopwords: DataFrame
) -> DataFrame:
    """Return :func:`extract_message_words` rows plus a null-word marker per message, to count both in one pass."""
    words = F.coalesce(split_on_spaces(F.col("chattext")), F.array())
    return _explode_words(messages, F.array_append(words, F.lit(None)), stopwords)


def _explode_words(
    messages: DataFrame, words: Column, stopwords: DataFrame
) -> DataFrame:
    exploded = messages.select("sent_date", "id", F.explode(words).alias("word"))
    return remove_stopwords(exploded.filter("NOT word <=> ''"), "word", stopwords)


def count_words(words: DataFrame) -> DataFrame:
    """Count word-table rows per ``id`` and ``chat_splits``. A null word produces a row with a ``cnt`` of 0."""
    return words.groupBy("id", "chat_splits").agg(F.count("chat_splits").alias("cnt"))
