"""Customer vocabulary analysis. ``messages`` is the output of ``chat_messages.get_customer_messages``."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sievehouse.functions.text import match_key
from sievehouse.operators.columns import evaluate_once
from sievehouse.operators.joins import Lookup, with_group_aggregates
from sievehouse.operators.pagerank import pagerank
from sievehouse.operators.ranking import top_n_per_group
from sievehouse.operators.words import (
    extract_bigrams,
    extract_bigrams_without_stopwords,
    remove_stopwords,
    tokenize,
)
from sievehouse.plans.chat_messages import (
    RECORD_KEY,
    count_words,
    extract_message_words,
)
from sievehouse.runtime.scratch import materialize

_SCORE_DECIMALS = 9


def find_top_words_per_user(word_table: DataFrame, n: int = 5) -> DataFrame:
    """Return each user's ``n`` most frequent words in the word table, with their share of the user's words."""
    counts = count_words(word_table.filter("id IS NOT NULL AND chat_splits != ''"))
    totals = counts.groupBy("id").agg(F.sum("cnt").alias("total"))
    top_words = top_n_per_group(counts, ["id"], [F.desc("cnt"), "chat_splits"], n).join(
        totals, "id"
    )
    return top_words.select(
        "id",
        "rank_no",
        "chat_splits",
        "cnt",
        (F.col("cnt") / F.col("total")).alias("word_share"),
    )


def normalize_terms(messages: DataFrame, stopwords: DataFrame) -> DataFrame:
    """Return each non-stopword's surface ``form`` and its ``term``, normalized for case and special characters."""
    forms = messages.select(
        "sent_date", "id", F.explode(F.split("chattext", r"[\x00-\x20]")).alias("form")
    )
    terms = evaluate_once(forms, term=match_key(F.col("form"))).filter("term != ''")
    return remove_stopwords(
        terms, "term", stopwords.select(match_key(F.col("stopword")))
    )


def build_normalized_vocabulary(messages: DataFrame, stopwords: DataFrame) -> DataFrame:
    """Count occurrences, distinct surface forms and distinct users for each term from :func:`normalize_terms`."""
    by_term = normalize_terms(messages, stopwords).groupBy("term")
    return by_term.agg(
        F.count("*").alias("cnt"),
        F.count_distinct("form").alias("n_forms"),
        F.count_distinct("id").alias("n_users"),
    )


def summarize_stopword_usage(
    messages: DataFrame, stopwords: DataFrame, candidate_percent: int = 1
) -> DataFrame:
    """Count usage of each stopword and of unlisted words found in at least ``candidate_percent``% of messages."""
    with_text = messages.filter(F.col("chattext").isNotNull())
    # Emit all words of a message, then its distinct words and a null marker used to count the message itself.
    distinct_with_marker = F.array_append(F.array_distinct("words"), F.lit(None))
    exploded = evaluate_once(with_text, words=tokenize(F.col("chattext"))).select(
        F.size("words").alias("n_words"),
        F.posexplode(F.concat("words", distinct_with_marker)).alias("place", "word"),
    )
    is_occurrence = F.col("place") < F.col("n_words")
    counts = materialize(
        exploded.groupBy("word").agg(
            F.count_if(is_occurrence).alias("cnt"),
            F.count_if(~is_occurrence).alias("n_messages"),
        )
    )
    total_messages = (
        counts.filter(F.col("word").isNull()).select(F.sum("n_messages")).scalar()
    )
    is_common = F.col("n_messages") * 100 >= total_messages * candidate_percent

    known_stopwords = (
        stopwords.toDF("word").dropna().distinct().withColumn("listed", F.lit(True))
    )
    usage = (
        known_stopwords.join(counts.dropna(subset="word"), "word", "full")
        .fillna(0)
        .fillna(False)
    )
    return usage.filter(F.col("listed") | is_common)


def rank_words_by_tfidf(
    messages: DataFrame, stopwords: DataFrame, n: int = 3
) -> DataFrame:
    """Return each user's top ``n`` words by TF-IDF score, treating all of a user's messages as one document."""
    words = extract_message_words(messages.filter(F.col("id").isNotNull()), stopwords)
    counts = materialize(words.groupBy("id", "word").agg(F.count("*").alias("cnt")))
    with_doc_freq = with_group_aggregates(
        counts, ["word"], spread_by=["id"]
    ).withColumnRenamed("group_size", "n_users")
    total_users = counts.select(F.count_distinct("id")).scalar()

    score = F.col("cnt") * F.log(total_users / F.col("n_users"))
    scored = with_doc_freq.withColumn("score", score)
    top_words = top_n_per_group(
        scored, ["id"], [F.round("score", _SCORE_DECIMALS).desc(), "word"], n
    )
    return top_words.select("id", "rank_no", "word", "cnt", "n_users", "score")


def find_frequent_bigrams(
    messages: DataFrame, stopwords: DataFrame, min_count: int = 5
) -> DataFrame:
    """Return frequent bigrams that contain no stopwords, with their ``lift`` (observed over expected frequency)."""
    bigrams = extract_bigrams(messages, tokenize(F.col("chattext")))
    for word_col in bigrams.columns:
        bigrams = remove_stopwords(bigrams, word_col, stopwords)
    counts = materialize(
        bigrams.groupBy(*bigrams.columns).agg(F.count("*").alias("cnt"))
    )

    frequent = counts.filter(F.col("cnt") >= min_count)
    for word_col in bigrams.columns:
        totals = counts.groupBy(word_col).agg(
            F.sum("cnt").cast("double").alias(f"{word_col}_total")
        )
        frequent = Lookup(totals, [word_col]).join_to(
            frequent, spread_by=bigrams.columns
        )
    total_bigrams = counts.select(F.sum("cnt").cast("double")).scalar()
    lift = (
        F.col("cnt")
        * total_bigrams
        / (F.col("first_word_total") * F.col("second_word_total"))
    )
    return frequent.select(*counts.columns, lift.alias("lift"))


def find_trending_words(
    messages: DataFrame, stopwords: DataFrame, min_count: int = 5, min_growth: float = 3
) -> DataFrame:
    """Return words whose daily share grew by a factor of at least ``min_growth`` from the previous day.

    Add-one smoothing is applied to the previous day's count so that new words have finite growth.
    """
    words = extract_message_words(
        messages.filter(F.col("sent_date").isNotNull()), stopwords
    )
    counts = materialize(
        words.groupBy("sent_date", "word").agg(F.count("*").alias("cnt"))
    )
    totals = counts.groupBy("sent_date").agg(F.sum("cnt").cast("double").alias("total"))
    previous_totals = totals.select(F.date_add("sent_date", 1), "total").toDF(
        "sent_date", "previous_total"
    )

    previous_day_window = (
        Window.partitionBy("word")
        .orderBy(F.unix_date("sent_date"))
        .rangeBetween(-1, -1)
    )
    growth = (
        F.col("cnt")
        * F.col("previous_total")
        / ((F.col("previous_cnt") + 1) * F.col("total"))
    )
    frequent = counts.withColumn(
        "previous_cnt", F.coalesce(F.sum("cnt").over(previous_day_window), F.lit(0))
    ).filter(F.col("cnt") >= min_count)
    with_totals = Lookup(
        totals.join(previous_totals, "sent_date"), ["sent_date"]
    ).join_to(frequent, spread_by=["word"])
    return with_totals.select(*frequent.columns, growth.alias("growth")).filter(
        F.col("growth") >= min_growth
    )


def compute_textrank(
    messages: DataFrame, stopwords: DataFrame, iterations: int = 20
) -> DataFrame:
    """Compute TextRank (Mihalcea and Tarau, 2004): PageRank over the co-occurrence graph of adjacent words."""
    bigrams = extract_bigrams_without_stopwords(
        messages, RECORD_KEY, tokenize(F.col("chattext")), stopwords
    )
    edges = (
        bigrams.filter("first_word != second_word")
        .groupBy(
            F.least(*bigrams.columns).alias("a"),
            F.greatest(*bigrams.columns).alias("b"),
        )
        .count()
    )
    return pagerank(edges, iterations).withColumnRenamed("node", "word")
