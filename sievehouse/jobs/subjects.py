"""Topic modelling for customer chats."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sievehouse.operators.topics import TopicModel, fit_topic_model
from sievehouse.plans.chat_vocabulary import normalize_terms
from sievehouse.runtime.actions import run_concurrently
from sievehouse.sinks.files import write_parquet

_CHAT_KEY = ("id", "sent_date")


def discover_topics(
    messages: DataFrame, stopwords: DataFrame, output: str, n_subjects: int = 16
) -> DataFrame:
    """Fit a topic model and return each user's dominant topic with its top terms.

    Overwrites ``subjects``, ``users`` and ``model`` under ``output``. A document is one user's messages on one day.
    The dominant topic accounts for the largest share (``subject_share``) of the user's terms. Every user with at
    least one term is assigned a topic.
    """
    spark = messages.sparkSession
    terms = normalize_terms(messages.filter(F.col("id").isNotNull()), stopwords)
    model = fit_topic_model(
        terms.groupBy(*_CHAT_KEY, "term").count(), _CHAT_KEY, n_subjects
    )

    descriptions = F.lit(
        [" ".join(top_terms) for top_terms in model.typical_terms]
    ).cast("array<string>")
    topics = spark.tvf.posexplode(descriptions).selectExpr(
        "pos + 1 AS subject_no", "col AS typical_words"
    )
    user_topics, *_ = run_concurrently(
        spark,
        lambda: write_parquet(
            _get_dominant_topics(model, n_subjects), f"{output}/users"
        ),
        lambda: write_parquet(topics, f"{output}/subjects"),
        lambda: write_parquet(model.terms, f"{output}/model"),
    )
    return user_topics.withColumn(
        "typical_words", F.get(descriptions, F.col("subject_no") - 1)
    )


def _get_dominant_topics(model: TopicModel, n_subjects: int) -> DataFrame:
    topic_sums = [F.sum(F.get("weights", index)) for index in range(n_subjects)]
    weights = F.array(*topic_sums)
    total_weight = sum(topic_sums)
    max_weight = F.array_max(weights)
    return model.documents.groupBy("id").agg(
        F.array_position(weights, max_weight).cast("int").alias("subject_no"),
        (max_weight / total_weight).alias("subject_share"),
    )
