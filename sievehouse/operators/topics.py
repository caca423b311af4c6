"""Topic modelling with a mixture of word distributions fitted by expectation maximisation (Nigam et al., 2000).

The input is term counts: one row per document and ``term`` with its ``count``. The model is a table, and the E-step
and M-step are each a join and an aggregation, so no sampling or vocabulary pruning is needed at any scale. Sums use
fixed-point integers (ten-thousandths), which makes the result deterministic regardless of partitioning.

The counts are partitioned by document once, and each iteration joins the topic probabilities and the model to them
without reshuffling them. If the model is too large to broadcast, only the counts of its rarest terms are shuffled.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sievehouse.operators.joins import Lookup, estimate_row_bytes
from sievehouse.operators.ranking import top_n_per_group
from sievehouse.runtime.actions import WriteMetrics, persisted
from sievehouse.runtime.scratch import drop_materialized, materialize
from sievehouse.runtime.session import get_max_broadcast_bytes

_FIXED_POINT_SCALE = 10_000
_SMOOTHING = 0.5
_TERMS_PER_PIECE = 20_000
_COUNTS_PER_PARTITION = 500_000
_CHUNK_KEY = ["document", "piece_no"]


@dataclass(frozen=True)
class TopicModel:
    """A fitted topic model.

    ``documents`` holds per-topic word counts as fixed-point ``weights`` (ten-thousandths), and ``terms`` holds
    each term's per-topic ``occurrences``.
    """

    typical_terms: list[list[str]]
    documents: DataFrame
    terms: DataFrame


def fit_topic_model(
    counts: DataFrame,
    keys: Sequence[str],
    n_topics: int,
    *,
    iterations: int = 10,
    n_typical: int = 8,
) -> TopicModel:
    """Fit ``n_topics`` topics and compute each document's topic weights."""
    counts = materialize(
        counts.select(F.struct(*keys).alias("document"), "term", "count")
    )
    documents = _initialize_topics(counts, n_topics)
    with persisted(_partition_by_chunk(counts, documents)) as chunks:
        # Populate the cache first: Spark only knows a cached table's partitioning once it is materialized.
        chunks.count()
        for steps_left in reversed(range(iterations)):
            terms, totals = _update_term_topics(chunks, documents, n_topics)
            drop_materialized(documents)
            documents = _update_document_topics(chunks, terms, totals, n_topics)
            if steps_left:
                drop_materialized(terms.rows)

    weights = F.transform("shares", lambda prob: prob * F.col("n_words")).alias(
        "weights"
    )
    model = terms.rows.select(
        "term",
        F.transform("occurrences", lambda x: x / _FIXED_POINT_SCALE).alias(
            "occurrences"
        ),
    )
    return TopicModel(
        _get_top_terms(model, n_topics, n_typical),
        documents.select("document.*", weights),
        model,
    )


def _document_size_aggregates() -> list[Column]:
    return [F.count("*").alias("n_terms"), F.sum("count").alias("n_words")]


def _initialize_topics(counts: DataFrame, n_topics: int) -> DataFrame:
    """Assign each document an initial topic from one of its terms, sampled by weighted MinHash.

    A term has the same hash in every document, so similar documents tend to start in the same topic.
    """
    sample_key = -F.log(
        (F.shiftrightunsigned(F.xxhash64("term"), 11) + 1) / 2**53
    ) / F.col("count")
    topic = F.min(
        F.struct(sample_key, F.pmod(F.hash("term"), F.lit(n_topics)).alias("topic"))
    )["topic"]
    probs = F.array(
        *((topic == k).cast("long") * _FIXED_POINT_SCALE for k in range(n_topics))
    ).alias("shares")
    return materialize(
        counts.groupBy("document").agg(*_document_size_aggregates(), probs)
    )


def _n_chunks() -> Column:
    return F.ceil(F.col("n_terms") / _TERMS_PER_PIECE)


def _partition_by_chunk(counts: DataFrame, documents: DataFrame) -> DataFrame:
    """Partition and sort the counts by document chunk. Only documents large enough to cause skew are split."""
    large_docs = Lookup(
        documents.filter(_n_chunks() > 1).select("document", "n_terms"),
        ["document"],
        weight="n_terms",
    )
    chunk_no = F.pmod(F.xxhash64("term"), F.coalesce(_n_chunks(), F.lit(1))).alias(
        "piece_no"
    )
    chunks = large_docs.join_to(counts, ["term"], "left").select(
        *counts.columns, chunk_no
    )
    min_partitions = math.ceil(counts.count() / _COUNTS_PER_PARTITION)
    n_partitions = max(
        min_partitions, counts.sparkSession.sparkContext.defaultParallelism
    )
    return chunks.repartition(n_partitions, *_CHUNK_KEY).sortWithinPartitions(
        *_CHUNK_KEY
    )


def _update_term_topics(
    chunks: DataFrame, documents: DataFrame, n_topics: int
) -> tuple[Lookup, list[float]]:
    """Run the M-step, returning each term's per-topic ``occurrences`` and the smoothed topic totals."""
    occurrences = F.array(
        *(F.sum(F.col("count") * F.get("shares", k)) for k in range(n_topics))
    )
    probs = documents.select(
        "document",
        F.explode(F.sequence(F.lit(0), _n_chunks() - 1)).alias("piece_no"),
        "shares",
    )
    by_term = chunks.join(probs.hint("merge"), _CHUNK_KEY).groupBy("term")
    metrics = WriteMetrics(
        by_term.agg(
            F.count("*").alias("n_documents"), occurrences.alias("occurrences")
        ),
        n_terms=F.lit(1),
        **{str(k): F.get("occurrences", k) for k in range(n_topics)},
    )
    terms = Lookup(metrics.rows, ["term"], weight="n_documents")
    totals = metrics.totals()
    return terms, [
        totals[str(k)] + _SMOOTHING * _FIXED_POINT_SCALE * max(totals["n_terms"], 1)
        for k in range(n_topics)
    ]


def _with_occurrences(chunks: DataFrame, terms: Lookup) -> DataFrame:
    """Join the model to the counts, broadcasting the terms with the highest document frequency up to the size limit."""
    if (
        terms.fits_in_memory
        or (min_doc_freq := _find_broadcast_min_doc_freq(terms.rows)) is None
    ):
        return terms.join_to(chunks, ["document"])
    common_terms = terms.rows.filter(F.col("n_documents") >= min_doc_freq)
    rare_term_counts = chunks.join(
        F.broadcast(common_terms.select("term")), "term", "left_anti"
    )
    return chunks.join(F.broadcast(common_terms), "term").unionByName(
        terms.join_to(rare_term_counts, ["document"])
    )


def _find_broadcast_min_doc_freq(terms: DataFrame) -> int | None:
    """Return a minimum document frequency that keeps the terms within the broadcast limit, or None if none fit."""
    by_magnitude = terms.groupBy(F.floor(F.log2("n_documents")))
    buckets = by_magnitude.agg(
        F.min("n_documents"), F.sum(estimate_row_bytes(terms.schema))
    ).collect()
    min_doc_freq = None
    remaining_bytes = get_max_broadcast_bytes(terms.sparkSession)
    for _, n_documents, n_bytes in sorted(buckets, reverse=True):
        if n_bytes > remaining_bytes:
            break
        min_doc_freq = n_documents
        remaining_bytes = remaining_bytes - n_bytes
    return min_doc_freq


def _update_document_topics(
    chunks: DataFrame, terms: Lookup, totals: list[float], n_topics: int
) -> DataFrame:
    log_totals = F.lit([math.log(total) for total in totals])

    def log_likelihood(topic: int) -> Column:
        return F.sum(
            F.col("count")
            * F.floor(
                F.log(F.get("occurrences", topic) + _SMOOTHING * _FIXED_POINT_SCALE)
                * _FIXED_POINT_SCALE
            )
        )

    log_likelihoods = F.array(*map(log_likelihood, range(n_topics))).alias("evidence")
    doc_stats = (
        _with_occurrences(chunks, terms)
        .groupBy("document")
        .agg(*_document_size_aggregates(), log_likelihoods)
    )
    scores = F.zip_with(
        "evidence",
        log_totals,
        lambda x, log_total: x / _FIXED_POINT_SCALE - F.col("n_words") * log_total,
    )
    posteriors = (
        doc_stats.withColumn("scores", scores)
        .withColumn(
            "odds",
            F.transform("scores", lambda score: F.exp(score - F.array_max("scores"))),
        )
        .withColumn("all_odds", F.aggregate("odds", F.lit(0.0), lambda acc, x: acc + x))
        .withColumn(
            "shares",
            F.transform(
                "odds",
                lambda odds: F.floor(
                    odds / F.col("all_odds") * _FIXED_POINT_SCALE + 0.5
                ),
            ),
        )
    )
    return materialize(posteriors.select("document", "n_terms", "n_words", "shares"))


def _get_top_terms(model: DataFrame, n_topics: int, n: int) -> list[list[str]]:
    """Return the top ``n`` terms per topic, preferring terms that are frequent in the topic and rare outside it."""
    total = F.aggregate("occurrences", F.lit(0.0), lambda acc, x: acc + x).alias(
        "total"
    )
    term_topics = model.select("*", total).select(
        "term", "total", F.posexplode("occurrences").alias("topic", "within")
    )
    relevance = F.col("within") ** 2 / F.col("total")
    top_terms = top_n_per_group(
        term_topics.filter("within > 0"), ["topic"], [relevance.desc(), "term"], n
    )
    ranked = sorted(top_terms.select("rank_no", "topic", "term").take(n_topics * n))
    return [[row.term for row in ranked if row.topic == k] for k in range(n_topics)]
