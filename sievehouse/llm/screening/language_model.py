"""Naive Bayes model that scores a text's likelihood in each language from the hashed byte trigrams of its words."""

import string
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sievehouse.llm.common.tables import text_or_empty
from sievehouse.llm.common.tasks import iter_text_chunks, iter_text_slices

UNDETERMINED = "und"
TRAINING_TEXTS_PER_LANGUAGE = 2000
MAX_LANGUAGES = 500

_BUCKET_BITS = 16
_BUCKETS = 1 << _BUCKET_BITS
_UNSEEN_PROBABILITY_MASS = 0.02
_BATCH_BYTES = 262_144
# Each letter appears in three trigrams, so log-probabilities are divided by three to avoid overcounting.
_OVERLAP = 3
_SPACE = ord(" ")
_LETTERS_ONLY = bytes(
    code if code > 127 or chr(code) in string.ascii_letters else _SPACE
    for code in range(256)
)


@dataclass(frozen=True)
class LanguageModel:
    """Log-probabilities by language and trigram bucket. ``UNDETERMINED`` is last and has uniform weights."""

    languages: list[str]
    weights: np.ndarray

    def log_likelihoods(self, spark: SparkSession, text: Column) -> Column:
        """Return an array of log-likelihoods in ``languages`` order, or null for a non-null ``text`` with no words."""
        broadcast_weights = spark.sparkContext.broadcast(self.weights)

        @F.arrow_udf("array<double>")
        def score_batch(texts: pa.Array) -> pa.Array:
            return pa.concat_arrays(
                [
                    _score_texts(texts[rows], broadcast_weights.value)
                    for rows in iter_text_slices(texts, _BATCH_BYTES)
                ]
            )

        return score_batch(text)


def fit_language_model(
    training_df: DataFrame,
    texts_per_language: int = TRAINING_TEXTS_PER_LANGUAGE,
    strictness: float = 0.0,
) -> LanguageModel:
    """Fit a model on at most ``texts_per_language`` distinct, untruncated texts for each language in ``lang``.

    Sampling is hash-based. Rows without a label or text are ignored; if no rows remain, the model contains only
    ``UNDETERMINED``. To bound the model's size, more than ``MAX_LANGUAGES`` labels raise a ``ValueError``.

    ``strictness`` sets how well a text must fit a language to outscore ``UNDETERMINED``: better than chance at 0, about
    as well as the training texts at 1. At 0, an unseen language in a known script is classified as the closest known
    one. If the corpus has such languages, 0.5 rejects most of their texts, along with a few in known languages.
    """
    texts = training_df.select(
        F.col("lang").cast("string"), text_or_empty().alias("text")
    )
    # Salt the hash so that sampling is independent of any hash-based split the caller applied to the corpus.
    sample_key = (
        F.shiftrightunsigned(F.xxhash64(F.lit("training sample"), "text"), 1) / 2.0**63
    )
    eligible = texts.filter(
        (F.col("lang") != UNDETERMINED) & (F.col("text") != "")
    ).withColumn("lot", sample_key)
    n_texts = dict(
        eligible.groupBy("lang")
        .agg(F.approx_count_distinct("lot"))
        .take(MAX_LANGUAGES + 1)
    )
    if len(n_texts) > MAX_LANGUAGES:
        raise ValueError(f"The column lang holds more than {MAX_LANGUAGES} languages.")

    languages = sorted(n_texts)
    counts = np.zeros((len(languages) + 1, _BUCKETS))
    if languages:
        indexed = eligible.withColumn(
            "language",
            F.array_position(F.lit(languages), F.col("lang")).cast("int") - 1,
        )
        # Downsample to about twice the target sample size first to avoid shuffling the remaining texts.
        fractions = F.lit(
            [2 * texts_per_language / n_texts[language] for language in languages]
        )
        downsampled = indexed.filter(
            F.col("lot") <= F.get(fractions, "language")
        ).distinct()
        rank = F.row_number().over(Window.partitionBy("language").orderBy("lot"))
        sample = (
            downsampled.withColumn("rank", rank)
            .filter(F.col("rank") <= texts_per_language)
            .select("language", "text")
        )
        partial_counts = sample.mapInArrow(
            _count_trigrams, "language int, bucket long, n long"
        )
        totals = (
            partial_counts.groupBy("language", "bucket")
            .agg(F.sum("n").alias("n"))
            .toArrow()
        )
        counts[totals["language"].to_numpy(), totals["bucket"].to_numpy()] = totals[
            "n"
        ].to_numpy()
    counts[-1] = 1
    fractions = (1 - _UNSEEN_PROBABILITY_MASS) * counts / np.maximum(
        counts.sum(axis=1, keepdims=True), 1
    ) + _UNSEEN_PROBABILITY_MASS / _BUCKETS
    weights = np.log(fractions)
    if languages:
        mean_log_likelihoods = (counts * weights).sum(axis=1) / np.maximum(
            counts.sum(axis=1), 1
        )
        weights[-1] += strictness * (mean_log_likelihoods[:-1].min() - weights[-1])
    return LanguageModel(
        [*languages, UNDETERMINED], (weights / _OVERLAP).astype(np.float32)
    )


def _iter_trigram_buckets(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the hash buckets of letter-centered trigrams and each text's end offset, in chunks of bounded size."""
    normalized = [
        text.lower().encode().translate(_LETTERS_ONLY) for text in texts.to_pylist()
    ]
    data = np.frombuffer(b" ".join([b"", *normalized, b""]), np.uint8)
    ends = np.cumsum([len(text) + 1 for text in normalized])
    for start in range(0, len(data) - 2, 2 * _BATCH_BYTES):
        chunk = data[start : start + 2 * _BATCH_BYTES + 2].astype(np.uint32)
        buckets = (chunk[:-2] << 16 | chunk[1:-1] << 8 | chunk[2:]) * np.uint32(
            0x9E3779B1
        ) >> (32 - _BUCKET_BITS)
        letter_positions = np.flatnonzero(chunk[1:-1] != _SPACE)
        yield buckets[letter_positions].astype(np.intp), np.searchsorted(
            letter_positions, ends - start
        )


def _count_trigrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for chunk in iter_text_chunks(batches):
        for language in pc.unique(chunk["language"]):
            for buckets, _ in _iter_trigram_buckets(
                chunk["text"].filter(pc.equal(chunk["language"], language))
            ):
                counts = np.bincount(buckets)
                seen = np.flatnonzero(counts)
                yield pa.record_batch(
                    {
                        "language": pa.repeat(language, len(seen)),
                        "bucket": seen,
                        "n": counts[seen],
                    }
                )


def _score_texts(texts: pa.Array, weights: np.ndarray) -> pa.Array:
    scores = np.zeros((len(texts), len(weights)))
    has_words = np.zeros(len(texts), bool)
    for buckets, ends in _iter_trigram_buckets(texts):
        sizes = np.diff(ends, prepend=0)
        has_trigrams = sizes > 0
        has_words |= has_trigrams
        for language, bucket_weights in enumerate(weights):
            scores[has_trigrams, language] += np.add.reduceat(
                bucket_weights[buckets], (ends - sizes)[has_trigrams], dtype=np.float64
            )
    offsets = np.arange(len(texts) + 1, dtype=np.int32) * len(weights)
    return pa.ListArray.from_arrays(offsets, scores.ravel(), mask=pa.array(~has_words))
