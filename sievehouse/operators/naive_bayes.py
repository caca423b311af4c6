"""A multinomial naive Bayes classifier whose model is a Parquet table of features, labels and weights.

Training is a few aggregations and scoring is one join, so the examples, vocabulary and labels need not fit on a
single machine. Log-probabilities are stored as fixed-point integers (millionths), which makes their sums, and
therefore the predictions, deterministic regardless of partitioning.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sievehouse.operators.joins import Lookup, with_group_aggregates
from sievehouse.runtime.scratch import materialize
from sievehouse.sinks.files import write_parquet

_FIXED_POINT_SCALE = 1_000_000
_SMOOTHING = 1.0

# Bias feature, added once to every row. Its weight is the label's log prior, and its ``log_unseen`` is the
# log-probability of a term never seen with that label. Term weights are offsets from ``log_unseen``;
# ``is_first`` flags one model row per term.
_PRIOR = "prior"
_MODEL_SCHEMA = (
    "feature string, label string, weight bigint, log_unseen bigint, is_first boolean"
)


class NaiveBayes:
    """A model saved by :meth:`train`."""

    def __init__(self, spark: SparkSession, path: str):
        self._weights = Lookup(
            spark.read.schema(_MODEL_SCHEMA).parquet(f"{path}/weights"), ["feature"]
        )

    @classmethod
    def train(
        cls,
        examples: DataFrame,
        label_column: str,
        terms: Column,
        path: str,
        *,
        copies: str | None = None,
    ) -> "NaiveBayes":
        """Train a model to predict the string ``label_column`` from the ``terms`` array, and save it to ``path``.

        If the examples have been deduplicated, ``copies`` names the column holding their original counts.
        """
        features = examples.dropna(subset=label_column).withColumn(
            "feature", _explode_features(terms)
        )
        grouped = features.groupBy("feature", F.col(label_column).alias("label"))
        counts = materialize(grouped.agg(F.sum(copies or F.lit(1)).alias("count")))
        model = _compute_priors(counts).unionByName(
            _compute_term_weights(counts), allowMissingColumns=True
        )
        write_parquet(model, f"{path}/weights")
        return cls(examples.sparkSession, path)

    def score(self, df: DataFrame, keys: Sequence[str], terms: Column) -> DataFrame:
        """Return ``keys``, the predicted ``best_label`` and a map of ``probabilities`` by label for each row.

        ``keys`` must uniquely identify a row. Out-of-vocabulary terms are ignored, and ties go to the more
        frequent label. A model trained on no examples returns a null label and an empty map.
        """
        weights = self._weights.join_to(
            df.select(*keys, _explode_features(terms).alias("feature")), keys, "left"
        )
        per_label = weights.groupBy(*keys, "label").agg(
            F.sum("weight").alias("weight"),
            F.max(F.when(F.col("feature") == _PRIOR, F.col("weight"))).alias("prior"),
            F.max("log_unseen").alias("log_unseen"),
            F.count_if("is_first").alias("n_known"),
        )
        candidate = F.when(
            F.col("label").isNotNull(),
            F.struct("label", "weight", "prior", "log_unseen"),
        )
        per_key = per_label.groupBy(*keys).agg(
            F.collect_list(candidate).alias("options"),
            F.sum("n_known").alias("n_known"),
        )

        def to_sort_key(candidate: Column) -> Column:
            cost = -candidate.weight - F.col("n_known") * candidate.log_unseen
            return F.struct(
                cost.alias("cost"),
                (-candidate.prior).alias("rarity"),
                candidate.label.alias("label"),
            )

        def normalize_odds(total: Column) -> Column:
            return F.transform("odds", lambda x: x / total)

        best = F.get("ranked", 0)
        odds = F.transform(
            "ranked",
            lambda candidate: F.exp((best.cost - candidate.cost) / _FIXED_POINT_SCALE),
        )
        probs = F.aggregate("odds", F.lit(0.0), lambda acc, x: acc + x, normalize_odds)
        ranked = per_key.withColumn(
            "ranked", F.sort_array(F.transform("options", to_sort_key))
        ).withColumn("odds", odds)
        return ranked.select(
            *keys,
            best.label.alias("best_label"),
            F.map_from_arrays("ranked.label", probs).alias("probabilities"),
        )


def _explode_features(terms: Column) -> Column:
    prefixed = F.transform(
        F.array_compact(F.coalesce(terms, F.array())),
        lambda term: F.concat(F.lit("term "), term),
    )
    return F.explode(F.array_prepend(prefixed, _PRIOR))


def _fixed_point_log(value: Column) -> Column:
    return (F.log(value) * _FIXED_POINT_SCALE).cast("bigint")


def _compute_priors(counts: DataFrame) -> DataFrame:
    is_prior = F.col("feature") == _PRIOR
    count = F.col("count")
    totals = counts.groupBy("label").agg(
        F.sum(F.when(is_prior, count)).alias("n_examples"),
        F.sum(F.when(is_prior, 0).otherwise(count)).alias("n_terms"),
    )
    vocabulary_size = F.greatest(
        counts.filter(~is_prior).select(F.count_distinct("feature")).scalar(), F.lit(1)
    )
    return totals.select(
        F.lit(_PRIOR).alias("feature"),
        "label",
        _fixed_point_log(F.col("n_examples")).alias("weight"),
        _fixed_point_log(
            _SMOOTHING / (F.col("n_terms") + _SMOOTHING * vocabulary_size)
        ).alias("log_unseen"),
    )


def _compute_term_weights(counts: DataFrame) -> DataFrame:
    terms = counts.filter(F.col("feature") != _PRIOR)
    return with_group_aggregates(
        terms, ["feature"], ["label"], F.min("label").alias("first_label")
    ).select(
        "feature",
        "label",
        _fixed_point_log(F.col("count") / _SMOOTHING + 1).alias("weight"),
        (F.col("label") == F.col("first_label")).alias("is_first"),
    )
