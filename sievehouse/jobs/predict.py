"""Train classifiers that predict a missing or unreliable column from the other columns.

Both models are trained on rows before a cutoff date and evaluated on the held-out labelled rows.
"""

import logging
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sievehouse.functions.fields import empty_to_null
from sievehouse.functions.text import match_key
from sievehouse.operators.joins import Lookup
from sievehouse.operators.naive_bayes import NaiveBayes
from sievehouse.plans.chat_messages import AGENT, CUSTOMER, RECORD_KEY
from sievehouse.runtime.scratch import materialize

COVERAGE_FEATURES = (
    "issuerid",
    "statecode",
    "sourcename",
    "networkname",
    "dentalonlyplan",
)

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Predictions:
    """Scored rows and the accuracy on the labelled subset. ``accuracy`` is None if no rows are labelled."""

    rows: DataFrame
    accuracy: float | None
    n_labelled: int


def _evaluate_predictions(
    scored: DataFrame, label: Column, prediction_col: str
) -> Predictions:
    is_correct = F.when(
        label.isNotNull(), label.eqNullSafe(F.col(prediction_col)).cast("int")
    )
    accuracy, n_labelled = scored.agg(F.avg(is_correct), F.count(is_correct)).first()
    log.info(
        "Accuracy of %s on %d labelled rows that were not trained on: %s.",
        prediction_col,
        n_labelled,
        accuracy,
    )
    return Predictions(scored, accuracy, n_labelled)


def _is_training_row(label: Column, event_date: Column, cutoff: date) -> Column:
    return label.isNotNull() & event_date.isNotNull() & (event_date < cutoff)


def _tokenize(text: Column) -> Column:
    return F.regexp_extract_all(F.lower(text), F.lit(r"[\p{L}']+"), 0)


def predict_speakers(messages: DataFrame, model: NaiveBayes) -> DataFrame:
    """Return each message's original label, its predicted speaker, and the probability that a customer wrote it."""
    renamed = messages.withColumnRenamed("agentcustind", "given_label")
    scored = model.score(
        renamed, [*RECORD_KEY, "given_label"], _tokenize(F.col("chattext"))
    )
    probabilities = F.col("probabilities")
    p_customer = F.coalesce(
        probabilities[CUSTOMER], 1 - probabilities[AGENT], F.lit(0.5)
    )
    predicted = F.when(p_customer >= 0.5, CUSTOMER).otherwise(AGENT)
    return scored.select(
        *RECORD_KEY,
        "given_label",
        predicted.alias("predicted"),
        p_customer.alias("p_customer"),
    )


def train_speaker_model(
    messages: DataFrame, cutoff: date, model_path: str
) -> Predictions:
    """Train on the labelled messages sent before ``cutoff``, save the model and score all other messages with text."""
    messages_with_text = materialize(
        messages.filter(F.col("chattext").isNotNull()).select(
            *RECORD_KEY, "sent_at", "agentcustind", "chattext"
        )
    )

    def get_speaker_label(label_col: str) -> Column:
        return F.when(F.col(label_col).isin(CUSTOMER, AGENT), F.col(label_col))

    is_training = _is_training_row(
        get_speaker_label("agentcustind"), F.col("sent_at").cast("date"), cutoff
    )
    model = NaiveBayes.train(
        messages_with_text.filter(is_training),
        "agentcustind",
        _tokenize(F.col("chattext")),
        model_path,
    )
    scored = materialize(
        predict_speakers(messages_with_text.filter(~is_training), model)
    )
    return _evaluate_predictions(scored, get_speaker_label("given_label"), "predicted")


def _build_coverage_terms() -> Column:
    """Build terms from the network name's tokens, the other features, and an issuer/network feature cross."""
    features = {
        name: F.col(name) for name in COVERAGE_FEATURES if name != "networkname"
    }
    features["network"] = F.concat(
        "issuerid", F.lit("/"), match_key(F.col("networkname"))
    )
    feature_terms = F.array(
        *(F.concat(F.lit(f"{name}="), value) for name, value in features.items())
    )
    return F.concat(
        feature_terms, F.coalesce(_tokenize(F.col("networkname")), F.array())
    )


def predict_coverage(records: DataFrame, model: NaiveBayes) -> DataFrame:
    """Add ``predicted_coverage``. Each distinct combination of features is scored only once."""
    features = F.struct(*COVERAGE_FEATURES).alias("predictors")
    combinations = records.groupBy(*COVERAGE_FEATURES).count()
    scored = model.score(
        combinations, combinations.columns, _build_coverage_terms()
    ).withColumnRenamed("best_label", "predicted_coverage")
    predictions = Lookup(
        scored.select(features, "count", "predicted_coverage"),
        ["predictors"],
        weight="count",
    )
    return predictions.join_to(records.select("*", features), records.columns).drop(
        "predictors", "count"
    )


def train_coverage_model(
    records: DataFrame, cutoff: date, model_path: str
) -> Predictions:
    """Train on records dated before ``cutoff`` that have a market coverage, save the model and score all others."""
    label = empty_to_null(F.col("marketcoverage"))
    is_training = _is_training_row(label, F.col("businessdate"), cutoff)
    examples = (
        records.filter(is_training)
        .groupBy(*COVERAGE_FEATURES, "marketcoverage")
        .count()
    )
    model = NaiveBayes.train(
        examples, "marketcoverage", _build_coverage_terms(), model_path, copies="count"
    )
    return _evaluate_predictions(
        predict_coverage(records.filter(~is_training), model),
        label,
        "predicted_coverage",
    )
