"""Tests for the ML queries, evaluated on held-out rows. The chat messages are synthetic."""

import random
from datetime import date, datetime
from statistics import fmean

import pytest
from pyspark.sql import functions as F

from sievehouse.jobs.predict import (
    train_coverage_model,
    train_speaker_model,
    predict_coverage,
    predict_speakers,
)
from sievehouse.jobs.subjects import discover_topics
from sievehouse.operators.naive_bayes import NaiveBayes
from sievehouse.operators.topics import fit_topic_model
from sievehouse.plans.chat_messages import get_customer_messages
from sievehouse.plans.chat_vocabulary import normalize_terms
from sievehouse.queries import archive, chat, chat_sql
from sievehouse.runtime.session import MAX_BROADCAST_SETTING, temporary_settings
from sievehouse.sources.tables import read_table
from tests.builders import create_df, recorded_shuffles
from tests.comparison import assert_rows, fetch_sql_rows

_IS_TRAINING_RECORD = (
    "coalesce(marketcoverage <> '' AND businessdate < '2019-03-01', false)"
)
_IS_TRAINING_MESSAGE = (
    "coalesce(agentcustind IN ('c', 'a') AND sent_at < '2019-10-11', false)"
)
_MESSAGE_SCHEMA = "partition_no bigint, offset_no bigint, sent_at timestamp_ntz, agentcustind string, chattext string"


def test_naive_bayes_matches_hand_computed_probabilities(spark, tmp_path):
    examples = [("x", ["a", "a", "b"], 2), ("y", ["b", None], 1), (None, ["c"], 1)]
    train_df = create_df(spark, examples, "label string, terms array<string>, n int")
    model = NaiveBayes.train(
        train_df, "label", F.col("terms"), str(tmp_path), copies="n"
    )
    test_df = create_df(
        spark,
        enumerate([["a", "b", "unseen"], ["b"] * 3, None]),
        "case int, terms array<string>",
    )
    mixed, mostly_b, empty = sorted(
        model.score(test_df, ["case"], F.col("terms")).collect()
    )

    score_x = 2 * (5 / 8) * (3 / 8)
    score_y = 1 * (1 / 3) * (2 / 3)
    assert mixed.probabilities["x"] == pytest.approx(
        score_x / (score_x + score_y), abs=1e-5
    )
    assert empty.probabilities == pytest.approx({"x": 2 / 3, "y": 1 / 3}, abs=1e-5)
    assert (mixed.best_label, mostly_b.best_label, empty.best_label) == ("x", "y", "x")


def test_naive_bayes_learns_rare_labels(spark, tmp_path):
    labelled_df = spark.range(130).selectExpr(
        "id", "string(id) AS label", "id + 1 AS n"
    )
    train_df = labelled_df.withColumn("terms", F.array_repeat("label", 20))
    model = NaiveBayes.train(
        train_df, "label", F.col("terms"), str(tmp_path), copies="n"
    )
    predictions_df = model.score(train_df, ["id"], F.col("terms")).select(
        "id", "best_label"
    )
    assert_rows(predictions_df, [(label_id, str(label_id)) for label_id in range(130)])


def test_speaker_classifier_scores_every_held_out_message(spark, data_dir):
    predictions_df = chat.chat_speaker_classifier(spark, data_dir)
    held_out_sql = f"FROM ({chat_sql.PARSED_MESSAGES}) WHERE chattext IS NOT NULL AND NOT {_IS_TRAINING_MESSAGE}"
    expected = fetch_sql_rows(
        f"SELECT partition_no, offset_no, agentcustind {held_out_sql}", data_dir
    )
    assert_rows(predictions_df.drop("predicted", "p_customer"), expected)
    for row in predictions_df.collect():
        assert 0 <= row.p_customer <= 1 and row.predicted == (
            "c" if row.p_customer >= 0.5 else "a"
        )


def test_speaker_classifier_meets_accuracy_threshold(spark, sample_dir):
    labelled_rows = (
        chat.chat_speaker_classifier(spark, sample_dir)
        .filter("given_label IN ('c', 'a')")
        .collect()
    )
    assert len(labelled_rows) >= 1_000
    assert fmean(row.predicted == row.given_label for row in labelled_rows) >= 0.75


def test_speaker_model_excludes_held_out_labels_and_scores_identically_after_reload(
    spark, tmp_path
):
    before_cutoff = datetime(2019, 10, 10, 23, 59)
    cutoff = datetime(2019, 10, 11)
    turns = [(before_cutoff, "c", "my bill"), (before_cutoff, "a", "one moment")]
    turns += [(cutoff, "a", "My BILL!")] * 3 + [(None, "bot", "moment")]
    messages_df = create_df(
        spark,
        [(0, offset, *turn) for offset, turn in enumerate(turns)],
        _MESSAGE_SCHEMA,
    )
    result = train_speaker_model(messages_df, cutoff.date(), str(tmp_path))

    assert_rows(
        result.rows.select("given_label", "predicted"),
        [("a", "c")] * 3 + [("bot", "a")],
    )
    assert (result.accuracy, result.n_labelled) == (0.0, 3)
    rescored_df = predict_speakers(
        messages_df.filter("offset_no > 1").repartition(3),
        NaiveBayes(spark, str(tmp_path)),
    )
    assert sorted(rescored_df.collect()) == sorted(result.rows.collect())


def test_coverage_model_predicts_a_training_label_for_every_held_out_record(
    spark, data_dir
):
    imputed_df = archive.market_coverage_imputation(spark, data_dir)
    held_out_rows = fetch_sql_rows(
        f"FROM insurance_archive WHERE NOT {_IS_TRAINING_RECORD}", data_dir
    )
    labels = fetch_sql_rows(
        f"SELECT marketcoverage FROM insurance_archive WHERE {_IS_TRAINING_RECORD}",
        data_dir,
    )
    assert_rows(imputed_df.drop("predicted_coverage"), held_out_rows)
    assert set(imputed_df.select("predicted_coverage").collect()) <= set(labels)


def test_coverage_model_outperforms_majority_class_baseline(spark, sample_dir):
    training_sql = f"FROM insurance_archive WHERE {_IS_TRAINING_RECORD}"
    [(majority_label,)] = fetch_sql_rows(
        f"SELECT mode(marketcoverage) {training_sql}", sample_dir
    )
    labelled_rows = (
        archive.market_coverage_imputation(spark, sample_dir)
        .filter("marketcoverage != ''")
        .collect()
    )
    assert len(labelled_rows) >= 1_000
    baseline = fmean(row.marketcoverage == majority_label for row in labelled_rows)
    assert (
        fmean(row.marketcoverage == row.predicted_coverage for row in labelled_rows)
        >= baseline + 0.2
    )


def test_saved_coverage_model_predicts_identically_with_salted_joins(
    spark, awkward_dir, tmp_path, request
):
    result = train_coverage_model(
        read_table(spark, awkward_dir, "insurance_archive"),
        date(2019, 3, 1),
        str(tmp_path),
    )
    expected = result.rows.collect()
    request.getfixturevalue("no_broadcasts")
    assert_rows(
        predict_coverage(
            result.rows.drop("predicted_coverage"), NaiveBayes(spark, str(tmp_path))
        ),
        expected,
    )


def test_predicted_coverage_is_null_without_training_records(
    spark, awkward_dir, tmp_path
):
    archive_df = read_table(spark, awkward_dir, "insurance_archive")
    imputed_df = train_coverage_model(archive_df, date(2000, 1, 1), str(tmp_path)).rows
    assert imputed_df.filter("predicted_coverage IS NULL").count() == archive_df.count()


def test_recovers_synthetic_topics_despite_filler_words_and_shared_user_id(
    spark, tmp_path
):
    rng = random.Random(0)
    topic_terms = [
        [f"{stem}{letter}" for letter in "abcdefghij"]
        for stem in ("bill", "claim", "login")
    ]

    def generate_message(topic: int) -> str:
        return " ".join(
            [*rng.choices(topic_terms[topic], k=12), "Please,", "help", "The"]
        )

    rows = [(user, generate_message(user % 3)) for user in range(240)]
    rows += [(-1, generate_message(turn % 3)) for turn in range(120)] + [
        (-2, "unheardof"),
        (None, generate_message(0)),
    ]
    messages_df = create_df(spark, rows, "id bigint, chattext string").withColumn(
        "sent_date", F.lit(date(2019, 10, 1))
    )
    users_df = discover_topics(
        messages_df,
        create_df(spark, [("the",)], "stopword string"),
        str(tmp_path),
        n_subjects=6,
    )

    words_by_user = {row.id: row.typical_words for row in users_df.collect()}
    assert (
        set(words_by_user) == set(range(-2, 240)) and None not in words_by_user.values()
    )
    assert (
        fmean(
            set(words_by_user[user].split()[:5]) <= set(topic_terms[user % 3])
            for user in range(240)
        )
        >= 0.95
    )
    assert spark.read.parquet(f"{tmp_path}/subjects").count() == 6


def test_each_user_has_one_dominant_topic(spark, data_dir):
    users_df = chat.chat_topics(spark, data_dir)
    assert users_df.columns == ["id", "subject_no", "subject_share", "typical_words"]
    messages_df = get_customer_messages(read_table(spark, data_dir, "chat_records"))
    authors_df = (
        normalize_terms(messages_df, read_table(spark, data_dir, "stopwords"))
        .select("id")
        .dropna()
        .distinct()
    )
    valid_df = users_df.filter(
        "subject_no BETWEEN 1 AND 16 AND subject_share BETWEEN 1 / 16 AND 1 AND typical_words != ''"
    )
    assert_rows(valid_df.select("id"), authors_df.collect())
    assert valid_df.count() == users_df.count()


def test_topic_model_uses_full_vocabulary_and_is_independent_of_partitioning(spark):
    terms_df = spark.range(30_000).selectExpr(
        "id % 600 AS chat", "concat(id % 3, '/', pmod(hash(id), 2500)) AS term"
    )
    counts_df = terms_df.groupBy("chat", "term").count()
    first_model, second_model = (
        fit_topic_model(counts_df.repartition(n), ["chat"], 4, iterations=3)
        for n in (1, 7)
    )
    assert (
        first_model.terms.count() == counts_df.select("term").distinct().count() > 5_000
    )
    assert first_model.typical_terms == second_model.typical_terms
    assert_rows(first_model.documents, second_model.documents.collect())


def _create_skewed_term_counts(spark):
    term_expr = "if(id % 7 = 0, concat('rare', id), concat(id % 3, '/', pmod(hash(id), 20))) AS term"
    return (
        spark.range(6_000)
        .selectExpr("nullif(id % 300, 0) AS chat", term_expr)
        .groupBy("chat", "term")
        .count()
    )


def test_term_counts_are_not_shuffled_when_documents_exceed_broadcast_limit(spark):
    counts_df = _create_skewed_term_counts(spark).filter("term NOT LIKE 'rare%'")
    counts_df = create_df(spark, counts_df.collect(), counts_df.schema)
    with temporary_settings(
        spark, {MAX_BROADCAST_SETTING: "10000"}
    ), recorded_shuffles() as shuffles:
        fit_topic_model(counts_df, ["chat"], 4, iterations=2)
    assert shuffles and not any({"document", "term"} <= columns for columns in shuffles)


def test_topics_are_unchanged_by_document_chunking_and_partial_model_broadcast(
    spark, monkeypatch
):
    counts_df = _create_skewed_term_counts(spark)
    baseline_model = fit_topic_model(counts_df, ["chat"], 4, iterations=2)
    monkeypatch.setattr("sievehouse.operators.topics._TERMS_PER_PIECE", 5)
    with temporary_settings(spark, {MAX_BROADCAST_SETTING: "10000"}):
        chunked_model = fit_topic_model(counts_df, ["chat"], 4, iterations=2)
    assert_rows(chunked_model.documents, baseline_model.documents.collect())
    assert_rows(chunked_model.terms, baseline_model.terms.collect())
