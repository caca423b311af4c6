"""Edge-case tests for the chat business rules, using synthetic messages and hand-computed expected results."""

import math
from datetime import date, datetime, timedelta

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sievehouse.operators.sessions import (
    compute_session_changes,
    build_partial_sessions,
)
from sievehouse.plans import chat_service, chat_vocabulary
from tests.builders import create_df
from tests.comparison import assert_rows

_FIRST, _SECOND, _FOURTH = (date(2019, 10, day) for day in (1, 2, 4))


def _make_timestamp(seconds: float) -> datetime:
    return datetime(2019, 10, 1, 8) + timedelta(seconds=seconds)


def _create_messages_df(spark, *messages: tuple[date, int | None, str]) -> DataFrame:
    rows = [(0, offset, *message) for offset, message in enumerate(messages)]
    return create_df(
        spark,
        rows,
        "partition_no long, offset_no long, sent_date date, id long, chattext string",
    )


@pytest.fixture
def stopwords(spark) -> DataFrame:
    return create_df(
        spark, [("the",), ("the",), ("never",), (None,)], "stopword string"
    )


def test_session_gap_is_inclusive_and_late_message_merges_sessions(spark):
    def build_sessions(*seconds: float) -> DataFrame:
        events_df = create_df(
            spark,
            [(1, _make_timestamp(second)) for second in seconds],
            "id long, sent_at timestamp_ntz",
        )
        return build_partial_sessions(
            events_df, "id", "sent_at", 1800, F.count("*").alias("n")
        )

    stored_df = compute_session_changes(
        build_sessions(), build_sessions(0, 1800, 3600.000001), "id", 1800
    )
    assert_rows(
        stored_df,
        [
            (1, _make_timestamp(0), _make_timestamp(1800), 2, False),
            (1, _make_timestamp(3600.000001), _make_timestamp(3600.000001), 1, False),
        ],
    )
    merged_df = compute_session_changes(
        stored_df.drop("deleted"), build_sessions(2000), "id", 1800
    )
    assert_rows(
        merged_df.filter("NOT deleted"),
        [(1, _make_timestamp(0), _make_timestamp(3600.000001), 4, False)],
    )
    assert_rows(
        merged_df.filter("deleted").select("started_at"),
        [(_make_timestamp(3600.000001),)],
    )


def test_reply_time_limit_is_inclusive_and_median_is_interpolated(spark):
    delays = {1: 10, 2: 20, 3: 50, 4: 3600, 5: 3600.000001, 6: 0, 7: -5}
    rows = [
        row
        for user, delay in delays.items()
        for row in (
            (user, _make_timestamp(0), "c"),
            (user, _make_timestamp(delay), "a"),
        )
    ]
    messages_df = create_df(
        spark,
        [*rows, (1, _make_timestamp(99), "a")],
        "id long, sent_at timestamp_ntz, agentcustind string",
    )
    assert_rows(
        chat_service.compute_reply_times(messages_df), [(_FIRST, 7, 4, 920.0, 35.0)]
    )


def test_record_delayed_exactly_600_seconds_is_not_late(spark):
    rows = [
        (0, 5, _make_timestamp(1000)),
        (0, 6, _make_timestamp(400)),
        (0, 9, _make_timestamp(399.5)),
        (0, 10, None),
        (0, 20_000, _make_timestamp(1001)),
    ]
    records_df = create_df(
        spark, rows, "partition_no long, offset_no long, sent_at timestamp_ntz"
    )
    assert_rows(
        chat_service.audit_offsets(records_df), [(0, 5, 2, 2 + 19_989, 1, 600.5)]
    )


def test_trending_words_include_exact_3x_growth_and_require_previous_day(
    spark, stopwords
):
    messages = (
        (_FIRST, 1, "up slow " + "flat " * 9),
        (_SECOND, 1, "up " * 6 + "slow the " * 5),
        (_FOURTH, 1, "new " * 9),
    )
    assert_rows(
        chat_vocabulary.find_trending_words(
            _create_messages_df(spark, *messages), stopwords
        ),
        [(_SECOND, "up", 6, 1, 3.0)],
    )


def test_frequent_bigrams_require_five_occurrences_and_do_not_span_stopwords(
    spark, stopwords
):
    texts = ["my  bill"] * 5 + ["my card"] * 4 + ["my the bill"] * 9 + ["a bill"]
    bigrams_df = chat_vocabulary.find_frequent_bigrams(
        _create_messages_df(spark, *((_FIRST, 1, text) for text in texts)), stopwords
    )
    assert_rows(bigrams_df, [("my", "bill", 5, 5 * 10 / (9 * 6))])


def test_word_used_by_all_users_has_zero_tfidf(spark, stopwords):
    messages_df = _create_messages_df(
        spark,
        (_FIRST, 1, "hi hi hi bill bill"),
        (_FIRST, 2, "hi the"),
        (_FIRST, None, "bill"),
    )
    expected = [
        (1, 1, "bill", 2, 1, 2 * math.log(2)),
        (1, 2, "hi", 3, 2, 0.0),
        (2, 1, "hi", 1, 2, 0.0),
    ]
    assert_rows(chat_vocabulary.rank_words_by_tfidf(messages_df, stopwords), expected)


def test_word_in_exactly_one_percent_of_messages_is_stopword_candidate(
    spark, stopwords
):
    texts = ["the the"] * 197 + ["twice twice", "twice", "once once"]
    usage_df = chat_vocabulary.summarize_stopword_usage(
        _create_messages_df(spark, *((_FIRST, 1, text) for text in texts)), stopwords
    )
    assert_rows(
        usage_df,
        [("the", True, 394, 197), ("never", True, 0, 0), ("twice", False, 3, 2)],
    )


def test_vocabulary_normalizes_case_and_punctuation_before_stopword_removal(
    spark, stopwords
):
    messages_df = _create_messages_df(
        spark, (_FIRST, 1, "Bill, bill\tThe! 42"), (_FIRST, None, "bill")
    )
    assert_rows(
        chat_vocabulary.build_normalized_vocabulary(messages_df, stopwords),
        [("bill", 3, 2, 1)],
    )


def test_top_words_break_ties_by_code_point(spark):
    words_df = create_df(
        spark,
        [(1, word) for word in ("b", "b", "a", "Z", "", None)],
        "id long, chat_splits string",
    )
    assert_rows(
        chat_vocabulary.find_top_words_per_user(words_df, 2),
        [(1, 1, "b", 2, 0.5), (1, 2, "Z", 1, 0.25)],
    )
