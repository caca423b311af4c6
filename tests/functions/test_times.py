from datetime import datetime, timedelta, timezone

from sievehouse.functions.times import epoch_micros, hour_start, utc_clock_time
from tests.builders import evaluate

# The first timestamp falls in a daylight saving time gap in the test session's time zone.
_TIMES = [
    datetime(2019, 3, 10, 2, 30, 0, 1),
    datetime(1969, 12, 31, 23, 59, 59, 999_999),
    datetime(9999, 12, 30),
]


def test_epoch_micros_returns_microseconds_since_epoch(spark):
    expected = [
        (ts - datetime(1970, 1, 1)) // timedelta(microseconds=1) for ts in _TIMES
    ]
    assert evaluate(spark, epoch_micros, _TIMES, "timestamp_ntz") == expected


def test_hour_start_truncates_without_time_zone_shift(spark):
    expected = [ts.replace(minute=0, second=0, microsecond=0) for ts in _TIMES]
    assert evaluate(spark, hour_start, [*_TIMES, None], "timestamp_ntz") == [
        *expected,
        None,
    ]


def test_utc_clock_time_converts_timestamps_to_naive_utc(spark):
    instants = [ts.replace(tzinfo=timezone.utc) for ts in _TIMES]
    assert evaluate(spark, utc_clock_time, instants, "timestamp") == _TIMES
