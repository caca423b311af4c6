"""``timestamp_ntz`` arithmetic that is independent of the session time zone.

``unix_micros`` and ``date_trunc`` convert through the session time zone, which shifts timestamps that fall in a
daylight-saving gap.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_SECOND = 1_000_000


def _epoch() -> Column:
    return F.lit("1970-01-01").cast("timestamp_ntz")


def epoch_micros(timestamp_ntz: Column) -> Column:
    """Return the microseconds since 1970-01-01 00:00:00, without time zone conversion."""
    return ((timestamp_ntz - _epoch()).cast("decimal(18,6)") * MICROS_PER_SECOND).cast(
        "bigint"
    )


def utc_clock_time(timestamp: Column) -> Column:
    """Convert a ``timestamp`` to a ``timestamp_ntz`` in UTC."""
    return _epoch() + F.expr("INTERVAL 1 MICROSECOND") * F.unix_micros(timestamp)


def hour_start(timestamp_ntz: Column) -> Column:
    return timestamp_ntz.cast("date").cast("timestamp_ntz") + F.make_dt_interval(
        hours=F.hour(timestamp_ntz)
    )
