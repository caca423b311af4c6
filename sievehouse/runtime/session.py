"""SparkSession creation and configuration helpers."""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

MAX_BROADCAST_SETTING = "spark.sievehouse.maxBroadcastBytes"

_DEFAULT_MAX_BROADCAST_BYTES = 64 * 1024 * 1024
_SESSION_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    # Above 2,000 partitions Spark reports average block sizes, which would hide skew from adaptive query execution.
    "spark.shuffle.accurateBlockSkewedFactor": "5",
    # Recording the Python call site of every expression doubles the time it takes to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    app_name: str = "sievehouse",
    *,
    master: str | None = None,
    settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. Resource sizing is left to ``settings`` or ``spark-submit``."""
    builder = SparkSession.builder.appName(app_name)
    if master is not None:
        builder = builder.master(master)
    return builder.config(map={**_SESSION_DEFAULTS, **(settings or {})}).getOrCreate()


def runs_on_one_machine(spark: SparkSession) -> bool:
    master = spark.sparkContext.master
    return master == "local" or master.startswith("local[")


def get_shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def get_max_broadcast_bytes(spark: SparkSession) -> int:
    """Return the broadcast threshold for a table's measured size, or -1 if the session disables broadcast joins."""
    if spark.conf.get("spark.sql.autoBroadcastJoinThreshold").startswith("-"):
        return -1
    return int(spark.conf.get(MAX_BROADCAST_SETTING, str(_DEFAULT_MAX_BROADCAST_BYTES)))


@contextmanager
def temporary_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Apply SQL settings inside a ``with`` block and restore the previous values on exit."""
    previous_settings = {key: spark.conf.get(key, None) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in previous_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
