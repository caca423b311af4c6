"""Helpers for sanitizing and classifying short strings."""

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

# Matches U+0020 to U+003F (space, digits, most punctuation), underscores and square brackets.
SPECIAL_CHARACTERS = r"[\x20-\x3F_\[\]]+"

# Values of the protocol column.
SECURED = "secured"
NON_SECURED = "non secured"
NO_PROTOCOL = "no protocol"


def sanitize(text: Column) -> Column:
    """Remove the special characters: ``Net-1 [A]@<b>`` becomes ``NetA@b``."""
    return F.regexp_replace(text, SPECIAL_CHARACTERS, "")


def match_key(text: Column) -> Column:
    """Normalize text for matching by removing special characters and lowercasing."""
    return F.lower(sanitize(text))


def register_sanitize(spark: SparkSession, name: str = "sanitize") -> None:
    """Register :func:`sanitize` as a SQL function. Spark inlines the body, avoiding Python UDF overhead."""
    spark.sql(
        f"CREATE OR REPLACE TEMPORARY FUNCTION {name}(text STRING) RETURNS STRING "
        f"RETURN regexp_replace(text, r'{SPECIAL_CHARACTERS}', '')"
    )


def url_protocol(url: Column) -> Column:
    """Classify a URL by its ``https`` or ``http`` prefix. Anything else, including null, maps to ``NO_PROTOCOL``."""
    return (
        F.when(url.startswith("https"), SECURED)
        .when(url.startswith("http"), NON_SECURED)
        .otherwise(NO_PROTOCOL)
    )


def source_name(file_path: Column) -> Column:
    """Extract the source name from a file path: ``/in/feed_7.csv.retry`` becomes ``feed_7``."""
    return F.substring_index(F.substring_index(file_path, "/", -1), ".csv", 1)
