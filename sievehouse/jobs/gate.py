"""Data quality gate for deliveries: validate each file as a whole before publishing any of its records."""

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sievehouse.functions.fields import is_blank
from sievehouse.operators.duplicates import find_duplicate_files
from sievehouse.operators.envelope import (
    control_total_aggregates,
    control_total_status,
    mark_with_footer_length,
    with_file_columns,
)
from sievehouse.operators.joins import Lookup
from sievehouse.operators.typed_lines import parse_lines
from sievehouse.plans.deliveries import ENVELOPE
from sievehouse.runtime.actions import run_concurrently
from sievehouse.runtime.scratch import materialize
from sievehouse.schemas import INSURANCE_FIELDS, INSURANCE_RECORD, LINE_KEY, LINES
from sievehouse.sinks.files import write_parquet
from sievehouse.sources.text_files import read_lines

PUBLISHED = "published"
MIN_VALID_RATIO = 0.9

_STANDARD_HEADER = rf"(?i)\A{','.join(INSURANCE_FIELDS)}\z"


def run_gate(
    spark: SparkSession,
    inputs: str | Sequence[str],
    output: str,
    listing: DataFrame | None = None,
    n_footer_lines: int = 1,
    min_good_share: float = MIN_VALID_RATIO,
) -> DataFrame:
    """Validate raw files or line tables and return each file's ``outcome``.

    A file is quarantined as ``empty``, ``resent``, ``bad_header``, ``bad_total`` or ``too_dirty``. The last means
    that the fraction of data lines that match the schema and have both issuer IDs is below ``min_good_share``.

    Overwrites three directories under ``output``: ``quarantine`` with all lines of failed files, ``published`` with
    the valid records of passing files, and ``rejects`` with their invalid lines.

    ``listing`` adds files that have no lines and supplies the arrival times that identify the original among
    duplicate files. Without it, the original is chosen by path.
    """
    lines = read_lines(spark, inputs)
    if listing is None:
        listing = lines.select(
            "file_path", F.lit(None).cast("timestamp_ntz").alias("landed_at")
        ).limit(0)

    def profile_files() -> tuple[DataFrame, DataFrame]:
        marked = mark_with_footer_length(lines, n_footer_lines)
        return marked, materialize(
            _compute_file_stats(parse_lines(marked, INSURANCE_RECORD))
        )

    (marked, file_stats), duplicates = run_concurrently(
        spark, profile_files, lambda: find_duplicate_files(lines, listing)
    )
    file_outcomes = materialize(
        _with_outcomes(file_stats, listing, duplicates, min_good_share)
    )
    outcome_lookup = Lookup(
        file_outcomes.select("file_path", "outcome", "n_raw"),
        ["file_path"],
        weight="n_raw",
    )

    is_published = F.col("outcome") == PUBLISHED
    quarantined = (
        with_file_columns(lines, outcome_lookup)
        .filter(~is_published)
        .select(*LINES.names, "outcome")
    )
    parsed = parse_lines(
        with_file_columns(marked, outcome_lookup).filter(
            is_published & _is_data_line()
        ),
        INSURANCE_RECORD,
    )
    rejects = parsed.filter(~_is_valid_record()).select(
        *LINES.names, F.coalesce("reason", F.lit("no_issuer")).alias("reason")
    )
    published, *_ = run_concurrently(
        spark,
        lambda: write_parquet(
            parsed.filter(_is_valid_record()).select(*LINE_KEY, *INSURANCE_FIELDS),
            f"{output}/published",
        ),
        lambda: write_parquet(rejects, f"{output}/rejects"),
        lambda: write_parquet(quarantined, f"{output}/quarantine"),
    )
    published_counts = published.groupBy("file_path").agg(
        F.count("*").alias("n_published")
    )
    return (
        file_outcomes.drop("n_raw")
        .join(published_counts, "file_path", "left")
        .fillna(0)
    )


def _is_data_line() -> Column:
    return ~F.col("is_header") & ~F.col("is_footer") & ~is_blank(F.col("line_text"))


def _is_valid_record() -> Column:
    return (
        F.col("reason").isNull()
        & F.col("issuerid").isNotNull()
        & F.col("issuerid2").isNotNull()
    )


def _compute_file_stats(parsed: DataFrame) -> DataFrame:
    return parsed.groupBy("file_path").agg(
        F.count("*").alias("n_raw"),
        F.count_if(_is_data_line()).alias("n_lines"),
        F.count_if(_is_data_line() & _is_valid_record()).alias("n_good"),
        F.bool_or(
            F.col("is_header") & F.col("line_text").rlike(_STANDARD_HEADER)
        ).alias("header_ok"),
        *control_total_aggregates(ENVELOPE),
    )


def _with_outcomes(
    file_stats: DataFrame,
    listing: DataFrame,
    duplicates: DataFrame,
    min_good_share: float,
) -> DataFrame:
    outcome = (
        F.when(F.col("n_lines") == 0, "empty")
        .when(F.col("original_path").isNotNull(), "resent")
        .when(~F.col("header_ok"), "bad_header")
        .when(control_total_status() != "match", "bad_total")
        .when(
            F.col("n_good") < F.col("n_lines") * Decimal(str(min_good_share)),
            "too_dirty",
        )
        .otherwise(PUBLISHED)
    )
    count_cols = ["n_lines", "n_good", "n_raw"]
    return (
        file_stats.join(listing.select("file_path"), "file_path", "full")
        .fillna(0, count_cols)
        .join(duplicates.select("file_path", "original_path"), "file_path", "left")
        .select("file_path", outcome.alias("outcome"), *count_cols)
    )
