"""Detect duplicate lines and duplicate files."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sievehouse.functions.checksums import digest_checksum, quick_checksum
from sievehouse.operators.columns import evaluate_once
from sievehouse.operators.envelope import with_file_columns
from sievehouse.operators.joins import Lookup, with_group_aggregates
from sievehouse.operators.running import block_index, with_row_number
from sievehouse.runtime.scratch import materialize


def count_row_occurrences(df: DataFrame) -> DataFrame:
    """Return each distinct row with its occurrence count in ``n_copies``."""
    return df.groupBy(*df.columns).agg(F.count("*").alias("n_copies"))


def find_duplicate_lines(lines: DataFrame) -> DataFrame:
    """Return each duplicated line text with its occurrence count, file count and first location."""
    per_file = lines.groupBy("line_text", "file_path").agg(
        F.count("*").alias("n"), F.min("line_no").alias("line_no")
    )
    first_occurrence = F.min(F.struct("file_path", "line_no"))
    return (
        per_file.groupBy("line_text")
        .agg(
            F.sum("n").alias("n_copies"),
            F.count("*").alias("n_files"),
            first_occurrence["file_path"].alias("first_file"),
            first_occurrence["line_no"].alias("first_line_no"),
        )
        .filter("n_copies > 1")
    )


def find_duplicate_files(lines: DataFrame, listing: DataFrame) -> DataFrame:
    """Return files with the same lines as a file that landed earlier, and whether the line order matches.

    Files missing from ``listing`` are treated as landing last. A cheap checksum rules out most files in one
    pass; only the remaining candidates have their lines numbered and hashed. Files are never compared pairwise.
    """
    fingerprints = materialize(
        _compute_file_fingerprints(
            with_file_columns(lines, _find_candidate_duplicate_files(lines))
        )
    )
    files = fingerprints.join(
        listing.select("file_path", "landed_at"), "file_path", "left"
    )
    landing_order = F.struct(
        F.col("landed_at").isNull().alias("unlisted"),
        "landed_at",
        "file_path",
        "sequence",
    )
    with_original = with_group_aggregates(
        files, ["content"], ["file_path"], F.min(landing_order).alias("original")
    )
    duplicates = with_original.filter(F.col("file_path") != F.col("original.file_path"))
    return duplicates.select(
        "file_path",
        F.col("original.file_path").alias("original_path"),
        "n_lines",
        (F.col("sequence") == F.col("original.sequence")).alias("same_order"),
    )


def _find_candidate_duplicate_files(lines: DataFrame) -> Lookup:
    checksums = materialize(
        lines.groupBy("file_path").agg(
            quick_checksum(F.col("line_text")).alias("checksum")
        )
    )
    candidates = with_group_aggregates(checksums, ["checksum"], ["file_path"]).filter(
        "group_size > 1"
    )
    return Lookup(candidates.select("file_path"), ["file_path"])


def _compute_file_fingerprints(lines: DataFrame) -> DataFrame:
    """Compute order-independent (``content``) and order-dependent (``sequence``) fingerprints of each file's lines."""
    digests = materialize(
        lines.select("file_path", "line_no", F.sha2("line_text", 256).alias("alone"))
    )
    numbered = with_row_number(
        digests, "place", ["file_path"], [block_index(F.col("line_no"))], ["line_no"]
    )
    positional_digests = evaluate_once(
        numbered, in_place=F.sha2(F.concat_ws(":", "place", "alone"), 256)
    )
    return positional_digests.groupBy("file_path").agg(
        F.count("*").alias("n_lines"),
        digest_checksum(F.col("alone")).alias("content"),
        digest_checksum(F.col("in_place")).alias("sequence"),
    )
