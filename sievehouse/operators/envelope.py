"""Detect headers and footers in ingested files, represented as lines (``file_path``, ``line_no``, ``line_text``).

Position-based and content-based detection both add the flags ``is_header`` and ``is_footer``. Neither sorts a
whole file or collects it into one task, so both tolerate skew where one file holds most of the lines.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sievehouse.operators.joins import Lookup
from sievehouse.operators.ranking import top_n_per_group
from sievehouse.runtime.actions import WriteMetrics


@dataclass(frozen=True)
class EnvelopePatterns:
    """Regular expressions for header and footer lines. The footer's first capture group is its control total."""

    header: str
    footer: str

    def matches_header(self, line: Column) -> Column:
        return line.rlike(self.header)

    def matches_footer(self, line: Column) -> Column:
        return line.rlike(self.footer)


def summarize_files(lines: DataFrame, *aggregates: Column) -> DataFrame:
    """Return ``file_path``, ``n_lines``, ``first_text`` and any additional ``aggregates`` for each file."""
    first_text = F.min_by("line_text", "line_no").alias("first_text")
    return lines.groupBy("file_path").agg(
        F.count("*").alias("n_lines"), first_text, *aggregates
    )


def build_file_lookup(file_summaries: DataFrame) -> Lookup:
    """Build a lookup for :func:`with_file_columns`. Expects a :func:`summarize_files` row for every file."""
    return Lookup(file_summaries, ["file_path"], weight="n_lines")


def with_file_columns(lines: DataFrame, file_lookup: Lookup) -> DataFrame:
    """Inner join ``lines`` with ``file_lookup`` to add file-level columns to each line."""
    return file_lookup.join_to(lines, spread_by=["line_no"])


def build_envelope_lookup(lines: DataFrame) -> Lookup:
    """Build a lookup of each file's ``first_text`` and the last line that differs from it (``last_no``, ``last_text``).

    One pass resolves nearly all files. A second pass runs only if some files end with a copy of their first line.
    """
    last_line_aggs = [
        F.max("line_no").alias("last_no"),
        F.max_by("line_text", "line_no").alias("last_text"),
    ]
    differs_from_first = F.col("last_text") != F.col("first_text")
    is_unresolved = F.col("last_no").isNull() & (F.col("n_lines") > 1)
    metrics = WriteMetrics(
        summarize_files(lines, *last_line_aggs).withColumns(
            {
                name: F.when(differs_from_first, F.col(name))
                for name in ("last_no", "last_text")
            }
        ),
        n_unsettled=is_unresolved,
    )
    envelopes = build_file_lookup(metrics.rows)
    if not metrics.totals()["n_unsettled"]:
        return envelopes

    unresolved = Lookup(
        envelopes.rows.filter(is_unresolved).drop("last_no", "last_text"), ["file_path"]
    )
    non_header_lines = with_file_columns(lines, unresolved).filter(
        F.col("line_text") != F.col("first_text")
    )
    resolved = unresolved.rows.join(
        non_header_lines.groupBy("file_path").agg(*last_line_aggs), "file_path", "left"
    )
    return build_file_lookup(
        envelopes.rows.filter(~is_unresolved).unionByName(resolved)
    )


def mark_by_position(lines: DataFrame, envelopes: Lookup | None = None) -> DataFrame:
    """Flag every copy of a file's first line as a header, and the last other line as its footer regardless of content.

    Even when the file lookup is too large to broadcast, there are usually few distinct first and last lines.
    In that case, only lines matching one of them are shuffled for the join.
    """
    envelopes = envelopes or build_envelope_lookup(lines)
    envelope_hashes = (
        None if envelopes.fits_in_memory else _build_envelope_hash_lookup(envelopes)
    )
    if envelope_hashes is None or not envelope_hashes.fits_in_memory:
        return _compare_with_envelopes(lines, envelopes)

    hashed = lines.withColumn("text_hash", F.xxhash64("line_text"))
    candidates, data_lines = (
        envelope_hashes.join_to(hashed, ["line_no"], how).drop("text_hash")
        for how in ("semi", "anti")
    )
    unmarked = data_lines.withColumns(
        {"is_header": F.lit(False), "is_footer": F.lit(False)}
    )
    return _compare_with_envelopes(candidates, envelopes).unionByName(unmarked)


def mark_with_footer_length(lines: DataFrame, n_footer_lines: int) -> DataFrame:
    """Flag lines like :func:`mark_by_position`, for a footer of ``n_footer_lines`` lines (possibly zero)."""
    if n_footer_lines == 1:
        return mark_by_position(lines)
    file_lookup = build_file_lookup(summarize_files(lines))
    is_header = F.col("line_text") == F.col("first_text")
    non_header_lines = (
        with_file_columns(lines, file_lookup)
        .filter(~is_header)
        .select("file_path", "line_no")
    )
    last_lines = top_n_per_group(
        non_header_lines, ["file_path"], [F.desc("line_no")], n_footer_lines
    )
    footer_starts = last_lines.groupBy("file_path").agg(
        F.min("line_no").alias("footer_start")
    )
    is_footer = F.coalesce(
        ~is_header & (F.col("line_no") >= F.col("footer_start")), F.lit(False)
    )
    joined = with_file_columns(
        lines,
        build_file_lookup(file_lookup.rows.join(footer_starts, "file_path", "left")),
    )
    return joined.select(
        *lines.columns, is_header.alias("is_header"), is_footer.alias("is_footer")
    )


def _build_envelope_hash_lookup(envelopes: Lookup) -> Lookup:
    text_hashes = F.array(F.xxhash64("first_text"), F.xxhash64("last_text"))
    return Lookup(
        envelopes.rows.select(F.explode(text_hashes).alias("text_hash")).distinct(),
        ["text_hash"],
    )


def _compare_with_envelopes(lines: DataFrame, envelopes: Lookup) -> DataFrame:
    return with_file_columns(lines, envelopes).select(
        *lines.columns,
        (F.col("line_text") == F.col("first_text")).alias("is_header"),
        F.col("line_no").eqNullSafe(F.col("last_no")).alias("is_footer"),
    )


def mark_by_content(lines: DataFrame, patterns: EnvelopePatterns) -> DataFrame:
    """Flag lines that match the header or footer pattern, regardless of position."""
    line = F.col("line_text")
    return lines.withColumns(
        {
            "is_header": patterns.matches_header(line),
            "is_footer": patterns.matches_footer(line),
        }
    )


def check_envelopes(lines: DataFrame, patterns: EnvelopePatterns) -> DataFrame:
    """Report per file whether position-based removal drops a valid header and footer, and how many it misses."""
    line = F.col("line_text")
    envelopes = build_envelope_lookup(lines)
    matching_lines = lines.filter(
        patterns.matches_header(line) | patterns.matches_footer(line)
    )
    missed_counts = (
        mark_by_content(
            mark_by_position(matching_lines, envelopes).filter(
                "NOT (is_header OR is_footer)"
            ),
            patterns,
        )
        .groupBy("file_path")
        .agg(
            F.count_if("is_header").alias("n_headers_left"),
            F.count_if("is_footer").alias("n_footers_left"),
        )
    )
    return envelopes.rows.join(missed_counts, "file_path", "left").select(
        "file_path",
        patterns.matches_header(F.col("first_text")).alias("header_ok"),
        F.col("last_text").alias("dropped_last"),
        F.coalesce(patterns.matches_footer(F.col("last_text")), F.lit(False)).alias(
            "footer_ok"
        ),
        F.zeroifnull("n_headers_left").alias("n_headers_left"),
        F.zeroifnull("n_footers_left").alias("n_footers_left"),
    )


def check_control_totals(lines: DataFrame, patterns: EnvelopePatterns) -> DataFrame:
    """Reconcile the line count declared in each file's footers with the number of data lines received."""
    totals = (
        mark_by_position(lines)
        .groupBy("file_path")
        .agg(*control_total_aggregates(patterns))
    )
    return totals.withColumn("verdict", control_total_status())


def control_total_aggregates(patterns: EnvelopePatterns) -> list[Column]:
    """Return the ``n_footers``, ``declared_lines`` and ``data_lines`` aggregates over a file's flagged lines."""
    line = F.col("line_text")
    is_footer = patterns.matches_footer(line)
    control_total = F.when(
        is_footer, F.regexp_extract(line, patterns.footer, 1).try_cast("bigint")
    )
    return [
        F.count_if(is_footer).alias("n_footers"),
        F.sum(control_total).alias("declared_lines"),
        F.count_if(~is_footer & ~F.col("is_header")).alias("data_lines"),
    ]


def control_total_status() -> Column:
    """Derive a file's reconciliation status from its :func:`control_total_aggregates`."""
    declared = F.col("declared_lines")
    received = F.col("data_lines")
    return (
        F.when(declared.isNull(), "no_footer")
        .when(received == declared, "match")
        .when(received < declared, "short")
        .otherwise("over")
    )
