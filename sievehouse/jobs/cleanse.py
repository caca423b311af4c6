"""Cleanse delivered insurance files as raw text, without trimming, casting or modifying fields."""

import logging
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sievehouse.errors import ReconciliationError
from sievehouse.functions.casts import to_day
from sievehouse.functions.fields import named_fields
from sievehouse.operators.duplicates import count_row_occurrences
from sievehouse.operators.envelope import EnvelopePatterns, mark_by_position
from sievehouse.operators.line_classes import (
    ACCEPTED,
    RAGGED,
    count_lines,
    describe_rejects,
    build_line_ledger,
    filter_by_line_class,
)
from sievehouse.operators.repair import repair_lines
from sievehouse.operators.running import block_index
from sievehouse.plans.deliveries import (
    ENVELOPE,
    get_accepted_lines,
    classify_by_content,
    classify_by_position,
    has_wrong_field_count,
    get_ragged_lines,
    text_field,
    text_fields,
)
from sievehouse.runtime.actions import WriteMetrics, run_concurrently
from sievehouse.runtime.scratch import materialize
from sievehouse.schemas import INSURANCE_FIELDS, LINE_KEY
from sievehouse.sinks.files import write_lines, write_parquet, write_text
from sievehouse.sources.text_files import read_lines

# The business dates of the two daily extracts.
DEFAULT_SPLIT_DATES = (date(2019, 10, 1), date(2019, 10, 2))

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class CleanseResult:
    """The outputs of a cleanse run, read back from storage, and its metrics."""

    merged: DataFrame
    by_date: DataFrame
    ledger: DataFrame
    line_counts: dict[str, int]
    n_duplicates: int
    rows_per_date: dict[str, int]

    def records(self) -> DataFrame:
        """Return the fields of every written record, preceded by an ``output_name`` identifying its directory."""
        outputs = self.merged.withColumn("day", F.lit("merged")).unionByName(
            self.by_date
        )
        return outputs.select(F.col("day").alias("output_name"), *text_fields())


def run_cleanse(
    spark: SparkSession,
    inputs: str | Sequence[str],
    output: str,
    split_dates: Sequence[date] = DEFAULT_SPLIT_DATES,
) -> CleanseResult:
    """Strip headers and footers from raw files or line tables, and overwrite four directories under ``output``.

    ``merged`` holds all accepted records, ``by_date/day=yyyyMMdd`` the deduplicated records for each split date,
    ``rejects`` the lines with a wrong field count per source and ``ledger`` the line counts per file and stage.
    Raises ``ReconciliationError`` if the count read back from ``merged`` differs from the ledger's accepted count.
    """
    # Classify lines once. Accepted and ragged text go in separate columns so each output benefits from column pruning.
    cols = [
        F.when(F.col("line_class") == name, F.col("line_text")).alias(name)
        for name in (ACCEPTED, RAGGED)
    ]
    classified = materialize(
        classify_by_position(read_lines(spark, inputs)).select(
            *LINE_KEY, "line_class", *cols
        )
    )
    accepted = classified.select(F.col(ACCEPTED).alias("line_text")).dropna()

    def write_records() -> tuple[DataFrame, DataFrame, dict[str, int]]:
        written = write_lines(accepted, f"{output}/merged")
        # Read back once to both count and split. Preserve carriage returns, since two records may differ only by those.
        reloaded = spark.read.text(f"{output}/merged", lineSep="\n").toDF("line_text")
        return written, *_write_split_dates(reloaded, f"{output}/by_date", split_dates)

    (merged, by_date, counts), (ledger, line_counts) = run_concurrently(
        spark,
        write_records,
        lambda: _write_audit(classified.withColumnRenamed(RAGGED, "line_text"), output),
    )
    if counts["n_lines"] != line_counts["n_accepted"]:
        raise ReconciliationError(
            f"{line_counts['n_accepted']} records were accepted, {counts['n_lines']} merged."
        )
    rows_per_date = {day.isoformat(): counts[day.isoformat()] for day in split_dates}
    log.info(
        "Lines: %s. Duplicates: %d. Rows per date: %s.",
        line_counts,
        counts["n_duplicates"],
        rows_per_date,
    )
    return CleanseResult(
        merged, by_date, ledger, line_counts, counts["n_duplicates"], rows_per_date
    )


def _write_audit(
    classified: DataFrame, output: str
) -> tuple[DataFrame, dict[str, int]]:
    """Write the rejects and ledger from a single scan. Return the ledger and its totals across all files."""
    counts = materialize(count_lines(classified, itemize=RAGGED))
    file_counts = build_line_ledger(counts)
    metrics = WriteMetrics(
        file_counts,
        **{name: F.col(name) for name in file_counts.drop("file_path").columns},
    )
    _, ledger = run_concurrently(
        classified.sparkSession,
        lambda: write_rejects(
            describe_rejects(filter_by_line_class(counts, RAGGED)), f"{output}/rejects"
        ),
        lambda: write_parquet(metrics.rows, f"{output}/ledger"),
    )
    return ledger, metrics.totals()


def _write_split_dates(
    lines: DataFrame, path: str, split_dates: Sequence[date]
) -> tuple[DataFrame, dict[str, int]]:
    """Write deduplicated records for ``split_dates``. Return them with total, duplicate and per-date line counts."""
    days = [day.isoformat() for day in split_dates]
    businessdate = F.col("businessdate")
    metrics = WriteMetrics(
        count_row_occurrences(lines).withColumn(
            "businessdate", text_field("businessdate")
        ),
        n_lines=F.col("n_copies") * _count_physical_lines(F.col("line_text")),
        n_duplicates=F.col("n_copies") - 1,
        **{day: businessdate == day for day in days},
    )
    filtered = metrics.rows.filter(
        F.array_contains(F.lit(days).cast("array<string>"), businessdate)
    )
    lines = filtered.select(
        F.replace(businessdate, F.lit("-")).alias("day"), "line_text"
    )
    return write_lines(lines, path, partition_by=["day"]), metrics.totals()


def _count_physical_lines(record: Column) -> Column:
    """Count the lines a text reader would split a record into. Each non-trailing carriage return adds one."""
    return 1 + F.when(
        record.contains("\r"), F.regexp_count(record, F.lit(r"\r(?!\z)"))
    ).otherwise(0)


def write_rejects(rejects: DataFrame, path: str) -> None:
    """Overwrite ``path`` with one ``n_fields,first_field`` line per reject, partitioned by source."""
    n_partitions = rejects.sparkSession.sparkContext.defaultParallelism
    repartitioned = rejects.repartition(
        n_partitions, "file_path", block_index(F.col("line_no"))
    )
    lines = repartitioned.select(
        "source_name", F.concat_ws(",", "n_fields", "first_field").alias("reject")
    )
    write_text(lines, path, partition_by=["source_name"])


def capture_rejects(lines: DataFrame, output: str) -> DataFrame:
    """Write ragged lines as per-source rejects, and return them with their file paths and line numbers."""
    rejects = materialize(describe_rejects(get_ragged_lines(lines)))
    write_rejects(rejects, output)
    return rejects


def cleanse_by_content(
    lines: DataFrame, rejects_path: str, patterns: EnvelopePatterns = ENVELOPE
) -> DataFrame:
    """Write the ragged lines and return the accepted records, detecting headers and footers with ``patterns``.

    ``rescued`` flags records that position-based detection would have misclassified as a header or footer.
    """
    rejects = filter_by_line_class(
        classify_by_content(lines.filter(has_wrong_field_count()), patterns), RAGGED
    )
    _, with_position_flags = run_concurrently(
        lines.sparkSession,
        lambda: write_parquet(rejects, rejects_path),
        lambda: mark_by_position(lines),
    )
    flagged = with_position_flags.withColumn(
        "rescued", F.col("is_header") | F.col("is_footer")
    )
    accepted = filter_by_line_class(classify_by_content(flagged, patterns), ACCEPTED)
    return accepted.select("file_path", "line_no", *text_fields(), "rescued")


def repair_rejects(lines: DataFrame, quarantine_path: str) -> DataFrame:
    """Reparse the ragged lines, return the repaired records and quarantine the rest."""
    repair_results = materialize(
        repair_lines(get_ragged_lines(lines), len(INSURANCE_FIELDS))
    )
    write_parquet(
        repair_results.filter(F.col("repair").isNull()).select(*lines.columns),
        quarantine_path,
    )
    repaired = repair_results.filter(F.col("repair").isNotNull())
    return repaired.select(
        "file_path",
        "line_no",
        "repair",
        *named_fields(F.col("fields"), INSURANCE_FIELDS),
    )


def split_by_date(lines: DataFrame, output: str) -> DataFrame:
    """Deduplicate accepted records, write them partitioned by business date and return counts per partition.

    Records with an invalid date go to the ``undated`` partition. ``n_copies`` is the count before deduplication.
    """
    businessdate = text_field("businessdate")
    partition = F.when(to_day(businessdate).isNotNull(), businessdate).otherwise(
        "undated"
    )
    deduped = count_row_occurrences(
        get_accepted_lines(lines).select("line_text")
    ).withColumn("date_folder", partition)
    # Split after the rebalance to reduce shuffle size, since a raw line is smaller than its parsed fields.
    records = deduped.hint("rebalance", "date_folder").select(
        *text_fields(), "n_copies", "date_folder"
    )
    written = write_parquet(records, output, partition_by=["date_folder"])
    return written.groupBy("date_folder").agg(
        F.count("*").alias("n_records"),
        F.sum(F.col("n_copies") - 1).alias("n_duplicates"),
    )


def export_shards(lines: DataFrame, output: str, n_shards: int = 8) -> DataFrame:
    """Write deduplicated accepted records to ``n_shards`` evenly sized Parquet shards and return the written data.

    Sharding on the hash of the whole record avoids skew by file, date or customer. Each shard is a partition
    directory written by many tasks, so ``n_shards`` doesn't limit parallelism.
    """
    deduped = get_accepted_lines(lines).select("line_text").distinct()
    metrics = WriteMetrics(
        deduped.withColumn("shard_no", F.pmod(F.hash("line_text"), F.lit(n_shards))),
        **{
            f"shard_{shard_no}": F.col("shard_no") == shard_no
            for shard_no in range(n_shards)
        },
    )
    written = write_parquet(metrics.rows, output, partition_by=["shard_no"])
    log.info("Records per shard: %s.", metrics.totals())
    return written
