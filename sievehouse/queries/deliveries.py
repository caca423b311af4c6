"""Queries that cleanse, audit and parse the delivered insurance files."""

from pyspark.sql import DataFrame, SparkSession

from sievehouse.jobs import cleanse, gate, typed_intake
from sievehouse.operators.duplicates import find_duplicate_lines, find_duplicate_files
from sievehouse.operators.envelope import check_control_totals, check_envelopes
from sievehouse.operators.line_classes import count_lines, build_line_ledger
from sievehouse.plans import deliveries
from sievehouse.runtime.scratch import new_scratch_path
from sievehouse.sources.tables import read_table, get_table_path


def _lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "insurance_lines")


def _read_file_listing(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "insurance_files")


def insurance_cleanse_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the cleansing job and return its merged output and the output for each split date."""
    input_path = get_table_path(data_dir, "insurance_lines")
    return cleanse.run_cleanse(
        spark, input_path, new_scratch_path(spark, "cleansed")
    ).records()


def insurance_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write lines with the wrong field count to one directory per source and return them."""
    return cleanse.capture_rejects(
        _lines(spark, data_dir), new_scratch_path(spark, "rejects")
    )


def insurance_line_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the accepted lines and the lines removed by each cleansing stage, per file."""
    counts = count_lines(deliveries.classify_by_position(_lines(spark, data_dir)))
    return build_line_ledger(counts, _read_file_listing(spark, data_dir))


def insurance_trailer_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each file's footer control total with its actual data line count."""
    return check_control_totals(_lines(spark, data_dir), deliveries.ENVELOPE)


def insurance_envelope_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check, per file, that the lines removed by position are a valid header and footer and that no others remain."""
    return check_envelopes(_lines(spark, data_dir), deliveries.ENVELOPE)


def insurance_pattern_cleanse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the accepted records, detecting headers and footers by content instead of position."""
    return cleanse.cleanse_by_content(
        _lines(spark, data_dir), new_scratch_path(spark, "rejects")
    )


def insurance_duplicate_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return duplicate records with the file and line number of their first occurrence."""
    return find_duplicate_lines(deliveries.get_accepted_lines(_lines(spark, data_dir)))


def insurance_date_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write deduplicated records partitioned by business date and return the counts per partition."""
    return cleanse.split_by_date(
        _lines(spark, data_dir), new_scratch_path(spark, "by-date")
    )


def insurance_even_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export deduplicated records to eight shards of nearly equal size and return the records written."""
    return cleanse.export_shards(
        _lines(spark, data_dir), new_scratch_path(spark, "shards")
    )


def insurance_resent_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find files that duplicate an earlier delivery, regardless of line order."""
    return find_duplicate_files(
        _lines(spark, data_dir), _read_file_listing(spark, data_dir)
    )


def insurance_reject_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repair and return lines rejected only for quoting, trailing commas or the wrong delimiter."""
    return cleanse.repair_rejects(
        _lines(spark, data_dir), new_scratch_path(spark, "quarantine")
    )


def insurance_day_over_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the (issuer, customer) pairs added, removed or changed between the two daily extracts."""
    before_date, after_date = (day.isoformat() for day in cleanse.DEFAULT_SPLIT_DATES)
    return deliveries.find_changes_between_days(
        deliveries.get_accepted_lines(_lines(spark, data_dir)), before_date, after_date
    )


def insurance_typed_read(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the records that conform to the typed schema, with their source file and line number."""
    return deliveries.parse_insurance_records(_lines(spark, data_dir))


def insurance_typed_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine lines that fail schema validation and return them with the reason and the invalid columns."""
    return typed_intake.quarantine_invalid_lines(
        _lines(spark, data_dir), new_scratch_path(spark, "quarantine")
    )


def insurance_header_mapped_read(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return typed records, mapping columns by the names in each file's header."""
    return typed_intake.union_files_by_header(
        _lines(spark, data_dir), new_scratch_path(spark, "layouts")
    )


def cleanse_curate_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile cleansing and curation row counts by comparing their outcomes for the same input lines."""
    return deliveries.compare_outcomes(_lines(spark, data_dir))


def insurance_late_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the delay between business date and arrival, per sender and landing date."""
    records = deliveries.parse_insurance_records(_lines(spark, data_dir))
    return deliveries.compute_delivery_delays(
        records, _read_file_listing(spark, data_dir)
    )


def insurance_sender_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the file count and record reject rate for each sender."""
    ledger = build_line_ledger(
        count_lines(deliveries.classify_by_position(_lines(spark, data_dir)))
    )
    return deliveries.score_senders(ledger, _read_file_listing(spark, data_dir))


def insurance_delivery_gate_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the quality gate and report whether each file was published or why it was rejected."""
    input_path = get_table_path(data_dir, "insurance_lines")
    return gate.run_gate(
        spark,
        input_path,
        new_scratch_path(spark, "gate"),
        _read_file_listing(spark, data_dir),
    )
