"""Parse delivered insurance files into typed records, quarantining invalid lines instead of dropping them."""

from pyspark.sql import DataFrame

from sievehouse.operators.header_mapping import (
    infer_file_layouts,
    summarize_layouts,
    parse_by_layout,
)
from sievehouse.operators.typed_lines import (
    parse_lines,
    get_rejected_lines,
    get_typed_records,
)
from sievehouse.plans.curation import CURATED_MIGRATION
from sievehouse.runtime.actions import run_concurrently
from sievehouse.schemas import INSURANCE_RECORD
from sievehouse.sinks.files import write_parquet

# Some senders already use the column names of the curated layout.
HEADER_ALIASES = {
    curated_name: source_name
    for source_name, curated_name in CURATED_MIGRATION.renames.items()
}


def quarantine_invalid_lines(lines: DataFrame, quarantine_path: str) -> DataFrame:
    """Overwrite the quarantine with the lines that fail schema validation, and return them read back from storage."""
    return write_parquet(
        get_rejected_lines(parse_lines(lines, INSURANCE_RECORD)), quarantine_path
    )


def union_files_by_header(lines: DataFrame, output: str) -> DataFrame:
    """Return the typed records of all files, mapping columns by name from each file's header.

    Under ``output``, ``layouts`` summarizes the headers found and ``quarantine`` holds the lines that don't match
    their file's layout.
    """
    layouts = infer_file_layouts(lines, INSURANCE_RECORD, HEADER_ALIASES)
    parsed = parse_by_layout(lines, layouts, INSURANCE_RECORD)
    run_concurrently(
        lines.sparkSession,
        lambda: write_parquet(
            summarize_layouts(layouts, INSURANCE_RECORD), f"{output}/layouts"
        ),
        lambda: write_parquet(get_rejected_lines(parsed), f"{output}/quarantine"),
    )
    return get_typed_records(parsed)
