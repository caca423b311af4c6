"""Classify, parse and audit the insurance network files delivered by senders."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sievehouse.functions.fields import (
    count_fields,
    field_at,
    is_blank,
    named_fields,
    split_fields,
)
from sievehouse.operators.envelope import (
    EnvelopePatterns,
    build_envelope_lookup,
    mark_by_content,
    mark_by_position,
)
from sievehouse.operators.line_classes import (
    ACCEPTED,
    RAGGED,
    classify_lines,
    filter_by_line_class,
)
from sievehouse.operators.typed_lines import parse_lines, get_typed_records
from sievehouse.plans.curation import is_complete
from sievehouse.schemas import INSURANCE_FIELDS, INSURANCE_RECORD

# A header has a field named issuerid; a footer gives the number of lines between header and footer.
ENVELOPE = EnvelopePatterns(
    header=r"(?i)issuerid(?<![^,]issuerid)(?![^,])",
    footer=r"^footer count is ([0-9]{1,12})\z",
)

_KEY_POSITIONS = [
    INSURANCE_FIELDS.index("issuerid"),
    INSURANCE_FIELDS.index("issuerid2"),
]


def classify_by_position(lines: DataFrame, only: Column | None = None) -> DataFrame:
    """Add ``line_class``, treating the first and last line of each file as its header and footer.

    Lines excluded by the ``only`` filter still count as first or last but are never joined or returned.
    """
    marked = mark_by_position(
        lines if only is None else lines.filter(only), build_envelope_lookup(lines)
    )
    return classify_lines(marked, len(INSURANCE_FIELDS), _KEY_POSITIONS)


def classify_by_content(
    lines: DataFrame, patterns: EnvelopePatterns = ENVELOPE
) -> DataFrame:
    """Add ``line_class``, treating only lines that match ``patterns`` as headers and footers."""
    return classify_lines(
        mark_by_content(lines, patterns), len(INSURANCE_FIELDS), _KEY_POSITIONS
    )


def get_accepted_lines(lines: DataFrame) -> DataFrame:
    """Return the lines between header and footer that have ten fields and both issuer IDs."""
    return filter_by_line_class(classify_by_position(lines), ACCEPTED)


def get_ragged_lines(lines: DataFrame) -> DataFrame:
    """Return the non-blank lines between header and footer that do not have exactly ten fields."""
    return filter_by_line_class(
        classify_by_position(lines, only=has_wrong_field_count()), RAGGED
    )


def has_wrong_field_count() -> Column:
    """Return whether a line's field count is not ten. This cheap prefilter rules out most lines as rejects."""
    return count_fields(F.col("line_text")) != len(INSURANCE_FIELDS)


def text_fields() -> list[Column]:
    """Return the ten fields of ``line_text`` as raw strings."""
    return named_fields(split_fields(F.col("line_text")), INSURANCE_FIELDS)


def text_field(name: str) -> Column:
    """Return one raw field of ``line_text`` by name. The line must have all ten fields."""
    return field_at(F.col("line_text"), INSURANCE_FIELDS.index(name))


def parse_insurance_records(lines: DataFrame) -> DataFrame:
    """Parse lines into typed records, dropping those that do not match the schema, including headers and footers."""
    return get_typed_records(parse_lines(lines, INSURANCE_RECORD))


def compare_outcomes(lines: DataFrame) -> DataFrame:
    """Count lines and files for each combination of cleansing outcome and curation outcome."""
    curate_outcome = (
        F.when(is_blank(F.col("line_text")), "blank")
        .when(F.col("reason").isNotNull(), "malformed")
        .when(~is_complete(), "incomplete")
        .otherwise("kept")
    )
    return (
        parse_lines(classify_by_position(lines), INSURANCE_RECORD)
        .groupBy(
            F.col("line_class").alias("cleanse_outcome"),
            curate_outcome.alias("curate_outcome"),
        )
        .agg(
            F.count("*").alias("n_lines"),
            F.count_distinct("file_path").alias("n_files"),
        )
    )


def find_changes_between_days(
    accepted_lines: DataFrame, before_date: str, after_date: str
) -> DataFrame:
    """Return issuer-customer pairs whose distinct records (ignoring the date) differ between two business dates."""
    business_date = F.col("businessdate")
    content = F.concat_ws(
        ",", *(name for name in INSURANCE_FIELDS if name != "businessdate")
    )
    change_kind = (
        F.when(F.col("n_before") == 0, "added")
        .when(F.col("n_after") == 0, "removed")
        .otherwise("changed")
    )
    return (
        accepted_lines.filter(text_field("businessdate").isin(before_date, after_date))
        .select(*text_fields())
        .groupBy("issuerid", "custnum", content)
        .agg(
            F.bool_or(business_date == before_date).alias("in_before"),
            F.bool_or(business_date == after_date).alias("in_after"),
        )
        .groupBy("issuerid", "custnum")
        .agg(
            F.count_if("in_before").alias("n_before"),
            F.count_if("in_after").alias("n_after"),
            F.bool_or(F.col("in_before") != F.col("in_after")).alias("differs"),
        )
        .filter("differs")
        .select(
            "issuerid",
            "custnum",
            change_kind.alias("change_kind"),
            "n_before",
            "n_after",
        )
    )


def compute_delivery_delays(
    records: DataFrame, file_listing: DataFrame, grace_days: int = 1
) -> DataFrame:
    """Summarize the delay in days from business date to arrival, per sender and landing date."""
    counts = (
        records.filter(F.col("businessdate").isNotNull())
        .groupBy("file_path", "businessdate")
        .count()
    )
    files = file_listing.select(
        "file_path", "sender", F.col("landed_at").cast("date").alias("landed_date")
    )
    delay = F.datediff("landed_date", "businessdate")
    count = F.col("count")
    return (
        counts.join(files, "file_path")
        .groupBy("sender", "landed_date")
        .agg(
            F.sum(count).alias("n_records"),
            F.sum(F.when(delay < 0, count).otherwise(0)).alias("n_early"),
            F.sum(F.when(delay > grace_days, count).otherwise(0)).alias("n_late"),
            F.max(delay).alias("max_delay"),
            (F.sum(delay * count) / F.sum(count)).alias("avg_delay"),
        )
    )


def score_senders(ledger: DataFrame, file_listing: DataFrame) -> DataFrame:
    """Summarize file counts and cleansing outcomes per sender to identify sources of poor-quality data.

    ``reject_share`` is the fraction of data lines that were ragged or had an empty key; null if there were no data lines.
    """
    totals = {
        name: F.zeroifnull(F.sum(name))
        for name in ("n_raw", "n_ragged", "n_empty_key", "n_accepted")
    }
    n_rejected = totals["n_ragged"] + totals["n_empty_key"]
    return (
        file_listing.join(ledger, "file_path", "left")
        .groupBy("sender")
        .agg(
            F.count("*").alias("n_files"),
            F.count_if(F.zeroifnull("n_accepted") == 0).alias(
                "n_files_without_records"
            ),
            *(total.alias(name) for name, total in totals.items()),
            F.try_divide(n_rejected, n_rejected + totals["n_accepted"]).alias(
                "reject_share"
            ),
        )
    )
