"""De-identify the enriched insurance data for sharing by enforcing k-anonymity on its quasi-identifiers."""

import logging
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sievehouse.functions.casts import to_number
from sievehouse.operators.joins import with_group_aggregates
from sievehouse.plans.enrichment import StarSchema
from sievehouse.runtime.actions import WriteMetrics
from sievehouse.runtime.scratch import materialize
from sievehouse.sinks.files import write_parquet
from sievehouse.sources.text_files import read_lines

MIN_GROUP_SIZE = 5

# Columns that could re-identify a person. They are suppressed from last to first.
_QUASI_IDENTIFIERS = ("age_band", "stated", "profession")
_BAND_YEARS, _OLDEST_BAND = 10, 90

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class DeidentifyResult:
    """The released rows, read back from storage, with their count per level and the number of rows withheld."""

    rows: DataFrame
    n_released: dict[int, int]
    n_withheld: int


def run_deidentify(
    spark: SparkSession,
    inputs: str | Sequence[str],
    master_inputs: str | Sequence[str],
    output: str,
    min_group_size: int = MIN_GROUP_SIZE,
) -> DeidentifyResult:
    """Overwrite ``output`` with the enriched rows, dropping customer IDs and generalizing ages into bands.

    A row keeps its age band, state and profession if at least ``min_group_size`` customers share them. The remaining
    rows are regrouped with the profession suppressed, then the state too; ``level_no`` is the number of
    quasi-identifiers retained. Rows whose group is still too small are withheld.
    """
    star = StarSchema(
        *(read_lines(spark, paths, numbered=False) for paths in (inputs, master_inputs))
    )
    enriched = star.enrich(age_band(F.col("age")).alias("age_band"), "profession")
    row_id = F.monotonically_increasing_id().alias("row_id")
    remaining = materialize(
        enriched.select("custnum", *_QUASI_IDENTIFIERS, "yr", "protocol", row_id)
    )
    released = {}
    for level_no in range(len(_QUASI_IDENTIFIERS), 0, -1):
        keyed = remaining.withColumn(
            "description", F.struct(*_QUASI_IDENTIFIERS[:level_no])
        )
        meets_min_size = (F.count_distinct("custnum") >= min_group_size).alias(
            "is_large"
        )
        flagged = with_group_aggregates(
            keyed, ["description"], ["row_id"], meets_min_size
        )
        suppressed_cols = {
            name: F.lit(None).cast("string") for name in _QUASI_IDENTIFIERS[level_no:]
        }
        released[level_no] = flagged.filter("is_large").withColumns(
            {"level_no": F.lit(level_no), **suppressed_cols}
        )
        remaining = materialize(
            flagged.filter("NOT is_large").select(*remaining.columns)
        )

    level_dfs = (
        df.select("level_no", *_QUASI_IDENTIFIERS, "yr", "protocol")
        for df in released.values()
    )
    metrics = WriteMetrics(
        reduce(DataFrame.union, level_dfs),
        **{str(level): F.col("level_no") == level for level in released}
    )
    written = write_parquet(metrics.rows, output)
    result = DeidentifyResult(
        written,
        {int(level): n for level, n in metrics.totals().items()},
        remaining.count(),
    )
    log.info(
        "Rows released per level: %s. Withheld: %d.",
        result.n_released,
        result.n_withheld,
    )
    return result


def age_band(age: Column) -> Column:
    """Round an age string down to a multiple of ten, capped at 90. Return null if it is negative or non-numeric."""
    # Truncate the fraction before casting, because 39.99... can round up to 40 as a double.
    years = F.least(to_number(F.substring_index(age, ".", 1)), F.lit(_OLDEST_BAND))
    return F.when(to_number(age) >= 0, F.floor(years / _BAND_YEARS) * _BAND_YEARS).cast(
        "int"
    )
