"""Derive customer coverage from the typed records in the archive and in new deliveries."""

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sievehouse.functions.sketches import distinct_sketch, estimate_distinct_count
from sievehouse.operators.ranking import top_n_per_group
from sievehouse.schemas import INSURANCE_FIELDS

COVERAGE_KEY = ("issuerid", "statecode", "custnum")

_COVERAGE_VALUES = tuple(
    name for name in INSURANCE_FIELDS if name not in (*COVERAGE_KEY, "businessdate")
)


def is_mergeable() -> Column:
    """Return whether a record has the non-null key and business date needed to merge it into current coverage."""
    return reduce(
        and_, (F.col(name).isNotNull() for name in (*COVERAGE_KEY, "businessdate"))
    )


def get_latest_coverage(records: DataFrame, *tie_breakers: str) -> DataFrame:
    """Return the latest record per key, breaking ties by the greatest ``tie_breakers``, then value columns."""
    latest = F.max(F.struct("businessdate", *tie_breakers, *_COVERAGE_VALUES))
    return (
        records.filter(is_mergeable())
        .groupBy(*COVERAGE_KEY)
        .agg(
            *(latest[name].alias(name) for name in ("businessdate", *_COVERAGE_VALUES))
        )
        .select(*INSURANCE_FIELDS)
    )


def merge_coverage(stored: DataFrame, incoming: DataFrame) -> DataFrame:
    """Return the upsert result and ``outcome`` per incoming key. The stored record is kept only if it is newer."""

    def pack_values(records: DataFrame, alias: str) -> DataFrame:
        return records.select(
            *COVERAGE_KEY, F.struct("businessdate", *_COVERAGE_VALUES).alias(alias)
        )

    outcome = (
        F.when(F.col("stored").isNull(), "inserted")
        .when(F.col("incoming.businessdate") >= F.col("stored.businessdate"), "updated")
        .otherwise("stale")
    )
    merged_values = F.when(
        outcome.isin("inserted", "updated"), F.col("incoming")
    ).otherwise(F.col("stored"))
    return (
        pack_values(stored, "stored")
        .join(pack_values(incoming, "incoming"), list(COVERAGE_KEY), "right")
        .withColumns({"outcome": outcome, "winner": merged_values})
        .select(
            *(
                name if name in COVERAGE_KEY else f"winner.{name}"
                for name in INSURANCE_FIELDS
            ),
            "outcome",
        )
    )


def summarize_coverage(customers: DataFrame, records: DataFrame) -> DataFrame:
    """Return each customer's record, issuer and state counts, date range and latest network (0/null if no records)."""
    counts = records.groupBy("custnum").agg(
        F.count("*").alias("n_records"),
        F.count_distinct("issuerid").alias("n_issuers"),
        F.count_distinct("statecode").alias("n_states"),
        F.min("businessdate").alias("first_date"),
        F.max("businessdate").alias("last_date"),
    )
    # Computed separately from the counts: a string aggregate would force sort aggregation instead of hash aggregation.
    latest_first = [F.desc("businessdate"), F.asc_nulls_last("networkname")]
    latest = top_n_per_group(
        records.filter(F.col("businessdate").isNotNull()), ["custnum"], latest_first, 1
    )
    return (
        customers.select("custnum", "profession")
        .join(counts, "custnum", "left")
        .join(
            latest.select("custnum", F.col("networkname").alias("last_network")),
            "custnum",
            "left",
        )
        .fillna(0, ["n_records", "n_issuers", "n_states"])
    )


def estimate_customers_per_state(records: DataFrame) -> DataFrame:
    """Count records and estimate distinct customers per state and year, per state, and overall.

    The rollup totals merge the yearly sketches, so each record is sketched only once.
    """
    return (
        records.dropna(subset=["statecode", "businessdate", "custnum"])
        .groupBy("statecode", F.year("businessdate").alias("yr"))
        .agg(
            F.count("*").alias("n_records"),
            distinct_sketch("custnum").alias("customers"),
        )
        .rollup("statecode", "yr")
        .agg(
            F.sum("n_records").alias("n_records"),
            estimate_distinct_count("customers").alias("est_customers"),
        )
    )
