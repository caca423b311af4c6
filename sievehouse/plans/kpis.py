"""Age KPIs for the enriched facts.

Counts and means pre-aggregate facts, customers and states before joining, then multiply the counts. The results
match a row-level join but avoid skew: even a customer with a third of all facts is reduced to a few rows.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sievehouse.functions.casts import to_number
from sievehouse.functions.means import MEAN_STATE_COLUMNS, finalize_mean, to_mean_state
from sievehouse.operators.ranking import nth_highest
from sievehouse.operators.running import with_row_number
from sievehouse.plans.enrichment import StarSchema
from sievehouse.runtime.scratch import materialize

KPI_KEYS = ("statedesc", "protocol", "profession")
AGE_SUMS = ("count_age", *MEAN_STATE_COLUMNS)
AGE_QUANTILES = {"age_p25": 0.25, "age_p50": 0.5, "age_p75": 0.75, "age_p95": 0.95}


def _age_sum_aggregates() -> list[Column]:
    return [F.sum(name).alias(name) for name in AGE_SUMS]


def _scale_age_sums(df: DataFrame, weight_col: str) -> DataFrame:
    return df.withColumns(
        {name: F.col(name) * F.col(weight_col) for name in AGE_SUMS}
    ).drop(weight_col)


def _age_sum_inputs() -> list[Column]:
    return [F.lit(1).alias("count_age"), *to_mean_state(F.col("age"))]


def sum_ages(df: DataFrame, *keys: str) -> DataFrame:
    """Aggregate the ``age`` column into ``AGE_SUMS``, grouped by ``keys``."""
    return (
        df.select(*keys, *_age_sum_inputs()).groupBy(*keys).agg(*_age_sum_aggregates())
    )


def count_state_names(states: DataFrame) -> DataFrame:
    """Count master lines per state code and state name."""
    return states.groupBy(F.col("stated").alias("stcd"), "statedesc").agg(
        F.count("*").alias("n_state_lines")
    )


def join_age_sums(
    facts: DataFrame, age_sums: DataFrame, state_names: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Compute ``AGE_SUMS`` per ``keys`` from facts, :func:`sum_ages` by ``custnum`` and :func:`count_state_names`."""
    pre_agg_keys = ["stcd", *(key for key in keys if key != "statedesc")]
    fact_keys = {"custnum", *pre_agg_keys}.intersection(facts.columns)
    fact_counts = facts.groupBy(*sorted(fact_keys)).agg(F.count("*").alias("n_facts"))
    state_sums = (
        _scale_age_sums(fact_counts.join(age_sums, "custnum"), "n_facts")
        .groupBy(*pre_agg_keys)
        .agg(*_age_sum_aggregates())
    )
    return (
        _scale_age_sums(state_sums.join(state_names, "stcd"), "n_state_lines")
        .groupBy(*keys)
        .agg(*_age_sum_aggregates())
    )


def _sums_to_kpis(age_sums: DataFrame) -> DataFrame:
    return age_sums.select(finalize_mean().alias("avg_age"), "count_age", *KPI_KEYS)


def age_kpis(star: StarSchema) -> DataFrame:
    """Compute the mean of numeric ages and the total row count per state, protocol and profession."""
    age_sums = sum_ages(star.customers, "custnum", "profession")
    return _sums_to_kpis(
        join_age_sums(star.facts, age_sums, count_state_names(star.states), KPI_KEYS)
    )


def compute_age_kpis_from_enriched(enriched: DataFrame) -> DataFrame:
    """Compute the same KPIs as :func:`age_kpis` from facts that are already enriched."""
    return _sums_to_kpis(sum_ages(enriched, *KPI_KEYS))


def _sequence_order() -> list[Column]:
    return [F.desc("count_age"), F.col("statedesc"), F.col("profession")]


def with_protocol_seqno(kpis: DataFrame) -> DataFrame:
    """Add ``seqno``, the row number within each protocol, ordered by descending count, then state and profession."""
    # Large counts are rare and share a block. Counts of 1 to 3 are common, so their blocks are split by state.
    count = F.col("count_age")
    block_keys = [-F.floor(4 * F.log2(count)), F.when(count <= 3, F.col("statedesc"))]
    numbered = with_row_number(
        materialize(kpis), "seqno", ["protocol"], block_keys, _sequence_order()
    )
    return numbered.select(F.col("seqno").cast("int"), *kpis.columns)


def find_nth_oldest_professions(kpis: DataFrame, n: int) -> DataFrame:
    """Return professions with the ``n``-th highest mean age per state and protocol, numbered within each protocol."""
    # Only about one row per state remains in each protocol partition, so a plain window is sufficient.
    seqno = F.row_number().over(
        Window.partitionBy("protocol").orderBy(*_sequence_order())
    )
    return nth_highest(kpis, ["statedesc", "protocol"], "avg_age", n).select(
        seqno.alias("seqno"), *kpis.columns
    )


def compute_age_subtotals(star: StarSchema) -> DataFrame:
    """Roll up row counts, distinct customers and mean age by the first ``level_no`` of the three KPI keys."""
    level_no = sum(1 - F.grouping(key) for key in KPI_KEYS)
    return (
        star.enrich("profession", *_age_sum_inputs())
        .groupBy(*KPI_KEYS, "custnum")
        .agg(*_age_sum_aggregates())
        .rollup(*KPI_KEYS)
        .agg(
            level_no.alias("level_no"),
            F.count_distinct("custnum").alias("n_customers"),
            *_age_sum_aggregates()
        )
        .select(
            "level_no",
            *KPI_KEYS,
            "count_age",
            "n_customers",
            finalize_mean().alias("avg_age")
        )
    )


def estimate_age_quantiles(star: StarSchema, rank_error: float = 0.001) -> DataFrame:
    """Estimate ``AGE_QUANTILES`` per state and protocol, with a relative rank error of at most ``rank_error``."""
    quantiles = F.percentile_approx(
        "age", list(AGE_QUANTILES.values()), int(1 / rank_error)
    )
    return (
        star.enrich(to_number(F.col("age")).alias("age"))
        .filter(F.col("age").isNotNull())
        .groupBy("statedesc", "protocol")
        .agg(
            F.count("*").alias("n_ages"),
            *(quantiles[index].alias(name) for index, name in enumerate(AGE_QUANTILES))
        )
    )
