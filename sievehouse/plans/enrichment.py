"""Join insurance facts to the customer and state dimensions, and audit the joins for dropped rows and fan-out."""

from collections.abc import Callable
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sievehouse.operators.joins import Lookup
from sievehouse.plans import master
from sievehouse.plans.curation import FACT_COLUMNS, derive_facts, with_derived_columns
from sievehouse.plans.deliveries import parse_insurance_records
from sievehouse.runtime.actions import run_concurrently
from sievehouse.schemas import LINE_KEY

CUSTOMER_COLUMNS = ("custid", "age", "profession")
TRANSFORMED_COLUMNS = (
    "custid",
    "businessdate",
    "yr",
    "mth",
    "networkurl",
    "protocol",
    "statedesc",
    "stated",
    "age",
    "profession",
)


@dataclass(frozen=True)
class Dimensions:
    """State and customer lookups, materialized with size statistics for joining."""

    states: Lookup
    customers: Lookup

    def join_to(
        self, facts: DataFrame, sample: Callable[[float], DataFrame]
    ) -> DataFrame:
        """Join facts to their states and customers. Duplicate master keys cause fan-out.

        Facts are shuffled only when a dimension is too large to broadcast. They are then salted by source line
        key, which distributes even exact duplicates across partitions.
        """
        with_states = self.states.narrowed_to(facts).join_to(
            facts, LINE_KEY, sample=sample
        )
        return self.customers.join_to(with_states, LINE_KEY, sample=sample)


class StarSchema:
    """The ``facts`` parsed from insurance lines, with ``customers`` and ``states`` dimensions from master data."""

    def __init__(
        self,
        lines: DataFrame,
        master_lines: DataFrame,
        load_time: datetime | None = None,
    ):
        split_lines = master.split_by_filled_fields(master_lines)
        self.facts = derive_facts(
            parse_insurance_records(lines), load_time, keep=LINE_KEY
        )
        self.customers = master.customers(split_lines)
        self.states = master.states(split_lines)
        self._lines = lines

    def enrich(self, *customer_columns: Column | str) -> DataFrame:
        """Join the facts to the state dimension and the given columns of the customer dimension."""
        return self.dimensions(*customer_columns).join_to(
            self.facts, self._sample_facts
        )

    def dimensions(self, *customer_columns: Column | str) -> Dimensions:
        customer_dim = self.customers.filter(F.col("custnum").isNotNull()).select(
            "custnum", *customer_columns
        )
        lookups = run_concurrently(
            self.facts.sparkSession,
            lambda: Lookup(self.states.withColumn("stcd", F.col("stated")), ["stcd"]),
            lambda: Lookup(customer_dim, ["custnum"]),
        )
        return Dimensions(*lookups)

    def _sample_facts(self, fraction: float) -> DataFrame:
        """Derive facts from a sample of the raw lines, so that only the sampled lines are parsed."""
        return derive_facts(parse_insurance_records(self._lines.sample(fraction)))


def build_transformed_facts(star: StarSchema) -> DataFrame:
    """Return the enriched facts in the narrow schema used to compute KPIs."""
    return star.enrich(*CUSTOMER_COLUMNS).select(*TRANSFORMED_COLUMNS)


def transform_curated_records(curated: DataFrame, dimensions: Dimensions) -> DataFrame:
    """Produce the output of :func:`build_transformed_facts` from a stored curated table, without reparsing lines."""
    with_line_key = curated.selectExpr(
        "*", "_metadata.file_path", "_metadata.row_index AS line_no"
    )
    return dimensions.join_to(
        with_derived_columns(with_line_key), curated.sample
    ).select(*TRANSFORMED_COLUMNS)


def build_wide_facts(star: StarSchema) -> DataFrame:
    """Return all fact columns plus the state name and the customer's age and profession."""
    return star.enrich("age", "profession").select(
        *FACT_COLUMNS, "statedesc", "age", "profession"
    )


def find_orphan_keys(star: StarSchema) -> DataFrame:
    """Return the facts' state and customer keys missing from master data, with the number of facts dropped per key."""
    master_keys = _get_master_keys(star).select("key_kind", "key_value").distinct()
    return _summarize_fact_keys(star.facts).join(
        master_keys, ["key_kind", "key_value"], "left_anti"
    )


def find_duplicate_master_keys(star: StarSchema) -> DataFrame:
    """Return duplicate state and customer keys in master data, with the number of extra rows each adds to a join."""
    duplicates = (
        _get_master_keys(star)
        .groupBy("key_kind", "key_value")
        .agg(
            F.count("*").alias("n_lines"),
            F.count_distinct("version").alias("n_versions"),
        )
        .filter("n_lines > 1")
    )
    n_facts = F.zeroifnull("n_facts")
    return duplicates.join(
        _summarize_fact_keys(star.facts), ["key_kind", "key_value"], "left"
    ).select(
        *duplicates.columns,
        n_facts.alias("n_facts"),
        (n_facts * (F.col("n_lines") - 1)).alias("surplus_rows")
    )


def reconcile_enrichment(star: StarSchema) -> DataFrame:
    """Reconcile fact and enriched row counts per business date, accounting for unmatched facts and join fan-out.

    A fact missing both master records counts under ``n_no_state``. ``n_enriched`` equals ``n_facts`` minus both
    unmatched counts plus ``n_surplus``. Only counts are joined, so the enriched rows are never produced.
    """
    state_counts = star.states.groupBy(F.col("stated").alias("stcd")).agg(
        F.count("*").alias("n_states")
    )
    customer_counts = star.customers.groupBy("custnum").agg(
        F.count("*").alias("n_customers")
    )
    has_state = F.col("n_states").isNotNull()
    fan_out = F.col("n_states") * F.col("n_customers")
    per_fact_metrics = {
        "n_facts": F.lit(1),
        "n_no_state": ~has_state,
        "n_no_customer": has_state & fan_out.isNull(),
        "n_surplus": F.zeroifnull(fan_out - 1),
        "n_enriched": F.zeroifnull(fan_out),
    }
    return (
        star.facts.groupBy("businessdate", "stcd", "custnum")
        .count()
        .join(customer_counts, "custnum", "left")
        .groupBy("businessdate", "stcd", "n_customers")
        .agg(F.sum("count").alias("count"))
        .join(state_counts, "stcd", "left")
        .groupBy("businessdate")
        .agg(
            *(
                F.sum(value.cast("bigint") * F.col("count")).alias(name)
                for name, value in per_fact_metrics.items()
            )
        )
    )


def _key_columns(kind: str, column: str) -> list[Column]:
    return [
        F.lit(kind).alias("key_kind"),
        F.col(column).cast("string").alias("key_value"),
    ]


def _summarize_fact_keys(facts: DataFrame) -> DataFrame:
    foreign_keys = F.array(
        F.struct(*_key_columns(master.STATE, "stcd")),
        F.struct(*_key_columns(master.CUSTOMER, "custnum")),
    )
    return (
        facts.select(F.inline(foreign_keys), "businessdate")
        .groupBy("key_kind", "key_value")
        .agg(
            F.count("*").alias("n_facts"),
            F.min("businessdate").alias("first_date"),
            F.max("businessdate").alias("last_date"),
        )
    )


def _get_master_keys(star: StarSchema) -> DataFrame:
    states = star.states.select(
        *_key_columns(master.STATE, "stated"), F.array("statedesc").alias("version")
    )
    attributes = F.array(*master.CUSTOMER_DETAILS).alias("version")
    customers = star.customers.select(
        *_key_columns(master.CUSTOMER, "custnum"), attributes
    )
    return states.unionByName(customers).filter(F.col("key_value").isNotNull())
