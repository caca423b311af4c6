"""The insurance warehouse: a deduplicated fact table and network, customer and state dimensions with surrogate keys."""

import logging
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F

from sievehouse.errors import ReconciliationError
from sievehouse.operators.joins import (
    SAMPLE_FRACTION,
    Lookup,
    find_hot_keys,
    salted_join,
)
from sievehouse.operators.ranking import top_n_per_group
from sievehouse.operators.running import with_row_number
from sievehouse.plans import master
from sievehouse.plans.deliveries import parse_insurance_records
from sievehouse.runtime.actions import WriteMetrics, run_concurrently
from sievehouse.runtime.scratch import materialize
from sievehouse.runtime.session import get_shuffle_partitions
from sievehouse.schemas import INSURANCE_FIELDS
from sievehouse.sinks.batch_table import BatchTable
from sievehouse.sinks.keyed_table import NO_BATCH, KeyedTable
from sievehouse.sources.text_files import read_lines

UNKNOWN_KEY = 0

# Facts retain their state code and customer number, because these may be missing from the master files.
_FACT_FIELDS = [
    name for name in INSURANCE_FIELDS if name not in ("issuerid", "networkname")
]
_FACT_SCHEMA = (
    "network_key bigint, customer_key bigint, state_key bigint, issuerid2 bigint, businessdate date, statecode string, "
    "sourcename string, networkurl string, custnum bigint, marketcoverage string, dentalonlyplan string, "
    "origin string, is_revision boolean"
)
_FACT_CONTENT_COLUMNS = ("network_key", *_FACT_FIELDS)

log = logging.getLogger(__name__)


class Dimension:
    """An SCD type 1 dimension table.

    The surrogate ``key`` is a stable positive integer, or ``UNKNOWN_KEY`` for the single all-null unknown member.
    Members are matched on ``natural_key`` with null-safe equality.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        key: str,
        columns_ddl: str,
        natural_key: Sequence[str],
    ):
        self.table = KeyedTable(spark, path, f"{key} bigint, {columns_ddl}", [key])
        self.key = key
        self._columns = self.table.schema.names[1:]
        self._natural_key = list(natural_key)
        self._identity = F.struct(*natural_key).alias("identity")

    def update(self, members: DataFrame) -> bool:
        """Upsert new and changed ``members``, which must be distinct, and return whether there were any."""
        spark = members.sparkSession
        last_batch_id = self.table.last_batch_id()
        attributes = F.struct(*self._columns)
        existing = self._members().select(
            self._identity, self.key, attributes.alias("stored")
        )
        joined = members.select(self._identity, *self._columns).join(
            existing, "identity", "left"
        )
        metrics = WriteMetrics(
            joined.filter(~attributes.eqNullSafe(F.col("stored"))).drop("stored"),
            n_members=F.lit(1),
        )
        changed = materialize(metrics.rows)
        has_changes = metrics.totals()["n_members"] > 0
        if last_batch_id != NO_BATCH and not has_changes:
            return False

        bucket = F.pmod(
            F.xxhash64("identity"), F.lit(16 * get_shuffle_partitions(spark))
        )
        flagged = changed.withColumn("is_new", F.col(self.key).isNull())
        numbered = with_row_number(flagged, "place", ["is_new"], [bucket], ["identity"])
        max_key = F.zeroifnull(self.table.read().select(F.max(self.key)).scalar())
        updates = numbered.select(
            F.coalesce(self.key, max_key + F.col("place")).alias(self.key),
            *self._columns,
        )
        if last_batch_id == NO_BATCH:
            updates = updates.unionByName(
                spark.range(1).select(F.lit(UNKNOWN_KEY).alias(self.key)),
                allowMissingColumns=True,
            )
        self.table.upsert(updates, last_batch_id + 1)
        return has_changes

    def with_key(
        self, records: DataFrame, sample: DataFrame | None = None
    ) -> DataFrame:
        """Add the surrogate ``key`` to distinct ``records`` by natural key. Pass a ``sample`` to avoid an extra scan."""
        key_lookup = Lookup(
            self._members().select(self._identity, self.key), ["identity"]
        )
        sample_fn = None if sample is None else lambda _: sample.select(self._identity)
        joined = key_lookup.join_to(
            records.select("*", self._identity), records.columns, "left", sample_fn
        )
        return joined.drop("identity").fillna(UNKNOWN_KEY, [self.key])

    def group_with_key(
        self, records: DataFrame, group_by: Sequence[str], sample: DataFrame
    ) -> GroupedData:
        """Group ``records`` by the natural key (as ``identity``), its surrogate ``key`` and ``group_by``.

        The grouping and the key lookup share one shuffle. Hot keys found in ``sample`` are spread across
        several tasks by a ``salt`` column to mitigate skew.
        """
        hot_keys = find_hot_keys(sample.groupBy(self._identity).count())
        reordered = _reorder_for_compression(
            records.select("*", self._identity).drop(*self._natural_key)
        )
        joined = salted_join(
            reordered,
            self._members().select(self._identity, self.key),
            ["identity"],
            group_by,
            hot_keys,
            "left",
        )
        return joined.fillna(UNKNOWN_KEY, [self.key]).groupBy(
            "salt", "identity", self.key, *group_by
        )

    def with_columns(
        self, facts: DataFrame, columns: Sequence[str], sample: DataFrame
    ) -> DataFrame:
        """Join the dimension's ``columns`` to ``facts`` in one shuffle, regardless of the dimension's size."""
        members = self.table.read().select(self.key, *columns)
        hot_keys = find_hot_keys(sample.groupBy(self.key).count())
        return salted_join(
            _reorder_for_compression(facts),
            members,
            [self.key],
            _FACT_CONTENT_COLUMNS,
            hot_keys,
        ).drop("salt")

    def verify(self, facts: DataFrame, *others: "Dimension") -> None:
        """Raise unless every fact matches exactly one row in this dimension and each of ``others``. Scans facts once."""
        dimensions = (self, *others)
        key_cols = [dimension.key for dimension in dimensions]
        keys = facts.select(
            F.posexplode(F.array(key_cols)).alias("dimension_no", "key"),
            F.lit(True).alias("of_fact"),
        )
        for index, dimension in enumerate(dimensions):
            keys = keys.union(
                dimension.table.read().select(F.lit(index), dimension.key, F.lit(False))
            )
        match_counts = keys.groupBy("dimension_no", "key").agg(
            F.bool_or("of_fact").alias("is_used"),
            F.count_if(~F.col("of_fact")).alias("n_rows"),
        )
        if (
            violation := match_counts.filter("is_used AND n_rows != 1")
            .orderBy("dimension_no", "key")
            .first()
        ):
            key_col = key_cols[violation.dimension_no]
            raise ReconciliationError(
                f"Facts with {key_col} {violation.key} find {violation.n_rows} rows instead of one."
            )

    def _members(self) -> DataFrame:
        return self.table.read().filter(F.col(self.key) != UNKNOWN_KEY)


class Warehouse:
    """Manages the ``facts``, ``networks``, ``customers`` and ``states`` tables under ``path``.

    Dimensions are written before the facts that reference them, and a load adds only what is missing. Loads are
    therefore idempotent, and retrying a failed load completes it.

    The fact table is append-only. When a late-arriving customer or state resolves a fact's ``UNKNOWN_KEY``,
    a revision with the resolved key is appended, and :meth:`current_facts` returns only that revision.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.facts = BatchTable(spark, f"{path}/facts", _FACT_SCHEMA)
        network_ddl = "issuerid bigint, networkname string"
        state_ddl = "statecode string, statedesc string"
        customer_ddl = (
            "custnum bigint, fname string, lname string, age string, profession string"
        )
        self.networks = Dimension(
            spark,
            f"{path}/networks",
            "network_key",
            network_ddl,
            ["issuerid", "networkname"],
        )
        self.customers = Dimension(
            spark, f"{path}/customers", "customer_key", customer_ddl, ["custnum"]
        )
        self.states = Dimension(
            spark, f"{path}/states", "state_key", state_ddl, ["statecode"]
        )
        self._dimensions = (self.networks, self.customers, self.states)

    def load(
        self,
        archive: DataFrame,
        deliveries: str | Sequence[str],
        master_inputs: str | Sequence[str],
    ) -> None:
        """Load all master files, the archive and then the deliveries, and verify referential integrity.

        The archive and deliveries are re-read instead of being materialized, so they must not change during the load.
        """
        master_records = master.split_by_filled_fields(
            read_lines(self.spark, master_inputs)
        )
        lines = read_lines(self.spark, deliveries, numbered=False)
        run_concurrently(
            self.spark,
            lambda: self.customers.update(
                master.get_current_customers(master.customers(master_records))
            ),
            lambda: self.states.update(
                master.get_current_states(master_records).withColumnRenamed(
                    "stated", "statecode"
                )
            ),
        )
        self._revise_orphans()
        self._add_facts(archive, archive.sample(SAMPLE_FRACTION), "archive")
        self._add_facts(
            parse_insurance_records(lines),
            parse_insurance_records(lines.sample(SAMPLE_FRACTION)),
            "delivery",
        )
        self.verify()

    def verify(self) -> None:
        """Check referential integrity: raise unless every fact matches exactly one row in each dimension."""
        self.networks.verify(self.facts.read(), self.customers, self.states)

    def current_facts(self) -> DataFrame:
        """Return the latest revision of each fact. Only orphan facts and revisions are shuffled for deduplication."""
        facts = self.facts.read()
        needs_dedup = _is_orphan() | F.col("is_revision").eqNullSafe(True)
        if facts.filter("is_revision").isEmpty():
            return facts
        latest = top_n_per_group(
            facts.filter(needs_dedup), _FACT_CONTENT_COLUMNS, [F.desc("batch_id")], 1
        )
        return facts.filter(~needs_dedup).unionByName(latest.drop("rank_no"))

    def records(self) -> DataFrame:
        """Return denormalized facts: the ten source columns, ``origin``, customer and state attributes, and keys."""
        sample = materialize(
            self.facts.read()
            .select(self.customers.key, self.networks.key)
            .sample(SAMPLE_FRACTION)
        )
        # Join networks after customers to avoid shuffling the long network names with the facts.
        enriched = self.customers.with_columns(
            self.current_facts(), ["age", "profession"], sample
        )
        enriched = self.networks.with_columns(
            enriched, ["issuerid", "networkname"], sample
        )
        state_lookup = Lookup(
            self.states.table.read().select(self.states.key, "statedesc"),
            [self.states.key],
        )
        enriched = state_lookup.join_to(
            enriched, _FACT_CONTENT_COLUMNS, sample=self.facts.read().sample
        )
        key_cols = [dimension.key for dimension in self._dimensions]
        return enriched.select(
            *INSURANCE_FIELDS, "origin", "age", "profession", "statedesc", *key_cols
        )

    def _revise_orphans(self) -> None:
        if not (n_batches := len(self.facts.batch_ids())):
            return
        key_cols = [self.customers.key, self.states.key]
        orphans = materialize(
            self.current_facts()
            .filter(_is_orphan())
            .withColumn("old_keys", F.array(key_cols))
        )
        keyed = self.states.with_key(self.customers.with_key(orphans.drop(*key_cols)))
        revisions = materialize(
            keyed.filter(F.array(key_cols) != F.col("old_keys")).withColumn(
                "is_revision", F.lit(True)
            )
        )
        if not revisions.isEmpty():
            log.info(
                "Found the customer or state of %d earlier facts.",
                self.facts.append(revisions, n_batches).count(),
            )

    def _add_facts(self, records: DataFrame, sample: DataFrame, origin: str) -> None:
        """Append new facts, deduplicating them within the two shuffles that look up the network and customer keys."""
        has_new_networks = self.networks.update(
            records.select("issuerid", "networkname").distinct()
        )
        # Sampling requires a full scan, so materialize one sample and reuse it for all dimensions.
        sample = materialize(
            sample.select("issuerid", "networkname", "custnum", "statecode")
        )
        existing = self.facts.read()
        n_batches = len(self.facts.batch_ids())
        incoming = self._with_network_key(records, sample).withColumn(
            "is_stored", F.lit(False)
        )
        by_content = self.customers.group_with_key(
            incoming.unionByName(
                existing.select(*_FACT_CONTENT_COLUMNS, F.lit(True).alias("is_stored"))
            ),
            [name for name in _FACT_CONTENT_COLUMNS if name != "custnum"],
            sample.select("custnum").union(
                existing.sample(SAMPLE_FRACTION).select("custnum")
            ),
        )
        unmatched = by_content.agg(F.bool_or("is_stored").alias("is_stored")).filter(
            "NOT is_stored"
        )
        new_facts = unmatched.withColumn("custnum", F.col("identity.custnum")).select(
            "customer_key", *_FACT_CONTENT_COLUMNS
        )
        # A new network implies at least one new fact. Otherwise, materialize the result to check whether it is empty.
        if not has_new_networks and (new_facts := materialize(new_facts)).isEmpty():
            return
        keyed = self.states.with_key(new_facts, sample).withColumns(
            {"origin": F.lit(origin), "is_revision": F.lit(False)}
        )
        metrics = WriteMetrics(keyed, n_facts=F.lit(1))
        self.facts.append(metrics.rows, n_batches)
        log.info("Added %d facts of origin %s.", metrics.totals()["n_facts"], origin)

    def _with_network_key(self, records: DataFrame, sample: DataFrame) -> DataFrame:
        # Deduplicate only within each input partition here, so a heavily duplicated record doesn't skew one task.
        with_partition_id = records.select(
            *INSURANCE_FIELDS, F.spark_partition_id().alias("partition_no")
        )
        keyed = self.networks.group_with_key(
            with_partition_id, ["partition_no", *_FACT_FIELDS], sample
        ).count()
        input_changed_error = F.raise_error("The input changed during the load.")
        key = F.when(
            F.col("network_key") == UNKNOWN_KEY, input_changed_error
        ).otherwise(F.col("network_key"))
        return keyed.select(key.alias("network_key"), *_FACT_FIELDS)


def _reorder_for_compression(df: DataFrame) -> DataFrame:
    """Group low-cardinality columns ahead of the variable-length ones to improve shuffle compression."""
    return df.select(
        *sorted(df.columns, key=lambda name: name in ("identity", "networkurl"))
    )


def _is_orphan() -> Column:
    return (F.col("customer_key") == UNKNOWN_KEY) | (F.col("state_key") == UNKNOWN_KEY)
