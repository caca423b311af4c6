"""Skew-resistant joins for data in which one key holds a large share of the rows."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    DateType,
    NumericType,
    StructType,
    TimestampNTZType,
    TimestampType,
)

from sievehouse.runtime.actions import WriteMetrics
from sievehouse.runtime.scratch import materialize
from sievehouse.runtime.session import get_max_broadcast_bytes, get_shuffle_partitions

SAMPLE_FRACTION = 0.01

_SALTS_PER_PARTITION = 16
_SALT_BITS = 16
_BYTES_PER_ROW, _BYTES_PER_FIELD = 24, 8
_FIXED_WIDTH_TYPES = (
    BooleanType,
    DateType,
    NumericType,
    TimestampNTZType,
    TimestampType,
)


class Lookup:
    """The smaller side of a join, keyed by ``on``. It is materialized once, and its size is estimated during the write.

    It is broadcast only if it fits the broadcast threshold. Otherwise both sides are shuffled and hot keys are salted.
    ``weight`` may name a column with the other side's row count per key, provided the lookup contains every hot key.
    """

    def __init__(self, df: DataFrame, on: Sequence[str], weight: str | None = None):
        metrics = WriteMetrics(df, n_bytes=estimate_row_bytes(df.schema))
        self.rows = materialize(metrics.rows)
        self.on = list(on)
        self.weight = weight
        self.fits_in_memory = metrics.totals()["n_bytes"] <= get_max_broadcast_bytes(
            df.sparkSession
        )

    def narrowed_to(self, df: DataFrame) -> "Lookup":
        """Filter the lookup to the keys in ``df`` if it is too large to broadcast. This costs an extra pass."""
        if self.fits_in_memory:
            return self
        return Lookup(
            self.rows.join(df.select(*self.on).distinct(), self.on, "left_semi"),
            self.on,
            self.weight,
        )

    def join_to(
        self,
        df: DataFrame,
        spread_by: Sequence[str],
        how: str = "inner",
        sample: Callable[[float], DataFrame] | None = None,
    ) -> DataFrame:
        """Join ``df`` with the lookup using an inner, left, semi or anti join.

        ``spread_by`` names the columns used for salting, which should vary within a key. Without a ``weight``,
        hot keys are detected using ``df.sample``, or ``sample`` if the caller provides a cheaper sampler.
        """
        if self.fits_in_memory:
            return df.join(F.broadcast(self.rows), self.on, how)
        if self.weight is None:
            weights = (sample or df.sample)(SAMPLE_FRACTION).groupBy(*self.on).count()
        else:
            weights = self.rows.select(*self.on, self.weight)
        return salted_join(
            df, self.rows, self.on, spread_by, find_hot_keys(weights), how
        ).drop("salt")


def with_group_aggregates(
    df: DataFrame,
    group_by: Sequence[str],
    spread_by: Sequence[str],
    *aggregates: Column
) -> DataFrame:
    """Add ``group_size`` and any additional group-level ``aggregates`` to each row. Rows with a null key are dropped.

    Unlike a window, this avoids running each group in one task. ``df`` is read twice, so materialize it if expensive.
    """
    groups = df.groupBy(*group_by).agg(F.count("*").alias("group_size"), *aggregates)
    return Lookup(groups, group_by, weight="group_size").join_to(df, spread_by)


def estimate_row_bytes(schema: StructType) -> Column:
    """Estimate a row's size in bytes in a join's hash table."""
    variable_width_cols = [
        F.col(field.name).cast("string")
        for field in schema
        if not isinstance(field.dataType, _FIXED_WIDTH_TYPES)
    ]
    fixed_bytes = F.lit(_BYTES_PER_ROW + _BYTES_PER_FIELD * len(schema)).cast("bigint")
    return sum(
        (F.zeroifnull(F.octet_length(column)) for column in variable_width_cols),
        fixed_bytes,
    )


def find_hot_keys(weights: DataFrame) -> DataFrame:
    """Return ``key_hash`` and ``n_salts`` for keys that would cause skew. The last input column is the weight.

    A fixed number of salts per shuffle partition is allocated in proportion to weight, so the result has fewer
    rows than the total number of salts, regardless of key cardinality.
    """
    *key_cols, weight = weights.columns
    total_salts = _SALTS_PER_PARTITION * get_shuffle_partitions(weights.sparkSession)
    n_salts = F.ceil(
        F.try_divide(F.col(weight), weights.select(F.sum(weight)).scalar())
        * total_salts
    )
    hot_keys = weights.select(
        F.xxhash64(*key_cols).alias("key_hash"), n_salts.alias("n_salts")
    ).filter("n_salts > 1")
    return materialize(
        hot_keys.groupBy("key_hash").agg(F.max("n_salts").alias("n_salts"))
    )


def salted_join(
    df: DataFrame,
    lookup: DataFrame,
    on: Sequence[str],
    spread_by: Sequence[str],
    hot_keys: DataFrame,
    how: str = "inner",
) -> DataFrame:
    """Join on key and salt, distributing each hot key's rows across its salts and replicating its lookup rows to each.

    Salts are hash-based, so partitioning is deterministic across task retries. ``hot_keys`` affects only load
    balancing, never the result. The output keeps the ``salt`` column: grouping by ``salt``, ``on`` and any
    additional columns needs no further shuffle.
    """
    key_hash = F.xxhash64(
        *(F.col(name).try_cast(df.schema[name].dataType.simpleString()) for name in on)
    )
    n_salts = F.coalesce("n_salts", F.lit(1))

    def add_salt(side: DataFrame, salt_index: Column) -> DataFrame:
        indexed = side.join(
            F.broadcast(hot_keys), key_hash == F.col("key_hash"), "left"
        ).withColumn("salt_no", salt_index)
        # Include the key hash in the salt so the join sorts on one number instead of long strings. Truncate it because
        # random bytes don't compress, and add the index because colliding salts within a key would duplicate its rows.
        salt = F.shiftrightunsigned(key_hash, 64 - _SALT_BITS) + F.col("salt_no")
        return indexed.select(*side.columns, salt.alias("salt"))

    salted_df = add_salt(df, F.pmod(F.xxhash64(*spread_by), n_salts))
    replicated_lookup = add_salt(lookup, F.explode(F.sequence(F.lit(0), n_salts - 1)))
    return salted_df.join(replicated_lookup.hint("merge"), ["salt", *on], how)
