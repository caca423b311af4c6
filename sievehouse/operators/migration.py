"""Migrate DataFrames between schemas. Column names are matched case-insensitively."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from sievehouse.errors import SchemaMismatchError


@dataclass(frozen=True)
class SchemaMigration:
    """A schema change. ``renames``, ``composite_keys`` and ``drops`` all refer to columns of the source schema."""

    renames: Mapping[str, str] = field(default_factory=dict)
    composite_keys: Mapping[str, Sequence[str]] = field(default_factory=dict)
    drops: Sequence[str] = ()
    key_separator: str = ""

    def apply(self, df: DataFrame) -> DataFrame:
        """Migrate ``df`` to the new schema. Raise if a column needed for a rename or composite key is missing."""
        _require_columns(
            df,
            [
                *self.renames,
                *(part for parts in self.composite_keys.values() for part in parts),
            ],
        )
        keys = {
            name: composite_key(parts, self.key_separator)
            for name, parts in self.composite_keys.items()
        }
        return (
            df.withColumns(keys)
            .drop(*self.drops)
            .withColumnsRenamed(dict(self.renames))
        )


def composite_key(columns: Sequence[str], separator: str = "") -> Column:
    """Concatenate ``columns`` into a string key, which is null if any of them is null.

    Without a separator, (1, 23) and (12, 3) collide.
    """
    exprs = [
        expr
        for name in columns
        for expr in (F.lit(separator), F.col(name).cast("string"))
    ]
    return F.concat(*exprs[1:])


def with_load_timestamp(df: DataFrame, load_time: datetime | None = None) -> DataFrame:
    """Add ``sysdt`` and ``systs``. The load time defaults to the current UTC time and is constant across actions."""
    load_time = load_time or datetime.now(timezone.utc)
    if load_time.tzinfo is not None:
        load_time = load_time.astimezone(timezone.utc).replace(tzinfo=None)
    timestamp = F.lit(load_time.isoformat()).cast("timestamp_ntz")
    return df.withColumns({"sysdt": timestamp.cast("date"), "systs": timestamp})


def conform_to_schema(df: DataFrame, target_schema: StructType) -> DataFrame:
    """Select only the columns of ``target_schema``, in order, and cast them to its types."""
    _require_columns(df, target_schema.names)
    return df.select(
        *(
            F.col(column.name).cast(column.dataType).alias(column.name)
            for column in target_schema
        )
    )


def _require_columns(df: DataFrame, names: Sequence[str]) -> None:
    available = {name.lower() for name in df.columns}
    if missing := [name for name in names if name.lower() not in available]:
        raise SchemaMismatchError(
            f"No source for {', '.join(missing)} among {', '.join(df.columns)}."
        )
