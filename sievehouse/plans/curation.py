"""Migrate typed insurance records to the curated schema and add derived columns for analytics."""

from collections.abc import Sequence
from datetime import datetime
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sievehouse.functions.text import sanitize, url_protocol
from sievehouse.operators.migration import SchemaMigration, with_load_timestamp
from sievehouse.schemas import CURATED_RECORD, INSURANCE_FIELDS

CURATED_MIGRATION = SchemaMigration(
    renames={"statecode": "stcd", "sourcename": "srcnm"},
    composite_keys={"issueridcomposite": ("issuerid", "issuerid2")},
    drops=("issuerid", "issuerid2", "dentalonlyplan"),
)

REQUIRED_FIELDS = tuple(name for name in INSURANCE_FIELDS if name != "dentalonlyplan")

FACT_COLUMNS = (
    "businessdate",
    "yr",
    "mth",
    "stcd",
    "srcnm",
    "networkname",
    "cleannetworkname",
    "networkurl",
    "protocol",
    "custnum",
    "marketcoverage",
    "issueridcomposite",
    "sysdt",
    "systs",
)


def is_complete() -> Column:
    """Return whether all fields required by the curated schema are non-null."""
    return reduce(and_, (F.col(name).isNotNull() for name in REQUIRED_FIELDS))


def migrate_complete_records(
    records: DataFrame, load_time: datetime | None = None
) -> DataFrame:
    """Migrate complete records and add the load timestamp, leaving network names unsanitized."""
    return with_load_timestamp(
        CURATED_MIGRATION.apply(records.filter(is_complete())), load_time
    )


def curate(records: DataFrame, load_time: datetime | None = None) -> DataFrame:
    """Return complete records in the published curated schema, with sanitized network names."""
    sanitized = migrate_complete_records(records, load_time).withColumn(
        "networkname", sanitize(F.col("networkname"))
    )
    return sanitized.select(*CURATED_RECORD.names)


def derive_facts(
    records: DataFrame, load_time: datetime | None = None, *, keep: Sequence[str] = ()
) -> DataFrame:
    """Build facts from complete records, adding date parts, a sanitized network name and the URL protocol.

    The result has ``FACT_COLUMNS`` plus the columns in ``keep``. Despite its name, ``mth`` is the day of the
    month; existing reports depend on both the name and the value.
    """
    return with_derived_columns(migrate_complete_records(records, load_time)).select(
        *FACT_COLUMNS, *keep
    )


def with_derived_columns(migrated: DataFrame) -> DataFrame:
    derived_columns = {
        "yr": F.year("businessdate"),
        "mth": F.dayofmonth("businessdate"),
        "cleannetworkname": sanitize(F.col("networkname")),
        "protocol": url_protocol(F.col("networkurl")),
    }
    return migrated.withColumns(derived_columns)
