"""Deduplicate customers who are registered under multiple customer numbers."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sievehouse.errors import ReconciliationError
from sievehouse.operators.joins import Lookup
from sievehouse.plans import master
from sievehouse.runtime.actions import run_concurrently
from sievehouse.runtime.scratch import materialize
from sievehouse.sinks.files import write_parquet
from sievehouse.sources.text_files import read_lines


def merge_customers(
    spark: SparkSession,
    master_inputs: str | Sequence[str],
    archive: DataFrame,
    output: str,
) -> DataFrame:
    """Merge duplicate customers and return each one's surviving number and archive row counts before and after.

    Overwrites three directories under ``output``: ``master`` has one row per person, ``mapping`` maps each customer
    number to its surviving number, and ``archive`` is a copy of the archive remapped to the surviving numbers.
    Raises ``ReconciliationError`` if the row counts of the archive and its copy differ.
    """
    master_records = master.split_by_filled_fields(read_lines(spark, master_inputs))
    merged = materialize(
        master.with_survivors(
            materialize(master.get_current_customers(master.customers(master_records)))
        )
    )
    mapping = merged.select("custnum", "survivor_custnum")

    def write_remapped_archive() -> DataFrame:
        survivor_lookup = Lookup(
            mapping.filter("custnum != survivor_custnum"), ["custnum"]
        )
        joined = survivor_lookup.join_to(archive, archive.columns, "left")
        remapped = joined.withColumn(
            "custnum", F.coalesce("survivor_custnum", "custnum")
        )
        return write_parquet(remapped.select(*archive.columns), f"{output}/archive")

    survivors = merged.filter("custnum = survivor_custnum").drop("survivor_custnum")
    remapped_archive, n_archived, *_ = run_concurrently(
        spark,
        write_remapped_archive,
        archive.count,
        lambda: write_parquet(survivors, f"{output}/master"),
        lambda: write_parquet(mapping, f"{output}/mapping"),
    )
    if (n_copied := remapped_archive.count()) != n_archived:
        raise ReconciliationError(
            f"The archive has {n_archived} rows but its copy has {n_copied}."
        )

    for count_col, df in (("n_before", archive), ("n_after", remapped_archive)):
        merged = merged.join(
            df.groupBy("custnum").agg(F.count("*").alias(count_col)), "custnum", "left"
        )
    return merged.fillna(0, ["n_before", "n_after"])
