"""Analyze issuer ID pairs to find composite key collisions and clusters of related issuers."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sievehouse.operators.components import connected_components
from sievehouse.operators.joins import with_group_aggregates
from sievehouse.operators.migration import composite_key

_ISSUER_IDS = ["issuerid", "issuerid2"]


def find_composite_key_collisions(records: DataFrame) -> DataFrame:
    """Return the issuer ID pairs that share their composite key with another pair."""
    # An n-digit key has fewer than n split points, so no window partition exceeds a few dozen rows.
    n_pairs = F.count("*").over(Window.partitionBy("issueridcomposite"))
    return (
        records.dropna(subset=_ISSUER_IDS)
        .groupBy(*_ISSUER_IDS)
        .agg(F.count("*").alias("n_records"))
        .select(composite_key(_ISSUER_IDS).alias("issueridcomposite"), "*")
        .withColumn("n_pairs", n_pairs)
        .filter("n_pairs > 1")
    )


def cluster_issuer_families(records: DataFrame) -> DataFrame:
    """Return each issuer with the minimum ID and size of its family: its connected component in the ID pair graph."""
    components = connected_components(records.select(*_ISSUER_IDS)).toDF(
        "issuerid", "family"
    )
    families = with_group_aggregates(
        components, ["family"], ["issuerid"], F.min("issuerid").alias("family_id")
    )
    return families.select(
        "issuerid", "family_id", F.col("group_size").alias("family_size")
    )
