"""Provider network analysis: size rankings, name variants and URL history."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sievehouse.functions.text import (
    NO_PROTOCOL,
    NON_SECURED,
    SECURED,
    match_key,
    sanitize,
    url_protocol,
)
from sievehouse.operators.columns import evaluate_once
from sievehouse.operators.components import connected_components
from sievehouse.operators.joins import with_group_aggregates
from sievehouse.operators.ranking import most_frequent, top_n_per_group
from sievehouse.runtime.scratch import materialize


def _with_clean_name(records: DataFrame) -> DataFrame:
    return evaluate_once(
        records, cleannetworkname=sanitize(F.col("networkname"))
    ).filter("cleannetworkname != ''")


def compute_monthly_protocol_shares(records: DataFrame) -> DataFrame:
    """Count records by protocol per state and month, with the secured share for that month and the previous one."""
    protocol = url_protocol(F.col("networkurl"))
    month_window = Window.partitionBy("statecode").orderBy("month_start")
    is_consecutive_month = F.lag("month_start").over(month_window) == F.add_months(
        "month_start", -1
    )
    return (
        records.filter(F.col("businessdate").isNotNull())
        .groupBy("statecode", F.trunc("businessdate", "month").alias("month_start"))
        .agg(
            F.count_if(protocol == SECURED).alias("n_secured"),
            F.count_if(protocol == NON_SECURED).alias("n_non_secured"),
            F.count_if(protocol == NO_PROTOCOL).alias("n_no_protocol"),
            (F.count_if(protocol == SECURED) / F.count("*")).alias("secured_share"),
        )
        .withColumn(
            "previous_share",
            F.when(is_consecutive_month, F.lag("secured_share").over(month_window)),
        )
    )


def find_largest_networks(records: DataFrame, n: int = 5) -> DataFrame:
    """Return the top ``n`` networks per state by distinct customer count, grouping networks by sanitized name."""
    network_sizes = (
        _with_clean_name(
            records.filter("statecode IS NOT NULL AND custnum IS NOT NULL")
        )
        .groupBy("statecode", "cleannetworkname")
        .agg(
            F.count_distinct("custnum").alias("n_customers"),
            F.count("*").alias("n_records"),
        )
    )
    sort_order = [F.desc("n_customers"), F.desc("n_records"), "cleannetworkname"]
    top_networks = top_n_per_group(network_sizes, ["statecode"], sort_order, n)
    return top_networks.select(
        "statecode", "rank_no", "cleannetworkname", "n_customers", "n_records"
    )


def find_spelling_variants(records: DataFrame) -> DataFrame:
    """Map an issuer's network names that differ only in case or special characters to the most frequent variant."""
    name_counts = (
        records.filter("issuerid IS NOT NULL AND networkname IS NOT NULL")
        .groupBy("issuerid", "networkname")
        .agg(F.count("*").alias("n_records"))
    )
    variants = materialize(
        evaluate_once(name_counts, match_key=match_key(F.col("networkname"))).filter(
            "match_key != ''"
        )
    )
    canonical_name = most_frequent("networkname", "n_records").alias("canonical_name")
    return (
        with_group_aggregates(
            variants, ["issuerid", "match_key"], ["networkname"], canonical_name
        )
        .withColumnRenamed("group_size", "n_spellings")
        .filter("n_spellings > 1")
        .select(
            "issuerid",
            "networkname",
            "match_key",
            "canonical_name",
            "n_records",
            "n_spellings",
        )
    )


def build_url_history(records: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of each network's most frequent daily URL, with one row per validity period."""
    network_keys = ["issuerid", "statecode", "networkname"]
    # Pre-aggregation limits each window partition to one row per day, however many records the network has.
    day_window = Window.partitionBy(*network_keys).orderBy("businessdate")
    daily_urls = (
        records.dropna(subset=[*network_keys, "networkurl", "businessdate"])
        .groupBy(*network_keys, "businessdate", "networkurl")
        .count()
        .groupBy(*network_keys, "businessdate")
        .agg(most_frequent("networkurl", "count").alias("networkurl"))
    )
    changes = daily_urls.withColumn(
        "earlier_url", F.lag("networkurl").over(day_window)
    ).filter("NOT networkurl <=> earlier_url")
    return changes.select(
        *network_keys,
        F.row_number().over(day_window).alias("version_no"),
        "networkurl",
        F.col("businessdate").alias("valid_from"),
        F.lead("businessdate").over(day_window).alias("valid_to"),
    )


def cluster_by_shared_url(records: DataFrame) -> DataFrame:
    """Cluster each issuer's sanitized network names that are transitively connected by shared URLs.

    Names and URLs form a bipartite graph, so a URL with n names produces n edges rather than n^2.
    """
    url = F.col("networkurl")
    name_url_counts = materialize(
        _with_clean_name(records.filter(F.col("issuerid").isNotNull()))
        .groupBy(
            "issuerid",
            "cleannetworkname",
            F.when(url.startswith("http"), url).alias("address"),
        )
        .agg(F.count("*").alias("n_records"))
    )
    name_node = F.concat("issuerid", F.lit(" name "), "cleannetworkname").alias("node")
    url_node = F.concat("issuerid", F.lit(" address "), "address").alias("address_node")
    name_components = materialize(
        name_url_counts.groupBy("issuerid", "cleannetworkname")
        .agg(F.sum("n_records").alias("n_records"))
        .select("*", name_node)
        .join(connected_components(name_url_counts.select(name_node, url_node)), "node")
        .drop("node")
    )
    cluster_name = most_frequent("cleannetworkname", "n_records").alias("cluster_name")
    clustered = with_group_aggregates(
        name_components, ["component"], ["cleannetworkname"], cluster_name
    )
    return clustered.select(
        "issuerid",
        "cleannetworkname",
        "cluster_name",
        F.col("group_size").alias("cluster_size"),
    )
