"""Tests for the scans and shuffles in physical plans, which determine whether queries scale to large tables."""

import re

import pytest

from sievehouse.plans import kpis
from sievehouse.plans.enrichment import StarSchema
from sievehouse.queries import archive, chat, curation, deliveries
from sievehouse.sources.tables import read_table
from tests.builders import get_physical_plan


@pytest.mark.parametrize(
    ("query", "columns"),
    [
        (archive.composite_key_collisions, {"issuerid", "issuerid2"}),
        (archive.protocol_monthly_trend, {"businessdate", "statecode", "networkurl"}),
        (archive.approx_customers_per_state, {"businessdate", "statecode", "custnum"}),
        (chat.chat_offset_audit, {"partition_no", "offset_no", "sent_at"}),
        (curation.enrich_orphan_keys, {"line_text"}),
    ],
)
def test_scans_prune_unused_columns(spark, awkward_dir, query, columns):
    scans = re.findall(
        r"ReadSchema: struct<(.*)>",
        get_physical_plan(query(spark, awkward_dir), "formatted"),
    )
    assert {name for scan in scans for name in re.findall(r"(\w+):", scan)} == columns


def test_filters_are_pushed_down(spark, awkward_dir):
    plan = get_physical_plan(
        archive.top_networks_per_state(spark, awkward_dir), "formatted"
    )
    assert "PushedFilters: [IsNotNull(statecode), IsNotNull(custnum)]" in plan


@pytest.mark.parametrize(
    "query",
    [
        deliveries.insurance_typed_read,
        deliveries.insurance_header_mapped_read,
        deliveries.insurance_pattern_cleanse,
        curation.insurance_enrich_wide,
        archive.archive_derived_view,
        archive.archive_sanitize_text_columns,
    ],
)
def test_row_level_queries_avoid_shuffles_python_udfs_and_cross_joins(
    spark, awkward_dir, query
):
    plan = get_physical_plan(query(spark, awkward_dir))
    assert not re.search(r"\bExchange|Python|NestedLoop|Cartesian", plan)


def test_typed_read_splits_each_line_once(spark, awkward_dir):
    assert (
        get_physical_plan(deliveries.insurance_typed_read(spark, awkward_dir)).count(
            "split("
        )
        == 1
    )


@pytest.mark.usefixtures("no_broadcasts")
def test_kpis_aggregate_facts_before_shuffling(spark, awkward_dir):
    star = StarSchema(
        *(
            read_table(spark, awkward_dir, name)
            for name in ("insurance_lines", "cust_state_lines")
        )
    )
    nodes = re.findall(
        r"Exchange|HashAggregate|FileScan", get_physical_plan(kpis.age_kpis(star))
    )
    assert all(
        parent == "HashAggregate"
        for parent, node in zip(nodes, nodes[1:])
        if node == "FileScan"
    )
