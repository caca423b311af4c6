"""Verify that each exact query returns the same columns, types and rows as its DuckDB reference SQL."""

import pytest

from sievehouse.queries import (
    archive,
    archive_sql,
    chat,
    chat_sql,
    curation,
    curation_sql,
    deliveries,
    deliveries_sql,
    master,
    master_sql,
    streams,
    streams_sql,
)
from tests.comparison import assert_matches_sql

REFERENCE_SQL = {
    deliveries.insurance_cleanse_job: deliveries_sql.CLEANSED_OUTPUTS,
    deliveries.insurance_rejects: deliveries_sql.RAGGED_REJECTS,
    deliveries.insurance_line_ledger: deliveries_sql.LINE_LEDGER,
    deliveries.insurance_trailer_check: deliveries_sql.CONTROL_TOTALS,
    deliveries.insurance_envelope_check: deliveries_sql.ENVELOPE_CHECKS,
    deliveries.insurance_pattern_cleanse: deliveries_sql.RECORDS_BY_CONTENT,
    deliveries.insurance_duplicate_report: deliveries_sql.DUPLICATE_RECORDS,
    deliveries.insurance_date_split: deliveries_sql.DATE_FOLDERS,
    deliveries.insurance_resent_files: deliveries_sql.DUPLICATE_FILES,
    deliveries.insurance_reject_repair: deliveries_sql.REPAIRED_REJECTS,
    deliveries.insurance_day_over_day: deliveries_sql.CHANGES_BETWEEN_DAYS,
    deliveries.insurance_typed_read: deliveries_sql.TYPED_RECORDS,
    deliveries.insurance_typed_rejects: deliveries_sql.REJECTED_LINES,
    deliveries.insurance_header_mapped_read: deliveries_sql.RECORDS_BY_HEADER,
    deliveries.cleanse_curate_reconcile: deliveries_sql.OUTCOME_PAIRS,
    deliveries.insurance_late_arrivals: deliveries_sql.DELIVERY_DELAYS,
    deliveries.insurance_sender_scorecard: deliveries_sql.SENDER_SCORES,
    deliveries.insurance_delivery_gate_job: deliveries_sql.QUALITY_GATE_OUTCOMES,
    curation.insurance_curate_job: curation_sql.CURATED_RECORDS,
    curation.insurance_enrich_job: curation_sql.TRANSFORMED_FACTS,
    curation.insurance_kpi_job: curation_sql.AGE_KPIS,
    curation.insurance_enrich_wide: curation_sql.WIDE_FACTS,
    curation.enrich_orphan_keys: curation_sql.ORPHAN_KEYS,
    curation.enrich_fanout_audit: curation_sql.DUPLICATE_MASTER_KEYS,
    curation.enrich_row_reconcile: curation_sql.ENRICHMENT_RECONCILIATION,
    curation.kpi_sequence: curation_sql.NUMBERED_KPIS,
    curation.kpi_second_highest_age: curation_sql.SECOND_OLDEST_PROFESSIONS,
    curation.kpi_subtotals: curation_sql.AGE_SUBTOTALS,
    curation.insurance_deidentify_job: curation_sql.RELEASED_ROWS,
    master.cust_state_split: master_sql.LINES_BY_FILLED_FIELDS,
    master.cust_state_arity_routing: master_sql.LINES_BY_FIELD_COUNT,
    master.customer_master_upsert: master_sql.CURRENT_CUSTOMERS,
    master.customer_near_duplicates: master_sql.LIKELY_DUPLICATE_CUSTOMERS,
    master.customer_coverage_summary: master_sql.COVERAGE_SUMMARIES,
    master.customer_correction_history: master_sql.FIELD_CORRECTIONS,
    master.customer_merge_job: master_sql.SURVIVING_CUSTOMERS,
    archive.archive_schema_migration: archive_sql.MIGRATED_RECORDS,
    archive.archive_column_profile: archive_sql.COLUMN_PROFILE,
    archive.archive_null_quarantine: archive_sql.INCOMPLETE_RECORDS,
    archive.archive_sanitize_text_columns: archive_sql.SANITIZED_TEXT_COLUMNS,
    archive.archive_derived_view: archive_sql.DERIVED_FACTS,
    archive.archive_export_formats: archive_sql.EXPORT_PROFILES,
    archive.archive_key_skew: archive_sql.MOST_FREQUENT_KEYS,
    archive.insurance_archive_merge: archive_sql.MERGED_COVERAGE,
    archive.insurance_feed_drift: archive_sql.COLUMN_DRIFT,
    archive.composite_key_collisions: archive_sql.COMPOSITE_KEY_COLLISIONS,
    archive.issuer_families: archive_sql.ISSUER_FAMILIES,
    archive.protocol_monthly_trend: archive_sql.MONTHLY_PROTOCOL_SHARES,
    archive.top_networks_per_state: archive_sql.LARGEST_NETWORKS,
    archive.network_name_variants: archive_sql.SPELLING_VARIANTS,
    archive.network_url_history: archive_sql.URL_HISTORY,
    archive.network_identity_clusters: archive_sql.NETWORK_CLUSTERS,
    chat.chat_message_parse: chat_sql.PARSED_MESSAGES,
    chat.chat_payload_faults: chat_sql.PAYLOAD_ERRORS,
    chat.chat_offset_audit: chat_sql.OFFSET_AUDIT,
    chat.chat_reply_times: chat_sql.REPLY_TIMES,
    chat.chat_dashboard_metrics: chat_sql.DAILY_METRICS,
    chat.chat_dashboard_word_share: chat_sql.DAILY_WORD_SHARES,
    chat.chat_dashboard_user_words: chat_sql.DAILY_USER_WORDS,
    chat.chat_history_rebuild: chat_sql.REBUILT_COUNTS,
    chat.chat_top_words_per_id: chat_sql.TOP_WORDS_PER_USER,
    chat.chat_clean_vocabulary: chat_sql.NORMALIZED_VOCABULARY,
    chat.chat_stopword_review: chat_sql.STOPWORD_USAGE,
    chat.chat_distinctive_words: chat_sql.TOP_TFIDF_WORDS,
    chat.chat_word_pairs: chat_sql.FREQUENT_BIGRAMS,
    chat.chat_trending_words: chat_sql.TRENDING_WORDS,
    chat.chat_word_rank: chat_sql.TEXTRANK_SCORES,
    streams.chat_word_count_job: streams_sql.CUMULATIVE_WORD_COUNTS,
    streams.chat_job_restart: streams_sql.PROGRESS_BY_PARTITION,
    streams.chat_live_timed_run: streams_sql.STREAMED_WORD_COUNTS,
    streams.chat_stream_progress: streams_sql.PROGRESS_BY_BATCH,
    streams.chat_word_table_stream: streams_sql.WORDS_BY_DAY,
    streams.chat_top_word_upsert_stream: streams_sql.TOP_WORD_PER_USER,
    streams.chat_feed_health_stream: streams_sql.HOURLY_FEED_HEALTH,
    streams.chat_dedup_stream: streams_sql.DEDUPLICATED_MESSAGES,
    streams.chat_sessions_stream: streams_sql.CHAT_SESSIONS,
    streams.insurance_file_stream: streams_sql.LOAD_LOG,
    streams.insurance_kpi_stream: streams_sql.DAILY_AGES,
}

QUERIES_WITH_LOOKUPS = [
    deliveries.insurance_cleanse_job,
    deliveries.insurance_trailer_check,
    deliveries.insurance_envelope_check,
    deliveries.insurance_resent_files,
    deliveries.insurance_header_mapped_read,
    curation.insurance_enrich_job,
    curation.insurance_enrich_wide,
    curation.kpi_subtotals,
    master.customer_master_upsert,
    master.customer_near_duplicates,
    archive.issuer_families,
    archive.network_name_variants,
    archive.network_identity_clusters,
    chat.chat_reply_times,
    chat.chat_distinctive_words,
    chat.chat_word_pairs,
    chat.chat_trending_words,
    chat.chat_word_rank,
    streams.insurance_file_stream,
    deliveries.insurance_delivery_gate_job,
    curation.insurance_kpi_job,
    curation.insurance_deidentify_job,
    master.customer_merge_job,
]


@pytest.mark.parametrize("query", REFERENCE_SQL, ids=lambda query: query.__name__)
def test_query_matches_reference_sql(spark, data_dir, query):
    assert_matches_sql(query(spark, data_dir), REFERENCE_SQL[query], data_dir)


@pytest.mark.usefixtures("no_broadcasts")
@pytest.mark.parametrize(
    "query", QUERIES_WITH_LOOKUPS, ids=lambda query: query.__name__
)
def test_query_matches_reference_sql_with_salted_joins(spark, awkward_dir, query):
    assert_matches_sql(query(spark, awkward_dir), REFERENCE_SQL[query], awkward_dir)
