"""Compare every deterministic query with an independent reference implementation in DuckDB SQL."""

import pytest

from tests.awkward_tables import write_edge_case_tables
from tests.compare import assert_same_rows, collect_dicts, run_sql
from threadtone.plans import (
    archive,
    archive_sql,
    cache,
    cache_sql,
    drift,
    drift_sql,
    features,
    features_sql,
    ingestion,
    ingestion_sql,
    messages,
    messages_sql,
    monitoring,
    monitoring_sql,
    reports,
    reports_sql,
    scoring,
    scoring_sql,
    serving,
    serving_sql,
    streams,
    streams_sql,
)
from threadtone.schemas import TABLE_SCHEMAS

REFERENCE_SQL = {
    ingestion.ingest_job: ingestion_sql.PUBLISHED_POSTS,
    ingestion.source_to_sentiment_job: ingestion_sql.DAILY_SENTIMENT,
    ingestion.fetch_retry_job: ingestion_sql.RETRIED_IDS,
    ingestion.item_to_post: ingestion_sql.ITEM_POSTS,
    ingestion.item_quarantine: ingestion_sql.REJECTED_ITEMS,
    ingestion.poll_sightings: ingestion_sql.POLL_SIGHTINGS,
    ingestion.poll_backlog: ingestion_sql.POLL_BACKLOG,
    ingestion.unarchived_ids: ingestion_sql.UNARCHIVED_IDS,
    ingestion.seen_horizon_dedup: ingestion_sql.DEDUPLICATED_FETCHES,
    ingestion.post_stage_reconcile: ingestion_sql.POST_STAGES,
    messages.consume_job: messages_sql.CONSUMED_ARCHIVE,
    messages.consumer_crash_recovery: messages_sql.CONSUMER_TOTALS,
    messages.message_decode: messages_sql.DECODED_POSTS,
    messages.message_quarantine: messages_sql.REJECTED_MESSAGES,
    messages.post_message_encode: messages_sql.REPUBLISHED_POSTS,
    messages.microbatch_assign: messages_sql.MICROBATCHES,
    messages.partition_progress: messages_sql.PARTITION_PROGRESS,
    archive.archive_date_layout: archive_sql.FOLDER_SUMMARY,
    archive.archive_compaction: archive_sql.COMPACTED_ROWS,
    archive.archive_rescore_backfill: archive_sql.RESCORED_ARCHIVE,
    archive.archive_repair_job: archive_sql.REPAIRED_IDS,
    archive.archive_replay_audit: archive_sql.REPLAYED_BATCHES,
    archive.archive_freshness: archive_sql.FRESHNESS,
    scoring.model_input_text: scoring_sql.MODEL_INPUTS,
    scoring.lexicon_sentiment: scoring_sql.LEXICON_SCORES,
    scoring.subword_truncation: scoring_sql.SUBWORD_PIECES,
    scoring.model_batch_scoring: scoring_sql.SUBWORD_SCORES,
    scoring.model_evaluation_job: scoring_sql.SCORER_EVALUATION,
    scoring.scorer_agreement: scoring_sql.SCORER_AGREEMENT,
    serving.serve_job: serving_sql.ROUTED_CALLS,
    serving.consume_serve_job: serving_sql.ANSWERS_FROM_TOPIC,
    serving.predict_single: serving_sql.SINGLE_PREDICTIONS,
    serving.predict_batch: serving_sql.BATCH_PREDICTIONS,
    serving.prediction_counts: serving_sql.PREDICTION_COUNTS,
    serving.post_lookup: serving_sql.POST_ANSWERS,
    serving.stats_lookup: serving_sql.STATS_ANSWERS,
    cache.cache_upsert: cache_sql.MERGED_CACHE,
    cache.cache_expiry_sweep: cache_sql.SWEPT_CACHE,
    cache.cache_stats_history: cache_sql.STATS_HISTORY,
    cache.cache_retention_job: cache_sql.RETAINED_ENTRIES,
    cache.topic_replay_job: cache_sql.REPLAYED_MESSAGES,
    cache.cache_hit_ratio: cache_sql.HIT_RATIO,
    cache.cache_archive_consistency: cache_sql.INCONSISTENCIES,
    features.feature_materialize_job: features_sql.ONLINE_TABLE,
    features.feature_training_job: features_sql.TRAINING_SET,
    features.feature_online_job: features_sql.ONLINE_ANSWERS,
    features.feature_snapshot: features_sql.FEATURES_AT_LAST_WRITE,
    features.feature_leak_free: features_sql.LEAK_FREE_FEATURES,
    features.feature_leak_audit: features_sql.LEAK_AUDIT,
    features.feature_sync_missed: features_sql.MISSED_BY_SYNCS,
    drift.drift_monitor_job: drift_sql.BATCH_REPORT,
    drift.drift_batch_records: drift_sql.BATCH_RECORDS,
    drift.drift_ks: drift_sql.DAILY_KS,
    drift.drift_wasserstein: drift_sql.DAILY_WASSERSTEIN,
    drift.drift_psi: drift_sql.DAILY_PSI,
    drift.drift_categorical: drift_sql.DAILY_JENSEN_SHANNON,
    drift.drift_supplied_baseline: drift_sql.DAYS_AGAINST_TOPIC,
    drift.drift_alert_episodes: drift_sql.ALERT_EPISODES,
    drift.drift_feature_status: drift_sql.FEATURE_STATUS,
    monitoring.dashboard_job: monitoring_sql.DASHBOARD,
    monitoring.metrics_page: monitoring_sql.METRIC_SAMPLES,
    monitoring.batch_tracking_job: monitoring_sql.BATCH_RUNS,
    monitoring.tracking_rollup: monitoring_sql.TRACKING_ROLLUP,
    monitoring.request_counts: monitoring_sql.REQUEST_COUNTS,
    monitoring.latency_histogram: monitoring_sql.LATENCY_HISTOGRAM,
    monitoring.latency_p95: monitoring_sql.HOURLY_LATENCY,
    monitoring.scrape_request_rate: monitoring_sql.SCRAPED_RATES,
    monitoring.scrape_latency_p95: monitoring_sql.SCRAPED_P95,
    reports.sentiment_over_time: reports_sql.SENTIMENT_OVER_TIME,
    reports.author_sentiment: reports_sql.AUTHOR_SENTIMENT,
    reports.site_sentiment: reports_sql.SITE_SENTIMENT,
    reports.trending_term_sentiment: reports_sql.TRENDING_TERMS,
    reports.top_posts_by_sentiment: reports_sql.TOP_POSTS,
    streams.stream_post_dedup: streams_sql.FIRST_SIGHTINGS,
    streams.stream_processed_topic: streams_sql.PROCESSED_MESSAGES,
    streams.stream_sentiment_windows: streams_sql.SENTIMENT_WINDOWS,
    streams.stream_request_rate: streams_sql.REQUEST_RATES,
    streams.stream_cache_lifetimes: streams_sql.CACHE_STAYS,
    streams.stream_drift: streams_sql.HOURLY_DRIFT,
    streams.stream_feature_sync: streams_sql.SYNCED_FEATURES,
    streams.stream_feature_inference: streams_sql.FEATURE_ANSWERS,
    streams.stream_delivery_check: streams_sql.DELIVERIES,
}

# These columns depend on arrival order or JSON formatting and are covered by other tests.
IGNORED_COLUMNS = {
    cache.topic_replay_job: ["partition_id", "msg_offset"],
    messages.consume_job: ["batch_id"],
    messages.post_message_encode: ["msg_value"],
    serving.serve_job: ["response"],
    streams.stream_processed_topic: ["msg_value"],
}

each_query = pytest.mark.parametrize(
    "query", REFERENCE_SQL, ids=lambda query: query.__name__
)


@pytest.fixture(scope="module")
def awkward_dir(spark, tmp_path_factory):
    return write_edge_case_tables(
        tmp_path_factory.mktemp("awkward"), list(TABLE_SCHEMAS)
    )


def assert_matches_sql(spark, query, input_dir):
    expected = run_sql(REFERENCE_SQL[query], input_dir)
    assert expected, "the tables give this query nothing to do"
    assert_same_rows(
        collect_dicts(query(spark, input_dir).drop(*IGNORED_COLUMNS.get(query, []))),
        expected,
    )


@each_query
def test_matches_sql_on_sample_tables(spark, data_dir, query):
    assert_matches_sql(spark, query, data_dir)


@each_query
def test_matches_sql_on_edge_case_tables_with_hot_keys(
    spark, awkward_dir, hot_keys, query
):
    assert_matches_sql(spark, query, awkward_dir)
