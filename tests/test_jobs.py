"""Check that batch jobs persist state between runs and are idempotent."""

import json

import pytest

from tests.compare import collect_dicts, collect_sorted_tuples
from tests.rows import time_at, make_df, lexicon, make_archive_row
from threadtone.jobs import monitoring
from threadtone.jobs.features import OnlineTable, write_training_set
from threadtone.jobs.serving import serve
from threadtone.operators.cache import get_latest_entries, stats_history
from threadtone.sources.cache_store import CacheOccupancy, CacheStore


def make_archive_df(spark, *rows):
    return make_df(spark, "post_archive", list(rows))


def batch(batch_id, base_score, **fields):
    return [
        make_archive_row(
            batch_id * 100 + n, batch_id=batch_id, score=base_score + n, **fields
        )
        for n in range(20)
    ]


def test_cache_keeps_latest_write_and_expires_after_24_hours(spark, tmp_path):
    cache = CacheStore(spark, str(tmp_path))
    newer_df = get_latest_entries(
        make_archive_df(
            spark, make_archive_row(1, score=9, written_at=time_at(hours=2))
        )
    )
    older_df = get_latest_entries(
        make_archive_df(spark, make_archive_row(1, score=5), make_archive_row(2))
    )
    for updates_df in (newer_df, older_df, older_df):
        cache.upsert(updates_df)
    outcomes = collect_sorted_tuples(
        cache.read_with_outcome(), "cache_key", "entry.score", "outcome"
    )
    assert outcomes == [("hn:post:1", "9", "kept"), ("hn:post:2", "1", "updated")]

    for _ in range(2):
        cache.sweep(time_at(hours=24))
        assert collect_sorted_tuples(cache.read(), "cache_key", "expires_at") == [
            ("hn:post:1", time_at(hours=26))
        ]


def test_cache_occupancy_counts_posts_for_24_hours_after_each_write(spark, tmp_path):
    occupancy = CacheOccupancy(spark, str(tmp_path))
    occupancy.record(
        make_archive_df(spark, make_archive_row(1, written_at=time_at(hours=2)))
    )
    occupancy.record(make_archive_df(spark, make_archive_row(1), make_archive_row(2)))
    timestamps = [
        time_at(microseconds=-1),
        time_at(),
        time_at(hours=24, microseconds=-1),
        time_at(hours=24),
        time_at(hours=26),
    ]
    assert list(map(occupancy.count_posts, timestamps)) == [0, 2, 2, 1, 0]


def test_sync_resumes_from_watermark_and_keeps_latest_snapshot(spark, tmp_path):
    source_df = make_archive_df(
        spark,
        make_archive_row(
            1, id=1, score=10, fetched_at=time_at(hours=1), written_at=time_at(hours=1)
        ),
        make_archive_row(
            2, id=1, score=5, fetched_at=time_at(minutes=1), written_at=time_at(hours=2)
        ),
        make_archive_row(3, id=2, score=7, written_at=time_at(hours=1, microseconds=1)),
    )
    for end in (time_at(hours=1), time_at(hours=1), None, None):
        OnlineTable(spark, str(tmp_path)).sync(source_df, end)
    assert collect_sorted_tuples(
        OnlineTable(spark, str(tmp_path)).read(), "post_id", "score", "sync_no"
    ) == [(1, 10, 1), (2, 7, 2)]


def test_training_set_includes_requested_features_within_ttl(spark, tmp_path):
    timestamps = [
        time_at(microseconds=-1),
        time_at(),
        time_at(days=7),
        time_at(days=7, microseconds=1),
    ]
    entities_df = make_df(
        spark, "feature_requests", [(n, 1, ts, None) for n, ts in enumerate(timestamps)]
    )
    source_df = make_archive_df(spark, make_archive_row(1))
    training_df = write_training_set(entities_df, source_df, str(tmp_path), ["title"])
    assert training_df.columns == [*entities_df.columns, "title"]
    assert [row[-1] for row in collect_sorted_tuples(training_df)] == [
        None,
        "good",
        "good",
        None,
    ]
    with pytest.raises(ValueError, match="no feature url"):
        write_training_set(entities_df, source_df, str(tmp_path), ["url"])


def test_log_batches_is_idempotent(spark, tmp_path):
    initial_df = monitoring.log_batches(
        make_archive_df(spark, *batch(1, 0)), str(tmp_path), "model"
    )
    rerun_df = monitoring.log_batches(
        make_archive_df(spark, *batch(1, 0), *batch(2, 0)), str(tmp_path), "model"
    )
    assert rerun_df.count() == 2 * initial_df.count() == 14


def test_drift_baseline_persists_across_incremental_calls(spark, tmp_path):
    def monitor(*rows):
        report_df = monitoring.monitor_drift(
            make_archive_df(spark, *rows), str(tmp_path), ["score", "num_comments"], 0.4
        )
        return collect_sorted_tuples(
            report_df.filter("feature_name = 'score'"),
            "batch_id",
            "statistic",
            "drift_share",
            "drift_alert",
        )

    assert monitor(*batch(1, 0)) == []
    for _ in range(2):
        assert monitor(*batch(2, 500), *batch(3, 0)) == [
            (2, 1.0, 0.5, True),
            (3, 0.0, 0.0, False),
        ]


def test_auto_selected_drift_tests_use_stored_baseline_per_run(spark, tmp_path):
    def make_run_rows(batch_id, *scores):
        return [
            row
            for run_id, score in enumerate(scores)
            for row in batch(batch_id, score, run_id=run_id)
        ]

    features = ["score", "num_comments"]
    monitoring.monitor_drift(
        make_archive_df(spark, *make_run_rows(1, 0, 500)), str(tmp_path), features
    )
    report_df = monitoring.monitor_drift(
        make_archive_df(spark, *make_run_rows(2, 500, 500)),
        str(tmp_path),
        features,
        0.4,
        True,
    )
    assert collect_sorted_tuples(
        report_df, "run_id", "feature_name", "test", "drifted", "drift_alert"
    ) == [
        (0, "num_comments", "z_test", False, True),
        (0, "score", "ks", True, True),
        (1, "num_comments", "z_test", False, False),
        (1, "score", "ks", False, False),
    ]


def test_dashboard_rerun_overwrites_only_affected_hours(spark, tmp_path):
    def refresh(*timestamps):
        log_df = make_df(
            spark,
            "request_log",
            [(n, ts, "GET", "/docs", 200, 0.1) for n, ts in enumerate(timestamps)],
        )
        return collect_sorted_tuples(
            monitoring.refresh_dashboard(log_df, make_archive_df(spark), str(tmp_path)),
            "hour_start",
            "requests",
        )

    assert refresh(time_at(), time_at(hours=1)) == [
        (time_at(), 1),
        (time_at(hours=1), 1),
    ]
    assert refresh(time_at(hours=1), time_at(minutes=70)) == [
        (time_at(), 1),
        (time_at(hours=1), 2),
    ]


def test_single_hour_rerun_preserves_drift_values(spark, tmp_path):
    def refresh(*rows):
        hourly_df = monitoring.refresh_dashboard(
            make_df(spark, "request_log", []),
            make_archive_df(spark, *rows),
            str(tmp_path),
        )
        return collect_sorted_tuples(
            hourly_df, "hour_start", "drift_alert", "drifted_features"
        )

    drifted_rows = [
        row
        for batch_id in (2, 3)
        for row in batch(batch_id, 500, num_comments=9, written_at=time_at(hours=1))
    ]
    expected = [
        (time_at(), None, None),
        (time_at(hours=1), True, ["num_comments", "score"]),
    ]
    assert refresh(*batch(1, 0), *drifted_rows) == refresh(*drifted_rows) == expected


def test_serving_writes_responses_and_counters(spark, tmp_path):
    requests = [
        ("POST", "/api/v1/predict", '{"text": "good"}'),
        ("POST", "/api/v1/batch_predict", '{"texts": ["bad", ""]}'),
        ("GET", "/api/v1/posts/01", None),
        ("GET", "/api/v1/stats", None),
        ("GET", "/metrics", None),
        ("PUT", "/docs", None),
    ]
    calls_df = make_df(
        spark,
        "api_calls",
        [(n, time_at(hours=1), *request) for n, request in enumerate(requests)],
    )
    posts_df = make_archive_df(spark, make_archive_row(1))
    responses_df = serve(
        calls_df,
        get_latest_entries(posts_df),
        stats_history(posts_df),
        lexicon(spark),
        str(tmp_path),
    )
    bodies = [
        body and json.loads(body)
        for _, body in collect_sorted_tuples(responses_df, "call_id", "response")
    ]
    prediction, batch_prediction, post, stats, *other_bodies = bodies

    ts = "2025-01-30T01:00:00+00:00"
    assert prediction == {
        "text": "good",
        "sentiment_label": "POSITIVE",
        "sentiment_score": 1.0,
        "timestamp": ts,
    }
    assert [result["sentiment_label"] for result in batch_prediction["results"]] == [
        "NEGATIVE",
        "NEUTRAL",
    ]
    assert (post["id"], post["score"], post["created_at"]) == (
        1,
        1,
        "2025-01-30 00:00:00+00:00",
    )
    assert (stats["last_batch_size"], stats["total_posts_cached"]) == (1, 1)
    assert other_bodies == [None, None]

    def read_output(name):
        return collect_dicts(spark.read.parquet(f"{tmp_path}/{name}/*"))

    assert sorted(row["status_code"] for row in read_output("call_counts")) == [
        200,
        200,
        200,
        200,
        405,
    ]
    assert sum(row["predictions"] for row in read_output("prediction_counts")) == 3
