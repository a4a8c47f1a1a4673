"""Streaming job tests. Jobs are recreated for each input file, so only persisted state carries over."""

import json
from datetime import timedelta
from pathlib import Path
from urllib.parse import urlsplit

import pytest
from pyspark.errors import StreamingQueryException

from tests.compare import collect_sorted_tuples
from tests.rows import (
    time_at,
    make_fetch,
    make_df,
    land,
    lexicon,
    make_message,
    make_archive_row,
)
from threadtone.jobs.archive import republish
from threadtone.jobs.features import OnlineTable
from threadtone.models.lexicon import LexiconScorer
from threadtone.operators.cache import find_inconsistencies, stats_history
from threadtone.operators.messages import header
from threadtone.plans.streams import SEND_ORDER, run_replay_job
from threadtone.sources.batch_table import BatchTable
from threadtone.sources.tables import stream_landing_files
from threadtone.sources.topics import ParquetTopic
from threadtone.streaming.cache_stays import CacheStays
from threadtone.streaming.caches import ExpiringCache
from threadtone.streaming.consumer import Consumer
from threadtone.streaming.delivery import DeliveryCheckJob
from threadtone.streaming.drift import HourlyDrift
from threadtone.streaming.end_to_end import Settings, SentimentPipeline
from threadtone.streaming.features import FeatureInferenceJob, FeatureSyncJob
from threadtone.streaming.posts import (
    ArchiveScoringJob,
    FirstSightings,
    MessageScoringJob,
)
from threadtone.streaming.producer import Producer
from threadtone.streaming.recovery_drill import (
    FaultInjectingConsumer,
    compute_output_totals,
)
from threadtone.streaming.redeliveries import DeduplicationStore
from threadtone.streaming.retrying_producer import RetryingProducer
from threadtone.streaming.windows import RequestRates, SentimentWindowsJob

MALFORMED_FIELDS = {"msg_value": b"{"}


@pytest.fixture
def feed(spark, tmp_path):
    """Return a helper that writes each batch to the landing directory and processes it with a new job instance."""

    def run_batches(make_job, table, *batches):
        for rows in batches:
            landing_dir = land(tmp_path / table, table, rows)
            job = make_job(
                stream_landing_files(spark, landing_dir, table),
                str(tmp_path / f"{table}-output"),
            )
            job.catch_up()
        return job

    return run_batches


@pytest.fixture
def crash_once(monkeypatch):
    """Return a helper that makes the next append to the named table fail."""

    def inject_failure(table_name):
        original_append = BatchTable.append

        def failing_append(table, *args, **kwargs):
            if table.path.endswith(f"/{table_name}"):
                monkeypatch.setattr(BatchTable, "append", original_append)
                raise InterruptedError("made-up crash")
            original_append(table, *args, **kwargs)

        monkeypatch.setattr(BatchTable, "append", failing_append)
        return pytest.raises(StreamingQueryException, match="made-up crash")

    return inject_failure


def test_producer_publishes_no_duplicates_across_restarts_and_crash(
    spark, tmp_path, crash_once
):
    fetches = [make_fetch(n, n) for n in (1, 2, 3)] + [
        make_fetch(4, 4, title=None),
        make_fetch(0, 3, time_at(hours=-1), score="x"),
    ]
    topic = ParquetTopic(spark, str(tmp_path / "topic"))
    input_paths = str(tmp_path / "polls"), land(
        tmp_path / "fetches", "item_fetches", fetches
    )

    def run_producer(*polls):
        land(tmp_path / "polls", "story_polls", list(polls))
        producer = Producer(spark, *input_paths, topic, str(tmp_path / "output"), cap=2)
        producer.catch_up()
        return producer

    run_producer((1, 1, time_at(), [1, 2, 3]))
    with crash_once("ledger"):
        run_producer(
            (2, 1, time_at(minutes=1), [1, 2, 3, 4, 5]), (3, 2, time_at(minutes=1), [1])
        )
    producer = run_producer((4, 1, time_at(minutes=2), [3, 4, 5]))

    published_df = topic.read().select(*map(header, ["feed_id", "item_id", "poll_id"]))
    assert collect_sorted_tuples(published_df) == [
        (1, 1, 1),
        (1, 2, 1),
        (1, 3, 2),
        (2, 1, 3),
    ]
    assert collect_sorted_tuples(producer.quarantined()) == [
        (1, 4, 2, "invalid:title"),
        (1, 5, 4, "not_fetched"),
    ]


def test_post_with_late_fetch_is_published_once_with_original_poll_id(
    spark, tmp_path, crash_once
):
    topic = ParquetTopic(spark, str(tmp_path / "topic"))
    landing_dirs = [tmp_path / "polls", tmp_path / "fetches"]

    def run_producer(polls, fetches):
        input_paths = map(
            land, landing_dirs, ["story_polls", "item_fetches"], [polls, fetches]
        )
        producer = Producer(spark, *input_paths, topic, str(tmp_path / "output"))
        producer.catch_up()
        return producer

    with crash_once("quarantine"):
        run_producer([(7, 1, time_at(), [1, 2, 3])], [make_fetch(1, 2, score="x")])
    run_producer([], [make_fetch(2, 1), make_fetch(3, 2)])
    producer = run_producer([(8, 1, time_at(minutes=1), [1, 2, 3])], [make_fetch(4, 1)])
    assert collect_sorted_tuples(
        topic.read().select(header("item_id"), header("poll_id"))
    ) == [(1, 7), (2, 7)]
    assert collect_sorted_tuples(producer.quarantined()) == [(1, 3, 7, "not_fetched")]


def test_retrying_producer_waits_for_fetches_in_poll_interval_and_retries_on_later_polls(
    spark, tmp_path, crash_once
):
    topic = ParquetTopic(spark, str(tmp_path / "topic"))

    def run_producer(**rows_by_table):
        streams = [
            stream_landing_files(spark, land(tmp_path / table, table, rows), table)
            for table, rows in rows_by_table.items()
        ]
        producer = RetryingProducer(*streams, topic, str(tmp_path / "output"), cap=2)
        producer.catch_up()
        return producer

    run_producer(story_polls=[(1, 1, time_at(), [1, 2, 3])], item_fetches=[])
    with crash_once("tries"):
        run_producer(
            story_polls=[],
            item_fetches=[
                make_fetch(1, 1, time_at(seconds=29)),
                make_fetch(2, 2, time_at(seconds=30)),
            ],
        )
    producer = run_producer(
        story_polls=[(2, 1, time_at(minutes=1), [1, 2, 3])], item_fetches=[]
    )
    producer.finish()
    assert collect_sorted_tuples(
        topic.read().select(header("item_id"), header("poll_id"))
    ) == [(1, 1), (2, 2)]
    assert collect_sorted_tuples(producer.unpublished(), "item_id", "tries") == [(3, 1)]


def test_cache_is_consistent_with_source_and_consumer_archives_after_republish(
    spark, tmp_path
):
    rows = [
        make_archive_row(n, id=n % 7, score=n, written_at=time_at(hours=n * 5 % 4))
        for n in range(90)
    ]
    source_df = make_df(spark, "post_archive", rows).repartition(5)
    topic = ParquetTopic(spark, str(tmp_path / "topic"))
    republish(source_df, topic)
    consumer = Consumer(topic.stream(), lexicon(spark), str(tmp_path / "output"))
    consumer.catch_up()
    assert all(
        find_inconsistencies(consumer.cache.read(), posts_df).isEmpty()
        for posts_df in (source_df, consumer.archive.read())
    )
    assert topic.read().select("msg_key", "partition_id").distinct().count() == 7


def test_late_batch_stats_count_posts_cached_as_of_batch_time(spark, feed):
    batches = [
        make_message(0, 1),
        *(make_message(n, n, time_at(hours=30)) for n in range(1, 11)),
    ], [make_message(20, 20, time_at(hours=1))]
    consumer = feed(
        lambda df, output_dir: Consumer(df, lexicon(spark), output_dir),
        "post_messages",
        *batches,
    )
    assert collect_sorted_tuples(consumer.stats.read()) == collect_sorted_tuples(
        stats_history(consumer.archive.read())
    )
    assert collect_sorted_tuples(
        consumer.stats.read(), "batch_id", "total_posts_cached"
    ) == [(0, 10), (1, 2)]


def test_consumer_supports_ttl_eviction_and_drift_test_selection(spark, feed):
    def make_consumer(messages_df, output_dir):
        return Consumer(
            messages_df, lexicon(spark), output_dir, sweep_every=2, choose_tests=True
        )

    batches = (
        [
            make_message(50 * day + n, day, time_at(days=day), score=day)
            for n in range(20)
        ]
        for day in range(2)
    )
    consumer = feed(make_consumer, "post_messages", *batches)
    assert collect_sorted_tuples(consumer.cache.read(), "cache_key") == [("hn:post:1",)]
    assert collect_sorted_tuples(
        consumer.drift.read().filter("drifted"), "feature_name", "statistic"
    ) == [("score", None)]


def test_fault_injection_triggers_when_all_messages_share_a_timestamp(spark):
    messages_df = make_df(
        spark,
        "post_messages",
        [make_message(n, n) for n in range(3)] + [make_message(0, 0)] * 300,
    )
    consumer = run_replay_job(
        messages_df,
        SEND_ORDER,
        lambda df, output_dir: FaultInjectingConsumer(df, lexicon(spark), output_dir),
    )
    assert consumer.has_failed
    assert collect_sorted_tuples(consumer.archive.read(), "batch_id", "id") == [
        (n, n) for n in range(3)
    ]


def test_expiring_cache_persists_event_time_across_restarts_and_deletes_superseded_files(
    tmp_path, feed
):
    feed(
        ExpiringCache,
        "post_messages",
        [make_message(0, 1), make_message(1, 2, time_at(hours=24), score=5)],
    )
    job = feed(
        ExpiringCache,
        "post_messages",
        [
            make_message(2, 1),
            make_message(3, 2, time_at(hours=23)),
            make_message(4, 3, time_at(hours=1)),
        ],
    )
    assert collect_sorted_tuples(job.cache.read(), "cache_key", "entry.score") == [
        ("hn:post:2", "5"),
        ("hn:post:3", "1"),
    ]
    (superseded_dir,) = {
        Path(urlsplit(file).path).parent for file in job.cache.read().inputFiles()
    }
    land(
        tmp_path / "post_messages",
        "post_messages",
        [make_message(5, 1, time_at(hours=48))],
    )
    job.catch_up()
    assert (
        collect_sorted_tuples(job.cache.read(), "cache_key") == [("hn:post:1",)]
        and not superseded_dir.exists()
    )


def test_scoring_job_rejects_restart_with_different_model(spark, feed):
    def make_job_factory(polarity):
        scorer = LexiconScorer(
            make_df(spark, "sentiment_lexicon", [("good", polarity)])
        )
        return lambda df, output_dir: ArchiveScoringJob(df, scorer, output_dir)

    feed(make_job_factory(1), "post_archive", [make_archive_row(1)])
    assert (
        feed(make_job_factory(1), "post_archive", [make_archive_row(2)])
        .scores.read()
        .count()
        == 2
    )
    with pytest.raises(RuntimeError, match="another model"):
        feed(make_job_factory(-1), "post_archive", [make_archive_row(3)])


def test_deduplication_store_drops_redeliveries_regardless_of_delay(spark, tmp_path):
    def deduplicate_batch(batch_id, *offsets):
        messages_df = make_df(
            spark,
            "post_messages",
            [make_message(n, 1, time_at(days=400 * n)) for n in offsets],
        )
        return collect_sorted_tuples(
            DeduplicationStore(spark, str(tmp_path)).first_deliveries(
                messages_df, batch_id
            ),
            "msg_offset",
        )

    assert all(deduplicate_batch(n, n, n) == [(n,)] for n in range(12))
    assert (
        deduplicate_batch(12, 0, 11, 12) == deduplicate_batch(12, 0, 11, 12) == [(12,)]
    )


def test_producers_can_share_a_topic(spark, tmp_path):
    topic = ParquetTopic(spark, str(tmp_path / "topic"))
    fetches_dir = land(tmp_path / "fetches", "item_fetches", [make_fetch(1, 1)])
    for feed_id in (1, 2):
        polls_dir = land(
            tmp_path / f"polls-{feed_id}",
            "story_polls",
            [(feed_id, feed_id, time_at(), [1])],
        )
        Producer(
            spark, polls_dir, fetches_dir, topic, str(tmp_path / f"output-{feed_id}")
        ).catch_up()
    assert collect_sorted_tuples(topic.read().select(header("feed_id"))) == [(1,), (2,)]


def test_running_pipeline_processes_polls_as_they_arrive(spark, tmp_path):
    fetches_dir = land(
        tmp_path / "fetches", "item_fetches", [make_fetch(1, 1), make_fetch(2, 2)]
    )
    pipeline = SentimentPipeline(
        spark,
        Settings(str(tmp_path / "polls"), fetches_dir, str(tmp_path / "out")),
        lexicon(spark),
    )
    queries = pipeline.start(every=timedelta(milliseconds=200))
    try:
        for item_id in (1, 2):
            land(
                tmp_path / "polls",
                "story_polls",
                [(item_id, 1, time_at(minutes=item_id), [item_id, 1])],
            )
            for query in queries:
                query.processAllAvailable()
            assert pipeline.consumer.archive.read().count() == item_id
    finally:
        for query in queries:
            query.stop()


@pytest.mark.parametrize("failing_table", ["quarantine", "stats"])
def test_consumer_writes_to_each_sink_exactly_once_despite_crash(
    spark, feed, crash_once, failing_table
):
    def make_consumer(messages_df, output_dir):
        return Consumer(messages_df, lexicon(spark), output_dir)

    first_batch = [make_message(n, n, score=n) for n in range(20)] + [
        make_message(20, 0) | MALFORMED_FIELDS
    ]
    second_batch = [
        make_message(
            30 + n, n % 5, time_at(hours=24), score=900, num_comments=9, title="bad"
        )
        for n in range(20)
    ]
    feed(make_consumer, "post_messages", first_batch)
    with crash_once(failing_table):
        feed(make_consumer, "post_messages", second_batch + first_batch)
    consumer = feed(
        make_consumer, "post_messages", [make_message(99, 0) | MALFORMED_FIELDS]
    )

    expected_totals = {
        "archive_rows": 40,
        "logged_rows": 40,
        "quarantine_rows": 2,
        "cached_posts": 20,
        "positive_rows": 20,
    }
    assert (
        dict(collect_sorted_tuples(compute_output_totals(consumer))) == expected_totals
    )
    assert collect_sorted_tuples(consumer.stats.read()) == [
        (0, 20, time_at(), 9.5, 20),
        (1, 20, time_at(hours=24), 900.0, 5),
    ]
    assert collect_sorted_tuples(
        consumer.drift.read(), "batch_id", "feature_name", "drifted", "drift_alert"
    ) == [
        (1, "num_comments", True, True),
        (1, "score", True, True),
        (1, "sentiment_score", False, True),
    ]


def test_consumer_checks_first_batch_for_drift_against_supplied_baseline(spark, feed):
    def make_consumer(messages_df, output_dir):
        consumer = Consumer(messages_df, lexicon(spark), output_dir)
        consumer.supply_baseline(make_df(spark, "score bigint", [(500,), (600,)]))
        return consumer

    drift_df = feed(make_consumer, "post_messages", [make_message(0, 1)]).drift.read()
    assert collect_sorted_tuples(
        drift_df, "batch_id", "feature_name", "baseline_rows", "statistic"
    ) == [(0, "score", 2, 1.0)]


def test_post_deduplication_keeps_first_valid_message(feed):
    first_batch = [
        make_message(0, 1) | MALFORMED_FIELDS,
        make_message(2, 1, time_at(seconds=1)),
        make_message(1, 1, time_at(seconds=2)),
    ]
    second_batch = [
        make_message(3, 1, time_at(days=400), title="edited"),
        make_message(4, 2, time_at(days=400)),
    ]
    job = feed(FirstSightings, "post_messages", first_batch, second_batch)
    assert collect_sorted_tuples(job.posts.read(), "id", "msg_offset", "title") == [
        (1, 2, "good"),
        (2, 4, "good"),
    ]


def test_job_rejects_existing_output_after_checkpoint_loss(tmp_path, feed):
    job = feed(FirstSightings, "post_messages", [make_message(0, 1)])
    Path(job.output_dir, "checkpoint").rename(tmp_path / "mislaid")
    with pytest.raises(StreamingQueryException, match="another checkpoint"):
        feed(FirstSightings, "post_messages", [make_message(1, 2)])


def test_message_scoring_publishes_each_offset_once(spark, tmp_path, feed):
    topic = ParquetTopic(spark, str(tmp_path / "processed"))
    batches = [make_message(0, 1) | {"msg_key": None}] * 3, [
        make_message(0, 1),
        make_message(1, 1, title="bad"),
        make_message(2, 1) | MALFORMED_FIELDS,
    ]
    feed(
        lambda df, output_dir: MessageScoringJob(df, lexicon(spark), topic, output_dir),
        "post_messages",
        *batches,
    )
    published = collect_sorted_tuples(
        topic.read().select(header("msg_offset"), "msg_key", "msg_value")
    )
    labels = [
        (offset, key, json.loads(value)["sentiment_label"])
        for offset, key, value in published
    ]
    assert labels == [(0, b"1", "POSITIVE"), (1, b"1", "NEGATIVE")]


@pytest.mark.parametrize("max_inline_words", [100, 1])
def test_late_message_is_counted_in_its_event_time_window(
    spark, feed, max_inline_words
):
    scorer = lexicon(spark, max_inline_words=max_inline_words)
    batches = [make_message(0, 1), make_message(1, 2, fetched_at=time_at(days=90))], [
        make_message(0, 1),
        make_message(2, 3, title="bad"),
    ]
    job = feed(
        lambda df, output_dir: SentimentWindowsJob(df, scorer, output_dir),
        "post_messages",
        *batches,
    )
    assert collect_sorted_tuples(
        job.read(), "hour_start", "sentiment_label", "messages", "share"
    ) == [
        (time_at(), "NEGATIVE", 1, 0.5),
        (time_at(), "POSITIVE", 1, 0.5),
        (time_at(days=90), "POSITIVE", 1, 1.0),
    ]


def test_request_is_counted_once_in_each_of_five_sliding_windows(feed):
    request = (1, time_at(minutes=1), "GET", "/docs", 500, None)
    late_request = (2, time_at(seconds=59), "GET", "/docs", 200, None)
    job = feed(RequestRates, "request_log", [request] * 500, [request, late_request])
    expected = [
        (time_at(minutes=-4), 1, 0),
        *((time_at(minutes=n), 2, 1) for n in range(-3, 1)),
        (time_at(minutes=1), 1, 1),
    ]
    assert (
        collect_sorted_tuples(job.read(), "window_start", "requests", "errors")
        == expected
    )


def test_late_write_merges_two_cache_residency_intervals(feed):
    def make_row_at(hours):
        return make_archive_row(
            hours, id=1, score=hours, written_at=time_at(hours=hours)
        )

    assert (
        feed(
            CacheStays,
            "post_archive",
            [make_row_at(0), make_row_at(40), make_row_at(64)],
        )
        .read()
        .count()
        == 3
    )
    intervals = collect_sorted_tuples(
        feed(CacheStays, "post_archive", [make_row_at(20)]).read()
    )
    assert intervals == [
        (1, time_at(), time_at(hours=64), 3, 40, 0),
        (1, time_at(hours=64), time_at(hours=88), 1, 64, 0),
    ]


def test_hourly_drift_updates_windows_against_original_baseline_after_restart(
    spark, feed
):
    def make_job_factory(baseline_score):
        baseline_df = make_df(spark, "score bigint", [(baseline_score,)] * 30)
        return lambda df, output_dir: HourlyDrift(
            df, baseline_df, output_dir, ["score"]
        )

    feed(
        make_job_factory(1),
        "post_archive",
        [make_archive_row(0), make_archive_row(1, written_at=time_at(hours=5))],
    )
    job = feed(
        make_job_factory(900),
        "post_archive",
        [make_archive_row(n, score=900) for n in range(2, 32)],
    )
    hourly_drift = collect_sorted_tuples(
        job.read(), "hour_start", "row_count", "drift_alert"
    )
    assert hourly_drift == [(time_at(), 31, True), (time_at(hours=5), 1, False)]


def test_deliveries_are_confirmed_regardless_of_arrival_order(spark, tmp_path, feed):
    def run_delivery_check(fetches, messages):
        fetches_df = stream_landing_files(
            spark, land(tmp_path / "fetches", "item_fetches", fetches), "item_fetches"
        )
        return collect_sorted_tuples(
            feed(
                lambda df, output_dir: DeliveryCheckJob(fetches_df, df, output_dir),
                "post_messages",
                messages,
            ).read()
        )

    early = make_message(0, 2, time_at(minutes=12))
    assert run_delivery_check([make_fetch(1, 1, time_at(minutes=5))], [early]) == [
        (1, 1, 0, False, None)
    ]
    on_time = make_message(1, 1, time_at(minutes=15))
    too_late = make_message(2, 1, time_at(minutes=15, microseconds=1))
    assert run_delivery_check(
        [make_fetch(2, 2, time_at(minutes=9))], [early, on_time, too_late]
    ) == [
        (1, 1, 1, True, time_at(minutes=15)),
        (2, 2, 1, True, time_at(minutes=12)),
    ]


def test_inference_processes_each_call_once_with_latest_synced_features(
    spark, tmp_path, feed
):
    online_table = OnlineTable(spark, str(tmp_path / "online"))

    def sync_features(*rows):
        feed(
            lambda df, output_dir: FeatureSyncJob(df, online_table, output_dir),
            "post_archive",
            list(rows),
        )

    def run_inference(call_id):
        calls = [(call_id, time_at(), "GET", "/api/v1/posts/1", None)]
        return feed(
            lambda df, output_dir: FeatureInferenceJob(
                df, online_table, lexicon(spark), output_dir
            ),
            "api_calls",
            calls,
        )

    run_inference(1)
    sync_features(make_archive_row(1, score=8, fetched_at=time_at(hours=1)))
    sync_features(make_archive_row(2, id=1, score=3))
    responses = collect_sorted_tuples(
        run_inference(2).answers.read(), "call_id", "found", "score", "sentiment_label"
    )
    assert responses == [(1, False, None, None), (2, True, 8, "POSITIVE")]
