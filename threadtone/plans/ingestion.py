"""Ingestion queries that turn polled ID lists and raw item responses into posts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col

from threadtone.operators import items, polls
from threadtone.operators.bounded_memory import emit_new_ids
from threadtone.operators.intake import take_new_ids
from threadtone.operators.messages import accepted_messages, header, parse_messages
from threadtone.operators.repeats import deduplicate_within_window
from threadtone.operators.sentiment_reports import daily_volume
from threadtone.plans.scoring import load_lexicon_scorer
from threadtone.plans.streams import run_replay_job
from threadtone.schemas import POST_FIELDS
from threadtone.sources.batch_table import write_report
from threadtone.sources.storage import create_scratch_dir
from threadtone.sources.tables import read_table, get_table_path
from threadtone.sources.topics import ParquetTopic
from threadtone.streaming.end_to_end import Settings, SentimentPipeline
from threadtone.streaming.producer import ORIGIN_HEADERS, Producer
from threadtone.streaming.retrying_producer import RetryingProducer


def _landing_paths(data_dir: str) -> tuple[str, str]:
    return get_table_path(data_dir, "story_polls"), get_table_path(
        data_dir, "item_fetches"
    )


def ingest_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the producer and decode its output: one keyed post message per new ID in each feed."""
    output_dir = create_scratch_dir(spark, "ingest")
    topic = ParquetTopic(spark, f"{output_dir}/topic")
    Producer(spark, *_landing_paths(data_dir), topic, output_dir).catch_up()
    return parse_messages(topic.read()).select(
        *map(header, ORIGIN_HEADERS), col("msg_key").cast("string"), *POST_FIELDS
    )


def fetch_retry_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the live producer, which retries unpublished IDs on later polls; return each ID's attempts and message."""
    polled, fetched = (
        read_table(spark, data_dir, name) for name in ("story_polls", "item_fetches")
    )
    event_time = coalesce("polled_at", "fetched_at")
    events = polled.unionByName(fetched, allowMissingColumns=True).withColumn(
        "at", event_time
    )
    topic = ParquetTopic(spark, create_scratch_dir(spark, "topic"))

    def make_job(stream: DataFrame, output_dir: str) -> RetryingProducer:
        source_streams = (
            stream.select(table.columns).dropna(how="all")
            for table in (polled, fetched)
        )
        return RetryingProducer(*source_streams, topic, output_dir)

    producer = run_replay_job(events, ["at", "poll_id", "fetch_id"], make_job)
    producer.finish()
    join_keys = ["feed_id", "item_id"]
    messages = parse_messages(topic.read()).select(
        *map(header, [*join_keys, "fetch_id"]),
        col("msg_key").cast("string"),
        *POST_FIELDS,
    )
    poll_id_cols = (
        col(f"{prefix}_poll.poll_id").alias(f"{prefix}_poll_id")
        for prefix in ("first", "last")
    )
    return (
        producer.tries.read()
        .select(*join_keys, "tries", *poll_id_cols, "published")
        .join(messages, join_keys, "left")
    )


def source_to_sentiment_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the producer and consumer end to end and aggregate the resulting archive by day and label."""
    settings = Settings(
        *_landing_paths(data_dir), create_scratch_dir(spark, "end-to-end")
    )
    pipeline = SentimentPipeline(spark, settings, load_lexicon_scorer(spark, data_dir))
    pipeline.catch_up()
    return daily_volume(pipeline.consumer.archive.read())


def item_to_post(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each valid source response into a typed post."""
    return items.accepted_items(
        read_table(spark, data_dir, "item_fetches", spread=True)
    ).drop("item_id")


def item_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write failed, missing and malformed source responses to a quarantine table with their rejection reasons."""
    rejected = items.rejected_items(
        read_table(spark, data_dir, "item_fetches", spread=True)
    )
    return write_report(rejected, create_scratch_dir(spark, "item-quarantine"))


def poll_sightings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first and last seen times, first list position and poll count for each feed and ID."""
    return polls.summarize_listings(
        read_table(spark, data_dir, "story_polls", spread=True)
    )


def poll_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the new IDs each poll selects within the per-poll limit, and the size of the remaining backlog."""
    return take_new_ids(read_table(spark, data_dir, "story_polls"))


def unarchived_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the polled IDs missing from the archive, with their fetch history."""
    tables = ("story_polls", "item_fetches", "post_archive")
    return polls.find_unarchived_ids(
        *(read_table(spark, data_dir, name) for name in tables)
    )


def seen_horizon_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate fetches, dropping those whose item was emitted within the previous 72 hours."""
    return deduplicate_within_window(read_table(spark, data_dir, "item_fetches"))


def seen_count_bound_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate IDs per feed, trimming the deduplication state to 5,000 IDs whenever it exceeds 10,000."""
    return emit_new_ids(read_table(spark, data_dir, "story_polls", spread=True))


def busy_feed_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run ``seen_count_bound_dedup`` on high-volume feeds, which exceed the state limit and so re-emit evicted IDs."""
    return emit_new_ids(read_table(spark, data_dir, "busy_polls", spread=True))


def post_stage_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each post's record counts across the listing, fetching, publishing and archiving stages."""
    return polls.reconcile_stages(
        read_table(spark, data_dir, "story_polls"),
        read_table(spark, data_dir, "item_fetches"),
        accepted_messages(read_table(spark, data_dir, "post_messages", spread=True)),
        read_table(spark, data_dir, "post_archive"),
    )
