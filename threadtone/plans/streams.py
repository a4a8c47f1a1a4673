"""Plans that run streaming jobs over stored tables until all available input is processed."""

from collections.abc import Callable, Sequence
from typing import TypeVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, from_json, lit

from threadtone import schemas
from threadtone.functions.times import parse_iso_time, utc_day
from threadtone.jobs.features import OnlineTable
from threadtone.operators.archive_health import WRITE_ORDER
from threadtone.operators.drift_monitor import MONITORED_FEATURES
from threadtone.operators.messages import header
from threadtone.plans.features import synced_online_table
from threadtone.plans.scoring import load_lexicon_scorer, load_subword_scorer
from threadtone.sources.replay import replay_in_slices
from threadtone.sources.storage import create_scratch_dir
from threadtone.sources.tables import read_table, stream_files, stream_table
from threadtone.sources.topics import ParquetTopic
from threadtone.streaming.cache_stays import WRITE_FIELDS, CacheStays
from threadtone.streaming.delivery import DeliveryCheckJob
from threadtone.streaming.drift import HourlyDrift
from threadtone.streaming.features import FeatureInferenceJob, FeatureSyncJob
from threadtone.streaming.posts import FirstSightings, MessageScoringJob
from threadtone.streaming.runner import StreamingJob
from threadtone.streaming.windows import RequestRates, SentimentWindowsJob

SEND_ORDER = ("sent_at", *schemas.POSITION_FIELDS)

Job = TypeVar("Job", bound=StreamingJob)


def run_replay_job(
    df: DataFrame, order: Sequence[str], job_factory: Callable[[DataFrame, str], Job]
) -> Job:
    """Replay ``df`` to ``job_factory(stream, output_dir)`` in slices by ``order``, restarting the job per slice."""
    spark = df.sparkSession
    scratch_dir = create_scratch_dir(spark, "stream")
    input_dir = f"{scratch_dir}/inbox"
    job = job_factory(
        stream_files(spark, input_dir, df.schema.toDDL()), f"{scratch_dir}/output"
    )
    for _ in replay_in_slices(df, order, input_dir):
        job.catch_up()
    return job


def stream_post_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate posts, keeping the first valid message for each."""
    messages_df = read_table(spark, data_dir, "post_messages", spread=True)
    return run_replay_job(messages_df, SEND_ORDER, FirstSightings).posts.read()


def stream_processed_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the raw topic with the subword model, then read back the processed topic."""
    scratch_dir = create_scratch_dir(spark, "processed")
    topic = ParquetTopic(spark, f"{scratch_dir}/topic")
    messages_df = stream_table(spark, data_dir, "post_messages")
    MessageScoringJob(
        messages_df, load_subword_scorer(spark, data_dir), topic, scratch_dir
    ).catch_up()

    key_col, value_col = (col(name).cast("string") for name in ("msg_key", "msg_value"))
    post_col = from_json(
        value_col, f"id bigint, fetched_at string, {schemas.SENTIMENT_SCHEMA}"
    )
    published_df = topic.read().withColumn("post", post_col)
    return published_df.select(
        *map(header, schemas.POSITION_FIELDS),
        key_col,
        value_col,
        "post.id",
        parse_iso_time(col("post.fetched_at")).alias("fetched_at"),
        "post.sentiment_label",
        "post.sentiment_score",
    )


def stream_sentiment_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the raw topic's sentiment distribution over hourly streaming windows."""
    messages_df = read_table(spark, data_dir, "post_messages")
    scorer = load_lexicon_scorer(spark, data_dir)
    return run_replay_job(
        messages_df,
        SEND_ORDER,
        lambda df, output_dir: SentimentWindowsJob(df, scorer, output_dir),
    ).read()


def stream_request_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute request and error rates per route over five-minute sliding windows."""
    return run_replay_job(
        read_table(spark, data_dir, "request_log"),
        ["logged_at", "request_id"],
        RequestRates,
    ).read()


def stream_cache_lifetimes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the continuous cache residency intervals of each post."""
    writes_df = read_table(spark, data_dir, "post_archive").select(*WRITE_FIELDS)
    return run_replay_job(writes_df, WRITE_ORDER, CacheStays).read()


def stream_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test each hour after the first day for drift, using the first day as the baseline."""
    archive_df = read_table(spark, data_dir, "post_archive")
    day_col = utc_day("written_at")
    first_day = lit(archive_df.agg(F.min(day_col)).first()[0])

    def create_job(posts_df: DataFrame, output_dir: str) -> HourlyDrift:
        return HourlyDrift(
            posts_df.filter(day_col > first_day),
            archive_df.filter(day_col == first_day),
            output_dir,
        )

    return run_replay_job(
        archive_df.select(*WRITE_ORDER, *MONITORED_FEATURES), WRITE_ORDER, create_job
    ).read()


def stream_feature_sync(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sync the online feature table after each archive batch and return its final state."""
    online_table = OnlineTable(spark, create_scratch_dir(spark, "online"))
    archive_df = read_table(spark, data_dir, "post_archive")
    run_replay_job(
        archive_df,
        WRITE_ORDER,
        lambda df, output_dir: FeatureSyncJob(df, online_table, output_dir),
    )
    return online_table.read().select(
        "post_id", *online_table.view.features, "created_at", "fetched_at"
    )


def stream_feature_inference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each post lookup request with the post's online features and a new prediction."""
    job = FeatureInferenceJob(
        stream_table(spark, data_dir, "api_calls"),
        synced_online_table(spark, data_dir),
        load_lexicon_scorer(spark, data_dir),
        create_scratch_dir(spark, "inference"),
    )
    job.catch_up()
    return job.answers.read()


def stream_delivery_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each successful fetch was delivered to the topic within ten minutes."""
    fetches_df, messages_df = (
        stream_table(spark, data_dir, name)
        for name in ("item_fetches", "post_messages")
    )
    job = DeliveryCheckJob(
        fetches_df, messages_df, create_scratch_dir(spark, "delivery")
    )
    job.catch_up()
    return job.read()
