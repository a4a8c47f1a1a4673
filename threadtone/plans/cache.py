"""Maintenance and health queries for the serving cache."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, lit, when

from threadtone.functions.times import EPOCH
from threadtone.jobs.replay import rebuild_cache
from threadtone.operators import cache
from threadtone.operators.latest import get_max_timestamp
from threadtone.operators.messages import header, offset_block
from threadtone.operators.running import RunningAggregate
from threadtone.operators.skew import salted_lookup_join
from threadtone.plans.streams import SEND_ORDER, run_replay_job
from threadtone.schemas import POSITION_FIELDS
from threadtone.sources.batch_table import write_report
from threadtone.sources.cache_store import CacheStore
from threadtone.sources.storage import materialize, create_scratch_dir
from threadtone.sources.tables import read_table
from threadtone.sources.topics import ParquetTopic
from threadtone.streaming.caches import ExpiringCache


def cache_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert each post's latest record into the cache and return every entry with its merge outcome."""
    store = CacheStore(spark, create_scratch_dir(spark, "cache"))
    store.restore(read_table(spark, data_dir, "cache_entries"))
    store.upsert(cache.get_latest_entries(read_table(spark, data_dir, "post_archive")))
    return store.read_with_outcome().select(
        "cache_key", "entry.*", "expires_at", "outcome"
    )


def cache_expiry_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evict entries that have expired as of the last cache write and return the rest with their remaining TTL."""
    entries = read_table(spark, data_dir, "cache_entries")
    last_write = (get_max_timestamp(entries, "expires_at") or EPOCH) - cache.CACHE_TTL
    store = CacheStore(spark, create_scratch_dir(spark, "cache"))
    store.sweep(last_write, entries)
    return store.read().withColumn(
        "ttl_seconds", cache.remaining_ttl_seconds(lit(last_write))
    )


def cache_stats_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the cache stats after each batch. The latest record is also written as a one-row table."""
    output_dir = create_scratch_dir(spark, "stats")
    history = write_report(
        cache.stats_history(read_table(spark, data_dir, "post_archive")),
        f"{output_dir}/history",
    )
    latest = history.orderBy(desc("last_batch_time"), desc("batch_id")).limit(1)
    current = write_report(latest, f"{output_dir}/current")
    return history.withColumn(
        "is_latest", col("batch_id") == current.select("batch_id").scalar()
    )


def cache_hit_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count daily cache hits and misses (expired, not yet written, never written) for post lookups."""
    return cache.hit_ratio(
        read_table(spark, data_dir, "api_calls"),
        read_table(spark, data_dir, "post_archive"),
    )


def cache_archive_consistency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find posts that are inconsistent between the cache and the archive."""
    return cache.find_inconsistencies(
        *(
            read_table(spark, data_dir, name)
            for name in ("cache_entries", "post_archive")
        )
    )


def cache_retention_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Consume the topic into a cache that evicts entries a day after their last write, and return its contents."""
    job = run_replay_job(
        read_table(spark, data_dir, "post_messages", spread=True),
        SEND_ORDER,
        ExpiringCache,
    )
    return job.cache.read(with_ties=True).select(
        "cache_key", "entry.*", "expires_at", *POSITION_FIELDS
    )


def topic_replay_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the cache by replaying the archive through a keyed topic.

    Return each message's position, with the rebuilt cache entry attached to the last message for each key.
    """
    output_dir = create_scratch_dir(spark, "replay")
    topic = ParquetTopic(spark, f"{output_dir}/topic")
    rebuilt = rebuild_cache(
        read_table(spark, data_dir, "post_archive"), topic, f"{output_dir}/consumer"
    ).read()
    messages = topic.read().select(
        header("row_id"), col("msg_key").cast("string"), *POSITION_FIELDS
    )
    position = RunningAggregate(
        "key_position",
        F.sum,
        lit(1),
        ["msg_key"],
        ["msg_offset"],
        offset_block(),
        total="messages",
    )
    ranked = materialize(position.add_to(messages)).withColumn(
        "cache_key", cache.cache_key("msg_key")
    )
    cached = when(col("key_position") == col("messages"), col("entry")).alias("cached")
    return salted_lookup_join(
        ranked, rebuilt, ["cache_key"], spread_by="row_id"
    ).select(*messages.columns, "key_position", cached)
