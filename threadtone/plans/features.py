"""Feature store materialization, retrieval and audit queries."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from threadtone.functions.times import DAY, EPOCH
from threadtone.jobs.features import OnlineTable, write_training_set
from threadtone.operators import features
from threadtone.operators.features import (
    POST_FEATURES,
    POST_FEATURES_AS_FETCHED,
    SERVED_FEATURES,
)
from threadtone.operators.latest import get_max_timestamp
from threadtone.sources.storage import create_scratch_dir
from threadtone.sources.tables import read_table


def _read_entities_and_archive(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, data_dir, "feature_requests"), read_table(
        spark, data_dir, "post_archive"
    )


def synced_online_table(spark: SparkSession, data_dir: str) -> OnlineTable:
    """Create an online table and sync the full archive into it."""
    online = OnlineTable(spark, create_scratch_dir(spark, "online"))
    online.sync(read_table(spark, data_dir, "post_archive"))
    return online


def feature_materialize_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the online table after three incremental syncs with cutoffs 7, 1 and 0 days before the last write."""
    archive = read_table(spark, data_dir, "post_archive")
    online = OnlineTable(spark, create_scratch_dir(spark, "online"))
    last_write = get_max_timestamp(archive, "written_at") or EPOCH
    for days_before in (7, 1, 0):
        online.sync(archive, last_write - days_before * DAY)
    return online.read().select(
        "post_id", *online.view.features, "created_at", "fetched_at", "sync_no"
    )


def feature_training_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the training set using a point-in-time join on post creation time with a one-week lookback."""
    return write_training_set(
        *_read_entities_and_archive(spark, data_dir),
        create_scratch_dir(spark, "training-set")
    )


def feature_online_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up the latest features for each entity row in the stored online table."""
    online = synced_online_table(spark, data_dir)
    requests = read_table(spark, data_dir, "feature_requests").select(
        "entity_row_id", "post_id"
    )
    return features.get_online_features(
        requests, online.read(), online.view, "entity_row_id"
    )


def feature_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each requested post with its unexpired features as of the archive's last write."""
    entities, archive = _read_entities_and_archive(spark, data_dir)
    return features.get_features_as_of(
        entities,
        archive,
        POST_FEATURES,
        get_max_timestamp(archive, "written_at") or EPOCH,
    )


def feature_leak_free(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each entity row with only the features fetched at or before its event timestamp."""
    joined = features.get_historical_features(
        *_read_entities_and_archive(spark, data_dir), POST_FEATURES_AS_FETCHED
    )
    feature_time = col("fetched_at").alias("feature_time")
    return joined.select(
        "entity_row_id", "post_id", "event_timestamp", feature_time, *SERVED_FEATURES
    )


def feature_leak_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report daily retrieval coverage and the data leakage caused by using creation time as the feature timestamp."""
    return features.audit_leakage(*_read_entities_and_archive(spark, data_dir))


def feature_sync_missed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find posts that would be missing or stale if the online table were synced by event time every five minutes."""
    return features.find_posts_missed_by_sync(
        read_table(spark, data_dir, "post_archive")
    )
