"""Queries that write, audit and repair the archive."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from threadtone.functions.times import DAY, EPOCH
from threadtone.jobs.archive import compact, summarize_partitions, repair, rescore
from threadtone.operators import archive_health
from threadtone.operators.latest import get_max_timestamp
from threadtone.plans.scoring import load_subword_scorer
from threadtone.schemas import POST_FIELDS, SENTIMENT_FIELDS
from threadtone.sources.archive import Archive, partition_date
from threadtone.sources.storage import create_scratch_dir
from threadtone.sources.tables import read_table


def _stored_archive(spark: SparkSession, data_dir: str) -> Archive:
    archive = Archive(spark, create_scratch_dir(spark, "archive"))
    archive.append(read_table(spark, data_dir, "post_archive"))
    return archive


def archive_date_layout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the scored posts partitioned by date and verify each partition by reading it back."""
    return summarize_partitions(_stored_archive(spark, data_dir))


def archive_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rewrite the archive without duplicates and return each retained row with its original occurrence count."""
    compacted = compact(
        read_table(spark, data_dir, "post_archive"),
        create_scratch_dir(spark, "compacted"),
    )
    return compacted.read().select(
        "row_id",
        "id",
        "fetched_at",
        "score",
        "sentiment_label",
        partition_date().alias("day"),
        "copies",
    )


def archive_rescore_backfill(
    spark: SparkSession, data_dir: str, days: int = 7
) -> DataFrame:
    """Rescore the last ``days`` days of the archive with the subword model and return the full archive."""
    archive = _stored_archive(spark, data_dir)
    end_date = (get_max_timestamp(archive.read(), "written_at") or EPOCH).date()
    start_date = end_date - (days - 1) * DAY
    rescore(archive, load_subword_scorer(spark, data_dir), start_date, end_date)
    archive_df = archive.read().select(
        "row_id", "id", partition_date().alias("day"), *SENTIMENT_FIELDS
    )
    return archive_df.withColumn("rescored", col("day") >= start_date)


def archive_repair_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill polled posts that are missing from the archive and return each id's outcome with its archived row."""
    archive = _stored_archive(spark, data_dir)
    landing_tables = (
        read_table(spark, data_dir, name) for name in ("story_polls", "item_fetches")
    )
    outcomes = repair(
        archive,
        *landing_tables,
        load_subword_scorer(spark, data_dir),
        create_scratch_dir(spark, "repair")
    )
    repaired_df = (
        archive.read().filter(col("run_id") < 0).withColumn("item_id", col("id"))
    )
    return outcomes.join(
        repaired_df.select("item_id", *POST_FIELDS, *SENTIMENT_FIELDS),
        "item_id",
        "left",
    )


def archive_replay_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows in each batch that duplicate snapshots written by an earlier batch."""
    return archive_health.find_replayed_batches(
        read_table(spark, data_dir, "post_archive")
    )


def archive_freshness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the daily lag from creation to fetch and from fetch to archive write."""
    return archive_health.compute_freshness(read_table(spark, data_dir, "post_archive"))
