"""Archive health under at-least-once processing: duplicates, replayed batches and ingestion lag."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, first, lit, min_by, struct, when

from threadtone.functions.times import seconds_between, utc_day
from threadtone.operators.latest import first_per_key
from threadtone.operators.quantiles import exact_quantiles
from threadtone.operators.skew import salted_lookup_join
from threadtone.schemas import POST_FIELDS
from threadtone.sources.storage import materialize

WRITE_ORDER = ("written_at", "row_id")


def deduplicate_archive(archive: DataFrame) -> DataFrame:
    """Deduplicate on all post fields, keeping the earliest written row and the group's row count as ``copies``.

    Rows from an earlier compaction are weighted by their existing ``copies`` value.
    """
    weight = col("copies") if "copies" in archive.columns else lit(1)
    other_cols = [
        name for name in archive.columns if name not in (*POST_FIELDS, "copies")
    ]
    return (
        archive.groupBy(*POST_FIELDS)
        .agg(
            min_by(struct(*other_cols), struct(*WRITE_ORDER)).alias("kept"),
            F.sum(weight).alias("copies"),
        )
        .select(*POST_FIELDS, "kept.*", "copies")
    )


def find_replayed_batches(archive: DataFrame) -> DataFrame:
    """For each batch, count rows that duplicate an earlier batch's snapshot and find the most common source batch."""
    snapshot_key = ["id", "fetched_at"]
    first_batches = (
        archive.groupBy(*snapshot_key)
        .agg(F.min("batch_id").alias("home"), F.max("batch_id").alias("last_batch_id"))
        .filter(col("home") < col("last_batch_id"))
    )
    source_batch = when(col("home") < col("batch_id"), col("home"))
    duplicate_count = when(col("source").isNotNull(), col("count")).otherwise(0)
    return (
        salted_lookup_join(
            archive.select(*snapshot_key, "batch_id", "row_id"),
            first_batches,
            snapshot_key,
            spread_by="row_id",
        )
        .groupBy("batch_id", source_batch.alias("source"))
        .count()
        .groupBy("batch_id")
        .agg(
            F.sum("count").alias("row_count"),
            F.sum(duplicate_count).alias("repeated_rows"),
            (F.sum(duplicate_count) == F.sum("count")).alias("is_replay"),
            min_by("source", struct(-duplicate_count, "source")).alias(
                "source_batch_id"
            ),
        )
    )


def compute_freshness(archive: DataFrame) -> DataFrame:
    """Compute daily creation-to-fetch and fetch-to-write lag percentiles for newly archived posts."""
    first_rows = first_per_key(
        archive.select("id", "created_at", "fetched_at", *WRITE_ORDER),
        ["id"],
        WRITE_ORDER,
    )
    stages = ["fetch_lag", "write_lag"]
    lags = materialize(
        first_rows.select(
            utc_day("written_at").alias("day"),
            seconds_between("created_at", "fetched_at").alias("fetch_lag"),
            seconds_between("fetched_at", "written_at").alias("write_lag"),
            (utc_day("created_at") < utc_day("written_at")).alias("is_late"),
        )
    )
    quantiles = {"p50": 0.5, "p95": 0.95}
    by_stage = exact_quantiles(
        lags.unpivot("day", stages, "stage", "lag"), ["day", "stage"], "lag", quantiles
    )
    daily_quantiles = (
        by_stage.groupBy("day")
        .pivot("stage", stages)
        .agg(*(first(q).alias(q) for q in quantiles))
    )
    counts = lags.groupBy("day").agg(
        count("*").alias("posts"), count_if("is_late").alias("late_posts")
    )
    return counts.join(daily_quantiles, "day").select(
        "day", "posts", *daily_quantiles.columns[1:], "late_posts"
    )
