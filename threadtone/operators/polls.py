"""Reports on polled id lists and the progress of listed posts through the pipeline."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_position,
    coalesce,
    col,
    count,
    count_if,
    explode,
    lit,
    posexplode,
    size,
    struct,
    when,
)

from threadtone.operators.items import fetch_succeeded


def explode_listed_ids(polls: DataFrame) -> DataFrame:
    """Explode each poll's list into one row per distinct non-null id, as ``item_id``."""
    return (
        polls.withColumn("item_id", explode(array_distinct("ids")))
        .drop("ids")
        .dropna(subset="item_id")
    )


def summarize_listings(polls: DataFrame) -> DataFrame:
    """Return the first poll and list position, last-seen time and poll count for each feed and id."""
    # Duplicates are rare, so run the array search only on lists that contain them.
    exploded = polls.withColumn(
        "list_with_repeats", when(size(array_distinct("ids")) < size("ids"), col("ids"))
    ).select("*", posexplode("ids").alias("position", "item_id"))
    first_position = array_position("list_with_repeats", col("item_id")) - 1
    return (
        exploded.filter(
            col("item_id").isNotNull()
            & coalesce(first_position == col("position"), lit(True))
        )
        .groupBy("feed_id", "item_id")
        .agg(
            F.min(struct("polled_at", "poll_id", "position")).alias("first"),
            F.max("polled_at").alias("last_seen_at"),
            count("*").alias("polls"),
        )
        .select(
            "feed_id",
            "item_id",
            col("first.poll_id").alias("first_poll_id"),
            col("first.polled_at").alias("first_seen_at"),
            col("first.position").alias("first_position"),
            "last_seen_at",
            "polls",
        )
    )


def find_unarchived_ids(
    polls: DataFrame, fetches: DataFrame, archive: DataFrame
) -> DataFrame:
    """Find backfill candidates: ids that were listed but never archived, with their fetch attempts.

    Uses a union and one aggregation. An anti-join would be pushed below the aggregation and shuffle every list element.
    """
    listed = (
        explode_listed_ids(polls)
        .groupBy("item_id", "feed_id")
        .agg(F.min("polled_at").alias("polled_at"))
    )
    attempts = fetches.select(
        "item_id", "fetched_at", (~fetch_succeeded()).alias("has_failed")
    )
    archived = archive.select(
        col("id").alias("item_id"), lit(True).alias("is_archived")
    )
    return (
        listed.unionByName(attempts, allowMissingColumns=True)
        .unionByName(archived, allowMissingColumns=True)
        .groupBy("item_id")
        .agg(
            F.min("polled_at").alias("first_listed_at"),
            count("feed_id").alias("feeds"),
            count("fetched_at").alias("attempts"),
            count_if("has_failed").alias("failed_attempts"),
            F.max("fetched_at").alias("last_attempt_at"),
            count("is_archived").alias("archived"),
        )
        .filter((col("feeds") > 0) & (col("archived") == 0))
        .drop("archived")
    )


def reconcile_stages(
    polls: DataFrame, fetches: DataFrame, published: DataFrame, archive: DataFrame
) -> DataFrame:
    """Count how often each post was listed, fetched, published and archived, and report the first stage it missed."""
    ids_by_stage = {
        "listed": explode_listed_ids(polls).select("item_id"),
        "fetched": fetches.filter(fetch_succeeded()).select("item_id"),
        "published": published.select("id"),
        "archived": archive.select("id"),
    }
    stage_dfs = [
        ids.toDF("post_id").withColumn("stage", lit(stage))
        for stage, ids in ids_by_stage.items()
    ]
    return (
        reduce(DataFrame.union, stage_dfs)
        .groupBy("post_id")
        .agg(*(count_if(col("stage") == stage).alias(stage) for stage in ids_by_stage))
        .withColumn(
            "first_gap",
            coalesce(*(when(col(stage) == 0, stage) for stage in ids_by_stage)),
        )
    )
