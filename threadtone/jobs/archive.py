"""Archive maintenance jobs."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    current_timestamp,
    isnotnull,
    least,
    lit,
    monotonically_increasing_id,
    when,
)

from threadtone.models.scorer import Scorer
from threadtone.operators.archive_health import WRITE_ORDER, deduplicate_archive
from threadtone.operators.items import accepted_items
from threadtone.operators.latest import last_per_key
from threadtone.operators.messages import encode_posts
from threadtone.operators.polls import find_unarchived_ids
from threadtone.operators.skew import filter_by_keys
from threadtone.sources.archive import PARTITION_FIELDS, Archive, partition_path
from threadtone.sources.batch_table import write_report
from threadtone.sources.storage import materialize, scratch_scope
from threadtone.sources.topics import Topic


def summarize_partitions(archive: Archive) -> DataFrame:
    """Scan the archive and return summary statistics for each date partition."""
    return (
        archive.read()
        .groupBy(*PARTITION_FIELDS)
        .agg(
            count("*").alias("row_count"),
            count_distinct("id").alias("posts"),
            count_if(col("text").isNull()).alias("null_texts"),
            F.min("written_at").alias("first_written_at"),
            F.max("written_at").alias("last_written_at"),
        )
        .select(partition_path().alias("folder"), "*")
    )


def compact(df: DataFrame, target_root: str) -> Archive:
    """Deduplicate ``df`` and write it to a new archive with a few files per day. The source is not modified."""
    deduplicated = deduplicate_archive(df.drop(*PARTITION_FIELDS))
    target = Archive(
        df.sparkSession, target_root, deduplicated.schema.toNullable().toDDL()
    )
    if target.read().inputFiles():
        raise FileExistsError(f"{target.path} already holds an archive")
    target.append(deduplicated)
    return target


def rescore(archive: Archive, scorer: Scorer, first_day: date, last_day: date) -> None:
    """Rescore a date range and overwrite its partitions. No other partition is read or written."""
    archive.finish_swaps()
    archive.replace_days(scorer.score_posts(archive.read(first_day, last_day)))


@scratch_scope()
def repair(
    archive: Archive,
    polls: DataFrame,
    fetches: DataFrame,
    scorer: Scorer,
    output_dir: str,
) -> DataFrame:
    """Backfill posts that were polled but never archived, using the latest valid fetch of each.

    Returns each such ``item_id`` with its ``outcome`` and the ``fetch_id`` used. The result is also written to
    ``outcomes``, and ids that are still missing to ``work_list``. The new rows form a single-batch run, with
    ``written_at`` set to the current time.
    """
    archived = archive.read()
    missing = materialize(find_unarchived_ids(polls, fetches, archived))
    valid = accepted_items(
        filter_by_keys(fetches, missing, ["item_id"], spread_by="fetch_id")
    )
    posts = materialize(
        last_per_key(
            valid.filter(col("id") == col("item_id")),
            ["id"],
            ["fetched_at", "fetch_id"],
        )
    )

    failure_reason = when(col("attempts") > 0, "failed").otherwise("not_fetched")
    outcome = when(isnotnull("fetch_id"), "recovered").otherwise(failure_reason)
    report = missing.join(posts, "item_id", "left").select(
        "item_id", outcome.alias("outcome"), "fetch_id"
    )
    outcomes = write_report(report, f"{output_dir}/outcomes")
    write_report(missing.join(posts, "item_id", "left_anti"), f"{output_dir}/work_list")

    if not posts.isEmpty():
        # Consumer ids increase from 0, so negative ids below the current minimum can never collide with them.
        next_ids = archived.agg(
            *(
                least(F.min(name), lit(0)) - 1
                for name in ("row_id", "run_id", "batch_id")
            )
        ).first()
        row_id, run_id, batch_id = (lit(value).cast("long") for value in next_ids)
        lineage_columns = {
            "row_id": row_id - monotonically_increasing_id(),
            "run_id": run_id,
            "batch_id": batch_id,
        }
        scored = scorer.score_posts(posts).withColumns(
            lineage_columns | {"written_at": current_timestamp()}
        )
        archive.append(scored.to(archived.drop(*PARTITION_FIELDS).schema))
    return outcomes


def republish(posts: DataFrame, topic: Topic, batch_no: int | None = None) -> None:
    """Publish archived posts to a topic in write order so that a consumer can reprocess them.

    ``row_id`` is sent as a header. With a ``batch_no``, publishing to a file-based topic is idempotent.
    """
    topic.publish(
        encode_posts(posts, headers=["row_id"], order=WRITE_ORDER),
        "republish",
        batch_no,
    )
