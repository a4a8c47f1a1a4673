"""Batch job that serves API calls in bulk."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct

from threadtone import schemas
from threadtone.functions.posts import post_type
from threadtone.functions.times import shift_time
from threadtone.models.scorer import Scorer
from threadtone.operators import serving
from threadtone.operators.cache import CACHE_TTL, cache_entry, stats_history
from threadtone.operators.messages import accepted_messages
from threadtone.operators.microbatches import with_batch_numbers
from threadtone.sources.batch_table import BatchTable, write_report
from threadtone.sources.storage import materialize, scratch_scope


@scratch_scope()
def serve(
    calls: DataFrame,
    cache: DataFrame,
    stats: DataFrame,
    scorer: Scorer,
    output_dir: str,
) -> DataFrame:
    """Build a response for every API call from the stored ``cache`` and ``stats`` records.

    Writes the ``responses``, ``call_counts`` and ``prediction_counts`` reports, and returns ``responses``.
    """
    responses = write_report(
        serving.build_responses(calls, cache, stats, scorer), f"{output_dir}/responses"
    )
    write_report(serving.call_counts(responses), f"{output_dir}/call_counts")
    write_report(
        serving.prediction_counts(responses, scorer.name),
        f"{output_dir}/prediction_counts",
    )
    return responses


class ServingStores:
    """Full history of a consumer's cache writes and stats records, for point-in-time lookups."""

    def __init__(self, spark: SparkSession, path: str):
        write_schema = f"post_id bigint, entry {schemas.CACHE_ENTRY_TYPE}, written_at timestamp, expires_at timestamp"
        self.writes = BatchTable(
            spark, f"{path}/cache_writes", f"{write_schema}, {schemas.POSITION_SCHEMA}"
        )
        self.stats = BatchTable(
            spark, f"{path}/stats", f"{schemas.STATS_SCHEMA}, partition_id bigint"
        )

    @scratch_scope()
    def consume(self, messages: DataFrame) -> None:
        """Rebuild both stores from an entire topic, split into micro-batches by size or timeout.

        Invalid and redelivered messages are skipped. A batch's ``written_at`` is its latest ``sent_at``.
        """
        posts = materialize(
            accepted_messages(messages)
            .withColumn("post_type", post_type())
            .drop("text", "url")
        )
        batch_keys = ["partition_id", "batch_no"]
        written_at = F.max("sent_at").over(Window.partitionBy(*batch_keys))
        batched = materialize(
            with_batch_numbers(posts).withColumn("written_at", written_at)
        )
        cache_cols = {
            "post_id": col("id"),
            "entry": cache_entry(),
            "expires_at": shift_time("written_at", CACHE_TTL),
        }
        self.writes.replace(batched.withColumns(cache_cols))
        records = stats_history(
            batched.withColumns(
                {"batch_id": struct(*batch_keys), "row_id": col("msg_offset")}
            )
        )
        key_cols = (col("batch_id.batch_no").alias("batch_id"), "batch_id.partition_id")
        self.stats.replace(records.select(*key_cols, *schemas.STATS_FIELDS))

    def answer(self, calls: DataFrame) -> DataFrame:
        """Return responses to post lookups and stats calls, using the data stored as of each call's arrival."""
        posts = serving.serve_post_lookups_as_of(calls, self.writes.read()).withColumn(
            "route", lit("post")
        )
        records = self.stats.read().withColumn(
            "batch_id", struct("partition_id", "batch_id")
        )
        stats = serving.serve_stats(calls, records).withColumn("route", lit("stats"))
        return posts.unionByName(stats, allowMissingColumns=True).select(
            "call_id",
            "route",
            "status_code",
            "post_id",
            *schemas.CACHE_FIELDS,
            *schemas.STATS_FIELDS,
        )
