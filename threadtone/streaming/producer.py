"""Produce post messages from polled id lists and fetched items."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, explode, isnotnull, isnull, lit, when

from threadtone import schemas
from threadtone.operators.intake import POLL_CAP, take_new_ids
from threadtone.operators.items import parse_items
from threadtone.operators.latest import first_per_key
from threadtone.operators.messages import encode_posts
from threadtone.operators.skew import salted_lookup_join, filter_by_keys
from threadtone.sources.batch_table import BatchTable, open_upsert_table
from threadtone.sources.storage import materialize
from threadtone.sources.tables import read_landing_files, stream_files
from threadtone.sources.topics import Topic
from threadtone.streaming.runner import StreamingJob

POLL_INTERVAL = timedelta(seconds=30)
ORIGIN_HEADERS = ("feed_id", "item_id", "poll_id")

_SELECTED_ITEM_SCHEMA = "feed_id bigint, item_id bigint, poll_id bigint"
_VALIDATION_RESULT_SCHEMA = f"{_SELECTED_ITEM_SCHEMA}, reason string"


class Producer(StreamingJob):
    """Selects up to ``cap`` new ids per poll and publishes each once per feed, using its earliest valid fetch.

    An id without a valid fetch is quarantined, so it cannot block its feed. If a valid fetch arrives later, the post
    is published then, with its original poll id. Each batch is written to an outbox before publishing, so a replay
    uses the same rows even if new data has arrived. Polls must arrive in time order across runs.
    """

    def __init__(
        self,
        spark: SparkSession,
        polls_path: str,
        fetches_path: str,
        topic: Topic,
        output_dir: str,
        cap: int = POLL_CAP,
    ):
        super().__init__(spark, output_dir)
        self.polls_path = polls_path
        self.fetches_path = fetches_path
        self.topic = topic
        self.cap = cap
        self.ledger = BatchTable(
            spark,
            f"{output_dir}/ledger",
            _SELECTED_ITEM_SCHEMA,
            sort_by=["item_id", "feed_id"],
        )
        self._quarantine = open_upsert_table(
            spark,
            f"{output_dir}/quarantine",
            _VALIDATION_RESULT_SCHEMA,
            ["item_id", "feed_id"],
        )
        self._outbox = BatchTable(
            spark,
            f"{output_dir}/outbox",
            f"{_VALIDATION_RESULT_SCHEMA}, is_retry boolean, {schemas.POST}",
        )

    def quarantined(self) -> DataFrame:
        """Return the selected ids that still have no valid fetch, with their rejection reasons."""
        return self._quarantine.read().filter(isnotnull("reason"))

    def stream(self) -> DataFrame:
        polls = stream_files(
            self.spark, self.polls_path, schemas.TABLE_SCHEMAS["story_polls"]
        )
        fetched_ids = stream_files(self.spark, self.fetches_path, "item_id bigint")
        return polls.unionByName(fetched_ids, allowMissingColumns=True)

    def write_batch(self, batch: DataFrame, batch_id: int) -> None:
        if self._outbox.last_batch() < batch_id:
            self._outbox.replace(self._decide(batch), batch_id)
            self._outbox.release_superseded()
        outbox = self._outbox.read()
        is_valid = isnull("reason")
        self.topic.publish(
            encode_posts(outbox.filter(is_valid), headers=ORIGIN_HEADERS),
            self.stream_id,
            batch_id,
        )
        self._quarantine.append(outbox.filter(~is_valid | col("is_retry")), batch_id)
        self.ledger.append(outbox.filter(~col("is_retry")), batch_id)

    def _decide(self, batch: DataFrame) -> DataFrame:
        """Return newly selected ids and quarantined ids with a new fetch, each with its post or rejection reason."""
        has_history = self.ledger.is_written()
        polls = batch.filter(isnotnull("poll_id")).drop("item_id")
        selections = take_new_ids(
            polls, self.cap, self.ledger.read() if has_history else None
        )
        selected_ids = selections.withColumn("item_id", explode("taken_ids"))
        pending = selected_ids.select(*ORIGIN_HEADERS, lit(False).alias("is_retry"))
        if has_history:
            retries = filter_by_keys(self.quarantined(), batch, ["item_id"])
            pending = pending.union(retries.select(*ORIGIN_HEADERS, lit(True)))
        pending = materialize(pending)
        enriched = salted_lookup_join(
            pending, self._answers(pending), ["item_id"], spread_by="feed_id"
        )
        return enriched.withColumn(
            "reason", when(isnull("fetch_id"), "not_fetched").otherwise(col("reason"))
        )

    def _answers(self, selected_ids: DataFrame) -> DataFrame:
        """Return the earliest valid fetch per selected id, falling back to its earliest rejected fetch and reason."""
        fetches = read_landing_files(self.spark, self.fetches_path, "item_fetches")
        parsed = parse_items(
            filter_by_keys(fetches, selected_ids, ["item_id"], spread_by="fetch_id")
        ).drop("body")
        flagged = parsed.withColumn("is_rejected", col("reason").isNotNull())
        return first_per_key(
            flagged, ["item_id"], ["is_rejected", "fetched_at", "fetch_id"]
        )
