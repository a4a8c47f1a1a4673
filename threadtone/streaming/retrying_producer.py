"""A producer that marks an id as seen only after publishing it, so later polls retry unpublished ids."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    explode,
    isnotnull,
    lit,
    struct,
)

from threadtone import schemas
from threadtone.functions.times import shift_time
from threadtone.operators.asof import asof_join
from threadtone.operators.intake import POLL_CAP, take_new_ids
from threadtone.operators.items import accepted_items
from threadtone.operators.latest import get_max_timestamp
from threadtone.operators.messages import encode_posts
from threadtone.operators.polls import explode_listed_ids
from threadtone.operators.skew import filter_by_keys
from threadtone.sources.batch_table import BatchTable
from threadtone.sources.storage import materialize, scratch_scope
from threadtone.sources.topics import Topic
from threadtone.streaming.producer import ORIGIN_HEADERS, POLL_INTERVAL
from threadtone.streaming.runner import StreamingJob

_POLL_TYPE = "struct<polled_at: timestamp, poll_id: bigint>"
_ATTEMPTS_SCHEMA = f"feed_id bigint, item_id bigint, tries bigint, first_poll {_POLL_TYPE}, last_poll {_POLL_TYPE}, published boolean"


def _merge_attempts(tries: DataFrame) -> DataFrame:
    return tries.groupBy("feed_id", "item_id").agg(
        F.sum("tries").alias("tries"),
        F.min("first_poll").alias("first_poll"),
        F.max("last_poll").alias("last_poll"),
        bool_or("published").alias("published"),
    )


class RetryingProducer(StreamingJob):
    """For each poll, attempts to publish the first ``cap`` ids not yet published for its feed.

    An attempt publishes the id's latest valid fetch from before the end of the poll's ``interval``. If there is none,
    it publishes nothing but still counts toward ``cap``. A poll is therefore buffered until either stream passes the
    end of its interval, or until ``finish`` is called. Events must arrive in time order across both streams.
    """

    def __init__(
        self,
        polls: DataFrame,
        fetches: DataFrame,
        topic: Topic,
        output_dir: str,
        cap: int = POLL_CAP,
        interval: timedelta = POLL_INTERVAL,
    ):
        spark = polls.sparkSession
        super().__init__(spark, output_dir)
        self.polls = polls
        self.fetches = fetches
        self.topic = topic
        self.cap = cap
        self.interval = interval
        self.tries = BatchTable(
            spark,
            f"{output_dir}/tries",
            _ATTEMPTS_SCHEMA,
            _merge_attempts,
            sort_by=["item_id", "feed_id"],
        )
        post_schema = f"fetch_id bigint, item_id bigint, {schemas.POST}"
        self._posts = BatchTable(
            spark, f"{output_dir}/posts", post_schema, sort_by=["item_id", "fetch_id"]
        )
        self._waiting = BatchTable(
            spark, f"{output_dir}/waiting", schemas.TABLE_SCHEMAS["story_polls"]
        )

    def unpublished(self) -> DataFrame:
        """Return the ids that have been attempted but not yet published."""
        return self.tries.read().filter(~col("published"))

    def stream(self) -> DataFrame:
        return self.polls.unionByName(self.fetches, allowMissingColumns=True)

    def write_batch(self, batch: DataFrame, batch_id: int) -> None:
        # Batches use even step numbers. An odd step was started by ``finish``, which may have been interrupted.
        if self.tries.last_batch() == 2 * batch_id - 1:
            self.finish()
        self._posts.append(
            accepted_items(
                batch.filter(isnotnull("fetch_id")).select(self.fetches.columns)
            ),
            batch_id,
        )
        max_event_time = get_max_timestamp(
            batch.select(coalesce("polled_at", "fetched_at").alias("at")), "at"
        )
        polls = self._waiting.read().unionByName(
            batch.filter(isnotnull("poll_id")).select(self.polls.columns)
        )
        is_due = coalesce(
            shift_time("polled_at", self.interval) <= lit(max_event_time), lit(False)
        )
        self._advance(polls.filter(is_due), polls.filter(~is_due), step=2 * batch_id)

    @scratch_scope()
    def finish(self) -> None:
        """Flush the buffered polls using the fetches received so far. Call this once the job has caught up."""
        buffered_polls = self._waiting.read()
        if not buffered_polls.isEmpty():
            self._advance(
                buffered_polls,
                buffered_polls.limit(0),
                step=self._waiting.last_batch() + 1,
            )

    def _advance(
        self, due_polls: DataFrame, buffered_polls: DataFrame, step: int
    ) -> None:
        if self.tries.last_batch() < step:
            attempts = materialize(self._try(materialize(due_polls)))
            posts = attempts.filter(isnotnull("post")).select(*ORIGIN_HEADERS, "post.*")
            messages = encode_posts(
                posts,
                headers=[*ORIGIN_HEADERS, "fetch_id"],
                order=["fetched_at", "fetch_id"],
            )
            self.topic.publish(messages, self.output_dir, step)
            poll = struct("polled_at", "poll_id")
            attempt_columns = {
                "tries": lit(1),
                "first_poll": poll,
                "last_poll": poll,
                "published": isnotnull("post"),
            }
            self.tries.append(
                _merge_attempts(attempts.withColumns(attempt_columns)), step
            )
        self._waiting.replace(buffered_polls, step)
        self._waiting.release_superseded()

    def _try(self, polls: DataFrame) -> DataFrame:
        """Return one row per attempt, with the ``post`` to publish or null if there is none."""
        posts = filter_by_keys(
            self._posts.read(),
            explode_listed_ids(polls),
            ["item_id"],
            spread_by="fetch_id",
        )
        ready_times = posts.groupBy("item_id").agg(
            shift_time(F.min("fetched_at"), -self.interval).alias("ready_after")
        )
        published = (
            self.tries.batches().filter("published")
            if self.tries.is_written()
            else None
        )
        attempts = (
            take_new_ids(polls, self.cap, published, ready=ready_times)
            .join(polls.select("poll_id", "polled_at"), "poll_id")
            .select(
                "feed_id", "poll_id", "polled_at", explode("taken_ids").alias("item_id")
            )
            .withColumn(
                "until", shift_time("polled_at", self.interval - timedelta.resolution)
            )
        )
        order_by = ["fetched_at", "fetch_id"]
        return asof_join(
            materialize(attempts),
            posts,
            "post",
            key=["item_id"],
            at="until",
            order=order_by,
        )
