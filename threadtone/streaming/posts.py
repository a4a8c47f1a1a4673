"""Streaming jobs that deduplicate or score posts."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from threadtone import schemas
from threadtone.models.scorer import Scorer
from threadtone.operators.latest import first_per_key
from threadtone.operators.messages import encode_posts, parse_messages
from threadtone.operators.skew import filter_by_keys
from threadtone.schemas import POSITION_FIELDS, POST_FIELDS, SENTIMENT_FIELDS
from threadtone.sources.batch_table import BatchTable
from threadtone.sources.storage import materialize
from threadtone.sources.topics import Topic
from threadtone.streaming.redeliveries import DeduplicationStore
from threadtone.streaming.runner import StreamingJob

DELIVERY_FIELDS = (*POSITION_FIELDS, "sent_at", "msg_value")


def parse_valid_posts(messages: DataFrame) -> DataFrame:
    """Parse messages and return the valid posts with their position and ``sent_at``."""
    return (
        parse_messages(messages)
        .filter(col("reason").isNull())
        .select(*POST_FIELDS, *POSITION_FIELDS, "sent_at")
    )


class FirstSightings(StreamingJob):
    """Appends the first valid message for each post id to ``posts``, which also serves as the deduplication state."""

    def __init__(self, messages: DataFrame, output_dir: str):
        super().__init__(messages.sparkSession, output_dir)
        self.messages = messages
        schema = f"{schemas.POST}, {schemas.POSITION_SCHEMA}, sent_at timestamp"
        self.posts = BatchTable(
            self.spark, f"{output_dir}/posts", schema, sort_by=["id"]
        )

    def stream(self) -> DataFrame:
        return parse_valid_posts(self.messages)

    def write_batch(self, batch: DataFrame, batch_id: int) -> None:
        deduplicated = first_per_key(batch, ["id"], ["sent_at", *POSITION_FIELDS])
        if self.posts.is_written():
            deduplicated = materialize(deduplicated)
            deduplicated = deduplicated.join(
                filter_by_keys(self.posts.read(), deduplicated, ["id"]),
                "id",
                "left_anti",
            )
        self.posts.append(deduplicated, batch_id)


class MessageScoringJob(StreamingJob):
    """Scores each valid message and publishes the result, with the source position as headers."""

    def __init__(
        self, messages: DataFrame, scorer: Scorer, topic: Topic, output_dir: str
    ):
        super().__init__(messages.sparkSession, output_dir)
        self.messages = messages
        self.scorer = scorer
        self.topic = topic
        self._deliveries = DeduplicationStore(self.spark, f"{output_dir}/deliveries")

    def stream(self) -> DataFrame:
        return self.messages.select(*DELIVERY_FIELDS)

    def write_batch(self, batch: DataFrame, batch_id: int) -> None:
        scored = materialize(
            self.scorer.score_posts(
                parse_valid_posts(self._deliveries.first_deliveries(batch, batch_id))
            )
        )
        messages = encode_posts(
            scored, SENTIMENT_FIELDS, headers=POSITION_FIELDS, order=POSITION_FIELDS
        )
        self.topic.publish(messages, self.stream_id, batch_id)


class ArchiveScoringJob(StreamingJob):
    """Rescores a stream of archive rows and appends the results to ``scores``. The model is pinned across restarts."""

    def __init__(self, archive: DataFrame, scorer: Scorer, output_dir: str):
        super().__init__(
            archive.sparkSession, output_dir, frozen={"model": scorer.fingerprint}
        )
        self.archive, self.scorer = archive, scorer
        self.scores = BatchTable(
            self.spark,
            f"{output_dir}/scores",
            f"row_id bigint, id bigint, {schemas.SENTIMENT_SCHEMA}",
        )

    def stream(self) -> DataFrame:
        return self.archive.select("row_id", "id", "title", "text")

    def write_batch(self, batch: DataFrame, batch_id: int) -> None:
        self.scores.append(self.scorer.score_posts(batch), batch_id)
