"""End-to-end pipeline that runs the producer and the consumer."""

from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import SparkSession
from pyspark.sql.streaming import StreamingQuery

from threadtone.models.scorer import Scorer
from threadtone.operators.intake import POLL_CAP
from threadtone.operators.microbatches import BATCH_TIMEOUT
from threadtone.sources.topics import open_topic
from threadtone.streaming.consumer import Consumer
from threadtone.streaming.producer import POLL_INTERVAL, Producer


@dataclass(frozen=True)
class Settings:
    """Settings shared by both stages. ``topic`` defaults to a file-based topic under ``output_dir``."""

    polls_path: str
    fetches_path: str
    output_dir: str
    topic: str | None = None
    cap: int = POLL_CAP


class SentimentPipeline:
    """Processes polled ids into the scored archive. Each stage has its own checkpoint and restarts independently."""

    def __init__(self, spark: SparkSession, settings: Settings, scorer: Scorer):
        root = settings.output_dir
        topic = open_topic(spark, settings.topic or f"{root}/topic")
        self.producer = Producer(
            spark,
            settings.polls_path,
            settings.fetches_path,
            topic,
            f"{root}/producer",
            settings.cap,
        )
        self.consumer = Consumer(topic.stream(), scorer, f"{root}/consumer")

    def catch_up(self) -> None:
        """Process all available polls, consume the resulting messages, then stop."""
        self.producer.catch_up()
        self.consumer.catch_up()

    def start(self, every: timedelta = POLL_INTERVAL) -> list[StreamingQuery]:
        """Start both stages as long-running queries, with ``every`` as the producer's trigger interval."""
        return [
            self.producer.start(every),
            self.consumer.start(min(every, BATCH_TIMEOUT)),
        ]
