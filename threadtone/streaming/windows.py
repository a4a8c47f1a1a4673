"""Windowed aggregates for live dashboards, updated after every micro-batch.

Windows are never closed, so late-arriving rows are always counted.
"""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit

from threadtone.functions import routes
from threadtone.functions.times import MINUTE, time_bucket_start, utc_hour
from threadtone.models.scorer import Scorer
from threadtone.operators.request_metrics import is_server_error
from threadtone.operators.scrapes import RATE_WINDOW
from threadtone.sources.batch_table import BatchTable
from threadtone.streaming.posts import DELIVERY_FIELDS, parse_valid_posts
from threadtone.streaming.redeliveries import DeduplicationStore
from threadtone.streaming.runner import StreamingJob


def _merge_sentiment_windows(hours: DataFrame) -> DataFrame:
    return hours.groupBy("hour_start", "sentiment_label").agg(
        *(F.sum(name).alias(name) for name in ("messages", "confidence")),
        F.min("min_confidence").alias("min_confidence"),
    )


class SentimentWindowsJob(StreamingJob):
    """Aggregates the sentiment distribution of messages by the hour their post was fetched.

    Each batch appends three partial aggregates per hour and label, regardless of message volume, and the table
    merges them.
    """

    def __init__(self, messages: DataFrame, scorer: Scorer, output_dir: str):
        super().__init__(
            messages.sparkSession, output_dir, frozen={"model": scorer.fingerprint}
        )
        self.messages, self.scorer = messages, scorer
        schema = """hour_start timestamp, sentiment_label string, messages bigint, confidence double,
            min_confidence double"""
        self._hours = BatchTable(
            self.spark, f"{output_dir}/hours", schema, _merge_sentiment_windows
        )
        self._deliveries = DeduplicationStore(self.spark, f"{output_dir}/deliveries")

    def stream(self) -> DataFrame:
        return self.messages.select(*DELIVERY_FIELDS)

    def write_batch(self, batch: DataFrame, batch_id: int) -> None:
        scored = self.scorer.score_posts(
            parse_valid_posts(self._deliveries.first_deliveries(batch, batch_id))
        ).select(
            utc_hour("fetched_at").alias("hour_start"),
            "sentiment_label",
            lit(1).alias("messages"),
            *(
                col("sentiment_score").alias(name)
                for name in ("confidence", "min_confidence")
            ),
        )
        self._hours.append(_merge_sentiment_windows(scored), batch_id)

    def read(self) -> DataFrame:
        """Return the current distribution, with each label's ``share`` of the hour's messages."""
        share = col("messages") / F.sum("messages").over(
            Window.partitionBy("hour_start")
        )
        avg_confidence = (col("confidence") / col("messages")).alias("avg_confidence")
        return self._hours.read().select(
            "hour_start",
            "sentiment_label",
            "messages",
            share.alias("share"),
            avg_confidence,
            "min_confidence",
        )


def _merge_request_counts(windows: DataFrame) -> DataFrame:
    return windows.groupBy("window_start", "route").agg(
        *(F.sum(name).alias(name) for name in ("requests", "errors"))
    )


class RequestRates(StreamingJob):
    """Counts requests and server errors per route in sliding windows.

    Any client-supplied path counts as a route, so cardinality is too high to keep the windows in streaming state
    indefinitely. Instead, each batch appends partial counts and the table merges them.
    """

    def __init__(
        self,
        log: DataFrame,
        output_dir: str,
        window: timedelta = RATE_WINDOW,
        slide: timedelta = MINUTE,
    ):
        if window % slide:
            raise ValueError("window must be a multiple of slide")
        super().__init__(log.sparkSession, output_dir)
        self.log = log
        self.window = window
        self.slide = slide
        schema = "window_start timestamp, route string, requests bigint, errors bigint"
        self._counts = BatchTable(
            self.spark,
            f"{output_dir}/counts",
            schema,
            _merge_request_counts,
            ["window_start", "route"],
        )
        self._deliveries = DeduplicationStore(
            self.spark, f"{output_dir}/deliveries", ["request_id"], "logged_at"
        )

    def stream(self) -> DataFrame:
        return self.log.filter(~routes.METRICS.has_path()).select(
            "request_id",
            "logged_at",
            routes.route_template().alias("route"),
            "status_code",
        )

    def write_batch(self, batch: DataFrame, batch_id: int) -> None:
        requests = self._deliveries.first_deliveries(batch, batch_id)
        # Pre-aggregate per slide interval so that counts, not raw requests, are replicated across overlapping windows.
        slide_counts = requests.groupBy(
            time_bucket_start("logged_at", self.slide).alias("slide_start"), "route"
        ).agg(count("*").alias("requests"), count_if(is_server_error()).alias("errors"))
        window = F.window(
            "slide_start",
            *(
                f"{duration.total_seconds()} seconds"
                for duration in (self.window, self.slide)
            ),
        )
        self._counts.append(
            _merge_request_counts(
                slide_counts.withColumn("window_start", window["start"])
            ),
            batch_id,
        )

    def read(self) -> DataFrame:
        """Return the current counts, with ``request_rate`` in requests per second."""
        return self._counts.read().withColumn(
            "request_rate", col("requests") / self.window.total_seconds()
        )
