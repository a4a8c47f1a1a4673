"""Queries for the raw post topic and its consumer."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from threadtone.jobs.archive import republish
from threadtone.operators import messages
from threadtone.operators.microbatches import assign_batches
from threadtone.plans.scoring import load_lexicon_scorer
from threadtone.plans.streams import SEND_ORDER, run_replay_job
from threadtone.schemas import POSITION_FIELDS, POST_FIELDS, SENTIMENT_FIELDS
from threadtone.sources.archive import PARTITION_FIELDS
from threadtone.sources.batch_table import write_report
from threadtone.sources.storage import create_scratch_dir
from threadtone.sources.tables import read_table
from threadtone.sources.topics import ParquetTopic
from threadtone.streaming.consumer import Consumer
from threadtone.streaming.recovery_drill import (
    FaultInjectingConsumer,
    compute_output_totals,
)


def _read_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "post_messages", spread=True)


def message_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode each valid message into a typed post with its partition and offset."""
    return messages.accepted_messages(_read_topic(spark, data_dir)).drop("sent_at")


def message_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write invalid messages to a quarantine table with their partition, offset, rejection reason and raw bytes."""
    rejected = messages.rejected_messages(_read_topic(spark, data_dir))
    return write_report(rejected, create_scratch_dir(spark, "message-quarantine"))


def post_message_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Republish the archive as keyed JSON messages, and decode them again."""
    topic = ParquetTopic(spark, create_scratch_dir(spark, "republished"))
    republish(read_table(spark, data_dir, "post_archive", spread=True), topic)
    string_cols = [col(name).cast("string") for name in ("msg_key", "msg_value")]
    return messages.parse_messages(topic.read()).select(
        messages.header("row_id"), *string_cols, *POST_FIELDS
    )


def microbatch_assign(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group valid messages into micro-batches that close at 100 records or after 5 seconds."""
    return assign_batches(messages.accepted_messages(_read_topic(spark, data_dir)))


def partition_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each partition's resume offset, redeliveries, offset gaps, and late and rejected messages."""
    return messages.partition_progress(_read_topic(spark, data_dir))


def _consume(spark: SparkSession, data_dir: str, kind: type[Consumer]) -> Consumer:
    records = read_table(spark, data_dir, "post_messages")
    scorer = load_lexicon_scorer(spark, data_dir)
    return run_replay_job(
        records, SEND_ORDER, lambda stream, output_dir: kind(stream, scorer, output_dir)
    )


def consume_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the consumer over the topic with intermediate restarts and return the resulting archive."""
    archived = _consume(spark, data_dir, Consumer).archive.read()
    return archived.select(
        *POSITION_FIELDS, *POST_FIELDS, *SENTIMENT_FIELDS, *PARTITION_FIELDS, "batch_id"
    )


def consumer_crash_recovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inject failures between the consumer's writes, run it to completion and return its output totals."""
    return compute_output_totals(_consume(spark, data_dir, FaultInjectingConsumer))
