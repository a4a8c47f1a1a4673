"""Command-line interface for the post sentiment jobs. Paths may be on any file system that Spark supports."""

import argparse
import logging
from collections.abc import Callable, Sequence
from datetime import UTC, date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from threadtone import schemas
from threadtone.jobs import archive, monitoring, replay, serving, training
from threadtone.jobs.features import OnlineTable, write_training_set
from threadtone.models.lexicon import LexiconScorer
from threadtone.models.scorer import Scorer
from threadtone.models.subword import SubwordScorer
from threadtone.models.text_classifier import TextClassifier
from threadtone.operators.cache import CACHE_TTL
from threadtone.operators.drift_monitor import MONITORED_FEATURES
from threadtone.operators.drift_tests import ALERT_SHARE
from threadtone.operators.features import (
    POST_FEATURES,
    POST_FEATURES_AS_FETCHED,
    SERVED_FEATURES,
    get_online_features,
)
from threadtone.operators.intake import POLL_CAP
from threadtone.plans.catalog import all_queries
from threadtone.session import build_session
from threadtone.sources.archive import Archive
from threadtone.sources.batch_table import BatchTable, write_report
from threadtone.sources.cache_store import CacheStore
from threadtone.sources.storage import scratch_scope, write_parquet
from threadtone.sources.tables import (
    read_landing_files,
    stream_files,
    stream_landing_files,
)
from threadtone.sources.topics import NUM_PARTITIONS, ParquetTopic, open_topic
from threadtone.streaming.cache_stays import CacheStays
from threadtone.streaming.caches import ExpiringCache
from threadtone.streaming.consumer import Consumer
from threadtone.streaming.delivery import DeliveryCheckJob
from threadtone.streaming.drift import HourlyDrift
from threadtone.streaming.end_to_end import Settings, SentimentPipeline
from threadtone.streaming.features import FeatureInferenceJob, FeatureSyncJob
from threadtone.streaming.posts import (
    ArchiveScoringJob,
    FirstSightings,
    MessageScoringJob,
)
from threadtone.streaming.producer import POLL_INTERVAL, Producer
from threadtone.streaming.retrying_producer import RetryingProducer
from threadtone.streaming.runner import StreamingJob
from threadtone.streaming.windows import RequestRates, SentimentWindowsJob

Arguments = argparse.Namespace
Command = Callable[[SparkSession, Arguments], None]


def _instant(text: str) -> datetime:
    parsed = datetime.fromisoformat(text)
    return parsed if parsed.tzinfo else parsed.replace(tzinfo=UTC)


def _seconds(text: str) -> timedelta:
    return timedelta(seconds=float(text))


def _setting(text: str) -> tuple[str, str]:
    key, value = text.split("=", 1)
    return key, value


# An option without a default is required.
_OPTIONS = {
    "polls": {"help": "polled id lists (story_polls)"},
    "fetches": {"help": "responses of the item source (item_fetches)"},
    "topic": {"help": "the raw post topic: a folder, or kafka://<servers>/<name>"},
    "messages": {"help": "landed records of the raw post topic (post_messages)"},
    "processed-topic": {
        "help": "the topic for scored posts: a folder, or kafka://<servers>/<name>"
    },
    "archive": {
        "help": "scored posts (post_archive), such as <consumer output>/archive"
    },
    "cache": {"help": "the serving cache, such as <consumer output>/cache"},
    "stats": {"help": "the stored stats records, such as <consumer output>/stats"},
    "calls": {"help": "incoming API calls (api_calls)"},
    "log": {"help": "timings of answered requests (request_log)"},
    "entities": {"help": "the rows that want features (feature_requests)"},
    "texts": {"help": "labelled sentences (labeled_texts)"},
    "online": {"help": "the folder of the online feature table"},
    "data": {"help": "a folder with one <table>.parquet per input table"},
    "output": {"help": "the folder for results and saved progress"},
    "name": {
        "help": "the query, as listed by the command 'queries'",
        "choices": all_queries(),
        "metavar": "NAME",
    },
    "model-name": {"help": "the model that scored the batches"},
    "first-day": {"help": "YYYY-MM-DD, inclusive", "type": date.fromisoformat},
    "last-day": {"help": "YYYY-MM-DD, inclusive", "type": date.fromisoformat},
    "against": {
        "help": "Parquet rows with the monitored columns, frozen as the baseline at the first start"
    },
    "baseline": {
        "help": "Parquet rows to check drift against, instead of the first batch",
        "default": None,
    },
    "every": {
        "help": "keep running and look for input every so many seconds",
        "type": _seconds,
        "default": None,
    },
    "until": {
        "help": "an ISO time, UTC unless it says otherwise",
        "type": _instant,
        "default": None,
    },
    "cap": {
        "help": "new ids per poll (default: %(default)s)",
        "type": int,
        "default": POLL_CAP,
    },
    "run-id": {
        "help": "names this consumer in its outputs (default: %(default)s)",
        "type": int,
        "default": 1,
    },
    "features": {
        "help": "default: %(default)s",
        "nargs": "+",
        "default": SERVED_FEATURES,
    },
    "as-fetched": {
        "help": "use only what had been fetched by then",
        "action": "store_true",
        "default": False,
    },
    "columns": {
        "help": "the monitored columns (default: %(default)s)",
        "nargs": "+",
        "default": MONITORED_FEATURES,
    },
    "alert-share": {
        "help": "alert above this share of drifted columns",
        "type": float,
        "default": ALERT_SHARE,
    },
    "interval": {
        "help": "seconds between polls (default: 30)",
        "type": _seconds,
        "default": POLL_INTERVAL,
    },
    "finish": {
        "help": "no more input will come: settle the last polls",
        "action": "store_true",
        "default": False,
    },
    "lifetime": {
        "help": "seconds that an entry lives (default: a day)",
        "type": _seconds,
        "default": CACHE_TTL,
    },
    "partitions": {
        "help": "of the topic (default: %(default)s)",
        "type": int,
        "default": NUM_PARTITIONS,
    },
    "sweep-every": {
        "help": "drop expired cache entries after so many batches",
        "type": int,
        "default": None,
    },
    "choose-tests": {
        "help": "choose each drift test by the data",
        "action": "store_true",
        "default": False,
    },
    "tune": {
        "help": "choose the settings by cross-validation",
        "action": "store_true",
        "default": False,
    },
}

_SCORER_OPTIONS = {
    "lexicon": "score with this word list (sentiment_lexicon)",
    "pieces": "score with this sub-word model (model_pieces)",
    "trained": "score with the model in this output folder of 'train' or 'distill'",
}

_COMMANDS: dict[Command, Sequence[str]] = {}


def command(*options: str) -> Callable[[Command], Command]:
    """Register a function as a subcommand with the named ``_OPTIONS``; ``scorer`` adds the model selection flags."""

    def register(func: Command) -> Command:
        _COMMANDS[func] = options
        return func

    return register


def _load_scorer(spark: SparkSession, args: Arguments) -> Scorer:
    if args.lexicon:
        return LexiconScorer(
            read_landing_files(spark, args.lexicon, "sentiment_lexicon")
        )
    if args.pieces:
        return SubwordScorer(read_landing_files(spark, args.pieces, "model_pieces"))
    return TextClassifier.load(spark, training.model_path(args.trained))


def _posts(spark: SparkSession, args: Arguments) -> DataFrame:
    return read_landing_files(spark, args.archive, "post_archive")


def _read_entities(spark: SparkSession, args: Arguments) -> DataFrame:
    return read_landing_files(spark, args.entities, "feature_requests")


def _stream_messages(spark: SparkSession, args: Arguments) -> DataFrame:
    return open_topic(spark, args.topic).stream()


def _run_streaming_job(job: StreamingJob, args: Arguments) -> None:
    job.start(args.every).awaitTermination()


@command("polls", "fetches", "topic", "output", "scorer", "cap", "every")
def run(spark: SparkSession, args: Arguments) -> None:
    """Run the producer and the consumer together, from polled ids to the scored archive."""
    settings = Settings(args.polls, args.fetches, args.output, args.topic, args.cap)
    pipeline = SentimentPipeline(spark, settings, _load_scorer(spark, args))
    if args.every:
        pipeline.start(args.every)
        spark.streams.awaitAnyTermination()
    else:
        pipeline.catch_up()


@command("polls", "fetches", "topic", "output", "cap", "every")
def produce(spark: SparkSession, args: Arguments) -> None:
    """Publish one keyed post message for each new id in a feed."""
    _run_streaming_job(
        Producer(
            spark,
            args.polls,
            args.fetches,
            open_topic(spark, args.topic),
            args.output,
            args.cap,
        ),
        args,
    )


@command("polls", "fetches", "topic", "output", "cap", "interval", "finish", "every")
def produce_live(spark: SparkSession, args: Arguments) -> None:
    """Publish new ids, retrying failed or late fetches on later polls."""
    # Batch size is unbounded because a limit would let one stream run ahead of the other.
    inputs = {"story_polls": args.polls, "item_fetches": args.fetches}
    streams = (
        stream_files(spark, path, schemas.TABLE_SCHEMAS[name])
        for name, path in inputs.items()
    )
    producer = RetryingProducer(
        *streams, open_topic(spark, args.topic), args.output, args.cap, args.interval
    )
    _run_streaming_job(producer, args)
    if args.finish:
        producer.finish()


@command(
    "topic",
    "output",
    "scorer",
    "baseline",
    "run-id",
    "sweep-every",
    "choose-tests",
    "every",
)
def consume(spark: SparkSession, args: Arguments) -> None:
    """Validate and score messages, update the archive and cache, log metrics and check for drift."""
    options = args.run_id, args.sweep_every, args.choose_tests
    consumer = Consumer(
        _stream_messages(spark, args), _load_scorer(spark, args), args.output, *options
    )
    if args.baseline:
        consumer.supply_baseline(spark.read.parquet(args.baseline))
    _run_streaming_job(consumer, args)


@command("topic", "processed-topic", "output", "scorer", "every")
def publish_scores(spark: SparkSession, args: Arguments) -> None:
    """Score messages from the raw topic and publish the results to the processed topic."""
    target = open_topic(spark, args.processed_topic)
    _run_streaming_job(
        MessageScoringJob(
            _stream_messages(spark, args),
            _load_scorer(spark, args),
            target,
            args.output,
        ),
        args,
    )


@command("topic", "output", "every")
def first_sightings(spark: SparkSession, args: Arguments) -> None:
    """Maintain a deduplicated table of the topic's posts."""
    _run_streaming_job(FirstSightings(_stream_messages(spark, args), args.output), args)


@command("calls", "cache", "stats", "output", "scorer")
def serve(spark: SparkSession, args: Arguments) -> None:
    """Generate responses for a table of API calls. The cache may also be a plain dump (cache_entries)."""
    store = CacheStore(spark, args.cache)
    cache = (
        store.read()
        if store.is_written()
        else read_landing_files(spark, args.cache, "cache_entries")
    )
    calls = read_landing_files(spark, args.calls, "api_calls")
    serving.serve(
        calls,
        cache,
        BatchTable(spark, args.stats, schemas.STATS_SCHEMA).read(),
        _load_scorer(spark, args),
        args.output,
    )


@command("messages", "calls", "output")
def consume_and_serve(spark: SparkSession, args: Arguments) -> None:
    """Store cache writes and stats from landed messages, and respond to each call as of its timestamp."""
    stores = serving.ServingStores(spark, args.output)
    stores.consume(read_landing_files(spark, args.messages, "post_messages"))
    write_report(
        stores.answer(read_landing_files(spark, args.calls, "api_calls")),
        f"{args.output}/answers",
    )


@command("topic", "output", "lifetime", "every")
def keep_cache(spark: SparkSession, args: Arguments) -> None:
    """Maintain a cache of the topic with TTL-based eviction."""
    _run_streaming_job(
        ExpiringCache(_stream_messages(spark, args), args.output, args.lifetime), args
    )


@command("archive", "output", "partitions")
def rebuild_cache(spark: SparkSession, args: Arguments) -> None:
    """Rebuild a lost cache by replaying the archive through a keyed topic."""
    replay.rebuild_cache(
        _posts(spark, args),
        ParquetTopic(spark, f"{args.output}/topic", args.partitions),
        args.output,
    )


@command("cache", "until")
def sweep_cache(spark: SparkSession, args: Arguments) -> None:
    """Evict cache entries that have expired as of --until (default: now)."""
    CacheStore(spark, args.cache).sweep(args.until or datetime.now(UTC))


@command("archive", "online", "until")
def sync_features(spark: SparkSession, args: Arguments) -> None:
    """Upsert rows written since the last sync into the online table, up to --until if given."""
    OnlineTable(spark, args.online).sync(_posts(spark, args), args.until)


@command("archive", "online", "output", "every")
def follow_features(spark: SparkSession, args: Arguments) -> None:
    """Upsert archive files into the online table as they arrive."""
    source = stream_landing_files(spark, args.archive, "post_archive")
    _run_streaming_job(
        FeatureSyncJob(source, OnlineTable(spark, args.online), args.output), args
    )


@command("entities", "online", "output", "features")
def look_up_features(spark: SparkSession, args: Arguments) -> None:
    """Write each entity row with its post's latest features."""
    online_table = OnlineTable(spark, args.online)
    enriched = get_online_features(
        _read_entities(spark, args),
        online_table.read(),
        online_table.view,
        "entity_row_id",
        args.features,
    )
    write_parquet(enriched, args.output)


@command("calls", "online", "output", "scorer", "every")
def infer(spark: SparkSession, args: Arguments) -> None:
    """Serve a stream of post lookups with online features and a fresh prediction."""
    calls = stream_landing_files(spark, args.calls, "api_calls")
    _run_streaming_job(
        FeatureInferenceJob(
            calls,
            OnlineTable(spark, args.online),
            _load_scorer(spark, args),
            args.output,
        ),
        args,
    )


@command("entities", "archive", "output", "features", "as-fetched")
def training_set(spark: SparkSession, args: Arguments) -> None:
    """Write each entity row with its post's point-in-time features."""
    view = POST_FEATURES_AS_FETCHED if args.as_fetched else POST_FEATURES
    write_training_set(
        _read_entities(spark, args),
        _posts(spark, args),
        args.output,
        args.features,
        view,
    )


@command("texts", "output", "tune")
def train(spark: SparkSession, args: Arguments) -> None:
    """Train a sentiment model on labelled sentences, and log its held-out accuracy."""
    job = training.tune_sentiment if args.tune else training.train_sentiment
    job(read_landing_files(spark, args.texts, "labeled_texts"), args.output)


@command("texts", "output", "scorer")
def evaluate(spark: SparkSession, args: Arguments) -> None:
    """Evaluate a scorer on labelled sentences, and log its metrics."""
    training.evaluate_scorers(
        read_landing_files(spark, args.texts, "labeled_texts"),
        [_load_scorer(spark, args)],
        args.output,
    )


@command("archive", "output")
def distill(spark: SparkSession, args: Arguments) -> None:
    """Train a lightweight sentiment model on the labels stored in the archive."""
    training.distill_sentiment(_posts(spark, args), args.output)


@command("archive", "output", "scorer", "every")
def score_archive(spark: SparkSession, args: Arguments) -> None:
    """Score archive rows with another model as they land, into a table of their own."""
    _run_streaming_job(
        ArchiveScoringJob(
            stream_landing_files(spark, args.archive, "post_archive"),
            _load_scorer(spark, args),
            args.output,
        ),
        args,
    )


@command("entities", "archive", "output")
def train_front_page(spark: SparkSession, args: Arguments) -> None:
    """Train a model to predict which posts reach the front page."""
    training.train_front_page(
        _read_entities(spark, args), _posts(spark, args), args.output
    )


@command("archive", "output", "columns", "alert-share", "choose-tests")
def monitor_drift(spark: SparkSession, args: Arguments) -> None:
    """Check each archived batch for drift against the first batch of its consumer run."""
    monitoring.monitor_drift(
        _posts(spark, args),
        args.output,
        args.columns,
        args.alert_share,
        args.choose_tests,
    )


@command("archive", "output", "model-name")
def track_batches(spark: SparkSession, args: Arguments) -> None:
    """Log a tracking run for each archived batch that has not been logged yet."""
    monitoring.log_batches(_posts(spark, args), args.output, args.model_name)


@command("log", "archive", "output")
def dashboard(spark: SparkSession, args: Arguments) -> None:
    """Refresh the hourly table of request rate, latency, sentiment and drift."""
    monitoring.refresh_dashboard(
        read_landing_files(spark, args.log, "request_log"),
        _posts(spark, args),
        args.output,
    )


@command("topic", "output", "scorer", "every")
def watch_sentiment(spark: SparkSession, args: Arguments) -> None:
    """Maintain the topic's hourly sentiment distribution."""
    _run_streaming_job(
        SentimentWindowsJob(
            _stream_messages(spark, args), _load_scorer(spark, args), args.output
        ),
        args,
    )


@command("log", "output", "every")
def watch_requests(spark: SparkSession, args: Arguments) -> None:
    """Maintain sliding-window request and error counts per route."""
    _run_streaming_job(
        RequestRates(stream_landing_files(spark, args.log, "request_log"), args.output),
        args,
    )


@command("archive", "against", "output", "columns", "alert-share", "every")
def watch_drift(spark: SparkSession, args: Arguments) -> None:
    """Check each hour of the archive for drift against a fixed baseline as rows arrive."""
    posts = stream_landing_files(spark, args.archive, "post_archive")
    baseline = spark.read.parquet(args.against)
    _run_streaming_job(
        HourlyDrift(posts, baseline, args.output, args.columns, args.alert_share), args
    )


@command("archive", "output", "every")
def watch_cache(spark: SparkSession, args: Arguments) -> None:
    """Record each post's continuous cache residency intervals."""
    _run_streaming_job(
        CacheStays(
            stream_landing_files(spark, args.archive, "post_archive"), args.output
        ),
        args,
    )


@command("fetches", "topic", "output", "every")
def watch_delivery(spark: SparkSession, args: Arguments) -> None:
    """Confirm that fetched posts reach the topic within ten minutes."""
    _run_streaming_job(
        DeliveryCheckJob(
            stream_landing_files(spark, args.fetches, "item_fetches"),
            _stream_messages(spark, args),
            args.output,
        ),
        args,
    )


@command("archive", "output")
def compact(spark: SparkSession, args: Arguments) -> None:
    """Write a deduplicated copy of the archive, compacted into a few files per day."""
    archive.compact(_posts(spark, args), args.output)


@command("archive", "first-day", "last-day", "scorer")
def rescore(spark: SparkSession, args: Arguments) -> None:
    """Rescore a date range of a date-partitioned archive, overwriting only those partitions."""
    archive.rescore(
        Archive.open(spark, args.archive),
        _load_scorer(spark, args),
        args.first_day,
        args.last_day,
    )


@command("archive", "polls", "fetches", "output", "scorer")
def repair(spark: SparkSession, args: Arguments) -> None:
    """Backfill polled posts missing from a date-partitioned archive, and list those still missing."""
    inputs = read_landing_files(spark, args.polls, "story_polls"), read_landing_files(
        spark, args.fetches, "item_fetches"
    )
    archive.repair(
        Archive.open(spark, args.archive),
        *inputs,
        _load_scorer(spark, args),
        args.output,
    )


@command("archive", "topic")
def republish(spark: SparkSession, args: Arguments) -> None:
    """Publish archived posts to a topic so that a consumer can reprocess them."""
    archive.republish(_posts(spark, args), open_topic(spark, args.topic))


@command("name", "data", "output")
def query(spark: SparkSession, args: Arguments) -> None:
    """Run a predefined query and write its result as Parquet."""
    write_parquet(all_queries()[args.name](spark, args.data), args.output)


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser with all subcommands."""
    parser = argparse.ArgumentParser(prog="threadtone", description=__doc__)
    parser.add_argument(
        "--master", help="the Spark master, unless spark-submit sets it"
    )
    parser.add_argument(
        "--conf",
        action="append",
        type=_setting,
        default=[],
        help="a Spark setting, as key=value",
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")
    subparsers.add_parser("queries", help="List the ready-made queries.").set_defaults(
        job=None
    )
    for job, options in _COMMANDS.items():
        subparser = subparsers.add_parser(
            job.__name__.replace("_", "-"), help=job.__doc__, description=job.__doc__
        )
        subparser.set_defaults(job=job)
        for option in options:
            if option == "scorer":
                scorer_group = subparser.add_mutually_exclusive_group(required=True)
                for kind, description in _SCORER_OPTIONS.items():
                    scorer_group.add_argument(f"--{kind}", help=description)
            else:
                subparser.add_argument(
                    f"--{option}",
                    required="default" not in _OPTIONS[option],
                    **_OPTIONS[option],
                )
    return parser


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Run one subcommand, creating a Spark session unless ``spark`` is given."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("threadtone").setLevel(logging.INFO)
    if args.job:
        with scratch_scope():
            args.job(spark or build_session(args.master, dict(args.conf)), args)
    else:
        for name, function in all_queries().items():
            print(f"{name:28}{function.__doc__}")
