"""Plans that build responses to API requests."""

from pyspark.sql import DataFrame, SparkSession

from threadtone.jobs.serving import ServingStores, serve
from threadtone.operators import serving
from threadtone.operators.cache import stats_history
from threadtone.plans.scoring import load_lexicon_scorer
from threadtone.sources.storage import create_scratch_dir
from threadtone.sources.tables import read_table

_REQUEST_FIELDS = ("received_at", "method", "path")


def serve_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Route, validate and handle each request, then write the responses and their counters."""
    responses_df = serve(
        read_table(spark, data_dir, "api_calls", spread=True),
        read_table(spark, data_dir, "cache_entries"),
        stats_history(read_table(spark, data_dir, "post_archive")),
        load_lexicon_scorer(spark, data_dir),
        create_scratch_dir(spark, "serve"),
    )
    return responses_df.selectExpr(
        "call_id", "route", "status_code", "size(labels) as predictions", "response"
    )


def predict_single(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the response to each single-text prediction request."""
    requests_df = read_table(spark, data_dir, "api_calls", spread=True)
    return serving.serve_predict(
        requests_df, load_lexicon_scorer(spark, data_dir)
    ).drop(*_REQUEST_FIELDS)


def predict_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the response to each batch prediction request, rejecting batches of more than 100 texts."""
    requests_df = read_table(spark, data_dir, "api_calls", spread=True)
    responses_df = serving.serve_batch_predict(
        requests_df, load_lexicon_scorer(spark, data_dir)
    )
    return responses_df.select(
        "call_id", "status_code", "text_count", "results", "answered_at"
    )


def prediction_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count served predictions by hour and label, with a running total."""
    scorer = load_lexicon_scorer(spark, data_dir)
    responses_df = serving.prediction_responses(
        read_table(spark, data_dir, "api_calls", spread=True), scorer
    )
    return serving.prediction_counts(responses_df, scorer.name)


def post_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the response to each post lookup request from the serving cache."""
    requests_df, cache_df = (
        read_table(spark, data_dir, name) for name in ("api_calls", "cache_entries")
    )
    return serving.serve_post_lookups(requests_df, cache_df).drop(*_REQUEST_FIELDS)


def stats_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest stats record as of each stats request."""
    history_df = stats_history(read_table(spark, data_dir, "post_archive"))
    return serving.serve_stats(
        read_table(spark, data_dir, "api_calls"), history_df
    ).drop(*_REQUEST_FIELDS)


def consume_serve_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Consume the topic into the cache and stats stores, then serve post and stats requests from those stores only."""
    stores = ServingStores(spark, create_scratch_dir(spark, "stores"))
    stores.consume(read_table(spark, data_dir, "post_messages", spread=True))
    return stores.answer(read_table(spark, data_dir, "api_calls"))
