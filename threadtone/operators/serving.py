"""Build responses for a table of API calls. An invalid call gets an error status without affecting other calls."""

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_size,
    coalesce,
    col,
    count,
    explode,
    get,
    lit,
    size,
    struct,
    to_json,
    transform,
    when,
)

from threadtone.functions import routes
from threadtone.functions.strict_json import as_string, as_strings
from threadtone.functions.text import parse_integer
from threadtone.functions.times import utc_hour, format_utc
from threadtone.models.scorer import Scorer
from threadtone.operators.asof import asof_join
from threadtone.operators.cache import POST_KEY_PREFIX, cache_key, is_unexpired
from threadtone.operators.skew import salted_lookup_join
from threadtone.operators.validation import parse_json_fields
from threadtone.schemas import (
    CACHE_FIELDS,
    POSITION_FIELDS,
    SENTIMENT_FIELDS,
    STATS_FIELDS,
)

MAX_TEXTS = 100

OK = 200
TOO_MANY_TEXTS = 400
NOT_FOUND = 404
WRONG_METHOD = 405
UNPROCESSABLE = 422
SERVER_ERROR = 500


def _if_ok(value: Column) -> Column:
    return when(col("status_code") == OK, value)


def serve_predict(calls: DataFrame, scorer: Scorer) -> DataFrame:
    """Validate and score single-text prediction calls."""
    parsed_df = parse_json_fields(
        calls.filter(routes.PREDICT.is_called()), col("body"), {"text": as_string}
    )
    status = when(col("typed.text").isNull(), UNPROCESSABLE).otherwise(OK)
    validated_df = parsed_df.select(
        *calls.columns, status.alias("status_code"), "typed.text"
    ).drop("body")
    fields = {name: _if_ok(col(name)) for name in SENTIMENT_FIELDS}
    return scorer.score(validated_df, col("text")).withColumns(
        {**fields, "answered_at": _if_ok(col("received_at"))}
    )


def serve_batch_predict(
    calls: DataFrame, scorer: Scorer, max_texts: int = MAX_TEXTS
) -> DataFrame:
    """Score batch prediction calls, with ``results`` in input order. Reject any batch larger than ``max_texts``."""
    parsed_df = parse_json_fields(
        calls.filter(routes.BATCH_PREDICT.is_called()),
        col("body"),
        {"texts": as_strings},
    )
    return _serve_text_lists(parsed_df, col("typed.texts"), scorer, max_texts)


def _serve_text_lists(
    parsed_df: DataFrame, texts: Column, scorer: Scorer, max_texts: int
) -> DataFrame:
    text_count = array_size(texts)
    status = (
        when(text_count.isNull(), UNPROCESSABLE)
        .when(text_count > max_texts, TOO_MANY_TEXTS)
        .otherwise(OK)
    )
    validated_df = (
        parsed_df.withColumns({"status_code": status, "text_count": text_count})
        .withColumns(
            {"texts": _if_ok(texts), "answered_at": _if_ok(col("received_at"))}
        )
        .drop("body", "raw", "typed")
    )
    return scorer.score_lists(validated_df, "texts")


def _filter_post_lookups(calls: DataFrame) -> DataFrame:
    return (
        calls.filter(routes.POST.is_called())
        .drop("body")
        .withColumn("post_id", routes.requested_post_id())
    )


def serve_post_lookups(calls: DataFrame, cache: DataFrame) -> DataFrame:
    """Join post lookup calls to the cache and parse the cached strings into typed fields."""
    lookups = _filter_post_lookups(calls).withColumn("cache_key", cache_key("post_id"))
    posts = cache.filter(col("cache_key").startswith(POST_KEY_PREFIX))
    return _with_typed_response_fields(
        salted_lookup_join(lookups, posts, ["cache_key"], spread_by="call_id")
    ).drop(*cache.columns)


def serve_post_lookups_as_of(calls: DataFrame, writes: DataFrame) -> DataFrame:
    """Like ``serve_post_lookups``, but join each call to the latest cache write at or before its ``received_at``."""
    order_cols = ["written_at", *POSITION_FIELDS]
    joined_df = asof_join(
        _filter_post_lookups(calls),
        writes,
        "write",
        key=["post_id"],
        at="received_at",
        order=order_cols,
    )
    return _with_typed_response_fields(
        joined_df.select("*", "write.entry", "write.expires_at")
    ).drop("write", "entry", "expires_at")


def _with_typed_response_fields(lookups: DataFrame) -> DataFrame:
    fields = {name: col("entry")[name] for name in CACHE_FIELDS}
    fields |= {name: parse_integer(fields[name]) for name in ("score", "num_comments")}
    status = (
        when(col("post_id").isNull(), UNPROCESSABLE)
        .when(col("entry").isNull() | ~is_unexpired(col("received_at")), NOT_FOUND)
        .when(
            reduce(lambda a, b: a | b, (value.isNull() for value in fields.values())),
            SERVER_ERROR,
        )
        .otherwise(OK)
    )
    response_cols = {name: _if_ok(value) for name, value in fields.items()}
    return lookups.withColumn("status_code", status).withColumns(response_cols)


def serve_stats(calls: DataFrame, stats_history: DataFrame) -> DataFrame:
    """Join each stats call to the latest stats record as of its ``received_at``."""
    stats_calls = calls.filter(routes.STATS.is_called()).drop("body")
    joined_df = asof_join(
        stats_calls,
        stats_history,
        "stats",
        key=[],
        at="received_at",
        order=["last_batch_time", "batch_id"],
    )
    status = when(col("stats").isNull(), NOT_FOUND).otherwise(OK)
    return joined_df.select(
        *stats_calls.columns,
        status.alias("status_code"),
        *(f"stats.{name}" for name in STATS_FIELDS),
    )


def _format_responses(
    results: DataFrame, body: Column | None, labels: Column | None = None
) -> DataFrame:
    route_name = coalesce(
        *(when(route.has_path(), route.name) for route in routes.ROUTES)
    )
    empty_labels = array().cast("array<string>")
    return results.select(
        "call_id",
        "received_at",
        "method",
        "path",
        route_name.alias("route"),
        "status_code",
        (
            empty_labels if labels is None else coalesce(_if_ok(labels), empty_labels)
        ).alias("labels"),
        (lit(None).cast("string") if body is None else _if_ok(body)).alias("response"),
    )


def prediction_responses(calls: DataFrame, scorer: Scorer) -> DataFrame:
    """Return the ``build_responses`` rows for both prediction routes.

    A single text is treated as a batch of one, so both routes share one scan.
    """
    is_single = routes.PREDICT.is_called()
    text = col("typed.text")
    prediction_calls = calls.filter(is_single | routes.BATCH_PREDICT.is_called())
    parsed_df = parse_json_fields(
        prediction_calls, col("body"), {"text": as_string, "texts": as_strings}
    )
    texts = when(~is_single, col("typed.texts")).when(text.isNotNull(), array(text))
    results = transform(
        "results",
        lambda result: result.withField("timestamp", format_utc("answered_at")),
    )
    body = when(is_single, to_json(get(results, 0))).otherwise(
        to_json(struct(results.alias("results")))
    )
    return _format_responses(
        _serve_text_lists(parsed_df, texts, scorer, MAX_TEXTS),
        body,
        col("results.sentiment_label"),
    )


def build_responses(
    calls: DataFrame, cache: DataFrame, stats_history: DataFrame, scorer: Scorer
) -> DataFrame:
    """Return every call with its ``route``, ``status_code``, JSON ``response`` and predicted ``labels``."""
    post = struct(col("post_id").alias("id"), *CACHE_FIELDS)
    stats = struct(*STATS_FIELDS).withField(
        "last_batch_time", format_utc("last_batch_time")
    )

    def any_of(conditions: list[Column]) -> Column:
        return reduce(lambda a, b: a | b, conditions)

    data_routes = (routes.PREDICT, routes.BATCH_PREDICT, routes.POST, routes.STATS)
    routing_status = (
        when(any_of([route.is_called() for route in routes.ROUTES]), OK)
        .when(any_of([route.has_path() for route in routes.ROUTES]), WRONG_METHOD)
        .otherwise(NOT_FOUND)
    )
    other_calls = calls.filter(~any_of([route.is_called() for route in data_routes]))
    return (
        prediction_responses(calls, scorer)
        .union(_format_responses(serve_post_lookups(calls, cache), to_json(post)))
        .union(_format_responses(serve_stats(calls, stats_history), to_json(stats)))
        .union(
            _format_responses(
                other_calls.withColumn("status_code", routing_status), None
            )
        )
    )


def call_counts(responses: DataFrame) -> DataFrame:
    """Count calls by endpoint, method and status code, excluding /metrics."""
    filtered_df = responses.filter(~routes.METRICS.has_path())
    return filtered_df.groupBy(
        col("path").alias("endpoint"), "method", "status_code"
    ).agg(count("*").alias("calls"))


def prediction_counts(responses: DataFrame, model_name: str) -> DataFrame:
    """Count served predictions and their calls by hour and label, with a running prediction total per label."""
    label = col("sentiment_label")
    hourly_counts = (
        responses.withColumn("sentiment_label", explode(array_distinct("labels")))
        .groupBy(utc_hour("received_at").alias("hour_start"), label)
        .agg(
            lit(model_name).alias("model_name"),
            F.sum(size(F.filter("labels", lambda predicted: predicted == label))).alias(
                "predictions"
            ),
            count("*").alias("calls"),
        )
    )
    running_window = Window.partitionBy(label).orderBy("hour_start")
    return hourly_counts.withColumn(
        "running_total", F.sum("predictions").over(running_window)
    )
