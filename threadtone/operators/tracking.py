"""Experiment tracking for scored batches, with one row per metric or parameter."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    concat,
    count,
    count_distinct,
    grouping_id,
    inline,
    lit,
    nullifzero,
    struct,
    zeroifnull,
)

from threadtone.functions.posts import label_counts
from threadtone.functions.times import utc_day, format_utc
from threadtone.schemas import LABELS

RUN_SCHEMA = "batch_id bigint, run_name string, kind string, name string, metric_value double, param_value string"

_COUNT_COLUMNS = [label.lower() for label in LABELS]


def _tracking_entry(
    kind: str, name: str, metric: Column | None = None, param: Column | None = None
) -> Column:
    return struct(
        lit(kind).alias("kind"),
        lit(name).alias("name"),
        lit(metric).cast("double").alias("metric_value"),
        lit(param).cast("string").alias("param_value"),
    )


def batch_runs(scored_posts: DataFrame, model_name: str) -> DataFrame:
    """Build one tracking run per ``batch_id`` in long format, omitting label counts of zero."""
    batch_stats = scored_posts.groupBy("batch_id").agg(
        *label_counts(),
        count("*").alias("batch_size"),
        avg("sentiment_score").alias("avg_confidence"),
        F.min("sentiment_score").alias("min_confidence"),
        avg("score").alias("avg_post_score"),
        format_utc(F.max("written_at")).alias("timestamp"),
    )
    metric_names = ("batch_size", "avg_confidence", "min_confidence", "avg_post_score")
    entries = array(
        *(
            _tracking_entry("metric", f"count_{name}", metric=nullifzero(name))
            for name in _COUNT_COLUMNS
        ),
        *(_tracking_entry("metric", name, metric=col(name)) for name in metric_names),
        _tracking_entry("param", "model_name", param=lit(model_name)),
        _tracking_entry("param", "timestamp", param=col("timestamp")),
    )
    run_name = concat(lit("batch_"), "timestamp")
    return batch_stats.select(
        "batch_id", run_name.alias("run_name"), inline(entries)
    ).dropna(how="all", subset=["metric_value", "param_value"])


def named_run(
    spark: SparkSession,
    run_name: str,
    params: Mapping[str, object],
    metrics: Mapping[str, float | None],
) -> DataFrame:
    """Build a tracking run with no associated batch, such as a model training run."""
    entries = array(
        *(
            _tracking_entry("metric", name, metric=lit(value))
            for name, value in metrics.items()
        ),
        *(
            _tracking_entry("param", name, param=lit(str(value)))
            for name, value in params.items()
        ),
    )
    return spark.range(0, 1, numPartitions=1).select(
        lit(None).cast("long").alias("batch_id"),
        lit(run_name).alias("run_name"),
        inline(entries),
    )


def rollup_metrics(archive: DataFrame) -> DataFrame:
    """Aggregate tracked metrics per run and day, per run, per day and overall; ``level`` identifies the grain.

    Distinct batches and distinct posts are counted separately, each from rows pre-aggregated to that grain.
    Counting both in a single cube would expand every archive row 12 times.
    """
    dated_df = archive.withColumn("day", utc_day("written_at"))
    level = array(*map(lit, ("run_day", "run", "day", "all")))[grouping_id()].alias(
        "level"
    )
    metrics = (
        dated_df.groupBy("run_id", "day", "batch_id")
        .agg(
            count("*").alias("row_count"),
            *label_counts(),
            F.sum("sentiment_score").alias("confidence"),
            F.min("sentiment_score").alias("min_confidence"),
            F.sum(col("score").cast("double")).alias("points"),
        )
        .cube("run_id", "day")
        .agg(
            level,
            count_distinct("batch_id").alias("batches"),
            *(F.sum(name).alias(name) for name in ("row_count", *_COUNT_COLUMNS)),
            (F.sum("confidence") / F.sum("row_count")).alias("avg_confidence"),
            F.min("min_confidence").alias("min_confidence"),
            (F.sum("points") / F.sum("row_count")).alias("avg_post_score"),
        )
    )
    distinct_posts = dated_df.select("run_id", "day", "id").distinct()
    post_counts = distinct_posts.cube("run_id", "day").agg(
        level, count_distinct("id").alias("posts")
    )
    # A cube over an empty archive returns no rows, so add a placeholder to guarantee a grand total row.
    grand_total_row = archive.sparkSession.range(0, 1, numPartitions=1).select(
        lit("all").alias("level")
    )
    return (
        metrics.unionByName(post_counts, allowMissingColumns=True)
        .unionByName(grand_total_row, allowMissingColumns=True)
        .groupBy("level", "run_id", "day")
        .agg(
            *(
                zeroifnull(F.max(name)).alias(name)
                for name in ("batches", "row_count", "posts", *_COUNT_COLUMNS)
            ),
            *(
                F.max(name).alias(name)
                for name in ("avg_confidence", "min_confidence", "avg_post_score")
            ),
        )
    )
