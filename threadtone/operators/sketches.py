"""Approximate aggregations using mergeable sketches, whose size is independent of the row count."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    date_add,
    explode,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    nullif,
    percentile_approx,
    sequence,
    struct,
    try_divide,
    when,
)

from threadtone.functions import routes
from threadtone.functions.times import utc_day
from threadtone.operators.drift_monitor import MONITORED_FEATURES
from threadtone.operators.request_metrics import measured_requests

WEEK_DAYS = 7

# 2^14 registers give a standard error of 0.8%.
_HLL_LOG_REGISTERS = 14
# The relative rank error is at most 1 / _RANK_ACCURACY.
_RANK_ACCURACY = 2000
_GRID_POINTS = 250
# The count error is at most 3.5 / _TRACKED_PATHS of the total count.
_TRACKED_PATHS = 4096


def distinct_posts(archive: DataFrame) -> DataFrame:
    """Estimate distinct posts and known authors per write date and over the trailing week using HyperLogLog."""
    sketch_cols = {"posts": col("id"), "authors": nullif("author", lit(""))}
    daily_sketches = archive.groupBy(utc_day("written_at").alias("written_on")).agg(
        count("*").alias("row_count"),
        *(
            hll_sketch_agg(value, _HLL_LOG_REGISTERS).alias(name)
            for name, value in sketch_cols.items()
        ),
    )
    is_write_date = col("day") == col("written_on")
    return (
        daily_sketches.withColumn(
            "day",
            explode(array(*(date_add("written_on", n) for n in range(WEEK_DAYS)))),
        )
        .groupBy("day")
        .agg(
            F.max(when(is_write_date, col("row_count"))).alias("row_count"),
            *(
                F.max(when(is_write_date, hll_sketch_estimate(name))).alias(name)
                for name in sketch_cols
            ),
            *(
                hll_sketch_estimate(hll_union_agg(name)).alias(f"{name}_7d")
                for name in sketch_cols
            ),
        )
        .dropna(subset="row_count")
    )


def latency_quantiles(request_log: DataFrame) -> DataFrame:
    """Estimate p50, p95 and p99 latency per route, both daily and overall (where ``period`` is "all")."""
    percentiles = (50, 95, 99)
    requests = measured_requests(
        request_log.dropna(subset="duration_s"),
        routes.route_template().alias("route"),
        utc_day("logged_at").alias("day"),
        "duration_s",
    )
    estimates = percentile_approx(
        "duration_s", [percentile / 100 for percentile in percentiles], _RANK_ACCURACY
    )
    return (
        requests.groupingSets([["route", "day"], ["route"]], "route", "day")
        .agg(count("*").alias("requests"), estimates.alias("estimates"))
        .select(
            "route",
            coalesce(col("day").cast("string"), lit("all")).alias("period"),
            "requests",
            *(
                col("estimates")[i].alias(f"p{percentile}_seconds")
                for i, percentile in enumerate(percentiles)
            ),
        )
    )


def hot_posts(request_log: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Find each day's most requested post paths using an approximate top-k sketch.

    The result includes every path with at least ``min_share`` of the day's lookups and none with less than half that.
    """
    cutoff = 0.75 * min_share
    max_items_tracked = max(_TRACKED_PATHS, round(40 / min_share))
    return (
        measured_requests(
            request_log.filter(routes.POST.is_called()),
            utc_day("logged_at").alias("day"),
            "path",
        )
        .groupBy("day")
        .agg(
            expr(
                f"approx_top_k(path, {int(2 / min_share)}, {max_items_tracked})"
            ).alias("top"),
            count("*").alias("day_lookups"),
        )
        .select("day", inline("top").alias("path", "lookups"), "day_lookups")
        .filter(col("lookups") >= cutoff * col("day_lookups"))
    )


def rolling_drift(
    archive: DataFrame, features: Sequence[str] = MONITORED_FEATURES
) -> DataFrame:
    """Estimate each day's Kolmogorov-Smirnov statistic against the preceding week, to within 0.01.

    Each day is summarized by a grid of evenly spaced quantiles, each representing an equal share of its rows. Seven
    daily grids form the weekly baseline, so the archive is scanned once and only the grids are shuffled.
    """
    quantiles = expr(
        "array("
        + ", ".join(f"{(i + 0.5) / _GRID_POINTS}d" for i in range(_GRID_POINTS))
        + ")"
    )
    summaries = [
        struct(
            lit(name).alias("feature_name"),
            count(name).alias("size"),
            percentile_approx(
                col(name).cast("double"), quantiles, _RANK_ACCURACY
            ).alias("grid"),
        )
        for name in features
    ]
    grid_points = (
        archive.groupBy(utc_day("written_at").alias("written_on"))
        .agg(array(*summaries).alias("summaries"))
        .select("written_on", inline("summaries"))
        .withColumn("age", explode(sequence(lit(0), lit(WEEK_DAYS))))
        .withColumn("day", date_add("written_on", "age"))
        .select("day", "feature_name", "age", "size", explode("grid").alias("value"))
    )
    window = Window.partitionBy("day", "feature_name")
    sample_stats = {}
    for sample, in_sample in {
        "baseline": col("age") > 0,
        "current": col("age") == 0,
    }.items():
        weight = F.sum(when(in_sample, col("size")).otherwise(0))
        sample_stats[f"{sample}_rows"] = (weight.over(window) / _GRID_POINTS).cast(
            "long"
        )
        sample_stats[f"{sample}_share"] = try_divide(
            weight.over(window.orderBy("value")), weight.over(window)
        )
    return (
        grid_points.withColumns(sample_stats)
        .groupBy("day", "feature_name", "baseline_rows", "current_rows")
        .agg(
            F.max(F.abs(col("current_share") - col("baseline_share"))).alias(
                "statistic"
            )
        )
        .dropna(subset="statistic")
    )
