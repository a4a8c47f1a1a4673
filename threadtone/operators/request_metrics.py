"""Request counts, latency histograms and percentiles from the API request log."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count_if, inline, lit, struct

from threadtone.functions import routes
from threadtone.functions.times import utc_hour
from threadtone.operators.quantiles import exact_quantiles
from threadtone.operators.skew import salted_lookup_join
from threadtone.sources.storage import materialize

# The default bucket bounds of a Prometheus histogram, in seconds.
LATENCY_BOUNDS = (
    0.005,
    0.01,
    0.025,
    0.05,
    0.075,
    0.1,
    0.25,
    0.5,
    0.75,
    1.0,
    2.5,
    5.0,
    7.5,
    10.0,
)


def is_server_error() -> Column:
    """Return whether the response has a 5xx status."""
    return col("status_code") >= 500


def measured_requests(request_log: DataFrame, *columns: Column | str) -> DataFrame:
    """Select ``columns`` for each request, dropping duplicate log entries and excluding /metrics scrapes."""
    return (
        request_log.filter(~routes.METRICS.has_path())
        .select("request_id", *columns)
        .distinct()
        .drop("request_id")
    )


def endpoint_counts(request_log: DataFrame) -> DataFrame:
    """Count requests per endpoint, method and status."""
    return (
        measured_requests(
            request_log, col("path").alias("endpoint"), "method", "status_code"
        )
        .groupBy("endpoint", "method", "status_code")
        .agg(F.count("*").alias("requests"))
    )


def request_counts(request_log: DataFrame) -> DataFrame:
    """Return ``endpoint_counts`` joined with the request total for each endpoint's route."""
    group_cols = ["route", "method", "status_code"]
    path_counts = endpoint_counts(request_log).withColumnRenamed("endpoint", "path")
    counts = materialize(path_counts.withColumn("route", routes.route_template()))
    route_totals = counts.groupBy(*group_cols).agg(
        F.sum("requests").alias("route_requests")
    )
    return salted_lookup_join(
        counts, route_totals, group_cols, spread_by="path"
    ).select(
        col("path").alias("endpoint"),
        "method",
        "status_code",
        "requests",
        "route",
        "route_requests",
    )


def latency_histogram(
    request_log: DataFrame, bounds: Sequence[float] = LATENCY_BOUNDS
) -> DataFrame:
    """Build a cumulative latency histogram per endpoint and method, ignoring requests with no duration."""
    counts = {
        str(float(bound)): count_if(col("duration_s") <= bound) for bound in bounds
    }
    counts["+Inf"] = F.count("*")
    buckets = [
        struct(lit(le).alias("le"), count.alias("bucket_count"))
        for le, count in counts.items()
    ]
    return (
        measured_requests(
            request_log.dropna(subset="duration_s"), "path", "method", "duration_s"
        )
        .groupBy(col("path").alias("endpoint"), "method")
        .agg(
            array(*buckets).alias("buckets"),
            F.count("*").alias("total_count"),
            F.sum("duration_s").alias("total_seconds"),
        )
        .select("endpoint", "method", inline("buckets"), "total_count", "total_seconds")
    )


def hourly_latency(request_log: DataFrame) -> DataFrame:
    """Compute the request count, server error rate and exact latency percentiles per hour, route and method."""
    group_cols = ["hour_start", "route", "method"]
    requests = measured_requests(
        request_log,
        utc_hour("logged_at").alias("hour_start"),
        routes.route_template().alias("route"),
        "method",
        "duration_s",
        is_server_error().alias("is_error"),
    )
    counts = materialize(
        requests.groupBy(*group_cols, "duration_s").agg(
            F.count("*").alias("n"), count_if("is_error").alias("errors")
        )
    )
    totals = counts.groupBy(*group_cols).agg(
        F.sum("n").alias("requests"),
        (F.sum("errors") / F.sum("n")).alias("error_share"),
        F.max("duration_s").alias("max_seconds"),
    )
    percentiles = exact_quantiles(
        counts, group_cols, "duration_s", {"p50_seconds": 0.5, "p95_seconds": 0.95}, "n"
    )
    return totals.join(percentiles, group_cols, "left").select(
        *group_cols,
        "requests",
        "error_share",
        "p50_seconds",
        "p95_seconds",
        "max_seconds"
    )
