"""The serving cache: string records keyed by post, with a 24-hour TTL that resets on every write."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    collect_list,
    concat,
    count,
    count_if,
    exists,
    floor,
    greatest,
    lag,
    lit,
    size,
    struct,
    when,
)

from threadtone.functions import routes
from threadtone.functions.posts import post_type
from threadtone.functions.statistics import rounded_ratio
from threadtone.functions.times import (
    MINUTE,
    seconds_between,
    shift_time,
    time_bucket_start,
    time_bucket,
    utc_day,
    format_utc,
)
from threadtone.operators.archive_health import WRITE_ORDER
from threadtone.operators.latest import last_per_key
from threadtone.operators.running import RunningAggregate, timestamp_block
from threadtone.operators.skew import salted_lookup_join
from threadtone.schemas import CACHE_FIELDS
from threadtone.sources.storage import materialize

CACHE_TTL = timedelta(hours=24)
POST_KEY_PREFIX = "hn:post:"


def cache_key(post_id_col: str) -> Column:
    """Build the cache key for a post."""
    return concat(lit(POST_KEY_PREFIX), col(post_id_col).cast("string"))


def cache_entry() -> Column:
    """Build a struct of the six string fields cached for a post. Requires a ``post_type`` column."""
    fields = {name: col(name).cast("string") for name in CACHE_FIELDS}
    fields["created_at"] = format_utc("created_at", separator=" ")
    return struct(*(value.alias(name) for name, value in fields.items()))


def get_latest_entries(
    posts: DataFrame, order_by: Sequence[str] = WRITE_ORDER, ttl: timedelta = CACHE_TTL
) -> DataFrame:
    """Return the cache entry for the latest write of each post.

    ``order_by`` is ``written_at`` followed by tiebreaker columns. The tiebreakers are included in the output.
    """
    projected_posts = posts.withColumn("post_type", post_type()).select(
        "id", *order_by, *CACHE_FIELDS
    )
    return last_per_key(projected_posts, ["id"], order_by).select(
        cache_key("id").alias("cache_key"),
        cache_entry().alias("entry"),
        shift_time("written_at", ttl).alias("expires_at"),
        *order_by[1:],
    )


def is_unexpired(as_of: Column) -> Column:
    """Check whether the entry is still valid at ``as_of``. An entry with a null ``expires_at`` never expires."""
    return col("expires_at").isNull() | (col("expires_at") > as_of)


def remaining_ttl_seconds(as_of: Column) -> Column:
    """Return the remaining TTL at ``as_of`` in whole seconds, or null if the entry never expires."""
    return floor(seconds_between(as_of, "expires_at"))


def find_inconsistencies(cache: DataFrame, archive: DataFrame) -> DataFrame:
    """Find posts that are missing from the cache or archive, or whose cached fields differ from the latest write."""
    cached_posts = cache.filter(col("cache_key").startswith(POST_KEY_PREFIX)).select(
        "cache_key", col("entry").alias("cached"), lit(True).alias("is_cached")
    )
    in_both = col("is_cached") & col("entry").isNotNull()
    mismatched_fields = [
        when(in_both & ~col("cached")[name].eqNullSafe(col("entry")[name]), name)
        for name in sorted(CACHE_FIELDS)
    ]
    problem = (
        when(col("is_cached").isNull(), "not_cached")
        .when(col("entry").isNull(), "not_archived")
        .when(size("fields") > 0, "differs")
    )
    return (
        cached_posts.join(get_latest_entries(archive), "cache_key", "full")
        .withColumn("fields", array_compact(array(*mismatched_fields)))
        .select("cache_key", problem.alias("problem"), "fields")
        .dropna(subset="problem")
    )


def _daily_residency_intervals(writes: DataFrame) -> DataFrame:
    """Aggregate writes into at most one partial cache residency interval per post and day.

    Writes in the same TTL-sized time bucket always have overlapping TTLs, so they can be aggregated without sorting.
    """
    return (
        writes.groupBy("id", time_bucket("written_at", CACHE_TTL).alias("slot"))
        .agg(
            F.min("written_at").alias("cached_from"),
            shift_time(F.max("written_at"), CACHE_TTL).alias("expires_at"),
            count("*").alias("writes"),
            F.max(struct(*WRITE_ORDER, "score", "num_comments")).alias("last_write"),
        )
        .drop("slot")
    )


def unite_stays(partial_stays: DataFrame) -> DataFrame:
    """Merge each post's overlapping residency intervals. Intervals that only share an endpoint are not merged."""
    post_window = Window.partitionBy("id").orderBy("cached_from")
    max_previous_expiry = F.max("expires_at").over(
        post_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        partial_stays.withColumn(
            "follows_gap", col("cached_from") >= max_previous_expiry
        )
        .withColumn("stay_no", count_if("follows_gap").over(post_window))
        .groupBy("id", "stay_no")
        .agg(
            F.min("cached_from").alias("cached_from"),
            F.max("expires_at").alias("expires_at"),
            F.sum("writes").alias("writes"),
            F.max("last_write").alias("last_write"),
        )
        .drop("stay_no")
    )


def compute_residency_intervals(writes: DataFrame) -> DataFrame:
    """Return each continuous interval in which a post is cached, with its write count and latest write."""
    return unite_stays(_daily_residency_intervals(writes))


def batch_stats() -> list[Column]:
    """Return the aggregate expressions for the per-batch fields of the stats record."""
    return [
        count("*").alias("last_batch_size"),
        F.max("written_at").alias("last_batch_time"),
        rounded_ratio(F.sum(col("score").cast("double")), count("*"), 2).alias(
            "avg_score"
        ),
    ]


def stats_history(archive: DataFrame) -> DataFrame:
    """Compute the stats record as of the end of each batch.

    The cached post count is a running sum of insertions (+1) and expirations (-1). A residency interval that spans
    midnight counts as another insertion at midnight, so each day can be summed independently.
    """
    batches = archive.groupBy("batch_id").agg(*batch_stats())
    previous_expiry = lag("expires_at").over(
        Window.partitionBy("id").orderBy("cached_from")
    )
    deltas = (
        _daily_residency_intervals(archive)
        .withColumn("cached_from", greatest("cached_from", previous_expiry))
        .withColumn("midnight", time_bucket_start("expires_at", CACHE_TTL))
        .selectExpr(
            "stack(3, cached_from, 1, midnight, int(cached_from < midnight), expires_at, -1) as (at, change)"
        )
        .groupBy(col("at").alias("last_batch_time"))
        .agg(F.sum("change").alias("change"))
    )
    day = time_bucket("last_batch_time", CACHE_TTL)
    timeline = deltas.unionByName(batches, allowMissingColumns=True).withColumn(
        "day", day
    )
    is_batch = col("change").isNull()
    cached_count = RunningAggregate(
        "total_posts_cached",
        F.sum,
        col("change"),
        by=["day"],
        order=["last_batch_time", is_batch],
        block=time_bucket("last_batch_time", MINUTE),
        fine_block=timestamp_block("last_batch_time"),
    )
    return (
        cached_count.add_to(materialize(timeline))
        .filter(is_batch)
        .select(*batches.columns, "total_posts_cached")
    )


def hit_ratio(calls: DataFrame, archive: DataFrame) -> DataFrame:
    """Compute the daily cache hit ratio for post lookups, with miss counts by reason."""
    lookups = (
        calls.filter(routes.POST.is_called())
        .select("call_id", "received_at", routes.requested_post_id().alias("id"))
        .dropna(subset="id")
    )
    cached_spans = (
        _daily_residency_intervals(archive)
        .groupBy("id")
        .agg(collect_list(struct("cached_from", "expires_at")).alias("spans"))
    )
    received_at = col("received_at")
    outcome = (
        when(col("spans").isNull(), "never_written")
        .when(
            exists(
                "spans",
                lambda span: (span["cached_from"] <= received_at)
                & (received_at < span["expires_at"]),
            ),
            "hits",
        )
        .when(
            exists("spans", lambda span: span["cached_from"] <= received_at), "expired"
        )
        .otherwise("too_early")
    )
    outcomes = ("hits", "expired", "too_early", "never_written")
    return (
        salted_lookup_join(lookups, cached_spans, ["id"], spread_by="call_id")
        .select(utc_day(received_at).alias("day"), outcome.alias("outcome"))
        .groupBy("day")
        .agg(
            count("*").alias("lookups"),
            *(count_if(col("outcome") == name).alias(name) for name in outcomes),
        )
        .withColumn("hit_ratio", col("hits") / col("lookups"))
    )
