"""Feature views over the archive, with point-in-time and latest-value feature retrieval."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_if, lit, struct, when

from threadtone import schemas
from threadtone.functions.posts import post_type
from threadtone.functions.times import shift_time, time_bucket_start, utc_day
from threadtone.operators.asof import asof_join
from threadtone.operators.latest import last_per_key
from threadtone.operators.skew import salted_lookup_join

SYNC_INTERVAL = timedelta(minutes=5)


@dataclass(frozen=True)
class FeatureView:
    """A group of features that share an entity key.

    A source row describes the entity as of its ``event_time`` and stays valid for ``ttl``. ``derive`` adds the
    entity column and any computed features to the source.
    """

    name: str
    entity: str
    features: tuple[str, ...]
    event_time: str
    tie_breaks: tuple[str, ...]
    ttl: timedelta
    source_schema: str
    derive: Callable[[DataFrame], DataFrame]

    @property
    def order(self) -> tuple[str, ...]:
        """The ordering columns that determine an entity's latest row."""
        return (self.event_time, *self.tie_breaks)

    def rows(
        self, source: DataFrame, features: Sequence[str] | None = None
    ) -> DataFrame:
        """Select the entity key, ordering columns and ``features`` (all by default) for every source row."""
        features = self.features if features is None else features
        if unknown_features := [name for name in features if name not in self.features]:
            raise ValueError(
                f"{self.name} has no feature {', '.join(unknown_features)}"
            )
        return self.derive(source).select(self.entity, *self.order, *features)

    def latest(self, source: DataFrame) -> DataFrame:
        """Return the latest row for each entity, as stored in an online table."""
        return last_per_key(self.rows(source), [self.entity], self.order)


POST_FEATURES = FeatureView(
    name="post_features",
    entity="post_id",
    features=("title", "score", "num_comments", "post_type", "author"),
    event_time="created_at",
    tie_breaks=("fetched_at", "row_id"),
    ttl=timedelta(days=7),
    source_schema=schemas.TABLE_SCHEMAS["post_archive"],
    derive=lambda archive: archive.withColumns(
        {"post_id": col("id"), "post_type": post_type()}
    ),
)

# Scores and comment counts are observed at fetch time, so it must be the event time to avoid leakage in training data.
POST_FEATURES_AS_FETCHED = replace(
    POST_FEATURES,
    name="post_features_as_fetched",
    event_time="fetched_at",
    tie_breaks=("row_id",),
)

SERVED_FEATURES = ("score", "num_comments", "post_type", "author")


def get_historical_features(
    entities: DataFrame,
    source: DataFrame,
    view: FeatureView,
    features: Sequence[str] = SERVED_FEATURES,
) -> DataFrame:
    """Join ``features`` to ``entities`` as of each ``event_timestamp``, with the matched row's ordering columns.

    All added columns are null if the entity has no row within the view's TTL before that timestamp.
    """
    matched = asof_join(
        entities,
        view.rows(source, features),
        "match",
        key=[view.entity],
        at="event_timestamp",
        order=view.order,
    )
    is_within_ttl = shift_time(col("match")[view.event_time], view.ttl) >= col(
        "event_timestamp"
    )
    value_cols = [
        when(is_within_ttl, col("match")[name]).alias(name)
        for name in (*view.order, *features)
    ]
    return matched.select(*entities.columns, *value_cols)


def get_online_features(
    requests: DataFrame,
    online_table: DataFrame,
    view: FeatureView,
    request_id_col: str,
    features: Sequence[str] = SERVED_FEATURES,
) -> DataFrame:
    """Add a ``found`` flag and the latest ``features`` to ``requests``. Unknown entities get null features."""
    lookup = online_table.select(view.entity, lit(True).alias("found"), *features)
    joined = salted_lookup_join(
        requests, lookup, [view.entity], spread_by=request_id_col
    ).fillna({"found": False})
    return joined.select(*requests.columns, "found", *features)


def get_features_as_of(
    entities: DataFrame,
    source: DataFrame,
    view: FeatureView,
    as_of: datetime,
    features: Sequence[str] = SERVED_FEATURES,
) -> DataFrame:
    """Return each distinct entity with a ``found`` flag and its ``features`` at the ``as_of`` timestamp.

    This is ``get_historical_features`` for a single timestamp. The time filter is pushed down to the source files,
    and no per-entity sort is needed.
    """
    latest_valid = view.latest(
        source.filter(col(view.event_time).between(as_of - view.ttl, as_of))
    )
    entity_keys = entities.select(view.entity).dropna().distinct()
    is_found = col(view.event_time).isNotNull()
    return entity_keys.join(latest_valid, view.entity, "left").select(
        view.entity, is_found.alias("found"), *features
    )


def audit_leakage(entities: DataFrame, archive: DataFrame) -> DataFrame:
    """Report daily retrieval coverage by creation time and by fetch time, and the leakage from using creation time."""
    requests = entities.select("entity_row_id", "post_id", "event_timestamp")
    by_creation_time = get_historical_features(
        requests, archive, POST_FEATURES, ["score"]
    )
    by_fetch_time = get_historical_features(
        requests, archive, POST_FEATURES_AS_FETCHED, ["score"]
    )
    known_scores = by_fetch_time.select(
        "entity_row_id", col("score").alias("known_score")
    ).dropna()
    return (
        by_creation_time.join(known_scores, "entity_row_id", "left")
        .groupBy(utc_day("event_timestamp").alias("day"))
        .agg(
            count("*").alias("requests"),
            count("score").alias("matched"),
            count("known_score").alias("matched_leak_free"),
            count_if(col("fetched_at") > col("event_timestamp")).alias("leaked"),
            count_if(col("score") != col("known_score")).alias("score_changed"),
            avg(col("score") - col("known_score")).alias("avg_score_gain"),
        )
    )


def find_posts_missed_by_sync(
    archive: DataFrame, interval: timedelta = SYNC_INTERVAL
) -> DataFrame:
    """Find the posts that an incremental sync on event time would leave absent or stale in the online table.

    Such a sync considers each row only once, at the first multiple of ``interval`` at or after its event time,
    so it never loads late-arriving rows written after that.
    """
    view = POST_FEATURES
    sync_time = time_bucket_start(
        shift_time(view.event_time, interval - timedelta(microseconds=1)), interval
    )
    is_loaded = col("written_at") <= sync_time
    version = struct(*view.order, "score")
    return (
        view.derive(archive)
        .groupBy(view.entity)
        .agg(
            F.max(version).alias("latest"),
            F.max(when(is_loaded, version)).alias("online"),
            count_if(~is_loaded).alias("missed_rows"),
        )
        .filter(~col("latest").eqNullSafe(col("online")))
        .select(
            view.entity,
            when(col("online").isNull(), "absent").otherwise("stale").alias("status"),
            "missed_rows",
            col("latest.score").alias("latest_score"),
            col("online.score").alias("online_score"),
        )
    )
