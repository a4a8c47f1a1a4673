"""Deduplicate repeated fetches of an item within a time window."""

from datetime import timedelta
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    coalesce,
    col,
    collect_list,
    count_if,
    element_at,
    get,
    inline,
    isnotnull,
    isnull,
    lit,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    when,
    zeroifnull,
)

from threadtone.functions.times import shift_time, time_bucket
from threadtone.operators.skew import get_hot_key_threshold, salted_lookup_join
from threadtone.sources.storage import (
    children,
    materialize,
    create_scratch_dir,
    write_parquet,
)

DEDUP_WINDOW = timedelta(hours=72)


def deduplicate_within_window(
    fetches: DataFrame, window: timedelta = DEDUP_WINDOW
) -> DataFrame:
    """Emit each item's first fetch, and each later fetch more than ``window`` after the last emitted one.

    Suppressed duplicates do not extend the window. ``emit_no`` numbers an item's emitted fetches, and
    ``suppressed`` counts the duplicates dropped after each.
    """
    events = fetches.select("item_id", struct("fetched_at", "fetch_id").alias("seen"))
    hot_items = materialize(
        events.groupBy("item_id")
        .count()
        .filter(col("count") > get_hot_key_threshold(fetches))
        .select("item_id")
    )
    if hot_items.isEmpty():
        return _deduplicate_regular_items(events, window)
    flagged = salted_lookup_join(
        events, hot_items.withColumn("is_hot", lit(True)), ["item_id"], spread_by="seen"
    )
    regular_results = _deduplicate_regular_items(
        flagged.filter(isnull("is_hot")), window
    )
    return regular_results.unionByName(
        _deduplicate_hot_items(flagged.filter("is_hot").drop("is_hot"), window)
    )


def _deduplicate_regular_items(events: DataFrame, window: timedelta) -> DataFrame:
    """Deduplicate items known to have few enough events to collect into an array."""
    seen = col("seen")
    emitted_positions = col("places")

    def append_if_outside_window(acc: Column, position: Column) -> Column:
        window_end = shift_time(seen[element_at(acc, -1)]["fetched_at"], window)
        return when(
            seen[position]["fetched_at"] > window_end, array_append(acc, position)
        ).otherwise(acc)

    def build_output_row(position: Column, index: Column) -> Column:
        return struct(
            seen[position]["fetch_id"].alias("fetch_id"),
            col("item_id"),
            seen[position]["fetched_at"].alias("fetched_at"),
            (index + 1).alias("emit_no"),
            (coalesce(get(emitted_positions, index + 1), size(seen)) - position - 1)
            .cast("long")
            .alias("suppressed"),
        )

    return (
        events.groupBy("item_id")
        .agg(sort_array(collect_list(seen)).alias("seen"))
        .withColumn(
            "places",
            aggregate(
                sequence(lit(0), size(seen) - 1),
                array(lit(0)),
                append_if_outside_window,
            ),
        )
        .select(inline(transform(emitted_positions, build_output_row)))
    )


def _deduplicate_hot_items(events: DataFrame, window: timedelta) -> DataFrame:
    """Deduplicate hot items by partitioning their events on disk into ``window``-sized slots, read one at a time.

    An item is emitted at most once per slot, so each slot needs only one aggregation across all items.
    """
    spark = events.sparkSession
    path = f"{create_scratch_dir(events.sparkSession, 'sightings')}/slots"
    write_parquet(
        events.withColumn("slot", time_bucket("seen.fetched_at", window)),
        path,
        folders=["slot"],
    )
    slots = sorted(
        int(name.removeprefix("slot="))
        for name in children(spark, path)
        if name.startswith("slot=")
    )

    is_outside_window = coalesce(
        col("seen.fetched_at") > shift_time("emitted.fetched_at", window), lit(True)
    )
    has_next = col("next").isNotNull()
    suppressed = col("suppressed") + zeroifnull("held")
    state = (
        events.limit(0)
        .toDF("item_id", "emitted")
        .withColumns({"emit_no": lit(0), "suppressed": lit(0)})
    )
    finalized = []
    for slot in slots:
        slot_events = spark.read.schema(events.schema).parquet(f"{path}/slot={slot}")
        slot_stats = (
            salted_lookup_join(
                slot_events,
                state.select("item_id", "emitted"),
                ["item_id"],
                spread_by="seen",
            )
            .groupBy("item_id")
            .agg(
                F.min(when(is_outside_window, col("seen"))).alias("next"),
                count_if(is_outside_window).alias("free"),
                count_if(~is_outside_window).alias("held"),
            )
        )
        joined = materialize(state.join(slot_stats, "item_id", "full"))
        finalized.append(
            joined.filter(has_next & isnotnull("emitted")).select(
                "item_id", "emitted", "emit_no", suppressed
            )
        )
        state = joined.select(
            "item_id",
            coalesce("next", "emitted").alias("emitted"),
            (zeroifnull("emit_no") + has_next.cast("int")).alias("emit_no"),
            when(has_next, col("free") - 1).otherwise(suppressed).alias("suppressed"),
        )
    return reduce(DataFrame.union, finalized, state).select(
        "emitted.fetch_id", "item_id", "emitted.fetched_at", "emit_no", "suppressed"
    )
