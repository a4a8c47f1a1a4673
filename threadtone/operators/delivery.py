"""Verify that fetched posts are delivered to the topic within the timeout."""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    desc,
    inline,
    lit,
    struct,
    when,
    zeroifnull,
)

from threadtone.functions.times import shift_time, time_bucket
from threadtone.operators.skew import find_hot_keys
from threadtone.sources.storage import materialize

DELIVERY_TIMEOUT = timedelta(minutes=10)

_SLOT_KEY = ["item_id", "slot"]
_COUNT_COLUMNS = ["in_this_slot", "in_next_slot"]


def confirm_deliveries(
    fetches: DataFrame, messages: DataFrame, timeout: timedelta = DELIVERY_TIMEOUT
) -> DataFrame:
    """For each fetch, count the messages with its ``item_id`` sent in ``[fetched_at, fetched_at + timeout]``.

    A range join would pair every fetch of a hot post with every nearby message. Instead, time is bucketed into slots
    of length ``timeout``, so a fetch's range covers the rest of its slot and the next slot up to the same offset.
    Each message is also copied one slot earlier, which makes both parts running counts within one (item, slot)
    partition. Hot keys are pre-aggregated by timestamp to limit skew.
    """
    sent_at = col("sent_at")
    event_specs = [(sent_at, 1, 0), (shift_time(sent_at, -timeout), 0, 1)]
    events = array(
        *(
            struct(ts.alias("at"), lit(in_slot), lit(in_next_slot))
            for ts, in_slot, in_next_slot in event_specs
        )
    )
    timeline = materialize(
        messages.select("item_id", inline(events).alias("at", *_COUNT_COLUMNS))
        .unionByName(
            fetches.select("fetch_id", "item_id", col("fetched_at").alias("at")),
            allowMissingColumns=True,
        )
        .withColumn("slot", time_bucket("at", timeout))
    )
    is_hot_key = find_hot_keys(timeline, _SLOT_KEY)
    if is_hot_key is None:
        message_counts = _count_messages_in_range(timeline, timeout)
    else:
        hot_rows = timeline.filter(is_hot_key)
        preaggregated = hot_rows.groupBy(*_SLOT_KEY, "at").agg(
            *(F.sum(name).alias(name) for name in _COUNT_COLUMNS)
        )
        hot_counts = hot_rows.drop(*_COUNT_COLUMNS).join(
            _count_messages_in_range(preaggregated, timeout), [*_SLOT_KEY, "at"]
        )
        message_counts = _count_messages_in_range(
            timeline.filter(~is_hot_key), timeout
        ).unionByName(hot_counts)
    return message_counts.filter(col("fetch_id").isNotNull()).select(
        "fetch_id",
        "item_id",
        "messages",
        (col("messages") > 0).alias("delivered"),
        "first_sent_at",
    )


def _count_messages_in_range(timeline: DataFrame, timeout: timedelta) -> DataFrame:
    slot_window = Window.partitionBy(*_SLOT_KEY)
    windows = dict(
        zip(
            _COUNT_COLUMNS, (slot_window.orderBy(desc("at")), slot_window.orderBy("at"))
        )
    )
    message_count = sum(
        zeroifnull(F.sum(name).over(window)) for name, window in windows.items()
    )
    first_in_slot, first_in_next_slot = (
        F.min(when(col(name) > 0, col("at"))).over(window)
        for name, window in windows.items()
    )
    first_sent_at = coalesce(first_in_slot, shift_time(first_in_next_slot, timeout))
    return timeline.withColumns(
        {"messages": message_count, "first_sent_at": first_sent_at}
    ).drop(*_COUNT_COLUMNS)
