"""Encode posts as keyed JSON messages, decode them with strict validation, and report topic partition progress."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    create_map,
    lit,
    shiftleft,
    shiftright,
    shiftrightunsigned,
    struct,
    to_json,
    try_validate_utf8,
    when,
    xxhash64,
)

from threadtone.functions.binding import let
from threadtone.functions.strict_json import as_integer, as_string
from threadtone.functions.times import parse_iso_time, format_utc
from threadtone.operators.running import RunningAggregate
from threadtone.operators.validation import (
    invalid_reason,
    malformed_reason,
    missing_reason,
    parse_json_fields,
)
from threadtone.schemas import POSITION_FIELDS, POST_FIELDS
from threadtone.sources.storage import materialize

_OPTIONAL_FIELDS = ("text", "url")
_TIME_FIELDS = ("created_at", "fetched_at")
_OFFSET_BITS = 48


def _as_timestamp(member: Column) -> Column:
    return let(as_string(member), parse_iso_time)


_FIELD_PARSERS = {
    "id": as_integer,
    "title": as_string,
    "text": as_string,
    "url": as_string,
    "author": as_string,
    "score": as_integer,
    "num_comments": as_integer,
    "created_at": _as_timestamp,
    "fetched_at": _as_timestamp,
}


def encode_posts(
    posts: DataFrame,
    extra_fields: Sequence[str] = (),
    headers: Sequence[str] = (),
    order: Sequence[str] = (),
) -> DataFrame:
    """Encode each row as a message keyed by id, with the post fields followed by ``extra_fields`` as its JSON value.

    The columns in ``headers`` are sent as message headers, so that a message can be traced to its origin.
    The columns in ``order`` become ``send_order``, the order a topic preserves among messages with the same key.
    """
    post_cols = [
        format_utc(name, zone="Z").alias(name) if name in _TIME_FIELDS else name
        for name in POST_FIELDS
    ]
    payload = to_json(struct(*post_cols, *extra_fields), {"ignoreNullFields": "false"})
    header_cols = [
        column for name in headers for column in (lit(name), col(name).cast("string"))
    ]
    return posts.select(
        col("id").cast("string").cast("binary").alias("msg_key"),
        payload.cast("binary").alias("msg_value"),
        create_map(*header_cols).cast("map<string, string>").alias("headers"),
        *([struct(*order).alias("send_order")] if order else []),
    )


def encode_position() -> Column:
    """Pack a message's partition and offset into a unique, order-preserving integer.

    Supports up to 32,768 partitions with offsets below 2 ** 48. Out-of-range positions fall back to a negative hash.
    """
    partition, offset = map(col, POSITION_FIELDS)
    is_in_range = partition.between(0, 2 ** (63 - _OFFSET_BITS) - 1) & offset.between(
        0, 2**_OFFSET_BITS - 1
    )
    fallback_hash = -1 - shiftrightunsigned(xxhash64(partition, offset), 1)
    return when(is_in_range, shiftleft(partition, _OFFSET_BITS) + offset).otherwise(
        fallback_hash
    )


def header(name: str) -> Column:
    """Extract an integer header written by ``encode_posts`` as a column of the same name."""
    return col("headers")[name].cast("long").alias(name)


def parse_messages(messages: DataFrame) -> DataFrame:
    """Parse each message into post fields and add ``reason``, its first validation error (null if valid)."""
    payload = col("msg_value").cast("string")
    checks = [malformed_reason()]
    for field in POST_FIELDS:
        checks += (
            [invalid_reason(field, nullable=True)]
            if field in _OPTIONAL_FIELDS
            else [missing_reason(field), invalid_reason(field)]
        )
    return parse_json_fields(
        messages, try_validate_utf8(payload), _FIELD_PARSERS
    ).select(*messages.columns, "typed.*", coalesce(*checks).alias("reason"))


def accepted_messages(messages: DataFrame) -> DataFrame:
    """Return the post and ``sent_at`` of each valid message, deduplicated by partition and offset.

    Redeliveries are dropped after decoding, so only the fields that the caller uses are shuffled.
    """
    posts = parse_messages(messages).filter(col("reason").isNull())
    return posts.select(*POSITION_FIELDS, "sent_at", *POST_FIELDS).dropDuplicates(
        list(POSITION_FIELDS)
    )


def rejected_messages(messages: DataFrame) -> DataFrame:
    """Return invalid messages with the rejection reason and raw bytes, deduplicated by partition and offset."""
    rejected = parse_messages(messages).filter(col("reason").isNotNull())
    return rejected.select(*POSITION_FIELDS, "reason", "msg_value").dropDuplicates(
        list(POSITION_FIELDS)
    )


def offset_block() -> Column:
    """Bucket a topic partition's offsets into blocks of at most 65,536 messages."""
    return shiftright("msg_offset", 16)


def partition_progress(messages: DataFrame) -> DataFrame:
    """Report each topic partition's resume offset and its redelivered, missing, late and rejected message counts.

    A message is late if a message with a lower offset has a later ``sent_at``.
    """
    delivery_counts = (
        parse_messages(messages)
        .groupBy(
            *POSITION_FIELDS, "sent_at", col("reason").isNotNull().alias("is_rejected")
        )
        .agg(count("*").alias("deliveries"))
    )
    running_max = RunningAggregate(
        "newest",
        F.max,
        col("sent_at"),
        by=["partition_id"],
        order=["msg_offset"],
        block=offset_block(),
    )
    with_running_max = running_max.add_to(materialize(delivery_counts))
    num_messages = count("*")
    num_deliveries = F.sum("deliveries")
    first_offset = F.min("msg_offset")
    next_offset = F.max("msg_offset") + 1
    return with_running_max.groupBy("partition_id").agg(
        num_deliveries.alias("deliveries"),
        num_messages.alias("messages"),
        (num_deliveries - num_messages).alias("redelivered"),
        first_offset.alias("first_offset"),
        next_offset.alias("next_offset"),
        (next_offset - first_offset - num_messages).alias("missing_offsets"),
        count_if(col("sent_at") < col("newest")).alias("late"),
        count_if("is_rejected").alias("rejected"),
    )
