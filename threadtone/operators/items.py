"""Parse raw responses from the item source into posts."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import btrim, coalesce, col, lit, timestamp_seconds, when

from threadtone.functions.strict_json import as_integer, as_string
from threadtone.operators.validation import (
    invalid_reason,
    malformed_reason,
    missing_reason,
    parse_json_fields,
)
from threadtone.schemas import POST_FIELDS

# 9999-12-31T23:59:59Z. Timestamps sent in milliseconds exceed this bound.
_LAST_EPOCH_SECOND = 253_402_300_799


def _as_epoch_time(member: Column) -> Column:
    seconds = as_integer(member)
    return when(seconds.between(0, _LAST_EPOCH_SECOND), timestamp_seconds(seconds))


_FIELD_PARSERS = {
    "id": as_integer,
    "time": _as_epoch_time,
    "title": as_string,
    "text": as_string,
    "url": as_string,
    "by": as_string,
    "score": as_integer,
    "descendants": as_integer,
}


def fetch_succeeded() -> Column:
    """Return whether the source responded with HTTP 200. Timeouts have a null status and count as failures."""
    return col("http_status").eqNullSafe(200)


def parse_items(fetches: DataFrame) -> DataFrame:
    """Parse each fetch into post fields and add ``reason``, its first validation error (null if valid)."""
    reason = coalesce(
        when(~fetch_succeeded(), "http_error"),
        when(btrim("body", lit(" \t\r\n")) == "null", "not_found"),
        malformed_reason(),
        missing_reason("id"),
        missing_reason("time"),
        *(
            invalid_reason(field, nullable=field in ("text", "url"))
            for field in _FIELD_PARSERS
        ),
    )
    return parse_json_fields(fetches, col("body"), _FIELD_PARSERS).select(
        *fetches.columns,
        reason.alias("reason"),
        "typed.id",
        coalesce("typed.title", lit("")).alias("title"),
        "typed.text",
        "typed.url",
        coalesce("typed.by", lit("")).alias("author"),
        coalesce("typed.score", lit(0)).alias("score"),
        coalesce("typed.descendants", lit(0)).alias("num_comments"),
        col("typed.time").alias("created_at"),
    )


def accepted_items(fetches: DataFrame) -> DataFrame:
    """Return the post from each valid fetch, with its ``fetch_id`` and the requested ``item_id``."""
    return (
        parse_items(fetches)
        .filter(col("reason").isNull())
        .select("fetch_id", "item_id", *POST_FIELDS)
    )


def rejected_items(fetches: DataFrame) -> DataFrame:
    """Return failed, not-found and invalid responses, with the rejection reason and raw body for inspection."""
    return (
        parse_items(fetches)
        .filter(col("reason").isNotNull())
        .select("fetch_id", "item_id", "reason", "body")
    )
