"""Deduplicate to one row per key. Partial aggregation reduces a hot key to one row per task before the shuffle."""

from collections.abc import Callable, Sequence
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import max_by, min_by, struct, unix_micros

from threadtone.functions.times import EPOCH


def _select_row_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    agg_fn: Callable[..., Column],
) -> DataFrame:
    value_cols = [name for name in df.columns if name not in keys]
    deduplicated = df.groupBy(*keys).agg(
        agg_fn(struct(*value_cols), struct(*order_by)).alias("picked")
    )
    return deduplicated.select(
        *(name if name in keys else f"picked.{name}" for name in df.columns)
    )


def last_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the last row per key, ordered by ``order_by``. Select only the needed columns beforehand."""
    return _select_row_per_key(df, keys, order_by, max_by)


def first_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the first row per key, ordered by ``order_by``. Select only the needed columns beforehand."""
    return _select_row_per_key(df, keys, order_by, min_by)


def get_latest_snapshots(archive: DataFrame, *columns: Column | str) -> DataFrame:
    """Return ``id`` and ``columns`` from the most recently fetched archive row of each post."""
    order_by = ["fetched_at", "row_id"]
    return last_per_key(
        archive.select("id", *order_by, *columns), ["id"], order_by
    ).drop(*order_by)


def get_max_timestamp(df: DataFrame, timestamp_col: str) -> datetime | None:
    """Return the maximum of a timestamp column as a timezone-aware datetime, or None if it has no values."""
    max_micros = df.agg(F.max(unix_micros(timestamp_col))).first()[0]
    return None if max_micros is None else EPOCH + timedelta(microseconds=max_micros)
