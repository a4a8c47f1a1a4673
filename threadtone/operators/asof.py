"""As-of join: match each request to the latest history row at or before its timestamp."""

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct, xxhash64

from threadtone.functions.times import DAY, MINUTE, time_bucket
from threadtone.operators.running import RunningAggregate, timestamp_block
from threadtone.operators.skew import find_hot_keys, salted_lookup_join
from threadtone.sources.storage import materialize


def asof_join(
    requests: DataFrame,
    history: DataFrame,
    output_col: str,
    *,
    key: Sequence[str],
    at: str,
    order: Sequence[str]
) -> DataFrame:
    """Add a struct ``output_col`` to ``requests`` with the matching ``history`` row, or null if there is none.

    ``order`` is the history's timestamp column followed by its tie-breakers. The match is the last row in that order
    with the request's ``key`` and a timestamp no later than ``at``. Null keys never match, and an empty ``key``
    joins on time alone.

    Both sides are unioned and sorted by time, which avoids a many-to-many join of requests and history rows.
    """
    payload_cols = [
        *order,
        *(column for column in history.columns if column not in (*key, *order)),
    ]
    versions = history.dropna(subset=[*key, order[0]]).select(
        *key, col(order[0]).alias(at), struct(*payload_cols).alias(output_col)
    )
    return (
        _asof_join_skew_aware(requests, versions, output_col, key, at)
        if key
        else _asof_join_by_day(requests, versions, output_col, at)
    )


def _asof_join_by_day(
    requests: DataFrame, versions: DataFrame, output_col: str, at: str
) -> DataFrame:
    """Use the day as a synthetic join key, forward-filling each day's last version through the next day with one."""
    day = time_bucket(at, DAY)
    dated_versions = materialize(versions.withColumn("_day", day))
    dated_requests = requests.withColumn("_day", day)
    # Safe to collect: there are at most two rows per calendar day.
    days = sorted(
        dated_versions.select("_day", lit(True))
        .union(dated_requests.select("_day", lit(False)))
        .distinct()
        .collect()
    )
    mapping_rows, source_day = [], None
    for day_index, has_versions in days:
        if has_versions:
            source_day = day_index
        else:
            mapping_rows.append({"_day": source_day, "_into": day_index})
    day_mapping = pa.Table.from_pylist(
        mapping_rows, pa.schema({"_day": pa.int64(), "_into": pa.int64()})
    )
    latest_per_day = dated_versions.groupBy("_day").agg(
        F.max(at).alias(at), F.max(output_col).alias(output_col)
    )
    forward_filled = latest_per_day.join(
        requests.sparkSession.createDataFrame(day_mapping), "_day"
    ).select(at, output_col, "_into")
    return _asof_join_skew_aware(
        dated_requests, dated_versions.union(forward_filled), output_col, ["_day"], at
    ).drop("_day")


def _asof_join_skew_aware(
    requests: DataFrame,
    versions: DataFrame,
    output_col: str,
    key: Sequence[str],
    at: str,
) -> DataFrame:
    is_hot = find_hot_keys(requests.select(*key).union(versions.select(*key)), key)
    if is_hot is None:
        return _asof_join_by_key(requests, versions, output_col, key, at)
    non_skewed = _asof_join_by_key(
        requests.filter(~is_hot), versions.filter(~is_hot), output_col, key, at
    )
    return non_skewed.unionByName(
        _asof_join_hot_keys(
            requests.filter(is_hot), versions.filter(is_hot), output_col, key, at
        )
    )


def _asof_join_by_key(
    requests: DataFrame,
    versions: DataFrame,
    output_col: str,
    key: Sequence[str],
    at: str,
) -> DataFrame:
    """Run the as-of join with a single shuffle. Each key's rows must fit in one task."""
    timeline = versions.withColumn("_is_request", lit(False)).unionByName(
        requests.withColumn("_is_request", lit(True)), allowMissingColumns=True
    )
    window = (
        Window.partitionBy(*key)
        .orderBy(at, "_is_request")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        timeline.withColumn(output_col, F.max(output_col).over(window))
        .filter("_is_request")
        .select(*requests.columns, output_col)
    )


def _asof_join_hot_keys(
    requests: DataFrame,
    versions: DataFrame,
    output_col: str,
    key: Sequence[str],
    at: str,
) -> DataFrame:
    """Resolve each hot key's distinct timestamps once, in one-minute blocks, and join the matches to the requests."""
    timestamps = (
        versions.unionByName(
            requests.select(*key, at, lit(True).alias("_asked")),
            allowMissingColumns=True,
        )
        .groupBy(*key, at)
        .agg(F.max(output_col).alias(output_col), F.max("_asked").alias("_asked"))
    )
    running_max = RunningAggregate(
        output_col,
        F.max,
        col(output_col),
        key,
        [at],
        time_bucket(at, MINUTE),
        fine_block=timestamp_block(at),
    )
    matches = running_max.add_in_blocks(materialize(timestamps)).filter("_asked")
    salted = requests.withColumn("_row_hash", xxhash64(*requests.columns))
    return salted_lookup_join(
        salted, matches, [*key, at], spread_by="_row_hash"
    ).select(*requests.columns, output_col)
