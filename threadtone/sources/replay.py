"""Replay historical data to a streaming job in time order to simulate live input."""

import json
import math
from collections.abc import Iterator, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    from_json,
    lit,
    lpad,
    size,
    unix_micros,
    xxhash64,
)

from threadtone.sources import storage

_MAX_SLICES = 600
_SAMPLE_ROWS = 10 * _MAX_SLICES


def replay_in_slices(
    df: DataFrame,
    order_by: Sequence[str],
    landing_dir: str,
    min_slices: int = 3,
    slice_rows: int = 1_000_000_000,
) -> Iterator[None]:
    """Publish ``df`` unchanged to ``landing_dir``, one slice per iteration.

    ``order_by`` is a timestamp column followed by integer tie-breakers, so rows with equal timestamps can span slices.
    """
    spark = df.sparkSession
    slice_no = assign_slice_number(
        df,
        order_by,
        min(max(min_slices, math.ceil(df.count() / slice_rows)), _MAX_SLICES),
    )
    staging_dir = f"{landing_dir}/_waiting"
    df.withColumn("slice", lpad(slice_no.cast("string"), 3, "0")).write.partitionBy(
        "slice"
    ).parquet(staging_dir)
    for name in storage.children(spark, staging_dir):
        if name.startswith("slice="):
            storage.publish(
                spark,
                f"{staging_dir}/{name}",
                f"{landing_dir}/{name.replace('=', '-')}",
            )
            yield


def assign_slice_number(
    df: DataFrame, order_by: Sequence[str], num_slices: int
) -> Column:
    """Assign each row to one of ``num_slices`` ranges of roughly equal size. The boundaries are deterministic."""
    sort_cols = [
        unix_micros(order_by[0]),
        *(coalesce(col(name).cast("long"), lit(0)) for name in order_by[1:]),
    ]
    sort_keys = df.select(array(*sort_cols).alias("place")).distinct()
    sample = sorted(
        sort_keys.orderBy(xxhash64("place"))
        .limit(_SAMPLE_ROWS)
        .toArrow()["place"]
        .to_pylist()
    )
    lower_bounds = (
        [sample[i * len(sample) // num_slices] for i in range(1, num_slices)]
        if sample
        else []
    )
    bounds_col = from_json(lit(json.dumps(lower_bounds)), "array<array<bigint>>")
    return size(F.filter(bounds_col, lambda bound: bound <= array(*sort_cols)))
