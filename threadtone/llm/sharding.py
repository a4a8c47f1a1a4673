"""Range-partition a table into shards of nearly equal byte size using histogram sort (Kale and Krishnan, 1993).

The splitter search reads only keys and sizes. Full rows are shuffled once.
"""

from bisect import bisect_right
from collections import Counter
from collections.abc import Sequence
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    get,
    greatest,
    lit,
    octet_length,
    row_number,
    shiftleft,
    shiftright,
    shiftrightunsigned,
    xxhash64,
)

from threadtone.llm.frames import (
    count_below,
    long_array,
    get_shuffle_partitions,
    unique_column_names,
)
from threadtone.sources.storage import materialize, scratch_scope, write_parquet

_PROBES_PER_SPLITTER = 32
_ID_BITS = 20
_ID_BYTES = 8


class Splitter(NamedTuple):
    """A range's inclusive upper bound and the exact cumulative row count. ``key`` is None if the count is 0."""

    key: int | None
    rows: int


def stored_size(text: Column | str = "text") -> Column:
    """Return the text's UTF-8 byte length (0 if null) plus eight bytes for its id."""
    return coalesce(octet_length(text), lit(0)).cast("long") + _ID_BYTES


def shard_documents(
    docs: DataFrame, n_shards: int, tolerance: float = 0.002
) -> DataFrame:
    """Run ``assign_shards`` by ``stored_size``, in a pseudorandom order that keeps identical texts adjacent.

    Duplicates share a shard unless their total size exceeds both the tolerance and the largest document. In that case
    they are split by ``doc_id``, so even a text that makes up a third of the corpus does not skew the shards.
    """
    text_hash_prefix = shiftleft(shiftright(xxhash64("text"), _ID_BITS), _ID_BITS)
    key = text_hash_prefix + shiftrightunsigned(xxhash64("doc_id"), 64 - _ID_BITS)
    return assign_shards(
        docs,
        n_shards,
        key,
        stored_size(),
        tolerance,
        ties=["doc_id"],
        group_bits=_ID_BITS,
    )


def assign_shards(
    df: DataFrame,
    n_shards: int,
    key: Column,
    size: Column,
    tolerance: float = 0.002,
    ties: Sequence[str] = (),
    group_bits: int = 0,
) -> DataFrame:
    """Add zero-based ``shard`` and ``slot`` (row number within the shard) columns, ordered by the integer ``key``.

    Each shard boundary is within ``tolerance`` (a fraction of the shard's byte size) of its target, or else at the
    nearest key boundary. Keys that differ only in their lowest ``group_bits`` bits are split up only if their total
    size exceeds the largest row. Rows with equal keys share a shard and are ordered by the ``ties`` columns.

    Null keys sort first and null sizes count as 0. With fewer keys than shards, some shards are empty. Existing
    ``shard`` and ``slot`` columns are overwritten.
    """
    if n_shards < 1:
        raise ValueError("there must be at least one shard")
    key = coalesce(key.cast("long"), lit(-(2**63)))
    # A shard may be far too large for one task, so shuffle and number its rows as several ranges.
    ranges_per_shard = -(-4 * get_shuffle_partitions(df.sparkSession) // n_shards)
    with scratch_scope():
        key_sizes = materialize(
            df.select(
                key.alias("key"), greatest(size.cast("long"), lit(0)).alias("size")
            )
        )
        splitters = find_splitters(
            key_sizes, n_shards, ranges_per_shard, tolerance, group_bits
        )
    upper_bounds = [splitter.key for splitter in splitters if splitter.key is not None]
    row_offsets = [0, *(splitter.rows for splitter in splitters)]
    slot_offsets = [
        offset - row_offsets[index - index % ranges_per_shard]
        for index, offset in enumerate(row_offsets)
    ]

    key_col, range_col = unique_column_names(df, "key", "range")
    n_empty_ranges = len(splitters) - len(upper_bounds)
    row_index = (
        row_number().over(Window.partitionBy(range_col).orderBy(key_col, *ties)) - 1
    )
    return (
        df.withColumn(key_col, key)
        .withColumn(
            range_col,
            count_below(long_array(upper_bounds), col(key_col)) + n_empty_ranges,
        )
        .withColumns(
            {
                "shard": (col(range_col) / ranges_per_shard).cast("int"),
                "slot": get(long_array(slot_offsets), col(range_col)) + row_index,
            }
        )
        .drop(key_col, range_col)
    )


def write_shards(sharded_df: DataFrame, path: str) -> None:
    """Write Parquet partitioned by ``shard``, with each file sorted by ``slot``, without another shuffle."""
    write_parquet(
        sharded_df.sortWithinPartitions("shard", "slot"), path, folders=["shard"]
    )


def find_splitters(
    df: DataFrame, n_shards: int, n_ranges: int, tolerance: float, group_bits: int = 0
) -> list[Splitter]:
    """Find the splitters that divide ``df`` (``key``, ``size``) into ``n_shards * n_ranges`` balanced ranges.

    Each pass sums the bytes between candidate boundaries. If no boundary is close enough to a splitter's target, the
    bucket containing the target is subdivided with new probes. Splitters inside a shard may be off by up to a quarter
    of a range.
    """
    boundaries, n_parts = set(), n_shards * n_ranges
    while True:
        buckets = _histogram(df, sorted(boundaries))
        if not buckets:
            return [Splitter(None, 0)] * (n_parts - 1)
        byte_offsets = [0, *accumulate(bucket.bytes for bucket in buckets)]
        row_offsets = [0, *accumulate(bucket.rows for bucket in buckets)]
        total_bytes = byte_offsets[-1]
        max_row_bytes = max(bucket.largest for bucket in buckets)
        splitters = []
        boundaries = set()
        probe_counts = Counter()
        for part in range(1, n_parts):
            target = total_bytes * part / n_parts
            max_error = (
                total_bytes / n_parts / 4
                if part % n_ranges
                else total_bytes / n_shards * tolerance
            )
            index = min(bisect_right(byte_offsets, target), len(buckets)) - 1
            split_index = min(
                index, index + 1, key=lambda edge: abs(byte_offsets[edge] - target)
            )
            bucket = buckets[index]
            splitters.append(
                Splitter(
                    buckets[split_index - 1].high if split_index else None,
                    row_offsets[split_index],
                )
            )
            boundaries.update(
                neighbour.high for neighbour in buckets[max(index - 1, 0) : index + 1]
            )
            is_small_group = (
                bucket.low >> group_bits == bucket.high >> group_bits
                and bucket.bytes <= max_row_bytes
            )
            if (
                abs(byte_offsets[split_index] - target) > max_error
                and bucket.low < bucket.high
                and not is_small_group
            ):
                probe_counts[bucket.low, bucket.high] += _PROBES_PER_SPLITTER
        if not probe_counts:
            return splitters
        for (low, high), n_probes in probe_counts.items():
            boundaries.update(_candidate_boundaries(low, high, n_probes, group_bits))


def _candidate_boundaries(low: int, high: int, count: int, group_bits: int) -> set[int]:
    """Return evenly spaced keys from ``low`` up to ``high``, rounded up to group ends if there are several groups."""
    group_mask = 0 if low >> group_bits == high >> group_bits else (1 << group_bits) - 1
    return {(low + (high - low) * step // count) | group_mask for step in range(count)}


def _histogram(df: DataFrame, boundaries: Sequence[int]) -> list[Row]:
    """Collect exact statistics for each non-empty bucket, in key order.

    Boundaries are inclusive upper bounds. Keys above the last boundary form one more bucket.
    """
    bucket_stats = df.groupBy(
        count_below(long_array(boundaries), col("key")).alias("bucket")
    ).agg(
        F.min("key").alias("low"),
        F.max("key").alias("high"),
        F.count("*").alias("rows"),
        F.sum("size").alias("bytes"),
        F.max("size").alias("largest"),
    )
    return sorted(bucket_stats.collect())
