"""Join optimizations for skewed keys and inputs of very different sizes."""

from collections.abc import Sequence
from functools import reduce
from itertools import pairwise
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    explode,
    expr,
    lit,
    pmod,
    sequence,
    shiftright,
    when,
)

# Session config: the row count at which a key is considered hot and is distributed across multiple tasks.
HOT_KEY_ROWS_CONF = "spark.threadtone.hotKeyRows"

_DEFAULT_HOT_KEY_ROWS = 50_000
_SAMPLE_ROWS_PER_HOT_KEY = 100
_MAX_HOT_KEYS = 10_000

# A lookup reads at most _MAX_RANGES key ranges, merged from at most _MAX_CELLS key buckets.
_MAX_RANGES = 32
_MAX_CELLS = 4096


def get_hot_key_threshold(df: DataFrame) -> int:
    """Return the value of ``HOT_KEY_ROWS_CONF`` in the DataFrame's Spark session."""
    return int(df.sparkSession.conf.get(HOT_KEY_ROWS_CONF, str(_DEFAULT_HOT_KEY_ROWS)))


def find_hot_keys(df: DataFrame, key_cols: Sequence[str]) -> Column | None:
    """Return a predicate on ``key_cols`` that matches the hot keys in ``df``, or None if there are none.

    Key frequencies are estimated from a sample. The predicate only selects between two equivalent execution
    strategies, so a misclassified key affects performance but not correctness. If there are more than
    ``_MAX_HOT_KEYS`` hot keys, the predicate matches every key.
    """
    threshold = get_hot_key_threshold(df)
    fraction = min(1.0, _SAMPLE_ROWS_PER_HOT_KEY / threshold)
    hash_expr = (
        "xxhash64(" + ", ".join(f"cast(`{name}` as string)" for name in key_cols) + ")"
    )
    key_counts = (
        df.select(*key_cols)
        .sample(fraction, seed=0)
        .groupBy(expr(hash_expr).alias("digest"))
        .count()
    )
    hot_keys = (
        key_counts.filter(col("count") >= threshold * fraction)
        .orderBy(desc("count"))
        .take(_MAX_HOT_KEYS + 1)
    )
    if not hot_keys:
        return None
    if len(hot_keys) > _MAX_HOT_KEYS:
        return lit(True)
    return expr(f"{hash_expr} in ({', '.join(str(row.digest) for row in hot_keys)})")


def salted_lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    join_keys: Sequence[str],
    spread_by: Column | str,
    how: str = "left",
) -> DataFrame:
    """Join ``df`` to ``lookup_df``, which must have at most one row per join key.

    Hot keys are salted with a hash of ``spread_by``, and only their lookup rows are replicated. Adaptive query
    execution cannot handle this skew when the join shares its shuffle with an aggregation on the join key.
    """
    is_hot = find_hot_keys(df, join_keys)
    if is_hot is None:
        return df.join(lookup_df, list(join_keys), how)
    num_salts = when(is_hot, df.sparkSession.sparkContext.defaultParallelism).otherwise(
        1
    )
    salted_df = df.withColumn("salt", pmod(F.hash(spread_by), num_salts))
    replicated_df = lookup_df.withColumn(
        "salt", explode(sequence(lit(0), num_salts - 1))
    )
    return salted_df.join(replicated_df, [*join_keys, "salt"], how).drop("salt")


def build_range_filter(keys_df: DataFrame, key_col: str) -> Column:
    """Build a predicate from a few ranges that cover every value of the integer column ``key_col`` in ``keys_df``.

    Predicate pushdown skips the Parquet files and pages outside these ranges. Ranges are split at the largest gaps,
    so an outlier such as an old id or a late-arriving row does not force a scan of everything in between.
    """
    for bits in range(4, 64, 8):
        buckets = (
            keys_df.dropna(subset=key_col)
            .groupBy(shiftright(key_col, bits))
            .agg(F.min(key_col), F.max(key_col))
        )
        bounds = [
            (low, high)
            for _, low, high in buckets.orderBy(buckets[1]).take(_MAX_CELLS + 1)
        ]
        if len(bounds) <= _MAX_CELLS:
            break
    indices_by_gap = sorted(
        range(1, len(bounds)), key=lambda i: bounds[i - 1][1] - bounds[i][0]
    )
    split_points = sorted({0, *indices_by_gap[: _MAX_RANGES - 1], len(bounds)})
    ranges = (
        col(key_col).between(bounds[start][0], bounds[end - 1][1])
        for start, end in pairwise(split_points)
    )
    return reduce(or_, ranges, lit(False))


def filter_by_keys(
    df: DataFrame,
    keys_df: DataFrame,
    join_keys: Sequence[str],
    spread_by: str | None = None,
) -> DataFrame:
    """Semi-join the large table ``df`` to the materialized ``keys_df`` on ``join_keys``.

    Only files that overlap the requested values of the last join key are read. If ``keys_df`` is below Spark's
    broadcast threshold, ``df`` is not shuffled either. If ``df`` may have many rows per key, pass a column to salt
    by as ``spread_by``.
    """
    pruned_df = df.filter(build_range_filter(keys_df, join_keys[-1]))
    keys = keys_df.select(*join_keys).distinct()
    if spread_by:
        return salted_lookup_join(pruned_df, keys, join_keys, spread_by, "left_semi")
    return pruned_df.join(keys, list(join_keys), "left_semi")
