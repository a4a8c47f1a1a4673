"""Exact quantiles for groups of any size.

Spark's ``percentile`` keeps every distinct value of a group in one task's memory. This module uses a coarse
histogram to find the few blocks of values that contain the target ranks, and sorts only the values in those blocks.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, array_contains, ceil, col, floor, struct, when

from threadtone.operators.running import magnitude_block
from threadtone.sources.storage import materialize


def order_statistics(
    counts: DataFrame,
    group_cols: Sequence[str],
    value_col: str,
    ranks_fn: Callable[[Column], list[Column]],
    weight: str,
) -> DataFrame:
    """Return each group's non-null count as ``size`` and its values at ``ranks_fn(size)`` as ``picked``.

    ``counts`` has one row per group and value, with its frequency in ``weight``, so frequent values do not cause skew.
    It is read twice. Ranks are zero-based. Groups that contain only nulls are omitted.
    """
    values = counts.select(
        struct(*group_cols).alias("grp"),
        magnitude_block(col(value_col)).alias("block"),
        col(value_col).alias("value"),
        when(col(value_col).isNull(), 0).otherwise(col(weight)).alias("n"),
    )
    size = col("size")
    n = col("n")
    start_rank = col("before")
    rank_conditions = [
        (start_rank <= rank) & (rank < start_rank + n) for rank in ranks_fn(size)
    ]
    join_key = struct("grp", "block").alias("cell")

    window = Window.partitionBy("grp")
    target_blocks = (
        values.groupBy("grp", "block")
        .agg(F.sum(n).alias("n"))
        .withColumns(
            {
                "before": F.sum(n).over(window.orderBy("block")) - n,
                "size": F.sum(n).over(window),
            }
        )
        .filter(array_contains(array(*rank_conditions), True))
        .select(join_key, "before", "size")
    )
    return (
        values.select(join_key, "*")
        .join(target_blocks, "cell")
        .withColumn(
            "before",
            start_rank
            + F.sum(n).over(Window.partitionBy("grp", "block").orderBy("value"))
            - n,
        )
        .groupBy("grp", "size")
        .agg(
            array(
                *(F.max(when(condition, col("value"))) for condition in rank_conditions)
            ).alias("picked")
        )
        .select("grp.*", "size", "picked")
    )


def exact_quantiles(
    df: DataFrame,
    group_cols: Sequence[str],
    value_col: str,
    quantiles: Mapping[str, float],
    weight: str | None = None,
) -> DataFrame:
    """Compute one column per named quantile q for each group, linearly interpolated at position q * (n - 1).

    If ``df`` already holds materialized value counts, pass the name of its count column as ``weight``.
    """
    counts = df if weight else materialize(df.groupBy(*group_cols, value_col).count())

    def get_ranks(size: Column) -> list[Column]:
        return [
            round_fn((size - 1) * q)
            for q in quantiles.values()
            for round_fn in (floor, ceil)
        ]

    def interpolate(index: int, q: float) -> Column:
        position = (col("size") - 1) * q
        lower = col("picked")[2 * index]
        upper = col("picked")[2 * index + 1]
        return lower + (upper - lower) * (position - floor(position))

    columns = [
        interpolate(index, q).alias(name)
        for index, (name, q) in enumerate(quantiles.items())
    ]
    return order_statistics(
        counts, group_cols, value_col, get_ranks, weight or "count"
    ).select(*group_cols, *columns)
