"""Skew-aware running aggregates."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import first, lit, log1p, rint, signum, struct, when

from threadtone.functions.times import time_bucket
from threadtone.operators.skew import find_hot_keys

_UNBOUNDED_FRAME = (Window.unboundedPreceding, Window.unboundedFollowing)


@dataclass(frozen=True, eq=False)
class RunningAggregate:
    """A running sum, minimum or maximum of ``value``, grouped by ``by`` and stored in the column ``name``.

    A plain window processes each group in a single task, so skewed groups are sub-partitioned by ``block``, which
    must be non-decreasing in ``order``. Only one partial aggregate per block is sorted across the group. Each block
    is then computed independently, seeded with a prefix row holding the aggregate of all preceding blocks. Blocks
    that are still too large, such as a minute with a traffic spike, are split further by ``fine_block``.

    If ``total`` is set, a column with that name holds the aggregate of the whole group.
    """

    name: str
    aggregate: Callable[[Column | str], Column]
    value: Column
    by: Sequence[str]
    order: Sequence[Column | str]
    block: Column
    include_current: bool = True
    total: str | None = None
    fine_block: Column | None = None

    def add_to(self, df: DataFrame, may_drop_copies: bool = False) -> DataFrame:
        """Add the running aggregate, splitting only hot keys into blocks.

        Detecting hot keys triggers a scan, so ``df`` should be cheap to read. Duplicate rows cannot be split across
        blocks; set ``may_drop_copies`` to deduplicate the rows of hot keys instead.
        """
        is_hot = find_hot_keys(df, self.by)
        if is_hot is None:
            return self._add_per_group(df)
        hot_df = self.add_in_blocks(df.filter(is_hot), may_drop_copies)
        return self._add_per_group(df.filter(~is_hot)).unionByName(hot_df)

    def add_in_blocks(self, df: DataFrame, may_drop_copies: bool = False) -> DataFrame:
        """Add the running aggregate, splitting every group into blocks. Use for groups known to be large."""
        blocked_df = self._cut(df)
        blocked_df = blocked_df.distinct() if may_drop_copies else blocked_df
        data_rows = blocked_df.withColumns({"_value": self.value, "_is_row": lit(True)})
        block_window = Window.partitionBy(*self.by).orderBy("_block")
        merged_agg = self.aggregate("_summary")
        prefix_rows = (
            data_rows.groupBy(*self.by, "_block")
            .agg(self.aggregate("_value").alias("_summary"))
            .select(
                *self.by,
                "_block",
                merged_agg.over(
                    block_window.rowsBetween(Window.unboundedPreceding, -1)
                ).alias("_value"),
                merged_agg.over(block_window.rowsBetween(*_UNBOUNDED_FRAME)).alias(
                    "_total"
                ),
                lit(False).alias("_is_row"),
            )
        )
        running_window = self._so_far(
            Window.partitionBy(*self.by, "_block").orderBy("_is_row", *self.order)
        )
        output_cols = {self.name: self.aggregate("_value").over(running_window)}
        if self.total:
            output_cols[self.total] = first("_total").over(running_window)
        return (
            data_rows.unionByName(prefix_rows, allowMissingColumns=True)
            .withColumns(output_cols)
            .filter("_is_row")
            .drop("_block", "_value", "_total", "_is_row")
        )

    def _cut(self, df: DataFrame) -> DataFrame:
        blocked_df = df.withColumn("_block", self.block)
        is_hot_block = (
            None
            if self.fine_block is None
            else find_hot_keys(blocked_df, [*self.by, "_block"])
        )
        if is_hot_block is None:
            return blocked_df
        return blocked_df.withColumn(
            "_block", struct("_block", when(is_hot_block, self.fine_block))
        )

    def _add_per_group(self, df: DataFrame) -> DataFrame:
        group_window = Window.partitionBy(*self.by).orderBy(*self.order)
        output_cols = {
            self.name: self.aggregate(self.value).over(self._so_far(group_window))
        }
        if self.total:
            output_cols[self.total] = self.aggregate(self.value).over(
                group_window.rowsBetween(*_UNBOUNDED_FRAME)
            )
        return df.withColumns(output_cols)

    def _so_far(self, window: WindowSpec) -> WindowSpec:
        return window.rowsBetween(
            Window.unboundedPreceding, 0 if self.include_current else -1
        )


def timestamp_block(timestamp_col: str) -> Column:
    """Return a 10 ms ``fine_block`` key for time ordering. Each block has at most 10,000 distinct timestamps."""
    return time_bucket(timestamp_col, timedelta(milliseconds=10))


def magnitude_block(value: Column, width: float = 0.005) -> Column:
    """Return a log-scale block key for numbers of unknown range, with a relative block width of about ``width``."""
    return rint(signum(value) * log1p(F.abs(value) * 1e9) / width)
