"""Shared DataFrame and column helpers. None of them runs Python on executors."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    broadcast,
    call_function,
    get,
    lit,
    log2,
    sequence,
    shiftrightunsigned,
    split,
    when,
    xxhash64,
)

from threadtone.operators.skew import salted_lookup_join
from threadtone.sources.storage import materialize

# About 100 MB as a hash table, assuming a few numeric columns per row.
MAX_BROADCAST_ROWS = 1_000_000


@dataclass(frozen=True)
class SideTable:
    """A materialized lookup table and its row count. Rows should be narrow, with only a few per join key."""

    rows: DataFrame
    size: int

    @classmethod
    def store(cls, df: DataFrame) -> "SideTable":
        """Materialize ``df`` to shared storage and count its rows."""
        materialized_df = materialize(df)
        return cls(materialized_df, materialized_df.count())

    def join_to(
        self, large: DataFrame, key: str, spread_by: str, how: str = "inner"
    ) -> DataFrame:
        """Join to ``large``, broadcasting this table if it is small and otherwise salting hot keys by ``spread_by``."""
        if self.size <= MAX_BROADCAST_ROWS:
            return large.join(broadcast(self.rows), key, how)
        return salted_lookup_join(large, self.rows, [key], spread_by, how)


def unique_column_names(df: DataFrame, *names: str) -> list[str]:
    """Prefix temporary column ``names`` with enough underscores to avoid collisions with the columns of ``df``."""
    prefix_length = 1 + max(
        (len(name) - len(name.lstrip("_")) for name in df.columns), default=0
    )
    return ["_" * prefix_length + name for name in names]


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's shuffle partition count, with a minimum of one partition per core."""
    return max(
        int(spark.conf.get("spark.sql.shuffle.partitions")),
        spark.sparkContext.defaultParallelism,
    )


def long_array(values: Sequence[int]) -> Column:
    """Build a constant ``array<long>`` column. Values are sent to the JVM as one string to avoid a call per element."""
    return (split(lit(",".join(map(str, values))), ",") if values else array()).cast(
        "array<long>"
    )


def count_below(sorted_array: Column, value: Column, inclusive: bool = False) -> Column:
    """Count the elements of an ascending array below ``value`` (or equal, if ``inclusive``) using binary search.

    Both expressions are evaluated at every step, so they should be column references, literals or lambda variables.
    """

    def search_step(count: Column, bit: Column) -> Column:
        candidate = count + call_function("shiftleft", lit(1), bit)
        pivot = get(sorted_array, candidate - 1)
        return when(
            pivot <= value if inclusive else pivot < value, candidate
        ).otherwise(count)

    top_bit = log2(F.size(sorted_array) + 1).cast("int")
    return aggregate(sequence(top_bit, lit(0), lit(-1)), lit(0), search_step)


def deterministic_uniform(*columns: Column | str, seed: int = 0) -> Column:
    """Hash ``columns`` and ``seed`` to a pseudorandom value in [0, 1) that is stable across task retries."""
    return shiftrightunsigned(xxhash64(lit(seed), *columns), 11) / 2.0**53
