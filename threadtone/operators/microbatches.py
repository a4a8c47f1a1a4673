"""Split each topic partition into micro-batches that close on a size limit or a timeout.

Each batch starts where the previous one ended, which would normally require a sequential scan of the partition.
However, a batch that crosses into a block of messages can end at only ``batch_size`` positions in it. Each block is
therefore solved for all of those entry points at once, a pass over the per-block summaries selects the actual
entry point, and the blocks then emit their batches in parallel.
"""

from datetime import timedelta

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    expr,
    lit,
    sequence,
    timestamp_micros,
    unix_micros,
    when,
)

from threadtone.functions.times import to_micros
from threadtone.operators.chains import propagate_block_state
from threadtone.operators.messages import offset_block
from threadtone.operators.running import RunningAggregate
from threadtone.sources.storage import materialize

BATCH_SIZE = 100
BATCH_TIMEOUT = timedelta(seconds=5)

_BLOCK_KEY = ["partition_id", "block"]
_SOLVED_BLOCK_SCHEMA = """partition_id bigint, block bigint, offsets array<bigint>, sent array<bigint>, sizes array<int>,
    exits array<int>, counts array<int>"""
_BATCH_SCHEMA = "partition_id bigint, batch_no bigint, opened bigint, first_offset bigint, last_offset bigint, size int"


def assign_batches(
    messages: DataFrame,
    batch_size: int = BATCH_SIZE,
    timeout: timedelta = BATCH_TIMEOUT,
    block_rows: int = 50_000,
) -> DataFrame:
    """Return one row per batch of ``messages``, which must be unique by partition and offset.

    In offset order, a message is added to the current batch unless the batch is full or the message was sent
    ``timeout`` or more after the batch's first message.
    """
    if not 0 < batch_size <= block_rows:
        raise ValueError("size must be positive and at most block_rows")
    send_times = materialize(
        messages.select(
            "partition_id", "msg_offset", unix_micros("sent_at").alias("sent")
        )
    )
    row_num = RunningAggregate(
        "no",
        F.sum,
        lit(1),
        by=["partition_id"],
        order=["msg_offset"],
        block=offset_block(),
    )
    numbered = row_num.add_to(send_times)

    # Overlap each block with the first messages of the next, since its last batch may end there.
    block_index = expr(f"(no - 1) div {block_rows}")
    is_overlap = (block_index > 0) & ((col("no") - 1) % block_rows < batch_size)
    blocks = numbered.withColumn(
        "block", explode(sequence(block_index - is_overlap.cast("long"), block_index))
    )
    timeout_micros = to_micros(timeout)
    solved = materialize(
        blocks.groupBy(*_BLOCK_KEY).applyInPandas(
            lambda block: _solve_block(block, batch_size, timeout_micros, block_rows),
            _SOLVED_BLOCK_SCHEMA,
        )
    )
    return (
        solved.groupBy(*_BLOCK_KEY)
        .cogroup(propagate_block_state(solved, "partition_id").groupBy(*_BLOCK_KEY))
        .applyInPandas(_emit_batches, _BATCH_SCHEMA)
        .select(
            "partition_id",
            "batch_no",
            timestamp_micros("opened").alias("opened_at"),
            "first_offset",
            "last_offset",
            col("size").alias("batch_size"),
            when(col("size") == batch_size, "size")
            .otherwise("timeout")
            .alias("closed_by"),
        )
    )


def with_batch_numbers(messages: DataFrame) -> DataFrame:
    """Add the per-partition ``batch_no`` from ``assign_batches`` to ``messages``, which must be materialized."""
    starts = assign_batches(messages).select(
        "partition_id", col("first_offset").alias("msg_offset"), "batch_no"
    )
    forward_fill = RunningAggregate(
        "batch_no",
        F.max,
        col("batch_no"),
        ["partition_id"],
        ["msg_offset"],
        offset_block(),
    )
    return forward_fill.add_to(
        materialize(messages.join(starts, ["partition_id", "msg_offset"], "left"))
    )


def _solve_block(
    block: pd.DataFrame, batch_size: int, timeout_micros: int, block_rows: int
) -> pd.DataFrame:
    """For each possible entry point, compute how many batches start in the block and the next block's entry point."""
    block = block.sort_values("no")
    send_times = block["sent"].to_numpy()
    num_rows = min(len(send_times), block_rows)

    # Compute the size of the batch that would start at each message.
    sizes = np.ones(num_rows, dtype=np.int32)
    open_starts = np.arange(num_rows)
    for step in range(1, batch_size):
        open_starts = open_starts[open_starts + step < len(send_times)]
        open_starts = open_starts[
            send_times[open_starts + step] < send_times[open_starts] + timeout_micros
        ]
        sizes[open_starts] += 1

    # Pointer doubling; positions past the end of the block point to themselves.
    next_start = np.concatenate(
        [np.arange(num_rows) + sizes, np.arange(num_rows, num_rows + batch_size)]
    )
    batch_counts = (np.arange(num_rows + batch_size) < num_rows).astype(np.int32)
    while (next_start[:batch_size] < num_rows).any():
        next_start, batch_counts = (
            next_start[next_start],
            batch_counts + batch_counts[next_start],
        )

    array_cols = {
        "offsets": block["msg_offset"].to_numpy(),
        "sent": send_times,
        "sizes": sizes,
        "exits": (next_start[:batch_size] - num_rows).astype(np.int32),
        "counts": batch_counts[:batch_size],
    }
    return pd.DataFrame([{**block[_BLOCK_KEY].iloc[0], **array_cols}])


def _emit_batches(solved: pd.DataFrame, entries: pd.DataFrame) -> pd.DataFrame:
    block = solved.iloc[0]
    entry_state = entries.iloc[0]
    sizes = block["sizes"].tolist()
    position = int(entry_state["entry"])
    batch_starts = []
    while position < len(sizes):
        batch_starts.append(position)
        position += sizes[position]
    start_indices = np.array(batch_starts, dtype=np.int64)
    return pd.DataFrame(
        {
            "partition_id": block["partition_id"],
            "batch_no": entry_state["count_before"] + 1 + np.arange(len(start_indices)),
            "opened": block["sent"][start_indices],
            "first_offset": block["offsets"][start_indices],
            "last_offset": block["offsets"][
                start_indices + block["sizes"][start_indices] - 1
            ],
            "size": block["sizes"][start_indices],
        }
    )
