"""Propagate a small state across the blocks of a long sequence without scanning individual rows."""

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame


def propagate_block_state(summaries: DataFrame, key_col: str) -> DataFrame:
    """Compute each block's initial state (``entry``) and the output row count of prior blocks (``count_before``).

    ``summaries`` has one row per sequence (``key_col``) and ``block``, numbered consecutively from 0. The ``exits``
    and ``counts`` arrays map each possible initial state to the block's final state and output row count. Every
    sequence starts in state 0. Summaries are streamed in order and are not retained in memory.
    """

    def apply_transitions(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        state = count = 0
        for batch in batches:
            initial_states = []
            for sequence_id, block, final_states, counts in batch.itertuples(
                index=False
            ):
                if block == 0:
                    state = count = 0
                initial_states.append((sequence_id, block, state, count))
                state, count = int(final_states[state]), count + int(counts[state])
            yield pd.DataFrame(
                initial_states, columns=[key_col, "block", "entry", "count_before"]
            )

    return (
        summaries.select(key_col, "block", "exits", "counts")
        .repartition(key_col)
        .sortWithinPartitions(key_col, "block")
        .mapInPandas(
            apply_transitions,
            f"{key_col} bigint, block bigint, entry int, count_before bigint",
        )
    )
