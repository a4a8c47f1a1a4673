"""Deduplicate the ids of each feed using a size-bounded LRU cache of seen ids.

When a poll grows its feed's cache beyond ``limit`` ids, the cache is trimmed to the ``keep`` most recently seen. An
id that stays in the feed, such as a pinned post, is never evicted. An evicted id that reappears is emitted again.

The cache is always a prefix of the recency ranking of all ids, and eviction does not change that ranking. An id is
cached if its rank is less than the cache size, so the size is the only state. Blocks of polls are evaluated in
parallel for every possible initial size, and the actual size is then propagated from block to block.
"""

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    collect_list,
    concat,
    flatten,
    posexplode,
    sort_array,
    struct,
    timestamp_micros,
    unix_micros,
)

from threadtone.operators.chains import propagate_block_state
from threadtone.operators.intake import BLOCK_IDS, BLOCK_KEY, split_into_blocks
from threadtone.sources.storage import materialize

MEMORY_LIMIT = 10_000
MEMORY_TRIM_SIZE = 5_000

_POLL_SCHEMA = "feed_id bigint, block bigint, place bigint, poll_id bigint, polled bigint, ids array<bigint>"
_SOLVED_SCHEMA = (
    f"{_POLL_SCHEMA}, ranks array<int>, exits array<int>, counts array<int>"
)
_EMITTED_SCHEMA = f"{_POLL_SCHEMA}, emitted_before bigint, memory_size int"


def emit_new_ids(
    polls: DataFrame,
    limit: int = MEMORY_LIMIT,
    keep: int = MEMORY_TRIM_SIZE,
    ids_per_block: int = BLOCK_IDS,
) -> DataFrame:
    """Return one row per emitted id, numbered within its feed by ``emit_no``.

    ``is_repeat`` flags an id that is re-emitted after eviction, and ``memory_size`` is the cache size after the poll.
    """
    if not 0 < keep <= limit:
        raise ValueError("keep must be positive and at most limit")
    blocks = split_into_blocks(polls, ids_per_block)
    solved_blocks = materialize(
        blocks.select(
            *BLOCK_KEY,
            "place",
            "poll_id",
            unix_micros("polled_at").alias("polled"),
            "ids",
        )
        .groupBy(*BLOCK_KEY)
        .cogroup(_initial_recency_rankings(blocks, limit).groupBy(*BLOCK_KEY))
        .applyInPandas(
            lambda block, initial_ranking: _solve_block(
                block, initial_ranking, limit, keep
            ),
            _SOLVED_SCHEMA,
        )
    )
    initial_states = propagate_block_state(
        solved_blocks.dropna(subset="exits"), "feed_id"
    )
    emit_no = (col("emitted_before") + col("position") + 1).alias("emit_no")
    is_repeat = col("place") > F.min("place").over(
        Window.partitionBy("feed_id", "item_id")
    )
    return (
        solved_blocks.drop("exits", "counts")
        .groupBy(*BLOCK_KEY)
        .cogroup(initial_states.groupBy(*BLOCK_KEY))
        .applyInPandas(
            lambda block, initial_state: _emit_block(block, initial_state, limit, keep),
            _EMITTED_SCHEMA,
        )
        .select("*", posexplode("ids").alias("position", "item_id"))
        .withColumns({"polled_at": timestamp_micros("polled"), "is_repeat": is_repeat})
        .select(
            "feed_id",
            emit_no,
            "item_id",
            "poll_id",
            "polled_at",
            "is_repeat",
            "memory_size",
        )
    )


def _initial_recency_rankings(blocks: DataFrame, limit: int) -> DataFrame:
    """Return the last ``limit`` distinct ids seen before each block except the first, most recent first.

    The previous block usually has enough ids. If not, each iteration doubles the number of lookback blocks.
    """

    def top_distinct_ids(ids: Column) -> Column:
        return F.slice(array_distinct(ids), 1, limit).alias("ranking")

    block = col("block")
    id_lists = sort_array(collect_list(struct("place", "ids")), asc=False)["ids"]
    rankings = materialize(
        blocks.where(block < col("last_block"))
        .groupBy(*BLOCK_KEY)
        .agg(top_distinct_ids(flatten(id_lists)))
    )
    lookback = 1
    while not rankings.where(
        (F.size("ranking") < limit) & (block >= lookback)
    ).isEmpty():
        earlier_rankings = rankings.withColumn(
            "block", block + lookback
        ).withColumnRenamed("ranking", "earlier")
        merged_ranking = top_distinct_ids(
            concat("ranking", coalesce("earlier", array()))
        )
        rankings = materialize(
            rankings.join(earlier_rankings, BLOCK_KEY, "left").select(
                *BLOCK_KEY, merged_ranking
            )
        )
        lookback *= 2
    return rankings.withColumn("block", block + 1)


def _solve_block(
    polls: pd.DataFrame, initial_ranking: pd.DataFrame, limit: int, keep: int
) -> pd.DataFrame:
    """Filter each poll to candidate new ids and add their ranks. Store the block summary on the first row."""
    polls = polls.sort_values("place", ignore_index=True)
    id_lists = [
        (
            initial_ranking["ranking"].iloc[0]
            if len(initial_ranking)
            else np.empty(0, np.int64)
        ),
        *polls["ids"],
    ]
    codes, unique_ids = pd.factorize(np.concatenate(id_lists))
    ranking, *encoded_polls = np.split(
        codes, np.cumsum([len(ids) for ids in id_lists[:-1]])
    )

    rank_by_code = np.full(len(unique_ids), limit, np.int32)
    sizes = np.arange(limit + 1, dtype=np.int32)
    counts = np.zeros(limit + 1, np.int32)
    candidates, ranks = [], []
    for poll_codes in encoded_polls:
        rank_by_code[ranking] = np.minimum(np.arange(len(ranking)), limit)
        candidate_codes = poll_codes[rank_by_code[poll_codes] >= keep]
        candidates.append(unique_ids[candidate_codes])
        ranks.append(rank_by_code[candidate_codes])
        if len(candidate_codes):
            cacheable_ranks = np.sort(ranks[-1][ranks[-1] < limit])
            emit_counts = len(candidate_codes) - (
                np.searchsorted(cacheable_ranks, sizes) if len(cacheable_ranks) else 0
            )
            counts += emit_counts
            sizes += emit_counts
            sizes[sizes > limit] = keep
        rank_by_code[poll_codes] = limit
        ranking = np.concatenate([poll_codes, ranking[rank_by_code[ranking] < limit]])

    padding = [None] * (len(polls) - 1)
    return polls.assign(
        ids=candidates, ranks=ranks, exits=[sizes, *padding], counts=[counts, *padding]
    )


def _emit_block(
    polls: pd.DataFrame, initial_state: pd.DataFrame, limit: int, keep: int
) -> pd.DataFrame:
    """Filter each poll to its new ids, given the cache size at the start of the block."""
    polls = polls.sort_values("place", ignore_index=True)
    size = int(initial_state["entry"].iloc[0])
    count = int(initial_state["count_before"].iloc[0])
    new_ids_per_poll, counts, sizes = [], [], []
    for ids, ranks in zip(polls["ids"], polls["ranks"]):
        new_ids = ids[ranks >= size]
        size = keep if size + len(new_ids) > limit else size + len(new_ids)
        new_ids_per_poll.append(new_ids)
        counts.append(count)
        sizes.append(size)
        count += len(new_ids)
    return polls.drop(columns="ranks").assign(
        ids=new_ids_per_poll, emitted_before=counts, memory_size=sizes
    )
