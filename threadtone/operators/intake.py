"""Select the new ids of each poll, subject to a per-poll cap.

A poll takes the first ``cap`` ids in its list that its feed has not taken yet; the rest are deferred until they are
listed again. Each poll therefore depends on all earlier ones, but a whole feed must not be processed in a single task.

Feeds are split into blocks of polls that are replayed in parallel. An id is *starved* in a block if no poll in that
block can take it. It is taken by the first block that lists it without starving it, and is *closed* in all later ones.
The first pass assumes no starvation. Where that assumption fails, ids are reopened and only their blocks are replayed.
Reopening ids can only increase starvation, so the iteration is monotonic and converges to the exact sequential result.

Under a sustained backlog, each block does depend on the previous one. Adjacent reopened blocks are therefore streamed
through one task as a *chain*, and the look-ahead quadruples with each pass, which keeps the total work linear.
"""

from collections.abc import Iterator
from functools import reduce
from itertools import groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_size,
    coalesce,
    col,
    count,
    explode,
    expr,
    isnotnull,
    isnull,
    lag,
    lead,
    least,
    lit,
    sequence,
    shiftright,
    size,
    struct,
    unix_micros,
    when,
    zeroifnull,
)

from threadtone.functions.times import MINUTE, time_bucket
from threadtone.operators.latest import last_per_key
from threadtone.operators.running import RunningAggregate
from threadtone.operators.skew import salted_lookup_join, filter_by_keys
from threadtone.sources.storage import materialize

POLL_CAP = 50

BLOCK_IDS = 500_000
BLOCK_KEY = ["feed_id", "block"]

_ITEM_KEY = ["feed_id", "item_id"]
_REPLAYED_SCHEMA = """poll_id bigint, feed_id bigint, block bigint, listed int, unseen int, taken_ids array<bigint>,
    starved array<bigint>, opened array<bigint>"""
_LISTING_COLUMNS = (*BLOCK_KEY, "item_id", "closed_by", "is_listed_later")
_ID_LIST_TYPE = pa.list_(pa.int64())


def take_new_ids(
    polls: DataFrame,
    cap: int = POLL_CAP,
    already_taken: DataFrame | None = None,
    block_ids: int = BLOCK_IDS,
    ready: DataFrame | None = None,
) -> DataFrame:
    """Return each poll's ``listed``, ``unseen`` and ``left_over`` counts, and its ``taken_ids`` in list order.

    ``already_taken`` holds the distinct (``feed_id``, ``item_id``) pairs taken by earlier runs. With ``ready``, taking
    an id is only an attempt: it stays unseen unless the poll is after its ``ready_after``, and forever if it has none.
    """
    if cap < 1:
        raise ValueError("cap must be at least 1")
    blocks = split_into_blocks(polls, block_ids)
    listings = _resolve_shared_listings(
        _cross_block_listings(blocks, already_taken).withColumn(
            "is_starved", lit(False)
        )
    )
    content = (
        blocks
        if ready is None
        else blocks.unionByName(
            _get_ready_times(blocks, ready), allowMissingColumns=True
        )
    )
    if blocks.filter(col("block") > 0).isEmpty():
        replayed = _replay(content, listings, cap)
    else:
        replayed = _replay_until_converged(content, materialize(listings), cap)
    deferred_count = col("unseen") - size("taken_ids")
    return replayed.select(
        "poll_id",
        "feed_id",
        "listed",
        "unseen",
        "taken_ids",
        deferred_count.alias("left_over"),
    )


def split_into_blocks(polls: DataFrame, block_ids: int = BLOCK_IDS) -> DataFrame:
    """Assign polls to blocks of about ``block_ids`` list elements, dropping nulls and duplicates from ``ids``.

    Within a feed, ``place`` orders the polls and ``block`` runs from 0 to ``last_block`` without gaps.
    """
    distinct_ids = coalesce(array_except("ids", array(lit(None))), array())
    poll_weight = least(zeroifnull(array_size("ids")) + 1, lit(block_ids))
    running_weight = RunningAggregate(
        "place",
        F.sum,
        poll_weight,
        by=["feed_id"],
        order=["polled_at", "poll_id"],
        block=time_bucket("polled_at", MINUTE),
        fine_block=struct("polled_at", shiftright("poll_id", 10)),
        total="last_place",
    )
    block_cols = {
        f"{prefix}block": expr(f"({prefix}place - 1) div {block_ids}")
        for prefix in ("", "last_")
    }
    return materialize(
        running_weight.add_to(polls)
        .withColumns({"ids": distinct_ids, **block_cols})
        .drop("last_place")
    )


def _cross_block_listings(
    blocks: DataFrame, already_taken: DataFrame | None
) -> DataFrame:
    """Return each block's ids that may depend on another block. Ids taken by earlier runs are assigned block -1."""
    listings = blocks.select(*BLOCK_KEY, explode("ids").alias("item_id"), "last_block")
    if already_taken is None:
        return listings.filter(col("last_block") > 0).drop("last_block").distinct()
    listings = materialize(listings.drop("last_block").distinct())
    return listings.union(
        filter_by_keys(already_taken, listings, _ITEM_KEY).select(
            "feed_id", lit(-1), "item_id"
        )
    )


def _get_ready_times(blocks: DataFrame, ready: DataFrame) -> DataFrame:
    """Return each block's ids with the time, in epoch microseconds, after which an attempt succeeds."""
    ids = materialize(
        blocks.select(*BLOCK_KEY, explode("ids").alias("item_id")).distinct()
    )
    ready_micros = coalesce(unix_micros("ready_after"), lit(2**63 - 1))
    return salted_lookup_join(ids, ready, ["item_id"], spread_by="feed_id").withColumn(
        "ready_after", ready_micros
    )


def _resolve_shared_listings(listings: DataFrame) -> DataFrame:
    """Return listings of ids found in multiple blocks. ``closed_by`` is the earlier block that takes the id, if any."""
    item_window = Window.partitionBy(*_ITEM_KEY)
    block = col("block")
    taken_in_block = F.min(when(~col("is_starved"), block)).over(item_window)
    status_cols = {
        "closed_by": when(taken_in_block < block, taken_in_block),
        "is_listed_later": block < F.max(block).over(item_window),
        "blocks": count("*").over(item_window),
    }
    return listings.withColumns(status_cols).filter(col("blocks") > 1).drop("blocks")


def _replay_until_converged(
    content: DataFrame, listings: DataFrame, cap: int
) -> DataFrame:
    keys = [*BLOCK_KEY, "item_id"]
    passes = [materialize(_replay(content, listings, cap))]
    while True:
        starved = passes[-1].select(
            *BLOCK_KEY, explode("starved").alias("item_id"), lit(True).alias("starves")
        )
        updated_listings = listings.join(starved, keys, "left").select(
            *keys,
            coalesce("starves", "is_starved").alias("is_starved"),
            isnotnull("closed_by").alias("was_closed"),
        )
        listings = materialize(_resolve_shared_listings(updated_listings))
        opened = passes[-1].select(*BLOCK_KEY, explode("opened").alias("item_id"))
        reopened = listings.filter(col("was_closed") & isnull("closed_by")).join(
            opened, keys, "left_anti"
        )
        chains = materialize(
            _build_block_chains(reopened, look_ahead=4 ** (len(passes) - 1))
        )
        if chains.isEmpty():
            break
        passes.append(materialize(_replay(content, listings, cap, chains)))

    if len(passes) == 1:
        return passes[0]
    numbered_passes = [
        df.drop("starved", "opened").withColumn("pass_no", lit(i))
        for i, df in enumerate(passes)
    ]
    return last_per_key(
        reduce(DataFrame.union, numbered_passes), ["poll_id"], ["pass_no"]
    )


def _build_block_chains(reopened: DataFrame, look_ahead: int) -> DataFrame:
    """Return each reopened block and the next ``look_ahead``. ``chain`` is the first block of each contiguous run."""
    window = Window.partitionBy("feed_id").orderBy("block")
    block = col("block")
    continues_chain = block - lag(block).over(window) <= look_ahead + 1
    bounds = {
        "start": when(continues_chain, None).otherwise(block),
        "end": least(block + look_ahead, lead(block).over(window) - 1),
    }
    ranges = (
        reopened.select(*BLOCK_KEY)
        .distinct()
        .withColumns(bounds)
        .withColumn("chain", F.max("start").over(window))
    )
    return ranges.select(
        "feed_id", explode(sequence(block, "end")).alias("block"), "chain"
    )


def _replay(
    content: DataFrame, listings: DataFrame, cap: int, chains: DataFrame | None = None
) -> DataFrame:
    """Replay the blocks in ``chains``, or every block independently if omitted. A task loads one block at a time."""
    df = content.unionByName(
        listings.filter(col("block") >= 0).select(*_LISTING_COLUMNS),
        allowMissingColumns=True,
    )
    df = (
        df.withColumn("chain", col("block"))
        if chains is None
        else df.join(chains, BLOCK_KEY)
    )

    def replay_chains(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for (_, chain, block), group in groupby(
            _iter_block_batches(batches), itemgetter(0)
        ):
            if block == chain:
                seen_ids = np.empty(0, np.int64)
            replayed, seen_ids = _replay_block(
                pa.Table.from_batches(map(itemgetter(1), group)), chain, seen_ids, cap
            )
            yield from replayed.to_batches()

    sorted_df = df.repartition("feed_id", "chain").sortWithinPartitions(*BLOCK_KEY)
    return sorted_df.mapInArrow(replay_chains, _REPLAYED_SCHEMA)


def _iter_block_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[tuple[int, ...], pa.RecordBatch]]:
    for batch in batches:
        keys = np.column_stack([batch[name] for name in ("feed_id", "chain", "block")])
        boundaries = np.flatnonzero((keys[1:] != keys[:-1]).any(axis=1)) + 1
        for start, end in pairwise([0, *boundaries.tolist(), len(keys)]):
            yield tuple(keys[start].tolist()), batch[start:end]


def _replay_block(
    table: pa.Table, chain: int, seen_ids: np.ndarray, cap: int
) -> tuple[pa.Table, np.ndarray]:
    """Replay one block. Return its poll results and the chain's state: the ids it has taken that are listed later."""
    polls = table.filter(table["poll_id"].is_valid()).sort_by("place")
    shared_listings = table.filter(table["is_listed_later"].is_valid())
    id_lists = polls["ids"].combine_chunks()
    encoded = id_lists.flatten().dictionary_encode()
    ids = encoded.dictionary.to_numpy()
    codes = encoded.indices.to_numpy()

    def build_id_mask(condition: pa.ChunkedArray) -> np.ndarray:
        return np.isin(ids, shared_listings["item_id"].filter(condition).to_numpy())

    ready_after = np.full(len(ids), -(2**63))
    if "ready_after" in table.column_names:
        ready = table.filter(table["ready_after"].is_valid())
        ready_after[pc.index_in(ready["item_id"], encoded.dictionary).to_numpy()] = (
            ready["ready_after"].to_numpy()
        )

    was_open = ~(
        build_id_mask(pc.less(shared_listings["closed_by"], chain))
        | np.isin(ids, seen_ids)
    )
    is_open = was_open.copy()
    is_starved = np.ones(len(ids), bool)
    unseen_counts = []
    taken_ids = []
    poll_times = polls["polled_at"].cast(pa.int64()).to_pylist()
    for poll_codes, poll_time in zip(
        np.split(codes, np.cumsum(id_lists.value_lengths())[:-1]), poll_times
    ):
        unseen_positions = np.flatnonzero(is_open[poll_codes])
        scanned_codes = (
            poll_codes
            if len(unseen_positions) < cap
            else poll_codes[: unseen_positions[cap - 1] + 1]
        )
        ready_codes = scanned_codes[ready_after[scanned_codes] < poll_time]
        is_open[ready_codes] = is_starved[ready_codes] = False
        unseen_counts.append(len(unseen_positions))
        taken_ids.append(ids[poll_codes[unseen_positions[:cap]]])

    is_listed_later = build_id_mask(shared_listings["is_listed_later"])
    masks = {
        "starved": is_starved,
        "opened": was_open & build_id_mask(shared_listings["closed_by"].is_valid()),
    }
    result_cols = {
        **{name: polls[name] for name in ("poll_id", *BLOCK_KEY)},
        "listed": id_lists.value_lengths(),
        "unseen": pa.array(unseen_counts, pa.int32()),
        "taken_ids": pa.array(taken_ids, _ID_LIST_TYPE),
        **{
            name: pa.array([ids[mask]] + [None] * (len(id_lists) - 1), _ID_LIST_TYPE)
            for name, mask in masks.items()
        },
    }
    retained_ids = seen_ids[~np.isin(seen_ids, ids[~is_listed_later])]
    return pa.table(result_cols), np.append(
        retained_ids, ids[was_open & ~is_open & is_listed_later]
    )
