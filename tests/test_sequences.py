"""Compare order-dependent operators that run in parallel blocks with sequential reference implementations."""

import random
from collections import defaultdict
from datetime import timedelta

import pytest

from tests.compare import collect_sorted_tuples
from tests.rows import time_at, make_df, make_message
from threadtone.operators import intake
from threadtone.operators.bounded_memory import emit_new_ids
from threadtone.operators.microbatches import assign_batches
from threadtone.plans.ingestion import busy_feed_dedup, seen_count_bound_dedup
from threadtone.sources.tables import read_table


def random_polls(seed: int, count: int = 90) -> list[tuple]:
    """Generate polls over a sliding ID range with nulls, duplicates, recurring IDs, idle periods and timestamp ties."""
    rng, polls = random.Random(seed), []
    for poll_id in range(count):
        ids = rng.choices(
            [None, -(2**63), *range(poll_id, poll_id + 25), rng.randrange(count)], k=12
        )
        ids = (
            [3]
            if 30 <= poll_id < 55
            else rng.choice([None, [], ids[:3], ids, ids, ids])
        )
        polls.append(
            (poll_id, rng.choice((1, 1, 1, 2)), time_at(minutes=poll_id // 2), ids)
        )
    rng.shuffle(polls)
    return polls


def iter_sorted_polls(polls):
    for poll_id, feed_id, polled_at, ids in sorted(
        polls, key=lambda poll: (poll[2], poll[0])
    ):
        yield poll_id, feed_id, polled_at, [
            item for item in dict.fromkeys(ids or []) if item is not None
        ]


def reference_take(polls, cap, already_taken=()):
    taken, rows = set(already_taken), []
    for poll_id, feed_id, _, ids in iter_sorted_polls(polls):
        unseen = [item for item in ids if (feed_id, item) not in taken]
        taken.update((feed_id, item) for item in unseen[:cap])
        rows.append(
            (poll_id, feed_id, len(ids), len(unseen), unseen[:cap], len(unseen[cap:]))
        )
    return sorted(rows)


def reference_emit(polls, max_size, trim_size):
    seen_by_feed = defaultdict(list)
    emitted_by_feed = defaultdict(list)
    rows = []
    for poll_id, feed_id, polled_at, ids in iter_sorted_polls(polls):
        new_ids = [item for item in ids if item not in seen_by_feed[feed_id]]
        seen_ids = list(dict.fromkeys(ids + seen_by_feed[feed_id]))
        seen_by_feed[feed_id] = seen_ids = (
            seen_ids[:trim_size] if len(seen_ids) > max_size else seen_ids
        )
        for item in new_ids:
            emitted_ids = emitted_by_feed[feed_id]
            rows.append(
                (
                    feed_id,
                    len(emitted_ids) + 1,
                    item,
                    poll_id,
                    polled_at,
                    item in emitted_ids,
                    len(seen_ids),
                )
            )
            emitted_ids.append(item)
    return sorted(rows)


@pytest.mark.parametrize(
    ("cap", "block_ids", "already_taken"),
    [
        (3, 10_000, None),
        (3, 10_000, [(1, 5), (2, 70)]),
        (2, 120, None),
        (4, 40, [(1, 5), (1, 60), (2, 70)]),
    ],
)
def test_take_new_ids_matches_reference(spark, cap, block_ids, already_taken):
    polls = random_polls(cap)
    taken_df = already_taken and make_df(
        spark, "feed_id bigint, item_id bigint", already_taken
    )
    result_df = intake.take_new_ids(
        make_df(spark, "story_polls", polls), cap, taken_df, block_ids
    )
    assert collect_sorted_tuples(result_df) == reference_take(
        polls, cap, already_taken or ()
    )


def test_polls_with_tied_timestamps_preserve_order(spark, hot_keys):
    polls = [
        (n * 300 - 9000, 1, time_at(seconds=n % 3 // 2), ids)
        for n, _, _, ids in random_polls(0)
    ]
    assert collect_sorted_tuples(
        intake.take_new_ids(make_df(spark, "story_polls", polls), 3)
    ) == reference_take(polls, 3)


def test_id_deferred_across_many_blocks_needs_one_extra_pass(spark, monkeypatch):
    polls = [(n, 1, time_at(minutes=n), [2 * n, 2 * n + 1, -1]) for n in range(60)] + [
        (60, 1, time_at(hours=1), [-1])
    ]
    replay_calls, original_replay = [], intake._replay
    monkeypatch.setattr(
        intake,
        "_replay",
        lambda *args: replay_calls.append(args) or original_replay(*args),
    )
    result_df = intake.take_new_ids(
        make_df(spark, "story_polls", polls), cap=2, block_ids=8
    )
    assert collect_sorted_tuples(result_df) == reference_take(polls, 2)
    assert len(replay_calls) == 2


def test_persistent_backlog_needs_two_passes_regardless_of_block_count(
    spark, monkeypatch
):
    polls = [
        (n, 1, time_at(minutes=n), list(range(2 * n, 3 * n + 3))) for n in range(60)
    ]
    replay_calls, original_replay = [], intake._replay
    monkeypatch.setattr(
        intake,
        "_replay",
        lambda *args: replay_calls.append(args) or original_replay(*args),
    )
    result_df = intake.take_new_ids(
        make_df(spark, "story_polls", polls), cap=2, block_ids=64
    )
    assert collect_sorted_tuples(result_df) == reference_take(polls, 2)
    assert len(replay_calls) == 2


def test_deferral_cascading_across_all_blocks_converges_in_few_passes(
    spark, monkeypatch
):
    polls = [
        (0, 1, time_at(), [-1, 0]),
        *((n, 1, time_at(minutes=n), [n - 1, n]) for n in range(1, 60)),
    ]
    replay_calls, original_replay = [], intake._replay
    monkeypatch.setattr(
        intake,
        "_replay",
        lambda *args: replay_calls.append(args) or original_replay(*args),
    )
    result_df = intake.take_new_ids(
        make_df(spark, "story_polls", polls), cap=1, block_ids=3
    )
    assert collect_sorted_tuples(result_df) == reference_take(polls, 1)
    assert len(replay_calls) <= 5


@pytest.mark.parametrize("block_ids", [10_000, 60])
def test_failed_attempts_count_toward_poll_cap(spark, block_ids):
    polls, rng = random_polls(7), random.Random(7)
    ready_after = {
        item: time_at(minutes=item // 2 + rng.randrange(-15, 3))
        for item in range(115)
        if item % 9
    }
    published, expected = set(), []
    for poll_id, feed_id, polled_at, ids in iter_sorted_polls(polls):
        attempted_ids = [item for item in ids if (feed_id, item) not in published][:3]
        published.update(
            (feed_id, item)
            for item in attempted_ids
            if ready_after.get(item, polled_at) < polled_at
        )
        expected.append((poll_id, attempted_ids))
    ready_after_df = make_df(
        spark, "item_id bigint, ready_after timestamp", list(ready_after.items())
    )
    result_df = intake.take_new_ids(
        make_df(spark, "story_polls", polls), 3, None, block_ids, ready_after_df
    )
    assert collect_sorted_tuples(result_df, "poll_id", "taken_ids") == sorted(expected)


@pytest.mark.parametrize(
    ("limit", "keep", "block_ids"),
    [(20, 10, 10_000), (20, 10, 9), (30, 4, 100), (5, 5, 60)],
)
def test_bounded_dedup_matches_reference(spark, limit, keep, block_ids):
    polls = random_polls(keep)
    expected = reference_emit(polls, limit, keep)
    assert any(is_repeat for *_, is_repeat, _ in expected)
    assert (
        collect_sorted_tuples(
            emit_new_ids(make_df(spark, "story_polls", polls), limit, keep, block_ids)
        )
        == expected
    )


def test_bounded_dedup_on_sample_tables(spark, data_dir):
    polls = collect_sorted_tuples(read_table(spark, data_dir, "story_polls"))
    assert collect_sorted_tuples(
        seen_count_bound_dedup(spark, data_dir)
    ) == reference_emit(polls, 10_000, 5_000)


def test_busy_feeds_reemit_evicted_ids(spark, data_root):
    input_dir = f"{data_root}/sf0.001"
    expected = reference_emit(
        collect_sorted_tuples(read_table(spark, input_dir, "busy_polls")), 10_000, 5_000
    )
    assert any(is_repeat for *_, is_repeat, _ in expected)
    assert collect_sorted_tuples(busy_feed_dedup(spark, input_dir)) == expected


@pytest.mark.parametrize(("size", "block_rows"), [(4, 1000), (4, 4), (7, 23), (1, 10)])
def test_batch_boundaries_match_reference(spark, size, block_rows):
    rng = random.Random(size)
    records = [
        make_message(
            n * 3000,
            1,
            time_at(seconds=n // 2 + rng.choice((0, 0, 5, -20))),
            rng.choice((0, 0, 9)),
        )
        for n in range(200)
    ]
    batches_by_partition = defaultdict(list)
    for record in records:
        batches = batches_by_partition[record["partition_id"]]
        if (
            not batches
            or len(batches[-1]) == size
            or record["sent_at"] >= batches[-1][0]["sent_at"] + timedelta(seconds=5)
        ):
            batches.append([])
        batches[-1].append(record)
    expected = [
        (
            partition,
            batch_no,
            batch[0]["sent_at"],
            batch[0]["msg_offset"],
            batch[-1]["msg_offset"],
            len(batch),
        )
        for partition, batches in sorted(batches_by_partition.items())
        for batch_no, batch in enumerate(batches, 1)
    ]
    result_df = assign_batches(
        make_df(spark, "post_messages", records), size, block_rows=block_rows
    )
    assert collect_sorted_tuples(result_df.drop("closed_by")) == expected
