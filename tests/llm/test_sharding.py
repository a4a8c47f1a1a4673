import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql.functions import col, lit

from tests.compare import collect_dicts, collect_sorted_tuples
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, generate_text, create_table
from threadtone.llm.sharding import assign_shards, shard_documents, write_shards


def size_of(text):
    return len((text or "").encode()) + 8


def assert_contiguous_slots(rows):
    slots_by_shard = defaultdict(list)
    for row in rows:
        slots_by_shard[row["shard"]].append(row["slot"])
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )


def test_shards_are_balanced_when_one_text_is_a_third_of_the_corpus(spark):
    rng = random.Random(1)
    duplicated_texts = [generate_text(rng, 5) for _ in range(200)]
    texts = (
        [generate_text(rng, rng.randrange(30)) for _ in range(3000)]
        + duplicated_texts * 2
        + [generate_text(rng, 15)] * 1700
    )
    rows = collect_dicts(shard_documents(documents(spark, texts), 12))
    assert sorted((row["doc_id"], row["text"]) for row in rows) == list(
        enumerate(texts)
    )
    assert_contiguous_slots(rows)
    sizes = [
        sum(size_of(row["text"]) for row in rows if row["shard"] == shard)
        for shard in range(12)
    ]
    assert all(
        abs(size - sum(sizes) / 12) <= max(map(size_of, texts)) for size in sizes
    )
    assert all(
        len({row["shard"] for row in rows if row["text"] == text}) == 1
        for text in duplicated_texts
    )


def test_shards_and_slots_follow_key_order_for_skewed_keys(spark):
    keys = [
        None,
        -(2**63),
        2**63 - 1,
        *range(1000, 1597),
        *(2**power for power in range(11, 51)),
    ]
    keys_df = create_table(spark, [(key,) for key in keys], "key long")
    sharded_df = assign_shards(
        keys_df, 8, col("key"), lit(1), tolerance=0, ties=["key"]
    )
    assignments = collect_sorted_tuples(sharded_df, "key", "shard", "slot")
    assert [position for _, *position in assignments] == [
        [shard, slot] for shard in range(8) for slot in range(80)
    ]


@pytest.mark.parametrize("texts", [[], ["alone"], EDGE_CASE_TEXTS])
def test_edge_case_and_duplicate_rows_are_assigned_slots(spark, texts):
    input_rows = [
        *enumerate(texts),
        *enumerate(texts),
        *((None, text) for text in texts),
    ]
    docs_df = documents(spark, input_rows).withColumns(
        {name: lit("mine") for name in ("_key", "_range", "key", "shard")}
    )
    rows = collect_dicts(shard_documents(docs_df, 24))
    assert Counter((row["doc_id"], row["text"]) for row in rows) == Counter(input_rows)
    assert all(
        row["_key"] == row["_range"] == row["key"] == "mine" and 0 <= row["shard"] < 24
        for row in rows
    )
    assert_contiguous_slots(rows)


def test_rows_are_shuffled_once_and_written_in_slot_order(spark, tmp_path):
    sharded_df = shard_documents(
        documents(spark, [f"text {number}" for number in range(300)]), 3
    )
    plan = sharded_df._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange") == 1 and "Python" not in plan
    write_shards(sharded_df, str(tmp_path / "shards"))
    stored_df = spark.read.parquet(str(tmp_path / "shards"))
    assert collect_sorted_tuples(
        stored_df, *sharded_df.columns
    ) == collect_sorted_tuples(sharded_df)
    for file in stored_df.inputFiles():
        slots = [row["slot"] for row in collect_dicts(spark.read.parquet(file))]
        assert slots == sorted(slots)
