import random
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql.functions import lit

from tests.compare import collect_sorted_tuples
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    replace_random_words,
    generate_text,
    create_table,
    words_of,
)
from threadtone.llm import frames, near_duplicates
from threadtone.llm.components import connected_components
from threadtone.llm.near_duplicates import SimilarityConfig, find_near_duplicates
from threadtone.llm.shingles import RaggedSets, similarity_sketches


def reference_components(nodes, edges):
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


def compare_all_pairs(texts, shingle_size):
    tokenized_texts = list(map(words_of, texts))
    shingle_sets = [
        {
            tuple(words[i : i + shingle_size])
            for i in range(max(len(words) - shingle_size + 1, bool(words)))
        }
        for words in tokenized_texts
    ]
    pairs = combinations(enumerate(shingle_sets), 2)
    edges = [
        (i, j) for (i, a), (j, b) in pairs if a and 5 * len(a & b) >= 4 * len(a | b)
    ]
    component_ids = reference_components(range(len(shingle_sets)), edges)
    return [
        (doc_id, len(shingles), component_ids[doc_id], component_ids[doc_id] == doc_id)
        for doc_id, shingles in enumerate(shingle_sets)
    ]


def test_duplicate_groups_match_brute_force_comparison(spark):
    rng = random.Random(1)
    texts = [*EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS, "ONE\n", "one two three", "again " * 9]
    for n_words in [5, 30, 80, 200, 3000]:
        base = generate_text(rng, n_words)
        texts += [
            base,
            base.upper(),
            *(
                replace_random_words(rng, base, rng.randrange(n_words // 20 + 2))
                for _ in range(12)
            ),
        ]
    chain_words = generate_text(rng, 400).split()
    texts += [" ".join(chain_words[start : start + 100]) for start in range(0, 300, 9)]
    for prefix, n_shingles in zip("aabb", [80, 100, 79, 100]):
        texts.append(" ".join(f"{prefix}{i}" for i in range(n_shingles + 3)))
    rng.shuffle(texts)
    duplicates = find_near_duplicates(
        documents(spark, texts), SimilarityConfig(shingle_words=4)
    )
    assert collect_sorted_tuples(duplicates.classes()) == compare_all_pairs(texts, 4)


def test_finds_all_duplicates_in_oversized_buckets(spark, monkeypatch):
    calls = []
    original_thin_out = near_duplicates._Verifier._thin_out
    monkeypatch.setattr(
        near_duplicates._Verifier,
        "_thin_out",
        lambda *args: calls.append(args) or original_thin_out(*args),
    )
    rng = random.Random(2)
    base = generate_text(rng, 100)
    shared_prefix = generate_text(rng, 100)
    texts = [replace_random_words(rng, base, rng.randrange(5)) for _ in range(120)] + [
        generate_text(rng, 30)
    ] * 60
    texts += [
        f"{shared_prefix} {generate_text(rng, rng.randrange(8, 45), 'south')}"
        for _ in range(120)
    ]
    rng.shuffle(texts)
    duplicates = find_near_duplicates(
        documents(spark, texts), SimilarityConfig(block_bytes=20_000)
    )
    assert (
        collect_sorted_tuples(duplicates.classes()) == compare_all_pairs(texts, 5)
        and calls
    )


def test_keeps_one_row_per_group_and_preserves_columns(spark, monkeypatch):
    monkeypatch.setattr(frames, "MAX_BROADCAST_ROWS", 0)
    rows = [
        (5, "a b"),
        (5, "a b"),
        (7, "A  B"),
        (None, "a b"),
        (7, "c"),
        *[(None, "d")] * 2,
        (8, None),
        (9, None),
    ]
    docs = documents(spark, rows).withColumns(
        {name: lit("mine") for name in ("digest", "group", "_group", "node")}
    )
    deduplicated_df = find_near_duplicates(docs).keep_first(docs)
    assert deduplicated_df.columns == docs.columns
    assert collect_sorted_tuples(deduplicated_df, "doc_id", "text") == [
        (None, "d"),
        (5, "a b"),
        (7, "c"),
        (8, None),
        (9, None),
    ]


def test_empty_input_has_no_duplicate_groups(spark):
    assert find_near_duplicates(documents(spark, [])).classes().count() == 0


def test_connected_components_on_path_and_star_graphs(spark, hot_keys):
    path = random.Random(3).sample(range(40), 40)
    edges = [
        *zip(path, path[1:]),
        *((500, leaf) for leaf in range(100, 300)),
        (7, 7),
        (500, 100),
    ]
    expected = reference_components({node for edge in edges for node in edge}, edges)
    actual = collect_sorted_tuples(
        connected_components(create_table(spark, edges, "a long, b long"))
    )
    assert actual == sorted(
        (node, component_id)
        for node, component_id in expected.items()
        if node != component_id
    )


@pytest.mark.parametrize("size", [3, 30, 3000])
def test_sketches_have_no_empty_bins_and_variance_within_minhash_bound(size):
    elements = np.random.default_rng(size).integers(
        2**63, size=(300, size * 4 // 3), dtype=np.uint64
    )
    overlapping_sets = elements[:, :size], elements[:, -size:]
    left_sketches, right_sketches = (
        similarity_sketches(RaggedSets(sets.ravel(), np.full(300, size)), 64)
        for sets in overlapping_sets
    )
    jaccard_estimates = (left_sketches == right_sketches).mean(axis=1)
    assert left_sketches.max() < 2**64 - 1
    assert (
        jaccard_estimates.mean() == pytest.approx(0.5, abs=0.015)
        and jaccard_estimates.std() < 1.1 * (0.25 / 64) ** 0.5
    )
