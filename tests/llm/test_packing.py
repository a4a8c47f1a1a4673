import random
from collections import Counter
from itertools import accumulate, groupby

import numpy as np
import pytest

from tests.compare import collect_dicts, collect_sorted_tuples
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    encode_with_library,
    generate_text,
    create_table,
)
from threadtone.llm.genetic import Island, lower_bound
from threadtone.llm.packing import (
    EvolutionConfig,
    assemble_sequences,
    tokenize_and_split,
    pack,
)
from threadtone.llm.tokenizer import resolve_tokenizer_path

TOKENIZER_FILE = "byte_bpe_50k.json"


def count_sequences(packed_df, capacity):
    """Return the number of sequences, asserting that each is contiguous and within capacity."""
    placements = collect_sorted_tuples(packed_df, "sequence_id", "offset", "length")
    sequences = [list(rows) for _, rows in groupby(placements, lambda row: row[0])]
    for pieces in sequences:
        *offsets, end = accumulate((length for _, _, length in pieces), initial=0)
        assert [offset for _, offset, _ in pieces] == offsets and end <= capacity
    return len(sequences)


def fewest_bins(lengths, capacity, loads=()):
    if not lengths:
        return len(loads)
    first, *rest = lengths
    options = [
        (*loads[:i], load + first, *loads[i + 1 :])
        for i, load in enumerate(loads)
        if load + first <= capacity
    ]
    return min(
        fewest_bins(rest, capacity, option) for option in [*options, (*loads, first)]
    )


def test_sequences_contain_every_token_exactly_once(spark):
    rng = random.Random(1)
    rows = list(
        enumerate(
            [
                *EDGE_CASE_TEXTS,
                *(generate_text(rng, rng.randrange(60)) for _ in range(80)),
                " a" * 63,
                " a" * 64,
            ]
        )
    )
    rows += [(None, "no id"), rows[20], (20, "the same id with another text")]
    packed_df = pack(
        tokenize_and_split(
            documents(spark, rows), resolve_tokenizer_path(TOKENIZER_FILE), 64, end_id=0
        ),
        64,
    )

    expected = Counter()
    for (doc_id, _), ids in zip(
        rows, encode_with_library(TOKENIZER_FILE, [text for _, text in rows], 0)
    ):
        ends = range((len(ids) - 1) % 64 + 1, len(ids) + 1, 64)
        expected.update(
            (doc_id, n, max(end - 64, 0), tuple(ids[max(end - 64, 0) : end]))
            for n, end in enumerate(ends)
        )
    pieces = collect_dicts(packed_df)
    actual = Counter(
        (p["doc_id"], p["piece"], p["start"], tuple(np.frombuffer(p["ids"], "<u4")))
        for p in pieces
    )
    assert actual == expected
    assert count_sequences(packed_df, 64) == lower_bound(
        np.array([piece["length"] for piece in pieces]), 64
    )
    sequences = {
        row["sequence_id"]: row["ids"]
        for row in collect_dicts(assemble_sequences(packed_df))
    }
    assert all(
        sequences[p["sequence_id"]][4 * p["offset"] :][: 4 * p["length"]] == p["ids"]
        for p in pieces
    )


def test_evolution_with_migration_improves_on_initial_population(spark):
    lengths = np.random.default_rng(0).integers(35, 76, 600)
    pieces_df = create_table(
        spark, [(int(length),) for length in lengths], "length long"
    )
    initial_count = count_sequences(
        pack(pieces_df, 150, EvolutionConfig(lot_size=400, births=0, epochs=1)), 150
    )
    assert (
        count_sequences(
            pack(pieces_df, 150, EvolutionConfig(lot_size=400, births=150)), 150
        )
        <= initial_count - 4
    )


def test_pack_preserves_extra_columns_and_leaves_invalid_lengths_unassigned(spark):
    rows = [
        (5, "a", 9, 9),
        (5, "a", 9, 9),
        (None, "b", 9, 9),
        (0, "c", 9, 9),
        (11, "d", 9, 9),
    ]
    packed_df = pack(
        create_table(spark, rows, "length int, _row string, row int, offset int"), 10
    )
    unassigned_rows = [(name, 9, None) for name in "bcd"]
    assert collect_sorted_tuples(packed_df, "_row", "row", "offset") == [
        ("a", 9, 0),
        ("a", 9, 5),
        *unassigned_rows,
    ]


def test_empty_input_produces_no_sequences(spark):
    assert (
        pack(
            tokenize_and_split(
                documents(spark, []), resolve_tokenizer_path(TOKENIZER_FILE), 64, 0
            ),
            64,
        ).count()
        == 0
    )


@pytest.mark.parametrize("seed", range(12))
def test_island_finds_optimal_packing_for_small_input(seed):
    rng = np.random.default_rng(seed)
    lengths = rng.integers(3, 14, 9)
    island = Island(lengths, 21, rng)
    optimum = fewest_bins(lengths.tolist(), 21)
    population = island.evolve(island.founders(6), 6, 300)
    assert all(np.bincount(bins, lengths).max() <= 21 for bins in population)
    assert lower_bound(lengths, 21) <= optimum == population[0].max() + 1


def test_crossover_injects_full_bin_intact():
    lengths = np.array([5, 4, 4, 3, 2, 2])
    receiver = np.array([0, 0, 1, 1, 1, 2])
    donor = np.array([0, 1, 1, 0, 0, 1])
    child = Island(lengths, 10, np.random.default_rng(0)).cross(receiver, donor)
    assert np.bincount(child, lengths).tolist() == [10, 10]
