import numpy as np
import pytest

from threadtone.llm.hashes import HashLookup, approximate_argsort

HASHES = {
    "none": np.empty(0, np.int64),
    "extremes": np.array([-1, 0, 2**63 - 1, -(2**63)]),
    "spread": np.random.default_rng(0).integers(-(2**63), 2**63, 5000),
    "equal_high_bits": np.arange(5000),
    "equal_low_bits": np.arange(5000) << 40,
}


@pytest.mark.parametrize("name", HASHES)
def test_approximate_argsort_groups_by_exact_hash(name):
    hashes = np.random.default_rng(1).permutation(np.tile(HASHES[name], 3))
    order, group_ids, first_indices = approximate_argsort(hashes)
    assert sorted(order) == list(range(len(hashes)))
    assert sorted(first_indices) == sorted(np.unique(hashes, return_index=True)[1])
    assert np.array_equal(hashes[first_indices][group_ids], hashes[order])


@pytest.mark.parametrize("name", HASHES)
def test_hash_lookup_matches_dict_for_present_and_missing_keys(name):
    reference = {key: value for value, key in enumerate(HASHES[name].tolist())}
    lookup_keys = np.concatenate(list(HASHES.values()))
    actual = HashLookup(HASHES[name], np.arange(len(reference))).get(lookup_keys)
    assert actual.tolist() == [reference.get(key, -1) for key in lookup_keys.tolist()]
