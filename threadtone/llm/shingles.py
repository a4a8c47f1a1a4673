"""Word shingling, similarity sketches and exact Jaccard comparison for a batch of texts."""

from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from threadtone.llm.batches import segment_positions
from threadtone.llm.words import combine_hashes, hash_strings, mix_hashes, split_words

_EMPTY = np.iinfo(np.uint64).max


class RaggedSets(NamedTuple):
    """Several sets stored as one flat ``elements`` array, with the length of each set in ``sizes``."""

    elements: np.ndarray
    sizes: np.ndarray

    def owners(self) -> np.ndarray:
        """Return the index of the set that each element belongs to."""
        return np.repeat(np.arange(len(self.sizes)), self.sizes)


def shingle_sets(texts: pa.Array, shingle_size: int) -> RaggedSets:
    """Return the 64-bit hashes of each text's distinct shingles of ``shingle_size`` words.

    A shorter text yields a single shingle, and a text with no words yields an empty set.
    """
    words = split_words(texts)
    n_words = np.bincount(words.rows, minlength=len(texts))
    positions = np.arange(len(words.rows)) + words.rows * (shingle_size - 1)
    padded = np.zeros(len(positions) + len(texts) * (shingle_size - 1), np.uint64)
    padded[positions] = hash_strings(words.vocabulary)[words.codes]
    n_shingles = np.maximum(n_words - shingle_size + 1, n_words > 0)
    is_start = segment_positions(n_words) < n_shingles[words.rows]
    starts = positions[is_start]
    rows = words.rows[is_start]
    hashes = combine_hashes(
        *(padded[offset:][starts] for offset in range(shingle_size))
    )
    for start, end in pairwise([0, *np.cumsum(n_shingles).tolist()]):
        hashes[start:end].sort()
    is_first = np.ones(len(hashes), bool)
    is_first[1:] = (hashes[1:] != hashes[:-1]) | (rows[1:] != rows[:-1])
    return RaggedSets(
        hashes[is_first], np.bincount(rows[is_first], minlength=len(texts))
    )


def similarity_sketches(sets: RaggedSets, n_bins: int) -> np.ndarray:
    """Compute a fast similarity sketch (Dahlgaard, Knudsen and Thorup, 2017) with ``n_bins`` bins for each set.

    Each pass hashes every element into one bin, and a bin keeps the minimum value from the earliest pass that hit it.
    A set is done once all its bins are filled, which takes one pass for a large set. After the first ``n_bins``
    passes, each pass sends all elements to a single bin, so even a singleton set fills every bin. Two sketches match
    in a bin with probability equal to the sets' Jaccard similarity, and the number of matches obeys Chernoff bounds.
    """
    sketches = np.full((len(sets.sizes), n_bins), _EMPTY)
    elements = sets.elements
    set_ids = sets.owners()
    has_empty_bins = sets.sizes > 0
    pass_bits = (2 * n_bins).bit_length()
    for pass_index in range(2 * n_bins):
        if not len(elements):
            break
        hashes = mix_hashes(elements, pass_index)
        bins = (
            (hashes % n_bins).view(np.int64)
            if pass_index < n_bins
            else pass_index - n_bins
        )
        np.minimum.at(
            sketches.ravel(),
            set_ids * n_bins + bins,
            hashes >> pass_bits | pass_index << (64 - pass_bits),
        )
        has_empty_bins[has_empty_bins] = sketches[has_empty_bins].max(axis=1) == _EMPTY
        is_active = has_empty_bins[set_ids]
        elements = elements[is_active]
        set_ids = set_ids[is_active]
    return sketches


def band_keys(sketches: np.ndarray, n_bands: int) -> np.ndarray:
    """Split each sketch into ``n_bands`` equal LSH bands and return one hash per band."""
    bands = sketches.reshape(len(sketches), n_bands, -1)
    return combine_hashes(
        np.arange(n_bands, dtype=np.uint64), *np.moveaxis(bands, 2, 0)
    ).view(np.int64)


def spanning_links(sets: RaggedSets, min_pct: int) -> list[tuple[int, int]]:
    """Return (root, member) edges for each component connected by Jaccard similarity of at least ``min_pct`` percent.

    Components are built by graph traversal, and a visited set is never a candidate again. Near duplicates therefore
    cost one comparison each instead of one per pair.
    """
    all_codes = pa.array(sets.elements).dictionary_encode().indices.to_numpy()
    is_shared = np.bincount(all_codes)[all_codes] > 1
    codes = all_codes[is_shared]
    set_ids = sets.owners()[is_shared]
    offsets = np.searchsorted(set_ids, np.arange(len(sets.sizes) + 1))
    unvisited = (100 * np.diff(offsets) >= min_pct * sets.sizes) & (sets.sizes > 0)
    in_current_set = np.zeros(len(all_codes), bool)
    edges = []
    active_codes = codes
    active_set_ids = set_ids
    n_active = 2 * len(unvisited)
    for root in np.flatnonzero(unvisited).tolist():
        frontier, unvisited[root] = [root] * int(unvisited[root]), False
        while frontier and (n_unvisited := np.count_nonzero(unvisited)):
            if 4 * n_unvisited < 3 * n_active:
                keep_mask = unvisited[active_set_ids]
                active_codes = active_codes[keep_mask]
                active_set_ids = active_set_ids[keep_mask]
                n_active = n_unvisited
            node = frontier.pop()
            node_codes = codes[offsets[node] : offsets[node + 1]]
            in_current_set[node_codes] = True
            overlap = np.bincount(
                active_set_ids[in_current_set[active_codes]], minlength=len(unvisited)
            )
            in_current_set[node_codes] = False
            matches = np.flatnonzero(
                unvisited
                & (100 * overlap >= min_pct * (sets.sizes + sets.sizes[node] - overlap))
            )
            unvisited[matches] = False
            frontier += matches.tolist()
            edges += [(root, member) for member in matches.tolist()]
    return edges
