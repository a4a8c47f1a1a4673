"""Vectorized grouping and lookup of 64-bit hashes within a task.

A hash table with a million keys stalls on a cache miss at every probe. Sorting and batched reads avoid those stalls.
"""

import numpy as np

from threadtone.llm.words import mix_hashes


def rough_order(values: np.ndarray) -> np.ndarray:
    """Return an approximate argsort of uint64 ``values``, ignoring the low bits needed to store each index."""
    index_mask = np.uint64((1 << len(values).bit_length()) - 1)
    packed = values & ~index_mask
    packed |= np.arange(len(values), dtype=np.uint64)
    packed.sort()
    packed &= index_mask
    return packed.view(np.int64)


def approximate_argsort(
    hashes: np.ndarray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Group equal hashes, returning the sort order, the group IDs in that order and each group's first input index."""
    hashes = hashes.view(np.uint64)
    order = rough_order(hashes)
    sorted_hashes = hashes.take(order)
    if (sorted_hashes[1:] < sorted_hashes[:-1]).any():
        exact_order = np.argsort(sorted_hashes, kind="stable")
        order = order[exact_order]
        sorted_hashes = sorted_hashes[exact_order]
    is_first = np.ones(len(order), bool)
    is_first[1:] = sorted_hashes[1:] != sorted_hashes[:-1]
    return order, np.cumsum(is_first) - 1, order.compress(is_first)


class HashLookup:
    """A lookup table from signed ``hashes`` to non-negative integer ``values``.

    Each entry is stored in the slot indexed by its hash's low bits. Collisions go to a smaller overflow table.
    """

    def __init__(self, hashes: np.ndarray, values: np.ndarray):
        self._slots = np.full((2 << len(hashes).bit_length(), 2), -1, np.int64)
        slot_indices = hashes & len(self._slots) - 1
        self._slots[slot_indices, 0] = hashes
        is_stored = self._slots[slot_indices, 0] == hashes
        self._slots[slot_indices[is_stored], 1] = values[is_stored]
        self._rest = (
            None
            if is_stored.all()
            else HashLookup(_rehash(hashes[~is_stored]), values[~is_stored])
        )

    def get(self, hashes: np.ndarray) -> np.ndarray:
        """Return the value for each of ``hashes``, or -1 if it is not found."""
        stored_hashes, values = self._slots.take(
            hashes & len(self._slots) - 1, axis=0
        ).T.copy()
        collisions = np.flatnonzero((stored_hashes != hashes) & (values >= 0))
        values[collisions] = (
            self._rest.get(_rehash(hashes[collisions]))
            if self._rest and len(collisions)
            else -1
        )
        return values


def _rehash(hashes: np.ndarray) -> np.ndarray:
    return mix_hashes(hashes.view(np.uint64)).view(np.int64)
