"""Word tokenization and hashing for batches of texts."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

# Matches runs of characters other than letters and combining marks. A single space needs no replacement.
_NOT_LETTERS = r"[^\pL\pM]{2,}|[^\pL\pM ]"

# The increment and the two multipliers of the SplitMix64 generator.
_GOLDEN = 0x9E3779B97F4A7C15
_MIX_1 = 0xBF58476D1CE4E5B9
_MIX_2 = 0x94D049BB133111EB


class TokenizedBatch(NamedTuple):
    """Dictionary-encoded words in text order: word ``i`` is ``vocabulary[codes[i]]``, from text ``rows[i]``."""

    vocabulary: pa.Array
    codes: np.ndarray
    rows: np.ndarray


def split_words(texts: pa.Array) -> TokenizedBatch:
    """Lowercase ASCII letters and split on ASCII whitespace."""
    word_lists = pc.ascii_split_whitespace(pc.ascii_lower(texts))
    words = word_lists.flatten()
    is_word = pc.greater(pc.binary_length(words), 0)
    encoded = words.filter(is_word).dictionary_encode()
    return TokenizedBatch(
        encoded.dictionary,
        encoded.indices.to_numpy(),
        pc.list_parent_indices(word_lists).filter(is_word).to_numpy(),
    )


def letters_only(texts: pa.Array) -> pa.Array:
    """Apply Unicode lowercasing and replace each run of digits, punctuation, symbols and whitespace with one space."""
    return pc.replace_substring_regex(pc.utf8_lower(texts), _NOT_LETTERS, " ")


def hash_strings(strings: pa.Array) -> np.ndarray:
    """Return the 64-bit XXH3 hash of each string."""
    encoded = strings.cast(pa.binary()).to_numpy(False)
    return np.fromiter(map(xxhash.xxh3_64_intdigest, encoded), np.uint64, len(strings))


def mix_hashes(values: np.ndarray, seed: int = 0) -> np.ndarray:
    """Apply the SplitMix64 mixer to 64-bit ``values``. Each ``seed`` gives a different bijection."""
    mixed = values + np.uint64(_GOLDEN * (seed + 1) % 2**64)
    mixed ^= mixed >> 30
    mixed *= _MIX_1
    mixed ^= mixed >> 27
    mixed *= _MIX_2
    mixed ^= mixed >> 31
    return mixed


def combine_hashes(hashes: np.ndarray, *others: np.ndarray) -> np.ndarray:
    """Combine hash arrays element-wise. The result depends on argument order."""
    for other in others:
        hashes = mix_hashes(hashes) + other
    return hashes
