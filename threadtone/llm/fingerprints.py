"""Order MinHash (Marcais et al., 2019): locality-sensitive text fingerprints for edit distance.

Standard MinHash treats a text as a set of k-mers. Order MinHash numbers repeated k-mers, making it sensitive to their
frequency. Each coordinate also hashes several minimal k-mers in text order, making it sensitive to reordered passages.
All operations are per-row column expressions and require no shuffle.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_remove,
    array_size,
    coalesce,
    get,
    greatest,
    lit,
    lower,
    regexp_extract_all,
    sequence,
    sort_array,
    transform,
    try_divide,
    when,
    xxhash64,
    zip_with,
)

from threadtone.functions.binding import let
from threadtone.llm.frames import count_below, long_array

# Token patterns for k-mers. Character tokens suit short texts and scripts without spaces, at several times the cost.
WORD_PATTERN = r"\S+"
CHARACTER_PATTERN = r"(?s)."

# Thai, Lao, Tibetan, Myanmar, Khmer, Kana and Han. Code point ranges match faster than Unicode script names.
_UNSPACED_SCRIPT_RANGES = r"\u0E00-\u109F\u1780-\u17FF\u2E80-\u9FFF\uF900-\uFAFF\uFF66-\uFF9F\x{20000}-\x{3FFFF}"
_MAX_WORD_LENGTH = 32
_WORD_OR_CHARACTER_PATTERN = (
    rf"(?<!\S)[^\s{_UNSPACED_SCRIPT_RANGES}]{{1,{_MAX_WORD_LENGTH}}}+(?!\S)|\S"
)

# Pack the hash and position into one long to sort primitives instead of structs.
_POSITION_BITS = 31
_POSITION_MASK = (1 << _POSITION_BITS) - 1


def order_minhash(
    text: Column | str,
    k: int = 2,
    tuple_size: int = 2,
    size: int = 64,
    unit: str | None = None,
) -> Column:
    """Compute the Order MinHash signature of the full text as an array of ``size`` integers.

    Each coordinate takes the first ``tuple_size`` (k-mer, occurrence number) pairs under its own random permutation.
    The permutations are ``size`` rotations of one hash ring, so they share a single sort. Each is uniformly random,
    and they are nearly independent once a text has more than ``size * tuple_size`` k-mers.

    Without a ``unit`` pattern, text is tokenized into words. Tokenization falls back to characters for long runs without
    whitespace, scripts without spaces, and texts so short that every coordinate would hash all their words.

    A text with fewer than ``k`` tokens forms one k-mer. Null, empty and blank texts have the same signature.
    """
    if min(k, tuple_size, size) < 1:
        raise ValueError("k, tuple_size and size must be positive")
    ring_offsets = long_array(
        [2**64 * coordinate // size - 2**63 for coordinate in range(size)]
    )

    def build_signature(kmers: Column) -> Column:
        def compute_coordinates(ring: Column) -> Column:
            starts = transform(ring_offsets, lambda offset: count_below(ring, offset))
            tuples = transform(
                starts, lambda start: _in_text_order(kmers, ring, start, tuple_size)
            )
            return transform(
                tuples, lambda kmer_tuple, index: F.hash(index, kmer_tuple)
            )

        return let(_build_hash_ring(kmers), compute_coordinates)

    def apply_character_fallback(token_array: Column) -> Column:
        characters = regexp_extract_all(
            array_join(token_array, " "), lit(CHARACTER_PATTERN), 0
        )
        return when(F.size(token_array) < k + tuple_size, characters).otherwise(
            token_array
        )

    tokens = regexp_extract_all(
        coalesce(text, lit("")), lit(unit or _WORD_OR_CHARACTER_PATTERN), 0
    )
    if unit is None:
        tokens = let(tokens, apply_character_fallback)
    return let(
        let(tokens, lambda token_array: _kmer_hashes(token_array, k)), build_signature
    )


def signature_similarity(left: Column | str, right: Column | str) -> Column:
    """Return the fraction of matching coordinates in two signatures, or null if either is null."""
    matches = zip_with(left, right, lambda x, y: x == y)
    return try_divide(array_size(array_remove(matches, False)), array_size(left))


def fingerprint(signature: Column | str) -> Column:
    """Encode a signature as a hex string with eight digits per coordinate."""
    digits = transform(
        signature, lambda value: F.right(F.hex(value.cast("long") + 2**36), lit(8))
    )
    return lower(array_join(digits, ""))


def _kmer_hashes(tokens: Column, k: int) -> Column:
    starts = sequence(lit(0), greatest(F.size(tokens) - k, lit(0)))
    return transform(
        starts,
        lambda start: xxhash64(*(get(tokens, start + offset) for offset in range(k))),
    )


def _build_hash_ring(kmers: Column) -> Column:
    """Return sorted longs with the (k-mer, occurrence number) hash in the high bits and the position in the low bits."""

    def rehash(sorted_kmers: Column) -> Column:
        def build_entry(element: Column, index: Column) -> Column:
            kmer = _hash_part(element)
            is_repeat = get(sorted_kmers, index - 1) >= kmer
            occurrence = when(
                is_repeat, index - count_below(sorted_kmers, kmer)
            ).otherwise(0)
            return _hash_part(xxhash64(kmer, occurrence)).bitwiseOR(
                element.bitwiseAND(_POSITION_MASK)
            )

        return sort_array(transform(sorted_kmers, build_entry))

    return let(
        sort_array(
            transform(
                kmers, lambda kmer, position: _hash_part(kmer).bitwiseOR(position)
            )
        ),
        rehash,
    )


def _in_text_order(kmers: Column, ring: Column, start: Column, count: int) -> Column:
    positions = array(
        *(
            get(ring, (start + offset) % F.size(ring)).bitwiseAND(_POSITION_MASK)
            for offset in range(count)
        )
    )
    return transform(
        sort_array(positions), lambda position: get(kmers, position.cast("int"))
    )


def _hash_part(value: Column) -> Column:
    return value.bitwiseAND(lit(~_POSITION_MASK).cast("long"))
