"""Tokenize text using a ``tokenizers`` definition file, caching each distinct word's token ids per worker."""

import json
import os
import string
from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from threadtone.llm.batches import (
    to_list_array,
    cache_per_worker,
    iter_slices,
    get_utf8_buffers,
)

# Each batch lookup scans the whole cache, so texts are encoded in larger slices than usual.
ENCODE_SLICE_BYTES = 4 << 20

_CACHE_BYTES = 32 << 20
_LIBRARY_CALL_BYTES = 64 << 10

# Pre-tokenizer and normalizer steps that never let a token span a word boundary.
_WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_WORD_SPLITTERS = (
    {"type": "ByteLevel", "add_prefix_space": False, "use_regex": True},
    {
        "type": "Split",
        "pattern": {"Regex": _WORD_PATTERN},
        "behavior": "Removed",
        "invert": True,
    },
)
_WORD_LOCAL_STEPS = (
    {"type": "NFC"},
    {"type": "Lowercase"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "ByteLevel", "add_prefix_space": False},
)

_IS_LETTER = np.isin(np.arange(256), list(string.ascii_letters.encode()))
# The second-to-last UTF-8 byte of every non-ASCII whitespace character.
_MAY_BE_MULTIBYTE_SPACE = np.isin(np.arange(256), [0x80, 0x81, 0x9A, 0xA0, 0xC2])

Encode = Callable[[pa.Array], pa.ListArray]


def resolve_tokenizer_path(name: str, tokenizer_dir: str | None = None) -> str:
    """Return the path of a tokenizer definition in ``tokenizer_dir``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], name)


def load_encoder(spark: SparkSession, path: str, end_id: int) -> Encode:
    """Return a function for use in Spark tasks that encodes each text as token ids followed by ``end_id``.

    The file at ``path`` is read on the driver and broadcast, so executors need no local copy. No other special tokens
    are added, and any that appear literally in a text are encoded as ordinary text, so a document cannot inject an
    end-of-document token.
    """
    with open(path, encoding="utf-8") as file:
        get_encoder = cache_per_worker(spark, CachingEncoder, file.read(), end_id)
    return lambda texts: get_encoder().encode(texts)


class CachingEncoder:
    """An encoder that caches token ids per word, matching ``tokenizers`` exactly while running many times faster.

    Texts are split only where the pre-tokenizer is known to split them. For unsupported tokenizer definitions, texts
    are encoded whole. A full cache evicts its newer half, since the older half holds the frequent words.
    """

    def __init__(self, definition: str, end_id: int):
        self._library = Tokenizer.from_str(definition)
        self._library.encode_special_tokens = True
        self._library.no_truncation()
        self._library.no_padding()
        # Spark allocates one core per task.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._cuts_words = _supports_word_caching(json.loads(definition))
        self._end_id = end_id
        self._known = pa.array([], pa.large_string())
        self._known_ids = pa.array([], pa.list_(pa.int32()))

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Return each text's token ids followed by the end id. ``texts`` must not contain nulls."""
        data, text_offsets = get_utf8_buffers(texts)
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[text_offsets] = True
        if self._cuts_words:
            is_boundary[_find_word_boundaries(data)] = True
        word_offsets = np.flatnonzero(is_boundary)
        words = pa.LargeStringArray.from_buffers(
            len(word_offsets) - 1, pa.py_buffer(word_offsets), pa.py_buffer(data)
        )
        dict_encoded = words.dictionary_encode()
        ids = self._ids_of(dict_encoded.dictionary).take(dict_encoded.indices)
        id_offsets = ids.offsets.to_numpy()[np.searchsorted(word_offsets, text_offsets)]
        return to_list_array(
            np.insert(ids.values.to_numpy(), id_offsets[1:], self._end_id),
            np.diff(id_offsets) + 1,
        )

    def _ids_of(self, words: pa.Array) -> pa.ListArray:
        # Indexing the small batch and probing it with the cache is cheaper than indexing the cache for every batch.
        batch_indices = pc.index_in(self._known, words).fill_null(-1).to_numpy()
        cache_indices = np.full(len(words), -1)
        cache_indices[batch_indices[batch_indices >= 0]] = np.flatnonzero(
            batch_indices >= 0
        )
        is_miss = cache_indices < 0
        new_words = words.filter(is_miss)
        cache_indices[is_miss] = len(self._known) + np.arange(len(new_words))
        new_ids = [
            self._ask_library(new_words[chunk])
            for chunk in iter_slices(new_words, _LIBRARY_CALL_BYTES)
        ]
        self._known = pa.concat_arrays([self._known, new_words])
        self._known_ids = pa.concat_arrays([self._known_ids, *new_ids])
        ids = self._known_ids.take(cache_indices)
        if self._known.nbytes + self._known_ids.nbytes > _CACHE_BYTES:
            half = len(self._known) // 2
            self._known, self._known_ids = self._known[:half], self._known_ids[:half]
        return ids

    def _ask_library(self, words: pa.Array) -> pa.ListArray:
        encodings = self._library.encode_batch_fast(
            words.to_numpy(False).tolist(), add_special_tokens=False
        )
        return pa.array([encoding.ids for encoding in encodings], pa.list_(pa.int32()))


def _find_word_boundaries(data: np.ndarray) -> np.ndarray:
    """Return byte offsets of spaces and newlines after a visible character, and periods and commas after a letter."""
    space_offsets = np.flatnonzero((data[2:] == ord(" ")) | (data[2:] == ord("\n"))) + 2
    prev_bytes = data[space_offsets - 1]
    after_visible = (prev_bytes > ord(" ")) & (
        (prev_bytes < 0x80) | ~_MAY_BE_MULTIBYTE_SPACE[data[space_offsets - 2]]
    )
    punct_offsets = np.flatnonzero((data[1:] == ord(".")) | (data[1:] == ord(","))) + 1
    return np.append(
        space_offsets[after_visible], punct_offsets[_IS_LETTER[data[punct_offsets - 1]]]
    )


def _supports_word_caching(definition: dict) -> bool:
    def get_steps(component: dict | None, name: str) -> list[dict]:
        return component.get(name, [component]) if component else []

    def matches_any(step: dict, patterns: tuple[dict, ...]) -> bool:
        return any(
            all(step.get(name) == value for name, value in pattern.items())
            for pattern in patterns
        )

    splitter, *remaining_steps = get_steps(
        definition.get("pre_tokenizer"), "pretokenizers"
    ) or [{}]
    other_steps = (
        get_steps(definition.get("normalizer"), "normalizers") + remaining_steps
    )
    return (
        matches_any(splitter, _WORD_SPLITTERS)
        and all(matches_any(step, _WORD_LOCAL_STEPS) for step in other_steps)
        and all(token["special"] for token in definition.get("added_tokens", []))
    )
