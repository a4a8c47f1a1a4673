"""Logistic mixing of bit predictions (Mahoney, 2005), vectorized over the bytes of a batch.

A *gram* holds a byte of text, the five preceding bytes and a hash of the current word prefix. A byte's prediction
depends only on its gram, so the grams of a batch are deduplicated before any bit-level processing.

Each context has a separate *slot* for each nibble of the byte. A slot counts occurrences of the 16 nibble values in
that context, and uses the counts to predict each of the 15 binary decisions that distinguish those values.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import cycle
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from threadtone.llm.batches import segment_positions, find_run_starts, get_utf8_buffers
from threadtone.llm.hashes import approximate_argsort
from threadtone.llm.words import mix_hashes

# The low six bytes of ``window`` hold the text. The 48-bit word hash spans the top 16 bits of ``window`` and ``word``.
GRAM = np.dtype([("window", "<u8"), ("word", "<u4")])

_HISTORY_BYTES = 5
# There is one context per order (the number of preceding bytes), plus one for the current word prefix.
_SHORT_ORDERS = (1, 2)
_LONG_ORDERS = (3, _HISTORY_BYTES)
NUM_CONTEXTS = len(_SHORT_ORDERS) + len(_LONG_ORDERS) + 1
# A word's hash is the sum of its bytes, each weighted by an odd multiplier for its position in the word.
_POSITION_MULTIPLIERS = mix_hashes(np.arange(256, dtype=np.uint64)) | 1

_END_MARKER = "\n"
# Scale factor for quantizing log odds to int8.
_STRETCH_SCALE = 12
# Count thresholds for a slot's confidence level. The confidence levels of the last three contexts gate the mixer.
_CONFIDENCE_STEPS = (1, 4, 32)
_NUM_GATES = 8 * 4**3
_NUM_KNOTS = 25
_GRAM_BATCH_SIZE = 4096
_TRAINING_BATCH_SIZE = 256
_LEARNING_RATE = 0.05

# Lookup tables by bit position and byte: the bit, its prefix with a leading 1, and the same prefix within each nibble.
_BYTES = np.arange(256)
_SHIFTS = np.arange(8, 0, -1)[:, None]
_BITS = (_BYTES >> _SHIFTS - 1 & 1).astype(np.float32)
_PREFIXES = (256 | _BYTES) >> _SHIFTS
_DECISIONS = np.stack(
    [(16 | nibble) >> _SHIFTS[4:] for nibble in (_BYTES >> 4, _BYTES & 15)]
)
# Indexed by branch (0 or 1), nibble value and decision: 1 if the value takes that branch at that decision.
_SIDES = np.zeros((2, 16, 15))
_SIDES[_BITS[4:, :16].astype(int), _BYTES[:16], _DECISIONS[1, :, :16] - 1] = 1


def extract_grams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the grams of all texts in order, and the gram count per text.

    Each text is normalized first: ASCII is lowercased, whitespace is trimmed and collapsed, and an end marker is added.
    """
    windows, hashed_idx, hashed_grams, sizes = extract_gram_parts(texts)
    windows[hashed_idx] = hashed_grams["window"]
    grams = np.zeros(len(windows), GRAM)
    grams["window"], grams["word"][hashed_idx] = windows, hashed_grams["word"]
    return grams, sizes


def extract_gram_parts(
    texts: pa.Array,
) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Return all six-byte windows, the indices of grams with a word hash, those grams, and the gram count per text."""
    data, offsets = get_utf8_buffers(
        pc.binary_join_element_wise(
            _END_MARKER * 7, _normalize_texts(texts), _END_MARKER, ""
        )
    )
    is_text = np.ones(len(data), bool)
    is_text[offsets[:-1, None] + np.arange(7)] = False
    windows = np.ndarray(len(data) - 7, ">u8", data, strides=(1,)).astype(np.uint64)[
        is_text[7:]
    ]
    windows &= _low_bytes_mask(_HISTORY_BYTES + 1)
    # If the history includes the space before the word, it already holds the whole word prefix, so the hash stays 0.
    no_space = reduce(
        np.minimum, (data[7 - lag : -lag] for lag in range(1, _HISTORY_BYTES + 1))
    ) > ord(" ")
    hashed_idx = np.flatnonzero(no_space[is_text[7:]])
    word_windows = windows.take(hashed_idx)
    hashed_grams = np.empty(len(hashed_idx), GRAM)
    hashes = _word_hashes(
        word_windows >> 8, find_run_starts(hashed_idx - np.arange(len(hashed_idx)))
    )
    hashed_grams["window"], hashed_grams["word"] = (
        hashes >> 48 << 48 | word_windows,
        hashes >> 16,
    )
    return windows, hashed_idx, hashed_grams, np.diff(offsets) - 7


def hash_grams(grams: np.ndarray) -> np.ndarray:
    """Return a 64-bit hash of each gram."""
    return (mix_hashes(grams["window"]) + grams["word"]).view(np.int64)


def deduplicate_grams(grams: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct grams and the inverse indices that map each input gram to one of them."""
    order, group_ids, first_idx = approximate_argsort(hash_grams(grams))
    inverse = np.empty_like(group_ids)
    inverse[order] = group_ids
    return grams.take(first_idx), inverse


def compute_predictors(counts: np.ndarray) -> np.ndarray:
    """Return one row per slot: its confidence level, then the quantized log odds of a 1 for each decision."""
    table = np.empty(counts.shape, np.int8)
    for start in range(0, len(counts), _GRAM_BATCH_SIZE):
        batch = slice(start, start + _GRAM_BATCH_SIZE)
        zeros, ones = (counts[batch] @ _SIDES).astype(np.float32)
        table[batch, 0] = np.searchsorted(
            _CONFIDENCE_STEPS, zeros[:, 0] + ones[:, 0], "right"
        )
        table[batch, 1:] = np.rint(
            _STRETCH_SCALE * np.log((ones + 0.3) / (zeros + 0.3))
        ).clip(-127, 127)
    return table


@dataclass(frozen=True, eq=False)
class Predictors:
    """Lookup tables from the 64-bit keys of observed slots to their predictors, one per context and nibble.

    Each table ends with a row of zeros, used as the fallback for unseen slots.
    """

    tables: list[tuple[pd.Index, np.ndarray]]

    @classmethod
    def of_short(cls, grams: np.ndarray, counts: np.ndarray) -> "Predictors":
        """Build predictors for the order-1 and order-2 contexts."""
        return cls._of(_suffix_contexts(grams, _SHORT_ORDERS), grams, counts)

    @classmethod
    def of_long(cls, grams: np.ndarray, counts: np.ndarray) -> "Predictors":
        """Build predictors for the order-3, order-5 and word contexts."""
        return cls._of(_long_contexts(grams), grams, counts)

    @classmethod
    def _of(
        cls, contexts: list[np.ndarray], grams: np.ndarray, counts: np.ndarray
    ) -> "Predictors":
        symbols = grams["window"].astype(np.uint8)
        weights = counts.astype(float)
        tables = []
        for i, slots in enumerate(_slots(contexts, symbols)):
            codes, keys = pd.factorize(slots)
            histogram = np.bincount(
                codes * 16 + (symbols & 15 if i % 2 else symbols >> 4),
                weights,
                16 * len(keys) + 16,
            )
            tables.append(
                (pd.Index(keys), compute_predictors(histogram.reshape(-1, 16)))
            )
        return cls(tables)


def compute_evidence(
    grams: np.ndarray, short_predictors: Predictors, long_predictors: Predictors
) -> np.ndarray:
    """Return the mixer inputs per gram and context: the log odds of the eight bits, then each nibble's confidence."""
    contexts = _suffix_contexts(grams, _SHORT_ORDERS) + _long_contexts(grams)
    return _read_evidence(
        grams,
        _find_slots(grams, contexts, short_predictors.tables + long_predictors.tables),
    )


def compute_evidence_by_fold(
    grams: np.ndarray, counts: np.ndarray, short_by_fold: list[Predictors]
) -> Iterator[np.ndarray]:
    """Yield out-of-fold evidence for the grams in each fold, where each column of ``counts`` is a fold.

    Short contexts use the fold's predictors in ``short_by_fold``; long contexts use the counts of the other folds.
    Long-context slots are factorized once for all folds; only those seen both in and out of a fold get predictors.
    """
    symbols = grams["window"].astype(np.uint8)
    totals = counts.sum(axis=1)
    factorized = [pd.factorize(keys) for keys in _slots(_long_contexts(grams), symbols)]
    for fold_counts, short_predictors in zip(counts.T, short_by_fold):
        fold_idx = np.flatnonzero(fold_counts > 0)
        train_idx = np.flatnonzero(totals > fold_counts)
        fold_grams = grams.take(fold_idx)
        weights = (totals - fold_counts)[train_idx].astype(float)
        lookups = _find_slots(
            fold_grams,
            _suffix_contexts(fold_grams, _SHORT_ORDERS),
            short_predictors.tables,
        )
        for (codes, keys), nibbles in zip(
            factorized, cycle((symbols[train_idx] >> 4, symbols[train_idx] & 15))
        ):
            fold_codes = codes[fold_idx]
            train_codes = codes[train_idx]
            in_fold, in_train = np.zeros((2, len(keys)), bool)
            in_fold[fold_codes] = in_train[train_codes] = True
            shared_codes = np.flatnonzero(in_fold & in_train)
            rows = np.zeros(len(keys), np.int64)
            rows[shared_codes] = np.arange(1, len(shared_codes) + 1)
            histogram = np.bincount(
                rows[train_codes] * 16 + nibbles, weights, 16 * len(shared_codes) + 16
            ).reshape(-1, 16)
            histogram[0] = 0
            lookups.append((rows[fold_codes], compute_predictors(histogram)))
        yield _read_evidence(fold_grams, lookups)


class _Prediction(NamedTuple):
    """Forward-pass values for the eight bits of a batch of grams. Grams are on the last axis for NumPy performance."""

    bits: np.ndarray
    inputs: np.ndarray
    gates: np.ndarray
    mixed: np.ndarray
    knots: np.ndarray
    blend: np.ndarray
    refined: np.ndarray


@dataclass(frozen=True, eq=False)
class Mixer:
    """Gated logistic mixer with ``weights`` per context and gate, and a curve of ``refinements`` per byte prefix.

    The curve is an adaptive probability map: it corrects the mixed log odds based on past errors in that context.
    """

    weights: np.ndarray
    refinements: np.ndarray

    @classmethod
    def of(cls, parameters: np.ndarray | None = None) -> "Mixer":
        """Create a mixer from ``parameters``, defaulting to equal weights for all contexts."""
        if parameters is None:
            parameters = np.append(
                np.full(NUM_CONTEXTS * _NUM_GATES, 1.2 / NUM_CONTEXTS),
                np.zeros(256 * _NUM_KNOTS),
            )
        weights, refinements = np.split(
            parameters.astype(np.float32), [NUM_CONTEXTS * _NUM_GATES]
        )
        return cls(weights.reshape(NUM_CONTEXTS, _NUM_GATES), refinements)

    def parameters(self) -> np.ndarray:
        """Return all learned parameters as a flat vector."""
        return np.append(self.weights, self.refinements)

    def costs(
        self,
        grams: np.ndarray,
        short_predictors: Predictors,
        long_predictors: Predictors,
    ) -> np.ndarray:
        """Return the number of bits needed to encode the last byte of each gram."""
        costs = np.empty(len(grams))
        for start in range(0, len(grams), _GRAM_BATCH_SIZE):
            batch = grams[start:][:_GRAM_BATCH_SIZE]
            pred = self._predict(
                batch["window"].astype(np.uint8),
                compute_evidence(batch, short_predictors, long_predictors),
            )
            error_logits = ((1 - 2 * pred.bits) * pred.refined).clip(-30, 30)
            costs[start:][:_GRAM_BATCH_SIZE] = np.log1p(np.exp(error_logits)).sum(
                axis=0, dtype=float
            )
        return costs / np.log(2)

    def learn(
        self, symbols: np.ndarray, evidence: np.ndarray, sample_weights: np.ndarray
    ) -> None:
        """Update the parameters in place with one sequential pass of mini-batch AdaGrad over the weighted bytes."""
        weight_sq_grads = np.ones_like(self.weights)
        refinement_sq_grads = np.ones_like(self.refinements)
        for start in range(0, len(symbols), _TRAINING_BATCH_SIZE):
            batch = slice(start, start + _TRAINING_BATCH_SIZE)
            pred = self._predict(symbols[batch], evidence[batch])
            errors = (
                0.5 + 0.5 * np.tanh(logits / 2) - pred.bits
                for logits in (pred.mixed, pred.refined)
            )
            mixed_error, refined_error = (
                error * sample_weights[batch] for error in errors
            )
            weight_grad = np.stack(
                [
                    np.bincount(
                        pred.gates.ravel(), (mixed_error * x).ravel(), _NUM_GATES
                    )
                    for x in pred.inputs
                ]
            )
            knots = np.append(pred.knots, pred.knots + 1)
            knot_weights = np.stack([1 - pred.blend, pred.blend])
            refinement_grad = np.bincount(
                knots, (refined_error * knot_weights).ravel(), len(self.refinements)
            )
            for params, sq_grads, grad in (
                (self.weights, weight_sq_grads, weight_grad),
                (self.refinements, refinement_sq_grads, refinement_grad),
            ):
                sq_grads += grad**2
                params -= _LEARNING_RATE * grad / np.sqrt(sq_grads)

    def _predict(self, symbols: np.ndarray, evidence: np.ndarray) -> _Prediction:
        by_context = np.ascontiguousarray(evidence.transpose(1, 2, 0))
        inputs = by_context[:, :8].astype(np.float32) * np.float32(1 / _STRETCH_SCALE)
        order3_conf, order5_conf, word_conf = by_context[-3:, 8:].astype(np.int64)
        gates = (
            np.repeat((order3_conf * 16 + order5_conf * 4 + word_conf) * 8, 4, axis=0)
            + np.arange(8)[:, None]
        )
        mixed = (self.weights.take(gates, axis=1) * inputs).sum(axis=0)
        position = (mixed + _NUM_KNOTS // 2).clip(0, _NUM_KNOTS - 1.001)
        lower_knot = np.floor(position)
        knots = _PREFIXES.take(symbols, axis=1) * _NUM_KNOTS + lower_knot.astype(
            np.int64
        )
        blend = position - lower_knot
        refined = (
            mixed
            + self.refinements.take(knots) * (1 - blend)
            + self.refinements[1:].take(knots) * blend
        )
        return _Prediction(
            _BITS.take(symbols, axis=1), inputs, gates, mixed, knots, blend, refined
        )


def _find_slots(
    grams: np.ndarray,
    contexts: list[np.ndarray],
    tables: list[tuple[pd.Index, np.ndarray]],
) -> list[tuple[np.ndarray, np.ndarray]]:
    """Return the row index of each gram's slot and the predictor table, per context and nibble."""
    slots = _slots(contexts, grams["window"].astype(np.uint8))
    return [
        (index.get_indexer(keys), table) for keys, (index, table) in zip(slots, tables)
    ]


def _read_evidence(
    grams: np.ndarray, lookups: list[tuple[np.ndarray, np.ndarray]]
) -> np.ndarray:
    decisions = _DECISIONS.take(grams["window"].astype(np.uint8), axis=2)
    evidence = np.empty((NUM_CONTEXTS, 10, len(grams)), np.int8)
    for i, (rows, table) in enumerate(lookups):
        (context, nibble), row_offsets = divmod(i, 2), rows * 16
        evidence[context, 4 * nibble : 4 * nibble + 4] = table.ravel().take(
            row_offsets + decisions[nibble]
        )
        evidence[context, 8 + nibble] = table.ravel().take(row_offsets)
    # A word prefix of zero or one byte, together with the preceding space, is equivalent to a short context.
    for context, order in reversed(list(enumerate(_SHORT_ORDERS))):
        short_prefix_idx = np.flatnonzero(
            grams["window"] >> 8 * order & 255 <= ord(" ")
        )
        evidence[-1, :, short_prefix_idx] = evidence[context, :, short_prefix_idx]
    return evidence.transpose(2, 0, 1)


def _normalize_texts(texts: pa.Array) -> pa.Array:
    """Lowercase ASCII letters, trim each text and collapse runs of whitespace to a single space."""
    data, offsets = get_utf8_buffers(
        pc.ascii_trim_whitespace(pc.ascii_lower(texts.cast(pa.string())))
    )
    is_space = (data == ord(" ")) | (data >= ord("\t")) & (data <= ord("\r"))
    extra_space_idx = np.flatnonzero(is_space[:-1] & is_space[1:])
    data = np.delete(np.maximum(data, is_space * np.uint8(ord(" "))), extra_space_idx)
    offsets = (offsets - np.searchsorted(extra_space_idx, offsets)).astype(np.int32)
    return pa.StringArray.from_buffers(
        len(texts), pa.py_buffer(offsets), pa.py_buffer(data)
    )


def _word_hashes(histories: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Hash the word prefix at each of the consecutive within-word ``histories``. Words begin at ``starts``."""
    sizes = np.diff(starts, append=len(histories))
    prefixes = histories[starts]
    terms = _POSITION_MULTIPLIERS.take(
        segment_positions(sizes) + _HISTORY_BYTES & 255
    ) * (histories & 255)
    terms[starts] += sum(
        _POSITION_MULTIPLIERS[_HISTORY_BYTES - lag] * (prefixes >> 8 * lag & 255)
        for lag in range(1, _HISTORY_BYTES)
    )
    sums = np.cumsum(terms)
    return sums - np.repeat(sums[starts] - terms[starts], sizes)


def _suffix_contexts(grams: np.ndarray, orders: tuple[int, ...]) -> list[np.ndarray]:
    history = grams["window"] >> 8
    return [mix_hashes(history & _low_bytes_mask(order)) for order in orders]


def _long_contexts(grams: np.ndarray) -> list[np.ndarray]:
    history = grams["window"] >> 8
    word_mask = np.full(len(grams), _low_bytes_mask(8), np.uint64)
    for lag in reversed(range(_HISTORY_BYTES)):
        word_mask[history >> 8 * lag & 255 <= ord(" ")] = _low_bytes_mask(lag + 1)
    return [
        *_suffix_contexts(grams, _LONG_ORDERS),
        mix_hashes(mix_hashes(history & word_mask) + grams["word"]),
    ]


def _slots(contexts: list[np.ndarray], symbols: np.ndarray) -> list[np.ndarray]:
    """Return the slot keys per context and nibble. The low nibble's key also depends on the high nibble."""
    return [
        keys.view(np.int64)
        for context in contexts
        for keys in (context, context + (16 | symbols >> 4))
    ]


def _low_bytes_mask(num_bytes: int) -> int:
    return (1 << 8 * num_bytes) - 1
