"""Toxicity scoring with FTRL-proximal logistic regression over hashed word n-grams and skip-grams."""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, octet_length, pmod, xxhash64

from threadtone.llm.batches import (
    map_groups,
    map_text,
    find_run_starts,
    iter_slices,
    text_or_empty,
)
from threadtone.llm.frames import SideTable, get_shuffle_partitions
from threadtone.llm.ftrl import Example, Ftrl, logistic
from threadtone.llm.words import (
    combine_hashes,
    hash_strings,
    letters_only,
    mix_hashes,
    split_words,
)
from threadtone.sources.storage import materialize

_BIAS_INDEX = -1
# A feature id is packed into 63 bits together with its text's row index in the slice.
_MAX_HASH_BITS = 40
_ROW_BYTES = 64
_SLICE_BYTES = 512 << 10
_PRIOR_TEXTS = 2
_STANDARD_ERRORS = 1
# ``counts`` packs sorted feature ids with their document frequencies in the toxic and clean classes.
_LOCAL_COUNTS = "bucket long, learner long, counts binary"
_GLOBAL_COUNTS = "learner long, counts binary, toxic long, clean long"


@dataclass(frozen=True)
class FeatureConfig:
    """Feature extraction settings. Words are lowercased runs of letters.

    Features are n-grams of up to ``ngrams`` words, word pairs with up to ``skips`` words between them, and word
    prefixes of each length in ``stems``, which catch unseen inflections of a known insult. Weights are stored
    sparsely, so ``hash_bits`` can be large enough to make collisions rare.
    """

    ngrams: int = 2
    skips: int = 1
    stems: tuple[int, ...] = (3, 5, 7)
    hash_bits: int = _MAX_HASH_BITS

    def __post_init__(self):
        if not 0 < self.hash_bits <= _MAX_HASH_BITS:
            raise ValueError(f"hash_bits must be from 1 to {_MAX_HASH_BITS}")

    def of(
        self, texts: pa.Array, among: pa.Array | None = None
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the row index, feature id and sublinear term frequency of each distinct feature in each text.

        If ``among`` is given, only those feature ids are included.
        """
        words = split_words(letters_only(texts))
        hashes = hash_strings(words.vocabulary)[words.codes]
        stems = [
            pc.utf8_slice_codeunits(words.vocabulary, 0, size).dictionary_encode()
            for size in self.stems
        ]
        stem_inputs = [
            (hash_strings(stem.dictionary)[stem.indices][words.codes], [0])
            for stem in stems
        ]
        patterns = [range(size) for size in range(1, self.ngrams + 1)] + [
            (0, gap + 2) for gap in range(self.skips)
        ]
        key_arrays = []
        for feature_type, (tokens, offsets) in enumerate(
            stem_inputs + [(hashes, pattern) for pattern in patterns]
        ):
            count = max(len(tokens) - offsets[-1], 0)
            gram_hashes = combine_hashes(
                *(tokens[offset:][:count] for offset in offsets)
            )
            feature_ids = (
                mix_hashes(gram_hashes, feature_type) >> (64 - self.hash_bits)
            ).view(np.int64)
            keep_mask = words.rows[:count] == words.rows[offsets[-1] :]
            if among is not None:
                keep_mask &= pc.is_in(feature_ids, among).to_numpy(False)
            key_arrays.append(
                words.rows[:count][keep_mask] << self.hash_bits | feature_ids[keep_mask]
            )
        keys = np.sort(np.concatenate(key_arrays))
        run_starts = find_run_starts(keys)
        values = 1 + np.log(np.diff(run_starts, append=len(keys)), dtype=np.float32)
        return (
            keys[run_starts] >> self.hash_bits,
            keys[run_starts] & ((1 << self.hash_bits) - 1),
            values,
        )


@dataclass(frozen=True, eq=False)
class ToxicityModel:
    """A sparse linear model of sorted feature ids (``coordinates``) and their ``weights``. All other weights are 0."""

    features: FeatureConfig
    coordinates: np.ndarray
    weights: np.ndarray
    bias: float

    def score(self, text: Column | str) -> Column:
        """Return the probability that the whole text is toxic. Null, empty and wordless texts use only the bias."""
        features, bias = self.features, self.bias
        broadcast_model = SparkSession.active().sparkContext.broadcast(
            (self.coordinates, self.weights)
        )

        def predict_proba(texts: pa.Array) -> pa.Array:
            vocab, weights = broadcast_model.value
            rows, feature_ids, values = features.of(texts, among=pa.array(vocab))
            contributions = weights[np.searchsorted(vocab, feature_ids)] * values
            return pa.array(
                logistic(bias + np.bincount(rows, contributions, len(texts)))
            )

        return map_text(text, predict_proba, "double")


def join_labels(
    docs: DataFrame, labels: DataFrame, label_col: str = "toxic"
) -> DataFrame:
    """Return ``text`` and ``label`` for each labelled document. Conflicting labels resolve to toxic."""
    doc_labels = (
        labels.filter(col(label_col).isNotNull())
        .groupBy("doc_id")
        .agg(F.max(label_col).alias("label"))
    )
    return (
        SideTable.store(doc_labels)
        .join_to(docs.select("doc_id", "text"), "doc_id", "text")
        .select("text", "label")
    )


def train_toxicity(
    examples: DataFrame,
    features: FeatureConfig = FeatureConfig(),
    optimizer: Ftrl = Ftrl(),
    learner_bytes: int = 6 << 20,
    max_weights: int = 200_000,
) -> ToxicityModel:
    """Fit a model to all ``examples`` (``text``, ``label``).

    Examples are hash-partitioned across learners with about ``learner_bytes`` of text each, so task memory does not
    grow with the dataset. Features are counted globally, and each feature's weight is averaged over the learners that
    saw it. If L1 regularization leaves more than ``max_weights`` nonzero weights, only the largest by magnitude are
    kept, which bounds the broadcast size.

    Examples are deduplicated, null labels are ignored and null texts are treated as empty. With no examples, every
    score is 0.5.
    """
    examples = examples.filter(col("label").isNotNull()).select(
        text_or_empty("text").alias("text"), col("label").cast("boolean")
    )
    sizes = examples.select(
        xxhash64("text"), "label", octet_length("text").alias("size")
    ).distinct()
    n_learners = (
        sizes.agg(F.sum(col("size") + _ROW_BYTES)).first()[0] or 0
    ) // learner_bytes + 1
    train_df = examples.withColumn(
        "learner", pmod(xxhash64("text"), lit(n_learners))
    ).distinct()
    train_df = materialize(train_df)
    n_tasks = min(2 * n_learners, get_shuffle_partitions(examples.sparkSession))
    counts = materialize(_count_features(train_df, features, n_learners, n_tasks))
    toxic_total, clean_total = (
        total or 0 for total in counts.agg(F.sum("toxic"), F.sum("clean")).first()
    )
    toxic_prior = (toxic_total + 1) / (toxic_total + clean_total + 2)

    def fit_group(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        feature_ids, weights, doc_freqs = _train_learner(
            batches, features, optimizer, toxic_prior
        )
        yield pa.record_batch(
            {"coordinate": feature_ids, "weight": weights, "texts": doc_freqs}
        )

    learner_inputs = train_df.unionByName(
        counts.select("learner", "counts").dropna(), allowMissingColumns=True
    )
    schema = "coordinate long, weight double, texts long"
    sort_keys = [xxhash64("text"), "label"]
    avg_weights = (
        map_groups(learner_inputs, "learner", fit_group, schema, sort_keys, n_tasks)
        .groupBy("coordinate")
        .agg((F.sum(col("weight") * col("texts")) / F.sum("texts")).alias("weight"))
        .filter((col("weight") != 0) | (col("coordinate") == _BIAS_INDEX))
        .orderBy(col("coordinate") != _BIAS_INDEX, F.abs("weight").desc(), "coordinate")
        .limit(max_weights + 1)
        .toArrow()
        .sort_by("coordinate")
    )
    if not avg_weights.num_rows:
        return ToxicityModel(features, np.empty(0, np.int64), np.empty(0), 0.0)
    weights = avg_weights["weight"].to_numpy()
    return ToxicityModel(
        features,
        avg_weights["coordinate"].to_numpy()[1:],
        weights[1:],
        float(weights[0]),
    )


def _count_features(
    train_df: DataFrame, features: FeatureConfig, n_buckets: int, n_tasks: int
) -> DataFrame:
    """Return global per-class counts for each learner's features, dropping features found in only one example.

    Counts are aggregated in ``n_buckets`` feature id ranges. Each bucket also emits a totals row with a null learner.
    """
    bucket_width = (1 << features.hash_bits) // n_buckets + 1

    def count_local(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table, keys = pa.Table.from_batches(batches), []
        texts = table["text"].combine_chunks()
        labels = table["label"].to_numpy()
        for chunk in iter_slices(texts, _SLICE_BYTES):
            rows, feature_ids, _ = features.of(texts[chunk])
            keys.append(feature_ids << 1 | labels[chunk][rows])
        keys = np.sort(np.concatenate(keys))
        run_starts = find_run_starts(keys >> 1)
        n_toxic = np.add.reduceat(keys & 1, run_starts)
        counts = np.stack(
            [
                keys[run_starts] >> 1,
                n_toxic,
                np.diff(run_starts, append=len(keys)) - n_toxic,
            ]
        )
        bucket_ids = counts[0] // bucket_width
        learner_id = table["learner"][0].as_py()
        for start, end in pairwise([*find_run_starts(bucket_ids), len(bucket_ids)]):
            row = {
                "bucket": bucket_ids[start],
                "learner": learner_id,
                "counts": _pack_counts(counts[:, start:end]),
            }
            yield pa.RecordBatch.from_pylist([row])

    def merge_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        partials = {
            row["learner"]: _unpack_counts(row["counts"])
            for batch in batches
            for row in batch.to_pylist()
        }
        feature_ids, *class_counts = np.concatenate(list(partials.values()), axis=1)
        unique_ids, inverse = np.unique(feature_ids, return_inverse=True)
        merged = np.stack(
            [
                unique_ids,
                *(
                    np.bincount(inverse, counts).astype(np.int64)
                    for counts in class_counts
                ),
            ]
        )
        is_shared = merged[1] + merged[2] > 1
        indices_by_learner = np.split(
            inverse, np.cumsum([partial.shape[1] for partial in partials.values()])[:-1]
        )
        n_toxic, n_clean = (
            [total] + [0] * len(partials)
            for total in merged[1:, is_shared].sum(axis=1).tolist()
        )
        packed = [
            None,
            *(
                _pack_counts(merged[:, indices[is_shared[indices]]])
                for indices in indices_by_learner
            ),
        ]
        yield pa.record_batch(
            {
                "learner": [None, *partials],
                "counts": packed,
                "toxic": n_toxic,
                "clean": n_clean,
            }
        )

    local_counts = map_groups(
        train_df, "learner", count_local, _LOCAL_COUNTS, tasks=n_tasks
    )
    return map_groups(
        local_counts, "bucket", merge_counts, _GLOBAL_COUNTS, tasks=n_tasks
    )


def _pack_counts(counts: np.ndarray) -> bytes:
    """Compress counts with zstd, first delta-encoding the feature ids and byte-shuffling to get long runs of zeros."""
    values = np.concatenate([np.diff(counts[0], prepend=0), *counts[1:]])
    payload = values.view(np.uint8).reshape(-1, 8).T.tobytes()
    return len(payload).to_bytes(8) + pa.compress(payload, "zstd", asbytes=True)


def _unpack_counts(packed: bytes) -> np.ndarray:
    payload = np.frombuffer(
        pa.decompress(packed[8:], int.from_bytes(packed[:8]), "zstd", asbytes=True),
        np.uint8,
    )
    deltas, n_toxic, n_clean = (
        payload.reshape(8, -1).T.ravel().view(np.int64).reshape(3, -1)
    )
    return np.stack([np.cumsum(deltas), n_toxic, n_clean])


def _train_learner(
    batches: Iterator[pa.RecordBatch],
    features: FeatureConfig,
    optimizer: Ftrl,
    toxic_prior: float,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Train one learner and return its feature ids, weights and local document frequencies, including the bias."""
    inputs = pa.Table.from_batches(batches)
    table = inputs.filter(inputs["label"].is_valid())
    packed = inputs["counts"].drop_null().to_pylist()
    labels = table["label"].to_numpy()
    vocab, n_toxic, n_clean = np.concatenate(
        [np.empty((3, 0), np.int64), *map(_unpack_counts, packed)], axis=1
    )
    scale = _shrunk_log_count_ratio(n_toxic, n_clean, toxic_prior)
    vocab, scale = vocab[scale > 0], scale[scale > 0]
    examples = _build_examples(
        table["text"].combine_chunks(), features, pa.array(vocab)
    )
    weights, bias = optimizer.fit(
        [(indices, x * scale[indices]) for indices, x in examples], labels, len(vocab)
    )
    doc_freqs = np.bincount(
        np.concatenate([indices for indices, _ in examples]), minlength=len(vocab)
    )
    return (
        np.append(vocab, _BIAS_INDEX),
        np.append(weights * scale, bias),
        np.append(doc_freqs, len(labels)),
    )


def _build_examples(
    texts: pa.Array, features: FeatureConfig, vocab: pa.Array
) -> list[Example]:
    """Convert each text to a sparse vector over the feature ids in ``vocab``."""
    examples = []
    for chunk in iter_slices(texts, _SLICE_BYTES):
        rows, feature_ids, values = features.of(texts[chunk], among=vocab)
        offsets = np.searchsorted(rows, np.arange(1, chunk.stop - chunk.start))
        examples += zip(
            np.split(pc.index_in(feature_ids, vocab).to_numpy(), offsets),
            np.split(values, offsets),
        )
    return examples


def _shrunk_log_count_ratio(
    n_toxic: np.ndarray, n_clean: np.ndarray, toxic_prior: float
) -> np.ndarray:
    """Return each feature's scale: its absolute log-count ratio (Wang and Manning, 2012) shrunk by its standard error.

    A toxic text differs from a clean one in only a few of its thousands of features. Without scaling, noise in the
    other weights would accumulate with text length and overwhelm that signal.
    """
    n_toxic = n_toxic + _PRIOR_TEXTS * toxic_prior
    n_clean = n_clean + _PRIOR_TEXTS * (1 - toxic_prior)
    log_ratio = np.log(n_toxic / toxic_prior) - np.log(n_clean / (1 - toxic_prior))
    return np.maximum(
        np.abs(log_ratio) - _STANDARD_ERRORS * np.sqrt(1 / n_toxic + 1 / n_clean), 0
    ).astype(np.float32)
