"""Byte-level logistic context-mixing language model that trains on a full corpus and scores texts in bits.

Every distinct n-gram is counted, so the count table grows with the corpus. The table is hash-partitioned into *buckets*
by the last three bytes of each n-gram's context, which co-locates all counts for contexts of three or more bytes.
Shorter contexts have bounded cardinality and are broadcast. Records are shuffled in compressed blocks, one per row.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import groupby, pairwise
from operator import itemgetter

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, octet_length, pmod, xxhash64

from threadtone.llm.batches import (
    map_groups,
    map_slices,
    cache_per_worker,
    segment_positions,
    find_run_starts,
    text_or_empty,
)
from threadtone.llm.bit_mixer import (
    GRAM,
    Mixer,
    Predictors,
    deduplicate_grams,
    compute_evidence_by_fold,
    hash_grams,
    extract_gram_parts,
    extract_grams,
)
from threadtone.llm.frames import get_shuffle_partitions
from threadtone.llm.hashes import HashLookup, approximate_argsort, rough_order
from threadtone.llm.words import mix_hashes
from threadtone.sources.storage import materialize

_NUM_FOLDS = 4
# Target bytes of training text per bucket.
_BUCKET_BYTES = 2 << 20
# A task flushes partial counts after buffering this many n-grams with a word hash, or four times as many without.
_FLUSH_GRAMS = 1 << 20
# Each byte of text expands to several 64-bit values, so keep slices small enough to fit in the CPU cache.
_SLICE_BYTES = 1 << 17
_RECORDS_PER_ROW = 2048
_RECORD_BATCH_SIZE = 1 << 18
# Fixed-point scales: costs and parameters are summed as integers, so results do not depend on summation order.
_COST_SCALE = 1 << 24
_PARAMETER_SCALE = 1 << 10
# Maximum weight of a training step, relative to the average n-gram. More frequent n-grams are split over several steps.
_MAX_STEP_WEIGHT = 4

_PACKED_SCHEMA = "bucket long, kind long, size long, records binary"
_COUNTED, _ASKED, _PRICED, _PARTIAL = range(4)
_RECORD_DTYPES = (
    np.dtype([*GRAM.descr, ("counts", "<i8", _NUM_FOLDS)]),
    np.dtype([*GRAM.descr, ("key", "<i8")]),
    np.dtype([("key", "<i8"), ("cost", "<i8"), ("size", "<i8")]),
    # Each flush covers at most a few million bytes plus one text, so partial counts fit in 32 bits.
    np.dtype([*GRAM.descr, ("counts", "<u4", _NUM_FOLDS)]),
)


@dataclass(frozen=True, eq=False)
class ContextMixingModel:
    """Trained model: materialized n-gram ``counts`` in ``buckets``, ``short``-context predictors and a ``mixer``."""

    counts: DataFrame
    buckets: int
    short: Predictors
    mixer: Mixer

    def costs(
        self, docs: DataFrame, key: str = "doc_id", max_frequent: int = 1_500_000
    ) -> DataFrame:
        """Return the ``bits`` and ``bits_per_byte`` needed to encode each ``key``'s text, including end-of-text.

        ``key`` must be a non-null integer column; rows with the same key are summed. Costs for up to ``max_frequent``
        of the most frequent n-grams are broadcast. The rest are shuffled to their buckets, so this limit never
        affects the result. Scoring does not update the model. Null text is treated as empty.
        """
        frequent_costs = (
            self._price(self._frequent_grams(max_frequent))
            .select("key", "cost")
            .toArrow()
        )
        get_lookup = cache_per_worker(
            docs.sparkSession,
            HashLookup,
            *(column.to_numpy() for column in frequent_costs.columns),
        )
        buckets = self.buckets

        def build_queries(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            lookup, partial_costs = get_lookup(), []

            def split_by_frequency(batch: pa.RecordBatch) -> np.ndarray:
                if batch["key"].null_count:
                    raise ValueError(f"{key} must not be null")
                (grams, sizes), keys = (
                    extract_grams(batch["text"]),
                    batch["key"].to_numpy(),
                )
                costs = lookup.get(hash_grams(grams))
                starts = np.cumsum(sizes) - sizes
                rare_indices = np.flatnonzero(costs < 0)
                costs[rare_indices] = 0
                partial_costs.append(
                    _make_records(_PRICED, keys, np.add.reduceat(costs, starts), sizes)
                )
                rare_sizes = np.diff(
                    np.searchsorted(rare_indices, starts), append=len(rare_indices)
                )
                return _make_query_records(
                    grams.take(rare_indices), np.repeat(keys, rare_sizes)
                )

            for records in _rebatch_records(map(split_by_frequency, batches)):
                yield _pack_records(_ASKED, records, buckets)
                yield _pack_records(_PRICED, _concat_and_clear(partial_costs), buckets)

        queries_df = map_slices(
            docs.select(col(key).cast("long").alias("key"), "text"),
            build_queries,
            _PACKED_SCHEMA,
            _SLICE_BYTES,
        )
        bits = F.sum("cost") / _COST_SCALE
        by_key = self._price(queries_df).groupBy(col("key").alias(key))
        return by_key.agg(
            bits.alias("bits"), (bits / F.sum("size")).alias("bits_per_byte")
        )

    def _frequent_grams(self, limit: int) -> DataFrame:
        """Build queries for the n-grams above the lowest count threshold that selects at most ``limit`` of them."""

        def build_histogram(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for _, count_records in _unpack_records(batches):
                totals, num_grams = np.unique(
                    count_records["counts"].sum(axis=1), return_counts=True
                )
                yield pa.record_batch({"total": totals, "grams": num_grams})

        histogram = (
            self.counts.mapInArrow(build_histogram, "total long, grams long")
            .groupBy("total")
            .sum("grams")
            .toArrow()
        )
        totals, num_grams = (
            column.to_numpy()
            for column in histogram.sort_by([("total", "descending")]).columns
        )
        threshold = totals[np.cumsum(num_grams) > limit].max(initial=0)
        buckets = self.buckets

        def build_queries(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for _, count_records in _unpack_records(batches):
                frequent = count_records[
                    count_records["counts"].sum(axis=1) > threshold
                ]
                yield _pack_records(
                    _ASKED, _make_query_records(frequent, hash_grams(frequent)), buckets
                )

        return self.counts.mapInArrow(build_queries, _PACKED_SCHEMA)

    def _price(self, queries_df: DataFrame) -> DataFrame:
        """Return partial ``cost`` and ``size`` sums by ``key``. A task loads one bucket's counts and streams queries."""
        short_broadcast = queries_df.sparkSession.sparkContext.broadcast(self.short)
        mixer = self.mixer

        def score_bucket(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            long_predictors = Predictors.of_long(np.empty(0, GRAM), np.empty(0))
            for kind, group in groupby(_unpack_records(batches), itemgetter(0)):
                chunks = map(itemgetter(1), group)
                if kind == _COUNTED:
                    count_records = np.concatenate(list(chunks))
                    long_predictors = Predictors.of_long(
                        count_records, count_records["counts"].sum(axis=1)
                    )
                elif kind == _ASKED:
                    yield from (
                        _sum_costs(
                            records, short_broadcast.value, long_predictors, mixer
                        )
                        for records in chunks
                    )
                else:
                    yield from (
                        pa.record_batch(
                            {name: chunk[name] for name in chunk.dtype.names}
                        )
                        for chunk in chunks
                    )

        combined_df = self.counts.union(queries_df)
        num_tasks = _get_task_count(queries_df, self.buckets)
        return map_groups(
            combined_df,
            "bucket",
            score_bucket,
            "key long, cost long, size long",
            ["kind"],
            num_tasks,
        )


def train_context_mixing(docs: DataFrame) -> ContextMixingModel:
    """Count all n-grams in ``docs`` and use them to train a mixer over the per-context predictions.

    The mixer must be trained on out-of-sample predictions, so texts are assigned to folds by hash and each fold is
    predicted from the other folds' counts. Null text is treated as empty, and duplicate rows are counted each time.
    A model trained on empty input costs eight bits per byte.
    """
    texts = docs.select(text_or_empty("text").alias("text"))
    total_bytes = texts.agg(F.sum(octet_length("text") + 1)).first()[0] or 0
    buckets = max(total_bytes // _BUCKET_BYTES + 1, _NUM_FOLDS)

    def merge_partial_counts(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for count_records in _accumulate_counts(
            _merge_counts([records]) for _, records in _unpack_records(batches)
        ):
            yield _pack_records(_COUNTED, count_records, buckets)

    partial_df = _count_grams(
        texts.withColumn("fold", pmod(xxhash64("text"), lit(_NUM_FOLDS))), buckets
    )
    counts = materialize(
        map_groups(
            partial_df,
            "bucket",
            merge_partial_counts,
            _PACKED_SCHEMA,
            tasks=_get_task_count(docs, buckets),
        )
    )
    grams, fold_counts = _short_counts(counts)
    mixer = _train_mixer(counts, buckets, grams, fold_counts)
    return ContextMixingModel(
        counts, buckets, Predictors.of_short(grams, fold_counts.sum(axis=1)), mixer
    )


def _count_grams(texts: DataFrame, buckets: int) -> DataFrame:
    flush_grams = _FLUSH_GRAMS

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        unhashed, hashed, hashed_folds = [], [], []
        for batch in batches:
            windows, hashed_indices, grams, sizes = extract_gram_parts(batch["text"])
            folds = np.repeat(batch["fold"].to_numpy().astype(np.uint8), sizes)
            unhashed.append(np.delete(windows * _NUM_FOLDS + folds, hashed_indices))
            hashed.append(grams)
            hashed_folds.append(folds.take(hashed_indices))
            if sum(map(len, unhashed)) >= 4 * flush_grams:
                yield _pack_records(
                    _PARTIAL, _count_unhashed(_concat_and_clear(unhashed)), buckets
                )
            if sum(map(len, hashed)) >= flush_grams:
                yield _pack_records(
                    _PARTIAL,
                    _count_hashed(
                        _concat_and_clear(hashed), _concat_and_clear(hashed_folds)
                    ),
                    buckets,
                )
        if unhashed:
            yield _pack_records(
                _PARTIAL, _count_unhashed(_concat_and_clear(unhashed)), buckets
            )
        if hashed:
            yield _pack_records(
                _PARTIAL,
                _count_hashed(
                    _concat_and_clear(hashed), _concat_and_clear(hashed_folds)
                ),
                buckets,
            )

    return map_slices(texts, count_partition, _PACKED_SCHEMA, _SLICE_BYTES)


def _count_unhashed(packed_keys: np.ndarray) -> np.ndarray:
    """Count n-grams that have no word hash. Each is packed with its fold into one integer, so sorting groups them."""
    packed_keys.sort()
    starts = find_run_starts(packed_keys)
    windows = packed_keys[starts] // _NUM_FOLDS
    folds = (packed_keys[starts] - windows * _NUM_FOLDS).view(np.int64)
    gram_starts = find_run_starts(windows)
    gram_ids = np.repeat(
        np.arange(len(gram_starts)), np.diff(gram_starts, append=len(windows))
    )
    counts = np.zeros((len(gram_starts), _NUM_FOLDS), np.uint32)
    counts[gram_ids, folds] = np.diff(starts, append=len(packed_keys))
    return _make_records(_PARTIAL, windows[gram_starts], 0, counts)


def _count_hashed(grams: np.ndarray, folds: np.ndarray) -> np.ndarray:
    order, gram_ids, first_indices = approximate_argsort(hash_grams(grams))
    unique_grams = grams.take(first_indices)
    packed_keys = gram_ids * _NUM_FOLDS + folds.take(order)
    counts = np.bincount(packed_keys, minlength=len(unique_grams) * _NUM_FOLDS).reshape(
        -1, _NUM_FOLDS
    )
    return _make_records(_PARTIAL, unique_grams["window"], unique_grams["word"], counts)


def _accumulate_counts(chunks: Iterable[np.ndarray]) -> Iterator[np.ndarray]:
    """Yield one array of counts summed by n-gram, or nothing if ``chunks`` is empty."""
    buffer = []
    for chunk in chunks:
        buffer.append(chunk)
        if sum(map(len, buffer)) >= 2 * len(buffer[0]):
            buffer = [_merge_counts(buffer)]
    if buffer:
        yield _merge_counts(buffer)


def _merge_counts(chunks: list[np.ndarray]) -> np.ndarray:
    records = _concat_and_clear(chunks)
    unique_grams, gram_ids = deduplicate_grams(records)
    counts = np.column_stack(
        [np.bincount(gram_ids, fold_counts) for fold_counts in records["counts"].T]
    )
    return _make_records(_COUNTED, unique_grams["window"], unique_grams["word"], counts)


def _short_counts(counts: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Collect the distinct byte trigrams and their per-fold counts. UTF-8 limits these to a few million."""

    def aggregate_trigrams(count_records: np.ndarray) -> np.ndarray:
        return _merge_counts(
            [
                _make_records(
                    _COUNTED,
                    count_records["window"] & 0xFFFFFF,
                    0,
                    count_records["counts"],
                )
            ]
        )

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for trigrams in _accumulate_counts(
            aggregate_trigrams(records) for _, records in _unpack_records(batches)
        ):
            yield pa.record_batch(
                {
                    "run": trigrams["window"].astype(np.int64),
                    **dict(zip(fold_cols, trigrams["counts"].T)),
                }
            )

    fold_cols = [f"fold_{fold}" for fold in range(_NUM_FOLDS)]
    partial_df = counts.mapInArrow(
        count_partition, ", ".join(f"{name} long" for name in ["run", *fold_cols])
    )
    windows, *fold_counts = (
        column.to_numpy()
        for column in partial_df.groupBy("run").sum(*fold_cols).toArrow().columns
    )
    grams = np.zeros(len(windows), GRAM)
    grams["window"] = windows
    return grams, np.column_stack(fold_counts)


def _train_mixer(
    counts: DataFrame, buckets: int, short_grams: np.ndarray, short_counts: np.ndarray
) -> Mixer:
    """Train one mixer per bucket and average their parameters, weighted by each bucket's bytes of training text."""
    out_of_fold_counts = short_counts.sum(axis=1) - short_counts.T
    short_broadcast = counts.sparkSession.sparkContext.broadcast(
        [Predictors.of_short(short_grams, totals) for totals in out_of_fold_counts]
    )

    def train_bucket(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count_records = np.concatenate(
            [records for _, records in _unpack_records(batches)]
        )
        count_records = count_records.take(np.argsort(hash_grams(count_records)))
        terms = (
            np.append(
                _train_bucket_mixer(count_records, short_broadcast.value).parameters(),
                1.0,
            )
            * count_records["counts"].sum()
            * _PARAMETER_SCALE
        )
        yield pa.record_batch(
            {"place": np.arange(len(terms)), "term": np.rint(terms).astype(np.int64)}
        )

    terms_df = map_groups(
        counts,
        "bucket",
        train_bucket,
        "place long, term long",
        tasks=_get_task_count(counts, buckets),
    )
    sums = (
        terms_df.groupBy("place")
        .sum("term")
        .toArrow()
        .sort_by("place")
        .column(1)
        .to_numpy()
    )
    short_broadcast.unpersist()
    return Mixer.of(sums[:-1] / sums[-1] if len(short_grams) else None)


def _train_bucket_mixer(
    count_records: np.ndarray, out_of_fold_predictors: list[Predictors]
) -> Mixer:
    """Train a mixer on all of a bucket's n-grams in random order, using out-of-fold counts."""
    grams = count_records[list(GRAM.names)].astype(GRAM)
    counts = np.asfortranarray(count_records["counts"])
    evidence = np.concatenate(
        list(compute_evidence_by_fold(grams, counts, out_of_fold_predictors))
    )
    folds, gram_ids = np.nonzero(counts.T)
    symbols = grams["window"].astype(np.uint8)[gram_ids]
    weights = counts[gram_ids, folds]
    weights = weights / weights.mean()
    steps = np.ceil(weights / _MAX_STEP_WEIGHT).astype(np.int64)
    order = np.random.default_rng(0).permutation(
        np.repeat(np.arange(len(steps)), steps)
    )
    mixer = Mixer.of()
    mixer.learn(
        symbols[order],
        evidence.take(order, axis=0),
        (weights / steps).astype(np.float32)[order],
    )
    return mixer


def _sum_costs(
    queries: np.ndarray,
    short_predictors: Predictors,
    long_predictors: Predictors,
    mixer: Mixer,
) -> pa.RecordBatch:
    grams, gram_ids = deduplicate_grams(queries)
    costs = np.rint(mixer.costs(grams, short_predictors, long_predictors) * _COST_SCALE)
    key_indices, keys = pd.factorize(queries["key"])
    sums = np.bincount(key_indices, costs[gram_ids]).astype(np.int64)
    return pa.record_batch({"key": keys, "cost": sums, "size": np.zeros_like(sums)})


def _get_task_count(df: DataFrame, buckets: int) -> int:
    return min(2 * buckets, get_shuffle_partitions(df.sparkSession))


def _make_records(kind: int, *columns: np.ndarray | int) -> np.ndarray:
    records = np.empty(len(columns[0]), _RECORD_DTYPES[kind])
    for name, column in zip(records.dtype.names, columns):
        records[name] = column
    return records


def _make_query_records(grams: np.ndarray, keys: np.ndarray) -> np.ndarray:
    return _make_records(_ASKED, grams["window"], grams["word"], keys)


def _pack_records(kind: int, records: np.ndarray, buckets: int) -> pa.RecordBatch:
    """Pack ``records`` into compressed rows by bucket. Similar n-grams are sorted together to improve compression."""
    values = (
        records["key"].astype(np.uint64) << 8 if kind == _PRICED else records["window"]
    )
    bucket_ids = mix_hashes(values >> 8 & 0xFFFFFF) % np.uint64(buckets)
    sort_keys = (
        bucket_ids << 40 | (values >> 8 & 0xFFFFFF) << 16 | values >> 32 & 0xFFFF
    )
    order = rough_order(sort_keys << max(24 - buckets.bit_length(), 0))
    bucket_ids = bucket_ids[order].view(np.int64)
    starts = np.flatnonzero(
        segment_positions(np.diff(find_run_starts(bucket_ids), append=len(bucket_ids)))
        % _RECORDS_PER_ROW
        == 0
    )
    record_bytes = records.take(order).view(np.uint8).reshape(-1, records.itemsize)
    codec = pa.Codec("zstd", 1)
    blocks = [
        record_bytes[start:end].T.ravel()
        for start, end in pairwise([*starts.tolist(), len(bucket_ids)])
    ]
    return pa.record_batch(
        {
            "bucket": bucket_ids[starts],
            "kind": np.full(len(starts), kind),
            "size": pa.array(map(len, blocks), pa.int64()),
            "records": pa.array(
                [codec.compress(block, asbytes=True) for block in blocks], pa.binary()
            ),
        }
    )


def _unpack_records(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[int, np.ndarray]]:
    """Decompress packed rows and yield ``(kind, records)`` in bounded chunks of a single kind."""
    codec = pa.Codec("zstd")
    for kind, rows in groupby(
        (row for batch in batches for row in batch.to_pylist()), itemgetter("kind")
    ):
        dtype = _RECORD_DTYPES[kind]
        blocks = (
            np.frombuffer(codec.decompress(row["records"], row["size"]), np.uint8)
            for row in rows
        )
        for records in _rebatch_records(
            block.reshape(dtype.itemsize, -1).T.ravel().view(dtype) for block in blocks
        ):
            yield kind, records


def _rebatch_records(chunks: Iterable[np.ndarray]) -> Iterator[np.ndarray]:
    buffer, size = [], 0
    for chunk in chunks:
        buffer.append(chunk)
        if (size := size + len(chunk)) >= _RECORD_BATCH_SIZE:
            yield _concat_and_clear(buffer)
            size = 0
    if buffer:
        yield _concat_and_clear(buffer)


def _concat_and_clear(chunks: list[np.ndarray]) -> np.ndarray:
    """Concatenate ``chunks`` and clear the list in place to release its memory early."""
    records = np.concatenate([chunk.view(np.uint8) for chunk in chunks]).view(
        chunks[0].dtype
    )
    chunks.clear()
    return records
