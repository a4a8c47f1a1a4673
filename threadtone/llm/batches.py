"""Helpers for running NumPy and Arrow code inside Spark tasks with bounded memory."""

from collections.abc import Callable, Iterable, Iterator
from itertools import groupby, pairwise
from operator import itemgetter
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, coalesce, lit, make_valid_utf8

from threadtone.session import get_unset_settings

# Bytes of text per kernel call. Kept small because kernels allocate arrays many times the size of their input.
SLICE_BYTES = 2 << 20

# Spark's default batch size suits narrow rows. Several copies of each document batch are held in off-heap memory.
_BATCH_LIMIT_CONF = {"spark.sql.execution.arrow.maxBytesPerBatch": str(8 << 20)}


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Set a session-wide size limit on Arrow batches sent to Python, unless one is already configured."""
    for key, value in get_unset_settings(spark, _BATCH_LIMIT_CONF).items():
        spark.conf.set(key, value)


def _release_memory() -> None:
    """Release unused Arrow memory so that a reused worker does not retain a task's peak allocation."""
    pa.default_memory_pool().release_unused()


def text_or_empty(text: Column | str) -> Column:
    """Return ``text`` with nulls converted to empty strings and invalid UTF-8 bytes replaced."""
    return make_valid_utf8(coalesce(text, lit("")))


def iter_slices(texts: pa.Array, max_bytes: int = SLICE_BYTES) -> Iterator[slice]:
    """Yield consecutive slices of ``texts``, each covering at most ``max_bytes`` plus one text."""
    sizes = pc.binary_length(texts).to_numpy().astype(np.int64) + 1
    starts = find_run_starts((np.cumsum(sizes) - sizes) // max_bytes)
    return (
        slice(start, end) for start, end in pairwise([*starts.tolist(), len(texts)])
    )


def map_text(
    text: Column | str,
    func: Callable[[pa.Array], pa.Array],
    return_type: str,
    max_bytes: int = SLICE_BYTES,
) -> Column:
    """Apply ``func`` to ``text`` as an Arrow UDF, passing about ``max_bytes`` of non-null text per call."""

    @arrow_udf(return_type)
    def apply_to_slices(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield pa.concat_arrays(
                [func(texts[chunk]) for chunk in iter_slices(texts, max_bytes)]
            )
        _release_memory()

    limit_arrow_batch_size(SparkSession.active())
    return apply_to_slices(text_or_empty(text))


def map_slices(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[pa.RecordBatch]],
    schema: str,
    max_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Stream each partition through ``func`` in batches with about ``max_bytes`` of non-null ``text``."""

    def apply_to_slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from func(
            batch[chunk]
            for batch in batches
            for chunk in iter_slices(batch["text"], max_bytes)
        )
        _release_memory()

    limit_arrow_batch_size(df.sparkSession)
    return df.withColumn("text", text_or_empty("text")).mapInArrow(
        apply_to_slices, schema
    )


def map_groups(
    df: DataFrame,
    key: str,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[pa.RecordBatch]],
    schema: str,
    order_by: Iterable[Column | str] = (),
    tasks: int | None = None,
) -> DataFrame:
    """Group by the integer column ``key`` and stream each group through ``func``, sorted by ``order_by``.

    Unlike ``applyInArrow``, this never holds a whole group in memory and avoids a round trip per group. Set ``tasks``
    when rows are small but expensive to process, as adaptive execution would coalesce them into too few partitions.
    """

    def split_by_key(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[tuple[int, pa.RecordBatch]]:
        for batch in batches:
            keys = batch[key].to_numpy()
            for start, end in pairwise([*find_run_starts(keys).tolist(), len(keys)]):
                yield keys[start], batch[start:end]

    def apply_to_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, group in groupby(split_by_key(batches), itemgetter(0)):
            yield from func(map(itemgetter(1), group))
        _release_memory()

    limit_arrow_batch_size(df.sparkSession)
    partitioned = df.repartition(tasks, key) if tasks else df.repartition(key)
    return partitioned.sortWithinPartitions(key, *order_by).mapInArrow(
        apply_to_groups, schema
    )


def cache_per_worker(
    spark: SparkSession, factory: Callable[..., Any], *args: Any
) -> Callable[[], Any]:
    """Broadcast ``args`` and return a getter that computes and caches ``factory(*args)`` once per Python worker."""
    broadcast = spark.sparkContext.broadcast({"arguments": args})

    def get_or_create() -> Any:
        state = broadcast.value
        if "built" not in state:
            state["built"] = factory(*state["arguments"])
        return state["built"]

    return get_or_create


def get_utf8_buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of ``texts`` and their offsets: the start of each text, then the final end."""
    texts = texts.cast(pa.large_binary())
    _, offsets_buffer, data = texts.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_list_array(values: np.ndarray | pa.Array, sizes: np.ndarray) -> pa.ListArray:
    """Split ``values`` into consecutive lists of the given ``sizes``."""
    return pa.ListArray.from_arrays(
        pa.array(np.append(0, np.cumsum(sizes)), pa.int32()), values
    )


def to_struct_array(**fields: np.ndarray | pa.Array) -> pa.StructArray:
    """Build a struct array from the equal-length arrays in ``fields``."""
    return pa.record_batch(fields).to_struct_array()


def find_run_starts(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal ``values``."""
    return np.flatnonzero(np.append(len(values) > 0, values[1:] != values[:-1]))


def segment_positions(sizes: np.ndarray) -> np.ndarray:
    """Return the concatenation of ``arange(size)`` for each size in ``sizes``."""
    return np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes)
