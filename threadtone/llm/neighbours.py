"""Approximate nearest neighbour search by cosine similarity, using an inverted multi-index.

The inverted lists are concatenated and split into equal-sized shards (the ``slab`` column), so a large cell spans as
many tasks as it needs. Each query is routed only to the shards that hold its cells. Neither queries nor vectors are
broadcast during search.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    collect_list,
    count,
    desc,
    exists,
    forall,
    greatest,
    lit,
    row_number,
)

from threadtone.llm.batches import (
    limit_arrow_batch_size,
    to_list_array,
    map_groups,
    segment_positions,
    find_run_starts,
)
from threadtone.llm.frames import get_shuffle_partitions, deterministic_uniform
from threadtone.llm.multi_index import Codebooks
from threadtone.llm.words import mix_hashes
from threadtone.sources.storage import materialize

# The table of cell sizes is collected and broadcast, and has at most this value squared entries.
_MAX_CENTROIDS = 1024
_ENTRIES_PER_CELL = 8
_SLAB_BYTES = 32 << 20
# Upper bound on the float32 rounding error in the cosine similarity of two unit vectors.
_APPROX_SCORE_TOLERANCE = 1e-4
_CANDIDATES_SCHEMA = "query_id long, vec_id long, score double, cell long"


@dataclass(frozen=True, eq=False)
class MultiIndex:
    """An index with one entry (``vec_id``, ``vector``, ``cell``) per valid vector, its quantizer and its cell sizes."""

    entries: DataFrame
    dimensions: int
    codebooks: Codebooks
    cell_sizes: np.ndarray

    @classmethod
    def build(cls, vectors: DataFrame, sample_rows: int = 20_000) -> "MultiIndex":
        """Index all rows (``vec_id``, ``embedding``), fitting centroids on at most ``sample_rows`` of them.

        Rows are dropped if the id is null, or if the vector is null, all zeros or has a null or non-finite component.
        Rows are deduplicated by id, keeping the smallest vector. Vectors are zero-padded to the longest length.
        """
        limit_arrow_batch_size(vectors.sparkSession)
        valid_vectors = materialize(_clean_vectors(vectors))
        n_rows, dimensions = valid_vectors.agg(
            count("*"), greatest(F.max(F.size("vector")), lit(2))
        ).first()
        sample = _units(
            _to_scaled_matrix(
                _sample_vectors(valid_vectors, n_rows, sample_rows)["vector"],
                dimensions,
            )
        )
        n_centroids = min(math.isqrt(n_rows // _ENTRIES_PER_CELL) + 1, _MAX_CENTROIDS)
        codebooks = Codebooks.fit(
            sample if len(sample) else np.zeros((1, dimensions), np.float32),
            n_centroids,
        )
        broadcast_codebooks = vectors.sparkSession.sparkContext.broadcast(
            tuple(codebooks)
        )

        @arrow_udf("long")
        def assign_cell(batch: pa.Array) -> pa.Array:
            return pa.array(
                Codebooks(*broadcast_codebooks.value).cells(
                    _units(_to_scaled_matrix(batch, dimensions))
                )
            )

        entries = materialize(valid_vectors.withColumn("cell", assign_cell("vector")))
        cell_counts = entries.groupBy("cell").count().toArrow()
        cell_sizes = np.zeros(len(codebooks.first) * len(codebooks.second), np.int64)
        cell_sizes[cell_counts["cell"].to_numpy()] = cell_counts["count"].to_numpy()
        return cls(entries, dimensions, codebooks, cell_sizes)

    def depth_for(
        self, queries: DataFrame, k: int, recall: float = 0.97, pilots: int = 256
    ) -> int:
        """Estimate how many non-empty cells a search must probe to reach the target ``recall`` at ``k``.

        The depth depends on how clustered the vectors are, so it is measured against ground truth: at most ``pilots``
        of the ``queries`` are searched by brute force, in one pass over the entries.
        """
        valid_queries = self._usable_queries(queries)
        dimensions = self.dimensions
        sample = _sample_vectors(valid_queries, valid_queries.count(), pilots)
        ids = sample["vec_id"].to_pylist()
        vectors = _to_scaled_matrix(sample["vector"], dimensions)
        broadcast_queries = queries.sparkSession.sparkContext.broadcast((ids, vectors))

        def brute_force_search(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                shard = _IndexShard(pa.table(batch), dimensions)
                yield from shard.answer(
                    ((*query, slice(None)) for query in zip(*broadcast_queries.value)),
                    k,
                )

        ground_truth = (
            _select_top_k(
                self.entries.mapInArrow(brute_force_search, _CANDIDATES_SCHEMA), k
            )
            .groupBy("query_id")
            .agg(collect_list("cell"))
        )
        unit_vectors = dict(zip(ids, _units(vectors)))
        depths = []
        for query_id, cells in ground_truth.collect():
            distances = np.add.outer(
                *self.codebooks.distances(unit_vectors[query_id]), dtype=float
            ).ravel()
            depths += [
                np.count_nonzero((distances <= distances[cell]) & (self.cell_sizes > 0))
                for cell in cells
            ]
        return int(np.quantile(depths or [1], recall, method="higher"))

    def search(self, queries: DataFrame, k: int, depth: int) -> DataFrame:
        """Return ``query_id``, 1-based ``rank``, ``vec_id`` and exact cosine ``score`` for each query's top ``k`` hits.

        ``queries`` are cleaned like the indexed rows, and those with more dimensions than the index are dropped. Each
        query probes its ``depth`` nearest non-empty cells, and continues until it has ``k`` candidates besides itself.
        The entry with the query's own id is excluded, and ties are broken by the smaller id.
        """
        spark = queries.sparkSession
        dimensions = self.dimensions
        n_partitions = get_shuffle_partitions(spark)
        rows_per_shard = int(
            min(
                self.cell_sizes.sum() // n_partitions + 256,
                _SLAB_BYTES // (8 * dimensions) + 1,
            )
        )
        layout = spark.sparkContext.broadcast(
            (tuple(self.codebooks), np.append(0, np.cumsum(self.cell_sizes)))
        )

        @arrow_udf("long")
        def assign_shard(ids: pa.Array, cells: pa.Array) -> pa.Array:
            cell_offsets = layout.value[1]
            cells = cells.to_numpy()
            offset_in_cell = mix_hashes(ids.to_numpy().view(np.uint64)).view(
                np.int64
            ) % (cell_offsets[cells + 1] - cell_offsets[cells])
            return pa.array((cell_offsets[cells] + offset_in_cell) // rows_per_shard)

        def route_queries(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for row, unit_vector in enumerate(
                    _units(_to_scaled_matrix(batch["vector"], dimensions))
                ):
                    shards, cells = _route_query(
                        unit_vector, layout, rows_per_shard, k, depth
                    )
                    copies = batch.take(np.full(len(shards), row))
                    yield copies.append_column("slab", shards).append_column(
                        "cells", cells
                    )

        def search_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            entry_batches, shard = [], None
            for batch in batches:
                n_entries = batch["cells"].null_count
                entry_batches += [batch[:n_entries]] * (n_entries > 0)
                if entry_batches and len(probes := batch[n_entries:]):
                    shard = shard or _IndexShard(
                        pa.Table.from_batches(entry_batches), dimensions
                    )
                    candidates = (
                        shard.entries_of(cells.values.to_numpy())
                        for cells in probes["cells"]
                    )
                    vectors = _to_scaled_matrix(probes["vector"], dimensions)
                    yield from shard.answer(
                        zip(probes["vec_id"].to_pylist(), vectors, candidates), k
                    )

        probes = (
            self._usable_queries(queries)
            .repartition(n_partitions)
            .mapInArrow(
                route_queries,
                "vec_id long, vector array<double>, slab long, cells array<long>",
            )
        )
        entries_and_probes = self.entries.withColumn(
            "slab", assign_shard("vec_id", "cell")
        ).unionByName(probes, allowMissingColumns=True)
        shard_results = map_groups(
            entries_and_probes,
            "slab",
            search_shard,
            _CANDIDATES_SCHEMA,
            [col("cell").asc_nulls_last()],
            n_partitions,
        )
        return _select_top_k(shard_results, k).select(
            "query_id", "rank", "vec_id", "score"
        )

    def _usable_queries(self, queries: DataFrame) -> DataFrame:
        return _clean_vectors(queries).filter(F.size("vector") <= self.dimensions)


class _IndexShard:
    """A shard of index entries held in a task's memory."""

    def __init__(self, entries: pa.Table, dimensions: int):
        self._ids = entries["vec_id"].to_numpy()
        self._cells = entries["cell"].to_numpy()
        self._vectors = _to_scaled_matrix(entries["vector"], dimensions)
        self._units = _units(self._vectors)

    def entries_of(self, cells: np.ndarray) -> np.ndarray:
        """Return the indices of the entries in ``cells``. Requires the entries to be sorted by cell."""
        starts = np.searchsorted(self._cells, cells)
        sizes = np.searchsorted(self._cells, cells, "right") - starts
        return np.repeat(starts, sizes) + segment_positions(sizes)

    def answer(
        self, queries: Iterator[tuple[int, np.ndarray, np.ndarray | slice]], k: int
    ) -> Iterator[pa.RecordBatch]:
        """Yield the ``k`` nearest candidates for each (query id, vector, candidate indices) tuple."""
        if results := [self._rerank(*query, k) for query in queries]:
            query_ids, indices, scores = map(np.concatenate, zip(*results))
            yield pa.record_batch(
                {
                    "query_id": query_ids,
                    "vec_id": self._ids[indices],
                    "score": scores,
                    "cell": self._cells[indices],
                }
            )

    def _rerank(
        self, query_id: int, query: np.ndarray, candidates: np.ndarray | slice, k: int
    ) -> tuple[np.ndarray, ...]:
        is_not_query = self._ids[candidates] != query_id
        approx_scores = (self._units[candidates] @ _units(query))[is_not_query]
        indices = (
            candidates[is_not_query]
            if isinstance(candidates, np.ndarray)
            else np.flatnonzero(is_not_query)
        )
        if len(indices) > k:
            indices = indices[
                approx_scores
                >= np.partition(approx_scores, -k)[-k] - _APPROX_SCORE_TOLERANCE
            ]
        # Row-wise sums give identical vectors identical scores at any position. A matrix product does not guarantee that.
        shortlist = self._vectors[indices]
        scores = (shortlist * query).sum(axis=1) / (
            np.sqrt((shortlist * shortlist).sum(axis=1))
            * np.sqrt((query * query).sum())
        )
        top_k = np.lexsort((self._ids[indices], -scores))[:k]
        return np.full(len(top_k), query_id), indices[top_k], scores[top_k]


def _route_query(
    unit_vector: np.ndarray, layout: Broadcast, rows_per_shard: int, k: int, depth: int
) -> tuple[pa.Array, pa.ListArray]:
    """Return the shards to route a query to, and the cells to probe in each."""
    codebooks, cell_offsets = layout.value
    probed_cells, n_entries = [], 0
    for cell in Codebooks(*codebooks).traverse(unit_vector):
        if size := cell_offsets.item(cell + 1) - cell_offsets.item(cell):
            probed_cells.append(cell)
            n_entries += size
            if len(probed_cells) >= depth and n_entries > k:
                break
    cells = np.array(sorted(probed_cells), np.int64)
    first_shards = cell_offsets[cells] // rows_per_shard
    shard_counts = (cell_offsets[cells + 1] - 1) // rows_per_shard - first_shards + 1
    shards = np.repeat(first_shards, shard_counts) + segment_positions(shard_counts)
    starts = find_run_starts(shards)
    return pa.array(shards[starts]), to_list_array(
        np.repeat(cells, shard_counts), np.diff(starts, append=len(shards))
    )


def _clean_vectors(vectors: DataFrame) -> DataFrame:
    typed_vectors = vectors.select(
        col("vec_id").cast("long"),
        col("embedding").cast("array<double>").alias("vector"),
    )
    is_finite = forall("vector", lambda value: F.abs(value) < math.inf)
    valid_vectors = typed_vectors.filter(
        col("vec_id").isNotNull()
        & is_finite
        & exists("vector", lambda value: value != 0)
    )
    return valid_vectors.groupBy("vec_id").agg(F.min("vector").alias("vector"))


def _sample_vectors(vectors: DataFrame, n_rows: int, limit: int) -> pa.Table:
    random_value = deterministic_uniform("vec_id")
    return (
        vectors.filter(random_value < 2 * limit / max(n_rows, 1))
        .orderBy(random_value)
        .limit(limit)
        .toArrow()
    )


def _select_top_k(candidates: DataFrame, k: int) -> DataFrame:
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    )
    return candidates.withColumn("rank", rank).filter(col("rank") <= k)


def _to_scaled_matrix(
    vectors: pa.Array | pa.ChunkedArray, dimensions: int
) -> np.ndarray:
    """Build a zero-padded matrix, scaling each row by a power of two to prevent overflow without changing cosines."""
    if isinstance(vectors, pa.ChunkedArray):
        vectors = vectors.combine_chunks()
    matrix = np.zeros((len(vectors), dimensions))
    matrix[np.arange(dimensions) < vectors.value_lengths().to_numpy()[:, None]] = (
        vectors.flatten().to_numpy()
    )
    return np.ldexp(
        matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1], out=matrix
    )


def _units(vectors: np.ndarray) -> np.ndarray:
    return (vectors / np.linalg.norm(vectors, axis=-1, keepdims=True)).astype(
        np.float32
    )
