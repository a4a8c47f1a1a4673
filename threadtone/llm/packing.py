"""Bin-pack tokenized documents into as few training sequences as possible, splitting only those that are too long."""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    arrays_zip,
    arrow_udf,
    col,
    collect_list,
    concat,
    explode,
    inline,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    sort_array,
    struct,
    xxhash64,
)

from threadtone.llm.batches import limit_arrow_batch_size, map_slices, segment_positions
from threadtone.llm.frames import get_shuffle_partitions, unique_column_names
from threadtone.llm.genetic import Island
from threadtone.llm.tokenizer import ENCODE_SLICE_BYTES, load_encoder
from threadtone.sources.storage import materialize

_EVOLUTION_RESULT_TYPE = pa.struct(
    {
        "population": pa.list_(pa.list_(pa.int32())),
        "n_bins": pa.int32(),
        "is_optimal": pa.bool_(),
    }
)


@dataclass(frozen=True)
class EvolutionConfig:
    """Settings for the island-model genetic algorithm.

    Pieces are hash-partitioned into lots of about ``lot_size``, which bounds task memory and wastes less than one
    sequence per lot. Each lot is packed by ``islands`` populations in separate tasks, for up to ``epochs`` epochs of
    ``births`` offspring. After each epoch, every island's best packing migrates to the next island in a ring topology.
    """

    lot_size: int = 32_768
    islands: int = 4
    population: int = 4
    births: int = 60
    epochs: int = 3
    seed: int = 0


def tokenize_and_split(
    docs: DataFrame, tokenizer_path: str, capacity: int, end_id: int
) -> DataFrame:
    """Tokenize full texts, append ``end_id``, and split documents longer than ``capacity`` tokens.

    Every piece after a document's first has exactly ``capacity`` tokens. Returns ``doc_id``, ``piece`` (0-based),
    ``start`` (token offset in the document), ``length`` and ``ids`` (little-endian uint32). Null or empty text yields
    one piece containing only ``end_id``. Each row is a separate document, even if its id is null or duplicated.
    """
    encode = load_encoder(docs.sparkSession, tokenizer_path, end_id)

    def split_documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            token_ids = encode(batch["text"])
            doc_lengths = token_ids.value_lengths().to_numpy().astype(np.int64)
            piece_counts = -(-doc_lengths // capacity)
            piece_index = segment_positions(piece_counts)
            end = (
                np.repeat(doc_lengths - (piece_counts - 1) * capacity, piece_counts)
                + piece_index * capacity
            )
            length = np.minimum(end, capacity)
            byte_offsets = np.append(0, np.cumsum(4 * length)).astype(np.int32)
            buffers = [
                None,
                pa.py_buffer(byte_offsets),
                pa.py_buffer(token_ids.values.to_numpy().astype("<u4")),
            ]
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].take(
                        np.repeat(np.arange(len(piece_counts)), piece_counts)
                    ),
                    "piece": piece_index.astype(np.int32),
                    "start": end - length,
                    "length": length,
                    "ids": pa.Array.from_buffers(
                        pa.binary(), len(piece_index), buffers
                    ),
                }
            )

    schema = "doc_id long, piece int, start long, length long, ids binary"
    return map_slices(
        docs.select(col("doc_id").cast("long"), "text"),
        split_documents,
        schema,
        ENCODE_SLICE_BYTES,
    )


def pack(
    pieces: DataFrame, capacity: int, config: EvolutionConfig = EvolutionConfig()
) -> DataFrame:
    """Assign each row a ``sequence_id`` and ``offset`` so that no sequence's total ``length`` exceeds ``capacity``.

    Offsets are contiguous from 0. Existing columns with these two names are replaced and all others are preserved.
    Duplicate rows are packed separately. Rows whose length is null or not between 1 and ``capacity`` get nulls.
    """
    limit_arrow_batch_size(pieces.sparkSession)
    (row_id_col,) = unique_column_names(pieces, "row")
    indexed_pieces = materialize(
        pieces.drop("sequence_id", "offset").withColumn(
            row_id_col, monotonically_increasing_id()
        )
    )
    items = indexed_pieces.select(col(row_id_col).alias("row"), "length")
    full_sequences = items.filter(col("length") == capacity).select(
        "row", col("row").alias("sequence_id"), lit(0)
    )
    assignments = _assign_sequences(
        items.filter(col("length").between(1, capacity - 1)), capacity, config
    ).union(full_sequences)
    return indexed_pieces.join(
        assignments.withColumnRenamed("row", row_id_col), row_id_col, "left"
    ).drop(row_id_col)


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Combine packed ``tokenize_and_split`` pieces into one row per sequence: ``ids``, ``doc_ids`` and their ``offsets``."""
    parts = sort_array(collect_list(struct("offset", "doc_id", "ids")))
    return (
        packed.groupBy("sequence_id")
        .agg(parts.alias("parts"), F.sum("length").alias("length"))
        .select(
            "sequence_id",
            "length",
            aggregate("parts.ids", lit(b""), lambda acc, ids: concat(acc, ids)).alias(
                "ids"
            ),
            col("parts.doc_id").alias("doc_ids"),
            col("parts.offset").alias("offsets"),
        )
    )


def _assign_sequences(
    items: DataFrame, capacity: int, config: EvolutionConfig
) -> DataFrame:
    n_lots = items.count() // config.lot_size + 1
    sorted_items = sort_array(
        collect_list(struct(col("length").cast("int").alias("length"), "row"))
    )
    lots = materialize(
        items.groupBy(pmod(xxhash64("row"), lit(n_lots)).alias("lot")).agg(
            sorted_items.alias("items")
        )
    )
    n_partitions = min(
        n_lots * config.islands, get_shuffle_partitions(items.sparkSession)
    )
    best_packings = _search_packings(
        lots.select("lot", col("items.length").alias("lengths")),
        capacity,
        config,
        n_partitions,
    )
    running_window = Window.partitionBy("lot", "bins").orderBy("items.row")
    return (
        lots.join(best_packings, "lot")
        .select("lot", inline(arrays_zip("items", "bins")))
        .select(
            "items.row",
            F.min("items.row").over(running_window).alias("sequence_id"),
            (F.sum("items.length").over(running_window) - col("items.length")).alias(
                "offset"
            ),
        )
    )


def _search_packings(
    lots: DataFrame, capacity: int, config: EvolutionConfig, n_partitions: int
) -> DataFrame:
    """Return the best ``bins`` found for each lot. A lot stops early once any island reaches its lower bound."""
    island_ids = explode(sequence(lit(0), lit(config.islands - 1)))
    islands = lots.withColumn("island", island_ids).withColumn(
        "population", array().cast("array<array<int>>")
    )
    elites = []
    for epoch in range(config.epochs):
        epoch_results = islands.repartition(n_partitions, "lot", "island").withColumn(
            "evolved", _evolve(capacity, config, epoch)
        )
        evolved = materialize(
            epoch_results.select("lot", "island", "lengths", "evolved.*")
        )
        elites.append(
            evolved.select(
                "lot", "island", "n_bins", col("population")[0].alias("bins")
            )
        )
        unsolved = evolved.join(
            evolved.filter("is_optimal").select("lot"), "lot", "left_anti"
        )
        if unsolved.isEmpty():
            break
        migrants = elites[-1].select(
            "lot", ((col("island") + 1) % config.islands).alias("island"), "bins"
        )
        islands = unsolved.join(migrants, ["lot", "island"]).select(
            "lot",
            "island",
            "lengths",
            array_append("population", col("bins")).alias("population"),
        )
    return (
        reduce(DataFrame.union, elites)
        .groupBy("lot")
        .agg(F.min(struct("n_bins", "bins"))["bins"].alias("bins"))
    )


def _evolve(capacity: int, config: EvolutionConfig, epoch: int) -> Column:
    def evolve_island(
        lengths: pa.ListScalar, current_population: pa.ListScalar, seed: pa.Int64Scalar
    ) -> dict:
        island = Island(
            lengths.values.to_numpy(),
            capacity,
            np.random.default_rng(seed.as_py() % 2**64),
        )
        population = [
            bins.values.to_numpy() for bins in current_population
        ] or island.founders(config.population)
        best, *others = island.evolve(population, config.population, config.births)
        survivors = [bins.astype(np.int32) for bins in (best, *others)]
        return {
            "population": survivors,
            "n_bins": int(best.max()) + 1,
            "is_optimal": island.is_optimal(best),
        }

    @arrow_udf("population array<array<int>>, n_bins int, is_optimal boolean")
    def evolve_batch(
        lengths: pa.Array, populations: pa.Array, seeds: pa.Array
    ) -> pa.Array:
        return pa.concat_arrays(
            [
                pa.array([result], _EVOLUTION_RESULT_TYPE)
                for result in map(evolve_island, lengths, populations, seeds)
            ]
        )

    return evolve_batch(
        "lengths", "population", xxhash64("lot", "island", lit(epoch), lit(config.seed))
    )
