"""Parquet storage for a tokenized corpus: one row per document, with its token ids in an array column.

``<location>/tokens`` holds the documents in ascending ``doc_id`` order, one range per file. ``<location>/manifest``
has one row per file and is written last, so a store without it is incomplete. Row groups and pages are small and
indexed, so reads by document or token range skip unrelated data, and metadata queries read no token ids.
"""

import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import accumulate, pairwise
from typing import Literal

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    col,
    get,
    greatest,
    least,
    lit,
    spark_partition_id,
    struct,
    xxhash64,
)

from threadtone.llm.batches import limit_arrow_batch_size, map_slices
from threadtone.llm.frames import long_array
from threadtone.llm.tokenizer import ENCODE_SLICE_BYTES, load_encoder
from threadtone.sources.storage import write_parquet

_TOKENS_SCHEMA = "doc_id long, part int, part_start long, part_end long, ids array<int>"
_MANIFEST_SCHEMA = "part int, start long, end long"


@dataclass(frozen=True)
class StorageLayout:
    """Sizing and encoding settings for the Parquet files.

    ``dictionary`` encoding uses only as many bits per id as a row group's distinct ids require, which suits natural
    text. ``delta`` encoding packs the differences between consecutive ids, so a page can be read without a dictionary
    page. If ``files`` is not set, the session's shuffle settings determine the number of files.
    """

    encoding: Literal["dictionary", "delta"] = "dictionary"
    row_group_bytes: int = 16 << 20
    page_bytes: int = 256 << 10
    page_rows: int = 256
    compression: str = "zstd"
    files: int | None = None

    def writer_options(self) -> dict[str, str]:
        """Return the Parquet writer options. The writer uses delta encoding wherever it has no dictionary."""
        if self.encoding not in ("dictionary", "delta"):
            raise ValueError(f"unknown encoding {self.encoding!r}")
        return {
            "compression": self.compression,
            "parquet.writer.version": "PARQUET_2_0",
            "parquet.enable.dictionary": "false",
            "parquet.enable.dictionary#ids.list.element": str(
                self.encoding == "dictionary"
            ).lower(),
            "parquet.block.size": str(self.row_group_bytes),
            "parquet.page.size": str(self.page_bytes),
            "parquet.page.row.count.limit": str(self.page_rows),
            # Check page sizes often because document lengths vary widely.
            "parquet.page.size.row.check.min": "1",
            "parquet.page.size.row.check.max": "16",
        }


@dataclass(frozen=True)
class TokenStore:
    """A token store at ``location``, which can be on any file system that Spark supports."""

    spark: SparkSession
    location: str

    def write(
        self,
        docs: DataFrame,
        tokenizer_path: str,
        end_id: int,
        layout: StorageLayout = StorageLayout(),
    ) -> None:
        """Tokenize each text without truncation, append ``end_id`` and write the store, which must not exist yet.

        A null or empty text is encoded as just ``end_id``. Null ``doc_id`` values sort first, and rows with duplicate
        ids are all kept, ordered by text hash. Other columns are ignored. An empty table produces an empty store.
        """
        encode = load_encoder(self.spark, tokenizer_path, end_id)

        def tokenize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            tokens_written = 0
            for batch in batches:
                ids = encode(batch["text"])
                offsets = tokens_written + ids.offsets.to_numpy().astype(np.int64)
                tokens_written = offsets[-1]
                column_names = ["doc_id", "part", "part_start", "part_end", "ids"]
                yield pa.record_batch(
                    [batch["doc_id"], batch["part"], offsets[:-1], offsets[1:], ids],
                    column_names,
                )

        sort_keys = [col("doc_id"), col("tie")]
        sorted_docs = (
            docs.select(
                col("doc_id").cast("long"), xxhash64("text").alias("tie"), "text"
            )
            .repartitionByRange(*([layout.files] if layout.files else []), *sort_keys)
            .sortWithinPartitions(*sort_keys)
            .select("doc_id", spark_partition_id().alias("part"), "text")
        )
        tokens = map_slices(sorted_docs, tokenize, _TOKENS_SCHEMA, ENCODE_SLICE_BYTES)
        tokens.write.options(**layout.writer_options()).parquet(
            f"{self.location}/tokens"
        )
        self._write_manifest()

    def documents(self) -> DataFrame:
        """Return each document's ``doc_id``, ``start`` (global token offset), ``n_tokens`` and ``ids``.

        Supports predicate pushdown on ``doc_id`` and column pruning.
        """
        return self._placed(self._read("tokens", _TOKENS_SCHEMA))

    def token_range(self, start: int, end: int) -> DataFrame:
        """Return the rows of ``documents`` that overlap the token range ``[start, end)``, trimmed to that range."""
        overlaps = (col("start") < end) & (col("end") > start) & lit(start < end)
        entry = struct("part", "start")
        first, last = (
            self._read("manifest", _MANIFEST_SCHEMA)
            .filter(overlaps)
            .agg(F.min(entry), F.max(entry))
            .first()
        )
        if first is None:
            return self.documents().limit(0)
        part = col("part")
        after_start = (part > first.part) | (
            (part == first.part) & (col("part_end") > start - first.start)
        )
        before_end = (part < last.part) | (
            (part == last.part) & (col("part_start") < end - last.start)
        )
        low = greatest("start", lit(start))
        high = least(col("start") + col("n_tokens"), lit(end))
        ids = F.slice(
            "ids", (low - col("start") + 1).cast("int"), (high - low).cast("int")
        )
        return self._placed(
            self._read("tokens", _TOKENS_SCHEMA).filter(after_start & before_end)
        ).select(
            "doc_id",
            low.alias("start"),
            (high - low).alias("n_tokens"),
            ids.alias("ids"),
        )

    def _read(self, name: str, schema: str) -> DataFrame:
        return self.spark.read.schema(schema).parquet(f"{self.location}/{name}")

    def _placed(self, tokens: DataFrame) -> DataFrame:
        # The manifest is small enough to broadcast: one row per task that wrote a file.
        return tokens.join(
            broadcast(self._read("manifest", _MANIFEST_SCHEMA)), "part"
        ).select(
            "doc_id",
            (col("start") + col("part_start")).alias("start"),
            (col("part_end") - col("part_start")).alias("n_tokens"),
            "ids",
        )

    def _write_manifest(self) -> None:
        part_sizes = dict(
            self._read("tokens", _TOKENS_SCHEMA)
            .groupBy("part")
            .agg(F.max("part_end"))
            .collect()
        )
        n_parts = max(part_sizes, default=-1) + 1
        offsets = long_array(
            [0, *accumulate(part_sizes.get(part, 0) for part in range(n_parts))]
        )
        part = col("id").cast("int")
        manifest = self.spark.range(0, n_parts, numPartitions=1).select(
            part.alias("part"),
            get(offsets, part).alias("start"),
            get(offsets, part + 1).alias("end"),
        )
        write_parquet(manifest, f"{self.location}/manifest")


def ids_crc32(ids: Column | str) -> Column:
    """Compute the unsigned CRC-32 of token ids encoded as little-endian uint32, for verifying a store."""

    @arrow_udf("long")
    def checksum(id_lists: pa.Array) -> pa.Array:
        values = id_lists.values.to_numpy().astype("<u4")
        bounds = pairwise(id_lists.offsets.to_pylist())
        return pa.array(
            [zlib.crc32(values[start:end]) for start, end in bounds], pa.int64()
        )

    limit_arrow_batch_size(SparkSession.active())
    return checksum(ids)
