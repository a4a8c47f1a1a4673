"""Output tables written as numbered batches of immutable files."""

import logging
from collections.abc import Callable, Sequence
from dataclasses import dataclass, field
from functools import cached_property
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

from threadtone.operators.latest import last_per_key
from threadtone.sources import storage
from threadtone.sources.versions import VersionedRecord

_log = logging.getLogger(__name__)

BATCH_NO = "table_batch"


class _Segment(NamedTuple):
    """An active segment's directory, last batch number and compaction level."""

    folder: str
    last_batch: int
    level: int


@dataclass(frozen=True, eq=False)
class BatchTable:
    """Single-writer table of Parquet segments, with a small manifest listing the active ones.

    Batch commits are atomic and idempotent: writing an existing batch number is a no-op, so a job that replays its
    last batch after a crash creates no duplicates.

    Whenever ``fan_in`` segments accumulate at one level, they are compacted into one segment at the next level, sorted
    by ``sort_by`` to enable data skipping. Both the number of active segments and the write amplification are thus
    logarithmic in the number of batches.

    With ``merge``, the table holds one row per key. ``merge`` receives each row's batch number as ``BATCH_NO`` and must
    be associative. Rows must already be merged within each batch.
    """

    spark: SparkSession
    path: str
    schema: StructType | str
    merge: Callable[[DataFrame], DataFrame] | None = None
    sort_by: Sequence[str] = ()
    fan_in: int = 12
    _written_here: dict[str, storage.ManagedDirectory] = field(
        default_factory=dict, init=False, repr=False
    )

    def last_batch(self) -> int:
        """Return the highest committed batch number, or -1 if there is none."""
        segments = self._parts()
        return segments[-1].last_batch if segments else -1

    def is_written(self) -> bool:
        """Return whether any batch has been committed."""
        return self.last_batch() >= 0

    def append(self, df: DataFrame, batch_no: int | None = None) -> None:
        """Append ``df`` as batch ``batch_no``, which defaults to the next batch number."""
        if (batch_no := self._if_new(batch_no)) is not None:
            self._merge_small_parts()
            self._manifest.advance(
                [*self._parts(), self._write(self._numbered(df, batch_no), batch_no)]
            )

    def replace(self, df: DataFrame, batch_no: int | None = None) -> None:
        """Overwrite the table with ``df``. Earlier batches remain on disk for in-flight readers."""
        if (batch_no := self._if_new(batch_no)) is not None:
            self._manifest.advance(
                [self._write(self._numbered(df, batch_no), batch_no, level=1)]
            )

    def batches(self) -> DataFrame:
        """Return the stored rows with their ``BATCH_NO``. In a keyed table, this is the last batch merged in."""
        return self._read(self._parts())

    def batch(self, batch_no: int) -> DataFrame:
        """Read one batch from a table without ``merge``, scanning only the segment that contains it."""
        matching_segments = [
            segment for segment in self._parts() if segment.last_batch >= batch_no
        ][:1]
        return self._read(matching_segments).filter(col(BATCH_NO) == batch_no)

    def read(self) -> DataFrame:
        """Return a snapshot of the table that stays valid and unchanged for at least ``fan_in`` more appends."""
        segments = self._parts()
        df = self._read(segments)
        return (self.merge(df) if self.merge and len(segments) > 1 else df).select(
            self._struct.names
        )

    def superseded(self) -> list[str]:
        """List segment directories the manifest does not reference. They are safe to delete if no writer is active."""
        active_dirs = {segment.folder for segment in self._parts()}
        names = storage.children(self.spark, self.path)
        return [
            f"{self.path}/{name}"
            for name in names
            if name[:1].isdigit() and name not in active_dirs
        ]

    def release_superseded(self) -> None:
        """Delete superseded segments written by this instance. Segments from earlier runs are retained."""
        for name in self._written_here.keys() - {
            segment.folder for segment in self._parts()
        }:
            self._written_here.pop(name).discard()

    @cached_property
    def _struct(self) -> StructType:
        return (
            StructType.fromDDL(self.schema)
            if isinstance(self.schema, str)
            else self.schema
        ).toNullable()

    @cached_property
    def _manifest(self) -> VersionedRecord:
        return VersionedRecord(self.spark, f"{self.path}/_manifest")

    def _parts(self) -> list[_Segment]:
        return [_Segment(*entry) for entry in self._manifest.latest() or []]

    def _if_new(self, batch_no: int | None) -> int | None:
        last_batch = self.last_batch()
        if batch_no is not None and batch_no <= last_batch:
            _log.info("%s already holds batch %d", self.path, batch_no)
            return None
        return last_batch + 1 if batch_no is None else batch_no

    def _numbered(self, df: DataFrame, batch_no: int) -> DataFrame:
        return df.to(self._struct).withColumn(BATCH_NO, lit(batch_no).cast("long"))

    def _read(self, segments: Sequence[_Segment]) -> DataFrame:
        schema = StructType(list(self._struct)).add(BATCH_NO, "long")
        return self.spark.read.schema(schema).parquet(
            *(f"{self.path}/{segment.folder}" for segment in segments)
        )

    def _write(self, df: DataFrame, last_batch: int, level: int = 0) -> _Segment:
        segment_dir = storage.ManagedDirectory(
            self.spark, self.path, f"{last_batch:012d}"
        )
        self._written_here[segment_dir.name] = segment_dir
        segment_dir.fill(df)
        return _Segment(segment_dir.name, last_batch, level)

    def _merge_small_parts(self) -> None:
        while (
            len(tail := self._parts()[-self.fan_in :]) == self.fan_in
            and tail[0].level == tail[-1].level
        ):
            if tail[0].level == 0:
                self.release_superseded()
            df = self._read(tail)
            last_batch = tail[-1].last_batch
            if self.merge:
                df = self._numbered(self.merge(df), last_batch)
            if self.sort_by:
                df = df.repartitionByRange(*self.sort_by).sortWithinPartitions(
                    *self.sort_by
                )
            compacted = self._write(
                df if self.sort_by else df.hint("rebalance"),
                last_batch,
                tail[0].level + 1,
            )
            self._manifest.advance([*self._parts()[: -self.fan_in], compacted])


def open_upsert_table(
    spark: SparkSession,
    path: str,
    schema: StructType | str,
    keys: Sequence[str],
    order_by: Sequence[str] = (),
) -> BatchTable:
    """Open a table whose appends are upserts, keeping the latest row per key by ``order_by``, then batch number."""
    return BatchTable(
        spark,
        path,
        schema,
        lambda df: last_per_key(df, keys, [*order_by, BATCH_NO]),
        sort_by=keys,
    )


def write_report(df: DataFrame, path: str) -> DataFrame:
    """Overwrite the table at ``path`` with ``df`` and return the rows read back from storage."""
    table = BatchTable(df.sparkSession, path, df.schema)
    table.replace(df)
    return table.read()
