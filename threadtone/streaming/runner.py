"""Base class for starting streaming jobs and resuming them from a checkpoint."""

import logging
import time
from abc import ABC, abstractmethod
from collections.abc import Mapping
from datetime import timedelta
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from threadtone.session import PARQUET_DEFAULTS, configured, get_unset_settings
from threadtone.sources import storage

_log = logging.getLogger(__name__)

_SHUFFLE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"

# Applied unless already set on the session.
_STREAM_DEFAULTS = PARQUET_DEFAULTS | {
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true"
}

# On mounted file systems, Hadoop already checksums files, and its default rename spawns several processes per file.
_MOUNTED_CHECKPOINT_DEFAULTS = {
    "spark.sql.streaming.checkpointFileManagerClass": (
        "org.apache.spark.sql.execution.streaming.checkpointing.FileSystemBasedCheckpointFileManager"
    ),
    "spark.sql.streaming.checkpoint.fileChecksum.enabled": "false",
}


class StreamingJob(ABC):
    """A streaming job that writes its micro-batches to tables under ``output_dir``.

    Spark commits a batch only after ``write_batch`` returns, and replays an uncommitted batch with the same rows and
    id on restart, so ``write_batch`` must be idempotent. All state is stored in those tables. ``frozen`` holds the
    settings they depend on; resuming with different values raises an error.
    """

    def __init__(
        self,
        spark: SparkSession,
        output_dir: str,
        frozen: Mapping[str, str] | None = None,
    ):
        self.spark = spark
        self.output_dir = output_dir
        self._frozen = frozen or {}

    @abstractmethod
    def stream(self) -> DataFrame:
        """Return the streaming DataFrame to process."""

    @abstractmethod
    def write_batch(self, batch: DataFrame, batch_id: int) -> None:
        """Write one micro-batch."""

    def start(self, every: timedelta | None = None) -> StreamingQuery:
        """Start or resume the query with trigger interval ``every``. If unset, process available input and stop."""
        for name, value in self._frozen.items():
            self._claim(name, value)
        trigger = (
            {"processingTime": f"{every.total_seconds()} seconds"}
            if every
            else {"availableNow": True}
        )
        writer = (
            self._stream.writeStream.option(
                "checkpointLocation", f"{self.output_dir}/checkpoint"
            )
            .trigger(**trigger)
            .foreachBatch(self._handle)
        )
        defaults = dict(_STREAM_DEFAULTS)
        if storage.is_mounted(self.spark, self.output_dir):
            defaults |= _MOUNTED_CHECKPOINT_DEFAULTS
        with configured(self.spark, get_unset_settings(self.spark, defaults)):
            return writer.start()

    def catch_up(self) -> None:
        """Process all available input, then stop."""
        self.start().awaitTermination()

    @property
    def stream_id(self) -> str:
        """The checkpointed query id that batch ids are scoped to. Only available inside ``write_batch``."""
        return self.spark.sparkContext.getLocalProperty("sql.streaming.queryId")

    @cached_property
    def _stream(self) -> DataFrame:
        return self.stream()

    def _handle(self, batch: DataFrame, batch_id: int) -> None:
        # A new checkpoint restarts batch ids at 0, so existing outputs would skip its batches as already written.
        self._claim("checkpoint", self.stream_id)
        start_time = time.monotonic()
        # A checkpoint restores the shuffle partition count from its first run, which only stateful queries need.
        shuffle_conf = {
            _SHUFFLE_PARTITIONS_KEY: self.spark.conf.get(_SHUFFLE_PARTITIONS_KEY)
        }
        with storage.scratch_scope(), configured(
            batch.sparkSession, shuffle_conf | {"spark.sql.adaptive.enabled": "true"}
        ):
            self.write_batch(batch, batch_id)
        _log.info(
            "wrote batch %d to %s in %.1f s",
            batch_id,
            self.output_dir,
            time.monotonic() - start_time,
        )

    def _claim(self, name: str, value: str) -> None:
        marker_dir = f"{self.output_dir}/_written_with/{name}"
        if set(storage.children(self.spark, marker_dir)) - {value}:
            raise RuntimeError(
                f"{self.output_dir} was written with another {name}; choose a new output folder"
            )
        storage.make_directory(self.spark, f"{marker_dir}/{value}")
