"""A small metadata record stored as immutable, numbered versions."""

import json
from dataclasses import dataclass
from typing import Any

from pyspark.sql import SparkSession

from threadtone.sources import storage


@dataclass
class VersionedRecord:
    """JSON files numbered consecutively from 1. Exponential search finds the latest without listing the directory."""

    spark: SparkSession
    path: str
    version: int = 0
    _content: Any = None

    def latest(self) -> Any:
        """Return the latest version's content, or None if there is none, and update ``version`` to match."""
        version, step = self.version, 1
        while storage.exists(self.spark, self._file(version + step)):
            version, step = version + step, 2 * step
        while step := step // 2:
            version += step * storage.exists(self.spark, self._file(version + step))
        if version > self.version:
            self._content, self.version = (
                json.loads(storage.read_text(self.spark, self._file(version))),
                version,
            )
        return self._content

    def advance(self, content: Any) -> None:
        """Commit the version after the one last read. Raises ``OSError`` if another writer committed it first."""
        storage.write_text(
            self.spark, self._file(self.version + 1), json.dumps(content)
        )
        self._content, self.version = content, self.version + 1

    def _file(self, version: int) -> str:
        return f"{self.path}/_{version:012d}.json"
