"""Hadoop file system utilities that work with local paths, HDFS and object stores."""

import tempfile
import uuid
from collections.abc import Iterator, Sequence
from contextlib import closing, contextmanager
from contextvars import ContextVar
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from threadtone.session import PARQUET_DEFAULTS, configured, get_unset_settings

_scoped_scratch_dirs: ContextVar[list | None] = ContextVar(
    "scratch folders made in scope", default=None
)


def _resolve_hadoop_path(spark: SparkSession, location: str):
    path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path


def exists(spark: SparkSession, location: str) -> bool:
    """Return whether a file or directory exists at ``location``."""
    file_system, path = _resolve_hadoop_path(spark, location)
    return file_system.exists(path)


def is_mounted(spark: SparkSession, location: str) -> bool:
    """Return whether ``location`` uses the ``file`` scheme, as local directories and network mounts do."""
    return _resolve_hadoop_path(spark, location)[0].getUri().getScheme() == "file"


def children(spark: SparkSession, location: str) -> list[str]:
    """Return the sorted entry names of a directory, or an empty list if it does not exist."""
    file_system, path = _resolve_hadoop_path(spark, location)
    if not file_system.exists(path):
        return []
    return sorted(status.getPath().getName() for status in file_system.listStatus(path))


def make_directory(spark: SparkSession, location: str) -> None:
    """Create a directory and its parents if they do not exist."""
    file_system, path = _resolve_hadoop_path(spark, location)
    file_system.mkdirs(path)


def get_size_in_bytes(spark: SparkSession, location: str) -> int:
    """Return the total size of a file or directory in bytes."""
    file_system, path = _resolve_hadoop_path(spark, location)
    return file_system.getContentSummary(path).getLength()


def read_text(spark: SparkSession, location: str) -> str:
    """Read the contents of a small text file."""
    file_system, path = _resolve_hadoop_path(spark, location)
    with closing(file_system.open(path)) as stream:
        return stream.readAllBytes().decode()


def write_text(spark: SparkSession, location: str, text: str) -> None:
    """Atomically create a small text file, which must not already exist."""
    staged = f"{location}.{uuid.uuid4().hex}"
    file_system, path = _resolve_hadoop_path(spark, staged)
    with closing(file_system.create(path, False)) as stream:
        stream.write(text.encode())
    publish(spark, staged, location)


def write_parquet(
    df: DataFrame,
    location: str,
    mode: str = "error",
    folders: Sequence[str] = (),
    **options: str,
) -> None:
    """Write Snappy-compressed Parquet with statistics for every column, partitioned by the ``folders`` columns."""
    spark = df.sparkSession
    with configured(spark, get_unset_settings(spark, PARQUET_DEFAULTS)):
        df.write.options(**options).parquet(
            location, mode, list(folders), compression="snappy"
        )


def publish(spark: SparkSession, staged: str, location: str) -> None:
    """Rename a fully written file or directory to its final path, so that it becomes visible atomically."""
    file_system, target = _resolve_hadoop_path(spark, location)
    file_system.mkdirs(target.getParent())
    if file_system.exists(target) or not file_system.rename(
        _resolve_hadoop_path(spark, staged)[1], target
    ):
        raise OSError(f"could not publish {staged} as {location}")


def _get_scratch_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root:
        return root
    if not sc.master.startswith("local"):
        raise ValueError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    return Path(tempfile.gettempdir()).as_uri()


class ManagedDirectory:
    """A new, uniquely named directory owned by this instance. Only managed directories are ever deleted."""

    def __init__(self, spark: SparkSession, parent: str, prefix: str):
        self.name = f"{prefix}-{uuid.uuid4().hex}"
        self.location = f"{parent.rstrip('/')}/{self.name}"
        self._file_system, self._path = _resolve_hadoop_path(spark, self.location)

    def fill(self, df: DataFrame) -> None:
        """Write ``df`` to the directory. Readers get the path only on success, so no ``_SUCCESS`` marker is needed."""
        write_parquet(
            df,
            self.location,
            **{"mapreduce.fileoutputcommitter.marksuccessfuljobs": "false"},
        )

    def discard(self) -> None:
        """Delete the directory immediately."""
        self._file_system.delete(self._path, True)

    def discard_at_end_of_scope(self) -> None:
        """Delete the directory when the current ``scratch_scope`` exits, or at session end if there is no scope."""
        scope = _scoped_scratch_dirs.get()
        if scope is None:
            self._file_system.deleteOnExit(self._path)
        else:
            scope.append(self)


def create_scratch_dir(spark: SparkSession, purpose: str) -> str:
    """Make a new folder under ``spark.checkpoint.dir``, to last until its ``scratch_scope`` or the session ends."""
    scratch_dir = ManagedDirectory(
        spark, _get_scratch_root(spark), f"threadtone-{purpose}"
    )
    make_directory(spark, scratch_dir.location)
    scratch_dir.discard_at_end_of_scope()
    return scratch_dir.location


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete the block's scratch directories on exit, so they do not accumulate in a streaming job."""
    scratch_dirs = []
    token = _scoped_scratch_dirs.set(scratch_dirs)
    try:
        yield
    finally:
        _scoped_scratch_dirs.reset(token)
        for scratch_dir in scratch_dirs:
            scratch_dir.discard()


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to shared scratch storage and read it back, so it is computed only once.

    Unlike caching, this survives executor loss, truncates the lineage and gives the planner size statistics.
    """
    spark = df.sparkSession
    scratch_dir = ManagedDirectory(spark, _get_scratch_root(spark), "threadtone-step")
    try:
        scratch_dir.fill(df)
    finally:
        scratch_dir.discard_at_end_of_scope()
    return spark.read.schema(df.schema).parquet(scratch_dir.location)
