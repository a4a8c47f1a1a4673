"""Readers for the input tables, each stored as ``<data_dir>/<table_name>.parquet``."""

from pyspark.sql import DataFrame, SparkSession

from threadtone import schemas
from threadtone.sources import storage

_SPLIT_BYTES = 128 << 20
_MIN_TASK_BYTES = 128 << 10


def get_table_path(data_dir: str, table_name: str) -> str:
    """Return the path of a table's file or directory."""
    return f"{data_dir}/{table_name}.parquet"


def read_landing_files(spark: SparkSession, path: str, table_name: str) -> DataFrame:
    """Recursively read the Parquet files at ``path`` with the declared schema of ``table_name``."""
    return spark.read.schema(schemas.TABLE_SCHEMAS[table_name]).parquet(
        path, recursiveFileLookup=True
    )


def read_table(
    spark: SparkSession, data_dir: str, table_name: str, spread: bool = False
) -> DataFrame:
    """Read a table with its declared schema.

    Set ``spread`` to repartition small inputs before expensive per-row work such as parsing or scoring.
    """
    path = get_table_path(data_dir, table_name)
    df = spark.read.schema(schemas.TABLE_SCHEMAS[table_name]).parquet(path)
    return repartition_small_input(df, path) if spread else df


def repartition_small_input(df: DataFrame, path: str) -> DataFrame:
    """Repartition ``df`` to use more cores when ``path`` has too few files. Large tables are never shuffled."""
    spark = df.sparkSession
    num_cores = spark.sparkContext.defaultParallelism
    if (num_files := len(df.inputFiles())) >= num_cores:
        return df
    size_bytes = storage.get_size_in_bytes(spark, path)
    num_tasks = min(num_cores, size_bytes // _MIN_TASK_BYTES)
    return (
        df.repartition(num_tasks)
        if num_files < num_tasks and size_bytes < num_cores * _SPLIT_BYTES
        else df
    )


def stream_files(
    spark: SparkSession, path: str, schema: str, max_bytes_per_batch: int | None = None
) -> DataFrame:
    """Stream existing and newly arriving Parquet files at or below ``path``, oldest first."""
    reader = spark.readStream.schema(schema).option("recursiveFileLookup", True)
    if max_bytes_per_batch:
        reader = reader.option("maxBytesPerTrigger", max_bytes_per_batch)
    # Use a glob pattern so the path can be a single file or not exist yet.
    parent, separator, name = path.rstrip("/").rpartition("/")
    return reader.parquet(f"{parent}{separator}{{{name}}}")


def stream_landing_files(spark: SparkSession, path: str, table_name: str) -> DataFrame:
    """Stream the same files as ``read_landing_files``, in micro-batches of a few input splits per core."""
    return stream_files(
        spark, path, schemas.TABLE_SCHEMAS[table_name], get_max_batch_bytes(spark)
    )


def stream_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a table as a stream."""
    return stream_landing_files(spark, get_table_path(data_dir, table_name), table_name)


def get_max_batch_bytes(spark: SparkSession) -> int:
    """Return a micro-batch size that keeps the cluster busy and still fits in executor storage."""
    return 4 * _SPLIT_BYTES * spark.sparkContext.defaultParallelism
