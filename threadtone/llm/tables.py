"""Read the corpus tables, each stored as ``<data_dir>/<name>.parquet``."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32

from threadtone.sources.tables import repartition_small_input, get_table_path

_SCHEMAS = {
    "documents": "doc_id long, text string, lang string, source string, n_chars long",
    "labels": "doc_id long, quality int, toxic int",
    "embeddings": "vec_id long, embedding array<double>",
}


def read_corpus_table(
    spark: SparkSession, data_dir: str, name: str = "documents", spread: bool = False
) -> DataFrame:
    """Read a table with its fixed schema. If ``spread`` is set, repartition small inputs to use all cores."""
    path = get_table_path(data_dir, name)
    df = spark.read.schema(_SCHEMAS[name]).parquet(path)
    return repartition_small_input(df, path) if spread else df


def in_fold(fold: int, folds: int) -> Column:
    """Return whether the CRC-32 of ``doc_id`` as a string, modulo ``folds``, equals ``fold``. False for a null id."""
    return (crc32(col("doc_id").cast("string").cast("binary")) % folds).eqNullSafe(fold)
