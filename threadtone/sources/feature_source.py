"""Feature view source backed by a directory of batch files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from threadtone.operators.features import POST_FEATURES, FeatureView


def read_feature_source(
    spark: SparkSession, path: str, view: FeatureView = POST_FEATURES
) -> DataFrame:
    """Read all files under ``path``, adding the view's entity, derived features and ``event_timestamp``.

    Writers that infer a schema per batch omit all-null columns. Reading with the declared schema fills those
    with nulls and avoids the scan of every Parquet footer that schema merging requires.
    """
    df = (
        spark.read.schema(view.source_schema)
        .option("recursiveFileLookup", True)
        .parquet(path)
    )
    return view.derive(df).withColumn("event_timestamp", col(view.event_time))
