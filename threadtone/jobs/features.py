"""Jobs that sync the online feature table and write training sets."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from threadtone.operators.features import (
    POST_FEATURES,
    SERVED_FEATURES,
    FeatureView,
    get_historical_features,
)
from threadtone.operators.latest import get_max_timestamp
from threadtone.sources.batch_table import BatchTable, open_upsert_table, write_report
from threadtone.sources.storage import scratch_scope


class OnlineTable:
    """Online store of the latest features for each entity in a feature view."""

    def __init__(
        self, spark: SparkSession, path: str, view: FeatureView = POST_FEATURES
    ):
        self.view = view
        empty_df = spark.read.schema(view.source_schema).parquet()
        schema = view.rows(empty_df).withColumn("sync_no", lit(0)).schema
        self._rows = open_upsert_table(
            spark, f"{path}/rows", schema, [view.entity], view.order
        )
        self._syncs = BatchTable(spark, f"{path}/syncs", "synced_until timestamp")

    def read(self) -> DataFrame:
        """Return one row per entity, with the ``sync_no`` of the sync that wrote it."""
        return self._rows.read()

    def upsert(self, source: DataFrame, sync_no: int) -> None:
        """Upsert source rows. An older row never replaces a newer one, so this is safe to retry."""
        self._rows.append(self.view.latest(source).withColumn("sync_no", lit(sync_no)))

    def sync(self, source: DataFrame, end: datetime | None = None) -> None:
        """Upsert rows written after the last sync's watermark and up to ``end`` (default: the latest write time).

        Rows are selected by write time rather than event time, so late-arriving snapshots are not lost. The
        watermark is committed last, so an interrupted sync can simply be rerun.
        """
        end = end or get_max_timestamp(source, "written_at")
        start = (
            get_max_timestamp(self._syncs.read(), "synced_until")
            if self._syncs.is_written()
            else None
        )
        if end is None or (start and end <= start):
            return
        new_rows = source.filter(col("written_at") <= end)
        if start:
            new_rows = new_rows.filter(col("written_at") > start)
        sync_no = max(self._syncs.last_batch(), 0) + 1
        self.upsert(new_rows, sync_no)
        watermark = source.sparkSession.range(0, 1, numPartitions=1).select(
            lit(end).alias("synced_until")
        )
        self._syncs.replace(watermark, sync_no)


@scratch_scope()
def write_training_set(
    entities: DataFrame,
    source: DataFrame,
    path: str,
    features: Sequence[str] = SERVED_FEATURES,
    view: FeatureView = POST_FEATURES,
) -> DataFrame:
    """Write ``entities`` joined with ``features`` as of their ``event_timestamp``, and return the written table."""
    training_set = get_historical_features(entities, source, view, features)
    return write_report(training_set.select(*entities.columns, *features), path)
