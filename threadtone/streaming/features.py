"""Streaming jobs that sync the online feature table and serve lookups from it."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when

from threadtone import schemas
from threadtone.functions import routes
from threadtone.jobs.features import OnlineTable
from threadtone.models.scorer import Scorer
from threadtone.operators.features import get_online_features
from threadtone.operators.skew import filter_by_keys
from threadtone.sources.batch_table import BatchTable
from threadtone.sources.storage import materialize
from threadtone.streaming.runner import StreamingJob


class FeatureSyncJob(StreamingJob):
    """Upserts every batch of ``source`` into the online table.

    Progress is tracked by file rather than by event time, so late-arriving rows are never missed.
    """

    def __init__(self, source: DataFrame, online: OnlineTable, output_dir: str):
        super().__init__(source.sparkSession, output_dir)
        self.source, self.online = source, online

    def stream(self) -> DataFrame:
        return self.source

    def write_batch(self, batch: DataFrame, batch_id: int) -> None:
        self.online.upsert(batch, sync_no=batch_id + 1)


class FeatureInferenceJob(StreamingJob):
    """Enriches a stream of post lookups with the current online features and the sentiment of the title."""

    def __init__(
        self, calls: DataFrame, online: OnlineTable, scorer: Scorer, output_dir: str
    ):
        super().__init__(calls.sparkSession, output_dir)
        self.calls = calls
        self.online = online
        self.scorer = scorer
        schema = f"""call_id bigint, post_id bigint, found boolean, score bigint, num_comments bigint,
            post_type string, author string, {schemas.SENTIMENT_SCHEMA}"""
        self.answers = BatchTable(self.spark, f"{output_dir}/answers", schema)

    def stream(self) -> DataFrame:
        lookups = self.calls.filter(routes.POST.is_called())
        return lookups.select(
            "call_id", routes.requested_post_id().alias("post_id")
        ).dropna()

    def write_batch(self, batch: DataFrame, batch_id: int) -> None:
        view = self.online.view
        lookups = materialize(batch)
        requested_features = filter_by_keys(self.online.read(), lookups, [view.entity])
        enriched = get_online_features(
            lookups, requested_features, view, "call_id", view.features
        )
        sentiment_if_found = {
            name: when(col("found"), col(name)) for name in schemas.SENTIMENT_FIELDS
        }
        self.answers.append(
            self.scorer.score(enriched, col("title")).withColumns(sentiment_if_found),
            batch_id,
        )
