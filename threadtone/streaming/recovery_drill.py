"""Inject a worst-case mid-batch failure to verify that the consumer recovers on real storage."""

from functools import reduce

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, zeroifnull

from threadtone.streaming.consumer import Consumer


class FaultInjectingConsumer(Consumer):
    """Fails once, in a batch after the first, between the archive write and the side output writes."""

    has_failed = False

    def write_side_outputs(self, posts: DataFrame, batch_id: int) -> None:
        if batch_id > 0 and not self.has_failed:
            self.has_failed = True
            raise InterruptedError(
                "recovery drill: planned stop after the archive write"
            )
        super().write_side_outputs(posts, batch_id)

    def catch_up(self) -> None:
        """Process all available input, restarting from the checkpoint after the injected failure."""
        already_failed = self.has_failed
        try:
            super().catch_up()
        except StreamingQueryException:
            if already_failed or not self.has_failed:
                raise
            super().catch_up()


def compute_output_totals(consumer: Consumer) -> DataFrame:
    """Compute reconciliation totals from a consumer's outputs. Lost or duplicate writes show up as a mismatch."""

    def sum_metric(metric: str) -> DataFrame:
        runs = consumer.metrics.read().filter(col("name") == metric)
        return runs.agg(zeroifnull(F.sum(col("metric_value").cast("long"))))

    totals = {
        "archive_rows": consumer.archive.read().groupBy().count(),
        "logged_rows": sum_metric("batch_size"),
        "quarantine_rows": consumer.quarantine.read().groupBy().count(),
        "cached_posts": consumer.cache.read().groupBy().count(),
        "positive_rows": sum_metric("count_positive"),
    }
    total_dfs = [
        total.select(lit(measure), "*").toDF("measure", "total")
        for measure, total in totals.items()
    ]
    return reduce(DataFrame.union, total_dfs)
