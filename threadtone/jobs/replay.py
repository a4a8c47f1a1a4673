"""Rebuild a lost cache by replaying the archive through a keyed topic."""

from pyspark.sql import DataFrame

from threadtone.jobs.archive import republish
from threadtone.operators.archive_health import WRITE_ORDER
from threadtone.sources.cache_store import CacheStore
from threadtone.sources.replay import assign_slice_number
from threadtone.sources.storage import scratch_scope
from threadtone.sources.topics import Topic
from threadtone.streaming.caches import CacheRebuildJob


def rebuild_cache(
    archive: DataFrame, topic: Topic, output_dir: str, num_batches: int = 3
) -> CacheStore:
    """Publish ``archive`` in write order and consume the topic into a new cache, one batch at a time.

    To resume after an interruption, rerun with the same arguments: batches already published or consumed are skipped.
    """
    consumer = CacheRebuildJob(topic.stream(), output_dir)
    slice_number = assign_slice_number(archive, WRITE_ORDER, num_batches)
    for batch_no in range(num_batches):
        with scratch_scope():
            republish(archive.filter(slice_number == batch_no), topic, batch_no)
        consumer.catch_up()
    return consumer.cache
