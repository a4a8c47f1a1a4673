from collections import Counter
from datetime import date
from pathlib import Path
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import assert_true, col, lit

from tests.compare import collect_sorted_tuples
from tests.rows import START, time_at, make_df, lexicon, make_archive_row
from threadtone.jobs.archive import compact, republish, rescore
from threadtone.operators.messages import encode_posts, header
from threadtone.session import configured
from threadtone.sources import storage
from threadtone.sources.archive import Archive
from threadtone.sources.batch_table import BatchTable, open_upsert_table
from threadtone.sources.feature_source import read_feature_source
from threadtone.sources.topics import (
    ParquetTopic,
    KafkaTopic,
    from_kafka,
    open_topic,
    to_kafka,
)
from threadtone.sources.versions import VersionedRecord

KEY_VALUE_SCHEMA = "k int, v string"


def list_parquet_files(directory) -> set[Path]:
    return set(Path(directory).rglob("*.parquet"))


@pytest.fixture
def archive(spark, tmp_path):
    """Create an archive with one post per day from January 30 to February 1, each mislabeled as POSITIVE."""
    post_archive = Archive(spark, str(tmp_path / "archive"))
    post_archive.append(
        make_df(
            spark,
            "post_archive",
            [
                make_archive_row(n, title="bad", written_at=time_at(days=n))
                for n in range(3)
            ],
        )
    )
    return post_archive


def test_append_is_idempotent_per_batch_id(spark, tmp_path):
    table = BatchTable(spark, str(tmp_path), KEY_VALUE_SCHEMA)
    assert table.read().isEmpty()
    for batch_id in (0, 1, 1, 0):
        table.append(make_df(spark, KEY_VALUE_SCHEMA, [(batch_id, "x")]), batch_id)
    assert collect_sorted_tuples(table.read()) == [(0, "x"), (1, "x")]


def test_failed_append_commits_nothing_and_can_be_retried(spark, tmp_path):
    table = BatchTable(spark, str(tmp_path), "id bigint")
    with pytest.raises(Exception, match="made-up failure"):
        table.append(
            spark.range(8).filter(
                assert_true(col("id") < 7, "made-up failure").isNull()
            ),
            0,
        )
    assert not table.is_written()
    table.append(spark.range(8), 0)
    assert table.read().count() == 8


def test_compaction_preserves_upsert_results(spark, tmp_path):
    table = BatchTable(
        spark,
        str(tmp_path),
        KEY_VALUE_SCHEMA,
        open_upsert_table(spark, "", KEY_VALUE_SCHEMA, ["k"]).merge,
        fan_in=2,
    )
    for n in range(5):
        table.append(
            make_df(spark, KEY_VALUE_SCHEMA, [(0, f"write {n}"), (n + 1, None)])
        )
    assert collect_sorted_tuples(table.read()) == [
        (0, "write 4"),
        *((n + 1, None) for n in range(5)),
    ]
    assert table.batches().select("table_batch").distinct().count() == 2


def test_compaction_limits_directory_count_and_writer_deletes_only_its_own_files(
    spark, tmp_path, monkeypatch
):
    BatchTable(spark, str(tmp_path), "id bigint").append(spark.range(1))
    (preexisting_dir,) = tmp_path.glob("0*")
    table = BatchTable(spark, str(tmp_path), "id bigint", sort_by=["id"], fan_in=3)
    with monkeypatch.context() as patch:
        patch.delattr(storage, "children")
        for n in range(1, 14):
            table.append(spark.range(n, n + 1))
        assert collect_sorted_tuples(table.batches()) == [(n, n) for n in range(14)]
    table.release_superseded()
    assert len(list(tmp_path.glob("0*"))) == 5 and table.superseded() == [
        str(preexisting_dir)
    ]


def test_latest_version_lookup_needs_few_existence_checks(spark, tmp_path, monkeypatch):
    for version in range(1, 20_001):
        (tmp_path / f"_{version:012d}.json").write_text(str(version))
    exists_calls, original_exists = [], storage.exists
    monkeypatch.setattr(
        storage,
        "exists",
        lambda *args: exists_calls.append(args) or original_exists(*args),
    )
    record, concurrent_record = (
        VersionedRecord(spark, str(tmp_path)) for _ in range(2)
    )
    assert (
        record.latest() == concurrent_record.latest() == 20_000
        and len(exists_calls) <= 60
    )
    record.advance("next")
    with pytest.raises(OSError):
        concurrent_record.advance("too late")
    assert concurrent_record.latest() == "next"


def test_scratch_root_requires_checkpoint_dir_outside_local_mode():
    def make_session(master):
        return SimpleNamespace(
            conf={},
            sparkContext=SimpleNamespace(master=master, getCheckpointDir=lambda: None),
        )

    assert storage._get_scratch_root(make_session("local[2]")).startswith("file:")
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        storage._get_scratch_root(make_session("yarn"))


def test_scratch_scope_uses_checkpoint_dir_and_deletes_only_its_own_files(
    spark, tmp_path
):
    (tmp_path / "someone-elses").mkdir()
    with configured(
        spark, {"spark.sql.legacy.setCommandRejectsSparkCoreConfs": "false"}
    ):
        with configured(
            spark, {"spark.checkpoint.dir": str(tmp_path)}
        ), storage.scratch_scope():
            assert storage.materialize(spark.range(3)).count() == 3
            assert list_parquet_files(tmp_path)
    assert [path.name for path in tmp_path.iterdir()] == ["someone-elses"]


def test_archive_writes_snappy_parquet_with_statistics_to_zero_padded_date_partitions(
    spark, archive
):
    files_before = list_parquet_files(archive.path)
    archive.append(
        make_df(
            spark,
            "post_archive",
            [make_archive_row(9, written_at=time_at(days=3, microseconds=-1))],
        )
    )

    assert files_before < list_parquet_files(archive.path)
    assert collect_sorted_tuples(
        archive.read(date(2025, 2, 1)), "row_id", "month", "day"
    ) == [(2, "02", "01"), (9, "02", "01")]
    for file in list_parquet_files(f"{archive.path}/year=2025/month=02/day=01"):
        columns = pq.read_metadata(file).row_group(0).to_dict()["columns"]
        assert {
            (column["compression"], column["is_stats_set"]) for column in columns
        } == {("SNAPPY", True)}


def test_rescore_replaces_only_partitions_in_range_and_retains_original_files(
    spark, archive
):
    out_of_range_files = list_parquet_files(f"{archive.path}/year=2025/month=01/day=30")
    original_names = {file.name for file in list_parquet_files(archive.path)}
    for _ in range(2):
        rescore(archive, lexicon(spark), date(2025, 1, 31), date(2025, 2, 9))
        assert collect_sorted_tuples(archive.read(), "id", "sentiment_label") == [
            (0, "POSITIVE"),
            (1, "NEGATIVE"),
            (2, "NEGATIVE"),
        ]
    assert out_of_range_files and out_of_range_files == list_parquet_files(
        f"{archive.path}/year=2025/month=01/day=30"
    )
    assert (
        sum(file.name in original_names for file in list_parquet_files(archive.root))
        == 3
    )


def test_rescore_recovers_from_interrupted_partition_swap(spark, archive, monkeypatch):
    original_publish = storage.publish

    def fail_on_archive_publish(spark, staged, location):
        if location.startswith(archive.path):
            raise InterruptedError
        original_publish(spark, staged, location)

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(storage, "publish", fail_on_archive_publish)
        rescore(archive, lexicon(spark), date(2025, 1, 1), date(2025, 2, 9))
    rescore(archive, lexicon(spark), date(2025, 1, 1), date(2025, 2, 9))
    assert collect_sorted_tuples(archive.read(), "id", "sentiment_label") == [
        (n, "NEGATIVE") for n in range(3)
    ]


def test_compact_is_idempotent_and_rejects_existing_output(spark, tmp_path):
    posts_df = make_df(
        spark,
        "post_archive",
        [
            make_archive_row(n, id=1, text=text)
            for n, text in enumerate([None, None, ""])
        ],
    )
    compacted = compact(posts_df, str(tmp_path / "once"))
    recompacted = compact(compacted.read(), str(tmp_path / "twice"))
    assert (
        collect_sorted_tuples(compacted.read(), "row_id", "copies")
        == collect_sorted_tuples(recompacted.read(), "row_id", "copies")
        == [(0, 2), (2, 1)]
    )
    assert len(list_parquet_files(recompacted.path)) == 1
    with pytest.raises(FileExistsError):
        compact(posts_df, compacted.root)


def test_feature_source_handles_files_with_missing_columns(spark, tmp_path):
    posts_df = make_df(
        spark,
        "post_archive",
        [make_archive_row(1, url="u"), make_archive_row(2, text=" ")],
    )
    posts_df.filter("id = 1").drop("text").write.parquet(str(tmp_path / "a"))
    posts_df.filter("id = 2").drop("url").write.parquet(str(tmp_path / "b"))
    source_df = read_feature_source(spark, str(tmp_path))
    assert collect_sorted_tuples(source_df, "post_id", "url", "post_type") == [
        (1, "u", "link"),
        (2, None, "self"),
    ]


def test_parquet_topic_assigns_unique_partition_offsets(spark, tmp_path):
    topic = ParquetTopic(spark, str(tmp_path))
    messages_df = encode_posts(
        make_df(spark, "post_archive", [make_archive_row(n) for n in range(9)])
    )
    assert topic.read().isEmpty()
    for publisher, batch_id in [("one", 0), ("one", 1), ("one", 1), ("another", 1)]:
        topic.publish(messages_df, publisher, batch_id)
    partition_offsets = collect_sorted_tuples(
        topic.read(), "partition_id", "msg_offset"
    )
    assert len(partition_offsets) == len(set(partition_offsets)) == 27


def test_key_partitioning_and_order_are_stable_across_publishes(spark, tmp_path):
    topic = ParquetTopic(spark, str(tmp_path))
    for start_id in (0, 2000):
        posts_df = make_df(
            spark,
            "post_archive",
            [
                make_archive_row(n, id=n % 1000)
                for n in reversed(range(start_id, start_id + 2000))
            ],
        )
        republish(posts_df, topic)
    published = collect_sorted_tuples(
        topic.read().select("msg_offset", header("row_id"), "msg_key", "partition_id")
    )
    assert [row_id for _, row_id, _, _ in published] == list(range(4000))
    key_partitions = {(key, partition) for _, _, key, partition in published}
    assert (
        len(key_partitions) == 1000
        and max(Counter(partition for _, partition in key_partitions).values())
        < 1000 / 6
    )
    with pytest.raises(ValueError, match="12 partitions"):
        republish(posts_df, ParquetTopic(spark, str(tmp_path), partitions=5))


def test_messages_round_trip_through_kafka_records(spark):
    messages_df = encode_posts(
        make_df(spark, "post_archive", [make_archive_row(4)]), headers=["row_id"]
    )
    kafka_df = to_kafka(messages_df).withColumns(
        {"partition": lit(2), "offset": lit(7), "timestamp": lit(START)}
    )
    assert collect_sorted_tuples(from_kafka(kafka_df)) == [
        (2, 7, START, *collect_sorted_tuples(messages_df)[0])
    ]


def test_open_topic_parses_locations(spark):
    assert open_topic(spark, "kafka://a:1,b:2/posts") == KafkaTopic(
        spark, "a:1,b:2", "posts"
    )
    assert open_topic(spark, "kafka://a:1/posts?maxOffsetsPerTrigger=100").options == {
        "maxOffsetsPerTrigger": "100"
    }
    assert open_topic(spark, "topics/posts") == ParquetTopic(spark, "topics/posts")
    with pytest.raises(ValueError):
        open_topic(spark, "kafka://a:1")
