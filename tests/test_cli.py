"""End-to-end CLI tests. Commands are chained so that each reads the output of earlier ones."""

import pytest

from tests.compare import collect_sorted_tuples
from tests.rows import LEXICON, PIECES, time_at, make_fetch, land
from threadtone.cli import main
from threadtone.plans.catalog import all_queries
from threadtone.sources.cache_store import CacheStore

INPUTS = {
    "story_polls": [(1, 1, time_at(), [1, 2, 3])],
    "item_fetches": [
        make_fetch(1, 1),
        make_fetch(2, 2, title="dull!"),
        make_fetch(3, 3),
    ],
    "api_calls": [
        (1, time_at(), "GET", "/api/v1/posts/1", None),
        (2, time_at(), "GET", "/api/v1/posts/3", None),
    ],
    "feature_requests": [(1, 2, time_at(hours=1), 1), (2, 3, time_at(hours=1), 0)],
    "request_log": [(1, time_at(), "GET", "/docs", 200, 0.5)],
    "labeled_texts": [
        (1, "good", "POSITIVE", False),
        (2, "dull", "NEGATIVE", False),
        (3, "dull", "NEGATIVE", True),
    ],
    "sentiment_lexicon": list(LEXICON.items()),
    "model_pieces": list(PIECES.items()),
}

ARCHIVE_ARGS = "--archive ~/flow/consumer/archive"
LEXICON_ARGS = "--lexicon ~/sentiment_lexicon.parquet"
ENTITIES_ARGS = "--entities ~/feature_requests.parquet"
LANDING_ARGS = "--polls ~/story_polls.parquet --fetches ~/item_fetches.parquet"


class Workspace:
    """A working directory for CLI commands, referenced as ``~`` in their arguments."""

    def __init__(self, spark, folder):
        self.spark, self.folder = spark, folder

    def run(self, command_line):
        main(
            [arg.replace("~", str(self.folder)) for arg in command_line.split()],
            self.spark,
        )

    def read(self, path, *columns):
        return collect_sorted_tuples(
            self.spark.read.parquet(f"{self.folder}/{path}", recursiveFileLookup=True),
            *columns,
        )


@pytest.fixture(scope="module")
def shell(spark, tmp_path_factory):
    """Return a workspace where the full pipeline has run twice, ingesting posts 1 and 2."""
    workspace = Workspace(spark, tmp_path_factory.mktemp("commands"))
    for name, rows in INPUTS.items():
        land(workspace.folder / f"{name}.parquet", name, rows)
    for _ in range(2):
        workspace.run(
            f"run {LANDING_ARGS} --topic ~/topic --output ~/flow --cap 2 {LEXICON_ARGS}"
        )
    return workspace


def test_pipeline_rerun_does_not_duplicate_archive_rows(shell):
    assert shell.read("flow/consumer/archive", "id", "sentiment_label") == [
        (1, "POSITIVE"),
        (2, "NEGATIVE"),
    ]


def test_serve_answers_api_calls_from_consumer_output(shell):
    store_args = "--cache ~/flow/consumer/cache --stats ~/flow/consumer/stats"
    shell.run(
        f"serve --calls ~/api_calls.parquet {store_args} --output ~/api {LEXICON_ARGS}"
    )
    assert shell.read("api/responses", "call_id", "status_code") == [(1, 200), (2, 404)]


def test_features_are_built_from_consumer_output(shell):
    shell.run(f"sync-features {ARCHIVE_ARGS} --online ~/online")
    shell.run(
        f"look-up-features {ENTITIES_ARGS} --online ~/online --output ~/latest --features title"
    )
    shell.run(
        f"training-set {ENTITIES_ARGS} {ARCHIVE_ARGS} --output ~/training --features title --as-fetched"
    )
    shell.run(
        f"infer --calls ~/api_calls.parquet --online ~/online --output ~/inferred {LEXICON_ARGS}"
    )
    for path in ("latest", "training"):
        assert shell.read(path, "post_id", "title") == [(2, "dull!"), (3, None)]
    assert shell.read("inferred/answers", "post_id", "found") == [(1, True), (3, False)]


def test_rescore_preserves_columns_of_compacted_archive(shell):
    shell.run(f"compact {ARCHIVE_ARGS} --output ~/compact")
    date_range_args = "--first-day 2000-01-01 --last-day 2999-01-01"
    shell.run(
        f"rescore --archive ~/compact {date_range_args} --pieces ~/model_pieces.parquet"
    )
    assert shell.read("compact", "id", "sentiment_label", "copies") == [
        (1, "POSITIVE", 1),
        (2, "POSITIVE", 1),
    ]


def test_repair_backfills_missing_posts_idempotently(shell):
    shell.run(f"compact {ARCHIVE_ARGS} --output ~/incomplete")
    for _ in range(2):
        shell.run(
            f"repair --archive ~/incomplete {LANDING_ARGS} --output ~/repair {LEXICON_ARGS}"
        )
        assert shell.read("incomplete", "id", "run_id") == [(1, 1), (2, 1), (3, -1)]


def test_archive_is_replayed_with_trained_model(shell):
    shell.run("train --texts ~/labeled_texts.parquet --output ~/model")
    shell.run(f"republish {ARCHIVE_ARGS} --topic ~/history")
    shell.run("consume --topic ~/history --output ~/again --trained ~/model --run-id 2")
    assert shell.read("again/archive", "id", "sentiment_label", "run_id") == [
        (1, "POSITIVE", 2),
        (2, "NEGATIVE", 2),
    ]

    shell.run("sweep-cache --cache ~/again/cache --until 2999-01-01T00:00:00")
    assert CacheStore(shell.spark, f"{shell.folder}/again/cache").read().isEmpty()


@pytest.mark.parametrize(
    ("line", "table", "rows"),
    [
        (f"produce {LANDING_ARGS} --topic ~/other-topic", "ledger", 3),
        (f"produce-live {LANDING_ARGS} --topic ~/live-topic --finish", "tries", 3),
        (
            "consume-and-serve --messages ~/topic --calls ~/api_calls.parquet",
            "answers",
            2,
        ),
        ("keep-cache --topic ~/topic --lifetime 60", "cache", 2),
        (f"rebuild-cache {ARCHIVE_ARGS} --partitions 2", "cache", 2),
        (f"evaluate --texts ~/labeled_texts.parquet {LEXICON_ARGS}", "runs", 8),
        ("first-sightings --topic ~/topic", "posts", 2),
        (
            f"publish-scores --topic ~/topic --processed-topic ~/publish-scores/topic {LEXICON_ARGS}",
            "topic",
            2,
        ),
        (
            f"follow-features {ARCHIVE_ARGS} --online ~/follow-features/online",
            "online/rows",
            2,
        ),
        (f"score-archive {ARCHIVE_ARGS} --pieces ~/model_pieces.parquet", "scores", 2),
        (
            f"monitor-drift {ARCHIVE_ARGS} --columns score --alert-share 0.1",
            "baselines",
            1,
        ),
        (f"track-batches {ARCHIVE_ARGS} --model-name lexicon", "", 8),
        (f"dashboard --log ~/request_log.parquet {ARCHIVE_ARGS}", "hours", 2),
        (f"watch-sentiment --topic ~/topic {LEXICON_ARGS}", "hours", 2),
        ("watch-requests --log ~/request_log.parquet", "counts", 5),
        (
            f"watch-drift {ARCHIVE_ARGS} --against ~/flow/consumer/archive/raw",
            "report",
            1,
        ),
        (f"watch-cache {ARCHIVE_ARGS}", "stays", 2),
        (
            "watch-delivery --fetches ~/item_fetches.parquet --topic ~/topic",
            "results",
            3,
        ),
        ("query --name poll_sightings --data ~", "", 3),
    ],
    ids=lambda value: str(value).partition(" ")[0],
)
def test_command_writes_output_table(shell, line, table, rows):
    command = line.split()[0]
    shell.run(f"{line} --output ~/{command}")
    assert len(shell.read(f"{command}/{table}")) == rows


def test_every_query_is_listed_with_description(capsys):
    main(["queries"])
    assert len(capsys.readouterr().out.splitlines()) == len(all_queries())
    assert all(query.__doc__ for query in all_queries().values())


def test_consume_requires_scorer_option(capsys):
    with pytest.raises(SystemExit):
        main(["consume", "--topic", "a", "--output", "b"])
    assert "--lexicon" in capsys.readouterr().err


def test_help_lists_only_built_in_scorers(capsys):
    with pytest.raises(SystemExit):
        main(["consume", "--help"])
    help_text = capsys.readouterr().out
    assert (
        all(f"--{scorer}" in help_text for scorer in ("lexicon", "pieces", "trained"))
        and "--transformer" not in help_text
    )
