"""Small edge-case input tables with ties, duplicates, nulls and boundary timestamps.

The data is skewed: a single post, feed, partition or series accounts for at least a third of its table. All content,
including the malformed payloads, is synthetic.
"""

import json
import random
from datetime import datetime
from pathlib import Path

from tests.rows import (
    LEXICON,
    PIECES,
    time_at,
    make_fetch,
    land,
    make_message,
    make_archive_row,
)

PINNED_POST_ID = 7

_TEXTS = (
    "",
    " \t\u00a0\u001f",
    "good",
    "GOOD, great... bad!",
    "goodly badly gooda",
    "bad dull fine \u200b",
    'say "good"\\\n<i>caf\u00e9</i> \U0001f600',
    "a " * 511 + "bad good good",
)
_URLS = (
    None,
    "",
    "https://WWW.Example.test/a",
    "http://u:p@example.test:80?x",
    "ftp://x.test",
    "https://www.",
    " x",
)
_POST_PATHS = (
    *[str(PINNED_POST_ID)] * 4,
    "007",
    "-1",
    "2",
    "3",
    "99",
    "x",
    "",
    "2/3",
    "9" * 20,
    'a"\\',
)
_PATHS = (
    "/api/v1/predict",
    "/api/v1/batch_predict",
    "/api/v1/stats",
    "/metrics",
    "/Metrics",
    "/docs",
)
_BODIES = (
    None,
    "",
    "{",
    "[]",
    '{"text": 1}',
    '{"texts": ["a", null]}',
    '{"texts": []}',
)


class _EdgeCaseGenerator(random.Random):
    def time(self) -> datetime:
        return time_at(
            hours=self.choice((0, 0, 1, 24, 48, 72, 144, 168, 192)),
            seconds=self.choice((0, 0, 0, 5, 300, 600)),
            microseconds=self.choice((0, 0, 0, 1)),
        )

    def post_id(self) -> int:
        return PINNED_POST_ID if self.random() < 0.35 else self.randint(-1, 40)

    def path(self) -> str:
        return (
            self.choice(_PATHS)
            if self.random() < 0.6
            else f"/api/v1/posts/{self.choice(_POST_PATHS)}"
        )

    def post_fields(self) -> dict:
        return {
            "title": self.choice(_TEXTS),
            "text": self.choice((None, None, *_TEXTS)),
            "url": self.choice(_URLS),
            "author": self.choice(("", "ann", "Ann", "bo ")),
            "score": self.choice((-2, 0, 1, 1, 3, 50)),
            "num_comments": self.randint(0, 3),
            "created_at": self.time(),
            "fetched_at": self.time(),
        }

    def with_copies(self, rows: list) -> list:
        return rows + self.sample(rows, 20) + rows[:1] * (len(rows) // 2)

    def story_polls(self) -> list:
        id_lists = [None, [], [None]]
        id_lists += [
            [*self.choices([None, *range(n * 8, n * 8 + 150)], k=110), PINNED_POST_ID]
            for n in range(24)
        ]
        return [
            (n, self.choice((1, 1, 2, 3)), self.time(), ids)
            for n, ids in enumerate(id_lists)
        ]

    busy_polls = story_polls

    def item_fetches(self) -> list:
        faults = [{}] * 8 + [
            {"http_status": None},
            {"http_status": 500},
            {"body": " null "},
            {"body": None},
        ]
        item_overrides = [{}] * 4 + [
            {"by": "ann", "score": 4},
            {"title": None},
            {"score": "4"},
            {"text": "bad"},
        ]
        return [
            make_fetch(n, self.post_id(), self.time(), **self.choice(item_overrides))
            | self.choice(faults)
            for n in range(250)
        ]

    def post_messages(self) -> list:
        faults = [{}] * 12 + [
            {"msg_key": None},
            {"msg_key": b"07"},
            {"msg_value": b"\xff"},
            {"msg_value": b"{}"},
        ]
        return self.with_copies(
            [
                make_message(
                    n * 997,
                    self.post_id(),
                    self.time(),
                    self.choice((0, 0, 1)),
                    **self.post_fields(),
                )
                | self.choice(faults)
                for n in range(200)
            ]
        )

    def post_archive(self) -> list:
        rows = []
        for batch_id in range(24):
            batch = {
                "run_id": self.choice((1, 1, 2)),
                "batch_id": batch_id * 30_000,
                "written_at": self.time(),
            }
            drift_overrides = (
                {"score": 900 + batch_id, "num_comments": 70}
                if batch_id % 5 > 2
                else {}
            )
            for _ in range(self.choice((1, 8, 16, 24))):
                new_post = (
                    make_archive_row(0, id=self.post_id(), **self.post_fields())
                    | drift_overrides
                )
                sentiment = {
                    "sentiment_label": self.choice(("POSITIVE", "NEGATIVE", "NEUTRAL")),
                    "sentiment_score": self.choice((0.0, 0.5, 0.75, 1.0)),
                }
                post = self.choice(rows) if rows and self.random() < 0.2 else new_post
                rows.append(post | batch | sentiment | {"row_id": len(rows)})
        return rows

    def cache_entries(self) -> list:
        valid_entry = {
            "title": "",
            "author": "ann",
            "score": "1",
            "num_comments": "0",
            "post_type": "link",
        }
        valid_entry["created_at"] = "2025-01-30 00:00:00+00:00"
        entries = (
            valid_entry,
            valid_entry,
            None,
            valid_entry | {"score": "1.0"},
            valid_entry | {"post_type": None},
        )
        keys = [f"hn:post:{n}" for n in (*range(-1, 20), "007", 99)] + [
            "hn:stats:latest"
        ]
        return [
            (key, self.choice(entries), self.choice((None, self.time(), self.time())))
            for key in keys
        ]

    def feature_requests(self) -> list:
        return [
            (
                n,
                self.post_id() if n % 20 else None,
                self.time(),
                self.choice((None, 0, 1)),
            )
            for n in range(200)
        ]

    def api_calls(self) -> list:
        def generate_body() -> str | None:
            texts = self.choices(_TEXTS[:-1], k=self.choice((1, 3, 100, 101)))
            return self.choice(
                (
                    self.choice(_BODIES),
                    json.dumps({"text": self.choice(_TEXTS), "texts": texts}),
                )
            )

        methods = ("GET", "GET", "POST", "POST", "get")
        return [
            (n, self.time(), self.choice(methods), self.path(), generate_body())
            for n in range(400)
        ]

    def request_log(self) -> list:
        durations = (None, 0.0, 0.005, 0.01, 0.0101, 0.3, 10.0, 60.0)
        statuses = (200, 404, 500)
        return self.with_copies(
            [
                (
                    n,
                    self.time(),
                    "GET",
                    self.path(),
                    self.choice(statuses),
                    self.choice(durations),
                )
                for n in range(300)
            ]
        )

    def metric_samples(self) -> list:
        series = [
            ("api_request_count_total", status, None) for status in (200, 400, None)
        ]
        series += [
            ("api_request_latency_seconds_bucket", None, le)
            for le in ("0.1", "1", "1.0", "+Inf", "x", None)
        ]
        return self.with_copies(
            [
                (
                    n,
                    time_at(seconds=100 * step),
                    "api",
                    metric,
                    "/docs",
                    "GET",
                    status,
                    le,
                    self.choice((None, 0, step * n)),
                )
                for n, (metric, status, le) in enumerate(series, 1)
                for step in range(1, 6 if n % 3 == 0 else 30)
            ]
        )

    def labeled_texts(self) -> list:
        labels = (None, "POSITIVE", "NEGATIVE", "positive")
        return [
            (n, self.choice((None, *_TEXTS)), self.choice(labels), n % 3 == 0)
            for n in range(90)
        ]

    def sentiment_lexicon(self) -> list:
        return list(LEXICON.items())

    def model_pieces(self) -> list:
        return list(PIECES.items())


def write_edge_case_tables(
    output_dir: Path, table_names: list[str], seed: int = 0
) -> str:
    """Write each table in ``table_names`` to ``output_dir`` as two Parquet files."""
    for name in table_names:
        generator = _EdgeCaseGenerator(f"{name}{seed}")
        rows = getattr(generator, name)()
        generator.shuffle(rows)
        for file_rows in (rows[::2], rows[1::2]):
            land(output_dir / f"{name}.parquet", name, file_rows)
    return str(output_dir)
