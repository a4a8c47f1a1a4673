"""Builders for small test inputs. All posts, authors and messages are synthetic."""

import json
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from threadtone.models.lexicon import LexiconScorer
from threadtone.schemas import TABLE_SCHEMAS

START = datetime(2025, 1, 30, tzinfo=UTC)

LEXICON = {"good": 2, "great": 5, "fine": 1, "bad": -3, "dull": -1, "plain": 0}
PIECES = {
    "good": 1.5,
    "go": 0.25,
    "bad": -2.0,
    "##ly": -0.125,
    "##od": 0.5,
    "a": 0.0,
    "##a": 0.0625,
    "!": 0.75,
}


def time_at(**offset: float) -> datetime:
    """Return ``START`` plus ``offset``, given as ``timedelta`` keyword arguments."""
    return START + timedelta(**offset)


def _to_arrow_table(schema: str, rows: list) -> pa.Table:
    arrow_schema = to_arrow_schema(
        StructType.fromDDL(TABLE_SCHEMAS.get(schema, schema))
    )
    records = [
        (
            row
            if isinstance(row, dict)
            else dict(zip(arrow_schema.names, row, strict=True))
        )
        for row in rows
    ]
    return pa.Table.from_pylist(records, arrow_schema)


def make_df(spark: SparkSession, schema: str, rows: list) -> DataFrame:
    """Create a DataFrame from tuples or dicts. ``schema`` is an input table name or a DDL string."""
    return spark.createDataFrame(_to_arrow_table(schema, rows))


def land(folder: Path, table: str, rows: list) -> str:
    """Atomically add a Parquet file of ``rows`` to ``folder``, so a running stream never reads a partial file."""
    folder.mkdir(parents=True, exist_ok=True)
    pq.write_table(_to_arrow_table(table, rows), folder / "_landing")
    (folder / "_landing").rename(folder / f"{len(list(folder.iterdir())):04d}.parquet")
    return str(folder)


def lexicon(spark: SparkSession, **options) -> LexiconScorer:
    return LexiconScorer(
        make_df(spark, "sentiment_lexicon", list(LEXICON.items())), **options
    )


def make_archive_row(row_id: int, **overrides) -> dict:
    """Build a post archive row."""
    defaults = {
        "row_id": row_id,
        "id": row_id,
        "title": "good",
        "author": "ann",
        "score": 1,
        "num_comments": 0,
        "created_at": START,
        "fetched_at": START,
        "sentiment_label": "POSITIVE",
        "sentiment_score": 0.75,
        "run_id": 1,
        "batch_id": 1,
        "written_at": START,
    }
    return defaults | overrides


def make_post_json(post_id: int, **overrides) -> str:
    """Build the JSON payload of a valid post message."""
    defaults = {
        "id": post_id,
        "title": "good",
        "text": None,
        "url": None,
        "author": "ann",
        "score": 1,
        "num_comments": 0,
        "created_at": START,
        "fetched_at": START,
    }
    return json.dumps(defaults | overrides, default=datetime.isoformat)


def make_message(
    offset: int,
    post_id: int,
    sent_at: datetime = START,
    partition_id: int = 0,
    **overrides,
) -> dict:
    """Build a record for the raw topic."""
    return {
        "partition_id": partition_id,
        "msg_offset": offset,
        "sent_at": sent_at,
        "msg_key": str(post_id).encode(),
        "msg_value": make_post_json(post_id, **overrides).encode(),
    }


def make_fetch(
    fetch_id: int, item_id: int, fetched_at: datetime = START, **overrides
) -> dict:
    """Build an item fetch row with a successful (HTTP 200) response."""
    body = json.dumps(
        {"id": item_id, "time": int(START.timestamp()), "title": "good"} | overrides
    )
    return {
        "fetch_id": fetch_id,
        "item_id": item_id,
        "fetched_at": fetched_at,
        "http_status": 200,
        "body": body,
    }
