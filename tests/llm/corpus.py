"""Helpers for building small test corpora. All text is synthetic."""

import random
import re

from pyspark.sql import DataFrame, SparkSession
from tokenizers import Tokenizer

from threadtone.llm.tokenizer import resolve_tokenizer_path
from threadtone.sources.storage import materialize

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"

SYLLABLES = {
    "north": ["th", "er", "ing", "st", "ou", "wh", "ed", "ly"],
    "south": ["ña", "ci", "ón", "rr", "bo", "ue", "ja", "mí"],
    "east": ["ка", "ро", "ни", "ст", "ов", "щу", "ле", "мы"],
}

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n ",
    "one",
    "One  two\tTHREE\n",
    "1234 !!! 5678",
    "no break   wide　 \u0085 gaps  \x1c here \x00 .",
    "é ΟΔΟΣ. İstanbul, it's they'll 'quoted'.,.\r\n\r\n  x",
    "汉字没有空格 🙂🙂 <|endoftext|> end ",
    "again " * 3000,
    "x" * 5000,
]


def generate_text(rng: random.Random, n_words: int, lang: str = "north") -> str:
    """Generate random words of one to four syllables. Shorter words repeat more often."""
    syllable_counts = rng.choices([1, 2, 3, 4], [2, 3, 3, 1], k=n_words)
    return " ".join(
        "".join(rng.choices(SYLLABLES[lang], k=count)) for count in syllable_counts
    )


def replace_random_words(rng: random.Random, text: str, n_replacements: int) -> str:
    """Replace ``n_replacements`` randomly chosen words in ``text`` with new random words."""
    words = text.split()
    for index in rng.sample(range(len(words)), n_replacements):
        words[index] = f"w{rng.getrandbits(40)}"
    return " ".join(words)


def documents(spark: SparkSession, rows: list) -> DataFrame:
    """Create a documents table from texts (assigned sequential IDs) or partial row tuples (padded with nulls)."""
    partial_rows = [
        row if isinstance(row, tuple) else (doc_id, row)
        for doc_id, row in enumerate(rows)
    ]
    columns = ["doc_id", "text", "lang", "source", "n_chars"]
    return create_table(
        spark,
        [(*row, *[None] * (len(columns) - len(row))) for row in partial_rows],
        DOCUMENTS_SCHEMA,
    )


def create_table(spark: SparkSession, rows: list[tuple], schema: str) -> DataFrame:
    """Create a materialized DataFrame, which unlike a list-backed one does not need a Python worker on each read."""
    return materialize(spark.createDataFrame(rows, schema).coalesce(2))


def words_of(text: str | None) -> list[str]:
    """Split ``text`` on ASCII whitespace, lowercasing ASCII letters only."""
    return re.findall(r"[^\x20\x09-\x0d]+", (text or "").encode().lower().decode())


def encode_with_library(
    tokenizer_name: str, texts: list[str | None], eos_id: int
) -> list[list[int]]:
    """Return reference token IDs by encoding each full text with the tokenizers library and appending ``eos_id``."""
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(tokenizer_name))
    tokenizer.encode_special_tokens = True
    return [
        [*tokenizer.encode(text or "", add_special_tokens=False).ids, eos_id]
        for text in texts
    ]
