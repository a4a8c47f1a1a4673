"""A pretrained linear model over subword (WordPiece) tokens."""

import re
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, coalesce, col, lit

from threadtone.functions.text import MAX_TOKENS
from threadtone.models.scorer import ModelScorer, sum_per_list

UNKNOWN_TOKEN = "[UNK]"
CONTINUATION_PREFIX = "##"
MAX_WORD_LENGTH = 100
# Two positions in the input sequence are reserved for the start and end tokens.
MAX_PIECES = MAX_TOKENS - 2
# Like any other model, this one is loaded on every worker. Published vocabularies are well below this limit.
MAX_VOCABULARY = 1_000_000

# Matches a run of lowercase ASCII letters and digits, or any other single non-whitespace code point.
_WORD = re.compile(r"[a-z0-9]+|\S")


class _WordPieceModel:
    """A linear model with greedy longest-match tokenization. Splits are cached per word; the rest is vectorized."""

    def __init__(self, weights: dict[str, float]):
        weights = {UNKNOWN_TOKEN: 0.0} | weights
        self.numbers = {piece: piece_id for piece_id, piece in enumerate(weights)}
        self.pieces = pa.array(list(weights))
        self.weights = np.array(list(weights.values()))
        self.longest = max(map(len, weights))
        self.split = lru_cache(maxsize=1 << 18)(self._split)

    def _split(self, word: str) -> list[int]:
        piece_ids, start = [], 0
        while start < len(word) <= MAX_WORD_LENGTH:
            prefix = CONTINUATION_PREFIX if start else ""
            candidate_ends = range(min(len(word), start + self.longest), start, -1)
            end = next(
                (
                    end
                    for end in candidate_ends
                    if prefix + word[start:end] in self.numbers
                ),
                None,
            )
            if end is None:
                break
            piece_ids.append(self.numbers[prefix + word[start:end]])
            start = end
        return piece_ids if start == len(word) else [self.numbers[UNKNOWN_TOKEN]]

    def _split_run(self, run: str) -> list[int]:
        return [
            piece_id for word in _WORD.findall(run) for piece_id in self.split(word)
        ]

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Return each text's piece IDs. Only distinct whitespace-delimited runs are processed in Python."""
        run_lists = pc.ascii_split_whitespace(pc.ascii_lower(texts))
        runs = run_lists.flatten().dictionary_encode()
        ids_per_distinct_run = pa.array(
            map(self._split_run, runs.dictionary.to_numpy(False)), pa.list_(pa.int32())
        )
        ids_per_run = ids_per_distinct_run.take(runs.indices)
        return pa.ListArray.from_arrays(
            ids_per_run.offsets.take(run_lists.offsets), ids_per_run.values
        )

    def __call__(self, texts: pa.Array) -> np.ndarray:
        truncated_ids = pc.list_slice(self.encode(texts), 0, MAX_PIECES)
        return sum_per_list(truncated_ids, self.weights) / np.sqrt(
            truncated_ids.value_lengths().to_numpy()
        )


class SubwordScorer(ModelScorer):
    """Computes a text's log-odds as the sum of its piece weights divided by the square root of the piece count."""

    def __init__(self, pieces: DataFrame):
        weights = pieces.select("piece", "weight").take(MAX_VOCABULARY + 1)
        if len(weights) > MAX_VOCABULARY:
            raise ValueError(
                f"a model that every worker loads may have at most {MAX_VOCABULARY:,} pieces"
            )
        super().__init__(pieces.sparkSession, "subword", dict(weights), _WordPieceModel)

    def with_pieces(self, df: DataFrame, text: Column) -> DataFrame:
        """Add the model's input ``pieces`` for ``text``, with counts computed before truncation."""
        get_model = self._loaded_model

        @arrow_udf("piece_count int, unknown_count int, pieces array<string>")
        def tokenize(texts: pa.Array) -> pa.Array:
            model = get_model()
            piece_ids = model.encode(texts)
            truncated_ids = pc.list_slice(piece_ids, 0, MAX_PIECES)
            is_unknown = np.arange(len(model.pieces)) == model.numbers[UNKNOWN_TOKEN]
            columns = {
                "piece_count": piece_ids.value_lengths(),
                "unknown_count": pa.array(
                    sum_per_list(piece_ids, is_unknown).astype(np.int32)
                ),
                "pieces": pa.ListArray.from_arrays(
                    truncated_ids.offsets, model.pieces.take(truncated_ids.values)
                ),
            }
            return pa.StructArray.from_arrays(
                list(columns.values()), names=list(columns)
            )

        tokenized = df.withColumn("split", tokenize(coalesce(text, lit(""))))
        return tokenized.select(*df.columns, "split.*").withColumn(
            "truncated", col("piece_count") > MAX_PIECES
        )
