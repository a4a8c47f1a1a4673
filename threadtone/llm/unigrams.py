"""An exact unigram model with add-one smoothing, used as a baseline for language model scores."""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    log10,
    monotonically_increasing_id,
    octet_length,
    zeroifnull,
)

from threadtone.llm.batches import to_list_array, map_slices, map_text, to_struct_array
from threadtone.llm.frames import unique_column_names
from threadtone.llm.words import split_words
from threadtone.operators.skew import salted_lookup_join
from threadtone.sources.storage import materialize

# Words are never empty, so the empty string is a safe end-of-text token.
_END_TOKEN = ""
_COUNT_SLICE_BYTES = 8 << 20
_MAX_FREQUENT_BYTES = 32


@dataclass(frozen=True)
class UnigramModel:
    """A vocabulary of ``token`` and ``count`` rows, with the ``total`` and ``distinct`` token counts.

    Texts are ASCII-lowercased and split on ASCII whitespace. Each text also contributes one end-of-text token.
    """

    vocabulary: DataFrame
    total: int
    distinct: int

    @classmethod
    def train(cls, docs: DataFrame) -> "UnigramModel":
        """Count all tokens in ``docs``. Null texts are treated as empty, and rows are not deduplicated."""

        def count_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                words = split_words(batch["text"])
                tokens = pa.concat_arrays(
                    [words.vocabulary, pa.array([_END_TOKEN], words.vocabulary.type)]
                )
                yield pa.record_batch(
                    {
                        "token": tokens,
                        "count": np.append(np.bincount(words.codes), len(batch)),
                    }
                )

        partial_counts = map_slices(
            docs.select("text"),
            count_tokens,
            "token string, count long",
            _COUNT_SLICE_BYTES,
        )
        vocabulary = materialize(
            partial_counts.groupBy("token").agg(F.sum("count").alias("count"))
        )
        total, distinct = vocabulary.agg(F.sum("count"), count("*")).first()
        return cls(vocabulary, total or 0, distinct)

    def score(self, docs: DataFrame, max_frequent: int = 1 << 21) -> DataFrame:
        """Replace ``text`` with ``n_tokens``, ``n_known`` and ``base_score``, the log10 probability of its tokens.

        Short tokens with a relative frequency of at least ``1 / max_frequent`` (so at most ``max_frequent`` tokens)
        are broadcast. The rest are joined to the vocabulary, which can be any size. Other columns are preserved.
        """
        id_col, lookup_col, known_col, logs_col = unique_column_names(
            docs, "row", "frequent", "rare_known", "rare_logs"
        )
        with_lookup = docs.withColumn(
            lookup_col, self._look_up_frequent(max_frequent)
        ).drop("text")
        indexed = materialize(
            with_lookup.withColumn(id_col, monotonically_increasing_id())
        )
        lookup = col(lookup_col)
        rare_tokens = indexed.select(id_col, explode(lookup["rare"]).alias("token"))
        rare_stats = (
            salted_lookup_join(rare_tokens, self.vocabulary, ["token"], id_col, "inner")
            .groupBy(id_col)
            .agg(
                count("*").alias(known_col),
                F.sum(log10(col("count") + 1)).alias(logs_col),
            )
        )
        log_normalizer = math.log10(self.total + self.distinct + 1)
        output_cols = {
            "n_tokens": lookup["n_tokens"],
            "n_known": lookup["n_known"] + zeroifnull(known_col),
            "base_score": lookup["logs"]
            + zeroifnull(logs_col)
            - lookup["n_tokens"] * log_normalizer,
        }
        return (
            indexed.join(rare_stats, id_col, "left")
            .withColumns(output_cols)
            .drop(id_col, lookup_col, known_col, logs_col)
        )

    def _look_up_frequent(self, max_frequent: int) -> Column:
        is_frequent = (col("count") >= self.total / max_frequent) & (
            octet_length("token") <= _MAX_FREQUENT_BYTES
        )
        table = (
            self.vocabulary.filter(is_frequent | (col("token") == _END_TOKEN))
            .toArrow()
            .combine_chunks()
        )
        end_token_count = sum(
            table["count"].filter(pc.equal(table["token"], _END_TOKEN)).to_pylist()
        )
        broadcast_table = self.vocabulary.sparkSession.sparkContext.broadcast(table)

        def look_up(texts: pa.Array) -> pa.Array:
            words = split_words(texts)
            indices = (
                pc.index_in(broadcast_table.value["token"], words.vocabulary)
                .fill_null(-1)
                .to_numpy()
            )
            counts = np.zeros(len(words.vocabulary))
            counts[indices[indices >= 0]] = broadcast_table.value["count"].to_numpy()[
                indices >= 0
            ]
            log_counts = np.log10(counts + 1)[words.codes]
            is_rare = log_counts == 0
            n_words, n_rare = (
                np.bincount(rows, minlength=len(texts))
                for rows in (words.rows, words.rows[is_rare])
            )
            return to_struct_array(
                n_tokens=n_words + 1,
                n_known=n_words - n_rare + (end_token_count > 0),
                logs=np.bincount(words.rows, log_counts, len(texts))
                + math.log10(end_token_count + 1),
                rare=to_list_array(words.vocabulary.take(words.codes[is_rare]), n_rare),
            )

        return map_text(
            "text",
            look_up,
            "n_tokens long, n_known long, logs double, rare array<string>",
        )
