"""Compression-based language identification: predict the language whose dictionary compresses a text best."""

import json
from collections.abc import Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    array_distinct,
    array_join,
    col,
    collect_list,
    count,
    desc,
    explode,
    from_json,
    lit,
    octet_length,
    sort_array,
    split,
    struct,
)

from threadtone.llm.batches import map_text, cache_per_worker, to_struct_array
from threadtone.llm.frames import deterministic_uniform
from threadtone.llm.words import letters_only

UNDETERMINED = "und"

_MAX_LANGUAGES = 512
_COMPRESSION_LEVEL = 5
# Compress in independent windows; otherwise a long text's self-matches would outweigh its dictionary matches.
_WINDOW_BYTES = 512
_SHARES_TYPE = "map<string, double>"
_PREDICTION_SCHEMA = "lang string, score double, margin double, rejected boolean"


@dataclass(frozen=True)
class LanguageModel:
    """One raw-content Zstandard dictionary per language, ordered by descending language frequency."""

    dictionaries: Mapping[str, bytes]

    def identify(self, text: Column | str, min_margin: float = 0.01) -> Column:
        """Predict the language of the full text as a struct of ``lang``, ``score``, ``margin`` and ``rejected``.

        ``margin`` is the fraction of bytes the best dictionary saves over the second best (or over no dictionary for a
        single-language model). Below ``min_margin``, the text is ``rejected`` and ``lang`` is only a best guess, with ties
        going to the more frequent language. ``score`` is the prediction's probability, assuming each byte saved doubles
        the odds. If the text is null or has no letters, or the model is empty, the result is ``und``, score 0, rejected.
        """
        labels = pa.array([*self.dictionaries, UNDETERMINED])
        get_compressors = cache_per_worker(
            SparkSession.active(), _build_compressors, list(self.dictionaries.values())
        )

        def predict_batch(texts: pa.Array) -> pa.Array:
            normalized_texts = letters_only(texts).cast(pa.binary()).to_numpy(False)
            sizes = np.array(
                [
                    _compressed_sizes(text_bytes, get_compressors())
                    for text_bytes in normalized_texts
                ]
            )
            best_index = sizes[:, : max(len(labels) - 1, 1)].argmin(axis=1)
            is_best = np.arange(sizes.shape[1]) == best_index[:, None]
            best_size = sizes[is_best]
            second_size = sizes.min(axis=1, where=~is_best, initial=sizes.max())
            odds = 0.5 ** (sizes - sizes.min(axis=1, keepdims=True))
            is_classifiable = pc.match_substring_regex(texts, r"\pL").to_numpy(
                False
            ) & (len(labels) > 1)
            margin = (
                is_classifiable
                * np.maximum(second_size - best_size, 0)
                / np.maximum(second_size, 1)
            )
            return to_struct_array(
                lang=labels.take(
                    np.where(is_classifiable, best_index, len(labels) - 1)
                ),
                score=is_classifiable * odds[is_best] / odds.sum(axis=1),
                margin=margin,
                rejected=~is_classifiable | (margin < min_margin),
            )

        return map_text(text, predict_batch, _PREDICTION_SCHEMA)


def train_languages(
    docs: DataFrame, texts_per_language: int = 2000, dictionary_bytes: int = 48 << 10
) -> LanguageModel:
    """Build a dictionary for each ``lang`` from the words with the highest document frequency.

    Words come from a hash-based sample of about ``texts_per_language`` distinct full texts. Rows with a null language
    or text are ignored. The most frequent words are placed last, where a match costs the fewest bits.
    """
    labelled_df = docs.select("lang", "text").dropna()
    stats_df = labelled_df.groupBy("lang").agg(
        count("*").alias("rows"), approx_count_distinct("text").alias("texts")
    )
    languages = stats_df.orderBy(desc("rows"), "lang").take(_MAX_LANGUAGES + 1)
    if len(languages) > _MAX_LANGUAGES:
        raise ValueError(f"more than {_MAX_LANGUAGES} languages")
    sample_fractions = from_json(
        lit(
            json.dumps({row.lang: texts_per_language / row.texts for row in languages})
        ),
        _SHARES_TYPE,
    )
    sample_df = labelled_df.filter(
        deterministic_uniform("text") < sample_fractions[col("lang")]
    ).distinct()

    frequency_window = Window.partitionBy("lang").orderBy(desc("count"), "word")
    top_words_df = (
        sample_df.select(
            "lang", map_text("text", letters_only, "string").alias("letters")
        )
        .select("lang", explode(array_distinct(split("letters", " "))).alias("word"))
        .filter(octet_length("word").between(1, _WINDOW_BYTES))
        .groupBy("lang", "word")
        .count()
        .withColumn("end", F.sum(octet_length("word") + 1).over(frequency_window))
        .filter(col("end") < dictionary_bytes)
        .groupBy("lang")
        .agg(
            array_join(
                sort_array(collect_list(struct("end", "word")), False)["word"], " "
            ).alias("words")
        )
    )
    words = dict(top_words_df.collect())
    return LanguageModel(
        {
            row.lang: f" {words[row.lang]} ".encode()
            for row in languages
            if row.lang in words
        }
    )


def _build_compressors(dictionaries: list[bytes]) -> list[zstandard.ZstdCompressor]:
    """Build one compressor per dictionary, padding to two with empty dictionaries. Frames omit optional headers."""
    compressors = []
    for content in dictionaries + [b""] * (2 - len(dictionaries)):
        parameters = zstandard.ZstdCompressionParameters.from_level(
            _COMPRESSION_LEVEL,
            source_size=_WINDOW_BYTES,
            dict_size=len(content),
            format=zstandard.FORMAT_ZSTD1_MAGICLESS,
            write_content_size=False,
        )
        dictionary = zstandard.ZstdCompressionDict(
            content, dict_type=zstandard.DICT_TYPE_RAWCONTENT
        )
        dictionary.precompute_compress(compression_params=parameters)
        compressors.append(
            zstandard.ZstdCompressor(
                dict_data=dictionary, compression_params=parameters
            )
        )
    return compressors


def _compressed_sizes(
    text_bytes: bytes, compressors: list[zstandard.ZstdCompressor]
) -> list[int]:
    # Pad the input because the compressor does not search for matches in a block's last eight bytes.
    padded = b" " + text_bytes + b" " + bytes(range(8))
    windows = [
        padded[start : start + _WINDOW_BYTES]
        for start in range(0, len(padded), _WINDOW_BYTES)
    ]
    return [
        sum(map(len, map(compressor.compress, windows))) for compressor in compressors
    ]
