"""A lexicon-based sentiment scorer that needs no model weights and runs entirely in the JVM."""

from collections import defaultdict
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    col,
    count,
    explode,
    expr,
    greatest,
    lit,
    sha2,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from threadtone.functions.statistics import rounded_ratio
from threadtone.functions.text import letter_tokens
from threadtone.models.scorer import SCORE_DECIMALS, Scorer, digest
from threadtone.operators.skew import salted_lookup_join
from threadtone.operators.validation import evaluate_once
from threadtone.schemas import NEGATIVE, NEUTRAL, POSITIVE

MAX_INLINE_WORDS = 20_000

_ZERO_WEIGHTS_SQL = "named_struct('plus', 0L, 'minus', 0L)"


class LexiconScorer(Scorer):
    """Compares a text's positive and negative word weights. Confidence is the larger sum's share of the total.

    A lexicon of up to ``max_inline_words`` is inlined into the query as hash sets to avoid a shuffle. A larger
    one is joined to the tokens instead, with identical results.
    """

    name = "lexicon"

    def __init__(self, lexicon: DataFrame, max_inline_words: int = MAX_INLINE_WORDS):
        # Only a-z words with nonzero polarity can affect a score. These words are also safe to quote in SQL.
        is_valid = col("word").rlike(r"\A[a-z]+\z") & (col("polarity") != 0)
        self._lexicon = lexicon.filter(is_valid).select(
            "word", col("polarity").cast("long")
        )
        entries = self._lexicon.take(max_inline_words + 1)
        self._tally = (
            _weight_sums_sql(entries) if len(entries) <= max_inline_words else None
        )

    @cached_property
    def fingerprint(self) -> str:
        count_and_checksum = self._lexicon.agg(
            count("*"), bit_xor(xxhash64("word", "polarity"))
        ).first()
        return digest(self.name, *count_and_checksum)

    def score(self, df: DataFrame, text: Column) -> DataFrame:
        if self._tally:
            with_sums = evaluate_once(
                df.withColumn("tokens", letter_tokens(text)), "tally", expr(self._tally)
            )
        else:
            with_sums = self._tally_by_join(df, text)
        return with_sums.withColumns(_sentiment_columns(col("tally"))).drop(
            "tokens", "tally"
        )

    def score_lists(self, df: DataFrame, texts_col: str) -> DataFrame:
        if not self._tally:
            return super().score_lists(df, texts_col)

        def build_result(text: Column, sums: Column) -> Column:
            return struct(
                text.alias("text"),
                *(
                    value.alias(name)
                    for name, value in _sentiment_columns(sums).items()
                ),
            )

        tokenized = df.withColumn(
            "token_lists", transform(texts_col, lambda text: letter_tokens(text))
        )
        results = zip_with(
            texts_col,
            expr(f"transform(token_lists, tokens -> {self._tally})"),
            build_result,
        )
        return evaluate_once(tokenized, "results", results).drop(
            texts_col, "token_lists"
        )

    def _tally_by_join(self, df: DataFrame, text: Column) -> DataFrame:
        keyed = df.withColumns(
            {"text_digest": sha2(text, 256), "row_hash": xxhash64(*df.columns)}
        )
        polarity = col("polarity")
        weight_cols = {
            "plus": greatest(polarity, lit(0)),
            "minus": greatest(-polarity, lit(0)),
        }
        weight_sums = (
            keyed.select("text_digest", text.alias("input"))
            .distinct()
            .select("text_digest", explode(letter_tokens(col("input"))).alias("word"))
            .join(self._lexicon, "word")
            .groupBy("text_digest")
            .agg(
                struct(
                    *(F.sum(weight).alias(name) for name, weight in weight_cols.items())
                ).alias("tally")
            )
        )
        return salted_lookup_join(
            keyed, weight_sums, ["text_digest"], spread_by="row_hash"
        ).drop("text_digest", "row_hash")


def _weight_sums_sql(entries: list[tuple[str, int]]) -> str:
    """Build a SQL expression for the positive and negative weight sums of the ``tokens`` array."""
    literals_by_polarity = defaultdict(list)
    for word, polarity in entries:
        literals_by_polarity[polarity].append(f"'{word}'")
    if not literals_by_polarity:
        return _ZERO_WEIGHTS_SQL
    known_words = ", ".join(
        word for words in literals_by_polarity.values() for word in words
    )
    cases = " ".join(
        f"when token in ({', '.join(words)}) then {polarity}"
        for polarity, words in literals_by_polarity.items()
    )
    return f"""aggregate(
        transform(filter(tokens, token -> token in ({known_words})), token -> case {cases} end),
        {_ZERO_WEIGHTS_SQL},
        (sums, polarity) -> named_struct(
            'plus', sums.plus + greatest(polarity, 0), 'minus', sums.minus - least(polarity, 0)))"""


def _sentiment_columns(weight_sums: Column) -> dict[str, Column]:
    positive = weight_sums["plus"]
    negative = weight_sums["minus"]
    confidence = rounded_ratio(
        greatest(positive, negative), positive + negative, SCORE_DECIMALS
    )
    return {
        "sentiment_label": when(positive > negative, POSITIVE)
        .when(positive < negative, NEGATIVE)
        .otherwise(NEUTRAL),
        "sentiment_score": when(positive != negative, confidence).otherwise(0.0),
    }
