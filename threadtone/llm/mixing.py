"""Resample a corpus to target token shares using iterative proportional fitting (Deming and Stephan, 1940).

Targets are specified per margin, such as source, language and topic, not per combination. Raking finds the sampling
rates that satisfy all margins while changing the corpus distribution as little as possible. It runs on one aggregated
row per combination, and the documents themselves are only scanned.
"""

import logging
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_repeat,
    coalesce,
    col,
    contains,
    create_map,
    floor,
    get,
    greatest,
    inline,
    isnull,
    least,
    lit,
    posexplode,
    regexp_count,
    signum,
    struct,
    try_divide,
    try_element_at,
    when,
    xxhash64,
)

from threadtone.llm.frames import SideTable, deterministic_uniform, unique_column_names
from threadtone.sources.storage import materialize

UNKNOWN = "unknown"

_log = logging.getLogger(__name__)


@dataclass(frozen=True, eq=False)
class Margin:
    """A categorical variable over documents, with a target token share for each level.

    ``weights`` are relative, and unlisted levels get weight 0. If omitted, a level's weight is its token count raised
    to ``exponent``: 1 preserves the existing shares and 0 makes them uniform. Nulls map to the level ``unknown``.
    """

    level: Column | str
    weights: Mapping[str, float] | None = None
    exponent: float = 1.0

    def weight(self, level: Column, tokens: Column) -> Column:
        """Return the relative weight of a level with the given token count."""
        if self.weights is None:
            return F.pow(tokens, self.exponent)
        if min(self.weights.values(), default=-1) < 0:
            raise ValueError("weights must name a level, and none may be negative")
        weight_map = create_map(
            *(
                lit(item)
                for name, weight in self.weights.items()
                for item in (name, float(weight))
            )
        )
        return coalesce(try_element_at(weight_map, level), lit(0.0))


@dataclass(frozen=True, eq=False)
class Mixture:
    """Calibrated sampling rates. ``cells`` holds the ``levels``, ``tokens`` and ``rate`` of each level combination.

    ``error`` is the expected fraction of the sample allocated to the wrong level, for the worst-fitting margin.
    """

    margins: Sequence[Margin]
    cells: DataFrame
    error: float

    def draw(self, docs: DataFrame, seed: int = 0) -> DataFrame:
        """Add or replace two columns: each document's sampling ``rate`` and its number of ``copies`` in the sample.

        Sampling is deterministic in ``doc_id`` and ``seed``, so duplicate rows get the same result and a higher rate
        yields a superset of a lower one. Rows with a null id are keyed by text. Unseen level combinations get rate 0.
        """
        cell_col, rate_col = unique_column_names(docs, "cell", "rate")
        rates = SideTable.store(
            self.cells.select(
                xxhash64("levels").alias(cell_col), col("rate").alias(rate_col)
            )
        )
        docs_with_rates = rates.join_to(
            docs.withColumn(cell_col, xxhash64(_levels(self.margins))),
            cell_col,
            "doc_id",
            "left",
        )
        rate = coalesce(rate_col, lit(0.0))
        random_value = deterministic_uniform(
            "doc_id", when(isnull("doc_id"), col("text")), seed=seed
        )
        copies = floor(rate).cast("int") + (random_value < rate % 1).cast("int")
        return docs_with_rates.withColumns({"rate": rate, "copies": copies}).drop(
            cell_col, rate_col
        )

    def sample(self, docs: DataFrame, seed: int = 0) -> DataFrame:
        """Return each row of ``docs`` unchanged, repeated by the number of copies that ``draw`` assigns it."""
        (original_col,) = unique_column_names(docs, "original")
        docs_with_copies = self.draw(docs.withColumn(original_col, struct("*")), seed)
        return docs_with_copies.select(
            inline(array_repeat(original_col, col("copies")))
        )


def word_count(text: Column | str = "text") -> Column:
    """Count words separated by ASCII whitespace, plus one for the end-of-document token. Null text has no words."""
    return coalesce(regexp_count(text, lit(r"\S+")), lit(0)).cast("long") + 1


def keyword_topic(
    text: Column | str, keywords: Mapping[str, Sequence[str]], default: str
) -> Column:
    """Return the first topic with a keyword in the text, or ``default``. Intended for corpora without topic labels."""
    topic_conditions = {
        topic: [contains(text, lit(word)) for word in words]
        for topic, words in keywords.items()
    }
    matched_topics = (
        when(reduce(or_, conditions), topic)
        for topic, conditions in topic_conditions.items()
    )
    return coalesce(*matched_topics, lit(default))


def rake(
    docs: DataFrame,
    margins: Sequence[Margin],
    tokens: Column,
    token_share: float,
    max_rate: float = 1.0,
    tolerance: float = 0.0005,
    max_iterations: int = 50,
) -> Mixture:
    """Calibrate rates to sample ``token_share`` of all ``tokens`` while matching every margin within ``tolerance``.

    Rates are capped at ``max_rate``; above 1, documents may repeat. A level with too few tokens for its target is
    sampled at the cap, and the shortfall is redistributed proportionally across the other levels. If the margins
    conflict, raking stops once the error plateaus, the first margin takes priority, and a warning is logged. Null and
    negative token counts are treated as 0, and empty input yields an empty mixture.
    """
    token_counts = docs.groupBy(_levels(margins).alias("levels")).agg(
        F.sum(greatest(tokens, lit(0))).alias("tokens")
    )
    cells = materialize(token_counts).withColumn("factor", lit(float(token_share)))
    targets, token_budget = _compute_targets(cells, margins, token_share, max_rate)
    rate = least("factor", lit(float(max_rate)))
    error = 0.0
    for iteration in range(max_iterations):
        for margin_index in reversed(range(len(margins))):
            cells = _scale_to_margin(cells, rate, margin_index, targets)
        cells = materialize(cells)
        previous_error = error
        error = _max_margin_error(cells, rate, targets) / (token_budget or 1)
        if error <= tolerance or (
            iteration and abs(previous_error - error) < tolerance / 100
        ):
            break
    if error > tolerance:
        _log.warning(
            "the margins cannot all be met: %.2f%% of the sample lies in the wrong level",
            100 * error,
        )
    return Mixture(margins, cells.select("levels", "tokens", rate.alias("rate")), error)


def _levels(margins: Sequence[Margin]) -> Column:
    columns = (
        col(margin.level) if isinstance(margin.level, str) else margin.level
        for margin in margins
    )
    return array(*(coalesce(column.cast("string"), lit(UNKNOWN)) for column in columns))


def _sum_by_level(cells: DataFrame, value: Column, output_col: str) -> DataFrame:
    exploded = cells.select(
        posexplode("levels").alias("margin", "level"), value.alias(output_col)
    )
    return exploded.groupBy("margin", "level").agg(F.sum(output_col).alias(output_col))


def _compute_targets(
    cells: DataFrame, margins: Sequence[Margin], token_share: float, max_rate: float
) -> tuple[DataFrame, float]:
    """Return the ``target`` token count per ``margin`` and ``level``, and the total, which is equal for all margins.

    Uses water-filling: each level is allocated tokens in proportion to its weight until it reaches capacity.
    """
    margin_index = col("margin")
    capacity = col("tokens") * max_rate
    weight = col("weight")
    weights = array(*(margin.weight(col("level"), col("tokens")) for margin in margins))
    levels = materialize(
        _sum_by_level(cells, col("tokens"), "tokens").withColumn(
            "weight", get(weights, margin_index)
        )
    )
    feasible_tokens = least(
        F.sum("tokens") * token_share, F.sum(when(weight > 0, capacity).otherwise(0))
    )
    token_budget = (
        levels.groupBy("margin")
        .agg(feasible_tokens.alias("tokens"))
        .agg(F.min("tokens"))
        .first()[0]
        or 0.0
    )

    multipliers = [0.0] * len(margins)
    while True:
        uncapped_target = weight * get(lit(multipliers), margin_index)
        target = least(uncapped_target, capacity)
        totals = (
            levels.groupBy("margin")
            .agg(F.sum(target), F.sum(when(uncapped_target < capacity, weight)))
            .collect()
        )
        increments = {
            index: (token_budget - allocated) / active_weight
            for index, allocated, active_weight in totals
            if active_weight and allocated < token_budget * (1 - 1e-9)
        }
        if not increments:
            return (
                levels.select("margin", "level", "weight", target.alias("target")),
                token_budget,
            )
        multipliers = [
            multiplier + increments.get(index, 0.0)
            for index, multiplier in enumerate(multipliers)
        ]


def _scale_to_margin(
    cells: DataFrame, rate: Column, margin_index: int, targets: DataFrame
) -> DataFrame:
    keyed_cells = cells.withColumn("level", col("levels")[margin_index])
    expected = keyed_cells.groupBy("level").agg(
        F.sum(rate * col("tokens")).alias("expected")
    )
    scale = coalesce(try_divide("target", "expected"), signum("weight"))
    scales = expected.join(
        targets.filter(col("margin") == margin_index), "level"
    ).select("level", scale.alias("scale"))
    return keyed_cells.join(scales, "level").select(
        "levels", "tokens", (col("factor") * col("scale")).alias("factor")
    )


def _max_margin_error(cells: DataFrame, rate: Column, targets: DataFrame) -> float:
    comparison = _sum_by_level(cells, rate * col("tokens"), "expected").join(
        targets, ["margin", "level"]
    )
    margin_errors = comparison.groupBy("margin").agg(
        F.sum(F.abs(col("expected") - col("target")) / 2).alias("gap")
    )
    return max((row.gap for row in margin_errors.collect()), default=0.0)
