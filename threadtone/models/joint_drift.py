"""Multivariate drift detection, using a classifier trained to distinguish each day's rows from the baseline.

Per-column tests miss changes in the dependence between features. The classifier captures these with an odds table
over the joint quartile grid of all features. Points and comments are heavy-tailed, so the odds are then adjusted
per feature using finer bins in the tails and outside the baseline range. Fitting only requires counts, so all days
are trained and evaluated in one scan.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_set,
    count_if,
    explode,
    lit,
    percentile_approx,
    sqrt,
    try_divide,
    when,
    xxhash64,
)

from threadtone.functions.times import utc_day
from threadtone.operators.drift_monitor import MONITORED_FEATURES
from threadtone.sources.storage import materialize

MIN_AUC = 0.55
# The 99th percentile of the standard normal distribution.
_CRITICAL_Z = 2.326

# Baseline quantiles used as upper bin edges. An extra underflow bin holds values below the baseline minimum.
_QUANTILE_LEVELS = (0.01, 0.1, 0.25, 0.5, 0.75, 0.9, 0.99, 1.0)
_QUARTILE_OF_BIN = (0, 0, 0, 0, 1, 2, 3, 3, 3, 3)


def joint_drift(
    archive: DataFrame, features: Sequence[str] = MONITORED_FEATURES
) -> DataFrame:
    """Compute the held-out ``auc`` for distinguishing each later day's rows from the first day's.

    Random guessing gives 0.5. A day is flagged as ``drifted`` if its AUC is at least ``MIN_AUC`` and statistically
    significant.
    """
    df = archive.withColumn("day", utc_day("written_at"))
    first_day = lit(df.agg(F.min("day")).first()[0])
    # Hash the snapshot key so duplicates land on the same side of the train/test split.
    is_test = xxhash64("id", "fetched_at") < 0
    counts = materialize(
        df.groupBy(
            "day", _cell(df.filter(col("day") == first_day), features).alias("cell")
        ).agg(count_if(~is_test).alias("train"), count_if(is_test).alias("test"))
    )
    baseline = (
        counts.filter(col("day") == first_day)
        .drop("day")
        .toDF("cell", "baseline_train", "baseline_test")
    )
    current = counts.filter(col("day") > first_day)
    days = current.agg(collect_set("day")).first()[0]
    daily_baseline = baseline.withColumn("day", explode(lit(days).cast("array<date>")))
    counts_by_odds = (
        current.join(daily_baseline, ["day", "cell"], "full")
        .fillna(0)
        .withColumn("odds", _cell_odds(len(features)))
        .groupBy("day", "odds")
        .agg(F.sum("test").alias("test"), F.sum("baseline_test").alias("baseline_test"))
    )
    n_baseline_below = (
        F.sum("baseline_test").over(Window.partitionBy("day").orderBy("odds"))
        - col("baseline_test") / 2
    )
    n_baseline = col("baseline_test_rows").cast("double")
    n_current = col("current_test_rows")
    auc = coalesce(try_divide("wins", n_baseline * n_current), lit(0.5))
    z_score = (auc - 0.5) * sqrt(
        12 * n_baseline * n_current / (n_baseline + n_current + 1)
    )
    return (
        counts_by_odds.withColumn("wins", n_baseline_below * col("test"))
        .groupBy("day")
        .agg(
            F.sum("baseline_test").alias("baseline_test_rows"),
            F.sum("test").alias("current_test_rows"),
            F.sum("wins").alias("wins"),
        )
        .withColumns(
            {
                "auc": auc,
                "z_score": z_score,
                "drifted": (auc >= MIN_AUC) & (z_score > _CRITICAL_Z),
            }
        )
        .drop("wins")
    )


def _cell(baseline: DataFrame, features: Sequence[str]) -> Column:
    """Return an array column with each feature's bin index, based on the baseline quantiles."""
    feature_quantiles = baseline.agg(
        *(percentile_approx(name, [0.0, *_QUANTILE_LEVELS]) for name in features)
    ).first()
    bins = []
    for name, quantiles in zip(features, feature_quantiles):
        min_value, *edges = quantiles or [None]
        edge_conditions = [
            col(name) >= min_value,
            *(col(name) > edge for edge in edges),
        ]
        bins.append(
            sum(when(condition, 1).otherwise(0) for condition in edge_conditions)
        )
    return array(*bins)


def _cell_odds(n_features: int) -> Column:
    """Return a cell's joint quartile odds, multiplied by each feature's ratio of bin odds to quartile odds."""

    def smoothed_odds(*partition_cols: Column) -> Column:
        window = Window.partitionBy("day", *partition_cols)
        return (F.sum("train").over(window) + 1) / (
            F.sum("baseline_train").over(window) + 1
        )

    bins = [col("cell")[index] for index in range(n_features)]
    quartiles = [lit(list(_QUARTILE_OF_BIN))[bin_id] for bin_id in bins]
    return math.prod(
        (
            smoothed_odds(bin_id) / smoothed_odds(quartile)
            for bin_id, quartile in zip(bins, quartiles)
        ),
        start=smoothed_odds(*quartiles),
    )
