"""Two-sample tests between a baseline and any number of current samples.

The tests operate on value counts, so after the initial aggregation their cost scales with cardinality rather than
row count. ``by`` lists the columns that identify a current sample. Each test returns one row per sample and
``feature_name`` also present in the baseline. If ``scope`` columns are given, each group has its own baseline.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    avg,
    bool_or,
    broadcast,
    call_function,
    col,
    collect_set,
    count_if,
    expr,
    greatest,
    lit,
    log,
    size,
    sqrt,
    struct,
    transform,
    try_divide,
    when,
    zeroifnull,
    zip_with,
)

from threadtone.functions.statistics import chi_square_p_value, kolmogorov_p_value
from threadtone.operators.quantiles import order_statistics
from threadtone.operators.running import RunningAggregate, magnitude_block
from threadtone.operators.skew import salted_lookup_join
from threadtone.sources.storage import materialize

SIGNIFICANCE = 0.05
DISTANCE_THRESHOLD = 0.1
ALERT_SHARE = 0.5

# Above this baseline row count, p-values flag negligible shifts, so a distance metric is used instead.
LARGE_BASELINE_ROWS = 1000
# A column with at most this many distinct values is treated as categorical.
MAX_LOW_CARDINALITY = 5

_MIN_STDDEV = 0.001
_PSI_BINS = 10


def value_counts(
    df: DataFrame, by: Sequence[str], features: Sequence[str], dtype: str = "double"
) -> DataFrame:
    """Count rows (``n``) per sample, ``feature_name`` and ``value``, excluding missing values."""
    return (
        df.select(*by, *(col(name).cast(dtype) for name in features))
        .unpivot(list(by), list(features), "feature_name", "value")
        .dropna(subset="value")
        .groupBy(*by, "feature_name", "value")
        .agg(F.count("*").alias("n"))
    )


def _join_feature_stats(
    df: DataFrame,
    feature_stats: DataFrame,
    by: Sequence[str] = (),
    scope: Sequence[str] = (),
) -> DataFrame:
    """Join ``feature_stats``, which has one row per feature and ``scope`` group.

    Its size is bounded, and so safe to broadcast, only when there is no scope. Otherwise a salted join is used.
    """
    if scope:
        return salted_lookup_join(
            df, feature_stats, [*scope, "feature_name"], struct(*by), "inner"
        )
    return df.join(broadcast(feature_stats), "feature_name")


def _with_cumulative_counts(
    counts: DataFrame, by: Sequence[str], side: str
) -> DataFrame:
    """Add the cumulative sum of ``<side>_n`` in value order as ``<side>_upto``, and its total as ``<side>_rows``."""
    value = col("value")
    cumulative_count = RunningAggregate(
        f"{side}_upto",
        F.sum,
        col(f"{side}_n"),
        by=by,
        order=[value],
        block=magnitude_block(value),
        fine_block=magnitude_block(value, width=1e-7),
        total=f"{side}_rows",
    )
    return cumulative_count.add_to(counts)


def _compute_cdfs(
    baseline: DataFrame, current: DataFrame, by: Sequence[str], scope: Sequence[str]
) -> DataFrame:
    """Compute the baseline and current cumulative counts at every value of each current sample."""
    baseline_keys = [*scope, "feature_name"]
    padded_baseline = (
        baseline.select(*baseline_keys, "value", "n")
        .union(current.select(*baseline_keys, "value", lit(0)))
        .groupBy(*baseline_keys, "value")
        .agg(F.sum("n").alias("baseline_n"))
    )
    current_cdf = _with_cumulative_counts(
        current.withColumnRenamed("n", "current_n"), [*baseline_keys, *by], "current"
    )
    baseline_cdf = _with_cumulative_counts(
        materialize(padded_baseline), baseline_keys, "baseline"
    ).filter(col("baseline_rows") > 0)
    return current_cdf.join(baseline_cdf, [*baseline_keys, "value"])


def _cdf_at(side: str) -> Column:
    return col(f"{side}_upto") / col(f"{side}_rows")


def _cdf_below(side: str) -> Column:
    return (col(f"{side}_upto") - col(f"{side}_n")) / col(f"{side}_rows")


def ks_statistics(
    baseline: DataFrame,
    current: DataFrame,
    by: Sequence[str],
    scope: Sequence[str] = (),
) -> DataFrame:
    """Compute the Kolmogorov-Smirnov ``statistic`` and both sample sizes.

    The maximum CDF difference always occurs at or just below a value of the current sample. Only those points are
    evaluated, which avoids replicating the baseline for each sample.
    """
    cdf_diffs = [
        F.abs(cdf("current") - cdf("baseline")) for cdf in (_cdf_at, _cdf_below)
    ]
    return (
        _compute_cdfs(baseline, current, by, scope)
        .groupBy(*scope, *by, "feature_name", "baseline_rows", "current_rows")
        .agg(F.max(greatest(*cdf_diffs)).alias("statistic"))
    )


def with_ks_p_value(
    statistics: DataFrame, significance: float = SIGNIFICANCE
) -> DataFrame:
    """Add ``p_value`` and ``drifted`` to the output of ``ks_statistics``."""
    p_value = kolmogorov_p_value(
        col("statistic"), col("baseline_rows"), col("current_rows")
    )
    return statistics.withColumn("p_value", p_value).withColumn(
        "drifted", col("p_value") < significance
    )


def ks_test(
    baseline: DataFrame,
    current: DataFrame,
    by: Sequence[str],
    scope: Sequence[str] = (),
) -> DataFrame:
    """Run the two-sample Kolmogorov-Smirnov test."""
    return with_ks_p_value(ks_statistics(baseline, current, by, scope))


def _with_baseline_values(
    baseline: DataFrame, current: DataFrame, by: Sequence[str], scope: Sequence[str]
) -> DataFrame:
    """Align sample counts (``n``) with baseline counts (``expected_n``), zero-filling values missing from either."""
    baseline_keys = [*scope, "feature_name"]
    sample_keys = [*scope, *by, "feature_name"]
    expected = (
        current.select(*sample_keys)
        .distinct()
        .join(baseline.select(*baseline_keys, "value", "n"), baseline_keys)
    )
    return (
        current.select(*sample_keys, "value", "n", lit(0).alias("expected_n"))
        .union(expected.select(*sample_keys, "value", lit(0), "n"))
        .groupBy(*sample_keys, "value")
        .agg(F.sum("n").alias("n"), F.sum("expected_n").alias("expected_n"))
    )


def wasserstein(
    baseline: DataFrame,
    current: DataFrame,
    by: Sequence[str],
    scope: Sequence[str] = (),
) -> DataFrame:
    """Compute the Wasserstein ``distance``, and normalize it by the baseline standard deviation as ``drift_score``.

    Each sample is padded with every baseline value, so this works best for a few large samples, such as days.
    """
    value, n = col("value"), col("n")
    baseline_keys = [*scope, "feature_name"]
    sample_keys = [*scope, *by, "feature_name"]
    means = baseline.groupBy(*baseline_keys).agg(
        (F.sum(value * n) / F.sum(n)).alias("mean")
    )
    baseline_stats = (
        _join_feature_stats(baseline, means, ["value"], scope)
        .groupBy(*baseline_keys, "mean")
        .agg(
            sqrt(F.sum(F.pow(value - col("mean"), 2) * n) / F.sum(n)).alias("deviation")
        )
    )
    padded_current = materialize(
        _with_baseline_values(baseline, current, by, scope).drop("expected_n")
    )
    # Summation by parts: weight each value by the change in CDF difference, which avoids looking up the next value.
    diff_before, diff_after = (
        F.abs(cdf("current") - cdf("baseline")) for cdf in (_cdf_below, _cdf_at)
    )
    score = col("distance") / greatest("deviation", lit(_MIN_STDDEV))
    return (
        _join_feature_stats(
            _compute_cdfs(baseline, padded_current, by, scope),
            baseline_stats,
            by,
            scope,
        )
        .groupBy(*sample_keys, "deviation")
        .agg(
            F.abs(F.sum((value - col("mean")) * (diff_before - diff_after))).alias(
                "distance"
            )
        )
        .select(
            *sample_keys,
            "distance",
            score.alias("drift_score"),
            (score >= DISTANCE_THRESHOLD).alias("drifted"),
        )
    )


def quantile_cuts(baseline: DataFrame, num_bins: int) -> DataFrame:
    """Compute each feature's bin edges (``cuts``) at the baseline's k/num_bins quantiles.

    Ranks are rounded up, and duplicate edges are kept.
    """

    def quantile_ranks(row_count: Column) -> list[Column]:
        return [
            call_function("div", row_count * k - 1, lit(num_bins))
            for k in range(1, num_bins)
        ]

    quantiles = order_statistics(
        baseline, ["feature_name"], "value", quantile_ranks, weight="n"
    )
    return quantiles.select("feature_name", col("picked").alias("cuts"))


def bin_index(value: Column, bin_edges: Column) -> Column:
    """Return the number of ``bin_edges`` strictly below ``value``."""
    return size(F.filter(bin_edges, lambda edge: edge < value))


def population_stability_index(
    baseline: DataFrame, current: DataFrame, by: Sequence[str]
) -> DataFrame:
    """Compute ``psi`` and ``bin_counts`` over baseline decile bins. PSI uses additive smoothing of 0.5 per bin."""
    bin_edges = materialize(quantile_cuts(baseline, _PSI_BINS))

    def build_histogram(
        counts: DataFrame, group_cols: Sequence[str], output_col: str
    ) -> DataFrame:
        bin_counts = array(
            *(expr(f"sum(if(bin = {index}, n, 0))") for index in range(_PSI_BINS))
        )
        proportions = transform(
            "bin_counts", lambda count: (count + 0.5) / (col("size") + _PSI_BINS / 2)
        )
        return (
            _join_feature_stats(counts, bin_edges)
            .withColumn("bin", bin_index(col("value"), col("cuts")))
            .groupBy(*group_cols, "feature_name")
            .agg(bin_counts.alias("bin_counts"), F.sum("n").alias("size"))
            .select(
                *group_cols, "feature_name", "bin_counts", proportions.alias(output_col)
            )
        )

    terms = zip_with("observed", "expected", lambda p, q: (p - q) * log(p / q))
    return (
        _join_feature_stats(
            build_histogram(current, by, "observed"),
            build_histogram(baseline, [], "expected").drop("bin_counts"),
        )
        .select(
            *by,
            "feature_name",
            "bin_counts",
            aggregate(terms, lit(0.0), lambda acc, x: acc + x).alias("psi"),
        )
        .withColumn("drifted", col("psi") >= DISTANCE_THRESHOLD)
    )


def jensen_shannon(
    baseline: DataFrame,
    current: DataFrame,
    by: Sequence[str],
    scope: Sequence[str] = (),
) -> DataFrame:
    """Compute the Jensen-Shannon distance (``drift_score``) and count values not in the baseline (``new_values``).

    Each baseline-only value contributes its probability times ln 2, so these are summed without enumerating them.
    """
    baseline_keys = [*scope, "feature_name"]
    sample_keys = [*scope, *by, "feature_name"]
    expected = baseline.select(*baseline_keys, "value", col("n").alias("expected_n"))
    baseline_sizes = baseline.groupBy(*baseline_keys).agg(
        F.sum("n").alias("baseline_rows")
    )
    current_sizes = current.groupBy(*sample_keys).agg(F.sum("n").alias("current_rows"))
    sizes = materialize(_join_feature_stats(current_sizes, baseline_sizes, by, scope))
    expected_n = zeroifnull("expected_n")
    baseline_rows = col("baseline_rows")
    q = expected_n / baseline_rows
    p = col("n") / col("current_rows")
    mixture = (q + p) / 2
    observed_term = F.sum(
        p * log(p / mixture) + when(q > 0, q * log(q / mixture)).otherwise(0.0)
    )
    baseline_only_term = (
        (baseline_rows - F.sum(expected_n)) / baseline_rows * math.log(2)
    )
    return (
        current.join(expected, [*baseline_keys, "value"], "left")
        .join(sizes, sample_keys)
        .groupBy(*sample_keys, "baseline_rows")
        .agg(
            sqrt(greatest(observed_term + baseline_only_term, lit(0.0)) / 2).alias(
                "drift_score"
            ),
            count_if(expected_n == 0).alias("new_values"),
        )
        .select(
            *sample_keys,
            "drift_score",
            (col("drift_score") >= DISTANCE_THRESHOLD).alias("drifted"),
            "new_values",
        )
    )


def frequency_test(
    baseline: DataFrame,
    current: DataFrame,
    by: Sequence[str],
    scope: Sequence[str] = (),
) -> DataFrame:
    """Compute ``p_value`` for features with at most ``MAX_LOW_CARDINALITY`` distinct values.

    Uses the two-proportion z-test for up to two values, and otherwise the chi-square goodness-of-fit test against
    the baseline proportions. In the chi-square test, any value absent from the baseline gives a p-value of 0.
    """
    sample_keys = [*scope, *by, "feature_name"]
    sample_window = Window.partitionBy(*sample_keys)
    n = col("current_rows")
    m = col("baseline_rows")
    count = col("n")
    expected_n = col("expected_n")
    chi_square = F.sum(
        try_divide(F.pow(count - expected_n / m * n, 2), expected_n / m * n)
    )
    pooled = (count + expected_n) / (n + m)
    z_squared = F.max(
        try_divide(
            F.pow(count / n - expected_n / m, 2),
            pooled * (1 - pooled) * (1 / n + 1 / m),
        )
    )
    degrees_of_freedom = col("values") - 1
    p_value = (
        when(
            degrees_of_freedom <= 1,
            chi_square_p_value(col("z_squared"), degrees_of_freedom),
        )
        .when(col("has_new_value"), 0.0)
        .otherwise(chi_square_p_value(col("fit"), degrees_of_freedom))
    )
    return (
        _with_baseline_values(baseline, current, by, scope)
        .withColumns(
            {
                "current_rows": F.sum(count).over(sample_window),
                "baseline_rows": F.sum(expected_n).over(sample_window),
            }
        )
        .filter(m > 0)
        .groupBy(*sample_keys)
        .agg(
            F.count("*").alias("values"),
            chi_square.alias("fit"),
            z_squared.alias("z_squared"),
            bool_or(expected_n == 0).alias("has_new_value"),
        )
        .select(*sample_keys, p_value.alias("p_value"))
        .withColumn("drifted", col("p_value") < SIGNIFICANCE)
    )


def default_tests(
    baseline: DataFrame,
    current: DataFrame,
    by: Sequence[str],
    scope: Sequence[str] = (),
) -> DataFrame:
    """Select and run a drift test for each numeric feature based on its baseline size and cardinality.

    ``test`` holds the selected test. ``drift_score`` is a p-value for ks, chi_square and z_test, and a distance for
    wasserstein and jensen_shannon.
    """
    baseline_keys = [*scope, "feature_name"]
    sample_keys = [*scope, *by, "feature_name"]
    baseline_stats = baseline.groupBy(*baseline_keys).agg(
        F.sum("n").alias("baseline_rows"), F.count("*").alias("known")
    )
    is_large_baseline = col("baseline_rows") > LARGE_BASELINE_ROWS
    cardinality = col("distinct_values")
    selected_test = (
        when(
            cardinality > MAX_LOW_CARDINALITY,
            when(is_large_baseline, "wasserstein").otherwise("ks"),
        )
        .when(is_large_baseline, "jensen_shannon")
        .otherwise(when(cardinality > 2, "chi_square").otherwise("z_test"))
    )
    current_stats = (
        current.join(
            baseline.select(*baseline_keys, "value", lit(0).alias("new")),
            [*baseline_keys, "value"],
            "left",
        )
        .groupBy(*sample_keys)
        .agg(
            F.sum("n").alias("current_rows"), count_if(col("new").isNull()).alias("new")
        )
    )
    test_assignments = materialize(
        _join_feature_stats(current_stats, baseline_stats, by, scope)
        .select(
            *sample_keys,
            "baseline_rows",
            "current_rows",
            (col("known") + col("new")).alias("distinct_values"),
        )
        .withColumn("test", selected_test)
    )
    tests_by_name = {
        "ks": (ks_test, "p_value"),
        "wasserstein": (wasserstein, "drift_score"),
        "jensen_shannon": (jensen_shannon, "drift_score"),
        "chi_square": (frequency_test, "p_value"),
        "z_test": (frequency_test, "p_value"),
    }
    report = test_assignments.limit(0).withColumns(
        {"drift_score": lit(0.0), "drifted": lit(False)}
    )
    for test_name in test_assignments.agg(collect_set("test")).first()[0]:
        test_fn, score_col = tests_by_name[test_name]
        samples = test_assignments.filter(col("test") == test_name)
        results = test_fn(
            baseline, current.join(samples, sample_keys, "left_semi"), by, scope
        )
        report = report.union(
            samples.join(
                results.select(*sample_keys, score_col, "drifted"), sample_keys
            )
        )
    return report


def with_alert(
    results: DataFrame, by: Sequence[str], alert_threshold: float = ALERT_SHARE
) -> DataFrame:
    """Add each sample's ``drift_share`` of drifted features, and set ``drift_alert`` if it exceeds the threshold."""
    share = avg(col("drifted").cast("int")).over(Window.partitionBy(*by))
    return results.withColumn("drift_share", share).withColumn(
        "drift_alert", col("drift_share") > alert_threshold
    )
