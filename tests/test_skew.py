"""Check that skew-handling operators return the same results with and without hot key splitting."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, shiftright, spark_partition_id, when

from tests.compare import collect_dicts, collect_sorted_tuples
from tests.rows import time_at, make_df
from threadtone.operators.asof import asof_join
from threadtone.operators.quantiles import exact_quantiles
from threadtone.operators.running import RunningAggregate
from threadtone.operators.skew import (
    find_hot_keys,
    build_range_filter,
    salted_lookup_join,
    filter_by_keys,
)
from threadtone.session import configured
from threadtone.sources.storage import materialize

KEYS = (None, *[1] * 12, *range(2, 25))

MANY_PARTITIONS_CONF = {
    "spark.sql.shuffle.partitions": "32",
    "spark.sql.adaptive.enabled": "false",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}


def make_skewed_df(spark, num_rows=300_000):
    """Return a skewed DataFrame in which a third of the rows have key 0."""
    return spark.range(num_rows).select(
        "id", when(col("id") % 3 == 0, 0).otherwise(col("id") % 5000 + 1).alias("k")
    )


def largest_task_share(df):
    sizes = (
        df.withColumn("task", spark_partition_id())
        .toArrow()["task"]
        .value_counts()
        .field("counts")
        .to_numpy()
    )
    return sizes.max() / sizes.sum()


def test_detects_only_hot_keys(spark):
    df = make_skewed_df(spark)
    assert collect_sorted_tuples(
        df.filter(find_hot_keys(df, ["k"])).select("k").distinct()
    ) == [(0,)]
    assert find_hot_keys(df, ["id"]) is None


def test_detects_hot_key_in_highly_compressible_data(spark):
    df = materialize(spark.range(2_000_000).select(lit(7).alias("k")))
    assert df.filter(find_hot_keys(df, ["k"])).count() == 2_000_000


def test_matches_all_hot_keys_when_too_many_to_enumerate(spark, hot_keys):
    df = spark.range(120_000).select((col("id") % 12_000).alias("k"))
    assert df.filter(~find_hot_keys(df, ["k"])).isEmpty()


def test_range_filter_excludes_gap_between_outlier_and_recent_ids(spark):
    keys_df = spark.range(900_000, 1_000_000).union(spark.range(17, 18))
    assert (
        spark.range(2_000_000).filter(build_range_filter(keys_df, "id")).count()
        == 100_001
    )


def test_asof_join_without_keys_matches_across_empty_days(spark, either_path):
    history_df = make_df(
        spark,
        "since timestamp",
        [(time_at(days=day, hours=hour),) for day in (1, 9) for hour in range(5, 15)],
    )
    request_times = [
        time_at(),
        time_at(days=1, hours=6),
        time_at(days=4),
        time_at(days=9),
        time_at(days=9, hours=5),
        time_at(days=4000),
    ]
    requests_df = make_df(spark, "asked timestamp", [(ts,) for ts in request_times])
    joined_df = asof_join(
        requests_df, history_df, "match", key=[], at="asked", order=["since"]
    )
    rows = collect_sorted_tuples(joined_df, "asked", "match.since")
    first_day_last_ts = time_at(days=1, hours=14)
    assert [valid_from for _, valid_from in rows] == [
        None,
        request_times[1],
        first_day_last_ts,
        first_day_last_ts,
        request_times[4],
        time_at(days=9, hours=14),
    ]


def test_hot_key_is_distributed_across_partitions(spark):
    df = make_skewed_df(spark)
    row_number = RunningAggregate(
        "no", F.sum, lit(1), ["k"], ["id"], shiftright("id", 10)
    )
    with configured(spark, MANY_PARTITIONS_CONF):
        assert largest_task_share(row_number.add_to(df)) < 0.1
        assert (
            largest_task_share(
                salted_lookup_join(df, df.groupBy("k").count(), ["k"], spread_by="id")
            )
            < 0.25
        )


def test_oversized_hot_key_block_is_subdivided(spark):
    row_number = RunningAggregate(
        "no",
        F.sum,
        lit(1),
        ["k"],
        ["id"],
        col("id") > 9,
        fine_block=shiftright("id", 10),
    )
    with configured(spark, MANY_PARTITIONS_CONF):
        numbered_df = row_number.add_to(make_skewed_df(spark))
        assert largest_task_share(numbered_df) < 0.1
        assert numbered_df.filter("k = 0 and no = id div 3 + 1").count() == 100_000


@pytest.mark.parametrize("include_current", [True, False])
def test_running_sum(spark, either_path, include_current):
    rng = random.Random(2)
    rows = [(n, rng.choice(KEYS), rng.choice((None, -3, 1, 8))) for n in range(150)]

    def prefix_sum(key, end):
        values = [value for _, k, value in rows[:end] if k == key and value is not None]
        return sum(values) if values else None

    running_sum = RunningAggregate(
        "so_far",
        F.sum,
        col("v"),
        ["k"],
        ["n"],
        shiftright("n", 3),
        include_current,
        "total",
    )
    expected = [
        (n, k, v, prefix_sum(k, n + include_current), prefix_sum(k, len(rows)))
        for n, k, v in rows
    ]
    assert (
        collect_sorted_tuples(
            running_sum.add_to(make_df(spark, "n bigint, k bigint, v bigint", rows))
        )
        == expected
    )


def test_asof_join_matches_latest_row_at_or_before_timestamp(spark, either_path):
    rng = random.Random(3)
    history, requests = (
        [
            (n, rng.choice(KEYS), time_at(seconds=30 * rng.randrange(12)))
            for n in range(90)
        ]
        for _ in range(2)
    )
    joined_df = asof_join(
        make_df(spark, "n bigint, k bigint, asked timestamp", requests),
        make_df(spark, "version bigint, k bigint, since timestamp", history),
        "match",
        key=["k"],
        at="asked",
        order=["since", "version"],
    )

    def get_latest_version(key, as_of):
        candidates = [
            (valid_from, version)
            for version, k, valid_from in history
            if k is not None and k == key and valid_from <= as_of
        ]
        return max(candidates)[1] if candidates else None

    assert collect_sorted_tuples(joined_df, "n", "match.version") == [
        (n, get_latest_version(key, as_of)) for n, key, as_of in requests
    ]


def test_exact_quantiles_match_numpy(spark):
    rng = np.random.default_rng(4)
    groups = {
        "wide": rng.normal(size=500) * 10.0 ** rng.integers(-12, 12, 500),
        "narrow": 1 + rng.random(500) * 1e-9,
        "tied": rng.integers(-1, 2, 500).astype(float),
        None: np.array([3.5]),
    }
    rows = [(name, value) for name, values in groups.items() for value in values] + [
        ("wide", None),
        ("void", None),
    ]
    quantiles = {"lowest": 0.0, "median": 0.5, "p95": 0.95, "highest": 1.0}
    result = collect_dicts(
        exact_quantiles(
            make_df(spark, "g string, v double", rows), ["g"], "v", quantiles
        )
    )
    assert {row["g"] for row in result} == set(groups)
    for row in result:
        expected = np.quantile(groups[row["g"]], list(quantiles.values()))
        assert [row[name] for name in quantiles] == pytest.approx(
            expected, rel=1e-12, abs=0
        )


@pytest.mark.parametrize(
    ("wanted", "expected"),
    [([3, 3, 7, None, 99], [(3,), (7,)]), ([], []), ([None], [])],
)
def test_filter_by_keys(spark, wanted, expected):
    keys_df = make_df(spark, "id bigint", [(key,) for key in wanted])
    assert (
        collect_sorted_tuples(filter_by_keys(spark.range(10), keys_df, ["id"]))
        == expected
    )
