"""Check sketch error bounds on inputs large enough to force approximation."""

from datetime import timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    exp,
    floor,
    lit,
    rand,
    randn,
    timestamp_seconds,
    when,
)

from tests.compare import collect_dicts, collect_sorted_tuples
from tests.rows import START, make_df, make_archive_row
from threadtone.operators import sketches

ROW_COUNT = 240_000
WEEK = timedelta(days=7)


def skewed_timestamps():
    """Return a timestamp column covering days 0, 1, 2, 8 and 20, with a third of the rows on day 0."""
    return timestamp_seconds(
        lit([0, 0, 1, 2, 8, 20])[(col("id") % 6).cast("int")] * 86_400
        + START.timestamp()
    )


def to_pandas_with_day(df, timestamp_col):
    pdf = df.toArrow().to_pandas().drop_duplicates()
    return pdf.assign(day=pdf[timestamp_col].dt.tz_convert("UTC").dt.date)


@pytest.fixture(scope="module")
def archive(spark):
    return spark.range(ROW_COUNT).select(
        col("id").alias("row_id"),
        skewed_timestamps().alias("written_at"),
        floor(F.pow(rand(1), 3) * 200_000).alias("id"),
        when(rand(2) < 0.9, floor(rand(3) * 30_000).cast("string"))
        .otherwise("")
        .alias("author"),
        floor(exp(randn(4) + col("id") % 6 / 5)).alias("score"),
        (rand(5) < 0.1 + col("id") % 6 / 20).cast("long").alias("num_comments"),
        rand(6).alias("sentiment_score"),
    )


@pytest.fixture(scope="module")
def log(spark):
    post_id = floor(F.pow(lit(1e6), rand(7))).cast("string")
    requests_df = spark.range(ROW_COUNT).select(
        col("id").alias("request_id"),
        skewed_timestamps().alias("logged_at"),
        lit("GET").alias("method"),
        when(rand(8) < 0.9, concat(lit("/api/v1/posts/"), post_id))
        .otherwise("/metrics")
        .alias("path"),
        when(rand(9) < 0.98, exp(randn(10))).alias("duration_s"),
    )
    return requests_df.union(requests_df.where(col("duration_s") > 3))


def test_distinct_counts(archive):
    pdf = to_pandas_with_day(archive, "written_at")
    estimates = collect_dicts(sketches.distinct_posts(archive))
    assert len(estimates) == 5
    for estimate in estimates:
        day = estimate["day"]
        assert estimate["row_count"] == (pdf.day == day).sum()
        for suffix, mask in {
            "": pdf.day == day,
            "_7d": (pdf.day > day - WEEK) & (pdf.day <= day),
        }.items():
            assert estimate[f"posts{suffix}"] == pytest.approx(
                pdf[mask].id.nunique(), rel=0.03
            )
            assert estimate[f"authors{suffix}"] == pytest.approx(
                len(set(pdf[mask].author) - {""}), rel=0.03
            )


def test_distinct_author_count_is_zero_without_known_authors(spark):
    estimates_df = sketches.distinct_posts(
        make_df(spark, "post_archive", [make_archive_row(1, author="")])
    )
    assert collect_sorted_tuples(estimates_df) == [(START.date(), 1, 1, 0, 1, 0)]


def test_rolling_drift(archive):
    pdf = to_pandas_with_day(archive, "written_at")
    estimates = collect_dicts(sketches.rolling_drift(archive))
    assert len(estimates) == 3 * 3
    for estimate in estimates:
        day, values = estimate["day"], pdf[estimate["feature_name"]]
        baseline, current = np.sort(
            values[(pdf.day >= day - WEEK) & (pdf.day < day)]
        ), np.sort(values[pdf.day == day])
        ecdfs = [
            np.searchsorted(sample, values, "right") / len(sample)
            for sample in (baseline, current)
        ]
        assert (estimate["baseline_rows"], estimate["current_rows"]) == (
            len(baseline),
            len(current),
        )
        assert estimate["statistic"] == pytest.approx(
            np.abs(ecdfs[0] - ecdfs[1]).max(), abs=0.01
        )


def test_latency_quantiles(log):
    pdf = to_pandas_with_day(log, "logged_at").dropna().query("path != '/metrics'")
    estimates = collect_dicts(sketches.latency_quantiles(log))
    assert len(estimates) == 6
    for estimate in estimates:
        durations = pdf.duration_s[
            (pdf.day.astype(str) == estimate["period"]) | (estimate["period"] == "all")
        ]
        assert estimate["requests"] == len(durations)
        for percent in (50, 95, 99):
            assert (
                durations <= estimate[f"p{percent}_seconds"]
            ).mean() == pytest.approx(percent / 100, abs=0.002)


def test_hot_posts(log):
    pdf = to_pandas_with_day(log, "logged_at").query("path != '/metrics'")
    shares = pdf.groupby("day").path.value_counts(normalize=True)
    reported = {
        (row["day"], row["path"]): row for row in collect_dicts(sketches.hot_posts(log))
    }
    assert (
        set(shares[shares >= 0.01].index)
        <= set(reported)
        <= set(shares[shares >= 0.005].index)
    )
    for key, row in reported.items():
        assert row["day_lookups"] == (pdf.day == row["day"]).sum()
        assert row["lookups"] / row["day_lookups"] == pytest.approx(
            shares[key], abs=0.002
        )
