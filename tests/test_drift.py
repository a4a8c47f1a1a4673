import math

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from tests.compare import collect_dicts, collect_sorted_tuples
from tests.rows import time_at, make_df, make_archive_row
from threadtone.functions.statistics import chi_square_p_value
from threadtone.models.joint_drift import joint_drift
from threadtone.operators.drift_monitor import check_against_baseline
from threadtone.operators.drift_tests import default_tests, value_counts


def run_drift_tests(spark, baseline: dict, current: dict) -> dict:
    def build_value_counts(columns, group_keys):
        schema = ", ".join(f"{name} double" for name in columns)
        df = make_df(spark, schema, list(zip(*columns.values()))).withColumn(
            "day", lit(1)
        )
        return value_counts(df, group_keys, list(columns))

    report_df = default_tests(
        build_value_counts(baseline, []), build_value_counts(current, ["day"]), ["day"]
    )
    return {
        row["feature_name"]: (row["test"], row["drift_score"], row["drifted"])
        for row in collect_dicts(report_df)
    }


def test_chi_square_p_value_at_five_percent_critical_values(spark):
    critical_values_df = make_df(
        spark,
        "degrees int, x double",
        [(1, 3.841459), (2, 5.991465), (3, 7.814728), (4, 9.487729)],
    )
    p_values = collect_sorted_tuples(
        critical_values_df.select(
            chi_square_p_value(col("x"), col("degrees")).alias("p")
        )
    )
    assert [p for (p,) in p_values] == pytest.approx([0.05] * 4, abs=1e-6)


def test_small_baselines_use_significance_tests(spark):
    baseline = {
        "many": range(60),
        "few": [0, 1, 2] * 20,
        "two": [0] * 30 + [1] * 30,
        "one": [4] * 60,
    }
    current = {
        "many": range(60),
        "few": [0] * 30 + [1] * 20 + [2] * 10,
        "two": [0] * 20 + [1] * 40,
        "one": [4] * 60,
    }
    pooled = 50 / 120
    z = (30 / 60 - 20 / 60) / math.sqrt(pooled * (1 - pooled) * 2 / 60)
    assert run_drift_tests(spark, baseline, current) == {
        "many": ("ks", 1.0, False),
        "few": ("chi_square", pytest.approx(math.exp(-5)), True),
        "two": ("z_test", pytest.approx(math.erfc(z / math.sqrt(2)), abs=1e-6), False),
        "one": ("z_test", 1.0, False),
    }


def test_large_baselines_use_distance_metrics(spark):
    values = np.arange(1200.0)
    baseline = {"many": values, "few": [0] * 1200}
    current = {"many": values + 100, "few": [1] * 1200}
    assert run_drift_tests(spark, baseline, current) == {
        "many": ("wasserstein", pytest.approx(100 / values.std()), True),
        "few": ("jensen_shannon", pytest.approx(math.sqrt(math.log(2))), True),
    }


def test_each_scope_is_compared_to_its_own_baseline(spark, hot_keys):
    def build_value_counts(group_keys, *starts):
        rows = [
            (run, 1, start + n, start)
            for run, start in enumerate(starts)
            for n in range(1200)
        ]
        return value_counts(
            make_df(spark, "run int, day int, many int, few int", rows),
            group_keys,
            ["many", "few"],
        )

    report_df = default_tests(
        build_value_counts(["run"], 0, 100),
        build_value_counts(["run", "day"], 100, 100),
        ["day"],
        scope=["run"],
    )
    assert collect_sorted_tuples(report_df, "run", "test", "drift_score") == [
        (0, "jensen_shannon", pytest.approx(math.sqrt(math.log(2)))),
        (0, "wasserstein", pytest.approx(100 / np.arange(1200).std())),
        (1, "jensen_shannon", pytest.approx(0)),
        (1, "wasserstein", pytest.approx(0)),
    ]


def test_reports_no_drift_without_shared_columns(spark):
    current_df = make_df(spark, "day int, score bigint", [(1, 5), (1, 6), (2, 7)])
    report_df = check_against_baseline(
        make_df(spark, "other int", [(1,)]), current_df, ["day"]
    )
    assert collect_sorted_tuples(
        report_df, "day", "feature_name", "drift_share", "drift_alert"
    ) == [
        (1, None, 0.0, False),
        (2, None, 0.0, False),
    ]


def test_empty_baseline_produces_empty_report(spark):
    current_df = make_df(spark, "day int, score bigint", [(1, 5)])
    assert check_against_baseline(
        make_df(spark, "score bigint", []), current_df, ["day"]
    ).isEmpty()


def test_joint_drift_detects_correlation_change_with_unchanged_marginals(spark):
    rows = []
    for day, get_num_comments in enumerate(
        [lambda score: score, lambda score: score, lambda score: 99 - score]
    ):
        for score in list(range(100)) * 6:
            rows.append(
                make_archive_row(
                    len(rows),
                    score=score,
                    num_comments=get_num_comments(score),
                    written_at=time_at(days=day),
                )
            )
    stable_day, drifted_day = collect_sorted_tuples(
        joint_drift(make_df(spark, "post_archive", rows)), "day", "auc", "drifted"
    )
    assert stable_day[1:] == (pytest.approx(0.5, abs=0.08), False)
    assert drifted_day[1:] == (pytest.approx(1.0, abs=0.02), True)


def test_joint_drift_detects_shift_in_top_score_quintile(spark):
    rows = []
    for day, factor in enumerate([1, 1, 1000]):
        for score in list(range(100)) * 12:
            rows.append(
                make_archive_row(
                    len(rows),
                    score=score * factor if score >= 80 else score,
                    written_at=time_at(days=day),
                )
            )
    stable_day, drifted_day = collect_sorted_tuples(
        joint_drift(make_df(spark, "post_archive", rows)), "day", "auc", "drifted"
    )
    assert stable_day[1:] == (pytest.approx(0.5, abs=0.08), False)
    assert drifted_day[1:] == (pytest.approx(0.68, abs=0.05), True)
