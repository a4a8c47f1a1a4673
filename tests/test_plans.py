"""Check physical plans for performance problems that small inputs would not reveal."""

import re
from datetime import date

import pytest

from tests.rows import make_df, make_archive_row
from threadtone.plans import (
    features,
    ingestion,
    messages,
    monitoring,
    reports,
    scoring,
    serving,
)
from threadtone.sources.archive import Archive

# HotSpot does not JIT-compile methods whose bytecode exceeds this many bytes.
JIT_LIMIT = 8000


@pytest.fixture
def plan_of(capsys):
    def explain(df, mode="formatted"):
        df.explain(mode)
        return capsys.readouterr().out

    return explain


def parametrize_queries(*queries):
    return pytest.mark.parametrize("query", queries, ids=lambda query: query.__name__)


@parametrize_queries(
    features.feature_leak_free,
    features.feature_leak_audit,
    monitoring.latency_p95,
    serving.post_lookup,
    serving.stats_lookup,
)
def test_joins_avoid_cartesian_product_and_single_partition(
    spark, data_dir, plan_of, hot_keys, query
):
    assert not re.search(
        "CartesianProduct|NestedLoop|SinglePartition", plan_of(query(spark, data_dir))
    )


@parametrize_queries(
    ingestion.item_to_post, messages.message_decode, serving.predict_single
)
def test_payloads_are_parsed_once_in_the_jvm(spark, data_dir, plan_of, query):
    plan = plan_of(query(spark, data_dir))
    assert plan.count("from_json(") == 1
    assert "Python" not in plan


def test_both_prediction_routes_share_one_scan(spark, data_dir, plan_of):
    assert (
        plan_of(serving.prediction_counts(spark, data_dir), "simple").count("FileScan")
        == 1
    )


def test_lexicon_scoring_is_single_pass_and_prunes_columns(spark, data_root, plan_of):
    plan = plan_of(scoring.lexicon_sentiment(spark, f"{data_root}/sf0.001"))
    assert not re.search("Exchange|Join|Python", plan)
    assert (
        "ReadSchema: struct<row_id:bigint,id:bigint,title:string,text:string>" in plan
    )


@parametrize_queries(ingestion.item_to_post, messages.post_message_encode)
def test_decoding_codegen_stays_below_jit_limit(spark, data_root, plan_of, query):
    code = plan_of(query(spark, f"{data_root}/sf0.001"), "codegen")
    assert max(map(int, re.findall(r"maxMethodCodeSize:(\d+)", code))) < JIT_LIMIT


def test_point_in_time_retrieval_uses_one_shuffle(spark, data_dir, plan_of):
    assert (
        plan_of(features.feature_leak_free(spark, data_dir), "simple").count("Exchange")
        == 1
    )


def test_percentiles_use_materialized_counts_without_rescanning_log(spark, data_dir):
    assert not any(
        "request_log" in file
        for file in monitoring.latency_p95(spark, data_dir).inputFiles()
    )


def test_route_filter_is_pushed_down(spark, data_dir, plan_of):
    assert "EqualTo(path,/api/v1/predict)" in plan_of(
        serving.predict_single(spark, data_dir)
    )


def test_top_posts_are_limited_before_the_shuffle(spark, data_dir, plan_of):
    assert re.search(
        r"WindowGroupLimit .* Partial",
        plan_of(reports.top_posts_by_sentiment(spark, data_dir), "simple"),
    )


def test_date_range_prunes_partitions(spark, tmp_path, plan_of):
    archive = Archive(spark, str(tmp_path))
    archive.append(make_df(spark, "post_archive", [make_archive_row(1)]))
    assert re.search(
        r"PartitionFilters: .*make_date", plan_of(archive.read(date(2025, 2, 1)))
    )
