"""Test the built-in corpus queries on the sample tables against SQL, plain Python or held-out labels."""

import zlib
from collections import Counter
from itertools import accumulate

import duckdb
import numpy as np
import pyarrow.parquet as pq
import pytest

from tests.compare import assert_same_rows, collect_dicts, collect_sorted_tuples
from tests.llm.corpus import encode_with_library
from threadtone.llm import queries, queries_sql


@pytest.fixture(scope="module")
def docs(data_dir):
    return {
        row["doc_id"]: row
        for row in pq.read_table(f"{data_dir}/documents.parquet")
        .sort_by("doc_id")
        .to_pylist()
    }


@pytest.fixture
def sql(data_dir):
    with duckdb.connect() as connection:
        connection.create_function(
            "crc32", lambda text: zlib.crc32(text.encode()), ["varchar"], "bigint"
        )
        for name in ("documents", "embeddings"):
            connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        yield lambda statement: connection.sql(statement).to_arrow_table().to_pylist()


def checksum(ids):
    return zlib.crc32(np.array(ids, "<u4"))


def test_packed_pieces_match_reference_tokens_with_near_optimal_sequence_count(
    spark, data_dir, docs
):
    ids_by_doc = dict(
        zip(
            docs,
            encode_with_library(
                "byte_bpe_50k.json", [doc["text"] for doc in docs.values()], 0
            ),
        )
    )
    pieces = collect_dicts(queries.packed_pieces(spark, data_dir))
    total_tokens = sum(map(len, ids_by_doc.values()))
    assert all(
        checksum(ids_by_doc[p["doc_id"]][p["start"] :][: p["length"]]) == p["ids_crc32"]
        for p in pieces
    )
    assert sum(piece["length"] for piece in pieces) == total_tokens
    assert len({piece["sequence_id"] for piece in pieces}) < total_tokens / 2048 + 2


def test_shards_contain_all_documents_with_skew_below_max_document_size(
    spark, data_dir, docs
):
    rows = collect_dicts(queries.document_shards(spark, data_dir))
    encoded = [doc["text"].encode() for doc in docs.values()]
    expected = [
        (doc_id, len(text) + 8, zlib.crc32(text)) for doc_id, text in zip(docs, encoded)
    ]
    assert (
        sorted((row["doc_id"], row["size"], row["text_crc32"]) for row in rows)
        == expected
    )
    sizes = np.bincount([row["shard"] for row in rows], [row["size"] for row in rows])
    assert len(sizes) == 24 and np.abs(sizes - sizes.mean()).max() < max(
        map(len, encoded)
    )


def test_language_id_is_accurate_on_held_out_documents(spark, data_dir, docs):
    rows = collect_dicts(queries.identified_languages(spark, data_dir))
    assert {row["doc_id"]: row["held_out"] for row in rows} == {
        n: zlib.crc32(b"%d" % n) % 4 == 2 for n in docs
    }
    assert (
        np.mean(
            [
                row["lang_pred"] == docs[row["doc_id"]]["lang"]
                for row in rows
                if row["held_out"]
            ]
        )
        >= 0.98
    )
    assert np.mean([row["rejected"] for row in rows]) < 0.02


def test_mixture_targets_half_of_tokens_with_temperature_scaled_shares(spark, data_dir):
    rows = collect_dicts(queries.source_mixture(spark, data_dir))
    for dimension, exponent in [("source", 0.5), ("lang", 0.8), ("topic", 0.9)]:
        input_tokens, expected_tokens = Counter(), Counter()
        for row in rows:
            input_tokens[row[dimension]] += row["n_tokens"]
            expected_tokens[row[dimension]] += row["n_tokens"] * row["probability"]
        scale = (
            input_tokens.total()
            / 2
            / sum(tokens**exponent for tokens in input_tokens.values())
        )
        assert expected_tokens == pytest.approx(
            {level: scale * n**exponent for level, n in input_tokens.items()}, rel=0.01
        )


def test_stored_tokens_match_reference_tokens_in_doc_id_order(spark, data_dir, docs):
    ids = encode_with_library(
        "word_bpe_49k.json", [doc["text"] for doc in docs.values()], 1
    )
    expected = zip(
        docs, accumulate(map(len, ids), initial=0), map(len, ids), map(checksum, ids)
    )
    assert collect_sorted_tuples(queries.stored_tokens(spark, data_dir)) == list(
        expected
    )


def test_nearest_neighbours_recall_is_at_least_90_percent(spark, data_dir, sql):
    actual, expected = (
        {(row["query_id"], row["vec_id"], round(row["score"], 10)) for row in rows}
        for rows in (
            collect_dicts(queries.nearest_neighbours(spark, data_dir)),
            sql(queries_sql.EXACT_NEIGHBOURS),
        )
    )
    assert len(actual) == len(expected) and len(actual & expected) >= 0.9 * len(
        expected
    )


def test_unigram_scores_match_sql_and_held_out_bits_per_byte_is_low(
    spark, data_dir, sql
):
    rows = collect_dicts(queries.language_model_scores(spark, data_dir))
    expected = sql(queries_sql.UNIGRAM_SCORES)
    assert_same_rows(
        [{name: row[name] for name in expected[0]} for row in rows], expected
    )
    assert all(row["score"] < 0 for row in rows)
    assert np.median([row["bits_per_byte"] for row in rows if row["held_out"]]) < 2.5


def test_toxicity_predictions_are_accurate_on_held_out_documents(spark, data_root):
    labels = pq.read_table(f"{data_root}/sf0.1/labels.parquet").to_pydict()
    true_labels = dict(zip(labels["doc_id"], labels["toxic"]))
    rows = collect_dicts(
        queries.toxicity_scores(spark, f"{data_root}/sf0.1").filter("held_out")
    )
    confusion = Counter(
        (true_labels[row["doc_id"]], row["predicted"])
        for row in rows
        if row["doc_id"] in true_labels
    )
    assert (
        confusion[1, 1] >= 9 * confusion[1, 0]
        and confusion[0, 0] >= 199 * confusion[0, 1]
        and confusion[1, 1]
    )


def test_near_duplicate_classes_match_all_pairs_reference(spark, data_dir, sql):
    assert_same_rows(
        collect_dicts(queries.near_duplicate_classes(spark, data_dir)),
        sql(queries_sql.NEAR_DUPLICATE_CLASSES),
    )
