import random

import pytest
from pyspark.sql.functions import lit

import corpus_pipeline
from tests.compare import collect_sorted_tuples
from tests.llm.corpus import (
    documents,
    replace_random_words,
    generate_text,
    create_table,
)
from threadtone.sources.storage import materialize

CLEAN_DOC_COUNT = 240
TOXIC = range(1000, 1040)
UNCLEAR = range(2000, 2004)
COPIES = range(3000, 3020)


@pytest.fixture(scope="module")
def corpus_dir(spark, tmp_path_factory):
    """Write a corpus of clean documents plus documents each filter should remove. The insult is made up for the test."""
    rng = random.Random(1)
    directory = tmp_path_factory.mktemp("corpus")
    languages = ["north", "south"] * CLEAN_DOC_COUNT
    rows = [
        (
            n,
            generate_text(rng, 200, languages[n]),
            languages[n],
            "web" if n % 5 else None,
        )
        for n in range(CLEAN_DOC_COUNT)
    ]
    rows[-1] = (CLEAN_DOC_COUNT - 1, generate_text(rng, 5000), None, "web")
    for doc_id, lang in zip(TOXIC, languages):
        rows.append(
            (
                doc_id,
                f"{generate_text(rng, 99, lang)} blorpish {generate_text(rng, 99, lang)}",
                lang,
            )
        )
    rows += zip(UNCLEAR, [None, "", "1234 !!!", "汉字 没有 空格"])
    rows += [
        (n, replace_random_words(rng, rows[n % 4][1], n % 3), *rows[n % 4][2:])
        for n in COPIES
    ]
    documents(spark, rows).write.parquet(f"{directory}/documents.parquet")
    labels = [
        (n, 1, int(n in TOXIC)) for n in [*range(CLEAN_DOC_COUNT), *TOXIC] if n % 8 < 6
    ]
    create_table(spark, labels, "doc_id long, quality int, toxic int").write.parquet(
        f"{directory}/labels.parquet"
    )
    return str(directory)


def test_each_stage_filters_expected_rows_and_preserves_columns(spark, corpus_dir):
    source_df = spark.read.parquet(f"{corpus_dir}/documents.parquet")
    extra_columns = {
        name: lit("mine")
        for name in ("score", "rejected", "kept", "copies", "topic", "length", "offset")
    }
    input_df = docs_df = source_df.union(source_df.filter("doc_id = 9")).withColumns(
        extra_columns
    )
    ids_by_stage = {}
    for name, stage in corpus_pipeline.STAGES:
        docs_df = materialize(stage(spark, docs_df, corpus_dir))
        ids_by_stage[name] = [
            doc_id for (doc_id,) in collect_sorted_tuples(docs_df, "doc_id")
        ]
        assert name == "packing" or docs_df.columns == input_df.columns

    assert ids_by_stage["toxicity"] == sorted(
        [9, *range(CLEAN_DOC_COUNT), *UNCLEAR, *COPIES]
    )
    assert ids_by_stage["language_id"] == sorted([9, *range(CLEAN_DOC_COUNT), *COPIES])
    assert ids_by_stage["near_dedup"] == list(range(CLEAN_DOC_COUNT))
    assert (
        set(ids_by_stage["packing"]) == set(ids_by_stage["mixing"])
        and 0.35 < len(ids_by_stage["mixing"]) / CLEAN_DOC_COUNT < 0.65
    )


def test_empty_corpus_produces_no_pieces(spark, tmp_path):
    documents(spark, []).write.parquet(f"{tmp_path}/documents.parquet")
    create_table(spark, [], "doc_id long, quality int, toxic int").write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    pieces_df = corpus_pipeline.run(spark, str(tmp_path))
    assert pieces_df.count() == 0 and {"doc_id", "sequence_id", "offset"} < set(
        pieces_df.columns
    )
