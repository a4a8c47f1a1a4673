import random
import zlib
from itertools import accumulate, chain

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.errors import AnalysisException
from pyspark.sql.functions import col, lit

from tests.compare import collect_sorted_tuples
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    encode_with_library,
    generate_text,
)
from threadtone.llm.token_store import StorageLayout, TokenStore, ids_crc32
from threadtone.llm.tokenizer import resolve_tokenizer_path

TOKENIZER_FILE = "word_bpe_49k.json"


def write_token_store(spark, directory, docs_df, layout=StorageLayout()):
    store = TokenStore(spark, str(directory))
    store.write(docs_df, resolve_tokenizer_path(TOKENIZER_FILE), 1, layout)
    return store


@pytest.mark.parametrize(
    "encoding, stored_as",
    [("dictionary", "RLE_DICTIONARY"), ("delta", "DELTA_BINARY_PACKED")],
)
def test_token_ids_round_trip_by_document_and_by_range(
    spark, tmp_path, encoding, stored_as
):
    rng = random.Random(1)
    texts = [
        *(generate_text(rng, rng.randrange(400)) for _ in range(500)),
        *EDGE_CASE_TEXTS,
    ]
    rows = rng.sample(
        [(3 * index - 50, text) for index, text in enumerate(texts)], len(texts)
    )
    store = write_token_store(
        spark,
        tmp_path,
        documents(spark, rows),
        StorageLayout(encoding, 32 << 10, 8 << 10, files=3),
    )

    ids = encode_with_library(TOKENIZER_FILE, texts, 1)
    starts = accumulate(map(len, ids), initial=0)
    expected = [
        (
            3 * index - 50,
            start,
            len(doc_tokens),
            doc_tokens,
            zlib.crc32(np.array(doc_tokens, "<u4")),
        )
        for index, (start, doc_tokens) in enumerate(zip(starts, ids))
    ]
    assert (
        collect_sorted_tuples(store.documents().withColumn("crc", ids_crc32("ids")))
        == expected
    )
    all_tokens = list(chain.from_iterable(ids))
    for start, end in [
        (0, 1),
        (5000, 5003),
        (777, len(all_tokens) - 9),
        (len(all_tokens) - 2, len(all_tokens) + 5),
        (9, 9),
    ]:
        actual = collect_sorted_tuples(store.token_range(start, end), "start", "ids")
        assert (
            list(chain.from_iterable(part for _, part in actual))
            == all_tokens[start:end]
        )

    files = [
        pq.ParquetFile(path) for path in sorted((tmp_path / "tokens").glob("*.parquet"))
    ]
    assert [
        value for file in files for value in file.read(["doc_id"])["doc_id"].to_pylist()
    ] == sorted(dict(rows))
    chunks = [
        file.metadata.row_group(group).column(4)
        for file in files
        for group in range(file.num_row_groups)
    ]
    assert len(chunks) > len(files) == 3 and stored_as in chunks[0].encodings
    assert all(chunk.has_offset_index and chunk.has_column_index for chunk in chunks)


def test_reads_use_predicate_pushdown_and_column_pruning(spark, tmp_path):
    store = write_token_store(spark, tmp_path, documents(spark, ["first", "second"]))
    plan = (
        store.documents()
        .filter(col("doc_id") == 1)
        .drop("ids")
        ._jdf.queryExecution()
        .executedPlan()
        .toString()
    )
    assert "EqualTo(doc_id,1)" in plan and "ids" not in plan.replace(str(tmp_path), "")
    with pytest.raises(AnalysisException):
        write_token_store(spark, tmp_path, documents(spark, ["third"]))


def test_null_and_duplicate_doc_ids_are_stored(spark, tmp_path):
    docs_df = documents(
        spark, [(4, "a b"), (None, "c"), (4, "a b"), (2, None)]
    ).withColumn("part", lit("mine"))
    actual = collect_sorted_tuples(
        write_token_store(spark, tmp_path, docs_df).documents(),
        "start",
        "doc_id",
        "n_tokens",
    )
    assert actual == [(0, None, 2), (2, 2, 1), (3, 4, 3), (6, 4, 3)]


def test_empty_store_returns_no_rows(spark, tmp_path):
    store = write_token_store(spark, tmp_path, documents(spark, []))
    assert store.documents().count() == store.token_range(0, 10).count() == 0
