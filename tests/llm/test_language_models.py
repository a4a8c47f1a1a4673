import math
import random
from collections import Counter
from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import lit

from tests.compare import collect_sorted_tuples
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, generate_text, words_of
from threadtone.llm import context_mixing
from threadtone.llm.bit_mixer import (
    GRAM,
    Mixer,
    Predictors,
    compute_evidence_by_fold,
    compute_evidence,
    extract_grams,
)
from threadtone.llm.context_mixing import train_context_mixing
from threadtone.llm.unigrams import UnigramModel

TRAINING_TEXTS = [
    *(generate_text(random.Random(seed), 300) for seed in range(300)),
    *EDGE_CASE_TEXTS,
    *EDGE_CASE_TEXTS,
]


def costs(spark, model, texts, **options):
    return sorted(model.costs(documents(spark, texts), **options).collect())


def collect_stored_counts(model):
    count_records = np.concatenate(
        [
            records
            for _, records in context_mixing._unpack_records(
                model.counts.toArrow().to_batches()
            )
        ]
    )
    return count_records, count_records["counts"].sum(axis=1)


def counts_by_gram(model):
    count_records, totals = collect_stored_counts(model)
    return sorted(zip(count_records[["window", "word"]].tolist(), totals.tolist()))


def extract_test_grams(texts):
    return extract_grams(pa.array([text or "" for text in texts]))[0]


@pytest.fixture(scope="module")
def model(spark):
    return train_context_mixing(documents(spark, TRAINING_TEXTS))


def test_distributed_counts_match_local_counts(model):
    counts = Counter(extract_test_grams(TRAINING_TEXTS).tolist())
    assert counts.total() == sum(
        len(" ".join(words_of(text)).encode()) + 1 for text in TRAINING_TEXTS
    )
    assert counts_by_gram(model) == sorted(counts.items())


def test_early_flush_does_not_change_counts(spark, model, monkeypatch):
    monkeypatch.setattr(context_mixing, "_FLUSH_GRAMS", 1000)
    monkeypatch.setattr(context_mixing, "_SLICE_BYTES", 30_000)
    assert counts_by_gram(
        train_context_mixing(documents(spark, TRAINING_TEXTS))
    ) == counts_by_gram(model)


def test_task_emits_compact_preaggregated_counts(spark):
    # Synthetic four-character words that produce over half a million distinct n-grams.
    texts = [random.Random(seed).randbytes(4000).hex(" ", 2) for seed in range(100)]
    docs = documents(spark, texts * 3).select("text", lit(0).alias("fold")).coalesce(1)
    packed_counts = context_mixing._count_grams(docs, buckets=4).toArrow()
    count_records = np.concatenate(
        [
            records
            for _, records in context_mixing._unpack_records(packed_counts.to_batches())
        ]
    )
    assert count_records["counts"].sum() == 3 * len(extract_test_grams(texts))
    assert len(count_records) == len(set(extract_test_grams(texts).tolist()))
    assert sum(packed_counts["size"].to_pylist()) <= 28 * len(count_records)


def test_grams_encode_trailing_bytes_and_distinguish_long_words():
    # Synthetic texts with control bytes, runs of whitespace and a very long word.
    texts = [
        *EDGE_CASE_TEXTS,
        "Middle\x00middle \t\r\n\x0b\x0cmiddle\x1f fiddle ",
        " ",
        "ab" * 200,
    ]
    padded_texts = [
        b"\n" * 5 + " ".join(words_of(text)).encode() + b"\n" for text in texts
    ]
    grams = extract_test_grams(texts)
    windows = [
        int.from_bytes(text[i : i + 6])
        for text in padded_texts
        for i in range(len(text) - 5)
    ]
    assert (grams["window"] & 2**48 - 1).tolist() == windows
    assert (grams["word"] != 0).tolist() == [
        min(window.to_bytes(6)[:5]) > ord(" ") for window in windows
    ]
    base_gram, same_word_gram, other_word_gram = (
        extract_test_grams([text])[-1].item()
        for text in ("middle", "a\x00Middle", "fiddle")
    )
    assert base_gram == same_word_gram != other_word_gram


def test_fold_evidence_matches_out_of_fold_model(model):
    count_records, totals = collect_stored_counts(model)
    counts_by_fold = count_records["counts"].T
    short_predictors_by_fold = [
        Predictors.of_short(count_records, totals - fold_counts)
        for fold_counts in counts_by_fold
    ]
    for fold_counts, short_predictors, actual in zip(
        counts_by_fold,
        short_predictors_by_fold,
        compute_evidence_by_fold(
            count_records, count_records["counts"], short_predictors_by_fold
        ),
        strict=True,
    ):
        assert np.array_equal(
            actual,
            compute_evidence(
                count_records[fold_counts > 0],
                short_predictors,
                Predictors.of_long(count_records, totals - fold_counts),
            ),
        )


@pytest.mark.parametrize("max_frequent", [0, 500, 10**6])
def test_costs_match_local_reference_for_any_broadcast_limit(
    spark, model, max_frequent
):
    grams = extract_test_grams(TRAINING_TEXTS)
    texts = [*EDGE_CASE_TEXTS, generate_text(random.Random(1000), 500), "never seen"]
    short_predictors, long_predictors = (
        build(grams, np.ones(len(grams)))
        for build in (Predictors.of_short, Predictors.of_long)
    )
    expected = [
        model.mixer.costs(
            extract_test_grams([text]), short_predictors, long_predictors
        ).sum()
        for text in texts
    ]
    actual = [
        cost["bits"] for cost in costs(spark, model, texts, max_frequent=max_frequent)
    ]
    assert actual == pytest.approx(expected, abs=1e-3)


def test_large_vocabulary_has_no_false_positives_for_unseen_words(spark):
    # Synthetic words that share the same five-byte suffix.
    words = [random.Random(seed).randbytes(6).hex() + "ation" for seed in range(31_000)]
    trained_model = train_context_mixing(
        documents(spark, [" ".join(words[i : i + 100]) for i in range(0, 30_000, 100)])
    )
    grams, sizes = extract_grams(pa.array(words))
    evidence = compute_evidence(
        grams[np.cumsum(sizes) - 1],
        trained_model.short,
        Predictors.of_long(*collect_stored_counts(trained_model)),
    )
    assert (evidence[:30_000, -1, 8] == 1).all() and not evidence[30_000:, -1].any()


def test_long_word_prefix_predicts_suffix(spark):
    # Synthetic words whose suffix depends on a letter nine bytes earlier.
    training_words = ["amiddlemost", "bmiddlemoon"]
    swapped_words = ["amiddlemoon", "bmiddlemost"]
    texts = [
        " ".join(random.Random(seed).choices(training_words, k=200))
        for seed in range(200)
    ]
    trained_model = train_context_mixing(documents(spark, texts))
    seen_bits, unseen_bits = (
        cost["bits"]
        for cost in costs(
            spark,
            trained_model,
            [" ".join(training_words * 50), " ".join(swapped_words * 50)],
        )
    )
    assert seen_bits < 1.5 * 100 and unseen_bits > 4 * seen_bits


@pytest.mark.parametrize("history", [b"r thi", b"\n\n\n\n\n", b"?#~\x00q"])
def test_next_byte_probabilities_sum_to_one(model, history):
    grams = np.array(
        [(int.from_bytes(history + bytes([byte])), 0) for byte in range(256)], GRAM
    )
    bits = model.mixer.costs(
        grams, model.short, Predictors.of_long(*collect_stored_counts(model))
    )
    assert (0.5**bits).sum() == pytest.approx(1, abs=1e-4)


def test_in_domain_text_has_low_cost_and_mixer_training_reduces_it(spark, model):
    rng = random.Random(1000)
    text = generate_text(rng, 2000)
    texts = [
        text,
        "".join(rng.sample(text, len(text))),
        generate_text(rng, 2000, "south"),
    ]
    in_domain_bpb, shuffled_bpb, other_lang_bpb = (
        cost["bits_per_byte"] for cost in costs(spark, model, texts)
    )
    assert in_domain_bpb < 1.7 and shuffled_bpb > 4 and other_lang_bpb > 4
    assert (
        in_domain_bpb
        < costs(spark, replace(model, mixer=Mixer.of()), [text])[0]["bits_per_byte"]
    )


def test_mixer_trains_on_heavily_duplicated_corpus(spark):
    texts = [generate_text(random.Random(seed), 3000) for seed in range(3)]
    trained_model = train_context_mixing(documents(spark, texts * 20))
    assert not np.allclose(trained_model.mixer.weights, Mixer.of().weights, atol=0.01)


def test_cost_is_invariant_to_row_order_case_and_whitespace(spark, model):
    normalized_text_costs = costs(
        spark, model, [" ".join(words_of(text)) for text in reversed(EDGE_CASE_TEXTS)]
    )
    assert [cost[1:] for cost in costs(spark, model, EDGE_CASE_TEXTS)] == [
        cost[1:] for cost in reversed(normalized_text_costs)
    ]
    assert all(cost["bits"] > 0 for cost in normalized_text_costs)


def test_untrained_model_costs_eight_bits_per_byte(spark):
    untrained_model = train_context_mixing(documents(spark, []))
    assert [
        cost["bits"] for cost in costs(spark, untrained_model, ["abc", None])
    ] == pytest.approx([32, 8])
    assert costs(spark, untrained_model, []) == []


@pytest.mark.parametrize(
    "training, max_frequent", [(TRAINING_TEXTS, 50), (TRAINING_TEXTS, 10**6), ([], 50)]
)
def test_unigram_scores_match_local_reference(spark, hot_keys, training, max_frequent):
    counts = Counter(token for text in training for token in [*words_of(text), None])
    denominator = counts.total() + len(counts) + 1
    rows = [
        *enumerate(
            [*EDGE_CASE_TEXTS, generate_text(random.Random(1000), 500), "unseen " * 50]
        ),
        (None, "th er"),
        (3, "one"),
    ]
    docs = documents(spark, rows).withColumns(
        {name: lit("mine") for name in ("token", "count", "_row", "n_known")}
    )
    scored_df = UnigramModel.train(documents(spark, training)).score(docs, max_frequent)
    expected = []
    for doc_id, text in sorted(rows, key=lambda row: -1 if row[0] is None else row[0]):
        token_counts = [counts[token] for token in [*words_of(text), None]]
        score = pytest.approx(
            sum(math.log10((count + 1) / denominator) for count in token_counts),
            abs=1e-7,
        )
        expected.append(
            (doc_id, "mine", len(token_counts), sum(map(bool, token_counts)), score)
        )
    assert (
        collect_sorted_tuples(
            scored_df, "doc_id", "_row", "n_tokens", "n_known", "base_score"
        )
        == expected
    )
