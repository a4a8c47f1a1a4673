import random
from collections import Counter, defaultdict
from itertools import pairwise

import numpy as np
import pytest

from tests.compare import collect_sorted_tuples
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    replace_random_words,
    generate_text,
    create_table,
)
from threadtone.llm.fingerprints import (
    CHARACTER_PATTERN,
    WORD_PATTERN,
    fingerprint,
    signature_similarity,
    order_minhash,
)


def compute_similarities(spark, pairs, **options):
    pairs_df = create_table(
        spark,
        [(pair_id, *pair) for pair_id, pair in enumerate(pairs)],
        "number int, one string, other string",
    )
    similarity = signature_similarity(
        order_minhash("one", **options), order_minhash("other", **options)
    )
    return [
        value
        for _, value in collect_sorted_tuples(
            pairs_df.select("number", similarity.alias("near"))
        )
    ]


def simulate_collision_rate(left_text, right_text, trials=1500):
    """Estimate the Order MinHash collision rate, randomly permuting the occurrence-indexed bigrams in each trial."""

    def index_bigrams(text):
        occurrences = Counter()
        for bigram in pairwise(text.split()):
            occurrences[bigram] += 1
            yield bigram, occurrences[bigram]

    rng = np.random.default_rng(0)
    ranks = defaultdict(lambda: rng.random(trials))

    def compute_signature(text):
        elements = list(index_bigrams(text))
        positions = np.sort(
            np.argpartition([ranks[element] for element in elements], 1, axis=0)[:2],
            axis=0,
        )
        return [
            (elements[first][0], elements[second][0]) for first, second in positions.T
        ]

    return np.mean(
        [
            left == right
            for left, right in zip(
                compute_signature(left_text), compute_signature(right_text)
            )
        ]
    )


def test_similarity_matches_simulated_collision_rate(spark):
    rng = random.Random(1)
    head = generate_text(rng, 600)
    tail = generate_text(rng, 600)
    text = f"{head} {tail}"
    variants = [
        text,
        replace_random_words(rng, text, 30),
        replace_random_words(rng, text, 150),
        f"{tail} {head}",
        f"{text} {text}",
    ]
    variants.append(generate_text(rng, 1200))
    similarities = compute_similarities(
        spark, [(text, variant) for variant in variants], size=512
    )
    assert similarities == pytest.approx(
        [simulate_collision_rate(text, variant) for variant in variants], abs=0.08
    )
    assert similarities[0] == 1 > similarities[1] > similarities[2] > similarities[-1]


def test_similarity_is_sensitive_to_repeat_counts_and_long_text_suffixes(spark):
    rng = random.Random(2)
    prefix = generate_text(rng, 20_000)
    pairs = [
        ("ha " * 900 + "ho " * 100, "ha " * 100 + "ho " * 900),
        (f"{prefix} {generate_text(rng, 20_000)}", prefix),
    ]
    repeat_similarity, prefix_similarity = compute_similarities(spark, pairs)
    assert repeat_similarity < 0.2 and prefix_similarity < 0.5


def test_character_shingles_match_texts_without_spaces(spark):
    text = "".join(chr(0x4E00 + code) for code in range(300))
    pair = (text, text[:150] + "🙂" + text[151:])
    assert compute_similarities(spark, [pair], unit=WORD_PATTERN) == [0]
    assert compute_similarities(spark, [pair], k=3, unit=CHARACTER_PATTERN)[0] > 0.85


def test_unspaced_and_short_texts_stay_similar_after_single_character_edit(spark):
    # Synthetic texts: Han characters (unspaced and in short runs), random hex digits, and one to three words.
    han = "".join(chr(0x4E00 + code) for code in range(300))
    texts = [
        han,
        " ".join(han[i : i + 20] for i in range(0, 80, 20)),
        random.Random(3).randbytes(300).hex(),
    ]
    texts += [
        "incomprehensibilities",
        "wonderful neighbourhoods",
        "three remarkable paragraphs",
    ]
    pairs = [(text, text[:12] + "#" + text[13:]) for text in texts]
    similarities = compute_similarities(
        spark, [*pairs, *zip(texts, texts[3:] + texts[:3])], size=256
    )
    assert (
        min(similarities[:3]) > 0.8
        and min(similarities[3:6]) > 0.3
        and max(similarities[6:]) < 0.1
    )


def test_fingerprints_are_deterministic_and_content_based(spark):
    fingerprint_col = fingerprint(order_minhash("text")).alias("value")
    rows = collect_sorted_tuples(
        documents(spark, EDGE_CASE_TEXTS * 2).select("doc_id", fingerprint_col)
    )
    values = [value for _, value in rows]
    assert values[: len(EDGE_CASE_TEXTS)] == values[len(EDGE_CASE_TEXTS) :]
    assert len(set(values[:3])) == 1 and len(set(values)) == len(EDGE_CASE_TEXTS) - 2
    assert all(len(bytes.fromhex(value)) == 4 * 64 for value in values)
    assert documents(spark, []).select(order_minhash("text")).collect() == []
