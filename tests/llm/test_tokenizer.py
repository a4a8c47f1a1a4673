import json
import random
from pathlib import Path

import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from tests.llm.corpus import EDGE_CASE_TEXTS, encode_with_library, generate_text
from threadtone.llm import tokenizer
from threadtone.llm.tokenizer import CachingEncoder, resolve_tokenizer_path

TOKENIZER_FILES = ["byte_bpe_50k.json", "word_bpe_49k.json"]
WHITE_SPACE = [chr(code) for code in range(0x3001) if chr(code).isspace()] + ["᠎", "​"]
FRAGMENTS = [
    *"   \n\n..,,'aAsté9!<|>€Σİ汉🙂",
    "́",
    "̸",
    "'ll",
    "'re",
    "word",
    "<|endoftext|>",
]


def load_encoder(name):
    return CachingEncoder(
        Path(resolve_tokenizer_path(name)).read_text(encoding="utf-8"), end_id=7
    )


@pytest.mark.parametrize("name", TOKENIZER_FILES)
def test_caching_encoder_matches_reference_tokenizer(name):
    rng = random.Random(1)
    texts = [
        "".join(rng.choices(FRAGMENTS * 4 + WHITE_SPACE, k=rng.randrange(12)))
        for _ in range(6000)
    ]
    texts += [text or "" for text in EDGE_CASE_TEXTS]
    encoder = load_encoder(name)
    batch = pa.array(texts)
    actual = (
        encoder.encode(batch[:2500]).to_pylist()
        + encoder.encode(batch[2500:]).to_pylist()
    )
    assert actual == encode_with_library(name, texts, 7)
    assert encoder.encode(pa.array(["", ""])).to_pylist() == [[7], [7]]


def test_cache_eviction_does_not_change_token_ids(monkeypatch):
    monkeypatch.setattr(tokenizer, "_CACHE_BYTES", 3000)
    rng = random.Random(2)
    encoder = load_encoder(TOKENIZER_FILES[0])
    texts = [generate_text(rng, 200) for _ in range(20)]
    assert [
        encoder.encode(pa.array([text]))[0].as_py() for text in texts
    ] == encode_with_library(TOKENIZER_FILES[0], texts, 7)


def test_unrecognized_config_falls_back_to_whole_text_encoding():
    config = json.loads(
        Path(resolve_tokenizer_path(TOKENIZER_FILES[0])).read_text(encoding="utf-8")
    )
    config["pre_tokenizer"]["add_prefix_space"] = True
    text = "first line.\nsecond, line"
    expected = (
        Tokenizer.from_str(json.dumps(config))
        .encode(text, add_special_tokens=False)
        .ids
    )
    assert CachingEncoder(json.dumps(config), 7).encode(
        pa.array([text])
    ).to_pylist() == [[*expected, 7]]
