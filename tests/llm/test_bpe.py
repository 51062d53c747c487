"""Test the backtracking BPE encoder and the decoder against the ``tokenizers`` library."""

from __future__ import annotations

import hashlib
import json
import os
import random
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from estiva.llm import bpe, queries
from estiva.llm.bpe_vocabulary import build_vocabulary
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    sample_dir,
    table,
)
from tests.support.compare import assert_same_rows, collect_rows, read_table_rows

EDGE_CASE_FRAGMENTS = [
    *" \n\t\r\x1c\x85\u00a0\u3000'sStTdm7½.é😀\u0301",
    "'re",
    "'ve",
    "'ll",
    "  ",
    "the",
    "<|endoftext|>",
]


@pytest.fixture(scope="module")
def described() -> str:
    return (Path(os.environ["TOKENIZER_DIR"]) / queries.TOKENIZER_FILE).read_text(
        "utf-8"
    )


@pytest.fixture(scope="module")
def library(described) -> Tokenizer:
    return Tokenizer.from_str(described)


@pytest.fixture(scope="module")
def vocabulary(described):
    return build_vocabulary(json.loads(described))


def encode_with_reference(
    tokenizer: Tokenizer, texts: list[str | None]
) -> list[list[int]]:
    return [
        tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
    ]


def encode_with_bpe(vocabulary, texts: list[str]) -> list[list[int]]:
    return bpe.Encoder(vocabulary).encode(pa.array(texts, pa.string())).to_pylist()


@settings(max_examples=500, deadline=None)
@given(
    st.lists(
        st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS)).map("".join),
        min_size=1,
        max_size=4,
    )
)
def test_edge_case_texts_match_reference(vocabulary, library, texts):
    assert encode_with_bpe(vocabulary, texts) == encode_with_reference(library, texts)


def test_character_classes_match_reference(vocabulary, library):
    code_points = [
        *range(0xD800),
        *range(0xE000, 0x34000),
        *range(0xE0000, 0xE0200),
        0x10FFFF,
    ]
    texts = [f"{chr(code_point)}'s" for code_point in code_points]
    expected = [
        encoding.ids
        for encoding in library.encode_batch(texts, add_special_tokens=False)
    ]
    assert [
        t
        for t, a, b in zip(texts, encode_with_bpe(vocabulary, texts), expected)
        if a != b
    ] == []


@pytest.mark.parametrize("seed", range(8))
def test_random_merges_with_unreachable_tokens(described, seed):
    """Use random merge rules so that many are preempted by higher-priority merges."""
    rng = random.Random(seed)
    config = json.loads(described)
    token_ids = {token: n for token, n in config["model"]["vocab"].items() if n < 256}
    tokens, merges = ["a", "b"], []
    while len(merges) < 40:
        left, right = rng.choices(tokens, k=2)
        if left + right not in token_ids and len(left + right) < 8:
            merges.append([left, right])
            tokens.append(left + right)
            token_ids[left + right] = len(token_ids)
    config["model"] |= {"vocab": token_ids, "merges": merges}
    config["added_tokens"] = []
    texts = ["".join(rng.choices("ab", k=rng.randint(1, 60))) for _ in range(300)]
    tokenizer = Tokenizer.from_str(json.dumps(config))
    assert encode_with_bpe(build_vocabulary(config), texts) == encode_with_reference(
        tokenizer, texts
    )


def test_edge_case_rows_round_trip(cluster, vocabulary, library, monkeypatch):
    monkeypatch.setattr(bpe, "MAX_REMEMBERED", 50)
    monkeypatch.setattr(bpe, "_BATCH_BYTES", 100)
    long_texts = [
        "a" * 100_000,
        " " * 50_000 + "x",
        "=-" * 30_000,
        generate_text(random.Random(0), 20_000),
    ]
    rows = [
        *enumerate(EDGE_CASE_TEXTS + long_texts),
        *[(None, "twice<|endoftext|>")] * 2,
    ]
    encoded_df = bpe.encode(documents(cluster, rows), vocabulary)
    expected_ids = encode_with_reference(library, [text for _, text in rows])
    assert_same_rows(
        encoded_df, [(i, ids, len(ids)) for (i, _), ids in zip(rows, expected_ids)]
    )
    assert_same_rows(
        bpe.decode(encoded_df, vocabulary), [(i, text or "") for i, text in rows]
    )


def test_decodes_arbitrary_token_ids(spark, vocabulary, library):
    rng = random.Random(1)
    sequences = [
        rng.choices([*range(100, 260), 50256, 60000], k=12) for _ in range(300)
    ]
    encoded_df = table(
        spark,
        enumerate([*sequences, None, [], [None, -1, 64]]),
        "doc_id int, ids array<int>",
    )
    expected = [
        *library.decode_batch(sequences, skip_special_tokens=False),
        "",
        "",
        "a",
    ]
    assert_same_rows(bpe.decode(encoded_df, vocabulary), enumerate(expected))


def test_empty_input(spark, vocabulary):
    assert (
        collect_rows(
            bpe.decode(bpe.encode(documents(spark, []), vocabulary), vocabulary)
        )
        == []
    )


def test_rejects_unsupported_tokenizers(described):
    with pytest.raises(ValueError, match="a normalizer"):
        build_vocabulary(json.loads(described) | {"normalizer": {"type": "NFC"}})


def test_token_digests(spark, library):
    def sha256(text: str) -> str:
        return hashlib.sha256(text.encode()).hexdigest()

    docs = read_table_rows(sample_dir(), "documents")
    expected = [
        (doc.doc_id, len(ids), sha256(",".join(map(str, ids))), sha256(doc.text))
        for doc, ids in zip(
            docs, encode_with_reference(library, [doc.text for doc in docs])
        )
    ]
    assert_same_rows(queries.token_digests(spark, sample_dir()), expected)
