from __future__ import annotations

import hashlib
import os
import random
import struct
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st
from tokenizers import Tokenizer

from shapegrid.llm import bpe, jobs, pair_index
from shapegrid.runtime import create_local_df
from tests.llm.corpora import (
    assert_equal_unordered,
    documents,
    make_edge_case_rows,
    read_rows,
)


@pytest.fixture(scope="module")
def path() -> Path:
    return Path(os.environ["TOKENIZER_DIR"], jobs.TOKENIZER_FILE)


@pytest.fixture(scope="module")
def ours(path) -> bpe.WordBpe:
    return bpe.WordBpe(path)


@pytest.fixture(scope="module")
def theirs(path) -> Tokenizer:
    return Tokenizer.from_file(str(path))


def encode_and_decode(tokenizer, texts):
    ids = [tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts]
    return [
        (len(row), struct.pack(f"<{len(row)}I", *row), tokenizer.decode(row, False))
        for row in ids
    ]


def assert_matches_reference_tokenizer(tokenizer, reference, texts):
    packed = tokenizer.encode(pa.array(texts, pa.string()))
    actual = zip(
        texts, packed.to_pylist(), tokenizer.decode(packed).to_pylist(), strict=True
    )
    assert_equal_unordered(
        actual,
        [
            (text, *result[1:])
            for text, result in zip(
                texts, encode_and_decode(reference, texts), strict=True
            )
        ],
    )


def test_repeated_characters_can_span_pair_index_batches(ours, theirs, monkeypatch):
    monkeypatch.setattr(pair_index, "_PAIRS_AT_ONCE", 3)
    assert_matches_reference_tokenizer(
        ours, theirs, ["a" * 41, "bookkeeper " + "o" * 10, "!" * 17]
    )


@given(st.lists(st.text(), max_size=5))
def test_arbitrary_text_matches_reference(ours, theirs, texts):
    assert_matches_reference_tokenizer(ours, theirs, texts)


def test_repeated_characters_special_tokens_and_unicode_match_reference(ours, theirs):
    fragments = [
        "a",
        "aa",
        "l",
        "!",
        "'s",
        "'LL",
        "’",
        "İ",
        "ΟΣ",
        "é",
        "½",
        "7",
        " ",
        "\xa0",
        "\x1c",
        "\x85",
        "\0",
    ]
    fragments += [
        "<|endoftext|>",
        "<|startoftext|>",
        "<|ENDOFTEXT|>",
        "</w>",
        "漢字",
        "😀",
    ]
    rng = random.Random(0)
    texts = ["".join(rng.choices(fragments, k=12)) for _ in range(2000)]
    texts += [
        character * count for character in "a!o." for count in (*range(1, 40), 20_001)
    ]
    texts += [
        f"a{chr(code)}b {chr(code)}" for code in (*range(0x300), *range(0x2000, 0x2030))
    ]
    assert_matches_reference_tokenizer(ours, theirs, texts)


def test_edge_case_round_trip_matches_reference(cramped, ours, theirs):
    ids, texts = zip(*make_edge_case_rows(), strict=True)
    decoded = bpe.decode(
        bpe.encode(documents(cramped, make_edge_case_rows()), ours), ours
    )
    assert_equal_unordered(
        decoded.collect(),
        [
            (doc_id, *result)
            for doc_id, result in zip(
                ids, encode_and_decode(theirs, texts), strict=True
            )
        ],
    )


def test_decode_skips_unknown_ids_and_overwrites_conflicting_column(
    spark, ours, theirs
):
    rows = [(struct.pack("<3I", 320, 4_000_000_000, 49407), 1), (None, 2)]
    decoded = bpe.decode(
        create_local_df(spark, rows, "token_ids binary, decoded int"), ours
    )
    assert [row.decoded for row in decoded.collect()] == [
        theirs.decode([320, 4_000_000_000, 49407], False),
        "",
    ]


def test_empty_table_returns_no_rows(spark):
    assert jobs.tokenize(documents(spark, [])).collect() == []


def test_rejects_unsupported_tokenizer_type(path):
    with pytest.raises(ValueError, match="word ends"):
        bpe.WordBpe(path.with_name("byte_bpe_50k.json"))


def test_token_digests_match_reference(spark, data_dir, theirs):
    ids, texts = zip(*read_rows(data_dir), strict=True)
    expected = [
        (
            doc_id,
            count,
            hashlib.sha256(packed).hexdigest(),
            hashlib.sha256(decoded.encode()).hexdigest(),
        )
        for doc_id, (count, packed, decoded) in zip(
            ids, encode_and_decode(theirs, texts), strict=True
        )
    ]
    assert_equal_unordered(
        jobs.compute_token_digests(spark, data_dir).collect(), expected
    )
