from __future__ import annotations

import hashlib
import os
import random
import re
from bisect import bisect_left
from collections import Counter, defaultdict
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from shapegrid.llm import jobs
from shapegrid.llm.alignment import align_tokens, count_links, score_alignments
from shapegrid.llm.diagonals import A_ENDS, B_ENDS, align, linked_token_indices
from shapegrid.llm.token_streams import LoadedTokenizer, TokenizerFile
from tests.llm.corpora import (
    assert_equal_unordered,
    documents,
    make_edge_case_rows,
    read_rows,
)

TEXT_FRAGMENTS = [
    " ",
    " ",
    "  ",
    "\n",
    "\t",
    "\r\n",
    "\xa0",
    "　",
    "\x85",
    "\0",
    "'s",
    "the",
    "ing",
    "É",
    "😀",
    "語",
    "12",
    ".",
]
TEXT_FRAGMENTS += ["<|endoftext|>", "<s>", "<unk>", "<0x41>"]


@pytest.fixture(scope="module")
def paths():
    return [
        str(Path(os.environ["TOKENIZER_DIR"], name))
        for name in jobs.ALIGNED_TOKENIZER_FILES
    ]


@pytest.fixture(scope="module")
def files(paths):
    return [TokenizerFile.read(path) for path in paths]


def tokenize_full_texts(texts, paths):
    """For each text, yield a list of ``(token_id, end_offset)`` pairs per tokenizer."""
    a_tokenizer = Tokenizer.from_file(paths[0])
    b_tokenizer = sentencepiece.SentencePieceProcessor(model_file=paths[1])
    a_tokenizer.encode_special_tokens = True
    for text in texts:
        a_encoding, b_ids = a_tokenizer.encode(
            f" {text}", add_special_tokens=False
        ), b_tokenizer.encode(text or "")
        b_token_bytes = [
            (
                bytes([int(piece[1:-1], 16)])
                if re.fullmatch("<0x..>", piece)
                else piece.replace("▁", " ").encode()
            )
            for piece in map(b_tokenizer.id_to_piece, b_ids)
        ]
        if text and b"".join(b_token_bytes) == f" {text}".encode():
            sides = (a_encoding.ids, a_encoding.tokens), (b_ids, b_token_bytes)
            yield [
                list(zip(ids, accumulate(map(len, tokens)), strict=True))
                for ids, tokens in sides
            ]
        else:
            yield [], []


def align_tokens_by_bytes(a_ends, b_ends):
    """Return the index pairs of tokens whose byte ranges overlap."""
    return sorted(
        {
            (bisect_left(a_ends, end), bisect_left(b_ends, end))
            for end in [*a_ends, *b_ends]
        }
    )


def reference_alignment(rows, paths):
    alignments = []
    counts = Counter()
    max_counts = defaultdict(int)
    for a, b in tokenize_full_texts([text for _, text in rows], paths):
        a_ends, b_ends = ([end for _, end in side] for side in (a, b))
        shared_boundaries = sorted(set(a_ends) & set(b_ends))
        groups = [([], []) for _ in shared_boundaries]
        for side, tokens in enumerate((a, b)):
            for token_id, end in tokens:
                groups[bisect_left(shared_boundaries, end)][side].append(str(token_id))
        links = [(a[i][0], b[j][0]) for i, j in align_tokens_by_bytes(a_ends, b_ends)]
        serialized = ";".join("|".join(map(",".join, group)) for group in groups)
        alignments.append(
            ((len(a), len(b), len(shared_boundaries), len(links)), links, serialized)
        )
        counts.update(links)
    for (_, b_id), count in counts.items():
        max_counts[b_id] = max(max_counts[b_id], count)
    return [
        (
            doc_id,
            *sizes,
            sum(counts[link] == max_counts[link[1]] for link in links),
            sum(map(counts.get, links)),
            serialized,
        )
        for (doc_id, _), (sizes, links, serialized) in zip(
            rows, alignments, strict=True
        )
    ]


@settings(max_examples=300)
@given(
    st.lists(
        st.tuples(st.sampled_from(["a", "b", "ab", "a b"]), st.integers(1, 150)),
        max_size=12,
    )
)
def test_align_matches_byte_overlap_reference(runs):
    boundaries = [
        sides for pattern, repeats in runs for sides in pattern.split() * repeats
    ] + ["ab"]
    a_ends, b_ends = (
        [end for end, sides in enumerate(boundaries, 1) if side in sides]
        for side in "ab"
    )
    moves = align(np.array(a_ends), np.array(b_ends))
    links = zip(
        linked_token_indices(moves, A_ENDS).tolist(),
        linked_token_indices(moves, B_ENDS).tolist(),
        strict=True,
    )
    assert list(links) == align_tokens_by_bytes(a_ends, b_ends)


@pytest.mark.parametrize("session", ["spark", "cramped"])
def test_edge_case_texts_match_reference_with_and_without_broadcast(
    request, session, paths, files
):
    rng = random.Random(0)
    rows = [
        (n, "".join(rng.choices(TEXT_FRAGMENTS, k=rng.randint(1, 25))))
        for n in range(1500)
    ]
    rows += [
        (2000, "not spelled ▁ out"),
        (2001, " "),
        (2002, "a" * 20_001),
        (2003, "end "),
        *make_edge_case_rows(),
    ]
    scored = score_alignments(
        align_tokens(documents(request.getfixturevalue(session), rows), *files)
    )
    assert_equal_unordered(scored.collect(), reference_alignment(rows, paths))


def test_tied_links_are_all_marked_best(spark, files):
    # Byte-level BPE encodes this character and its leading space as two tokens; SentencePiece uses one.
    counts = count_links(
        align_tokens(documents(spark, [(1, "в"), (2, "в")]), *files)
    ).collect()
    assert [(row.links, row.is_best) for row in counts] == [(2, True)] * 2 and counts[
        0
    ].b_id == counts[1].b_id


def test_texts_are_not_split_when_vocabulary_has_multiword_tokens():
    tokenizer = LoadedTokenizer(
        lambda texts: [[0] if text == "of the" else [1] for text in texts],
        [b" of the", b" of"],
    )
    assert tokenizer.tokens(pa.array([b" of the", b" of", b" the"])).to_pylist() == [
        [0],
        [1],
        None,
    ]


def test_handles_empty_table_and_null_text(spark, files):
    assert score_alignments(align_tokens(documents(spark, []), *files)).collect() == []
    (row,) = score_alignments(
        align_tokens(documents(spark, [(1, None)]), *files)
    ).collect()
    assert tuple(row) == (1, 0, 0, 0, 0, 0, 0, "")


def test_alignment_job_matches_reference(spark, data_dir, paths):
    expected = reference_alignment(read_rows(data_dir), paths)
    expected_hashed = [
        (*row[:-1], hashlib.sha256(row[-1].encode()).hexdigest() if row[-1] else "")
        for row in expected
    ]
    assert_equal_unordered(
        jobs.report_tokenizer_alignment(spark, data_dir).collect(), expected_hashed
    )


def test_alignment_job_returns_empty_checksum_for_text_without_tokens(spark, tmp_path):
    documents(spark, [(1, None), (2, ""), (3, "▁"), (4, "a")]).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    actual = jobs.report_tokenizer_alignment(spark, str(tmp_path)).collect()
    assert {row.doc_id: len(row.groups_sha256) for row in actual} == {
        1: 0,
        2: 0,
        3: 0,
        4: 64,
    }
