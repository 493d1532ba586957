"""Token alignment between two tokenizers, for cross-tokenizer distillation or vocabulary replacement.

Token boundaries shared by both tokenizers split a text into *groups*. A *link* is an A token and a B
token whose byte spans overlap. Corpus-wide link counts show which token ids correspond to each other.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shapegrid.functions.arrow import Columns
from shapegrid.llm.batches import to_binary_column, blocks, flatten_bytes, pieces
from shapegrid.llm.corpus import stage, texts
from shapegrid.llm.diagonals import (
    A_ENDS,
    B_ENDS,
    BOTH_END,
    align,
    linked_token_indices,
)
from shapegrid.llm.token_streams import LoadedTokenizer, TokenizerFile
from shapegrid.operators.skew import join_skewed
from shapegrid.runtime import (
    StrategyThresholds,
    collect_if_small,
    release,
    override_conf,
)

# Bytes of text encoded per block. Larger blocks have a higher share of repeated words.
_BLOCK_BYTES = 3 << 20
# Bytes of text aligned, or of packed ids scored, per step. Each token needs several 64-bit values at this point.
_STEP_BYTES = 1 << 19
_BYTES_PER_COUNT = 24

_COUNT_COLUMNS = ["n_a", "n_b", "n_groups", "n_links"]
_COUNTS_SCHEMA = ", ".join(f"{name} bigint" for name in ["doc_id", *_COUNT_COLUMNS])


def align_tokens(
    docs: DataFrame, tokenizer_a: TokenizerFile, tokenizer_b: TokenizerFile
) -> DataFrame:
    """Return ``doc_id, n_a, n_b, n_groups, n_links, a_ids, b_ids, moves`` for each row, without a shuffle.

    Both tokenizers encode the text with a leading space and treat special tokens as plain text.
    Ids are packed as the narrowest little-endian integers that fit the vocabulary, and ``moves``
    has one byte per link (see :mod:`shapegrid.llm.diagonals`).

    A text has no tokens if it is null or empty, or if either tokenization does not reproduce its bytes.
    Long texts are not truncated. Duplicate rows and null ids are preserved, other columns are ignored,
    and empty input produces no rows.
    """

    def align_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        loaded_tokenizers = None
        for block in blocks(batches, "text", _BLOCK_BYTES):
            loaded_tokenizers = loaded_tokenizers or (
                tokenizer_a.load(),
                tokenizer_b.load(),
            )
            yield from _align_block(block, *loaded_tokenizers)
            pa.default_memory_pool().release_unused()

    return texts(docs).mapInArrow(
        align_partition, f"{_COUNTS_SCHEMA}, a_ids binary, b_ids binary, moves binary"
    )


def count_links(aligned: DataFrame) -> DataFrame:
    """Count the links between each pair of token ids, returning ``a_id, b_id, links, is_best``.

    ``is_best`` marks the most frequently linked A id for each B id, including ties. Links are pre-aggregated
    map-side, so a hot pair costs one row per block, and the vocabulary size bounds the rows per B id.
    """

    def pre_aggregate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches, "a_ids", _STEP_BYTES):
            yield pa.record_batch(
                pc.value_counts(_AlignmentBlock.of(block).pairs()).flatten(),
                names=["pair", "links"],
            )

    partial_counts = aligned.select(*_AlignmentBlock.COLUMNS).mapInArrow(
        pre_aggregate, "pair bigint, links bigint"
    )
    totals = partial_counts.groupBy("pair").agg(F.sum("links").alias("links"))
    unpacked = totals.selectExpr(
        "int(shiftright(pair, 32)) AS a_id", f"int(pair % {1 << 32}) AS b_id", "links"
    )
    return unpacked.selectExpr(
        "*", "links = max(links) OVER (PARTITION BY b_id) AS is_best"
    )


def score_alignments(aligned: DataFrame) -> DataFrame:
    """Return each row's id and counts, its agreement with corpus-wide link counts, and its formatted ``groups``.

    ``n_best`` counts the links that :func:`count_links` marks as best, and ``count_sum`` sums the
    corpus-wide counts of all links; duplicate rows count each time. ``groups`` has the form ``a1,a2|b1;a3|b2,b3``.
    A text without tokens gets zeros and an empty string.

    The alignments are staged once and read twice. The highest counts are broadcast, up to the broadcast
    threshold, so only the links of rarer pairs need a join.
    """
    spark = aligned.sparkSession
    with override_conf(spark, {"spark.sql.parquet.compression.codec": "zstd"}):
        rows = stage(aligned.withColumn("row", F.monotonically_increasing_id()))
    counts = stage(
        count_links(rows).selectExpr(
            "shiftleft(bigint(a_id), 32) + b_id AS pair", "links", "is_best"
        )
    )
    if (local_counts := collect_if_small(counts, _BYTES_PER_COUNT)) is not None:
        broadcast_counts = spark.sparkContext.broadcast(local_counts)
        rows = rows.selectExpr("*", "0L AS rare_best", "0L AS rare_sum")
    else:
        top_counts = counts.orderBy(F.desc("links"), "pair").limit(
            StrategyThresholds.of(spark).broadcast_bytes // _BYTES_PER_COUNT
        )
        broadcast_counts = spark.sparkContext.broadcast(top_counts.toArrow())
        rows = rows.join(
            _score_rare_links(rows, counts, broadcast_counts), "row", "left"
        ).fillna(0, ["rare_best", "rare_sum"])
    release(counts)

    def score_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pair_index = pd.Index(broadcast_counts.value["pair"].to_numpy())
        # Missing pairs get index -1, which selects the appended zero.
        is_best, link_counts = (
            np.append(broadcast_counts.value[name].to_numpy(), 0)
            for name in ("is_best", "links")
        )
        for block in blocks(batches, "a_ids", _STEP_BYTES):
            alignments = _AlignmentBlock.of(block)
            indices = pair_index.get_indexer(alignments.pairs())
            offsets = _bounds(block["n_links"])
            columns = {name: block[name] for name in ["doc_id", *_COUNT_COLUMNS]}
            columns["n_best"] = (
                _sums(is_best[indices], offsets) + block["rare_best"].to_numpy()
            )
            columns["count_sum"] = (
                _sums(link_counts[indices], offsets) + block["rare_sum"].to_numpy()
            )
            columns["groups"] = alignments.spelled(
                _bounds(block["n_a"]) + _bounds(block["n_b"])
            )
            yield pa.record_batch(columns)

    return rows.mapInArrow(
        score_partition,
        f"{_COUNTS_SCHEMA}, n_best bigint, count_sum bigint, groups string",
    )


def _score_rare_links(
    rows: DataFrame, counts: DataFrame, broadcast_counts: Broadcast
) -> DataFrame:
    """Return ``row, rare_best, rare_sum``, aggregated over links whose pair is not in ``broadcast_counts``."""

    def extract_rare_links(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        pair_index = pd.Index(broadcast_counts.value["pair"].to_numpy())
        for block in blocks(batches, "a_ids", _STEP_BYTES):
            pairs = _AlignmentBlock.of(block).pairs()
            row_ids = np.repeat(block["row"].to_numpy(), block["n_links"].to_numpy())
            yield pa.record_batch({"row": row_ids, "pair": pairs}).filter(
                pair_index.get_indexer(pairs) < 0
            )

    rare_links = stage(rows.mapInArrow(extract_rare_links, "row bigint, pair bigint"))
    links_by_row = join_skewed(rare_links, counts, ["pair"], spread_by="row").groupBy(
        "row"
    )
    scores = stage(
        links_by_row.agg(
            F.count_if("is_best").alias("rare_best"), F.sum("links").alias("rare_sum")
        )
    )
    release(rare_links)
    return scores


def _align_block(
    block: pa.RecordBatch, tokenizer_a: LoadedTokenizer, tokenizer_b: LoadedTokenizer
) -> Iterator[pa.RecordBatch]:
    prefixed_texts = pc.binary_join_element_wise(
        b" ", block["text"].cast(pa.binary()), b""
    )
    encodings = [
        tokenizer.tokens(prefixed_texts) for tokenizer in (tokenizer_a, tokenizer_b)
    ]
    for row_slice in pieces(prefixed_texts, _STEP_BYTES):
        aligned = _align_texts(
            block["text"][row_slice],
            [ids[row_slice] for ids in encodings],
            tokenizer_a,
            tokenizer_b,
        )
        yield pa.record_batch({"doc_id": block["doc_id"][row_slice], **aligned})


def _align_texts(
    column: pa.Array,
    encodings: list[pa.ListArray],
    tokenizer_a: LoadedTokenizer,
    tokenizer_b: LoadedTokenizer,
) -> Columns:
    is_alignable = pc.and_(
        pc.greater(pc.binary_length(column), 0),
        pc.and_(*(ids.is_valid() for ids in encodings)),
    )
    a_ids, b_ids = (ids.filter(is_alignable).flatten().to_numpy() for ids in encodings)
    n_a, n_b = (
        pc.if_else(is_alignable, ids.value_lengths(), 0).cast(pa.int64())
        for ids in encodings
    )

    moves = align(
        np.cumsum(tokenizer_a.sizes[a_ids]), np.cumsum(tokenizer_b.sizes[b_ids])
    )
    link_offsets = np.append(0, np.flatnonzero(moves != B_ENDS) + 1)[_bounds(n_a)]
    n_links = np.diff(link_offsets)
    return {
        "n_a": n_a,
        "n_b": n_b,
        "n_groups": n_a.to_numpy() + n_b.to_numpy() - n_links,
        "n_links": n_links,
        "a_ids": _pack_token_ids(a_ids, n_a, len(tokenizer_a.sizes)),
        "b_ids": _pack_token_ids(b_ids, n_b, len(tokenizer_b.sizes)),
        "moves": to_binary_column(moves, link_offsets),
    }


@dataclass(frozen=True)
class _AlignmentBlock:
    """The alignments of a block of rows, concatenated into flat arrays."""

    COLUMNS = ("n_a", "n_b", "a_ids", "b_ids", "moves")

    a_ids: np.ndarray
    b_ids: np.ndarray
    moves: np.ndarray

    @classmethod
    def of(cls, block: pa.RecordBatch) -> _AlignmentBlock:
        a_ids = _unpack_token_ids(block["a_ids"], block["n_a"])
        b_ids = _unpack_token_ids(block["b_ids"], block["n_b"])
        return cls(a_ids, b_ids, flatten_bytes(block["moves"])[0])

    def pairs(self) -> np.ndarray:
        """Pack each link into an int64, with the A id in the high 32 bits and the B id in the low 32 bits."""
        return (
            self.a_ids[linked_token_indices(self.moves, A_ENDS)] << 32
            | self.b_ids[linked_token_indices(self.moves, B_ENDS)]
        )

    def spelled(self, token_offsets: np.ndarray) -> pa.Array:
        """Format each text's groups as a string, using a lookup table of every id and delimiter combination."""
        a_ends_group, b_ends_group = (
            self.moves[self.moves != other] == BOTH_END for other in (B_ENDS, A_ENDS)
        )
        group_sizes = np.column_stack(
            [
                np.diff(np.flatnonzero(mask), prepend=-1)
                for mask in (a_ends_group, b_ends_group)
            ]
        )
        is_a = np.repeat(np.tile([True, False], len(group_sizes)), group_sizes.ravel())
        ids = pa.array(
            np.arange(1 + max(self.a_ids.max(initial=0), self.b_ids.max(initial=0)))
        ).cast(pa.string())
        indices = np.empty(len(is_a), np.int64)
        indices[is_a], indices[~is_a] = (
            self.a_ids + len(ids) * a_ends_group,
            self.b_ids + 2 * len(ids) * b_ends_group,
        )
        lookup = pa.concat_arrays(
            [pc.binary_join_element_wise(ids, delimiter, "") for delimiter in ",|;"]
        )
        data, offsets = flatten_bytes(lookup.take(indices))
        return pc.ascii_rtrim(
            to_binary_column(data, offsets[token_offsets]).view(pa.string()), ";"
        )


def _pack_token_ids(ids: np.ndarray, counts: pa.Array, vocab_size: int) -> pa.Array:
    width = np.min_scalar_type(vocab_size - 1).itemsize
    return to_binary_column(ids.astype(f"<u{width}"), width * _bounds(counts))


def _unpack_token_ids(packed: pa.Array, counts: pa.Array) -> np.ndarray:
    data = flatten_bytes(packed)[0]
    n_tokens = pc.sum(counts).as_py()
    return data.view(f"<u{len(data) // n_tokens if n_tokens else 1}").astype(np.int64)


def _bounds(counts: pa.Array) -> np.ndarray:
    return np.append(0, np.cumsum(counts.to_numpy()))


def _sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    return np.diff(np.append(0, np.cumsum(values))[offsets])
