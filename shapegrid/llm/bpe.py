"""Text encoding and decoding with a word-level BPE tokenizer."""

from __future__ import annotations

import json
from collections.abc import Callable, Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
import tokenizers
from pyspark.sql import DataFrame
from pyspark.sql.types import StringType, StructField, StructType

from shapegrid.llm.batches import to_binary_column, blocks, flatten_bytes, pieces
from shapegrid.llm.corpus import texts
from shapegrid.llm.pair_index import MergeTable, PairIndex

# Bytes of a partition's text that share one pair index. A worker needs about twelve times this much memory.
BLOCK_BYTES = 3 << 20

# Latin letters and common punctuation, which are unchanged by NFC and consistent across Unicode versions.
_PLAIN_TEXT_PATTERN = r"^[!-~\x{A1}-\x{24F}\x{2010}-\x{2027}]*$"

# Byte-level vocabularies map these bytes to themselves, and the rest to characters starting at U+0100.
_PRINTABLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]


class WordBpe:
    """A byte-level BPE tokenizer with end-of-word suffixes that lowercases text and drops whitespace.

    Its ``tokenizer.json`` is read on the driver, and the lookup tables are serialized to the executors.
    """

    def __init__(self, path: str | Path) -> None:
        config = json.loads(Path(path).read_text(encoding="utf-8"))
        model = config["model"]
        normalizer_types = [
            step["type"] for step in (config["normalizer"] or {}).get("normalizers", [])
        ]
        if (
            not model.get("end_of_word_suffix")
            or normalizer_types != ["NFC", "Replace", "Lowercase"]
            or config["decoder"]
        ):
            raise ValueError(
                f"{path} is not a lower-casing BPE tokenizer with word ends"
            )
        vocab = model["vocab"]
        self.special = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }
        id_to_token = {
            token_id: token for token, token_id in (vocab | self.special).items()
        }
        self.tokens = pa.array(
            [id_to_token.get(token_id) for token_id in range(max(id_to_token) + 1)]
        )

        unprintable = sorted(set(range(256)).difference(_PRINTABLE_BYTES))
        alphabet = [
            chr(0x100 + unprintable.index(byte) if byte in unprintable else byte)
            for byte in range(256)
        ]
        self._byte_ids = np.array([vocab[char] for char in alphabet], np.int32)
        self._last_byte_ids = np.array(
            [vocab[char + model["end_of_word_suffix"]] for char in alphabet], np.int32
        )
        pairs = (
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in model["merges"]
        )
        self._merges = MergeTable(
            np.array([(vocab[a], vocab[b], vocab[a + b]) for a, b in pairs], np.int32)
        )

        pattern = config["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"]
        self._word = regex.compile(pattern)
        self._marker = regex.compile(r"(\L<markers>)", markers=list(self.special))
        empty_model_json = json.dumps(
            config | {"model": model | {"vocab": {}, "merges": []}, "added_tokens": []}
        )
        self._normalizer = tokenizers.Tokenizer.from_str(empty_model_json).normalizer
        self._splitter = tokenizers.pre_tokenizers.Split(
            tokenizers.Regex(pattern), "removed", invert=True
        )

    def encode(self, column: pa.Array) -> pa.Array:
        """Encode each text as packed token ids.

        Each distinct whitespace-delimited segment is split once, and each distinct word is merged once.
        """
        segments = pc.ascii_split_whitespace(column)
        return _convert_and_join(
            segments,
            lambda distinct: _convert_and_join(self._split(distinct), self._merge),
        )

    def decode(self, packed: pa.Array) -> pa.Array:
        """Decode each row's packed ids into space-separated vocabulary tokens, skipping unknown ids."""
        data, byte_offsets = flatten_bytes(packed)
        ids = data.view("<u4")
        tokens = self.tokens.take(pa.array(ids, mask=ids >= len(self.tokens)))
        unknown_indices = np.flatnonzero(tokens.is_null())
        token_offsets = byte_offsets // 4 - unknown_indices.searchsorted(
            byte_offsets // 4
        )
        return pc.binary_join(
            pa.LargeListArray.from_arrays(token_offsets, tokens.drop_null()), " "
        )

    def _split(self, segments: pa.Array) -> pa.ListArray:
        """Split each segment into normalized words and special tokens."""
        plain_mask = pc.match_substring_regex(segments, _PLAIN_TEXT_PATTERN)
        for special_token in self.special:
            plain_mask = pc.and_not(
                plain_mask, pc.match_substring(segments, special_token)
            )
        chunks = [pa.array([], pa.list_(pa.string()))]
        for row_slice in pieces(segments, 1 << 16):
            flagged_segments = zip(
                np.asarray(segments[row_slice]),
                np.asarray(plain_mask[row_slice]),
                strict=True,
            )
            words = [
                (
                    self._word.findall(text.lower())
                    if is_plain
                    else list(self._split_any(text))
                )
                for text, is_plain in flagged_segments
            ]
            chunks.append(pa.array(words, chunks[0].type))
        return pa.concat_arrays(chunks)

    def _split_any(self, segment: str) -> Iterator[str]:
        """Split a segment in any script using the tokenizers package, whose Unicode tables differ from Python's."""
        for part in self._marker.split(segment) if self.special else [segment]:
            if part in self.special:
                yield part
            else:
                yield from (
                    word
                    for word, _ in self._splitter.pre_tokenize_str(
                        self._normalizer.normalize_str(part)
                    )
                )

    def _merge(self, words: pa.Array) -> pa.Array:
        """Apply the BPE merges and return each word's packed token ids."""
        _release_unused_memory()
        data, offsets = flatten_bytes(words)
        symbols = self._byte_ids[data]
        symbols[offsets[1:] - 1] = self._last_byte_ids[data[offsets[1:] - 1]]
        ids, offsets = PairIndex(symbols, offsets, self._merges).merge_all()
        special_ids = pa.array(
            [token_id.to_bytes(4, "little") for token_id in self.special.values()],
            pa.binary(),
        )
        special_matches = special_ids.take(
            pc.index_in(words, pa.array(list(self.special), pa.string()))
        )
        return pc.coalesce(
            special_matches, to_binary_column(ids.astype("<u4"), 4 * offsets)
        )


def _release_unused_memory() -> None:
    """Return unused memory to the OS. Arrow and NumPy have separate allocators and cannot share freed memory."""
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def _convert_and_join(
    lists: pa.ListArray, convert: Callable[[pa.Array], pa.Array]
) -> pa.Array:
    """Convert each distinct element to bytes once, then concatenate the results for each list."""
    encoded = lists.values.dictionary_encode()
    return pc.binary_join(
        pa.ListArray.from_arrays(
            lists.offsets, convert(encoded.dictionary).take(encoded.indices)
        ),
        b"",
    )


def encode(docs: DataFrame, tokenizer: WordBpe, round_trip: bool = False) -> DataFrame:
    """Return ``doc_id, n_tokens, token_ids`` for each row, with ids packed as little-endian uint32 values.

    The ids match those of the tokenizers package without added special tokens; special tokens that appear
    in the text are recognized. ``round_trip`` also applies :func:`decode` in the same Python worker,
    which takes half the memory of using a second worker. No shuffle is required.

    Null, empty and blank texts have no tokens, and long texts and words are not truncated. Duplicate
    rows and null ids are preserved, other columns are ignored, and empty input produces no rows.
    """

    def encode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches, "text", BLOCK_BYTES):
            packed = tokenizer.encode(block["text"])
            token_counts = pc.divide(pc.binary_length(packed).cast(pa.int64()), 4)
            yield pa.record_batch(
                {
                    "doc_id": block["doc_id"],
                    "n_tokens": token_counts,
                    "token_ids": packed,
                }
            )
            _release_unused_memory()

    def encode_and_decode(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return _decode_batches(tokenizer, encode_partition(batches))

    schema = "doc_id bigint, n_tokens bigint, token_ids binary"
    if round_trip:
        return texts(docs).mapInArrow(encode_and_decode, f"{schema}, decoded string")
    return texts(docs).mapInArrow(encode_partition, schema)


def decode(encoded: DataFrame, tokenizer: WordBpe) -> DataFrame:
    """Add a ``decoded`` column to ``encoded``, replacing any existing column of that name.

    The column lists the tokens of ``token_ids`` with their end-of-word suffixes, as the tokenizers package
    does when no decoder is configured. Null and empty ids decode to an empty string.
    """
    rows = encoded.drop("decoded")
    schema = StructType([*rows.schema, StructField("decoded", StringType())])
    return rows.mapInArrow(lambda batches: _decode_batches(tokenizer, batches), schema)


def _decode_batches(
    tokenizer: WordBpe, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for block in blocks(batches, "token_ids"):
        yield block.append_column("decoded", tokenizer.decode(block["token_ids"]))
