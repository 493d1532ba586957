"""Lossless tokenization of text with a byte-level or SentencePiece tokenizer."""

from __future__ import annotations

import os
from collections.abc import Callable
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
import tokenizers

from shapegrid.llm.batches import to_binary_column, flatten_bytes, pieces

EncodeFn = Callable[[list[str]], list[list[int]]]

# Batch sizes: each tokenizer call has a fixed overhead, but also uses far more memory than its input text.
_WORDS_PER_STRING = 128
_BYTES_PER_CALL = 1 << 17


@dataclass(frozen=True)
class TokenizerFile:
    """A serialized tokenizer: either a byte-level ``tokenizers`` JSON file or a SentencePiece model.

    The content is shipped with the tasks, so executors do not need access to the file.
    """

    content: bytes
    byte_level: bool

    @classmethod
    def read(cls, path: str | Path) -> TokenizerFile:
        return cls(Path(path).read_bytes(), Path(path).suffix == ".json")

    def load(self) -> LoadedTokenizer:
        return LoadedTokenizer(
            *(
                _load_byte_level_tokenizer
                if self.byte_level
                else _load_sentencepiece_tokenizer
            )(self.content)
        )


class LoadedTokenizer:
    """A loaded tokenizer. ``encode`` prepends a space to each text, and ``token_bytes`` maps token ids to bytes."""

    def __init__(self, encode: EncodeFn, token_bytes: list[bytes]) -> None:
        self._encode = encode
        self._spellings = pa.array(token_bytes, pa.binary())
        data, offsets = flatten_bytes(self._spellings)
        self.sizes = np.diff(offsets)
        self._stays_within_words = np.isin(
            _find_word_boundaries(data, offsets), offsets
        ).all()

    def tokens(self, prefixed_texts: pa.Array) -> pa.ListArray:
        """Return the token ids of space-prefixed binary texts, or null where the ids do not decode to the input.

        Each distinct word is encoded only once, unless the vocabulary has a token that spans a word boundary.
        """
        if not self._stays_within_words:
            return self._checked(prefixed_texts)
        data, offsets = flatten_bytes(prefixed_texts)
        word_offsets = _find_word_boundaries(data, offsets)
        words = to_binary_column(data, word_offsets).dictionary_encode()
        word_tokens = self._of_words(words.dictionary).take(words.indices)
        text_offsets = word_offsets.searchsorted(offsets)
        is_lossy = np.logical_or.reduceat(
            word_tokens.is_null().to_numpy(zero_copy_only=False), text_offsets[:-1]
        )
        return pa.ListArray.from_arrays(
            word_tokens.offsets.take(text_offsets),
            word_tokens.values,
            mask=pa.array(is_lossy),
        )

    def _of_words(self, words: pa.Array) -> pa.ListArray:
        """Encode words in concatenated batches, falling back to one at a time if the round trip fails."""
        data, offsets = flatten_bytes(words)
        is_boundary = (
            _may_follow_whitespace(data, offsets)
            | (np.arange(len(offsets)) % _WORDS_PER_STRING == 0)
            | (offsets == len(data))
        )
        ids = self._unchecked(to_binary_column(data, offsets[is_boundary])).flatten()
        if not np.array_equal(flatten_bytes(self._spellings.take(ids))[0], data):
            return self._checked(words)
        return pa.ListArray.from_arrays(
            np.cumsum(self.sizes[ids.to_numpy()]).searchsorted(offsets, "right"), ids
        )

    def _checked(self, prefixed_texts: pa.Array) -> pa.ListArray:
        ids = self._unchecked(prefixed_texts)
        decoded = pc.binary_join(
            pa.ListArray.from_arrays(ids.offsets, self._spellings.take(ids.values)), b""
        )
        return pc.if_else(pc.equal(decoded, prefixed_texts), ids, None)

    def _unchecked(self, prefixed_texts: pa.Array) -> pa.ListArray:
        texts = pc.utf8_slice_codeunits(prefixed_texts.cast(pa.string()), 1)
        encoded_batches = (
            self._encode(texts[rows].to_pylist())
            for rows in pieces(texts, _BYTES_PER_CALL)
        )
        return pa.concat_arrays(
            [pa.array(ids, pa.list_(pa.int32())) for ids in encoded_batches]
        )


def _find_word_boundaries(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the offsets of the texts and of each space that follows non-whitespace and does not end a text."""
    spaces = np.flatnonzero(data == ord(" "))
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[spaces[~_may_follow_whitespace(data, spaces)]] = True
    is_boundary[offsets - 1] = False
    is_boundary[offsets] = True
    return np.flatnonzero(is_boundary)


def _may_follow_whitespace(data: np.ndarray, positions: np.ndarray) -> np.ndarray:
    """Return whether the character before each position may be whitespace, based on its last two bytes."""
    last, second_last = (
        data.take(positions - lag, mode="clip").astype(np.int32) for lag in (1, 2)
    )
    whitespace_suffixes = [
        int.from_bytes(chr(code).encode()[-2:])
        for code in range(0x80, 0x3001)
        if chr(code).isspace()
    ]
    return (last <= ord(" ")) | np.isin(
        second_last << 8 | last, whitespace_suffixes, kind="table"
    )


def _load_byte_level_tokenizer(content: bytes) -> tuple[EncodeFn, list[bytes]]:
    # A task has only one core, and each extra tokenizer thread would use additional memory.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = tokenizers.Tokenizer.from_buffer(content)
    tokenizer.encode_special_tokens = True
    tokenizer.no_truncation()
    tokenizer.no_padding()

    # Printable bytes map to themselves; the rest map to consecutive code points starting at U+0100.
    alphabet = set(map(ord, tokenizers.pre_tokenizers.ByteLevel.alphabet()))
    byte_decoder = dict(enumerate(sorted(set(range(256)) - alphabet), 256))
    vocab = (
        tokenizer.id_to_token(token_id)
        for token_id in range(tokenizer.get_vocab_size())
    )

    def encode(texts: list[str]) -> list[list[int]]:
        encoded = tokenizer.encode_batch_fast(
            [f" {text}" for text in texts], add_special_tokens=False
        )
        return [encoding.ids for encoding in encoded]

    return encode, [
        token.translate(byte_decoder).encode("latin-1", "replace") for token in vocab
    ]


def _load_sentencepiece_tokenizer(content: bytes) -> tuple[EncodeFn, list[bytes]]:
    model = sentencepiece.SentencePieceProcessor(model_proto=content)

    def get_token_bytes(token_id: int) -> bytes:
        piece = model.id_to_piece(token_id)
        return (
            bytes.fromhex(piece[3:5])
            if model.is_byte(token_id)
            else piece.replace("▁", " ").encode()
        )

    return lambda texts: model.encode(texts, num_threads=1), [
        get_token_bytes(token_id) for token_id in range(len(model))
    ]
