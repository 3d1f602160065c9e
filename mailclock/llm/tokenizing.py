"""Batch tokenization with a word cache, so each distinct word is tokenized only once.

With a byte-level tokenizer, no token crosses these boundaries: before a space not followed by more
whitespace, between an ASCII letter and a punctuation mark, and after a lone line feed. A text can
therefore be split into *words* there and their ids concatenated. Other tokenizers get whole texts.
"""

from __future__ import annotations

import string
from collections.abc import Iterable

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer
from tokenizers.models import BPE
from tokenizers.pre_tokenizers import ByteLevel

from mailclock.llm.words import (
    SPACE_BYTE,
    lengths_to_offsets,
    flatten_bytes,
    to_binary_array,
    ranges,
)

# The word cache is cleared when its words exceed this many bytes.
MAX_KNOWN_BYTES = 16 << 20
_WORDS_PER_CALL = 100

_MARKS = b".,:;!?\n"
_LINE_FEED = 0x0A

# UTF-8 lead bytes of the non-ASCII whitespace characters.
_WIDE_SPACE_LEADS = b"\xc2\xe1\xe2\xe3"


def _is_byte_level(tokenizer: Tokenizer) -> bool:
    """Return whether the tokenizer uses the standard split regex and preserves the text's bytes."""
    model = tokenizer.model
    pre_tokenizer = tokenizer.pre_tokenizer
    return (
        tokenizer.normalizer is None
        and isinstance(pre_tokenizer, ByteLevel)
        and pre_tokenizer.use_regex
        and not pre_tokenizer.add_prefix_space
        and isinstance(model, BPE)
        and not (
            model.continuing_subword_prefix or model.end_of_word_suffix or model.dropout
        )
        and None not in map(tokenizer.token_to_id, ByteLevel.alphabet())
        and not any(
            token.lstrip
            or token.rstrip
            or set(token.content.encode()) & {SPACE_BYTE, *_MARKS}
            for token in tokenizer.get_added_tokens_decoder().values()
        )
    )


def _byte_mask(byte_values: Iterable[int]) -> np.ndarray:
    return np.isin(np.arange(256), list(byte_values))


class BatchTokenizer:
    """Batch equivalent of ``Tokenizer.encode(text, add_special_tokens=False)``, returning ids."""

    def __init__(self, definition: str):
        self._tokenizer = tokenizer = Tokenizer.from_str(definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        self._is_byte_level = _is_byte_level(tokenizer)

        added_tokens = {
            i: t.content.encode()
            for i, t in tokenizer.get_added_tokens_decoder().items()
        }
        tokens = {i: token for token, i in tokenizer.get_vocab().items()} | added_tokens
        self._token_bytes = np.array(
            [len(tokens.get(i, "")) for i in range(max(tokens) + 1)]
        )
        unsafe_bytes = [
            *range(SPACE_BYTE + 1),
            *_WIDE_SPACE_LEADS,
            *(token[0] for token in added_tokens.values()),
        ]
        self._opens_word = ~_byte_mask(unsafe_bytes)
        self._forget()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids and per-text offsets. Null is treated as empty."""
        texts = texts.cast(pa.binary()).fill_null(b"")
        if not self._is_byte_level:
            return self._encode_whole(texts)
        if self._known.nbytes > MAX_KNOWN_BYTES:
            self._forget()
        data, text_offsets = flatten_bytes(texts)
        word_offsets = self._cuts(data, text_offsets)

        # Cached words come first so they keep their dictionary indices and new words are appended.
        n_cached = len(self._known)
        dict_encoded = pa.concat_arrays(
            [self._known, to_binary_array(data, word_offsets)]
        ).dictionary_encode()
        self._known = dict_encoded.dictionary
        self._learn(self._known[n_cached:])

        word_indices = dict_encoded.indices.to_numpy()[n_cached:]
        lengths = np.diff(self._id_bounds).take(word_indices)
        ids = self._ids.take(ranges(self._id_bounds.take(word_indices), lengths))
        return (
            ids,
            lengths_to_offsets(lengths)[np.searchsorted(word_offsets, text_offsets)],
        )

    def _forget(self) -> None:
        self._known = pa.array([], pa.binary())
        self._ids, self._id_bounds = np.empty(0, np.uint32), np.zeros(1, np.int64)

    def _encode_whole(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        # encode_batch_fast skips offset tracking. One text per call keeps it on the task's one core.
        encode = self._tokenizer.encode_batch_fast
        ids = [np.empty(0, np.uint32)]
        for text in texts.to_pylist():
            [encoded] = encode([text.decode()], add_special_tokens=False)
            ids.append(np.array(encoded.ids, np.uint32))
        return np.concatenate(ids), np.cumsum([len(text_ids) for text_ids in ids])

    def _cuts(self, data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
        is_boundary = np.zeros(len(data) + 1, bool)
        spaces = np.flatnonzero(data[:-1] == SPACE_BYTE)
        is_boundary[spaces] = self._opens_word.take(data.take(spaces + 1))
        delimiters = np.flatnonzero(_byte_mask(_MARKS).take(data))
        is_boundary[delimiters] = _byte_mask(string.ascii_letters.encode())[
            data[delimiters - 1]
        ]
        line_feeds = delimiters[
            (data[delimiters] == _LINE_FEED) & (delimiters < len(data) - 1)
        ]
        follows_word = _byte_mask(range(SPACE_BYTE + 1, 0x80))[data[line_feeds - 1]]
        is_boundary[line_feeds + 1] = (
            follows_word & self._opens_word[data[line_feeds + 1]]
        )
        is_boundary[text_offsets] = True
        return np.flatnonzero(is_boundary)

    def _learn(self, words: pa.Array) -> None:
        """Encode new words in chunks and cache their ids, split per word by token byte length."""
        data, offsets = flatten_bytes(words)
        first_bytes = data.take(offsets[:-1])
        second_bytes = data.take(offsets[:-1] + 1, mode="clip")
        can_concat = (
            (first_bytes == SPACE_BYTE)
            & (np.diff(offsets) > 1)
            & self._opens_word.take(second_bytes)
        )
        can_concat[::_WORDS_PER_CALL] = False
        ids, _ = self._encode_whole(
            to_binary_array(data, offsets[np.append(~can_concat, True)])
        )
        ends = np.searchsorted(
            lengths_to_offsets(self._token_bytes.take(ids)), offsets[1:]
        )
        self._id_bounds = np.append(self._id_bounds, len(self._ids) + ends)
        self._ids = np.append(self._ids, ids)
