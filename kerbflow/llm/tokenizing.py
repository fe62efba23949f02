"""Batch encoding of texts to token ids, using a tokenizer file from the ``tokenizers`` library."""

from __future__ import annotations

import re
import string
from collections.abc import Callable, Iterable
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from kerbflow.llm.batches import to_binary_array, flatten_bytes, lengths_to_offsets

_REMEMBERED_PIECES = 600_000
_ENCODE_BATCH_SIZE = 2000
# Latin and Cyrillic words, which the byte-level pre-tokenizer does not split.
_PLAIN_WORD = r"\A ?[A-Za-zÀ-ÖØ-öø-ɏА-я]+\z"
# The byte-level alphabet: printable bytes map to themselves, and the rest map to code points from U+0100.
_UNPRINTABLE = [
    byte for byte in range(256) if byte == ord(" ") or not chr(byte).isprintable()
]
_BYTE_TO_CODE_POINT = [
    0x100 + _UNPRINTABLE.index(byte) if byte in _UNPRINTABLE else byte
    for byte in range(256)
]


def _byte_mask(byte_values: Iterable[int]) -> np.ndarray:
    return np.isin(np.arange(256), list(byte_values))


_ASCII_LETTER = _byte_mask(byte for byte in range(128) if chr(byte).isalpha())
# Continuation bytes of the letters whose UTF-8 encoding starts with 0xC3.
_ACCENTED_LETTER = _byte_mask(
    byte for byte in range(0x80, 0xC0) if chr(byte + 0x40).isalpha()
)
# Second-to-last UTF-8 bytes of the non-ASCII whitespace characters.
_MULTIBYTE_SPACE_MASK = _byte_mask([0x80, 0x81, 0x9A, 0xC2])


class TextEncoder:
    """Batch encoder that exactly matches ``Tokenizer.encode(text, add_special_tokens=False)``, without truncation.

    A byte-level tokenizer never merges across word boundaries, so texts are split there and only pieces
    missing from the cache are sent to the library. Other tokenizers encode whole texts.
    """

    def __init__(self, tokenizer_json: str) -> None:
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._cuts_at_words = _cuts_at_words(self._tokenizer)
        added_token_chars = "".join(
            token.content
            for token in self._tokenizer.get_added_tokens_decoder().values()
        )
        self._stops = _byte_mask(
            ord(char) for char in string.punctuation if char not in added_token_chars
        ).tobytes()
        self._pieces = pa.array([], pa.binary())
        self._ids = np.zeros(0, np.uint32)
        self._offsets = np.zeros(1, np.int64)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids and per-text offsets. The last offset is the total token count."""
        if not self._cuts_at_words:
            return _encode_in_batches(self._encode_texts, texts)
        data, offsets = flatten_bytes(texts)
        boundaries = _find_word_boundaries(data, offsets, self._stops)
        cache_indices = self._learn(to_binary_array(data, boundaries))
        starts = self._offsets[cache_indices]
        lengths = self._offsets[cache_indices + 1] - starts
        output_offsets = lengths_to_offsets(lengths)
        gather_indices = np.repeat(starts - output_offsets[:-1], lengths)
        gather_indices += np.arange(len(gather_indices))
        return (
            self._ids[gather_indices],
            output_offsets[np.searchsorted(boundaries, offsets)],
        )

    def _learn(self, pieces: pa.Array) -> np.ndarray:
        """Encode and cache any new pieces, then return the cache index of every piece."""
        if (
            len(self._pieces) > _REMEMBERED_PIECES
            or len(self._ids) > 16 * _REMEMBERED_PIECES
        ):
            # Evict the newest entries, since the pieces seen first tend to be the most frequent.
            num_retained = min(
                _REMEMBERED_PIECES // 2,
                np.searchsorted(self._offsets, 8 * _REMEMBERED_PIECES) - 1,
            )
            self._pieces, self._offsets = (
                self._pieces[:num_retained],
                self._offsets[: num_retained + 1],
            )
            self._ids = self._ids[: self._offsets[-1]]
        dict_encoded = pieces.dictionary_encode()
        cache_hits = pc.index_in(self._pieces, dict_encoded.dictionary)
        cache_indices = np.full(len(dict_encoded.dictionary), -1)
        cache_indices[cache_hits.drop_null()] = np.flatnonzero(cache_hits.is_valid())
        new_pieces = dict_encoded.dictionary.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._pieces) + np.arange(
            len(new_pieces)
        )

        token_ids, offsets = _encode_in_batches(
            self._encode_pieces, new_pieces.cast(pa.string())
        )
        self._offsets = np.concatenate([self._offsets, offsets[1:] + len(self._ids)])
        self._pieces, self._ids = pa.concat_arrays(
            [self._pieces, new_pieces]
        ), np.concatenate([self._ids, token_ids])
        return cache_indices[dict_encoded.indices]

    def _encode_texts(self, texts: pa.Array) -> list[list[int]]:
        # Avoid encode_batch, which would start one thread per CPU core in every task.
        return [
            self._tokenizer.encode(text, add_special_tokens=False).ids
            for text in texts.to_pylist()
        ]

    def _encode_pieces(self, pieces: pa.Array) -> list[list[int]]:
        """Encode pieces, passing plain words directly to the tokenizer model at a fifth of the full pipeline's cost."""
        plain_mask = pc.match_substring_regex(pieces, _PLAIN_WORD)
        fallback_ids = iter(self._encode_texts(pieces.filter(pc.invert(plain_mask))))
        tokenize = self._tokenizer.model.tokenize
        return [
            (
                [
                    token.id
                    for token in tokenize(
                        piece.decode("latin-1").translate(_BYTE_TO_CODE_POINT)
                    )
                ]
                if is_plain
                else next(fallback_ids)
            )
            for piece, is_plain in zip(
                np.asarray(pieces.cast(pa.binary())), np.asarray(plain_mask)
            )
        ]


def _encode_in_batches(
    encode: Callable[[pa.Array], list[list[int]]], texts: pa.Array
) -> tuple[np.ndarray, np.ndarray]:
    token_ids, lengths = [np.zeros(0, np.uint32)], []
    for start in range(0, len(texts), _ENCODE_BATCH_SIZE):
        encoded = encode(texts[start : start + _ENCODE_BATCH_SIZE])
        token_ids.append(np.fromiter(chain.from_iterable(encoded), np.uint32))
        lengths += map(len, encoded)
    return np.concatenate(token_ids), lengths_to_offsets(lengths)


def _cuts_at_words(tokenizer: Tokenizer) -> bool:
    pre_tokenizer = tokenizer.pre_tokenizer
    if (
        tokenizer.normalizer
        or not isinstance(pre_tokenizer, ByteLevel)
        or pre_tokenizer.add_prefix_space
    ):
        return False
    added_tokens = tokenizer.get_added_tokens_decoder().values()
    any_context_sensitive = any(
        token.lstrip or token.rstrip or token.single_word for token in added_tokens
    )
    all_unsplittable = all(
        re.fullmatch(r"<\S+>", token.content) for token in added_tokens
    )
    return pre_tokenizer.use_regex and all_unsplittable and not any_context_sensitive


def _find_word_boundaries(
    data: np.ndarray, offsets: np.ndarray, punctuation_mask: bytes
) -> np.ndarray:
    """Return the sorted byte positions that no token can span, including the text ``offsets``.

    A boundary falls before a space or line feed that is not preceded by whitespace, and between a Latin
    letter and a character in ``punctuation_mask``.
    """
    is_boundary = np.zeros(len(data) + 1, bool)
    spaces = np.flatnonzero((data[2:] == ord(" ")) | (data[2:] == ord("\n"))) + 2
    prev_bytes = data[spaces - 1]
    is_boundary[spaces] = (prev_bytes > ord(" ")) & (
        (prev_bytes < 0x80) | ~_MULTIBYTE_SPACE_MASK[data[spaces - 2]]
    )
    punctuation = (
        np.flatnonzero(
            np.frombuffer(data[2:].tobytes().translate(punctuation_mask), bool)
        )
        + 2
    )
    prev_bytes = data[punctuation - 1]
    is_boundary[punctuation] = _ASCII_LETTER[prev_bytes] | (
        (data[punctuation - 2] == 0xC3) & _ACCENTED_LETTER[prev_bytes]
    )
    is_boundary[offsets] = True
    return np.flatnonzero(is_boundary)
