"""Batch tokenization for the toxicity tagger."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_PREFIX_LENGTHS = (7, 6, 5, 4, 3)

_IS_TOKEN_BYTE = bytes(byte > 127 or chr(byte).isalnum() for byte in range(256))

# UTF-8 prefix and byte length of each range of non-ASCII separators: Latin-1 symbols, general
# punctuation, CJK punctuation and emoji.
_SEPARATORS = ((b"\xc2", 2), (b"\xe2\x80", 3), (b"\xe3\x80", 3), (b"\xf0\x9f", 4))


def _token_byte_mask(data: bytes) -> np.ndarray:
    in_token = np.frombuffer(data.translate(_IS_TOKEN_BYTE), bool).copy()
    byte_values = np.frombuffer(data, np.uint8)
    lead_positions = np.flatnonzero(byte_values >= 0xC2)
    for prefix, length in _SEPARATORS:
        matches = lead_positions
        for offset, byte in enumerate(prefix):
            matches = matches[byte_values[matches + offset] == byte]
        np.put(in_token, matches[:, None] + np.arange(length), False, mode="clip")
    return in_token


@dataclass(frozen=True)
class Tokens:
    """The alphanumeric tokens of a batch of texts, stored in flat arrays.

    Attributes:
        words: The vocabulary of distinct lowercase tokens.
        kinds: Each token's index in `words`.
        texts: The index of the text that contains each token.
        bounds: Each token's start and exclusive end byte offsets in `data`.
        data: The UTF-8 bytes of all texts, each followed by a newline.
        text_starts: Each text's start byte offset in `data`.
    """

    words: pa.Array
    kinds: np.ndarray
    texts: np.ndarray
    bounds: np.ndarray
    data: np.ndarray
    text_starts: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Tokens":
        """Tokenize UTF-8 encoded texts, treating nulls as empty and dropping invalid bytes."""
        lines = [
            (text or b"").decode(errors="ignore").encode() for text in texts.to_pylist()
        ]
        joined = b"\n".join([*lines, b""])
        text_starts = np.cumsum([0, *(len(line) + 1 for line in lines)])
        data = np.frombuffer(joined, np.uint8)
        in_token = _token_byte_mask(joined)
        bounds = (
            np.flatnonzero(np.diff(in_token, prepend=False))
            .astype(np.int32)
            .reshape(-1, 2)
        )

        offsets = np.append(0, np.cumsum(bounds[:, 1] - bounds[:, 0])).astype(np.int32)
        raw_tokens = pa.StringArray.from_buffers(
            len(bounds), pa.py_buffer(offsets), pa.py_buffer(data[in_token])
        ).dictionary_encode()
        lowercased = pc.utf8_lower(raw_tokens.dictionary).dictionary_encode()
        word_ids = lowercased.indices.to_numpy()[raw_tokens.indices.to_numpy()]
        token_counts = np.diff(np.searchsorted(bounds[:, 0], text_starts))
        text_ids = np.repeat(np.arange(len(lines), dtype=np.int32), token_counts)
        return cls(
            lowercased.dictionary, word_ids, text_ids, bounds, data, text_starts[:-1]
        )

    @property
    def continues(self) -> np.ndarray:
        """Whether each token is in the same text as the previous token."""
        return np.diff(self.texts, prepend=np.int32(-1)) == 0

    def features(self) -> list[pa.Array]:
        """Return the words and their prefixes, longest first, so inflected forms share features."""
        lengths = pc.utf8_length(self.words)
        prefixes = (
            pc.if_else(
                pc.greater_equal(lengths, n),
                pc.utf8_slice_codeunits(self.words, 0, n),
                None,
            )
            for n in _PREFIX_LENGTHS
        )
        return [self.words, *prefixes]

    def offsets(self, token_indices: np.ndarray) -> np.ndarray:
        """Return the start and end offsets of the given tokens in their texts, in code points."""
        continuations = np.flatnonzero(self.data >> 6 == 2)
        bounds = self.bounds[token_indices]
        text_starts = self.text_starts[self.texts[token_indices], None]
        num_continuations = np.searchsorted(continuations, bounds) - np.searchsorted(
            continuations, text_starts
        )
        return bounds - text_starts - num_continuations
