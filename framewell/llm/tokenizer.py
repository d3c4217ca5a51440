"""A word-level BPE tokenizer that encodes each word independently.

The tokenizer drops whitespace and never merges across it, so a text's token IDs are the
concatenation of its words' IDs, and each distinct word only needs to be encoded once.
"""

import json
import os
import string
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from framewell.operators.batches import split_texts_by_size

# Token IDs are packed into bytes as little-endian unsigned 32-bit integers.
ID_TYPE = np.dtype("<u4")

TEXT_BYTES_PER_BATCH = 8 << 20

# Splitting and merging need dozens of times their input size in memory, so use smaller batches.
_WORK_BYTES_PER_BATCH = 1 << 19

_DEFAULT_FILE = "word_bpe_49k.json"
_PROBE_TEXT = "  It's a PLAIN Ünïcödé text,\n\tof 42 words... or so!"

# Character classes: whitespace, letters, and punctuation that always starts a token after a letter.
_SPACE, _LETTER, _MARK, _OTHER = range(4)
_CHAR_CLASSES = (string.whitespace, string.ascii_letters, ".,;:!?#$%&*)")
_BYTE_TO_CHAR_CLASS = bytes(
    next(
        (
            char_class
            for char_class, chars in enumerate(_CHAR_CLASSES)
            if chr(byte) in chars
        ),
        _OTHER,
    )
    for byte in range(256)
)

# In UTF-8, non-ASCII Latin-1 letters are this lead byte plus any continuation byte, except × and ÷.
_LATIN_LEAD, _LATIN_SIGNS = 0xC3, (0x97, 0xB7)
_PLAIN_WORD_PATTERN = r"^(?:[A-Za-z]|\xC3[\x80-\x96\x98-\xB6\xB8-\xBF]){1,40}$"

# Byte-level vocabularies map non-printable bytes to characters starting at U+0100.
_NON_PRINTABLE_BYTES = [*range(33), *range(127, 161), 173]
_BYTE_TO_UNICODE = [
    chr(256 + _NON_PRINTABLE_BYTES.index(b) if b in _NON_PRINTABLE_BYTES else b)
    for b in range(256)
]

_NO_MERGE = 2**30


def _to_binary_array(
    data: np.ndarray | bytearray | pa.Buffer, offsets: np.ndarray
) -> pa.Array:
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def _compute_offsets(values: pa.Array) -> np.ndarray:
    return np.append(0, np.cumsum(pc.binary_length(values).to_numpy()))


def split_words(texts: pa.Array) -> pa.ListArray:
    """Split UTF-8 texts on ASCII whitespace and between a Latin-1 letter and a punctuation mark.

    The tokenizer also splits at these boundaries, regardless of its Unicode version. A null text
    produces no words.
    """
    raw_texts = [text or b"" for text in texts.to_pylist()]
    joined = bytearray(b" ").join([b"", *raw_texts, b""])
    data, classes = (
        np.frombuffer(b, np.uint8)
        for b in (joined, joined.translate(_BYTE_TO_CHAR_CLASS))
    )
    continuations = np.flatnonzero(data == _LATIN_LEAD) + 1
    classes[continuations[~np.isin(data[continuations], _LATIN_SIGNS)]] = _LETTER

    prev_classes, classes = classes[:-1], classes[1:]
    in_word = classes != _SPACE
    is_punct_boundary = (classes == _MARK) & (prev_classes == _LETTER)
    starts = np.flatnonzero(in_word & (prev_classes == _SPACE) | is_punct_boundary)
    ends = np.flatnonzero(~in_word & (prev_classes != _SPACE) | is_punct_boundary)
    word_bytes = joined.translate(None, string.whitespace.encode())
    words = _to_binary_array(word_bytes, np.append(0, np.cumsum(ends - starts)))
    text_offsets = np.searchsorted(
        starts, np.cumsum([0, *(len(text) + 1 for text in raw_texts)])
    )
    return pa.ListArray.from_arrays(text_offsets.astype(np.int32), words)


class WordEncoder:
    """Batch encoder from UTF-8 words or texts to packed token IDs.

    Nearly all words are short runs of Latin-1 letters that only need lowercasing, so their merges
    are vectorized. Other words fall back to the tokenizers library, one at a time.
    """

    def __init__(self, tokenizer_json: str) -> None:
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()

        model = json.loads(tokenizer_json)["model"]
        vocab = model["vocab"]
        suffix = model["end_of_word_suffix"] or ""
        self._inner, self._final = (
            np.array([vocab[byte + end] for byte in _BYTE_TO_UNICODE], np.int32)
            for end in ("", suffix)
        )
        pairs = (
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in model["merges"]
        )
        left, right, self._merged = np.array(
            [(vocab[a], vocab[b], vocab[a + b]) for a, b in pairs]
        ).T
        self._pairs, self._rank_of_pair = np.unique(
            left << 32 | right, return_index=True
        )

    def _ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        pairs = pa.array(left.astype(np.int64) << 32 | right).dictionary_encode()
        distinct_pairs = pairs.dictionary.to_numpy()
        idx = np.searchsorted(self._pairs[:-1], distinct_pairs)
        ranks = np.where(
            self._pairs[idx] == distinct_pairs, self._rank_of_pair[idx], _NO_MERGE
        )
        return ranks.astype(np.int32)[pairs.indices.to_numpy()]

    def _merge(self, words: pa.Array) -> pa.Array:
        """Merge the leftmost highest-priority pair in each word until no BPE merges apply."""
        offsets = _compute_offsets(words)
        data = np.frombuffer(words.buffers()[2], np.uint8, offsets[-1])
        symbols = self._inner[data]
        last_positions = offsets[1:] - 1
        symbols[last_positions] = self._final[data[last_positions]]

        # No merge starts with an end-of-word symbol, so merges never cross word boundaries.
        ranks = self._ranks(symbols, np.roll(symbols, -1))
        positions = np.arange(len(data), dtype=np.int32)
        lengths = np.diff(offsets)
        keep_mask = np.ones(len(data), bool)
        while len(lengths):
            sort_keys = ranks.astype(np.int64) << 32 | np.arange(len(ranks))
            best_rank, idx = np.divmod(
                np.minimum.reduceat(sort_keys, np.cumsum(lengths) - lengths), 1 << 32
            )
            can_merge = best_rank < _NO_MERGE
            merged = self._merged[best_rank[can_merge]]
            idx = idx[can_merge]
            symbols[positions[idx]], keep_mask[positions[idx + 1]] = merged, False
            ranks[idx] = self._ranks(
                merged, symbols[positions.take(idx + 2, mode="wrap")]
            )
            ranks[idx - 1] = self._ranks(symbols[positions[idx - 1]], merged)
            is_active = np.repeat(can_merge, lengths)
            is_active[idx + 1] = False
            ranks = ranks[is_active]
            positions = positions[is_active]
            lengths = lengths[can_merge] - 1
        id_offsets = np.append(0, np.cumsum(keep_mask))[offsets] * ID_TYPE.itemsize
        return _to_binary_array(symbols[keep_mask].astype(ID_TYPE), id_offsets)

    def encode_alone(self, word: bytes) -> bytes:
        """Encode a single word or text with the tokenizers library."""
        encoding = self._tokenizer.encode(
            word.decode(errors="replace"), add_special_tokens=False
        )
        return np.array(encoding.ids, ID_TYPE).tobytes()

    def encode_words(self, words: pa.Array) -> pa.Array:
        """Encode words produced by `split_words`."""
        is_plain = pc.match_substring_regex(words, _PLAIN_WORD_PATTERN).to_numpy(False)
        plain_words = words.filter(is_plain).cast(pa.string())
        plain_ids = map(
            self._merge,
            map(pc.utf8_lower, split_texts_by_size(plain_words, _WORK_BYTES_PER_BATCH)),
        )
        fallback_ids = pa.array(
            map(self.encode_alone, words.filter(~is_plain).to_pylist()), pa.binary()
        )
        indices = (
            np.where(
                is_plain, np.cumsum(is_plain), len(plain_words) + np.cumsum(~is_plain)
            )
            - 1
        )
        return pa.concat_arrays([*plain_ids, fallback_ids]).take(indices)

    def encode(self, texts: pa.Array) -> pa.Array:
        """Encode full texts, processing each distinct word once. A null text produces no IDs."""
        words = pa.concat_arrays(
            map(split_words, split_texts_by_size(texts, _WORK_BYTES_PER_BATCH))
        )
        dict_encoded = words.values.dictionary_encode()
        ids = self.encode_words(dict_encoded.dictionary).take(dict_encoded.indices)
        word_starts = np.frombuffer(ids.buffers()[1], np.int32, len(ids) + 1)
        return _to_binary_array(ids.buffers()[2], word_starts[words.offsets.to_numpy()])


def read_tokenizer(path: str | None = None) -> str:
    """Read the definition of a tokenizer, by default `word_bpe_49k.json` in `$TOKENIZER_DIR`.

    Tasks are sent the definition, so executors do not need the file. Only a lower-casing BPE that
    marks word ends and drops white space can be applied word by word; any other is refused.
    """
    file = Path(path) if path else Path(os.environ["TOKENIZER_DIR"], _DEFAULT_FILE)
    tokenizer_json = file.read_text("utf-8")
    if json.loads(tokenizer_json)["model"].get("end_of_word_suffix"):
        encoder = WordEncoder(tokenizer_json)
        (probe_ids,) = encoder.encode(pa.array([_PROBE_TEXT.encode()])).to_pylist()
        if probe_ids == encoder.encode_alone(_PROBE_TEXT.encode()):
            return tokenizer_json
    raise ValueError(f"{file} cannot be applied word by word")
