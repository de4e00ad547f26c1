"""Vectorized tokenization and word shingling of text batches, operating on UTF-8 bytes.

Words and shingles are represented by 64-bit hashes. For a pair of million-word texts, the
probability of a hash collision between two different shingles is below one in a million.
"""

import string
from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from menumood.llm.arrays import (
    GOLDEN_GAMMA,
    Ragged,
    sizes_to_offsets,
    isin_sorted,
    mix64,
    concat_ranges,
    segment_positions,
)

SPACE = ord(" ")


def _make_space_table(characters: str) -> bytes:
    return bytes.maketrans(characters.encode(), b" " * len(characters))


_ASCII = [chr(code) for code in range(128)]
_WHITESPACE_TABLE = _make_space_table(string.whitespace)
_NON_ALPHA_TABLE = _make_space_table("".join(c for c in _ASCII if not c.isalpha()))
_NON_ALNUM_TABLE = _make_space_table("".join(c for c in _ASCII if not c.isalnum()))
_UNSPACED_SCRIPTS = (
    r"\p{Han}\p{Hiragana}\p{Katakana}\p{Thai}\p{Lao}\p{Khmer}\p{Myanmar}\p{Tibetan}"
)
_FULLWIDTH_PUNCTUATION = r"\x{3000}-\x{303F}！（），．：；？"


class WordSpans(NamedTuple):
    """Byte spans of words in ``data``; text ``i`` has words ``bounds[i]`` to ``bounds[i + 1]``."""

    data: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray
    bounds: np.ndarray


def tokenize_whitespace(texts: pa.Array) -> WordSpans:
    """Split texts on ASCII whitespace, preserving case and punctuation."""
    return _find_word_spans(*_translate_and_concat(texts, _WHITESPACE_TABLE))


def tokenize_normalized(texts: pa.Array, digits: bool = True) -> WordSpans:
    """Split texts into lowercase words, dropping ASCII, Latin-1 and typographic punctuation."""
    table = _NON_ALNUM_TABLE if digits else _NON_ALPHA_TABLE
    data, text_offsets = _translate_and_concat(pc.utf8_lower(texts), table)
    # In UTF-8, U+0080 to U+00BF start with C2, and U+2000 to U+203F with E2 80.
    latin1_idx = np.flatnonzero(data == 0xC2)
    punct_idx = np.flatnonzero(data == 0xE2)
    punct_idx = punct_idx[data[punct_idx + 1] == 0x80]
    data[
        np.concatenate(
            [latin1_idx, latin1_idx + 1, punct_idx, punct_idx + 1, punct_idx + 2]
        )
    ] = SPACE
    return _find_word_spans(data, text_offsets)


def segment_unspaced_scripts(texts: pa.Array) -> pa.Array:
    """Split scripts that are written without spaces into one word per character."""
    if not pc.any(
        pc.match_substring_regex(
            texts, f"[{_UNSPACED_SCRIPTS}{_FULLWIDTH_PUNCTUATION}]"
        )
    ).as_py():
        return texts
    return pc.replace_substring_regex(
        texts, f"[{_FULLWIDTH_PUNCTUATION}]|([{_UNSPACED_SCRIPTS}])", r" \1 "
    )


def _translate_and_concat(
    texts: pa.Array, table: bytes
) -> tuple[np.ndarray, np.ndarray]:
    """Concatenate the translated texts, each prefixed by a space, and return them with offsets.

    The buffer is padded so that an 8-byte read from any position in a text stays in bounds.
    """
    encoded = texts.cast(pa.large_binary())
    joined = bytearray(b" ").join([b"", *encoded.to_pylist(), b" " * 8])
    text_offsets = sizes_to_offsets(pc.binary_length(encoded).to_numpy() + 1)
    return np.frombuffer(joined.translate(table), np.uint8), text_offsets


def _find_word_spans(data: np.ndarray, text_offsets: np.ndarray) -> WordSpans:
    is_word_byte = data != SPACE
    edges = np.flatnonzero(is_word_byte[1:] != is_word_byte[:-1])
    starts = edges[::2] + 1
    return WordSpans(
        data, starts, edges[1::2] - edges[::2], np.searchsorted(starts, text_offsets)
    )


def get_word_bytes(
    words: WordSpans, indices: np.ndarray | slice = slice(None)
) -> Ragged:
    """Return the bytes of the words at ``indices``."""
    lengths = words.lengths[indices]
    return Ragged(
        words.data[concat_ranges(words.starts[indices], lengths)],
        sizes_to_offsets(lengths),
    )


def read_uint64_prefixes(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Read up to eight bytes from each start offset as a single uint64."""
    unaligned = np.ndarray(len(data) - 7, "<u8", data, strides=(1,))
    return unaligned[starts] << (64 - 8 * np.minimum(lengths, 8)).astype(np.uint64)


def hash_words(words: WordSpans) -> np.ndarray:
    """Hash each word in full by summing the hashes of its 8-byte chunks, salted by offset."""
    hashes = mix64(read_uint64_prefixes(words.data, words.starts, words.lengths))
    long_word_idx = np.flatnonzero(words.lengths > 8)
    extra_chunk_counts = (words.lengths[long_word_idx] - 1) // 8
    word_idx = np.repeat(long_word_idx, extra_chunk_counts)
    offsets = 8 * (segment_positions(extra_chunk_counts) + 1)
    starts = words.starts[word_idx] + offsets
    lengths = words.lengths[word_idx] - offsets
    extra_chunks = read_uint64_prefixes(words.data, starts, lengths)
    np.add.at(
        hashes, word_idx, mix64(extra_chunks + offsets.astype(np.uint64) * GOLDEN_GAMMA)
    )
    return mix64(hashes + words.lengths.astype(np.uint64))


def build_shingles(words: WordSpans, width: int) -> Ragged:
    """Hash each text's ``width``-word shingles, in order; a shorter, non-empty text yields one."""
    word_counts = np.diff(words.bounds)
    # Zero-pad each text so that shingles do not cross text boundaries.
    padded_offsets = sizes_to_offsets(word_counts + width - 1)
    padded_hashes = np.zeros(padded_offsets[-1] + width, np.uint64)
    padded_hashes[concat_ranges(padded_offsets[:-1], word_counts)] = hash_words(words)
    shingles = np.zeros(padded_offsets[-1], np.uint64)
    for offset in range(width):
        shingles *= GOLDEN_GAMMA
        shingles += padded_hashes[offset : offset + len(shingles)]
    shingle_counts = np.maximum(word_counts - width + 1, np.minimum(word_counts, 1))
    return Ragged(
        mix64(shingles[concat_ranges(padded_offsets[:-1], shingle_counts)]),
        sizes_to_offsets(shingle_counts),
    )


def sorted_unique_per_row(rows: Ragged) -> Ragged:
    """Deduplicate the values of each row and sort them in ascending order."""
    sorted_rows = Ragged(rows.values.copy(), rows.bounds)
    non_empty_idx = np.flatnonzero(rows.sizes())
    for index in non_empty_idx:
        sorted_rows.row(index).sort()
    is_first = np.ones(len(sorted_rows.values), bool)
    is_first[1:] = sorted_rows.values[1:] != sorted_rows.values[:-1]
    is_first[rows.bounds[non_empty_idx]] = True
    unique_idx = np.flatnonzero(is_first)
    return Ragged(
        sorted_rows.values[unique_idx], np.searchsorted(unique_idx, rows.bounds)
    )


class WordCache:
    """Memoizes ``compute`` per distinct word, since most words in a corpus recur.

    ``compute`` maps the bytes of a batch of words to one row of values each. The cache is cleared
    once it exceeds ``max_bytes``.
    """

    def __init__(
        self,
        compute: Callable[[Ragged], Ragged],
        dtype: type,
        max_bytes: int = 64 * 2**20,
    ):
        self._compute = compute
        self._dtype = dtype
        self._limit = max_bytes
        self._forget()

    def _forget(self) -> None:
        self._hashes, self._rows = np.empty(0, np.uint64), np.empty(0, np.int32)
        self._known = Ragged(np.empty(0, self._dtype), np.zeros(1, np.int64))

    def __call__(self, words: WordSpans) -> Ragged:
        """Return one row of values per word, computing only the cache misses."""
        if (
            sum(array.nbytes for array in (self._hashes, self._rows, *self._known))
            > self._limit
        ):
            self._forget()
        codes, hashes = pd.factorize(hash_words(words), sort=True)
        miss_idx = np.flatnonzero(~isin_sorted(self._hashes, hashes))
        if len(miss_idx):
            word_idx_by_code = np.empty(len(hashes), np.int64)
            word_idx_by_code[codes] = np.arange(len(codes))
            self._remember(
                hashes[miss_idx],
                self._compute(get_word_bytes(words, word_idx_by_code[miss_idx])),
            )
        return self._known.take(self._rows[np.searchsorted(self._hashes, hashes)]).take(
            codes
        )

    def _remember(self, hashes: np.ndarray, rows: Ragged) -> None:
        insert_idx = np.searchsorted(self._hashes, hashes)
        self._rows = np.insert(
            self._rows, insert_idx, len(self._rows) + np.arange(len(hashes))
        )
        self._hashes = np.insert(self._hashes, insert_idx, hashes)
        # Resize in place to avoid a second copy of the cached data.
        for cached, new_values in zip(
            self._known, (rows.values, self._known.bounds[-1] + rows.bounds[1:])
        ):
            old_size = len(cached)
            cached.resize(old_size + len(new_values), refcheck=False)
            cached[old_size:] = new_values
