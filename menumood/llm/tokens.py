"""Encode text to token ids using a tokenizer file from the ``tokenizers`` library."""

import itertools
import os
from collections.abc import Callable
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from menumood.llm.arrays import Ragged, sizes_to_offsets, concat_ragged
from menumood.llm.corpus import per_worker
from menumood.llm.words import WordCache, tokenize_whitespace

_WORDS_PER_CALL = 1000
_WHITESPACE_PROBE_TEXT = " It's  one\tline,\nand (then) 2 more: é 漢字 .\r\n"


def tokenizer_path(file_name: str) -> str:
    """Resolve ``file_name`` against the directory in the ``TOKENIZER_DIR`` environment variable."""
    if "TOKENIZER_DIR" not in os.environ:
        raise RuntimeError(f"set TOKENIZER_DIR to the folder that holds {file_name}")
    return os.path.join(os.environ["TOKENIZER_DIR"], file_name)


class Encoder:
    """Encode text to token ids without adding special tokens, truncating or padding.

    A tokenizer that discards whitespace encodes each word independently, so its results are cached
    per word and it is called only on cache misses. With ``literal_specials``, special tokens that
    appear in the input are encoded as ordinary text instead of as their special token ids.
    """

    def __init__(self, tokenizer_json: str, literal_specials: bool = False):
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._tokenizer.encode_special_tokens = literal_specials
        per_word_ids = itertools.chain.from_iterable(
            map(self._ids, _WHITESPACE_PROBE_TEXT.split())
        )
        self._by_word = self._ids(_WHITESPACE_PROBE_TEXT) == list(per_word_ids)
        min_dtype = np.min_scalar_type(max(self._tokenizer.get_vocab().values()))
        self._memo = WordCache(self._word_ids, min_dtype)

    def __call__(self, texts: pa.Array) -> Ragged:
        """Return the token ids of each text."""
        if not self._by_word:
            ids = [np.array(self._ids(text), np.uint32) for text in texts.to_pylist()]
            return Ragged(
                np.concatenate(ids), sizes_to_offsets([len(row) for row in ids])
            )
        words = tokenize_whitespace(texts)
        ids = self._memo(words)
        return Ragged(ids.values.astype(np.uint32), ids.bounds[words.bounds])

    def _ids(self, text: str) -> list[int]:
        return self._tokenizer.encode(text, add_special_tokens=False).ids

    def _word_ids(self, word_bytes: Ragged) -> Ragged:
        words = word_bytes.to_binary().cast(pa.string()).to_pylist()
        parts = []
        for start in range(0, len(words), _WORDS_PER_CALL):
            batch = words[start : start + _WORDS_PER_CALL]
            encoding = self._tokenizer.encode(
                batch, is_pretokenized=True, add_special_tokens=False
            )
            offsets = np.searchsorted(encoding.word_ids, np.arange(len(batch) + 1))
            parts.append(Ragged(np.array(encoding.ids, np.uint32), offsets))
        return concat_ragged(parts)


def broadcast_encoder(
    spark: SparkSession, tokenizer_file: str, literal_specials: bool = False
) -> Callable[[], Encoder]:
    """Return a function tasks call to get the ``Encoder``. Only the driver needs the file."""
    return per_worker(
        spark, Encoder, Path(tokenizer_file).read_text("utf-8"), literal_specials
    )


def append_separator(ids: Ragged, separator: int) -> Ragged:
    """Append the ``separator`` token id to each row."""
    values = np.insert(ids.values, ids.bounds[1:], separator)
    return Ragged(values, ids.bounds + np.arange(len(ids.bounds)))
