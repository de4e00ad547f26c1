"""Test separator-based token counting on token files with known document lengths."""

import numpy as np
import pytest
from tokenizers import Tokenizer

from menumood.llm.token_counts import (
    count_tokens,
    summarise_by_file,
    with_doc_ids,
    write_token_files,
)
from menumood.llm.tokens import tokenizer_path
from tests.llm.samples import EDGE_CASE_ROWS, random_text
from tests.support import assert_same_rows

# Adjacent filler ids contain the separator's bytes across their boundary, to catch unaligned matches.
SEPARATOR, FILLING = 0x0102, 0x0201
# File name -> (terminated document lengths, truncated final document length, trailing bytes).
FILES = {
    "a b%20+é.bin": ([3, 0, 0, 2, 7, 100_000, 1, 8], 0, b""),
    "cut.bin": ([0, 6], 20, b"\x02"),
    "unterminated.bin": ([], 16, b""),
    "empty.bin": ([], 0, b""),
    "stray.bin": ([], 0, b"\x02"),
}


@pytest.mark.parametrize(
    ("id_type", "block_tokens"), [("<u2", 2**22), ("<u2", 8), ("<u4", 7)]
)
def test_counts_documents_across_block_boundaries(
    spark, tmp_path, id_type, block_tokens
):
    expected = []
    for name, (lengths, tail_length, trailing_bytes) in FILES.items():
        lengths, ids = [min(length, 25 * block_tokens) for length in lengths], []
        for ordinal, length in enumerate(lengths):
            expected.append((name, ordinal, len(ids), length, True))
            ids += [FILLING] * length + [SEPARATOR]
        if tail_length:
            expected.append((name, len(lengths), len(ids), tail_length, False))
        (tmp_path / name).write_bytes(
            np.array(ids + [FILLING] * tail_length, id_type).tobytes() + trailing_bytes
        )
    counts = count_tokens(spark, str(tmp_path), SEPARATOR, id_type, block_tokens)
    counts = counts.selectExpr(
        "substring_index(file, '/', -1) AS file", "* EXCEPT (file)"
    )
    assert_same_rows(counts.collect(), expected)
    assert ("cut.bin", 3, 26, 20, False) in summarise_by_file(counts).collect()


def test_empty_directory_returns_no_documents(spark, tmp_path):
    assert count_tokens(spark, str(tmp_path), SEPARATOR).collect() == []


def test_rejects_separator_out_of_range_for_id_type(spark, tmp_path):
    with pytest.raises(ValueError, match="separator"):
        count_tokens(spark, str(tmp_path), 2**16, "<u2")


@pytest.mark.parametrize(
    "rows",
    [[], [*EDGE_CASE_ROWS, (1, random_text(1, 50_000)), (2, "a <|endoftext|> b")]],
)
def test_counts_of_written_documents_match_tokenizer(spark, frame, tmp_path, rows):
    tokenizer_file = tokenizer_path("word_bpe_49k.json")
    output_dir = str(tmp_path / "tokens")
    tokenizer = Tokenizer.from_file(tokenizer_file)
    tokenizer.encode_special_tokens = True
    manifest = write_token_files(
        frame(rows), output_dir, tokenizer_file, separator=49407
    )
    counts = with_doc_ids(
        count_tokens(spark, output_dir, 49407, block_tokens=1000), manifest
    )
    expected = [
        (i, len(tokenizer.encode(t or "", add_special_tokens=False))) for i, t in rows
    ]
    assert_same_rows(counts.select("doc_id", "n_tokens").collect(), expected)
