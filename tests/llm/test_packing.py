"""Tests for tokenization against the reference tokenizer, and for sequence packing round trips."""

import random
import zlib
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from menumood.llm import queries
from menumood.llm.packing import pack_documents, assemble_sequences
from menumood.llm.tokens import Encoder, tokenizer_path
from tests.llm.samples import EDGE_CASE_ROWS, random_text
from tests.support import assert_same_rows

WORD_BPE = queries.PACKING_TOKENIZER


def reference_token_ids(texts, name=WORD_BPE):
    tokenizer = Tokenizer.from_file(tokenizer_path(name))
    return [
        tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
    ]


def decode_token_ids(data):
    return np.frombuffer(data, "<u4").tolist()


@pytest.mark.parametrize("name", [WORD_BPE, "byte_bpe_50k.json"])
def test_encoder_matches_reference_tokenizer(name, given):
    rng = random.Random(8)
    fragments = [
        *"asJΣİß1.,!''   \t\n\x0b\x1c\0\u00a0\u2003\u030c\u0301漢🌮",
        "'ll",
        "<|endoftext|>",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(30))) for _ in range(3000)]
    texts += [row["text"] for row in given("documents")[:100]]
    encoder = Encoder(Path(tokenizer_path(name)).read_text("utf-8"))
    for batch in (texts[:500], [" "], texts):
        ids = encoder(pa.array(batch))
        assert [ids.row(i).tolist() for i in range(len(batch))] == reference_token_ids(
            batch, name
        )


def test_sample_documents_fill_all_sequences_except_last(spark, small_dir, given):
    docs = given("documents", small_dir)
    tokens_by_doc = {
        d["doc_id"]: [*token_ids, 2]
        for d, token_ids in zip(docs, reference_token_ids(d["text"] for d in docs))
    }
    chunks = (
        queries.packed_documents(spark, small_dir)
        .orderBy("sequence_id", "offset")
        .collect()
    )
    global_offset = 0
    packed_counts = dict.fromkeys(tokens_by_doc, 0)
    for chunk in chunks:
        token_ids = tokens_by_doc[chunk.doc_id]
        assert (chunk.sequence_id, chunk.offset) == divmod(global_offset, 4096)
        assert 0 < chunk.length <= 4096 - chunk.offset
        assert (chunk.start, chunk.doc_tokens) == (
            packed_counts[chunk.doc_id],
            len(token_ids),
        )
        assert chunk.ids_crc32 == zlib.crc32(
            np.array(token_ids[chunk.start :][: chunk.length], "<u4")
        )
        global_offset, packed_counts[chunk.doc_id] = (
            global_offset + chunk.length,
            chunk.start + chunk.length,
        )
    assert packed_counts == {
        doc_id: len(token_ids) for doc_id, token_ids in tokens_by_doc.items()
    }


def test_edge_case_rows_round_trip_through_padded_sequences(frame):
    rows = [
        (1, random_text(1, 20_000)),
        *EDGE_CASE_ROWS,
        *((i, random_text(i, i)) for i in range(2, 40)),
    ]
    chunks_df = pack_documents(
        frame(rows), tokenizer_path(WORD_BPE), separator=49407, sequence_length=64
    )
    sequences = sorted(
        assemble_sequences(chunks_df, padding=70_000, sequence_length=64).collect()
    )
    restored = []
    for sequence in sequences:
        ids = decode_token_ids(sequence.ids)
        assert ids[sequence.n_tokens :] == [70_000] * (64 - sequence.n_tokens)
        for offset, length, doc_id, start in sequence.boundaries:
            if start == 0:
                restored.append((doc_id, []))
            restored[-1][1].extend(ids[offset : offset + length])
    assert {sequence.n_tokens for sequence in sequences[:-1]} == {64}
    expected = zip(rows, reference_token_ids(text for _, text in rows))
    assert_same_rows(
        restored, [(doc_id, [*ids, 49407]) for (doc_id, _), ids in expected]
    )


def test_empty_input_returns_no_chunks(frame):
    assert (
        pack_documents(frame([]), tokenizer_path(WORD_BPE), separator=2).collect() == []
    )
