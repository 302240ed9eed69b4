"""Tests that packed sequences round-trip to the token IDs produced by the tokenizer."""

import os
import random
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from loanloom.llm import tokenizing
from loanloom.llm.packing import ID_TYPE, assemble_sequences, pack_documents
from loanloom.llm.queries import TOKENIZER_FILE, default_tokenizer_path
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    assign_random_ids,
    generate_words,
)
from tests.support import get_executed_plan

END, PAD = 1, 70_000
FRAGMENTS = [
    " ",
    " ",
    "  ",
    "\n",
    "\t",
    "\r",
    "\u00a0",
    "\u0085",
    "\u2003",
    "\x1c",
    "\0",
    "'s",
    "'ll",
    "'",
    "a",
    "The",
]
FRAGMENTS += [
    "é",
    "à",
    "ж",
    "漢",
    "😀",
    "12",
    ".",
    "!?",
    "<|endoftext|>",
    "<|",
    "internationalisation" * 3,
]


def read_tokenizer_definition(filename: str) -> str:
    return Path(os.environ["TOKENIZER_DIR"], filename).read_text(encoding="utf-8")


@pytest.mark.parametrize("name", [TOKENIZER_FILE, "word_bpe_49k.json"])
def test_cached_fragment_encoding_matches_full_text_tokenization(monkeypatch, name):
    monkeypatch.setattr(tokenizing, "_N_SLOTS", 256)
    monkeypatch.setattr(tokenizing, "_POOL_IDS", 30_000)
    rng = random.Random(0)
    tokenizer = Tokenizer.from_str(read_tokenizer_definition(name))
    encode = tokenizing.encoder_for.__wrapped__(read_tokenizer_definition(name))
    for n_texts in (1, 200, 200, 200, 600, 200):
        texts = [
            "",
            *(
                "".join(rng.choices(FRAGMENTS, k=rng.randrange(40)))
                for _ in range(n_texts - 1)
            ),
        ]
        token_ids, offsets = encode(pa.array(texts))
        expected = [
            encoding.ids
            for encoding in tokenizer.encode_batch(texts, add_special_tokens=False)
        ]
        assert [
            token_ids[start:end].tolist() for start, end in pairwise(offsets)
        ] == expected


def test_packing_fills_sequences_and_stores_each_document_once_contiguously(spark):
    rng = random.Random(1)
    tokenizer = Tokenizer.from_str(read_tokenizer_definition(TOKENIZER_FILE))
    rows = assign_random_ids(
        rng,
        [
            *EDGE_CASE_TEXTS,
            *(" ".join(generate_words(rng, length)) for length in (*range(40), 20_000)),
        ],
    )
    rows += [rows[-2], (None, "no id"), (rows[-3][0], "another text under a used id")]
    segments_df = pack_documents(
        documents(spark, rows), default_tokenizer_path(), END, sequence_tokens=64
    )
    sequences = sorted(
        assemble_sequences(segments_df, PAD, sequence_tokens=64).collect()
    )

    assert "Exchange hashpartitioning" not in get_executed_plan(segments_df)
    assert [sequence.sequence_id for sequence in sequences] == list(
        range(len(sequences))
    )
    assert {sequence.n_tokens for sequence in sequences[:-1]} == {64}
    unpacked = []
    for sequence in sequences:
        token_ids, offset = np.frombuffer(sequence.ids, ID_TYPE).tolist(), 0
        for segment in sequence.boundaries:
            if segment.start == 0:
                unpacked.append((segment.doc_id, []))
            assert (segment.offset, segment.doc_id, segment.start) == (
                offset,
                unpacked[-1][0],
                len(unpacked[-1][1]),
            )
            unpacked[-1][1].extend(token_ids[offset : offset + segment.length])
            offset += segment.length
        assert token_ids[offset:] == [PAD] * (64 - sequence.n_tokens)
    expected = [
        (doc_id, [*tokenizer.encode(text or "", add_special_tokens=False).ids, END])
        for doc_id, text in rows
    ]
    assert sorted(unpacked, key=repr) == sorted(expected, key=repr)
    token_counts = (
        segments_df.filter("start = 0").select("doc_id", "doc_tokens").collect()
    )
    assert sorted(map(tuple, token_counts), key=repr) == sorted(
        ((doc_id, len(token_ids)) for doc_id, token_ids in expected), key=repr
    )


def test_empty_input_produces_no_sequences(spark):
    assert assemble_sequences(
        pack_documents(documents(spark, []), default_tokenizer_path(), END), PAD
    ).isEmpty()
