"""Packed sequences: an exact round trip through their pieces, and little padding."""

import os
import zlib
from collections import defaultdict

import numpy as np
import pytest
from corpus_rows import frame, odd_texts
from tokenizers import Tokenizer

from cargolens.llm import packing
from cargolens.llm.tokens import encoder


@pytest.fixture(scope="module")
def vocabulary_dir():
    return os.environ["TOKENIZER_DIR"]


def test_encoder_equals_the_tokenizer_file(vocabulary_dir):
    exact = Tokenizer.from_file(os.path.join(vocabulary_dir, "byte_bpe_50k.json"))
    texts = [t or "" for _, t in odd_texts()]
    texts += ["it's  two\n\n lines ", "<|endoftext|> x", "é\xa0½ 'S", "\r\n\t", "a b " * 40_000, "tail ", " head", "x\x85y"]
    for text in texts:
        assert encoder(vocabulary_dir).encode(text).tolist() == exact.encode(text, add_special_tokens=False).ids


def test_round_trip(spark, vocabulary_dir):
    rows = [(n, text) for n, (_, text) in enumerate(odd_texts())]
    length = 64
    pieces = packing.pack(frame(spark, rows).repartition(5), vocabulary_dir, length, open_windows=3).collect()
    by_doc, by_sequence = defaultdict(list), defaultdict(list)
    for p in pieces:
        assert len(p.ids) == 4 * p.length and zlib.crc32(p.ids) == p.ids_crc32
        by_doc[p.doc_id].append(p)
        by_sequence[p.sequence_id].append(p)
    for doc_id, text in rows:
        parts = sorted(by_doc[doc_id], key=lambda p: p.start)
        ids = np.frombuffer(b"".join(p.ids for p in parts), "<u4").tolist()
        assert ids == [*encoder(vocabulary_dir).encode(text).tolist(), 0]
        assert {p.doc_tokens for p in parts} == {len(ids)}
        assert [p.start for p in parts] == np.cumsum([0, *[p.length for p in parts[:-1]]]).tolist()
    fills = []
    for parts in by_sequence.values():
        parts.sort(key=lambda p: p.offset)
        assert [p.offset for p in parts] == np.cumsum([0, *[p.length for p in parts[:-1]]]).tolist()
        fills.append(sum(p.length for p in parts))
    assert max(fills) <= length and sum(f < length for f in fills) <= 1


def test_missing_ids_repeated_rows_and_no_rows(spark, vocabulary_dir):
    docs = frame(spark, [(None, "some text"), (2**60 + 1, "some text"), (2**60 + 1, "some text"), (None, None)])
    pieces = packing.pack(docs, vocabulary_dir).collect()
    assert sorted((str(p.doc_id), p.doc_tokens) for p in pieces) == [
        (str(2**60 + 1), 3), (str(2**60 + 1), 3), ("None", 1), ("None", 3),
    ]
    assert packing.pack(frame(spark, []), vocabulary_dir).count() == 0
