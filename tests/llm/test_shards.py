"""Shards in training order: the permutation, and an exact round trip."""

import os
import zlib

import numpy as np
from corpus_rows import frame, odd_texts

from cargolens.llm import shards
from cargolens.llm.tokens import encoder


def test_slots_are_a_keyed_permutation():
    for total in (1, 2, 3, 17, 64, 1000, 4097):
        slots = shards.permuted(np.arange(total), total)
        assert sorted(slots.tolist()) == list(range(total))
    assert (shards.permuted(np.arange(1000), 1000, key=1) != shards.permuted(np.arange(1000), 1000, key=2)).any()


def test_round_trip(spark, scratch_dir):
    vocabulary_dir = os.environ["TOKENIZER_DIR"]
    rows = odd_texts()
    docs = frame(spark, rows).coalesce(1)
    length, per_shard = 32, 50
    folder = f"{scratch_dir}/shards"
    index = shards.write_shards(docs, folder, vocabulary_dir, length, per_shard).collect()
    assert sorted(r.slot for r in index) == list(range(len(index)))
    by_number = {}
    for r in index:
        sequence = shards.read_from(folder, r.slot, 1, length, per_shard)[0]
        assert zlib.crc32(sequence.tobytes()) == r.ids_crc32 and r.shard == r.slot // per_shard
        assert r.byte_offset == r.slot % per_shard * length * 2
        by_number[r.number] = sequence
    ids = np.concatenate([by_number[n] for n in sorted(by_number)]).tolist()
    wanted = [i for _, text in rows for i in [*encoder(vocabulary_dir).encode(text).tolist(), 0]]
    assert ids[: len(wanted)] == wanted and set(ids[len(wanted) :]) <= {0} and len(ids) - len(wanted) < length
    assert len(shards.read_from(folder, 10, 1000, length, per_shard)) == per_shard - 10


def test_no_documents(spark, scratch_dir):
    assert shards.write_shards(frame(spark, []), f"{scratch_dir}/none", os.environ["TOKENIZER_DIR"]).count() == 0
