"""Token ids in training order, as binary shards of fixed-length sequences.

The ids of all documents, each closed by one id, run on through the sequences of
their partition.  A keyed Feistel permutation with cycle-walking gives every
sequence a slot in the global order: no two share one, none stays free, and the
order follows from the key alone.  Slots are cut into ranges, one file per range.
Each sequence takes the same number of bytes, so slot ``s`` lies at a known place and
a training run can resume at any slot and read on sequentially.

The documents are tokenised twice, first to count the sequences of each partition,
then to write them; that is cheaper than storing and shuffling the ids twice.  It
needs a table that is read in the same partitions both times, as stored tables
are; a partition that changed in between fails the job.

Defined results: NULL and empty texts are the closing id alone.  Repeated rows are
written each.  The last sequence of a partition is filled up with the closing id.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cargolens.llm.files import new_file, open_file
from cargolens.llm.tokens import encoder
from cargolens.sources.tables import store

LENGTH = 1024
SHARD_SEQUENCES = 1 << 14
CLOSING_ID = 0
ROUNDS = 4
KEY = 20_240_229


def _mixed(half: np.ndarray, key: int) -> np.ndarray:
    """A round function: scrambles 64-bit values under a key."""
    x = half + np.uint64((key * 0x9E3779B97F4A7C15) % 2**64)
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def permuted(values: np.ndarray, total: int, key: int = KEY) -> np.ndarray:
    """The slots of sequence numbers below ``total``: a permutation of 0 to ``total`` - 1."""
    width = np.uint64(max(1, -(-(total - 1).bit_length() // 2)))
    mask = np.uint64((1 << int(width)) - 1)
    slots = values.astype(np.uint64)
    walking = np.ones(len(slots), bool)
    while walking.any():
        left, right = slots[walking] >> width, slots[walking] & mask
        for n in range(ROUNDS):
            left, right = right, left ^ (_mixed(right, key * ROUNDS + n) & mask)
        slots[walking] = (left << width) | right
        walking = slots >= total
    return slots.astype(np.int64)


def _sequences(batches: Iterator[pa.RecordBatch], vocabulary_dir: str, length: int) -> Iterator[np.ndarray]:
    """The ids of a partition, some whole sequences at a time."""
    encode = encoder(vocabulary_dir).encode
    closing = np.array([CLOSING_ID], np.uint32)
    held, size = [], 0
    for batch in batches:
        for text in batch.column("text"):
            held += [encode(text.as_py()), closing]
            size += len(held[-2]) + 1
            if size >= 64 * length:
                ids = np.concatenate(held)
                whole = len(ids) - len(ids) % length
                yield ids[:whole].reshape(-1, length)
                held, size = [ids[whole:]], len(ids) - whole
    if size:
        ids = np.concatenate(held)
        yield np.pad(ids, (0, -len(ids) % length), constant_values=CLOSING_ID).reshape(-1, length)


def write_shards(
    docs: DataFrame,
    folder: str,
    vocabulary_dir: str,
    length: int = LENGTH,
    shard_sequences: int = SHARD_SEQUENCES,
    key: int = KEY,
) -> DataFrame:
    """Write all sequences of ``docs`` (``text``) to ``folder`` in training order.

    Returns one row per sequence: ``slot``, its ``shard`` and ``byte_offset`` there,
    ``ids_crc32`` (of its bytes), and ``partition`` and ``number``, where it came from.
    Ids take two bytes each if the vocabulary allows it, else four.
    """
    width = 2 if encoder(vocabulary_dir).size <= 1 << 16 else 4
    texts = docs.select("text")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        n = sum(len(some) for some in _sequences(batches, vocabulary_dir, length))
        yield pa.RecordBatch.from_pylist([{"partition": TaskContext.get().partitionId(), "n": n}])

    # One number per task, however many documents there are.
    counts = dict(texts.mapInArrow(count, "partition long, n long").collect())
    total = sum(counts.values())
    firsts = dict(zip(sorted(counts), np.cumsum([0, *(counts[p] for p in sorted(counts))]).tolist()))

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        partition, n = TaskContext.get().partitionId(), 0
        for some in _sequences(batches, vocabulary_dir, length):
            numbers = np.arange(n, n + len(some))
            slots = permuted(numbers + firsts[partition], total, key)
            ids = [row.tobytes() for row in some.astype(f"<u{width}")]
            n += len(some)
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(slots // shard_sequences, pa.int32()),
                    pa.array(slots),
                    pa.array(np.full(len(some), partition), pa.int32()),
                    pa.array(numbers),
                    pa.array(ids, pa.binary()),
                ],
                ["shard", "slot", "partition", "number", "ids"],
            )
        if n != counts.get(partition, 0):
            raise RuntimeError(f"partition {partition} had {counts.get(partition, 0)} sequences and now has {n}")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard = None
        for batch in batches:
            for n in range(batch.num_rows):
                if shard is None:
                    shard = batch.column("shard")[0].as_py()
                    opened = new_file(folder, shard_name(shard))
                    out = opened.__enter__()
                out.write(batch.column("ids")[n].as_buffer())
            checks = [zlib.crc32(ids.as_buffer()) for ids in batch.column("ids")]
            offsets = np.remainder(batch.column("slot").to_numpy(), shard_sequences) * length * width
            columns = [batch.column(c) for c in ("slot", "shard", "partition", "number")]
            yield pa.RecordBatch.from_arrays(
                [*columns, pa.array(offsets), pa.array(checks, pa.int64())],
                ["slot", "shard", "partition", "number", "byte_offset", "ids_crc32"],
            )
        if shard is not None:
            opened.__exit__(None, None, None)

    placed = texts.mapInArrow(place, "shard int, slot long, partition int, number long, ids binary")
    ranges = placed.repartitionById(max(1, -(-total // shard_sequences)), F.col("shard")).sortWithinPartitions("slot")
    written = ranges.mapInArrow(
        write, "slot long, shard int, partition int, number long, byte_offset long, ids_crc32 long"
    )
    return store(written, "shard-index")


def shard_name(shard: int) -> str:
    """The file that holds a range of slots."""
    return f"shard-{shard:08d}.bin"


def read_from(
    folder: str, slot: int, n: int, length: int = LENGTH, shard_sequences: int = SHARD_SEQUENCES, width: int = 2
) -> np.ndarray:
    """``n`` sequences in training order from ``slot`` on; fewer at the end of a shard."""
    shard, row = divmod(slot, shard_sequences)
    with open_file(folder, shard_name(shard)) as source:
        source.seek(row * length * width)
        data = source.read(min(n, shard_sequences - row) * length * width)
    return np.frombuffer(data, f"<u{width}").reshape(-1, length)
