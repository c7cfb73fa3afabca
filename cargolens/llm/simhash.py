"""Near duplicates by SimHash, with candidates pruned by chains of segments.

Each text gets a 64-bit fingerprint from its word shingles; fingerprints at most
three bits apart are linked, and links join documents into groups.

Finding links: a fingerprint is a ring of four 16-bit segments.  If two
fingerprints differ in at most three bits, there is a segment from which every
chain of one, two, three or four consecutive segments differs in at most 0, 1, 2
or 3 bits (its share of the budget, rounded down).  So the first two segments of
some chain agree but for one bit of the second: an equi-join on 32 bits, with
the sixteen one-bit neighbours spelled out on one side.  The longer chains are
checked before the full distance.

Equal fingerprints are one row from the start.  A bucket with very many
different fingerprints is not compared pairwise: its fingerprints are linked
through the values around them instead.  Two fingerprints are at most three bits
apart exactly if some value is at most one bit from one of them and two bits from
the other, and all fingerprints around a value that has one within one bit
belong to the same group.  That work grows with the bucket's size, not its square.

Defined results: an empty table gives no rows, very long texts are read whole, and only
``doc_id`` and ``text`` are used, so other columns may have any name.  NULL and blank texts have fingerprint zero and are linked like
any other.  Repeated rows share a group.  Rows without id take part; a group has
no ``component_id`` only if none of its rows has an id.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cargolens.operators.components import components
from cargolens.sources.tables import store

SHINGLE = 3
MAX_BITS = 3
SEGMENTS = 4
SEED = 42
CROWDED = 4096
_BLOCK = 1 << 20
_SPACE = b" \t\n\x0b\x0c\r"


def _blocks(text: bytes) -> Iterator[bytes]:
    """A long text in blocks that end at white space."""
    start = 0
    while len(text) - start > _BLOCK:
        end = start + _BLOCK
        while end < len(text) and text[end] not in _SPACE:
            end += 1
        yield text[start:end]
        start = end
    yield text[start:]


def _count_bits(hashes: list[int]) -> np.ndarray:
    """For each of the 64 bits, highest first, how many hashes have it set."""
    bits = np.unpackbits(np.array(hashes, dtype=">u8").view(np.uint8))
    return bits.reshape(-1, 64).sum(axis=0, dtype=np.int64)


def fingerprint(text: bytes, shingle: int = SHINGLE) -> int:
    """The SimHash of a UTF-8 text as a signed 64-bit value; zero if it has no words."""
    carried: list[bytes] = []
    ones, total = np.zeros(64, np.int64), 0
    for block in _blocks(text):
        found = carried + block.lower().split()
        if len(found) >= shingle:
            joined = b" ".join(found)
            ends = np.append(np.flatnonzero(np.frombuffer(joined, np.uint8) == 32), len(joined))
            starts = np.append(0, ends[:-1] + 1)
            spans = map(slice, starts[: len(found) - shingle + 1].tolist(), ends[shingle - 1 :].tolist())
            hashes = list(map(xxhash.xxh64_intdigest, map(joined.__getitem__, spans), repeat(SEED)))
            ones += _count_bits(hashes)
            total += len(hashes)
        carried = found[-(shingle - 1) :] if shingle > 1 else []
    if total == 0 and carried:
        ones, total = _count_bits([xxhash.xxh64_intdigest(b" ".join(carried), SEED)]), 1
    return int(np.packbits(2 * ones > total).view(">i8")[0])


def fingerprints(docs: DataFrame, shingle: int = SHINGLE) -> DataFrame:
    """``doc_id, body, fp`` per row; ``body`` is a hash of the text that tells rows with one id apart."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column("text")
            fps = [fingerprint(t.as_py() or b"", shingle) for t in texts]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("body"), pa.array(fps, pa.int64())], ["doc_id", "body", "fp"]
            )

    rows = docs.select(F.col("doc_id").cast("long"), F.xxhash64("text").alias("body"), F.col("text").cast("binary"))
    return rows.mapInArrow(run, "doc_id long, body long, fp long")


def _turned(fp: Column, segment: int) -> Column:
    """The fingerprint with ``segment`` turned to the front of the ring."""
    if segment == 0:
        return fp
    return F.shiftleft(fp, 16 * segment).bitwiseOR(F.shiftrightunsigned(fp, 64 - 16 * segment))


def _keys(fp: Column, flip: bool) -> Column:
    """The first two segments of each chain; with ``flip`` also every one-bit change of the second."""
    found = []
    for segment in range(SEGMENTS):
        key = F.shiftrightunsigned(_turned(fp, segment), 32)
        changes = [0, *(1 << b for b in range(16))] if flip else [0]
        found += [F.struct(F.lit(segment).alias("segment"), key.bitwiseXOR(F.lit(c)).alias("key")) for c in changes]
    return F.array(*found)


def _within_budgets(a: Column, b: Column, segment: Column) -> Column:
    """Whether the chain from ``segment`` stays within its share after three and after all four segments."""
    differing = a.bitwiseXOR(b)
    fourth = F.lit(None)
    for k in range(SEGMENTS):
        last = F.shiftrightunsigned(differing, 16 * ((SEGMENTS - k) % SEGMENTS)).bitwiseAND(F.lit(0xFFFF))
        fourth = F.when(segment == k, F.bit_count(last)).otherwise(fourth)
    return (F.bit_count(differing) - fourth <= 2) & (F.bit_count(differing) <= MAX_BITS)


def _around(fp: Column) -> Column:
    """All values at most two bits from ``fp``, and whether they are at most one bit away."""
    single = F.transform(F.sequence(F.lit(0), F.lit(63)), lambda i: F.call_function("shiftleft", F.lit(1).cast("long"), i))
    one = F.transform(single, lambda b: F.struct(fp.bitwiseXOR(b).alias("value"), F.lit(True).alias("close")))
    two = F.flatten(
        F.transform(
            single,
            lambda b, i: F.transform(
                F.slice(single, F.lit(1), i),
                lambda c: F.struct(fp.bitwiseXOR(b).bitwiseXOR(c).alias("value"), F.lit(False).alias("close")),
            ),
        )
    )
    return F.concat(F.array(F.struct(fp.alias("value"), F.lit(True).alias("close"))), one, two)


def _links_around(fps: DataFrame) -> DataFrame:
    """Links that connect all fingerprints at most three bits apart, without comparing pairs.

    At most 2,081 fingerprints lie within two bits of a value, so the lists stay short.
    """
    spread = fps.select("fp", F.explode(_around(F.col("fp"))).alias("near")).select("fp", "near.*")
    met = spread.groupBy("value").agg(F.collect_set("fp").alias("fps"), F.max("close").alias("close"))
    return (
        met.where("close and size(fps) > 1")
        .select(F.array_min("fps").alias("a"), F.explode("fps").alias("b"))
        .where("a != b")
        .distinct()
    )


def links(fps: DataFrame, crowded: int = CROWDED) -> DataFrame:
    """Links ``a, b`` between the different fingerprints of ``fps`` (``fp``), enough to connect all within three bits.

    Buckets of more than ``crowded`` fingerprints take the way without pairs.  The
    fingerprints are few and small, but each is spread into many keys, so they are dealt to
    all tasks first.
    """
    fps = fps.repartition(int(fps.sparkSession.conf.get("spark.sql.shuffle.partitions")), "fp")
    kept = fps.select("fp", F.explode(_keys(F.col("fp"), flip=False)).alias("at")).select("fp", "at.*")
    asked = fps.select("fp", F.explode(_keys(F.col("fp"), flip=True)).alias("at")).select(F.col("fp").alias("b"), "at.*")
    large = store(kept.groupBy("segment", "key").count().where(F.col("count") > crowded), "crowded-buckets")
    crowds = not large.isEmpty()
    if crowds:
        members = asked.join(large, ["segment", "key"], "left_semi").select(F.col("b").alias("fp")).distinct()
        kept = kept.join(large, ["segment", "key"], "left_anti")
    # Spark's size estimate does not count the rows that spreading adds, so it would broadcast this side.
    a = kept.withColumnRenamed("fp", "a").hint("merge")
    near = [a["segment"] == asked["segment"], a["key"] == asked["key"], a["a"] < asked["b"]]
    found = a.join(asked, [*near, _within_budgets(a["a"], asked["b"], a["segment"])]).select("a", "b")
    return found.unionByName(_links_around(members)) if crowds else found


def groups(docs: DataFrame, shingle: int = SHINGLE, crowded: int = CROWDED) -> DataFrame:
    """``doc_id, body, fp, root, component_id`` for every row of ``docs`` (``doc_id``, ``text``).

    ``root`` names the group; ``component_id`` is its smallest ``doc_id``.  All joined tables
    grow with the corpus, so they are merged rather than gathered and broadcast.
    """
    rows = store(fingerprints(docs, shingle), "fingerprints")
    fps = store(rows.groupBy("fp").agg(F.min("doc_id").alias("first_id")), "distinct-fingerprints")
    joined = components(links(fps.select("fp"), crowded)).withColumnRenamed("node", "fp").hint("merge")
    rooted = fps.join(joined, "fp", "left").select("fp", "first_id", F.coalesce("root", "fp").alias("root"))
    rooted = store(rooted, "rooted-fingerprints")
    smallest = rooted.groupBy("root").agg(F.min("first_id").alias("component_id")).hint("merge")
    labels = store(rooted.join(smallest, "root").select("fp", "root", "component_id"), "labels")
    return rows.join(labels.hint("merge"), "fp").select("doc_id", "body", "fp", "root", "component_id")


def keep_one_per_group(docs: DataFrame, shingle: int = SHINGLE) -> DataFrame:
    """``docs`` with one row of each group: the one with the smallest ``doc_id``, a row with an id before one without."""
    rank = F.struct(F.col("doc_id").isNull().alias("last"), F.coalesce("doc_id", F.lit(0)).alias("doc"), "body")
    chosen = groups(docs, shingle).groupBy("root").agg(F.min(rank).alias("chosen")).select("chosen.*")
    keyed = docs.select(
        F.struct(*[docs[f"`{c}`"] for c in docs.columns]).alias("row"),
        F.col("doc_id").isNull().alias("last"),
        F.coalesce("doc_id", F.lit(0)).alias("doc"),
        F.xxhash64("text").alias("body"),
    )
    keys = ["last", "doc", "body"]
    return keyed.join(chosen, keys, "left_semi").dropDuplicates(keys).select("row.*")
