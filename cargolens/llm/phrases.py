"""Collocations from a weighted de Bruijn graph of words.

Its edges are four-word phrases, each from the node of its first three words to that of
its last three, weighted by how often it occurs.  The counts of shorter phrases follow
from the flow: every occurrence of a three-word phrase either goes on along an edge or
ends there, because its piece of text ends.  So texts are read for the longest phrases
and for the places where they stop short, and nothing else is counted.  Runs of edges
that occur equally often and never branch are compacted into one path, a repeated
passage of any length, along which shorter phrases are looked up.

Before the graph is built, single words, pairs and triples are counted in a table of small
counters of fixed size, picked by hash.  A pair or triple whose counter stays below the
threshold is surely rare, so no phrase across it can be a candidate, and walks end there
too.  The table costs the same memory for every corpus.  When a corpus outgrows it, fewer
rare ones are recognised and more phrases are shuffled; the result is the same.

Defined results: NULL and empty texts have no words, a missing language is ``und``, an
empty table gives no phrases.  Repeated rows count every time.  A very long text is read
in blocks that end where a piece ends.  Only ``text`` and ``lang`` are read, so other
columns may have any name.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cargolens.sources.tables import store


LONGEST = 4
LEAST = 30
MOST_PER_LANGUAGE = 2000
COVERED_PERCENT = 80

COUNTERS = 1 << 27
SLICE = 1 << 18
_BLOCK = 1 << 20
_BREAKS, _SPACES = b".,;:!?\n\x0b\x0c\r", b" \t"
_BREAK_TABLE = bytes.maketrans(_BREAKS, b"\n" * len(_BREAKS))
_ODD = np.uint64(0x9E3779B97F4A7C15)
_BASE = np.uint64(0x100000001B3)
_BASE_INVERSE = np.uint64(pow(0x100000001B3, -1, 1 << 64))


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, bytes]]:
    """Texts of one language, lower-cased, with a line feed at every break, in blocks of bounded size."""

    def cut(texts: list[bytes]) -> Iterator[bytes]:
        joined = b"\n".join(texts).lower().translate(_BREAK_TABLE)
        start = 0
        while start < len(joined):
            end = joined.find(b"\n", start + _BLOCK)
            end = len(joined) if end < 0 else end
            yield joined[start:end]
            start = end

    for batch in batches:
        texts, sizes = defaultdict(list), Counter()
        for lang, text in zip(batch.column("lang").to_pylist(), batch.column("text")):
            texts[lang].append(text.as_py() or b"")
            sizes[lang] += len(texts[lang][-1])
            if sizes[lang] >= _BLOCK:
                yield from zip(repeat(lang), cut(texts.pop(lang)))
                del sizes[lang]
        for lang, rest in texts.items():
            yield from zip(repeat(lang), cut(rest))


class _Words:
    """The words of a block: where they start and end, their hashes, and whether the next one follows directly."""

    def __init__(self, lang: str, block: bytes, counters: int):
        raw = np.frombuffer(block, np.uint8)
        space = (raw == 32) | (raw == 9) | (raw == 10)
        edges = np.diff(np.concatenate([[True], space, [True]]).view(np.int8))
        self.starts, self.ends = np.flatnonzero(edges == -1), np.flatnonzero(edges == 1)
        piece = np.searchsorted(np.flatnonzero(raw == 10), self.starts)
        self.joined = piece[1:] == piece[:-1]
        powers = np.concatenate([[np.uint64(1)], np.full(len(raw), _BASE).cumprod()])
        sums = np.concatenate([[np.uint64(0)], (raw * powers[:-1]).cumsum()])
        shifts = np.concatenate([[np.uint64(1)], np.full(len(raw), _BASE_INVERSE).cumprod()])
        hashes = (sums[self.ends] - sums[self.starts]) * shifts[self.starts]
        hashes = (hashes ^ (hashes >> np.uint64(32)) ^ np.uint64(xxhash.xxh64_intdigest(lang))) * _ODD
        pairs = ((hashes[:-1] ^ (hashes[:-1] >> np.uint64(29))) * _ODD + hashes[1:]) * _ODD
        triples = ((pairs[:-1] ^ (pairs[:-1] >> np.uint64(31))) * _ODD + hashes[2:]) * _ODD
        unused = np.uint64(65 - counters.bit_length())
        self.word_cells, self.pair_cells, self.triple_cells = ((h >> unused).astype(np.int64) for h in (hashes, pairs, triples))

    def cells(self) -> np.ndarray:
        """The counters of all words, pairs and triples."""
        both = self.joined[:-1] & self.joined[1:]
        return np.concatenate([self.word_cells, self.pair_cells[self.joined], self.triple_cells[both]])


def _frequent_cells(texts: DataFrame, least: int, counters: int) -> np.ndarray:
    """One bit per counter: whether it reaches ``least``, or as much as a counter holds."""
    full, length = min(least, 255), min(SLICE, counters)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(counters, np.uint8)
        for lang, block in _blocks(batches):
            words = _Words(lang, block, counters)
            cells, n = np.unique(words.cells(), return_counts=True)
            counts[cells] = np.minimum(counts[cells] + n, full)
        for k, part in enumerate(counts.reshape(-1, length)):
            if part.any():
                packed = pa.compress(part.tobytes(), codec="zstd", asbytes=True)
                yield pa.RecordBatch.from_arrays([pa.array([k], pa.int64()), pa.array([packed])], ["slice", "counters"])

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def bits(k: int, sums: np.ndarray) -> pa.RecordBatch:
            packed = np.packbits(sums >= full, bitorder="little").tobytes()
            return pa.RecordBatch.from_arrays([pa.array([k], pa.int64()), pa.array([packed])], ["slice", "bits"])

        at, sums = None, np.zeros(0, np.uint16)
        for batch in batches:
            for k, packed in zip(batch.column("slice").to_pylist(), batch.column("counters")):
                part = np.frombuffer(pa.decompress(packed.as_py(), length, codec="zstd"), np.uint8)
                if k != at:
                    if at is not None:
                        yield bits(at, sums)
                    at, sums = k, np.zeros(len(part), np.uint16)
                sums = np.minimum(sums + part, full)
        if at is not None:
            yield bits(at, sums)

    parts = texts.mapInArrow(count, "slice long, counters binary").repartition("slice").sortWithinPartitions("slice")
    frequent = np.zeros((counters // length, length // 8), np.uint8)
    for row in store(parts.mapInArrow(add, "slice long, bits binary"), "frequent-pairs").toLocalIterator():
        frequent[row["slice"]] = np.frombuffer(row["bits"], np.uint8)
    return frequent.reshape(-1)


def _is_set(bits: np.ndarray, cells: np.ndarray) -> np.ndarray:
    return (bits[cells >> 3] >> (cells & 7).astype(np.uint8)) & 1 == 1


def walks(docs: DataFrame, least: int = LEAST, counters: int = COUNTERS) -> DataFrame:
    """The longest phrase from every word on, with its count: ``lang, phrase, size, n``.

    Walks end after four words, at the end of their piece, and before a rare pair or triple.  The
    row of size 0 holds the language's number of words.
    """
    texts = docs.select(F.col("text").cast("binary").alias("text"), F.coalesce("lang", F.lit("und")).alias("lang"))
    frequent = docs.sparkSession.sparkContext.broadcast(_frequent_cells(texts, least, counters))

    def walk(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for lang, block in _blocks(batches):
            words = _Words(lang, block, counters)
            total = len(words.starts)
            if not total:
                continue
            after_one = words.joined & _is_set(frequent.value, words.pair_cells)
            after_two = after_one[1:] & _is_set(frequent.value, words.triple_cells)
            steps, on = np.zeros(total, np.int64), np.ones(total, bool)
            for step in range(LONGEST - 1):
                goes_on = after_two[step - 1 :] if step else after_one
                on = on & np.append(goes_on, np.zeros(total - len(goes_on), bool))
                steps += on
            first = np.flatnonzero(_is_set(frequent.value, words.word_cells))
            spans = map(slice, words.starts[first].tolist(), words.ends[first + steps[first]].tolist())
            found = Counter(map(block.__getitem__, spans))
            yield _rows(lang, [b""], [total])
            items = iter(found.items())
            while part := list(islice(items, 1 << 16)):
                yield _rows(lang, [b" ".join(phrase.split()) for phrase, _ in part], [n for _, n in part])

    def _rows(lang: str, phrases: list[bytes], counts: list[int]) -> pa.RecordBatch:
        columns = [pa.array([lang] * len(phrases)), pa.array(phrases, pa.binary()), pa.array(counts, pa.int64())]
        return pa.RecordBatch.from_arrays(columns, ["lang", "phrase", "n"])

    found = texts.mapInArrow(walk, "lang string, phrase binary, n long")
    summed = found.groupBy("lang", F.col("phrase").cast("string").alias("phrase")).agg(F.sum("n").alias("n"))
    return store(summed.select("lang", "phrase", _size(F.col("phrase")).alias("size"), "n"), "word-walks")


def _size(phrase: Column) -> Column:
    return F.when(phrase == "", 0).otherwise(F.char_length(phrase) - F.char_length(F.replace(phrase, F.lit(" "), F.lit(""))) + 1)


def counts(walked: DataFrame, least: int = LEAST) -> DataFrame:
    """``lang, phrase, size, n`` of all phrases of one to four words that occur ``least`` times.

    A shorter phrase occurs as often as the walks that pass through it or end there.
    """
    passed = walked.where("size > 0").select(
        "lang",
        "n",
        F.explode(F.transform(F.sequence(F.lit(1), F.least("size", F.lit(LONGEST - 1))), lambda k: F.struct(
            F.call_function("substring_index", F.col("phrase"), F.lit(" "), k).alias("phrase"), k.alias("size")
        ))).alias("node"),
    )
    nodes = passed.groupBy("lang", "node.phrase", "node.size").agg(F.sum("n").alias("n"))
    edges = walked.where(F.col("size") == LONGEST).select("lang", "phrase", "size", "n")
    return store(nodes.unionByName(edges).where(F.col("n") >= least), "phrase-counts")


def paths(counted: DataFrame) -> DataFrame:
    """Repeated passages: ``lang, words, n``, one row for each run of edges that never branches.

    Edge follows edge where their common node occurs exactly as often as both, so that
    nothing else leads there or away.  Each edge finds the first one of its run by doubling
    its reach, in as many steps as the logarithm of the longest run.  A run lies inside one
    piece of text, since every occurrence passes all of it.
    """
    head = F.substring_index("phrase", " ", LONGEST - 1)
    tail = F.substring_index("phrase", " ", 1 - LONGEST)
    edges = counted.where(F.col("size") == LONGEST)
    inner = counted.where(F.col("size") == LONGEST - 1).select("lang", F.col("phrase").alias("node"), "n")
    before = edges.select("lang", tail.alias("node"), "n", F.col("phrase").alias("previous")).join(inner, ["lang", "node", "n"])
    linked = edges.select("lang", "phrase", "n", head.alias("node")).join(before, ["lang", "node", "n"], "left")
    reached = store(
        linked.select(
            "lang", "phrase", "n", F.coalesce("previous", "phrase").alias("first"), F.col("previous").isNotNull().cast("int").alias("steps")
        ),
        "phrase-runs",
    )
    total = None
    while total != (total := reached.agg(F.sum("steps")).first()[0]):
        further = reached.select("lang", F.col("phrase").alias("first"), F.col("first").alias("origin"), F.col("steps").alias("more"))
        joined = reached.join(further, ["lang", "first"])
        reached = store(joined.select("lang", "phrase", "n", F.col("origin").alias("first"), (F.col("steps") + F.col("more")).alias("steps")), "phrase-runs")
    last = F.struct("steps", F.substring_index("phrase", " ", -1).alias("word"))
    runs = reached.groupBy("lang", "first", "n").agg(F.sort_array(F.collect_list(last)).alias("lasts"))
    return runs.select("lang", F.concat(F.split(F.substring_index("first", " ", LONGEST - 1), " "), "lasts.word").alias("words"), "n")


def _covering(passages: DataFrame, counted: DataFrame) -> DataFrame:
    """The highest count of a longer phrase around each shorter one."""

    def inside(words: Column, size: int) -> Column:
        starts = F.sequence(F.lit(1), F.size(words) - (size - 1))
        return F.transform(starts, lambda k: F.array_join(F.slice(words, k, size), " "))

    shorter = [passages.select("lang", F.explode(inside(F.col("words"), size)).alias("phrase"), "n") for size in range(2, LONGEST)]
    for longer in range(3, LONGEST):
        words = counted.where(F.col("size") == longer).select("lang", F.split("phrase", " ").alias("words"), "n")
        shorter += [words.select("lang", F.explode(inside(F.col("words"), size)).alias("phrase"), "n") for size in range(2, longer)]
    every = shorter[0]
    for part in shorter[1:]:
        every = every.unionByName(part)
    return every.groupBy("lang", "phrase").agg(F.max("n").alias("longer_n"))


def collocations(
    docs: DataFrame,
    least: int = LEAST,
    most: int = MOST_PER_LANGUAGE,
    covered_percent: int = COVERED_PERCENT,
    counters: int = COUNTERS,
) -> DataFrame:
    """The ``most`` firmest phrases of two to four words in each language of ``docs`` (``text``, ``lang``).

    A phrase of ``a >= least`` occurrences is cut in two where ``floor(2000000 a / (l + r))``
    is lowest, ``l`` and ``r`` being the counts of both parts; that is its score.  Phrases
    inside a longer one that occurs at least ``covered_percent`` as often are left out.
    Returns ``lang, rank, phrase, a, l, r, n, score``; ``n`` is the language's number of words.
    """
    walked = walks(docs, least, counters)
    counted = counts(walked, least)
    candidates = counted.where("size > 1")
    covering = _covering(store(paths(counted), "passages"), counted)
    free = candidates.join(covering, ["lang", "phrase"], "left").where(
        F.col("longer_n").isNull() | (100 * F.col("longer_n") < covered_percent * F.col("n"))
    )
    cut = free.select("lang", "phrase", "size", F.col("n").alias("a"), F.explode(F.sequence(F.lit(1), F.col("size") - 1)).alias("k"))
    cut = cut.withColumns(
        {
            "left": F.call_function("substring_index", F.col("phrase"), F.lit(" "), F.col("k")),
            "right": F.call_function("substring_index", F.col("phrase"), F.lit(" "), F.col("k") - F.col("size")),
        }
    )
    left = counted.select("lang", F.col("phrase").alias("left"), F.col("n").alias("l"))
    right = counted.select("lang", F.col("phrase").alias("right"), F.col("n").alias("r"))
    score = F.expr("(cast(2000000 as decimal(7, 0)) * cast(a as decimal(19, 0))) div cast(l + r as decimal(19, 0))")
    scored = cut.join(left, ["lang", "left"]).join(right, ["lang", "right"]).withColumn("score", score)
    lowest = scored.groupBy("lang", "phrase", "a").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"))
    order = Window.partitionBy("lang").orderBy(F.desc("cut.score"), F.desc("a"), "phrase")
    ranked = lowest.withColumn("rank", F.row_number().over(order).cast("long")).where(F.col("rank") <= most)
    totals = walked.where("size = 0").select("lang", "n")
    return ranked.join(totals, "lang").select("lang", "rank", "phrase", "a", "cut.l", "cut.r", "n", "cut.score")
