"""Removing lines that many documents share.

A line counts as repeated when its key (the line without white space at its
ends, A-Z in lower case) is long enough and found in enough documents.  It then
stays only in the document with the largest ``doc_id``.

Only hashes travel: 128-bit line hashes are range-partitioned together with the
document, so one line found in a third of all documents fills many partitions
instead of one, and each partition is sorted by hash, document and position.
The first row of each (line, document) run is streamed into the counts.  The
result is one compressed keep bitmap per document that loses lines: only 64-line
words with a cleared bit are stored.  Text is read again to apply it.

Defined results: NULL text is one empty line.  Documents without id count as one
document with the smallest id.  Repeated rows lose the same lines.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cargolens.llm.text import ASCII_SPACE, ascii_lower
from cargolens.sources.tables import store

MIN_CHARS = 40
MIN_DOCS = 5
_NO_ID = -(2**63)


def split_lines(text: Column) -> Column:
    """The lines of a text between newlines; one empty line for NULL."""
    return F.split(F.coalesce(text, F.lit("")), "\n")


def _row_key() -> list[Column]:
    """Tells rows apart, also those that share an id but not the text."""
    return [F.coalesce("doc_id", F.lit(_NO_ID)).alias("doc"), F.xxhash64("text").alias("body")]


def _line_rows(docs: DataFrame, min_chars: int) -> DataFrame:
    keys = F.transform(
        split_lines(F.col("text")),
        lambda line, i: F.struct(i.alias("pos"), ascii_lower(F.btrim(line, F.lit(ASCII_SPACE))).alias("key")),
    )
    long_lines = F.filter(keys, lambda e: F.char_length(e["key"]) >= min_chars)
    return docs.select(*_row_key(), F.explode(long_lines).alias("line")).select(
        F.xxhash64("line.key").alias("h1"),
        F.xxhash64(F.lit("second"), "line.key").alias("h2"),
        "doc",
        "body",
        "line.pos",
    )


def keep_bitmaps(docs: DataFrame, min_chars: int = MIN_CHARS, min_docs: int = MIN_DOCS) -> DataFrame:
    """Which lines to keep, for each document that loses any.

    Returns ``doc, body`` (the row's key), ``n_dropped`` and ``keep``, a map
    from line number div 64 to the keep bits of those lines; absent words keep
    all their lines.
    """
    run = Window.partitionBy("h1", "h2", "doc").orderBy("pos")
    rows = store(
        _line_rows(docs, min_chars)
        .repartitionByRange("h1", "h2", "doc")
        .withColumn("first", F.row_number().over(run) == 1),
        "line-hashes",
    )
    shared = store(
        rows.where("first")
        .groupBy("h1", "h2")
        .agg(F.count("*").alias("n_docs"), F.max("doc").alias("keeper"))
        .where(F.col("n_docs") >= min_docs)
        .select("h1", "h2", "keeper"),
        "shared-lines",
    )
    dropped = rows.join(shared, ["h1", "h2"]).where(F.col("doc") < F.col("keeper"))
    bit = F.call_function("shiftleft", F.lit(1).cast("long"), F.pmod("pos", F.lit(64)).cast("int"))
    cleared = dropped.groupBy("doc", "body", F.expr("pos div 64").cast("int").alias("word")).agg(
        F.bit_or(bit).alias("cleared")
    )
    return cleared.groupBy("doc", "body").agg(
        F.sum(F.bit_count("cleared")).alias("n_dropped"),
        F.map_from_entries(F.collect_list(F.struct("word", F.bitwise_not("cleared")))).alias("keep"),
    )


def drop_lines(docs: DataFrame, bitmaps: DataFrame) -> DataFrame:
    """``docs`` with the lines cleared in ``bitmaps`` taken out of ``text``.

    Returns the struct ``row`` of the original columns, with the shortened
    text, and ``n_lines`` (before) and ``n_dropped``.
    """
    keyed = docs.select(F.struct(*[docs[f"`{c}`"] for c in docs.columns]).alias("row"), *_row_key())
    joined = keyed.join(bitmaps, ["doc", "body"], "left")
    lines = split_lines(F.col("row.text"))
    kept = F.filter(
        lines,
        lambda _, i: F.coalesce(
            F.getbit(F.try_element_at("keep", F.floor(i / 64).cast("int")), F.pmod(i, F.lit(64))) == 1, F.lit(True)
        ),
    )
    text = F.when(F.col("keep").isNull(), F.col("row.text")).otherwise(F.array_join(kept, "\n"))
    return joined.select(
        F.col("row").withField("text", text).alias("row"),
        F.size(lines).cast("long").alias("n_lines"),
        F.coalesce("n_dropped", F.lit(0)).cast("long").alias("n_dropped"),
    )


def dedup_lines(docs: DataFrame, min_chars: int = MIN_CHARS, min_docs: int = MIN_DOCS) -> DataFrame:
    """Every row of ``docs`` without the lines it loses."""
    return drop_lines(docs, keep_bitmaps(docs, min_chars, min_docs)).select("row.*")
