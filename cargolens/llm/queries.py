"""Ready-to-run corpus jobs: each takes ``(spark, source_folder)`` and returns a DataFrame.

A source folder holds the Parquet tables ``documents``, ``embeddings``, ``pages``
and ``conversations``.  The vocabulary files are read from the folder that the
environment variable ``TOKENIZER_DIR`` names.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cargolens.llm import chat, language, licenses, line_dedup, mixing, packing, phrases, quality, shards, simhash, topk, warc
from cargolens.sources.readers import table_path
from cargolens.sources.tables import new_run_dir


def _table(spark: SparkSession, source_dir: str, name: str, *columns: str) -> DataFrame:
    return spark.read.parquet(table_path(source_dir, name)).select(*columns)


def shared_line_removal(spark: SparkSession, source_dir: str) -> DataFrame:
    """Lines before and lines dropped per document, and the digest of what stays."""
    docs = _table(spark, source_dir, "documents", "doc_id", "text")
    kept = line_dedup.drop_lines(docs, line_dedup.keep_bitmaps(docs))
    text = F.coalesce("row.text", F.lit(""))
    return kept.select("row.doc_id", "n_lines", "n_dropped", F.sha2(F.encode(text, "UTF-8"), 256).alias("kept_sha256"))


def packed_sequences(spark: SparkSession, source_dir: str) -> DataFrame:
    """All documents packed into sequences of 1,024 tokens: one row per piece, with its ids' checksum."""
    docs = _table(spark, source_dir, "documents", "doc_id", "text")
    return packing.pack(docs, os.environ["TOKENIZER_DIR"], keep_ids=False).drop("ids")


def source_mixture(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each document's probability in the mixture, and whether it is drawn."""
    docs = _table(spark, source_dir, "documents", "doc_id", "text", "lang", "source")
    return mixing.mix(docs).select(
        "row.doc_id", "source", "lang", "topic", "tokens", "probability", "sampled", "deviation"
    )


def quality_verdicts(spark: SparkSession, source_dir: str) -> DataFrame:
    """The quality measures and the verdict for each document."""
    return quality.judge(_table(spark, source_dir, "documents", "doc_id", "text", "lang"))


def near_duplicate_groups(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each document's SimHash and the smallest id of its group of near duplicates."""
    docs = _table(spark, source_dir, "documents", "doc_id", "text")
    digits = F.lpad(F.lower(F.hex("fp")), 16, "0").alias("fingerprint")
    return simhash.groups(docs).select("doc_id", digits, "component_id")


def nearest_vectors(spark: SparkSession, source_dir: str) -> DataFrame:
    """The ten highest inner products for every hundredth vector."""
    return topk.search(_table(spark, source_dir, "embeddings", "vec_id", "embedding"), F.col("vec_id") % 100 == 0)


def training_shards(spark: SparkSession, source_dir: str) -> DataFrame:
    """All documents' token ids written as binary shards in training order: one row per sequence."""
    docs = _table(spark, source_dir, "documents", "text")
    return shards.write_shards(docs, new_run_dir(spark, "training-shards"), os.environ["TOKENIZER_DIR"])


def archived_pages(spark: SparkSession, source_dir: str) -> DataFrame:
    """All pages written to WARC archives and read back: one row per record."""
    folder = new_run_dir(spark, "page-archives")
    files = warc.write_pages(_table(spark, source_dir, "pages", "page_id", "url", "html"), folder)
    digest = F.when(F.col("payload").isNull(), F.col("digest")).otherwise(F.sha2("payload", 256))
    return warc.read_archives(files, folder).select(
        warc.page_id("record_id").alias("page_id"),
        "payload_bytes",
        digest.alias("payload_digest"),
        "record_type",
        warc.page_id("refers_to").alias("refers_to"),
    )


def dialogue_perspectives(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every conversation rendered with each participant as the assistant: one row per turn and rendering."""
    return chat.perspectives(_table(spark, source_dir, "conversations", "conv_id", "turn", "role", "text"))


def document_languages(spark: SparkSession, source_dir: str) -> DataFrame:
    """The language of each document, learned from four fifths of them."""
    docs = _table(spark, source_dir, "documents", "doc_id", "text", "lang")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    found = language.identify(docs, ~held_out)
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def license_notices(spark: SparkSession, source_dir: str) -> DataFrame:
    """The licence notices found in each document."""
    return licenses.scan(_table(spark, source_dir, "documents", "doc_id", "text")).drop("found")


def collocations(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each language's phrases of two to four words that stand together most firmly."""
    return phrases.collocations(_table(spark, source_dir, "documents", "text", "lang"))
