"""Each training-data operator applied to a folder of tables, with production settings.

The functions take (spark, base_dir) and condense what their operator makes,
such as files, texts and spans, into one row per input row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from friendlens.llm import quality
from friendlens.llm.exact_copies import exact_copies
from friendlens.llm.lexical_search import rank_documents
from friendlens.llm.licenses import scan_licenses
from friendlens.llm.mixing import mixed_copies
from friendlens.llm.near_text import near_duplicates
from friendlens.llm.near_vectors import near_duplicate_vectors
from friendlens.llm.personal_data import KINDS, find_personal_data, spans_text
from friendlens.llm.packing import pack_documents
from friendlens.llm.phrases import collocations
from friendlens.llm.token_files import read_token_files, write_token_files
from friendlens.llm.warc import read_archives, write_archives
from friendlens.session import scratch_path


def _table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{base_dir}/{name}.parquet")


def packed_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every piece of every document with its place in a 2048-token sequence."""
    return pack_documents(_table(spark, base_dir, "documents"))


def token_file_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document as read back from freshly written token shards."""
    path = scratch_path(spark, "tokens")
    write_token_files(_table(spark, base_dir, "documents"), path)
    return read_token_files(spark, path)


def archived_pages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every page as read back from freshly written web archives."""
    path = scratch_path(spark, "archives")
    write_archives(_table(spark, base_dir, "pages"), path)
    return read_archives(spark, path)


def near_duplicate_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document with its group of near-duplicates; one of each group is kept."""
    return near_duplicates(_table(spark, base_dir, "documents"))


def near_duplicate_embeddings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every vector with its number of links and its group of near-duplicates."""
    return near_duplicate_vectors(_table(spark, base_dir, "embeddings"))


def mixed_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document with the words that the mix takes from it."""
    return mixed_copies(_table(spark, base_dir, "documents")).select(
        "doc_id", "size", "source_size", "target",
        (F.col("size") * F.col("copies")).alias("taken"))


def judged_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document with its quality counts and whether it is kept."""
    return quality.judged_documents(_table(spark, base_dir, "documents")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        "base_failed", "kept", "character_distance", "word_distance")


def licensed_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document with the licenses it names or quotes."""
    return scan_licenses(_table(spark, base_dir, "documents"))


def personal_data_in_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document with counts and places of the personal data in it."""
    found = find_personal_data(_table(spark, base_dir, "documents"))

    def count(kind: str) -> Column:
        own = F.filter("base_spans", lambda s: s["kind"] == kind)
        return F.size(own).cast("long").alias(f"n_{kind}")

    return found.select("doc_id", *map(count, KINDS), F.sha2(spans_text("base_spans"), 256)
                        .alias("base_sha256"), spans_text("spans").alias("spans"))


def copied_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document with the one that stays of all documents with its text."""
    return exact_copies(_table(spark, base_dir, "documents"))


def document_phrases(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each language's 2000 strongest phrases of two or three words."""
    return collocations(_table(spark, base_dir, "documents"))


def benchmark_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 20 documents that match each benchmark item best."""
    return rank_documents(_table(spark, base_dir, "benchmark"), _table(spark, base_dir, "documents"))
