"""Ready-made training-data jobs over a folder of tables; each takes (spark, tables_dir) and returns a DataFrame."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .chat import format_chats
from .common import read_table
from .divergence import source_divergence
from .exact import exact_duplicates
from .extraction import extract_text
from .filters import audit_filters
from .mixing import source_slots
from .packing import pack_documents
from .quality import THRESHOLD, held_out, with_quality
from .secrets import find_secrets
from .simhash import simhash_near_duplicates
from .vectors import near_duplicate_vectors, nearest_by_product
from .warc import archive_pages


def documents_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's fingerprint and near-duplicate group: 4-word shingles, links at up to 4 differing bits."""
    return simhash_near_duplicates(read_table(spark, tables_dir, "documents"), shingle_words=4, max_bits=4)


def documents_mixed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's place in an order that interleaves the sources to tempered weights."""
    return source_slots(read_table(spark, tables_dir, "documents"))


def document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: how many secrets of each known shape it has, a digest of their spans, and all spans."""
    found = find_secrets(read_table(spark, tables_dir, "documents"))
    text = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    known = F.filter("spans", lambda s: s["kind"] != "named")
    return found.select(
        "doc_id", count("assign"), count("access"), count("hex"), F.sha2(text(known).cast("binary"), 256).alias("base_sha256"),
        text(F.col("spans")).alias("spans"), count("named"),
    )


def documents_packed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's tokens placed into sequences of at most 4096."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return pack_documents(read_table(spark, tables_dir, "documents"), tokenizer)


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's quality score; a fifth of the ids is held out from learning."""
    docs, labels = (read_table(spark, tables_dir, t) for t in ("documents", "labels"))
    scored = with_quality(docs.select("doc_id", "text"), labels)
    return scored.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))


def vectors_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every vector's links and group: cosine of at least 0.93 within its label."""
    return near_duplicate_vectors(read_table(spark, tables_dir, "embeddings"), least_cosine=0.93)


def vectors_nearest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five best inner products of every fiftieth vector with all others."""
    return nearest_by_product(read_table(spark, tables_dir, "embeddings"), F.col("vec_id") % 50 == 0, k=5)


def pages_archived(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every page's WARC record as read back from the archives; pages carry no capture time, so their ids order them."""
    pages = read_table(spark, tables_dir, "pages").withColumn("captured_at", F.timestamp_seconds("page_id"))
    columns = ["page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"]
    found = archive_pages(pages)
    return found.select(*columns, *[c for c in found.columns if c not in columns])


def pages_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every page."""
    return extract_text(read_table(spark, tables_dir, "pages"))


def conversations_formatted(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every message of every conversation as its piece of the repaired, rendered chat."""
    return format_chats(read_table(spark, tables_dir, "conversations"))


def sources_compared(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far the sources of a language are apart in their use of words, and which words each overuses."""
    return source_divergence(read_table(spark, tables_dir, "documents"))


def filters_compared(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What five text filters remove from each source, at each step of all 120 orders."""
    return audit_filters(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "labels"))


def documents_exact_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's group of texts equal but for white space, and which one stays."""
    return exact_duplicates(read_table(spark, tables_dir, "documents"))
