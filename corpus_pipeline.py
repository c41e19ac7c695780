"""From raw documents to training sequences: filter, deduplicate, redact, mix and pack.

Every stage takes the session, the documents that the stage before it wrote
and the folder of tables, and works on all of them.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from conciliar.llm.common import read_table, small_batches, stored
from conciliar.llm.mixing import mixed
from conciliar.llm.packing import pack_in_order
from conciliar.llm.quality import keep_good
from conciliar.llm.secrets import redact_secrets
from conciliar.llm.simhash import one_per_group


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the classifier, taught by the labels table, rejects."""
    small_batches(spark)
    return keep_good(docs, read_table(spark, sf_dir, "labels"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near copies: that with the smallest id."""
    small_batches(spark)
    return one_per_group(docs, shingle_words=4, max_bits=4)


def hide_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace secrets in the texts by a mark; no document is dropped."""
    small_batches(spark)
    return redact_secrets(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Put the documents in an order that interleaves the sources to their target weights; none is dropped."""
    return mixed(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Place every document's tokens into training sequences that follow the mixed order."""
    small_batches(spark)
    return pack_in_order(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


STAGES = [
    ("quality", keep_good_quality),
    ("near_duplicates", drop_near_duplicates),
    ("secrets", hide_secrets),
    ("mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents table; each stage's result is written and read again for the next."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), f"pipeline-{name}")
    return docs
