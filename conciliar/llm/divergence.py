"""How the sources of a language differ in their use of words.

The terms that enough documents of a language use are kept and numbered in
order; a transducer of them then recounts every text. Counts travel as
numbers instead of words, and the numbers settle ties.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..operators.ordering import global_position
from .common import stored
from .vocabulary import Vocabulary, words_of

NOT_A_LETTER = r"[\x00-\x40\x5B-\x60\x7B-\x7F]+"
CAPITALS, SMALL = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"

VOCABULARY_TERMS = 500_000
BLOCK_TERMS = 1024
TEXT_BYTES = 2 << 20

COUNTS = "lang string, source string, place long, n long"


def kept_terms(docs: DataFrame, least_docs: int = 30) -> DataFrame:
    """Per ``lang``, the terms that at least ``least_docs`` of its documents use, with their ``place`` in UTF-8 order from 0."""
    words = F.array_distinct(F.split(F.translate("text", CAPITALS, SMALL), NOT_A_LETTER))
    used = docs.select("lang", F.explode(words).alias("term")).filter("term != ''").groupBy("lang", "term").count()
    kept = stored(used.filter(F.col("count") >= least_docs).select("lang", "term"), "divergence-terms")
    placed = global_position(kept, [F.col("lang"), F.col("term")], "place", ["lang"])
    return stored(placed.select("lang", "term", (F.col("place") - 1).alias("place")), "divergence-places")


def vocabularies(terms: DataFrame, most_terms: int = VOCABULARY_TERMS) -> DataFrame:
    """The terms as transducers of up to ``most_terms`` each: ``lang``, the place of its ``first`` term, ``terms``, ``built``."""

    def build(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        built = Vocabulary(sorted(t.encode() for t in rows["term"]))
        return pd.DataFrame({"lang": key[0], "first": [key[1] * most_terms], "terms": len(rows), "built": pickle.dumps(built)})

    part = F.floor(F.col("place") / most_terms).alias("part")
    return stored(terms.groupBy("lang", part).applyInPandas(build, "lang string, first long, terms long, built binary"), "divergence-vocabularies")


def _pieces(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """The batch in runs of rows of about ``TEXT_BYTES`` of text."""
    if batch.num_rows:
        sizes = np.cumsum(np.array([len(t.as_buffer()) for t in batch.column("text")]))
        cuts = np.flatnonzero(np.diff(sizes // TEXT_BYTES)) + 1
        for a, b in zip([0, *cuts.tolist()], [*cuts.tolist(), batch.num_rows], strict=True):
            yield batch.slice(a, b - a)


def recount(docs: DataFrame, built: DataFrame, most_terms: int = VOCABULARY_TERMS) -> DataFrame:
    """How often each ``lang`` and ``source`` uses each kept term, by its place.

    The texts stream through the transducers of their language. Transducers
    are handed to the tasks in sets of up to ``most_terms`` terms, so what
    is broadcast has a fixed bound; a larger vocabulary takes another pass.
    """
    spark = docs.sparkSession
    sets: list[list[tuple[str, int]]] = []
    room = 0
    for lang, first, terms in built.select("lang", "first", "terms").orderBy("lang", "first").collect():
        if terms > room:
            sets.append([])
            room = most_terms
        sets[-1].append((lang, first))
        room -= terms

    counted = []
    for chosen in sets:
        wanted = spark.createDataFrame(chosen, "lang string, first long")
        shared = spark.sparkContext.broadcast([tuple(r) for r in built.join(wanted, ["lang", "first"]).select("lang", "first", "built").collect()])

        def count(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            ready = [(lang, first, pickle.loads(b)) for lang, first, b in shared.value]
            for batch in (piece for b in batches for piece in _pieces(b)):
                groups = list(zip(batch.column("lang").to_pylist(), batch.column("source").to_pylist(), strict=True))
                code = {g: i for i, g in enumerate(dict.fromkeys(groups))}
                of_doc = np.array([code[g] for g in groups])
                letters, starts, ends, doc = words_of(batch.column("text"))
                group = of_doc[doc]
                names = list(code)
                for lang, first, vocabulary in ready:
                    mine = np.isin(group, [i for g, i in code.items() if g[0] == lang])
                    place = vocabulary.places(letters, starts[mine], ends[mine])
                    both = np.stack([group[mine], place])[:, place >= 0]
                    used, n = np.unique(both[0] << 32 | both[1], return_counts=True)
                    of = (used >> 32).tolist()
                    yield pa.RecordBatch.from_pydict({
                        "lang": pa.array([lang] * len(of), pa.string()),
                        "source": pa.array([names[i][1] for i in of], pa.string()),
                        "place": pa.array(first + (used & 0xFFFFFFFF), pa.int64()),
                        "n": pa.array(n, pa.int64()),
                    })

        texts = docs.join(F.broadcast(wanted.select("lang").distinct()), "lang", "left_semi").select("lang", "source", "text")
        counts = texts.mapInArrow(count, COUNTS).groupBy("lang", "source", "place").agg(F.sum("n").alias("n"))
        counted.append(stored(counts, "divergence-counts"))
        shared.unpersist()
    if not counted:
        return spark.createDataFrame([], COUNTS)
    whole = counted[0]
    for more in counted[1:]:
        whole = whole.unionByName(more)
    return whole


def share(n: str | Column, total: str = "total", terms: str = "terms") -> Column:
    """The smoothed share of a term in billionths: 1 + floor(10^9 * (n + 5) / (total + 5 * terms)), in whole numbers."""
    n = F.col(n) if isinstance(n, str) else n
    exact = (F.lit(1_000_000_000).cast("decimal(18,0)") * (n + 5).cast("decimal(19,0)")).alias("a")
    return F.call_function("div", exact, F.nullif(F.col(total) + 5 * F.col(terms), F.lit(0)).cast("decimal(19,0)")) + 1


def _gaps(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
    """For every two sources, the sum over one block of terms of the differences between their shares."""
    every = rows[rows["place"].isna()]
    sources = every["source"].to_numpy()
    width = int(min(BLOCK_TERMS, every["terms"].iloc[0] - key[1] * BLOCK_TERMS))
    shares = np.repeat(every["p"].to_numpy(np.int64)[:, None], width, axis=1)
    used = rows[rows["place"].notna()]
    row = pd.Index(sources).get_indexer(used["source"])
    shares[row, used["place"].to_numpy(np.int64) - key[1] * BLOCK_TERMS] = used["p"]
    gaps = np.concatenate([np.abs(shares - own).sum(axis=1) for own in shares])
    pairs = pd.DataFrame({"lang": key[0], "source": np.repeat(sources, len(sources)), "item": np.tile(sources, len(sources)), "value": gaps})
    return pairs[pairs["source"] != pairs["item"]]


def source_divergence(docs: DataFrame, least_docs: int = 30, top: int = 50, vocabulary_terms: int = VOCABULARY_TERMS) -> DataFrame:
    """Per language and source: how far every other source is, and the terms it overuses most.

    Terms are runs of letters, A-Z as a-z; characters beyond ASCII all count
    as letters. ``part`` is ``pair`` (``item`` another source of the
    language, ``value`` the summed differences of their terms' shares) or
    ``term`` (``item`` a term with a larger share than in the language as a
    whole, ``value`` the difference, the first ``top``). ``rank`` counts by
    falling value, then by item.

    Null texts, languages and sources count as empty ones. Repeated rows
    count each time. A source without kept terms still has its pairs; a
    language with one source has none. Other columns are not read, and an
    empty table gives no rows.
    """
    docs = docs.select(*[F.coalesce(c, F.lit("")).alias(c) for c in ("text", "lang", "source")])
    terms = kept_terms(docs, least_docs)
    counts = recount(docs, vocabularies(terms, vocabulary_terms), vocabulary_terms)

    kept = terms.groupBy("lang").agg(F.count(F.lit(1)).alias("terms"))
    used = counts.groupBy("lang", "source").agg(F.sum("n").alias("total"))
    groups = docs.select("lang", "source").distinct().join(used, ["lang", "source"], "left").join(kept, "lang", "left")
    groups = stored(groups.fillna(0, ["total", "terms"]), "divergence-groups")
    shares = stored(counts.join(groups, ["lang", "source"]).select("lang", "source", "place", "terms", share("n").alias("p")), "divergence-shares")

    # every source takes part in every block of terms, with the share of a term it lacks
    last = F.greatest(F.ceil(F.col("terms") / BLOCK_TERMS), F.lit(1)) - 1
    lacking = F.coalesce(share(F.lit(0)), F.lit(0)).alias("p")
    present = groups.select("lang", F.explode(F.sequence(F.lit(0).cast("long"), last)).alias("block"), "source", F.lit(None).cast("long").alias("place"), "terms", lacking)
    blocks = shares.select("lang", F.floor(F.col("place") / BLOCK_TERMS).alias("block"), "source", "place", "terms", "p").unionByName(present)
    pairs = blocks.groupBy("lang", "block").applyInPandas(_gaps, "lang string, source string, item string, value long")
    pairs = pairs.groupBy("lang", "source", "item").agg(F.sum("value").alias("value"))
    ranked = lambda tie: F.row_number().over(Window.partitionBy("lang", "source").orderBy(F.desc("value"), tie)).alias("rank")
    pairs = pairs.select("lang", "source", F.lit("pair").alias("part"), "item", "value", ranked("item"))

    common = counts.groupBy("lang", "place").agg(F.sum("n").alias("n"))
    totals = groups.groupBy("lang").agg(F.sum("total").alias("total"), F.max("terms").alias("terms"))
    common = common.join(totals, "lang").select("lang", "place", share("n").alias("q"))
    over = shares.join(common, ["lang", "place"]).filter("p > q").select("lang", "source", "place", (F.col("p") - F.col("q")).alias("value"))
    over = over.select("*", ranked("place")).filter(F.col("rank") <= top).join(terms, ["lang", "place"])
    return pairs.unionByName(over.select("lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"), "value", "rank"))
