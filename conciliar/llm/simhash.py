"""Near-duplicate documents by SimHash fingerprints a few bits apart, screened with pivot distance tables."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .common import Forest, by_group, components, in_cells, sorted_groups, stored

SEED = 42
BLOCKS = 6
# Reference fingerprints: fixed pseudo-random 64-bit numbers, the same in every task.
PIVOTS = np.random.default_rng(7).integers(0, 2**64, 16, dtype=np.uint64)


def fingerprint(text: str | None, shingle_words: int) -> int:
    """The 64-bit SimHash of a text's word shingles, as a signed number.

    A-Z are lower-cased, words are separated by ASCII white space, and every
    shingle counts as often as it occurs. A text with fewer words than a
    shingle is one shingle; one without words (or null) has fingerprint 0.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    k = min(shingle_words, len(words))
    first = np.concatenate(([0], ends[:-1] + 1))[: len(words) - k + 1]
    digest = xxhash.xxh64_intdigest
    h = np.array([digest(joined[a:b], SEED) for a, b in zip(first.tolist(), ends[k - 1 :].tolist(), strict=True)], np.uint64)
    counts = np.zeros(64, np.int64)
    for at in range(0, len(h), 65536):
        bits = np.unpackbits(h[at : at + 65536].astype("<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        counts += bits.sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * counts > len(h), bitorder="little").view("<i8")[0])


def fingerprints(docs: DataFrame, shingle_words: int = 4) -> DataFrame:
    """``doc_id``, ``fp`` (long) and ``text_hash`` of every row; documents are read once and not shuffled."""

    @F.pandas_udf("long")
    def simhash(texts: pd.Series) -> pd.Series:
        return pd.Series([fingerprint(t, shingle_words) for t in texts], dtype="int64")

    return docs.select("doc_id", simhash("text").alias("fp"), F.xxhash64("text").alias("text_hash"))


def _link_cells(max_bits: int):
    """Per cell, links that connect all fingerprints within ``max_bits`` of each other: a forest, not all pairs."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, starts in sorted_groups(batches, ["block", "bits", "cell_a", "cell_b"]):
            sizes = np.diff(starts)
            wide = sizes > 1
            if not wide.any():
                continue
            inside = np.repeat(wide, sizes)
            end = np.repeat(np.cumsum(sizes[wide]), sizes[wide])
            fp = table.column("fp").to_numpy()[inside].view(np.uint64)
            rep = table.column("rep").to_numpy()[inside]
            distance = np.bitwise_count(fp[:, None] ^ PIVOTS[None, :]).astype(np.int8)
            forest = Forest(len(fp))
            at = np.arange(len(fp))
            for step in range(1, int(sizes.max())):
                at = at[at + step < end[at]]
                # distances to a pivot differ by at most the distance of the two fingerprints
                near = np.ones(len(at), bool)
                for p in range(0, len(PIVOTS), 4):
                    left = at[near]
                    near[near] = np.abs(distance[left, p : p + 4] - distance[left + step, p : p + 4]).max(axis=1, initial=0) <= max_bits
                a = at[near]
                a = a[np.bitwise_count(fp[a] ^ fp[a + step]) <= max_bits]
                forest.link(a, a + step)
            if forest.kept:
                a, b = np.array(forest.kept).T
                yield pa.RecordBatch.from_arrays([pa.array(rep[a]), pa.array(rep[b])], names=["a", "b"])

    return run


def simhash_near_duplicates(docs: DataFrame, shingle_words: int = 4, max_bits: int = 4, blocks: int = BLOCKS) -> DataFrame:
    """Group documents whose fingerprints are linked by steps of at most ``max_bits`` bits.

    Returns ``doc_id``, ``fingerprint`` (16 hex digits), ``component_id``
    (smallest doc_id reachable, itself included) and ``text_hash`` (which
    tells texts that share an id apart) for every row of ``docs`` (columns
    doc_id, text; others are ignored). Null and empty texts have fingerprint
    zero and are linked like any other; repeated rows stay; an empty table
    gives an empty result. Rows without a doc_id join the group of the ids
    with their fingerprint; where there are none, component_id is null.

    Equal fingerprints are reduced to one before anything is compared. A
    fingerprint is cut into ``blocks`` blocks; two that differ in at most
    ``max_bits`` bits agree in at least ``blocks - max_bits`` whole blocks,
    so they meet under one of those combinations. Where they meet, a table
    of distances to fixed reference fingerprints discards most pairs, the
    rest are verified bit by bit, and each group sends on a spanning forest
    of its links. No pair within ``max_bits`` is lost.
    """
    if not 0 <= max_bits < blocks:
        raise ValueError("blocks must exceed max_bits")
    job = "simhash"
    prints = stored(fingerprints(docs, shingle_words), job)
    reps = stored(prints.groupBy("fp").agg(F.min("doc_id").alias("rep")), job)

    edges = [round(64 * i / blocks) for i in range(blocks + 1)]
    masks = [sum(((1 << edges[i + 1]) - (1 << edges[i])) for i in chosen) for chosen in combinations(range(blocks), blocks - max_bits)]
    signed = [m - (1 << 64) if m >= 1 << 63 else m for m in masks]
    meeting = F.explode(F.array(*[F.struct(F.lit(i).alias("block"), F.col("fp").bitwiseAND(F.lit(m)).alias("bits")) for i, m in enumerate(signed)]))
    keyed = reps.filter("rep is not null").select("fp", "rep", meeting.alias("m")).select("fp", "rep", "m.block", "m.bits")
    cells = in_cells(keyed, ["block", "bits"], "fp", job).select("block", "bits", "cell_a", "cell_b", "fp", "rep")
    links = by_group(cells, ["block", "bits", "cell_a", "cell_b"]).mapInArrow(_link_cells(max_bits), "a long, b long")

    groups = components(links, job).withColumnRenamed("id", "rep")
    labels = reps.join(groups, "rep", "left").select("fp", F.coalesce("component", "rep").alias("component_id"))
    return prints.join(labels, "fp").select("doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id", "text_hash")


def one_per_group(docs: DataFrame, shingle_words: int = 4, max_bits: int = 4) -> DataFrame:
    """The rows of ``docs`` that are the smallest doc_id of their near-duplicate group, one row each.

    Where an id is repeated with different texts, each of them is judged and
    kept by itself. A row without a doc_id goes if its group has an id.

    Rows are taken out by the ids to drop, which are fewer than those to
    keep: up to the broadcast threshold, texts are not shuffled for it.
    """
    groups = simhash_near_duplicates(docs.select("doc_id", "text"), shingle_words, max_bits)
    kept = F.coalesce(F.col("doc_id") == F.col("component_id"), F.col("component_id").isNull())
    marked = groups.groupBy("doc_id", "text_hash").agg(F.count("*").alias("n"), F.min(kept).alias("kept"))
    marked = stored(marked.filter("n > 1 or not kept"), "simhash")
    chosen = marked.filter("kept")
    same = lambda rows: docs["doc_id"].eqNullSafe(rows["doc_id"]) & (F.xxhash64(docs["text"]) == rows["text_hash"])
    single = docs.join(marked, same(marked), "left_anti")
    repeated = docs.join(chosen, same(chosen), "left_semi")
    return single.union(repeated.dropDuplicates(["doc_id", "text"])).select(*docs.columns)
