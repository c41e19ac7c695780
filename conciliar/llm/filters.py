"""How text filters overlap: what each removes at each step of every order they could run in.

A document is described by the set of filters it fails, its mask. For every
order of the filters, the first one it fails removes it; so a mask fixes one
outcome in each order. All outcomes of a mask are packed into one big
integer with a field per order and step, and the sum of these integers over
a part's documents holds every count at once.
"""

from __future__ import annotations

from functools import cache
from itertools import permutations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .common import stored

# No part has 2 ** 63 documents, so a field never runs over into the next.
FIELD_BYTES = 8
AUDIT = (
    "part string, filter_order string, step int, kept long, removed long, redundant long, unique_fails long, "
    "good_lost long, toxic_lost long, shapley long"
)


def text_rules(text: str | Column = "text") -> dict[str, Column]:
    """When a text fails the rules A (short), B (repetitive), C (capitals) and D (symbols)."""
    text = F.col(text) if isinstance(text, str) else text
    words = F.filter(F.split(text, r"[\x20\x09-\x0D]+"), lambda w: w != "")
    return {
        "A": F.size(words) < 200,
        "B": 100 * F.size(F.array_distinct(words)) < 50 * F.size(words),
        "C": 100 * F.regexp_count(text, F.lit("[A-Z]")) > 2 * F.char_length(text),
        "D": text.rlike(r"[#$%&*|]"),
    }


def filter_masks(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Documents counted by ``part``, ``mask`` and the labels ``good`` and ``toxic``.

    Bit i of the mask is set when the i-th of the rules A to E fails. E is
    failed by all copies of a text but the one with the smallest id. Only
    digests of texts are shuffled, and both aggregations combine before it.
    """
    text = F.coalesce("text", F.lit(""))
    bits = sum((F.when(fails, 1 << i).otherwise(0) for i, fails in enumerate(text_rules(text).values())), F.lit(0))
    flag = lambda c: F.max(F.coalesce(F.col(c) == 1, F.lit(False)))
    marks = labels.groupBy("doc_id").agg(flag("quality").alias("good"), flag("toxic").alias("toxic"))
    rows = docs.select("doc_id", F.coalesce("source", F.lit("")).alias("part"), bits.alias("mask"), F.unhex(F.sha2(text.cast("binary"), 256)).alias("digest"))
    rows = stored(rows.join(marks, "doc_id", "left").fillna(False, ["good", "toxic"]), "filter-masks")

    kind = ["part", "mask", "good", "toxic"]
    first = F.min(F.struct(F.col("doc_id").isNull().alias("unknown"), "doc_id", *kind))
    firsts = rows.groupBy("digest").agg(first.alias("f")).select("f.*").groupBy(*kind).agg(F.count(F.lit(1)).alias("n"))
    # all documents fail E, but for the first of each text, which moves from one mask to the other
    copy = (F.col("mask") + (1 << 4)).alias("mask")
    moved = firsts.unionByName(firsts.select("part", copy, "good", "toxic", (-F.col("n")).alias("n")))
    every = rows.groupBy(*kind).agg(F.count(F.lit(1)).alias("n")).select("part", copy, "good", "toxic", "n")
    return every.unionByName(moved).groupBy(*kind).agg(F.sum("n").alias("n")).filter("n > 0")


@cache
def outcomes(mask: int, filters: int) -> int:
    """One field per order and step: 1 where a document failing ``mask`` is removed, else 0."""
    packed = 0
    for k, order in enumerate(permutations(range(filters))):
        step = next((s for s, f in enumerate(order) if mask >> f & 1), None)
        if step is not None:
            packed |= 1 << 8 * FIELD_BYTES * (k * filters + step)
    return packed


def removals(masks: pd.Series, counts: pd.Series, filters: int) -> np.ndarray:
    """Documents removed per order (row) and step (column); equal masks are added in one go."""
    total = sum(n * outcomes(m, filters) for m, n in zip(masks.tolist(), counts.tolist(), strict=True))
    orders = len(list(permutations(range(filters))))
    fields = total.to_bytes(orders * filters * FIELD_BYTES, "little")
    return np.frombuffer(fields, "<u8").astype("int64").reshape(orders, filters)


def filter_interactions(masks: DataFrame, names: str = "ABCDE") -> DataFrame:
    """Per part, order of the filters and step: what the filter at that step removes.

    ``masks`` has the columns of ``filter_masks``; ``names`` has a letter
    per bit. A part comes with at most one row per mask and pair of labels,
    however many documents it has.
    """
    orders = np.array(list(permutations(range(len(names)))))

    def audit(rows: pd.DataFrame) -> pd.DataFrame:
        removed, good, toxic = (removals(r["mask"], r["n"], len(names)) for r in (rows, rows[rows["good"]], rows[rows["toxic"]]))
        each = range(len(names))
        fails = np.array([removed[orders[:, 0] == f, 0][0] for f in each])  # removed when it comes first
        alone = np.array([removed[orders[:, -1] == f, -1][0] for f in each])  # still there when it comes last
        shared = np.array([removed[orders == f].sum() for f in each])
        return pd.DataFrame({
            "part": rows["part"].iloc[0],
            "filter_order": np.repeat(["".join(names[f] for f in order) for order in orders], len(names)),
            "step": np.tile(np.arange(1, len(names) + 1), len(orders)),
            "kept": (rows["n"].sum() - removed.cumsum(axis=1)).ravel(),
            "removed": removed.ravel(),
            "redundant": (fails[orders] - removed).ravel(),
            "unique_fails": alone[orders].ravel(),
            "good_lost": good.ravel(),
            "toxic_lost": toxic.ravel(),
            "shapley": shared[orders].ravel(),
        })

    return masks.groupBy("part").applyInPandas(audit, AUDIT)


def audit_filters(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The interactions of the rules A to E over ``docs``, per source.

    ``labels`` marks documents of good quality and toxic ones (1); several
    labels of a document count as one. Null texts and sources count as
    empty. A null id ranks behind all others and has no labels; of rows that
    repeat an id and a text, one counts as the first. Other columns are not
    read, and an empty table gives no rows.
    """
    return filter_interactions(filter_masks(docs, labels))
