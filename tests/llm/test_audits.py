"""Exact copies, filter interactions and source divergence against plain restatements over the same rows."""

import hashlib
import re
from collections import Counter, defaultdict
from itertools import permutations

import pyarrow.parquet as pq
import pytest

from conciliar.llm.divergence import source_divergence
from conciliar.llm.exact import exact_duplicates
from conciliar.llm.filters import audit_filters
from conciliar.llm.vocabulary import Vocabulary

from ..conftest import data_dir

DOCS = "doc_id long, text string, lang string, source string, row string"
# texts made up for the test; the column "row" clashes with nothing the operators return
MADE = [
    (1, "a b", "en", "x", ""), (2, "ab", "en", None, ""), (3, "a  b", "en", "", ""), (4, None, None, "x", ""), (5, " \t\r\n", "en", "x", ""),
    (6, "", "en", "y", ""), (None, "ab", "en", "x", ""), (7, "a b", "en", "x", ""), (8, "É é E e", "fr", "x", ""), (9, "É é E e", "fr", "y", ""),
    (9, "É é E e", "fr", "y", ""), (10, "word " * 60000, "fr", "z", ""), (11, "Ab-ba #1 AB", "", "x", ""),
]


def given(spark, folder):
    if folder is None:
        return spark.createDataFrame(MADE, DOCS), MADE
    table = pq.read_table(f"{data_dir(folder)}/documents.parquet").select(["doc_id", "text", "lang", "source"])
    return spark.read.parquet(f"{data_dir(folder)}/documents.parquet"), [tuple(r.values()) for r in table.to_pylist()]


@pytest.mark.parametrize("folder", [None, "odd", "sf0.01"])
@pytest.mark.parametrize("least", [2, 100])
def test_exact_copies(spark, folder, least):
    docs, rows = given(spark, folder)
    groups = defaultdict(list)
    for doc, text, *_ in rows:
        groups[re.sub(r"[\x20\x09-\x0D]", "", text or "")].append((-len(text or ""), doc is None, doc or 0, doc))
    expected = Counter()
    for text, members in groups.items():
        digest, (best, *rest) = hashlib.sha256(text.encode()).hexdigest(), sorted(members)
        expected[(best[-1], best[-1], len(members), True, digest)] += 1
        expected.update((m[-1], best[-1], len(members), False, digest) for m in rest)
    assert Counter(map(tuple, exact_duplicates(docs, least=least).collect())) == expected


def test_frequent_copies_beyond_the_short_list_meet_in_the_shuffle(spark):
    docs = spark.range(600).selectExpr("id doc_id", "cast(id % 6 as string) text")
    found = exact_duplicates(docs, frequent=2, least=2).collect()
    assert len(found) == 600 and {(r.keep_id, r.group_size) for r in found} == {(i, 100) for i in range(6)} and sum(r.kept for r in found) == 6


def filters_by_hand(rows, labels):
    good, toxic = ({r["doc_id"] for r in labels if r[c] == 1} for c in ("quality", "toxic"))
    seen, docs = set(), defaultdict(list)
    for doc, text, _, source, *_ in sorted(rows, key=lambda r: (r[0] is None, r[0] or 0)):
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        fails = {"A"} if len(words) < 200 else set()
        fails |= {"B"} if 100 * len(set(words)) < 50 * len(words) else set()
        fails |= {"C"} if 100 * len(re.findall("[A-Z]", text)) > 2 * len(text) else set()
        fails |= {"D"} if re.search("[#$%&*|]", text) else set()
        fails |= {"E"} if text in seen else set()
        seen.add(text)
        docs[source or ""].append((fails, doc in good, doc in toxic))
    for part, all_docs in docs.items():
        found, shared = {}, Counter()
        for order in permutations("ABCDE"):
            left = all_docs
            for step, f in enumerate(order, 1):
                gone = [d for d in left if f in d[0]]
                left = [d for d in left if f not in d[0]]
                shared[f] += len(gone)
                fails = sum(f in d[0] for d in all_docs)
                found["".join(order), step, f] = (len(left), len(gone), fails - len(gone), sum(d[0] == {f} for d in all_docs), sum(d[1] for d in gone), sum(d[2] for d in gone))
        yield from ((part, order, step, *counts, shared[f]) for (order, step, f), counts in found.items())


@pytest.mark.parametrize("folder", [None, "odd", "sf0.01"])
def test_filter_interactions(spark, folder):
    docs, rows = given(spark, folder)
    labels = pq.read_table(f"{data_dir(folder or 'odd')}/labels.parquet").to_pylist()
    found = audit_filters(docs, spark.read.parquet(f"{data_dir(folder or 'odd')}/labels.parquet"))
    assert sorted(map(tuple, found.collect())) == sorted(filters_by_hand(rows, labels))


def divergence_by_hand(rows, least_docs, top):
    docs = [("" if t is None else t, g or "", s or "") for _, t, g, s, *_ in rows]
    words = [re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), t)) for t, _, _ in docs]
    for lang in {g for _, g, _ in docs}:
        mine = [(w, s) for w, (_, g, s) in zip(words, docs, strict=True) if g == lang]
        used = Counter(t for w, _ in mine for t in set(w))
        kept = [t for t, n in used.items() if n >= least_docs]
        counts = defaultdict(Counter)
        for w, s in mine:
            counts[s].update(w)
            counts[None].update(w)
        total = {s: sum(c[t] for t in kept) for s, c in counts.items()}
        share = {s: {t: 1 + 10**9 * (c[t] + 5) // (total[s] + 5 * len(kept)) for t in kept} for s, c in counts.items()}
        for s in counts.keys() - {None}:
            pairs = [(-sum(abs(share[s][t] - share[o][t]) for t in kept), o.encode()) for o in counts.keys() - {None, s}]
            terms = [(share[None][t] - share[s][t], t.encode()) for t in kept if counts[s][t] and share[s][t] > share[None][t]]
            for part, items in (("pair", sorted(pairs)), ("term", sorted(terms)[:top])):
                yield from ((lang, s, part, item.decode(), -value, rank) for rank, (value, item) in enumerate(items, 1))


@pytest.mark.parametrize("folder,least_docs,most", [(None, 1, 2), ("odd", 3, 500_000), ("sf0.01", 30, 100), ("sf0.01", 2, 500_000)])
def test_source_divergence(spark, folder, least_docs, most):
    docs, rows = given(spark, folder)
    found = source_divergence(docs, least_docs, vocabulary_terms=most)
    assert sorted(map(tuple, found.collect())) == sorted(divergence_by_hand(rows, least_docs, 50))


def test_a_vocabulary_gives_each_term_its_place():
    import numpy as np

    terms = sorted({w.encode() for w in "a ab abc b bc tap taps top tops été étés zabc".split()})
    vocabulary = Vocabulary(terms)
    assert len(vocabulary.end) < sum(map(len, terms)) / 2  # endings are shared
    asked = [*terms, b"ta", b"abcd", b"x"]
    text, ends = np.frombuffer(b"".join(asked), np.uint8), np.cumsum([len(t) for t in asked])
    found = vocabulary.places(text, np.append(0, ends[:-1]), ends)
    assert found.tolist() == [*range(len(terms)), -1, -1, -1]
    assert Vocabulary([]).places(text, ends[:1] - 1, ends[:1]).tolist() == [-1]


def test_empty_tables_give_no_rows(spark):
    docs = spark.createDataFrame([], DOCS)
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    assert exact_duplicates(docs).isEmpty() and audit_filters(docs, labels).isEmpty() and source_divergence(docs).isEmpty()
