"""Near-duplicate documents and vectors against brute force over small made-up rows."""

import math
import random

import numpy as np
import xxhash

from conciliar.llm.simhash import fingerprint, one_per_group, simhash_near_duplicates
from conciliar.llm.vectors import near_duplicate_vectors, nearest_by_product

random.seed(3)
WORDS = [f"w{i}" for i in range(300)]


def text(n):
    return " ".join(random.choices(WORDS, k=n))


def plain_fingerprint(t, k=4):
    words = [w for w in "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in t or "").replace("\t", " ").replace("\n", " ").split(" ") if w]
    if not words:
        return 0
    shingles = [" ".join(words[i : i + k]) for i in range(max(1, len(words) - k + 1))]
    h = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(x >> b & 1 for x in h) > len(h))


def components(n, linked):
    label = list(range(n))
    changed = True
    while changed:
        changed = False
        for i, j in linked:
            low = min(label[i], label[j])
            if label[i] != low or label[j] != low:
                label[i] = label[j] = low
                changed = True
    return label


def documents():
    base = [text(200) for _ in range(40)]
    rows = base + [b + " tail" for b in base[:20]] + [b.replace("w1 ", "w2 ") for b in base[:20]] + [base[0].upper()] * 5
    return rows + [None, "", " \n ", "one", "one", "É é", "x " * 30_000, "a b c", "\x1fa b"]


def test_fingerprint_matches_its_definition():
    for t in documents()[30:]:
        assert fingerprint(t, 4) % 2**64 == plain_fingerprint(t)


def test_groups_match_brute_force(spark):
    docs = documents()
    rows = [(i, t, "x") for i, t in enumerate(docs)]
    found = simhash_near_duplicates(spark.createDataFrame(rows, "doc_id long, text string, fp string")).collect()
    prints = [plain_fingerprint(t) for t in docs]
    links = [(i, j) for i in range(len(docs)) for j in range(i) if (prints[i] ^ prints[j]).bit_count() <= 4]
    want = components(len(docs), links)
    assert {r.doc_id: (r.fingerprint, r.component_id) for r in found} == {i: (f"{p:016x}", want[i]) for i, p in enumerate(prints)}


def test_long_chains_and_large_groups_stay_whole(spark, monkeypatch):
    from conciliar.llm import simhash

    # fingerprints that each differ from the next in two bits, cut into many cells
    chain = [sum(1 << b for b in range(2 * i)) for i in range(32)] * 3
    signed = [c - 2**64 if c >= 2**63 else c for c in chain]
    frame = spark.createDataFrame([(i, c, 0) for i, c in enumerate(signed)], "doc_id long, fp long, text_hash long")
    monkeypatch.setattr(simhash, "fingerprints", lambda docs, k: docs)
    cells = simhash.in_cells
    monkeypatch.setattr(simhash, "in_cells", lambda rows, keys, spread, job: cells(rows, keys, spread, job, group_rows=3))
    assert {r.component_id for r in simhash_near_duplicates(frame).collect()} == {0}


def test_one_document_of_each_group_stays(spark):
    docs = documents()
    frame = spark.createDataFrame([(i, t, i) for i, t in enumerate(docs)] + [(0, docs[0], 0)], "doc_id long, text string, kept long")
    groups = {r.component_id for r in simhash_near_duplicates(frame).collect()}
    left = one_per_group(frame)
    assert left.columns == frame.columns
    assert sorted(r.doc_id for r in left.collect()) == sorted(groups)
    assert one_per_group(frame.limit(0)).count() == 0


def test_repeated_and_missing_ids_lose_no_text(spark):
    first, second, third = text(100), text(100), text(100)
    rows = [(5, first), (5, second), (5, second), (3, first), (None, first), (None, third), (None, third)]
    left = one_per_group(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted(left, key=str) == sorted([(3, first), (5, second), (None, third)], key=lambda r: f"Row(doc_id={r[0]}, text={r[1]!r})")


def vectors():
    rng = np.random.default_rng(5)
    base = rng.normal(size=(30, 8)).astype("float32")
    close = base.repeat(6, axis=0) + rng.normal(size=(180, 8)).astype("float32") * 0.12
    rows = [(i, v.tolist(), i % 2) for i, v in enumerate(np.concatenate((base, close)))]
    odd = [None, [0.0] * 8, [1.0, None] + [0.0] * 6, [math.nan] * 8, [math.inf] + [0.0] * 7, [], [1.0, 2.0]]
    rows += [(1000 + i, v, 0) for i, v in enumerate(odd)]
    return rows + [(2000, rows[0][1], None), (2001, rows[0][1], 0), rows[3], rows[3]] + [(2100 + i, rows[6][1], 0) for i in range(9)]


VECTORS = "vec_id long, embedding array<float>, label int"


def usable(v):
    return v is not None and all(x is not None and math.isfinite(x) for x in v) and any(v)


def test_vector_links_match_brute_force(spark):
    rows = vectors()
    found = {r.vec_id: r for r in near_duplicate_vectors(spark.createDataFrame(rows, VECTORS), 0.93).collect()}
    unique = sorted({r[0]: r for r in rows}.values())
    unit = {i: np.resize(np.array(v + [0.0] * (8 - len(v)), float), 8) / np.linalg.norm(v) for i, v, _ in unique if usable(v)}
    label = {i: g for i, _, g in unique}
    pairs = [(a, b) for a in unit for b in unit if a != b and label[a] is not None and label[a] == label[b] and unit[a] @ unit[b] >= 0.93]
    assert pairs
    place = {r[0]: n for n, r in enumerate(unique)}
    groups = components(len(unique), [(place[a], place[b]) for a, b in pairs])
    for i, _, _ in unique:
        smallest = unique[groups[place[i]]][0]
        assert (found[i].n_links, found[i].component_id, found[i].kept) == (sum(a == i for a, _ in pairs), smallest, smallest == i)
    assert len(found) == len(unique)


def test_vectors_without_an_id_link_with_nothing(spark):
    from pyspark.sql import functions as F

    frame = spark.createDataFrame([(None, [1.0, 0.0], 1), (None, [1.0, 0.0], 1), (0, [1.0, 0.0], 1)], VECTORS)
    found = [tuple(r) for r in near_duplicate_vectors(frame).collect()]
    assert sorted(found, key=str) == [(0, 0, 0, True), (None, 0, None, True), (None, 0, None, True)]
    assert nearest_by_product(frame, F.col("vec_id") == 0).count() == 0


def test_links_are_counted_once_when_groups_are_split(spark, monkeypatch):
    from conciliar.llm import vectors as v

    frame = spark.createDataFrame(vectors(), VECTORS)
    whole = sorted(near_duplicate_vectors(frame).collect())
    cells = v.in_cells
    monkeypatch.setattr(v, "in_cells", lambda rows, keys, spread, job: cells(rows, keys, spread, job, group_rows=2))
    assert sorted(near_duplicate_vectors(frame).collect()) == whole


def test_best_products_match_brute_force(spark):
    from pyspark.sql import functions as F

    rows = vectors() + [(3000 + i, [0.5] * 8, 0) for i in range(12)]
    frame = spark.createDataFrame(rows, VECTORS)
    found = nearest_by_product(frame, F.col("vec_id") % 10 == 0, k=5, block_rows=40).collect()
    whole = {i: [math.floor(256 * x) for x in v] + [0] * (8 - len(v)) for i, v, _ in rows if v is not None and all(x is not None and math.isfinite(x) for x in v)}
    want = []
    for q in (i for i in whole if i % 10 == 0):
        scores = sorted((-sum(a * b for a, b in zip(whole[q], v, strict=True)), i) for i, v in whole.items() if i != q)
        want += [(q, n + 1, i, -s) for n, (s, i) in enumerate(scores[:5])]
    assert sorted(tuple(r) for r in found) == sorted(want)


def test_empty_tables(spark):
    from pyspark.sql import functions as F

    empty = spark.createDataFrame([], VECTORS)
    assert near_duplicate_vectors(empty).count() == 0
    assert nearest_by_product(empty, F.col("vec_id") == 0).count() == 0
    assert simhash_near_duplicates(spark.createDataFrame([], "doc_id long, text string")).count() == 0
