"""Estimates within their stated error, and components against a union-find."""

import math

from pyspark.sql import functions as F

from conciliar.functions.text import bare_unit, digits, dot_decimal
from conciliar.operators import feed as fd
from conciliar.plans import queries
from conciliar.sources.tables import Tables

from .conftest import data_dir


def test_distinct_units_within_five_percent(spark):
    d = data_dir("sf0.01")
    exact = {
        r.gen: (r.n, r.linhas)
        for r in fd.feed_clean(Tables(spark, d).invoice_feed)
        .groupBy(digits("cnpj_geradora").alias("gen"))
        .agg(F.count_distinct(bare_unit("nova_uc")).alias("n"), F.count(F.lit(1)).alias("linhas"))
        .collect()
    }
    got = {r.gen: (r.unidades, r.linhas) for r in queries.approx_units_per_generator(spark, d).collect()}
    assert set(got) == set(exact)
    for g, (est, rows) in got.items():
        n, want_rows = exact[g]
        assert rows == want_rows
        assert abs(est - n) <= 0.05 * n


def test_quantiles_within_rank_error(spark):
    d = data_dir("sf0.01")
    cur = fd.current_feed(Tables(spark, d).invoice_feed)
    amounts = {}
    for r in cur.select("gen", dot_decimal("valor").alias("v")).collect():
        if r.v is not None:
            amounts.setdefault(r.gen, []).append(float(r.v))
    got = {r.gen: r for r in queries.amount_quantiles_by_generator(spark, d).collect()}
    assert set(got) == set(amounts)
    for g, vals in amounts.items():
        vals.sort()
        n = len(vals)
        assert got[g].n == n
        for q, v in ((0.5, got[g].p50), (0.9, got[g].p90), (0.99, got[g].p99)):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, x in enumerate(vals) if x == v]
            assert ranks, (g, q, v)
            assert min(abs(r - target) for r in ranks) <= 0.01 * n + 1e-9


def test_components_match_union_find(spark):
    d = data_dir("odd")
    rows = fd.feed_clean(Tables(spark, d).invoice_feed).select(
        digits("cnpj_geradora").alias("g"), bare_unit("nova_uc").alias("u")
    ).collect()
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for r in rows:
        if r.g and r.u:
            a, b = find(("g", r.g)), find(("u", r.u))
            if a != b:
                parent[a] = b
    comps = {}
    for node in list(parent):
        comps.setdefault(find(node), []).append(node)
    want = {}
    for nodes in comps.values():
        gens = sorted(n[1] for n in nodes if n[0] == "g")
        units = [n for n in nodes if n[0] == "u"]
        for g in gens:
            want[g] = (gens[0], len(gens), len(units))
    got = {r.gen: (r.componente, r.geradoras, r.unidades) for r in queries.unit_generator_components(spark, d).collect()}
    assert got == want


def test_unit_generator_moves_hand_cases(spark, scratch):
    import datetime as dt

    from conciliar.operators.analytics import unit_generator_moves

    from . import tables as tb

    a, b = "11.111.111/0001-11", "22222222000122"
    later = tb.T0 + dt.timedelta(hours=12)
    feed = [
        tb.feed_row(1, "20000001", "paga", month="8/2025", cnpj=a),          # no leading zero, paid
        tb.feed_row(2, "20000001", "vencida", month="09/2025", cnpj=a),
        tb.feed_row(3, "20000001", "a_vencer", month="10/2025", cnpj=a),      # seen under a first ...
        tb.feed_row(3, "20000001", "a_vencer", month="10/2025", cnpj=b, at=later),  # ... then b: b stands
        tb.feed_row(4, "20000001", "pendente", month="11/2025", cnpj=b),
        tb.feed_row(5, "20000001", "pendente", month="12/2025", cnpj=a),      # moves back
        tb.feed_row(6, "20000001", "pendente", month="13/2025", cnpj=b),      # unreadable month: left out
        tb.feed_row(7, "20000002", "pendente", month="10/2025", cnpj=a),
        tb.feed_row(8, "20000002", "pendente", month="11/2025", cnpj=a),      # same generator: no move
        tb.feed_row(9, "20000003", "pendente", month="10/2025", cnpj=a),
        tb.feed_row(10, "20000003", "pendente", month="11/2025", cnpj=""),    # no generator: left out
    ]
    feed[7]["nova_uc"] = " 20000002 "                                          # other spelling, same unit
    got = sorted(tuple(r) for r in unit_generator_moves(Tables(spark, tb.build(scratch, feed=feed)).invoice_feed).collect())
    assert got == [
        ("20000001", "10/2025", "11111111000111", "22222222000122", "09/2025"),
        ("20000001", "12/2025", "22222222000122", "11111111000111", "11/2025"),
    ]


def test_components_settle_in_few_rounds_on_a_long_chain(spark, scratch, monkeypatch):
    from conciliar.operators.analytics import unit_generator_components

    from . import tables as tb

    # 32 generators in a chain: unit i is billed by generators i and i + 1
    gens = [f"{10_000_000_000_000 + i:014d}" for i in range(32)]
    feed, k = [], 0
    for i in range(31):
        for g in (gens[i], gens[i + 1]):
            k += 1
            feed.append(tb.feed_row(k, f"{30_000_000 + i}", "pendente", cnpj=g))
    d = tb.build(scratch, feed=feed)
    # plain propagation would need about 31 rounds; jumping to the label's label needs about log2(32)
    frame, rounds = Tables(spark, d).invoice_feed, []
    checkpoint = type(frame).checkpoint
    monkeypatch.setattr(type(frame), "checkpoint", lambda self, *a, **k: rounds.append(1) or checkpoint(self, *a, **k))
    rows = unit_generator_components(frame).collect()
    assert len(rounds) <= 2 + 8  # one checkpoint a round, after those of edges and first labels
    assert {r.gen for r in rows} == set(gens)
    assert {r.componente for r in rows} == {gens[0]}
    assert {(r.geradoras, r.unidades) for r in rows} == {(32, 31)}
