"""Portal invoices the feed lacks, and control totals, restated row by row in Python."""

import re
from collections import defaultdict
from decimal import Decimal

import pytest

from conciliar.plans import queries
from conciliar.sources.tables import Tables

from .conftest import data_dir


def sides(spark, d):
    pages = {r.page_id: (r.gen, r.nova_uc) for r in queries.page_classify(spark, d).collect() if r.atual and r.estado == "ok"}
    cards = {}
    for r in sorted(queries.card_normalize(spark, d).collect(), key=lambda r: r.card_pos):
        if r.page_id in pages and r.mes_referencia and not r.mes_referencia.startswith("00"):
            cards.setdefault((*pages[r.page_id], r.mes_referencia), r)
    gen = lambda r: re.sub(r"\D", "", r.cnpj_geradora) if r.cnpj_geradora is not None else None
    unit = lambda r: r.nova_uc and (r.nova_uc.split("/", 1)[-1]).split("-")[0].strip()
    return set(pages.values()), cards, [(gen(r), unit(r), r) for r in Tables(spark, d).invoice_feed.collect()]


@pytest.mark.parametrize("folder", ["odd", "sf0.001"])
def test_portal_only_invoices(spark, folder):
    _, cards, feed = sides(spark, data_dir(folder))
    carried = {(g, u, r.data_referencia) for g, u, r in feed}
    others = {(u, r.data_referencia) for g, u, r in feed if g}
    want = {(*k, c.page_id, c.card_pos, c.valor, k[1:] in others) for k, c in cards.items() if k not in carried}
    found = queries.portal_only_invoices(spark, data_dir(folder)).collect()
    assert want and len(found) == len(want)
    assert {(r.gen, r.nova_uc, r.mes_referencia, r.page_id, r.card_pos, r.valor, r.outra_geradora) for r in found} == want


@pytest.mark.parametrize("folder", ["odd", "sf0.001"])
def test_control_totals(spark, folder):
    readable, cards, feed = sides(spark, data_dir(folder))
    latest = {}
    for g, u, r in sorted(feed, key=lambda x: (x[2].fetched_at, -x[2].feed_pos)):
        if r.id is not None:
            latest[r.id] = (g, u, r)
    want = defaultdict(lambda: [0, 0, Decimal(0), Decimal(0)])
    for g, u, r in latest.values():
        if (g, u) in readable and r.data_referencia is not None:
            row = want[g, r.data_referencia]
            row[0] += 1
            row[2] += Decimal(r.valor) if re.fullmatch(r"-?\d+(\.\d{1,2})?", r.valor or "") else 0
    for (g, _, month), c in cards.items():
        want[g, month][1] += 1
        want[g, month][3] += c.valor or 0
    found = {(r.gen, r.mes_referencia): [r.faturas, r.cards, r.valor_feed, r.valor_portal] for r in queries.control_totals(spark, data_dir(folder)).collect()}
    assert found == dict(want)
