"""Card histories and overlooked portal changes, restated row by row in Python, and hand cases of both."""

import datetime as dt
import os
import re
from collections import Counter, defaultdict

import pytest

from conciliar.plans import queries
from conciliar.sources.tables import Tables
from conciliar.streaming import streams as ss

from . import tables as tb
from .conftest import data_dir
from .test_streaming import land_in_pieces


def cards_by_page(spark, d, readable_months):
    cards = defaultdict(dict)
    for r in sorted(queries.card_normalize(spark, d).collect(), key=lambda r: r.card_pos):
        if r.mes_referencia is not None and not (readable_months and r.mes_referencia.startswith("00")):
            cards[r.page_id].setdefault(r.mes_referencia, (r.situacao, r.valor, r.vencimento))
    return cards


def history(spark, d):
    cards, captured = cards_by_page(spark, d, True), {r.page_id: r.captured_at for r in Tables(spark, d).portal_pages.collect()}
    units = defaultdict(list)
    for r in queries.page_classify(spark, d).collect():
        if r.estado == "ok":
            units[r.gen, r.nova_uc].append((captured[r.page_id], r.page_id))
    rows = []
    for unit, pages in units.items():
        before = {}
        for at, page in sorted(pages):
            now = cards.get(page, {})
            for month in before.keys() | now.keys():
                if before.get(month) != now.get(month):
                    change = "sumiu" if month not in now else "mudou" if month in before else "apareceu"
                    rows.append((page, month, *unit, at, change, *now.get(month, (None, None, None))))
            before = now
    return rows


@pytest.mark.parametrize("folder", ["odd", "sf0.001"])
def test_card_history(spark, folder):
    want = history(spark, data_dir(folder))
    assert want and Counter(map(tuple, queries.card_history_stream(spark, data_dir(folder)).collect())) == Counter(want)


def test_card_history_in_any_order_and_after_a_restart(spark, scratch):
    month = lambda name, **k: tb.card(month=name, **k)
    hour = lambda h: tb.T0 + dt.timedelta(hours=h)
    pages = [
        tb.page_row(1, "7", tb.page_html(month("Janeiro")), at=hour(1)),
        tb.page_row(2, "7", tb.page_html(month("Janeiro"), month("Fevereiro", colour="red")), at=hour(2)),
        tb.page_row(3, "7", "<title>Acesso negado</title>", at=hour(3)),
        tb.page_row(4, "7", tb.page_html(month("Fevereiro", amount="R$ --")), at=hour(4)),
        tb.page_row(5, "7", "<p>Sem faturas</p>", at=hour(5)),
        tb.page_row(6, "8", tb.page_html(month("Janeiro"), month("Janeiro", colour="red"), month("Brumário")), at=hour(1)),
    ]
    tb.write_table(scratch, "portal_pages", pages)
    landing, root = f"{scratch}/landing", f"{scratch}/out"
    late = land_in_pieces(scratch, "portal_pages", landing, 6, "page_id", seed=3)[1::2]
    for p in late:
        os.rename(p, p + ".later")
    first = ss.card_history_stream(spark, landing, root, glob="*.parquet", max_files=1)
    assert first.count() > 0
    for p in late:
        os.rename(p + ".later", p)
    found = ss.card_history_stream(spark, landing, root, glob="*.parquet", max_files=2).collect()
    assert sorted((r.page_id, r.mes_referencia, r.mudanca) for r in found) == [
        (1, "01/2026", "apareceu"), (2, "02/2026", "apareceu"), (4, "01/2026", "sumiu"), (4, "02/2026", "mudou"), (5, "02/2026", "sumiu"), (6, "01/2026", "apareceu"),
    ]


def test_changes_after_a_success(spark, scratch):
    later = tb.T0 + dt.timedelta(days=2)
    row = lambda i, tipo, at=tb.T0, **values: tb.ledger_row(i, str(i), "sucesso", processed=at, tipo=tipo) | values
    ledger = [
        row(1, "nao_encontrada"), row(2, "criada", situacao_pagamento="vencida", valor="182.19", data_vencimento="2026-02-11"),
        row(3, "criada", valor="182.19"), row(4, "nao_encontrada", at=later), row(5, "sem_alteracao", at=None, valor="1"),
    ]
    pages = [tb.page_row(10 + i, str(i), tb.page_html(tb.card()), at=later) for i in range(1, 6)]
    found = {r.id: r.mudancas for r in queries.overlooked_changes(spark, tb.build(scratch, ledger=ledger, pages=pages)).collect()}
    assert found == {1: ["apareceu"], 2: ["situacao", "vencimento"], 5: ["valor"]}
