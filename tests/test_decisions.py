"""The gate and every line of the decision table, on made-up tables."""

import base64
import datetime as dt
import decimal

import pytest
from conciliar.plans import queries
from conciliar.sources.tables import Tables

from . import tables as tb


def decided(spark, folder):
    return {r.id: r.tipo_operacao for r in queries.reconcile(spark, folder).collect()}


@pytest.mark.parametrize(
    "status,force,want",
    [(None, False, True), ("a_verificar", False, True), ("sucesso", False, False), ("sucesso", True, False),
     ("erro", False, False), ("erro", True, True)],
)
def test_gate(spark, scratch, status, force, want):
    ledger = [tb.ledger_row(1, "20000001", status)] if status else []
    d = tb.build(scratch, feed=[tb.feed_row(1, "20000001", "pendente")], ledger=ledger)
    rows = queries.eligibility_gate(spark, d, force=force).collect()
    assert [(r.id, r.status_ledger, r.processar) for r in rows] == [(1, status, want)]


def test_decision_table(spark, scratch):
    u_ok, u_empty, u_blocked = "20000001", "20000002", "20000003"
    feed = [
        tb.feed_row(1, u_ok, "pendente", month="01/2026"),                       # card found -> criada
        tb.feed_row(2, u_ok, "pendente", month="05/2025"),                       # no card -> nao_encontrada
        tb.feed_row(3, u_ok, "agendado", month="12/2025"),                       # paga -> situacao_alterada
        tb.feed_row(4, u_ok, "agendado", month="11/2025"),                       # a_vencer -> sem_alteracao
        tb.feed_row(5, u_ok, "agendado", month="10/2025"),                       # gray -> erro
        tb.feed_row(6, u_ok, "vencida", month="09/2025"),                        # unreadable amount -> erro
        tb.feed_row(7, u_ok, "vencida", month="08/2025", valor="200.00", due="2025-09-10"),  # amount differs
        tb.feed_row(8, u_ok, "a_vencer", month="07/2025", valor="182.1", due="2025-08-10"),  # status only
        tb.feed_row(9, u_ok, "vencida", month="06/2025", valor="182.19", due="2025-07-10"),  # unchanged
        tb.feed_row(10, u_empty, "vencida"),                                     # empty page
        tb.feed_row(11, u_blocked, "vencida"),                                   # blocked: no decision
        tb.feed_row(12, "20000004", "vencida"),                                  # no page: no decision
        tb.feed_row(13, u_ok, "a_vencer", month="03/2025", valor="182.19", due="2025-04-15"),  # due date differs
        tb.feed_row(14, u_ok, "agendado", month="09/2025"),                      # red card: amount is never read
    ]
    cards = [
        tb.card("green", "Janeiro", "2026"),
        tb.card("green", "Dezembro", "2025"),
        tb.card("orange", "Novembro", "2025"),
        tb.card("gray", "Outubro", "2025"),
        tb.card("red", "Setembro", "2025", amount="R$ --"),
        tb.card("red", "Setembro", "2025"),                       # hidden by the earlier September card
        tb.card("red", "Agosto", "2025", amount="R$ 182,19", due="10/09/2025"),
        tb.card("red", "Julho", "2025", amount="R$ 182,10", due="10/08/2025"),
        tb.card("red", "Junho", "2025", amount="R$ 182,19", due="10/07/2025"),
        tb.card("orange", "Março", "2025", amount="R$ 182,19", due="16/04/2025"),
    ]
    pages = [
        tb.page_row(1, u_ok, tb.page_html(*cards)),
        tb.page_row(2, u_empty, "<div>Bem-vindo à esta nova conta com a Distribuidora</div>"),
        tb.page_row(3, u_blocked, "<title>Access Denied</title>"),
    ]
    d = tb.build(scratch, feed=feed, pages=pages)
    assert decided(spark, d) == {
        1: "criada", 2: "nao_encontrada", 3: "situacao_alterada", 4: "sem_alteracao", 5: "erro", 6: "erro",
        7: "atualizada", 8: "situacao_alterada", 9: "sem_alteracao", 10: "nao_encontrada", 13: "atualizada",
        14: "sem_alteracao",
    }
    unreachable = {(r.nova_uc, r.motivo, r.faturas) for r in queries.unreachable_units(spark, d).collect()}
    assert unreachable == {(u_blocked, "blocked", 1), ("20000004", "missing", 1)}
    empty = queries.reconcile_empty_unit(spark, d).collect()
    assert [(r.id, r.status, r.mensagem_erro) for r in empty] == [(10, "sucesso", "UC sem faturas no portal")]
    rollup = {r.nova_uc: r for r in queries.unit_run_rollup(spark, d).collect()}
    assert (rollup[u_empty].faturas_puladas, rollup[u_empty].status_execucao) == (1, "falha")


def test_settle_needs_file_and_a_200(spark, scratch):
    u = "20000001"
    feed = [tb.feed_row(1, u, "pendente", month="01/2026"), tb.feed_row(2, u, "pendente", month="12/2025"),
            tb.feed_row(3, u, "agendado", month="11/2025"), tb.feed_row(4, u, "agendado", month="10/2025")]
    cards = [tb.card("green", "Janeiro", "2026"), tb.card("green", "Dezembro", "2025"), tb.card("green", "Novembro", "2025"),
             tb.card("green", "Outubro", "2025")]
    d = tb.build(
        scratch, feed=feed, pages=[tb.page_row(1, u, tb.page_html(*cards))],
        pdfs=[tb.pdf_row(u, "01_2026")],
        receipts=[tb.receipt_row(1, 200), tb.receipt_row(2, 200), tb.receipt_row(3, 201, "atualizar"),
                  tb.receipt_row(4, 500, "atualizar"), tb.receipt_row(4, 200, "atualizar", at=tb.T0.replace(hour=9))],
    )
    got = {r.id: (r.status, r.tipo_operacao, r.mensagem_erro, r.situacao_pagamento) for r in queries.outcome_settle(spark, d).collect()}
    assert got == {
        1: ("sucesso", "criada", None, "paga"),
        2: ("erro", "erro", "Falha ao processar fatura_pendente", None),      # no PDF
        3: ("erro", "erro", "Falha ao processar fatura_agendado", None),      # 201 is not delivered
        4: ("sucesso", "situacao_alterada", None, "paga"),                    # the later retry answered 200
    }
    alerts = [r.id for r in queries.attachment_alerts(spark, d).collect()]
    assert alerts == [2]
    joined = {r.id: r.nome_arquivo_fatura for r in queries.attachment_join(spark, d).collect()}
    assert joined == {1: f"fatura_{u}_01/2026.pdf", 2: None}


def test_delivery_failures_counts_answers_and_final_codes(spark, scratch):
    import datetime as dt

    from conciliar.operators.settle import delivery_failures
    from conciliar.sources.tables import Tables

    later = tb.T0 + dt.timedelta(hours=1)
    receipts = [
        tb.receipt_row(1, 500), tb.receipt_row(1, 200, at=later),          # failure fixed by a retry
        tb.receipt_row(2, 500), tb.receipt_row(2, 500, at=later),          # failed twice: still undelivered
        tb.receipt_row(3, 422, endpoint="atualizar"),
        tb.receipt_row(4, 200, at=later), tb.receipt_row(4, 500, at=later),  # tie in time: the 200 counts
    ]
    got = {(r.endpoint, r.status_code): (r.sucesso, r.respostas, r.faturas, r.finais)
           for r in delivery_failures(Tables(spark, tb.build(scratch, receipts=receipts)).receipts).collect()}
    assert got == {
        ("criar", 500): (False, 4, 3, 1),
        ("criar", 200): (True, 2, 2, 2),
        ("atualizar", 422): (False, 1, 1, 1),
    }


def test_each_step_of_a_decision_by_hand(spark, scratch):
    """One unit with a card per month: a new, an overdue, a scheduled and an unlisted invoice."""
    unit = "20000001"
    feed = [
        tb.feed_row(1, unit, "pendente", "01/2026"), tb.feed_row(2, unit, "vencida", "12/2025", valor="10.5", due="2026-01-10"),
        tb.feed_row(3, unit, "agendado", "11/2025"), tb.feed_row(4, unit, "a_vencer", "10/2025", valor="7"),
    ]
    cards = [
        tb.card("red", "Janeiro", "2026", "R$ 1.182,19", "10/02/2026"), tb.card("red", "Dezembro", "2025", "R$ 10,50", "11/01/2026"),
        tb.card("green", "Novembro", "2025", "R$ --", "n/d"), tb.card("red", "Janeiro", "2026", "R$ 9,99", "10/02/2026"),
    ]
    pdf = tb.pdf_row(unit, "12_2025")
    d = tb.build(scratch, feed=feed, pages=[tb.page_row(7, unit, tb.page_html(*cards))], pdfs=[pdf])
    found = lambda name, *a: sorted(map(tuple, getattr(queries, name)(spark, d, *a).collect()))
    money, day = decimal.Decimal, dt.date
    assert found("card_match") == [(1, 7, 0), (2, 7, 1), (3, 7, 2), (4, 7, None)]
    assert found("reconcile_pending") == [(1, "criada", money("1182.19"), day(2026, 2, 10), "vencida")]
    assert found("reconcile_changes") == [
        (2, money("10.50"), money("10.50"), day(2026, 1, 10), day(2026, 1, 11), "vencida", False, True, False, "atualizada")
    ]
    assert found("reconcile_scheduled") == [(3, "paga", "situacao_alterada")]
    months = ["01/2026", "12/2025", "11/2025", "01/2026"]
    trail = [(r.id, r.tarefa, r.meses_vistos, r.card_pos, r.valor_anterior, r.valor_novo, r.resultado) for r in queries.audit_trail(spark, d).orderBy("id").collect()]
    assert trail[1:] == [
        (2, "fatura_vencida", months, 1, "10.5", money("10.50"), "atualizada"), (3, "fatura_agendado", months, 2, "182.19", None, "situacao_alterada"),
        (4, "fatura_a_vencer", months, None, "7", None, "nao_encontrada"),
    ]
    files = {r.id: (r.nome_arquivo_fatura, r.arquivo_fatura) for r in queries.attachment_join(spark, d).collect()}
    assert files == {1: (None, None), 2: (f"fatura_{unit}_12/2025.pdf", base64.b64encode(pdf["content"]).decode())}
