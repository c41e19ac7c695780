"""The cycle's jobs against a row-by-row Python restatement on small tables."""

import decimal

import pytest

from conciliar.plans import queries

from . import brute
from .conftest import data_dir

FOLDERS = ["odd", "sf0.001"]


@pytest.mark.parametrize("folder", FOLDERS)
def test_card_extract_matches_pattern_reading(spark, folder):
    d = data_dir(folder)
    pages = brute.load(d, "portal_pages")
    want = {
        (p["page_id"], c["card_pos"]): (c["mes_texto"], c["ano_texto"], c["situacao_class"], c["valor_texto"], c["vencimento_texto"])
        for p in pages.to_dict("records")
        for c in brute.cards_of(p["html"])
    }
    got = {
        (r.page_id, r.card_pos): (r.mes_texto, r.ano_texto, r.situacao_class, r.valor_texto, r.vencimento_texto)
        for r in queries.card_extract(spark, d).collect()
    }
    assert got == want


@pytest.mark.parametrize("folder", FOLDERS)
def test_reconcile_matches_row_by_row(spark, folder):
    d = data_dir(folder)
    want = {i: (x["gen"], x["nova_uc"], x["data_referencia"], x["tarefa"], x["tipo_operacao"]) for i, x in brute.reconcile(d).items()}
    got = {
        r.id: (r.gen, r.nova_uc, r.data_referencia, r.tarefa, r.tipo_operacao)
        for r in queries.reconcile(spark, d).collect()
    }
    assert got == want
    ops = {v[4] for v in got.values()}
    assert {"criada", "atualizada", "situacao_alterada", "sem_alteracao", "nao_encontrada"} <= ops


@pytest.mark.parametrize("folder", FOLDERS)
def test_outcomes_match_row_by_row(spark, folder):
    d = data_dir(folder)
    want = brute.settle(d)
    got = {
        r.id: (r.status, r.tipo_operacao, r.mensagem_erro, r.valor, r.data_vencimento, r.situacao_pagamento)
        for r in queries.outcome_settle(spark, d).collect()
    }
    assert got == want


@pytest.mark.parametrize("folder", FOLDERS)
def test_cycle_counts_add_up(spark, folder):
    d = data_dir(folder)
    n_reconcile = queries.reconcile(spark, d).count()
    counts = queries.reconciliation_counts(spark, d).collect()
    assert sum(r.n for r in counts) == n_reconcile
    rollup = queries.batch_summary(spark, d).collect()[0]
    assert rollup.total == n_reconcile
    assert rollup.total == rollup.sucesso + rollup.puladas + rollup.falhas


@pytest.mark.parametrize("folder", FOLDERS)
def test_payloads_are_well_formed(spark, folder):
    import json

    d = data_dir(folder)
    for r in queries.payload_full(spark, d).collect():
        body = json.loads(r.payload)
        assert list(body) == [
            "id", "nova_uc", "data_vencimento", "data_referencia", "valor", "arquivo_fatura",
            "nome_arquivo_fatura", "data_encontrada", "situacao_pagamento", "situacao_energia_a", "tipo_tensao", "tipo_gd",
        ]
        assert body["tipo_tensao"] is None and body["situacao_energia_a"] == "sem_injecao"
        assert decimal.Decimal(body["valor"]).as_tuple().exponent == -2
        assert "\n" not in body["arquivo_fatura"] and "\r" not in body["arquivo_fatura"]
    for r in queries.payload_status(spark, d).collect():
        assert list(json.loads(r.payload)) == ["id", "situacao_pagamento"]
