"""Gate and decide: which current invoices to process and what each one is.

The decision table, first matching line wins:

====================  ==========================================  ===================
page                  condition                                   tipo_operacao
====================  ==========================================  ===================
missing or blocked    (no decision; the ledger is left alone)
empty                                                             nao_encontrada
ok                    no card for the billing month               nao_encontrada
ok, agendado          card paga / a_vencer or vencida / other     situacao_alterada /
                                                                  sem_alteracao / erro
ok, other tasks       card amount or due date unreadable          erro
ok, pendente                                                      criada
ok, vencida/a_vencer  amount or due date differs from the feed    atualizada
ok, vencida/a_vencer  only the status differs                     situacao_alterada
ok, vencida/a_vencer  nothing differs                             sem_alteracao
====================  ==========================================  ===================
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.text import bare_unit, digits, dot_decimal, iso_date
from .pages import card_match

EMPTY_UNIT_MESSAGE = "UC sem faturas no portal"


def eligibility_gate(current: DataFrame, ledger: DataFrame, force: bool = False) -> DataFrame:
    """Current invoices with their ledger status and whether to process them.

    Absent from the ledger: yes. ``sucesso``: never, even forced. ``erro``:
    only when forced. Anything else (``a_verificar`` included): yes.
    """
    status = ledger.select("id", F.col("status").alias("status_ledger"))
    s = F.col("status_ledger")
    processar = (
        F.when(s.isNull(), F.lit(True))
        .when(s == "sucesso", F.lit(False))
        .when(s == "erro", F.lit(bool(force)))
        .otherwise(F.lit(True))
    )
    return current.join(status, "id", "left").withColumn("processar", processar)


def gate_summary(gated: DataFrame) -> DataFrame:
    """Per generator: current invoices, how many the gate lets through and skips, and units.

    ``ucs_com_trabalho`` counts units with at least one invoice to process,
    ``ucs`` every unit of the generator's current invoices.
    """
    return gated.groupBy("gen").agg(
        F.count(F.lit(1)).alias("faturas"),
        F.count_if("processar").alias("processar"),
        F.count_if(~F.col("processar")).alias("puladas"),
        F.count_distinct(F.when(F.col("processar"), F.col("nova_uc"))).alias("ucs_com_trabalho"),
        F.count_distinct("nova_uc").alias("ucs"),
    )


def eligible(gated: DataFrame) -> DataFrame:
    return gated.filter("processar").drop("processar")


def with_latest_page(invoices: DataFrame, latest: DataFrame) -> DataFrame:
    """Invoices with their unit's latest page (``estado`` null when there is none)."""
    return invoices.join(latest, ["gen", "nova_uc"], "left")


def unreachable_units(eligible_invoices: DataFrame, latest: DataFrame) -> DataFrame:
    """Units with work whose latest page is blocked or missing."""
    j = with_latest_page(eligible_invoices.select("id", "gen", "nova_uc"), latest.select("gen", "nova_uc", "estado"))
    motivo = F.when(F.col("estado").isNull(), F.lit("missing")).when(F.col("estado") == "blocked", F.lit("blocked"))
    return (
        j.withColumn("motivo", motivo)
        .filter(F.col("motivo").isNotNull())
        .groupBy("gen", "nova_uc", "motivo")
        .agg(F.count(F.lit(1)).alias("faturas"))
    )


def differences() -> dict[str, F.Column]:
    """How the matched card differs from the feed row, as the decision compares them.

    Amounts compare as decimals and due dates as dates; an unreadable or
    missing value on either side counts as a difference. Statuses compare
    as text, null equal only to null.
    """
    valor_feed = dot_decimal("valor")
    venc_feed = iso_date("data_vencimento")
    return {
        "valor_difere": ~(valor_feed.isNotNull() & F.col("valor_card").isNotNull() & (valor_feed == F.col("valor_card"))),
        "venc_difere": ~(venc_feed.isNotNull() & F.col("venc_card").isNotNull() & (venc_feed == F.col("venc_card"))),
        "situacao_difere": ~F.col("situacao_pagamento").eqNullSafe(F.col("situacao_card")),
    }


def decide(eligible_invoices: DataFrame, latest: DataFrame, cards_by_page: DataFrame) -> DataFrame:
    """One decision per eligible invoice whose latest page is ok or empty.

    Keeps the matched card's values (``card_pos``, ``valor_card``,
    ``venc_card``, ``situacao_card``), the months seen on the page and the
    page's ``page_id`` and ``estado`` for the steps after the decision.
    """
    reachable = latest.filter(F.col("estado").isin("ok", "empty"))
    matched = card_match(eligible_invoices, reachable, cards_by_page)
    # Cards of an empty page are never read.
    empty = F.col("estado") == "empty"
    for c in ("card_pos", "valor_card", "venc_card", "situacao_card"):
        matched = matched.withColumn(c, F.when(~empty, F.col(c)))
    matched = matched.withColumn(
        "meses_vistos", F.when(~empty, F.col("meses_vistos")).otherwise(F.array().cast("array<string>"))
    )

    diff = differences()
    sit = F.col("situacao_card")
    tarefa = F.col("tarefa")

    tipo = (
        F.when(empty, F.lit("nao_encontrada"))
        .when(F.col("card_pos").isNull(), F.lit("nao_encontrada"))
        .when(
            tarefa == "fatura_agendado",
            F.when(sit == "paga", F.lit("situacao_alterada"))
            .when(sit.isin("a_vencer", "vencida"), F.lit("sem_alteracao"))
            .otherwise(F.lit("erro")),
        )
        .when(F.col("valor_card").isNull() | F.col("venc_card").isNull(), F.lit("erro"))
        .when(tarefa == "fatura_pendente", F.lit("criada"))
        .when(~tarefa.isin("fatura_vencida", "fatura_a_vencer"), F.lit("erro"))
        .when(diff["valor_difere"] | diff["venc_difere"], F.lit("atualizada"))
        .when(diff["situacao_difere"], F.lit("situacao_alterada"))
        .otherwise(F.lit("sem_alteracao"))
    )
    decided = matched.withColumn("tipo_operacao", tipo)
    t = F.col("tipo_operacao")
    return decided.select(
        "*",
        t.isin("criada", "atualizada").alias("pdf"),
        F.when(t.isin("criada", "atualizada"), F.lit("full"))
        .when(t == "situacao_alterada", F.lit("status"))
        .otherwise(F.lit("none"))
        .alias("mensagem"),
    )


def reconcile_changes(decisions: DataFrame) -> DataFrame:
    """The comparison behind overdue and not-yet-due invoices with a matched card."""
    rows = decisions.filter(
        F.col("tarefa").isin("fatura_vencida", "fatura_a_vencer") & F.col("card_pos").isNotNull()
    )
    diff = differences()
    return rows.select(
        "id",
        dot_decimal("valor").alias("valor_feed"),
        "valor_card",
        iso_date("data_vencimento").alias("venc_feed"),
        "venc_card",
        "situacao_card",
        *[c.alias(name) for name, c in diff.items()],
        "tipo_operacao",
    )


def reconcile_pending(decisions: DataFrame) -> DataFrame:
    """New invoices: a readable matching card means created, with no comparison."""
    return decisions.filter(F.col("tarefa") == "fatura_pendente").select(
        "id",
        "tipo_operacao",
        F.col("valor_card").alias("valor"),
        F.col("venc_card").alias("vencimento"),
        F.col("situacao_card").alias("situacao"),
    )


def reconcile_scheduled(decisions: DataFrame) -> DataFrame:
    """Scheduled payments: only the colour is read, only a move to paid is reported."""
    return decisions.filter(F.col("tarefa") == "fatura_agendado").select("id", "situacao_card", "tipo_operacao")


def reconcile_empty_unit(decisions: DataFrame) -> DataFrame:
    """Invoices of a new, empty account: settled as successfully not found."""
    return decisions.filter(F.col("estado") == "empty").select(
        "id",
        "gen",
        "nova_uc",
        F.lit("sucesso").alias("status"),
        F.lit("nao_encontrada").alias("tipo_operacao"),
        F.lit(EMPTY_UNIT_MESSAGE).alias("mensagem_erro"),
    )


def portal_only(cards: DataFrame, feed: DataFrame) -> DataFrame:
    """Cards (the first of each unit and month) whose invoice no feed row ever carried.

    A feed row carries it if generator digits, bare unit and billing month
    are equal as text. ``outra_geradora`` tells whether some row has the
    unit and month under another generator.
    """
    rows = feed.select(digits("cnpj_geradora").alias("gen"), bare_unit("nova_uc").alias("nova_uc"), F.col("data_referencia").alias("mes_referencia")).distinct()
    other = rows.filter(F.col("gen") != "").select("nova_uc", "mes_referencia").distinct().withColumn("_outra", F.lit(True))
    missing = cards.join(rows, ["gen", "nova_uc", "mes_referencia"], "left_anti").join(other, ["nova_uc", "mes_referencia"], "left")
    return missing.select(
        "gen", "nova_uc", "mes_referencia", "page_id", "card_pos", "situacao", "valor", "vencimento",
        F.coalesce("_outra", F.lit(False)).alias("outra_geradora"),
    )


def control_totals(cards: DataFrame, observations: DataFrame, pages: DataFrame) -> DataFrame:
    """Per generator and billing month, invoices and amounts of the feed against those of the portal.

    Only units with a readable latest page count, on both sides. The feed
    side takes each invoice's latest observation, whatever its status;
    unreadable amounts add nothing.
    """
    readable = pages.filter(F.col("estado") == "ok").select("gen", "nova_uc")
    rows = observations.filter(F.col("data_referencia").isNotNull()).select(
        digits("cnpj_geradora").alias("gen"), bare_unit("nova_uc").alias("nova_uc"), F.col("data_referencia").alias("mes_referencia"), dot_decimal("valor").alias("valor")
    )
    key, kind, none = ["gen", "mes_referencia"], "decimal(28,2)", F.lit(None)
    sides = rows.join(readable, ["gen", "nova_uc"], "left_semi").select(*key, F.lit(1).alias("f"), F.lit(0).alias("c"), F.col("valor").alias("vf"), none.cast("decimal(18,2)").alias("vc"))
    sides = sides.unionByName(cards.select(*key, F.lit(0).alias("f"), F.lit(1).alias("c"), none.cast("decimal(18,2)").alias("vf"), F.col("valor").alias("vc")))
    total = lambda c: F.coalesce(F.sum(c), F.lit(0)).cast(kind)
    sums = sides.groupBy(*key).agg(F.sum("f").alias("faturas"), F.sum("c").alias("cards"), total("vf").alias("valor_feed"), total("vc").alias("valor_portal"))
    return sums.withColumn("diferenca", (F.col("valor_feed") - F.col("valor_portal")).cast(kind))
