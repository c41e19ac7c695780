"""From decisions to outcomes: delivery answers, messages, outcomes, audit and run roll-ups."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.display import rate_text
from .reconcile import EMPTY_UNIT_MESSAGE

ENERGY_SITUATION = "sem_injecao"
FULL_PAYLOAD_FIELDS = [
    "id", "nova_uc", "data_vencimento", "data_referencia", "valor", "arquivo_fatura",
    "nome_arquivo_fatura", "data_encontrada", "situacao_pagamento", "situacao_energia_a",
    "tipo_tensao", "tipo_gd",
]
# What the create message takes from a decision, and the generator that its file lies under.
ATTACHED_COLUMNS = ["id", "gen", "nova_uc", "data_referencia", "valor_card", "venc_card", "situacao_card"]


def receipts_latest(receipts: DataFrame) -> DataFrame:
    """Per invoice, the receipt that counts and whether the message was delivered.

    The latest ``sent_at`` counts; at a tie a 200 wins, else the highest
    code. One aggregation by id, combined map-side.
    """
    best = F.max(
        F.struct(
            F.col("sent_at"),
            (F.col("status_code") == 200).alias("ok"),
            F.col("status_code"),
            F.col("endpoint"),
        )
    )
    return (
        receipts.groupBy("id")
        .agg(F.count(F.lit(1)).alias("recibos"), best.alias("_b"))
        .select(
            "id",
            "recibos",
            F.col("_b.status_code").alias("status_code"),
            F.col("_b.endpoint").alias("endpoint"),
            F.col("_b.sent_at").alias("sent_at"),
            (F.col("_b.status_code") == 200).alias("entregue"),
        )
    )


OUTCOME_COLUMNS = ["id", "status", "tipo_operacao", "mensagem_erro", "valor", "data_vencimento", "situacao_pagamento"]



def delivery_failures(receipts: DataFrame) -> DataFrame:
    """Delivery answers per endpoint and status code, and how many invoices end there.

    ``respostas`` counts answers, ``faturas`` the invoices that got one,
    ``finais`` the invoices whose counting receipt (``receipts_latest``)
    has this endpoint and code: for a failure code, the invoices still
    undelivered because of it; ``respostas`` beyond that were fixed by a
    retry. ``primeira`` and ``ultima`` bound the answers in time. Both
    aggregations combine map-side, and the distinct count is keyed by
    invoice, so a code that holds most answers still spreads over tasks.
    """
    per_code = receipts.groupBy("endpoint", "status_code").agg(
        F.count(F.lit(1)).alias("respostas"),
        F.count_distinct("id").alias("faturas"),
        F.min("sent_at").alias("primeira"),
        F.max("sent_at").alias("ultima"),
    )
    final = receipts_latest(receipts).groupBy("endpoint", "status_code").agg(F.count(F.lit(1)).alias("finais"))
    return per_code.join(final, ["endpoint", "status_code"], "left").select(
        "endpoint",
        "status_code",
        (F.col("status_code") == 200).alias("sucesso"),
        "respostas",
        "faturas",
        F.coalesce(F.col("finais"), F.lit(0)).cast("long").alias("finais"),
        "primeira",
        "ultima",
    )


def outcome_settle(decisions: DataFrame, files: DataFrame, answers: DataFrame) -> DataFrame:
    """One outcome per decision (the ``OUTCOME_COLUMNS``)."""
    return settle_decisions(decisions, files, answers).select(*OUTCOME_COLUMNS)


def settle_decisions(decisions: DataFrame, files: DataFrame, answers: DataFrame) -> DataFrame:
    """Each decision's generator, unit and page state next to its outcome.

    ``files`` is ``attachment_scan`` output (only its keys are read) and
    ``answers`` is ``receipts_latest`` output. A decided ``erro``, a
    required PDF that is missing, or a message without a 200 answer makes
    the invoice ``erro``. Each decision is read once: file presence and
    answer are joined onto it directly.
    """
    keys = files.select(
        "gen", "nova_uc", F.col("mes_referencia").alias("data_referencia"), F.lit(True).alias("_file")
    )
    ans = answers.select("id", F.col("status_code").alias("_code"))
    j = decisions.join(keys, ["gen", "nova_uc", "data_referencia"], "left").join(ans, "id", "left")
    failed = (
        (F.col("tipo_operacao") == "erro")
        | (F.col("pdf") & ~F.coalesce(F.col("_file"), F.lit(False)))
        | ((F.col("mensagem") != "none") & ~F.coalesce(F.col("_code") == 200, F.lit(False)))
    )
    ok = ~failed
    found = ok & (F.col("tipo_operacao") != "nao_encontrada")
    scheduled = F.col("tarefa") == "fatura_agendado"
    return j.select(
        "id",
        "gen",
        "nova_uc",
        "estado",
        F.when(failed, F.lit("erro")).otherwise(F.lit("sucesso")).alias("status"),
        F.when(failed, F.lit("erro")).otherwise(F.col("tipo_operacao")).alias("tipo_operacao"),
        F.when(failed, F.concat(F.lit("Falha ao processar "), F.col("tarefa")))
        .when(F.col("estado") == "empty", F.lit(EMPTY_UNIT_MESSAGE))
        .alias("mensagem_erro"),
        F.when(found & ~scheduled, F.col("valor_card")).alias("valor"),
        F.when(found & ~scheduled, F.col("venc_card")).alias("data_vencimento"),
        F.when(found, F.col("situacao_card")).alias("situacao_pagamento"),
    )


def payload_full(attached: DataFrame, found_at: str) -> DataFrame:
    """The 12-field create message for decisions that have their PDF.

    ``found_at`` is the cycle's clock, written ``YYYY-MM-DD HH:MM:SS``.
    """
    rows = attached.filter(F.col("nome_arquivo_fatura").isNotNull()).select(
        "id",
        "nova_uc",
        F.date_format("venc_card", "yyyy-MM-dd").alias("data_vencimento"),
        "data_referencia",
        F.col("valor_card").cast("string").alias("valor"),
        "arquivo_fatura",
        "nome_arquivo_fatura",
        F.lit(found_at).alias("data_encontrada"),
        F.col("situacao_card").alias("situacao_pagamento"),
        F.lit(ENERGY_SITUATION).alias("situacao_energia_a"),
        F.lit(None).cast("string").alias("tipo_tensao"),
        F.lit(None).cast("string").alias("tipo_gd"),
    )
    payload = F.to_json(F.struct(*FULL_PAYLOAD_FIELDS), {"ignoreNullFields": "false"})
    return rows.withColumn("payload", payload)


def payload_status(decisions: DataFrame) -> DataFrame:
    """The ``{id, situacao_pagamento}`` update message for status-only changes."""
    rows = decisions.filter(F.col("mensagem") == "status").select(
        "id", F.col("situacao_card").alias("situacao_pagamento")
    )
    payload = F.to_json(F.struct("id", "situacao_pagamento"), {"ignoreNullFields": "false"})
    return rows.withColumn("payload", payload)


def audit_trail(decisions: DataFrame) -> DataFrame:
    """Why each decided invoice got its outcome, as columns and a readable log.

    The months seen on the page travel with each decision, so the audit
    is a projection of the decisions.
    """
    meses = F.coalesce(F.col("meses_vistos"), F.array().cast("array<string>"))
    rows = decisions.select(
        "id",
        "tarefa",
        meses.alias("meses_vistos"),
        "card_pos",
        F.col("valor").alias("valor_anterior"),
        F.col("valor_card").alias("valor_novo"),
        F.col("tipo_operacao").alias("resultado"),
        "data_referencia",
        "situacao_pagamento",
        "situacao_card",
        "data_vencimento",
        "venc_card",
    )
    na = F.lit("-")
    log = F.concat_ws(
        "\n",
        F.concat(F.lit("tarefa: "), F.col("tarefa")),
        F.concat(F.lit("mes procurado: "), F.col("data_referencia")),
        F.concat(F.lit("meses no portal: "), F.array_join("meses_vistos", ", ", "?")),
        F.concat(F.lit("cartao: "), F.coalesce(F.col("card_pos").cast("string"), na)),
        F.concat(
            F.lit("valor: "), F.coalesce(F.col("valor_anterior"), na), F.lit(" -> "),
            F.coalesce(F.col("valor_novo").cast("string"), na),
        ),
        F.concat(
            F.lit("vencimento: "), F.coalesce(F.col("data_vencimento"), na), F.lit(" -> "),
            F.coalesce(F.col("venc_card").cast("string"), na),
        ),
        F.concat(
            F.lit("situacao: "), F.coalesce(F.col("situacao_pagamento"), na), F.lit(" -> "),
            F.coalesce(F.col("situacao_card"), na),
        ),
        F.concat(F.lit("resultado: "), F.col("resultado")),
    )
    return rows.select(
        "id", "tarefa", "meses_vistos", "card_pos", "valor_anterior", "valor_novo", "resultado",
        log.alias("log_execucao"),
    )


def unit_run_rollup(settled: DataFrame) -> DataFrame:
    """Per unit: total, successes, errors and skipped, and the run status.

    ``settled`` is ``settle_decisions`` output. A unit on an empty page
    counts its invoices as skipped, so its run is ``falha`` although every
    invoice succeeded.
    """
    empty = F.col("estado") == "empty"
    agg = settled.groupBy("gen", "nova_uc").agg(
        F.count(F.lit(1)).alias("total_faturas"),
        F.count_if((F.col("status") == "sucesso") & ~empty).alias("faturas_sucesso"),
        F.count_if(F.col("status") == "erro").alias("faturas_erro"),
        F.count_if(empty).alias("faturas_puladas"),
    )
    return agg.withColumn("status_execucao", run_status("faturas_sucesso", "total_faturas"))


def run_status(success: str, total: str) -> F.Column:
    """``completo`` when all succeed (0 of 0 too), ``parcial`` with some, else ``falha``."""
    return (
        F.when(F.col(success) == F.col(total), F.lit("completo"))
        .when(F.col(success) > 0, F.lit("parcial"))
        .otherwise(F.lit("falha"))
    )


def batch_summary(rollup: DataFrame) -> DataFrame:
    """One line for the cycle: total, successes, skipped, failures as the remainder."""
    z = F.lit(0).cast("long")
    return rollup.agg(
        F.coalesce(F.sum("total_faturas"), z).alias("total"),
        F.coalesce(F.sum("faturas_sucesso"), z).alias("sucesso"),
        F.coalesce(F.sum("faturas_puladas"), z).alias("puladas"),
    ).withColumn("falhas", F.col("total") - F.col("sucesso") - F.col("puladas"))


def generator_run_summary(generators: DataFrame, unreachable: DataFrame) -> DataFrame:
    """Generators that succeeded and failed, their rate, and the cycle's overall result.

    A generator fails only when one of its units is blocked on the portal;
    no work, invoice errors and missing pages are still success.
    """
    from ..functions.text import digits

    blocked = unreachable.filter(F.col("motivo") == "blocked").select("gen").distinct().withColumn("_b", F.lit(True))
    per_gen = generators.select(digits("cnpj_geradora").alias("gen")).join(blocked, "gen", "left")
    agg = per_gen.agg(
        F.count_if(F.col("_b").isNull()).alias("sucesso"),
        F.count_if(F.col("_b").isNotNull()).alias("falha"),
    )
    return agg.select(
        "sucesso",
        "falha",
        rate_text(F.col("sucesso"), F.col("sucesso") + F.col("falha")).alias("taxa"),
        (F.col("sucesso") >= 1).alias("geral"),
    )
