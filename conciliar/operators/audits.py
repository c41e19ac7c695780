"""Checks across tables: deliveries, overlooked portal changes, the backlog's reasons and unusual amounts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.text import bare_unit, digits, dot_decimal
from .feed import actionable_rule, latest_observations
from .registry import scope_digits

# Operations whose message must have reached the back office.
DELIVERED_OPERATIONS = ("criada", "atualizada", "situacao_alterada")


def delivery_audit(receipts: DataFrame, ledger: DataFrame, feed: DataFrame) -> DataFrame:
    """Invoices whose ledger row, delivery answer and feed contradict each other.

    ``nao_registrada``: delivered, but not a success in the ledger, so the
    message may go out again. ``nao_entregue``: a success that needed a
    message, without a delivered one. ``sem_efeito``: a status update was
    delivered, and the next fetch still shows the status from before it.
    The latest answer counts (a 200, then the highest code, then an update
    wins a tie). Only invoices with a delivered update are looked up in the
    feed, and their sightings are reduced to two before the shuffle.
    """
    answer = F.struct("sent_at", (F.col("status_code") == 200).alias("entregue"), "status_code", (F.col("endpoint") == "atualizar").alias("atualiza"))
    last = receipts.groupBy("id").agg(F.max(answer).alias("_r")).select("id", "_r.sent_at", "_r.entregue", "_r.atualiza")

    updates = last.filter("entregue and atualiza").select("id", "sent_at")
    before = F.struct("fetched_at", (-F.col("feed_pos")).alias("pos"), "situacao_pagamento")
    after = F.struct("fetched_at", "feed_pos", "situacao_pagamento")
    earlier = F.col("fetched_at") <= F.col("sent_at")
    seen = feed.join(updates, "id").groupBy("id").agg(F.max(F.when(earlier, before)).alias("antes"), F.min(F.when(~earlier, after)).alias("depois"))
    same = F.col("antes.situacao_pagamento").eqNullSafe(F.col("depois.situacao_pagamento"))
    idle = seen.filter(F.col("antes").isNotNull() & F.col("depois").isNotNull() & same).select("id", F.lit(True).alias("parada"))

    delivered = F.coalesce("entregue", F.lit(False))
    success = F.coalesce(F.col("status") == "sucesso", F.lit(False))
    problems = F.array_compact(
        F.array(
            F.when(success & F.col("tipo_operacao").isin(*DELIVERED_OPERATIONS) & ~delivered, "nao_entregue"),
            F.when(delivered & ~success, "nao_registrada"),
            F.when(F.col("parada"), "sem_efeito"),
        )
    )
    rows = last.join(ledger.select("id", "status", "tipo_operacao"), "id", "full").join(idle, "id", "left")
    return rows.select("id", problems.alias("problemas"), "sent_at", "status").filter(F.size("problemas") > 0)


def settled_on_newer_page(ledger: DataFrame, latest: DataFrame, pages: DataFrame) -> DataFrame:
    """Successes of the typed ``ledger`` whose unit has a readable latest page captured after they were processed, with its ``page_id``."""
    done = ledger.filter(F.col("status") == "sucesso").withColumn("gen", digits("cnpj_geradora"))
    readable = latest.filter(F.col("estado") == "ok").select("page_id", "gen", "nova_uc").join(pages.select("page_id", "captured_at"), "page_id")
    newer = F.col("data_processamento").isNull() | (F.col("captured_at") > F.col("data_processamento"))
    return done.join(readable, ["gen", "nova_uc"]).filter(newer)


def overlooked_changes(settled: DataFrame, cards: DataFrame) -> DataFrame:
    """Settled invoices whose card on that page has appeared or differs from what the ledger recorded.

    ``settled`` comes from ``settled_on_newer_page`` and ``cards`` holds the
    typed cards of those pages. The first card of the billing month counts,
    months compare as exact text, and a value missing on either side is no
    difference.
    """
    first = cards.groupBy("page_id", "mes_referencia").agg(F.min(F.struct("card_pos", "situacao", "valor", "vencimento")).alias("card"))
    differs = {"situacao": "situacao_pagamento", "valor": "valor", "vencimento": "data_vencimento"}
    changed = F.array_compact(F.array(*[F.when(F.col(stored) != F.col(f"card.{name}"), name) for name, stored in differs.items()]))
    appeared = F.col("tipo_operacao").eqNullSafe(F.lit("nao_encontrada"))
    rows = settled.join(first, ["page_id", "mes_referencia"])
    return rows.select("id", "page_id", F.when(appeared, F.array(F.lit("apareceu"))).otherwise(changed).alias("mudancas"), "card.situacao", "card.valor", "card.vencimento").filter(F.size("mudancas") > 0)


def pending_reasons(ledger: DataFrame, feed: DataFrame, generators: DataFrame, latest: DataFrame) -> DataFrame:
    """Every unfinished ledger row with the first thing that keeps the next cycle from finishing it.

    In this order: ``ausente`` (the feed never had it), ``nao_acionavel``
    (its latest observation asks for nothing), ``geradora_fora`` (its
    generator is not registered), ``erro`` (waits for a reset or a forced
    run), ``bloqueada`` or ``sem_pagina`` (its unit can't be read), else
    ``pronta``.
    """
    rows = ledger.filter(F.col("status") != "sucesso").select("id", digits("cnpj_geradora").alias("gen"), "status", "data_criacao")
    actionable = actionable_rule() & F.col("data_referencia").isNotNull()
    seen = latest_observations(feed).select("id", digits("cnpj_geradora").alias("_gen"), bare_unit("nova_uc").alias("_uc"), F.coalesce(actionable, F.lit(False)).alias("_acionavel"))
    registered = scope_digits(generators).select(F.col("gen").alias("_gen"), F.lit(True).alias("_registrada"))
    pages = latest.select(F.col("gen").alias("_gen"), F.col("nova_uc").alias("_uc"), "estado")
    reason = (
        F.when(F.col("_acionavel").isNull(), "ausente")
        .when(~F.col("_acionavel"), "nao_acionavel")
        .when(F.col("_registrada").isNull(), "geradora_fora")
        .when(F.col("status") == "erro", "erro")
        .when(F.col("estado").isNull(), "sem_pagina")
        .when(F.col("estado") == "blocked", "bloqueada")
        .otherwise("pronta")
    )
    joined = rows.join(seen, "id", "left").join(registered, "_gen", "left").join(pages, ["_gen", "_uc"], "left")
    return joined.select("id", "gen", "status", "data_criacao", reason.alias("motivo"))


def amount_deviation(current: DataFrame, feed: DataFrame) -> DataFrame:
    """Each open invoice's amount against the median of what its unit was billed in other months.

    The median depends on unit and month alone, so it is worked out once per
    pair, from the unit's distinct amounts with their counts: a unit with
    very many invoices costs months times distinct amounts, not pairs of
    invoices. Paid invoices and those under another generator count too.
    """
    amount = dot_decimal("valor").alias("valor")
    opened = current.select("id", "gen", "nova_uc", "data_referencia", amount).filter(F.col("valor").isNotNull())
    billed = latest_observations(feed).select(bare_unit("nova_uc").alias("nova_uc"), F.col("data_referencia").alias("_mes"), amount.alias("_valor"))
    billed = billed.dropna().groupBy("nova_uc", "_mes", "_valor").agg(F.count("*").alias("_n"))
    months = opened.select("nova_uc", "data_referencia").distinct()
    others = months.join(billed, "nova_uc").filter(F.col("_mes") != F.col("data_referencia"))
    usual = others.groupBy("nova_uc", "data_referencia").agg(F.sum("_n").alias("n"), F.percentile("_valor", F.lit(0.5), F.col("_n")).alias("mediana"))
    return opened.join(usual, ["nova_uc", "data_referencia"], "left").select(
        "id", "gen", "nova_uc", "data_referencia", "valor", F.coalesce("n", F.lit(0)).cast("long").alias("n"), "mediana",
        F.try_divide(F.col("valor").cast("double"), "mediana").alias("razao"),
    )
