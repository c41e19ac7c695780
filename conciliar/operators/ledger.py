"""Ledger and run-table maintenance as pure ``old table -> new table`` functions.

Time is always an ``as_of`` argument, never the wall clock, so a replayed
batch computes the same rows.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .. import schemas
from ..functions.text import bare_unit, dot_decimal, iso_date
from .feed import actionable_rule, valid_rule

LEDGER_COLUMNS = [f.name for f in schemas.LEDGER.fields]
RUN_KEY = ["data_execucao", "cnpj_geradora", "nova_uc"]
RUN_COLUMNS = [f.name for f in schemas.RUNS.fields]


def ts_lit(value: str | dt.datetime) -> F.Column:
    """A TIMESTAMP_NTZ literal."""
    if isinstance(value, dt.datetime):
        value = value.strftime("%Y-%m-%d %H:%M:%S.%f")
    return F.to_timestamp_ntz(F.lit(value))


def ledger_typed(ledger: DataFrame) -> DataFrame:
    """The ledger with the amount as decimal(18,2) and the due date as a date."""
    return ledger.select(
        *[
            dot_decimal("valor").alias("valor") if c == "valor"
            else iso_date("data_vencimento").alias("data_vencimento") if c == "data_vencimento"
            else F.col(c)
            for c in LEDGER_COLUMNS
        ]
    )


def ledger_as_text(ledger: DataFrame) -> DataFrame:
    """Back to the stored form: amount and due date as text."""
    return ledger.select(
        *[F.col(c).cast("string").alias(c) if c in ("valor", "data_vencimento") else F.col(c) for c in LEDGER_COLUMNS]
    )


def feed_rejects(feed: DataFrame) -> DataFrame:
    """Feed rows that cannot become ledger rows: no id or no billing month."""
    return feed.filter(~valid_rule())


def first_sightings(feed: DataFrame) -> DataFrame:
    """Per id, the actionable row seen first (earliest fetch, then lowest position)."""
    w = Window.partitionBy("id").orderBy(F.col("fetched_at").asc(), F.col("feed_pos").asc())
    return (
        feed.filter(actionable_rule() & valid_rule())
        .withColumn("_rn", F.row_number().over(w))
        .filter(F.col("_rn") == 1)
        .drop("_rn")
    )


def new_ledger_rows(first: DataFrame, ledger: DataFrame, created: F.Column, unit: F.Column | None = None) -> DataFrame:
    """Ledger rows for sightings whose id the ledger does not hold yet; ``unit`` is the bare unit if it is known already."""
    fresh = first.join(ledger.select("id"), "id", "left_anti")
    null = {c: F.lit(None).cast(schemas.LEDGER[c].dataType) for c in LEDGER_COLUMNS}
    values = {
        **null,
        "id": F.col("id"),
        "nova_uc": unit if unit is not None else bare_unit("nova_uc"),
        "mes_referencia": F.col("data_referencia"),
        "cnpj_geradora": F.col("cnpj_geradora"),
        "status": F.lit("a_verificar"),
        "data_criacao": created,
        "tentativas": F.lit(0).cast("long"),
    }
    return fresh.select(*[values[c].alias(c) for c in LEDGER_COLUMNS])


def ledger_insert_new(feed: DataFrame, ledger: DataFrame, as_of: str) -> DataFrame:
    """Every ledger row unchanged plus unseen actionable ids as ``a_verificar``."""
    first = first_sightings(feed)
    return ledger.select(*LEDGER_COLUMNS).unionByName(new_ledger_rows(first, ledger, ts_lit(as_of)))


OUTCOME_FIELDS = ["status", "tipo_operacao", "mensagem_erro", "valor", "data_vencimento", "situacao_pagamento", "log_execucao"]


def ledger_apply_outcomes(ledger: DataFrame, outcomes: DataFrame, as_of: str) -> DataFrame:
    """Overwrite the outcome fields of matched rows, nulls included.

    ``outcomes`` has one row per id with the columns in ``OUTCOME_FIELDS``
    (in the ledger's types). Matched rows also get the processing time and
    one more attempt; ids the ledger lacks are ignored. Columns beside the
    ledger's own stay as they are.
    """
    o = outcomes.select(
        F.col("id"),
        F.lit(True).alias("_hit"),
        *[F.col(c).cast(schemas.LEDGER[c].dataType).alias(f"_o_{c}") for c in OUTCOME_FIELDS],
    )
    j = ledger.join(o, "id", "left")
    hit = F.col("_hit").isNotNull()
    new = {c: F.when(hit, F.col(f"_o_{c}")).otherwise(F.col(c)) for c in OUTCOME_FIELDS}
    new["data_processamento"] = F.when(hit, ts_lit(as_of)).otherwise(F.col("data_processamento"))
    new["tentativas"] = F.when(hit, F.col("tentativas") + 1).otherwise(F.col("tentativas"))
    more = [c for c in ledger.columns if c not in LEDGER_COLUMNS]
    return j.select(*[new.get(c, F.col(c)).alias(c) for c in LEDGER_COLUMNS], *more)


def reset_scope(id: int | None = None, generator: str | None = None) -> F.Column:
    """Rows a reset may touch: one id, else one generator (exact text), else all."""
    if id is not None:
        return F.col("id") == F.lit(id)
    if generator is not None:
        return F.col("cnpj_geradora") == F.lit(generator)
    return F.lit(True)


def ledger_reset_errors(ledger: DataFrame, id: int | None = None, generator: str | None = None) -> DataFrame:
    """``erro`` rows in scope go back to ``a_verificar`` with no message; all else stays."""
    hit = (F.col("status") == "erro") & reset_scope(id, generator)
    return ledger.select(
        *[
            F.when(hit, F.lit("a_verificar")).otherwise(F.col(c)).alias(c) if c == "status"
            else F.when(hit, F.lit(None).cast("string")).otherwise(F.col(c)).alias(c) if c == "mensagem_erro"
            else F.col(c)
            for c in LEDGER_COLUMNS
        ]
    )


def reset_count(ledger: DataFrame, id: int | None = None, generator: str | None = None) -> DataFrame:
    """One row: how many rows ``ledger_reset_errors`` would reset."""
    return ledger.agg(F.count_if((F.col("status") == "erro") & reset_scope(id, generator)).alias("resetadas"))


def reset_counts(ledger: DataFrame) -> DataFrame:
    """How many rows a reset would move back to ``a_verificar``, for each scope it takes.

    One row per generator as the ledger writes it (``escopo`` ``geradora``,
    zeros included: a reset by generator matches that exact text) and one
    row for the whole ledger (``escopo`` ``todas``, no generator), present
    even when the ledger is empty. ``linhas`` is the scope's row count. The
    total is summed from the per-generator rows, so the ledger is
    aggregated once and its shuffle is reused.
    """
    per_gen = ledger.groupBy("cnpj_geradora").agg(
        F.count_if(F.col("status") == "erro").alias("resetadas"),
        F.count(F.lit(1)).alias("linhas"),
    )
    total = per_gen.agg(
        F.coalesce(F.sum("resetadas"), F.lit(0)).cast("long").alias("resetadas"),
        F.coalesce(F.sum("linhas"), F.lit(0)).cast("long").alias("linhas"),
    )
    return per_gen.select(F.lit("geradora").alias("escopo"), "cnpj_geradora", "resetadas", "linhas").unionByName(
        total.select(F.lit("todas").alias("escopo"), F.lit(None).cast("string").alias("cnpj_geradora"), "resetadas", "linhas")
    )


def purge_rule(as_of: str, dias: int = 90) -> F.Column:
    """``sucesso`` rows processed strictly before ``as_of`` minus ``dias`` days."""
    cutoff = ts_lit(as_of) - F.make_dt_interval(F.lit(dias))
    return F.coalesce((F.col("status") == "sucesso") & (F.col("data_processamento") < cutoff), F.lit(False))


def ledger_purge(ledger: DataFrame, as_of: str, dias: int = 90) -> DataFrame:
    """The ledger without old successful rows; a null processing time stays."""
    return ledger.filter(~purge_rule(as_of, dias))


def purge_count(ledger: DataFrame, as_of: str, dias: int = 90) -> DataFrame:
    """One row: how many rows ``ledger_purge`` deletes."""
    return ledger.agg(F.count_if(purge_rule(as_of, dias)).alias("removidas"))


def purge_preview(ledger: DataFrame, as_of: str, dias: int = 90) -> DataFrame:
    """One row: the cutoff a purge uses, and how many rows it deletes and keeps.

    Lets an operator check a retention setting before running
    ``ledger_purge``; both come from the same rule.
    """
    gone = purge_rule(as_of, dias)
    return ledger.agg(
        F.count_if(gone).alias("removidas"),
        F.count_if(~gone).alias("mantidas"),
    ).select(
        F.lit(dias).cast("int").alias("dias"),
        (ts_lit(as_of) - F.make_dt_interval(F.lit(dias))).alias("corte"),
        "removidas",
        "mantidas",
    )


def runs_upsert(runs: DataFrame) -> DataFrame:
    """One run per day, generator and unit: the latest start wins, ties to the highest id.

    ``runs`` may mix the stored table (no ``id``) with new run records; a
    stored row ranks below a new record with the same start.
    """
    if "id" not in runs.columns:
        runs = runs.withColumn("id", F.lit(None).cast("long"))
    w = Window.partitionBy(*RUN_KEY).orderBy(F.col("data_hora_inicio").desc(), F.col("id").desc_nulls_last())
    return runs.withColumn("_rn", F.row_number().over(w)).filter(F.col("_rn") == 1).select(*RUN_COLUMNS)


def ledger_integrity(current: DataFrame, ledger: DataFrame) -> DataFrame:
    """Per generator: ids in the current feed, in the ledger, in both, and on one side only."""
    from ..functions.text import digits

    f = current.select("id", F.col("gen").alias("_gf"), F.lit(True).alias("_f"))
    led = ledger.select("id", digits("cnpj_geradora").alias("_gl"), F.lit(True).alias("_l"))
    j = f.join(led, "id", "full_outer").withColumn("gen", F.coalesce("_gf", "_gl"))
    in_f = F.col("_f").isNotNull()
    in_l = F.col("_l").isNotNull()
    return j.groupBy("gen").agg(
        F.count_if(in_f).alias("no_feed"),
        F.count_if(in_l).alias("no_ledger"),
        F.count_if(in_f & in_l).alias("em_ambos"),
        F.count_if(in_f & ~in_l).alias("so_feed"),
        F.count_if(~in_f & in_l).alias("so_ledger"),
    )


def forced_retry_scope(current: DataFrame, ledger: DataFrame) -> DataFrame:
    """Current invoices only a forced run would retry: their ledger status is ``erro``."""
    errs = ledger.filter(F.col("status") == "erro").select("id", "tentativas", "mensagem_erro", "data_processamento")
    return current.select("id", "gen", "nova_uc").join(errs, "id", "inner")
