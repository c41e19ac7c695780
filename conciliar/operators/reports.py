"""Ledger statistics and the day / date-range reports.

Reports read the current ledger, so a retry or a purge changes past days.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.display import duration_text, floor_seconds, rate_text
from ..functions.text import digits, placeholder
from .ordering import global_position, top_position

UNRECORDED = "Não registrado"
NA = "N/A"


def as_date(value: str | dt.date) -> dt.date:
    return value if isinstance(value, dt.date) else dt.date.fromisoformat(value)


def check_period(inicio: str | dt.date, fim: str | dt.date) -> tuple[dt.date, dt.date]:
    """Validated inclusive period; an end before the start is an error."""
    a, b = as_date(inicio), as_date(fim)
    if b < a:
        raise ValueError(f"period ends ({b}) before it starts ({a})")
    return a, b


def period_rows(ledger: DataFrame, inicio, fim) -> DataFrame:
    """Ledger rows processed on a date in ``[inicio, fim]``.

    Written as a range on the timestamp so the Parquet scan can skip row
    groups; a null processing time is never in a period.
    """
    a, b = check_period(inicio, fim)
    lo = F.to_timestamp_ntz(F.lit(a.isoformat()))
    hi = F.to_timestamp_ntz(F.lit((b + dt.timedelta(days=1)).isoformat()))
    return ledger.filter((F.col("data_processamento") >= lo) & (F.col("data_processamento") < hi))


def status_counts(ledger: DataFrame) -> list[F.Column]:
    s = F.col("status")
    return [
        F.count(F.lit(1)).alias("total"),
        F.count_if(s == "a_verificar").alias("a_verificar"),
        F.count_if(s == "sucesso").alias("sucesso"),
        F.count_if(s == "erro").alias("erro"),
    ]


def status_stats(ledger: DataFrame) -> DataFrame:
    """Counts by status per stored generator text, plus an overall row (generator null).

    The overall row comes from a global aggregate, so it exists even for an
    empty ledger; the per-generator rows are a partial-plus-final aggregate.
    """
    per_gen = ledger.groupBy("cnpj_geradora").agg(*status_counts(ledger))
    overall = ledger.agg(*status_counts(ledger)).select(F.lit(None).cast("string").alias("cnpj_geradora"), "*")
    return per_gen.unionByName(overall)


def status_distribution(ledger: DataFrame) -> DataFrame:
    """Rows per status value present."""
    return ledger.groupBy("status").agg(F.count(F.lit(1)).alias("n"))


def pending_by_generator(ledger: DataFrame) -> DataFrame:
    """``a_verificar`` rows per stored generator text, largest first.

    The ranking runs over one row per generator, a registry-sized table.
    """
    counts = ledger.filter(F.col("status") == "a_verificar").groupBy("cnpj_geradora").agg(
        F.count(F.lit(1)).alias("n")
    )
    w = Window.orderBy(F.col("n").desc(), F.col("cnpj_geradora").asc())
    return counts.select(F.row_number().over(w).cast("long").alias("posicao"), "cnpj_geradora", "n")


def pending_top50(ledger: DataFrame, n: int = 50) -> DataFrame:
    """The first ``n`` ``a_verificar`` rows by generator, unit, month (as text) and id."""
    rows = ledger.filter(F.col("status") == "a_verificar").select(
        "id", "nova_uc", "mes_referencia", "cnpj_geradora", "data_criacao"
    )
    order = [F.col("cnpj_geradora"), F.col("nova_uc"), F.col("mes_referencia"), F.col("id")]
    return top_position(rows, order, n).select(
        "posicao", "id", "nova_uc", "mes_referencia", "cnpj_geradora", "data_criacao"
    )


def ledger_lookup(
    ledger: DataFrame,
    id: int | None = None,
    nova_uc: str | None = None,
    status: str | None = None,
    tipo_operacao: str | None = None,
    n: int = 50,
) -> DataFrame:
    """Ledger rows matching every given filter, newest first, at most ``n``."""
    rows = ledger
    for c, v in (("id", id), ("nova_uc", nova_uc), ("status", status), ("tipo_operacao", tipo_operacao)):
        if v is not None:
            rows = rows.filter(F.col(c) == F.lit(v))
    order = [F.col("data_criacao").desc(), F.col("id").desc()]
    return top_position(rows, order, n).select(
        "posicao", "id", "nova_uc", "mes_referencia", "cnpj_geradora", "status", "tipo_operacao",
        "data_criacao", "data_processamento", "tentativas", "mensagem_erro", "log_execucao",
    )


def ledger_queue(ledger: DataFrame, force: bool = False) -> DataFrame:
    """Per stored generator, rows still to process (errors too when forced), by unit and month."""
    wanted = ["a_verificar", "erro"] if force else ["a_verificar"]
    rows = ledger.filter(F.col("status").isin(*wanted)).select(
        "cnpj_geradora", "id", "nova_uc", "mes_referencia", "status"
    )
    order = [F.col("cnpj_geradora"), F.col("nova_uc"), F.col("mes_referencia"), F.col("id")]
    return global_position(rows, order, group=["cnpj_geradora"]).select(
        "cnpj_geradora", "posicao", "id", "nova_uc", "mes_referencia", "status"
    )


def report_totals(ledger: DataFrame, inicio, fim) -> DataFrame:
    """One row for the period: processed, successes, errors and the success rate."""
    a, b = check_period(inicio, fim)
    p = period_rows(ledger, a, b)
    agg = p.agg(
        F.count(F.lit(1)).alias("total"),
        F.count_if(F.col("status") == "sucesso").alias("sucesso"),
        F.count_if(F.col("status") == "erro").alias("erro"),
    )
    return agg.select(
        F.lit(a).alias("inicio"),
        F.lit(b).alias("fim"),
        "total",
        "sucesso",
        "erro",
        rate_text(F.col("sucesso"), F.col("total")).alias("taxa"),
    )


def report_by_operation(ledger: DataFrame, inicio, fim) -> DataFrame:
    """Period rows per operation; an unrecorded operation gets its own label."""
    p = period_rows(ledger, inicio, fim)
    counts = p.groupBy(placeholder("tipo_operacao", UNRECORDED).alias("tipo_operacao")).agg(
        F.count(F.lit(1)).alias("n")
    )
    w = Window.orderBy("tipo_operacao")
    return counts.select(F.row_number().over(w).cast("long").alias("ordem"), "tipo_operacao", "n")


def report_by_generator(ledger: DataFrame, inicio, fim) -> DataFrame:
    """Per stored generator text: period rows, successes, everything else, rate."""
    p = period_rows(ledger, inicio, fim)
    agg = p.groupBy("cnpj_geradora").agg(
        F.count(F.lit(1)).alias("total"),
        F.count_if(F.col("status") == "sucesso").alias("sucesso"),
    )
    return agg.select(
        "cnpj_geradora",
        "total",
        "sucesso",
        (F.col("total") - F.col("sucesso")).alias("erro"),
        rate_text(F.col("sucesso"), F.col("total")).alias("taxa"),
    )


INVOICE_REPORT_COLUMNS = [
    "posicao", "id", "nova_uc", "mes_referencia", "cnpj_geradora", "status", "tipo_operacao", "valor",
    "data_vencimento", "situacao_pagamento", "data_processamento", "tentativas", "mensagem_erro",
]


def invoice_display(rows: DataFrame) -> DataFrame:
    """Display values: ``N/A`` for missing values, ``R$`` before an amount."""
    valor = F.when(F.coalesce(F.col("valor"), F.lit("")) == "", F.lit(NA)).otherwise(
        F.concat(F.lit("R$ "), F.col("valor"))
    )
    return rows.select(
        "id", "nova_uc", "mes_referencia", "cnpj_geradora", "status",
        placeholder("tipo_operacao", NA).alias("tipo_operacao"),
        valor.alias("valor"),
        placeholder("data_vencimento", NA).alias("data_vencimento"),
        placeholder("situacao_pagamento", NA).alias("situacao_pagamento"),
        "data_processamento", "tentativas",
        F.coalesce(F.col("mensagem_erro"), F.lit("")).alias("mensagem_erro"),
    )


def report_invoices_day(ledger: DataFrame, dia) -> DataFrame:
    """Invoices processed on ``dia``, by generator, unit, month and id."""
    rows = invoice_display(period_rows(ledger, dia, dia))
    order = [F.col(c) for c in ("cnpj_geradora", "nova_uc", "mes_referencia", "id")]
    return global_position(rows, order).select(*INVOICE_REPORT_COLUMNS)


def report_invoices_range(ledger: DataFrame, inicio, fim) -> DataFrame:
    """Invoices processed in ``[inicio, fim]``, by processing time, generator, unit and id."""
    rows = invoice_display(period_rows(ledger, inicio, fim))
    order = [F.col(c) for c in ("data_processamento", "cnpj_geradora", "nova_uc", "id")]
    return global_position(rows, order).select(*INVOICE_REPORT_COLUMNS)


RUN_REPORT_COLUMNS = [
    "cnpj_geradora", "nova_uc", "total_faturas", "faturas_sucesso", "faturas_erro", "faturas_puladas",
    "status_execucao", "data_hora_inicio", "data_hora_fim", "duracao",
]


def report_runs_day(runs: DataFrame, dia) -> DataFrame:
    """Runs of ``dia`` by generator and unit, with their durations."""
    d = as_date(dia)
    rows = runs.filter(F.col("data_execucao") == F.lit(d)).withColumn(
        "duracao", duration_text("data_hora_inicio", "data_hora_fim")
    )
    order = [F.col("cnpj_geradora"), F.col("nova_uc")]
    return global_position(rows, order).select("posicao", *RUN_REPORT_COLUMNS)


def report_runs_range(runs: DataFrame, inicio, fim) -> DataFrame:
    """Runs in ``[inicio, fim]`` by date, generator and unit, with durations."""
    a, b = check_period(inicio, fim)
    rows = runs.filter(F.col("data_execucao").between(F.lit(a), F.lit(b))).withColumn(
        "duracao", duration_text("data_hora_inicio", "data_hora_fim")
    )
    order = [F.col("data_execucao"), F.col("cnpj_geradora"), F.col("nova_uc")]
    return global_position(rows, order).select("posicao", "data_execucao", *RUN_REPORT_COLUMNS)


def daily_processing_trend(ledger: DataFrame) -> DataFrame:
    """Per processing date: rows processed and how they ended."""
    s = F.col("status")
    return (
        ledger.filter(F.col("data_processamento").isNotNull())
        .groupBy(F.to_date("data_processamento").alias("dia"))
        .agg(
            F.count(F.lit(1)).alias("processadas"),
            F.count_if(s == "sucesso").alias("sucesso"),
            F.count_if(s == "erro").alias("erro"),
            F.count_if(~s.isin("sucesso", "erro")).alias("outras"),
        )
    )


def run_duration_by_generator(runs: DataFrame) -> DataFrame:
    """Per generator digits: runs, runs with an end, mean and longest duration in seconds."""
    secs = floor_seconds("data_hora_inicio", "data_hora_fim")
    return runs.groupBy(digits("cnpj_geradora").alias("gen")).agg(
        F.count(F.lit(1)).alias("execucoes"),
        F.count("data_hora_fim").alias("com_fim"),
        F.avg(secs).alias("media_segundos"),
        F.max(secs).alias("max_segundos"),
    )


def state_report(ledger: DataFrame, runs: DataFrame, dia: str) -> DataFrame:
    """Per generator (digits) in the ledger: work pending, the day's results, and the units run and completed that day.

    ``dia`` is a date. A unit with several runs that day, under different
    spellings of its generator, counts by that of the latest cycle, then by
    the one started last, then by the highest id.
    """
    on_day = F.coalesce(F.to_date("data_processamento") == F.to_date(F.lit(dia)), F.lit(False))
    ok = F.coalesce(F.col("status") == "sucesso", F.lit(False))
    invoices = ledger.groupBy(digits("cnpj_geradora").alias("gen")).agg(
        F.count_if(F.col("status") == "a_verificar").alias("pendentes"),
        F.count_if(on_day).alias("processadas"),
        F.count_if(on_day & ok).alias("sucesso"),
        F.count_if(on_day & ~ok).alias("erro"),
    )
    last = (
        runs.filter(F.col("data_execucao") == F.to_date(F.lit(dia)))
        .groupBy(digits("cnpj_geradora").alias("gen"), "nova_uc")
        .agg(F.max_by("status_execucao", F.struct("ciclo", "data_hora_inicio", "id")).alias("_s"))
    )
    units = last.groupBy("gen").agg(F.count("*").alias("ucs"), F.count_if(F.col("_s") == "completo").alias("ucs_completas"))
    return invoices.join(units, "gen", "left").fillna(0, ["ucs", "ucs_completas"])


def stored_runs(ledger: DataFrame, runs: DataFrame, inicio, fim) -> DataFrame:
    """Unit runs of a date range with their durations, and the ledger rows processed for the unit on that day.

    ``runs`` carries the ``ciclo`` that stored each run: the latest cycle's
    run stands for a unit and day, whatever the spelling of its generator.
    """
    a, b = check_period(inicio, fim)
    key = ["data_execucao", "gen", "nova_uc"]
    last = Window.partitionBy(*key).orderBy(F.col("ciclo").desc(), F.col("data_hora_inicio").desc(), F.col("id").desc_nulls_last())
    rows = runs.filter(F.col("data_execucao").between(F.lit(a), F.lit(b))).withColumn("gen", digits("cnpj_geradora"))
    rows = rows.withColumn("_rn", F.row_number().over(last)).filter("_rn = 1")
    done = period_rows(ledger, a, b).groupBy(F.to_date("data_processamento").alias("data_execucao"), digits("cnpj_geradora").alias("gen"), "nova_uc").agg(F.count(F.lit(1)).alias("no_ledger"))
    return rows.join(done, key, "left").fillna(0, ["no_ledger"]).select(
        *key, "total_faturas", "faturas_sucesso", "faturas_erro", "faturas_puladas", "status_execucao", "data_hora_inicio", "data_hora_fim",
        duration_text("data_hora_inicio", "data_hora_fim").alias("duracao"), "no_ledger",
    )
