"""Checks over worklist entries: per-document inventory and field audit."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

AUDITED_FIELDS = ("id", "nova_uc", "situacao_pagamento", "tarefa")


def worklist_inventory(entries: DataFrame) -> DataFrame:
    """Per fetch and document: entries, distinct units and statuses; plus a total line.

    The total line adds the documents' unit counts, so a unit under two
    documents counts twice; it is aggregated from the per-document rows.
    """
    per_doc = entries.groupBy("fetched_at", "arquivo").agg(
        F.count(F.lit(1)).alias("faturas"),
        F.count_distinct("nova_uc").alias("ucs"),
        F.array_join(F.array_sort(F.collect_set("situacao_pagamento")), ", ").alias("situacoes"),
    )
    totals = per_doc.groupBy("fetched_at").agg(
        F.sum("faturas").cast("long").alias("faturas"),
        F.sum("ucs").cast("long").alias("ucs"),
        F.count(F.lit(1)).alias("documentos"),
    )
    return per_doc.select(
        "fetched_at", "arquivo", "faturas", "ucs", "situacoes", F.lit(None).cast("long").alias("documentos")
    ).unionByName(
        totals.select(
            "fetched_at", F.lit(None).cast("string").alias("arquivo"), "faturas", "ucs",
            F.lit(None).cast("string").alias("situacoes"), "documentos",
        )
    )


def worklist_field_audit(entries: DataFrame) -> DataFrame:
    """Per fetch and required field: entries where it is null or empty, out of all entries."""
    missing = {
        f: F.count_if(F.col(f).isNull() | (F.col(f).cast("string") == "")).alias(f"_{f}") for f in AUDITED_FIELDS
    }
    agg = entries.groupBy("fetched_at").agg(F.count(F.lit(1)).alias("entradas"), *missing.values())
    stacked = ", ".join(f"'{f}', _{f}" for f in AUDITED_FIELDS)
    return agg.selectExpr(
        "fetched_at", f"stack({len(AUDITED_FIELDS)}, {stacked}) as (campo, ausentes)", "entradas"
    ).select("fetched_at", "campo", F.col("ausentes").cast("long").alias("ausentes"), "entradas")
