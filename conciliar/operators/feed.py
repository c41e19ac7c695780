"""Feed operators: cleaning, routing and the current state of each invoice.

The feed holds one row per invoice per fetch. Every function here is a
``DataFrame -> DataFrame`` over that table (or a table with its columns).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.text import (
    ACTIONABLE_STATUSES,
    bare_unit,
    digits,
    dot_decimal,
    is_blank,
    is_filled,
    task_of,
)

FEED_COLUMNS = [
    "fetched_at", "feed_pos", "id", "nova_uc", "cnpj_geradora", "data_vencimento",
    "data_referencia", "valor", "situacao_pagamento", "observacao",
]


def clean_rule() -> F.Column:
    """A row names a unit (non-blank after a Unicode trim), a generator and a status."""
    return ~is_blank("nova_uc") & is_filled("cnpj_geradora") & is_filled("situacao_pagamento")


def actionable_rule() -> F.Column:
    """Clean, and the status is exactly one of the four the cycle acts on."""
    return clean_rule() & F.col("situacao_pagamento").isin(*ACTIONABLE_STATUSES)


def valid_rule() -> F.Column:
    """A row can stand for an invoice: it has an id and a billing month."""
    return F.col("id").isNotNull() & F.col("data_referencia").isNotNull()


def feed_clean(feed: DataFrame) -> DataFrame:
    """Rows with a unit, a generator and a payment status; repeats kept."""
    return feed.filter(clean_rule())


def feed_actionable(feed: DataFrame) -> DataFrame:
    """Clean rows whose status is actionable (case and spacing matter)."""
    return feed.filter(actionable_rule())


def feed_normalize(feed: DataFrame) -> DataFrame:
    """Join keys for every row: bare unit ``uc_num`` and tax-id digits ``gen``."""
    return feed.select(
        "fetched_at", "feed_pos", "id", "nova_uc",
        bare_unit("nova_uc").alias("uc_num"),
        "cnpj_geradora",
        digits("cnpj_geradora").alias("gen"),
    )


def task_route(feed: DataFrame) -> DataFrame:
    """The task of each actionable row: ``fatura_`` + its status."""
    return feed_actionable(feed).select(
        "fetched_at", "feed_pos", "id", task_of("situacao_pagamento").alias("tarefa")
    )


def feed_dedupe(feed: DataFrame) -> DataFrame:
    """One row per landed position ``(fetched_at, feed_pos)``.

    Rows equal in both are copies of one landed row, so any of them will
    do. The rows are range-partitioned by fetch and position: that one
    shuffle serves the deduplication and leaves each task a contiguous
    run of fetches, so a write partitioned by fetch date opens few files,
    and a large fetch still spreads over several tasks.
    """
    return feed.repartitionByRange("fetched_at", "feed_pos").dropDuplicates(["fetched_at", "feed_pos"])


def feed_ingest_rows(feed: DataFrame) -> DataFrame:
    """Deduplicated feed with ``valid`` flagging rows unusable as invoices."""
    return feed_dedupe(feed).select(*FEED_COLUMNS, valid_rule().alias("valid"))


def latest_observations(feed: DataFrame) -> DataFrame:
    """Per non-null id, its latest row: latest ``fetched_at``, then lowest ``feed_pos``."""
    w = Window.partitionBy("id").orderBy(F.col("fetched_at").desc(), F.col("feed_pos").asc())
    return feed.filter(F.col("id").isNotNull()).withColumn("_rn", F.row_number().over(w)).filter(F.col("_rn") == 1).drop("_rn")


def first_landed(rows: DataFrame) -> DataFrame:
    """One row per ``(fetched_at, feed_pos)``: that of the file landed first, then with the lowest path."""
    w = Window.partitionBy("fetched_at", "feed_pos").orderBy("landed_at", "path")
    return rows.withColumn("_rn", F.row_number().over(w)).filter(F.col("_rn") == 1).drop("_rn")


def current_feed(feed: DataFrame) -> DataFrame:
    """The current state of each invoice across all fetches.

    Per id the latest observation wins (latest ``fetched_at``, then lowest
    ``feed_pos``); it is kept only when clean, actionable and with a billing
    month. ``row_number() == 1`` lets Spark insert a group limit before the
    shuffle, so each task sends at most one row per id.
    """
    latest = latest_observations(feed)
    return latest.filter(actionable_rule() & F.col("data_referencia").isNotNull()).select(
        "id", "fetched_at", "feed_pos",
        bare_unit("nova_uc").alias("nova_uc"),
        "cnpj_geradora",
        digits("cnpj_geradora").alias("gen"),
        "data_vencimento", "data_referencia", "valor", "situacao_pagamento",
        task_of("situacao_pagamento").alias("tarefa"),
    )


def feed_funnel(feed: DataFrame) -> DataFrame:
    """Per fetch: rows received, rows with a unit, generators left after cleaning."""
    return feed.groupBy("fetched_at").agg(
        F.count(F.lit(1)).alias("recebidas"),
        F.count_if(~is_blank("nova_uc")).alias("com_uc"),
        F.count_distinct(F.when(actionable_rule(), F.col("cnpj_geradora"))).alias("geradoras"),
    )


CONFLICT_FIELDS = ["nova_uc", "cnpj_geradora", "data_vencimento", "data_referencia", "valor", "situacao_pagamento"]


def feed_conflicts(feed: DataFrame) -> DataFrame:
    """Ids at two or more positions of one fetch, and whether those rows disagree.

    Distinct counts compare whole value tuples, with null equal to null, and
    never gather a group's rows in one place.
    """
    return (
        feed.filter(F.col("id").isNotNull())
        .groupBy("fetched_at", "id")
        .agg(
            F.count_distinct("feed_pos").alias("posicoes"),
            F.count_distinct(F.struct(*CONFLICT_FIELDS)).alias("_variants"),
        )
        .filter(F.col("posicoes") >= 2)
        .select("fetched_at", "id", "posicoes", (F.col("_variants") > 1).alias("divergente"))
    )


def invoice_status_history(feed: DataFrame) -> DataFrame:
    """Each invoice's payment status across fetches, consecutive repeats collapsed.

    One shuffle by id: the id's sightings are sorted by fetch and position,
    the first row of each fetch is kept, and a status equal (null-safe) to
    the one before is dropped. An id's sightings are bounded by the number
    of fetches, which is also the size of its output.
    """
    sightings = feed.filter(F.col("id").isNotNull()).groupBy("id").agg(
        F.array_sort(F.collect_list(F.struct("fetched_at", "feed_pos", "situacao_pagamento"))).alias("_s")
    )
    per_fetch = F.filter(
        "_s", lambda x, i: (i == 0) | (x["fetched_at"] != F.get(F.col("_s"), i - 1)["fetched_at"])
    )
    return (
        sightings.select("id", per_fetch.alias("_f"))
        .select(
            "id",
            F.get(F.col("_f"), 0)["fetched_at"].alias("primeira"),
            F.element_at("_f", -1)["fetched_at"].alias("ultima"),
            F.size("_f").cast("long").alias("buscas"),
            F.transform(
                F.filter(
                    "_f",
                    lambda x, i: (i == 0)
                    | ~x["situacao_pagamento"].eqNullSafe(F.get(F.col("_f"), i - 1)["situacao_pagamento"]),
                ),
                lambda x: x["situacao_pagamento"],
            ).alias("situacoes"),
        )
    )


def unit_spelling_merge(feed: DataFrame) -> DataFrame:
    """Units written several ways that merge into one bare unit under a generator."""
    rows = feed_clean(feed).select(
        digits("cnpj_geradora").alias("gen"), bare_unit("nova_uc").alias("uc_num"), "nova_uc"
    )
    return (
        rows.groupBy("gen", "uc_num")
        .agg(F.array_sort(F.collect_set("nova_uc")).alias("grafias"), F.count(F.lit(1)).alias("linhas"))
        .filter(F.size("grafias") >= 2)
    )


def generator_spelling_variants(feed: DataFrame, generators: DataFrame) -> DataFrame:
    """Tax-id spellings grouped by digits, flagged when the generator is registered."""
    spellings = (
        feed.filter(is_filled("cnpj_geradora"))
        .select(digits("cnpj_geradora").alias("gen"), "cnpj_geradora")
        .groupBy("gen")
        .agg(F.array_sort(F.collect_set("cnpj_geradora")).alias("grafias"), F.count(F.lit(1)).alias("linhas"))
    )
    registered = generators.select(digits("cnpj_geradora").alias("gen")).distinct().withColumn("_reg", F.lit(True))
    return spellings.join(registered, "gen", "left").select(
        "gen", "grafias", "linhas", F.coalesce("_reg", F.lit(False)).alias("registrado")
    )


def shared_card_invoices(current: DataFrame) -> DataFrame:
    """Current invoices sharing generator, unit and month, so one card serves them all."""
    return (
        current.groupBy("gen", "nova_uc", "data_referencia")
        .agg(F.array_sort(F.collect_list("id")).alias("ids"), F.count(F.lit(1)).alias("n"))
        .filter(F.col("n") >= 2)
    )


def open_amount_by_generator_month(current: DataFrame) -> DataFrame:
    """Open amounts per generator, billing month and payment status."""
    amount = dot_decimal("valor")
    return current.groupBy("gen", "data_referencia", "situacao_pagamento").agg(
        F.count(F.lit(1)).alias("faturas"),
        F.sum(amount).cast("decimal(28,2)").alias("valor_total"),
        F.count_if(amount.isNull()).alias("sem_valor"),
    )
