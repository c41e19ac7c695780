"""Portal page operators: classify captures, type card texts, match invoices to cards."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.text import br_date, br_money, card_status, digits, month_number

# Banner the portal shows on an account that has no invoices yet.
EMPTY_ACCOUNT_MARKER = "Bem-vindo à esta nova conta"


def page_state(html: F.Column, url: F.Column, marker: str = EMPTY_ACCOUNT_MARKER) -> F.Column:
    """``blocked``, ``empty`` or ``ok`` for one capture."""
    title = F.lower(F.regexp_extract(html, r"(?is)<title[^>]*>(.*?)</title", 1))
    blocked = (
        F.lower(html).contains("access denied")
        | title.contains("access denied")
        | title.contains("acesso negado")
        | url.contains("/logout")
    )
    return F.when(blocked, F.lit("blocked")).when(html.contains(marker), F.lit("empty")).otherwise(F.lit("ok"))


def label_pages(pages: DataFrame, marker: str = EMPTY_ACCOUNT_MARKER) -> DataFrame:
    """Every capture with its generator digits, unit, time and state, without its html."""
    return pages.select(
        "page_id",
        digits("cnpj_geradora").alias("gen"),
        "nova_uc",
        "captured_at",
        page_state(F.col("html"), F.col("url"), marker).alias("estado"),
    )


def page_classify(pages: DataFrame, marker: str = EMPTY_ACCOUNT_MARKER) -> DataFrame:
    """Every capture labelled, with ``atual`` on the latest one per generator and unit.

    The label is computed where the page is read; only the small key
    columns cross the shuffle that finds the latest capture.
    """
    w = Window.partitionBy("gen", "nova_uc").orderBy(F.col("captured_at").desc(), F.col("page_id").desc())
    return label_pages(pages, marker).withColumn("atual", F.row_number().over(w) == 1).drop("captured_at")


def latest_pages(classified: DataFrame) -> DataFrame:
    """The latest capture of each generator and unit.

    Invoices reach a page only by equality on generator and unit, so a
    capture missing either is left out. Stating that here, rather than
    leaving the optimizer to infer it per join, keeps every use of the
    latest pages one plan, so a job that uses them twice (to decide, and to
    pick the pages to parse) classifies the pages and shuffles them once.
    """
    keyed = F.col("gen").isNotNull() & F.col("nova_uc").isNotNull()
    return classified.filter(F.col("atual") & keyed).select("page_id", "gen", "nova_uc", "estado")


def card_normalize(raw_cards: DataFrame) -> DataFrame:
    """Typed card values: billing month, status from the colour, amount and due date."""
    mes = F.when(
        F.col("ano_texto").isNotNull(),
        F.concat(month_number("mes_texto"), F.lit("/"), F.col("ano_texto")),
    )
    return raw_cards.select(
        "page_id",
        "card_pos",
        mes.alias("mes_referencia"),
        card_status("situacao_class").alias("situacao"),
        br_money("valor_texto").alias("valor"),
        br_date("vencimento_texto").alias("vencimento"),
    )


def first_cards(cards: DataFrame) -> DataFrame:
    """Per page and billing month, the card with the lowest position; unreadable months (null or ``00``) are left out."""
    known = cards.filter(F.col("mes_referencia").isNotNull() & ~F.col("mes_referencia").startswith("00"))
    w = Window.partitionBy("page_id", "mes_referencia").orderBy("card_pos")
    return known.withColumn("_rn", F.row_number().over(w)).filter(F.col("_rn") == 1).drop("_rn")


def page_cards(cards: DataFrame) -> DataFrame:
    """Per page, its typed cards in card order, as one array.

    A page holds one card per billing month it shows, so the array is
    bounded by the page, not by the data; the first card of a month and
    the months seen on the page are then read from it by JVM array
    functions, with no second pass over the cards.
    """
    card = F.struct("card_pos", "mes_referencia", "valor", "vencimento", "situacao")
    return cards.groupBy("page_id").agg(F.array_sort(F.collect_list(card)).alias("cartoes"))


def card_match(invoices: DataFrame, pages: DataFrame, cards_by_page: DataFrame) -> DataFrame:
    """Each invoice with its unit's page and the first card of its billing month.

    ``invoices`` carries ``gen``, ``nova_uc`` and ``data_referencia``;
    ``pages`` one latest page per ``gen, nova_uc``; ``cards_by_page`` the
    output of ``page_cards``. Months compare as exact text, and the card
    with the lowest position wins even if its amount or date is
    unreadable. Invoices without a page are dropped; without a matching
    card the card columns are null. ``meses_vistos`` lists the months of
    every card on the page in card order.
    """
    with_page = invoices.join(pages, ["gen", "nova_uc"], "inner").join(cards_by_page, "page_id", "left")
    cartoes = F.coalesce(F.col("cartoes"), F.array().cast("array<struct<card_pos:bigint,mes_referencia:string,"
                                                          "valor:decimal(18,2),vencimento:date,situacao:string>>"))
    first = F.get(F.filter(cartoes, lambda c: c["mes_referencia"] == F.col("data_referencia")), 0)
    return with_page.select(
        *[c for c in with_page.columns if c != "cartoes"],
        first["card_pos"].alias("card_pos"),
        first["valor"].alias("valor_card"),
        first["vencimento"].alias("venc_card"),
        first["situacao"].alias("situacao_card"),
        F.transform(cartoes, lambda c: c["mes_referencia"]).alias("meses_vistos"),
    )


def month_cards(cards: DataFrame) -> DataFrame:
    """Per page, the first card of every readable month, as one array ``cartoes`` of month and values."""
    card = F.struct("mes_referencia", "situacao", "valor", "vencimento")
    return first_cards(cards).groupBy("page_id").agg(F.collect_list(card).alias("cartoes"))


def card_history(captures: DataFrame) -> DataFrame:
    """Every card that appeared, changed or vanished between a unit's consecutive captures.

    ``captures`` holds the readable captures (``page_id``, ``gen``,
    ``nova_uc``, ``captured_at``) with the ``cartoes`` of ``month_cards``.
    Each is compared with the unit's capture before it, array with array; a
    capture that was landed twice differs in nothing from its copy.
    """
    w = Window.partitionBy("gen", "nova_uc").orderBy("captured_at", "page_id")
    pairs = captures.withColumn("antes", F.coalesce(F.lag("cartoes").over(w), F.array().cast(captures.schema["cartoes"].dataType)))
    news = F.expr("""
        concat(
            transform(
                filter(cartoes, c -> not exists(antes, a -> a <=> c)),
                c -> struct(c.mes_referencia, if(exists(antes, a -> a.mes_referencia = c.mes_referencia), 'mudou', 'apareceu') AS mudanca, c.situacao, c.valor, c.vencimento)
            ),
            transform(
                filter(antes, a -> not exists(cartoes, c -> c.mes_referencia = a.mes_referencia)),
                a -> struct(a.mes_referencia, 'sumiu' AS mudanca, string(null) AS situacao, cast(null AS decimal(18,2)) AS valor, date(null) AS vencimento)
            )
        )""")
    rows = pairs.select("page_id", "gen", "nova_uc", "captured_at", F.explode(news).alias("n"))
    return rows.select("page_id", "n.mes_referencia", "gen", "nova_uc", "captured_at", "n.mudanca", "n.situacao", "n.valor", "n.vencimento")
