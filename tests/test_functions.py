"""Column rules on hand-picked values."""

import datetime as dt
import decimal

import pytest
from pyspark.sql import functions as F
from conciliar.functions import text as T


def one_col(spark, values, fn, typ="string"):
    df = spark.createDataFrame([(v,) for v in values], f"a {typ}")
    return [r[0] for r in df.select(fn("a")).collect()]


def test_bare_unit(spark):
    vals = ["10/3000001-8", "3000001-8", "3000001", "10/20/30-1", "1-0/55-3", "10/-8", "", None, " 10/20123456-7 ", "\t20123456 "]
    assert one_col(spark, vals, T.bare_unit) == [
        "3000001", "3000001", "3000001", "20/30", "55", "", "", None, "20123456", "20123456"
    ]


def test_blank_and_digits(spark):
    assert one_col(spark, [None, "", "  ", "\t ", " x "], T.is_blank) == [True, True, True, True, False]
    assert one_col(spark, ["12.345.678/0001-90", "811.007.629-57", None, "abc"], T.digits) == [
        "12345678000190", "81100762957", None, ""
    ]


def test_month_names_are_exact(spark):
    df = spark.createDataFrame([("Março", "2026"), ("março", "2026"), (None, "2025"), ("Dezembro", None)], "m string, y string")
    from conciliar.operators.pages import card_normalize

    cards = df.select(
        F.lit(1).cast("long").alias("page_id"), F.lit(0).cast("long").alias("card_pos"),
        F.col("m").alias("mes_texto"), F.col("y").alias("ano_texto"),
        F.lit(None).cast("string").alias("situacao_class"), F.lit(None).cast("string").alias("valor_texto"),
        F.lit(None).cast("string").alias("vencimento_texto"),
    )
    assert [r.mes_referencia for r in card_normalize(cards).collect()] == ["03/2026", "00/2026", "00/2025", None]


def test_portal_money(spark):
    vals = ["R$ 182,19", "R$ 1.234,56", "R$ 0", "R$ --", "R$ 182,19", None, "R$ 1,5", "R$ 12,345", "182,19"]
    D2 = decimal.Decimal
    assert one_col(spark, vals, T.br_money) == [
        D2("182.19"), D2("1234.56"), D2("0.00"), None, D2("182.19"), None, D2("1.50"), None, D2("182.19")
    ]


def test_feed_amount_and_dates(spark):
    D2 = decimal.Decimal
    assert one_col(spark, ["182.1", "182.10", "0", "0.0", "1.234", "abc", None, "-5"], T.dot_decimal) == [
        D2("182.10"), D2("182.10"), D2("0.00"), D2("0.00"), None, None, None, None
    ]
    assert one_col(spark, ["31/08/2025", "31/02/2025", "n/d", "1/2/2025", "29/02/2024"], T.br_date) == [
        dt.date(2025, 8, 31), None, None, dt.date(2025, 2, 1), dt.date(2024, 2, 29)
    ]
    assert one_col(spark, ["2025-08-31", "2025-02-31", "2025-8-31", None], T.iso_date) == [dt.date(2025, 8, 31), None, None, None]


def test_card_colour(spark):
    vals = [
        "card-billing__top card-billing__top--green", "card-billing__top card-billing__top--orange",
        "card-billing__top--red", "card-billing__top--gray", None,
    ]
    assert one_col(spark, vals, T.card_status) == ["paga", "a_vencer", "vencida", "desconhecida", "desconhecida"]


def test_billing_month(spark):
    df = spark.createDataFrame(
        [("8/2025",), ("08/2025",), ("12/2025",), ("13/2025",), ("0/2025",), ("8/25",), (" 8/2025",), ("",), (None,)],
        "m string",
    )
    got = [r[0] for r in df.select(T.billing_month("m")).collect()]
    first = dt.date(2025, 8, 1)
    assert got == [first, first, dt.date(2025, 12, 1), None, None, None, None, None, None]
