"""Column rules against plain-Python statements of the same rules, on generated values,
and jobs whose results must not depend on how the data is partitioned."""

import datetime as dt
from fractions import Fraction

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from conciliar.functions import text as T

UNICODE_SPACE = " \t\n\r\x0b\x0c\xa0 　"
unit_text = st.text(alphabet=st.sampled_from(list("0123456789/-ab") + list(UNICODE_SPACE)), max_size=14)


def py_bare(u):
    if u is None:
        return None
    rest = u.split("/", 1)[1] if "/" in u else u
    return rest.split("-", 1)[0].strip(UNICODE_SPACE)


@settings(max_examples=1, deadline=None)
@given(st.lists(st.one_of(st.none(), unit_text), min_size=50, max_size=200))
def test_bare_unit_matches_python(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "a string")
    got = [r[0] for r in df.select(T.bare_unit("a")).collect()]
    assert got == [py_bare(v) for v in values]


def py_rate(s, t):
    if t == 0:
        return "0%"
    tenths = round(Fraction(1000 * s, t))  # Fraction rounding sends ties to even
    return f"{tenths // 10}.{tenths % 10}%"


def py_duration(a, b):
    if b is None:
        return "N/A"
    text = str(b - a)
    return text.split(".")[0]


money = st.builds(
    lambda whole, cents, sep, nbsp: f"R${nbsp}{whole:,}".replace(",", ".") + ("" if cents is None else f",{cents:02d}"),
    st.integers(0, 10**9), st.one_of(st.none(), st.integers(0, 99)), st.just(""), st.sampled_from([" ", "\xa0", ""]),
)


@settings(max_examples=1, deadline=None)
@given(st.lists(money, min_size=50, max_size=100))
def test_portal_money_reads_thousands_and_comma(spark, values):
    from decimal import Decimal

    df = spark.createDataFrame([(v,) for v in values], "a string")
    got = [r[0] for r in df.select(T.br_money("a")).collect()]
    want = [Decimal(v.replace("R$", "").strip().replace("\xa0", "").replace(".", "").replace(",", ".")).quantize(Decimal("0.01")) for v in values]
    assert got == want


def test_blank_check_uses_unicode_space(spark):
    values = ["　", "\xa0\t", " x", "", None]
    df = spark.createDataFrame([(v,) for v in values], "a string")
    assert [r[0] for r in df.select(T.is_blank("a")).collect()] == [True, True, False, True, True]
    assert [r[0] for r in df.select(F.length(T.ustrip("a"))).collect()] == [0, 0, 1, 0, None]


@pytest.mark.parametrize("name", ["unit_generator_moves", "delivery_failures", "reset_count", "purge_count", "reconcile"])
def test_results_do_not_depend_on_partitioning(spark, name):
    from collections import Counter

    from conciliar.plans import queries

    from .conftest import data_dir

    d = data_dir("odd")
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        got = {}
        for n in ("1", "13"):
            spark.conf.set("spark.sql.shuffle.partitions", n)
            got[n] = Counter(tuple(r) for r in getattr(queries, name)(spark, d).collect())
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert got["1"] == got["13"]
