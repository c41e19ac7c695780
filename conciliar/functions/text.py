"""Column rules for the raw text the feed and the portal pages carry.

Every function takes and returns a ``Column`` built from Spark's own
expressions, so it stays inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Java regex: with (?U), \s is the Unicode White_Space class, so tabs,
# no-break spaces and ideographic spaces count as blank.
_EDGE_SPACE = r"(?U)^\s+|\s+$"
_ANY_SPACE = r"(?U)\s+"

# The four payment statuses the cycle acts on, spelled exactly as the
# back office writes them; case and spacing matter.
ACTIONABLE_STATUSES = ("pendente", "a_vencer", "vencida", "agendado")

# Month names as the portal prints them on invoice cards (Portuguese,
# exact case and accents), January to December.
MONTH_NAMES = (
    "Janeiro", "Fevereiro", "Março", "Abril", "Maio", "Junho",
    "Julho", "Agosto", "Setembro", "Outubro", "Novembro", "Dezembro",
)


def col_(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def ustrip(c: str | Column) -> Column:
    """Trim Unicode white space at both ends; null stays null."""
    return F.regexp_replace(col_(c), _EDGE_SPACE, "")


def is_blank(c: str | Column) -> Column:
    """True for null or for text that is empty after a Unicode trim."""
    c = col_(c)
    return c.isNull() | (ustrip(c) == F.lit(""))


def is_filled(c: str | Column) -> Column:
    """Non-null and not the empty string (no trimming)."""
    c = col_(c)
    return c.isNotNull() & (c != F.lit(""))


def bare_unit(c: str | Column) -> Column:
    """Unit number from a unit written ``prefix/number-digit``.

    The text after the first ``/`` (all of it when there is none), cut
    before the first ``-`` of that rest, then trimmed. Null stays null and
    ``''`` stays ``''``; prefix and check digit never matter.
    """
    return ustrip(F.regexp_extract(col_(c), r"^(?:[^/]*/)?([^-]*)", 1))


def digits(c: str | Column) -> Column:
    """Only the ASCII digits of a tax id; null stays null."""
    return F.regexp_replace(col_(c), r"[^0-9]", "")


def task_of(status: str | Column) -> Column:
    """Task that selects the reconciliation rules: ``fatura_`` + status."""
    return F.concat(F.lit("fatura_"), col_(status))


def dot_decimal(c: str | Column) -> Column:
    """A plain dot-decimal amount (at most two decimals) as decimal(18,2).

    ``182.1`` reads as 182.10; anything else, null included, gives null.
    """
    c = col_(c)
    ok = c.rlike(r"^[0-9]+(\.[0-9]{1,2})?$")
    return F.when(ok, c.try_cast("decimal(18,2)"))


def iso_date(c: str | Column) -> Column:
    """``YYYY-MM-DD`` text as a date; null unless a real calendar date."""
    c = col_(c)
    return F.when(c.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"), F.try_to_date(c, "yyyy-MM-dd"))


def br_money(c: str | Column) -> Column:
    """Portal amount such as ``R$ 1.234,56`` as decimal(18,2).

    ``R$``, Unicode white space and thousands dots are removed and the
    comma is the decimal point. Null unless digits with at most two
    decimals remain: ``R$ 0`` gives 0.00 and ``R$ --`` gives null.
    """
    stripped = F.regexp_replace(F.replace(col_(c), F.lit("R$"), F.lit("")), _ANY_SPACE, "")
    plain = F.translate(F.replace(stripped, F.lit("."), F.lit("")), ",", ".")
    return dot_decimal(plain)


def br_date(c: str | Column) -> Column:
    """Portal due date ``D/M/YYYY`` (1-2 digit day and month) as a date."""
    c = col_(c)
    ok = c.rlike(r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$")
    return F.when(ok, F.try_to_date(c, "d/M/yyyy"))


def billing_month(c: str | Column) -> Column:
    """Billing month ``M/YYYY`` or ``MM/YYYY`` as the month's first day; null otherwise.

    For ordering months in time; matching still compares the text as written.
    """
    c = col_(c)
    ok = c.rlike(r"^[0-9]{1,2}/[0-9]{4}$")
    return F.when(ok, F.try_to_date(F.concat(F.lit("1/"), c), "d/M/yyyy"))


def month_number(name: str | Column) -> Column:
    """Two-digit month for an exact month name, ``00`` for anything else."""
    pairs = []
    for i, m in enumerate(MONTH_NAMES, start=1):
        pairs += [F.lit(m), F.lit(f"{i:02d}")]
    return F.coalesce(F.try_element_at(F.create_map(*pairs), col_(name)), F.lit("00"))


def card_status(cls: str | Column) -> Column:
    """Payment status from the class of a card's coloured top bar."""
    cls = F.coalesce(col_(cls), F.lit(""))
    return (
        F.when(cls.contains("card-billing__top--green"), F.lit("paga"))
        .when(cls.contains("--orange"), F.lit("a_vencer"))
        .when(cls.contains("--red"), F.lit("vencida"))
        .otherwise(F.lit("desconhecida"))
    )


def placeholder(c: str | Column, text: str) -> Column:
    """Null or empty text replaced by ``text``."""
    return F.coalesce(F.nullif(col_(c), F.lit("")), F.lit(text))
