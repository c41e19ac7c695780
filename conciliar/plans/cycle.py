"""The reconciliation cycle as one lazily built DataFrame graph.

``Cycle`` wires the operators together once: current feed → gate →
latest pages → cards → decisions → attachments → outcomes. Each property
is a DataFrame; nothing runs until a caller asks for rows, and Catalyst
plans every query from the same graph. Cards are parsed only for the
pages decisions can read: the latest ``ok`` capture of each unit with
an invoice to process.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import attachments as att
from ..operators import feed as fd
from ..operators import pages as pg
from ..operators import reconcile as rc
from ..operators import settle as st
from ..session import small_broadcasts
from ..sources.pages import card_extract
from ..sources.tables import Tables

DEFAULT_AS_OF = "2026-03-01 00:00:00"


class Cycle:
    """One cycle over the landed tables of ``tables_dir``.

    ``ledger`` overrides the stored ledger (for example one with the new
    ids already inserted); ``force`` lets ``erro`` rows through the gate;
    ``answers`` overrides the delivery answers (``receipts_latest`` form);
    ``current`` overrides the current state of the landed feed; ``pages``
    holds the latest page of every unit with its parsed cards (``page_id``,
    ``gen``, ``nova_uc``, ``estado``, ``cartoes``), so none is parsed again.
    """

    def __init__(
        self,
        spark: SparkSession,
        tables_dir: str,
        force: bool = False,
        as_of: str = DEFAULT_AS_OF,
        ledger: DataFrame | None = None,
        answers: DataFrame | None = None,
        scope: DataFrame | None = None,
        current: DataFrame | None = None,
        pages: DataFrame | None = None,
    ):
        small_broadcasts(spark)
        self.spark = spark
        self.t = Tables(spark, tables_dir)
        self.force = force
        self.as_of = as_of
        self._ledger = ledger
        self._answers = answers
        self._scope = scope
        self._current = current
        if pages is not None:
            self.__dict__ |= {"latest": pages.select("page_id", "gen", "nova_uc", "estado"), "cards": pages.select("page_id", "cartoes")}

    @cached_property
    def ledger(self) -> DataFrame:
        return self._ledger if self._ledger is not None else self.t.ledger

    @cached_property
    def current(self) -> DataFrame:
        cur = self._current if self._current is not None else fd.current_feed(self.t.invoice_feed)
        if self._scope is not None:
            cur = cur.join(self._scope, "gen", "left_semi")
        return cur

    @cached_property
    def gated(self) -> DataFrame:
        return rc.eligibility_gate(self.current, self.ledger, self.force)

    @cached_property
    def eligible(self) -> DataFrame:
        return rc.eligible(self.gated)

    @cached_property
    def classified(self) -> DataFrame:
        return pg.page_classify(self.t.portal_pages)

    @cached_property
    def latest(self) -> DataFrame:
        return pg.latest_pages(self.classified)

    @cached_property
    def readable_pages(self) -> DataFrame:
        """Captures whose cards a decision can read: latest, ``ok``, and of a unit with an invoice to process."""
        work = self.eligible.select("gen", "nova_uc")
        ids = self.latest.filter(F.col("estado") == "ok").join(work, ["gen", "nova_uc"], "left_semi").select("page_id")
        return self.t.portal_pages.join(ids, "page_id", "left_semi")

    @cached_property
    def cards(self) -> DataFrame:
        """Typed cards of the readable pages, one array per page."""
        return pg.page_cards(pg.card_normalize(card_extract(self.readable_pages)))

    @cached_property
    def unreachable(self) -> DataFrame:
        return rc.unreachable_units(self.eligible, self.latest)

    @cached_property
    def decisions(self) -> DataFrame:
        return rc.decide(self.eligible, self.latest, self.cards)

    @cached_property
    def files(self) -> DataFrame:
        return att.attachment_files(self.t.invoice_pdfs)

    @cached_property
    def attached(self) -> DataFrame:
        """Decisions that need a PDF, with it: only the columns that messages carry."""
        return att.attachment_join(self.decisions.select("pdf", *st.ATTACHED_COLUMNS), self.t.invoice_pdfs)

    @cached_property
    def answers(self) -> DataFrame:
        return self._answers if self._answers is not None else st.receipts_latest(self.t.receipts)

    @cached_property
    def settled(self) -> DataFrame:
        return st.settle_decisions(self.decisions, self.files, self.answers)

    @cached_property
    def outcomes(self) -> DataFrame:
        return self.settled.select(*st.OUTCOME_COLUMNS)

    @cached_property
    def rollup(self) -> DataFrame:
        return st.unit_run_rollup(self.settled)

    def pin(self, path: str) -> "Cycle":
        """Write the decisions once and use the written copy, so pages are parsed once per cycle."""
        self.decisions.write.parquet(path)
        return self.use_decisions(path)

    def use_decisions(self, path: str) -> "Cycle":
        """Take the decisions written at ``path`` (by ``pin``) instead of deciding again.

        A replayed batch adopts the decisions its first run recorded, so it
        neither parses pages nor decides a second time.
        """
        self.__dict__["decisions"] = self.spark.read.parquet(path)
        for name in ("attached", "settled", "outcomes", "rollup"):
            self.__dict__.pop(name, None)
        return self

    def answer_with(self, answers: DataFrame) -> None:
        """Settle the decisions by other delivery answers (``receipts_latest`` form)."""
        self.__dict__["answers"] = answers
        for name in ("settled", "outcomes", "rollup"):
            self.__dict__.pop(name, None)

    def operation_counts(self) -> DataFrame:
        """Decisions per generator (tax-id digits) and operation."""
        return self.decisions.groupBy("gen", "tipo_operacao").agg(F.count(F.lit(1)).alias("n"))
