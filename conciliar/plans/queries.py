"""Ready-made jobs over a folder of landed tables.

Each function takes ``(spark, tables_dir)`` plus keyword parameters with
the defaults a scheduled run uses, and returns a DataFrame. The folder
holds one Parquet dataset per table (``invoice_feed.parquet``,
``ledger.parquet`` and so on).
"""

from __future__ import annotations

from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..operators import analytics as an
from ..operators import attachments as att
from ..operators import audits as au
from ..operators import feed as fd
from ..operators import ledger as lg
from ..operators import pages as pg
from ..operators import reconcile as rc
from ..operators import registry as rg
from ..operators import reports as rp
from ..operators import settle as st
from ..sources.feed import unreadable_files, write_quarantine
from ..sources.pages import card_extract as extract_cards
from ..sources.tables import Tables, is_missing_path, run_dir, table_stream, write_id
from ..streaming import streams as ss
from .cycle import DEFAULT_AS_OF, Cycle
from .run import cycle_landings, kept, purge_stored_successes, replay_check, reset_stored_errors, run_cycle, with_before

REPORT_DAY = "2026-02-10"
REPORT_RANGE = ("2026-01-01", "2026-01-31")


# ---- feed ---------------------------------------------------------------

def feed_clean(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fd.feed_clean(Tables(spark, tables_dir).invoice_feed)


def feed_actionable(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fd.feed_actionable(Tables(spark, tables_dir).invoice_feed)


def feed_normalize(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fd.feed_normalize(Tables(spark, tables_dir).invoice_feed)


def task_route(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fd.task_route(Tables(spark, tables_dir).invoice_feed)


def feed_latest_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fd.current_feed(Tables(spark, tables_dir).invoice_feed)


def feed_funnel(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fd.feed_funnel(Tables(spark, tables_dir).invoice_feed)


def feed_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fd.feed_conflicts(Tables(spark, tables_dir).invoice_feed)


def invoice_status_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fd.invoice_status_history(Tables(spark, tables_dir).invoice_feed)


def unit_spelling_merge(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fd.unit_spelling_merge(Tables(spark, tables_dir).invoice_feed)


def generator_spelling_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return fd.generator_spelling_variants(t.invoice_feed, t.generators)


def shared_card_invoices(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fd.shared_card_invoices(fd.current_feed(Tables(spark, tables_dir).invoice_feed))


def open_amount_by_generator_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fd.open_amount_by_generator_month(fd.current_feed(Tables(spark, tables_dir).invoice_feed))


# ---- pages and cards ----------------------------------------------------

def page_classify(spark: SparkSession, tables_dir: str) -> DataFrame:
    return pg.page_classify(Tables(spark, tables_dir).portal_pages)


def card_extract(spark: SparkSession, tables_dir: str) -> DataFrame:
    return extract_cards(Tables(spark, tables_dir).portal_pages)


def card_normalize(spark: SparkSession, tables_dir: str) -> DataFrame:
    return pg.card_normalize(extract_cards(Tables(spark, tables_dir).portal_pages))


# ---- gate and decisions -------------------------------------------------

def eligibility_gate(spark: SparkSession, tables_dir: str, force: bool = False) -> DataFrame:
    return Cycle(spark, tables_dir, force=force).gated.select("id", "gen", "nova_uc", "status_ledger", "processar")


def gate_summary(spark: SparkSession, tables_dir: str, force: bool = False) -> DataFrame:
    return rc.gate_summary(Cycle(spark, tables_dir, force=force).gated)


def forced_retry_scope(spark: SparkSession, tables_dir: str) -> DataFrame:
    c = Cycle(spark, tables_dir)
    return lg.forced_retry_scope(c.current, c.ledger)


def card_match(spark: SparkSession, tables_dir: str) -> DataFrame:
    c = Cycle(spark, tables_dir)
    ok_pages = c.latest.filter(F.col("estado") == "ok")
    return pg.card_match(c.eligible, ok_pages, c.cards).select("id", "page_id", "card_pos")


def unreachable_units(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Cycle(spark, tables_dir).unreachable


RECONCILE_COLUMNS = ["id", "gen", "nova_uc", "data_referencia", "tarefa", "tipo_operacao", "pdf", "mensagem"]


def reconcile(spark: SparkSession, tables_dir: str, force: bool = False) -> DataFrame:
    return Cycle(spark, tables_dir, force=force).decisions.select(*RECONCILE_COLUMNS)


def reconcile_pending(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rc.reconcile_pending(Cycle(spark, tables_dir).decisions)


def reconcile_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rc.reconcile_changes(Cycle(spark, tables_dir).decisions)


def reconcile_scheduled(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rc.reconcile_scheduled(Cycle(spark, tables_dir).decisions)


def reconcile_empty_unit(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rc.reconcile_empty_unit(Cycle(spark, tables_dir).decisions)


# ---- attachments, messages, outcomes -------------------------------------

def attachment_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    return att.attachment_scan(Tables(spark, tables_dir).invoice_pdfs)


def attachment_join(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Cycle(spark, tables_dir).attached.select(
        "id", "gen", "nova_uc", "data_referencia", "nome_arquivo_fatura", "arquivo_fatura"
    )


def attachment_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    c = Cycle(spark, tables_dir)
    return att.attachment_alerts(c.decisions, c.files)


def attachment_integrity(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return att.attachment_integrity(t.invoice_pdfs, fd.feed_clean(t.invoice_feed))


def receipts_latest(spark: SparkSession, tables_dir: str) -> DataFrame:
    return st.receipts_latest(Tables(spark, tables_dir).receipts)


def delivery_failures(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Answers per endpoint and status code, with the invoices each code leaves undelivered."""
    return st.delivery_failures(Tables(spark, tables_dir).receipts)


def outcome_settle(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Cycle(spark, tables_dir).outcomes


def payload_full(spark: SparkSession, tables_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    c = Cycle(spark, tables_dir, as_of=as_of)
    return st.payload_full(c.attached, as_of[:19])


def payload_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    return st.payload_status(Cycle(spark, tables_dir).decisions)


def audit_trail(spark: SparkSession, tables_dir: str) -> DataFrame:
    return st.audit_trail(Cycle(spark, tables_dir).decisions)


def unit_run_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Cycle(spark, tables_dir).rollup


def batch_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return st.batch_summary(Cycle(spark, tables_dir).rollup)


def generator_run_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    c = Cycle(spark, tables_dir)
    return st.generator_run_summary(c.t.generators, c.unreachable)


def reconciliation_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Decisions per generator and operation, read-only (no state is written)."""
    return Cycle(spark, tables_dir).operation_counts()


# ---- registry -----------------------------------------------------------

def generator_catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rg.generator_catalog(Tables(spark, tables_dir).generators)


def generator_resolve(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return rg.generator_resolve(t.search_requests, t.generators)


def generator_scope(spark: SparkSession, tables_dir: str, escopo: list[str] | None = None) -> DataFrame:
    t = Tables(spark, tables_dir)
    return rg.generator_scope(fd.current_feed(t.invoice_feed), t.generators, escopo).select(
        "id", "gen", "nova_uc", "data_referencia", "tarefa"
    )


def search_trigger(spark: SparkSession, tables_dir: str) -> DataFrame:
    c = Cycle(spark, tables_dir)
    return rg.search_trigger(rg.generator_resolve(c.t.search_requests, c.t.generators), c.gated)


# ---- ledger -------------------------------------------------------------


def ledger_reset_errors(spark: SparkSession, tables_dir: str, id: int | None = None, generator: str | None = None) -> DataFrame:
    return lg.ledger_reset_errors(Tables(spark, tables_dir).ledger, id, generator)


def ledger_purge(spark: SparkSession, tables_dir: str, as_of: str = DEFAULT_AS_OF, dias: int = 90) -> DataFrame:
    return lg.ledger_purge(Tables(spark, tables_dir).ledger, as_of, dias)


def reset_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows a reset would move back to ``a_verificar``, per generator and for the whole ledger."""
    return lg.reset_counts(Tables(spark, tables_dir).ledger)


def purge_count(spark: SparkSession, tables_dir: str, as_of: str = DEFAULT_AS_OF, dias: int = 90) -> DataFrame:
    """The purge's cutoff and how many rows it would delete and keep."""
    return lg.purge_preview(Tables(spark, tables_dir).ledger, as_of, dias)


def ledger_integrity(spark: SparkSession, tables_dir: str) -> DataFrame:
    c = Cycle(spark, tables_dir)
    return lg.ledger_integrity(c.current, c.ledger)


def ledger_lookup(spark: SparkSession, tables_dir: str, **filters) -> DataFrame:
    return rp.ledger_lookup(Tables(spark, tables_dir).ledger, **filters)


def ledger_queue(spark: SparkSession, tables_dir: str, force: bool = False) -> DataFrame:
    return rp.ledger_queue(Tables(spark, tables_dir).ledger, force)


# ---- statistics and reports ----------------------------------------------

def status_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rp.status_stats(Tables(spark, tables_dir).ledger)


def status_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rp.status_distribution(Tables(spark, tables_dir).ledger)


def pending_by_generator(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rp.pending_by_generator(Tables(spark, tables_dir).ledger)


def pending_top50(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rp.pending_top50(Tables(spark, tables_dir).ledger)


def report_totals(spark: SparkSession, tables_dir: str, inicio: str = REPORT_DAY, fim: str = REPORT_DAY) -> DataFrame:
    return rp.report_totals(Tables(spark, tables_dir).ledger, inicio, fim)


def report_by_operation(spark: SparkSession, tables_dir: str, inicio: str = REPORT_DAY, fim: str = REPORT_DAY) -> DataFrame:
    return rp.report_by_operation(Tables(spark, tables_dir).ledger, inicio, fim)


def report_by_generator(spark: SparkSession, tables_dir: str, inicio: str = REPORT_DAY, fim: str = REPORT_DAY) -> DataFrame:
    return rp.report_by_generator(Tables(spark, tables_dir).ledger, inicio, fim)


def report_invoices_day(spark: SparkSession, tables_dir: str, dia: str = REPORT_DAY) -> DataFrame:
    return rp.report_invoices_day(Tables(spark, tables_dir).ledger, dia)


def report_invoices_range(spark: SparkSession, tables_dir: str, inicio: str = REPORT_RANGE[0], fim: str = REPORT_RANGE[1]) -> DataFrame:
    return rp.report_invoices_range(Tables(spark, tables_dir).ledger, inicio, fim)


def report_runs_day(spark: SparkSession, tables_dir: str, dia: str = REPORT_DAY) -> DataFrame:
    return rp.report_runs_day(lg.runs_upsert(Tables(spark, tables_dir).unit_runs), dia)


def report_runs_range(spark: SparkSession, tables_dir: str, inicio: str = REPORT_RANGE[0], fim: str = REPORT_RANGE[1]) -> DataFrame:
    return rp.report_runs_range(lg.runs_upsert(Tables(spark, tables_dir).unit_runs), inicio, fim)


def daily_processing_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rp.daily_processing_trend(Tables(spark, tables_dir).ledger)


def run_duration_by_generator(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rp.run_duration_by_generator(lg.runs_upsert(Tables(spark, tables_dir).unit_runs))


# ---- estimates and graph ------------------------------------------------

def approx_units_per_generator(spark: SparkSession, tables_dir: str) -> DataFrame:
    return an.approx_units_per_generator(Tables(spark, tables_dir).invoice_feed)


def amount_quantiles_by_generator(spark: SparkSession, tables_dir: str) -> DataFrame:
    return an.amount_quantiles_by_generator(fd.current_feed(Tables(spark, tables_dir).invoice_feed))


def unit_generator_moves(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Units that changed generator, with the billing month each move took effect."""
    return an.unit_generator_moves(Tables(spark, tables_dir).invoice_feed)


def unit_generator_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    return an.unit_generator_components(Tables(spark, tables_dir).invoice_feed)


# ---- jobs that write -----------------------------------------------------
# Each writes into a fresh folder under the cluster's shared checkpoint
# folder and returns what it wrote, read back.

def feed_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    from ..sources.feed import ingest_feed
    return ingest_feed(Tables(spark, tables_dir).invoice_feed, run_dir(spark, "feed_ingest"))


def worklist_entries(spark: SparkSession, tables_dir: str) -> DataFrame:
    from ..sources import worklist as wl

    return wl.worklist_entries(Tables(spark, tables_dir).invoice_feed)


def worklist_write(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    from ..sources import worklist as wl
    root = root or run_dir(spark, "worklists")
    entries = wl.worklist_entries(Tables(spark, tables_dir).invoice_feed)
    wl.write_worklists(wl.worklist_lines(entries), root)
    rows, _ = wl.scan_worklists(spark, root)
    return rows


def worklist_nest(spark: SparkSession, tables_dir: str) -> DataFrame:
    from ..sources import worklist as wl

    return wl.worklist_nest(worklist_entries(spark, tables_dir))


def worklist_inventory(spark: SparkSession, tables_dir: str) -> DataFrame:
    from ..operators.worklists import worklist_inventory as inventory

    return inventory(worklist_entries(spark, tables_dir))


def worklist_field_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    from ..operators.worklists import worklist_field_audit as audit

    return audit(worklist_entries(spark, tables_dir))


def reconciliation_cycle(spark: SparkSession, tables_dir: str, state_root: str | None = None, as_of: str = DEFAULT_AS_OF, **kw) -> DataFrame:
    """A full cycle with its writes; decisions per generator and operation."""
    return run_cycle(spark, tables_dir, state_root or run_dir(spark, "cycle"), as_of, **kw).operation_counts()


def cycle_replay(spark: SparkSession, tables_dir: str, state_root: str | None = None, **kw) -> DataFrame:
    """A cycle and its replay on the same inputs: what the replay changed in ledger and runs."""
    return replay_check(spark, tables_dir, state_root or run_dir(spark, "cycle_replay"), **kw)


def incremental_cycle(spark: SparkSession, tables_dir: str, state_root: str | None = None) -> DataFrame:
    """A cycle for every landing of feed files, each on what the one before left; decisions per cycle, generator and operation."""
    cycles = cycle_landings(spark, tables_dir, state_root or run_dir(spark, "incremental_cycle"))
    counts = [c.operation_counts().withColumn("ciclo", lg.ts_lit(as_of)) for as_of, c in cycles]
    return reduce(DataFrame.unionByName, counts) if counts else spark.createDataFrame([], "gen string, tipo_operacao string, n long, ciclo timestamp_ntz")


def search_cycle(spark: SparkSession, tables_dir: str, state_root: str | None = None, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Run a cycle for the generators that accepted search requests name, and report what it settled per request.

    Served one after another, a generator's invoices would all be settled
    for the first request naming it and later ones would find nothing left.
    So one cycle over all of them serves every request.
    """
    t = Tables(spark, tables_dir)
    root = state_root or run_dir(spark, "search_cycle")
    named = rg.requested_generators(t.search_requests, t.generators)
    first = Window.partitionBy("gen").orderBy("requested_at", "request_id")
    named = named.withColumn("primeiro", F.row_number().over(first) == 1)
    cycle = run_cycle(spark, tables_dir, root, as_of, scope=named.select("gen"))
    settled = cycle.outcomes.join(cycle.decisions.select("id", "gen"), "id").groupBy("gen").agg(
        F.count("*").alias("faturas"), F.count_if(F.col("status") == "sucesso").alias("sucesso"), F.count_if(F.col("status") == "erro").alias("erro")
    )
    mine = named.join(settled, "gen", "left")
    return mine.select("request_id", "gen", *[F.when(F.col("primeiro"), F.coalesce(c, F.lit(0))).otherwise(0).alias(c) for c in ("faturas", "sucesso", "erro")])


def _portal_cards(c: Cycle) -> DataFrame:
    """The first card of every month on the latest readable page of every unit, with its generator and unit."""
    pages = c.latest.filter(F.col("estado") == "ok")
    html = c.t.portal_pages.join(pages.select("page_id"), "page_id", "left_semi")
    return pg.first_cards(pg.card_normalize(extract_cards(html))).join(pages.select("page_id", "gen", "nova_uc"), "page_id")


def portal_only_invoices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Invoices on the portal that the feed never carried."""
    c = Cycle(spark, tables_dir)
    return rc.portal_only(_portal_cards(c), c.t.invoice_feed)


def control_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Invoices and amounts per generator and month, feed against portal."""
    c = Cycle(spark, tables_dir)
    return rc.control_totals(_portal_cards(c), fd.latest_observations(c.t.invoice_feed), c.latest)


# ---- checks across tables --------------------------------------------------

def delivery_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Contradictions between ledger, delivery answers and feed."""
    t = Tables(spark, tables_dir)
    return au.delivery_audit(t.receipts, t.ledger, t.invoice_feed)


def overlooked_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Settled invoices whose portal card has changed since; only their pages are parsed."""
    c = Cycle(spark, tables_dir)
    settled = au.settled_on_newer_page(lg.ledger_typed(c.ledger), c.latest, c.t.portal_pages)
    html = c.t.portal_pages.join(settled.select("page_id"), "page_id", "left_semi")
    return au.overlooked_changes(settled, pg.card_normalize(extract_cards(html)))


def pending_reasons(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Why each unfinished ledger row is unfinished."""
    c = Cycle(spark, tables_dir)
    return au.pending_reasons(c.ledger, c.t.invoice_feed, c.t.generators, c.latest)


def amount_deviation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Open invoices against the usual amount of their unit."""
    c = Cycle(spark, tables_dir)
    return au.amount_deviation(c.current, c.t.invoice_feed)


# ---- streams over the landed files -----------------------------------------

def feed_stream_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ss.feed_stream_ingest(spark, table_stream(tables_dir, "invoice_feed"), run_dir(spark, "feed_stream"))


def feed_files_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ss.feed_files_ingest(spark, table_stream(tables_dir, "feed_files"), run_dir(spark, "feed_files"))


def unreadable_feed_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Feed files set aside as unreadable, so that a lost landing can be asked for again."""
    return unreadable_files(Tables(spark, tables_dir).feed_files)


def stream_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows the feed stream set aside (no id or no billing month), with the micro-batch that landed them."""
    root = run_dir(spark, "feed_stream")
    ss.feed_stream_ingest(spark, table_stream(tables_dir, "invoice_feed"), root)
    return ss.stream_quarantine(spark, root)


def ledger_stream_insert(spark: SparkSession, tables_dir: str) -> DataFrame:
    starting = Tables(spark, tables_dir).ledger
    return ss.ledger_stream_insert(spark, table_stream(tables_dir, "invoice_feed"), run_dir(spark, "ledger_stream"), starting)


def runs_stream_upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ss.runs_stream_upsert(spark, table_stream(tables_dir, "unit_runs"), run_dir(spark, "runs_stream"))


def receipts_stream_latest(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ss.receipts_stream_latest(spark, table_stream(tables_dir, "receipts"), run_dir(spark, "receipts_stream"))


def card_history_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """When every portal card appeared, changed or vanished, kept as page captures land."""
    return ss.card_history_stream(spark, table_stream(tables_dir, "portal_pages"), run_dir(spark, "card_history"))


def status_transitions_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ss.status_transitions_stream(spark, table_stream(tables_dir, "invoice_feed"), run_dir(spark, "transitions_stream"))


def feed_funnel_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ss.feed_funnel_stream(spark, table_stream(tables_dir, "invoice_feed"), run_dir(spark, "funnel_stream"))
