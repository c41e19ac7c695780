"""One reconciliation cycle with its side effects, as a scheduled run performs it.

A cycle looks only at what changed: invoices in new feed rows, those that
earlier cycles left open, and those that a reset or purge touched. It adds
what it finds to the stored histories, in an order that lets a failed one be
taken up again:

1. new feed rows (unusable ones go to quarantine) and new portal pages,
   whose cards are parsed once and kept;
2. its decisions, once, so that a rerun adopts them;
3. worklists that changed, then outbox messages, then their answers, once;
4. its unit runs, then the ledger rows it inserted or settled, then the
   invoices it leaves open. Its last entry in the log marks it done: a
   replay finds that and changes nothing, so no attempt is counted twice.
"""

from __future__ import annotations

import datetime as dt
import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import schemas
from ..functions.text import digits
from ..operators import feed as fd
from ..operators import ledger as lg
from ..operators import pages as pg
from ..operators.settle import audit_trail, unit_run_rollup
from ..sources import feed as feed_io
from ..sources import outbox as ob
from ..sources import worklist as wl
from ..sources.pages import card_extract
from ..sources.state import StateStore
from ..sources.tables import Tables, table_path, write_id
from .cycle import DEFAULT_AS_OF, Cycle


def batch_id(as_of: str, force: bool, scope: DataFrame | None, seen: DataFrame) -> str:
    """A name for a cycle by its clock, its generators and the files or rows it sees: only a replay has the same."""
    total = lambda df, *c: tuple(df.agg(F.count("*"), F.sum(F.xxhash64(*c).cast("decimal(38,0)"))).first())
    gens = scope and total(scope.distinct(), "gen")
    h = hashlib.sha1(f"{as_of}|{force}|{gens}|{total(seen, *seen.columns)}".encode()).hexdigest()[:12]
    return f"{as_of[:10].replace('-', '')}-{h}"


def unit_times(cycle: Cycle, pages: DataFrame, answers: DataFrame) -> DataFrame:
    """When work on each decided unit began and ended: its page's capture, and the last answer to its messages after that."""
    sent = cycle.decisions.join(answers.select("id", "sent_at"), "id").groupBy("gen", "nova_uc").agg(F.max("sent_at").alias("_ultima"))
    began = F.col("captured_at").alias("data_hora_inicio")
    return pages.join(sent, ["gen", "nova_uc"], "left").select("gen", "nova_uc", began, F.greatest("captured_at", "_ultima").alias("data_hora_fim"))


def runs_of_cycle(rollup: DataFrame, as_of: str, cnpj_of_gen: DataFrame, times: DataFrame) -> DataFrame:
    """Run rows for the cycle's units, dated by its clock, each with its own start and end."""
    return rollup.join(cnpj_of_gen, "gen", "left").join(times, ["gen", "nova_uc"], "left").select(
        F.to_date(lg.ts_lit(as_of)).alias("data_execucao"),
        F.coalesce(F.col("cnpj_geradora"), F.col("gen")).alias("cnpj_geradora"),
        "nova_uc", "total_faturas", "faturas_sucesso", "faturas_erro", "faturas_puladas", "status_execucao",
        "data_hora_inicio", "data_hora_fim",
    )


def outcomes_for_ledger(cycle: Cycle) -> DataFrame:
    """Outcomes in the ledger's stored form, each with its audit log."""
    audit = audit_trail(cycle.decisions).select("id", "log_execucao")
    return cycle.outcomes.join(audit, "id", "left").select(
        "id", "status", "tipo_operacao", "mensagem_erro",
        F.col("valor").cast("string").alias("valor"),
        F.col("data_vencimento").cast("string").alias("data_vencimento"),
        "situacao_pagamento", "log_execucao",
    )


BEFORE = ("status", "tipo_operacao", "tentativas")


def with_before(rows: DataFrame, ledger: DataFrame, as_of: str, evento: str = "ciclo") -> DataFrame:
    """Ledger rows as the history keeps them: when and why they were written, and the state they replace."""
    before = ledger.select("id", *[F.col(c).alias(f"{c}_antes") for c in BEFORE])
    return rows.join(before, "id", "left").withColumns({"em": lg.ts_lit(as_of), "evento": F.lit(evento)})


def ledger_changes(ledger: DataFrame, inserted: DataFrame, outcomes: DataFrame, as_of: str) -> DataFrame:
    """The ledger rows a cycle inserts or settles, each with the status, operation and attempts it had before.

    A row carries its former state along, so the ledger is read once.
    """
    touched = inserted.select("id").union(outcomes.select("id")).distinct()
    known = ledger.withColumns({f"{c}_antes": F.col(c) for c in BEFORE})
    rows = known.unionByName(inserted, allowMissingColumns=True).join(touched, "id", "left_semi")
    return lg.ledger_apply_outcomes(rows, outcomes, as_of).withColumns({"em": lg.ts_lit(as_of), "evento": F.lit("ciclo")})


def take_feed(store: StateStore, feed: DataFrame, ciclo: int) -> None:
    """Take new feed rows into the state: the latest observation of each invoice, and a quarantine of unusable rows.

    An older fetch that lands late never overrules a newer observation.
    """
    rejects = fd.feed_dedupe(lg.feed_rejects(feed)).withColumn("valid", F.lit(False))
    feed_io.write_quarantine(rejects, f"{store.root}/feed/{ciclo}-{write_id()}")
    store.add("observacoes", fd.latest_observations(feed), ciclo)


def take_files(store: StateStore, tables_dir: str, name: str, ciclo: int, take) -> None:
    """Hand the files of a landed table that no cycle has read yet to ``take``, then mark them as read."""
    files = store.new_files(name, table_path(tables_dir, name)).persist()
    try:
        paths = [r.path for r in files.select("path").collect()]
        if paths:
            take(store.spark.read.schema(schemas.TABLES[name]).parquet(*paths))
            store.add("arquivos", files, ciclo)
    finally:
        files.unpersist()


def take_pages(store: StateStore, pages: DataFrame, ciclo: int) -> None:
    """Classify and parse portal pages that are not kept yet, and keep their cards: each page is parsed once."""
    new = pages.join(store.history("paginas").select("page_id"), "page_id", "left_anti")
    labelled = pg.label_pages(new).filter("gen is not null and nova_uc is not null")
    ok = new.filter(pg.page_state(F.col("html"), F.col("url")) == "ok")
    cards = pg.page_cards(pg.card_normalize(card_extract(ok)))
    store.add("paginas", labelled.join(cards, "page_id", "left"), ciclo)


def open_invoices(store: StateStore, ciclo: int) -> DataFrame | None:
    """The ids a cycle has to look at, or None for all of them: before the first cycle nothing narrows them.

    Those seen in feed rows taken since the last cycle, those it left open,
    and those reset or purged since. All others are settled, and no cycle
    touches them again unless it is forced.
    """
    last = max((r.ciclo for r in store.log() if r.fase == "aberto" and r.ciclo < ciclo), default=None)
    if last is None:
        return None
    since = lambda table: store.history(table).filter((F.col("ciclo") > last) & (F.col("ciclo") <= ciclo))
    left = store.history("espera").filter(F.col("ciclo") == last)
    touched = since("ledger").filter((F.col("ciclo") < ciclo) & F.col("evento").isin("reset", "purga"))
    return left.select("id").union(since("observacoes").select("id")).union(touched.select("id")).distinct()


def run_cycle(
    spark: SparkSession,
    tables_dir: str,
    state_root: str,
    as_of: str,
    force: bool = False,
    transport: ob.Transport | None = None,
    scope: DataFrame | None = None,
    feed: DataFrame | None = None,
    lote: str | None = None,
    ids_per_range: int | None = None,
) -> Cycle:
    """Run a full cycle at ``as_of`` and return it, with its decisions as stored.

    ``state_root`` holds the histories, worklists, outbox and answers. With
    no stored ledger the landed ledger table is loaded first. ``feed`` brings
    new feed rows; by default those of files not read yet are taken from the
    landed feed table. ``scope`` (column ``gen``) limits the invoices
    processed, not those entered into the ledger. ``transport`` sends the
    messages; without one, the answers the back office recorded in
    ``receipts`` stand in for delivery. ``lote`` names the cycle; a replay
    under the same name writes nothing. ``force`` also retries errors, for
    which it looks at all invoices.
    """
    t = Tables(spark, tables_dir)
    store = StateStore(spark, state_root, ids_per_range) if ids_per_range else StateStore(spark, state_root)
    if lote is None:
        lote = batch_id(as_of, force, scope, feed if feed is not None else store.files(table_path(tables_dir, "invoice_feed")))
    store.load("ledger", lambda: t.ledger)
    ciclo, steps = store.begin(lote, as_of)
    if "fim" in steps:
        return Cycle(spark, tables_dir, force=force, as_of=as_of).use_decisions(steps["decisoes"])

    if feed is not None:
        take_feed(store, feed, ciclo)
    else:
        take_files(store, tables_dir, "invoice_feed", ciclo, lambda rows: take_feed(store, rows, ciclo))
    take_files(store, tables_dir, "portal_pages", ciclo, lambda rows: take_pages(store, rows, ciclo))

    path = f"{state_root}/batches/{ciclo}/{write_id()}"
    ids = None if force else open_invoices(store, ciclo)
    if ids is not None:
        ids = kept(ids, f"{path}/ids")
    seen = store.newest("observacoes", ids)
    current = kept(fd.current_feed(seen), f"{path}/current")
    ledger = store.newest("ledger", ids, before=ciclo).select(*lg.LEDGER_COLUMNS)
    inserted = kept(lg.new_ledger_rows(current, ledger, lg.ts_lit(as_of), unit=F.col("nova_uc")), f"{path}/inserted")
    pages = store.newest("paginas")

    cycle = Cycle(spark, tables_dir, force=force, as_of=as_of, ledger=ledger.unionByName(inserted), scope=scope, current=current, pages=pages)
    if "decisoes" in steps:
        cycle.use_decisions(steps["decisoes"])
    else:
        cycle.pin(f"{path}/decisions")
        store.note(ciclo, lote, "decisoes", as_of, f"{path}/decisions")

    if "respostas" in steps:
        receipts = spark.read.schema(ob.RECEIPT).parquet(steps["respostas"])
    else:
        listed = seen.join(cycle.current.select("id"), "id", "left_semi")
        looked_at = seen if scope is None else seen.join(scope.select("gen"), digits("cnpj_geradora") == F.col("gen"), "left_semi")
        lines = wl.worklist_lines(wl.worklist_entries(listed, lg.ts_lit(as_of)))
        lists = kept(wl.changed_lists(lines, looked_at, store.newest("listas", before=ciclo)), f"{path}/lists")
        wl.write_worklists(lists.select(*lines.columns).withColumn("fetched_at", lg.ts_lit(as_of)), f"{state_root}/worklists")
        store.add("listas", lists, ciclo)
        outbox = ob.write_outbox(ob.build_outbox(cycle.attached, cycle.decisions, lote, as_of[:19]), state_root)
        sent = ob.deliver(outbox, transport, log=f"{state_root}/sent/{ciclo}") if transport is not None else ob.recorded_answers(outbox, t.receipts, lote)
        receipts = kept(sent, f"{path}/receipts")
        store.note(ciclo, lote, "respostas", as_of, f"{path}/receipts")
    answers = ob.answers_by_id(receipts)
    cycle.answer_with(answers)
    cycle.settled = kept(cycle.settled, f"{path}/settled")

    cnpj_of_gen = cycle.current.groupBy("gen").agg(F.min("cnpj_geradora").alias("cnpj_geradora"))
    store.add("runs", runs_of_cycle(cycle.rollup, as_of, cnpj_of_gen, unit_times(cycle, pages, answers)), ciclo)
    store.add("ledger", ledger_changes(ledger, inserted, outcomes_for_ledger(cycle), as_of), ciclo)
    settled = ledger.filter(F.col("status").isin("sucesso", "erro")).select("id").union(cycle.decisions.select("id"))
    store.add("espera", current.join(settled, "id", "left_anti"), ciclo)
    store.note(ciclo, lote, "aberto", as_of)
    store.note(ciclo, lote, "fim", as_of)
    return cycle


def kept(rows: DataFrame, path: str) -> DataFrame:
    """Write ``rows`` to a new folder and read them from there."""
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def settle_stored(store: StateStore, outcomes: DataFrame, as_of: str, lote: str) -> DataFrame:
    """Apply outcomes that were settled elsewhere to the stored ledger, once per ``lote``; returns the ledger.

    The runs are written before the ledger, and a rerun computes both from
    the ledger before this step, so it can't add an attempt twice.
    """
    ciclo, steps = store.begin(lote, as_of)
    if "fim" not in steps:
        ledger = store.newest("ledger", outcomes.select("id"), before=ciclo).select(*lg.LEDGER_COLUMNS)
        of_unit = ledger.select("id", F.col("cnpj_geradora").alias("gen"), "nova_uc", F.lit("ok").alias("estado"))
        clock = {c: lg.ts_lit(as_of) for c in ("data_hora_inicio", "data_hora_fim")}
        runs = unit_run_rollup(outcomes.select("id", "status").join(of_unit, "id")).withColumnRenamed("gen", "cnpj_geradora")
        store.add("runs", runs.withColumns({"data_execucao": F.to_date(lg.ts_lit(as_of)), **clock}), ciclo)
        store.add("ledger", ledger_changes(ledger, ledger.limit(0), outcomes, as_of), ciclo)
        store.note(ciclo, lote, "fim", as_of)
    return store.read("ledger")


def replay_check(spark: SparkSession, tables_dir: str, state_root: str, as_of: str = DEFAULT_AS_OF, **kw) -> DataFrame:
    """Run a cycle, replay it on the same inputs, and show what the replay changed.

    One row per state table (``ledger``, ``runs``): its rows and the writes
    that made it before and after the replay, and ``inalterada`` when both
    are the same.
    """
    found = []
    for _ in range(2):
        run_cycle(spark, tables_dir, state_root, as_of, **kw)
        store = StateStore(spark, state_root)
        found.append({t: (store.read(t).count(), store.history(t).select("ciclo").distinct().count()) for t in ("ledger", "runs")})
    before, after = found
    rows = [(t, before[t][0], after[t][0], before[t][1], after[t][1], before[t] == after[t]) for t in before]
    return spark.createDataFrame(rows, "tabela string, linhas_antes long, linhas_depois long, versoes_antes int, versoes_depois int, inalterada boolean")


def _maintain(store: StateStore, evento: str, as_of: str, pick) -> DataFrame:
    ciclo, _ = store.begin(f"{evento}-{write_id()}", as_of)
    ledger = store.newest("ledger").select(*lg.LEDGER_COLUMNS)
    store.add("ledger", with_before(pick(ledger), ledger, as_of, evento), ciclo)
    return store.history("ledger").filter(F.col("ciclo") == ciclo)


def reset_stored_errors(store: StateStore, as_of: str, id: int | None = None, generator: str | None = None) -> DataFrame:
    """Reset errors of one id, one generator or all in the stored ledger; returns the rows reset. Nothing is deleted."""
    scope = (F.col("status") == "erro") & lg.reset_scope(id, generator)
    return _maintain(store, "reset", as_of, lambda ledger: lg.ledger_reset_errors(ledger.filter(scope)))


def purge_stored_successes(store: StateStore, as_of: str, dias: int = 90) -> DataFrame:
    """Delete successes older than ``dias`` days from the stored ledger; returns the rows deleted. Nothing is reset."""
    return _maintain(store, "purga", as_of, lambda ledger: ledger.filter(lg.purge_rule(as_of, dias)))


def cycle_landings(spark: SparkSession, tables_dir: str, state_root: str) -> list[tuple[str, Cycle]]:
    """Run a cycle for each landing of feed files, in order, on top of the landed feed table.

    A landing is all files with one ``landed_at``, the cycle's clock. One
    with an unreadable file runs no cycle; its readable files count from
    the next. Landings whose cycle is done are skipped, so a restart goes on
    where it stopped. The loop is over landings (two a day).
    """
    t = Tables(spark, tables_dir)
    store = StateStore(spark, state_root)
    store.load("ledger", lambda: t.ledger)
    ciclo, steps = store.begin("historico")
    if "fim" not in steps:
        take_feed(store, t.invoice_feed, ciclo)
        store.note(ciclo, "historico", "fim")
    path = f"{state_root}/files/{write_id()}"
    parsed = kept(feed_io.parse_feed_files(t.feed_files), f"{path}/parsed")
    # in the order of their landings, so that each cycle reads its own part
    rows = kept(fd.first_landed(parsed.filter("readable")).repartitionByRange("landed_at").sortWithinPartitions("landed_at"), f"{path}/rows")
    landings = t.feed_files.select("landed_at").distinct().orderBy("landed_at").collect()
    broken = {r.landed_at for r in parsed.filter("not readable").select("landed_at").distinct().collect()}
    cycles, waiting = [], []
    for (landed,) in landings:
        waiting.append(landed)
        if landed in broken:
            continue
        as_of = landed.isoformat(" ", "microseconds")
        new = rows.filter(F.col("landed_at").isin(waiting))
        cycles.append((as_of, run_cycle(spark, tables_dir, state_root, as_of, feed=new, lote=f"entrega-{landed:%Y%m%dT%H%M%S%f}")))
        waiting = []
    return cycles


def clock_of(feed: DataFrame, store: StateStore) -> str | None:
    """The latest fetch seen, by ``feed`` or by the cycles before it; None for an empty feed."""
    newest: dt.datetime | None = feed.agg(F.max("fetched_at")).first()[0]
    if newest is None:
        return None
    return max([newest, *[r.as_of for r in store.log() if r.as_of]]).strftime("%Y-%m-%d %H:%M:%S")
