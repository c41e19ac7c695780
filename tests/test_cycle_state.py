"""What cycles leave in the stored state: outcomes, changes, late fetches, scopes, maintenance."""

import datetime as dt
import glob
import os
import shutil

import pandas as pd
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from conciliar import schemas
from conciliar.plans import queries
from conciliar.plans.cycle import DEFAULT_AS_OF
from conciliar.plans import run
from conciliar.sources.feed import array_items, parse_feed_files, unreadable_files
from conciliar.sources.tables import Tables
from conciliar.sources.worklist import changed_lists, current_lists, scan_worklists, worklist_entries, worklist_lines, write_worklists

from . import tables as tb
from .conftest import data_dir


def rows(df, *columns):
    return sorted(map(tuple, (df.select(*columns) if columns else df).collect()), key=repr)


def made_up_tables(folder, units=40):
    """A unit per invoice, all to be checked; the last four have no page yet."""
    unit = lambda i: f"{20000000 + i}"
    feed = [tb.feed_row(i, unit(i), "vencida") for i in range(units)]
    pages = [tb.page_row(i, unit(i), tb.page_html(tb.card("red"))) for i in range(units - 4)]
    tb.build(folder, feed=feed, pages=pages)


def stored_rows(root, table, ciclo):
    """Rows that a cycle wrote to a table, and the id ranges they lie in."""
    parts = glob.glob(f"{root}/{table}/ciclo={ciclo}/**/*.parquet", recursive=True)
    return sum(pq.read_metadata(p).num_rows for p in parts), {p.split("faixa=")[1].split("/")[0] for p in parts if "faixa=" in p}


def test_only_changed_lists_are_written(spark, scratch):
    fetch = lambda *rows: spark.createDataFrame([tb.feed_row(i, unit, state, at=tb.T0 + dt.timedelta(days=day)) for i, unit, state, day in rows], schemas.INVOICE_FEED)
    last = spark.createDataFrame([], "arquivo string, nova_uc string, digest string")
    expected = [({"1", "2", "3"}, {1, 2, 3}), ({"2", "3"}, {1, 2, 4}), ({"3"}, {1, 2, 3, 4})]
    fetches = [
        fetch((1, "1", "vencida", 0), (2, "2", "vencida", 0), (3, "3", "vencida", 0)),
        fetch((1, "1", "vencida", 1), (2, "2", "vencida", 1), (4, "2", "vencida", 1), (3, "3", "paga", 1)),
        fetch((3, "3", "vencida", 2)),
    ]
    for feed, (units, ids) in zip(fetches, expected, strict=True):
        lines = worklist_lines(worklist_entries(feed))
        changed = changed_lists(lines, feed, last)
        assert {r.nova_uc for r in changed.collect()} == units
        at = feed.select("fetched_at").first()[0]
        write_worklists(changed.select(*lines.columns).withColumn("fetched_at", F.lit(at).cast("timestamp_ntz")), f"{scratch}/lists")
        assert {r.id for r in current_lists(spark, f"{scratch}/lists").collect()} == ids
        digests = {(r.arquivo, r.nova_uc): r.digest for r in [*last.collect(), *changed.collect()]}
        last = spark.createDataFrame([(*unit, digest) for unit, digest in digests.items()], last.schema)


def test_feed_files_are_whole_arrays_or_set_aside(spark):
    at = dt.datetime(2026, 1, 1)
    # file contents made up for the test
    contents = {"a": '[{"id": 1, "valor": "2"}, {"id": "3", "valor": 4, "x": []}]', "b": "[]", "c": '[{"id": 1}', "d": '{"id": 1}', "e": "[1]", "f": '[{"id": 1}] x', "g": '[{"id": NaN}]', "h": "", "i": "[{},]", "j": "[" * 100_000, "k": None, "l": ' [ {"valor": "\\ud800x\\ud83d\\ude00"} ] '}
    files = spark.createDataFrame([(p, at, at, 10, c) for p, c in contents.items()], "path string, landed_at timestamp_ntz, fetched_at timestamp_ntz, first_pos long, content string")
    found = parse_feed_files(files).collect()
    assert sorted(r.path for r in found if not r.readable) == ["c", "d", "e", "f", "g", "h", "i", "j", "k"]
    assert [(r.feed_pos, r.id, r.valor) for r in found if r.readable] == [(10, 1, "2"), (11, None, None), (10, None, "\ufffdx😀")]
    bad = unreadable_files(files).collect()
    assert sorted(r.path for r in bad) == ["c", "d", "e", "f", "g", "h", "i", "j", "k"] and all(r.reposta for r in bad)


def test_a_large_array_is_handed_on_piece_by_piece(spark):
    import tracemalloc

    text = "[" + ", ".join('{"id": %d, "observacao": "%s"}' % (i, "x" * 100) for i in range(200_000)) + "]"  # made up for the test
    tracemalloc.start()
    assert sum(item["id"] for item in array_items(text)) == 199_999 * 100_000
    assert tracemalloc.get_traced_memory()[1] < 100_000
    tracemalloc.stop()
    at = dt.datetime(2026, 1, 1)
    files = spark.createDataFrame([("a", at, at, 5, text)], schemas.FEED_FILES)
    assert parse_feed_files(files).selectExpr("count(*)", "min(feed_pos)", "max(feed_pos)").first() == (200_000, 5, 200_004)


def test_a_table_of_several_files_streams_whole(spark, scratch):
    d = data_dir("odd")
    for name in ("invoice_feed", "unit_runs", "receipts", "feed_files", "ledger"):
        table = getattr(Tables(spark, d), name)
        table.repartition(3).write.parquet(f"{scratch}/{name}.parquet")
    for name in ("feed_stream_ingest", "runs_stream_upsert", "receipts_stream_latest", "status_transitions_stream", "feed_funnel_stream", "feed_files_ingest", "ledger_stream_insert"):
        assert rows(getattr(queries, name)(spark, scratch)) == rows(getattr(queries, name)(spark, d)), name


@pytest.mark.parametrize("folder", ["odd", "sf0.001"])
def test_search_cycle_counts_are_settled_once(spark, folder):
    found = queries.search_cycle(spark, data_dir(folder)).collect()
    assert all(r.faturas == r.sucesso + r.erro for r in found)
    done = {r.gen: r["count"] for r in queries.reconcile(spark, data_dir(folder)).groupBy("gen").count().collect()}
    for gen in {r.gen for r in found}:
        assert sum(r.faturas for r in found if r.gen == gen) == done.get(gen, 0)


def test_a_cycle_reads_the_ledger_once_for_its_changes(spark, scratch):
    made_up = [tb.ledger_row(i, f"{20000000 + i}", "a_verificar", tentativas=i) for i in range(3)]
    spark.createDataFrame(made_up, schemas.LEDGER).write.parquet(f"{scratch}/ledger")
    ledger = spark.read.schema(schemas.LEDGER).parquet(f"{scratch}/ledger")
    inserted = spark.createDataFrame([tb.ledger_row(7, "20000007", "a_verificar", tentativas=0)], schemas.LEDGER)
    outcomes = spark.createDataFrame([(i, "sucesso", *[None] * 6) for i in (2, 7)], "id long, status string, tipo_operacao string, mensagem_erro string, valor string, data_vencimento string, situacao_pagamento string, log_execucao string")
    changes = run.ledger_changes(ledger, inserted, outcomes, DEFAULT_AS_OF)
    assert rows(changes, "id", "status_antes", "tentativas_antes", "status", "tentativas") == [(2, "a_verificar", 2, "sucesso", 3), (7, None, None, "sucesso", 1)]
    assert changes._jdf.queryExecution().executedPlan().toString().count("FileScan parquet") == 1
