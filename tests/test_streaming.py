"""Streams give the batch result whatever the arrival order and batch split, and survive a restart."""

import os
import random

import pyarrow.parquet as pq
import pytest

from conciliar.operators import feed as fd
from conciliar.operators import ledger as lg
from conciliar.operators import settle as st
from conciliar.sources.tables import Tables
from conciliar.streaming import streams as ss

from .conftest import data_dir


def land_in_pieces(folder: str, table: str, landing: str, pieces: int, key: str, seed: int, repeat_some: bool = False) -> list[str]:
    """Split a table into files by ``key`` and give them a shuffled arrival order."""
    import pyarrow as pa
    import pyarrow.compute as pc

    os.makedirs(landing, exist_ok=True)
    t = pq.read_table(f"{folder}/{table}.parquet")
    keys = pc.cast(t[key], pa.string())
    groups = sorted(set(keys.to_pylist()))
    rnd = random.Random(seed)
    rnd.shuffle(groups)
    paths = []
    for i in range(pieces):
        chunk = t.filter(pc.is_in(keys, value_set=pa.array(groups[i::pieces], pa.string())))
        if repeat_some and i > 0:
            # copies of already landed rows arrive again in a later file
            chunk = pa.concat_tables([chunk, t.slice(i * 7, 20)])
        p = f"{landing}/part-{i:03d}.parquet"
        pq.write_table(chunk, p)
        paths.append(p)
    order = list(range(len(paths)))
    rnd.shuffle(order)
    for rank, i in enumerate(order):
        os.utime(paths[i], (1_700_000_000 + rank, 1_700_000_000 + rank))
    return paths


def same(a, b):
    return sorted(map(tuple, a.collect())) == sorted(map(tuple, b.collect()))


@pytest.fixture(scope="module")
def odd():
    return data_dir("odd")


def test_feed_stream_ingest_and_restart(spark, scratch, odd):
    landing = f"{scratch}/landing"
    paths = land_in_pieces(odd, "invoice_feed", landing, 12, "fetched_at", seed=1, repeat_some=True)
    root = f"{scratch}/out"
    # first run sees only part of the files, the restart picks up the rest
    hidden = paths[6:]
    for p in hidden:
        os.rename(p, p + ".later")
    ss.feed_stream_ingest(spark, landing, root, glob="*.parquet", max_files=2)
    for p in hidden:
        os.rename(p + ".later", p)
    got = ss.feed_stream_ingest(spark, landing, root, glob="*.parquet", max_files=3)
    want = fd.feed_ingest_rows(Tables(spark, odd).invoice_feed)
    assert same(got, want)
    quarantined = ss.stream_quarantine(spark, root).drop("lote")
    assert same(quarantined, want.filter("not valid"))


def test_ledger_stream_insert(spark, scratch, odd):
    landing = f"{scratch}/landing"
    land_in_pieces(odd, "invoice_feed", landing, 10, "fetched_at", seed=2)
    t = Tables(spark, odd)
    got = ss.ledger_stream_insert(spark, landing, f"{scratch}/out", t.ledger, glob="*.parquet", max_files=3)
    first = lg.first_sightings(t.invoice_feed)
    from pyspark.sql import functions as F

    want = t.ledger.unionByName(lg.new_ledger_rows(first, t.ledger, F.col("fetched_at")))
    assert same(got, want)


def test_runs_and_receipts_streams(spark, scratch, odd):
    t = Tables(spark, odd)
    land_in_pieces(odd, "unit_runs", f"{scratch}/runs_in", 7, "id", seed=3)
    got_runs = ss.runs_stream_upsert(spark, f"{scratch}/runs_in", f"{scratch}/runs_out", glob="*.parquet", max_files=2)
    assert same(got_runs, lg.runs_upsert(t.unit_runs))
    land_in_pieces(odd, "receipts", f"{scratch}/rec_in", 7, "sent_at", seed=4)
    got_rec = ss.receipts_stream_latest(spark, f"{scratch}/rec_in", f"{scratch}/rec_out", glob="*.parquet", max_files=2)
    assert same(got_rec, st.receipts_latest(t.receipts))


def test_transitions_and_funnel_streams(spark, scratch, odd):
    t = Tables(spark, odd)
    land_in_pieces(odd, "invoice_feed", f"{scratch}/in", 9, "fetched_at", seed=5)
    got = ss.status_transitions_stream(spark, f"{scratch}/in", f"{scratch}/tr", glob="*.parquet", max_files=3)
    want = ss.status_transitions(t.invoice_feed.filter("id is not null").select("id", "fetched_at", "feed_pos", "situacao_pagamento"))
    assert same(got, want)
    hist = {r.id: r.situacoes for r in fd.invoice_status_history(t.invoice_feed).collect()}
    changes = {}
    for r in got.collect():
        changes[r.id] = changes.get(r.id, 0) + 1
    for i, seq in hist.items():
        assert changes.get(i, 0) == len(seq) - 1
    funnel = ss.feed_funnel_stream(spark, f"{scratch}/in", f"{scratch}/fu", glob="*.parquet", max_files=4)
    assert same(funnel, fd.feed_funnel(t.invoice_feed))
