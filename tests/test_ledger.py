"""Ledger and runs maintenance, report positions, and replay of a full cycle."""

import datetime as dt

from pyspark.sql import functions as F

from conciliar.operators import ledger as lg
from conciliar.operators import reports as rp
from conciliar.operators.ordering import global_position
from conciliar.plans import queries
from conciliar.sources.tables import Tables

from . import tables as tb


def test_reset_scope_and_id_zero(spark, scratch):
    rows = [tb.ledger_row(0, "1", "erro", tipo="erro", msg="Falha"), tb.ledger_row(1, "1", "erro", msg="Falha"),
            tb.ledger_row(2, "1", "sucesso", cnpj="99")]
    d = tb.build(scratch, ledger=rows)
    led = Tables(spark, d).ledger
    only0 = {r.id: (r.status, r.mensagem_erro, r.tentativas, r.tipo_operacao) for r in lg.ledger_reset_errors(led, id=0).collect()}
    assert only0[0] == ("a_verificar", None, 1, "erro") and only0[1][0] == "erro"
    assert lg.reset_count(led).first()[0] == 2
    assert lg.reset_count(led, generator="99").first()[0] == 0


def test_purge_keeps_cutoff_nulls_and_errors(spark, scratch):
    as_of = "2026-03-01 00:00:00"
    cutoff = dt.datetime(2025, 12, 1)
    rows = [
        tb.ledger_row(1, "1", "sucesso", processed=cutoff),
        tb.ledger_row(2, "1", "sucesso", processed=cutoff - dt.timedelta(microseconds=1)),
        tb.ledger_row(3, "1", "sucesso", processed=None),
        tb.ledger_row(4, "1", "erro", processed=cutoff - dt.timedelta(days=300)),
    ]
    led = Tables(spark, tb.build(scratch, ledger=rows)).ledger
    assert sorted(r.id for r in lg.ledger_purge(led, as_of).collect()) == [1, 3, 4]
    assert lg.purge_count(led, as_of).first()[0] == 1


def test_reset_counts_per_generator_and_all(spark, scratch):
    rows = [tb.ledger_row(1, "1", "erro"), tb.ledger_row(2, "1", "erro", cnpj="12345678000190"),
            tb.ledger_row(3, "2", "sucesso", cnpj="12345678000190"), tb.ledger_row(4, "2", "a_verificar", cnpj="77")]
    led = Tables(spark, tb.build(scratch, ledger=rows)).ledger
    got = {(r.escopo, r.cnpj_geradora): (r.resetadas, r.linhas) for r in lg.reset_counts(led).collect()}
    # two spellings of one tax id are two reset scopes, as a reset by generator matches exact text
    assert got == {
        ("geradora", tb.CNPJ): (1, 1),
        ("geradora", "12345678000190"): (1, 2),
        ("geradora", "77"): (0, 1),
        ("todas", None): (2, 4),
    }
    for escopo, cnpj in got:
        want = lg.reset_count(led, generator=cnpj).first()[0]
        assert got[(escopo, cnpj)][0] == want


def test_reset_counts_and_purge_preview_on_an_empty_ledger(spark, scratch):
    led = Tables(spark, tb.build(scratch)).ledger
    assert [tuple(r) for r in lg.reset_counts(led).collect()] == [("todas", None, 0, 0)]
    row = lg.purge_preview(led, "2026-03-01 00:00:00").first()
    assert (row.dias, row.corte, row.removidas, row.mantidas) == (90, dt.datetime(2025, 12, 1), 0, 0)


def test_purge_preview_agrees_with_the_purge(spark, scratch):
    as_of = "2026-03-01 00:00:00"
    cutoff = dt.datetime(2025, 12, 31)
    rows = [
        tb.ledger_row(1, "1", "sucesso", processed=cutoff),
        tb.ledger_row(2, "1", "sucesso", processed=cutoff - dt.timedelta(seconds=1)),
        tb.ledger_row(3, "1", "sucesso", processed=None),
        tb.ledger_row(4, "1", "erro", processed=cutoff - dt.timedelta(days=300)),
        tb.ledger_row(5, "1", "sucesso", processed=cutoff - dt.timedelta(days=1)),
    ]
    led = Tables(spark, tb.build(scratch, ledger=rows)).ledger
    row = lg.purge_preview(led, as_of, dias=60).first()
    assert (row.corte, row.removidas, row.mantidas) == (cutoff, 2, 3)
    assert lg.ledger_purge(led, as_of, 60).count() == row.mantidas


def test_insert_is_idempotent_and_first_sighting_wins(spark, scratch):
    later = tb.T0 + dt.timedelta(hours=12)
    feed = [tb.feed_row(5, "20000005", "vencida", at=later, pos=0), tb.feed_row(5, "20000005", "pendente", pos=3),
            tb.feed_row(6, "20000006", "paga"), tb.feed_row(7, "20000007", "pendente", month=None),
            tb.feed_row(1, "20000001", "pendente")]
    d = tb.build(scratch, feed=feed, ledger=[tb.ledger_row(1, "20000001", "sucesso")])
    t = Tables(spark, d)
    once = lg.ledger_insert_new(t.invoice_feed, t.ledger, "2026-03-01 00:00:00")
    rows = {r.id: r for r in once.collect()}
    assert set(rows) == {1, 5}
    assert rows[5].status == "a_verificar" and rows[5].tentativas == 0 and rows[5].nova_uc == "20000005"
    assert rows[1].status == "sucesso"
    twice = lg.ledger_insert_new(t.invoice_feed, once, "2026-03-01 00:00:00")
    assert sorted(map(tuple, twice.collect())) == sorted(map(tuple, once.collect()))


def test_apply_outcomes_overwrites_nulls(spark, scratch):
    led_rows = [dict(tb.ledger_row(1, "1", "a_verificar"), valor="10.00", situacao_pagamento="paga"),
                dict(tb.ledger_row(2, "1", "a_verificar"), tentativas=None)]
    led = Tables(spark, tb.build(scratch, ledger=led_rows)).ledger
    outcomes = spark.createDataFrame(
        [(1, "erro", "erro", "Falha", None, None, None, "log"), (2, "sucesso", "criada", None, "5.00", "2026-01-01", "paga", None),
         (9, "sucesso", "criada", None, None, None, None, None)],
        "id long, status string, tipo_operacao string, mensagem_erro string, valor string, data_vencimento string, "
        "situacao_pagamento string, log_execucao string",
    )
    got = {r.id: r for r in lg.ledger_apply_outcomes(led, outcomes, "2026-03-01 00:00:00").collect()}
    assert set(got) == {1, 2}
    assert (got[1].status, got[1].valor, got[1].situacao_pagamento, got[1].tentativas) == ("erro", None, None, 2)
    assert got[2].tentativas is None and got[2].data_processamento == dt.datetime(2026, 3, 1)


def test_runs_latest_start_then_highest_id(spark):
    t = tb.T0
    runs = spark.createDataFrame(
        [(1, t.date(), "a", "u", 3, 3, 0, 0, "completo", t, t), (2, t.date(), "a", "u", 4, 1, 3, 0, "parcial", t + dt.timedelta(hours=12), None),
         (3, t.date(), "a", "v", 1, 1, 0, 0, "completo", t, t), (4, t.date(), "a", "v", 2, 0, 2, 0, "falha", t, t)],
        "id long, data_execucao date, cnpj_geradora string, nova_uc string, total_faturas long, faturas_sucesso long, "
        "faturas_erro long, faturas_puladas long, status_execucao string, data_hora_inicio timestamp_ntz, data_hora_fim timestamp_ntz",
    )
    got = {r.nova_uc: (r.total_faturas, r.status_execucao) for r in lg.runs_upsert(runs).collect()}
    assert got == {"u": (4, "parcial"), "v": (2, "falha")}


def test_global_position_matches_a_single_window(spark):
    from pyspark.sql import Window

    df = spark.range(0, 5000).select(
        (F.col("id") % 7).cast("string").alias("g"), (F.col("id") * 7919 % 5000).alias("k"), "id"
    ).repartition(13)
    got = global_position(df, [F.col("g"), F.col("k"), F.col("id")], group=["g"]).select("id", "posicao")
    want = df.select("id", F.row_number().over(Window.partitionBy("g").orderBy("k", "id")).alias("p"))
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, want.collect()))


def test_report_period_is_checked(spark, scratch):
    led = Tables(spark, tb.build(scratch)).ledger
    import pytest

    with pytest.raises(ValueError):
        rp.report_totals(led, "2026-02-10", "2026-02-09")
    assert rp.report_totals(led, "2026-02-10", "2026-02-10").first().taxa == "0%"
    assert rp.status_stats(led).collect()[0].total == 0
