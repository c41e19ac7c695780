"""Plan checks: Python only where it must run, single parse, pruned scans, map-side limits."""

import pytest

from conciliar.operators import attachments
from conciliar.plans import queries
from conciliar.session import BROADCAST_LIMIT, small_broadcasts

from . import tables as tb
from .conftest import data_dir

DECISION_JOBS = ["reconcile", "outcome_settle", "audit_trail", "payload_full", "payload_status", "unit_run_rollup", "card_match"]


def plan_of(spark, name):
    return getattr(queries, name)(spark, data_dir("sf0.001"))._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", DECISION_JOBS)
def test_decisions_parse_each_page_once_and_nothing_else_in_python(spark, name):
    plan = plan_of(spark, name)
    # files are attached to stored decisions, whose pages were parsed before
    assert plan.count("MapInArrow") == (name != "payload_full")
    for python_op in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas"):
        assert python_op not in plan


def test_latest_row_reductions_limit_before_the_shuffle(spark):
    plan = plan_of(spark, "feed_latest_state")
    assert "WindowGroupLimit" in plan
    first = plan.index("WindowGroupLimit")
    assert plan.count("WindowGroupLimit") >= 2 and "Exchange" in plan[first:]


def test_scans_read_only_needed_columns(spark):
    funnel = plan_of(spark, "feed_funnel")
    assert "observacao" not in funnel and "valor" not in funnel
    stats = plan_of(spark, "status_stats")
    assert "log_execucao" not in stats and "mensagem_erro" not in stats


def test_period_filters_reach_the_scan(spark):
    plan = plan_of(spark, "report_totals")
    assert "PushedFilters: [IsNotNull(data_processamento), GreaterThanOrEqual(data_processamento" in plan


def test_results_do_not_depend_on_partitioning(spark):
    d = data_dir("odd")
    spark.conf.set("spark.sql.shuffle.partitions", "1")
    try:
        one = sorted(map(tuple, queries.reconcile(spark, d).collect()))
        spark.conf.set("spark.sql.shuffle.partitions", "13")
        many = sorted(map(tuple, queries.reconcile(spark, d).collect()))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert one == many


def test_file_contents_are_not_shuffled(spark):
    plan = plan_of(spark, "attachment_join")
    assert "content" in plan and "Exchange hashpartitioning" not in plan and "Exchange rangepartitioning" not in plan


def test_files_are_read_once_and_sent_only_what_messages_carry(spark):
    plan = plan_of(spark, "payload_full")
    assert plan.count("FileScan parquet") == 1
    assert "meses_vistos" not in plan and "observacao" not in plan


def test_a_large_archive_is_read_in_passes_with_one_broadcast_at_a_time(spark, scratch, monkeypatch):
    units = [f"2000000{n}" for n in range(6)]
    feed = [tb.feed_row(n, unit, "pendente") for n, unit in enumerate(units)]
    pages = [tb.page_row(n, unit, tb.page_html(tb.card())) for n, unit in enumerate(units)]
    d = tb.build(scratch, feed=feed, pages=pages, pdfs=[tb.pdf_row(unit) for unit in units[1:]])
    job = lambda: queries.attachment_join(spark, d)
    once = sorted(map(str, job().collect()))
    assert len(once) == 6 and sum("fatura_" in row for row in once) == 5
    monkeypatch.setattr(attachments, "FILES_PER_READ", 1)
    passes = job()
    plan = passes._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Scan ExistingRDD") > 3 and plan.count("BroadcastExchange") == 1
    assert sorted(map(str, passes.collect())) == once


@pytest.mark.parametrize(("chosen", "kept"), [("-1", "-1"), ("256k", "256k"), ("10MB", "1048576"), ("1g", "1048576")])
def test_a_lower_broadcast_limit_is_kept(spark, chosen, kept):
    spark.conf.set(BROADCAST_LIMIT, chosen)
    try:
        small_broadcasts(spark)
        assert spark.conf.get(BROADCAST_LIMIT) == kept
    finally:
        spark.conf.unset(BROADCAST_LIMIT)
