"""Card parsing and page classification on made-up portal markup."""

import gc

import pyarrow as pa

from conciliar.operators.pages import page_classify
from conciliar.sources.pages import _cards_of_batches, parse_cards

# Made up for the test: a card as the portal lays it out.
CARD = (
    '<div class="card-billing"><div class="card-billing__top card-billing__top--{colour}"></div>'
    '<div class="card-billing__date"><p>{month}</p><p>{year}</p></div>'
    '<div class="card-billing__price"><span>Valor</span><div class="min-w-[200px] font-bold">{amount}</div></div>'
    '<span class="font-bold">{due}</span></div>'
)


def card(colour="green", month="Agosto", year="2025", amount="R$ 182,19", due="31/08/2025"):
    return CARD.format(colour=colour, month=month, year=year, amount=amount, due=due)


def test_cards_in_document_order_inside_a_page_wide_card_wrapper():
    page = f'<html><body><div class="card wrapper">{card()}{card("red", "Julho", amount="R$ 1.234,56")}</div></body></html>'
    assert parse_cards(page) == [
        (0, "Agosto", "2025", "card-billing__top card-billing__top--green", "R$ 182,19", "31/08/2025"),
        (1, "Julho", "2025", "card-billing__top card-billing__top--red", "R$ 1.234,56", "31/08/2025"),
    ]


def test_entities_spaces_and_missing_parts():
    odd = (
        '<div class="card-billing"><div class="card-billing__date"><p> Mar&ccedil;o </p><p>2026\n</p></div>'
        '<div class="card-billing__price"><div class="min-w-[9px]">R$&nbsp;0</div></div></div>'
    )
    got = parse_cards(odd)
    # The amount keeps its inner no-break space; with no font-bold element the due date is missing.
    assert got == [(0, "Março", "2026", None, "R$\xa00", None)]


def test_date_outside_any_card_and_scripts_are_ignored():
    page = (
        '<script>var s = "<div class=\\"card-billing__date\\">";</script>'
        '<div class="card-billing__date"><p>Maio</p></div>' + card(month="Junho")
    )
    got = parse_cards(page)
    assert got[0] == (0, "Maio", "Maio", None, None, None)
    assert got[1][1] == "Junho" and got[1][0] == 1
    assert parse_cards("<html><title>Minhas faturas</title></html>") == []


def test_page_states(spark):
    rows = [
        (1, "1", "u", "https://p/servicos", "<html><title>Access Denied</title></html>"),
        (2, "1", "u2", "https://p/servicos", "<html><title>ACESSO NEGADO</title></html>"),
        (3, "1", "u3", "https://p/logout", "<html></html>"),
        (4, "1", "u4", "https://p/s", "<div class='alert'>Bem-vindo à esta nova conta com a Distribuidora</div>"),
        (5, "1", "u5", "https://p/s", "<p>ACCESS DENIED here</p>"),
        (6, "1", "u6", "https://p/s", card()),
    ]
    import datetime as dt

    df = spark.createDataFrame(
        [(i, dt.datetime(2026, 2, 27), g, u, url, h) for i, g, u, url, h in rows],
        "page_id long, captured_at timestamp_ntz, cnpj_geradora string, nova_uc string, url string, html string",
    )
    got = {r.page_id: r.estado for r in page_classify(df).collect()}
    assert got == {1: "blocked", 2: "blocked", 3: "blocked", 4: "empty", 5: "blocked", 6: "ok"}


def test_latest_capture_per_unit(spark):
    import datetime as dt

    t = dt.datetime(2026, 2, 27, 10)
    df = spark.createDataFrame(
        [(1, t, "12.3", "u", "x", "a"), (2, t, "123", "u", "x", "a"), (3, t - dt.timedelta(hours=2), "123", "u", "x", "a")],
        "page_id long, captured_at timestamp_ntz, cnpj_geradora string, nova_uc string, url string, html string",
    )
    got = {r.page_id: r.atual for r in page_classify(df).collect()}
    assert got == {1: False, 2: True, 3: False}


def test_a_page_is_freed_as_soon_as_it_is_read():
    parse_cards(card())
    gc.collect()
    gc.disable()
    try:
        assert len(parse_cards(card() * 50)) == 50
        assert gc.collect() < 50  # a tree of linked nodes would wait here for the collector
    finally:
        gc.enable()


def test_a_large_batch_is_read_in_parts():
    n = 1000
    pages = {"page_id": range(n), "cnpj_geradora": ["1"] * n, "nova_uc": ["2"] * n, "html": [card()] * n}
    parts = list(_cards_of_batches(iter([pa.RecordBatch.from_pydict(pages)])))
    assert max(p.num_rows for p in parts) < n / 2
    assert [i for p in parts for i in p["page_id"].to_pylist()] == list(range(n))


def test_tags_in_any_spelling_give_the_same_cards():
    loud = card().replace("<div class=", "<DIV id='x' CLASS=").replace("</div>", "</DIV >").replace("<p>", "<P >")
    assert parse_cards(loud) == parse_cards(card())
