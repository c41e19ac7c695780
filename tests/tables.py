"""Building small folders of landed tables for tests.

All tax ids, units, amounts and pages built here are made up for tests.
"""

from __future__ import annotations

import datetime as dt

import pyarrow as pa
import pyarrow.parquet as pq

from conciliar import schemas

_ARROW = {
    "string": pa.string(),
    "bigint": pa.int64(),
    "int": pa.int32(),
    "timestamp_ntz": pa.timestamp("us"),
    "date": pa.date32(),
    "binary": pa.binary(),
}


def _arrow_schema(struct) -> pa.Schema:
    return pa.schema([(f.name, _ARROW[f.dataType.simpleString()]) for f in struct.fields])


def write_table(folder: str, name: str, rows: list[dict], struct=None) -> None:
    schema = _arrow_schema(struct or schemas.TABLES[name])
    cols = {f.name: [r.get(f.name) for r in rows] for f in schema}
    pq.write_table(pa.table(cols, schema=schema), f"{folder}/{name}.parquet")


T0 = dt.datetime(2026, 2, 1, 7, 0, 0)
CNPJ = "11.222.333/0001-44"
GEN = "11222333000144"

CARD = (
    '<div class="card-billing"><div class="card-billing__top card-billing__top--{colour}"></div>'
    '<div class="card-billing__date"><p>{month}</p><p>{year}</p></div>'
    '<div class="card-billing__price"><div class="min-w-[200px] font-bold">{amount}</div></div>'
    '<span class="font-bold">{due}</span></div>'
)


def page_html(*cards: dict) -> str:
    return "<html><head><title>Minhas faturas</title></head><body>" + "".join(CARD.format(**c) for c in cards) + "</body></html>"


def card(colour="green", month="Janeiro", year="2026", amount="R$ 182,19", due="10/02/2026") -> dict:
    return {"colour": colour, "month": month, "year": year, "amount": amount, "due": due}


def feed_row(i, unit, status, month="01/2026", valor="182.19", due="2026-02-10", pos=None, at=T0, cnpj=CNPJ):
    return {
        "fetched_at": at, "feed_pos": i if pos is None else pos, "id": i, "nova_uc": f"10/{unit}-1",
        "cnpj_geradora": cnpj, "data_vencimento": due, "data_referencia": month, "valor": valor,
        "situacao_pagamento": status, "observacao": None,
    }


def ledger_row(i, unit, status, month="01/2026", tentativas=1, processed=None, tipo=None, cnpj=CNPJ, msg=None):
    return {
        "id": i, "nova_uc": unit, "mes_referencia": month, "cnpj_geradora": cnpj, "status": status,
        "data_criacao": T0 - dt.timedelta(days=30), "data_processamento": processed, "tentativas": tentativas,
        "mensagem_erro": msg, "valor": None, "data_vencimento": None, "situacao_pagamento": None,
        "tipo_operacao": tipo, "log_execucao": None,
    }


def page_row(pid, unit, html, url="https://portal.example/faturas", at=T0, cnpj=CNPJ):
    return {"page_id": pid, "captured_at": at, "cnpj_geradora": cnpj, "nova_uc": unit, "url": url, "html": html}


def pdf_row(unit, month="01_2026", content=b"%PDF-1.4 made up invoice file for a test, long enough to wrap in base64 " * 2, gen=GEN):
    return {"path": f"{gen}/{unit}_{month}.pdf", "modification_time": T0, "length": len(content), "content": content}


def receipt_row(i, code=200, endpoint="criar", at=T0):
    return {"id": i, "endpoint": endpoint, "status_code": code, "response": "ok" if code == 200 else "falha", "sent_at": at}


def build(folder: str, feed=(), ledger=(), pages=(), pdfs=(), receipts=(), runs=(), requests=(), generators=None) -> str:
    gens = generators if generators is not None else [{"cnpj_geradora": CNPJ, "nome": "Geradora Teste", "ordem": 1}]
    write_table(folder, "generators", gens)
    write_table(folder, "invoice_feed", list(feed))
    write_table(folder, "ledger", list(ledger))
    write_table(folder, "portal_pages", list(pages))
    write_table(folder, "invoice_pdfs", list(pdfs))
    write_table(folder, "receipts", list(receipts))
    write_table(folder, "unit_runs", list(runs))
    write_table(folder, "search_requests", list(requests))
    return folder
