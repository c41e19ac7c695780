"""A plain-Python restatement of the cycle, row by row, to check the Spark jobs against.

It shares no code with the library: cards are found with regular
expressions over the portal markup instead of an HTML parser, amounts and
dates are read with the standard library, and every rule is a Python
``if``. It is meant for small tables only.
"""

from __future__ import annotations

import base64
import datetime as dt
import decimal
import html as htmlmod
import re

import pandas as pd

ACTIONABLE = {"pendente", "a_vencer", "vencida", "agendado"}
MONTHS = ["Janeiro", "Fevereiro", "Março", "Abril", "Maio", "Junho", "Julho", "Agosto", "Setembro", "Outubro",
          "Novembro", "Dezembro"]


def load(folder: str, name: str) -> pd.DataFrame:
    return pd.read_parquet(f"{folder}/{name}.parquet")


def none(v):
    return None if v is None or (isinstance(v, float) and v != v) or v is pd.NaT else v


def bare(u):
    if u is None:
        return None
    rest = u.split("/", 1)[1] if "/" in u else u
    return rest.split("-", 1)[0].strip()


def digits(s):
    return None if s is None else re.sub(r"[^0-9]", "", s)


def clean(r) -> bool:
    u, c, s = none(r["nova_uc"]), none(r["cnpj_geradora"]), none(r["situacao_pagamento"])
    return u is not None and u.strip() != "" and c not in (None, "") and s not in (None, "")


def current_feed(feed: pd.DataFrame) -> dict:
    best = {}
    for r in feed.to_dict("records"):
        i = none(r["id"])
        if i is None:
            continue
        key = (-r["fetched_at"].value, r["feed_pos"])
        if i not in best or key < best[i][0]:
            best[i] = (key, r)
    out = {}
    for i, (_, r) in best.items():
        if clean(r) and r["situacao_pagamento"] in ACTIONABLE and none(r["data_referencia"]) is not None:
            out[int(i)] = dict(r, nova_uc=bare(r["nova_uc"]), gen=digits(r["cnpj_geradora"]),
                               tarefa="fatura_" + r["situacao_pagamento"])
    return out


def page_state(page) -> str:
    h, url = page["html"], page["url"]
    m = re.search(r"<title[^>]*>(.*?)</title", h, re.S | re.I)
    title = (m.group(1) if m else "").lower()
    if "access denied" in h.lower() or "access denied" in title or "acesso negado" in title or "/logout" in url:
        return "blocked"
    if "Bem-vindo à esta nova conta" in h:
        return "empty"
    return "ok"


def latest_pages(pages: pd.DataFrame) -> dict:
    best = {}
    for p in pages.to_dict("records"):
        k = (digits(p["cnpj_geradora"]), p["nova_uc"])
        rank = (p["captured_at"], p["page_id"])
        if k not in best or rank > best[k][0]:
            best[k] = (rank, p)
    return {k: dict(p, estado=page_state(p)) for k, (_, p) in best.items()}


def _text(fragment: str) -> str:
    return htmlmod.unescape(re.sub(r"<[^>]+>", "", fragment)).strip()


def cards_of(h: str) -> list[dict]:
    """Cards of the portal's regular markup, found by pattern."""
    out = []
    chunks = re.split(r'<div class="card-billing">', h)[1:]
    for pos, c in enumerate(chunks):
        top = re.search(r'class="(card-billing__top[^"]*)"', c)
        ps = re.findall(r"<p>(.*?)</p>", re.search(r'card-billing__date">(.*?)</div>', c, re.S).group(1), re.S)
        price = re.search(r'card-billing__price">.*?<div class="min-w-[^"]*">(.*?)</div>', c, re.S)
        bolds = re.findall(r'class="[^"]*\bfont-bold\b[^"]*">(.*?)</', c, re.S)
        out.append({
            "card_pos": pos,
            "mes_texto": _text(ps[0]) if ps else None,
            "ano_texto": _text(ps[-1]) if ps else None,
            "situacao_class": top.group(1) if top else None,
            "valor_texto": _text(price.group(1)) if price else None,
            "vencimento_texto": _text(bolds[-1]) if bolds else None,
        })
    return out


def money(t):
    if t is None:
        return None
    s = re.sub(r"\s", "", t.replace("R$", "")).replace(".", "").replace(",", ".")
    if not re.fullmatch(r"[0-9]+(\.[0-9]{1,2})?", s):
        return None
    return decimal.Decimal(s).quantize(decimal.Decimal("0.01"))


def br_date(t):
    if t is None or not re.fullmatch(r"[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}", t):
        return None
    d, m, y = (int(x) for x in t.split("/"))
    try:
        return dt.date(y, m, d)
    except ValueError:
        return None


def typed(card: dict) -> dict:
    mes = None
    if card["ano_texto"] is not None:
        num = MONTHS.index(card["mes_texto"]) + 1 if card["mes_texto"] in MONTHS else 0
        mes = f"{num:02d}/{card['ano_texto']}"
    cls = card["situacao_class"] or ""
    sit = ("paga" if "card-billing__top--green" in cls else "a_vencer" if "--orange" in cls
           else "vencida" if "--red" in cls else "desconhecida")
    return {"card_pos": card["card_pos"], "mes": mes, "situacao": sit, "valor": money(card["valor_texto"]),
            "vencimento": br_date(card["vencimento_texto"])}


def feed_money(v):
    if v is None or not re.fullmatch(r"[0-9]+(\.[0-9]{1,2})?", v):
        return None
    return decimal.Decimal(v).quantize(decimal.Decimal("0.01"))


def feed_date(v):
    if v is None or not re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2}", v):
        return None
    try:
        return dt.date.fromisoformat(v)
    except ValueError:
        return None


def reconcile(folder: str) -> dict:
    """Decisions keyed by id, each a dict with the decision and the card used."""
    cur = current_feed(load(folder, "invoice_feed"))
    status = dict(zip(load(folder, "ledger")["id"], load(folder, "ledger")["status"]))
    latest = latest_pages(load(folder, "portal_pages"))
    out = {}
    for i, r in cur.items():
        s = status.get(i)
        if s == "sucesso" or s == "erro":
            continue
        page = latest.get((r["gen"], r["nova_uc"]))
        if page is None or page["estado"] == "blocked":
            continue
        card = None
        if page["estado"] == "ok":
            for c in map(typed, cards_of(page["html"])):
                if c["mes"] == r["data_referencia"]:
                    card = c
                    break
        t = r["tarefa"]
        if page["estado"] == "empty" or card is None:
            op = "nao_encontrada"
        elif t == "fatura_agendado":
            op = {"paga": "situacao_alterada", "a_vencer": "sem_alteracao", "vencida": "sem_alteracao"}.get(card["situacao"], "erro")
        elif card["valor"] is None or card["vencimento"] is None:
            op = "erro"
        elif t == "fatura_pendente":
            op = "criada"
        else:
            fv, fd_ = feed_money(none(r["valor"])), feed_date(none(r["data_vencimento"]))
            if fv is None or fv != card["valor"] or fd_ is None or fd_ != card["vencimento"]:
                op = "atualizada"
            elif r["situacao_pagamento"] != card["situacao"]:
                op = "situacao_alterada"
            else:
                op = "sem_alteracao"
        out[i] = {"id": i, "gen": r["gen"], "nova_uc": r["nova_uc"], "data_referencia": r["data_referencia"],
                  "tarefa": t, "tipo_operacao": op, "estado": page["estado"], "card": card,
                  "page_id": page["page_id"] if page["estado"] == "ok" else page["page_id"]}
    return out


def attachments(folder: str) -> dict:
    out = {}
    for f in load(folder, "invoice_pdfs").to_dict("records"):
        m = re.fullmatch(r"([0-9]+)/([^/]+)_([0-9]{2})_([0-9]{4})\.pdf", f["path"])
        if m:
            out[(m.group(1), m.group(2), f"{m.group(3)}/{m.group(4)}")] = base64.b64encode(f["content"]).decode()
    return out


def settle(folder: str) -> dict:
    dec = reconcile(folder)
    files = attachments(folder)
    best = {}
    for r in load(folder, "receipts").to_dict("records"):
        k = (r["sent_at"], r["status_code"] == 200, r["status_code"])
        if r["id"] not in best or k > best[r["id"]]:
            best[r["id"]] = k
    out = {}
    for i, d in dec.items():
        op = d["tipo_operacao"]
        pdf = op in ("criada", "atualizada")
        msg = "full" if pdf else "status" if op == "situacao_alterada" else "none"
        has_file = (d["gen"], d["nova_uc"], d["data_referencia"]) in files
        code = best.get(i, (None, None, None))[2]
        failed = op == "erro" or (pdf and not has_file) or (msg != "none" and code != 200)
        c = d["card"]
        if failed:
            out[i] = ("erro", "erro", "Falha ao processar " + d["tarefa"], None, None, None)
        elif op == "nao_encontrada":
            out[i] = ("sucesso", op, "UC sem faturas no portal" if d["estado"] == "empty" else None, None, None, None)
        elif d["tarefa"] == "fatura_agendado":
            out[i] = ("sucesso", op, None, None, None, c["situacao"])
        else:
            out[i] = ("sucesso", op, None, c["valor"], c["vencimento"], c["situacao"])
    return out
