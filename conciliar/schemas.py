"""Explicit schemas for every landed table and every state table.

Nothing is ever inferred: a digits-only tax id read without a schema would
turn into a number and lose its leading zeros.
"""

from __future__ import annotations

from pyspark.sql.types import (
    BinaryType,
    BooleanType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)


def _schema(*fields: tuple[str, object, bool]) -> StructType:
    return StructType([StructField(n, t, nullable) for n, t, nullable in fields])


S, L, TS, D, MONEY = StringType(), LongType(), TimestampNTZType(), DateType(), DecimalType(18, 2)

GENERATORS = _schema(("cnpj_geradora", S, False), ("nome", S, False), ("ordem", L, False))

INVOICE_FEED = _schema(
    ("fetched_at", TS, False),
    ("feed_pos", L, False),
    ("id", L, True),
    ("nova_uc", S, True),
    ("cnpj_geradora", S, True),
    ("data_vencimento", S, True),
    ("data_referencia", S, True),
    ("valor", S, True),
    ("situacao_pagamento", S, True),
    ("observacao", S, True),
)

# The ledger as the back office keeps it: amount and due date as text.
LEDGER = _schema(
    ("id", L, False),
    ("nova_uc", S, False),
    ("mes_referencia", S, False),
    ("cnpj_geradora", S, False),
    ("status", S, False),
    ("data_criacao", TS, False),
    ("data_processamento", TS, True),
    ("tentativas", L, True),
    ("mensagem_erro", S, True),
    ("valor", S, True),
    ("data_vencimento", S, True),
    ("situacao_pagamento", S, True),
    ("tipo_operacao", S, True),
    ("log_execucao", S, True),
)

PORTAL_PAGES = _schema(
    ("page_id", L, False),
    ("captured_at", TS, False),
    ("cnpj_geradora", S, False),
    ("nova_uc", S, False),
    ("url", S, False),
    ("html", S, False),
)

INVOICE_PDFS = _schema(
    ("path", S, False),
    ("modification_time", TS, False),
    ("length", L, False),
    ("content", BinaryType(), False),
)

RECEIPTS = _schema(
    ("id", L, False),
    ("endpoint", S, False),
    ("status_code", IntegerType(), False),
    ("response", S, False),
    ("sent_at", TS, False),
)

UNIT_RUNS = _schema(
    ("id", L, False),
    ("data_execucao", D, False),
    ("cnpj_geradora", S, False),
    ("nova_uc", S, False),
    ("total_faturas", L, True),
    ("faturas_sucesso", L, True),
    ("faturas_erro", L, True),
    ("faturas_puladas", L, True),
    ("status_execucao", S, False),
    ("data_hora_inicio", TS, False),
    ("data_hora_fim", TS, True),
)

# The runs state table: one row per day, generator and unit.
RUNS = StructType([f for f in UNIT_RUNS.fields if f.name != "id"])

SEARCH_REQUESTS = _schema(("request_id", L, False), ("requested_at", TS, False), ("cnpjs", S, False))

# Feed fetches as the back office sends them: JSON arrays, several files a fetch.
FEED_FILES = _schema(("path", S, False), ("landed_at", TS, False), ("fetched_at", TS, False), ("first_pos", L, False), ("content", S, False))

TABLES: dict[str, StructType] = {
    "generators": GENERATORS,
    "invoice_feed": INVOICE_FEED,
    "ledger": LEDGER,
    "portal_pages": PORTAL_PAGES,
    "invoice_pdfs": INVOICE_PDFS,
    "receipts": RECEIPTS,
    "unit_runs": UNIT_RUNS,
    "search_requests": SEARCH_REQUESTS,
    "feed_files": FEED_FILES,
}

# One row per card found on a saved portal page: the raw texts.
RAW_CARDS = _schema(
    ("page_id", L, False),
    ("cnpj_geradora", S, True),
    ("nova_uc", S, True),
    ("card_pos", L, False),
    ("mes_texto", S, True),
    ("ano_texto", S, True),
    ("situacao_class", S, True),
    ("valor_texto", S, True),
    ("vencimento_texto", S, True),
)

# The values a card shows for one billing month.
CARD = _schema(("mes_referencia", S, True), ("situacao", S, True), ("valor", MONEY, True), ("vencimento", D, True))

WORKLIST_ENTRY = _schema(
    ("id", L, True),
    ("nova_uc", S, True),
    ("cnpj_geradora", S, True),
    ("data_vencimento", S, True),
    ("data_referencia", S, True),
    ("valor", S, True),
    ("situacao_pagamento", S, True),
    ("tarefa", S, True),
)

# Delivery answer of the back office for one outbox message.
DELIVERY = _schema(
    ("message_key", S, False),
    ("status_code", IntegerType(), True),
    ("response", S, True),
)

BOOL = BooleanType()
