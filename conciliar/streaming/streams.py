"""Structured Streaming jobs over landed files.

Every job reads a folder of Parquet files as a stream with an explicit
schema and handles each micro-batch in ``foreachBatch``. A batch writes its
result into its own folder ``lote=<batch id>/tentativa=<write id>``, and
readers keep only the newest attempt of each batch, so a batch replayed
after a restart supersedes its earlier output instead of adding to it, and
nothing is ever deleted; together with the checkpoint this gives each batch
exactly one effect.

State lives in those tables, not in the streaming state store: what each
batch writes is a mergeable partial (a count, a minimum, the winner of a
key), and the result is the merge over all batches. The merge does not
depend on the order files arrive in or on how they are split into
batches, so nothing is dropped for lateness and no watermark is needed.
"""

from __future__ import annotations

import re
from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType, StructField, StructType

from .. import schemas
from ..functions.text import is_blank
from ..operators import feed as fd
from ..operators import ledger as lg
from ..operators import pages as pg
from ..operators import settle as st
from ..sources import feed as feed_io
from ..sources.pages import card_extract
from ..sources.tables import is_missing_path, write_id

BatchFn = Callable[[DataFrame, int], None]


def read_stream(spark: SparkSession, source: str, schema: StructType, glob: str | None = None, max_files: int | None = None) -> DataFrame:
    """Files landing in ``source`` as a stream; ``glob`` picks file names."""
    r = spark.readStream.schema(schema)
    if glob:
        r = r.option("pathGlobFilter", glob)
    if max_files:
        r = r.option("maxFilesPerTrigger", str(max_files))
    return r.parquet(source)


def run_available(stream: DataFrame, fn: BatchFn, checkpoint: str) -> None:
    """Process everything landed so far, then stop; a rerun resumes from the checkpoint."""
    q = stream.writeStream.foreachBatch(fn).option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    q.awaitTermination()
    if q.exception() is not None:
        raise RuntimeError(str(q.exception()))


def write_batch(df: DataFrame, path: str, batch_id: int, partitions: tuple[str, ...] = ()) -> None:
    """Write one attempt of one batch's output into new ``lote``/``tentativa`` folders."""
    (
        df.withColumn("lote", F.lit(batch_id).cast("long"))
        .withColumn("tentativa", F.lit(write_id()))
        .write.mode("append")
        .partitionBy(*partitions, "lote", "tentativa")
        .parquet(path)
    )


_ATTEMPT = re.compile(r"lote=(\d+)/tentativa=([^/]+)/")


def read_log(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """The newest attempt of every batch of a log written by ``write_batch``.

    ``schema`` names the stored columns and the partition columns other
    than ``tentativa``; before the first batch the log is empty. The
    attempts that a retry superseded are found in the file listing (metadata
    the driver lists anyway) and their folders left out; there are as many
    of them as retries, not as batches.
    """
    full = StructType(schema.fields + [StructField("tentativa", StringType(), True)])
    try:
        log = spark.read.schema(full).parquet(path)
    except AnalysisException as e:
        if not is_missing_path(e):
            raise
        return spark.createDataFrame([], schema)
    attempts = {m.groups() for m in map(_ATTEMPT.search, log.inputFiles()) if m}
    newest: dict[str, str] = {}
    for batch, attempt in attempts:
        newest[batch] = max(attempt, newest.get(batch, ""))
    superseded = [attempt for batch, attempt in attempts if attempt != newest[batch]]
    return (log.filter(~F.col("tentativa").isin(superseded)) if superseded else log).select(*schema.names)


# ---- feed ingestion -----------------------------------------------------

def feed_ingest_batch(root: str) -> BatchFn:
    """Land a batch: drop rows already landed by other batches, quarantine invalid ones."""

    def fn(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        rows = fd.feed_ingest_rows(batch).withColumn("fetch_date", F.to_date("fetched_at"))
        dates = [r[0] for r in batch.select(F.to_date("fetched_at")).distinct().collect()]
        earlier = read_log(spark, f"{root}/feed", _FEED_LOG)
        earlier = earlier.filter(F.col("fetch_date").isin(dates) & (F.col("lote") != batch_id))
        fresh = rows.join(earlier.select("fetched_at", "feed_pos"), ["fetched_at", "feed_pos"], "left_anti").persist()
        try:
            write_batch(fresh.repartitionByRange("fetch_date", "fetched_at", "feed_pos"), f"{root}/feed", batch_id, ("fetch_date",))
            write_batch(fresh.filter(~F.col("valid")).drop("fetch_date"), f"{root}/quarantine", batch_id)
        finally:
            fresh.unpersist()

    return fn


_FEED_LOG = StructType(
    feed_io.INGESTED.fields
    + [schemas.StructField("fetch_date", schemas.D, True), schemas.StructField("lote", schemas.L, True)]
)


def feed_stream_ingest(spark: SparkSession, source: str, root: str, glob: str | None = None, max_files: int | None = None) -> DataFrame:
    """Ingest feed files as they land; returns every landed row once, with ``valid``."""
    run_available(
        read_stream(spark, source, schemas.INVOICE_FEED, glob, max_files), feed_ingest_batch(root), f"{root}/_checkpoint"
    )
    return read_log(spark, f"{root}/feed", _FEED_LOG).select(*fd.FEED_COLUMNS, "valid")


def stream_quarantine(spark: SparkSession, root: str) -> DataFrame:
    schema = StructType(feed_io.INGESTED.fields + [schemas.StructField("lote", schemas.L, True)])
    return read_log(spark, f"{root}/quarantine", schema)


# ---- feed files ------------------------------------------------------------

_FILE_LOG = StructType([*feed_io.FEED_FILE_ROWS.fields, schemas.StructField("lote", schemas.L, True)])


def feed_files_batch(root: str) -> BatchFn:
    """Per batch: the invoices of its readable files, and the paths of the others."""

    def fn(batch: DataFrame, batch_id: int) -> None:
        write_batch(feed_io.parse_feed_files(batch), f"{root}/files", batch_id)
        parsed = read_log(batch.sparkSession, f"{root}/files", _FILE_LOG).filter(F.col("lote") == batch_id)
        rows = parsed.filter("readable").select(*fd.FEED_COLUMNS)
        write_batch(lg.feed_rejects(rows), f"{root}/quarantine", batch_id)
        write_batch(parsed.filter("not readable").select("path", "landed_at", "fetched_at"), f"{root}/unreadable", batch_id)

    return fn


def feed_files_ingest(spark: SparkSession, source: str, root: str, glob: str | None = None, max_files: int | None = None) -> DataFrame:
    """Ingest feed files (JSON arrays) as they land: one row per fetch and position, with the file it came from."""
    run_available(read_stream(spark, source, schemas.FEED_FILES, glob, max_files), feed_files_batch(root), f"{root}/_checkpoint")
    rows = fd.first_landed(read_log(spark, f"{root}/files", _FILE_LOG).filter("readable"))
    columns = [c for c in fd.FEED_COLUMNS if c not in ("fetched_at", "feed_pos")]
    return rows.select("fetched_at", "feed_pos", "path", *columns, fd.valid_rule().alias("valid"))


# ---- ledger growth ------------------------------------------------------

_CANDIDATE = StructType(
    [
        schemas.StructField("id", schemas.L, True),
        schemas.StructField("fetched_at", schemas.TS, True),
        schemas.StructField("feed_pos", schemas.L, True),
        schemas.StructField("nova_uc", schemas.S, True),
        schemas.StructField("cnpj_geradora", schemas.S, True),
        schemas.StructField("data_referencia", schemas.S, True),
        schemas.StructField("lote", schemas.L, True),
    ]
)


def ledger_insert_batch(root: str) -> BatchFn:
    """Per batch: rejects to quarantine, and each id's earliest actionable sighting."""

    def fn(batch: DataFrame, batch_id: int) -> None:
        write_batch(lg.feed_rejects(batch).select(*fd.FEED_COLUMNS), f"{root}/rejects", batch_id)
        first = lg.first_sightings(batch).select(
            "id", "fetched_at", "feed_pos", "nova_uc", "cnpj_geradora", "data_referencia"
        )
        write_batch(first, f"{root}/candidates", batch_id)

    return fn


def streamed_ledger(spark: SparkSession, root: str, starting: DataFrame) -> DataFrame:
    """The starting ledger plus one ``a_verificar`` row per id first seen in the stream.

    The winner per id is the earliest sighting over every batch, so a late
    row from an earlier fetch still wins; ids of the starting ledger never
    change. ``data_criacao`` is the winning row's fetch time.
    """
    cands = read_log(spark, f"{root}/candidates", _CANDIDATE)
    w = Window.partitionBy("id").orderBy("fetched_at", "feed_pos")
    first = cands.withColumn("_rn", F.row_number().over(w)).filter("_rn = 1").drop("_rn", "lote")
    return starting.select(*lg.LEDGER_COLUMNS).unionByName(
        lg.new_ledger_rows(first, starting, F.col("fetched_at"))
    )


def ledger_stream_insert(spark: SparkSession, source: str, root: str, starting: DataFrame, glob: str | None = None, max_files: int | None = None) -> DataFrame:
    run_available(
        read_stream(spark, source, schemas.INVOICE_FEED, glob, max_files), ledger_insert_batch(root), f"{root}/_checkpoint"
    )
    return streamed_ledger(spark, root, starting)


# ---- runs ---------------------------------------------------------------

_RUN_LOG = StructType(schemas.UNIT_RUNS.fields + [schemas.StructField("lote", schemas.L, True)])


def runs_batch(root: str) -> BatchFn:
    """Per batch, only the winning record of each day, generator and unit."""

    def fn(batch: DataFrame, batch_id: int) -> None:
        w = Window.partitionBy(*lg.RUN_KEY).orderBy(F.col("data_hora_inicio").desc(), F.col("id").desc())
        winners = batch.withColumn("_rn", F.row_number().over(w)).filter("_rn = 1").drop("_rn")
        write_batch(winners, f"{root}/runs", batch_id)

    return fn


def runs_stream_upsert(spark: SparkSession, source: str, root: str, glob: str | None = None, max_files: int | None = None) -> DataFrame:
    run_available(read_stream(spark, source, schemas.UNIT_RUNS, glob, max_files), runs_batch(root), f"{root}/_checkpoint")
    return lg.runs_upsert(read_log(spark, f"{root}/runs", _RUN_LOG).drop("lote"))


# ---- receipts -----------------------------------------------------------

_RECEIPT_PART = StructType(
    [
        schemas.StructField("id", schemas.L, True),
        schemas.StructField("recibos", schemas.L, True),
        schemas.StructField("sent_at", schemas.TS, True),
        schemas.StructField("ok", schemas.BOOL, True),
        schemas.StructField("status_code", schemas.IntegerType(), True),
        schemas.StructField("endpoint", schemas.S, True),
        schemas.StructField("lote", schemas.L, True),
    ]
)


def receipts_batch(root: str) -> BatchFn:
    """Per batch and id: the count and the best receipt of the batch."""

    def fn(batch: DataFrame, batch_id: int) -> None:
        part = st.receipts_latest(batch).select(
            "id", "recibos", "sent_at", F.col("entregue").alias("ok"), "status_code", "endpoint"
        )
        write_batch(part, f"{root}/receipts", batch_id)

    return fn


def merged_receipts(spark: SparkSession, root: str) -> DataFrame:
    parts = read_log(spark, f"{root}/receipts", _RECEIPT_PART)
    best = F.max(F.struct("sent_at", "ok", "status_code", "endpoint"))
    return parts.groupBy("id").agg(F.sum("recibos").alias("recibos"), best.alias("_b")).select(
        "id",
        "recibos",
        F.col("_b.status_code").alias("status_code"),
        F.col("_b.endpoint").alias("endpoint"),
        F.col("_b.sent_at").alias("sent_at"),
        (F.col("_b.status_code") == 200).alias("entregue"),
    )


def receipts_stream_latest(spark: SparkSession, source: str, root: str, glob: str | None = None, max_files: int | None = None) -> DataFrame:
    run_available(read_stream(spark, source, schemas.RECEIPTS, glob, max_files), receipts_batch(root), f"{root}/_checkpoint")
    return merged_receipts(spark, root)


# ---- status transitions ---------------------------------------------------

_SIGHTING = StructType(
    [
        schemas.StructField("id", schemas.L, True),
        schemas.StructField("fetched_at", schemas.TS, True),
        schemas.StructField("feed_pos", schemas.L, True),
        schemas.StructField("situacao_pagamento", schemas.S, True),
        schemas.StructField("lote", schemas.L, True),
    ]
)


def sightings_batch(root: str) -> BatchFn:
    """Per batch: each id's first row (lowest position) in each fetch."""

    def fn(batch: DataFrame, batch_id: int) -> None:
        first = (
            batch.filter(F.col("id").isNotNull())
            .groupBy("id", "fetched_at")
            .agg(F.min(F.struct("feed_pos", "situacao_pagamento")).alias("_m"))
            .select("id", "fetched_at", "_m.feed_pos", "_m.situacao_pagamento")
        )
        write_batch(first, f"{root}/sightings", batch_id)

    return fn


def status_transitions(sightings: DataFrame) -> DataFrame:
    """Changes of payment status between an id's consecutive fetches (null-safe)."""
    per_fetch = sightings.groupBy("id", "fetched_at").agg(
        F.min(F.struct("feed_pos", "situacao_pagamento")).alias("_m")
    ).select("id", "fetched_at", F.col("_m.situacao_pagamento").alias("para"))
    w = Window.partitionBy("id").orderBy("fetched_at")
    return (
        per_fetch.withColumn("_n", F.row_number().over(w))
        .withColumn("de", F.lag("para").over(w))
        .filter((F.col("_n") > 1) & ~F.col("de").eqNullSafe(F.col("para")))
        .select("id", "fetched_at", "de", "para")
    )


def status_transitions_stream(spark: SparkSession, source: str, root: str, glob: str | None = None, max_files: int | None = None) -> DataFrame:
    run_available(
        read_stream(spark, source, schemas.INVOICE_FEED, glob, max_files), sightings_batch(root), f"{root}/_checkpoint"
    )
    return status_transitions(read_log(spark, f"{root}/sightings", _SIGHTING))


# ---- card history ---------------------------------------------------------

_CAPTURE = StructType(
    [
        schemas.StructField("page_id", schemas.L, True),
        schemas.StructField("gen", schemas.S, True),
        schemas.StructField("nova_uc", schemas.S, True),
        schemas.StructField("captured_at", schemas.TS, True),
        schemas.StructField("cartoes", ArrayType(schemas.CARD), True),
        schemas.StructField("lote", schemas.L, True),
    ]
)


def captures_batch(root: str) -> BatchFn:
    """Per batch: its readable captures, each parsed once, with the first card of every month."""

    def fn(batch: DataFrame, batch_id: int) -> None:
        readable = batch.filter(pg.page_state(F.col("html"), F.col("url")) == "ok")
        cards = pg.month_cards(pg.card_normalize(card_extract(readable)))
        captures = pg.label_pages(readable).drop("estado").join(cards, "page_id", "left")
        none = F.array().cast(_CAPTURE["cartoes"].dataType)
        write_batch(captures.withColumn("cartoes", F.coalesce("cartoes", none)), f"{root}/captures", batch_id)

    return fn


def card_history_stream(spark: SparkSession, source: str, root: str, glob: str | None = None, max_files: int | None = None) -> DataFrame:
    """The history of every portal card over all captures landed so far; a late capture takes its place by time."""
    run_available(read_stream(spark, source, schemas.PORTAL_PAGES, glob, max_files), captures_batch(root), f"{root}/_checkpoint")
    return pg.card_history(read_log(spark, f"{root}/captures", _CAPTURE).drop("lote"))


# ---- funnel -------------------------------------------------------------

_FUNNEL_PART = StructType(
    [
        schemas.StructField("fetched_at", schemas.TS, True),
        schemas.StructField("recebidas", schemas.L, True),
        schemas.StructField("com_uc", schemas.L, True),
        schemas.StructField("lote", schemas.L, True),
    ]
)
_FUNNEL_GEN = StructType(
    [
        schemas.StructField("fetched_at", schemas.TS, True),
        schemas.StructField("cnpj_geradora", schemas.S, True),
        schemas.StructField("lote", schemas.L, True),
    ]
)


def funnel_batch(root: str) -> BatchFn:
    """Per batch and fetch: row counts, and the distinct generators kept after cleaning."""

    def fn(batch: DataFrame, batch_id: int) -> None:
        counts = batch.groupBy("fetched_at").agg(
            F.count(F.lit(1)).alias("recebidas"), F.count_if(~is_blank("nova_uc")).alias("com_uc")
        )
        write_batch(counts, f"{root}/counts", batch_id)
        gens = fd.feed_actionable(batch).select("fetched_at", "cnpj_geradora").distinct()
        write_batch(gens, f"{root}/generators", batch_id)

    return fn


def merged_funnel(spark: SparkSession, root: str) -> DataFrame:
    counts = read_log(spark, f"{root}/counts", _FUNNEL_PART).groupBy("fetched_at").agg(
        F.sum("recebidas").alias("recebidas"), F.sum("com_uc").alias("com_uc")
    )
    gens = read_log(spark, f"{root}/generators", _FUNNEL_GEN).groupBy("fetched_at").agg(
        F.count_distinct("cnpj_geradora").alias("geradoras")
    )
    return counts.join(gens, "fetched_at", "left").select(
        "fetched_at", "recebidas", "com_uc", F.coalesce("geradoras", F.lit(0)).cast("long").alias("geradoras")
    )


def feed_funnel_stream(spark: SparkSession, source: str, root: str, glob: str | None = None, max_files: int | None = None) -> DataFrame:
    run_available(read_stream(spark, source, schemas.INVOICE_FEED, glob, max_files), funnel_batch(root), f"{root}/_checkpoint")
    return merged_funnel(spark, root)
