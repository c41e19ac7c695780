"""Generator worklist documents: one JSON document per fetch and generator.

A document maps each bare unit to its ordered invoice list, the form the
cycle works from, and names itself by ``arquivo`` (tax-id digits +
``.json``). The documents of one fetch are stored together as UTF-8 JSON
lines, one line per unit of a document, under
``<root>/busca=<fetch key>/escrita=<write id>/``: a fetch costs a few files
instead of one per generator. A rerun of a fetch writes a newer
``escrita`` and readers take only the newest one per fetch, so the rerun
replaces the fetch's documents without anything being deleted.

Cycles on stored state write only the lists that changed, told by a digest of
each unit's list; ``current_lists`` reads the latest list of every unit.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, MapType, StringType, StructField, StructType

from .. import schemas
from ..functions.text import bare_unit, digits, task_of
from ..operators.feed import actionable_rule
from .tables import write_id

TS_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"
FETCH_KEY_FORMAT = "yyyyMMdd'T'HHmmssSSSSSS"

DOCUMENT = StructType(
    [
        StructField("fetched_at", schemas.TS, True),
        StructField("arquivo", StringType(), True),
        StructField("geradora", StringType(), True),
        StructField("lista_ucs", MapType(StringType(), ArrayType(schemas.WORKLIST_ENTRY)), True),
    ]
)
ENTRY_COLUMNS = [
    "fetched_at", "arquivo", "nova_uc", "pos", "id", "cnpj_geradora", "data_referencia", "situacao_pagamento", "tarefa",
]

READABLE = "_corrupt_record is null and lista_ucs is not null"


def worklist_entries(feed: DataFrame, as_of: Column | None = None) -> DataFrame:
    """Actionable feed rows as worklist entries with their place in the unit's list.

    ``pos`` counts from 0 within fetch, document and bare unit, by feed
    position; repeated rows take consecutive places. With ``as_of``, the
    rows of all fetches make up one worklist of that time, in the order of
    their fetches.
    """
    rows = feed.filter(actionable_rule()).select(
        F.col("fetched_at").alias("_busca"),
        (as_of if as_of is not None else F.col("fetched_at")).alias("fetched_at"),
        F.concat(digits("cnpj_geradora"), F.lit(".json")).alias("arquivo"),
        bare_unit("nova_uc").alias("nova_uc"),
        "feed_pos", "id", "cnpj_geradora", "data_vencimento", "data_referencia", "valor",
        "situacao_pagamento", task_of("situacao_pagamento").alias("tarefa"),
    )
    w = Window.partitionBy("fetched_at", "arquivo", "nova_uc").orderBy("_busca", "feed_pos")
    return rows.withColumn("pos", (F.row_number().over(w) - 1).cast("long")).drop("_busca")


def _unit_lists(entries: DataFrame) -> DataFrame:
    entry = F.struct(*[F.col(f.name) for f in schemas.WORKLIST_ENTRY.fields])
    return entries.groupBy("fetched_at", "arquivo", "nova_uc").agg(
        F.min(F.struct("feed_pos", "cnpj_geradora")).alias("_first"),
        F.transform(F.array_sort(F.collect_list(F.struct(F.col("pos"), entry.alias("e")))), lambda x: x["e"]).alias("_list"),
    )


def worklist_nest(entries: DataFrame) -> DataFrame:
    """One document per fetch and generator: bare unit → ordered invoice list."""
    docs = _unit_lists(entries).groupBy("fetched_at", "arquivo").agg(
        F.min("_first")["cnpj_geradora"].alias("geradora"),
        F.map_from_entries(F.collect_list(F.struct("nova_uc", "_list"))).alias("lista_ucs"),
    )
    return docs.select("fetched_at", "arquivo", "geradora", "lista_ucs")


def worklist_lines(entries: DataFrame) -> DataFrame:
    """The documents as stored: one line per unit, so no row grows with its generator."""
    return _unit_lists(entries).select(
        "fetched_at", "arquivo", F.col("_first.cnpj_geradora").alias("geradora"), F.create_map("nova_uc", "_list").alias("lista_ucs")
    )


def changed_lists(lines: DataFrame, looked_at: DataFrame, last: DataFrame) -> DataFrame:
    """The ``lines`` whose list differs from the one last stored, each with the ``digest`` of its list.

    ``looked_at`` holds the feed rows that the lines were made from or left
    out; a unit among them without a line any more gets an empty list, with a
    null digest. ``last`` has the latest digest per ``arquivo`` and
    ``nova_uc``.
    """
    unit = ["arquivo", "nova_uc"]
    now = lines.withColumns({"nova_uc": F.map_keys("lista_ucs")[0], "digest": F.sha1(F.to_json("lista_ucs"))})
    before = last.select(*unit, F.col("digest").alias("_antes"))
    changed = now.join(before, unit, "left").filter(~F.col("digest").eqNullSafe(F.col("_antes"))).drop("_antes")
    seen = looked_at.groupBy(F.concat(digits("cnpj_geradora"), F.lit(".json")).alias("arquivo"), bare_unit("nova_uc").alias("nova_uc"))
    gone = seen.agg(F.min("cnpj_geradora").alias("geradora")).join(before.filter("_antes is not null"), unit, "left_semi").join(now, unit, "left_anti")
    empty = F.create_map("nova_uc", F.array().cast(ArrayType(schemas.WORKLIST_ENTRY))).alias("lista_ucs")
    return changed.unionByName(gone.select(*unit, "geradora", empty), allowMissingColumns=True)


def worklist_flatten(docs: DataFrame) -> DataFrame:
    """Documents back to entry rows; the inverse of ``worklist_nest``."""
    units = docs.select("fetched_at", "arquivo", F.explode("lista_ucs").alias("nova_uc", "_list"))
    items = units.select("fetched_at", "arquivo", "nova_uc", F.posexplode("_list").alias("pos", "e"))
    return items.select(
        "fetched_at", "arquivo", "nova_uc", F.col("pos").cast("long").alias("pos"),
        "e.id", "e.cnpj_geradora", "e.data_referencia", "e.situacao_pagamento", "e.tarefa",
    )


def write_worklists(docs: DataFrame, root: str) -> None:
    """Write documents as a new write of their fetches, superseding earlier writes.

    Lines are range-partitioned by fetch, document and unit: a small fetch
    lands in one or two files, a large fetch or generator spreads over as
    many tasks as it needs.
    """
    out = docs.withColumn("busca", F.date_format("fetched_at", FETCH_KEY_FORMAT)).withColumns(
        {"escrita": F.lit(write_id()), "_uc": F.map_keys("lista_ucs")[0]}
    )
    (
        out.repartitionByRange("busca", "arquivo", "_uc")
        .drop("_uc")
        .write.mode("append")
        .option("timestampNTZFormat", TS_FORMAT)
        .option("encoding", "UTF-8")
        .partitionBy("busca", "escrita")
        .json(root)
    )


def _documents(spark: SparkSession, root: str) -> DataFrame:
    """Every stored line with its file, fetch key and write."""
    schema = StructType(DOCUMENT.fields + [StructField("_corrupt_record", StringType(), True)])
    read = (
        spark.read.schema(schema)
        .option("mode", "PERMISSIVE")
        .option("columnNameOfCorruptRecord", "_corrupt_record")
        .option("timestampNTZFormat", TS_FORMAT)
        .option("recursiveFileLookup", "true")
        .json(root)
    )
    # The folder names are parsed here rather than by partition discovery,
    # so a stray file anywhere under the root is reported, not fatal.
    layout = r"/busca=([^/]+)/escrita=([^/]+)/[^/]+$"
    return read.withColumn("_file", F.input_file_name()).select(
        "*",
        F.regexp_extract("_file", layout, 1).alias("busca"),
        F.regexp_extract("_file", layout, 2).alias("_escrita"),
    )


def scan_worklists(spark: SparkSession, root: str, expected: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """Entry rows of every readable document, and a report of skipped documents.

    A document that is not valid JSON for the schema yields no rows and is
    reported as ``corrompido`` with its file; when ``expected`` lists
    ``busca`` and ``doc`` keys, each key without a document is reported as
    ``ausente``. A bad document never stops the read.
    """
    files = _documents(spark, root)
    newest = files.groupBy("busca").agg(F.max("_escrita").alias("_escrita"))
    raw = files.join(newest, ["busca", "_escrita"], "left_semi").withColumn(
        "doc", F.regexp_replace("arquivo", r"\.json$", "")
    )
    docs = raw.filter(READABLE)
    report = raw.filter(f"not ({READABLE})").select(F.col("_file").alias("documento"), F.lit("corrompido").alias("problema"))
    if expected is not None:
        found = raw.select("busca", "doc").distinct()
        missing = expected.join(found, ["busca", "doc"], "left_anti").select(
            F.concat(F.lit(root.rstrip("/") + "/busca="), "busca", F.lit(" "), "doc", F.lit(".json")).alias("documento"),
            F.lit("ausente").alias("problema"),
        )
        report = report.unionByName(missing)
    return worklist_flatten(docs), report


def current_lists(spark: SparkSession, root: str) -> DataFrame:
    """Entry rows of every unit's latest list; ``fetched_at`` tells since when it has stood."""
    docs = _documents(spark, root).filter(READABLE)
    line = F.struct(*[F.col(f.name) for f in DOCUMENT.fields])
    latest = docs.groupBy("arquivo", F.map_keys("lista_ucs")[0].alias("_uc")).agg(F.max_by(line, F.struct("busca", "_escrita")).alias("_l"))
    return worklist_flatten(latest.select("_l.*"))


def fetch_keys(entries: DataFrame) -> DataFrame:
    """The ``busca`` and ``doc`` keys the given entries' documents are stored under."""
    return entries.select(
        F.date_format("fetched_at", FETCH_KEY_FORMAT).alias("busca"),
        F.regexp_replace("arquivo", r"\.json$", "").alias("doc"),
    ).distinct()
