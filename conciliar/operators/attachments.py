"""Invoice PDFs: keyed listing, attachment to decisions, alerts and integrity checks."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.text import bare_unit, digits

# Landed file layout: <tax id digits>/<unit>_<MM>_<YYYY>.pdf
PATH_PATTERN = r"^([0-9]+)/([^/]+)_([0-9]{2})_([0-9]{4})\.pdf$"
PDF_MAGIC = b"%PDF-"
# Matches sent to the archive at once: some 75 MB in memory.
FILES_PER_READ = 300_000


def read_pdf_folder(spark, root: str):
    """Landed PDFs under ``root`` as a binary-file listing with paths relative to ``root``.

    Same columns as the landed ``invoice_pdfs`` table: ``path``
    (``<digits>/<unit>_<MM>_<YYYY>.pdf``), ``modification_time``,
    ``length`` and ``content``.
    """
    base = root.rstrip("/") + "/"
    files = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", "*.pdf")
        .option("recursiveFileLookup", "true")
        .load(root)
    )
    rel = F.regexp_extract(F.col("path"), r"([^/]+/[^/]+)$", 1)
    return files.select(
        F.when(F.col("path").contains(base), F.substring_index(F.col("path"), base, -1)).otherwise(rel).alias("path"),
        F.col("modificationTime").cast("timestamp_ntz").alias("modification_time"),
        "length",
        "content",
    )


def file_name(unit: F.Column, month: F.Column) -> F.Column:
    """Message file name ``fatura_<unit>_<MM/YYYY>.pdf``; the month keeps its slash."""
    return F.concat(F.lit("fatura_"), unit, F.lit("_"), month, F.lit(".pdf"))


def _path_parts(path: F.Column) -> tuple[F.Column, ...]:
    return tuple(F.regexp_extract(path, PATH_PATTERN, i) for i in (1, 2, 3, 4))


def _encoded(content: F.Column) -> F.Column:
    return F.regexp_replace(F.base64(content), r"[\r\n]", "")


def attachment_files(pdfs: DataFrame) -> DataFrame:
    """Files with a valid path, keyed by generator, unit and month, with their content as it is."""
    gen, unit, mm, yyyy = _path_parts(F.col("path"))
    month = F.concat(mm, F.lit("/"), yyyy)
    return pdfs.filter(F.col("path").rlike(PATH_PATTERN)).select(
        gen.alias("gen"),
        unit.alias("nova_uc"),
        month.alias("mes_referencia"),
        file_name(unit, month).alias("nome_arquivo_fatura"),
        "content",
        "path",
    )


def attachment_scan(pdfs: DataFrame) -> DataFrame:
    """The files with their content as unbroken base64, its length, and whether it is a PDF."""
    return attachment_files(pdfs).select(
        "gen", "nova_uc", "mes_referencia",
        _encoded(F.col("content")).alias("arquivo_fatura"),
        "nome_arquivo_fatura",
        F.octet_length("content").cast("long").alias("tamanho"),
        F.startswith(F.col("content"), F.lit(PDF_MAGIC)).alias("is_pdf"),
    )


def _reads(matched: DataFrame) -> list[tuple[str, str]]:
    """Ranges of paths that hold up to ``FILES_PER_READ`` matches each, or one partition's if it has more."""
    path = F.min("path").alias("a"), F.max("path").alias("b"), F.count("path").alias("n")
    reads: list[tuple[str, str, int]] = []
    for a, b, n in matched.filter("path is not null").groupBy(F.spark_partition_id().alias("p")).agg(*path).drop("p").orderBy("a").collect():
        if reads and reads[-1][2] + n <= FILES_PER_READ:
            first, _, before = reads.pop()
            reads.append((first, b, before + n))
        else:
            reads.append((a, b, n))
    return [(a, b) for a, b, _ in reads]


def attachment_join(decisions: DataFrame, pdfs: DataFrame) -> DataFrame:
    """Decisions that need a PDF, with the matching file's name and encoded content.

    Without a file both columns are null. Files are matched by their paths
    alone. The matches are then sorted by path and kept, and sent to where
    the files are read, one range of paths for each pass over the archive.
    So file contents never cross the network. What is sent passes through
    the driver, so the result of each pass but the last is kept before the
    next begins: the driver holds one range, however many files there are.
    Give only the columns that are needed; generator, unit and month are
    taken from the file's path.
    """
    key = ["gen", "nova_uc", "data_referencia"]
    names = attachment_files(pdfs).withColumnRenamed("mes_referencia", "data_referencia").select(*key, "path")
    # a given number of partitions is not merged into fewer, larger ones
    parts = int(pdfs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    matched = decisions.filter("pdf").join(names, key, "left").repartitionByRange(parts, "path").checkpoint()
    none = F.lit(None).cast("string")
    found = matched.filter("path is null").withColumns({"nome_arquivo_fatura": none, "arquivo_fatura": none})
    reads = _reads(matched)
    for first, last in reads:
        within = F.col("path").between(first, last)
        files = attachment_files(pdfs.filter(within)).withColumnRenamed("mes_referencia", "data_referencia")
        files = files.select("path", *key, "nome_arquivo_fatura", _encoded(F.col("content")).alias("arquivo_fatura"))
        attached = files.join(F.broadcast(matched.filter(within).drop(*key)), "path")
        found = found.unionByName(attached if (first, last) == reads[-1] else attached.checkpoint())
    return found.drop("path")


def attachment_alerts(decisions: DataFrame, files: DataFrame) -> DataFrame:
    """Decisions that need a PDF and have none."""
    keys = files.select("gen", "nova_uc", F.col("mes_referencia").alias("data_referencia"))
    return decisions.filter("pdf").join(keys, ["gen", "nova_uc", "data_referencia"], "left_anti").select(
        "id", "gen", "nova_uc", "data_referencia", "tipo_operacao"
    )


def attachment_integrity(pdfs: DataFrame, clean_feed: DataFrame) -> DataFrame:
    """Files that cannot serve as attachments, with their problems sorted.

    ``clean_feed`` holds the feed rows that name unit, generator and status.
    A valid file is an orphan when no such row has its generator digits,
    bare unit and billing month.
    """
    gen, unit, mm, yyyy = _path_parts(F.col("path"))
    files = pdfs.select(
        "path",
        F.col("path").rlike(PATH_PATTERN).alias("_valid"),
        gen.alias("gen"),
        unit.alias("nova_uc"),
        F.concat(mm, F.lit("/"), yyyy).alias("data_referencia"),
        F.octet_length("content").cast("long").alias("_bytes"),
        "length",
        F.startswith(F.col("content"), F.lit(PDF_MAGIC)).alias("_pdf"),
    )
    keys = (
        clean_feed.select(
            digits("cnpj_geradora").alias("gen"), bare_unit("nova_uc").alias("nova_uc"), "data_referencia"
        )
        .distinct()
        .withColumn("_known", F.lit(True))
    )
    j = files.join(keys, ["gen", "nova_uc", "data_referencia"], "left")
    problems = F.array_compact(
        F.array(
            F.when(~F.col("_valid"), F.lit("caminho_invalido")),
            F.when(F.col("_bytes") == 0, F.lit("vazio")),
            F.when((F.col("_bytes") > 0) & ~F.col("_pdf"), F.lit("nao_pdf")),
            F.when(F.col("length") != F.col("_bytes"), F.lit("tamanho_divergente")),
            F.when(F.col("_valid") & F.col("_known").isNull(), F.lit("orfao")),
        )
    )
    return j.select("path", F.array_sort(problems).alias("problemas")).filter(F.size("problemas") > 0)
