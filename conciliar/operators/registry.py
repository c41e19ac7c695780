"""The generator registry: catalogue, search requests and scope."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.text import digits

# Characters a search request may use to punctuate a tax id.
ID_PUNCTUATION = "./-"
REQUEST_SEPARATOR = "AND"


def generator_catalog(generators: DataFrame) -> DataFrame:
    """Registered generators with their worklist document name and the registry size.

    The size is a window over the registry, a table of account holders.
    """
    return generators.select(
        "ordem", "nome", "cnpj_geradora",
        F.concat(digits("cnpj_geradora"), F.lit(".json")).alias("arquivo"),
        F.count(F.lit(1)).over(Window.partitionBy()).alias("total"),
    )


def generator_resolve(requests: DataFrame, generators: DataFrame) -> DataFrame:
    """Each request's tax ids matched against the registry.

    Tokens come from splitting on the literal ``AND`` (order, repeats and
    empty tokens kept); only ``.``, ``/`` and ``-`` are removed before
    matching, so a space makes a token unknown. One unknown token rejects
    every token of its request.
    """
    tokens = requests.select("request_id", F.posexplode(F.split("cnpjs", REQUEST_SEPARATOR, -1)).alias("pos", "token"))
    tokens = tokens.withColumn("limpo", F.translate("token", ID_PUNCTUATION, ""))
    reg = generators.select(F.translate("cnpj_geradora", ID_PUNCTUATION, "").alias("limpo"), "cnpj_geradora")
    j = tokens.join(reg, "limpo", "left")
    w = Window.partitionBy("request_id")
    return j.select(
        "request_id",
        F.col("pos").cast("long").alias("pos"),
        "token",
        "limpo",
        "cnpj_geradora",
        F.min(F.col("cnpj_geradora").isNotNull()).over(w).alias("aceito"),
    )


def requested_generators(requests: DataFrame, generators: DataFrame) -> DataFrame:
    """The distinct generators (digits) that each accepted request names, with the request's time."""
    accepted = generator_resolve(requests, generators).filter("aceito")
    named = accepted.select("request_id", digits("cnpj_geradora").alias("gen")).distinct()
    return named.join(requests.groupBy("request_id").agg(F.min("requested_at").alias("requested_at")), "request_id")


def scope_digits(generators: DataFrame, escopo: list[str] | None = None) -> DataFrame:
    """Tax-id digits in scope: the given list in any punctuation, else every registered one."""
    if escopo is None:
        return generators.select(digits("cnpj_geradora").alias("gen")).distinct()
    spark = generators.sparkSession
    given = spark.createDataFrame([(s,) for s in escopo], "cnpj string")
    return given.select(digits("cnpj").alias("gen")).distinct()


def generator_scope(current: DataFrame, generators: DataFrame, escopo: list[str] | None = None) -> DataFrame:
    """Current invoices of generators in scope; others stay pending in the ledger."""
    return current.join(scope_digits(generators, escopo), "gen", "left_semi")


def search_trigger(resolved: DataFrame, gated: DataFrame) -> DataFrame:
    """Per request: accepted or not, unknown tokens, and the invoices it would start.

    ``resolved`` is ``generator_resolve`` output and ``gated`` is the
    eligibility gate over the current feed. Eligible invoices are counted
    once per generator before meeting the requests, so a hot generator is
    one row, not a third of the feed.
    """
    per_request = resolved.groupBy("request_id").agg(
        F.first("aceito").alias("aceito"),
        F.transform(
            F.array_sort(F.collect_list(F.when(F.col("cnpj_geradora").isNull(), F.struct("pos", "token")))),
            lambda x: x["token"],
        ).alias("desconhecidos"),
    )
    gens = (
        resolved.filter(F.col("aceito") & F.col("cnpj_geradora").isNotNull())
        .select("request_id", digits("cnpj_geradora").alias("gen"))
        .distinct()
    )
    counts = gated.filter("processar").groupBy("gen").agg(F.count(F.lit(1)).alias("_n"))
    faturas = gens.join(counts, "gen", "left").groupBy("request_id").agg(F.sum("_n").alias("_f"))
    return per_request.join(faturas, "request_id", "left").select(
        "request_id",
        "aceito",
        "desconhecidos",
        F.when(F.col("aceito"), F.coalesce(F.col("_f"), F.lit(0))).otherwise(F.lit(0)).cast("long").alias("faturas"),
    )
