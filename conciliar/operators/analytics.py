"""Estimates and graph analytics over the feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.text import bare_unit, billing_month, digits, dot_decimal
from .feed import feed_clean

QUANTILES = (0.5, 0.9, 0.99)


def approx_units_per_generator(feed: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per generator: an estimate of its distinct bare units, and its exact row count.

    HyperLogLog++ sketches merge map-side, so even the hot generator
    costs one small sketch per task. ``rsd`` 0.01 keeps estimates well
    within 5% of the exact count.
    """
    rows = feed_clean(feed).select(digits("cnpj_geradora").alias("gen"), bare_unit("nova_uc").alias("uc_num"))
    return rows.groupBy("gen").agg(
        F.approx_count_distinct("uc_num", rsd).cast("double").alias("unidades"),
        F.count(F.lit(1)).alias("linhas"),
    )


def amount_quantiles_by_generator(current: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per generator, median, 90th and 99th percentile amounts within a rank error.

    ``percentile_approx`` keeps a mergeable sketch per task; its rank error
    is at most ``n / accuracy``, far inside one percent of ``n``.
    """
    amounts = current.select("gen", dot_decimal("valor").cast("double").alias("v")).filter(F.col("v").isNotNull())
    q = amounts.groupBy("gen").agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("v", list(QUANTILES), accuracy).alias("_q"),
    )
    return q.select("gen", "n", *[F.col("_q")[i].alias(name) for i, name in enumerate(("p50", "p90", "p99"))])


def unit_generator_moves(feed: DataFrame) -> DataFrame:
    """Units whose billing generator changes from one billing month to the next.

    Each invoice counts once, by its latest observation (latest fetch, then
    lowest position), whatever its status: a paid invoice still shows who
    billed that month. Invoices without a unit, a generator with digits or
    a readable month are left out. Per unit and month the generator of the
    latest-observed invoice stands; a move is a month whose generator
    differs from the unit's previous billed month. One row per move, with
    the month it took effect (``MM/YYYY``) and the previous month.

    The window is per unit, so even a generator holding a third of all
    rows spreads over as many groups as it has units, and each group holds
    a unit's months only.
    """
    latest = Window.partitionBy("id").orderBy(F.col("fetched_at").desc(), F.col("feed_pos").asc())
    obs = (
        feed.filter(F.col("id").isNotNull())
        .withColumn("_rn", F.row_number().over(latest))
        .filter(F.col("_rn") == 1)
        .select(
            "id", "fetched_at", "feed_pos",
            bare_unit("nova_uc").alias("nova_uc"),
            digits("cnpj_geradora").alias("gen"),
            billing_month("data_referencia").alias("mes"),
        )
        .filter((F.col("nova_uc") != "") & (F.col("gen") != "") & F.col("mes").isNotNull())
    )
    newest_first = F.struct(F.col("fetched_at"), (-F.col("feed_pos")).alias("pos"), F.col("id"))
    per_month = obs.groupBy("nova_uc", "mes").agg(F.max_by("gen", newest_first).alias("gen"))
    by_month = Window.partitionBy("nova_uc").orderBy("mes")
    moves = per_month.select(
        "nova_uc", "mes", "gen",
        F.lag("gen").over(by_month).alias("gen_anterior"),
        F.lag("mes").over(by_month).alias("mes_ant"),
    ).filter(F.col("gen_anterior").isNotNull() & (F.col("gen_anterior") != F.col("gen")))
    return moves.select(
        "nova_uc",
        F.date_format("mes", "MM/yyyy").alias("mes_referencia"),
        "gen_anterior",
        F.col("gen").alias("gen_nova"),
        F.date_format("mes_ant", "MM/yyyy").alias("mes_anterior"),
    )


def generator_unit_edges(feed: DataFrame) -> DataFrame:
    """Distinct links between a generator (digits) and a bare unit."""
    rows = feed_clean(feed).select(digits("cnpj_geradora").alias("gen"), bare_unit("nova_uc").alias("uc_num"))
    return rows.filter((F.col("gen") != "") & (F.col("uc_num") != "")).distinct()


def unit_generator_components(feed: DataFrame) -> DataFrame:
    """Generators linked through shared units, transitively.

    Label propagation on the generator-unit graph: every generator starts
    with its own digits as label, a unit takes the smallest label of its
    generators, and a generator the smallest label of its units; then each
    generator jumps to its label's own label, which halves chains of
    links, so the rounds grow with the logarithm of the longest chain
    rather than its length. Labels only decrease and always name a
    generator of the same component, so they settle on its smallest
    generator. Each round is aggregations over the distinct edges plus a
    join of the label table (one row per generator) with itself; that
    table is checkpointed every round so the plan does not grow with the
    number of rounds.
    """
    edges = generator_unit_edges(feed).checkpoint(eager=True)
    labels = edges.select("gen").distinct().withColumn("label", F.col("gen")).checkpoint(eager=True)
    while True:
        unit_label = edges.join(labels, "gen").groupBy("uc_num").agg(F.min("label").alias("ulabel"))
        hooked = edges.join(unit_label, "uc_num").groupBy("gen").agg(F.min("ulabel").alias("label"))
        parent = hooked.select(F.col("gen").alias("label"), F.col("label").alias("_pai"))
        jumped = hooked.join(parent, "label", "left").select(
            "gen", F.least(F.col("label"), F.coalesce(F.col("_pai"), F.col("label"))).alias("label")
        )
        # whether a label moved is decided while the round is written, so the
        # convergence test only scans the round's own checkpoint
        new = (
            jumped.join(labels.withColumnRenamed("label", "_antes"), "gen")
            .withColumn("_moveu", F.col("label") != F.col("_antes"))
            .drop("_antes")
            .checkpoint(eager=True)
        )
        labels = new.drop("_moveu")
        if new.filter("_moveu").isEmpty():
            break
    per_comp = edges.join(labels, "gen").groupBy("label").agg(
        F.count_distinct("gen").alias("geradoras"), F.count_distinct("uc_num").alias("unidades")
    )
    return labels.join(per_comp, "label").select(
        "gen", F.col("label").alias("componente"), "geradoras", "unidades"
    )
