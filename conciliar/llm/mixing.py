"""Sources interleaved to target weights: blocks with release times and deadlines, earliest deadline first."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .common import stored

BLOCK_ROWS = 16
BUCKET_ROWS = 1600
RESOLUTION = 2**30
STEPS = 1024
POWER = 0.7


def source_lanes(docs: DataFrame, power: float = POWER, weights: dict[str | None, float] | None = None) -> DataFrame:
    """A lane for every source: ``lane``, ``source``, ``docs`` (its rows), ``blocks`` and ``parts`` (its weight in parts of about ``RESOLUTION``).

    A source's target weight is ``weights[source]``, or else its number of
    documents to the ``power``. Null is a source like any other.
    """
    sizes = docs.groupBy("source").agg(F.count("*").alias("docs"))
    weight: Column = F.pow("docs", F.lit(power))
    if weights:
        given = F.coalesce(*[F.when(F.col("source").eqNullSafe(F.lit(s)), F.lit(float(w))) for s, w in weights.items()])
        weight = F.coalesce(given, weight)
    order = [F.col("docs").desc(), F.col("source").asc()]
    lanes = sizes.withColumn("weight", weight).withColumn("lane", F.row_number().over(Window.orderBy(*order)))
    share = F.col("weight") / F.sum("weight").over(Window.partitionBy())
    blocks = F.ceil(F.col("docs") / BLOCK_ROWS).alias("blocks")
    return stored(lanes.select("lane", "source", "docs", blocks, F.greatest(F.lit(1), F.round(share * RESOLUTION)).cast("long").alias("parts")), "mixing")


def _job(lane: str, k: str) -> str:
    """SQL for the ``k``-th block of the ``lane``-th of the lanes ``l``, null after the last one."""
    due, release = f"(({k} + 1) * h + l[{lane}].parts - 1) div l[{lane}].parts", f"{k} * h div l[{lane}].parts"
    return f"if({k} < l[{lane}].blocks, named_struct('deadline', {due}, 'i', {lane}, 'release', {release}, 'block', {k}), null)"


def block_slots(lanes: DataFrame) -> DataFrame:
    """The schedule of all blocks: ``lane``, ``block``, ``slot``, ``release`` and ``deadline``.

    The k-th block (from 0) of a lane with ``p`` of all ``h`` parts is
    released at ``floor(k * h / p)`` and due at ``ceil((k + 1) * h / p)``.
    Every slot takes the released block with the earliest deadline, so at
    any time each lane is less than one block from its share, however long
    the run. Slots without a released block are skipped, so the work grows
    with the number of blocks alone. What is taken is gathered in runs of
    ``STEPS``, since each addition copies the array it is added to.
    """
    plan = lanes.agg(F.array_sort(F.collect_list(F.struct("lane", "parts", "blocks"))).alias("l"), F.sum("parts").alias("h"), F.sum("blocks").alias("n")).filter("n > 0")
    job = "struct<deadline: bigint, i: int, release: bigint, block: bigint>"
    taken = "struct<i: int, block: bigint, slot: bigint, release: bigint, deadline: bigint>"
    step = f"""
        transform(array(greatest(s.t, array_min(transform(s.next, x -> x.release)))), t ->
            transform(array(array_min(transform(s.next, x -> if(x.release <= t, x, null)))), pick -> named_struct(
                't', t + 1,
                'next', transform(s.next, (x, i) -> if(i = pick.i, {_job("pick.i", "(pick.block + 1)")}, x)),
                'taken', concat(s.taken, array(named_struct('i', pick.i, 'block', pick.block, 'slot', t, 'release', pick.release, 'deadline', pick.deadline)))
            ))[0]
        )[0]"""
    every = F.expr(f"""
        aggregate(
            sequence(0L, (n - 1) div {STEPS}),
            named_struct('t', 0L, 'next', cast(transform(l, (x, i) -> {_job("i", "0L")}) as array<{job}>), 'taken', cast(array() as array<array<{taken}>>)),
            (o, run) -> transform(
                array(aggregate(
                    sequence(1L, least({STEPS}L, n - run * {STEPS})),
                    named_struct('t', o.t, 'next', o.next, 'taken', cast(array() as array<{taken}>)),
                    (s, _) -> {step}
                )),
                r -> named_struct('t', r.t, 'next', r.next, 'taken', concat(o.taken, array(r.taken)))
            )[0],
            o -> flatten(o.taken)
        )""")
    slots = plan.select("l", F.explode(every).alias("b"))
    return stored(slots.select(F.expr("l[b.i].lane").alias("lane"), "b.block", "b.slot", "b.release", "b.deadline"), "mixing")


def _numbered(rows: DataFrame, lanes: DataFrame) -> DataFrame:
    """``rows`` (lane, hash) with ``number``, each one's place within its lane by hash, and ``ties``, the rows of smaller hash.

    A lane's rows are cut by hash into buckets of about ``BUCKET_ROWS``,
    numbered each by itself and offset by the rows of the buckets before, so
    no task numbers a whole lane.
    """
    sizes = lanes.select("lane", F.ceil(F.col("docs") / BUCKET_ROWS).alias("_buckets"))
    rows = rows.join(sizes, "lane").withColumn("_bucket", F.floor((F.col("hash") / F.lit(2.0**64) + 0.5) * F.col("_buckets")))
    before = Window.partitionBy("lane").orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    starts = rows.groupBy("lane", "_bucket").count().withColumn("_start", F.coalesce(F.sum("count").over(before), F.lit(0))).drop("count")
    order = Window.partitionBy("lane", "_bucket").orderBy("hash")
    rows = rows.withColumns({"number": F.row_number().over(order) - 1, "ties": F.rank().over(order) - 1})
    rows = rows.join(starts, ["lane", "_bucket"])
    return rows.withColumns({"number": F.col("number") + F.col("_start"), "ties": F.col("ties") + F.col("_start")}).drop("_bucket", "_buckets", "_start")


def _in_lanes(docs: DataFrame, lanes: DataFrame) -> DataFrame:
    named = lanes.select(F.col("source").alias("_source"), "lane")
    rows = docs.join(named, F.col("source").eqNullSafe(F.col("_source")))
    return rows.withColumn("hash", F.xxhash64("doc_id")).drop("_source")


def source_slots(docs: DataFrame, power: float = POWER, weights: dict[str | None, float] | None = None) -> DataFrame:
    """Where every document comes in the mixed order: doc_id, source, lane, block, slot, release and deadline.

    ``BLOCK_ROWS`` documents of a source form a block; a block's slot is its
    place in the order. No row is dropped or repeated: once a source has no
    blocks left, its slots stay empty and the others keep their proportions.
    Null sources count as a source; repeated rows stay; an empty table gives
    an empty result. Built from DataFrame functions alone.
    """
    lanes = source_lanes(docs, power, weights)
    rows = _numbered(_in_lanes(docs.select("doc_id", "source"), lanes), lanes)
    rows = rows.withColumn("block", F.expr(f"number div {BLOCK_ROWS}"))
    return rows.join(block_slots(lanes), ["lane", "block"]).select("doc_id", "source", "lane", "block", "slot", "release", "deadline")


def mixed(docs: DataFrame, power: float = POWER) -> DataFrame:
    """The rows of ``docs`` in mixed order: partition after partition, and sorted within each.

    The schedule is worked out from ids and sources alone. Since a source's
    documents come by hash, each partition's share of the order is a range
    of hashes per source: a table of at most the number of sources times that
    of partitions, by which whole rows are shuffled once.
    """
    spark, job = docs.sparkSession, "mixing"
    lanes = source_lanes(docs, power)
    slots = block_slots(lanes).select("lane", "block", "slot")
    block = F.expr(f"number div {BLOCK_ROWS}")
    plan = _numbered(_in_lanes(docs.select("doc_id", "source"), lanes), lanes).withColumn("block", block)
    plan = stored(plan.join(slots, ["lane", "block"]).select("lane", "hash", "ties", "slot"), job)
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    length = -(-((plan.agg(F.max("slot")).first()[0] or 0) + 1) // parts)
    ranges = plan.groupBy("lane", F.expr(f"slot div {length}").cast("int").alias("part")).agg(F.min("hash").alias("hash"), F.min("ties").alias("first"))
    ranges = stored(ranges.groupBy("lane").agg(F.array_sort(F.collect_list(F.struct("hash", "part", "first"))).alias("ranges")), job)

    columns = F.struct(*[F.col(c) for c in docs.columns]).alias("row")
    rows = _in_lanes(docs.select("doc_id", "source", columns), lanes).join(ranges, "lane")
    rows = rows.withColumn("at", F.expr("element_at(filter(ranges, r -> r.hash <= hash), -1)")).select("lane", "hash", "row", "at.part", "at.first")
    # the timetable travels with the rows: each partition gets the slots of its own blocks alone
    timetable = slots.withColumn("part", F.expr(f"slot div {length}").cast("int"))
    rows = rows.unionByName(timetable, allowMissingColumns=True).repartitionByRange(parts, "part")
    order = Window.partitionBy("part", "lane").orderBy(F.col("hash").asc_nulls_last())
    rows = rows.withColumn("number", F.col("first") + F.row_number().over(order) - 1).withColumn("block", F.coalesce("block", block))
    rows = rows.withColumn("slot", F.max("slot").over(Window.partitionBy("part", "lane", "block"))).filter(F.col("row").isNotNull())
    # rows without a slot repeat an id whose first copies end the partition before, so they come first
    return rows.sortWithinPartitions("slot", "hash").select("row.*")
