"""Exact copies, white space aside: frequent texts are settled where they are read, the rest meet in a shuffle.

A text that a third of all documents repeat would send a third of all rows
to one task. So a Misra-Gries sketch first names the digests that may be
frequent; their exact counts and the row that stays are looked up, and this
short list goes to every task. Only rows of other digests are shuffled.
DataFrame functions do all the work.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .common import stored

WHITE_SPACE = r"[\x20\x09-\x0D]"


def exact_duplicates(docs: DataFrame, frequent: int = 1000, least: int = 100) -> DataFrame:
    """Every document's group of equal texts, and whether it is the one that stays.

    Texts are equal when they are identical without spaces, tabs and line
    breaks (``WHITE_SPACE``). The longest original stays, at a tie the
    smallest ``doc_id``. At most ``frequent`` digests, those with at least
    ``least`` rows, are settled without a shuffle; both only steer the work,
    never the result.

    Null texts count as empty, so they equal texts of white space only. A
    null id ranks behind all others. Of rows that repeat an id and a text,
    one stays. Only ``doc_id`` and ``text`` are read; an empty table gives no rows.
    """
    text = F.coalesce("text", F.lit(""))
    rows = docs.select(
        "doc_id",
        F.sha2(F.regexp_replace(text, WHITE_SPACE, "").cast("binary"), 256).alias("text_sha256"),
        F.char_length(text).alias("n_chars"),
        F.monotonically_increasing_id().alias("row"),
    )
    rows = stored(rows, "exact-digests").withColumn("rank", F.struct("n_chars", F.bitwise_not("doc_id").alias("id"), F.bitwise_not("row").alias("row")))
    group = [F.max("rank"), F.count(F.lit(1))]

    # ten counters for each digest asked for keep the sketch's error a tenth of what makes a digest frequent
    suspects = rows.agg(F.expr(f"approx_top_k(text_sha256, {frequent}, {10 * frequent})").alias("top"))
    suspects = suspects.select(F.explode("top.item").alias("text_sha256"))
    winners = rows.join(F.broadcast(suspects), "text_sha256", "left_semi").groupBy("text_sha256").agg(group[0].alias("best"), group[1].alias("group_size"))
    winners = F.broadcast(stored(winners.filter(F.col("group_size") >= least), "exact-frequent"))

    same = Window.partitionBy("text_sha256")
    settled = rows.join(winners, "text_sha256")
    others = rows.join(winners, "text_sha256", "left_anti").withColumns({"best": group[0].over(same), "group_size": group[1].over(same)})
    return settled.unionByName(others).select(
        "doc_id",
        F.bitwise_not("best.id").alias("keep_id"),
        "group_size",
        (F.col("rank.row") == F.col("best.row")).alias("kept"),
        "text_sha256",
    )
