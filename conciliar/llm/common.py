"""What the training-data operators share: stored intermediates, sorted groups, hot groups in cells, linked components."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.tables import run_dir

GROUP_ROWS = 2048


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """The landed table ``<tables_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def small_batches(spark: SparkSession, rows: int = 1000) -> None:
    """Hand rows to Python in batches of at most ``rows``, as suits whole documents, so that workers stay small."""
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", str(rows))


def stored(df: DataFrame, job: str) -> DataFrame:
    """Write ``df`` to a fresh shared folder and read it back.

    Cuts the lineage in a place every executor reaches, so a lost executor
    costs no recomputation, and gives the planner the table's real size:
    only a table under the broadcast threshold is ever broadcast.
    """
    path = run_dir(df.sparkSession, job)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def sorted_groups(batches: Iterable[pa.RecordBatch], keys: list[str]) -> Iterator[tuple[pa.Table, np.ndarray]]:
    """Cut a partition sorted by ``keys`` (integer columns) into tables of whole groups.

    Yields each table with the start offset of every group in it and the
    table's length as last entry. Holds one batch and one group at a time.
    """
    rest: pa.Table | None = None
    for batch in batches:
        part = pa.Table.from_batches([batch])
        table = part if rest is None else pa.concat_tables([rest, part])
        if not table.num_rows:
            continue
        starts = _starts(table, keys)
        if len(starts) > 1:
            cut = int(starts[-1])
            yield table.slice(0, cut), starts
        else:
            cut = 0
        rest = table.slice(cut)
    if rest is not None and rest.num_rows:
        yield rest, np.append(_starts(rest, keys), rest.num_rows)


def _starts(table: pa.Table, keys: list[str]) -> np.ndarray:
    new = np.zeros(table.num_rows, bool)
    new[0] = True
    for k in keys:
        v = table.column(k).to_numpy()
        new[1:] |= v[1:] != v[:-1]
    return np.flatnonzero(new)


def in_cells(rows: DataFrame, keys: list[str], spread: str, job: str, group_rows: int = GROUP_ROWS) -> DataFrame:
    """Split the groups of ``keys`` so that no task has to hold a large one.

    A group of up to ``group_rows`` rows is one cell (0, 0). A larger one is
    dealt by the hash of ``spread`` into ``t`` tiles, and each pair of tiles
    is a cell ``(cell_a, cell_b)``, so any two rows of a group still meet:
    in exactly one cell if their tiles (column ``tile``) differ, and in
    ``(a, a)`` if they are equal; other cells holding both must skip them.
    Rows with a null key are left out.
    """
    rows = rows.dropna(subset=keys)
    hot = rows.groupBy(*keys).count().filter(F.col("count") > group_rows)
    hot = stored(hot.select(*keys, F.ceil(F.col("count") / group_rows).cast("int").alias("_tiles")), job)
    tiles = F.coalesce("_tiles", F.lit(1))
    dealt = rows.join(hot, keys, "left").withColumn("tile", F.pmod(F.xxhash64(spread), tiles).cast("int"))
    other = F.explode(F.sequence(F.lit(0), tiles - 1))
    return (
        dealt.withColumn("_other", other)
        .withColumns({"cell_a": F.least("tile", "_other"), "cell_b": F.greatest("tile", "_other")})
        .drop("_other", "_tiles")
    )


def by_group(rows: DataFrame, keys: list[str]) -> DataFrame:
    """Deal ``rows`` out by ``keys`` and sort each partition by them, as ``sorted_groups`` expects."""
    return rows.repartition(*keys).sortWithinPartitions(*keys)


class Forest:
    """Merges of linked positions of one array, keeping the links that joined two trees."""

    def __init__(self, n: int):
        self.root = np.arange(n)
        self.kept: list[tuple[int, int]] = []

    def link(self, a: np.ndarray, b: np.ndarray) -> None:
        """Link ``a[i]`` with ``b[i]`` for every i."""
        apart = self.root[a] != self.root[b]
        if not apart.any():
            return
        root = self.root
        for x, y in zip(a[apart].tolist(), b[apart].tolist(), strict=True):
            i, j = x, y
            while root[i] != i:
                i = root[i]
            while root[j] != j:
                j = root[j]
            if i != j:
                root[max(i, j)] = min(i, j)
                self.kept.append((x, y))
        while not np.array_equal(up := root[root], root):
            root = up
        self.root = root


def components(links: DataFrame, job: str) -> DataFrame:
    """Connected components of the ids linked by ``links`` (columns a, b).

    Returns ``id`` and ``component``, the smallest id reachable, for every
    id with a link to another. Each round maps every id to its smallest
    neighbour's smallest neighbour and contracts the links accordingly, so
    chains shorten geometrically and the loop ends when no link is left.
    All steps are aggregations and joins that Spark can split when one id
    has very many links; no links reach the driver.
    """
    spark = links.sparkSession
    edges = stored(links.filter("a != b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct(), job)
    levels: list[DataFrame] = []
    while not edges.isEmpty():
        ends = edges.union(edges.select("b", "a"))
        near = ends.groupBy(F.col("a").alias("id")).agg(F.min("b").alias("to")).select("id", F.least("id", "to").alias("to"))
        jump = near.select(F.col("id").alias("to"), F.col("to").alias("component"))
        level = stored(near.join(jump, "to").select("id", "component"), job)
        levels.append(level)
        for end in ("a", "b"):
            edges = edges.join(level.withColumnRenamed("id", end), end).drop(end).withColumnRenamed("component", end)
        edges = stored(edges.filter("a != b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct(), job)
    if not levels:
        return spark.createDataFrame([], "id long, component long")
    found = levels[0]
    for level in levels[1:]:
        later = level.select(F.col("id").alias("component"), F.col("component").alias("_later"))
        found = found.join(later, "component", "left").select("id", F.coalesce("_later", "component").alias("component"))
    return found
