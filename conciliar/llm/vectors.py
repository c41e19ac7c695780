"""Near-duplicate vectors by spherical-cap filters, and exact inner-product search without random access."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, StructField, StructType

from .common import Forest, by_group, components, in_cells, sorted_groups, stored

CODES = 4
WORDS = 256
LISTED = 6
BLOCK_ROWS = 512


def matrix(vectors: pa.Array, dimensions: int) -> np.ndarray:
    """Vectors as rows of doubles; nulls become NaN, and shorter vectors end in zeros."""
    vectors = vectors.combine_chunks() if isinstance(vectors, pa.ChunkedArray) else vectors
    sizes = np.diff(vectors.offsets.to_numpy())
    null = vectors.is_null().to_numpy(zero_copy_only=False)
    out = np.zeros((len(vectors), dimensions))
    sizes = np.where(null, 0, sizes)
    out[np.arange(dimensions)[None, :] < sizes[:, None]] = vectors.flatten().to_numpy(zero_copy_only=False)
    out[null] = np.nan
    return out


def _width(vectors: DataFrame) -> int:
    return max(1, vectors.agg(F.max(F.size("embedding"))).first()[0] or 1)


class ProductCodes:
    """Filter directions: ``CODES`` random rotations, each with a product code of two halves of ``words`` unit vectors."""

    def __init__(self, dimensions: int, words: int = WORDS, listed: int = LISTED):
        rng = np.random.default_rng(dimensions)
        self.words, self.listed, even = words, listed, dimensions + dimensions % 2
        self.rotations = [np.linalg.qr(rng.normal(size=(even, even)))[0][:dimensions] for _ in range(CODES)]
        halves = rng.normal(size=(CODES, 2, words, even // 2))
        self.halves = halves / np.linalg.norm(halves, axis=3, keepdims=True)

    def decode(self, unit: np.ndarray) -> np.ndarray:
        """Per vector, the filters whose direction exceeds its threshold: its ``listed``-th best in every code.

        A direction's product with the vector is the sum over the halves, so
        the best sums come from the best words of each half.
        """
        n, k = len(unit), self.listed
        out = np.empty((n, CODES * k), np.int32)
        for c in range(CODES):
            turned = (unit @ self.rotations[c]).reshape(n, 2, -1)
            best, score = [], []
            for half in (0, 1):
                products = turned[:, half] @ self.halves[c, half].T
                best.append(np.argpartition(-products, k - 1, axis=1)[:, :k])
                score.append(np.take_along_axis(products, best[half], 1))
            sums = (score[0][:, :, None] + score[1][:, None, :]).reshape(n, -1)
            top = np.argpartition(-sums, k - 1, axis=1)[:, :k]
            word = np.take_along_axis(best[0], top // k, 1) * self.words + np.take_along_axis(best[1], top % k, 1)
            out[:, c * k : c * k + k] = word + c * self.words**2
        return np.sort(out, axis=1)


def _blocks(starts: np.ndarray) -> Iterator[tuple[int, int]]:
    """Ranges of whole groups of about ``BLOCK_ROWS`` rows, or of one larger group."""
    begin = 0
    for i in range(1, len(starts)):
        if i + 1 == len(starts) or starts[i + 1] - starts[begin] > BLOCK_ROWS:
            yield int(starts[begin]), int(starts[i])
            begin = i


def _link_vectors(dimensions: int, least_cosine: float):
    """Per filter, verify the vectors that share it. Counts a link where its two vectors share their smallest filter."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, starts in sorted_groups(batches, ["label", "filter", "cell_a", "cell_b"]):
            sizes = np.diff(starts)
            inside = np.repeat(sizes > 1, sizes)
            if not inside.any():
                continue
            table = table.filter(pa.array(inside))
            starts = np.concatenate(([0], np.cumsum(sizes[sizes > 1])))
            group = np.repeat(np.arange(len(starts) - 1), np.diff(starts))
            unit = matrix(table.column("embedding"), dimensions)
            unit /= np.linalg.norm(unit, axis=1, keepdims=True)
            ids, copies, own, tile, cell_a, cell_b = (table.column(c).to_numpy() for c in ("vec_id", "copies", "filter", "tile", "cell_a", "cell_b"))
            listed = table.column("filters").combine_chunks().flatten().to_numpy().reshape(len(ids), -1)
            counts = np.zeros(len(ids), np.int64)
            forest = Forest(len(ids))
            for begin, end in _blocks(starts):
                for row in range(begin, end, BLOCK_ROWS):
                    rows = slice(row, min(row + BLOCK_ROWS, end))
                    a, b = np.nonzero((unit[rows] @ unit[row:end].T >= least_cosine) & (group[rows, None] == group[None, row:end]))
                    a, b = a[a < b] + row, b[a < b] + row
                    here = (np.minimum(tile[a], tile[b]) == cell_a[a]) & (np.maximum(tile[a], tile[b]) == cell_b[a])
                    a, b = a[here], b[here]
                    first = np.ones(len(a), bool)
                    for column in listed.T:
                        first &= ~((column[a] < own[a]) & (listed[b] == column[a, None]).any(axis=1))
                    a, b = a[first], b[first]
                    np.add.at(counts, a, copies[b])
                    np.add.at(counts, b, copies[a])
                    forest.link(a, b)
            linked = np.flatnonzero(counts)
            if len(linked):
                a, b = np.array(forest.kept).T
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.concatenate((ids[linked], ids[a]))), pa.array(np.concatenate((ids[linked], ids[b]))), pa.array(np.concatenate((counts[linked], np.zeros(len(a), np.int64))))],
                    names=["a", "b", "n"],
                )

    return run


def near_duplicate_vectors(vectors: DataFrame, least_cosine: float = 0.93, words: int = WORDS) -> DataFrame:
    """Vectors of one label linked at a cosine of at least ``least_cosine``, and their groups.

    Takes ``vec_id``, ``embedding`` and ``label``; returns one row per
    vec_id: ``n_links`` (other vectors linked directly), ``component_id``
    (smallest vec_id reachable, itself included) and ``kept``. Vectors that
    are null, zero or hold null or non-finite components, and those without
    a label, link with nothing; nor do rows without a vec_id, which stay,
    each with a null component_id. Of rows that repeat a vec_id the smallest
    stands. An empty table gives an empty result.

    Equal vectors of a label are reduced to one, with the number of its
    copies, before anything is compared. Each vector is list-decoded to the filter directions nearest to it;
    vectors of a label that share one are compared in double precision, so
    no link below the bound is reported. Near pairs share a filter almost
    surely, equal vectors always. ``words`` sets the number of directions
    (its square, four times over): more of them leave fewer vectors to each.
    """
    job = "vectors"
    unnamed = vectors.filter("vec_id is null").select("vec_id", F.lit(0).cast("long"), F.lit(None).cast("long"), F.lit(True))
    named = vectors.filter("vec_id is not null").groupBy("vec_id").agg(F.min(F.struct("label", "embedding")).alias("v"))
    vectors = stored(named.select("vec_id", "v.label", "v.embedding"), job)
    dimensions = _width(vectors)

    def list_filters(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codes = ProductCodes(dimensions, words)
        for batch in batches:
            rows = matrix(batch.column("embedding"), dimensions)
            length = np.linalg.norm(rows, axis=1)
            good = np.isfinite(length) & (length > 0)
            batch = batch.filter(pa.array(good))
            if batch.num_rows:
                filters = codes.decode(rows[good] / length[good, None])
                lists = pa.ListArray.from_arrays(np.arange(0, filters.size + 1, filters.shape[1], dtype=np.int32), filters.ravel())
                yield pa.RecordBatch.from_arrays([*batch.columns, lists], names=[*batch.schema.names, "filters"])

    same = ["label", "embedding"]
    distinct = vectors.filter("label is not null").groupBy(*same).agg(F.min("vec_id").alias("vec_id"), F.count("*").alias("copies"))
    listed = stored(distinct.mapInArrow(list_filters, StructType([*distinct.schema, StructField("filters", ArrayType(IntegerType()))])), job)
    keys = ["label", "filter"]
    cells = in_cells(listed.withColumn("filter", F.explode("filters")), keys, "vec_id", job)
    found = stored(by_group(cells, [*keys, "cell_a", "cell_b"]).mapInArrow(_link_vectors(dimensions, least_cosine), "a long, b long, n long"), job)

    counts = found.groupBy(F.col("a").alias("vec_id")).agg(F.sum("n").alias("n"))
    groups = components(found.select("a", "b"), job).withColumnRenamed("id", "vec_id")
    linked = listed.select(*same, "vec_id", "copies").join(counts, "vec_id", "left").join(groups, "vec_id", "left")
    linked = linked.select(*same, (F.coalesce("n", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("component", "vec_id").alias("component_id"))
    out = vectors.join(linked, same, "left").select("vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), F.coalesce("component_id", "vec_id").alias("component_id"))
    return out.withColumn("kept", F.col("vec_id") == F.col("component_id")).union(unnamed)


DEPTHS = (0.25, 0.5, 1.0)


def _best(query: np.ndarray, query_ids: np.ndarray, rows: np.ndarray, ids: np.ndarray, k: int, floor: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each query's ``k`` best of ``rows`` (sorted by id) that reach its ``floor``: query positions, row positions, scores.

    Every component is a list of the rows sorted by value, read from the end
    that suits the sign of the query's weight. After reading to some depth, a
    row's score lies between two bounds: what was not read counts as the
    list's last value at worst, and as the value just read at best. Reading
    stops when few rows can still qualify; their final scores are resolved.
    """
    lists = np.sort(rows, axis=0)
    up, down = np.maximum(query, 0), np.minimum(query, 0)
    other = query_ids[:, None] != ids[None, :]
    k = min(k, len(rows))
    for depth in DEPTHS:
        read = max(1, int(len(rows) * depth))
        high, low = lists[-read], lists[read - 1]
        most = np.where(other, up @ np.maximum(rows, high).T + down @ np.minimum(rows, low).T, -np.inf)
        least = most
        if read < len(rows):
            least = np.where(other, up @ np.where(rows >= high, rows, lists[0]).T + down @ np.where(rows <= low, rows, lists[-1]).T, -np.inf)
        bound = np.maximum(floor, np.partition(least, len(rows) - k, axis=1)[:, len(rows) - k])
        open_ = (most >= bound[:, None]) & other
        if open_.sum() * 16 <= open_.size:
            break
    q, r = np.nonzero(open_)
    scores = np.full(open_.shape, -np.inf)
    scores[q, r] = most[q, r] if read == len(rows) else np.einsum("ij,ij->i", query[q], rows[r])
    bound = np.partition(scores, len(rows) - k, axis=1)[:, len(rows) - k, None]
    above, equal = scores > bound, (scores == bound) & (scores > -np.inf)
    q, r = np.nonzero(above | (equal & (equal.cumsum(axis=1) <= k - above.sum(axis=1, keepdims=True))))
    return q, r, scores[q, r]


def _search(dimensions: int, k: int, scale: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, starts in sorted_groups(batches, ["query_block", "stripe"]):
            for begin, end in zip(starts[:-1], starts[1:], strict=True):
                part = table.slice(begin, end - begin)
                values = np.floor(scale * matrix(part.column("embedding"), dimensions))
                ids, asks = part.column("vec_id").to_numpy(), part.column("is_query").to_numpy(zero_copy_only=False)
                good = np.isfinite(values).all(axis=1)
                rows, row_ids = values[good & ~asks], ids[good & ~asks]
                order = np.argsort(row_ids, kind="stable")
                rows, row_ids = rows[order], row_ids[order]
                every, every_ids = values[good & asks], ids[good & asks]
                for at in range(0, len(every), 256):
                    query, query_ids = every[at : at + 256], every_ids[at : at + 256]
                    best = np.full((len(query), k), -np.inf)
                    out = []
                    for row in range(0, len(rows), 4096):
                        q, r, score = _best(query, query_ids, rows[row : row + 4096], row_ids[row : row + 4096], k, best[:, 0])
                        out.append((query_ids[q], row_ids[row + r], score))
                        place = np.arange(len(q)) - np.searchsorted(q, q)
                        new = np.full((len(query), k), -np.inf)
                        new[q, place] = score
                        best = np.sort(np.concatenate((best, new), axis=1), axis=1)[:, -k:]
                    if out:
                        q, r, score = (np.concatenate(x) for x in zip(*out, strict=True))
                        yield pa.RecordBatch.from_arrays([pa.array(q), pa.array(r), pa.array(score.astype(np.int64))], names=["query_id", "vec_id", "score"])

    return run


def nearest_by_product(vectors: DataFrame, is_query: Column, k: int = 5, scale: int = 256, block_rows: int = 16384) -> DataFrame:
    """The ``k`` rows with the highest inner product for every row where ``is_query`` holds.

    Each component x counts as floor(``scale`` * x). Returns ``query_id``,
    ``rank`` (from 1), ``vec_id`` and ``score``; ties go to the smaller
    vec_id, and a query never finds its own id. Vectors that are null or
    hold null or non-finite components, or have no vec_id, take no part.
    Repeated rows of a vec_id count once, by the smallest; an empty table
    gives no rows.

    Queries and rows are dealt by hash into blocks of about ``block_rows``
    that meet once each; every meeting keeps ``k`` rows a query, and the
    best of those stand.
    """
    job = "top"
    table = stored(vectors.filter("vec_id is not null").groupBy("vec_id").agg(F.min("embedding").alias("embedding")), job)
    queries = table.filter(is_query)
    stripes, blocks = (max(1, -(-n.count() // block_rows)) for n in (table, queries))
    dealt = lambda n, salt: F.pmod(F.xxhash64("vec_id", F.lit(salt)), F.lit(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    asked = queries.select("vec_id", "embedding", F.lit(True).alias("is_query"), dealt(blocks, 1).alias("query_block"), every(stripes).alias("stripe"))
    rows = table.select("vec_id", "embedding", F.lit(False).alias("is_query"), every(blocks).alias("query_block"), dealt(stripes, 2).alias("stripe"))
    found = by_group(asked.union(rows), ["query_block", "stripe"]).mapInArrow(_search(_width(table), k, scale), "query_id long, vec_id long, score long")
    best = Window.partitionBy("query_id").orderBy(F.col("score").desc(), "vec_id")
    ranked = found.withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= k)
    return ranked.select("query_id", "rank", "vec_id", "score")
