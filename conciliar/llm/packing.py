"""Documents packed into training sequences: linear grouping for large pieces, best fit for small ones."""

from __future__ import annotations

import os
import zlib
from array import array
from bisect import bisect_left, insort
from collections import defaultdict
from collections.abc import Iterator
from functools import cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .common import stored

CAPACITY = 4096
END_ID = 1
SHARD_ROWS = 200_000
WINDOW_ROWS = 10_000
GROUPS = 32
LARGE = (2, 3, 4, 8)
WORDS_KEPT = 1_000_000
MARKS = frozenset(".,;:!?")
PLACED = "doc_id long, piece int, start long, length long, ids_crc32 long, sequence_id long, offset long"


class WordIds:
    """Token ids of texts, looked up word by word.

    Right for tokenizers that ignore case and split at every space, line end
    and change from letters to marks. Words are kept from one task to the
    next, up to a fixed number.
    """

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already runs a task on every core
        self.tokenizer = Tokenizer.from_file(path)
        self.known: dict[str, bytes] = {}

    def encode(self, text: str | None) -> bytes:
        """The ids as little-endian unsigned 32-bit numbers."""
        words = (text or "").replace("\n", " ").split(" ")
        known = self.known
        try:
            return b"".join([known[w] for w in words])
        except KeyError:
            parts = {w: self._parts(w) for w in words if w not in known}
            stems = list({p for own in parts.values() for p in own if p not in known})
            encoded = self.tokenizer.encode_batch_fast(stems, add_special_tokens=False)
            ids = {stem: array("I", e.ids).tobytes() for stem, e in zip(stems, encoded, strict=True)}
            new = {w: b"".join([ids.get(p) or known.get(p, b"") for p in own]) for w, own in parts.items()}
            if len(known) < WORDS_KEPT:  # frequent words come early, so the first ones are kept
                known.update(ids)
                known.update(new)
            return b"".join([new[w] if w in new else known[w] for w in words])

    @staticmethod
    def _parts(word: str) -> tuple[str, ...]:
        """A word as the stem and the mark behind it that the tokenizer splits it into, or as it is."""
        stem, mark = word[:-1], word[-1:]
        if mark not in MARKS or not stem.isalpha() or not stem.lower().isalpha():
            stem, mark = word, ""
        stem = stem.lower() if stem.isascii() and stem.isalpha() else stem
        return (stem, mark) if mark else (stem,)


@cache
def _word_ids(path: str) -> WordIds:
    return WordIds(path)


def _best_pattern(sizes: list[int], counts: list[int], capacity: int) -> list[int]:
    """How many pieces of each size fill one sequence best, given how many are left."""
    best = np.zeros(capacity + 1, np.int64)
    taken = np.zeros((len(sizes), capacity + 1), np.int16)
    for i, (size, left) in enumerate(zip(sizes, counts, strict=True)):
        base = best.copy()
        for n in range(1, min(left, capacity // size) + 1):
            gain = base[: capacity + 1 - n * size] + n * size
            better = gain > best[n * size :]
            best[n * size :][better] = gain[better]
            taken[i, n * size :][better] = n
    room, pattern = int(best.argmax()), [0] * len(sizes)
    for i in range(len(sizes) - 1, -1, -1):
        pattern[i] = int(taken[i, room])
        room -= pattern[i] * sizes[i]
    return pattern


def pack(lengths: np.ndarray, capacity: int = CAPACITY) -> tuple[np.ndarray, np.ndarray]:
    """Place pieces of 1 to ``capacity`` tokens: each one's sequence (from 0) and offset.

    Which pieces count as large is tried at several fractions of the
    capacity; the packing with the fewest sequences stands.
    """
    packed = min((_pack(lengths, capacity, capacity // part) for part in LARGE), key=len)
    sequence, offset = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    for i, own in enumerate(packed):
        sequence[own] = i
        offset[own] = np.cumsum(lengths[own]) - lengths[own]
    return sequence, offset


def _pack(lengths: np.ndarray, capacity: int, above: int) -> list[list[int]]:
    """The pieces of each sequence, with those longer than ``above`` packed by linear grouping.

    The large pieces are sorted and cut into groups of
    equal number, and count as long as their group's longest. With so few
    sizes, the best filling combinations are found exactly and used as
    often as the groups last; the real pieces then take their places, and
    the room that rounding left goes, like all other room, to the small
    pieces, each into the fullest sequence that still holds it.
    """
    order = np.argsort(-lengths, kind="stable")
    large = order[: int((lengths > above).sum())]
    queues = [list(part[::-1]) for part in np.array_split(large, GROUPS) if len(part)]
    members: list[list[int]] = []
    while queues:
        sizes = [int(lengths[q[-1]]) for q in queues]
        counts = [len(q) for q in queues]
        pattern = _best_pattern(sizes, counts, capacity)
        times = min(c // n for c, n in zip(counts, pattern, strict=True) if n)
        for _ in range(times):
            members.append([int(q.pop()) for q, n in zip(queues, pattern, strict=True) for _ in range(n)])
        queues = [q for q in queues if q]
    room: dict[int, list[int]] = defaultdict(list)
    for i, own in enumerate(members):
        room[capacity - int(lengths[own].sum())].append(i)
    rooms = sorted(room)
    for piece in order[len(large) :].tolist():
        size = int(lengths[piece])
        at = bisect_left(rooms, size)
        if at == len(rooms):
            members.append([])
            left, i = capacity, len(members) - 1
        else:
            left = rooms[at]
            i = room[left].pop()
            if not room[left]:
                del room[left], rooms[at]
        members[i].append(piece)
        left -= size
        if left not in room:
            insort(rooms, left)
        room[left].append(i)
    return members


def pieces(docs: DataFrame, tokenizer_path: str, capacity: int = CAPACITY) -> DataFrame:
    """One row per piece of a document's ids (its text's, then the end id), cut only where longer than ``capacity``.

    ``docs`` has the columns doc_id, text and position; every piece keeps its document's position.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = _word_ids(tokenizer_path)
        end = np.array([END_ID], "<u4").tobytes()
        for batch in batches:
            rows = []
            for doc_id, text, position in zip(batch.column("doc_id").to_pylist(), batch.column("text"), batch.column("position").to_pylist(), strict=True):
                ids = words.encode(text.as_py()) + end
                for piece, at in enumerate(range(0, len(ids), 4 * capacity)):
                    part = ids[at : at + 4 * capacity]
                    rows.append((doc_id, piece, at // 4, len(part) // 4, zlib.crc32(part), position))
            columns = zip(*rows, strict=True) if rows else [[]] * 6
            kinds = (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.int64())
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], names=["doc_id", "piece", "start", "length", "ids_crc32", "position"])

    return docs.select("doc_id", "text", "position").mapInArrow(run, "doc_id long, piece int, start long, length long, ids_crc32 long, position long")


def pack_documents(docs: DataFrame, tokenizer_path: str, capacity: int = CAPACITY, shard_rows: int = SHARD_ROWS) -> DataFrame:
    """Pack every document into sequences of at most ``capacity`` tokens.

    Returns one row per piece: ``doc_id``, ``piece``, ``start`` (its
    document's ids before it), ``length``, ``ids_crc32``, ``sequence_id``
    and ``offset``. Null and empty texts are the end id alone; repeated rows
    are packed each; an empty table gives an empty result.

    Only the pieces' lengths are shuffled, never texts or ids. They are
    dealt by hash into shards of about ``shard_rows`` documents, each packed
    by itself, which costs at most one part-filled sequence a shard.
    """
    shards = max(1, -(-docs.count() // shard_rows))

    def place(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(["doc_id", "piece", "ids_crc32"], kind="stable")
        sequence, offset = pack(rows["length"].to_numpy(np.int64), capacity)
        return rows.assign(sequence_id=sequence * shards + rows["shard"].to_numpy(np.int64), offset=offset).drop(columns=["shard", "position"])

    unordered = docs.select("doc_id", "text", F.lit(0).cast("long").alias("position"))
    dealt = pieces(unordered, tokenizer_path, capacity).withColumn("shard", F.pmod(F.xxhash64("doc_id", "ids_crc32"), F.lit(shards)))
    return dealt.groupBy("shard").applyInPandas(place, PLACED)


def _in_file_order(docs: DataFrame) -> DataFrame:
    """doc_id, text and ``position`` of every row: its place in the files it is read from, one file after the other."""
    rows = docs.select("doc_id", "text", F.col("_metadata.file_path").alias("_file"), F.col("_metadata.row_index").alias("_row"))
    files = stored(rows.groupBy("_file").agg((F.max("_row") + 1).alias("_rows")), "packing")
    before = Window.orderBy(F.length("_file"), "_file").rowsBetween(Window.unboundedPreceding, -1)
    starts = files.select("_file", F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_start"))
    return rows.join(F.broadcast(starts), "_file").select("doc_id", "text", (F.col("_start") + F.col("_row")).alias("position"))


def pack_in_order(docs: DataFrame, tokenizer_path: str, capacity: int = CAPACITY, window_rows: int = WINDOW_ROWS) -> DataFrame:
    """Pack as ``pack_documents`` does, but keep the order in which ``docs``, read from Parquet files, are stored.

    Each window of ``window_rows`` successive documents is packed by itself,
    so every stretch of sequences draws on the sources as that stretch of
    documents does. ``sequence_id`` grows from window to window, with gaps
    between them, and within a window by the place of the piece that a
    sequence starts with.
    """

    def place(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(["position", "piece"], kind="stable")
        sequence, offset = pack(rows["length"].to_numpy(np.int64), capacity)
        rank = np.empty(int(sequence.max()) + 1, np.int64)
        rank[sequence[offset == 0]] = np.arange(len(rank))
        window = int(rows["position"].iloc[0]) // window_rows
        return rows.assign(sequence_id=(window << 32) + rank[sequence], offset=offset).drop(columns=["window", "position"])

    windows = pieces(_in_file_order(docs), tokenizer_path, capacity).withColumn("window", F.floor(F.col("position") / window_rows))
    return windows.groupBy("window").applyInPandas(place, PLACED)
