"""Landing the invoice feed: schema-checked, deduplicated, invalid rows quarantined."""

from __future__ import annotations

import json
import re
from collections.abc import Iterator
from itertools import islice

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import DateType, StructField, StructType

from .. import schemas
from ..operators.feed import FEED_COLUMNS, feed_ingest_rows

INGESTED = StructType(schemas.INVOICE_FEED.fields + [StructField("valid", schemas.BOOL, False)])


FEED_ITEM = StructType([f for f in schemas.INVOICE_FEED.fields if f.name not in ("fetched_at", "feed_pos")])


FEED_FILE_ROWS = StructType([StructField("readable", schemas.BOOL, False), StructField("path", schemas.S, True), StructField("landed_at", schemas.TS, True), *[StructField(f.name, f.dataType, True) for f in schemas.INVOICE_FEED.fields]])


CHECKED_FILE = StructType([f for f in schemas.FEED_FILES.fields if f.name != "content"] + [StructField("readable", schemas.BOOL, False)])
CHUNK_ROWS = 5000

_SPACE = re.compile(r"[ \t\n\r]*")
_HALF_CHARACTER = re.compile("[\ud800-\udfff]")


def _reject(constant: str):
    raise ValueError(constant)


def array_items(text: str) -> Iterator[dict]:
    """The objects of a JSON array, decoded one at a time; a ValueError where the text is anything but one complete array of objects."""
    decode = json.JSONDecoder(parse_constant=_reject).raw_decode
    after = lambda at: _SPACE.match(text, at).end()
    at = after(0)
    if text[at : at + 1] != "[":
        raise ValueError("no array")
    at = after(at + 1)
    sign = text[at : at + 1]
    while sign != "]":
        item, at = decode(text, at)
        if not isinstance(item, dict):
            raise ValueError("no object")
        yield item
        at = after(at)
        sign = text[at : at + 1]
        if sign == ",":
            at = after(at + 1)
        elif sign != "]":
            raise ValueError("the array doesn't go on")
    if after(at + 1) != len(text):
        raise ValueError("text after the array")


def is_readable(text: str | None) -> bool:
    """Whether the text is one complete JSON array of objects; it is read to its end, and nothing is kept."""
    try:
        for _ in array_items(text or ""):
            pass
    except (ValueError, RecursionError):
        return False
    return True


def _text(value) -> str | None:
    """A JSON string; half of a surrogate pair, which no text can hold, becomes the replacement character."""
    return _HALF_CHARACTER.sub("\ufffd", value) if isinstance(value, str) else None


def _files(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        for i in range(batch.num_rows):
            yield {name: batch.column(name)[i].as_py() for name in batch.schema.names}


def check_feed_files(files: DataFrame) -> DataFrame:
    """Every feed file with whether it is readable, by the same rule as ``parse_feed_files``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for file in _files(batches):
            yield pa.RecordBatch.from_pylist([file | {"readable": is_readable(file.pop("content"))}], schema=to_arrow_schema(CHECKED_FILE))

    return files.select(*schemas.FEED_FILES.names).mapInArrow(run, CHECKED_FILE)


def parse_feed_files(files: DataFrame) -> DataFrame:
    """The invoices of feed files landed as JSON arrays, with the file each came from.

    A fetch lands as several files; an invoice's position is its file's
    ``first_pos`` plus its place in the array. A file that isn't one
    complete array of objects gives a single row with ``readable`` false
    and no position, so it is never taken for an empty fetch. A field of
    an unexpected type reads as null. A file is read twice, to check it and
    to hand on its invoices in chunks, so beside its text only
    ``CHUNK_ROWS`` of them are ever held.
    """
    text = [f.name for f in FEED_ITEM.fields if f.name != "id"]
    schema = to_arrow_schema(FEED_FILE_ROWS)

    def rows(file: dict) -> Iterator[dict]:
        own = {c: file[c] for c in ("path", "landed_at", "fetched_at")}
        if not is_readable(file["content"]):
            yield own | {"readable": False}
            return
        for at, item in enumerate(array_items(file["content"])):
            key = item.get("id")
            key = key if type(key) is int and -(2**63) <= key < 2**63 else None
            yield own | {"readable": True, "feed_pos": file["first_pos"] + at, "id": key} | {c: _text(item.get(c)) for c in text}

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = (row for file in _files(batches) for row in rows(file))
        while chunk := list(islice(found, CHUNK_ROWS)):
            yield pa.RecordBatch.from_pylist(chunk, schema=schema)

    return files.select(*schemas.FEED_FILES.names).mapInArrow(run, FEED_FILE_ROWS)


def unreadable_files(files: DataFrame) -> DataFrame:
    """Feed files set aside as unreadable, and whether a readable file has brought their place in the fetch since (``reposta``)."""
    checked = check_feed_files(files)
    place = ["fetched_at", "first_pos"]
    brought = checked.filter("readable").select(*place).distinct().withColumn("_ja", F.lit(True))
    bad = checked.filter("not readable").join(brought, place, "left")
    return bad.select("path", "landed_at", *place, F.coalesce("_ja", F.lit(False)).alias("reposta"))


def write_feed(rows: DataFrame, out_dir: str) -> None:
    """Append ingested rows (with ``valid``) to the feed folder, partitioned by fetch date.

    The rows arrive range-partitioned by fetch, so each task writes into few dates.
    """
    rows.withColumn("fetch_date", F.to_date("fetched_at")).write.mode("append").partitionBy("fetch_date").parquet(f"{out_dir}/feed")


def write_quarantine(rows: DataFrame, out_dir: str) -> None:
    """Append the rows unusable as invoices to the quarantine folder."""
    rows.filter(~F.col("valid")).select(*FEED_COLUMNS, "valid").write.mode("append").parquet(f"{out_dir}/quarantine")


def read_ingested(spark: SparkSession, out_dir: str) -> DataFrame:
    schema = StructType(INGESTED.fields + [StructField("fetch_date", DateType(), True)])
    return spark.read.schema(schema).parquet(f"{out_dir}/feed").select(*FEED_COLUMNS, "valid")


def ingest_feed(feed: DataFrame, out_dir: str) -> DataFrame:
    """Land ``feed`` once under ``out_dir`` and return what was written.

    Copies of a landed row (same fetch and position) are written once.
    """
    spark = feed.sparkSession
    write_feed(feed_ingest_rows(feed), out_dir)
    # The quarantine comes from the rows just written, so the feed is
    # deduplicated only once.
    write_quarantine(read_ingested(spark, out_dir), out_dir)
    return read_ingested(spark, out_dir)
