"""Web pages as WARC archives, and their capture index merged from sorted runs."""

from __future__ import annotations

import uuid
from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.tables import run_dir
from .common import stored

GAP = "\r\n\r\n"
MERGE_ROWS = 100_000
# Digits of base 32 as conv() writes them, and as RFC 4648 does.
CONV_DIGITS, BASE32 = "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"


def payload_digest(payload: Column) -> Column:
    """The base32 SHA-1 of a text's UTF-8 bytes; each 5 hex digits make 4 of base 32."""
    digest = F.sha1(payload.cast("binary"))
    parts = [F.lpad(F.conv(F.substring(digest, at, 5), 16, 32), 4, "0") for at in range(1, 41, 5)]
    return F.translate(F.concat(*parts), CONV_DIGITS, BASE32)


def url_key(url: Column) -> Column:
    """The sort key of a URL: its host's labels in reverse, then path and query; a null URL has an empty key."""
    host = F.lower(F.regexp_extract(url, r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]*)", 1))
    rest = F.regexp_extract(url, r"^(?:[A-Za-z][A-Za-z0-9+.-]*://[^/?#]*)?([^#]*)", 1)
    return F.coalesce(F.concat(F.array_join(F.reverse(F.split(host, r"\.")), ","), F.lit(")"), rest), F.lit(""))


def _header(name: str, value: Column) -> Column:
    """One header line; left out where the value is null. Control characters can't break the line."""
    return F.coalesce(F.concat(F.lit(f"{name}: "), F.regexp_replace(value.cast("string"), r"\p{Cntrl}", " "), F.lit("\r\n")), F.lit(""))


def _separator(archive_id: str) -> str:
    return f"WARC/1.1\r\nWARC-Warcinfo-ID: <urn:uuid:{archive_id}>\r\n"


def write_archives(pages: DataFrame, path: str, min_bytes: int = 0) -> str:
    """Write one WARC record per row of ``pages`` to new gzip files in ``path``; returns the archive's id.

    Takes page_id, url, html and captured_at. Of equal payloads of at least
    ``min_bytes`` bytes, the one with the largest page_id is written whole
    and the others as revisits that refer to it; smaller ones are all
    written whole. Only ids and digests are shuffled to decide that. A null
    html is an empty payload; repeated rows are written each.
    """
    job = "warc"
    html = F.coalesce("html", F.lit(""))
    pages = pages.select("page_id", "url", "captured_at", html.alias("html"), payload_digest(html).alias("digest"), F.octet_length(html).alias("bytes"))
    slim = stored(pages.filter(F.col("bytes") >= min_bytes).select("page_id", "digest").distinct(), job)
    whole = slim.groupBy("digest").agg(F.max("page_id").alias("refers_to"))
    revisits = stored(slim.join(whole, "digest").filter("page_id < refers_to"), job)

    archive_id = str(uuid.uuid4())
    rows = pages.join(revisits, ["page_id", "digest"], "left")
    again = F.col("refers_to").isNotNull()
    record = lambda c: F.concat(F.lit("<urn:page:"), c, F.lit(">"))
    http = F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"), _header("Content-Length", F.col("bytes")), F.lit("\r\n"))
    block = F.concat(http, F.when(again, F.lit("")).otherwise(F.col("html")))
    headers = [
        _header("WARC-Type", F.when(again, "revisit").otherwise("response")),
        _header("WARC-Record-ID", record(F.col("page_id"))),
        _header("WARC-Date", F.date_format("captured_at", "yyyy-MM-dd'T'HH:mm:ss'Z'")),
        _header("WARC-Target-URI", F.col("url")),
        _header("WARC-Payload-Digest", F.concat(F.lit("sha1:"), F.col("digest"))),
        _header("WARC-Refers-To", record(F.col("refers_to"))),
        _header("WARC-Profile", F.when(again, "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")),
        F.lit("Content-Type: application/http; msgtype=response\r\n"),
        _header("Content-Length", F.octet_length(block)),
    ]
    text = F.concat(F.lit(_separator(archive_id)), *headers, F.lit("\r\n"), block)
    rows.select(text.alias("value")).write.option("lineSep", GAP).option("compression", "gzip").text(path)
    return archive_id


def read_archives(spark: SparkSession, path: str, archive_id: str) -> DataFrame:
    """The records of the archives in ``path`` with their payloads.

    Records are told apart by the archive's id in their first line, which no
    payload can hold, since it is newer than all of them.
    """
    raw = spark.read.option("lineSep", _separator(archive_id)).text(path).filter("value != ''")
    field = lambda name, of: F.regexp_extract(of, rf"(?m)^{name}: (.*)$", 1)
    rows = raw.select(F.split("value", GAP, 3).alias("p"))
    rows = rows.select(F.col("p")[0].alias("head"), F.col("p")[1].alias("http"), F.expr("left(p[2], length(p[2]) - 4)").alias("payload"))
    page = lambda name: F.expr(f"nullif({name}, '')").cast("long")
    out = rows.select(
        field("WARC-Type", "head").alias("record_type"),
        F.regexp_extract("head", r"(?m)^WARC-Record-ID: <urn:page:(-?\d+)>$", 1).alias("id"),
        F.regexp_extract("head", r"(?m)^WARC-Refers-To: <urn:page:(-?\d+)>$", 1).alias("to"),
        F.expr(r"nullif(regexp_extract(head, '(?m)^WARC-Target-URI: (.*)$', 1), '')").alias("url"),
        F.to_timestamp(F.expr(r"nullif(regexp_extract(head, '(?m)^WARC-Date: (.*)Z$', 1), '')")).alias("captured_at"),
        field("WARC-Payload-Digest", "head").alias("digest"),
        field("Content-Length", "http").cast("long").alias("payload_bytes"),
        "payload",
    )
    return out.select(page("id").alias("page_id"), "url", "captured_at", "record_type", page("to").alias("refers_to"), "payload_bytes", F.substring("digest", 6, 32).alias("payload_digest"), "payload")


def merge_runs(runs: Sequence[Sequence[tuple]]) -> Iterator[tuple[int, int]]:
    """Merge sorted runs with a loser tree: the run and position of each item in overall order.

    Inner nodes hold the loser of the match below them, so each item costs
    one comparison a level; an exhausted run loses every match.
    """
    k = len(runs)
    at = [0] * k
    heads = [(not run, run[0] if run else ()) for run in runs]
    losers: list[int | None] = [None] * max(k, 1)

    def play(winner: int) -> int | None:
        node = (winner + k) // 2
        while node:
            rival = losers[node]
            if rival is None:
                losers[node] = winner
                return None
            if heads[rival] < heads[winner]:
                losers[node], winner = winner, rival
            node //= 2
        return winner

    best = None
    for i in range(k):
        won = play(i)
        best = won if won is not None else best
    while best is not None and not heads[best][0]:
        yield best, at[best]
        at[best] += 1
        heads[best] = (False, runs[best][at[best]]) if at[best] < len(runs[best]) else (True, ())
        best = play(best)


def _merge_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Merge the slices of all runs that fall into one key range."""
    tables = [pa.Table.from_batches([b]) for b in batches if b.num_rows]
    if not tables:
        return
    table = pa.concat_tables(tables).combine_chunks()
    runs: dict[int, list[tuple]] = {}
    keys = zip(*(table.column(c).to_pylist() for c in ("url_key", "order_at", "page_id")), strict=True)
    for row, (run, key) in enumerate(zip(table.column("run").to_pylist(), keys, strict=True)):
        runs.setdefault(run, []).append((*key, row))
    slices = [sorted(run) for _, run in sorted(runs.items())]  # in order already, unless blocks of a run arrived out of turn
    order = [slices[run][at][-1] for run, at in merge_runs(slices)]
    yield from table.take(pa.array(order)).drop_columns(["run", "order_at"]).to_batches()


def capture_index(records: DataFrame) -> DataFrame:
    """The capture histories of all URLs: ``records`` without payloads, ordered by URL key, time and page.

    Every read partition sorts its own captures and stores them as a run.
    Key ranges then receive their slice of each run and merge them; ranges
    follow each other, so the whole table is in order. A URL with very many
    captures spreads over ranges by time. Null URLs and times come first.
    """
    slim = records.drop("payload").withColumns({"url_key": url_key(F.col("url")), "run": F.spark_partition_id(), "order_at": F.coalesce(F.unix_micros("captured_at"), F.lit(-(1 << 62)))})
    order = ["url_key", "order_at", "page_id"]
    runs = stored(slim.sortWithinPartitions(*order), "warc")
    ranges = max(int(records.sparkSession.conf.get("spark.sql.shuffle.partitions")), -(-runs.count() // MERGE_ROWS))
    return runs.repartitionByRange(ranges, *order).mapInArrow(_merge_partition, runs.drop("run", "order_at").schema)


def archive_pages(pages: DataFrame, path: str | None = None, min_bytes: int = 0) -> DataFrame:
    """Write ``pages`` as WARC archives, read them back, and return their capture index.

    Returns page_id, url, captured_at, record_type, refers_to,
    payload_bytes, payload_digest and url_key, one row per row of ``pages``.
    The digest of a whole record is that of the payload as read.
    """
    path = path or run_dir(pages.sparkSession, "archives")
    records = read_archives(pages.sparkSession, path, write_archives(pages, path, min_bytes))
    read = F.when(F.col("record_type") == "response", payload_digest(F.col("payload"))).otherwise(F.col("payload_digest"))
    size = F.when(F.col("record_type") == "response", F.octet_length("payload").cast("long")).otherwise(F.col("payload_bytes"))
    return capture_index(records.withColumns({"payload_digest": read, "payload_bytes": size}))
