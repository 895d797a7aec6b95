"""Web archives: write pages as WARC records, read them back, and index the captures in order."""

from __future__ import annotations

import gzip
import io
import math
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from viewerlens.llm.scratch import few, written
from viewerlens.session import work_path

END = "\r\n\r\n"
RUN_ROWS = 2_000


def payload_digest(payload: Column) -> Column:
    """Bare upper-case base32 SHA-1 of a string's UTF-8 bytes: 40 bits make eight digits."""
    sha = F.sha1(payload.cast("binary"))
    parts = [F.lpad(F.conv(F.substring(sha, 1 + 10 * i, 10), 16, 32), 8, "0") for i in range(4)]
    return F.translate(F.concat(*parts), "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def write_archives(pages: DataFrame, path: str, least_bytes: int = 0) -> None:
    """Write one record per row of ``pages (page_id, url, captured_at, html)`` to gzipped WARC files in ``path``.

    Of records with equal payloads of at least ``least_bytes``, that with the smallest
    page_id is a response; the others are revisits, which refer to it and carry no
    payload. A null html is an empty payload, a null url an empty one. Where a page_id
    repeats, each row gets a record. Rows without a page_id get records without a page
    number, to which no revisit refers.
    """
    html = F.coalesce("html", F.lit(""))
    rows = pages.select(
        "page_id", F.regexp_replace(F.coalesce("url", F.lit("")), r"[\r\n]", "").alias("url"), "captured_at", html.alias("html"),
        F.octet_length(html).cast("long").alias("bytes"), payload_digest(html).alias("digest"))
    firsts = rows.where(F.col("bytes") >= least_bytes).groupBy("digest").agg(F.min("page_id").alias("first"), F.count("*").alias("n"))
    # Only repeated payloads need a look at the others, so the pages themselves aren't dealt out by digest.
    copies = (rows.select("page_id", "digest").join(firsts.where("n > 1"), "digest").where("first is not null and coalesce(page_id > first, true)")
              .select(F.col("page_id").alias("copy_id"), F.col("digest").alias("copy_digest"), "first").distinct())
    rows = rows.join(few(written(copies, "copies")), F.col("page_id").eqNullSafe(F.col("copy_id")) & (F.col("digest") == F.col("copy_digest")), "left")
    revisit = F.col("first").isNotNull()
    body = F.when(revisit, "").otherwise(F.col("html"))
    line = lambda name, value: F.concat(F.lit(f"{name}: "), value.cast("string"), F.lit("\r\n"))
    name = F.when(F.col("page_id").isNull(), F.concat(F.lit("<urn:uuid:"), F.expr("uuid()"), F.lit(">"))).otherwise(F.format_string("<urn:page:%d>", "page_id"))
    record = F.concat(
        F.lit("WARC/1.1\r\n"), line("WARC-Type", F.when(revisit, "revisit").otherwise("response")),
        line("WARC-Record-ID", name), line("WARC-Target-URI", F.col("url")),
        line("WARC-Date", F.date_format(F.to_utc_timestamp("captured_at", F.current_timezone()), "yyyy-MM-dd'T'HH:mm:ss'Z'")),
        line("WARC-Payload-Digest", F.concat(F.lit("sha1:"), "digest")), line("WARC-Payload-Length", F.col("bytes")),
        F.when(revisit, line("WARC-Refers-To", F.format_string("<urn:page:%d>", "first"))).otherwise(""),
        line("Content-Length", F.octet_length(body)), F.lit("\r\n"), body)
    # A record ends with two line ends, which the text writer adds as its separator.
    (record_rows(rows, record).write.option("lineSep", END).option("compression", "gzip").text(path))


def record_rows(rows: DataFrame, record: Column) -> DataFrame:
    return rows.select(record.alias("value")).hint("rebalance")


def parse_records(stream) -> Iterator[tuple[dict[str, str], bytes]]:
    """The headers and the block of each record of an uncompressed WARC stream."""
    while first := stream.readline():
        if not first.startswith(b"WARC/"):
            raise ValueError("not a WARC record")
        headers = {}
        while (line := stream.readline().rstrip(b"\r\n")):
            name, _, value = line.decode().partition(": ")
            headers[name] = value
        yield headers, stream.read(int(headers["Content-Length"]))
        if stream.read(4) != END.encode():
            raise ValueError("a record has another length than it says")


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """``(page_id, url, captured_at, payload_bytes, payload_digest, record_type, refers_to)`` of each record in ``path``.

    The page_id of a record without a page number is null. The digest of a response is computed from the payload read, and must equal the one on record.
    """
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import base64
        import hashlib
        number = lambda urn: int(urn[len("<urn:page:"):-1]) if urn.startswith("<urn:page:") else None
        for batch in batches:
            for content in batch.column("content"):
                rows = []
                with gzip.open(io.BytesIO(content.as_buffer())) as stream:
                    for head, block in parse_records(stream):
                        kind, digest, length = head["WARC-Type"], head["WARC-Payload-Digest"].removeprefix("sha1:"), int(head["WARC-Payload-Length"])
                        if kind == "response" and (digest, length) != (base64.b32encode(hashlib.sha1(block).digest()).decode(), len(block)):
                            raise ValueError(f"damaged record {head['WARC-Record-ID']}")
                        refers = head.get("WARC-Refers-To")
                        rows.append({"page_id": number(head["WARC-Record-ID"]), "url": head["WARC-Target-URI"], "captured_at": head["WARC-Date"],
                                     "payload_bytes": length, "payload_digest": digest, "record_type": kind, "refers_to": refers and number(refers)})
                if rows:
                    yield pa.RecordBatch.from_pylist(rows, schema)

    schema = pa.schema([("page_id", pa.int64()), ("url", pa.string()), ("captured_at", pa.string()), ("payload_bytes", pa.int64()),
                        ("payload_digest", pa.string()), ("record_type", pa.string()), ("refers_to", pa.int64())])
    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.gz").load(path).select("content")
    return files.mapInArrow(read, "page_id long, url string, captured_at string, payload_bytes long, payload_digest string, record_type string, refers_to long")


class LoserTree:
    """Merge k sorted iterators: each inner node keeps the loser of its match, so a step replays one path."""

    def __init__(self, runs: list[Iterator]):
        self.runs, self.k = runs, len(runs)
        self.heads = [next(r, None) for r in runs]
        self.losers = [-1] * max(1, self.k)
        winners = [-1] * self.k + list(range(self.k))
        for node in range(self.k - 1, 0, -1):
            a, b = winners[2 * node], winners[2 * node + 1]
            winners[node], self.losers[node] = (a, b) if self._before(a, b) else (b, a)
        self.winner = winners[1] if self.k > 1 else 0

    def _before(self, a: int, b: int) -> bool:
        x, y = self.heads[a], self.heads[b]
        return y is None or (x is not None and (x, a) <= (y, b))

    def __iter__(self) -> Iterator:
        while self.k and self.heads[self.winner] is not None:
            best = self.winner
            yield self.heads[best]
            self.heads[best] = next(self.runs[best], None)
            node = (best + self.k) // 2
            while node:
                if self._before(self.losers[node], best):
                    self.losers[node], best = best, self.losers[node]
                node //= 2
            self.winner = best


def url_key(url: Column) -> Column:
    """The host's labels from the last to the first, then the path, so that a site's captures are neighbours."""
    host = F.lower(F.regexp_extract(url, r"^[a-zA-Z]+://([^/?#:]*)", 1))
    rest = F.regexp_extract(url, r"^[a-zA-Z]+://[^/?#]*(.*)$", 1)
    return F.concat(F.array_join(F.reverse(F.split(host, r"\.")), ","), F.lit(")"), rest)


def capture_history(captures: DataFrame) -> DataFrame:
    """Put captures in global order of URL key, time and page_id.

    Captures are dealt into ranges of the whole order, which stay even when one URL
    has most of the captures. What reaches a range is sorted in runs of bounded length,
    and a loser tree merges the runs. The result gets ``url_key`` and ``sequence``,
    which orders all rows. A null page_id comes first; nulls in the order's other columns
    aren't allowed, and the archives' reader makes none.
    """
    order = ["url_key", "captured_at", "page_id", "record_type"]
    rows = captures.withColumn("url_key", url_key(F.col("url")))
    columns = [*order, *(c for c in rows.columns if c not in order)]
    ranged = rows.select(*columns).repartitionByRange(*order)

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part = TaskContext.get().partitionId() << 40
        runs = []
        for batch in batches:
            for start in range(0, len(batch), RUN_ROWS):
                rows = batch.slice(start, RUN_ROWS)
                runs.append(rows.take(pc.sort_indices(rows, [(c, "ascending") for c in order], null_placement="at_start")))
        heads = [zip(*([-math.inf if v is None else v for v in run.column(c).to_pylist()] for c in order), [k] * len(run), range(len(run))) for k, run in enumerate(runs)]
        places = [row[-2:] for row in LoserTree(heads)]
        if places:
            starts, at = [0], 0
            for run in runs:
                starts.append(at := at + len(run))
            table = pa.Table.from_batches(runs).take(pa.array([starts[k] + i for k, i in places]))
            table = table.append_column("sequence", pa.array(range(part, part + len(places)), pa.int64()))
            yield from table.combine_chunks().to_batches()

    return ranged.mapInArrow(merge, StructType([*ranged.schema, StructField("sequence", LongType())]))


def page_archive_query(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write all pages to archives, read these back, and return the ordered capture histories.

    The table has no capture times; a page's stands for its place in the crawl, one second for each page_id,
    and the start of the crawl where that is null.
    """
    pages = spark.read.parquet(f"{base_dir.rstrip('/')}/pages.parquet")
    path = work_path(spark, "archives")
    write_archives(pages.withColumn("captured_at", F.timestamp_seconds(F.lit(1_700_000_000) + F.coalesce("page_id", F.lit(0)))), path)
    history = capture_history(read_archives(spark, path))
    return history.select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url_key", "captured_at", "sequence")
