"""WARC archives of web pages, written with an index and read through it.

Each record is a gzip member of its own, so a byte range of the file is a
readable record.  Tasks write one archive each under a name of their own and
return an index row per record: file, offset, length, URL and digest.  Readers
pick index rows, sort them by place and fetch neighbouring records in one
range read.
"""

from __future__ import annotations

import gzip
import uuid
from collections.abc import Iterator
from datetime import datetime, timezone

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardflow.llm.files import storage
from wardflow.llm.tables import read_table, saved
from wardflow.session import work_dir

INDEX = "path string, offset long, length long, page_id long, url string, digest string, record_type string"
RECORDS = "page_id long, url string, record_type string, digest string, payload_bytes long, refers_to long, payload binary"
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
# Records closer together than this come in one read, as long as the read stays below the second figure.
GAP_BYTES, READ_BYTES = 64 << 10, 8 << 20
# Records that start within one such stretch of a file are read by one task.
BLOCK_BYTES = 32 << 20


def record(kind: str, page: int | None, url: str | None, payload: bytes, digest: str, refers_to: int | None, date: str) -> bytes:
    """One WARC record as a gzip member.

    Its block is an HTTP response; a revisit names the record that holds the
    payload and keeps the HTTP header alone.
    """
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if kind == "revisit" else http + payload
    fields = [
        ("WARC-Type", kind),
        ("WARC-Record-ID", f"<urn:page:{'' if page is None else page}>"),
        ("WARC-Date", date),
        # Escaped, as a header line can hold neither line breaks nor other control characters.
        ("WARC-Target-URI", None if url is None else url.encode("unicode_escape").decode()),
        ("WARC-Payload-Digest", f"sha1:{digest}"),
        ("WARC-Refers-To", None if refers_to is None else f"<urn:page:{refers_to}>"),
        ("WARC-Profile", PROFILE if kind == "revisit" else None),
        ("Content-Type", "application/http; msgtype=response"),
        ("Content-Length", str(len(block))),
    ]
    head = "".join(f"{k}: {v}\r\n" for k, v in fields if v is not None)
    return gzip.compress(b"WARC/1.1\r\n" + head.encode() + b"\r\n" + block + b"\r\n\r\n", 1, mtime=0)


def header(lines: bytes) -> dict[str, str]:
    return dict(x.split(": ", 1) for x in lines.decode().split("\r\n")[1:])


def parsed(member: bytes) -> dict:
    """The fields of RECORDS from a record as written by `record`."""
    head, _, rest = gzip.decompress(member).partition(b"\r\n\r\n")
    if not head.startswith(b"WARC/1.1"):
        raise ValueError("not a WARC record")
    field = header(head)
    http, _, payload = rest[:int(field["Content-Length"])].partition(b"\r\n\r\n")
    number = lambda x: int(x[len("<urn:page:"):-1]) if x and x != "<urn:page:>" else None
    url = field.get("WARC-Target-URI")
    return {
        "page_id": number(field["WARC-Record-ID"]), "url": None if url is None else url.encode().decode("unicode_escape"),
        "record_type": field["WARC-Type"], "digest": field["WARC-Payload-Digest"].removeprefix("sha1:"),
        "payload_bytes": int(header(http)["Content-Length"]), "refers_to": number(field.get("WARC-Refers-To")), "payload": payload,
    }


def write_archives(
    spark: SparkSession, pages: DataFrame, folder: str, key: str = "page_id", url: str = "url", html: str = "html",
    revisit_from: int = 1000,
) -> DataFrame:
    """Writes every page as a record below `folder` and returns the index of all records.

    Of pages with equal payloads of at least `revisit_from` bytes, the one with
    the largest key is stored and the others refer to it.  A null payload
    counts as empty.  Rows that repeat a key are records of their own; a page
    without a key is always stored.  An empty table gives an empty index.
    """
    rows = pages.select(
        F.col(key).cast("long").alias("page_id"), F.col(url).cast("string").alias("url"),
        F.coalesce(F.col(html).cast("binary"), F.lit(b"")).alias("payload"))
    rows = rows.withColumn("digest", F.sha1("payload"))
    # Only payloads that repeat are joined back; the written table lets Spark split a frequent one.
    repeated = saved(spark, (
        rows.where(F.octet_length("payload") >= revisit_from).groupBy(F.col("digest").alias("same"))
        .agg(F.max("page_id").alias("stored"), F.count("*").alias("copies")).where("copies > 1").select("same", "stored")
    ), folder, "repeated")
    date = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        where, name = storage(f"{folder}/pages-{uuid.uuid4().hex}.warc.gz")
        out, offset = None, 0
        for batch in batches:
            if not batch.num_rows:
                continue
            out = out or where.open_output_stream(name, compression=None)
            index = []
            for page, link, payload, digest, stored in zip(*(batch.column(c) for c in ("page_id", "url", "payload", "digest", "stored")), strict=True):
                page, link, digest, stored = page.as_py(), link.as_py(), digest.as_py(), stored.as_py()
                refers_to = None if page is None or stored == page else stored
                kind = "response" if refers_to is None else "revisit"
                member = record(kind, page, link, payload.as_py(), digest, refers_to, date)
                out.write(member)
                index.append((f"{folder}/{name.rpartition('/')[2]}", offset, len(member), page, link, digest, kind))
                offset += len(member)
            kinds = [pa.string(), pa.int64(), pa.int64(), pa.int64(), pa.string(), pa.string(), pa.string()]
            names = ["path", "offset", "length", "page_id", "url", "digest", "record_type"]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*index, strict=True), kinds, strict=True)], names=names)
        if out:
            out.close()

    marked = rows.join(repeated, F.col("digest") == F.col("same"), "left").select("page_id", "url", "payload", "digest", "stored")
    return saved(spark, marked.mapInArrow(write, INDEX), folder, "index")


def read_records(index: DataFrame) -> DataFrame:
    """Fetches the records that the given index rows name.

    Index rows are dealt out by file and place; each task sorts its rows and
    joins neighbouring ranges into one read.
    """

    def fetch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema([
            ("page_id", pa.int64()), ("url", pa.string()), ("record_type", pa.string()), ("digest", pa.string()),
            ("payload_bytes", pa.int64()), ("refers_to", pa.int64()), ("payload", pa.binary())])
        for batch in batches:
            places = pa.Table.from_batches([batch]).sort_by([("path", "ascending"), ("offset", "ascending")])
            run: list[tuple[str, int, int]] = []
            for place in [*zip(*(c.to_pylist() for c in places.columns), strict=True), None]:
                if run and (place is None or place[0] != run[0][0] or place[1] - run[-1][1] - run[-1][2] > GAP_BYTES
                            or place[1] + place[2] - run[0][1] > READ_BYTES):
                    where, name = storage(run[0][0])
                    with where.open_input_file(name) as file:
                        data = file.read_at(run[-1][1] + run[-1][2] - run[0][1], run[0][1])
                    at = run[0][1]
                    yield pa.RecordBatch.from_pylist([parsed(data[o - at:o - at + n]) for _, o, n in run], schema=schema)
                    run = []
                if place is not None:
                    run.append(place)

    # Blocks keep the neighbours of one file together without giving a whole file to one task.
    # Index rows are tiny, so the number of tasks follows from what they name.
    total = index.agg(F.sum("length")).first()[0] or 0
    tasks = max(index.sparkSession.sparkContext.defaultParallelism, total // BLOCK_BYTES + 1)
    places = index.select("path", "offset", "length").repartition(tasks, "path", F.floor(F.col("offset") / BLOCK_BYTES))
    return places.mapInArrow(fetch, RECORDS)


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archives all pages, reads every record back and reports what each one holds or refers to."""
    index = write_archives(spark, read_table(spark, data_dir, "pages"), work_dir(spark, "warc"))
    return read_records(index).select("page_id", "payload_bytes", F.col("digest").alias("payload_digest"), "record_type", "refers_to")
