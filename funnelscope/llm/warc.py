"""WARC archives of web pages with one gzip member for each record.

Spark writes the records as text files that are each one long gzip stream.
The normaliser inflates every such file once, front to back, and writes each
record as a member of its own, so that a record can be read without those
before it.  A sidecar index (Parquet) holds the offset and length of each
member; readers go through it and seek.

Archives are read and written by tasks through ``pyarrow.fs``, which opens
local and shared folders, HDFS and object stores.  A task writes to a new file
name, and the index names the files of the tasks that succeeded: what a lost
or repeated task leaves behind is never read.
"""

from __future__ import annotations

import gzip
import re
import uuid
from collections.abc import Iterator

import pandas as pd
import pyarrow.fs as fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

INDEX = "archive string, offset long, length long, record_type string, record_id string"
_END = "\r\n\r\n"
_HTTP = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8{_END}"


def _open(path: str) -> tuple[fs.FileSystem, str]:
    """The store that holds a path, and the path in it; Spark writes file:/x."""
    return fs.FileSystem.from_uri(re.sub("^file:/+", "file:///", path))


def base32_sha1(payload: Column) -> Column:
    """The SHA-1 of a binary or text column in upper-case base32."""
    digits, letters = "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"
    twenty_bits = [F.lpad(F.conv(F.substring(F.sha1(payload), i, 5), 16, 32), 4, "0")
                   for i in range(1, 41, 5)]
    return F.translate(F.concat(*twenty_bits), digits, letters)


def _records(pages: DataFrame, least_bytes: int, date: str) -> DataFrame:
    """One text per page: a response, or a revisit of the first equal payload."""
    pages = pages.select(F.col("page_id").cast("bigint").alias("page_id"), "url",
                         F.coalesce("html", F.lit("")).alias("html"))
    pages = pages.withColumn("digest", base32_sha1(F.col("html")))
    firsts = (pages.where(F.octet_length("html") >= least_bytes).groupBy("digest")
              .agg(F.min("page_id").alias("first"), F.count(F.lit(1)).alias("n"))
              .where("n > 1").select("digest", "first"))
    first = F.col("first")
    revisit = first.isNotNull() & (F.col("page_id").isNull() | (F.col("page_id") != first))
    block = F.when(revisit, F.lit(_HTTP)).otherwise(F.concat(F.lit(_HTTP), "html"))
    name = lambda page_id: F.concat(F.lit("<urn:page:"), F.coalesce(page_id.cast("string"), F.lit("")), F.lit(">"))
    line = lambda title, value: F.concat(F.lit(f"{title}: "), value, F.lit("\r\n"))
    address = F.regexp_replace(F.coalesce("url", F.lit("urn:page:unknown")), r"[\r\n]+", " ")
    return pages.join(firsts, "digest", "left").select(F.concat(
        F.lit("WARC/1.1\r\n"),
        line("WARC-Type", F.when(revisit, F.lit("revisit")).otherwise(F.lit("response"))),
        line("WARC-Record-ID", name(F.col("page_id"))),
        line("WARC-Date", F.lit(date)),
        line("WARC-Target-URI", address),
        line("WARC-Payload-Digest", F.concat(F.lit("sha1:"), "digest")),
        F.when(revisit, F.concat(
            line("WARC-Profile", F.lit("http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")),
            line("WARC-Refers-To", name(first)))).otherwise(F.lit("")),
        line("Content-Type", F.lit("application/http; msgtype=response")),
        line("Content-Length", F.octet_length(block).cast("string")),
        F.lit("\r\n"), block).alias("value"))


def _read_record(stream) -> tuple[bytes, dict[str, str], bytes] | None:
    """The next record's head as it stands, its fields, and its block."""
    head = []
    while (line := stream.readline()) not in (b"\r\n", b""):
        head.append(line)
    if not head:
        return None
    fields = dict(h.decode("utf-8", "replace").rstrip("\r\n").split(": ", 1) for h in head[1:])
    block = stream.read(int(fields["Content-Length"]))
    stream.readline(), stream.readline()
    return b"".join([*head, b"\r\n"]), fields, block


def normalise_archives(spark: SparkSession, source: str, target: str) -> DataFrame:
    """Rewrite every ``*.gz`` file of WARC records in the folder ``source`` to
    the new folder ``target``, each record as a gzip member, and return the
    index, which is stored there too.  Only one record is in memory at a time."""
    def rewrite(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for path in (path for batch in batches for path in batch["path"]):
            store, inner = _open(path)
            archive = f"{target}/archives/{uuid.uuid4().hex}.warc.gz"
            out_store, out_path = _open(archive)
            out_store.create_dir(out_path.rpartition("/")[0], recursive=True)
            rows, offset = [], 0
            with gzip.GzipFile(fileobj=store.open_input_stream(inner, compression=None)) as stream, \
                    out_store.open_output_stream(out_path, compression=None) as out:
                while record := _read_record(stream):
                    head, fields, block = record
                    member = gzip.compress(b"".join([head, block, _END.encode()]), 6, mtime=0)
                    out.write(member)
                    rows.append((archive, offset, len(member), fields["WARC-Type"], fields["WARC-Record-ID"]))
                    offset += len(member)
            yield pd.DataFrame(rows, columns=["archive", "offset", "length", "record_type", "record_id"])

    files = (spark.read.format("binaryFile").option("pathGlobFilter", "*.gz").load(source).select("path"))
    tasks = max(1, files.count())
    files.repartition(tasks).mapInPandas(rewrite, INDEX).write.parquet(f"{target}/index")
    return spark.read.parquet(f"{target}/index")


def write_archives(pages: DataFrame, folder: str, *, least_bytes: int = 0,
                   date: str = "2025-01-01T00:00:00Z") -> DataFrame:
    """Write a record for each row of ``pages`` (page_id, url, html) below the
    new folder ``folder`` and return the index of the finished archives.

    Of pages with equal html of at least ``least_bytes`` bytes, that with the
    smallest page_id is a response and the others are revisits of it.  A NULL
    html is empty.  Rows that repeat the smallest page_id are all responses; a
    row without page_id revisits any equal page that has one.  The long gzip
    streams stay in ``folder``/streams.
    """
    _records(pages, least_bytes, date).write.option("lineSep", _END).option(
        "compression", "gzip").text(f"{folder}/streams")
    return normalise_archives(pages.sparkSession, f"{folder}/streams", folder)


def read_archives(index: DataFrame) -> DataFrame:
    """(page_id, url, record_type, payload, payload_digest, refers_to) of the
    records in an index.  The payload of a revisit is NULL; its digest and
    refers_to lead to the page that holds it."""
    number = lambda name: int(name[10:-1]) if name and name[10:-1] else None

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        path, file = None, None
        for batch in batches:
            rows, size = [], 0
            for row in batch.sort_values(["archive", "offset"]).itertuples():
                if row.archive != path:
                    store, inner = _open(row.archive)
                    path, file = row.archive, store.open_input_file(inner)
                member = gzip.decompress(file.read_at(row.length, row.offset))
                head, _, block = member[:-4].partition(_END.encode())
                fields = dict(h.split(": ", 1) for h in head.decode().split("\r\n")[1:])
                revisit = fields["WARC-Type"] == "revisit"
                rows.append((number(fields["WARC-Record-ID"]), fields["WARC-Target-URI"], fields["WARC-Type"],
                             None if revisit else block.partition(_END.encode())[2],
                             fields["WARC-Payload-Digest"].removeprefix("sha1:"), number(fields.get("WARC-Refers-To"))))
                size += len(block)
                if size > 8_000_000:
                    yield pd.DataFrame(rows, columns=columns).astype(whole)
                    rows, size = [], 0
            yield pd.DataFrame(rows, columns=columns).astype(whole)

    columns = ["page_id", "url", "record_type", "payload", "payload_digest", "refers_to"]
    whole = {"page_id": "Int64", "refers_to": "Int64"}
    return index.mapInPandas(read, "page_id long, url string, record_type string, payload binary, "
                                   "payload_digest string, refers_to long")
