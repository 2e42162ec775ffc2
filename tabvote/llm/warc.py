"""Web archives: pages written as WARC records, and a Spark data source that reads them.

Writing stays in Spark, so archives can go wherever Spark writes.  Pages with
equal payloads are stored once: the others become revisit records, which name the
response that holds the payload.

Reading plans one partition for a large file or several small ones.  Filters on
record type and headers are handed to the source, which parses a record's headers
first and passes over the payloads of records that the filters reject.
"""

from __future__ import annotations

import gzip
import io
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import (DataSource, DataSourceReader, EqualTo, Filter, In, InputPartition, IsNotNull,
                                    StringContains, StringEndsWith, StringStartsWith)

from tabvote.llm.files import file_store
from tabvote.session import fresh_dir
from tabvote.sources.tables import read_table

PARTITION_BYTES = 64 << 20   # small files are read together up to this size
BATCH_BYTES = 8 << 20        # payloads handed to Spark at a time, about
_RECORD_END = "\r\n\r\n"
_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
# Columns that are headers of a record, by the header's name.
HEADERS = {"record_type": "warc-type", "record_id": "warc-record-id", "target_uri": "warc-target-uri", "date": "warc-date",
           "payload_digest": "warc-payload-digest", "refers_to": "warc-refers-to", "content_type": "content-type"}
_SCHEMA = ", ".join(f"{c} string" for c in HEADERS) + ", payload_length long, payload binary"


def base32_sha1(payload: Column) -> Column:
    """SHA-1 of a binary or string column in upper-case base 32."""
    digits = F.sha1(payload)
    parts = [F.lpad(F.conv(F.substring(digits, k, 10), 16, 32), 8, "0") for k in range(1, 41, 10)]
    return F.translate(F.concat(*parts), "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def _header(name: str, value: Column) -> Column:
    """A header line, or nothing for a null value."""
    return F.coalesce(F.concat(F.lit(f"{name}: "), value, F.lit("\r\n")), F.lit(""))


def write_warc(pages: DataFrame, folder: str, key: str = "page_id", url: str = "url", payload: str = "html",
               least_bytes: int = 0, compression: str = "gzip") -> None:
    """Writes one record for each row of ``pages`` to files under ``folder``, which must be new.

    ``compression`` is gzip or none; without it a reader can jump over payloads.

    Among equal payloads of at least ``least_bytes`` bytes the row with the largest key is a
    response and the others revisit it; rows that share that key are all responses, and so are
    rows without any key in their group.  A null payload is empty, a null address is left out.
    The record id is ``<urn:page:KEY>``.
    """
    body = F.coalesce(F.col(payload), F.lit(""))
    rows = pages.select(F.col(key).alias("key"), F.col(url).alias("url"), body.alias("body"), base32_sha1(body).alias("digest"))
    chosen = rows.where(F.octet_length("body") >= least_bytes).groupBy("digest").agg(F.max("key").alias("first"))
    revisit = F.coalesce(F.col("key") != F.col("first"), F.col("first").isNotNull())
    size = F.octet_length("body")
    http = F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "), size.cast("string"), F.lit(_RECORD_END))
    page_id = lambda c: F.concat(F.lit("<urn:page:"), c.cast("string"), F.lit(">"))
    address = F.replace(F.replace(F.col("url"), F.lit("\r"), F.lit("%0D")), F.lit("\n"), F.lit("%0A"))
    head = F.concat(
        F.lit("WARC/1.1\r\n"), _header("WARC-Type", F.when(revisit, "revisit").otherwise("response")),
        _header("WARC-Record-ID", F.coalesce(page_id(F.col("key")), F.concat(F.lit("<urn:uuid:"), F.uuid(), F.lit(">")))),
        _header("WARC-Target-URI", address),
        _header("WARC-Date", F.date_format(F.current_timestamp(), "yyyy-MM-dd'T'HH:mm:ss'Z'")),
        _header("WARC-Payload-Digest", F.concat(F.lit("sha1:"), F.col("digest"))),
        _header("WARC-Profile", F.when(revisit, _PROFILE)), _header("WARC-Refers-To", F.when(revisit, page_id(F.col("first")))),
        F.lit("Content-Type: application/http; msgtype=response\r\n"),
        _header("Content-Length", (F.octet_length(http) + F.when(revisit, 0).otherwise(size)).cast("string")), F.lit("\r\n"))
    record = F.concat(head, http, F.when(revisit, "").otherwise(F.col("body")))
    rows.join(chosen, "digest", "left").select(record.alias("value")).write.text(folder, compression=compression, lineSep=_RECORD_END)


def _passes(test: Filter, value: str | None) -> bool:
    if value is None:
        return False
    if isinstance(test, IsNotNull):
        return True
    if isinstance(test, In):
        return value in test.value
    return {EqualTo: value.__eq__, StringStartsWith: value.startswith, StringEndsWith: value.endswith,
            StringContains: value.__contains__}[type(test)](test.value)


def _headers(stream) -> dict[str, str]:
    """Header names in lower case, up to the empty line; raises ValueError where a file breaks off."""
    found = {}
    while (line := stream.readline()).strip(b"\r\n"):
        name, _, value = line.decode("utf-8", "replace").partition(":")
        found[name.strip().lower()] = value.strip()
    if not line:
        raise ValueError("the archive ends inside a record's headers")
    return found


class _Block:
    """The content of one record in a stream."""

    def __init__(self, stream, length: int, seek: bool):
        self.stream, self.left, self.seek = stream, length, seek

    def readline(self) -> bytes:
        line = self.stream.readline(self.left)
        self.left -= len(line)
        return line

    def read(self) -> bytes:
        data = self.stream.read(self.left)
        if len(data) < self.left:
            raise ValueError("the archive ends inside a record")
        self.left = 0
        return data

    def skip(self) -> None:
        """Passes over what was not read: without reading it, or in pieces where a file is compressed."""
        if self.seek:
            self.stream.seek(self.left, 1)
        while not self.seek and self.left:
            n = len(self.stream.read(min(self.left, 1 << 20)))
            self.left = self.left - n if n else 0


@dataclass
class _Files(InputPartition):
    paths: list[str]


class WarcReader(DataSourceReader):
    def __init__(self, path: str, payloads: bool):
        self.path, self.payloads, self.filters = path, payloads, []

    def pushFilters(self, filters: list[Filter]) -> Iterator[Filter]:
        for test in filters:
            kinds = (EqualTo, In, IsNotNull, StringStartsWith, StringEndsWith, StringContains)
            if isinstance(test, kinds) and test.attribute[0] in HEADERS:
                self.filters.append((HEADERS[test.attribute[0]], test))
            else:
                yield test

    def partitions(self) -> list[_Files]:
        store, top = file_store(self.path)
        found = store.get_file_info(fs.FileSelector(top, recursive=True)) if store.get_file_info(top).type == fs.FileType.Directory \
            else [store.get_file_info(top)]
        files = sorted((f.path, f.size) for f in found if f.is_file and f.base_name[0] not in "._")
        groups, room = [], 0
        for path, size in files:
            if size > room or not groups:
                groups.append(_Files([]))
                room = PARTITION_BYTES
            groups[-1].paths.append(path)
            room -= size
        return groups or [_Files([])]

    def _records(self, path: str) -> Iterator[list]:
        packed = path.endswith(".gz")
        with file_store(self.path)[0].open_input_file(path) as source:
            stream = io.BufferedReader(gzip.GzipFile(fileobj=source) if packed else source, 1 << 20)
            while line := stream.readline():
                if not line.strip():
                    continue   # the end of the record before
                if not line.startswith(b"WARC/"):
                    raise ValueError(f"no record where one should begin: {path}")
                headers = _headers(stream)
                block = _Block(stream, int(headers["content-length"]), not packed)
                if all(_passes(test, headers.get(name)) for name, test in self.filters):
                    row = [headers.get(name) for name in HEADERS.values()]
                    length = block.left
                    if headers.get("content-type", "").startswith("application/http") and block.readline():
                        length = block.left
                        inner = _headers(block)
                        length = int(inner.get("content-length", block.left))
                    stored = headers["warc-type"] != "revisit"
                    yield [*row, length, block.read() if stored and self.payloads else None]
                block.skip()

    def read(self, partition: _Files) -> Iterator[pa.RecordBatch]:
        types = [pa.string()] * len(HEADERS) + [pa.int64(), pa.binary()]
        names, rows, size = [*HEADERS, "payload_length", "payload"], [], 0

        def batch():
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names)

        for path in partition.paths:
            for row in self._records(path):
                rows.append(row)
                size += 200 + len(row[-1] or b"")
                if size > BATCH_BYTES:
                    yield batch()
                    rows, size = [], 0
        if rows:
            yield batch()


class WarcSource(DataSource):
    """``spark.read.format("warc").load(folder)``; the option ``payloads`` set to false reads headers only."""

    @classmethod
    def name(cls) -> str:
        return "warc"

    def schema(self) -> str:
        return _SCHEMA

    def reader(self, schema) -> WarcReader:
        return WarcReader(self.options["path"], self.options.get("payloads", "true").lower() != "false")


def read_warc(spark: SparkSession, path: str, payloads: bool = True) -> DataFrame:
    """The records under ``path``: header columns, ``payload_length`` and ``payload``, which is null for revisits.

    Handles plain and gzip files.  Filters on header columns reach the source once this has been called.
    """
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    spark.dataSource.register(WarcSource)
    return spark.read.format("warc").option("payloads", str(payloads).lower()).load(path)


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Size, digest and kind of every page's record, read back from the archives."""
    archive = fresh_dir(spark, "archives")
    write_warc(read_table(spark, folder, "pages"), archive)
    page = lambda c: F.regexp_extract(c, "^<urn:page:(-?[0-9]+)>$", 1).try_cast("long")
    return read_warc(spark, archive).select(
        page("record_id").alias("page_id"), F.coalesce(F.octet_length("payload"), "payload_length").cast("long").alias("payload_bytes"),
        F.coalesce(base32_sha1(F.col("payload")), F.substring_index("payload_digest", ":", -1)).alias("payload_digest"),
        "record_type", page("refers_to").alias("refers_to"))
