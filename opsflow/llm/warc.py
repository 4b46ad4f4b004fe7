"""Web archives: write pages as WARC 1.1 records and read archives back as a Spark data source.

Writing is a plain Spark text write, so it commits like any table and reaches any storage Spark does. A payload that
several pages share is stored once; the other pages get revisit records that refer to it.

Reading is the data source ``warc`` (:class:`WarcDataSource`): one partition for each group of files, filters on the
record type and other headers pushed into the reader, which parses headers first and steps over the blocks of records
that no filter lets through. Archives compressed with gzip, as a whole or record by record, read like plain ones.
"""

from __future__ import annotations

import gzip
import io
from collections.abc import Iterator, Sequence

import pyarrow as pa
import pyarrow.fs as pafs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSource, DataSourceReader, EqualTo, Filter, In, InputPartition, IsNotNull

EOL = "\r\n"
_HTTP = f"HTTP/1.1 200 OK{EOL}Content-Type: text/html; charset=utf-8{EOL}{EOL}"
_SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
#: Column of the data source and the header that fills it.
HEADERS = {"record_type": "WARC-Type", "record_id": "WARC-Record-ID", "target_uri": "WARC-Target-URI",
           "payload_digest": "WARC-Payload-Digest", "refers_to": "WARC-Refers-To"}
SCHEMA = ", ".join(f"{c} string" for c in HEADERS) + ", payload_length long, payload binary"
#: Bytes of archive files read by one task, unless a single file is larger.
PARTITION_BYTES = 128 << 20
_BATCH_BYTES = 8 << 20
#: About what a record takes besides its payload.
_HEADER_BYTES = 500


def sha1_base32(text: Column) -> Column:
    """Upper-case base32 SHA-1 of a text's UTF-8 bytes."""
    digits = F.sha1(text.cast("binary"))
    groups = [F.lpad(F.conv(F.substring(digits, at, 10), 16, 32), 8, "0") for at in range(1, 41, 10)]
    return F.translate(F.concat(*groups), "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def write_pages(pages: DataFrame, path: str, page_id: str = "page_id", url: str = "url", html: str = "html",
                min_shared_bytes: int = 0, file_bytes: int = 256 << 20, compression: str = "none") -> None:
    """Write one record for each row of ``pages`` to new files below ``path``, with ``compression`` "gzip" compressed ones.

    A file ends after as many records as take about ``file_bytes`` bytes at the average size of a page.

    Of the pages with equal payloads of at least ``min_shared_bytes`` bytes, the one with the largest id is the response
    (each of its rows, if it is repeated) and the others revisit it. A null text is an empty payload, a page without url
    has no target header, and a page without id is only a response when no page with an id shares its payload.
    """
    page = pages.select(F.col(page_id).cast("string").alias("id"), F.col(page_id).alias("rank"),
                        F.regexp_replace(url, "[\r\n]+", " ").alias("url"), F.coalesce(html, F.lit("")).alias("html"))
    page = page.withColumn("digest", sha1_base32(F.col("html"))).withColumn("size", F.octet_length("html"))
    shared = page.groupBy("digest").agg(F.max("rank").alias("keeper"))
    page = page.join(shared, "digest")
    revisit = (F.col("size") >= min_shared_bytes) & ~F.col("rank").eqNullSafe(F.col("keeper"))
    block = F.when(revisit, F.lit(_HTTP)).otherwise(F.concat(F.lit(_HTTP), "html"))
    header = [("WARC-Type", F.when(revisit, "revisit").otherwise("response")),
              ("WARC-Record-ID", _record_id(F.coalesce("id", F.lit("")))), ("WARC-Target-URI", F.col("url")),
              ("WARC-Date", F.date_format(F.current_timestamp(), "yyyy-MM-dd'T'HH:mm:ss'Z'")),
              ("WARC-Payload-Digest", F.concat(F.lit("sha1:"), "digest")),
              ("WARC-Profile", F.when(revisit, _SAME_PAYLOAD)),
              ("WARC-Refers-To", F.when(revisit, _record_id(F.col("keeper").cast("string")))),
              ("X-Payload-Length", F.col("size").cast("string")),
              ("Content-Type", F.lit("application/http; msgtype=response")),
              ("Content-Length", F.octet_length(block).cast("string"))]
    lines = [F.when(value.isNotNull(), F.concat(F.lit(f"{name}: "), value, F.lit(EOL))).otherwise("")
             for name, value in header]
    record = F.concat(F.lit(f"WARC/1.1{EOL}"), *lines, F.lit(EOL), block)
    average = pages.agg(F.avg(F.coalesce(F.octet_length(html), F.lit(0)))).first()[0] or 0
    page.select(record.alias("value")).write.option("lineSep", EOL + EOL).option("compression", compression).option(
        "maxRecordsPerFile", max(int(file_bytes / (average + _HEADER_BYTES)), 1)).text(path)


def _record_id(page_id: Column) -> Column:
    return F.concat(F.lit("<urn:page:"), page_id, F.lit(">"))


def page_of(record_id: Column) -> Column:
    """The page id inside a record id that :func:`write_pages` made."""
    return F.nullif(F.regexp_extract(record_id, "^<urn:page:(.*)>$", 1), F.lit(""))


def read_archives(spark: SparkSession, path: str, payload: bool = True) -> DataFrame:
    """Records of all archives below ``path``; without ``payload`` that column is null and no block is decoded."""
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    spark.dataSource.register(WarcDataSource)
    return spark.read.format("warc").option("payload", str(payload).lower()).load(path)


class Files(InputPartition):
    """Archive files that one task reads."""

    def __init__(self, paths: Sequence[str]):
        self.paths = list(paths)


class WarcDataSource(DataSource):
    """``spark.read.format("warc").load(folder)``; any storage that pyarrow opens by its address."""

    @classmethod
    def name(cls) -> str:
        return "warc"

    def schema(self) -> str:
        return SCHEMA

    def reader(self, schema) -> DataSourceReader:
        return WarcReader(self.options)


class WarcReader(DataSourceReader):
    def __init__(self, options):
        self.path = options["path"]
        self.payload = options.get("payload", "true") == "true"
        self.wanted: dict[str, set] = {}

    def pushFilters(self, filters: list[Filter]) -> Iterator[Filter]:
        """Take over equality and membership tests on header columns; leave the rest to Spark."""
        for f in filters:
            column = f.attribute[0] if hasattr(f, "attribute") else None
            if column in HEADERS and isinstance(f, EqualTo | In):
                values = {f.value} if isinstance(f, EqualTo) else set(f.value)
                self.wanted[column] = self.wanted.get(column, values) & values
            elif not (isinstance(f, IsNotNull) and column == "record_type"):
                yield f

    def partitions(self) -> list[InputPartition]:
        store, folder = pafs.FileSystem.from_uri(self.path)
        files = [f for f in store.get_file_info(pafs.FileSelector(folder, recursive=True))
                 if f.type == pafs.FileType.File and f.size and not f.base_name.startswith(("_", "."))]
        groups, size = [[]], 0
        for f in sorted(files, key=lambda f: f.path):
            if groups[-1] and size + f.size > PARTITION_BYTES:
                groups.append([])
                size = 0
            groups[-1].append(f.path)
            size += f.size
        return [Files(g) for g in groups]

    def read(self, partition: Files) -> Iterator[pa.RecordBatch]:
        store, _ = pafs.FileSystem.from_uri(self.path)
        rows, size = [], 0
        for path in partition.paths:
            with store.open_input_file(path) as raw:
                for row in self._records(_plain(raw)):
                    rows.append(row)
                    size += len(row[-1] or b"") + 200
                    if size >= _BATCH_BYTES:
                        yield _batch(rows)
                        rows, size = [], 0
        if rows:
            yield _batch(rows)

    def _records(self, file: io.BufferedReader) -> Iterator[tuple]:
        while line := file.readline():
            if not line.strip():
                continue
            if not line.startswith(b"WARC/"):
                raise ValueError(f"no archive record starts with {line[:40]!r}")
            header = _fields(file)
            length = int(header["content-length"])
            row = [header.get(name.lower()) for name in HEADERS.values()]
            if any(row[list(HEADERS).index(c)] not in values for c, values in self.wanted.items()):
                file.seek(length, io.SEEK_CUR)
                continue
            known = header.get("x-payload-length")
            payload = None
            if self.payload and row[0] != "revisit":
                block = file.read(length)
                payload = block[block.index(b"\r\n\r\n") + 4:] if block.startswith(b"HTTP/") else block
                known = len(payload)
            else:
                file.seek(length, io.SEEK_CUR)
            yield (*row, None if known is None else int(known), payload)


def _plain(raw) -> io.BufferedReader:
    """The file's bytes as they were before compression, if any."""
    file = io.BufferedReader(raw, 1 << 20)
    return io.BufferedReader(gzip.GzipFile(fileobj=file), 1 << 20) if file.peek(2)[:2] == b"\x1f\x8b" else file


def _fields(file: io.BufferedReader) -> dict[str, str]:
    """Header lines up to the blank line, by lower-case name."""
    fields = {}
    while (line := file.readline()).strip():
        name, _, value = line.decode("utf-8").partition(":")
        fields[name.strip().lower()] = value.strip()
    return fields


def _batch(rows: list[tuple]) -> pa.RecordBatch:
    types = [pa.string()] * len(HEADERS) + [pa.int64(), pa.binary()]
    names = [*HEADERS, "payload_length", "payload"]
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows, strict=True), types, strict=True)], names)
