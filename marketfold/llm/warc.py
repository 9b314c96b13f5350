"""Web archives in which every record can be read by itself.

A WARC file that was compressed as one stream can only be read from its start.
``split_members`` inflates such a file once, writes every record again as a gzip
member of its own, and puts an index of the members' offsets beside the file.
Tasks then read any run of records, and a single record costs one seek.

Archives are written by tasks, under names that no other attempt uses.  Spark
commits a table of the finished files; what a lost attempt left behind is not in
it, and readers go by that table.  Folders are URIs that ``pyarrow.fs`` opens
(local or mounted paths, HDFS, object stores).
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
import re
import urllib.parse
import uuid
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketfold.llm.tables import open_folder, small_side

CHUNK = 1 << 20
FILES = "path string, records bigint, bytes bigint, complete boolean"
RECORDS = ("record_id string, url string, record_type string, refers_to string, payload_digest string, "
           "payload_bytes bigint, payload binary")
REVISIT = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def mark_copies(pages: DataFrame, min_bytes: int = 1000) -> DataFrame:
    """``pages`` (page_id, url, payload) with record_type, refers_to, payload_digest and payload_bytes.

    Of equal payloads of at least ``min_bytes`` bytes, that with the largest
    page_id is a response and the others revisit it.  Rows that share this id are
    all responses, null ids are smaller than any other, and where all ids are
    null all rows are responses.  A null payload is empty.
    """
    pages = pages.select("page_id", "url", F.coalesce("payload", F.lit(b"")).alias("payload"))
    pages = pages.select("*", F.sha1("payload").alias("payload_digest"), F.octet_length("payload").cast("bigint").alias("payload_bytes"))
    copied = (pages.where(F.col("payload_bytes") >= min_bytes).groupBy("payload_digest")
              .agg(F.max("page_id").alias("first_id"), F.count("*").alias("n")).where("n > 1").drop("n"))
    revisits = F.col("first_id").isNotNull() & ~F.col("page_id").eqNullSafe(F.col("first_id"))
    return (pages.join(small_side(copied, 80), "payload_digest", "left")
            .select(*pages.columns, F.when(revisits, "revisit").otherwise("response").alias("record_type"),
                    F.when(revisits, F.col("first_id")).alias("refers_to")))


def _head(fields: list[tuple[str, str | None]], first: str) -> bytes:
    return "\r\n".join([first, *(f"{k}: {v}" for k, v in fields if v is not None), "", ""]).encode()


def _record(row: dict, date: str) -> tuple[bytes, bytes]:
    """Headers and payload of one record; a revisit keeps the headers of the answer alone."""
    revisit = row["record_type"] == "revisit"
    http = _head([("Content-Type", "text/html; charset=utf-8"), ("Content-Length", str(row["payload_bytes"]))], "HTTP/1.1 200 OK")
    payload = b"" if revisit else row["payload"]
    url = row["url"] and urllib.parse.quote(row["url"], safe="".join(map(chr, range(0x21, 0x7F))))
    digest = base64.b32encode(bytes.fromhex(row["payload_digest"])).decode()
    head = _head([
        ("WARC-Type", row["record_type"]), ("WARC-Record-ID", f"<{row['record_id']}>"), ("WARC-Date", date), ("WARC-Target-URI", url or None),
        ("WARC-Payload-Digest", f"sha1:{digest}"), ("WARC-Refers-To", f"<{row['refers_to']}>" if revisit else None),
        ("WARC-Profile", REVISIT if revisit else None), ("Content-Type", "application/http; msgtype=response"),
        ("Content-Length", str(len(http) + len(payload)))], "WARC/1.1")
    return head + http, payload


def _committed(files: DataFrame, folder: str) -> DataFrame:
    table = f"{folder.rstrip('/')}/files-{uuid.uuid4().hex}"
    files.write.parquet(table)
    return files.sparkSession.read.schema(FILES).parquet(table)


def write_archives(records: DataFrame, folder: str, date: str, level: int = 6) -> DataFrame:
    """Write each partition of ``records`` as one WARC file, compressed as a single stream.

    ``records`` has the columns of ``RECORDS``; ids are URIs, and ``date`` is the
    time of capture.  Returns the files (``FILES``); an empty partition has none.
    Characters that a header can't hold are percent-encoded in ``url``.
    """
    def run(batches):
        target, packer, count = None, zlib.compressobj(level, zlib.DEFLATED, 31), 0
        for batch in batches:
            for row in batch.to_pylist():
                if target is None:
                    store, root = open_folder(folder)
                    path = f"part-{uuid.uuid4().hex}.warc.gz"
                    target = store.open_output_stream(f"{root}/{path}", compression=None)
                for piece in (*_record(row, date), b"\r\n\r\n"):
                    target.write(packer.compress(piece))
                count += 1
        if target is not None:
            target.write(packer.flush())
            size = target.tell()
            target.close()
            yield _rows(FILES_ARROW, [(f"{folder.rstrip('/')}/{path}", count, size, True)])

    columns = [c.split()[0] for c in RECORDS.split(", ")]
    return _committed(records.select(columns).mapInArrow(run, FILES), folder)


FILES_ARROW = pa.schema([("path", pa.string()), ("records", pa.int64()), ("bytes", pa.int64()), ("complete", pa.bool_())])
RANGES_ARROW = pa.schema([("path", pa.string()), ("start", pa.int64()), ("end", pa.int64())])
RECORDS_ARROW = pa.schema([*((c, pa.string()) for c in ("record_id", "url", "record_type", "refers_to", "payload_digest")),
                           ("payload_bytes", pa.int64()), ("payload", pa.binary())])


def _rows(schema: pa.Schema, rows: list[tuple]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], schema=schema)


def _next_head(stream) -> list[bytes]:
    """Header lines of the next record, without the empty lines around them; none at the end."""
    line = stream.readline()
    while line and not line.strip():
        line = stream.readline()
    lines = []
    while line.strip():
        lines.append(line)
        line = stream.readline()
    if lines and not line:
        raise EOFError("a record ends within its headers")
    return lines


def _fields(lines: list[bytes]) -> dict[str, str]:
    pairs = (line.decode("utf-8", "replace").partition(":") for line in lines[1:])
    return {k.strip().lower(): v.strip() for k, _, v in pairs}


def _split_file(path: str, folder: str, level: int) -> tuple:
    store, source = open_folder(path, create=False)
    out, root = open_folder(folder)
    name = f"{root}/{re.sub(r'(-[0-9a-f]{32})?([.]warc)?([.]gz)?$', '', source.rsplit('/', 1)[-1])}-{uuid.uuid4().hex}.warc.gz"
    count, complete = 0, True
    with (store.open_input_stream(source, compression=None) as packed, out.open_output_stream(name, compression=None) as target,
          out.open_output_stream(f"{name}.index", compression=None) as index):
        stream = io.BufferedReader(gzip.GzipFile(fileobj=packed), CHUNK)
        try:
            while lines := _next_head(stream):
                fields = _fields(lines)
                start, packer = target.tell(), zlib.compressobj(level, zlib.DEFLATED, 31)
                target.write(packer.compress(b"".join([*lines, b"\r\n"])))
                left = int(fields["content-length"])
                while left:
                    piece = stream.read(min(left, CHUNK))
                    if not piece:
                        raise EOFError("a record ends within its block")
                    target.write(packer.compress(piece))
                    left -= len(piece)
                target.write(packer.compress(b"\r\n\r\n") + packer.flush())
                entry = (start, target.tell() - start, fields.get("warc-type", ""), fields.get("warc-record-id", "").strip("<>"))
                index.write(("\t".join(map(str, entry)) + "\n").encode())
                count += 1
        except (EOFError, zlib.error, gzip.BadGzipFile, KeyError, ValueError):
            complete = False
        size = target.tell()
    return f"{folder.rstrip('/')}/{name.rsplit('/', 1)[-1]}", count, size, complete


def split_members(files: DataFrame, folder: str, level: int = 6) -> DataFrame:
    """Write every archive in ``files`` (path) again, each record as a gzip member of its own.

    A file is inflated once, as a stream; a task holds one chunk of it.  Beside
    ``X.warc.gz`` lies ``X.warc.gz.index`` with a line for each record: offset,
    compressed length, type and id, separated by tabs.  Returns the new files
    (``FILES``).  Where a file is cut off or damaged, its records up to that place
    are kept and ``complete`` is false.
    """
    def run(batches):
        for batch in batches:
            for path in batch.column(0).to_pylist():
                yield _rows(FILES_ARROW, [_split_file(path, folder, level)])

    paths = files.where("path is not null").select("path")
    return _committed(paths.repartition(max(paths.count(), 1)).mapInArrow(run, FILES), folder)


def read_index(path: str) -> list[tuple[int, int, str, str]]:
    """Offset, length, type and id of every record of a split archive."""
    store, source = open_folder(path, create=False)
    with store.open_input_stream(f"{source}.index", compression=None) as lines:
        found = [line.split("\t") for line in lines.read().decode().splitlines()]
    return [(int(start), int(size), kind, record_id) for start, size, kind, record_id in found]


def read_range(path: str, start: int, end: int) -> Iterator[tuple]:
    """The records (``RECORDS``) between two offsets of a split archive."""
    store, source = open_folder(path, create=False)
    with store.open_input_file(source) as file:
        file.seek(start)
        stream = io.BufferedReader(gzip.GzipFile(fileobj=io.BytesIO(file.read(end - start))), CHUNK)
    while lines := _next_head(stream):
        fields = _fields(lines)
        http, _, payload = stream.read(int(fields["content-length"])).partition(b"\r\n\r\n")
        if fields["warc-type"] == "revisit":
            digest, size, payload = base64.b32decode(fields["warc-payload-digest"].partition(":")[2]).hex(), None, None
        else:
            digest, size = hashlib.sha1(payload).hexdigest(), len(payload)
        if size is None:
            size = int(_fields(http.split(b"\r\n"))["content-length"])
        refers_to = fields.get("warc-refers-to")
        yield (fields["warc-record-id"].strip("<>"), fields.get("warc-target-uri"), fields["warc-type"],
               refers_to and refers_to.strip("<>"), digest, size, payload)


def read_records(files: DataFrame, range_bytes: int = 4 << 20) -> DataFrame:
    """All records (``RECORDS``) of split archives, dealt over tasks by their indexes.

    A revisit has no payload; its size and digest are those of the payload that it
    refers to.  Records of a task's range are in memory together, so a range ends
    once it has ``range_bytes`` compressed bytes.
    """
    def ranges(batches):
        for batch in batches:
            for path in batch.column(0).to_pylist():
                start, found = 0, []
                for offset, size, _, _ in read_index(path):
                    if offset + size - start >= range_bytes:
                        found.append((path, start, offset + size))
                        start = offset + size
                    last = offset + size
                if found and found[-1][2] != last or not found:
                    found.append((path, start, last))
                yield _rows(RANGES_ARROW, found)

    def run(batches):
        for batch in batches:
            for row in batch.to_pylist():
                held, size = [], 0
                for record in read_range(**row):
                    held.append(record)
                    size += len(record[-1] or b"")
                    if size > 8 * CHUNK:
                        yield _rows(RECORDS_ARROW, held)
                        held, size = [], 0
                if held:
                    yield _rows(RECORDS_ARROW, held)

    files = files.where("records > 0")
    n, size = files.agg(F.count("*"), F.coalesce(F.sum("bytes"), F.lit(0))).first()
    tasks = max(files.sparkSession.sparkContext.defaultParallelism, size // (8 * range_bytes))
    found = files.select("path").repartition(max(n, 1)).mapInArrow(ranges, "path string, start bigint, end bigint")
    return found.repartition(tasks).mapInArrow(run, RECORDS)


def archive_pages(spark: SparkSession, pages: DataFrame, folder: str, date: str) -> DataFrame:
    """Archive ``pages`` (page_id, url, html) under ``folder`` and return the files, split by record.

    Copies of a page are stored once, see ``mark_copies``.
    """
    uri = lambda c: F.concat(F.lit("urn:page:"), F.coalesce(F.col(c).cast("string"), F.lit("")))
    pages = pages.select("page_id", "url", F.col("html").cast("binary").alias("payload"))
    marked = mark_copies(pages).withColumn("record_id", uri("page_id")).withColumn(
        "refers_to", F.when(F.col("refers_to").isNotNull(), uri("refers_to")))
    return split_members(write_archives(marked, f"{folder}/single-stream", date), f"{folder}/by-record")


def page_of(record: str) -> F.Column:
    """The page_id in a column of record ids."""
    return F.expr(f"try_cast(substring({record}, 10) as bigint)")
