"""Write web pages to WARC archives, give every record its own gzip member, and read records by offset.

Archives are first written as one gzip stream per file. The normaliser inflates
such a stream once, compresses every record again as a member of its own and
writes a sidecar index of record offsets, so that single records can be read.

Of pages with equal payloads, the one with the largest ``page_id`` is stored as
a response and the others as revisits of it; pages that share this largest id
are all responses. Null pages have an empty payload, and a page without an id
comes before all others.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import json
import uuid
import zlib
from collections.abc import Iterator
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from genowatch.operators import storage
from genowatch.session import checkpoint_root, fresh_subdir, read_table, remove_own_folder

#: Smaller payloads are always stored, even if they repeat.
LEAST_REVISITED_BYTES = 0
#: An archive is closed once it holds this much uncompressed data.
ARCHIVE_BYTES = 256 << 20
_BATCH_BYTES = 16 << 20
_CHUNK = 1 << 20
_RECORD_URN = "urn:page:"
RECORD_SCHEMA = "page_id bigint, url string, record_type string, payload_bytes bigint, payload_digest string, refers_to bigint, payload binary"


def _urn(page_id: int | None) -> str:
    return f"<{_RECORD_URN}{'' if page_id is None else page_id}>"


def _page_of(urn: str) -> int | None:
    number = urn.strip("<>").removeprefix(_RECORD_URN)
    return int(number) if number else None


def warc_record(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None, revisit: bool, date: str = "1970-01-01T00:00:00Z") -> bytes:
    """A response record with its payload, or a revisit record with the HTTP header alone."""
    digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
    block = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode() + (b"" if revisit else payload)
    head = ["WARC/1.1", f"WARC-Type: {'revisit' if revisit else 'response'}", f"WARC-Record-ID: {_urn(page_id)}", f"WARC-Date: {date}", f"WARC-Payload-Digest: sha1:{digest}"]
    if url is not None:
        head.append(f"WARC-Target-URI: {quote(url, safe=':/?#[]@!$&()*+,;=%~')}")
    if revisit:
        head += [f"WARC-Refers-To: {_urn(refers_to)}", "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"]
    head += ["Content-Type: application/http; msgtype=response", f"Content-Length: {len(block)}", "", ""]
    return "\r\n".join(head).encode() + block + b"\r\n\r\n"


def _marked_pages(pages: DataFrame, folder: str) -> DataFrame:
    """Pages with the id of the response that has their payload."""
    pages = pages.select("page_id", "url", F.coalesce("html", F.lit("")).alias("html")).withColumn("digest", F.unhex(F.sha1("html")))
    responses = pages.groupBy("digest").agg(F.max("page_id").alias("response_id"))
    responses.write.parquet(f"{folder}/responses")
    stored = pages.sparkSession.read.parquet(f"{folder}/responses")
    revisit = ~F.col("page_id").eqNullSafe(F.col("response_id")) & (F.octet_length("html") >= LEAST_REVISITED_BYTES)
    return pages.join(stored, "digest").select("page_id", "url", "html", F.when(revisit, F.col("response_id")).alias("refers_to"), revisit.alias("revisit"))


def write_archives(pages: DataFrame, folder: str) -> DataFrame:
    """Write pages (page_id, url, html) as archives of one gzip stream each; returns their ``path``s."""

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        out, size, packer = None, 0, None
        for batch in batches:
            for page_id, url, html, refers_to, revisit in zip(*(column.to_pylist() for column in batch.columns), strict=True):
                if out is None:
                    out, size, packer = storage.AtomicWriter(f"{folder}/whole/{uuid.uuid4().hex}.warc.gz"), 0, zlib.compressobj(6, zlib.DEFLATED, 31)
                record = warc_record(page_id, url, html.encode(), refers_to, revisit)
                out.write(packer.compress(record))
                size += len(record)
                if size >= ARCHIVE_BYTES:
                    yield _closed(out, packer)
                    out = None
        if out is not None:
            yield _closed(out, packer)

    _marked_pages(pages, folder).mapInArrow(write, "path string").write.parquet(f"{folder}/whole-list")
    return pages.sparkSession.read.parquet(f"{folder}/whole-list")


def _closed(out: storage.AtomicWriter, packer) -> pa.RecordBatch:
    out.write(packer.flush())
    out.commit()
    return pa.RecordBatch.from_pydict({"path": [out.target]})


def _header(stream) -> tuple[bytes, dict[str, str]]:
    """The raw header of the next record, or of an HTTP message, and its fields."""
    raw, fields = b"", {}
    while line := stream.readline():
        raw += line
        if line == b"\r\n":
            break
        name, _, value = line.decode().partition(":")
        fields[name.lower()] = value.strip()
    return raw, fields


def normalise_archive(source: str, target: str) -> int:
    """Rewrite an archive with one gzip member per record and an index beside it; returns the number of records."""
    index, offset = [], 0
    with storage.open_read(source) as packed, gzip.open(packed) as stream, storage.AtomicWriter(target) as out:
        while True:
            head, fields = _header(stream)
            if not head:
                break
            packer = zlib.compressobj(6, zlib.DEFLATED, 31)
            out.write(packer.compress(head))
            left = int(fields["content-length"]) + 4
            while left:
                part = stream.read(min(left, _CHUNK))
                if not part:
                    raise ValueError(f"{source} ends inside a record")
                out.write(packer.compress(part))
                left -= len(part)
            out.write(packer.flush())
            index.append({"offset": offset, "length": out.bytes_written - offset, "record": fields["warc-record-id"]})
            offset = out.bytes_written
    with storage.AtomicWriter(f"{target}.index") as out:
        out.write("".join(json.dumps(entry) + "\n" for entry in index))
    return len(index)


def _spread(paths: DataFrame) -> DataFrame:
    return paths.repartition(int(paths.sparkSession.conf.get("spark.sql.shuffle.partitions")))


def normalise_archives(archives: DataFrame, folder: str) -> DataFrame:
    """Normalise the archives at ``path`` into ``folder``; returns the new ``path``s and their ``records``."""

    def normalise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for source in batch.column(0).to_pylist():
                target = f"{folder}/records/{source.rpartition('/')[2]}"
                yield pa.RecordBatch.from_pydict({"path": [target], "records": [normalise_archive(source, target)]})

    _spread(archives.select("path")).mapInArrow(normalise, "path string, records bigint").write.parquet(f"{folder}/record-list")
    return archives.sparkSession.read.parquet(f"{folder}/record-list")


def read_record(member: bytes, with_payload: bool = True) -> dict:
    """The fields of a record from its gzip member. Sizes and digests of revisits come from their headers."""
    data = gzip.decompress(member)
    head, _, block = data.partition(b"\r\n\r\n")
    fields = dict(line.decode().partition(": ")[::2] for line in head.split(b"\r\n")[1:])
    http, _, payload = block[:-4].partition(b"\r\n\r\n")
    revisit = fields["WARC-Type"] == "revisit"
    size = int(http.rpartition(b"Content-Length: ")[2]) if revisit else len(payload)
    digest = fields["WARC-Payload-Digest"].removeprefix("sha1:") if revisit else base64.b32encode(hashlib.sha1(payload).digest()).decode()
    return {"page_id": _page_of(fields["WARC-Record-ID"]), "url": fields.get("WARC-Target-URI"), "record_type": fields["WARC-Type"], "payload_bytes": size, "payload_digest": digest,
            "refers_to": _page_of(fields["WARC-Refers-To"]) if revisit else None, "payload": payload if with_payload and not revisit else None}


def read_archives(archives: DataFrame, with_payload: bool = True) -> DataFrame:
    """All records of normalised archives, each read at its offset in the index."""
    schema = pa.schema([("page_id", pa.int64()), ("url", pa.string()), ("record_type", pa.string()), ("payload_bytes", pa.int64()), ("payload_digest", pa.string()), ("refers_to", pa.int64()), ("payload", pa.binary())])

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path in batch.column(0).to_pylist():
                rows, size = [], 0
                with storage.open_read(f"{path}.index") as index, storage.open_read(path) as archive:
                    for entry in map(json.loads, index.read().splitlines()):
                        archive.seek(entry["offset"])
                        rows.append(read_record(archive.read(entry["length"]), with_payload))
                        size += entry["length"]
                        if size >= _BATCH_BYTES:
                            yield pa.RecordBatch.from_pylist(rows, schema=schema)
                            rows, size = [], 0
                yield pa.RecordBatch.from_pylist(rows, schema=schema)

    return _spread(archives.select("path")).mapInArrow(read, RECORD_SCHEMA)


def archive_pages(pages: DataFrame, folder: str) -> DataFrame:
    """Write pages to archives below the new folder ``folder``, normalise them and drop the first form; returns the archives."""
    archives = normalise_archives(write_archives(pages, folder), folder)
    remove_own_folder(pages.sparkSession, f"{folder}/whole")
    return archives


def page_archive_job(spark: SparkSession, folder: str) -> DataFrame:
    """Archive all pages in the session's shared folder and return what the archives say of each page."""
    archives = archive_pages(read_table(spark, folder, "pages"), fresh_subdir(checkpoint_root(spark), "warc"))
    return read_archives(archives, with_payload=False).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
