"""Read delivery archives: uncompressed tar files with a metadata file and a sequence file.

An archive is read once, front to back, and its records leave the task in batches
of bounded size, so neither archives nor their members need to fit in memory (one
metadata file does). Whether an archive is whole is known only at its end; a
broken one has a row that says so, and its other rows are then left out.
"""

from __future__ import annotations

import tarfile
from collections.abc import Iterable, Iterator
from itertools import count
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import DataFrame

from ..operators import storage
from .metadata_files import METADATA_COLUMNS, file_rows
from ..plans.profiles import SPECIMEN_REQUIRED

METADATA_MEMBER_SUFFIX = ".metadata.tsv"
SEQUENCE_MEMBER_SUFFIX = ".sequences.fasta"
BROKEN_ARCHIVE = "broken_archive"
#: Kinds of rows: a rejected archive, a metadata record, a sequence record.
ARCHIVE, METADATA, SEQUENCE = "archive", "metadata", "sequence"
#: Columns of an archive's rows. ``number`` counts the records of each kind from 1.
ROW_COLUMNS = ("path", "kind", "number", "reason", "header", "sequence_text", *METADATA_COLUMNS)
_BATCH_CHARS = 16 * 1024 * 1024
_BATCH_ROWS = 5000


def archive_members(stream: BinaryIO) -> Iterator[tuple[str, BinaryIO]]:
    """Name and content of every file of a tar archive; ``TarError`` if it is none, ends inside a member or holds junk."""
    size = stream.seek(0, 2)
    stream.seek(0)
    with tarfile.open(fileobj=stream, mode="r:") as archive:
        for member in archive:
            if member.offset_data + member.size > size:
                raise tarfile.ReadError(f"{member.name} is cut off")
            if member.isfile():
                yield member.name, archive.extractfile(member)
        stream.seek(min(archive.offset, size))
        if stream.read(tarfile.BLOCKSIZE).strip(b"\0"):
            raise tarfile.ReadError("no member starts where one should")


def fasta_records(lines: Iterable[bytes]) -> Iterator[tuple[str, str]]:
    """Header (without '>') and sequence text of every record; text before the first header is no record."""
    record: list[bytes] = []
    for line in lines:
        if line.startswith(b">"):
            if record:
                yield _decoded(record)
            record = [line[1:]]
        elif record:
            record.append(line)
    if record:
        yield _decoded(record)


def _decoded(record: list[bytes]) -> tuple[str, str]:
    return record[0].rstrip(b"\r\n").decode("utf-8", "replace"), b"".join(record[1:]).decode("utf-8", "replace")


def archive_rows(path: str, stream: BinaryIO) -> Iterator[tuple]:
    """Rows of ``ROW_COLUMNS`` of one archive; a rejected one ends with a row of kind ``archive`` and its reason."""
    no_values = [None] * len(METADATA_COLUMNS)
    metadata_numbers, sequence_numbers = count(1), count(1)
    try:
        for name, member in archive_members(stream):
            if name.endswith(METADATA_MEMBER_SUFFIX):
                text = member.read().decode("utf-8", "replace")
                for _, number, reason, *values in file_rows(path, text, METADATA_COLUMNS, SPECIMEN_REQUIRED):
                    if number is None:
                        yield path, ARCHIVE, None, reason, None, None, *no_values
                        return
                    yield path, METADATA, next(metadata_numbers), reason, None, None, *values
            elif name.endswith(SEQUENCE_MEMBER_SUFFIX):
                for header, sequence in fasta_records(member):
                    yield path, SEQUENCE, next(sequence_numbers), None, header, sequence, *no_values
    except tarfile.TarError:
        yield path, ARCHIVE, None, BROKEN_ARCHIVE, None, None, *no_values


def _bounded(rows: Iterable[tuple]) -> Iterator[list[tuple]]:
    """Lists of rows with some 16 million characters or 5,000 rows at most."""
    part, chars = [], 0
    for row in rows:
        part.append(row)
        chars += sum(len(v) for v in row if isinstance(v, str))
        if chars >= _BATCH_CHARS or len(part) >= _BATCH_ROWS:
            yield part
            part, chars = [], 0
    if part:
        yield part


def read_archives(archives: DataFrame) -> DataFrame:
    """The rows (``ROW_COLUMNS``) of all ``archives``: ``path`` names an archive, ``stored`` is where its file lies.

    Each archive is read by one task from storage that all executors share.
    """
    schema = pa.schema([(c, pa.int64() if c == "number" else pa.string()) for c in ROW_COLUMNS])

    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, stored in zip(*batch.columns, strict=True):
                with storage.open_read(stored.as_py()) as stream:
                    for part in _bounded(archive_rows(path.as_py(), stream)):
                        columns = zip(*part, strict=True)
                        yield pa.RecordBatch.from_arrays(
                            [pa.array(c, f.type) for c, f in zip(columns, schema, strict=True)], schema=schema)

    tasks = archives.sparkSession.sparkContext.defaultParallelism
    return archives.select("path", "stored").repartition(tasks, "path").mapInArrow(
        unpack, ", ".join(f"`{c}` {'bigint' if c == 'number' else 'string'}" for c in ROW_COLUMNS))
