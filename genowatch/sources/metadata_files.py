"""Read whole delimited files, given as texts, whose headers differ in order and columns.

Fields may be quoted: a field that starts with a double quote runs to its closing
quote, a doubled quote inside it means one, and separators and line breaks in it
belong to the value. Records end with LF or CRLF; empty lines are skipped. Bad
files and bad records are told apart from good ones instead of failing the read.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ..functions.text import null_if_missing
from ..plans.profiles import SPECIMEN_REQUIRED
from ..session import checkpoint_root, fresh_subdir, read_table

#: The columns of a delivered metadata file.
METADATA_COLUMNS = (
    "strain", "virus", "gisaid_epi_isl", "genbank_accession", "date", "region", "country", "division", "location",
    "region_exposure", "country_exposure", "division_exposure", "segment", "length", "host", "age", "sex",
    "Nextstrain_clade", "pangolin_lineage", "GISAID_clade", "originating_lab", "submitting_lab", "authors", "url",
    "title", "date_submitted", "vendor")
OPEN_QUOTE, MISSING_COLUMN, TOO_MANY_FIELDS = "open_quote", "missing_column", "too_many_fields"
_BATCH_ROWS = 5000


def split_records(text: str, separator: str = "\t") -> list[list[str]] | None:
    """The records of a file as lists of fields, without empty lines; None if a quote stays open."""
    sep = re.escape(separator)
    field = re.compile(rf'(?:"((?:[^"]++|"")*+)")?([^{sep}\n]*+)({sep}|\n|\Z)')
    records: list[list[str]] = []
    record: list[str] = []
    at = 0
    while at < len(text) or record:
        found = field.match(text, at)
        quoted, plain, end = found.groups()
        if quoted is None and plain.startswith('"'):
            return None
        if end == "\n":
            plain = plain.removesuffix("\r")
        record.append(plain if quoted is None else quoted.replace('""', '"') + plain)
        at = found.end()
        if end != separator:
            if len(record) > 1 or record[0] or quoted is not None:
                records.append(record)
            record = []
    return records


def file_rows(path: str, text: str, columns: Sequence[str], required: Sequence[str]) -> Iterator[tuple]:
    """(path, record number, reason, values): one row without a number for a rejected file, else one per record."""
    records = split_records(text)
    header = records[0] if records else []
    missing = records is None or not set(required) <= set(header)
    if missing:
        yield (path, None, OPEN_QUOTE if records is None else MISSING_COLUMN, *[None] * len(columns))
        return
    places = [header.index(c) if c in header else len(header) for c in columns]
    for number, record in enumerate(records[1:], 1):
        yield (path, number, TOO_MANY_FIELDS if len(record) > len(header) else None, *[record[p] if p < len(record) else None for p in places])


def read_metadata_texts(files: DataFrame, columns: Sequence[str] = METADATA_COLUMNS, required: Sequence[str] = SPECIMEN_REQUIRED) -> DataFrame:
    """``file_path``, ``row_no``, ``reason`` (null for good records) and ``columns`` of all records of ``files`` (``file_path``, ``text``).

    A file without a required column or with an open quote gives one row without a number. Missing-value words are null.
    """
    names = ["file_path", "row_no", "reason", *columns]
    schema = StructType.fromDDL(", ".join(f"`{n}` {'bigint' if n == 'row_no' else 'string'}" for n in names))
    arrow = pa.schema([(n, pa.int64() if n == "row_no" else pa.string()) for n in names])

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, text in zip(*batch.columns, strict=True):
                rows = list(file_rows(path.as_py(), text.as_py() or "", columns, required))
                for start in range(0, len(rows), _BATCH_ROWS):
                    part = zip(*rows[start:start + _BATCH_ROWS], strict=True)
                    yield pa.RecordBatch.from_arrays([pa.array(values, f.type) for values, f in zip(part, arrow, strict=True)], schema=arrow)

    rows = files.select("file_path", "text").mapInArrow(read, schema)
    return rows.select("file_path", "row_no", "reason", *[null_if_missing(F.col(f"`{c}`")).alias(c) for c in columns])


def load_metadata_files(files: DataFrame, target: str) -> DataFrame:
    """Write good records to ``<target>/records`` and the others, with the reason, to ``<target>/quarantine``; return the good ones."""
    spark = files.sparkSession
    read_metadata_texts(files).withColumn("table", F.when(F.col("reason").isNull(), "records").otherwise("quarantine")) \
        .write.partitionBy("table").parquet(f"{target}/split")
    split = spark.read.parquet(f"{target}/split")
    split.filter(F.col("table") == "quarantine").drop("table").write.parquet(f"{target}/quarantine")
    split.filter(F.col("table") == "records").drop("table", "reason").write.parquet(f"{target}/records")
    return spark.read.parquet(f"{target}/records")


def load_metadata_files_job(spark: SparkSession, root: str) -> DataFrame:
    return load_metadata_files(read_table(spark, root, "metadata_files"), fresh_subdir(checkpoint_root(spark), "metadata-files"))
