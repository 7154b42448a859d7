"""Watch the folder where delivery archives land and keep one entity per specimen.

Every arrival is copied to a backup first; archives are then read from there. An
entity has the metadata of the latest archive with metadata for it and the sequence
of the latest with a sequence for it, where archives order by modification time and
path. Both are maxima, so archives may arrive in any order and in any batches.
"""

from __future__ import annotations

import io
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from ..operators import storage
from ..operators.files import BLOCK_SIZE
from ..plans.profiles import DEFAULT, PARTNER, SPECIMEN_KEEP, SPECIMEN_RENAMES, SpecimenProfile
from ..plans.sequences import split_sequences
from ..session import checkpoint_root, fresh_subdir, read_table, stream_path
from ..sinks.bucketed import BucketedTable
from ..sinks.files import write_named_text_files
from ..sources.delivery_archives import ARCHIVE, METADATA, SEQUENCE, read_archives
from ..sources.metadata_files import METADATA_COLUMNS
from .ingest import ENTITY_KEY, accepted_column, delivery_metadata, run_tag

#: Columns of Spark's binary file source.
LANDING_SCHEMA = "path string, modificationTime timestamp, length long, content binary"
#: Files of a folder that one micro-batch takes.
FILES_PER_BATCH = 1000
_ORIGIN = "struct<modification_time: timestamp, path: string>"


def back_up(arrivals: DataFrame, root: str) -> DataFrame:
    """Copy arrived files below ``root``: ``path``, ``modification_time``, ``accepted``, ``tag`` and ``stored``, the copy.

    A file's bytes come from the column ``content`` if there is one, else from
    ``path``. ``tag`` names an arrival: its time and a hash of its path.
    """
    name = F.regexp_extract("path", r"([^/]*)$", 1)
    tag = F.concat(run_tag(F.col("modification_time")), F.lit("-"), F.substring(F.sha2("path", 256), 1, 12))
    rows = arrivals.withColumn("name", name).withColumn("tag", tag).select(
        "path", "modification_time", F.coalesce(accepted_column(), F.lit(False)).alias("accepted"), "tag",
        F.concat(F.lit(f"{root}/"), "tag", F.lit("/"), "name").alias("stored"),
        *[c for c in arrivals.columns if c == "content"])

    def copy(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            contents = batch.column("content") if "content" in batch.schema.names else [None] * len(batch)
            for path, stored, content in zip(batch.column("path"), batch.column("stored"), contents, strict=True):
                source = storage.open_read(path.as_py()) if content is None else io.BytesIO(content.as_py() or b"")
                with source, storage.AtomicWriter(stored.as_py()) as writer:
                    while block := source.read(BLOCK_SIZE):
                        writer.write(block)
            yield batch.select(["path", "modification_time", "accepted", "tag", "stored"])

    return rows.mapInArrow(copy, "path string, modification_time timestamp, accepted boolean, tag string, stored string")


def latest_sides(rows: DataFrame) -> DataFrame:
    """One row a specimen: the latest metadata and the origin of the latest sequence."""
    return rows.groupBy(ENTITY_KEY).agg(
        F.max_by("metadata", "metadata_from").alias("metadata"), F.max("metadata_from").alias("metadata_from"),
        F.max("sequence_from").alias("sequence_from"))


class ArchiveIngest:
    """Ingest of delivery archives into the tables below ``target``.

    ``backup/`` holds a copy of every arrival and ``fasta/<arrival>/`` a file for
    each specimen. Tables with a folder for each micro-batch are ``arrivals``,
    ``unpacked`` (all records), ``changes`` (specimens of each archive),
    ``sequences``, ``sets`` (one named set an archive), ``quarantine`` (rejected
    archives and records, with the reason) and ``fasta_status``. ``entities/`` is
    a bucketed table without the sequences, which are stored only once.

    A path counts once, also when it arrives again later. A micro-batch reads only
    what earlier ones stored, so it can be repeated after a failure. Restart with
    the same stream checkpoint, which numbers the micro-batches.
    """

    def __init__(self, spark: SparkSession, target: str, profile: SpecimenProfile = DEFAULT, buckets: int = 64):
        self.spark, self.target, self.profile = spark, target.rstrip("/"), profile
        renamed = [SPECIMEN_RENAMES.get(c, c) for c in METADATA_COLUMNS]
        kept = [c for c in renamed if c in SPECIMEN_KEEP and c != ENTITY_KEY
                and not (profile.island and c == "pango_lineage")]
        metadata = ", ".join(f"{c}: string" for c in [*kept, "age_bins"])
        schema = StructType.fromDDL(f"{ENTITY_KEY} string, metadata struct<{metadata}>, "
                                    f"metadata_from {_ORIGIN}, sequence_from {_ORIGIN}")
        self.entities = BucketedTable(spark, f"{self.target}/entities", schema, ENTITY_KEY, buckets)

    def _store(self, rows: DataFrame, table: str, batch: int) -> DataFrame:
        folder = f"{self.target}/{table}/batch={batch}"
        rows.write.mode("overwrite").parquet(folder)
        return self.spark.read.schema(rows.schema).parquet(folder)

    def table(self, name: str) -> DataFrame:
        """A table with all micro-batches' rows and the column ``batch``."""
        return self.spark.read.parquet(f"{self.target}/{name}")

    def process_batch(self, arrivals: DataFrame, batch: int) -> None:
        """Take the archives among ``arrivals``: ``path``, ``modification_time`` and, if at hand, ``content``."""
        arrived = self._store(back_up(arrivals, f"{self.target}/backup"), "arrivals", batch)
        earlier = self.table("arrivals").filter(F.col("batch") < batch).select("path")
        new = arrived.filter("accepted").groupBy("path").agg(
            F.min(F.struct("modification_time", "tag", "stored")).alias("first")).select("path", "first.*") \
            .join(earlier, "path", "left_anti")
        unpacked = self._store(read_archives(new), "unpacked", batch)
        rejected = unpacked.filter(F.col("kind") == ARCHIVE).select("path")
        good = unpacked.join(rejected, "path", "left_anti")
        self._store(unpacked.filter(F.col("kind") == ARCHIVE).unionByName(good.filter(F.col("reason").isNotNull()))
                    .select("path", F.col("number").alias("row_no"), "reason", *METADATA_COLUMNS), "quarantine", batch)
        good = good.filter(F.col("reason").isNull()).withColumnRenamed("path", "delivery_id")
        sequences = self._sequences(good, new, batch)
        changes = self._store(self._changes(good, sequences, new), "changes", batch)
        self._store(changes.join(new.select("path", "tag"), "path").select(
            F.concat("tag", F.lit("-set")).alias("set_id"), "path", ENTITY_KEY).distinct(), "sets", batch)
        self.entities.update(changes.drop("path"), latest_sides, batch)

    def _sequences(self, records: DataFrame, new: DataFrame, batch: int) -> DataFrame:
        """Store the sequence of each archive's specimens and write their FASTA files."""
        found = records.filter(F.col("kind") == SEQUENCE).select(
            "delivery_id", F.col("number").alias("record_no"), "header", "sequence_text")
        split = split_sequences(found, self.profile, per_delivery=True).filter(F.col("seq_id") != "")
        stored = self._store(split.select(F.col("seq_id").alias(ENTITY_KEY), F.col("delivery_id").alias("path"),
                                          "sequence", "fasta"), "sequences", batch)
        files = stored.join(new.select("path", "tag"), "path")
        self._store(write_named_text_files(files, f"{self.target}/fasta", ENTITY_KEY, "fasta", folder_col="tag"),
                    "fasta_status", batch)
        return stored

    def _changes(self, records: DataFrame, sequences: DataFrame, new: DataFrame) -> DataFrame:
        """The specimens of each archive, one row for metadata and one for a sequence."""
        raw = records.filter(F.col("kind") == METADATA).select(
            "delivery_id", F.col("number").alias("line_no"), *METADATA_COLUMNS)
        origin = F.struct("modification_time", "path")
        times = new.select("path", "modification_time")
        metadata = delivery_metadata(raw, self.profile).filter(F.col(ENTITY_KEY) != "") \
            .withColumnRenamed("delivery_id", "path").join(times, "path")
        fields = self.entities.schema["metadata"].dataType.names
        from_metadata = metadata.select("path", ENTITY_KEY, F.struct(*fields).alias("metadata"),
                                        origin.alias("metadata_from"))
        from_sequences = sequences.join(times, "path").select("path", ENTITY_KEY, origin.alias("sequence_from"))
        return from_metadata.unionByName(from_sequences, allowMissingColumns=True)

    def current_table(self) -> DataFrame:
        """All entities: cleansed metadata, ``sequence``, and the archives that both come from."""
        entities = self.entities.read().select(
            ENTITY_KEY, "metadata.*", F.col("metadata_from.path").alias("metadata_path"),
            F.col("sequence_from.path").alias("sequence_path"))
        sequences = self.table("sequences").select(ENTITY_KEY, F.col("path").alias("sequence_path"), "sequence")
        fields = self.entities.schema["metadata"].dataType.names
        return entities.join(sequences, [ENTITY_KEY, "sequence_path"], "left").select(
            ENTITY_KEY, *fields, "sequence", "metadata_path", "sequence_path")

    def _start(self, arrivals: DataFrame, checkpoint: str, available_now: bool) -> StreamingQuery:
        writer = arrivals.writeStream.foreachBatch(self.process_batch).option("checkpointLocation", checkpoint)
        return (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")).start()

    def watch_folder(self, folder: str, checkpoint: str, available_now: bool = False) -> StreamingQuery:
        """Start taking the files that land in ``folder`` or below.

        Only their names go through Spark; tasks copy the files themselves, so
        size does not matter. Empty files and names that start with '_' or '.'
        are not seen.
        """
        files = self.spark.readStream.format("binaryFile").schema(LANDING_SCHEMA) \
            .option("recursiveFileLookup", "true").option("maxFilesPerTrigger", FILES_PER_BATCH).load(folder)
        return self._start(files.select("path", F.col("modificationTime").alias("modification_time")), checkpoint, available_now)

    def watch_table(self, folder: str, name: str, schema: StructType, checkpoint: str, available_now: bool = False) -> StreamingQuery:
        """Start taking arrivals from the table ``<folder>/<name>.parquet``, whose rows hold whole files."""
        rows = self.spark.readStream.schema(schema).option("maxFilesPerTrigger", FILES_PER_BATCH).parquet(stream_path(folder, name))
        return self._start(rows.select("path", "modification_time", "content"), checkpoint, available_now)


def ingest_delivery_archives_job(spark: SparkSession, root: str) -> DataFrame:
    """The entities of all archives in ``delivery_archives``, with the partner lab's names."""
    work = fresh_subdir(checkpoint_root(spark), "archive-ingest")
    ingest = ArchiveIngest(spark, f"{work}/target", PARTNER)
    schema = read_table(spark, root, "delivery_archives").schema
    ingest.watch_table(root, "delivery_archives", schema, f"{work}/checkpoint", available_now=True).awaitTermination()
    return ingest.current_table()
