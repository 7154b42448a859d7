"""Genome files and the similarity index of a curated genome catalog.

After curation (``plans.catalog``) a refresh gathers the selected genomes:
every directly selected accession and lineage representative becomes its own
genome file, while the segments of a segmented genome go together into one
file named after their assembly. The files feed a FracMinHash sketch index
(``operators.sketch``) used to find the nearest reference of a new genome.

Sequences arrive as a table ``(accession, sequence)`` of downloaded genomes.
Everything here is joins and aggregates over that table; the files are
written by one streaming task per file.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.text import replace_chars
from ..operators.sketch import (
    DEFAULT_K,
    DEFAULT_MARKER_SCALED,
    DEFAULT_SCALED,
    sketch_sequences,
    sketch_summary,
)
from ..session import checkpoint_root, fresh_subdir, read_table
from ..sinks.files import write_grouped_text_files
from ..sinks.files import write_id_list, write_tsv
from .catalog import (
    DEFAULT_CHUNK_SIZE,
    accession_taxon_map,
    curate_accession_list,
    segment_assembly_links,
    selected_accessions,
)

#: Extension of written genome files (nucleotide FASTA).
GENOME_EXT = ".fna"


def genome_file_members(catalog: DataFrame, reports: DataFrame, n: int = 1,
                        roots: DataFrame | None = None) -> DataFrame:
    """``(file_key, kind, accession)``: the genome file each needed accession goes into.

    Selected accessions (direct and representatives) are files of their own
    (``kind = 'accession'``); segments linked to an assembly go into the
    assembly's file (``kind = 'assembly'``).
    """
    single = selected_accessions(catalog, n, roots).select(
        F.col("accession").alias("file_key"), F.lit("accession").alias("kind"), "accession")
    grouped = segment_assembly_links(catalog, reports).select(
        F.col("assembly_accession").alias("file_key"), F.lit("assembly").alias("kind"), "accession")
    return single.unionByName(grouped).distinct()


def genome_sequences(genomes: DataFrame) -> DataFrame:
    """``(accession, sequence)`` with line breaks removed; all different sequences of an accession stay, empty ones go."""
    seq = replace_chars(F.col("sequence"), "\r\n", "")
    return genomes.filter(F.col("accession").isNotNull()).select("accession", seq.alias("sequence")) \
        .filter(F.length("sequence") > 0).distinct()


def catalog_genome_files(members: DataFrame, genomes: DataFrame) -> DataFrame:
    """One row per record of every genome file, in file, accession and sequence order when written.

    Columns: ``file_name`` (``<file_key>.fna``), ``file_key``, ``kind``,
    ``accession``, ``length`` and ``sequence``. An assembly's file holds the
    sequences downloaded under its own accession and those of its segments.
    Members without a downloaded sequence are left out (see ``missing_genomes``).
    """
    own = members.filter(F.col("kind") == "assembly").withColumn("accession", F.col("file_key"))
    joined = members.union(own.select(members.columns)).distinct().join(genome_sequences(genomes), "accession") \
        .dropDuplicates(["file_key", "sequence"])
    return joined.select(
        F.concat(F.col("file_key"), F.lit(GENOME_EXT)).alias("file_name"), "file_key", "kind", "accession",
        F.length("sequence").cast("long").alias("length"), "sequence")


def missing_genomes(members: DataFrame, genomes: DataFrame) -> DataFrame:
    """Members whose accession has no downloaded sequence."""
    have = genome_sequences(genomes).select("accession")
    return members.join(have, "accession", "left_anti").select("file_key", "kind", "accession")


def fasta_record(accession: str = "accession", sequence: str = "sequence") -> F.Column:
    """``>accession`` then the sequence on one line."""
    return F.concat(F.lit(">"), F.col(accession), F.lit("\n"), F.col(sequence), F.lit("\n"))


def write_genome_files(files: DataFrame, out_dir: str) -> DataFrame:
    """Write ``<out_dir>/<file_key>.fna`` per genome file, records in accession order; returns statuses."""
    rows = files.select("file_key", "accession", fasta_record().alias("record"))
    return write_grouped_text_files(rows, out_dir, "file_key", "record", ["accession", "record"], GENOME_EXT)


def genome_similarity_sketch(files: DataFrame, k: int = DEFAULT_K, scaled: int = DEFAULT_SCALED,
                             marker_scaled: int = DEFAULT_MARKER_SCALED) -> DataFrame:
    """Sketch index ``(genome_id, hash, is_marker)`` of every genome file, keyed by its file key."""
    return sketch_sequences(files.select(F.col("file_key").alias("genome_id"), "sequence"),
                            "genome_id", "sequence", k, scaled, marker_scaled)


def genome_sketch_summary(index: DataFrame) -> DataFrame:
    """Kept and marker hashes per genome of the index."""
    return sketch_summary(index)


@dataclass
class GenomeCatalogRefresh:
    """Everything one refresh of the genome catalog selects and gathers."""

    accession_list: DataFrame
    members: DataFrame
    genome_files: DataFrame
    missing: DataFrame
    taxon_map: DataFrame


def curate_genome_catalog(catalog: DataFrame, reports: DataFrame, genomes: DataFrame, n: int = 1,
                          lineage_roots: DataFrame | None = None,
                          chunk_size: int = DEFAULT_CHUNK_SIZE) -> GenomeCatalogRefresh:
    """One refresh: the chunked accession list, genome files, missing genomes and the taxon map.

    ``lineage_roots`` (a ``root`` column, see ``catalog.roots_of_lineages``)
    limits which lineage roots get representatives. Nothing runs until a
    result is evaluated or published.
    """
    members = genome_file_members(catalog, reports, n, lineage_roots)
    return GenomeCatalogRefresh(
        accession_list=curate_accession_list(catalog, n, chunk_size, lineage_roots),
        members=members,
        genome_files=catalog_genome_files(members, genomes),
        missing=missing_genomes(members, genomes),
        taxon_map=accession_taxon_map(catalog, reports, n, lineage_roots),
    )


def publish_genome_catalog(refresh: GenomeCatalogRefresh, out_dir: str) -> DataFrame:
    """Write a refresh below ``out_dir`` and return the genome file statuses.

    Layout: ``accessions/chunk=<n>/`` download lists in list order,
    ``genomes/<key>.fna`` genome files, ``genome_status/`` one status row per
    file (written once; the file list is made from it, so the files are
    written exactly once), ``genome_files/`` the sorted names of the written
    files, ``missing/`` members without a sequence and ``taxon_map/`` a headed
    TSV sorted by accession.
    """
    spark = refresh.genome_files.sparkSession
    out = out_dir.rstrip("/")
    write_id_list(refresh.accession_list, f"{out}/accessions", "accession", chunk_col="chunk", order_by=["pos"])
    write_genome_files(refresh.genome_files, f"{out}/genomes").write.mode("overwrite").parquet(f"{out}/genome_status")
    status = spark.read.parquet(f"{out}/genome_status")
    written = status.filter(F.col("status") == "written").select(F.concat("name", F.lit(GENOME_EXT)).alias("file"))
    write_id_list(written, f"{out}/genome_files", "file", order_by=["file"])
    refresh.missing.write.mode("overwrite").parquet(f"{out}/missing")
    write_tsv(refresh.taxon_map, f"{out}/taxon_map", order_by=["accession"], rename={"accession": "#accession"})
    return status


# --- jobs over a folder of tables -------------------------------------------

def _genome_files(spark: SparkSession, root: str) -> DataFrame:
    members = genome_file_members(read_table(spark, root, "catalog_entries"), read_table(spark, root, "genome_reports"))
    return catalog_genome_files(members, read_table(spark, root, "catalog_sequences"))


def catalog_genome_files_job(spark: SparkSession, root: str) -> DataFrame:
    """Write the genome files and return one row for each: its name, outcome and size."""
    return write_genome_files(_genome_files(spark, root), fresh_subdir(checkpoint_root(spark), "genomes")).checkpoint()


def genome_similarity_sketch_job(spark: SparkSession, root: str) -> DataFrame:
    return genome_similarity_sketch(_genome_files(spark, root))


def genome_sketch_summary_job(spark: SparkSession, root: str) -> DataFrame:
    return genome_sketch_summary(genome_similarity_sketch_job(spark, root))
