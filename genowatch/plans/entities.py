"""Entity tables: assembly pointers, set membership and keyed upserts.

An upload of per-specimen assembly files becomes an entity table that points
each specimen to its file, tagged with the upload set, and a membership table
that groups the upload's specimens under a dated set name. Both start from a
file listing ``(name, ...)``; the sample name is the file name up to the first
match of a delimiter pattern or of the literal text ``.fasta``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..operators.joins import upsert_entities
from ..operators.ordering import keep_first
from ..sinks.exchange import kept_and_written, write_entity_table

FASTA_EXT = ".fasta"


def sample_from_filename(name, delimiter: str = "_") -> F.Column:
    """File name up to the first match of ``delimiter`` (a pattern) or of the literal '.fasta'.

    The delimiter '.fasta' itself is matched literally, so it never cuts at
    '_fasta' or similar look-alikes.
    """
    literal_ext = r"\.fasta"
    pattern = literal_ext if delimiter == FASTA_EXT else f"(?:{delimiter})|{literal_ext}"
    c = F.col(name) if isinstance(name, str) else name
    return F.get(F.split(c, pattern, 2), 0)


def assembly_table(listing: DataFrame, folder_uri: str, upload_set: str, delimiter: str = "_",
                   key: str = "specimen_id") -> DataFrame:
    """One pointer row per sample: the first file in name order wins."""
    rows = listing.select(sample_from_filename("name", delimiter).alias(key), "name")
    first = keep_first(rows, [key], ["name"])
    return first.select(key, F.concat(F.lit(folder_uri.rstrip("/") + "/"), F.col("name")).alias("assembly_fasta"),
                        F.lit(upload_set).alias("terra_upload_set"))


def set_membership(listing: DataFrame, tag: str, delimiter: str = "_") -> DataFrame:
    """One ``(<tag>-set, sample)`` row per listed file; repeated samples stay repeated."""
    return listing.select(F.lit(f"{tag}-set").alias("set_id"),
                          sample_from_filename("name", delimiter).alias("specimen_id"))


def upsert_pointers(current: DataFrame, pointers: DataFrame, key: str = "specimen_id") -> DataFrame:
    """Merge pointer rows into an entity table; supplied columns overwrite, others stay."""
    return upsert_entities(current, pointers, key)


def publish_assembly_table(listing: DataFrame, folder_uri: str, upload_set: str, entities: DataFrame) -> DataFrame:
    """Write an upload's pointer rows as an entity TSV, and ``entities`` with these rows merged in; return the pointers."""
    pointers = kept_and_written(assembly_table(listing, folder_uri, upload_set), "assembly-pointers", write_entity_table)
    kept_and_written(upsert_pointers(entities, pointers), "entities", lambda rows, path: rows.write.parquet(path))
    return pointers
