"""Viral genome catalog curation for a classification database refresh.

The catalog is a positional CSV of genome records (one row per line, ordered by
``line_no``). A refresh routes every record (direct download, segmented
assembly handling, or exclusion), picks a few complete genomes per lineage root
to stand in for the excluded pandemic species, builds the ordered and chunked
accession list, resolves segmented genomes to their assemblies and maps every
selected accession to its organism name.

All steps are joins, aggregates and one bounded-per-group window; positions in
the accession list are computed without a global window (see
``operators.ordering.row_position``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.ordering import assign_chunks, keep_last, row_position, top_n_per_group
from ..session import read_table
from ..sinks.exchange import kept_and_written
from ..sinks.files import write_id_list
from ..sinks.tables import publish_snapshot

# Species whose genomes are excluded from direct download (compared lower-cased);
# they are represented by a few genomes per lineage root instead.
EXCLUDED_SPECIES = ("severe acute respiratory syndrome-related coronavirus", "betacoronavirus pandemicum")
# Families whose genomes are split into segments (compared lower-cased).
SEGMENTED_FAMILIES = ("orthomyxoviridae", "hantaviridae", "arenaviridae", "phenuiviridae")
# Assembly accession prefixes accepted from gene reports (case-sensitive).
ASSEMBLY_PREFIXES = ("GCF_", "GCA_")
# Accessions per exported download list.
DEFAULT_CHUNK_SIZE = 250_000


def route_column() -> F.Column:
    """The route of a catalog row; the first matching rule wins, nulls count as ''."""
    def txt(c: str) -> F.Column:
        return F.coalesce(F.col(c), F.lit(""))

    return (F.when(F.lower(txt("species")).isin(*EXCLUDED_SPECIES), F.lit("excluded"))
            .when(txt("completeness") != "complete", F.lit("excluded"))
            .when(F.lower(txt("family")).isin(*SEGMENTED_FAMILIES), F.lit("segmented"))
            .when(txt("segment") != "", F.lit("segmented"))
            .when(F.lower(txt("source_db")) == "refseq", F.lit("excluded"))
            .otherwise(F.lit("direct")))


def classify_catalog_accessions(catalog: DataFrame) -> DataFrame:
    """Route of every catalog row (repeated rows stay)."""
    return catalog.select("accession", "line_no", route_column().alias("route"))


def catalog_route_counts(catalog: DataFrame) -> DataFrame:
    """Rows and distinct accessions per family (as stored) and route."""
    return catalog.select("family", "accession", route_column().alias("route")) \
        .groupBy("family", "route").agg(
            F.count(F.lit(1)).cast("long").alias("n_rows"),
            F.count_distinct("accession").cast("long").alias("n_accessions"))


def lineage_root(c: F.Column) -> F.Column:
    """Text before the first dot, or the whole lineage when it has none."""
    return F.substring_index(c, ".", 1)


def roots_of_lineages(lineages: DataFrame, col: str = "name") -> DataFrame:
    """Distinct lineage roots of a list of lineage names (such as a lineage catalog's entries)."""
    return lineages.filter(F.col(col).isNotNull()).select(lineage_root(F.col(col)).alias("root")).distinct()


def lineage_roots(catalog: DataFrame) -> DataFrame:
    """Distinct lineage roots and how many distinct lineages each covers."""
    return catalog.filter(F.col("lineage").isNotNull()) \
        .groupBy(lineage_root(F.col("lineage")).alias("root")) \
        .agg(F.count_distinct("lineage").cast("long").alias("n_lineages"))


def lineage_representatives(catalog: DataFrame, n: int = 1, roots: DataFrame | None = None) -> DataFrame:
    """Up to ``n`` complete genomes per lineage root, lowest accession first.

    ``roots`` (a ``root`` column, for example the roots of a lineage catalog)
    limits the roots that get representatives; by default every root named
    in the catalog does.
    """
    cand = catalog.filter(F.col("lineage").isNotNull() & (F.col("completeness") == "complete")) \
        .select(lineage_root(F.col("lineage")).alias("root"), "accession", "line_no", "lineage")
    if roots is not None:
        cand = cand.join(roots.select("root").distinct(), "root", "left_semi")
    top = top_n_per_group(cand, ["root"], ["accession", "line_no"], n)
    return top.select("root", F.col("rank").cast("int"), "accession", "lineage")


def _accession_list_rows(catalog: DataFrame, n: int, roots: DataFrame | None = None) -> DataFrame:
    """Direct accessions then representatives, with sort keys for the list order."""
    direct = catalog.select("accession", "line_no", route_column().alias("route")) \
        .filter(F.col("route") == "direct") \
        .select("accession", F.lit("direct").alias("source"), F.lit(0).alias("_src"),
                F.col("accession").alias("_k1"), F.col("line_no").cast("long").alias("_k2"))
    reps = lineage_representatives(catalog, n, roots).select(
        "accession", F.lit("representative").alias("source"), F.lit(1).alias("_src"),
        F.col("root").alias("_k1"), F.col("rank").cast("long").alias("_k2"))
    return direct.unionByName(reps)


def curate_accession_list(catalog: DataFrame, n: int = 1, chunk_size: int = DEFAULT_CHUNK_SIZE,
                          roots: DataFrame | None = None) -> DataFrame:
    """The ordered download list: position from 0, accession, source and chunk from 1."""
    rows = _accession_list_rows(catalog, n, roots)
    positioned = row_position(rows, ["_src", "_k1", "_k2"], "pos")
    return assign_chunks(positioned, chunk_size).select("pos", "accession", "source", "chunk")


def selected_accessions(catalog: DataFrame, n: int = 1, roots: DataFrame | None = None) -> DataFrame:
    """Distinct accessions of the download list (no positions needed)."""
    return _accession_list_rows(catalog, n, roots).select("accession").distinct()


def segmented_accessions(catalog: DataFrame) -> DataFrame:
    return catalog.select("accession", route_column().alias("route")) \
        .filter(F.col("route") == "segmented").select("accession").distinct()


def segment_assembly_links(catalog: DataFrame, reports: DataFrame) -> DataFrame:
    """Distinct ``(accession, assembly_accession)`` of segmented genomes.

    The assembly is the first annotation of the segment's gene report; reports
    without annotations or with an assembly accession of another prefix link
    nothing.
    """
    seg = segmented_accessions(catalog)
    gene = reports.filter(F.col("report_kind") == "gene").join(seg, "accession", "left_semi")
    first = F.get(F.col("annotations"), 0).getField("assembly_accession")
    return gene.select("accession", first.alias("assembly_accession")) \
        .filter(F.col("assembly_accession").startswith(ASSEMBLY_PREFIXES[0])
                | F.col("assembly_accession").startswith(ASSEMBLY_PREFIXES[1])).distinct()


def segments_to_assemblies(catalog: DataFrame, reports: DataFrame) -> DataFrame:
    """Assemblies named by the first annotation of segmented genomes' gene reports."""
    return segment_assembly_links(catalog, reports).groupBy("assembly_accession") \
        .agg(F.count(F.lit(1)).cast("long").alias("n_segments"))


def taxon_names(reports: DataFrame, kind: str) -> DataFrame:
    """Accession to organism name from one kind of report; the last line wins."""
    named = reports.filter((F.col("report_kind") == kind) & F.col("organism.organism_name").isNotNull()) \
        .select("accession", F.col("organism.organism_name").alias("taxon"), "line_no")
    return keep_last(named, ["accession"], ["line_no"]).select("accession", "taxon")


def merge_taxon_maps(virus: DataFrame, assembly: DataFrame) -> DataFrame:
    """Union of two accession-to-taxon maps; the assembly map wins a clash."""
    ranked = virus.withColumn("_rank", F.lit(0)).unionByName(assembly.withColumn("_rank", F.lit(1)))
    return keep_last(ranked, ["accession"], ["_rank"]).select("accession", "taxon")


def accession_taxon_map(catalog: DataFrame, reports: DataFrame, n: int = 1,
                        roots: DataFrame | None = None) -> DataFrame:
    """Organism name of every selected accession and assembly that has one."""
    taxa = merge_taxon_maps(taxon_names(reports, "virus"), taxon_names(reports, "assembly"))
    wanted = selected_accessions(catalog, n, roots).unionByName(
        segments_to_assemblies(catalog, reports).select(F.col("assembly_accession").alias("accession"))).distinct()
    return taxa.join(wanted, "accession", "left_semi")


def catalog_snapshot_rows(catalog: DataFrame, tag: str | F.Column, n: int = 1,
                          chunk_size: int = DEFAULT_CHUNK_SIZE) -> DataFrame:
    """The curated list tagged with ``batch_tag`` for publication."""
    tag_col = F.lit(tag) if isinstance(tag, str) else tag
    return curate_accession_list(catalog, n, chunk_size).select(
        tag_col.alias("batch_tag"), "pos", "accession", "source", "chunk")


def release_tag(catalog: DataFrame) -> DataFrame:
    """One row: ``yyyyMMdd`` of the newest release date in the catalog (a repeatable default tag)."""
    return catalog.agg(F.translate(F.substring(F.max("release_date"), 1, 10), "-", "").alias("batch_tag"))


# --- jobs over a folder of tables -------------------------------------------

def classify_catalog_accessions_job(spark: SparkSession, root: str) -> DataFrame:
    return classify_catalog_accessions(read_table(spark, root, "catalog_entries"))


def catalog_route_counts_job(spark: SparkSession, root: str) -> DataFrame:
    return catalog_route_counts(read_table(spark, root, "catalog_entries"))


def lineage_roots_job(spark: SparkSession, root: str) -> DataFrame:
    return lineage_roots(read_table(spark, root, "catalog_entries"))


def lineage_representatives_job(spark: SparkSession, root: str) -> DataFrame:
    return lineage_representatives(read_table(spark, root, "catalog_entries"))


def curate_accession_list_job(spark: SparkSession, root: str) -> DataFrame:
    return curate_accession_list(read_table(spark, root, "catalog_entries"))


def segments_to_assemblies_job(spark: SparkSession, root: str) -> DataFrame:
    found = segments_to_assemblies(read_table(spark, root, "catalog_entries"), read_table(spark, root, "genome_reports"))
    return kept_and_written(found, "assemblies", lambda rows, path: write_id_list(
        rows, path, "assembly_accession", order_by=["assembly_accession"]))


def accession_taxon_map_job(spark: SparkSession, root: str) -> DataFrame:
    return accession_taxon_map(read_table(spark, root, "catalog_entries"), read_table(spark, root, "genome_reports"))


def catalog_snapshot_versions_job(spark: SparkSession, root: str) -> DataFrame:
    catalog = read_table(spark, root, "catalog_entries")
    tag = release_tag(catalog).first().batch_tag
    return kept_and_written(catalog_snapshot_rows(catalog, F.lit(tag).cast("string")), "catalog-snapshots",
                            lambda rows, path: publish_snapshot(rows, path, tag or "undated"))


# --- reference SQL (DuckDB dialect) ------------------------------------------

_ROUTE_SQL = """
CASE WHEN lower(coalesce(species, '')) IN ('severe acute respiratory syndrome-related coronavirus',
                                           'betacoronavirus pandemicum') THEN 'excluded'
     WHEN coalesce(completeness, '') <> 'complete' THEN 'excluded'
     WHEN lower(coalesce(family, '')) IN ('orthomyxoviridae', 'hantaviridae', 'arenaviridae', 'phenuiviridae')
          THEN 'segmented'
     WHEN coalesce(segment, '') <> '' THEN 'segmented'
     WHEN lower(coalesce(source_db, '')) = 'refseq' THEN 'excluded'
     ELSE 'direct' END
"""

CLASSIFY_CATALOG_ACCESSIONS_SQL = f"SELECT accession, line_no, {_ROUTE_SQL} AS route FROM catalog_entries"

CATALOG_ROUTE_COUNTS_SQL = f"""
SELECT family, {_ROUTE_SQL} AS route, count(*)::BIGINT AS n_rows, count(DISTINCT accession)::BIGINT AS n_accessions
FROM catalog_entries GROUP BY ALL
"""

LINEAGE_ROOTS_SQL = """
SELECT split_part(lineage, '.', 1) AS root, count(DISTINCT lineage)::BIGINT AS n_lineages
FROM catalog_entries WHERE lineage IS NOT NULL GROUP BY 1
"""

LINEAGE_REPRESENTATIVES_SQL = """
WITH c AS (SELECT split_part(lineage, '.', 1) AS root, accession, line_no, lineage FROM catalog_entries
           WHERE lineage IS NOT NULL AND completeness = 'complete'),
r AS (SELECT root, (row_number() OVER (PARTITION BY root ORDER BY accession, line_no))::INTEGER AS rank,
             accession, lineage FROM c)
SELECT root, rank, accession, lineage FROM r WHERE rank <= 1
"""

CURATE_ACCESSION_LIST_SQL = f"""
WITH d AS (SELECT accession, 'direct' AS source, 0 AS s, accession AS k1, line_no AS k2 FROM catalog_entries
           WHERE {_ROUTE_SQL} = 'direct'),
r AS (SELECT accession, 'representative' AS source, 1 AS s, root AS k1, rank AS k2 FROM ({LINEAGE_REPRESENTATIVES_SQL})),
u AS (SELECT * FROM d UNION ALL SELECT * FROM r),
p AS (SELECT (row_number() OVER (ORDER BY s, k1, k2) - 1)::BIGINT AS pos, accession, source FROM u)
SELECT pos, accession, source, (floor(pos / 250000) + 1)::BIGINT AS chunk FROM p
"""

SEGMENTS_TO_ASSEMBLIES_SQL = f"""
WITH seg AS (SELECT DISTINCT accession FROM catalog_entries WHERE {_ROUTE_SQL} = 'segmented'),
g AS (SELECT accession, annotations[1].assembly_accession AS a FROM genome_reports
      WHERE report_kind = 'gene' AND accession IN (SELECT accession FROM seg))
SELECT a AS assembly_accession, count(DISTINCT accession)::BIGINT AS n_segments FROM g
WHERE starts_with(a, 'GCF_') OR starts_with(a, 'GCA_') GROUP BY a
"""

ACCESSION_TAXON_MAP_SQL = f"""
WITH v AS (SELECT accession, arg_max(organism.organism_name, line_no) AS taxon FROM genome_reports
           WHERE report_kind = 'virus' AND organism.organism_name IS NOT NULL GROUP BY accession),
a AS (SELECT accession, arg_max(organism.organism_name, line_no) AS taxon FROM genome_reports
      WHERE report_kind = 'assembly' AND organism.organism_name IS NOT NULL GROUP BY accession),
m AS (SELECT accession, taxon FROM a
      UNION ALL SELECT accession, taxon FROM v WHERE accession NOT IN (SELECT accession FROM a)),
w AS (SELECT accession FROM ({CURATE_ACCESSION_LIST_SQL})
      UNION SELECT assembly_accession FROM ({SEGMENTS_TO_ASSEMBLIES_SQL}))
SELECT accession, taxon FROM m WHERE accession IN (SELECT accession FROM w)
"""
