"""Vendor feed cleansing: county from the base ZIP code, every row kept.

Vendor batches are CSV files of specimen rows keyed by ``(batch_file,
line_no)``. Repeated accessions are real resubmissions, so nothing is
deduplicated. The county comes from a ZIP-to-county lookup in which the later
line wins for a repeated ZIP; the lookup is a fixed-size dimension and is
broadcast after its size is checked, so the vendor rows (where one ZIP may hold
a large share of all rows) are never shuffled for the join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.text import base_zip, normalize_date_text, null_if_missing, scrub_vendor_text
from ..operators.columns import keep_columns, map_string_cells, rename_columns
from ..session import read_table
from .profiles import VENDOR_KEEP, VENDOR_RENAMES

VENDOR_ORDER = ("batch_file", "line_no")


def zip_county_lookup(zips: DataFrame) -> DataFrame:
    """One row per ZIP code: the county of its last line, and how many lines it has."""
    return zips.groupBy("zip_code").agg(
        F.max_by("county", "line_no").alias("county"),
        F.count(F.lit(1)).cast("long").alias("n_rows"),
    )


def cleanse_vendor_metadata(raw: DataFrame, zips: DataFrame) -> DataFrame:
    """Clean vendor rows and add the county of the base ZIP code; repeats are kept."""
    df = map_string_cells(raw, null_if_missing, skip=VENDOR_ORDER)
    lookup = zip_county_lookup(zips).select(F.col("zip_code").alias("_base_zip"),
                                            null_if_missing(F.col("county")).alias("county"))
    df = df.withColumn("_base_zip", base_zip(F.col("zip")))
    df = rename_columns(df, VENDOR_RENAMES)
    df = keep_columns(df, [c for c in VENDOR_KEEP if c != "county"], extra=("_base_zip",) + VENDOR_ORDER)
    joined = df.join(lookup, "_base_zip", "left")
    entity_cols = [c for c in df.columns if c not in ("_base_zip",) + VENDOR_ORDER] + ["county"]

    def clean(c: str):
        v = scrub_vendor_text(F.coalesce(F.col(c), F.lit("unknown")))
        return normalize_date_text(v) if c == "collection_date" else v

    return joined.select(*[clean(c).alias(c) for c in entity_cols], *VENDOR_ORDER)


def vendor_lineage_by_county(cleansed: DataFrame) -> DataFrame:
    """Cleansed vendor rows and distinct specimens per county, lineage and lab."""
    return cleansed.groupBy("county", "pango_lineage", "sequencing_lab").agg(
        F.count(F.lit(1)).cast("long").alias("n_rows"),
        F.count_distinct("specimen_id").cast("long").alias("n_specimens"),
    )


def vendor_zip_quality(raw: DataFrame, zips: DataFrame) -> DataFrame:
    """Status of every distinct vendor ZIP value: missing, malformed, unmatched or ok."""
    per_zip = raw.groupBy("zip").agg(F.count(F.lit(1)).cast("long").alias("n_rows")) \
        .withColumn("base", base_zip(F.col("zip")))
    known = zips.select(F.col("zip_code").alias("base")).distinct().withColumn("_known", F.lit(True))
    checked = per_zip.join(known, "base", "left")
    status = (F.when(F.col("zip").isNull(), F.lit("missing"))
              .when(~F.col("base").rlike(r"^[0-9]{5}\z"), F.lit("malformed"))
              .when(F.col("_known").isNull(), F.lit("unmatched"))
              .otherwise(F.lit("ok")))
    return checked.select("zip", "base", status.alias("status"), "n_rows")


def cleanse_vendor_metadata_job(spark: SparkSession, root: str) -> DataFrame:
    return cleanse_vendor_metadata(read_table(spark, root, "vendor_metadata"), read_table(spark, root, "zip_counties"))


def zip_county_lookup_job(spark: SparkSession, root: str) -> DataFrame:
    return zip_county_lookup(read_table(spark, root, "zip_counties"))


def vendor_lineage_by_county_job(spark: SparkSession, root: str) -> DataFrame:
    return vendor_lineage_by_county(cleanse_vendor_metadata_job(spark, root))


def vendor_zip_quality_job(spark: SparkSession, root: str) -> DataFrame:
    return vendor_zip_quality(read_table(spark, root, "vendor_metadata"), read_table(spark, root, "zip_counties"))


# --- reference SQL (DuckDB dialect) ------------------------------------------

def _missing(c: str) -> str:
    from ..functions.text import MISSING_TOKENS
    tokens = ", ".join("'" + t.replace("'", "''") + "'" for t in MISSING_TOKENS)
    return f"CASE WHEN {c} IN ({tokens}) THEN NULL ELSE {c} END"


def _scrub(c: str) -> str:
    return f"replace(translate(coalesce({c}, 'unknown'), chr(10) || '/,', ' __'), 'Unknown', 'unknown')"


ZIP_COUNTY_LOOKUP_SQL = """
SELECT zip_code, arg_max(county, line_no) AS county, count(*)::BIGINT AS n_rows
FROM zip_counties GROUP BY zip_code
"""

CLEANSE_VENDOR_METADATA_SQL = f"""
WITH lk AS (SELECT zip_code, {_missing('arg_max(county, line_no)')} AS county FROM zip_counties GROUP BY zip_code),
v AS (SELECT {_missing('vendor_accession')} AS specimen_id, {_missing('collection_date')} AS collection_date,
             {_missing('zip')} AS zip, {_missing('state')} AS state, {_missing('vendor')} AS sequencing_lab,
             {_missing('GISAID_accession')} AS gisaid_accession,
             {_missing('clade_Nextclade_clade')} AS nextclade_clade,
             {_missing('lineage_PANGO_lineage')} AS pango_lineage, batch_file, line_no FROM vendor_metadata)
SELECT {_scrub('specimen_id')} AS specimen_id, translate({_scrub('collection_date')}, '_', '-') AS collection_date,
       {_scrub('zip')} AS zip, {_scrub('state')} AS state, {_scrub('sequencing_lab')} AS sequencing_lab,
       {_scrub('gisaid_accession')} AS gisaid_accession, {_scrub('nextclade_clade')} AS nextclade_clade,
       {_scrub('pango_lineage')} AS pango_lineage, {_scrub('lk.county')} AS county, batch_file, line_no
FROM v LEFT JOIN lk ON split_part(v.zip, '-', 1) = lk.zip_code
"""

VENDOR_LINEAGE_BY_COUNTY_SQL = f"""
WITH c AS ({CLEANSE_VENDOR_METADATA_SQL})
SELECT county, pango_lineage, sequencing_lab, count(*)::BIGINT AS n_rows,
       count(DISTINCT specimen_id)::BIGINT AS n_specimens
FROM c GROUP BY ALL
"""

VENDOR_ZIP_QUALITY_SQL = """
WITH z AS (SELECT zip, split_part(zip, '-', 1) AS base, count(*)::BIGINT AS n_rows FROM vendor_metadata GROUP BY zip)
SELECT zip, base,
       CASE WHEN zip IS NULL THEN 'missing'
            WHEN NOT regexp_full_match(base, '[0-9]{5}') THEN 'malformed'
            WHEN base NOT IN (SELECT zip_code FROM zip_counties) THEN 'unmatched'
            ELSE 'ok' END AS status, n_rows
FROM z
"""
