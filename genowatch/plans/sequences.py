"""Delivered sequences: FASTA records parsed, split per specimen and summarized.

A delivery's ``*.sequences.fasta`` arrives as records ``(header, sequence_text,
file_name, delivery_id, record_no)``. Splitting keeps the first record per raw
name, cleans the name into a specimen ID and keeps the last record per ID.
The winners are found on the keys alone (two aggregates with map-side partial
aggregation), and only then are the sequences joined back, so the large
sequence strings are shuffled once, by their unique record key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.text import (
    col_of,
    count_chars,
    drop_last_chars,
    null_if_missing,
    replace_chars,
    sanitize_id,
    scrub_specimen_text,
)
from ..session import read_table
from ..sinks.files import write_named_text_files
from .profiles import ISLAND_LAB_MARK, PARTNER_PREFIX_CLEAN, PARTNER_SUFFIX_LEN, SpecimenProfile

RECORD_KEY = ("delivery_id", "record_no")


def header_id(header) -> F.Column:
    """The header up to its first space, tab or carriage return."""
    return F.regexp_extract(col_of(header), r"^([^ \t\r]*)", 1)


def header_description(header) -> F.Column:
    """The header text after its first space, tab or carriage return (empty if none)."""
    return F.regexp_extract(col_of(header), r"(?s)^[^ \t\r]*[ \t\r](.*)$", 1)


def unwrap_sequence(text) -> F.Column:
    """The sequence with every line feed and carriage return removed."""
    return replace_chars(text, "\r\n", "")


def parse_fasta_records(records: DataFrame) -> DataFrame:
    """ID, description, unwrapped sequence, length and N count of every record."""
    seq = unwrap_sequence("sequence_text")
    return records.select(
        "delivery_id", "record_no", header_id("header").alias("seq_id"),
        header_description("header").alias("description"), seq.alias("sequence")) \
        .withColumn("length", F.length("sequence").cast("long")) \
        .withColumn("n_count", count_chars(F.col("sequence"), "Nn").cast("long"))


def sequence_composition(records: DataFrame) -> DataFrame:
    """Length, ambiguous and canonical base counts and lower-case use per record."""
    seq = unwrap_sequence("sequence_text")
    base = records.select("delivery_id", "record_no", seq.alias("_s"))
    length = F.length("_s").cast("long")
    n = count_chars(F.col("_s"), "Nn").cast("long")
    acgt = count_chars(F.col("_s"), "ACGTacgt").cast("long")
    return base.select(
        "delivery_id", "record_no", length.alias("length"), n.alias("n_count"), acgt.alias("acgt_count"),
        (length - n - acgt).alias("other_count"), F.col("_s").rlike("[a-z]").alias("has_lower"),
        F.when(length > 0, F.lit(100.0) * n / length).alias("percent_n"))


def sequence_length_quantiles(records: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate quartiles and 95th percentile of unwrapped length per delivery.

    ``percentile_approx`` merges per-task sketches, so a delivery of any size
    is summarized without collecting its lengths; the rank error is at most
    ``n / accuracy``.
    """
    lengths = records.select("delivery_id", F.length(unwrap_sequence("sequence_text")).alias("length"))
    q = F.percentile_approx("length", [0.25, 0.5, 0.75, 0.95], accuracy)
    out = lengths.groupBy("delivery_id").agg(F.count(F.lit(1)).cast("long").alias("n"), q.alias("_q"))
    return out.select("delivery_id", "n", *[F.col("_q")[i].cast("long").alias(name)
                                            for i, name in enumerate(("p25", "p50", "p75", "p95"))])


def clean_sequence_id(raw_name, profile: SpecimenProfile) -> F.Column:
    """Specimen ID from a raw record name: slashes and pipes to '_', then the profile's rewrite."""
    sid = sanitize_id(raw_name)
    if profile.partner:
        sid = drop_last_chars(F.replace(sid, F.lit(PARTNER_PREFIX_CLEAN), F.lit("")), PARTNER_SUFFIX_LEN)
    return sid


def split_winners(records: DataFrame, profile: SpecimenProfile = SpecimenProfile(),
                  per_delivery: bool = False) -> DataFrame:
    """``(seq_id, delivery_id, record_no)`` of the record each specimen file holds.

    The first record per raw name wins, then the island profile drops the
    island lab's names, then the last record per cleaned ID wins. With
    ``per_delivery`` both rules apply within each delivery only.
    """
    scope = ["delivery_id"] if per_delivery else []
    keys = records.select(header_id("header").alias("raw_name"), "delivery_id", "record_no")
    first = keys.groupBy(*scope, "raw_name").agg(F.min(F.struct("delivery_id", "record_no")).alias("_k"))
    if profile.island:
        first = first.filter(~F.col("raw_name").contains(ISLAND_LAB_MARK))
    named = first.select(clean_sequence_id(F.col("raw_name"), profile).alias("seq_id"), "_k")
    if per_delivery:
        named = named.withColumn("delivery_id", F.col("_k.delivery_id"))
    last = named.groupBy(*scope, "seq_id").agg(F.max("_k").alias("_k"))
    return last.select("seq_id", F.col("_k.delivery_id").alias("delivery_id"),
                       F.col("_k.record_no").alias("record_no"))


def split_sequences(records: DataFrame, profile: SpecimenProfile = SpecimenProfile(),
                    per_delivery: bool = False) -> DataFrame:
    """One row per specimen ID: the winning record's sequence and its FASTA text."""
    winners = split_winners(records, profile, per_delivery)
    seqs = records.select(*RECORD_KEY, unwrap_sequence("sequence_text").alias("sequence")) \
        .dropDuplicates(list(RECORD_KEY))
    joined = winners.join(seqs, list(RECORD_KEY))
    fasta = F.concat(F.lit(">"), F.col("seq_id"), F.lit("\n"), F.col("sequence"), F.lit("\n"))
    return joined.select("seq_id", "sequence", "delivery_id", "record_no", fasta.alias("fasta"))


def write_sequence_files(split: DataFrame, out_dir: str, ext: str = ".fasta") -> DataFrame:
    """Write ``<out_dir>/<seq_id><ext>`` per row; unusable IDs are reported as rejected."""
    return write_named_text_files(split, out_dir, "seq_id", "fasta", ext)


def metadata_ids(metadata: DataFrame) -> DataFrame:
    """Distinct ``(delivery_id, id)`` of metadata rows: cleaned strain, missing strains skipped."""
    strain = null_if_missing(F.col("strain"))
    return metadata.select("delivery_id", sanitize_id(strain).alias("id")).filter(F.col("id").isNotNull()).distinct()


def record_ids(records: DataFrame) -> DataFrame:
    """Distinct ``(delivery_id, id)`` of sequence records: cleaned raw names."""
    return records.select("delivery_id", sanitize_id(header_id("header")).alias("id")).distinct()


def sequence_metadata_match(metadata: DataFrame, records: DataFrame) -> DataFrame:
    """Per delivery: specimen IDs with both metadata and sequence, or only one of them."""
    m = metadata_ids(metadata).withColumn("_m", F.lit(True))
    s = record_ids(records).withColumn("_s", F.lit(True))
    deliveries = metadata.select("delivery_id").union(records.select("delivery_id")).distinct()
    both = m.join(s, ["delivery_id", "id"], "full_outer") \
        .unionByName(deliveries, allowMissingColumns=True)  # a delivery without any ID has a row of zeros
    return both.groupBy("delivery_id").agg(
        F.count_if(F.col("_m") & F.col("_s")).cast("long").alias("n_both"),
        F.count_if(F.col("_m") & F.col("_s").isNull()).cast("long").alias("n_metadata_only"),
        F.count_if(F.col("_m").isNull() & F.col("_s")).cast("long").alias("n_sequence_only"))


def delivery_collision_audit(metadata: DataFrame, records: DataFrame) -> DataFrame:
    """Per delivery: rows and records lost to ID collisions or repeats, and unmatched IDs."""
    strain = null_if_missing(F.col("strain"))
    clean_id = scrub_specimen_text(sanitize_id(F.coalesce(strain, F.lit("unknown"))))
    raw_value = F.when(strain.isNotNull(), F.col("strain"))
    per_id = metadata.select("delivery_id", clean_id.alias("id"), raw_value.alias("_v"),
                             strain.isNull().cast("int").alias("_missing")) \
        .groupBy("delivery_id", "id").agg(
            F.count(F.lit(1)).alias("_rows"),
            (F.count_distinct("_v") + F.max("_missing")).alias("_values"))
    meta = per_id.groupBy("delivery_id").agg(
        F.sum("_rows").cast("long").alias("meta_rows"),
        (F.sum("_rows") - F.count(F.lit(1))).cast("long").alias("meta_dropped"),
        F.count_if(F.col("_values") >= 2).cast("long").alias("meta_collisions"))
    seq_counts = records.groupBy("delivery_id").agg(F.count(F.lit(1)).cast("long").alias("seq_records"))
    kept = split_winners(records, per_delivery=True).groupBy("delivery_id").agg(F.count(F.lit(1)).alias("_kept"))
    seq = seq_counts.join(kept, "delivery_id", "left").select(
        "delivery_id", "seq_records", (F.col("seq_records") - F.coalesce(F.col("_kept"), F.lit(0))).cast("long")
        .alias("seq_dropped"))
    match = sequence_metadata_match(metadata, records).select("delivery_id", "n_metadata_only", "n_sequence_only")
    out = meta.join(seq, "delivery_id", "full_outer").join(match, "delivery_id", "full_outer")
    zero = F.lit(0).cast("long")
    return out.select("delivery_id", *[F.coalesce(F.col(c), zero).alias(c) for c in (
        "meta_rows", "meta_dropped", "meta_collisions", "seq_records", "seq_dropped",
        "n_metadata_only", "n_sequence_only")])


def read_fasta(spark: SparkSession, paths: str | list[str], skip_comments: bool = False,
               drop_empty: bool = False, with_path: bool = False) -> DataFrame:
    """Read FASTA files into ``(file_name, record_no, header, sequence_text)`` rows.

    With ``with_path`` a last column ``file_path`` holds each record's full
    file path (names can repeat across folders).

    Files are split on the record separator ``\\n>``, which Spark's text source
    handles across input splits, so a large uncompressed file is read in
    parallel. ``record_no`` counts records from 1 within each file, computed
    from the scan order without a per-file window. ``skip_comments`` drops
    lines starting with '#'; ``drop_empty`` drops records without sequence.
    """
    from ..operators.ordering import row_position

    raw = spark.read.option("lineSep", "\n>").text(paths).select(
        F.col("_metadata.file_path").alias("file_path"), F.col("_metadata.file_name").alias("file_name"),
        F.col("_metadata.file_block_start").alias("_block"), F.monotonically_increasing_id().alias("_mid"),
        F.col("value"))
    pos = row_position(raw, ["file_path", "_block", "_mid"], "_pos")
    first = pos.groupBy("file_path").agg(
        F.min("_pos").alias("_first"),
        F.min_by(F.col("value").startswith(">").cast("int"), F.col("_pos")).alias("_starts"))
    chunks = pos.join(first, "file_path")
    is_first = F.col("_pos") == F.col("_first")
    # only a file's first chunk keeps its '>'; without one it is text before the first header
    chunks = chunks.filter(~is_first | F.col("value").startswith(">"))
    body = F.when(is_first, F.expr("substring(value, 2)")).otherwise(F.col("value"))
    rec = chunks.select(
        "file_path", "file_name", (F.col("_pos") - F.col("_first") + F.col("_starts")).alias("_n"),
        body.alias("_body"), F.col("_first"), F.col("_pos"))
    rec = rec.select(
        "file_path", "file_name", "_n",
        F.regexp_replace(F.regexp_extract("_body", r"^([^\n]*)", 1), r"\r$", "").alias("header"),
        F.regexp_extract("_body", r"(?s)^[^\n]*\n?(.*)$", 1).alias("sequence_text"))
    if skip_comments:
        rec = rec.withColumn("sequence_text", F.regexp_replace("sequence_text", r"(?m)^#[^\n]*(\n|$)", ""))
    if drop_empty:
        rec = rec.filter(F.length(unwrap_sequence("sequence_text")) > 0)
    out = rec.select("file_name", F.col("_n").cast("long").alias("record_no"), "header", "sequence_text",
                     "file_path")
    return out if with_path else out.drop("file_path")


# --- jobs over a folder of tables -------------------------------------------

def parse_fasta_records_job(spark: SparkSession, root: str) -> DataFrame:
    return parse_fasta_records(read_table(spark, root, "sequence_records"))


def split_sequences_job(spark: SparkSession, root: str) -> DataFrame:
    return split_sequences(read_table(spark, root, "sequence_records"))


def split_sequences_partner_job(spark: SparkSession, root: str) -> DataFrame:
    return split_sequences(read_table(spark, root, "sequence_records"), SpecimenProfile(partner=True))


def split_sequences_island_job(spark: SparkSession, root: str) -> DataFrame:
    return split_sequences(read_table(spark, root, "sequence_records"), SpecimenProfile(island=True))


def sequence_composition_job(spark: SparkSession, root: str) -> DataFrame:
    return sequence_composition(read_table(spark, root, "sequence_records"))


def sequence_length_quantiles_job(spark: SparkSession, root: str) -> DataFrame:
    return sequence_length_quantiles(read_table(spark, root, "sequence_records"))


def sequence_metadata_match_job(spark: SparkSession, root: str) -> DataFrame:
    return sequence_metadata_match(read_table(spark, root, "specimen_metadata"),
                                   read_table(spark, root, "sequence_records"))


def delivery_collision_audit_job(spark: SparkSession, root: str) -> DataFrame:
    return delivery_collision_audit(read_table(spark, root, "specimen_metadata"),
                                    read_table(spark, root, "sequence_records"))


# --- reference SQL (DuckDB dialect) ------------------------------------------

_UNWRAP = "translate(sequence_text, chr(13) || chr(10), '')"
_RAW_NAME = "regexp_extract(header, '^([^ \\t\\r]*)', 1)"

PARSE_FASTA_RECORDS_SQL = f"""
SELECT delivery_id, record_no, {_RAW_NAME} AS seq_id,
       regexp_extract(header, '^[^ \\t\\r]*[ \\t\\r](.*)$', 1, 's') AS description,
       {_UNWRAP} AS sequence, length({_UNWRAP})::BIGINT AS length,
       (length({_UNWRAP}) - length(translate({_UNWRAP}, 'Nn', '')))::BIGINT AS n_count
FROM sequence_records
"""

SEQUENCE_COMPOSITION_SQL = f"""
WITH s AS (SELECT delivery_id, record_no, {_UNWRAP} AS q FROM sequence_records),
c AS (SELECT delivery_id, record_no, length(q)::BIGINT AS length,
             (length(q) - length(translate(q, 'Nn', '')))::BIGINT AS n_count,
             (length(q) - length(translate(q, 'ACGTacgt', '')))::BIGINT AS acgt_count,
             regexp_matches(q, '[a-z]') AS has_lower FROM s)
SELECT delivery_id, record_no, length, n_count, acgt_count, length - n_count - acgt_count AS other_count, has_lower,
       CASE WHEN length > 0 THEN 100.0 * n_count / length END AS percent_n FROM c
"""


def _split_sql(island: bool = False, partner: bool = False) -> str:
    sid = "translate(raw_name, '/|', '__')"
    if partner:
        r = f"replace({sid}, 'hCoV-19_USA_CA-', '')"
        sid = f"CASE WHEN length({r}) > 5 THEN left({r}, length({r}) - 5) ELSE '' END"
    where = "WHERE NOT contains(raw_name, 'PR-CVL')" if island else ""
    return f"""
WITH k AS (SELECT {_RAW_NAME} AS raw_name, delivery_id, record_no, {_UNWRAP} AS sequence FROM sequence_records),
f AS (SELECT * FROM k QUALIFY row_number() OVER (PARTITION BY raw_name ORDER BY delivery_id, record_no) = 1),
n AS (SELECT {sid} AS seq_id, delivery_id, record_no, sequence FROM f {where}),
l AS (SELECT * FROM n QUALIFY row_number() OVER (PARTITION BY seq_id ORDER BY delivery_id DESC, record_no DESC) = 1)
SELECT seq_id, sequence, delivery_id, record_no, '>' || seq_id || chr(10) || sequence || chr(10) AS fasta FROM l
"""


SPLIT_SEQUENCES_SQL = _split_sql()
SPLIT_SEQUENCES_PARTNER_SQL = _split_sql(partner=True)
SPLIT_SEQUENCES_ISLAND_SQL = _split_sql(island=True)


def _missing(c: str) -> str:
    from ..functions.text import MISSING_TOKENS
    tokens = ", ".join("'" + t.replace("'", "''") + "'" for t in MISSING_TOKENS)
    return f"CASE WHEN {c} IN ({tokens}) THEN NULL ELSE {c} END"


SEQUENCE_METADATA_MATCH_SQL = f"""
WITH m AS (SELECT DISTINCT delivery_id, translate({_missing('strain')}, '/|', '__') AS id FROM specimen_metadata
           WHERE {_missing('strain')} IS NOT NULL),
s AS (SELECT DISTINCT delivery_id, translate({_RAW_NAME}, '/|', '__') AS id FROM sequence_records),
j AS (SELECT coalesce(m.delivery_id, s.delivery_id) AS delivery_id, m.id IS NOT NULL AS hm, s.id IS NOT NULL AS hs
      FROM m FULL OUTER JOIN s ON m.delivery_id = s.delivery_id AND m.id = s.id)
SELECT delivery_id, count_if(hm AND hs)::BIGINT AS n_both, count_if(hm AND NOT hs)::BIGINT AS n_metadata_only,
       count_if(hs AND NOT hm)::BIGINT AS n_sequence_only FROM j GROUP BY delivery_id
"""

DELIVERY_COLLISION_AUDIT_SQL = f"""
WITH r AS (SELECT delivery_id,
                  replace(translate(translate(coalesce({_missing('strain')}, 'unknown'), '/|', '__'),
                                    chr(10) || ',', '  '), 'Unknown', 'unknown') AS id,
                  {_missing('strain')} AS v FROM specimen_metadata),
p AS (SELECT delivery_id, id, count(*) AS rows,
             count(DISTINCT v) + max(CASE WHEN v IS NULL THEN 1 ELSE 0 END) AS vals FROM r GROUP BY ALL),
meta AS (SELECT delivery_id, sum(rows)::BIGINT AS meta_rows, (sum(rows) - count(*))::BIGINT AS meta_dropped,
                count_if(vals >= 2)::BIGINT AS meta_collisions FROM p GROUP BY 1),
k AS (SELECT delivery_id, {_RAW_NAME} AS raw_name, record_no FROM sequence_records),
f AS (SELECT DISTINCT delivery_id, translate(raw_name, '/|', '__') AS seq_id FROM k),
seq AS (SELECT c.delivery_id, c.n::BIGINT AS seq_records, (c.n - coalesce(w.n, 0))::BIGINT AS seq_dropped
        FROM (SELECT delivery_id, count(*) AS n FROM sequence_records GROUP BY 1) c
        LEFT JOIN (SELECT delivery_id, count(*) AS n FROM f GROUP BY 1) w USING (delivery_id)),
mt AS ({SEQUENCE_METADATA_MATCH_SQL}),
ids AS (SELECT delivery_id FROM meta UNION SELECT delivery_id FROM seq UNION SELECT delivery_id FROM mt)
SELECT ids.delivery_id, coalesce(meta_rows, 0)::BIGINT AS meta_rows, coalesce(meta_dropped, 0)::BIGINT AS meta_dropped,
       coalesce(meta_collisions, 0)::BIGINT AS meta_collisions, coalesce(seq_records, 0)::BIGINT AS seq_records,
       coalesce(seq_dropped, 0)::BIGINT AS seq_dropped, coalesce(n_metadata_only, 0)::BIGINT AS n_metadata_only,
       coalesce(n_sequence_only, 0)::BIGINT AS n_sequence_only
FROM ids LEFT JOIN meta USING (delivery_id) LEFT JOIN seq USING (delivery_id) LEFT JOIN mt USING (delivery_id)
"""
