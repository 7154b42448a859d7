"""Specimen metadata cleansing and the dashboard tables built on it.

A delivered metadata table holds one row per line of a metadata TSV, in the
order given by ``(delivery_id, line_no)``. Cleansing renames and prunes the
columns, scrubs every cell, parses and bins the age and keeps the first row
per cleaned specimen ID. Everything is one projection plus one aggregate; the
"first row wins" step is a ``min_by`` aggregate, so a specimen ID that holds a
large share of the rows (for example ``unknown``, which all rows without a
strain collapse to) is reduced inside each map task before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.age import age_number, age_text, bin_age
from ..functions.text import (
    blank_sentinels,
    is_iso_date,
    iso_date,
    normalize_date_text,
    null_if_missing,
    sanitize_id,
    scrub_specimen_text,
    strip_id_affixes,
    swap_list_delimiter,
)
from ..operators.columns import (
    drop_columns,
    keep_columns,
    map_string_cells,
    rename_columns,
    require_columns,
)
from ..operators.ordering import keep_first
from ..session import read_table
from .profiles import (
    DEFAULT,
    ISLAND_LAB_MARK,
    PARTNER_PREFIX,
    PARTNER_SUFFIX_LEN,
    SPECIMEN_KEEP,
    SPECIMEN_RENAMES,
    SPECIMEN_REQUIRED,
    SpecimenProfile,
)

ORDER = ("delivery_id", "line_no")
DATE_COLUMNS = ("collection_date", "date_submitted")


def specimen_rows(raw: DataFrame, profile: SpecimenProfile = DEFAULT,
                  order: tuple[str, ...] = ORDER) -> DataFrame:
    """Cleansed specimen rows before deduplication, with the order columns kept.

    Steps, in order: missing words to null; island profile drops the island
    lab's rows (on the raw strain); renames; island profile drops the lineage;
    partner profile rewrites the ID; prune to the entity columns; fill nulls
    with 'unknown'; scrub every cell; clean the ID and the dates; parse the age
    and add ``age_bins`` last.
    """
    require_columns(raw, SPECIMEN_REQUIRED, "specimen metadata")
    require_columns(raw, order, "specimen metadata")
    df = map_string_cells(raw, null_if_missing, skip=order)
    if profile.island:
        df = df.filter(~F.coalesce(F.col("strain").contains(ISLAND_LAB_MARK), F.lit(False)))
    df = rename_columns(df, SPECIMEN_RENAMES)
    if profile.island:
        df = drop_columns(df, ["pango_lineage"])
    if profile.partner:
        df = df.withColumn("specimen_id",
                           strip_id_affixes("specimen_id", PARTNER_PREFIX, PARTNER_SUFFIX_LEN))
    df = keep_columns(df, SPECIMEN_KEEP, extra=order)
    entity_cols = [c for c in df.columns if c not in order]

    def clean(c: str):
        v = F.coalesce(F.col(c), F.lit("unknown"))
        if c == "specimen_id":
            v = sanitize_id(v)
        v = scrub_specimen_text(v)
        if c in DATE_COLUMNS:
            v = normalize_date_text(v)
        return v

    projected = [clean(c).alias(c) for c in entity_cols]
    age_num = age_number(scrub_specimen_text(F.coalesce(F.col("age"), F.lit("unknown"))))
    out = df.select(*projected, *[F.col(o) for o in order], age_num.alias("_age_num"))
    return out.withColumn("age", age_text(F.col("_age_num"))) \
        .withColumn("age_bins", bin_age(F.col("_age_num"))) \
        .select(*entity_cols, "age_bins", *order)


def cleanse_specimen_metadata(raw: DataFrame, profile: SpecimenProfile = DEFAULT,
                              order: tuple[str, ...] = ORDER, keep_order: bool = False) -> DataFrame:
    """One clean entity row per specimen ID: the first row in ``order`` wins.

    With ``keep_order`` the winning row's order columns are kept as the last
    columns (used by the ingest jobs to track which delivery supplied a row).
    """
    rows = specimen_rows(raw, profile, order)
    winners = keep_first(rows, ["specimen_id"], list(order))
    if keep_order:
        return winners
    return winners.drop(*order)


def specimen_age_bins(raw: DataFrame) -> DataFrame:
    """Parsed age and age bin of every metadata row, with the raw age text."""
    age = null_if_missing(F.col("age"))
    num = age_number(scrub_specimen_text(F.coalesce(F.translate(age, "\n", " "), F.lit("unknown"))))
    return raw.select("delivery_id", "line_no", F.col("age").alias("raw_age"),
                      age_text(num).alias("age"), bin_age(num).alias("age_bins"))


def specimen_id_collisions(raw: DataFrame) -> DataFrame:
    """Cleaned IDs that two or more distinct raw strains map to.

    ``n_strains`` counts distinct raw values (a missing strain counts as one),
    ``kept_strain`` is the raw strain of the first row, which first-wins
    cleansing keeps.
    """
    strain = null_if_missing(F.col("strain"))
    spec = F.coalesce(sanitize_id(strain), F.lit("unknown"))
    rows = raw.select(spec.alias("specimen_id"), F.col("strain"), strain.isNull().alias("_missing"),
                      F.struct("delivery_id", "line_no").alias("_ord"))
    # a missing strain (null or a missing word) is one value, whatever its raw text
    value = F.when(F.col("_missing"), F.lit(None)).otherwise(F.col("strain"))
    agg = rows.groupBy("specimen_id").agg(
        (F.count_distinct(value) + F.max(F.col("_missing").cast("int"))).alias("n_strains"),
        F.count(F.lit(1)).alias("n_rows"),
        F.min_by("strain", "_ord").alias("kept_strain"),
    )
    return agg.filter(F.col("n_strains") >= 2).select(
        "specimen_id", F.col("n_strains").cast("long"), F.col("n_rows").cast("long"), "kept_strain")


REASONS = ("missing_strain", "missing_date", "bad_date", "missing_age", "bad_age",
           "submitted_before_collection")


def _partial_date_ok(c):
    """True for a valid ``YYYY``, ``YYYY-MM`` or ``YYYY-MM-DD`` text."""
    return (F.when(c.rlike(r"^\d{4}$"), F.try_to_date(F.concat(c, F.lit("-01-01")), "yyyy-MM-dd").isNotNull())
            .when(c.rlike(r"^\d{4}-\d{2}$"), F.try_to_date(F.concat(c, F.lit("-01")), "yyyy-MM-dd").isNotNull())
            .when(c.rlike(r"^\d{4}-\d{2}-\d{2}$"), F.try_to_date(c, "yyyy-MM-dd").isNotNull())
            .otherwise(F.lit(False)))


def validation_reasons(raw: DataFrame):
    """Array column of the checks a raw row fails, in a fixed order."""
    strain = null_if_missing(F.col("strain"))
    date = null_if_missing(F.col("date"))
    submitted = null_if_missing(F.col("date_submitted"))
    age = null_if_missing(F.col("age"))
    date_norm = normalize_date_text(date)
    sub_norm = normalize_date_text(submitted)
    age_bin = bin_age(age_number(scrub_specimen_text(F.translate(age, "\n", " "))))
    collected = iso_date(date_norm)
    sub_date = iso_date(sub_norm)
    checks = [
        (strain.isNull(), "missing_strain"),
        (date.isNull(), "missing_date"),
        (date.isNotNull() & ~_partial_date_ok(date_norm), "bad_date"),
        (age.isNull(), "missing_age"),
        (age.isNotNull() & (age_bin == "unknown"), "bad_age"),
        (F.coalesce(sub_date < collected, F.lit(False)), "submitted_before_collection"),
    ]
    return F.array_compact(F.array(*[F.when(cond, F.lit(name)) for cond, name in checks]))


def specimen_row_validation(raw: DataFrame) -> DataFrame:
    """Reasons each raw row fails basic checks; a row with any reason is quarantined."""
    return raw.select("delivery_id", "line_no", "strain", validation_reasons(raw).alias("reasons")) \
        .withColumn("quarantined", F.size("reasons") > 0)


def quarantine_rows(raw: DataFrame) -> DataFrame:
    """The raw rows that fail validation, with their reasons appended."""
    return raw.select("*", validation_reasons(raw).alias("reasons")).filter(F.size("reasons") > 0)


def accepted_rows(raw: DataFrame) -> DataFrame:
    """The raw rows that pass validation."""
    return raw.filter(F.size(validation_reasons(raw)) == 0)


def _with_lag(entities: DataFrame) -> DataFrame:
    collected = iso_date(F.col("collection_date"))
    submitted = iso_date(F.col("date_submitted"))
    return entities.withColumn("lag_days", F.date_diff(submitted, collected).cast("long"))


def specimen_submission_lag(entities: DataFrame) -> DataFrame:
    """Collection-to-submission lag per collection month and county."""
    lagged = _with_lag(entities).filter(F.col("lag_days").isNotNull())
    return lagged.groupBy(F.substring("collection_date", 1, 7).alias("collection_month"), "county").agg(
        F.count(F.lit(1)).cast("long").alias("n"),
        F.avg("lag_days").alias("mean_lag"),
        F.max("lag_days").cast("long").alias("max_lag"),
        F.count_if(F.col("lag_days") < 0).cast("long").alias("n_negative"),
    )


def lower_median_by_group(df: DataFrame, group: str, value: str, out: str) -> DataFrame:
    """Exact lower median of an integer column per group, skew-safe.

    Values are first counted per (group, value), which is a partial aggregate,
    so the window that finds the median runs over distinct values only.
    """
    hist = df.filter(F.col(value).isNotNull()).groupBy(group, value).agg(F.count(F.lit(1)).alias("_c"))
    w = Window.partitionBy(group).orderBy(value)
    total = Window.partitionBy(group)
    ranked = hist.withColumn("_cum", F.sum("_c").over(w.rowsBetween(Window.unboundedPreceding, 0))) \
        .withColumn("_m", F.sum("_c").over(total))
    target = F.floor((F.col("_m") - 1) / 2) + 1
    return ranked.filter(F.col("_cum") >= target).groupBy(group).agg(F.min(value).cast("long").alias(out))


def lab_submission_summary(entities: DataFrame) -> DataFrame:
    """Per submitting lab: specimens, share with a lineage call, median lag."""
    lagged = _with_lag(entities)
    base = lagged.groupBy("submitting_lab").agg(
        F.count(F.lit(1)).cast("long").alias("n_specimens"),
        (F.count_if(F.col("pango_lineage") != "unknown") / F.count(F.lit(1))).alias("share_with_lineage"),
    )
    med = lower_median_by_group(lagged, "submitting_lab", "lag_days", "median_lag_days")
    return base.join(med, "submitting_lab", "left")


def county_age_bin_counts(entities: DataFrame) -> DataFrame:
    """Specimens per county and age bin, with each bin's share of its county."""
    counts = entities.groupBy("county", "age_bins").agg(F.count(F.lit(1)).cast("long").alias("n"))
    return counts.withColumn("share", F.col("n") / F.sum("n").over(Window.partitionBy("county")))


def lineage_weekly_counts(entities: DataFrame) -> DataFrame:
    """Specimens per collection week (starting Monday) and lineage."""
    d = iso_date(F.col("collection_date"))
    week = F.date_sub(d, (F.dayofweek(d) + 5) % 7)
    return entities.filter(d.isNotNull()).groupBy(week.alias("week_start"), "pango_lineage") \
        .agg(F.count(F.lit(1)).cast("long").alias("n_specimens"))


def approx_distinct_specimens_by_county_month(raw: DataFrame, lg_k: int = 14) -> DataFrame:
    """Estimated distinct strains per raw county and collection month.

    Uses mergeable HLL sketches (exact for small counts, ~1% error beyond).
    """
    month = F.when(F.length("date") >= 7, F.translate(F.substring("date", 1, 7), "_", "-"))
    return raw.filter(F.col("strain").isNotNull()).groupBy(F.col("location").alias("county"), month.alias("month")) \
        .agg(F.hll_sketch_estimate(F.hll_sketch_agg("strain", lg_k)).cast("long").alias("approx_strains"))


def duplicate_specimen_rows(raw: DataFrame, order: tuple[str, ...] = ORDER) -> DataFrame:
    """Strains seen more than once: rows, deliveries, distinct versions, delivery span."""
    content = F.struct(*[F.col(f"`{c}`") for c in raw.columns if c not in order])
    return raw.filter(F.col("strain").isNotNull()).groupBy("strain").agg(
        F.count(F.lit(1)).cast("long").alias("n_rows"),
        F.count_distinct("delivery_id").cast("long").alias("n_deliveries"),
        F.count_distinct(content).cast("long").alias("n_versions"),
        F.min("delivery_id").alias("first_delivery"),
        F.max("delivery_id").alias("last_delivery"),
    ).filter(F.col("n_rows") > 1)


DASHBOARD_DROP = ("County",)
LIST_COLUMNS = ("nextclade_aa_dels", "nextclade_aa_subs")


def dashboard_records(entities: DataFrame, key: str = "specimen_id") -> DataFrame:
    """One flat JSON object per entity row: string values, sentinels emptied, ``notes`` last.

    Columns are addressed by position, so a table holding both ``County``
    (left out) and ``county`` (kept) is handled exactly.
    """
    names = list(entities.columns)
    pos = entities.toDF(*[f"_c{i}" for i in range(len(names))])
    order = [i for i, c in enumerate(names) if c not in DASHBOARD_DROP and c != "notes"]
    if key in names:
        k = names.index(key)
        order = [k] + [i for i in order if i != k]
    fields = []
    for i in order:
        v = F.coalesce(F.col(f"_c{i}").cast("string"), F.lit(""))
        if names[i] in LIST_COLUMNS:
            v = swap_list_delimiter(v)
        fields.append(blank_sentinels(v).alias(names[i]))
    fields.append(F.lit("").alias("notes"))
    key_col = F.col(f"_c{names.index(key)}")
    return pos.select(key_col.alias("specimen_id"), F.to_json(F.struct(*fields)).alias("record"))


# --- jobs over a folder of tables -------------------------------------------

def cleanse_specimen_metadata_job(spark: SparkSession, root: str) -> DataFrame:
    return cleanse_specimen_metadata(read_table(spark, root, "specimen_metadata"))


def cleanse_specimen_metadata_partner_job(spark: SparkSession, root: str) -> DataFrame:
    from .profiles import PARTNER
    return cleanse_specimen_metadata(read_table(spark, root, "specimen_metadata"), PARTNER)


def cleanse_specimen_metadata_island_job(spark: SparkSession, root: str) -> DataFrame:
    from .profiles import ISLAND
    return cleanse_specimen_metadata(read_table(spark, root, "specimen_metadata"), ISLAND)


def cleanse_specimen_metadata_both_job(spark: SparkSession, root: str) -> DataFrame:
    from .profiles import BOTH
    return cleanse_specimen_metadata(read_table(spark, root, "specimen_metadata"), BOTH)


def specimen_age_bins_job(spark: SparkSession, root: str) -> DataFrame:
    return specimen_age_bins(read_table(spark, root, "specimen_metadata"))


def specimen_id_collisions_job(spark: SparkSession, root: str) -> DataFrame:
    return specimen_id_collisions(read_table(spark, root, "specimen_metadata"))


def specimen_row_validation_job(spark: SparkSession, root: str) -> DataFrame:
    return specimen_row_validation(read_table(spark, root, "specimen_metadata"))


def specimen_submission_lag_job(spark: SparkSession, root: str) -> DataFrame:
    return specimen_submission_lag(cleanse_specimen_metadata_job(spark, root))


def lab_submission_summary_job(spark: SparkSession, root: str) -> DataFrame:
    return lab_submission_summary(cleanse_specimen_metadata_job(spark, root))


def county_age_bin_counts_job(spark: SparkSession, root: str) -> DataFrame:
    return county_age_bin_counts(cleanse_specimen_metadata_job(spark, root))


def lineage_weekly_counts_job(spark: SparkSession, root: str) -> DataFrame:
    return lineage_weekly_counts(cleanse_specimen_metadata_job(spark, root))


def approx_distinct_specimens_by_county_month_job(spark: SparkSession, root: str) -> DataFrame:
    return approx_distinct_specimens_by_county_month(read_table(spark, root, "specimen_metadata"))


def duplicate_specimen_rows_job(spark: SparkSession, root: str) -> DataFrame:
    return duplicate_specimen_rows(read_table(spark, root, "specimen_metadata"))


def dashboard_records_job(spark: SparkSession, root: str) -> DataFrame:
    return dashboard_records(cleanse_specimen_metadata_job(spark, root))


# --- reference SQL (DuckDB dialect) ------------------------------------------
# Independent statements of what the jobs above compute, used by the tests to
# check the Spark plans against a second engine over the same tables.

def _sql_missing(c: str) -> str:
    from ..functions.text import MISSING_TOKENS
    tokens = ", ".join("'" + t.replace("'", "''") + "'" for t in MISSING_TOKENS)
    return f"CASE WHEN {c} IN ({tokens}) THEN NULL ELSE {c} END"


def _sql_scrub(c: str) -> str:
    return f"replace(translate({c}, chr(10) || ',', '  '), 'Unknown', 'unknown')"


def _sql_age_number(c: str) -> str:
    a0 = f"replace({_sql_scrub(f'coalesce({c}, {chr(39)}unknown{chr(39)})')}, ' years', '')"
    a1 = (f"coalesce(map_extract_value(MAP {{'0-4': '4', '5-17': '5', '18-49': '18', '50-64': '50'}}, {a0}), {a0})")
    d = f"TRY_CAST(regexp_extract({a1}, '^\\s*([+-]?(?:\\d+\\.?\\d*|\\.\\d+)(?:[eE][+-]?\\d+)?)\\s*$', 1) AS DOUBLE)"
    return f"nullif(TRY_CAST(trunc({d}) AS BIGINT), 151)"


def _sql_bin(n: str) -> str:
    return (f"CASE WHEN {n} BETWEEN 0 AND 4 THEN '0-4' WHEN {n} BETWEEN 5 AND 17 THEN '5-17' "
            f"WHEN {n} BETWEEN 18 AND 49 THEN '18-49' WHEN {n} BETWEEN 50 AND 64 THEN '50-64' "
            f"WHEN {n} BETWEEN 65 AND 123 THEN '65<' ELSE 'unknown' END")


_RAW_OUTPUT = (
    ("strain", "specimen_id"), ("virus", "virus"), ("gisaid_epi_isl", "gisaid_accession"),
    ("date", "collection_date"), ("region", "region"), ("country", "country"), ("division", "division"),
    ("location", "county"), ("region_exposure", "region_exposure"), ("country_exposure", "country_exposure"),
    ("division_exposure", "division_exposure"), ("segment", "segment"), ("host", "host"), ("age", "age"),
    ("sex", "sex"), ("Nextstrain_clade", "nextclade_clade"), ("pangolin_lineage", "pango_lineage"),
    ("GISAID_clade", "gisaid_clade"), ("originating_lab", "originating_lab"),
    ("submitting_lab", "submitting_lab"), ("authors", "authors"), ("url", "url"),
    ("date_submitted", "date_submitted"),
)


def _cleanse_sql(island: bool = False, partner: bool = False, per_delivery: bool = False) -> str:
    cols = [(r, o) for r, o in _RAW_OUTPUT if not (island and o == "pango_lineage")]
    src = ", ".join(f'{_sql_missing(f"{chr(34)}{r}{chr(34)}")} AS "{o}"' for r, o in cols)
    where = "WHERE NOT coalesce(specimen_id LIKE '%PR-CVL%', false)" if island else ""
    if partner:
        sid = "replace(specimen_id, 'hCoV-19/USA/CA-', '')"
        sid = f"CASE WHEN {sid} IS NULL THEN NULL WHEN length({sid}) > 5 THEN left({sid}, length({sid}) - 5) ELSE '' END"
    else:
        sid = "specimen_id"
    outs = []
    for _, o in cols:
        base = f"coalesce({sid if o == 'specimen_id' else o}, 'unknown')"
        if o == "specimen_id":
            base = f"translate({base}, '/|', '__')"
        v = _sql_scrub(base)
        if o in DATE_COLUMNS:
            v = f"translate({v}, '_', '-')"
        if o == "age":
            v = f"coalesce(CAST(({_sql_age_number('age')}) AS VARCHAR), 'unknown')"
        outs.append(f'{v} AS "{o}"')
    outs.append(f"{_sql_bin(_sql_age_number('age'))} AS age_bins")
    names = ", ".join(f'"{o}"' for _, o in cols) + ", age_bins"
    scope = "specimen_id, delivery_id" if per_delivery else "specimen_id"
    if per_delivery:
        names += ", delivery_id"
    return f"""
WITH src AS (SELECT {src}, delivery_id, line_no FROM specimen_metadata),
kept AS (SELECT * FROM src {where}),
clean AS (SELECT {", ".join(outs)}, delivery_id, line_no FROM kept),
ranked AS (SELECT *, row_number() OVER (PARTITION BY {scope} ORDER BY delivery_id, line_no) AS rn FROM clean)
SELECT {names} FROM ranked WHERE rn = 1
"""


CLEANSE_SPECIMEN_METADATA_SQL = _cleanse_sql()
CLEANSE_SPECIMEN_METADATA_PARTNER_SQL = _cleanse_sql(partner=True)
CLEANSE_SPECIMEN_METADATA_ISLAND_SQL = _cleanse_sql(island=True)
CLEANSE_SPECIMEN_METADATA_BOTH_SQL = _cleanse_sql(island=True, partner=True)

SPECIMEN_AGE_BINS_SQL = f"""
SELECT delivery_id, line_no, age AS raw_age,
       coalesce(CAST(({_sql_age_number(_sql_missing('age'))}) AS VARCHAR), 'unknown') AS age,
       {_sql_bin(_sql_age_number(_sql_missing('age')))} AS age_bins
FROM specimen_metadata
"""

COUNTY_AGE_BIN_COUNTS_SQL = f"""
WITH e AS ({CLEANSE_SPECIMEN_METADATA_SQL}),
c AS (SELECT county, age_bins, count(*)::BIGINT AS n FROM e GROUP BY ALL)
SELECT county, age_bins, n, n / sum(n) OVER (PARTITION BY county) AS share FROM c
"""

LINEAGE_WEEKLY_COUNTS_SQL = f"""
WITH e AS ({CLEANSE_SPECIMEN_METADATA_SQL}),
d AS (SELECT pango_lineage, TRY_STRPTIME(collection_date, '%Y-%m-%d')::DATE AS d FROM e
      WHERE regexp_full_match(collection_date, '\\d{{4}}-\\d{{2}}-\\d{{2}}'))
SELECT date_trunc('week', d)::DATE AS week_start, pango_lineage, count(*)::BIGINT AS n_specimens
FROM d WHERE d IS NOT NULL GROUP BY ALL
"""

_LAG_SQL = """
(CASE WHEN regexp_full_match(collection_date, '\\d{4}-\\d{2}-\\d{2}')
       AND regexp_full_match(date_submitted, '\\d{4}-\\d{2}-\\d{2}')
      THEN date_diff('day', TRY_STRPTIME(collection_date, '%Y-%m-%d')::DATE,
                     TRY_STRPTIME(date_submitted, '%Y-%m-%d')::DATE) END)
"""

SPECIMEN_SUBMISSION_LAG_SQL = f"""
WITH e AS ({CLEANSE_SPECIMEN_METADATA_SQL}),
l AS (SELECT substr(collection_date, 1, 7) AS collection_month, county, {_LAG_SQL}::BIGINT AS lag_days FROM e)
SELECT collection_month, county, count(*)::BIGINT AS n, avg(lag_days)::DOUBLE AS mean_lag,
       max(lag_days)::BIGINT AS max_lag, count_if(lag_days < 0)::BIGINT AS n_negative
FROM l WHERE lag_days IS NOT NULL GROUP BY ALL
"""

LAB_SUBMISSION_SUMMARY_SQL = f"""
WITH e AS ({CLEANSE_SPECIMEN_METADATA_SQL}),
l AS (SELECT submitting_lab, pango_lineage, {_LAG_SQL}::BIGINT AS lag_days FROM e)
SELECT submitting_lab, count(*)::BIGINT AS n_specimens,
       count_if(pango_lineage <> 'unknown') / count(*) AS share_with_lineage,
       quantile_disc(lag_days, 0.5)::BIGINT AS median_lag_days
FROM l GROUP BY ALL
"""

SPECIMEN_ID_COLLISIONS_SQL = f"""
WITH s AS (SELECT strain, {_sql_missing('strain')} AS m, delivery_id, line_no FROM specimen_metadata),
k AS (SELECT coalesce(translate(m, '/|', '__'), 'unknown') AS specimen_id, strain, m, delivery_id, line_no FROM s)
SELECT specimen_id,
       (count(DISTINCT m) + max(CASE WHEN m IS NULL THEN 1 ELSE 0 END))::BIGINT AS n_strains,
       count(*)::BIGINT AS n_rows, arg_min(strain, (delivery_id, line_no)) AS kept_strain
FROM k GROUP BY specimen_id
HAVING count(DISTINCT m) + max(CASE WHEN m IS NULL THEN 1 ELSE 0 END) >= 2
"""

DUPLICATE_SPECIMEN_ROWS_SQL = """
WITH r AS (SELECT strain, delivery_id,
                  to_json(struct_pack(* COLUMNS(* EXCLUDE (delivery_id, line_no)))) AS content
           FROM specimen_metadata WHERE strain IS NOT NULL)
SELECT strain, count(*)::BIGINT AS n_rows, count(DISTINCT delivery_id)::BIGINT AS n_deliveries,
       count(DISTINCT content)::BIGINT AS n_versions, min(delivery_id) AS first_delivery,
       max(delivery_id) AS last_delivery
FROM r GROUP BY strain HAVING count(*) > 1
"""


def _valid_date_sql(c: str, pattern: str, suffix: str) -> str:
    return (f"(regexp_full_match({c}, '{pattern}') AND "
            f"TRY_STRPTIME({c} || '{suffix}', '%Y-%m-%d') IS NOT NULL)")


def _row_validation_sql() -> str:
    d = f"translate({_sql_missing('date')}, '_', '-')"
    sub = f"translate({_sql_missing('date_submitted')}, '_', '-')"
    ok = " OR ".join([_valid_date_sql(d, r"\d{4}", "-01-01"), _valid_date_sql(d, r"\d{4}-\d{2}", "-01"),
                      _valid_date_sql(d, r"\d{4}-\d{2}-\d{2}", "")])
    full = r"\d{4}-\d{2}-\d{2}"
    cd = f"CASE WHEN regexp_full_match({d}, '{full}') THEN TRY_STRPTIME({d}, '%Y-%m-%d') END"
    sd = f"CASE WHEN regexp_full_match({sub}, '{full}') THEN TRY_STRPTIME({sub}, '%Y-%m-%d') END"
    age = _sql_missing("age")
    reasons = ", ".join([
        f"CASE WHEN {_sql_missing('strain')} IS NULL THEN 'missing_strain' END",
        f"CASE WHEN {_sql_missing('date')} IS NULL THEN 'missing_date' END",
        f"CASE WHEN {_sql_missing('date')} IS NOT NULL AND NOT coalesce({ok}, false) THEN 'bad_date' END",
        f"CASE WHEN {age} IS NULL THEN 'missing_age' END",
        f"CASE WHEN {age} IS NOT NULL AND {_sql_bin(_sql_age_number(age))} = 'unknown' THEN 'bad_age' END",
        f"CASE WHEN coalesce({sd} < {cd}, false) THEN 'submitted_before_collection' END",
    ])
    return f"""
WITH r AS (SELECT delivery_id, line_no, strain, list_filter([{reasons}], lambda x: x IS NOT NULL) AS reasons
           FROM specimen_metadata)
SELECT delivery_id, line_no, strain, reasons, len(reasons) > 0 AS quarantined FROM r
"""


SPECIMEN_ROW_VALIDATION_SQL = _row_validation_sql()
