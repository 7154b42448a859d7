"""Weekly growth of each lineage against all others, by logistic regression over a window of weeks."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import read_table
from .specimens import cleanse_specimen_metadata, lineage_weekly_counts

WINDOW_WEEKS = 8
_STEPS = 100


def fit_growth(own: np.ndarray, total: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Slope, its standard error and the probability in the last week, for every row of weekly counts.

    The outcome is whether a specimen has the lineage, the predictor its week.
    Newton steps are halved while they do not raise the likelihood. Rows without a
    unique finite estimate are NaN.
    """
    weeks = np.arange(own.shape[1]) - own.shape[1] + 1.0
    others = total - own
    where = np.arange(own.shape[1])

    def ends(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        return np.where(counts > 0, where, len(where)).min(1), np.where(counts > 0, where, -1).max(1)

    (first, last), (other_first, other_last) = ends(own), ends(others)
    good = (last > other_first) & (other_last > first)
    own, total = own[good], total[good]
    centre = (total * weeks).sum(1) / np.maximum(total.sum(1), 1)
    x = weeks - centre[:, None]
    share = own.sum(1) / np.maximum(total.sum(1), 1)
    level, slope = np.log(share / (1 - share)), np.zeros(len(own))

    def likelihood(a: np.ndarray, b: np.ndarray) -> np.ndarray:
        line = a[:, None] + b[:, None] * x
        return (own * line - total * np.logaddexp(0, line)).sum(1)

    def information(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, ...]:
        p = 1 / (1 + np.exp(-(a[:, None] + b[:, None] * x)))
        weight = total * p * (1 - p)
        return p, weight.sum(1), (weight * x).sum(1), (weight * x * x).sum(1)

    value = likelihood(level, slope)
    for _ in range(_STEPS if len(own) else 0):
        p, i0, i1, i2 = information(level, slope)
        g0, g1, det = (own - total * p).sum(1), ((own - total * p) * x).sum(1), i0 * i2 - i1 * i1
        up, steeper = (i2 * g0 - i1 * g1) / det, (i0 * g1 - i1 * g0) / det
        size = np.ones(len(own))
        for _ in range(40):
            new = likelihood(level + size * up, slope + size * steeper)
            worse = new < value - 1e-12 * np.abs(value)
            if not worse.any():
                break
            size[worse] /= 2
        level, slope, value = level + size * up, slope + size * steeper, np.where(worse, value, new)
        if np.max(np.abs(up) + np.abs(steeper)) < 1e-11:
            break
    _, i0, i1, i2 = information(level, slope)
    out = np.full((3, len(good)), np.nan)
    out[:, good] = slope, np.sqrt(i0 / (i0 * i2 - i1 * i1)), 1 / (1 + np.exp(-(level - slope * centre)))
    return tuple(out)


def lineage_growth_rates(counts: DataFrame, weeks: int = WINDOW_WEEKS) -> DataFrame:
    """Per week and lineage seen in the ``weeks`` up to it: specimens, growth factor a week, standard error and fitted share.

    ``counts`` holds ``week_start``, ``pango_lineage`` and ``n_specimens``; 'unknown' is no lineage.
    """
    named = counts.filter("pango_lineage != 'unknown'").checkpoint()
    present = named.select("week_start").distinct()
    back = F.explode(F.sequence(F.lit(0), F.lit(weeks - 1))).alias("back")
    spread = named.select(F.col("week_start").alias("week"), "pango_lineage", "n_specimens", back).withColumn("week_start", F.expr("date_add(week, 7 * back)"))

    def by_week(rows: DataFrame, *keys: str) -> DataFrame:
        return rows.groupBy(*keys).agg(F.array(*[F.sum(F.when(F.col("back") == k, F.col("n_specimens")).otherwise(0)) for k in reversed(range(weeks))]).alias("n"))

    inside = spread.join(present, "week_start")
    both = by_week(inside, "week_start", "pango_lineage").withColumnRenamed("n", "own").join(by_week(inside, "week_start").withColumnRenamed("n", "all"), "week_start")

    def fit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            own, total = (np.asarray(batch[c].flatten(), np.float64).reshape(-1, weeks) for c in ("own", "all"))
            slope, error, share = fit_growth(own, total)
            numbers = [pa.array(n.sum(1).astype(np.int64)) for n in (own, total)]
            fitted = [pa.array(v, mask=np.isnan(slope)) for v in (np.exp(slope), error, share)]
            yield pa.RecordBatch.from_arrays([batch["week_start"], batch["pango_lineage"], *numbers, *fitted], ["week_start", "pango_lineage", "n_specimens", "n_total", "growth_factor", "std_error", "fitted_share"])

    return both.mapInArrow(fit, "week_start date, pango_lineage string, n_specimens bigint, n_total bigint, growth_factor double, std_error double, fitted_share double")


def lineage_growth_rates_job(spark: SparkSession, root: str) -> DataFrame:
    return lineage_growth_rates(lineage_weekly_counts(cleanse_specimen_metadata(read_table(spark, root, "specimen_metadata"))))
