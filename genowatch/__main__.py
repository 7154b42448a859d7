"""Command line: run one job over a folder of tables and write its result.

    python -m genowatch list
    python -m genowatch run county_age_bin_counts --tables /data/surveillance --out /data/out/bins
    python -m genowatch run vendor_zip_quality --tables /data/surveillance --out /data/out/zips --format tsv

Every job is a ``<name>_job(spark, folder)`` function of a plan module. The
session comes from ``session.build_session``; on a cluster leave ``--master``
unset so the launcher's master and settings apply.
"""

from __future__ import annotations

import argparse
import importlib
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

#: Modules whose ``*_job`` functions are runnable jobs.
JOB_MODULES = (
    "genowatch.plans.specimens", "genowatch.plans.vendor", "genowatch.plans.sequences", "genowatch.plans.reads",
    "genowatch.plans.catalog", "genowatch.plans.compare", "genowatch.plans.drift", "genowatch.plans.dashboard",
    "genowatch.plans.genomes", "genowatch.plans.growth", "genowatch.plans.redundancy",
    "genowatch.plans.references", "genowatch.plans.taxa", "genowatch.sources.metadata_files",
    "genowatch.streaming.archives", "genowatch.streaming.ingest", "genowatch.streaming.history",
)


def jobs() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Job name (function name without ``_job``) to function."""
    found = {}
    for module_name in JOB_MODULES:
        module = importlib.import_module(module_name)
        for attr in dir(module):
            if attr.endswith("_job") and not attr.startswith("_") and callable(getattr(module, attr)):
                found[attr[: -len("_job")]] = getattr(module, attr)
    return dict(sorted(found.items()))


def write_result(df: DataFrame, out: str, fmt: str) -> None:
    from .sinks.files import write_tsv

    if fmt == "parquet":
        df.write.mode("overwrite").parquet(out)
    elif fmt == "tsv":
        write_tsv(df, out)
    elif fmt == "ndjson":
        df.write.mode("overwrite").json(out)
    else:
        raise ValueError(f"unknown format {fmt!r}")


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    parser = argparse.ArgumentParser(prog="genowatch", description="Run genomic surveillance jobs on Spark.")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the jobs")
    run = sub.add_parser("run", help="run one job and write its result")
    run.add_argument("job")
    run.add_argument("--tables", required=True, help="folder holding one <name>.parquet per input table")
    run.add_argument("--out", required=True, help="output folder")
    run.add_argument("--format", default="parquet", choices=("parquet", "tsv", "ndjson"))
    run.add_argument("--master", default=None, help="Spark master for local runs, such as local[8]")
    run.add_argument("--shuffle-partitions", type=int, default=None)
    args = parser.parse_args(argv)

    registry = jobs()
    if args.command == "list":
        print("\n".join(registry))
        return 0
    if args.job not in registry:
        parser.error(f"unknown job {args.job!r}; see 'list'")
    if spark is None:
        from .session import build_session

        spark = build_session(master=args.master, app_name=f"genowatch-{args.job}",
                              shuffle_partitions=args.shuffle_partitions)
    write_result(registry[args.job](spark, args.tables), args.out, args.format)
    return 0


if __name__ == "__main__":
    raise SystemExit(main())
