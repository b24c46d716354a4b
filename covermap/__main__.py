"""Run one job from the command line.

    python -m covermap list
    python -m covermap coverage_table /data/tables --out /data/out/coverage
    python -m covermap discover_downloads /data/tables --show 20

With ``--out`` the result is written as parquet (overwriting); with
``--show`` the first rows are printed. On a cluster, zip the package and run
``spark-submit --py-files covermap.zip covermap/__main__.py ...``.
"""

from __future__ import annotations

import argparse
import inspect

from pyspark.sql import SparkSession

from covermap.plans import bundles, coverage, extracts, geo, links, published, streams, tables


def jobs() -> dict:
    """Every ``*_job`` function of the plans modules, by job name."""
    found = {}
    for module in (coverage, extracts, geo, links, bundles, published, tables, streams):
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if name.endswith("_job") and fn.__module__ == module.__name__:
                found[name[: -len("_job")]] = fn
    return dict(sorted(found.items()))


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="covermap", description=__doc__.splitlines()[0])
    parser.add_argument("job", help="job name, or 'list'")
    parser.add_argument("tables_dir", nargs="?", help="folder holding the input tables")
    parser.add_argument("--out", help="write the result here as parquet")
    parser.add_argument("--show", type=int, default=0, help="print this many rows")
    args = parser.parse_args(argv)
    registry = jobs()
    if args.job == "list":
        for name, fn in registry.items():
            print(f"{name:40s} {(fn.__doc__ or '').strip().splitlines()[0]}")
        return
    if args.job not in registry or not args.tables_dir:
        parser.error(f"unknown job {args.job!r} or missing tables_dir; try 'list'")
    spark = SparkSession.builder.appName(f"covermap-{args.job}").getOrCreate()
    result = registry[args.job](spark, args.tables_dir)
    if args.out:
        result.write.mode("overwrite").parquet(args.out)
    if args.show:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
