"""Command line: build the warehouse or run one job and write its result.

    python -m strata build  --root /extracts --out /warehouse [--csv] [--no-resume]
    python -m strata query  sales_by_country_category --root /extracts --out /reports/by_country
    python -m strata list

Run it with ``spark-submit`` on a cluster; the session then comes from the
submit settings (master, ``spark.checkpoint.dir``, executor sizing).
"""

from __future__ import annotations

import argparse
import sys
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from strata.plans import analytics, checks, customers, exports, gold, recommendations, reports, silver, warehouse
from strata.session import build_session


def jobs() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Every job that takes ``(spark, root)``, by name."""
    found = {}
    for module in (silver, gold, checks, reports, analytics, customers, exports, recommendations):
        for name in dir(module):
            fn = getattr(module, name)
            if (callable(fn) and getattr(fn, "__module__", "") == module.__name__ and not name.startswith("_")
                    and fn.__code__.co_varnames[:2] == ("spark", "root")):
                found[name] = fn
    found["bronze_load"] = warehouse.bronze_load
    return found


def main(argv: list[str] | None = None, spark: SparkSession | None = None) -> int:
    parser = argparse.ArgumentParser(prog="strata", description=__doc__.splitlines()[0])
    sub = parser.add_subparsers(dest="command", required=True)
    build = sub.add_parser("build", help="run bronze, silver and gold into --out")
    build.add_argument("--root", required=True, help="folder of the raw extracts")
    build.add_argument("--out", required=True, help="warehouse folder")
    build.add_argument("--csv", action="store_true", help="extracts are {table}.csv instead of Parquet")
    build.add_argument("--no-resume", action="store_true", help="recompute tables that already committed")
    query = sub.add_parser("query", help="run one job and write its result as Parquet")
    query.add_argument("name")
    query.add_argument("--root", required=True)
    query.add_argument("--out", required=True, help="result folder; must not exist unless --overwrite")
    query.add_argument("--overwrite", action="store_true", help="replace an existing result folder")
    sub.add_parser("list", help="list the job names")
    for command in (build, query):
        command.add_argument("--shuffle-partitions", type=int, default=200,
                             help="initial shuffle width; adaptive execution coalesces small stages")
    args = parser.parse_args(argv)

    if args.command == "list":
        print("\n".join(sorted(jobs())))
        return 0
    session = spark or build_session(shuffle_partitions=args.shuffle_partitions)
    if args.command == "build":
        report = warehouse.warehouse_build(session, args.root, args.out,
                                           source_format="csv" if args.csv else "parquet",
                                           resume=not args.no_resume)
        for row in report.orderBy("layer", "table_name").collect():
            print(f"{row.layer}\t{row.table_name}\t{row.rows}")
        return 0
    table = jobs().get(args.name)
    if table is None:
        parser.error(f"unknown job {args.name!r}; see 'list'")
    table(session, args.root).write.mode("overwrite" if args.overwrite else "errorifexists").parquet(args.out)
    return 0


if __name__ == "__main__":
    sys.exit(main())
