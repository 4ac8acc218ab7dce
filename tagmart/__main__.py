"""Command line: run one table-level query on a snapshot folder.

    python -m tagmart QUERY SNAPSHOT_DIR [--out PATH] [--show N]

QUERY is a function name in tagmart.plans.from_tables (for example top_hashtags,
dq_report, run_daily). With --out the result is written as Parquet; otherwise the
first N rows are shown.
"""

from __future__ import annotations

import argparse
import inspect

from pyspark.sql import SparkSession

from tagmart.plans import from_tables


def available() -> list[str]:
    return sorted(
        name for name, fn in inspect.getmembers(from_tables, inspect.isfunction)
        if fn.__module__ == from_tables.__name__ and not name.startswith("_")
        and list(inspect.signature(fn).parameters)[:2] == ["spark", "root"]
    )


def main(argv=None) -> None:
    parser = argparse.ArgumentParser(prog="python -m tagmart", description=__doc__.split("\n\n")[0])
    parser.add_argument("query", choices=available())
    parser.add_argument("snapshot")
    parser.add_argument("--out")
    parser.add_argument("--show", type=int, default=20)
    args = parser.parse_args(argv)
    spark = (
        SparkSession.builder.appName(f"tagmart-{args.query}")
        .config("spark.ui.enabled", "false")
        .getOrCreate()
    )
    df = getattr(from_tables, args.query)(spark, args.snapshot)
    if args.out:
        df.write.mode("errorifexists").parquet(args.out)
    else:
        df.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
