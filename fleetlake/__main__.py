"""Command line: ``python -m fleetlake list`` or ``python -m fleetlake run JOB --root DIR --output PATH``.

A scheduler (cron, a workflow tool) calls ``run`` for each refresh; the job's
result is written to ``--output`` in the chosen format, or shown when no
output is given.
"""

from __future__ import annotations

import argparse
import json
import sys

from pyspark.sql import SparkSession

from fleetlake.streaming.sinks import print_rows
from fleetlake.jobs import available_jobs, run_job


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="fleetlake")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the jobs")
    run = sub.add_parser("run", help="run one job")
    run.add_argument("job")
    run.add_argument("--root", required=True, help="folder holding the landed tables (<name>.parquet)")
    run.add_argument("--output", help="where to write the result; omit to print it")
    run.add_argument("--format", default="parquet", choices=["parquet", "csv", "json"])
    run.add_argument("--mode", default="overwrite", choices=["overwrite", "append", "error"])
    run.add_argument("--params", default="{}", help='extra job parameters as JSON, e.g. \'{"as_of": ["2026","03","04","21"]}\'')
    args = parser.parse_args(argv)

    if args.command == "list":
        for name, fn in sorted(available_jobs().items()):
            doc = (fn.__doc__ or "").strip().splitlines()
            print(f"{name:32s} {doc[0] if doc else ''}")
        return 0

    spark = SparkSession.builder.appName(f"fleetlake-{args.job}").getOrCreate()
    params = json.loads(args.params)
    if "as_of" in params:
        params["as_of"] = tuple(params["as_of"])
    result = run_job(spark, args.job, args.root, **params)
    if args.output:
        writer = result.write.mode(args.mode)
        if args.format == "csv":
            writer = writer.option("header", "true")
        writer.format(args.format).save(args.output)
    else:
        print_rows(result)
    return 0


if __name__ == "__main__":
    sys.exit(main())
