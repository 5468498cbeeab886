"""Command line: ``list`` the jobs, ``run`` one over stored tables, or ``stream`` one over folders of new files."""

from __future__ import annotations

import argparse
import sys

from rillet.jobs import JOBS, STREAMS


def _option(text: str) -> tuple[str, int | str]:
    name, _, value = text.partition("=")
    return name, int(value) if value.lstrip("-").isdigit() else value


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="rillet", description="Run a named batch job over a folder of raw tables.")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the job names")
    run = sub.add_parser("run", help="run one job and write its result")
    run.add_argument("job", choices=sorted(JOBS))
    run.add_argument("--tables", required=True, help="folder holding <table>.parquet for each raw input")
    run.add_argument("--out", required=True, help="output folder (must not exist)")
    run.add_argument("--format", default="parquet", choices=["parquet", "json", "csv"])
    stream = sub.add_parser("stream", help="run one stream job; it resumes from its checkpoint")
    stream.add_argument("job", choices=sorted(STREAMS))
    stream.add_argument("--source", action="append", required=True, help="folder of line files; repeat for a second input")
    stream.add_argument("--out", required=True)
    stream.add_argument("--checkpoint", required=True)
    stream.add_argument("--every", help="interval such as '10 seconds'; without it the job stops after what is there now")
    stream.add_argument("--set", action="append", default=[], type=_option, help="option of the job, such as size_ms=10000")
    args = parser.parse_args(argv)
    if args.command == "list":
        print("\n".join([*sorted(JOBS), *(f"{name} (stream)" for name in sorted(STREAMS))]))
        return 0
    from pyspark.sql import SparkSession

    from rillet.session import prepare

    spark = SparkSession.builder.appName(f"rillet-{args.job}").getOrCreate()
    if args.command == "stream":
        trigger = {"processingTime": args.every} if args.every else None
        STREAMS[args.job](prepare(spark), *args.source, args.out, args.checkpoint, trigger=trigger, **dict(args.set)).awaitTermination()
        return 0
    result = JOBS[args.job](spark, args.tables)
    result.write.mode("errorifexists").format(args.format).save(args.out)
    return 0


if __name__ == "__main__":
    sys.exit(main())
