"""Run one job from the command line.

    python -m alertscope attacks_by_type /data/alerts
    python -m alertscope kpis /data/alerts --as-of "2024-03-31 12:30:00"
    spark-submit --py-files alertscope.zip alertscope/__main__.py top_ips_by_family /data/alerts \
        --output /data/reports/top_ips --format json

Without `--output` the result is printed (at most `--show` rows); with it,
the result is written to a new folder in the chosen format.
"""

from __future__ import annotations

import argparse
import inspect

from alertscope.plans import jobs
from alertscope.session import build_session, configure


def job_names() -> list[str]:
    return sorted(
        name
        for name, fn in inspect.getmembers(jobs, inspect.isfunction)
        if fn.__module__ == jobs.__name__ and not name.startswith("_") and name != "alerts_of"
    )


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="alertscope", description="Run one alertscope job over a data folder.")
    parser.add_argument("job", choices=job_names())
    parser.add_argument("location", help="folder holding <table>.parquet for every feed and tipos_ataques")
    parser.add_argument("--as-of", help="report instant 'YYYY-MM-DD HH:MM:SS' (default: now)")
    parser.add_argument("--output", help="folder to write the result to (must not exist)")
    parser.add_argument("--format", default="parquet", choices=["parquet", "json", "csv"])
    parser.add_argument("--show", type=int, default=50, help="rows to print when not writing")
    args = parser.parse_args(argv)

    spark = configure(build_session("alertscope-" + args.job))
    fn = getattr(jobs, args.job)
    kwargs = {"as_of": args.as_of} if "as_of" in inspect.signature(fn).parameters and args.as_of else {}
    result = fn(spark, args.location, **kwargs)
    if args.output:
        writer = result.write.mode("errorifexists").format(args.format)
        if args.format == "json":
            writer = writer.option("ignoreNullFields", "false")
        writer.save(args.output)
    else:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
