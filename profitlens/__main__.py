"""Run one job from the command line and write its result.

    python -m profitlens JOB ROOT OUTPUT [--format parquet|csv|json]

``ROOT`` holds the raw tables (one Parquet table per input); ``OUTPUT`` must not
exist yet.  ``python -m profitlens --list`` prints the job names.  The loss
replay exits with status 1 when its comparison with the saved result fails.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from profitlens import jobs


def job_names() -> list[str]:
    """Every job of :mod:`profitlens.jobs`: public functions taking (spark, root)."""
    names = []
    for name, fn in inspect.getmembers(jobs, inspect.isfunction):
        if fn.__module__ == jobs.__name__ and not name.startswith("_") and not name.startswith("run_"):
            if list(inspect.signature(fn).parameters) == ["spark", "root"]:
                names.append(name)
    return sorted(names)


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m profitlens", description=__doc__.split("\n")[0])
    parser.add_argument("job", nargs="?")
    parser.add_argument("root", nargs="?")
    parser.add_argument("output", nargs="?")
    parser.add_argument("--format", default="parquet", choices=("parquet", "csv", "json"))
    parser.add_argument("--list", action="store_true", help="print the job names and exit")
    args = parser.parse_args(argv)
    names = job_names()
    if args.list:
        print("\n".join(names))
        return 0
    if args.job not in names or not args.root or not args.output:
        parser.error(f"give JOB ROOT OUTPUT; JOB is one of: {', '.join(names)}")
    from profitlens.session import build_session
    spark = build_session(app_name=f"profitlens-{args.job}")
    ok = True
    if args.job == "loss_analysis_replay":
        df, ok = jobs.run_loss_replay(spark, args.root)
    else:
        df = getattr(jobs, args.job)(spark, args.root)
    writer = df.write.mode("errorifexists")
    if args.format == "csv":
        writer.option("header", True).csv(args.output)
    elif args.format == "json":
        writer.json(args.output)
    else:
        writer.parquet(args.output)
    return 0 if ok else 1


if __name__ == "__main__":
    sys.exit(main())
