"""Run one report job from the command line and write its rows.

    python -m reelpulse shot_data /data/tracker /out/shot_data --format parquet
    python -m reelpulse task_comment_timeline /data/tracker /out/bars --choose department=Animation --choose department=
    python -m reelpulse --list
"""

from __future__ import annotations

import argparse
import datetime as dt
import inspect
import sys

from reelpulse import jobs
from reelpulse.session import build_session


def available_jobs() -> dict[str, object]:
    """Every public job of :mod:`reelpulse.jobs` taking ``(spark, root)``."""
    found = {}
    for name, fn in vars(jobs).items():
        if name.startswith("_") or not inspect.isfunction(fn) or fn.__module__ != jobs.__name__:
            continue
        if list(inspect.signature(fn).parameters)[:2] == ["spark", "root"] and "job" not in inspect.signature(fn).parameters:
            found[name] = fn
    return found


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="reelpulse", description=__doc__.splitlines()[0])
    parser.add_argument("job", nargs="?", help="job name, see --list")
    parser.add_argument("root", nargs="?", help="folder holding the tracker tables (<table>.parquet)")
    parser.add_argument("out", nargs="?", help="output folder")
    parser.add_argument("--format", default="parquet", choices=["parquet", "json", "csv"])
    parser.add_argument("--master", default=None, help="Spark master, e.g. local[8]")
    parser.add_argument("--as-of", type=dt.datetime.fromisoformat, help="reference time, by default now")
    parser.add_argument("--choose", action="append", default=[], metavar="FACET=VALUE",
                        help="keep rows with this value; may be repeated, and an empty value keeps missing ones")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    args = parser.parse_args(argv)
    found = available_jobs()
    if args.list or not args.job:
        for name, fn in sorted(found.items()):
            print(f"{name:32s} {(fn.__doc__ or '').strip().splitlines()[0]}")
        return 0
    if args.job not in found or not args.root or not args.out:
        parser.error("give a known job, the tracker folder and an output folder")
    options, takes = {}, inspect.signature(found[args.job]).parameters
    if "as_of" in takes:
        options["as_of"] = args.as_of or dt.datetime.now()
    elif args.as_of:
        parser.error(f"{args.job} has no reference time")
    if args.choose and "facets" not in takes:
        parser.error(f"{args.job} has no facets to choose from")
    for facet, _, value in (choice.partition("=") for choice in args.choose):
        options.setdefault("facets", {}).setdefault(facet, []).append(value or None)
    spark = build_session(args.master, app_name=f"reelpulse {args.job}")
    df = found[args.job](spark, args.root, **options)
    writer = df.write.mode("overwrite")
    if args.format == "csv":
        writer = writer.option("header", True)
    getattr(writer, args.format)(args.out)
    return 0


if __name__ == "__main__":
    sys.exit(main())
