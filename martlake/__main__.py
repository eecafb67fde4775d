"""Run one job from the command line and store its result as Parquet.

    python -m martlake <job> <folder of input tables> <output path> [--master local[8]]
    python -m martlake --list
"""

from __future__ import annotations

import argparse

from . import jobs, session
from .streaming import jobs as stream_jobs


def available() -> dict:
    named = {n: getattr(jobs, n) for n in dir(jobs)
             if callable(getattr(jobs, n)) and getattr(getattr(jobs, n), "__module__", "") == jobs.__name__
             and not n.startswith("_")}
    named.update({n: getattr(stream_jobs, n) for n in dir(stream_jobs) if n.startswith("stream_")})
    return named


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="martlake", description=__doc__.splitlines()[0])
    parser.add_argument("job", nargs="?")
    parser.add_argument("tables", nargs="?")
    parser.add_argument("out", nargs="?")
    parser.add_argument("--master", default=None)
    parser.add_argument("--list", action="store_true", help="list the jobs and what they compute")
    args = parser.parse_args(argv)
    named = available()
    if args.list or not args.job:
        for name, fn in sorted(named.items()):
            print(f"{name:34s} {(fn.__doc__ or '').strip()}")
        return
    if args.job not in named or not args.tables or not args.out:
        parser.error("give a job from --list, the folder of input tables and an output path")
    spark = session.build(f"martlake-{args.job}", master=args.master)
    named[args.job](spark, args.tables).write.mode("errorifexists").parquet(args.out)


if __name__ == "__main__":
    main()
