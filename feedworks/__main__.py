"""Run one job from the command line.

    python -m feedworks JOB DATA_DIR [--out PATH] [--as-of "2026-11-01 00:00:00"]
                        [--master local[*]] [--show N]

Prints the first rows, or writes the whole result as Parquet to ``--out`` (a new path).
``python -m feedworks --list`` names every job.
"""

from __future__ import annotations

import argparse
import re

from feedworks import session as S
from feedworks.plans import jobs, stream_jobs


def _job_names():
    out = {}
    for module in (jobs, stream_jobs):
        src = open(module.__file__).read()
        for name in re.findall(r"^def ([a-z_]+)\(spark: SparkSession, data_dir: str[,)]", src, re.M):
            out[name] = getattr(module, name)
    return out


def main(argv=None):
    parser = argparse.ArgumentParser(prog="feedworks", description="Run a feedworks job.")
    parser.add_argument("job", nargs="?")
    parser.add_argument("data_dir", nargs="?")
    parser.add_argument("--out")
    parser.add_argument("--as-of")
    parser.add_argument("--master", default="local[*]")
    parser.add_argument("--show", type=int, default=20)
    parser.add_argument("--list", action="store_true")
    args = parser.parse_args(argv)
    names = _job_names()
    if args.list or not args.job:
        print("\n".join(sorted(names)))
        return
    spark = S.build_session(args.master)
    if args.as_of:
        spark.conf.set(S.AS_OF_CONF, args.as_of)
    result = names[args.job](spark, args.data_dir)
    if args.out:
        result.write.mode("errorifexists").parquet(args.out)
    else:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
