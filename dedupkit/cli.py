"""Run a job by name.

``python -m dedupkit <job> <data_dir> [--out PATH]`` runs a batch job: with
``--out`` the result is written as Parquet to a new folder, otherwise its row
count and first rows are printed.

``python -m dedupkit run_<stream> <landing_dir> --out PATH --checkpoint PATH``
runs a streaming job over everything landed so far and stops; running it
again with the same checkpoint resumes where it stopped.

Under ``spark-submit`` the session comes from the submit configuration;
``--local N`` starts a local session with N cores instead.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from pyspark.sql import SparkSession

from dedupkit.plans import accounts, actions, activity, counters, devices, shared, streams
from dedupkit.session import build_session

MODULES = (shared, actions, accounts, activity, devices, counters)


def jobs() -> dict:
    """Every batch job taking ``(spark, data_dir)``, by name."""
    found = {}
    for module in MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            params = list(inspect.signature(fn).parameters)
            if fn.__module__ == module.__name__ and params[:2] == ["spark", "data_dir"] and not name.startswith("_"):
                found[name] = fn
    return found


def stream_jobs() -> dict:
    """Every streaming ``run_*`` job, by name."""
    return {
        name: fn
        for name, fn in inspect.getmembers(streams, inspect.isfunction)
        if fn.__module__ == streams.__name__ and name.startswith("run_")
    }


def main(argv: list[str] | None = None) -> int:
    batch, running = jobs(), stream_jobs()
    known = {**batch, **running}
    parser = argparse.ArgumentParser(prog="python -m dedupkit", description="Run a dedupkit batch job.")
    parser.add_argument("job", choices=sorted(known), metavar="job", help="job name, e.g. clean_actions")
    parser.add_argument("data_dir", help="folder holding <table>.parquet for each feed, or the landing folder of a stream")
    parser.add_argument("--out", help="write the result as Parquet to this new folder (the output folder of a stream)")
    parser.add_argument("--checkpoint", help="checkpoint folder of a stream")
    parser.add_argument("--max-files", type=int, help="files per micro-batch of a stream")
    parser.add_argument("--local", type=int, metavar="N", help="run on a local session with N cores")
    args = parser.parse_args(argv)
    spark = build_session(f"local[{args.local}]", shuffle_partitions=args.local) if args.local else SparkSession.builder.getOrCreate()
    if args.job in running:
        if not (args.out and args.checkpoint):
            parser.error("streaming jobs need --out and --checkpoint")
        running[args.job](spark, args.data_dir, args.out, args.checkpoint, max_files=args.max_files)
        print(f"{args.job}: processed everything landed in {args.data_dir}")
        return 0
    result = batch[args.job](spark, args.data_dir)
    if args.out:
        result.write.mode("errorifexists").parquet(args.out)
        print(f"{args.job}: written to {args.out}")
    else:
        print(f"{args.job}: {result.count()} rows")
        result.show(10, truncate=60)
    return 0


if __name__ == "__main__":
    sys.exit(main())
