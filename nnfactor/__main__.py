"""Command line: convert ratings CSV files, or run an iteration sweep.

    spark-submit -m nnfactor convert SRC DST FILES [--header]
    spark-submit -m nnfactor sweep DATA {HALS,ALS} RANK PARTITIONS MIN_ITER MAX_ITER STEP MC
                 [--header] [--log FOLDER] [--seed SEED] [--inner INNER]

``convert`` reads CSV ratings (``userId,movieId,rating[,...]`` by position),
truncates ids toward zero, fails on any bad row or an existing target, and
writes a prepared Parquet table of FILES files. ``sweep`` trains each
iteration count ``MIN_ITER, MIN_ITER + STEP, ...`` below MAX_ITER
(``MIN_ITER = -1`` means 1, 2, 4, 8, 16) ``MC`` times and appends the
``trial,maxIter,millis,relativeError`` lines to the log folder, or prints
them. DATA is a prepared Parquet table or CSV files.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession

from nnfactor.plans.experiments import iteration_sweep
from nnfactor.sources.rating_text import convert_ratings_csv, read_ratings
from nnfactor.sources.trial_log import result_line


def _parser() -> argparse.ArgumentParser:
    p = argparse.ArgumentParser(prog="nnfactor", description="Non-negative matrix factorization on Spark")
    sub = p.add_subparsers(dest="command", required=True)
    c = sub.add_parser("convert", help="convert ratings CSV files to a prepared Parquet table")
    c.add_argument("source")
    c.add_argument("target")
    c.add_argument("files", type=int)
    c.add_argument("--header", action="store_true", help="the files start with a header line")
    s = sub.add_parser("sweep", help="train and evaluate over a range of iteration counts")
    s.add_argument("data")
    s.add_argument("algorithm")
    s.add_argument("rank", type=int)
    s.add_argument("partitions", type=int)
    s.add_argument("min_iter", type=int)
    s.add_argument("max_iter", type=int)
    s.add_argument("step_by", type=int)
    s.add_argument("mc", type=int)
    s.add_argument("--header", action="store_true")
    s.add_argument("--format", choices=("csv", "parquet"), help="of DATA; by default Parquet files are told from CSV text")
    s.add_argument("--log", help="folder the result lines are appended to; printed when absent")
    s.add_argument("--seed", type=int, default=0, help="trial t is seeded with SEED + t")
    s.add_argument("--inner", type=int, default=5, help="HALS coordinate sweeps per half-step")
    return p


def main(argv: list[str] | None = None) -> int:
    args = _parser().parse_args(argv)
    spark = SparkSession.builder.appName(f"nnfactor {args.command}").getOrCreate()
    if args.command == "convert":
        convert_ratings_csv(spark, args.source, args.target, args.files, header=args.header)
        return 0
    ratings = read_ratings(spark, args.data, args.format, header=args.header)
    results = iteration_sweep(
        spark, ratings, args.algorithm, args.rank, args.partitions, args.min_iter, args.max_iter, args.step_by,
        args.mc, args.seed, args.inner, log=args.log,
    )
    if not args.log:
        for row in results.select(result_line(results).alias("line")).collect():
            print(row["line"])
    return 0


if __name__ == "__main__":
    sys.exit(main())
