"""Command line: run the daily jobs with spark-submit.

    spark-submit screen.py us --market nyse --as-of 2024-08-09 --bars <root> --out <out>
    spark-submit screen.py india --as-of 2024-06-14 --prev 2024-06-13 --bars <root> --out <out>
    spark-submit screen.py all --bars <root> --out <out>
    spark-submit screen.py backfill --market nyse --start 2024-07-01 --end 2024-08-30 --bars <root> --out <out>
    spark-submit screen.py clean --market bse --bars <root> --out <out>

``screen.py`` lies beside this package.  ``--bars`` is the folder holding ``<table>.parquet``
raw tables.  The master, memory and the shared ``spark.checkpoint.dir`` come from spark-submit.
"""

from __future__ import annotations

import argparse

from pyspark.sql import SparkSession

from barscope.plans import backfill, jobs, store


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="barscope")
    sub = parser.add_subparsers(dest="job", required=True)
    for name in ("us", "india", "all", "backfill", "clean"):
        p = sub.add_parser(name)
        p.add_argument("--bars", required=True)
        p.add_argument("--out", required=True)
        if name in ("us", "backfill", "clean"):
            p.add_argument("--market", required=True)
        if name in ("us", "india"):
            p.add_argument("--as-of")
        if name == "india":
            p.add_argument("--prev")
        if name == "all":
            p.add_argument("--us-as-of")
            p.add_argument("--india-as-of")
            p.add_argument("--prev")
        if name == "backfill":
            p.add_argument("--start")
            p.add_argument("--end")
            p.add_argument("--chunk", type=int, default=backfill.MONTH_SESSIONS)
    args = parser.parse_args(argv)

    spark = SparkSession.builder.appName(f"barscope-{args.job}").getOrCreate()
    if args.job == "us":
        rows = jobs.run_us_job(spark, args.bars, args.market, args.as_of, args.out)
    elif args.job == "india":
        rows = jobs.run_india_job(spark, args.bars, args.as_of, args.prev, args.out)
    elif args.job == "all":
        rows = jobs.all_markets_watchlists(spark, args.bars, args.us_as_of, args.india_as_of, args.prev, args.out)
    elif args.job == "backfill":
        rows = backfill.backfill_us_watchlists(spark, args.bars, args.market, args.start, args.end, args.out,
                                               args.chunk)
    else:
        store.store_clean_bars(spark, args.bars, args.market, args.out)
        return
    print(f"{rows.count()} list rows written under {args.out}")


if __name__ == "__main__":
    main()
