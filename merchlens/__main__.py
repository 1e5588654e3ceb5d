"""Command line: run the batch jobs against a data folder.

    python -m merchlens report     DATA_DIR OUT_DIR   # twelve analyses as headed CSV folders
    python -m merchlens profile    DATA_DIR OUT_DIR   # exploration run of the raw tables, as CSV
    python -m merchlens quarantine DATA_DIR OUT_DIR   # clean table, quarantine and report
    python -m merchlens load       DATA_DIR HISTORY   # append the new delivery, idempotently

Run it wherever a Spark session can be created (for example through
``spark-submit``); the session's own configuration (master, memory,
checkpoint directory) applies.
"""

from __future__ import annotations

import argparse
import os
import sys

from pyspark.sql import SparkSession


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="merchlens", description=__doc__.split("\n")[0])
    parser.add_argument("command", choices=["report", "profile", "quarantine", "load"])
    parser.add_argument("data_dir", help="folder with purchases, new_purchases and merchants")
    parser.add_argument("out_dir", help="folder to write into")
    parser.add_argument("--merchants-csv", metavar="PATH",
                        help="report only: a headed CSV registry to use instead of merchants.parquet")
    args = parser.parse_args(argv)
    if args.merchants_csv and args.command != "report":
        parser.error("--merchants-csv applies to report only")

    from merchlens.plans import jobs
    from merchlens.sources import write_csv

    existing = SparkSession.getActiveSession()
    spark = existing or SparkSession.builder.appName(f"merchlens-{args.command}").getOrCreate()
    try:
        if args.command == "report":
            for row in jobs.batch_report_run(spark, args.data_dir, args.out_dir,
                                             args.merchants_csv).collect():
                print(f"{row['result']}\t{row['rows']}")
        elif args.command == "profile":
            write_csv(jobs.profile_raw_tables(spark, args.data_dir),
                      os.path.join(args.out_dir, "raw_tables"), single_file=True)
            print(os.path.join(args.out_dir, "raw_tables"))
        elif args.command == "quarantine":
            rejected = jobs.quarantine_bad_purchases(spark, args.data_dir, args.out_dir)
            for row in rejected.groupBy("reason").count().collect():
                print(f"{row['reason']}\t{row['count']}")
        else:
            history = jobs.append_new_purchases(spark, args.data_dir, args.out_dir)
            print(f"history rows\t{history.count()}")
    finally:
        if existing is None:
            spark.stop()
    return 0


if __name__ == "__main__":
    sys.exit(main())
