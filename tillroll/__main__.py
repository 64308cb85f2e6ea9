"""Command line: run a job over a folder of landed Parquet tables.

    python -m tillroll run DATA_DIR OUT_DIR [--country C] [--snapshot YYYY-MM-DD]
    python -m tillroll run-sql DATA_DIR OUT_DIR [--database NAME]
    python -m tillroll ingest DATA_DIR OUT_DIR [--sheet NAME]
    python -m tillroll notebook DATA_DIR OUT_DIR
    python -m tillroll clustering DATA_DIR OUT_DIR [--k 4]

The Spark session comes from the environment (``spark-submit`` settings);
``spark.checkpoint.dir`` should name a folder on shared storage.
"""

from __future__ import annotations

import argparse
import logging

from pyspark.sql import SparkSession

from tillroll.config import DEFAULT_COUNTRY, DEFAULT_SHEET, DEFAULT_SNAPSHOT


def main(argv=None) -> None:
    parser = argparse.ArgumentParser(prog="tillroll", description=__doc__.splitlines()[0])
    sub = parser.add_subparsers(dest="job", required=True)
    for name in ("run", "run-sql", "ingest", "notebook", "clustering"):
        p = sub.add_parser(name)
        p.add_argument("data_dir")
        p.add_argument("out_dir")
        p.add_argument("--country", default=DEFAULT_COUNTRY)
        p.add_argument("--snapshot", default=DEFAULT_SNAPSHOT.isoformat())
        p.add_argument("--database", default="retail")
        p.add_argument("--sheet", default=DEFAULT_SHEET)
        p.add_argument("--k", type=int, default=4)
    args = parser.parse_args(argv)
    logging.basicConfig(level=logging.INFO, format="%(asctime)s %(name)s %(message)s")

    from tillroll.plans import ingest_jobs, runs
    spark = SparkSession.builder.appName(f"tillroll-{args.job}").getOrCreate()
    if args.job == "run":
        result = runs.run_pipeline(spark, args.data_dir, args.out_dir, args.country, args.snapshot)
    elif args.job == "run-sql":
        result = runs.run_sql_pipeline(spark, args.data_dir, args.out_dir, args.database, args.country,
                                       args.snapshot)
    elif args.job == "ingest":
        result = ingest_jobs.land_workbooks(spark, args.data_dir, f"{args.out_dir.rstrip('/')}/raw_transactions",
                                            args.sheet)
        result = result.groupBy("source_file").count()
    elif args.job == "notebook":
        result = runs.run_notebook(spark, args.data_dir, args.out_dir, country=args.country, snapshot=args.snapshot)
    else:
        result = runs.run_clustering(spark, args.data_dir, args.out_dir, args.k, country=args.country,
                                     snapshot=args.snapshot)
    result.show(50, truncate=False)


if __name__ == "__main__":
    main()
