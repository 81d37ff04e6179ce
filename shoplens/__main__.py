"""Run one job: ``python -m shoplens NAME DATA_DIR OUT_DIR [--master local[*]]``.

The result is written to OUT_DIR as Parquet.  The job ``sql`` runs the statement given with ``--query``
over the tables of DATA_DIR, each under its own name.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession

from shoplens.jobs import JOBS
from shoplens.operators.projections import sql_over_views
from shoplens.session import build_session
from shoplens.sources.tables import PROJECT_TABLES, read_table


def query_job(spark: SparkSession, data_dir: str, query: str) -> DataFrame:
    return sql_over_views(spark, {name: read_table(spark, data_dir, name) for name in PROJECT_TABLES}, query)


def main() -> None:
    parser = argparse.ArgumentParser(prog="shoplens")
    parser.add_argument("job", choices=["sql", *sorted(JOBS)])
    parser.add_argument("data_dir")
    parser.add_argument("out_dir")
    parser.add_argument("--master", default=None)
    parser.add_argument("--query", help="the statement of the job sql")
    args = parser.parse_args()
    if (args.job == "sql") != (args.query is not None):
        parser.error("sql needs --query, and no other job takes it")
    spark = build_session(args.master or "local[*]")
    result = query_job(spark, args.data_dir, args.query) if args.query else JOBS[args.job](spark, args.data_dir)
    result.write.mode("overwrite").parquet(args.out_dir)
    spark.stop()


if __name__ == "__main__":
    main()
