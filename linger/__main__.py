"""Run one job over a folder of tables.

    python -m linger JOB TABLES_DIR [--out PATH] [--format parquet|json|csv] [--show N]

``JOB`` is the dotted name of a function of ``(spark, tables_dir)``, such as
``linger.plans.runs.dwell_log_batch``. Without ``--out`` the first rows are printed. The session is the one
``spark-submit`` provides, or a local one when run directly.
"""

from __future__ import annotations

import argparse
import sys
from pkgutil import resolve_name

from pyspark.sql import SparkSession

from linger.session import configure, local_session


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m linger", description="Run one job over a folder of tables.")
    parser.add_argument("job", type=resolve_name, metavar="JOB", help="a function, such as linger.plans.runs.dwell_log_batch")
    parser.add_argument("tables_dir", help="folder holding <table>.parquet files")
    parser.add_argument("--out", help="write the result here instead of printing it")
    parser.add_argument("--format", default="parquet", choices=["parquet", "json", "csv"])
    parser.add_argument("--show", type=int, default=20, help="rows to print when not writing")
    args = parser.parse_args(argv)

    active = SparkSession.getActiveSession()
    spark = configure(active) if active is not None else local_session()
    df = args.job(spark, args.tables_dir)
    if args.out:
        df.write.mode("errorifexists").format(args.format).save(args.out)
    else:
        df.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
