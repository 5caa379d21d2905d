"""Command line: run one job and store or show its result.

    spark-submit --py-files claimcost.zip claimcost/__main__.py nightly_refresh /data/claims --as-of 2023-07-15
    python -m claimcost avg_bill_rolling /data/claims --output /data/reports/avg_bill_rolling
"""

from __future__ import annotations

import argparse
import inspect

from pyspark.sql import SparkSession

from claimcost.plans import jobs


def job_names() -> list[str]:
    return sorted(name for name, fn in vars(jobs).items()
                  if inspect.isfunction(fn) and not name.startswith("_") and fn.__module__ == jobs.__name__)


def main(argv=None) -> None:
    parser = argparse.ArgumentParser(prog="claimcost", description="Run one claim-cost job.")
    parser.add_argument("job", choices=job_names())
    parser.add_argument("source_dir", help="folder holding <table>.parquet for each source table")
    parser.add_argument("--as-of", help="snapshot date (YYYY-MM-DD); sets the last report month")
    parser.add_argument("--store-dir", help="folder for stored stages (default: spark.checkpoint.dir)")
    parser.add_argument("--output", help="write the result here as Parquet instead of showing it")
    args = parser.parse_args(argv)

    spark = SparkSession.builder.appName(f"claimcost-{args.job}").getOrCreate()
    fn = getattr(jobs, args.job)
    params = inspect.signature(fn).parameters
    kwargs = {}
    if args.as_of and "as_of" in params:
        kwargs["as_of"] = args.as_of
    if args.store_dir and "store_dir" in params:
        kwargs["store_dir"] = args.store_dir
    result = fn(spark, args.source_dir, **kwargs)
    if args.output:
        result.write.mode("overwrite").parquet(args.output)
    else:
        result.show(50, truncate=False)


if __name__ == "__main__":
    main()
