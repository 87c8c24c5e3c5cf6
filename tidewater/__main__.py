"""Run one job and write its result as Parquet.

    python -m tidewater github.repo_event_facets /data/landed /data/reports/facets

The job is ``tidewater.plans.<module>.<function>``, called with the session and
the folder of landed tables.  Set ``spark.checkpoint.dir`` (for example with
``spark-submit --conf``) to a shared folder on a cluster.
"""

from __future__ import annotations

import argparse
import importlib

from pyspark.sql import SparkSession


def main() -> None:
    parser = argparse.ArgumentParser(prog="python -m tidewater", description=__doc__.splitlines()[0])
    parser.add_argument("job", help="<module>.<function> under tidewater.plans, e.g. dns.pair_dns_messages")
    parser.add_argument("landed", help="folder holding the landed tables (gh_pages.parquet, ...)")
    parser.add_argument("output", help="folder to write the result to (Parquet)")
    parser.add_argument("--mode", default="errorifexists", choices=["errorifexists", "overwrite"])
    args = parser.parse_args()
    module, function = args.job.rsplit(".", 1)
    job = getattr(importlib.import_module(f"tidewater.plans.{module}"), function)
    spark = SparkSession.builder.appName(f"tidewater {args.job}").getOrCreate()
    job(spark, args.landed).write.mode(args.mode).parquet(args.output)


if __name__ == "__main__":
    main()
