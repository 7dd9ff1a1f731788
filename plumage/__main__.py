"""Run one job and write its result as Parquet.

    python -m plumage live.top_hashtags_by_country /data/landing /data/out/top_by_country

The job is named ``<module>.<function>`` under :mod:`plumage.plans`; the data
folder holds ``tweet_messages.parquet``, ``spout_batches.parquet`` and
``rpc_requests.parquet``.  Job state goes under ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import argparse
import importlib

from pyspark.sql import SparkSession


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="python -m plumage", description=__doc__.splitlines()[0])
    parser.add_argument("job", help="<module>.<function> under plumage.plans, e.g. live.global_top_hashtags")
    parser.add_argument("data_dir", help="folder holding the landed tables")
    parser.add_argument("output", help="where to write the result as Parquet")
    args = parser.parse_args(argv)
    module_name, _, function_name = args.job.rpartition(".")
    job = getattr(importlib.import_module(f"plumage.plans.{module_name}"), function_name)
    spark = SparkSession.builder.appName(f"plumage {args.job}").getOrCreate()
    job(spark, args.data_dir).write.mode("overwrite").parquet(args.output)


if __name__ == "__main__":
    main()
