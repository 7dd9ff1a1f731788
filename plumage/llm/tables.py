"""Intermediate results written to the shared folder, and small files read for all tasks."""

from __future__ import annotations

from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from plumage.session import fresh_dir


def written(df: DataFrame, name: str) -> DataFrame:
    """``df`` as a new Parquet table below ``spark.checkpoint.dir``.

    It is computed once, outlives lost executors, and its true size is known to
    the planner, which then broadcasts it only if it is small.
    """
    path = fresh_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def file_content(spark: SparkSession, path: str) -> bytes:
    """A small file, such as a vocabulary.  A path with a scheme (``hdfs://...``) is read by
    Spark, a plain one from the driver's own disk; executors need no copy of it."""
    if "://" in path:
        return bytes(spark.read.format("binaryFile").load(path).select("content").head()[0])
    return Path(path).read_bytes()
