"""Shared first steps of the jobs: read, parse once, project, de-duplicate."""

from __future__ import annotations

from collections.abc import Sequence
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession

from plumage.operators.parse import MESSAGE_KEY, distinct_messages, flatten_tweets, parse_messages
from plumage.sources.tables import read_batches, read_messages, read_requests, table_path

MESSAGES = "tweet_messages"
BATCHES = "spout_batches"
REQUESTS = "rpc_requests"


def messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_messages(spark, table_path(data_dir, MESSAGES))


def batches(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_batches(spark, table_path(data_dir, BATCHES))


def requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_requests(spark, table_path(data_dir, REQUESTS))


def tweets(
    spark: SparkSession,
    data_dir: str,
    columns: Sequence[str | Column],
    extra: Sequence[str | Column] = (),
) -> DataFrame:
    """Valid tweet messages, one row per (partition, offset), with ``columns``.

    The projection happens before the de-duplication, so only the needed
    columns travel through its shuffle and the rest are pruned at the scan.
    """
    typed = flatten_tweets(parse_messages(messages(spark, data_dir)), *extra)
    keep = [c for c in MESSAGE_KEY] + [c for c in columns if not (isinstance(c, str) and c in MESSAGE_KEY)]
    return distinct_messages(typed.select(*keep))


def _read_sql(name: str) -> str:
    return (Path(__file__).with_name(name)).read_text()


# DuckDB definition of the valid tweets (CTEs ``checked`` and ``valid``), the
# common prefix of the reference SQL of every job below.
VALID_TWEETS_SQL = _read_sql("valid_tweets.sql")

# Follower class of a followers_count column, in DuckDB SQL.
FOLLOWER_CLASS_SQL = """CASE WHEN coalesce(followers_count, 0) < 100 THEN '< 100'
            WHEN followers_count < 10000 THEN '< 10K'
            WHEN followers_count < 100000 THEN '< 100K' ELSE '>= 100K' END"""
