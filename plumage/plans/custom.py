"""Worked examples of the extension points, each equal to a built-in job."""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plumage.operators import extensions as X
from plumage.plans.common import requests, tweets
from plumage.plans.counts import ACTORS, batch_counts
from plumage.session import fresh_dir
from plumage.sources.tables import request_stream, table_path
from plumage.streaming.jobs import default_state_partitions
from plumage.streaming.transactional import apply_updater


def split_on_space(text: str):
    """The user's text splitter: pieces between single spaces, empty pieces kept."""
    return list(enumerate(text.split(" ")))


def custom_function(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tweet texts split by a user function into one row per piece."""
    t = tweets(spark, data_dir, ["text"])
    return X.apply_function(t, split_on_space, "text", "pos int, token string", ["kafka_partition", "msg_offset"])


def custom_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid tweets kept by a user predicate: author language exactly 'en'."""
    t = tweets(spark, data_dir, ["tweet_id", "user_lang"])
    return X.keep_where(t, lambda lang: lang == "en", ["user_lang"]).select(
        "kafka_partition", "msg_offset", "tweet_id", "user_lang"
    )


ROW_COUNTER = X.Aggregator(
    zero=lambda: 0,
    add=lambda n, rows: n + len(rows),
    merge=lambda a, b: a + b,
    result=lambda n: n,
)


def custom_aggregator(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid tweet messages per author language, counted by a user aggregator."""
    t = tweets(spark, data_dir, ["user_lang"]).select("user_lang")
    return X.aggregate(t, ["user_lang"], ROW_COUNTER, "count bigint")


def country_counter(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """User bulk writer: this partition's valid tweets per (txid, country)."""
    for pdf in batches:
        counts = pdf.groupby(["txid", "country"], dropna=True).size().reset_index(name="count")
        yield counts


def custom_state_update(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-country tweet counts kept by a user bulk writer, batch by batch."""
    table = apply_updater(
        spark,
        table_path(data_dir, "spout_batches"),
        table_path(data_dir, "tweet_messages"),
        fresh_dir(spark, "country_counter"),
        lambda t: t.where(F.col("country_code").isNotNull()).select("txid", F.col("country_code").alias("country")),
        country_counter,
        "txid long, country string, count long",
        state_partitions=default_state_partitions(spark),
    )
    return table.read().groupBy("country").agg(F.sum("count").cast("long").alias("count"))


def actor_count_query(pdf: pd.DataFrame) -> pd.DataFrame:
    """User bulk lookup: each request's count, null when the actor is unknown."""
    return pd.DataFrame({"request_id": pdf["request_id"], "args": pdf["args"], "count": pdf["state_count"]})


def custom_state_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """count_per_actor requests answered by a user bulk lookup on the actor counts."""
    asked = request_stream(requests(spark, data_dir), "count_per_actor")
    counts = batch_counts(spark, data_dir, ACTORS)
    return X.bulk_lookup(asked, counts, [("args", "actor")], actor_count_query, "request_id long, args string, count long")
