"""Operational reports over the landed stream: arrival lag, hourly trends, rejects."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from plumage.functions.scalar import created_time, utc_day
from plumage.operators.parse import distinct_messages, hashtag_rows, rejected_messages
from plumage.plans.common import VALID_TWEETS_SQL, messages, tweets

# Lag limits of the arrival report, in seconds.
LAG_LIMITS = {"within_1m": 60, "within_1h": 3600, "within_1d": 86400}


def arrival_lag_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per UTC day of broker time: how late valid tweets reached the topic.

    Lag is broker time minus creation time in seconds.  Tweets are counted in
    exact lag classes (up to a minute, an hour, a day, later); tweets whose
    creation time is missing or unreadable are counted apart.
    """
    t = tweets(spark, data_dir, ["created_at", "broker_ts"], extra=["broker_ts"])
    lag = (F.unix_micros("broker_ts") - F.unix_micros(created_time())) / 1_000_000
    rows = t.select(utc_day("broker_ts").alias("day"), lag.alias("lag"))
    limits = list(LAG_LIMITS.items())
    classes = []
    lower = None
    for name, limit in limits:
        cond = F.col("lag") < limit if lower is None else (F.col("lag") >= lower) & (F.col("lag") < limit)
        classes.append(F.count(F.when(cond, 1)).alias(name))
        lower = limit
    return rows.groupBy("day").agg(
        F.count(F.lit(1)).alias("tweets"),
        *classes,
        F.count(F.when(F.col("lag") >= lower, 1)).alias("later"),
        F.count(F.when(F.col("lag").isNull(), 1)).alias("unparsed"),
        F.max("lag").cast("long").alias("max_lag_seconds"),
    )


def hashtag_trends_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hashtag rows per UTC hour of broker time, with the count of the hour before.

    Counts are aggregated per (hashtag, hour) before the window, so a hot
    hashtag brings one row per hour to its window partition.
    """
    t = tweets(spark, data_dir, ["hashtags", "broker_ts"], extra=["broker_ts"])
    hour = F.floor(F.unix_micros("broker_ts") / 3_600_000_000).cast("long")
    rows = hashtag_rows(t.withColumn("_h", hour), "_h")
    per_hour = rows.groupBy("content_name", "_h").agg(F.count(F.lit(1)).alias("count"))
    w = Window.partitionBy("content_name").orderBy("_h")
    prev = F.when(F.lag("_h").over(w) == F.col("_h") - 1, F.lag("count").over(w)).otherwise(F.lit(0))
    return per_hour.withColumn("prev_count", prev).select(
        F.timestamp_seconds(F.col("_h") * 3600).alias("hour"),
        "content_name",
        "count",
        F.col("prev_count").cast("long").alias("prev_count"),
        (F.col("count") - F.col("prev_count")).cast("long").alias("change"),
    )


def quarantine_by_partition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rejected messages per topic partition and reason, with their offset range."""
    rejected = distinct_messages(rejected_messages(messages(spark, data_dir)))
    return rejected.groupBy("kafka_partition", "reason").agg(
        F.count(F.lit(1)).alias("messages"),
        F.min("msg_offset").alias("first_offset"),
        F.max("msg_offset").alias("last_offset"),
    )


# Reference SQL (DuckDB) ---------------------------------------------------------------

_V = VALID_TWEETS_SQL

ARRIVAL_LAG_REPORT_SQL = _V + """, l AS (
  SELECT CAST(broker_ts AT TIME ZONE 'UTC' AS DATE) AS day,
    (epoch_us(broker_ts) - epoch_us(try_strptime(substr(created_at, 5), '%b %d %H:%M:%S %z %Y'))) / 1e6 AS lag
  FROM valid)
SELECT day, count(*)::BIGINT AS tweets,
  count(*) FILTER (WHERE lag < 60)::BIGINT AS within_1m,
  count(*) FILTER (WHERE lag >= 60 AND lag < 3600)::BIGINT AS within_1h,
  count(*) FILTER (WHERE lag >= 3600 AND lag < 86400)::BIGINT AS within_1d,
  count(*) FILTER (WHERE lag >= 86400)::BIGINT AS later,
  count(*) FILTER (WHERE lag IS NULL)::BIGINT AS unparsed,
  CAST(trunc(max(lag)) AS BIGINT) AS max_lag_seconds
FROM l GROUP BY day"""

HASHTAG_TRENDS_BY_HOUR_SQL = _V + """, h AS (
  SELECT date_trunc('hour', broker_ts AT TIME ZONE 'UTC') AS hour, unnest(hashtags) AS content_name FROM valid),
c AS (SELECT hour, content_name, count(*)::BIGINT AS count FROM h GROUP BY ALL)
SELECT c.hour, c.content_name, c.count, coalesce(p.count, 0)::BIGINT AS prev_count,
  (c.count - coalesce(p.count, 0))::BIGINT AS change
FROM c LEFT JOIN c p ON p.content_name = c.content_name AND p.hour = c.hour - INTERVAL 1 HOUR"""

QUARANTINE_BY_PARTITION_SQL = _V + """SELECT kafka_partition, reason, count(*)::BIGINT AS messages,
  min(msg_offset) AS first_offset, max(msg_offset) AS last_offset
FROM checked WHERE reason IS NOT NULL GROUP BY ALL"""
