"""Jobs over transactional batches and audits of the landed stream."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plumage.operators.joins import assign_txids, batch_inner_join
from plumage.functions.scalar import utc_day
from plumage.operators.parse import MESSAGE_KEY, distinct_messages, flatten_tweets, hashtag_rows, parse_messages, url_rows
from plumage.plans.common import VALID_TWEETS_SQL, batches, messages, tweets
from plumage.plans.counts import COUNTRY_HASHTAGS
from plumage.session import fresh_dir
from plumage.sources.tables import table_path
from plumage.streaming import transactional as TX
from plumage.streaming.jobs import default_state_partitions


def _paths(data_dir: str) -> tuple[str, str]:
    return table_path(data_dir, "spout_batches"), table_path(data_dir, "tweet_messages")


def replay_safe_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per txid: distinct messages, valid tweets and hashtag rows, each batch counted once."""
    b, m = _paths(data_dir)
    table = TX.batch_totals(spark, b, m, fresh_dir(spark, "batch_totals"),
                            state_partitions=default_state_partitions(spark))
    return TX.read_batch_totals(table)


def count_table_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Snapshot of the country-hashtag count table upserted after every txid."""
    b, m = _paths(data_dir)
    table = TX.upsert_counts(
        spark, b, m, fresh_dir(spark, "upsert_counts"), COUNTRY_HASHTAGS.rows,
        list(COUNTRY_HASHTAGS.keys), ["string", "string"], state_partitions=default_state_partitions(spark),
    )
    return table.snapshot()


def batch_hashtag_url_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each tweet's hashtags joined with its URLs on tweet id, within one txid only."""
    parsed = flatten_tweets(parse_messages(messages(spark, data_dir))).select(
        *MESSAGE_KEY, "tweet_id", "hashtags", "urls")
    typed = distinct_messages(assign_txids(parsed, batches(spark, data_dir)))
    left = hashtag_rows(typed, "txid", "tweet_id").withColumnRenamed("content_name", "hashtag")
    right = url_rows(typed, "txid", "tweet_id")
    return batch_inner_join(left, right, ["tweet_id"], "txid").select("txid", "tweet_id", "hashtag", "url")


def batch_replay_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replayed (txid, partition) slices: attempts, same offsets, and what landed for them."""
    slices = batches(spark, data_dir)
    replayed = slices.groupBy("txid", "kafka_partition").agg(
        F.countDistinct("attempt").cast("int").alias("attempts"),
        ((F.min("start_offset") == F.max("start_offset")) & (F.min("next_offset") == F.max("next_offset"))).alias("same_offsets"),
        F.min_by("start_offset", "attempt").alias("start_offset"),
        F.min_by("next_offset", "attempt").alias("next_offset"),
    ).where(F.col("attempts") > 1)
    landed = assign_txids(messages(spark, data_dir).select(*MESSAGE_KEY), replayed.select(
        "txid", "kafka_partition", "start_offset", "next_offset", F.lit(1).alias("attempt")))
    per_slice = landed.groupBy("txid", "kafka_partition").agg(
        F.count(F.lit(1)).alias("landed_rows"), F.countDistinct("msg_offset").alias("messages"))
    return replayed.join(per_slice, ["txid", "kafka_partition"], "left").select(
        "txid", "kafka_partition", "attempts", "same_offsets",
        F.coalesce("landed_rows", F.lit(0)).cast("long").alias("landed_rows"),
        F.coalesce("messages", F.lit(0)).cast("long").alias("messages"),
    )


def message_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per UTC day of broker time: landed rows, messages, valid tweets and rejects by reason.

    Copies of a message share their broker time, so grouping by (day, message)
    first yields both the landed-row total and one reason per message.
    """
    # Reasons travel as small integers (0 valid, 1 malformed, 2 not a tweet), so
    # both aggregations stay hash aggregations with fixed-width buffers.
    code = F.when(F.col("reason").isNull(), 0).when(F.col("reason") == "malformed", 1).otherwise(2)
    parsed = parse_messages(messages(spark, data_dir)).select(
        utc_day("broker_ts").alias("day"), *MESSAGE_KEY, code.alias("_code"))
    per_message = parsed.groupBy("day", *MESSAGE_KEY).agg(
        F.count(F.lit(1)).alias("_copies"), F.max("_code").alias("_code"))
    return per_message.groupBy("day").agg(
        F.sum("_copies").cast("long").alias("landed_rows"),
        F.count(F.lit(1)).alias("messages"),
        F.count(F.when(F.col("_code") == 0, 1)).alias("valid_tweets"),
        F.count(F.when(F.col("_code") == 1, 1)).alias("malformed"),
        F.count(F.when(F.col("_code") == 2, 1)).alias("not_a_tweet"),
    )


def redelivered_tweets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tweet ids carried by two or more distinct messages, with the first broker time."""
    t = tweets(spark, data_dir, ["tweet_id", "broker_ts"], extra=["broker_ts"])
    return t.groupBy("tweet_id").agg(
        F.count(F.lit(1)).alias("messages"), F.min("broker_ts").alias("first_broker_ts")
    ).where(F.col("messages") >= 2)


# Reference SQL (DuckDB) ---------------------------------------------------------------

_V = VALID_TWEETS_SQL
_SLICES = """, s AS (SELECT txid, kafka_partition, min(start_offset) AS start_offset, max(next_offset) AS next_offset
  FROM spout_batches GROUP BY ALL)"""

REPLAY_SAFE_COUNT_SQL = _V + _SLICES + """,
m AS (SELECT s.txid, c.kafka_partition, c.msg_offset, c.reason, v.hashtags
      FROM checked c JOIN s ON c.kafka_partition = s.kafka_partition
        AND c.msg_offset >= s.start_offset AND c.msg_offset < s.next_offset
      LEFT JOIN valid v ON v.kafka_partition = c.kafka_partition AND v.msg_offset = c.msg_offset)
SELECT t.txid, count(m.msg_offset)::BIGINT AS messages,
  count(m.msg_offset) FILTER (WHERE m.msg_offset IS NOT NULL AND m.reason IS NULL)::BIGINT AS valid_tweets,
  coalesce(sum(len(m.hashtags)), 0)::BIGINT AS hashtag_rows
FROM (SELECT DISTINCT txid FROM spout_batches) t LEFT JOIN m USING (txid) GROUP BY t.txid"""

COUNT_TABLE_UPSERT_SQL = _V + _SLICES + """
SELECT v.country_code AS country, h AS content_name, count(*)::BIGINT AS count
FROM valid v JOIN s ON v.kafka_partition = s.kafka_partition
  AND v.msg_offset >= s.start_offset AND v.msg_offset < s.next_offset, unnest(v.hashtags) AS t(h)
WHERE v.country_code IS NOT NULL GROUP BY ALL"""

BATCH_INNER_JOIN_SQL = _V + _SLICES + """,
vt AS (SELECT s.txid, v.* FROM valid v JOIN s ON v.kafka_partition = s.kafka_partition
  AND v.msg_offset >= s.start_offset AND v.msg_offset < s.next_offset),
l AS (SELECT txid, tweet_id, unnest(hashtags) AS hashtag FROM vt),
r AS (SELECT txid, tweet_id, unnest(urls) AS url FROM vt)
SELECT txid, tweet_id, hashtag, url FROM l JOIN r USING (txid, tweet_id)"""

BATCH_REPLAY_CHECK_SQL = """WITH g AS (
  SELECT txid, kafka_partition, count(DISTINCT attempt)::INTEGER AS attempts,
    (min(start_offset) = max(start_offset) AND min(next_offset) = max(next_offset)) AS same_offsets,
    arg_min(start_offset, attempt) AS lo, arg_min(next_offset, attempt) AS hi
  FROM spout_batches GROUP BY ALL HAVING count(DISTINCT attempt) > 1)
SELECT g.txid, g.kafka_partition, g.attempts, g.same_offsets,
  count(m.msg_offset)::BIGINT AS landed_rows, count(DISTINCT m.msg_offset)::BIGINT AS messages
FROM g LEFT JOIN tweet_messages m ON m.kafka_partition = g.kafka_partition
  AND m.msg_offset >= g.lo AND m.msg_offset < g.hi
GROUP BY ALL"""

MESSAGE_QUALITY_REPORT_SQL = _V + """, landed AS (
  SELECT CAST(broker_ts AT TIME ZONE 'UTC' AS DATE) AS day, count(*)::BIGINT AS landed_rows
  FROM tweet_messages GROUP BY ALL),
per AS (SELECT CAST(broker_ts AT TIME ZONE 'UTC' AS DATE) AS day, count(*)::BIGINT AS messages,
  count(*) FILTER (WHERE reason IS NULL)::BIGINT AS valid_tweets,
  count(*) FILTER (WHERE reason = 'malformed')::BIGINT AS malformed,
  count(*) FILTER (WHERE reason = 'not_a_tweet')::BIGINT AS not_a_tweet
  FROM checked GROUP BY ALL)
SELECT day, landed_rows, messages, valid_tweets, malformed, not_a_tweet FROM landed JOIN per USING (day)"""

REDELIVERED_TWEETS_SQL = _V + """SELECT tweet_id, count(*)::BIGINT AS messages,
  min(broker_ts) AT TIME ZONE 'UTC' AS first_broker_ts
FROM valid GROUP BY tweet_id HAVING count(*) >= 2"""

COUNTRY_TWEETS_SQL = _V + _SLICES + """
SELECT v.country_code AS country, count(*)::BIGINT AS count
FROM valid v JOIN s ON v.kafka_partition = s.kafka_partition
  AND v.msg_offset >= s.start_offset AND v.msg_offset < s.next_offset
WHERE v.country_code IS NOT NULL GROUP BY ALL"""
